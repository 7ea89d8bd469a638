"""Tests for license detection. All files and copyright holders are fictional."""

import math
import random
from collections import Counter

import pytest

from fareloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from fareloom.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_columns_preserved,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import bag, make_df

FILES_SCHEMA = "path string, text string"
MIT = (
    f"Copyright (c) 2021 Example Ltd\n\n{TEMPLATES['MIT'][-2]}\n\nNo warranty is given."
)
BSD = f"Copyright 2019 Example Ltd\nAll rights reserved.\n\n{TEMPLATES['BSD-3-Clause'][-2]}"
APACHE_HEADER = """# Copyright 2020 Example Ltd
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
import os"""
BSD_PARAGRAPHS = (
    "Copyright (c) 2016, Example Widgets and its partners\nAll rights reserved.",
    """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:""",
    """1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.""",
    """2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.""",
    """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission.""",
    """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
)


def get_license_results(rows) -> list[tuple]:
    return [(r.path, r.license, r.license_origin, r.license_path) for r in rows]


def test_headers_take_precedence_and_nearest_license_file_is_inherited(spark):
    cases = [
        ("a/LICENSE", MIT, "MIT", "license_file", "a/LICENSE"),
        ("a/x/y/z.py", "print()", "MIT", "inherited", "a/LICENSE"),
        ("/a//./w.py", "print()", "MIT", "inherited", "a/LICENSE"),
        ("a/license.py", "print()", "MIT", "inherited", "a/LICENSE"),
        ("a/own.py", APACHE_HEADER, "Apache-2.0", "header", "a/own.py"),
        (
            "a/tag.c",
            "// SPDX-License-Identifier: GPL-2.0\nint x;",
            "GPL-2.0",
            "header",
            "a/tag.c",
        ),
        ("a/b/Copying.txt", BSD, "BSD-3-Clause", "license_file", "a/b/Copying.txt"),
        ("a/b/c/d.c", "int x;", "BSD-3-Clause", "inherited", "a/b/Copying.txt"),
        (
            "a/v/LICENCE.md",
            "Ask first.",
            "NOASSERTION",
            "license_file",
            "a/v/LICENCE.md",
        ),
        ("a/v/e.c", "int x;", "NOASSERTION", "inherited", "a/v/LICENCE.md"),
        ("ab/f.c", "int x;", None, None, None),
        (
            "essay",
            "We argued for hours whether the MIT license suits hardware.",
            None,
            None,
            None,
        ),
        (
            "poem",
            "Roses.\n© 2020. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "header",
            "poem",
        ),
    ]
    result = scan_licenses(
        make_df(spark, FILES_SCHEMA, [case[:2] for case in cases])
    ).collect()
    assert bag(get_license_results(result)) == bag(
        (case[0], *case[2:]) for case in cases
    )


def test_full_bsd_license_is_classified_using_all_clauses(spark):
    texts = {
        "BSD-3-Clause": "\n\n".join(BSD_PARAGRAPHS),
        "BSD-2-Clause": "\n\n".join(
            text for text in BSD_PARAGRAPHS if not text.startswith("3.")
        ),
    }
    rows = [(f"{name}/LICENSE", text) for name, text in texts.items()]
    rows += [(f"{name}/src/main.c", "int x;") for name in texts]
    result = scan_licenses(make_df(spark, FILES_SCHEMA, rows)).collect()
    assert {r.path: r.license for r in result} == {
        path: path.split("/")[0] for path, _ in rows
    }
    assert min(row.license_score for row in result) > 0.9


def test_detects_notice_regardless_of_surrounding_text(spark):
    filler = generate_random_text(random.Random(17), 300)
    bsd_header = "\n".join(
        f"# {line}" for line in "\n\n".join(BSD_PARAGRAPHS).split("\n")
    )
    expected = {
        "Frobnicator toolkit Released under the MIT License.": "MIT",
        f"{filler} Released under the MIT License {filler}": "MIT",
        f"{filler} licensed under CC\nBY-NC-SA 4.0 {filler}": "CC-BY-NC-SA-4.0",
        f"{filler} /* SPDX-License-Identifier: GPL-2.0 */ {filler}": "GPL-2.0",
        " * This source code is licensed under the MIT license found in the\n"
        " * LICENSE file in the root directory of this source tree.": "MIT",
        "Copyright 2020 Acme Widgets Inc. All rights reserved.": ALL_RIGHTS_RESERVED,
        "# Copyright (c) Example Corporation. All rights reserved.\n"
        "# Licensed under the MIT License. See License.txt in the project root.": "MIT",
        "/*! frobnicate.css v8.0.1 | MIT License | example.org/frobnicate */": "MIT",
        f"{bsd_header}\nimport os\n{filler}": "BSD-3-Clause",
        f"{filler} released under the license of {filler}": None,
        "MIT license debates bore most hardware people.": None,
        "Roe, J. Sorting on tape. MIT. 1968.": None,
    }
    files = make_df(
        spark, FILES_SCHEMA, [(str(n), text) for n, text in enumerate(expected)]
    )
    assert dict(scan_licenses(files).select("text", "license").collect()) == expected


def test_every_template_matches_its_own_license(spark):
    rows = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    for row in scan_licenses(make_df(spark, FILES_SCHEMA, rows)).collect():
        assert (row.license, row.license_score) == (row.path, 1.0)


def test_scores_match_brute_force_cosine_similarity(spark):
    rng = random.Random(15)
    vocabulary = [f"w{n}" for n in range(30)]
    templates = {
        f"l{n}": [" ".join(rng.choices(vocabulary[:20], k=12))] for n in range(6)
    }
    template_terms = [(name, texts[0].split()) for name, texts in templates.items()]
    template_terms += [
        (name, ["spdx", "license", "identifier", name]) for name in templates
    ]
    doc_freq = Counter(term for _, terms in template_terms for term in set(terms))

    def compute_normalized_tfidf(terms: list[str]) -> dict[str, float]:
        weights = {
            term: math.sqrt(count)
            * (1 + math.log((1 + len(template_terms)) / (1 + doc_freq[term])))
            for term, count in Counter(terms).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(left: list[str], right: list[str]) -> float:
        return sum(
            w * compute_normalized_tfidf(right).get(term, 0)
            for term, w in compute_normalized_tfidf(left).items()
        )

    texts = [
        " ".join(
            rng.choice(template_terms[:6])[1][n % 8 :]
            + rng.choices(vocabulary, k=n % 9)
        )
        for n in range(200)
    ]
    files = make_df(
        spark, FILES_SCHEMA, [(str(n), text) for n, text in enumerate(texts)]
    )
    result = scan_licenses(files, templates).collect()
    assert 40 < sum(row.license is None for row in result) < 160
    for row in result:
        score, name = max(
            (cosine_similarity(row.text.split(), terms), name)
            for name, terms in template_terms
        )
        expected = (name, pytest.approx(score)) if score >= 0.7 else (None, None)
        assert (row.license, row.license_score) == expected


def test_edge_case_rows(spark):
    long_text = f"{generate_random_text(random.Random(16), 300_000)}\nISC License"
    rows = [(None, "MIT License"), (None, "x"), ("", "x"), ("n", None), ("e", "")]
    rows += [
        ("COPYING", "MIT License"),
        *[("LICENSE", "MIT License")] * 2,
        ("d/LICENSE", None),
    ]
    rows += [("twice", "ISC License"), ("twice", "x"), ("long", long_text)]
    result = scan_licenses(
        with_conflicting_columns(make_df(spark, FILES_SCHEMA, rows))
    ).collect()
    assert bag(get_license_results(result)) == bag(
        [
            (None, "MIT", "header", None),
            (None, None, None, None),
            *[
                (path, "MIT", "inherited", "COPYING")
                for path in ("", "n", "e", "twice")
            ],
            *[(path, "ISC", "header", path) for path in ("long", "twice")],
            *[
                (path, "MIT", "license_file", path)
                for path in ("COPYING", "LICENSE", "LICENSE")
            ],
            ("d/LICENSE", "NOASSERTION", "license_file", "d/LICENSE"),
        ]
    )
    assert_columns_preserved(result, "license")


def test_empty_input(spark):
    assert scan_licenses(make_df(spark, FILES_SCHEMA, [])).collect() == []
