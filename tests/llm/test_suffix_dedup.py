import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm import sorted_runs, suffix_dedup
from fareloom.llm.queries import read_table, repeated_passages
from fareloom.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import bag, get_sample_folder


def brute_force_suffix_dedup(
    rows: list[tuple[int, str]], length: int
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        content = text.encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(content[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
    return results


def collect_dedup_results(df) -> dict[int, tuple[list, bytes]]:
    rows = df.collect()
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    }


def test_sample_matches_brute_force(spark):
    folder = get_sample_folder("sf0.01")
    rows = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert bag(repeated_passages(spark, folder)) == bag(
        (
            n,
            sizes[n],
            sizes[n] - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for n, (spans, retained_bytes) in brute_force_suffix_dedup(rows, 100).items()
    )


@pytest.mark.parametrize("length", [1, 12, 100, 400])
@pytest.mark.parametrize("cramped", [False, True])
def test_pathological_texts_match_brute_force(spark, monkeypatch, length, cramped):
    if cramped:
        monkeypatch.setattr(suffix_dedup, "_SLAB_WINDOWS", 150)
        monkeypatch.setattr(suffix_dedup, "_RUN_SUFFIXES", 70)
        monkeypatch.setattr(suffix_dedup, "_SEED_SUFFIXES", 3)
    rng = random.Random(length)
    base = generate_random_text(rng, 300)
    passage = generate_random_text(rng, 90)
    texts = [
        *(apply_random_edits(rng, base, edits) for edits in (0, 0, 1, 3, 10, 30)),
        *(
            f"{generate_random_text(rng, 3)}{passage[: length + n]}{generate_random_text(rng, 3)}"
            for n in range(-8, 8)
        ),
        *("".join(rng.choices("ab", k=900)) for _ in range(3)),
        *(
            "a" * 700,
            "\0" * 300 + "x" + "\0" * 500,
            "abc" * 200,
            "é" * 250,
            passage * 3,
        ),
        *(base[:150], base[150:300], ""),
    ]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    assert collect_dedup_results(
        remove_duplicate_substrings(documents(spark, rows), length)
    ) == brute_force_suffix_dedup(rows, length)


def test_edge_case_rows(spark):
    rng = random.Random(7)
    long_text, text, other_text = (
        generate_random_text(rng, num_words, "abcdefgh")
        for num_words in (200_000, 40, 40)
    )
    rows = [(None, text), (1, None), (2, ""), (3, text), (3, text), (3, other_text)]
    rows += [(4, long_text), (5, f"<{long_text}>")]
    result = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert bag((row.doc_id, bytes(row.kept).decode()) for row in result) == bag(
        [(None, ""), (1, ""), *rows[2:7], (5, "<>")]
    )
    assert_columns_preserved(result, "kept")


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(
    lambda prefix: bytes([*prefix, 1])
)


@settings(max_examples=300)
@given(st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=12), max_size=7))
def test_front_coded_runs_merge_in_order_with_correct_lcp_lengths(batches):
    runs = []
    for batch_idx, strings in enumerate(batches):
        positions = np.array([(batch_idx, -n) for n in range(len(strings))])
        order, lcp = sorted_runs.sort_strings(strings, positions)
        encoded = sorted_runs.encode([strings[n] for n in order], lcp, positions[order])
        runs.append(sorted_runs.decode(*encoded))
    merged = list(sorted_runs.merge(runs))

    expected = sorted(string for strings in batches for string in strings)
    assert [string for _, string, _ in merged] == expected
    assert [batches[batch_idx][-n] for _, _, (batch_idx, n) in merged] == expected
    expected_lcps = [
        len(commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert [lcp for lcp, _, _ in merged] == expected_lcps
