"""Licence detection by sparse TF-IDF cosine similarity and directory inheritance.

Uses DataFrame operations only. A notice can appear anywhere, so every line, sentence and paragraph
of every file is a candidate *passage*, as is the full text of a licence file. Wherever the text
shares a bigram with a notice, a *window* of that notice's length is also scored, which excludes the
surrounding text. A term's weight is the square root of its count multiplied by its IDF across the
templates. Out-of-vocabulary terms have the highest IDF and only increase a passage's norm, so a
licence name mentioned in ordinary prose doesn't match.
"""

import json
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.columns import exprs
from fareloom.llm.frames import TEXT_EXPR, create_literal_df, stored, unpack_doc
from fareloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from fareloom.operators.joins import skew_join
from fareloom.operators.layout import with_pushdown_barrier

# Assigned to a licence file that matches no template, and inherited by its directory.
UNRECOGNISED = "NOASSERTION"

# English function words and years, which don't help identify a licence.
_STOP_WORDS = (
    *"a an and any are as at be by for from in is it".split(),
    *"not of on or that the this to was with".split(),
    *map(str, range(1970, 2070)),
)
# A word or version number, delimited by ASCII, Latin-1 or general punctuation. Java uses a lookup
# table for Latin-1 characters listed individually, which is much faster than testing ranges.
_LATIN_1 = (
    string.ascii_lowercase + string.digits + "".join(map(chr, range(0xC0, 0x100)))
)
_BEYOND_LATIN_1 = "\u0100-\u1fff\u2070-\U0010ffff"
_TERM_PATTERN = rf"(?:[{_LATIN_1}]+|[{_BEYOND_LATIN_1}]+)++(?:\.[0-9]+)?"
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)(-[^.]*)?(\\.(txt|md|rst|lesser|lib))?$"
)
# A line containing only comment markers ends a paragraph.
_PARAGRAPH_END_PATTERN = r"\\n[ \\t\\r#*/;%!-]*\\n"
# Pipes act as sentence delimiters in one-line banners.
_SENTENCE_END_PATTERN = r"[.!?|]\s"
# Templates with sentence punctuation are notices. The rest are licence titles.
_NOTICE_PATTERN = r"[.:;](\s|$)"
_FILE_KEY = ["path_hash", "text_hash"]
_ROUNDING_MARGIN = 1e-6

Prefilter = Callable[[Column], Column]


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.7,
) -> DataFrame:
    """Annotate each row of ``path`` and ``text`` with its ``license`` and the licence's origin.

    ``license_origin`` is ``license_file`` or ``header`` for a match in the file itself, or
    ``inherited`` if it comes from the nearest enclosing directory with a licence file. Otherwise
    all result columns are null. ``license_path`` is the file that matched, and ``license_score``
    is the cosine similarity. The match with the highest matching weight is selected, with ties
    broken by lowest identifier, then path. An unmatched licence file yields ``NOASSERTION``, which
    blocks inheritance from parent directories.

    Paths are split on slashes, ignoring empty and ``.`` segments. A file with a null path can only
    match by header, and one with null or empty text can only inherit. Rows are evaluated
    independently, even with duplicate paths. Long texts, extra columns and empty tables follow the
    package conventions.
    """
    path_segments_sql = "filter(split(doc.path, '/'), step -> step NOT IN ('', '.'))"
    files = (
        files.selectExpr("struct(*) AS doc")
        .selectExpr("doc", f"{path_segments_sql} AS steps")
        .selectExpr(
            "doc",
            "xxhash64(doc.path) AS path_hash",
            f"xxhash64({TEXT_EXPR}) AS text_hash",
            "slice(steps, 1, greatest(size(steps) - 1, 0)) AS directory",
            f"nvl(try_element_at(steps, -1) RLIKE '{_LICENSE_FILE_PATTERN}', false) AS is_license_file",
        )
    )
    could_match = _screen(templates, min_cosine)
    passages = _extract_passages(files, could_match).union(
        _extract_notice_windows(files, templates, could_match)
    )
    matches = stored(_find_best_matches(passages, templates, min_cosine))
    inherited = stored(_resolve_inherited_licenses(files, matches))

    unrecognised_sql = _build_match_struct(f"'{UNRECOGNISED}'", "0D", "0D", "doc.path")
    match_sql = f"coalesce(own, IF(is_license_file, {unrecognised_sql}, above))"
    # Use a single projection after the joins so that columns the caller drops aren't shuffled.
    return unpack_doc(
        skew_join(skew_join(files, matches, _FILE_KEY), inherited, ["directory"]),
        license=f"{match_sql}.license",
        license_origin="""CASE WHEN is_license_file THEN 'license_file'
                               WHEN own IS NOT NULL THEN 'header'
                               WHEN above IS NOT NULL THEN 'inherited' END""",
        license_path=f"{match_sql}.path",
        license_score=f"{match_sql}.score",
    )


def _build_match_struct(
    license_id: str, match_weight: str, score: str, path: str
) -> str:
    """Build SQL for a match struct whose ascending sort order puts the best match first."""
    tier_sql = f"array_position(array('{ALL_RIGHTS_RESERVED}', '{UNRECOGNISED}'), {license_id})"
    return f"""struct({tier_sql} AS tier, -{match_weight} AS doubt, {license_id} AS license,
        {path} AS path, -{score} AS distance, {score} AS score)"""


def _screen(templates: Mapping[str, Sequence[str]], min_cosine: float) -> Prefilter:
    """Build a prefilter that rejects a word array only if no passage within it can match.

    The squared cosine is bounded by the share of the template's squared weights covered by the
    passage's terms. The terms' maximum squared weights across templates must therefore sum to at
    least the squared threshold.
    """
    vocabulary, _ = _compute_template_weights(templates)
    max_sq_weights = {
        term: max(weight**2 for *_, weight in postings)
        for term, _, postings in vocabulary
    }
    weight_lookup = _json_literal(max_sq_weights, "map<string, double>")

    def could_match(words: Column) -> Column:
        known_terms = F.array_distinct(
            F.filter(words, lambda word: word.isin(*max_sq_weights))
        )
        upper_bound = F.aggregate(
            known_terms, F.lit(0.0), lambda acc, term: acc + weight_lookup[term]
        )
        return upper_bound > max(min_cosine - _ROUNDING_MARGIN, 0) ** 2

    return could_match


def _extract_passages(files: DataFrame, could_match: Prefilter) -> DataFrame:
    """Tokenise every line, sentence, paragraph and licence file that could match a template."""
    paragraphs_sql = f"split(lower({TEXT_EXPR}), '{_PARAGRAPH_END_PATTERN}')"
    full_text_sql = (
        f"IF(is_license_file, array(replace(lower({TEXT_EXPR}), '\\n', ' ')), array())"
    )
    blocks = files.selectExpr(
        *_FILE_KEY,
        "doc.path",
        f"explode(concat({paragraphs_sql}, {full_text_sql})) AS block",
    ).withColumn("by_line", F.transform(F.split("block", "\n"), _extract_words))
    # Skip single-word sentences, which are abbreviations or citation fragments.
    sentences_sql = "IF(size(by_sentence) > 1, filter(by_sentence, words -> size(words) > 1), array())"
    lines_sql = "IF(size(lines) > 1, array_append(lines, flatten(lines)), lines)"
    return (
        with_pushdown_barrier(blocks, lines="by_line")
        .filter(could_match(F.flatten("lines")))
        .withColumn(
            "by_sentence",
            F.transform(F.split("block", _SENTENCE_END_PATTERN), _extract_words),
        )
        .selectExpr(
            *_FILE_KEY,
            "path",
            f"explode(concat({lines_sql}, {sentences_sql})) AS words",
        )
    )


def _extract_notice_windows(
    files: DataFrame, templates: Mapping[str, Sequence[str]], could_match: Prefilter
) -> DataFrame:
    """Extract notice-length term windows, aligned on bigrams shared by the text and the notice.

    Windows can span lines and paragraphs. Many notices differ mainly in the licence name, so a
    window must contain every name term in its notice. Ordinary prose also mentions licence names,
    so the window must contain at least one of the notice's other terms too, if it has any.
    """
    notices = _tokenise_notices(templates)
    # Encode each span as start * len(notices) + notice_id, as only numbers deduplicate quickly.
    bigram_offsets = defaultdict(list)
    for notice_id, (terms, _) in enumerate(notices):
        for offset, bigram in enumerate(pairwise(terms)):
            bigram_offsets[" ".join(bigram)].append(notice_id - offset * len(notices))
    leading_terms = sorted({term for terms, _ in notices for term in terms[:-1]})
    offset_lookup = _json_literal(bigram_offsets, "map<string, array<long>>")
    lengths = _json_literal([len(terms) for terms, _ in notices], "array<int>")
    terms_schema = "array<array<string>>"
    name_terms = _json_literal([sorted(name) for _, name in notices], terms_schema)
    context_terms = _json_literal(
        [sorted(set(terms) - name or name) for terms, name in notices], terms_schema
    )

    def find_spans(term: Column, position: Column) -> Column:
        bigram = F.when(
            term.isin(leading_terms),
            F.concat_ws(" ", term, F.get("terms", position + 1)),
        )
        # Map lookups are linear scans, so filter out most bigrams with hash set lookups first.
        offsets = F.when(bigram.isin(*bigram_offsets), offset_lookup[bigram])
        return F.transform(
            offsets, lambda offset: position.cast("long") * len(notices) + offset
        )

    def extract_window(span: Column) -> Column:
        notice_id = F.pmod(span, len(notices)).cast("int")
        start = F.greatest(F.floor(span / len(notices)), F.lit(0)).cast("int")
        window_terms = F.slice("terms", start + 1, lengths[notice_id])
        has_name = F.size(F.array_except(name_terms[notice_id], window_terms)) == 0
        return F.when(
            has_name & F.arrays_overlap(context_terms[notice_id], window_terms),
            window_terms,
        )

    words = _extract_words(F.expr(f"lower({TEXT_EXPR})")).alias("found")
    tokenised = with_pushdown_barrier(
        files.select(*_FILE_KEY, "doc.path", words), all_words="found"
    )
    candidates = tokenised.filter(could_match(F.col("all_words")))
    content_words = F.filter("all_words", lambda word: ~word.isin(*_STOP_WORDS))
    texts = with_pushdown_barrier(
        candidates.select(*_FILE_KEY, "path", content_words.alias("found")),
        terms="found",
    )
    spans = F.array_distinct(
        F.flatten(F.array_compact(F.transform("terms", find_spans)))
    )
    windows = F.array_compact(F.transform(spans, extract_window))
    return texts.select(*_FILE_KEY, "path", F.explode(windows).alias("words"))


def _tokenise_notices(
    templates: Mapping[str, Sequence[str]],
) -> list[tuple[list[str], set[str]]]:
    """Return each notice's terms and the subset found in its licence ID or shortest template."""
    name_terms = {
        license_id: set(
            _extract_terms(f"{license_id} {min(texts, key=len, default='')}")
        )
        for license_id, texts in templates.items()
    }
    return [
        (
            _extract_terms(text),
            name_terms[license_id].intersection(_extract_terms(text)),
        )
        for license_id, text in _list_license_texts(templates)
        if re.search(_NOTICE_PATTERN, text)
    ]


def _json_literal(value: list | dict, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)


def _extract_terms(text: str) -> list[str]:
    return [
        word
        for word in re.findall(_TERM_PATTERN, text.lower())
        if word not in _STOP_WORDS
    ]


def _list_license_texts(
    templates: Mapping[str, Sequence[str]],
) -> list[tuple[str, str]]:
    """Return ``(license_id, text)`` pairs for each licence's templates and SPDX tag."""
    return [
        (license_id, text)
        for license_id, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {license_id}")
    ]


def _compute_template_weights(
    templates: Mapping[str, Sequence[str]],
) -> tuple[list[tuple], float]:
    """Return each term's IDF and per-template weights, plus the IDF for out-of-vocabulary terms."""
    vectors = [
        (license_id, Counter(_extract_terms(text)))
        for license_id, text in _list_license_texts(templates)
    ]
    doc_frequency = Counter(term for _, terms in vectors for term in terms)
    idf = {
        term: 1 + math.log((1 + len(vectors)) / (1 + n))
        for term, n in doc_frequency.items()
    }
    postings = {term: [] for term in idf}
    for template_id, (license_id, terms) in enumerate(vectors):
        norm = math.sqrt(sum(count * idf[term] ** 2 for term, count in terms.items()))
        for term, count in terms.items():
            postings[term].append(
                (template_id, license_id, math.sqrt(count) * idf[term] / norm)
            )
    return [(term, idf[term], postings[term]) for term in idf], 1 + math.log(
        1 + len(vectors)
    )


def _find_best_matches(
    passages: DataFrame, templates: Mapping[str, Sequence[str]], min_cosine: float
) -> DataFrame:
    """Return each file's best match as ``own``, if any passage scores at least ``min_cosine``."""
    vocabulary, unknown_idf = _compute_template_weights(templates)
    posting_schema = "struct<template: int, license: string, weight: double>"
    schema = f"term string, idf double, postings array<{posting_schema}>"
    inverted_index = create_literal_df(passages.sparkSession, vocabulary, schema)
    terms = F.filter("words", lambda word: ~word.isin(*_STOP_WORDS))
    known_terms = F.filter(
        "terms", lambda term: term.isin(*(entry[0] for entry in vocabulary))
    )
    passage_terms = with_pushdown_barrier(
        passages.withColumn("terms", terms).withColumn("found", known_terms),
        known="sort_array(found)",
        unknown_cnt="size(terms) - size(found)",
    )
    # Unknown terms have the highest IDF, so the fraction of known terms bounds the squared cosine.
    candidates = passage_terms.filter(
        f"size(known) >= greatest({min_cosine**2}D * (size(known) + unknown_cnt), 1)"
    ).selectExpr(
        *_FILE_KEY, "path", "known", "unknown_cnt", "xxhash64(known, unknown_cnt) bag"
    )
    candidates = stored(candidates)

    # Deduplicate by bag of words so that a notice repeated across files is scored once.
    bags = candidates.dropDuplicates(["bag"]).selectExpr(
        "bag", "unknown_cnt", "explode(known)"
    )
    term_counts = bags.groupBy(*exprs("bag", "unknown_cnt", "col AS term")).count()
    weighted_terms = term_counts.join(F.broadcast(inverted_index), "term")
    norm_sql = f"sqrt(sum(count * idf * idf) OVER (PARTITION BY bag) + unknown_cnt * {unknown_idf**2}D)"
    best_by_bag = (
        weighted_terms.selectExpr("*", f"{norm_sql} AS norm")
        .selectExpr(
            "bag", "norm", "sqrt(count) * idf AS own_weight", "inline(postings)"
        )
        .groupBy("bag", "template", "license")
        .agg(*exprs("sum(own_weight * weight) AS product", "max(norm) AS norm"))
        .selectExpr(
            "*", "round(product / norm, 9) AS score", "round(product, 9) AS evidence"
        )
        .filter(f"score >= {min_cosine}D")
        .groupBy("bag")
        .agg(*exprs("min((-score AS distance, license, score, evidence)) AS best"))
    )
    match_sql = _build_match_struct(
        "best.license", "best.evidence", "best.score", "path"
    )
    return (
        skew_join(
            candidates.select(*_FILE_KEY, "path", "bag"), best_by_bag, ["bag"], "inner"
        )
        .groupBy(*_FILE_KEY)
        .agg(*exprs(f"min({match_sql}) AS own"))
    )


def _resolve_inherited_licenses(files: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the match of the nearest licence file in or above each ``directory``, as ``above``."""
    unrecognised_sql = _build_match_struct(f"'{UNRECOGNISED}'", "0D", "0D", "path")
    license_files = files.filter("is_license_file").select(
        *_FILE_KEY, "doc.path", "directory"
    )
    directory_licenses = (
        skew_join(license_files, matches, _FILE_KEY)
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(*exprs(f"min(nvl(own, {unrecognised_sql})) AS verdict"))
    )
    ancestors = (
        files.select("directory")
        .dropna()
        .distinct()
        .selectExpr("directory", "explode(sequence(0, size(directory))) AS depth")
        .selectExpr("*", "slice(directory, 1, depth) AS ancestor")
    )
    return (
        skew_join(ancestors, directory_licenses, ["ancestor"], "inner")
        .groupBy("directory")
        .agg(*exprs("max_by(verdict, depth) AS above"))
    )
