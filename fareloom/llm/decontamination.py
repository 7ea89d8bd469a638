"""Benchmark contamination detection in training documents, using winnowing.

In each *window* of words, the k-gram with the minimum hash is selected as a fingerprint
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Selection depends only on the window, so a
window shared by a document and a benchmark item always yields the same fingerprint in both.
Fingerprints are joined, and each match is extended in both directions until the words differ.

A size-capped Bloom filter of the benchmark's fingerprints removes nearly all non-matching ones
before the join. It can produce false positives, but never false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs
from fareloom.llm.frames import (
    DOC_KEY,
    TEXT_BYTES_EXPR,
    keyed,
    map_partitions,
    stored,
    unpack_doc,
)
from fareloom.llm.hashing import (
    hash_ngrams,
    find_run_starts,
    sliding_argmin,
    hash_words,
)
from fareloom.llm.spans import merge_spans
from fareloom.operators.joins import skew_join
from fareloom.operators.layout import with_pushdown_barrier

# Lower-cases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALISATION_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else 32 for n in range(256)
).lower()

# The words before a fingerprint are stored in reverse order, nearest first.
_FINGERPRINT_SCHEMA = (
    "width int, hash long, gram binary, before array<binary>, after array<binary>"
)
_JOIN_KEY = ["width", "hash", "gram"]
# The Bloom filter uses eight 64-bit words per fingerprint, capped at 32 MB.
_MOST_FILTER_WORDS = 2**22
_BLOOM_WORDS_PER_FINGERPRINT = 8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Flag every word within a match of ``window`` consecutive words from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; a shorter item counts as one window. Words are runs
    of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Returns every row with
    ``n_words``, ``n_hit``, the maximal ``spans`` of matched words from ``start`` to ``stop``, and
    the sorted ``item_ids`` that matched.

    Null and empty texts have no words in either input. Items with a null id still match but aren't
    listed; rows that share an item id are one item with several texts. Duplicate rows, null or
    shared document ids, other columns and empty tables follow the package conventions.
    """
    docs = keyed(docs)
    word_counts, matches = _find_benchmark_matches(docs, benchmark, window)
    return unpack_doc(
        skew_join(docs, word_counts.join(matches, list(DOC_KEY), "left"), DOC_KEY),
        n_words="n_words",
        n_hit="nvl(aggregate(spans, 0L, (sum, span) -> sum + span.stop - span.start), 0)",
        spans="nvl(spans, array())",
        item_ids="nvl(item_ids, array())",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match."""
    docs = keyed(docs)
    _, matches = _find_benchmark_matches(docs, benchmark, window)
    return unpack_doc(skew_join(docs, matches.select(*DOC_KEY), DOC_KEY, "left_anti"))


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` for all documents, and ``spans`` and ``item_ids`` for matched ones."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    item_fingerprints = _build_benchmark_fingerprints(benchmark, window)
    # Collects one row per window width; items shorter than the window add their own widths.
    counts = dict(item_fingerprints.groupBy("width").count().collect())
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, sum(counts.values()))
    )
    scanned = stored(
        map_partitions(
            docs.selectExpr(*DOC_KEY, TEXT_BYTES_EXPR),
            partial(_fingerprint_documents, sorted(counts), bloom),
            f"doc_key long, checksum long, n_words long, position int, {_FINGERPRINT_SCHEMA}",
        )
    )
    word_counts = (
        scanned.filter("position IS NULL").select(*DOC_KEY, "n_words").distinct()
    )
    return word_counts, stored(
        _extend_matches(scanned.filter("position IS NOT NULL"), item_fingerprints)
    )


def _build_benchmark_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    id_type = benchmark.select("item_id").dtypes[0][1]
    items = benchmark.selectExpr("item_id", "CAST(nvl(text, '') AS BINARY)")
    schema = f"item_id {id_type}, {_FINGERPRINT_SCHEMA}"
    return stored(
        map_partitions(items, partial(_fingerprint_items, window), schema).distinct()
    )


def _build_bloom_filter(fingerprints: DataFrame, fingerprint_cnt: int) -> np.ndarray:
    size = min(1 + fingerprint_cnt * _BLOOM_WORDS_PER_FINGERPRINT, _MOST_FILTER_WORDS)
    nonzero_words = (
        fingerprints.groupBy(*exprs(f"pmod(shiftright(hash, 6), {size}) AS word"))
        .agg(*exprs("bit_or(shiftleft(1L, CAST(hash & 63 AS INT))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(size, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _choose_ngram_length(width: int) -> int:
    """Use just over half the window, so n-grams are rare but winnowing still has a choice."""
    return width // 2 + 1


def _winnow(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes. Requires at least ``width`` word hashes."""
    length = _choose_ngram_length(width)
    ngram_hashes = hash_ngrams(hashes, length)
    positions = sliding_argmin(ngram_hashes, width - length + 1)
    positions = positions[find_run_starts(positions)]
    return positions, ngram_hashes[positions].view(np.int64)


def _get_ngram_with_context(
    words: list[bytes], position: int, width: int
) -> tuple[bytes, list, list]:
    """Return a fingerprint's n-gram and the surrounding words that can share a window with it."""
    stop = position + _choose_ngram_length(width)
    before = words[max(stop - width, 0) : position]
    return b" ".join(words[position:stop]), before[::-1], words[stop : position + width]


def _fingerprint_items(window: int, items: Iterator[tuple]) -> Iterator[tuple]:
    for item_id, text in items:
        if words := text.translate(_NORMALISATION_TABLE).split():
            width = min(window, len(words))
            for position, ngram_hash in zip(*_winnow(hash_words(words), width)):
                yield item_id, width, ngram_hash, *_get_ngram_with_context(
                    words, position, width
                )


def _fingerprint_documents(
    widths: list[int], bloom: Broadcast, docs: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield a word-count row per document, and a row per fingerprint passing the Bloom filter."""
    for *key, text in docs:
        words = text.translate(_NORMALISATION_TABLE).split()
        yield *key, len(words), *[None] * 6
        word_hashes = hash_words(words)
        for width in (width for width in widths if width <= len(words)):
            positions, hashes = _winnow(word_hashes, width)
            in_bloom = (
                bloom.value[(hashes >> 6) % len(bloom.value)] >> (hashes & 63)
            ) & 1 == 1
            for position, ngram_hash in zip(
                positions[in_bloom].tolist(), hashes[in_bloom].tolist()
            ):
                yield *key, None, position, width, ngram_hash, *_get_ngram_with_context(
                    words, position, width
                )


def _count_matching_words(side: str) -> str:
    """Build SQL counting consecutive words shared by document and item on one side of a match."""
    equal_flags = f"zip_with({side}, item_{side}, (ours, theirs) -> ours <=> theirs)"
    return f"CAST(array_position(array_append({equal_flags}, false), false) - 1 AS INT)"


def _extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    # Items can share a passage, such as an instruction. Extend it once, then join the ids back.
    item_fingerprints = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    passage_key = [*_JOIN_KEY, "item_before", "item_after"]
    extended = with_pushdown_barrier(
        skew_join(
            doc_fingerprints,
            item_fingerprints.select(*passage_key).distinct(),
            _JOIN_KEY,
            "inner",
        ),
        start=f"position - {_count_matching_words('before')}",
        stop=f"position + size(split(STRING(gram), ' ')) + {_count_matching_words('after')}",
    ).filter("stop - start >= width")
    matches = skew_join(
        extended.select(*DOC_KEY, *passage_key, "start", "stop"),
        item_fingerprints,
        passage_key,
        "inner",
    )
    by_document = matches.groupBy(*DOC_KEY).agg(
        *exprs(
            "collect_set((start, stop)) AS spans",
            "sort_array(collect_set(item_id)) item_ids",
        )
    )
    return merge_spans(by_document, "spans")
