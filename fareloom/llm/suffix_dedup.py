"""Substring deduplication using a distributed, LCP-aware merge sort of suffixes.

Each task sorts its suffixes into runs, range-partitions the runs by broadcast splitters and
shuffles the front-coded segments. Each range is merged with a loser tree, which leaves duplicates
adjacent.

Sorting every suffix would shuffle about 100x the corpus size, so the first sort is sparse. Each
*window* of ``min_bytes`` has an *anchor*: the start of its *seed* (minimizer), the short substring
with the smallest hash. Equal windows have the same anchor, so only suffixes at anchors are sorted.
Each suffix is truncated at the end of its last window, and the bytes from the start of its first
window to the anchor are appended. Suffixes that share a seed sort together, and their windows are
compared exactly.

Very frequent seeds and seeds at a range boundary are deferred to a second, dense sort of all the
suffixes in their windows, which spreads them across all ranges. Both paths give exact results.
"""

import math
import random
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs
from fareloom.llm import sorted_runs
from fareloom.llm.frames import (
    DOC_KEY,
    TEXT_BYTES_EXPR,
    keyed,
    map_partitions,
    get_shuffle_partitions,
    stored,
    unpack_doc,
)
from fareloom.llm.hashing import hash_ngrams, find_run_starts, sliding_argmin
from fareloom.llm.spans import merge_spans
from fareloom.operators.joins import skew_join

# A byte position packs the document checksum into the high bits and the offset into these low bits.
_OFFSET_BITS = 31
# Trailing byte of a sort key, indexed by the number of bytes before the anchor. Never zero.
_TAGS = [bytes([n]) for n in range(1, 256)]
# Per-task memory limits: windows per chunk, and suffixes per run, range and seed.
_SLAB_WINDOWS = 2**16
_RUN_SUFFIXES = 250_000
_SUFFIXES_PER_RANGE = 400_000
_SEED_SUFFIXES = 10_000
# Splitters come from a sample, whose size bounds the data collected and broadcast.
_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 1_000_000

# A match is a duplicate span or, if text is not null, a passage deferred to the dense sort.
_MATCH_SCHEMA = "doc_key long, start long, stop long, text binary"
_RUN_SCHEMA = (
    "part int, numbers binary, tails binary, doc_key long, start long, stop long"
)


@dataclass(frozen=True)
class _SuffixSampling:
    """Selects the suffixes to sort. All are selected when ``seed`` equals ``window``."""

    window: int
    seed: int

    @property
    def density(self) -> float:
        return 2 / (self.window - self.seed + 2)

    def suffixes(self, text: bytes) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """Yield the anchors' sort keys and first-window offsets, one chunk of text at a time.

        A key concatenates the suffix, the preceding bytes, and a byte holding their count plus one.
        """
        for base in range(0, len(text) - self.window + 1, _SLAB_WINDOWS):
            chunk = text[base : base + _SLAB_WINDOWS + self.window - 1]
            seed_hashes = hash_ngrams(np.frombuffer(chunk, np.uint8), self.seed)
            anchors = sliding_argmin(seed_hashes, self.window - self.seed + 1)
            starts = find_run_starts(anchors)
            stops = [*(starts[1:] + (self.window - 1)).tolist(), len(chunk)]
            spans = zip(starts.tolist(), anchors[starts].tolist(), stops)
            keys = [
                chunk[i:stop] + chunk[start:i] + _TAGS[i - start]
                for start, i, stop in spans
            ]
            yield keys, starts + base


def _decode_sort_key(key: bytes) -> bytes:
    """Reconstruct the original substring from a sort key."""
    return key[-key[-1] : -1] + key[: -key[-1]]


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every substring of length ``min_bytes`` that also starts earlier in the corpus.

    Text is compared as UTF-8 bytes. Substrings never cross documents, overlapping occurrences
    count, and all matching is against the original input. Returns every row with ``removed``, the
    maximal removed spans as byte offsets ``start`` to ``stop``, and ``kept``, the remaining bytes.
    A removal may split a character; use ``make_valid_utf8(string(kept))`` to convert back to text.

    Null, empty and short texts have nothing removed. Identical rows don't count as earlier
    occurrences of each other, so they all get the same result. Null or duplicate ids, extra columns
    and empty tables follow the package conventions.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    docs = keyed(docs)
    texts = docs.selectExpr(
        "doc_key",
        f"shiftleft(checksum, {_OFFSET_BITS}) AS start",
        f"{TEXT_BYTES_EXPR} AS text",
    )
    seed = max(math.ceil(min_bytes / 4), min_bytes - len(_TAGS) + 1)
    sparse_matches = _find_suffix_matches(texts, _SuffixSampling(min_bytes, seed))
    deferred = sparse_matches.filter("text IS NOT NULL").drop("stop")
    dense_matches = _find_suffix_matches(
        deferred.repartition("doc_key", "start"), _SuffixSampling(min_bytes, min_bytes)
    )
    return _remove_spans(
        docs, sparse_matches.filter("text IS NULL").union(dense_matches)
    )


def _find_suffix_matches(passages: DataFrame, sampling: _SuffixSampling) -> DataFrame:
    """Merge-sort the sampled suffixes of ``passages`` and find matches among adjacent suffixes."""
    splitters = _compute_range_bounds(passages, sampling)
    splitters_bc = passages.sparkSession.sparkContext.broadcast(splitters)
    # A retried task must produce the same runs, since some ranges may have read its earlier output.
    sorted_df = passages.sortWithinPartitions("doc_key", "start")
    runs = map_partitions(
        sorted_df, partial(_build_sorted_runs, sampling, splitters_bc), _RUN_SCHEMA
    )
    ranges = runs.repartitionById(len(splitters) + 1, "part")
    matches = stored(
        map_partitions(ranges, partial(_merge_range, sampling), _MATCH_SCHEMA)
    )
    splitters_bc.destroy()
    return matches


def _compute_range_bounds(
    passages: DataFrame, sampling: _SuffixSampling
) -> list[bytes]:
    """Return splitter keys for roughly equal range partitions. They don't affect the result."""
    counts = passages.selectExpr(
        f"greatest(length(text) - {sampling.window - 1}, 0) AS windows"
    )
    window_cnt = counts.selectExpr("nvl(sum(windows), 0)").first()[0]
    if window_cnt == 0:
        return []
    min_ranges = math.ceil(window_cnt * sampling.density / _SUFFIXES_PER_RANGE)
    range_cnt = max(get_shuffle_partitions(passages.sparkSession), min_ranges)
    stride = math.ceil(window_cnt / min(range_cnt * _SAMPLES_PER_RANGE, _MAX_SAMPLES))

    # Sample one key per stride of windows from each passage, with stochastic rounding.
    jitter = f"pmod(xxhash64(doc_key, start), {stride})"
    quotas = passages.selectExpr(
        "text",
        f"(length(text) - {sampling.window - 1} + {jitter}) DIV {stride} AS quota",
        jitter,
    )
    sampled = map_partitions(
        quotas.filter("quota > 0"), partial(_sample_sort_keys, sampling), "key binary"
    )
    keys = sorted(
        sampled.distinct().limit(2 * _MAX_SAMPLES).toArrow()["key"].to_pylist()
    )
    return (
        sorted({keys[len(keys) * i // range_cnt] for i in range(1, range_cnt)})
        if keys
        else []
    )


def _sample_sort_keys(
    sampling: _SuffixSampling, passages: Iterator[tuple]
) -> Iterator[tuple]:
    for text, quota, jitter in passages:
        rng = random.Random(jitter)
        for _ in range(quota):
            start = rng.randrange(max(len(text) - 8 * sampling.window, 0) + 1)
            keys, _ = next(sampling.suffixes(text[start : start + 8 * sampling.window]))
            yield (rng.choice(keys),)


def _build_sorted_runs(
    sampling: _SuffixSampling, splitters: Broadcast, passages: Iterator
) -> Iterator[tuple]:
    keys = []
    doc_keys = array("q")
    positions = array("q")
    for doc_key, base, text in passages:
        for chunk_keys, starts in sampling.suffixes(text):
            keys += chunk_keys
            doc_keys += array("q", [doc_key]) * len(chunk_keys)
            positions.frombytes((starts + base).tobytes())
            if len(keys) >= _RUN_SUFFIXES:
                yield from _sort_and_partition_run(
                    keys, np.column_stack([doc_keys, positions]), splitters.value
                )
                keys = []
                doc_keys = array("q")
                positions = array("q")
    if keys:
        yield from _sort_and_partition_run(
            keys, np.column_stack([doc_keys, positions]), splitters.value
        )


def _sort_and_partition_run(
    keys: list[bytes], positions: np.ndarray, splitters: list[bytes]
) -> Iterator[tuple]:
    """Sort ``keys`` into a run and split it into one segment per range partition.

    Only the first occurrence of each key stays in the run, so duplicates don't skew a partition.
    Later occurrences are known duplicates, so their spans pass through the partitions round-robin.
    """
    order, lcps = sorted_runs.sort_strings(keys, positions)
    positions = positions[order]
    lengths = np.fromiter(map(len, keys), np.int64, len(keys))[order]
    is_dup = lcps == lengths
    is_later = (positions != positions[~is_dup][np.cumsum(~is_dup) - 1]).any(axis=1)

    duplicate_spans = np.column_stack([positions, positions[:, 1] + lengths - 1])[
        is_later
    ]
    for i, span in enumerate(_coalesce_spans(sorted(duplicate_spans.tolist()))):
        yield i % (len(splitters) + 1), None, None, *span

    keys = [keys[i] for i in order[~is_dup].tolist()]
    lcps = lcps[~is_dup]
    positions = positions[~is_dup]
    bounds = [0, *(bisect_left(keys, splitter) for splitter in splitters), len(keys)]
    for partition_id, (low, high) in enumerate(pairwise(bounds)):
        if low < high:
            segment = sorted_runs.encode(
                keys[low:high], lcps[low:high], positions[low:high]
            )
            yield partition_id, *segment, None, None, None


def _coalesce_spans(spans: Iterable[Iterable[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans within each document. The input must be sorted."""
    merged = []
    for doc_key, start, stop in spans:
        if merged and merged[-1][0] == doc_key and merged[-1][2] >= start:
            merged[-1][2] = max(merged[-1][2], stop)
        else:
            merged.append([doc_key, start, stop])
    return merged


def _merge_range(sampling: _SuffixSampling, rows: Iterator[tuple]) -> Iterator[tuple]:
    runs = []
    for _, metadata, tails, *span in rows:
        if metadata is None:
            yield *span, None
        else:
            runs.append(sorted_runs.decode(metadata, tails))
    # In the dense sort the seed is the full key, so it is in one range and at most once per run.
    is_sparse = sampling.seed < sampling.window
    max_size = _SEED_SUFFIXES if is_sparse else len(runs)
    for group, is_complete in _group_by_seed(
        sorted_runs.merge(runs), sampling.seed, max_size
    ):
        if is_complete or not is_sparse:
            yield from ((*span, None) for span in _repeats(group, sampling.window))
        else:
            yield from (
                (*position, None, _decode_sort_key(key)) for _, key, position in group
            )


def _group_by_seed(
    entries: Iterator[sorted_runs.Entry], seed: int, max_size: int
) -> Iterator[tuple[list[sorted_runs.Entry], bool]]:
    """Yield ``(group, is_complete)`` for up to ``max_size`` consecutive entries with the same seed.

    A suffix whose seed is known to be unique has no duplicates and is skipped.
    """
    group, is_complete = [], False
    for entry in entries:
        if entry[0] < seed and group:
            if len(group) > 1 or not is_complete:
                yield group, is_complete
            group, is_complete = [], True
        elif len(group) == max_size:
            yield group, False
            group, is_complete = [], False
        group.append(entry)
    if group:
        yield group, False


def _repeats(group: list[sorted_runs.Entry], window: int) -> Iterator[list[int]]:
    """Yield the spans of windows that also occur in an earlier suffix with the same seed."""
    first_positions = {}
    for _, key, (doc_key, start) in sorted(group, key=itemgetter(2)):
        # Identical input rows have the same position and don't count as duplicates of each other.
        if first_positions.setdefault(key, (doc_key, start)) != (doc_key, start):
            yield [doc_key, start, start + len(key) - 1]
    if len(first_positions) == 1:
        return
    seen = set()
    for key, (doc_key, start) in first_positions.items():
        text = _decode_sort_key(key)
        windows = [text[i : i + window] for i in range(len(text) - window + 1)]
        if not seen.isdisjoint(windows):
            duplicate_starts = [
                i for i, content in enumerate(windows, start) if content in seen
            ]
            # All windows of a suffix contain its seed, so they overlap and form a single span.
            yield [doc_key, duplicate_starts[0], duplicate_starts[-1] + window]
        seen.update(windows)


def _remove_spans(docs: DataFrame, duplicate_spans: DataFrame) -> DataFrame:
    """Merge each document's duplicate spans and remove them from its text."""
    offset_expr = f"CAST({{0}} & {2**_OFFSET_BITS - 1} AS INT) AS {{0}}".format
    group_keys = exprs("doc_key", f"shiftright(start, {_OFFSET_BITS}) AS checksum")
    spans = duplicate_spans.groupBy(*group_keys).agg(
        *exprs(
            f"collect_set(({offset_expr('start')}, {offset_expr('stop')})) AS removed"
        )
    )
    joined = skew_join(docs, merge_spans(spans, "removed"), DOC_KEY).selectExpr(
        "doc", "nvl(removed, array()) AS removed"
    )
    gaps = "array_prepend(removed.stop, 0), array_append(removed.start, length(bytes))"
    segments = f"zip_with({gaps}, (low, high) -> STRING(substring(bytes, low + 1, high - low)))"
    # The outer lambda avoids copying the text for each segment.
    kept_expr = f"transform(array({TEXT_BYTES_EXPR}), bytes -> BINARY(concat_ws('', {segments})))[0]"
    return unpack_doc(joined, removed="removed", kept=kept_expr)
