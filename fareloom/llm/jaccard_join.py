"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

Each shingle flips the bit at its 64-bit hash in a very wide, sparse sketch, so the Hamming distance
between two sketches is at most the size of the sets' symmetric difference. Similar sets differ in
at most ``slack`` shingles. If both sketches are split into the same segments, the pigeonhole
principle guarantees that they agree on one of any ``slack + 1`` segments. A segment's join key is
the XOR of its set bit positions. All documents in a *size band* use the same segmentation; a
document that could match one in the band below is also segmented for that band.

Only the rarest ``slack + 1`` segments of each document are joined (prefix filtering), so
boilerplate generates no candidates. Most documents have that many unique segments and are pruned
without any pairwise comparison. Candidates are filtered by Hamming distance on the folded sketch,
then verified against their words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs, comma_separated
from fareloom.llm import buckets
from fareloom.llm.frames import (
    DOC_KEY,
    NULL_ID_KEY,
    TEXT_BYTES_EXPR,
    keyed,
    map_partitions,
    stored,
    unpack_doc,
)
from fareloom.llm.hashing import hash_ngrams, mixed, find_run_starts, hash_words
from fareloom.llm.parity import as_sketch, fold_hashes, may_reach_threshold
from fareloom.llm.union_find import find
from fareloom.operators.joins import skew_join, bloom_prefilter

_NODE_EXPR = f"struct({comma_separated(DOC_KEY)})"
# Extra segments as a fraction of the slack, so each document has rare segments to choose from.
_EXTRA_SEGMENT_RATIO = 0.25


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle counts
    as a single shingle. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent must be from 1 to 100"
            )

    def links(self, left_text: bytes, right_text: bytes) -> bool:
        left = self._shingles(left_text)
        right = self._shingles(right_text)
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[n:] for n in range(min(self.shingle_words, len(words)))))
        )

    def tokens(self, words: list[bytes]) -> np.ndarray:
        """Return the distinct shingle hashes of a non-empty word list."""
        hashes = np.sort(
            hash_ngrams(hash_words(words), min(self.shingle_words, len(words)))
        )
        return hashes[find_run_starts(hashes)]

    def slack(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of ``size`` and a matching set."""
        return size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> set[int]:
        """Return the size bands of a set and its smallest possible match, as their upper bounds.

        Bands are wider than the size ratio of two matching sets, so no band lies between the two.
        """
        return {self._band(size), self._band(-(-size * self.percent // 100))}

    def _band(self, size: int) -> int:
        upper_bound = 1
        while upper_bound < size:
            upper_bound = (upper_bound + 1) * 100**2 // min(self.percent, 90) ** 2
        return upper_bound


def find_similarity_components(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum id in each row's connected component.

    Matching has no false positives or negatives. Null and empty texts have no shingles and are
    singletons. Duplicate rows get the same result, and a component with only null ids has a null
    id. Shared ids, other columns and empty tables follow the package conventions.
    """
    docs = keyed(docs)
    return unpack_doc(
        skew_join(docs, _run_similarity_join(docs, similarity), DOC_KEY),
        n_shingles="nvl(size, 0)",
        component_id=f"IF(root.doc_key < {NULL_ID_KEY}, root.doc_key, doc.doc_id)",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the rows of the first document in each component from ``find_similarity_components``."""
    docs = keyed(docs)
    duplicates = (
        _run_similarity_join(docs, similarity)
        .filter(f"root != {_NODE_EXPR}")
        .select(*DOC_KEY)
    )
    return unpack_doc(skew_join(docs, stored(duplicates), DOC_KEY, "left_anti"))


def find_similar_pairs(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping to canonical documents.

    A *canonical* document is the first with a given word sequence. The first table has ``doc_id``
    and a smaller ``other_id``, both canonical. The second maps each ``doc_id`` that has words to
    its canonical ``original_id``. The pair count can be quadratic in the size of a near-duplicate
    cluster; computing components never requires all pairs.
    """
    flagged, candidates = _generate_candidates(keyed(docs), similarity)
    members = stored(_select_rarest_segments(candidates))
    sketches = candidates.select("node", "sketch")
    candidate_pairs = buckets.find_candidate_pairs(
        members, sketches, similarity.percent
    )
    as_id = f"nullif({{}}, {NULL_ID_KEY}) AS {{}}".format
    return (
        _filter_by_exact_jaccard(candidate_pairs, candidates, similarity).selectExpr(
            as_id("one.doc_key", "doc_id"), as_id("other.doc_key", "other_id")
        ),
        flagged.filter("is_own_band").selectExpr(
            as_id("doc_key", "doc_id"), as_id("original.doc_key", "original_id")
        ),
    )


def _generate_candidates(
    docs: DataFrame, similarity: ShingleSimilarity
) -> tuple[DataFrame, DataFrame]:
    texts = docs.selectExpr(*DOC_KEY, f"{TEXT_BYTES_EXPR} AS text")
    flagged = stored(_flag_candidates(stored(_count_segments(texts, similarity))))
    candidate_keys = flagged.filter("suspect").select(*DOC_KEY)
    prefiltered = bloom_prefilter(texts, candidate_keys, *DOC_KEY).dropDuplicates(
        list(DOC_KEY)
    )
    return flagged, stored(
        _build_sketches(
            prefiltered.join(candidate_keys, list(DOC_KEY), "left_semi"), similarity
        )
    )


def _run_similarity_join(docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return the shingle set ``size`` and component ``root`` of each document that has words."""
    flagged, candidates = _generate_candidates(docs, similarity)
    forest = buckets.find_components(
        stored(_select_rarest_segments(candidates)),
        verify=lambda pairs: _verify_pairs(pairs, candidates, similarity),
        sketch=lambda nodes: candidates.select("node", "sketch"),
        percent=similarity.percent,
    )
    with_roots = find(flagged.filter("is_own_band"), forest, "original", "root")
    return with_roots.select(*DOC_KEY, "size", "root")


def _compute_segment_keys(
    tokens: np.ndarray, band: int, similarity: ShingleSimilarity
) -> np.ndarray:
    num_segments = int(similarity.slack(band) * (1 + _EXTRA_SEGMENT_RATIO)) + 3
    # Seed each key with its band and index so that only corresponding segments can match.
    keys = mixed(
        mixed(np.arange(band << 32, (band << 32) + num_segments, dtype=np.uint64))
    )
    np.bitwise_xor.at(
        keys, ((tokens >> 32) * num_segments >> 32).view(np.int64), tokens
    )
    return keys.astype(np.int64)


def _count_segments(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Count segments by minimum document id, band and document frequency (``holders``).

    Each sketch's ``header`` is emitted as an extra segment, so the texts are read only once and no
    sketch is materialised. To keep the shuffled rows small, other segments identify their document
    by id only.
    """
    header = (
        "checksum: long, digest: binary, size: long, slack: long, is_own_band: boolean"
    )
    schema = f"doc_key long, band long, header struct<{header}>, keys array<long>"
    return (
        map_partitions(texts, partial(_emit_sketch_segments, similarity), schema)
        .selectExpr("doc_key", "band", "header", "explode(keys) AS key")
        .groupBy("band", "key", "header")
        .agg(*exprs("count(*) AS holders", "min(doc_key) AS doc_key"))
        .groupBy("doc_key", "band", "holders", "header")
        .count()
    )


def _emit_sketch_segments(
    similarity: ShingleSimilarity, texts: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_key, checksum, text in texts:
        if words := text.lower().split():
            tokens = similarity.tokens(words)
            digest = xxhash.xxh3_128_digest(b" ".join(words))
            size = len(tokens)
            for band in similarity.bands(size):
                header = checksum, digest, size, similarity.slack(size), size <= band
                yield doc_key, band, header, np.array([doc_key])
                yield doc_key, band, None, _compute_segment_keys(
                    tokens, band, similarity
                )


def _flag_candidates(segment_counts: DataFrame) -> DataFrame:
    """Map each sketch to ``original``, the first document with the same words, and flag candidates.

    An original is a candidate (``suspect``) unless more than ``slack`` segments are unique to it
    and its duplicates. Documents that share an id are indistinguishable in the segment counts, so
    they remain candidates.
    """
    sketches = segment_counts.filter("header IS NOT NULL").select(
        "doc_key", "band", "holders", "header.*"
    )
    duplicate_groups = sketches.groupBy("digest", "band").agg(
        *exprs(f"min({_NODE_EXPR}) AS original", "sum(holders) AS copy_cnt")
    )
    # A segment's frequency is at least its document's copy count, so only the rarest can be unique.
    rarest = segment_counts.groupBy("doc_key", "band").agg(
        *exprs(
            "min((holders, count)) FILTER (WHERE header IS NULL) AS rarest",
            "count(header) AS doc_cnt",
        )
    )
    can_prune = "doc_cnt = 1 AND rarest.holders = copy_cnt AND rarest.count > slack"
    joined = skew_join(
        skew_join(sketches, duplicate_groups, ["digest", "band"]),
        rarest,
        ["doc_key", "band"],
    )
    return joined.selectExpr(
        *DOC_KEY,
        "size",
        "is_own_band",
        "original",
        f"original = {_NODE_EXPR} AND ({can_prune}) IS NOT TRUE AS suspect",
    )


def _build_sketches(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return each ``node`` with its ``text``, folded ``sketch`` and segment keys per band."""
    schema = """doc_key long, checksum long, text binary, slack long, numbers array<long>,
        bands array<array<long>>"""
    return map_partitions(
        texts, partial(_emit_full_sketches, similarity), schema
    ).selectExpr(
        f"{_NODE_EXPR} AS node",
        "text",
        "slack",
        f"{as_sketch('numbers')} AS sketch",
        "bands",
    )


def _emit_full_sketches(
    similarity: ShingleSimilarity, texts: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_key, checksum, text in texts:
        tokens = similarity.tokens(text.lower().split())
        size = len(tokens)
        bands = [
            _compute_segment_keys(tokens, band, similarity)
            for band in similarity.bands(size)
        ]
        sketch_values = np.append(size, fold_hashes(tokens))
        yield doc_key, checksum, text, similarity.slack(size), sketch_values, bands


def _select_rarest_segments(candidates: DataFrame) -> DataFrame:
    """Return bucket members for the shared segments among each sketch's ``slack + 1`` rarest.

    All sketches use the same global segment order, so matching sketches both select their first
    common segment. The document with the most frequent segments is the most likely original and
    gets the highest weight.
    """
    sketches = candidates.selectExpr(
        "node", "slack", "posexplode(bands) AS (band, keys)"
    )
    segments = sketches.selectExpr("node.*", "slack", "band", "explode(keys) AS bucket")
    partition_clause = f"PARTITION BY {comma_separated(DOC_KEY)}, band"
    # Use a sort-merge join: Spark estimates one row per sketch, but both sides have hundreds.
    counts = segments.groupBy("bucket").count().hint("merge")
    return (
        skew_join(segments, counts, ["bucket"], "inner")
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_clause} ORDER BY count, bucket) AS rarity",
            f"sum(count) OVER ({partition_clause}) AS weight",
        )
        .filter("rarity <= slack + 1 AND count > 1")
        .selectExpr("bucket", f"{_NODE_EXPR} AS node", "weight")
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    with_sketches = buckets.join_pair_attributes(pairs, candidates, "sketch")
    prefiltered = with_sketches.filter(
        may_reach_threshold("one_sketch", "other_sketch", similarity.percent)
    )
    return _filter_by_exact_jaccard(
        prefiltered.select("one", "other"), candidates, similarity
    )


def _filter_by_exact_jaccard(
    pairs: DataFrame, candidates: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    node_type = "struct<doc_key: long, checksum: long>"
    return map_partitions(
        buckets.join_pair_attributes(pairs, candidates, "text"),
        lambda rows: (
            (left, right) for left, right, *texts in rows if similarity.links(*texts)
        ),
        f"one {node_type}, other {node_type}",
    )
