"""Mix sources by target weight into shards that are each an unbiased sample of the mix.

Each source's documents are concatenated in a seeded order, repeated as needed to reach its target,
and split into *blocks* of equal word count. A tree of multivariate hypergeometric draws distributes
the sources' exact block quotas across shards: each node splits its blocks between its two children
as a global shuffle would. Each shard then takes its own range of each source's permuted blocks and
shuffles their documents locally. No global sort is required.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.columns import exprs
from fareloom.llm.frames import (
    TEXT_EXPR,
    keyed,
    create_literal_df,
    map_partitions,
    get_shuffle_partitions,
    stored,
    unpack_doc,
)
from fareloom.operators.joins import skew_join
from fareloom.operators.running import add_running_aggregates, total

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

_ROW_KEY = ["doc_key", "row_hash"]
# NumPy's hypergeometric sampler needs fewer than a billion items; block size grows to stay in range.
_MAX_BLOCKS = 500_000_000
_BLOCKS_PER_ROW = 2**16


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a mix.

    The mix has ``scale`` times the corpus word count and uses each source at most ``max_repeats``
    times. One row per source is collected to the driver, so exceeding ``max_sources`` is an error.
    """

    scale: float = 1.0
    max_repeats: float = 2.0
    shards: int = 1024
    block_words: int = 2048
    seed: int = 0
    max_sources: int = 100_000

    def __post_init__(self) -> None:
        if min(self.scale, self.max_repeats, self.seed) < 0:
            raise ValueError("scale, max_repeats and seed can't be negative")
        if min(self.shards, self.block_words) < 1:
            raise ValueError("shards and block_words must be positive")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``draws`` has one row per sample, or a zero-word row if a document is unused."""

    docs: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size and target, and sampled words (``taken``)."""
        columns = ["doc_id", "source", "size", "source_size", "target"]
        by_document = self.draws.groupBy(*columns, "ordinal")
        return by_document.agg(
            *exprs("sum(taken) AS taken", "count(shard) AS n_draws")
        ).drop("ordinal")

    def shards(self) -> DataFrame:
        """Return each document sample with its ``shard``, ``position``, ``epoch`` and ``taken``.

        Rows are partitioned by shard and sorted by position. If a source reaches its target partway
        through a document, that sample's text is truncated to the first ``taken`` words.
        """
        draws = self.draws.filter("shard IS NOT NULL").drop("doc_id", "source")
        words_sql = f"split({TEXT_EXPR}, r'(?<=\\S)(?=\\s)')"
        text = F.expr(
            f"IF(taken < size, array_join(slice({words_sql}, 1, INT(taken)), ''), doc.text)"
        )
        order_by = "lot, source_no, ordinal, epoch"
        # The join reuses the deduplication shuffle, so texts are shuffled only twice in total.
        sampled_docs = draws.join(self.docs.dropDuplicates(_ROW_KEY), _ROW_KEY)
        return unpack_doc(
            sampled_docs.withColumn("doc", F.col("doc").withField("text", text)),
            shard="shard",
            position=f"row_number() OVER (PARTITION BY shard ORDER BY {order_by})",
            epoch="epoch",
            taken="taken",
        )


def mix_sources(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix that samples each ``source`` to its target word count, to the nearest word.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that
    receives all sources in code point order, nulls last. Sizes count words delimited by ASCII
    whitespace. The plan depends only on the rows and ``config``, not on input partitioning.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never
    sampled. Unlike elsewhere in the package, duplicate rows and rows with null or duplicate IDs are
    separate documents. Extra columns and empty tables follow the package conventions.
    """
    spark = docs.sparkSession
    metadata_json = F.to_json(
        F.col("doc").withField("text", F.col("doc.text").isNull())
    )
    docs = keyed(docs).withColumn(
        "row_hash", F.xxhash64(F.expr(TEXT_EXPR), metadata_json)
    )
    doc_sizes = stored(
        docs.selectExpr(
            *_ROW_KEY,
            "doc.doc_id",
            "STRING(doc.source) AS source",
            f"BIGINT(regexp_count({TEXT_EXPR}, r'\\S+')) AS size",
            f"xxhash64({config.seed}L, doc_key, checksum) AS lot",
        )
    )

    sizes = _collect_source_sizes(doc_sizes, config.max_sources)
    source_weights = (
        weights(list(sizes))
        if callable(weights)
        else [weights.get(name, 0) for name in sizes]
    )
    targets = allocate_targets(
        list(sizes.values()), source_weights, config.scale, config.max_repeats
    )
    rounded_targets = [
        min(round(t), int(config.max_repeats * s))
        for t, s in zip(targets, sizes.values())
    ]
    block_words = max(config.block_words, math.ceil(sum(rounded_targets) / _MAX_BLOCKS))
    sources = create_literal_df(
        spark,
        list(
            zip(
                range(len(sizes)),
                sizes,
                sizes.values(),
                map(float, targets),
                rounded_targets,
            )
        ),
        "source_no int, name string, source_size long, target double, goal long",
    )

    doc_epochs = _explode_epochs(doc_sizes, sources, block_words)
    blocks = _assign_blocks_to_shards(
        spark, [-(-target // block_words) for target in rounded_targets], config
    )
    draws = skew_join(doc_epochs, blocks, ["source_no", "block"], where="taken > 0")
    return MixPlan(docs, draws.withColumn("taken", F.expr("nvl2(shard, taken, 0)")))


def allocate_targets(
    sizes: Sequence[int], weights: Sequence[float], scale: float, max_repeats: float
) -> list[Fraction]:
    """Allocate target word counts by weight, redistributing the excess from capped sources."""
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight, and none may be negative")
    weights = [Fraction(weight) for weight in weights]
    remaining_words = Fraction(scale) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    active_indices = (i for i, weight in enumerate(weights) if weight > 0)
    for i in sorted(active_indices, key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(
            remaining_words * weights[i] / remaining_weight,
            Fraction(max_repeats) * sizes[i],
        )
        remaining_words -= targets[i]
        remaining_weight -= weights[i]
    return targets


def _collect_source_sizes(doc_sizes: DataFrame, max_sources: int) -> dict[Source, int]:
    by_source = (
        doc_sizes.groupBy("source").sum("size").orderBy(F.asc_nulls_last("source"))
    )
    sizes = dict(by_source.limit(max_sources + 1).collect())
    if len(sizes) > max_sources:
        raise ValueError(f"the documents have more than {max_sources} sources")
    return sizes


def _explode_epochs(
    doc_sizes: DataFrame, sources: DataFrame, block_words: int
) -> DataFrame:
    """Return one row per document and ``epoch`` needed to reach the source's target.

    Every document appears in at least the first epoch. Each row is assigned to the ``block``
    containing its first word.
    """
    slice_bits = (4 * get_shuffle_partitions(doc_sizes.sparkSession)).bit_length()
    doc_offsets = add_running_aggregates(
        doc_sizes,
        ["source"],
        ["lot", "row_hash"],
        f"shiftright(lot, {64 - slice_bits})",
        stop=total("size"),
        ordinal=total("1"),
    )
    last_epoch_sql = (
        "IF(size = 0, 0, greatest(goal - 1 - (stop - size), 0) DIV source_size)"
    )
    return (
        doc_offsets.join(F.broadcast(sources), F.expr("source <=> name"))
        .selectExpr("*", f"explode(sequence(0, INT({last_epoch_sql}))) AS epoch")
        .selectExpr("*", "epoch * source_size + stop - size AS start")
        .selectExpr(
            "* EXCEPT (name, goal, lot, start, stop)",
            "greatest(least(size, goal - start), 0) AS taken",
            f"start DIV {block_words} AS block",
            "xxhash64(lot, ordinal, epoch) AS lot",
        )
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: list[int], config: MixConfig
) -> DataFrame:
    """Assign every source ``block`` to a ``shard``. Each task computes part of the split tree."""
    num_tasks = min(config.shards, get_shuffle_partitions(spark))
    shard_ranges = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        f"id * {config.shards} DIV {num_tasks}",
        f"(id + 1) * {config.shards} DIV {num_tasks}",
    )
    broadcast_quotas = spark.sparkContext.broadcast(np.array(quotas, np.int64))
    assignments = map_partitions(
        shard_ranges,
        partial(_iter_block_assignments, broadcast_quotas, config.shards, config.seed),
        "shard int, source_no int, blocks array<long>",
    )
    # Materialise the result, or Spark estimates its size from the small input and broadcasts it.
    return stored(
        assignments.selectExpr("shard", "source_no", "explode(blocks) AS block")
    )


def split_quotas(
    quotas: np.ndarray, shards: int, seed: int, shard_range: range
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each non-empty shard in ``shard_range`` with its per-source slot offsets and counts.

    Each node's draw is seeded by its position in the tree, so every task computes the same split.
    """
    total_blocks = int(quotas.sum())
    stack = [(0, shards, np.zeros_like(quotas), quotas)]
    while stack:
        low, high, offsets, counts = stack.pop()
        if high <= shard_range.start or shard_range.stop <= low or not counts.any():
            continue
        if high - low == 1:
            yield low, offsets, counts
            continue
        middle = (low + high) // 2
        left_capacity = total_blocks * middle // shards - total_blocks * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        stack += [
            (middle, high, offsets + left_counts, counts - left_counts),
            (low, middle, offsets, left_counts),
        ]


def _get_permutation_params(quota: int, seed: int, source_no: int) -> tuple[int, int]:
    """Return the factor and shift of a seeded affine permutation from a source's slots to blocks."""
    factor, shift = (
        np.random.default_rng([seed, source_no]).integers(quota, size=2).tolist()
    )
    while math.gcd(factor, quota) != 1:
        factor += 1
    return factor, shift


def _iter_block_assignments(
    quotas: Broadcast, shards: int, seed: int, stretches: Iterator
) -> Iterator[tuple]:
    source_quotas = quotas.value.tolist()
    permutations = {
        i: _get_permutation_params(quota, seed, i)
        for i, quota in enumerate(source_quotas)
        if quota
    }
    for low, high in stretches:
        for shard, offsets, counts in split_quotas(
            quotas.value, shards, seed, range(low, high)
        ):
            for source_no in counts.nonzero()[0].tolist():
                factor, shift = permutations[source_no]
                stop = offsets[source_no] + counts[source_no]
                for start in range(offsets[source_no], stop, _BLOCKS_PER_ROW):
                    slots = np.arange(start, min(start + _BLOCKS_PER_ROW, stop))
                    yield shard, source_no, (slots * factor + shift) % source_quotas[
                        source_no
                    ]
