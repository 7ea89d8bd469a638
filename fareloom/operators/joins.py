"""Equi-joins structured so that adaptive query execution (AQE) can split skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.columns import comma_separated

_FILTER_WORDS = 2**19


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``lookup`` on ``keys`` and ``where``.

    AQE splits a skewed partition only if both sides read directly from a shuffle and nothing
    downstream relies on the join's partitioning. Joining to an aggregate on the same keys breaks
    the first condition, and aggregating after the join breaks the second. Adding the keys' hash as
    a join key gives the join its own shuffles, so both conditions always hold. No hints are used,
    so Spark can still broadcast a side that is small enough.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(lookup.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    aliases = {key: f"_table_{key}" for key in keys}
    same_hash = (
        f"hash({comma_separated(aliases)}) = hash({comma_separated(aliases.values())})"
    )
    conditions = [
        same_hash,
        *(f"{key} = {alias}" for key, alias in aliases.items()),
        f"({where})",
    ]
    joined = rows.join(
        lookup.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def bloom_prefilter(rows: DataFrame, build_side: DataFrame, *keys: str) -> DataFrame:
    """Before a join, drop most ``rows`` whose ``keys`` aren't in ``build_side``; keep all matches.

    Only a Bloom filter of at most ``_FILTER_WORDS`` rows is broadcast. A very large key set
    saturates the filter, so more false positives reach the join.
    """
    key_hash = F.xxhash64(*keys)
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(_FILTER_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom = build_side.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    is_set = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return rows.join(F.broadcast(bloom), is_set, "left_semi")


def range_bloom_prefilter(
    rows: DataFrame, build_side: DataFrame, key: str
) -> DataFrame:
    """Apply ``bloom_prefilter`` on an integer ``key``, with a min/max filter for file skipping."""
    min_key, max_key = build_side.selectExpr(
        f"nvl(min({key}), 1)", f"nvl(max({key}), 0)"
    ).first()
    return bloom_prefilter(
        rows.filter(f"{key} >= {min_key} AND {key} <= {max_key}"), build_side, key
    )
