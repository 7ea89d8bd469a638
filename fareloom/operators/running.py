"""Running aggregates over ordered groups of any size, computed as a parallel prefix scan.

A window partitioned by key sends all of a key's rows to one task. Here each group is first split
into *slices*, contiguous ranges of its sort order, and rows are shuffled once by slice. Only the
per-slice totals are shuffled again, to compute prefix aggregates that are joined back to the rows.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.columns import ascending, comma_separated
from fareloom.functions.times import DAY_S, HOUR_S, time_bucket
from fareloom.scratch import checkpointed

FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_MIN_SLICE_S = 30
# A slice is identified by a struct of its keys and number. The leading hash makes sorting cheap.
_SHUFFLE_KEYS = ["_home_hash", "_home"]

Slicer = Callable[[DataFrame, str], str]


class Measure(NamedTuple):
    """An aggregate that can be computed from partial results.

    ``fold`` aggregates both raw values and partial results. ``merge`` combines two consecutive
    partial results, either of which may be null.
    """

    value: str
    fold: str
    merge: str
    includes_row: bool = True


def total(value: str) -> Measure:
    """Define a running sum through the current row. ``total("1")`` numbers the rows from 1."""
    return Measure(
        value, "sum({})", "coalesce({earlier} + {later}, {earlier}, {later})"
    )


def running_min(value: str) -> Measure:
    """Define a running minimum through the current row."""
    return Measure(value, "min({})", "least({earlier}, {later})")


def latest(value: str) -> Measure:
    """Define a forward fill: the last non-null value through the current row."""
    return Measure(value, "last({}, true)", "coalesce({later}, {earlier})")


def before(measure: Measure) -> Measure:
    """Exclude the current row from ``measure``. The first row of a group gets null."""
    return measure._replace(includes_row=False)


def lag_struct(*columns: str) -> Measure:
    """Define a struct of the previous row's ``columns``. The first row of a group gets null."""
    return before(latest(f"struct({comma_separated(columns)})"))


def time_slices(rows: DataFrame, time: str) -> str:
    """Return a slice expression for rows ordered by ``time``.

    Slices span at most an hour, and less on a large cluster, so even one day of one key spreads
    across the shuffle partitions. The number of slices per key is bounded by its time range.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return time_bucket(time, min(HOUR_S, max(_MIN_SLICE_S, DAY_S // num_partitions)))


def amount_slices(_: DataFrame, amount: str) -> str:
    """Return a slice expression for rows ordered by ``amount``, one slice per currency unit."""
    return f"floor({amount})"


def repartition_by_range(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` into partitions of roughly equal size."""
    return rows.repartitionByRange(*(F.expr(term).asc_nulls_last() for term in order))


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_expr: str | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add a running aggregate column per measure, partitioned by ``keys`` and sorted by ``order``.

    ``order`` lists expressions, all ascending with nulls last. ``slice_expr`` must be
    non-decreasing in that order (see ``time_slices``). If omitted, range partitioning is used,
    which handles any distribution but costs a sampling pass, an extra shuffle and a checkpoint.
    All columns of ``rows`` are shuffled, so select only the required ones first.
    """
    if slice_expr is None:
        partitioned = repartition_by_range(rows, [*keys, *order]).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
        sliced = checkpointed(partitioned)
    else:
        sliced = rows.selectExpr("*", f"{slice_expr} AS _slice")
    partials = _accumulate_within_slices(
        _shuffle_by_slice(sliced, keys), order, measures
    )
    result_exprs = (
        measure.merge.format(
            earlier=f"_carry_{name}",
            later=f"_through_{name}" if measure.includes_row else f"_before_{name}",
        )
        + f" AS {name}"
        for name, measure in measures.items()
    )
    # Never broadcast the prefixes: there can be one per row, regardless of Spark's size estimate.
    with_prefixes = partials.join(
        _compute_slice_prefixes(partials, keys, measures).hint("merge"),
        _SHUFFLE_KEYS,
        "left",
    )
    return with_prefixes.selectExpr(*rows.columns, *result_exprs)


def _shuffle_by_slice(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by slice so that all downstream consumers reuse the same exchange.

    Column pruning would otherwise give each consumer its own shuffle and recompute the input.
    Spark can't prune through a generator, so the rows pass through one after the shuffle.
    """
    value_columns = [name for name in sliced.columns if name not in (*keys, "_slice")]
    slice_key = comma_separated([*keys, "_slice"])
    fields = comma_separated(
        [*(f"_home.{name}" for name in (*keys, "_slice")), *value_columns]
    )
    return (
        sliced.selectExpr(
            f"xxhash64({slice_key}) AS _home_hash",
            f"struct({slice_key}) AS _home",
            *value_columns,
        )
        .repartition(*_SHUFFLE_KEYS)
        .selectExpr(*_SHUFFLE_KEYS, f"inline(array(struct({fields})))")
    )


def _accumulate_within_slices(
    rows: DataFrame, order: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute running aggregates within each slice. The ``_last`` row holds the slice totals."""
    window = (
        f"PARTITION BY {comma_separated(_SHUFFLE_KEYS)} ORDER BY {ascending(order)}"
    )
    columns = [f"lead(false, 1, true) OVER ({window}) AS _last"]
    for name, measure in measures.items():
        agg_expr = measure.fold.format(measure.value)
        columns.append(
            f"{agg_expr} OVER ({window} {FRAME_THROUGH_CURRENT_ROW}) AS _through_{name}"
        )
        if not measure.includes_row:
            columns.append(
                f"{agg_expr} OVER ({window} {FRAME_BEFORE_CURRENT_ROW}) AS _before_{name}"
            )
    return rows.selectExpr("*", *columns)


def _compute_slice_prefixes(
    partials: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """For each slice, aggregate the preceding slices of its key, dropping all-null results."""
    partition_clause = f"PARTITION BY {comma_separated(keys)}" if keys else ""
    window = f"{partition_clause} ORDER BY _slice NULLS LAST {FRAME_BEFORE_CURRENT_ROW}"
    prefix_exprs = (
        f"{measure.fold.format(f'_through_{name}')} OVER ({window}) AS _carry_{name}"
        for name, measure in measures.items()
    )
    return (
        partials.filter("_last")
        .selectExpr(*_SHUFFLE_KEYS, *prefix_exprs)
        .dropna("all", subset=[f"_carry_{name}" for name in measures])
    )
