"""Generate consecutive, deterministic surrogate keys without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.columns import comma_separated
from fareloom.operators.running import repartition_by_range
from fareloom.scratch import checkpointed

# monotonically_increasing_id() stores the row index in the low bits, below the partition id.
_ROW_BITS = 33


def get_max_key(rows: DataFrame, column: str) -> int:
    """Return the maximum value of ``column``, or 0 if there is none."""
    return rows.selectExpr(f"coalesce(max({column}), 0)").first()[0]


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    after: int = 0,
    where: str = "true",
) -> DataFrame:
    """Add consecutive row numbers as column ``name``, sorted by ``order``, from ``after + 1``.

    Only rows that satisfy ``where`` are numbered; the rest get null. The result is deterministic
    if ``order`` uniquely identifies the numbered rows.
    """
    return add_row_numbers_by_range(
        repartition_by_range(rows, order), order, name, after, where
    )


def add_row_numbers_by_range(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    after: int = 0,
    where: str = "true",
) -> DataFrame:
    """Like ``add_row_numbers``, for rows that are already range-partitioned by ``order``.

    Each partition numbers its own rows, offset by the row count of the preceding partitions. Rows
    are checkpointed first so that counting and numbering see the same partition boundaries.
    """
    indexed = checkpointed(
        rows.selectExpr("*", f"({where}) IS NOT TRUE AS _skipped")
        .sortWithinPartitions(
            "_skipped", *(F.expr(term).asc_nulls_last() for term in order)
        )
        .selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    partition_id = f"CAST(shiftright(_place, {_ROW_BITS}) AS INT)"
    # Collects at most one row per partition to the driver.
    sizes = dict(
        indexed.filter("NOT _skipped").groupBy(F.expr(partition_id)).count().collect()
    )
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=after + 1
    )
    offset_expr = f"get(array({comma_separated(f'{offset}L' for offset in offsets)}), {partition_id})"
    return indexed.selectExpr(
        *rows.columns,
        f"IF(_skipped, NULL, {offset_expr} + (_place & {2**_ROW_BITS - 1})) AS {name}",
    )
