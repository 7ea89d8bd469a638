"""Operators that tune the physical plan without changing results."""

from pyspark.sql import DataFrame

from fareloom.functions.columns import comma_separated

_COPIES_PER_CHUNK = 10_000


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Streaming inputs and scans with more partitions than cores are returned unchanged.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.isStreaming or scan.rdd.getNumPartitions() > num_cores:
        return scan
    return scan.repartition(num_cores, scan.columns[0])


def with_pushdown_barrier(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive ``columns`` in a way that stops downstream filters from recomputing them.

    Predicate pushdown inlines projected expressions into the filter. Spark can't do that through
    a generator, so the columns are produced by a single-row generator.
    """
    fields = comma_separated(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def repeated(rows: DataFrame, copies: str, deal_out: bool = True) -> DataFrame:
    """Repeat each row ``copies`` times (must be >= 1), numbering the copies from 1 in ``_copy``.

    This is the inverse of a group-by count. Copies are exploded in chunks, so their number is not
    limited by array size. With ``deal_out``, the chunks are repartitioned across tasks.
    """
    chunks = rows.selectExpr(
        "*", f"explode(sequence(1L, {copies}, {_COPIES_PER_CHUNK})) AS _lot"
    )
    chunk_end = f"least(_lot + {_COPIES_PER_CHUNK - 1}, {copies})"
    return (chunks.repartition(*chunks.columns) if deal_out else chunks).selectExpr(
        *rows.columns, f"explode(sequence(_lot, {chunk_end})) AS _copy"
    )
