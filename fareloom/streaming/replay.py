"""Replay stored sources through a streaming job to rebuild its tables or test restart recovery."""

from functools import partial

from pyspark.sql import DataFrame

from fareloom.concurrency import run_concurrently
from fareloom.functions.times import time_bucket
from fareloom.scratch import new_scratch_folder
from fareloom.sources.reader import FolderSources, Sources
from fareloom.sources.tables import SourceTable
from fareloom.streaming.jobs import StreamJob
from fareloom.streaming.sink import WarehouseSink
from fareloom.warehouse.derived import Fleet
from fareloom.warehouse.store import Warehouse


def replay(
    job: StreamJob, sources: Sources, warehouse: Warehouse, deliveries: int = 2
) -> None:
    """Replay all of the job's source rows in ``deliveries`` batches, restarting it for each one.

    Rows are assigned to batches by hash, so they arrive out of order. For an ``ordered`` job they
    are split into equal time slices instead, which may not align with day boundaries.
    """
    staging = FolderSources(sources.spark, new_scratch_folder(sources.spark, "inbox"))
    fleet = Fleet(sources)

    def stage_batch(table: SourceTable, batch_index: int) -> None:
        df = sources.raw(table)
        bucket_expr = (
            _time_slice_expr(df, table.time, deliveries)
            if job.ordered
            else "xxhash64(*)"
        )
        batch = df.filter(f"pmod({bucket_expr}, {deliveries}) = {batch_index}")
        batch.write.mode("append").parquet(staging.path(table))

    for batch_index in range(deliveries):
        run_concurrently(
            sources.spark,
            *(partial(stage_batch, table, batch_index) for table in job.streamed),
        )
        job.start(WarehouseSink(warehouse), staging, fleet).awaitTermination()


def _time_slice_expr(df: DataFrame, time_col: str, num_slices: int) -> str:
    """Return SQL for a row's slice index, splitting the range of ``time_col`` into equal slices."""
    seconds_expr = time_bucket(time_col, 1)
    min_s, max_s = df.selectExpr(
        f"nvl(min({seconds_expr}), 0)", f"nvl(max({seconds_expr}), 0)"
    ).first()
    return f"nvl(({seconds_expr} - {min_s}) * {num_slices} DIV {max_s - min_s + 1}, 0)"
