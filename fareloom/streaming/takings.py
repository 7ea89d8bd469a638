"""Hourly card payment totals, finalized by a watermark that advances with each load date.

Spark's built-in watermark depends on micro-batch boundaries and drops late rows. Neither may affect
the totals, so the watermark is stored in a table, one row per day, and late payments are recorded
separately.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareloom.concurrency import run_concurrently
from fareloom.days import collect_distinct_days
from fareloom.functions.columns import exprs
from fareloom.functions.times import hour_start
from fareloom.operators.joins import skew_join
from fareloom.operators.layout import ensure_parallelism
from fareloom.operators.running import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
)
from fareloom.scratch import checkpointed
from fareloom.sources.payments import parse_payments
from fareloom.streaming.files import PAYMENT_LINES
from fareloom.streaming.sink import WarehouseSink
from fareloom.warehouse.facts import ACCEPTED
from fareloom.warehouse.store import Run, Snapshot, Table

HOURLY_TAKINGS = Table(
    "live_hourly_takings",
    """hour_start TIMESTAMP_NTZ, on_time_cnt BIGINT, on_time_amt DECIMAL(18, 2), late_cnt BIGINT,
    late_amt DECIMAL(18, 2)""",
    day="hour_start",
    key=("hour_start",),
)
WATERMARKS = Table("live_takings_watermarks", "load_date DATE, watermark TIMESTAMP_NTZ")
LATE_PAYMENTS = Table("live_late_payments", PAYMENT_LINES.schema)

_METRIC_COLUMNS = ("on_time_cnt", "on_time_amt", "late_cnt", "late_amt")
_HOUR_END = "hour_start + INTERVAL 1 HOUR"


def close_hours(
    sink: WarehouseSink, files: DataFrame, delay_hours: int = 2
) -> StreamingQuery:
    """Maintain hourly totals from payment files streamed in arrival order.

    A load date's watermark is the latest transaction time received by then, minus ``delay_hours``.
    A payment is late if an earlier load date's watermark had reached the end of its hour. Completed
    days are immutable, so a file that arrives after a later day's file takes that later load date.
    """

    def upsert_batch(run: Run, batch: DataFrame) -> None:
        existing_watermarks = run.read(WATERMARKS)
        max_load_date = existing_watermarks.selectExpr("max(load_date)").scalar()
        valid_payments = parse_payments(ensure_parallelism(batch)).filter(ACCEPTED)
        payments = checkpointed(
            valid_payments.withColumn(
                "load_date", F.greatest("load_date", max_load_date)
            )
        )
        watermarks = checkpointed(
            _advance_watermarks(existing_watermarks, payments, delay_hours)
        )
        flagged_payments = (
            skew_join(payments, watermarks, ["load_date"], "inner")
            .selectExpr("*", f"{hour_start('transaction_dt')} AS hour_start")
            .selectExpr("*", f"({_HOUR_END} <= watermark_before) IS TRUE AS late")
        )
        deltas = flagged_payments.selectExpr(
            "hour_start",
            "IF(late, 0, 1)",
            "IF(late, 0, transaction_amt)",
            "IF(late, 1, 0)",
            "IF(late, transaction_amt, 0)",
        )
        affected_hours = deltas.select("hour_start").distinct()
        totals = (
            run.read(
                HOURLY_TAKINGS,
                collect_distinct_days(payments, "transaction_dt"),
                matching=affected_hours,
            )
            .union(deltas)
            .groupBy("hour_start")
            .agg(*exprs(*(f"sum({name}) AS {name}" for name in _METRIC_COLUMNS)))
        )
        run_concurrently(
            run.spark,
            partial(run.upsert, HOURLY_TAKINGS, totals),
            partial(run.append, LATE_PAYMENTS, flagged_payments.filter("late")),
            partial(run.replace, WATERMARKS, watermarks),
        )

    return sink.start("hourly_takings", files, upsert_batch)


def _advance_watermarks(
    watermarks: DataFrame, payments: DataFrame, delay_hours: int
) -> DataFrame:
    """Return the current and previous watermark for each load date with payments."""
    candidates = payments.selectExpr(
        "load_date", f"transaction_dt - INTERVAL {delay_hours} HOURS"
    )
    return (
        watermarks.union(candidates)
        .groupBy("load_date")
        .agg(*exprs("max(watermark) AS own"))
        .selectExpr(
            "load_date",
            f"max(own) OVER (ORDER BY load_date {FRAME_THROUGH_CURRENT_ROW}) AS watermark",
            f"max(own) OVER (ORDER BY load_date {FRAME_BEFORE_CURRENT_ROW}) AS watermark_before",
        )
    )


def hourly_takings(snapshot: Snapshot, input_ended: bool = False) -> DataFrame:
    """Return the hourly totals with the load date whose watermark closed each hour, if any.

    The latest day's watermark is ignored until a later day begins or the input has ended, so the
    on-time metrics of a closed hour never change.
    """
    watermarks = snapshot.read(WATERMARKS)
    if not input_ended:
        watermarks = watermarks.filter(
            F.col("load_date") < watermarks.selectExpr("max(load_date)").scalar()
        )
    final_watermarks = watermarks.selectExpr(
        "collect_list((load_date, watermark))"
    ).scalar()
    closed_on = (
        f"array_min(filter(days, day -> day.watermark >= {_HOUR_END}).load_date)"
    )
    totals = snapshot.read(HOURLY_TAKINGS).withColumn("days", final_watermarks)
    return totals.selectExpr(
        "hour_start", f"{closed_on} AS closed_on", *_METRIC_COLUMNS
    )
