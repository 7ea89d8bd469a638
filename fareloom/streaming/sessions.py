"""Sessionization of each car's actual activity, based on ride events rather than waybills."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fareloom.days import Days
from fareloom.functions.columns import exprs
from fareloom.functions.text import trim_string_columns
from fareloom.functions.times import HOUR_S, time_bucket
from fareloom.operators.running import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
)
from fareloom.scratch import checkpointed
from fareloom.streaming.sink import WarehouseSink
from fareloom.warehouse.store import Run, Table

CAR_SESSIONS = Table(
    "live_car_sessions",
    """car_plate_num STRING, first_dt TIMESTAMP_NTZ, last_dt TIMESTAMP_NTZ, event_cnt BIGINT,
    end_cnt BIGINT""",
    day="last_dt",
    key=("car_plate_num", "first_dt"),
)


def track_sessions(
    sink: WarehouseSink, events: DataFrame, gap_s: int = HOUR_S
) -> StreamingQuery:
    """Sessionize events by plate, starting a new session after a gap of over ``gap_s`` seconds.

    Spark's session windows would either drop late events or re-emit all sessions in every batch,
    so sessions are merged in the table instead. Each batch is pre-aggregated by plate into time
    buckets of ``gap_s`` seconds, which are too short to contain a session gap. This bounds the row
    count by the time range, even for hot keys. Sessions that ended on earlier days aren't read.
    """

    def upsert_batch(run: Run, batch: DataFrame) -> None:
        partial_sessions = batch.groupBy(
            *exprs("car_plate_num", time_bucket("dt", gap_s))
        ).agg(
            *exprs(
                "min(dt) AS first_dt",
                "max(dt) AS last_dt",
                "count(*) AS event_cnt",
                "count_if(event = 'END') AS end_cnt",
            )
        )
        partial_sessions = checkpointed(CAR_SESSIONS.conform(partial_sessions))
        lookback_date = partial_sessions.selectExpr(
            f"to_date(min(first_dt) - INTERVAL {gap_s} SECONDS)"
        ).first()[0]
        plates = partial_sessions.select("car_plate_num").distinct()
        existing = run.read(
            CAR_SESSIONS, Days(first=lookback_date or date.max), matching=plates
        )
        run.upsert(
            CAR_SESSIONS,
            _merge_sessions(existing, partial_sessions, gap_s),
            keep="leads",
        )

    valid_events = (
        trim_string_columns(events)
        .filter("dt IS NOT NULL AND car_plate_num != ''")
        .drop("ride")
    )
    return sink.start("car_sessions", valid_events, upsert_batch)


def _merge_sessions(
    existing: DataFrame, partial_sessions: DataFrame, gap_s: int
) -> DataFrame:
    """Merge ``partial_sessions`` into the ``existing`` sessions and return the changes.

    Rows where ``leads`` is true are new or extended sessions to upsert. The rest are existing
    sessions that were merged into another and should be deleted.
    """
    plate_window = "PARTITION BY car_plate_num ORDER BY first_dt, is_new"
    session_window = "PARTITION BY car_plate_num, session_dt"
    within_gap = f"first_dt <= max(last_dt) OVER ({plate_window} {FRAME_BEFORE_CURRENT_ROW}) + INTERVAL {gap_s} SECONDS"
    session_start = f"max(IF(leads, first_dt, NULL)) OVER ({plate_window} {FRAME_THROUGH_CURRENT_ROW})"
    return (
        existing.selectExpr("*", "false AS is_new")
        .union(partial_sessions.selectExpr("*", "true"))
        .selectExpr("*", f"({within_gap}) IS NOT TRUE AS leads")
        .selectExpr("*", f"{session_start} AS session_dt")
        .selectExpr(
            "car_plate_num",
            "first_dt",
            "leads",
            "is_new",
            f"max(last_dt) OVER ({session_window}) AS last_dt",
            f"sum(event_cnt) OVER ({session_window}) AS event_cnt",
            f"sum(end_cnt) OVER ({session_window}) AS end_cnt",
            f"bool_or(is_new) OVER ({session_window}) AS changed",
        )
        .filter("changed AND (leads OR NOT is_new)")
    )
