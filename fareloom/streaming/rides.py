"""Per-ride state tracking and alerts from the ride event stream.

Ride state is built from ``min`` aggregates, which tolerate duplicate and out-of-order events and
allow partial aggregation before the shuffle. Spark keeps it in the state store and emits only the
updated rides.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareloom.functions.columns import exprs, nulls_last
from fareloom.functions.text import trim_string_columns
from fareloom.functions.times import seconds_between
from fareloom.operators.joins import range_bloom_prefilter
from fareloom.scratch import checkpointed
from fareloom.streaming.sink import WarehouseSink
from fareloom.warehouse.events import (
    EVENT_NAMES,
    IS_CLOSING,
    get_closing_events,
    first_time,
    filter_events,
)
from fareloom.warehouse.reports import speed_over_limit
from fareloom.warehouse.store import Run, Snapshot, Table

RIDE_STATES = Table(
    "live_ride_states",
    """ride BIGINT, state STRING, ready_dt TIMESTAMP_NTZ, begin_dt TIMESTAMP_NTZ,
    closed_dt TIMESTAMP_NTZ, car_plate_num STRING""",
    key=("ride",),
)
FINISHED_RIDES = Table(
    "live_finished_rides",
    """ride_id BIGINT, event STRING, ride_end_dt TIMESTAMP_NTZ, order_dt TIMESTAMP_NTZ,
    client_phone STRING, distance DECIMAL(8, 2), price DECIMAL(12, 2)""",
)
OVERDUE_ALERTS = Table(
    "live_overdue_alerts",
    "ride_id BIGINT, deadline_dt TIMESTAMP_NTZ, stage STRING",
    key=("ride_id",),
)
OVERDUE_CLOCK = Table("live_overdue_clock", "seen_dt TIMESTAMP_NTZ")
SPEEDING_ALERTS = Table(
    "live_speeding_alerts",
    """ride_id BIGINT, car_plate_num STRING, begin_dt TIMESTAMP_NTZ, end_dt TIMESTAMP_NTZ,
    speed DOUBLE""",
    key=("ride_id",),
)


def track_states(sink: WarehouseSink, events: DataFrame) -> StreamingQuery:
    """Track each ride's state: ``waiting``, ``under_way``, ``completed`` or ``cancelled``.

    The earliest closing event determines the final state. END takes precedence over CANCEL on ties.
    """
    closing_sort_key = nulls_last("dt", "cancels", "car_plate_num")
    states = (
        filter_events(trim_string_columns(events), *EVENT_NAMES)
        .selectExpr("*", "event = 'CANCEL' AS cancels")
        .groupBy("ride")
        .agg(
            *exprs(
                first_time("READY"),
                first_time("BEGIN"),
                f"min(IF({IS_CLOSING}, {closing_sort_key}, NULL)) AS closing",
            )
        )
        .selectExpr(
            "*",
            "closing.dt AS closed_dt",
            "closing.car_plate_num",
            """CASE WHEN closing.cancels THEN 'cancelled'
                    WHEN NOT closing.cancels THEN 'completed'
                    WHEN begin_dt IS NOT NULL THEN 'under_way'
                    ELSE 'waiting'
               END AS state""",
        )
    )
    return sink.upsert(RIDE_STATES, states)


def join_finished(
    sink: WarehouseSink, orders: DataFrame, events: DataFrame, within_hours: int = 72
) -> StreamingQuery:
    """Join deduplicated closing events to their orders and append them once both have arrived."""
    closing_events = (
        get_closing_events(trim_string_columns(events))
        .drop("car_plate_num")
        .dropDuplicates()
    )
    valid_orders = (
        trim_string_columns(orders)
        .filter("dt IS NOT NULL")
        .selectExpr("ride_id", "dt AS order_dt", "client_phone", "distance", "price")
    )
    finished_rides = closing_events.join(valid_orders, "ride_id").filter(
        f"ride_end_dt BETWEEN order_dt AND order_dt + INTERVAL {within_hours} HOURS"
    )
    return sink.append(FINISHED_RIDES, finished_rides)


def watch_deadlines(
    sink: WarehouseSink, orders: DataFrame, events: DataFrame, within_hours: int = 3
) -> StreamingQuery:
    """Maintain an alert for each order with no closing event timestamped at or before its deadline.

    The alert is deleted when such an event arrives, however late. The maximum event time across
    both streams is also stored; ``get_due_alerts`` uses it instead of wall-clock time.
    """
    order_events = orders.selectExpr("ride_id", "dt", "NULL AS event", "dt AS order_dt")
    ride_events = trim_string_columns(events).selectExpr("ride", "dt", "event", "NULL")
    rides = (
        order_events.union(ride_events)
        .filter("dt IS NOT NULL")
        .groupBy("ride_id")
        .agg(
            *exprs(
                f"min(order_dt) + INTERVAL {within_hours} HOURS AS deadline_dt",
                "max(dt) AS seen_dt",
                *map(first_time, EVENT_NAMES),
            )
        )
        .selectExpr(
            "ride_id",
            "deadline_dt",
            "seen_dt",
            "(least(end_dt, cancel_dt) <= deadline_dt) IS TRUE AS closed",
            """CASE WHEN begin_dt <= deadline_dt THEN 'under_way'
                    WHEN ready_dt <= deadline_dt THEN 'waiting'
                    ELSE 'no_car'
               END AS stage""",
        )
    )

    def upsert_batch(run: Run, batch: DataFrame) -> None:
        batch = checkpointed(batch)
        _update_alerts(
            run, OVERDUE_ALERTS, batch.filter("deadline_dt IS NOT NULL"), "NOT closed"
        )
        event_times = run.read(OVERDUE_CLOCK).union(batch.select("seen_dt"))
        run.replace(OVERDUE_CLOCK, event_times.selectExpr("max(seen_dt) AS seen_dt"))

    return sink.start("overdue_alerts", rides, upsert_batch, "update")


def get_due_alerts(snapshot: Snapshot, input_ended: bool = False) -> DataFrame:
    """Return alerts with a deadline before the maximum event time, or all if ``input_ended``."""
    alerts = snapshot.read(OVERDUE_ALERTS)
    if input_ended:
        return alerts
    max_event_time = snapshot.read(OVERDUE_CLOCK).selectExpr("max(seen_dt)").scalar()
    return alerts.filter(F.col("deadline_dt") < max_event_time)


def watch_speeds(
    sink: WarehouseSink, events: DataFrame, orders: DataFrame
) -> StreamingQuery:
    """Maintain an alert for each ride whose average speed exceeds the limit; ``orders`` is static.

    The alert is deleted if a late-arriving earlier BEGIN event brings the speed within the limit.
    """
    end_sort_key = nulls_last("dt", "car_plate_num")
    ride_times = (
        filter_events(trim_string_columns(events), "BEGIN", "END")
        .groupBy(*exprs("ride AS ride_id"))
        .agg(
            *exprs(
                first_time("BEGIN"),
                f"min(IF(event = 'END', {end_sort_key}, NULL)) AS ending",
            )
        )
        .selectExpr(
            "ride_id", "begin_dt", "ending.dt AS end_dt", "ending.car_plate_num"
        )
        .filter("begin_dt IS NOT NULL AND end_dt IS NOT NULL")
    )
    speed_expr = speed_over_limit("distance", seconds_between("begin_dt", "end_dt"))

    def upsert_batch(run: Run, batch: DataFrame) -> None:
        # A join may skip or recompute an input, but the state store needs exactly one evaluation.
        batch = checkpointed(batch)
        distances = range_bloom_prefilter(
            orders.select("ride_id", "distance"), batch, "ride_id"
        )
        ride_speeds = batch.join(distances, "ride_id").selectExpr(
            "*", f"{speed_expr} AS speed"
        )
        _update_alerts(run, SPEEDING_ALERTS, ride_speeds, "speed IS NOT NULL")

    return sink.start("speeding_alerts", ride_times, upsert_batch, "update")


def _update_alerts(run: Run, table: Table, rides: DataFrame, condition: str) -> None:
    """Upsert alerts for the ``rides`` that match ``condition`` and delete alerts for the rest."""
    existing = run.read(table, matching=rides.select("ride_id"))
    alert_flags = existing.selectExpr("ride_id", "true AS raised")
    changes = rides.join(alert_flags, "ride_id", "left").filter(
        f"raised OR {condition}"
    )
    run.upsert(table, changes, keep=condition)
