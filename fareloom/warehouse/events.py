"""Transformations on the ride event log. All functions expect trimmed string columns."""

from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs, comma_separated, nulls_last
from fareloom.operators.layout import repeated

# Ride events in lifecycle order: arrival at the pickup, departure, then completion or cancellation.
EVENT_NAMES = ("READY", "BEGIN", "END", "CANCEL")
IS_CLOSING = "event IN ('END', 'CANCEL')"


def first_time(event: str) -> str:
    """Return a SQL aggregate for the earliest time of ``event``, aliased as e.g. ``ready_dt``."""
    return f"min(IF(event = '{event}', dt, NULL)) AS {event.lower()}_dt"


def filter_events(events: DataFrame, *event_names: str) -> DataFrame:
    """Return the events that match ``event_names`` and have a non-null timestamp."""
    return events.filter(
        f"dt IS NOT NULL AND event IN ({comma_separated(map(repr, event_names))})"
    )


def get_event_times(events: DataFrame, *event_names: str) -> DataFrame:
    """Return the earliest timestamp of each named event per ``ride_id``, across all cars."""
    return (
        filter_events(events, *event_names)
        .groupBy(*exprs("ride AS ride_id"))
        .agg(*exprs(*map(first_time, event_names)))
    )


def get_closing_events(events: DataFrame) -> DataFrame:
    """Return all timestamped END and CANCEL events, including duplicates."""
    return events.filter(f"dt IS NOT NULL AND {IS_CLOSING}").selectExpr(
        "ride AS ride_id", "event", "car_plate_num", "dt AS ride_end_dt"
    )


def get_closing_events_with_times(events: DataFrame) -> DataFrame:
    """Return closing events with their ride's earliest arrival and start times, in a single scan.

    Map-side aggregation reduces each ride's READY and BEGIN rows to one row, and does the same for
    duplicates of each closing event. The duplicates are restored in the result.
    """
    closing_expr = (
        f"IF({IS_CLOSING}, (event, car_plate_num, dt AS ride_end_dt), NULL) AS closing"
    )
    closing_events = (
        filter_events(events, *EVENT_NAMES)
        .groupBy(*exprs("ride AS ride_id", closing_expr))
        .agg(*exprs(first_time("READY"), first_time("BEGIN"), "count(*) AS copies"))
        .selectExpr(
            "ride_id",
            "closing.*",
            "min(ready_dt) OVER (PARTITION BY ride_id) AS ride_arrival_dt",
            "min(begin_dt) OVER (PARTITION BY ride_id) AS ride_start_dt",
            "copies",
        )
        .filter("event IS NOT NULL")
    )
    return repeated(closing_events, "copies", deal_out=False).drop("copies", "_copy")


def get_completed_rides(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return completed orders with the ``ride_end_dt`` and plate of their earliest END event."""
    first_end_events = (
        filter_events(events, "END")
        .groupBy("ride")
        .agg(
            *exprs(
                "min(dt) AS ride_end_dt",
                f"min({nulls_last('dt', 'car_plate_num')}) AS first",
            )
        )
        .selectExpr(
            "ride AS ride_id", "ride_end_dt", "first.car_plate_num AS plate_num"
        )
    )
    return orders.join(first_end_events, "ride_id")
