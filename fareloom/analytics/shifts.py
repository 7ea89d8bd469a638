"""Working time and compliance analytics based on waybills."""

import pyarrow as pa
from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs
from fareloom.functions.money import round_money
from fareloom.functions.times import DAY_S, seconds_between
from fareloom.operators.asof import asof_join
from fareloom.operators.periods import count_overlaps, merge_overlaps
from fareloom.operators.running import FRAME_THROUGH_CURRENT_ROW
from fareloom.warehouse.reports import WORK_LIMIT_S

_LICENCE_COLUMN = "driver_license_num"
_LICENCE_WINDOW_PREFIX = f"PARTITION BY {_LICENCE_COLUMN} ORDER BY"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def build_work_islands(waybills: DataFrame) -> DataFrame:
    """Merge each licence's shifts, across cars, into work islands with the rest time before each.

    A licence's islands don't overlap, so their count is bounded by the time range regardless of
    the number of waybills. Windows in this module can therefore partition by licence alone.
    """
    islands = merge_overlaps(
        waybills.filter(f"{_LICENCE_COLUMN} IS NOT NULL"),
        [_LICENCE_COLUMN],
        "work_start_dt",
        "work_end_dt",
    ).toDF(_LICENCE_COLUMN, "island_start", "island_end", "shift_cnt")
    previous_end = f"lag(island_end) OVER ({_LICENCE_WINDOW_PREFIX} island_start)"
    return islands.selectExpr(
        "*", f"{seconds_between(previous_end, 'island_start')} AS rest_before_s"
    )


def _to_epoch_seconds(islands: DataFrame) -> DataFrame:
    return islands.selectExpr(
        _LICENCE_COLUMN,
        f"{seconds_between(_EPOCH, 'island_start')} AS start_s",
        f"{seconds_between(_EPOCH, 'island_end')} AS end_s",
    )


def _from_epoch_seconds(seconds: str) -> str:
    return f"{_EPOCH} + INTERVAL 1 SECOND * {seconds}"


def find_rolling_overtime(islands: DataFrame, limit_s: int = WORK_LIMIT_S) -> DataFrame:
    """Return the 24-hour windows, one per island start, whose working time exceeds the limit.

    Working time is the difference of two running totals, minus any part of the last island that
    extends past the end of the window.
    """
    window_spec = f"{_LICENCE_WINDOW_PREFIX} start_s"
    range_frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {DAY_S - 1} FOLLOWING"
    past_window_end_s = f"greatest(last.end_s - start_s - {DAY_S}, 0)"
    return (
        _to_epoch_seconds(islands)
        .selectExpr(
            "*",
            f"row_number() OVER ({window_spec}) AS place",
            f"sum(end_s - start_s) OVER ({window_spec} {FRAME_THROUGH_CURRENT_ROW}) AS worked_s",
        )
        .selectExpr(
            "*",
            f"last(struct(place, worked_s, end_s)) OVER ({window_spec} {range_frame}) AS last",
        )
        .selectExpr(
            _LICENCE_COLUMN,
            f"{_from_epoch_seconds('start_s')} AS window_start",
            f"last.worked_s - worked_s + end_s - start_s - {past_window_end_s} AS work_s",
            "last.place - place + 1L AS island_cnt",
        )
        .filter(f"work_s > {limit_s}")
    )


def build_duty_windows(islands: DataFrame, limit_s: int = WORK_LIMIT_S) -> DataFrame:
    """Split each licence's work into successive 24-hour duty windows and flag overtime.

    A window starts with the first work after the previous window ends, so they must be computed
    sequentially. The sorted islands are streamed, carrying only the open window as state.
    """

    def split_into_windows(batches):
        def to_record_batch(rows):
            return pa.record_batch(
                list(zip(*rows)), ["licence", "number", "opens", "worked"]
            )

        current_licence = window_num = window_start = work_s = None
        for batch in batches:
            closed_windows = []
            for licence, start, end in zip(*batch.to_pydict().values()):
                while start < end:
                    if licence != current_licence or start >= window_start + DAY_S:
                        if current_licence is not None:
                            closed_windows.append(
                                (current_licence, window_num, window_start, work_s)
                            )
                        window_num = window_num + 1 if licence == current_licence else 1
                        current_licence = licence
                        window_start = start
                        work_s = 0
                    clipped_end = min(end, window_start + DAY_S)
                    work_s = work_s + clipped_end - start
                    start = clipped_end
            if closed_windows:
                yield to_record_batch(closed_windows)
        if current_licence is not None:
            yield to_record_batch([(current_licence, window_num, window_start, work_s)])

    return (
        _to_epoch_seconds(islands)
        .repartition(_LICENCE_COLUMN)
        .sortWithinPartitions(_LICENCE_COLUMN, "start_s")
        .mapInArrow(
            split_into_windows,
            "licence STRING, number BIGINT, opens BIGINT, worked BIGINT",
        )
        .selectExpr(
            f"licence AS {_LICENCE_COLUMN}",
            "number AS window_num",
            f"{_from_epoch_seconds('opens')} AS window_start",
            "worked AS work_s",
            f"worked > {limit_s} AS overtime",
        )
    )


def find_double_bookings(waybills: DataFrame) -> DataFrame:
    """Return shifts during which the car had another driver, or the driver had another car."""
    shift_cols = [_LICENCE_COLUMN, "car_plate_num", "work_start_dt", "work_end_dt"]
    shifts = (
        waybills.filter(
            f"{_LICENCE_COLUMN} IS NOT NULL AND work_end_dt > work_start_dt"
        )
        .select(shift_cols)
        .distinct()
    )
    overlap_keys = {
        "on_car": ["car_plate_num"],
        "on_driver": [_LICENCE_COLUMN],
        "on_both": ["car_plate_num", _LICENCE_COLUMN],
    }
    return (
        count_overlaps(shifts, "work_start_dt", "work_end_dt", overlap_keys)
        .selectExpr(
            *shift_cols,
            "on_car - on_both AS same_car_cnt",
            "on_driver - on_both AS same_driver_cnt",
        )
        .filter("same_car_cnt > 0 OR same_driver_cnt > 0")
    )


def find_noncompliant_shifts(
    waybills: DataFrame, driver_edits: DataFrame, car_edits: DataFrame
) -> DataFrame:
    """Return shifts with an expired licence or a retired car, using records as of shift start."""
    shift_cols = ["waybill_num", _LICENCE_COLUMN, "car_plate_num", "work_start_dt"]
    history_by_join_key = {
        _LICENCE_COLUMN: driver_edits.groupBy(_LICENCE_COLUMN, "update_dt").agg(
            *exprs("max(driver_valid_to) AS driver_valid_to")
        ),
        "car_plate_num": car_edits.groupBy(
            *exprs("plate_num AS car_plate_num", "update_dt")
        ).agg(*exprs("bool_or(finished_flag = 'Y') AS retired")),
    }
    shifts = waybills.select(shift_cols).distinct()
    for join_key, history in history_by_join_key.items():
        shifts = asof_join(
            shifts, history, [join_key], "work_start_dt", "update_dt"
        ).drop("update_dt")
    return shifts.selectExpr(
        *shift_cols,
        "driver_valid_to",
        "(driver_valid_to < to_date(work_start_dt)) IS TRUE AS licence_expired",
        "retired IS TRUE AS car_retired",
    ).filter("licence_expired OR car_retired")


def compute_shift_utilisation(
    waybills: DataFrame, matched_rides: DataFrame
) -> DataFrame:
    """Compute each shift's ride count, fares and share of occupied time, including idle shifts."""
    shift_keys = ["car_plate_num", "work_start_dt", "waybill_num", "driver_pers_num"]
    shift_durations = waybills.groupBy(shift_keys).agg(
        *exprs(f"{seconds_between('work_start_dt', 'max(work_end_dt)')} AS shift_s")
    )
    duration_filter = "FILTER (WHERE ride_end_dt > ride_start_dt)"
    ride_totals = (
        matched_rides.filter("shift IS NOT NULL")
        .selectExpr("*", "shift.work_start_dt", "shift.waybill_num")
        .groupBy(*shift_keys, "ride_id", "ride_start_dt", "price_amt")
        .agg(*exprs("min(ride_end_dt) AS ride_end_dt"))
        .groupBy(shift_keys)
        .agg(
            *exprs(
                "count(*) AS ride_cnt",
                f"sum(price_amt) {duration_filter} AS fare_amt",
                f"sum({seconds_between('ride_start_dt', 'ride_end_dt')}) {duration_filter} AS busy_s",
            )
        )
    )
    return shift_durations.join(ride_totals, shift_keys, "left").selectExpr(
        *shift_keys,
        "shift_s",
        "coalesce(ride_cnt, 0) AS ride_cnt",
        f"{round_money('coalesce(fare_amt, 0)')} AS fare_amt",
        "coalesce(busy_s, 0) AS busy_s",
        "IF(shift_s > 0, coalesce(busy_s, 0) / shift_s, NULL) AS utilisation",
    )
