"""Fact tables: shifts from waybills, payments from bank files, rides from orders and events."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame

from fareloom.days import Days
from fareloom.functions.columns import exprs, nulls_last
from fareloom.operators.asof import asof_join
from fareloom.operators.joins import skew_join, bloom_prefilter, range_bloom_prefilter
from fareloom.operators.numbering import add_row_numbers_by_range
from fareloom.operators.period_index import PeriodIndex
from fareloom.operators.running import repartition_by_range
from fareloom.scratch import checkpointed
from fareloom.sources.payments import parse_payments
from fareloom.warehouse.events import get_closing_events_with_times

# Sentinel personnel number for a driver who is missing from the dimension.
UNKNOWN_DRIVER = 2147483647
KNOWN_DRIVER = f"driver_pers_num != {UNKNOWN_DRIVER}"

ACCEPTED = "reason IS NULL"
REJECTED = "reason IS NOT NULL"

_RIDE_REJECT_REASON = """CASE WHEN ride_arrival_dt IS NULL THEN 'no_arrival'
                       WHEN shift IS NULL THEN 'no_waybill'
                  END AS reason"""


def resolve_drivers(
    waybills: DataFrame,
    drivers: DataFrame,
    version: Literal["first", "valid"] = "first",
) -> DataFrame:
    """Look up ``driver_pers_num`` for valid waybills in the driver dimension.

    A version is eligible if it took effect by both the shift start and the end of the waybill's
    load date. The default, ``first``, uses the licence's earliest eligible version, which keeps a
    driver's facts under one key but sends payouts to the oldest card; ``valid`` uses the latest.
    """
    end_of_load_day = (
        "CAST(load_date AS TIMESTAMP_NTZ) + INTERVAL '23:59:59.999999' HOUR TO SECOND"
    )
    cutoff = f"least(work_start_dt, {end_of_load_day})"
    join_keys = ["driver_license_num"]
    # Backfilled versions get higher surrogate keys, so the keys can't be used to order versions.
    version_order = nulls_last("start_dt", "card_num")
    if version == "first":
        first_versions = drivers.groupBy(join_keys).agg(
            *exprs(
                f"min_by(personnel_num, {version_order}) AS personnel_num",
                "min(start_dt) AS start_dt",
            )
        )
        joined = skew_join(waybills, first_versions, join_keys)
    elif version == "valid":
        latest_versions = drivers.groupBy(*join_keys, "start_dt").agg(
            *exprs(f"max_by(personnel_num, {version_order}) AS personnel_num")
        )
        joined = asof_join(
            waybills, latest_versions, join_keys, at=cutoff, since="start_dt"
        )
    else:
        raise ValueError(f"version must be 'first' or 'valid', not {version!r}")
    return joined.selectExpr(
        *waybills.columns,
        f"IF(start_dt <= {cutoff}, personnel_num, {UNKNOWN_DRIVER}) AS driver_pers_num",
    )


def assign_transaction_ids(
    files: DataFrame, after: int = 0, first_by: Sequence[str] = ()
) -> DataFrame:
    """Parse payment files and assign valid lines a ``transaction_id``, starting at ``after + 1``.

    IDs are ordered by the ``first_by`` columns, landing date, file name and line number. Files are
    range-partitioned before parsing to avoid shuffling the parsed lines. The result is
    checkpointed and includes the invalid lines.
    """
    file_order = [*first_by, "to_date(modified_at)", "file_name"]
    lines = parse_payments(repartition_by_range(files, file_order))
    return add_row_numbers_by_range(
        lines, [*file_order, "line_num"], "transaction_id", after, ACCEPTED
    )


def get_events_for_orders(
    orders: DataFrame, events: DataFrame, dated: bool = False
) -> DataFrame:
    """Return the events for a batch of ``orders``.

    The log is scanned once; this is a full scan unless ride IDs increase over time. A Bloom filter
    drops nearly all unrelated events during the scan, and none of them is aggregated. If ``dated``
    is set, each event gets its order's ``load_date`` for the caller to partition by on write.
    Otherwise the result is checkpointed.
    """
    ride_ids = orders.selectExpr("ride_id AS ride")
    candidate_events = range_bloom_prefilter(events, ride_ids, "ride")
    if dated:
        order_dates = orders.selectExpr(
            "ride_id AS ride", "to_date(dt) AS load_date"
        ).distinct()
        return skew_join(candidate_events, order_dates, ["ride"], "inner")
    return checkpointed(candidate_events.join(ride_ids, "ride", "left_semi"))


def prefilter_waybills(rides: DataFrame, waybills: DataFrame) -> DataFrame:
    """Drop waybills that ended before the first arrival date, then Bloom-filter by ride plate."""
    first_day = rides.selectExpr("to_date(min(ride_arrival_dt))").first()[0]
    recent_waybills = waybills.filter(
        Days(first=first_day or date.max).holds("work_end_dt")
    )
    return bloom_prefilter(recent_waybills, rides, "car_plate_num")


def finished_rides(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per closing event of an order, with the ride's arrival and start times."""
    rides = _join_orders(get_closing_events_with_times(events), orders)
    time_cols = ["ride_arrival_dt", "ride_start_dt", "order_dt", "load_date"]
    return rides.select(*rides.drop(*time_cols).columns, *time_cols)


def matched_rides(
    orders: DataFrame, events: DataFrame, shifts: PeriodIndex, with_shifts: bool = True
) -> DataFrame:
    """Return ``finished_rides`` with the columns added by ``match_shifts``.

    Times and waybills are resolved on the narrow event rows, so the orders' text columns are
    shuffled only once. If ``with_shifts`` is false, ``shift`` and ``late_shift`` are omitted, and
    each covering waybill is pruned to its load date and driver before the join to orders.
    """
    closing_events = _with_covering_shifts(
        get_closing_events_with_times(events), shifts
    )
    if with_shifts:
        return _choose_shift(_join_orders(closing_events, orders))
    pruned_shifts = "transform(sort_array(covering), found -> (found.load_date, found.driver_pers_num))"
    on_time_shift = "get(filter(covering, found -> found.load_date <= load_date), 0)"
    return (
        _join_orders(
            closing_events.withColumn("covering", *exprs(pruned_shifts)), orders
        )
        .selectExpr("*", f"{on_time_shift} AS shift")
        .selectExpr(
            "* EXCEPT (covering, shift)", "shift.driver_pers_num", _RIDE_REJECT_REASON
        )
    )


def _join_orders(closing_events: DataFrame, orders: DataFrame) -> DataFrame:
    conformed_orders = orders.filter("dt IS NOT NULL").selectExpr(
        "ride_id",
        "point_from AS point_from_txt",
        "point_to AS point_to_txt",
        "distance AS distance_val",
        "price AS price_amt",
        "client_phone AS client_phone_num",
        "dt AS order_dt",
        "to_date(dt) AS load_date",
    )
    return closing_events.join(conformed_orders, "ride_id")


def index_shifts(waybills: DataFrame) -> PeriodIndex:
    """Index waybill facts for point-in-time driver lookups by car. Reads ``waybills`` twice."""
    return PeriodIndex.build(
        waybills,
        key="car_plate_num",
        start="work_start_dt",
        end="work_end_dt",
        ties=("waybill_num", "driver_pers_num"),
        tier="load_date",
    )


def match_shifts(rides: DataFrame, shifts: PeriodIndex) -> DataFrame:
    """Match each ride to the waybill covering its car's arrival at the pickup.

    ``shift`` is the earliest covering waybill that had landed by the order date, and supplies
    ``driver_pers_num``. Unmatched rides get a rejection ``reason``, and ``late_shift`` is the first
    covering waybill to land afterwards, if any.
    """
    return _choose_shift(_with_covering_shifts(rides, shifts))


def _with_covering_shifts(rides: DataFrame, shifts: PeriodIndex) -> DataFrame:
    return shifts.search(rides, at="ride_arrival_dt", name="covering")


def _choose_shift(rides: DataFrame) -> DataFrame:
    on_time_shift = "array_min(filter(covering, found -> found.load_date <= load_date))"
    first_loaded_shift = (
        "array_min(transform(covering, found -> struct(found.load_date, found))).found"
    )
    return rides.selectExpr("*", f"{on_time_shift} AS shift").selectExpr(
        "* EXCEPT (covering)",
        "shift.driver_pers_num",
        f"IF(shift IS NULL, {first_loaded_shift}, NULL) AS late_shift",
        _RIDE_REJECT_REASON,
    )


def validate_rides(
    orders: DataFrame, events: DataFrame, waybills: DataFrame
) -> DataFrame:
    """Return ``finished_rides`` with a rejection ``reason`` column, skipping the driver lookup."""
    unresolved_waybills = waybills.selectExpr(
        "*", f"{UNKNOWN_DRIVER} AS driver_pers_num"
    )
    matched = matched_rides(orders, events, index_shifts(unresolved_waybills))
    return matched.drop("shift", "driver_pers_num", "late_shift")


def recovered_rides(matched: DataFrame) -> DataFrame:
    """Return the rides covered only by a late-arriving waybill, with that waybill's driver."""
    return matched.filter("late_shift IS NOT NULL").selectExpr(
        "* EXCEPT (driver_pers_num)",
        "late_shift.waybill_num",
        "late_shift.driver_pers_num",
        "late_shift.load_date AS recovered_on",
    )
