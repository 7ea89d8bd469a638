"""The four reports: driver payouts, speeding, overtime and client history."""

from typing import Literal

from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs
from fareloom.functions.money import MAX_AMOUNT, STANDARD_TERMS, PayTerms, round_money
from fareloom.functions.text import normalise_card_number
from fareloom.functions.times import HOUR_S, minute_field, seconds_between
from fareloom.operators.matching import match_largest_amount
from fareloom.operators.periods import merge_overlaps
from fareloom.operators.running import add_running_aggregates, total
from fareloom.warehouse.facts import KNOWN_DRIVER
from fareloom.warehouse.tables import REP_CLIENTS, REP_PAYOUTS

SPEED_LIMIT_KMH = 85
WORK_LIMIT_S = 7 * HOUR_S

# A ride is paid on the day after it ends, provided that its order had been loaded by then.
PAYOUT_DATE = "date_add(to_date(ride_end_dt), 1)"
PAYABLE = f"{KNOWN_DRIVER} AND load_date <= to_date(ride_end_dt)"

Duration = Literal["minute_field", "elapsed"]
_DURATIONS = {"minute_field": (minute_field, 60), "elapsed": (seconds_between, HOUR_S)}


def compute_driver_earnings(
    rides: DataFrame, terms: PayTerms = STANDARD_TERMS
) -> DataFrame:
    """Sum net fares per driver and report date. Cancelled rides are paid like any other."""
    net_fare = terms.net_fare("price_amt", "distance_val")
    return (
        rides.filter(PAYABLE)
        .groupBy(
            *exprs("driver_pers_num AS personnel_num", f"{PAYOUT_DATE} AS report_dt")
        )
        .agg(*exprs(f"{round_money(f'sum({net_fare})')} AS amount"))
    )


def payouts(
    rides: DataFrame, drivers: DataFrame, terms: PayTerms = STANDARD_TERMS
) -> DataFrame:
    """Return earnings with the name and card of the driver version that the rides reference."""
    return REP_PAYOUTS.conform(
        compute_driver_earnings(rides, terms).join(drivers, "personnel_num", "left")
    )


def speed_over_limit(
    distance: str, time: str, units_per_hour: int = HOUR_S, limit: int = SPEED_LIMIT_KMH
) -> str:
    """Return a SQL expression for the speed in km/h if it exceeds ``limit``, otherwise null.

    ``units_per_hour`` is the number of ``time`` units in an hour. The comparison multiplies instead
    of dividing, so that rounding errors can't flag a speed exactly at the limit as a violation.
    """
    return (
        f"IF({time} > 0 AND {distance} * {units_per_hour} > {limit} * {time},"
        f" CAST({distance} * {units_per_hour} AS DOUBLE) / {time}, NULL)"
    )


def ride_speed_over_limit(duration: Duration, limit: int = SPEED_LIMIT_KMH) -> str:
    """Return the ``speed_over_limit`` expression for the ride fact table.

    The report uses only the ``minute_field`` of a ride's duration, so 70 minutes count as 10.
    ``elapsed`` uses the full duration.
    """
    duration_fn, units_per_hour = _DURATIONS[duration]
    duration_expr = duration_fn("ride_start_dt", "ride_end_dt")
    return speed_over_limit("distance_val", duration_expr, units_per_hour, limit)


def find_speeding_rides(
    rides: DataFrame, duration: Duration = "minute_field", limit: int = SPEED_LIMIT_KMH
) -> DataFrame:
    """Return the maximum speed per known driver and ride, for rides above the limit."""
    return (
        rides.filter(KNOWN_DRIVER)
        .selectExpr(
            "driver_pers_num AS personnel_num",
            "ride_id AS ride",
            f"{ride_speed_over_limit(duration, limit)} AS speed",
        )
        .filter("speed IS NOT NULL")
        .groupBy("personnel_num", "ride")
        .agg(*exprs("max(speed) AS speed"))
    )


def build_violations_report(
    rides: DataFrame, duration: Duration = "minute_field", limit: int = SPEED_LIMIT_KMH
) -> DataFrame:
    """Return speeding rides with a running count of the driver's prior violations by ride ID."""
    ranked_violations = add_running_aggregates(
        find_speeding_rides(rides, duration, limit),
        ["personnel_num"],
        ["ride"],
        place=total("1"),
    )
    return ranked_violations.selectExpr(
        "personnel_num", "ride", "speed", "place - 1 AS violations_cnt"
    )


def get_worked_shifts(waybills: DataFrame, merged: bool = False) -> DataFrame:
    """Return the distinct shifts of known drivers, merging overlaps if ``merged`` is set."""
    shifts = waybills.filter(KNOWN_DRIVER).select(
        "driver_pers_num", "work_start_dt", "work_end_dt"
    )
    if merged:
        return merge_overlaps(
            shifts, ["driver_pers_num"], "work_start_dt", "work_end_dt"
        )
    return shifts.distinct()


def compute_daily_work(waybills: DataFrame, merged: bool = False) -> DataFrame:
    """Compute the earliest start and total seconds worked per driver and shift start date."""
    return (
        get_worked_shifts(waybills, merged)
        .groupBy(
            *exprs(
                "driver_pers_num AS personnel_num",
                "to_date(work_start_dt) AS work_date",
            )
        )
        .agg(
            *exprs(
                "min(work_start_dt) AS start_waybill",
                f"sum({seconds_between('work_start_dt', 'work_end_dt')}) AS sum_work_time",
            )
        )
        .drop("work_date")
    )


def build_overtime_report(
    waybills: DataFrame, merged: bool = False, limit_s: int = WORK_LIMIT_S
) -> DataFrame:
    """Return driver workdays over the limit. Overlapping shifts count in full unless ``merged``."""
    return compute_daily_work(waybills, merged).filter(f"sum_work_time > {limit_s}")


def get_client_cards(clients: DataFrame) -> DataFrame:
    """Return every card each phone number has used, normalised to the format in payments."""
    return (
        clients.filter("card_num IS NOT NULL")
        .selectExpr("phone_num", f"{normalise_card_number('card_num')} AS card_num")
        .distinct()
    )


def match_fares_to_payments(
    rides: DataFrame, clients: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return ride counts, cancellation counts and the matching payment per phone number and fare.

    The match is the largest payment not exceeding the fare, made at any time on any of the client's
    cards; a null fare matches any amount. Payments have no ride ID, so one can match many rides.
    """
    fares = (
        rides.filter("client_phone_num IS NOT NULL")
        .selectExpr(
            "ride_id",
            "client_phone_num AS phone_num",
            "price_amt",
            "ride_start_dt IS NULL AS cancelled",
        )
        .distinct()
        .groupBy("phone_num", "price_amt")
        .agg(*exprs("count(*) AS rides_cnt", "count_if(cancelled) AS cancelled_cnt"))
    )
    return match_largest_amount(
        fares,
        get_client_cards(clients),
        payments,
        owner="phone_num",
        account="card_num",
        ceiling=f"coalesce(price_amt, {MAX_AMOUNT})",
        amount="transaction_amt",
    )


def client_history(
    rides: DataFrame, clients: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each client's lifetime rides, cancellations, spend, debt and latest version start.

    A ride with a matching payment adds that payment to spend and nothing to debt, even if it was
    underpaid. An unmatched ride adds its full fare to debt, even if it was cancelled. This is an
    approximation; see ``fareloom.analytics.billing`` for the full reconciliation.
    """
    spent_expr = "sum(rides_cnt * coalesce(transaction_amt, 0))"
    debt_expr = "sum(IF(transaction_amt IS NULL, rides_cnt * price_amt, 0))"
    totals = (
        match_fares_to_payments(rides, clients, payments)
        .groupBy("phone_num")
        .agg(
            *exprs(
                "sum(rides_cnt) AS rides_cnt",
                "sum(cancelled_cnt) AS cancelled_cnt",
                f"{round_money(spent_expr)} AS spent_amt",
                f"{round_money(debt_expr)} AS debt_amt",
            )
        )
    )
    latest_versions = clients.groupBy("phone_num").agg(
        *exprs("max(start_dt) AS start_dt")
    )
    return REP_CLIENTS.conform(totals.join(latest_versions, "phone_num", "left"))
