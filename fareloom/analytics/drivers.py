"""Driver payout and compliance analytics that supplement the daily reports."""

from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs
from fareloom.functions.money import STANDARD_TERMS, PayTerms, round_money, money_sum
from fareloom.functions.times import week_start
from fareloom.operators.joins import skew_join
from fareloom.operators.running import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    amount_slices,
    before,
    add_running_aggregates,
    total,
)
from fareloom.scratch import checkpointed
from fareloom.warehouse import reports
from fareloom.warehouse.facts import KNOWN_DRIVER

_SAMPLE_BUCKET_BITS = 12


def compute_payout_corrections(
    recovered_rides: DataFrame, earnings: DataFrame, terms: PayTerms = STANDARD_TERMS
) -> DataFrame:
    """Return back pay for ``recovered_rides`` with the ``earnings`` reported for the same days."""
    back_pay = (
        recovered_rides.filter(KNOWN_DRIVER)
        .groupBy(
            *exprs(
                "driver_pers_num AS personnel_num",
                f"{reports.PAYOUT_DATE} AS report_dt",
            )
        )
        .agg(
            *exprs(
                "count(*) AS ride_cnt",
                f"{money_sum(terms.net_fare('price_amt', 'distance_val'))} AS extra_amt",
            )
        )
    )
    return back_pay.join(earnings, ["personnel_num", "report_dt"], "left").selectExpr(
        "personnel_num",
        "report_dt",
        "ride_cnt",
        f"{round_money('coalesce(amount, 0)')} AS paid_amt",
        "extra_amt",
        f"{round_money('coalesce(amount, 0) + extra_amt')} AS corrected_amt",
    )


def compute_bank_transfers(payouts: DataFrame) -> DataFrame:
    """Compute the transfer amount per driver and report date, allowing for negative payouts.

    Shortfalls are carried forward against later payouts rather than collected, so the total
    transferred to date is the running maximum of the driver's cumulative earnings.
    """
    window_spec = "PARTITION BY personnel_num ORDER BY report_dt"
    transferred = (
        f"greatest(max(earned) OVER ({window_spec} {FRAME_THROUGH_CURRENT_ROW}), 0)"
    )
    prev_transferred = (
        f"greatest(max(earned) OVER ({window_spec} {FRAME_BEFORE_CURRENT_ROW}), 0)"
    )
    return payouts.selectExpr(
        "*", f"sum(nvl(amount, 0)) OVER ({window_spec}) AS earned"
    ).selectExpr(
        "personnel_num",
        "card_num",
        "report_dt",
        "amount",
        f"{round_money(f'{transferred} - {prev_transferred}')} AS transfer_amt",
        f"{round_money(f'{transferred} - earned')} AS shortfall_amt",
    )


def find_speeding_by_elapsed_time(rides: DataFrame) -> DataFrame:
    """Find speeding violations by elapsed time; ``in_report`` flags those in the daily report."""
    violations = (
        rides.filter(KNOWN_DRIVER)
        .selectExpr(
            "driver_pers_num AS personnel_num",
            "ride_id AS ride",
            f"{reports.ride_speed_over_limit('elapsed')} AS speed",
            f"{reports.ride_speed_over_limit('minute_field')} IS NOT NULL AS in_report",
        )
        .filter("speed IS NOT NULL OR in_report")
        .groupBy("personnel_num", "ride")
        .agg(*exprs("max(speed) AS speed", "bool_or(in_report) AS in_report"))
        .filter("speed IS NOT NULL")
    )
    return add_running_aggregates(
        violations, ["personnel_num"], ["ride"], place=total("1")
    ).selectExpr(
        "personnel_num", "ride", "speed", "place - 1 AS violations_cnt", "in_report"
    )


def _union_driver_reports(rides: DataFrame, waybills: DataFrame) -> DataFrame:
    """Union the three driver reports into rows of ``day`` and ``amount``/``speed``/``excess_s``."""
    earnings = reports.compute_driver_earnings(rides).selectExpr(
        "personnel_num", "date_sub(report_dt, 1) AS day", "amount"
    )
    speed_expr = f"max({reports.ride_speed_over_limit('minute_field')})"
    speeding = (
        rides.groupBy(*exprs("driver_pers_num AS personnel_num", "ride_id"))
        .agg(*exprs("to_date(min(ride_end_dt)) AS day", f"{speed_expr} AS speed"))
        .filter("speed IS NOT NULL")
    )
    overtime = reports.build_overtime_report(waybills).selectExpr(
        "personnel_num",
        "to_date(start_waybill) AS day",
        f"sum_work_time - {reports.WORK_LIMIT_S} AS excess_s",
    )
    violations = speeding.unionByName(overtime, allowMissingColumns=True)
    return earnings.unionByName(violations, allowMissingColumns=True)


def _add_payout_rank(weekly_totals: DataFrame) -> DataFrame:
    """Add a descending weekly ``payout_rank`` using cumulative driver counts per distinct payout."""
    rank_keys = ["week_start", "payout_amt"]
    ranks = add_running_aggregates(
        weekly_totals.groupBy(rank_keys).agg(*exprs("count(*) AS driver_cnt")),
        ["week_start"],
        ["-payout_amt"],
        amount_slices(weekly_totals, "-payout_amt"),
        ahead=before(total("driver_cnt")),
    ).selectExpr(*rank_keys, "1 + nvl(ahead, 0) AS payout_rank")
    return skew_join(weekly_totals, ranks, rank_keys)


def build_weekly_scorecard(rides: DataFrame, waybills: DataFrame) -> DataFrame:
    """Return weekly payout, violations and overtime per driver, ranked by payout in each week."""
    unused_cols = (
        "point_from_txt",
        "point_to_txt",
        "client_phone_num",
        "car_plate_num",
    )
    weekly_totals = (
        _union_driver_reports(
            checkpointed(rides.filter(KNOWN_DRIVER).drop(*unused_cols)), waybills
        )
        .groupBy(*exprs("personnel_num", f"{week_start('day')} AS week_start"))
        .agg(
            *exprs(
                f"{money_sum('amount')} AS payout_amt",
                "count(speed) AS violation_cnt",
                "count(excess_s) AS overtime_days",
                "coalesce(sum(excess_s), 0) AS excess_s",
            )
        )
    )
    return _add_payout_rank(checkpointed(weekly_totals))


def sample_rides_for_audit(
    rides: DataFrame, percent: int = 5, seed: int = 0
) -> DataFrame:
    """Sample ``percent`` of each known driver's rides, rounded up, and add sampling weights.

    Rides are selected by a seeded hash of the driver and ride IDs, so the stratified sample is
    uniform within each driver and independent of row order and partitioning.
    """
    population = checkpointed(
        rides.filter(KNOWN_DRIVER)
        .selectExpr("driver_pers_num AS personnel_num", "ride_id", "price_amt")
        .distinct()
    )
    sample_sizes = population.groupBy("personnel_num").agg(
        *exprs(
            "count(*) AS ride_cnt", f"(count(*) * {percent} + 99) DIV 100 AS sample_cnt"
        )
    )
    hash_expr = f"xxhash64({seed}L, personnel_num, ride_id)"
    ranked_rides = add_running_aggregates(
        population,
        ["personnel_num"],
        [hash_expr, "ride_id"],
        f"shiftright({hash_expr}, {64 - _SAMPLE_BUCKET_BITS})",
        place=total("1"),
    )
    return (
        skew_join(ranked_rides, sample_sizes, ["personnel_num"], "inner")
        .filter("place <= sample_cnt")
        .selectExpr(*population.columns, "ride_cnt", "ride_cnt / sample_cnt AS weight")
    )
