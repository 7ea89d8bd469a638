"""More accurate variants of the three driver reports, plus shift checks."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.analytics import drivers, shifts
from fareloom.plans.context import open_fleet
from fareloom.scratch import checkpointed
from fareloom.warehouse import facts, reports


def payouts_valid_card(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily payouts using the card valid at shift start, not the driver's first card."""
    fleet = open_fleet(spark, folder)
    waybills = facts.resolve_drivers(fleet.waybills, fleet.dim_drivers, version="valid")
    shift_index = facts.index_shifts(checkpointed(waybills))
    rides = facts.matched_rides(fleet.orders, fleet.events, shift_index)
    return reports.payouts(rides, fleet.dim_drivers)


def payout_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Compute back pay for rides that missed their daily payout due to a late-arriving waybill."""
    rides = checkpointed(
        open_fleet(spark, folder).matched_rides.select(
            "driver_pers_num",
            "late_shift",
            "price_amt",
            "distance_val",
            "ride_end_dt",
            "load_date",
        )
    )
    return drivers.compute_payout_corrections(
        facts.recovered_rides(rides), reports.compute_driver_earnings(rides)
    )


def payout_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bank transfers from payouts, carrying negative amounts forward."""
    fleet = open_fleet(spark, folder)
    return drivers.compute_bank_transfers(
        reports.payouts(fleet.fact_rides, fleet.dim_drivers)
    )


def violations_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Find speeding rides by actual elapsed time, flagging those also in the daily report."""
    return drivers.find_speeding_by_elapsed_time(open_fleet(spark, folder).fact_rides)


def shift_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each licence's overlapping shifts into work islands, with the rest gaps in between."""
    return shifts.build_work_islands(open_fleet(spark, folder).waybills)


def overtime_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Build the overtime report without double-counting overlapping waybills."""
    return reports.build_overtime_report(
        open_fleet(spark, folder).fact_waybills, merged=True
    )


def overtime_rolling_day(spark: SparkSession, folder: str) -> DataFrame:
    """Find overtime in the 24 hours after each work start, which calendar-day totals can miss."""
    return shifts.find_rolling_overtime(shift_islands(spark, folder))


def driver_duty_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Split each licence's work into successive 24-hour duty windows and flag overtime."""
    return shifts.build_duty_windows(shift_islands(spark, folder))


def waybill_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find double bookings: a car assigned to two drivers, or a driver to two cars, at once."""
    return shifts.find_double_bookings(open_fleet(spark, folder).waybills)


def unfit_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Find shifts that started with an expired licence or a retired car."""
    fleet = open_fleet(spark, folder)
    return shifts.find_noncompliant_shifts(
        fleet.waybills, fleet.driver_edits, fleet.car_edits
    )


def shift_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each shift's rides, fares and share of time spent carrying passengers."""
    fleet = open_fleet(spark, folder)
    return shifts.compute_shift_utilisation(fleet.fact_waybills, fleet.matched_rides)


def driver_weekly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the three driver reports per driver and week, ranked by payout."""
    fleet = open_fleet(spark, folder)
    return drivers.build_weekly_scorecard(fleet.fact_rides, fleet.fact_waybills)


def audit_sample_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible 5% random sample of each driver's rides for manual payout audits."""
    return drivers.sample_rides_for_audit(open_fleet(spark, folder).fact_rides)
