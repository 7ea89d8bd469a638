"""Jobs that quarantine invalid records and run data quality checks on the sources."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.analytics import quality
from fareloom.operators.layout import ensure_parallelism
from fareloom.plans.context import open_fleet, published
from fareloom.scratch import checkpointed
from fareloom.sources.payments import parse_payments
from fareloom.sources.reader import FolderSources
from fareloom.sources.tables import OPERATIONAL_TABLES, PAYMENT_FILES, WAYBILL_FILES
from fareloom.sources.waybills import parse_waybills
from fareloom.warehouse import facts, tables
from fareloom.warehouse.facts import ACCEPTED, REJECTED


def reject_waybills(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed waybill files and invalid waybills, each with a rejection reason."""
    waybills = parse_waybills(FolderSources(spark, folder).raw(WAYBILL_FILES))
    return published(tables.REJECTED_WAYBILLS, waybills.filter(REJECTED))


def reject_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid payment lines with their source location, text and rejection reason."""
    payments = parse_payments(
        ensure_parallelism(FolderSources(spark, folder).raw(PAYMENT_FILES))
    )
    return published(tables.REJECTED_PAYMENTS, payments.filter(REJECTED))


def reject_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine finished rides that have no arrival event or no matching waybill."""
    fleet = open_fleet(spark, folder)
    rides = facts.validate_rides(
        fleet.orders, fleet.events, checkpointed(fleet.waybills)
    )
    return published(tables.REJECTED_RIDES, rides.filter(REJECTED)).select(
        "ride_id",
        "event",
        "car_plate_num",
        "ride_arrival_dt",
        "ride_end_dt",
        "reason",
        "load_date",
    )


def quarantine_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily rejection rates for waybills, payments and rides, with rejection reasons."""
    fleet = open_fleet(spark, folder)
    waybills = checkpointed(parse_waybills(fleet.sources.raw(WAYBILL_FILES)))
    payments = parse_payments(ensure_parallelism(fleet.sources.raw(PAYMENT_FILES)))
    rides = facts.validate_rides(fleet.orders, fleet.events, waybills.filter(ACCEPTED))
    return quality.compute_rejection_rates(
        {"waybills": waybills, "payments": payments, "rides": rides}
    )


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of the operational tables: nulls, distinct values, padding and length."""
    sources = FolderSources(spark, folder)
    return quality.profile_columns(
        {table.name: sources.raw(table) for table in OPERATIONAL_TABLES}
    )


def unmatched_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find events, orders, plates, licences and cards with no matching key in another source."""
    return quality.find_orphan_keys(open_fleet(spark, folder))


def ride_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find rides whose events don't follow the expected lifecycle."""
    return quality.find_irregular_rides(open_fleet(spark, folder).events)
