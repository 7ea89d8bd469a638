"""Intermediate results of the daily load, for tracing a metric's lineage back to its sources."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fareloom.analytics.history import diff_snapshots
from fareloom.days import ALL_DAYS, Days
from fareloom.functions.money import STANDARD_TERMS
from fareloom.operators.running import lag_struct, add_running_aggregates, time_slices
from fareloom.plans.context import (
    BUSINESS_DATE,
    open_fleet,
    run_stages,
    create_scratch_landing,
    create_scratch_warehouse,
)
from fareloom.scratch import new_scratch_folder
from fareloom.sources.landing import land_files, read_drop, stream_drop, write_drop
from fareloom.sources.payments import parse_payments
from fareloom.sources.reader import FolderSources
from fareloom.sources.tables import (
    CARS,
    DRIVERS,
    FILE_DROPS,
    ORDERS,
    PAYMENT_FILES,
    SourceTable,
)
from fareloom.streaming.files import PAYMENT_LINES, ingest_payments
from fareloom.streaming.sink import WarehouseSink
from fareloom.warehouse import events, facts, reports, stages, tables
from fareloom.warehouse.dimensions import CLIENT_DIMENSION


def _read_with_load_date(
    spark: SparkSession, folder: str, table: SourceTable
) -> DataFrame:
    df = FolderSources(spark, folder).read(table, ALL_DAYS)
    return df.selectExpr("*", f"to_date({table.time}) AS load_date")


def scan_driver_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read driver updates with strings trimmed and ``load_date`` added."""
    return _read_with_load_date(spark, folder, DRIVERS)


def scan_car_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read car updates with strings trimmed and ``load_date`` added."""
    return _read_with_load_date(spark, folder, CARS)


def scan_ride_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read orders sorted by time, with strings trimmed and ``load_date`` added."""
    return _read_with_load_date(spark, folder, ORDERS).orderBy("dt", "ride_id")


def scan_ride_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read valid ride events: those with a timestamp and a known event name."""
    return events.filter_events(open_fleet(spark, folder).events, *events.EVENT_NAMES)


def scan_files_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Read the business date's files from the two fully populated landing folders."""
    landing = create_scratch_landing(spark, folder)
    file_dfs = (
        read_drop(spark, f"{landing}/{name}", Days.only(BUSINESS_DATE)).selectExpr(
            f"'{name}' AS folder",
            "file_name",
            "to_date(modified_at) AS load_date",
            "body",
        )
        for name in FILE_DROPS.values()
    )
    return reduce(DataFrame.union, file_dfs)


def scan_payment_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment line in a landing folder with its parsed fields and any reject reason."""
    archived_files = FolderSources(spark, folder).raw(PAYMENT_FILES)
    lines = parse_payments(
        land_files(archived_files, new_scratch_folder(spark, "payments"))
    )
    return lines.select(*PAYMENT_LINES.columns, "reason")


def ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a landing folder in two runs of the same stream and return the valid payment lines.

    The newer files land first, so the second run must detect files older than those it has
    already processed.
    """
    sources = FolderSources(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    landing = new_scratch_folder(spark, "payments")
    journal = new_scratch_folder(spark, "journal")
    for days in (Days(first=BUSINESS_DATE), Days.before(BUSINESS_DATE)):
        write_drop(sources.raw(PAYMENT_FILES, days), landing)
        files = stream_drop(spark, landing, journal)
        ingest_payments(WarehouseSink(warehouse), files).awaitTermination()
    return warehouse.read(PAYMENT_LINES)


def scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the SCD2 driver dimension before and after merging updates since the business date."""
    sources = FolderSources(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    run_stages(
        sources, warehouse, [stages.dim_drivers], days=Days.before(BUSINESS_DATE)
    )
    before = warehouse.read(tables.DIM_DRIVERS)
    run_stages(sources, warehouse, [stages.dim_drivers], days=Days(first=BUSINESS_DATE))
    return diff_snapshots(before, warehouse.read(tables.DIM_DRIVERS))


def filter_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return each car's current version without scanning its historical versions."""
    warehouse = create_scratch_warehouse(spark)
    run_stages(FolderSources(spark, folder), warehouse, [stages.dim_cars])
    return warehouse.snapshot().read_open(tables.DIM_CARS)


def filter_card_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders where a phone number's card changed, creating a new client version."""
    card_uses = CLIENT_DIMENSION.changes(FolderSources(spark, folder))
    slices = time_slices(card_uses, "start_dt")
    return (
        add_running_aggregates(
            card_uses,
            ["phone_num"],
            ["start_dt", "ride_id"],
            slices,
            prior=lag_struct("card_num"),
        )
        .filter("prior IS NOT NULL AND NOT prior.card_num <=> card_num")
        .selectExpr(
            "phone_num", "ride_id", "start_dt", "prior.card_num AS old_card", "card_num"
        )
    )


def join_driver_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Join each waybill to its driver's first (paid) version and the version as of shift start."""
    fleet = open_fleet(spark, folder)
    waybills = fleet.waybills
    for version in ("first", "valid"):
        resolved = facts.resolve_drivers(waybills, fleet.dim_drivers, version)
        waybills = resolved.withColumnRenamed("driver_pers_num", f"{version}_pers_num")
    return waybills


def join_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the event log to one row per ride, with the earliest timestamp of each event."""
    return events.get_event_times(open_fleet(spark, folder).events, *events.EVENT_NAMES)


def join_finished_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders joined to their terminal events, before validation."""
    return open_fleet(spark, folder).finished_rides


def join_shift_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ride fact with the waybill used to resolve its driver."""
    return (
        open_fleet(spark, folder)
        .matched_rides.filter(facts.ACCEPTED)
        .select(
            "ride_id",
            "car_plate_num",
            "ride_arrival_dt",
            "shift.waybill_num",
            "shift.work_start_dt",
            "driver_pers_num",
        )
    )


def fn_net_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Return payout line items: the unrounded net fare of each payable ride."""
    net_fare = STANDARD_TERMS.net_fare("price_amt", "distance_val")
    return (
        open_fleet(spark, folder)
        .fact_rides.filter(reports.PAYABLE)
        .selectExpr(
            "driver_pers_num AS personnel_num",
            f"{reports.PAYOUT_DATE} AS report_dt",
            "ride_id",
            "price_amt",
            "distance_val",
            f"CAST({net_fare} AS DECIMAL(18, 6)) AS net_fare",
        )
    )


def agg_daily_work(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate working time per driver and day, including days without overtime."""
    return reports.compute_daily_work(open_fleet(spark, folder).fact_waybills)


def join_client_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the phone-to-card mapping that the client report uses to attribute payments."""
    return reports.get_client_cards(open_fleet(spark, folder).dim_clients)


def join_ride_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return client report line items: each phone number's fares and their matching payments."""
    fleet = open_fleet(spark, folder)
    return reports.match_fares_to_payments(
        fleet.fact_rides, fleet.dim_clients, fleet.payments
    )
