"""Jobs that read the file drops and transfer tables to and from a relational database."""

from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.analytics import drops
from fareloom.concurrency import run_concurrently
from fareloom.functions.columns import exprs
from fareloom.functions.money import money_sum
from fareloom.operators.layout import ensure_parallelism
from fareloom.plans.context import (
    CLOSING_DATE,
    RUN_DATE,
    open_fleet,
    create_scratch_landing,
    create_scratch_warehouse,
)
from fareloom.scratch import checkpointed, new_scratch_folder
from fareloom.sources.landing import land_files
from fareloom.sources.reader import DatabaseSources, FolderSources
from fareloom.sources.tables import (
    FILE_DROPS,
    EVENTS,
    OPERATIONAL_TABLES,
    PAYMENT_FILES,
    WAYBILL_FILES,
    SourceTable,
)
from fareloom.sources.waybills import parse_valid_waybills
from fareloom.warehouse.staging import stage_day
from fareloom.warehouse.tables import FACT_PAYMENTS, FILE_RECEIPTS

PREVIEW_ROWS = 30


def _land_drop(spark: SparkSession, folder: str, file_drop: SourceTable) -> DataFrame:
    return land_files(
        FolderSources(spark, folder).raw(file_drop),
        new_scratch_folder(spark, FILE_DROPS[file_drop]),
    )


def _read_raw_drops(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        name: FolderSources(spark, folder).raw(file_drop)
        for file_drop, name in FILE_DROPS.items()
    }


def scan_waybill_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a landing folder's valid waybills into flat, typed rows with their file and position."""
    return parse_valid_waybills(_land_drop(spark, folder, WAYBILL_FILES))


def payment_file_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals for each payment file in a landing folder."""
    return drops.compute_payment_file_totals(_land_drop(spark, folder, PAYMENT_FILES))


def stage_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the business date's files from both landing folders and return a receipt per file."""
    warehouse = create_scratch_warehouse(spark)
    stage_day(spark, RUN_DATE, create_scratch_landing(spark, folder), warehouse.root)
    return warehouse.read(FILE_RECEIPTS).drop("load_date")


def landing_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise both file drops by landing date, including empty and redelivered files."""
    return drops.build_file_inventory(_read_raw_drops(spark, folder))


def listing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each landed file's date from its directory listing as of the closing date."""
    return drops.check_listing_dates(_read_raw_drops(spark, folder), CLOSING_DATE)


def preview_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic preview of the first 30 raw ride events, ordered by ride and time."""
    sort_keys = map(F.asc_nulls_last, ("ride", "dt", "event", "car_plate_num"))
    return (
        FolderSources(spark, folder).raw(EVENTS).orderBy(*sort_keys).limit(PREVIEW_ROWS)
    )
