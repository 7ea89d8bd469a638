"""Load one day's files from the landing zone into staging and record a receipt for each file."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareloom.concurrency import run_concurrently
from fareloom.days import ONE_DAY, Days
from fareloom.functions.columns import exprs
from fareloom.functions.times import truncate_to_second
from fareloom.scratch import checkpointed
from fareloom.sources.landing import read_drop
from fareloom.sources.payments import parse_payments
from fareloom.sources.tables import (
    FILE_DROPS,
    PAYMENT_FILES,
    WAYBILL_FILES,
    SourceTable,
)
from fareloom.sources.waybills import parse_waybills
from fareloom.warehouse import tables
from fareloom.warehouse.facts import ACCEPTED, REJECTED
from fareloom.warehouse.store import Run, Warehouse

# Maps each file drop to its parser, staging table and quarantine table.
_STAGING_ROUTES = {
    WAYBILL_FILES: (parse_waybills, tables.STAGED_WAYBILLS, tables.REJECTED_WAYBILLS),
    PAYMENT_FILES: (parse_payments, tables.STAGED_PAYMENTS, tables.REJECTED_PAYMENTS),
}


def stage_day(
    spark: SparkSession,
    run_date: date,
    landing: str,
    warehouse: str,
    days_back: int = 1,
) -> None:
    """Stage the files modified on the day ``days_back`` days before ``run_date``.

    ``landing`` contains both file drops. Staged rows, quarantined rows and file receipts are
    committed atomically. A rerun overwrites that day's data, even if it no longer has any files.
    """
    day = Days.only(run_date - ONE_DAY * days_back)
    with Warehouse(spark, warehouse).run() as run:
        tasks = (
            partial(_stage_drop, run, landing, drop, day) for drop in _STAGING_ROUTES
        )
        run.replace_days(
            tables.FILE_RECEIPTS, DataFrame.union(*run_concurrently(spark, *tasks)), day
        )


def _stage_drop(run: Run, landing: str, drop: SourceTable, day: Days) -> DataFrame:
    """Stage a file drop's valid rows, quarantine the invalid ones and return its file receipts."""
    parse, staging_table, quarantine_table = _STAGING_ROUTES[drop]
    files_df = checkpointed(read_drop(run.spark, f"{landing}/{FILE_DROPS[drop]}", day))
    parsed_df = checkpointed(parse(files_df))
    run_concurrently(
        run.spark,
        partial(run.replace_days, staging_table, parsed_df.filter(ACCEPTED), day),
        partial(run.replace_days, quarantine_table, parsed_df.filter(REJECTED), day),
    )
    counts_df = parsed_df.groupBy("file_name").agg(
        *exprs(
            f"count_if({ACCEPTED}) AS valid_cnt",
            f"count_if({REJECTED}) AS rejected_cnt",
        )
    )
    return files_df.join(counts_df, "file_name", "left").selectExpr(
        f"'{FILE_DROPS[drop]}' AS folder",
        "file_name",
        f"{truncate_to_second('modified_at')} AS modified_at",
        "octet_length(body) AS byte_cnt",
        "nvl(valid_cnt, 0) AS valid_cnt",
        "nvl(rejected_cnt, 0) AS rejected_cnt",
        "to_date(modified_at) AS load_date",
    )
