"""The ledger of loaded days. It has one row per day and run, regardless of data volume."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.days import ALL_DAYS, Days
from fareloom.functions.columns import exprs, comma_separated
from fareloom.operators.numbering import get_max_key
from fareloom.sources.reader import Sources
from fareloom.sources.tables import CARS, DRIVERS, ORDERS, PAYMENT_FILES, WAYBILL_FILES
from fareloom.warehouse.store import Run, Snapshot, Table
from fareloom.warehouse.tables import LEDGER

_VOLUME_COLUMNS = {
    DRIVERS: "driver_cnt",
    CARS: "car_cnt",
    ORDERS: "order_cnt",
    WAYBILL_FILES: "waybill_file_cnt",
    PAYMENT_FILES: "payment_file_cnt",
}


def get_days_in_load_order(entries: DataFrame) -> list[date]:
    """Return the distinct days in ``entries``, in the order they were first loaded."""
    sorted_entries = sorted(entries.select("id_load", "date_load").collect())
    return list(dict.fromkeys(day for _, day in sorted_entries))


def get_loaded_days(snapshot: Snapshot, ledger: Table = LEDGER) -> set[date]:
    """Return every day recorded in the ledger, not just the most recently loaded one."""
    return (
        set(get_days_in_load_order(snapshot.read(ledger)))
        if snapshot.has(ledger)
        else set()
    )


def record_days(run: Run, days: Sequence[date], ledger: Table = LEDGER) -> None:
    """Add an entry for each of ``days`` with sequential IDs, keeping the ledger in one file."""
    entries = run.read(ledger)
    last_id = get_max_key(entries, "id_load") if run.has(ledger) else 0
    values = comma_separated(
        f"({load_id}L, DATE '{day}')"
        for load_id, day in enumerate(days, start=last_id + 1)
    )
    run.replace(ledger, entries.union(run.spark.sql(f"VALUES {values}")).coalesce(1))


def count_source_rows_by_day(sources: Sources, days: Days = ALL_DAYS) -> DataFrame:
    """Return one row per day that has source data, with the row count of each source."""
    tagged_dfs = (
        sources.raw(table, days).selectExpr(
            f"to_date({table.time}) AS date_load", f"'{name}' AS kind"
        )
        for table, name in _VOLUME_COLUMNS.items()
    )
    count_exprs = (
        f"count_if(kind = '{name}') AS {name}" for name in _VOLUME_COLUMNS.values()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("date_load")
        .agg(*exprs(*count_exprs))
    )


def find_pending_days(sources: Sources, entries: DataFrame) -> DataFrame:
    """Find unloaded days with source data, marked ``gap`` if a later day is loaded, else ``new``."""
    latest_loaded_day = entries.selectExpr("max(date_load)").scalar()
    return (
        count_source_rows_by_day(sources)
        .join(entries, "date_load", "left_anti")
        .withColumn(
            "kind",
            F.when(F.col("date_load") < latest_loaded_day, "gap").otherwise("new"),
        )
        .select("date_load", "kind", *_VOLUME_COLUMNS.values())
    )
