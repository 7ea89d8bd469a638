"""Control totals computed from the warehouse to reconcile a job's published output."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from fareloom.days import ALL_DAYS, Days
from fareloom.functions.columns import exprs, comma_separated
from fareloom.functions.money import round_money
from fareloom.operators.joins import skew_join
from fareloom.warehouse import tables
from fareloom.warehouse.store import Snapshot, Table

_AMOUNT_COLUMNS = {
    tables.FACT_PAYMENTS: "transaction_amt",
    tables.FACT_RIDES: "price_amt",
    tables.REP_PAYOUTS: "amount",
    tables.REP_CLIENTS: "debt_amt",
}

_PERSONNEL_NUMBER_COLUMNS = {"personnel_num", "driver_pers_num"}

# Maps each incrementally loaded table to an expression for the business date a row was added.
_ADDED_DATE_COLUMNS = {
    tables.DIM_DRIVERS: "start_dt",
    tables.DIM_CARS: "start_dt",
    tables.DIM_CLIENTS: "start_dt",
    tables.FACT_WAYBILLS: "load_date",
    tables.FACT_PAYMENTS: "load_date",
    tables.FACT_RIDES: "load_date",
    tables.REP_PAYOUTS: "date_sub(report_dt, 1)",
}


def compute_table_totals(snapshot: Snapshot) -> DataFrame:
    """Return each published table's ``row_cnt`` and the sum of its money column as ``amount``."""
    total_dfs = (
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_cnt",
            round_money(f"sum({_AMOUNT_COLUMNS.get(table, 'NULL')})") + " AS amount",
        )
        for table in tables.PUBLISHED_TABLES
    )
    return reduce(DataFrame.union, total_dfs)


def count_rows_added(snapshot: Snapshot, days: Sequence[date]) -> DataFrame:
    """Count the rows added to each table, one result row per day. ``days`` must be consecutive."""
    date_range = Days(min(days, default=date.max), max(days, default=date.min))
    date_literals = comma_separated(f"DATE '{day}'" for day in days)
    calendar_df = snapshot.spark.sql(
        f"SELECT explode(CAST(array({date_literals}) AS ARRAY<DATE>)) AS date_load, '' AS table_name"
    )
    added_dfs = (
        snapshot.read(table)
        .filter(date_range.holds(date_expr))
        .selectExpr(f"to_date({date_expr})", f"'{table.name}'")
        for table, date_expr in _ADDED_DATE_COLUMNS.items()
    )
    count_exprs = (
        f"count_if(table_name = '{table.name}') AS {table.name}"
        for table in _ADDED_DATE_COLUMNS
    )
    return (
        reduce(DataFrame.union, added_dfs, calendar_df)
        .groupBy("date_load")
        .agg(*exprs(*count_exprs))
    )


def rows_removed(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count the rows of each published table updated or deleted between the two snapshots."""
    affected_days = {
        table: _get_affected_days(before, after, table)
        for table in tables.PUBLISHED_TABLES
    }
    count_dfs = (
        read_with_natural_keys(before, table, days)
        .exceptAll(read_with_natural_keys(after, table, days))
        .selectExpr(f"'{table.name}' AS table_name", "count(*) AS rows_removed")
        for table, days in affected_days.items()
    )
    return reduce(DataFrame.union, count_dfs)


def _get_affected_days(before: Snapshot, after: Snapshot, table: Table) -> Days:
    """Return the partition date range in which rows of ``table`` may have been updated or deleted.

    Folders are immutable, so a row changes only when its folder is replaced, or when its
    personnel number resolves to a different license or no longer resolves.
    """
    if not table.day or table.key:
        return ALL_DAYS
    if _PERSONNEL_NUMBER_COLUMNS & set(table.columns):
        return Days.of(before.days_of(table))
    return Days.of(before.days_replaced(table, after))


def read_with_natural_keys(
    snapshot: Snapshot, table: Table, days: Days = ALL_DAYS
) -> DataFrame:
    """Read the table, replacing load-order-dependent personnel numbers with license numbers."""
    df = snapshot.read(table, days)
    for key_col in _PERSONNEL_NUMBER_COLUMNS & set(table.columns):
        drivers_df = snapshot.read(tables.DIM_DRIVERS)
        licenses_df = drivers_df.selectExpr(
            f"personnel_num AS {key_col}", "driver_license_num AS licence"
        )
        df = skew_join(df, licenses_df, [key_col]).drop(key_col)
    return df


def get_min_surrogate_keys(snapshot: Snapshot, days: Days) -> DataFrame:
    """Return the minimum surrogate key of the rows added in ``days``, for each table with one."""
    key_columns = {
        tables.DIM_DRIVERS: "personnel_num",
        tables.FACT_PAYMENTS: "transaction_id",
    }
    min_key_dfs = (
        snapshot.read(table)
        .filter(days.holds(_ADDED_DATE_COLUMNS[table]))
        .selectExpr(f"'{table.name}' AS table_name", f"min({key_col}) AS first_new_id")
        for table, key_col in key_columns.items()
    )
    return reduce(DataFrame.union, min_key_dfs)
