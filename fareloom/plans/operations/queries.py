"""Jobs that run the daily load and its recovery procedures, each in a scratch warehouse."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fareloom.days import ONE_DAY, Days, collect_distinct_days
from fareloom.functions.columns import exprs
from fareloom.functions.money import money_sum
from fareloom.plans.context import (
    BUSINESS_DATE,
    RUN_DATE,
    run_stages,
    create_scratch_warehouse,
)
from fareloom.sources.reader import EventCutoffSources, FolderSources
from fareloom.sources.tables import INHERITED_LEDGER
from fareloom.warehouse import clients, daily, ledger, recovery, stages, tables
from fareloom.warehouse.daily import DailyLoad
from fareloom.warehouse.totals import (
    get_min_surrogate_keys,
    count_rows_added,
    rows_removed,
    compute_table_totals,
)

_PREVIOUS_BUSINESS_DATE = BUSINESS_DATE - ONE_DAY


class _RunStopped(Exception):
    """Raised to simulate an interrupted run."""


def load_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load history, then the business date; return table totals before and after the daily run."""
    warehouse = create_scratch_warehouse(spark)
    DailyLoad(FolderSources(spark, folder), warehouse).load_history(
        through=_PREVIOUS_BUSINESS_DATE
    )
    before = compute_table_totals(warehouse.snapshot()).selectExpr(
        "table_name", "row_cnt AS rows_before"
    )
    daily.load_day(spark, RUN_DATE, folder, warehouse.root)
    after = compute_table_totals(warehouse.snapshot()).toDF(
        "table_name", "rows_after", "amount_after"
    )
    return before.join(after, "table_name")


def load_day_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published row counts after the daily load is interrupted, resumed and rerun."""
    sources = FolderSources(spark, folder)
    warehouse = create_scratch_warehouse(spark)

    def stop_before_rides(stage: str) -> None:
        if stage == "fact_rides":
            raise _RunStopped(stage)

    def get_row_counts(phase: str) -> DataFrame:
        snapshot = warehouse.snapshot()
        ledger_count = (
            snapshot.read(tables.LEDGER)
            .filter(f"date_load = DATE '{BUSINESS_DATE}'")
            .count()
        )
        return compute_table_totals(snapshot).selectExpr(
            f"'{phase}' AS phase",
            "table_name",
            "row_cnt",
            f"{ledger_count}L AS ledger_rows",
        )

    DailyLoad(sources, warehouse).load_history(through=_PREVIOUS_BUSINESS_DATE)
    with suppress(_RunStopped):
        DailyLoad(sources, warehouse, watch=stop_before_rides).run(RUN_DATE)
    phase_counts = [get_row_counts("stopped")]
    for phase in ("resumed", "repeated"):
        daily.load_day(spark, RUN_DATE, folder, warehouse.root)
        phase_counts.append(get_row_counts(phase))
    return reduce(DataFrame.union, phase_counts)


def catch_up_days(spark: SparkSession, folder: str) -> DataFrame:
    """Load every day after the legacy ledger's latest date; return rows added per day and table."""
    sources = FolderSources(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    last_loaded_date = (
        sources.raw(INHERITED_LEDGER).selectExpr("max(date_load)").first()[0]
    )
    daily_load = DailyLoad(sources, warehouse)
    daily_load.load_history(through=last_loaded_date or _PREVIOUS_BUSINESS_DATE)
    loaded_days = daily_load.catch_up(through=RUN_DATE)
    return count_rows_added(warehouse.snapshot(), loaded_days)


def load_missed_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load the legacy ledger's days, then backfill its gaps; return the effect on each table."""
    sources = FolderSources(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    ledger_entries = sources.raw(INHERITED_LEDGER)
    DailyLoad(sources, warehouse).load_together(
        ledger.get_days_in_load_order(ledger_entries)
    )
    before = warehouse.snapshot()
    gaps = collect_distinct_days(
        ledger.find_pending_days(sources, ledger_entries).filter("kind = 'gap'"),
        "date_load",
    )
    for day in gaps.dates():
        daily.load_day(spark, day + ONE_DAY, folder, warehouse.root)
    after = warehouse.snapshot()
    return (
        compute_table_totals(before)
        .selectExpr("table_name", "row_cnt AS rows_before")
        .join(
            compute_table_totals(after).toDF(
                "table_name", "rows_after", "amount_after"
            ),
            "table_name",
        )
        .join(rows_removed(before, after), "table_name")
        .select(
            "table_name", "rows_before", "rows_after", "rows_removed", "amount_after"
        )
        .join(get_min_surrogate_keys(after, gaps), "table_name", "left")
    )


def pending_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days with source data but no legacy ledger entry, along with each day's backlog."""
    sources = FolderSources(spark, folder)
    return ledger.find_pending_days(sources, sources.raw(INHERITED_LEDGER))


def backfill_payment_days(spark: SparkSession, folder: str) -> DataFrame:
    """Load the legacy ledger's payment days, backfill the rest; return daily ID ranges and totals."""
    sources = FolderSources(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    ledger_entries = sources.raw(INHERITED_LEDGER)
    with warehouse.run() as run:
        recovery.load_payment_days(
            run, sources, ledger.get_days_in_load_order(ledger_entries)
        )
        run.replace(tables.PAYMENT_LEDGER, ledger_entries)
    backfilled_days = recovery.backfill_payments(sources, warehouse)
    payments = warehouse.read(tables.FACT_PAYMENTS)
    is_backfilled = payments.load_date.isin(backfilled_days).alias("backfilled")
    return payments.groupBy("load_date", is_backfilled).agg(
        *exprs(
            "min(transaction_id) AS first_id",
            "max(transaction_id) AS last_id",
            "count(*) AS payment_cnt",
            f"{money_sum('transaction_amt')} AS amount",
        )
    )


def reload_newest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load rides as of midnight, reload the business date; return daily totals before and after."""
    sources = FolderSources(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.run() as run:
        cutoff_sources = EventCutoffSources(sources, BUSINESS_DATE)
        stages.Load(run, cutoff_sources, Days(last=BUSINESS_DATE)).perform(
            stages.RIDE_CHAIN
        )
        ledger.record_days(run, [BUSINESS_DATE])
    before = warehouse.read(tables.FACT_RIDES).selectExpr(
        "load_date", "price_amt", "true AS old"
    )
    recovery.reload_rides(sources, warehouse, BUSINESS_DATE, reports=())
    after = warehouse.read(tables.FACT_RIDES).selectExpr(
        "load_date", "price_amt", "false"
    )
    return (
        before.union(after)
        .groupBy("load_date")
        .agg(
            *exprs(
                "count_if(old) AS rows_before",
                "count_if(NOT old) AS rows_after",
                f"{money_sum('IF(old, price_amt, NULL)')} AS price_before",
                f"{money_sum('IF(old, NULL, price_amt)')} AS price_after",
            )
        )
    )


def recover_rejected_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Load all rides, retry the quarantined ones and return those recovered by a late waybill."""
    warehouse = create_scratch_warehouse(spark)
    run_stages(FolderSources(spark, folder), warehouse, stages.RIDE_CHAIN)
    recovery.retry_rejected_rides(warehouse)
    return warehouse.read(tables.RECOVERED_RIDES)


def refresh_clients_hist(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the business date's data into the stored client report and return the changed rows."""
    sources = FolderSources(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    upstream_chains = (stages.RIDE_CHAIN, [stages.dim_clients], [stages.fact_payments])
    prior_days = Days.before(BUSINESS_DATE)
    business_day = Days.only(BUSINESS_DATE)
    run_stages(sources, warehouse, *upstream_chains, days=prior_days)
    run_stages(sources, warehouse, [stages.rep_clients_hist], days=prior_days)
    before = warehouse.read(tables.REP_CLIENTS)
    run_stages(sources, warehouse, *upstream_chains, days=business_day)
    clients.refresh_report(warehouse, business_day)
    return clients.diff_report(before, warehouse.read(tables.REP_CLIENTS))
