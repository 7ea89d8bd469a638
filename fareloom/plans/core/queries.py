"""Jobs that build each of the ten core warehouse tables over all dates and read it back."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.days import Days
from fareloom.plans.context import (
    BUSINESS_DATE,
    open_fleet,
    published,
    run_stages,
    create_scratch_warehouse,
)
from fareloom.sources.reader import FolderSources
from fareloom.warehouse import reports, stages, tables
from fareloom.warehouse.store import Table


def _run_full_load(
    spark: SparkSession, folder: str, chain: stages.Chain, table: Table
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    run_stages(FolderSources(spark, folder), warehouse, chain)
    return warehouse.read(table)


def _run_incremental_load(
    spark: SparkSession, folder: str, stage: stages.Stage, table: Table
) -> DataFrame:
    """Run a historical load, then an incremental load from the business date onward."""
    warehouse = create_scratch_warehouse(spark)
    for days in (Days.before(BUSINESS_DATE), Days(first=BUSINESS_DATE)):
        run_stages(FolderSources(spark, folder), warehouse, [stage], days=days)
    return warehouse.read(table)


def dim_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the driver dimension, with a new version and personnel number per payout card change."""
    return _run_incremental_load(spark, folder, stages.dim_drivers, tables.DIM_DRIVERS)


def dim_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Build the car dimension, keyed by plate, with a new version for every update."""
    return _run_incremental_load(spark, folder, stages.dim_cars, tables.DIM_CARS)


def dim_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Build the client dimension, keyed by phone number, with a new version per card change."""
    return _run_incremental_load(spark, folder, stages.dim_clients, tables.DIM_CLIENTS)


def fact_waybills(spark: SparkSession, folder: str) -> DataFrame:
    """Load shifts from the waybill files, resolving each licence to a personnel number."""
    chain = [stages.dim_drivers, stages.fact_waybills]
    return _run_full_load(spark, folder, chain, tables.FACT_WAYBILLS)


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid lines from the payment files and assign consecutive transaction IDs."""
    return _run_incremental_load(
        spark, folder, stages.fact_payments, tables.FACT_PAYMENTS
    )


def fact_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Load completed and cancelled rides with arrival and start times and the driver on shift."""
    return _run_full_load(spark, folder, stages.RIDE_CHAIN, tables.FACT_RIDES)


def rep_drivers_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Report each driver's payout card and daily payout: fares less commission, fuel and wear."""
    fleet = open_fleet(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.run() as run:
        stages.store_payouts(
            stages.Load(run, fleet.sources), fleet.fact_rides, fleet.dim_drivers
        )
    return warehouse.read(tables.REP_PAYOUTS)


def rep_drivers_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report rides over 85 km/h, each with the driver's count of prior violations."""
    fleet = open_fleet(spark, folder)
    return published(
        tables.REP_VIOLATIONS, reports.build_violations_report(fleet.fact_rides)
    )


def rep_drivers_overtime(spark: SparkSession, folder: str) -> DataFrame:
    """Report the days on which a driver's waybills total more than seven hours."""
    return published(
        tables.REP_OVERTIME,
        reports.build_overtime_report(open_fleet(spark, folder).fact_waybills),
    )


def rep_clients_hist(spark: SparkSession, folder: str) -> DataFrame:
    """Report lifetime rides, cancellations, spend and debt per client phone number."""
    return published(tables.REP_CLIENTS, open_fleet(spark, folder).client_report)
