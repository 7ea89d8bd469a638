"""Jobs that maintain the legacy client dimension and query SCD Type 2 history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.analytics import history
from fareloom.days import Days
from fareloom.functions.text import trim_white_space
from fareloom.plans.context import (
    BUSINESS_DATE,
    FIRST_DATE,
    open_fleet,
    run_stages,
    create_seeded_warehouse,
)
from fareloom.sources.reader import FolderSources
from fareloom.sources.tables import INHERITED_CLIENTS, INHERITED_LEDGER, ORDERS
from fareloom.warehouse import clients, ledger, stages
from fareloom.warehouse.dimensions import CAR_DIMENSION, CLIENT_DIMENSION
from fareloom.warehouse.facts import ACCEPTED
from fareloom.warehouse.tables import DIM_CLIENTS


def merge_stored_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all orders newer than the stored versions into the legacy client dimension."""
    sources = FolderSources(spark, folder)
    warehouse = create_seeded_warehouse(DIM_CLIENTS, sources.raw(INHERITED_CLIENTS))
    clients.merge_into_inherited(sources, warehouse)
    return warehouse.read(DIM_CLIENTS)


def merge_missed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the days missing from the ledger and return the client versions removed and added."""
    sources = FolderSources(spark, folder)
    orders = sources.read(ORDERS)
    in_ledger = F.to_date("dt").isin(
        ledger.get_days_in_load_order(sources.raw(INHERITED_LEDGER))
    )
    loaded_orders = orders.filter(in_ledger)
    missed_orders = orders.filter(~in_ledger)
    versions = CLIENT_DIMENSION.versions(CLIENT_DIMENSION.conform(loaded_orders))
    warehouse = create_seeded_warehouse(DIM_CLIENTS, versions)
    before = warehouse.read(DIM_CLIENTS).drop("deleted_flag")
    clients.merge_late_orders(warehouse, loaded_orders, missed_orders)
    return history.diff_snapshots(
        before, warehouse.read(DIM_CLIENTS).drop("deleted_flag")
    )


def reset_client_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate the legacy client dimension, rebuild it from orders and return totals per stage."""
    sources = FolderSources(spark, folder)
    warehouse = create_seeded_warehouse(DIM_CLIENTS, sources.raw(INHERITED_CLIENTS))
    versions_by_stage = {"stored": warehouse.read(DIM_CLIENTS)}
    clients.truncate_dimension(warehouse)
    versions_by_stage["emptied"] = warehouse.read(DIM_CLIENTS)
    run_stages(sources, warehouse, [stages.dim_clients])
    versions_by_stage["rebuilt"] = warehouse.read(DIM_CLIENTS)
    totals = (
        versions.selectExpr(
            f"'{stage}' AS stage",
            "count(*) AS version_cnt",
            "count_if(end_dt IS NULL) AS open_cnt",
            f"count(DISTINCT {trim_white_space('phone_num')}) AS phone_cnt",
            "min(start_dt) AS first_start_dt",
        )
        for stage, versions in versions_by_stage.items()
    )
    return reduce(DataFrame.union, totals)


def compare_stored_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each client's latest legacy and last used cards: new, dormant, same or changed."""
    sources = FolderSources(spark, folder)
    return history.compare_cards(sources.read(INHERITED_CLIENTS), sources.read(ORDERS))


def audit_stored_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit legacy clients for duplicates, gaps, overlaps, redundant versions and open count != 1."""
    return history.audit_client_versions(
        FolderSources(spark, folder).read(INHERITED_CLIENTS)
    )


def repair_stored_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the legacy client dimension as a consistent SCD Type 2 history."""
    warehouse = create_seeded_warehouse(
        DIM_CLIENTS, FolderSources(spark, folder).raw(INHERITED_CLIENTS)
    )
    clients.repair_dimension(warehouse)
    return warehouse.read(DIM_CLIENTS)


def driver_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List every field-level change to driver records, including those that create no version."""
    return history.build_driver_change_log(open_fleet(spark, folder).driver_edits)


def rides_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Join each ride fact to the car, driver and client versions valid when the car arrived."""
    fleet = open_fleet(spark, folder)
    return history.join_dimensions_point_in_time(
        fleet.fact_rides, fleet.dim_cars, fleet.dim_drivers, fleet.dim_clients
    )


def fleet_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Count active and retired cars by model at the end of each day through the business date."""
    changes = CAR_DIMENSION.changes(FolderSources(spark, folder))
    return history.build_daily_fleet_snapshot(changes, Days(FIRST_DATE, BUSINESS_DATE))


def client_hist_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rides, cancellations and fares per client version, with running totals."""
    fleet = open_fleet(spark, folder)
    return history.aggregate_rides_by_client_version(
        fleet.matched_rides.filter(ACCEPTED), fleet.dim_clients
    )
