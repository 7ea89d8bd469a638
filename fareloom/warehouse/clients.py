"""Maintenance jobs for the SCD2 client dimension and the client report."""

from functools import partial

from pyspark.sql import DataFrame

from fareloom.concurrency import run_concurrently
from fareloom.days import ALL_DAYS, Days
from fareloom.functions.columns import exprs, comma_separated
from fareloom.functions.text import trim_string_columns
from fareloom.operators.joins import skew_join, bloom_prefilter
from fareloom.operators.versions import Versioning
from fareloom.scratch import checkpointed
from fareloom.sources.reader import Sources
from fareloom.warehouse import reports
from fareloom.warehouse.dimensions import CLIENT_DIMENSION
from fareloom.warehouse.store import Warehouse
from fareloom.warehouse.tables import (
    DIM_CLIENTS,
    FACT_PAYMENTS,
    FACT_RIDES,
    LATE_CLIENT_CHANGES,
    REP_CLIENTS,
)

_PHONE_KEY = ["phone_num"]


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the ``start_dt`` and ``card_num`` of the latest version for each phone number.

    The history may be inconsistent. Ties on ``start_dt`` prefer an open version, then the highest
    card number.
    """
    return (
        versions.groupBy(_PHONE_KEY)
        .agg(*exprs("max(struct(start_dt, end_dt IS NULL, card_num)) AS latest"))
        .select("phone_num", "latest.start_dt", "latest.card_num")
    )


def merge_into_inherited(
    sources: Sources, warehouse: Warehouse, days: Days = ALL_DAYS
) -> None:
    """Merge orders into a legacy client dimension whose history can't be rebuilt.

    The history may have gaps and any number of open versions, so changes are applied on top of each
    phone number's latest version. A new version closes all open rows for that number and leaves
    other rows unchanged. Orders that aren't newer than the latest version are quarantined in
    ``LATE_CLIENT_CHANGES``. Rerunning the merge leaves the dimension unchanged.
    """
    versioning = CLIENT_DIMENSION.versioning
    with warehouse.run() as run:
        existing = trim_string_columns(run.read(DIM_CLIENTS))
        latest = get_latest_versions(existing)
        new_changes, late_changes = versioning.split_late(
            latest, CLIENT_DIMENSION.changes(sources, days)
        )
        extended = checkpointed(versioning.extend(latest, new_changes))
        # Rows representing existing versions have no source order, so their ride_id is null.
        end_dates = extended.filter("ride_id IS NULL").selectExpr(
            "phone_num", "end_dt AS closed_dt"
        )
        updated = skew_join(existing, end_dates, _PHONE_KEY).selectExpr(
            "* EXCEPT (end_dt, closed_dt)", "coalesce(end_dt, closed_dt) AS end_dt"
        )
        merged = updated.unionByName(
            extended.filter("ride_id IS NOT NULL").drop("ride_id")
        )
        quarantined = late_changes.selectExpr(
            "phone_num AS natural_key",
            "start_dt",
            "to_json(struct(*)) AS change",
            "to_date(start_dt) AS load_date",
        )
        run_concurrently(
            run.spark,
            partial(run.replace, DIM_CLIENTS, merged),
            partial(run.replace_days, LATE_CLIENT_CHANGES, quarantined, days),
        )


def merge_late_orders(
    warehouse: Warehouse, loaded_orders: DataFrame, late_orders: DataFrame
) -> None:
    """Merge ``late_orders`` of any age into the dimension built from ``loaded_orders``."""
    loaded_changes, late_changes = map(
        CLIENT_DIMENSION.conform, (loaded_orders, late_orders)
    )
    with warehouse.run() as run:
        merged = CLIENT_DIMENSION.versioning.splice(
            run.read(DIM_CLIENTS), loaded_changes, late_changes
        )
        run.replace(DIM_CLIENTS, merged.versions)


def repair_versions(versions: DataFrame) -> DataFrame:
    """Rebuild the history with no gaps or overlaps and one open version per phone number.

    Rows with the same ``start_dt`` are deduplicated, preferring an open version, then the latest
    ``end_dt``.
    """
    deduplicated = (
        versions.groupBy("phone_num", "start_dt")
        .agg(
            *exprs(
                "max(struct(end_dt IS NULL, end_dt, card_num, deleted_flag)) AS kept"
            )
        )
        .select("phone_num", "start_dt", "kept.card_num", "kept.deleted_flag")
    )
    return Versioning("phone_num", tracked=["card_num"]).build(deduplicated)


def repair_dimension(warehouse: Warehouse) -> None:
    """Overwrite the client dimension with the result of ``repair_versions``."""
    with warehouse.run() as run:
        run.replace(
            DIM_CLIENTS, repair_versions(trim_string_columns(run.read(DIM_CLIENTS)))
        )


def truncate_dimension(warehouse: Warehouse) -> None:
    """Truncate the client dimension so that it can be rebuilt from the orders."""
    with warehouse.run() as run:
        run.truncate(DIM_CLIENTS)


def diff_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the client report rows in ``after`` that are new or differ from ``before``."""
    metric_cols = [name for name in REP_CLIENTS.columns if name != "phone_num"]
    previous = before.selectExpr(
        "phone_num", f"struct({comma_separated(metric_cols)}) AS old"
    )
    return (
        after.join(previous, "phone_num", "left")
        .filter(f"NOT old <=> struct({comma_separated(metric_cols)})")
        .selectExpr(
            "phone_num",
            "IF(old IS NULL, 'insert', 'update') AS change",
            *metric_cols,
            "old.debt_amt AS debt_before",
        )
    )


def refresh_report(warehouse: Warehouse, days: Days) -> None:
    """Incrementally refresh the client report for ``days``, whose facts must already be loaded.

    Only clients with a ride, a card change or a payment on any of their cards are recomputed, over
    their full history. Only new or changed rows are upserted.
    """
    with warehouse.run() as run:
        rides, clients, payments = map(
            run.read, (FACT_RIDES, DIM_CLIENTS, FACT_PAYMENTS)
        )
        paid_cards = (
            payments.filter(days.holds("load_date")).select("card_num").distinct()
        )
        affected_phones = checkpointed(
            skew_join(
                reports.get_client_cards(clients), paid_cards, ["card_num"], "left_semi"
            )
            .select("phone_num")
            .union(clients.filter(days.holds("start_dt")).select("phone_num"))
            .union(rides.filter(days.holds("load_date")).select("client_phone_num"))
            .distinct()
        )
        versions = checkpointed(
            skew_join(clients, affected_phones, _PHONE_KEY, "left_semi")
        )
        # Bloom filtering avoids a shuffle. The semi join below removes the false positives.
        recomputed = reports.client_history(
            bloom_prefilter(
                rides, affected_phones.toDF("client_phone_num"), "client_phone_num"
            ),
            versions,
            bloom_prefilter(payments, reports.get_client_cards(versions), "card_num"),
        )
        current = recomputed.join(affected_phones, _PHONE_KEY, "left_semi")
        run.upsert(REP_CLIENTS, diff_report(run.read(REP_CLIENTS), current))
