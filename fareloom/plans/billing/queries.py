"""Jobs that reconcile fares with payments and link client accounts."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.analytics import billing, clients
from fareloom.plans.context import CLOSING_DATE, open_fleet
from fareloom.warehouse.derived import Fleet


def _get_billable_rides(fleet: Fleet) -> DataFrame:
    return billing.get_billable_rides(fleet.orders, fleet.events)


def reconcile_ride_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Match completed rides to payments one-to-one, keeping unmatched rows from both sides."""
    fleet = open_fleet(spark, folder)
    reconciled = billing.reconcile_payments(
        _get_billable_rides(fleet), fleet.numbered_payments
    )
    return reconciled.drop("client_phone", "order_dt")


def settle_leftover_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Match each unpaid ride one-to-one to the largest unmatched payment not exceeding its fare."""
    return billing.match_partial_payments(reconcile_ride_payments(spark, folder))


def card_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily statement per card: fares charged, payments received and running balance."""
    fleet = open_fleet(spark, folder)
    return billing.build_card_statement(_get_billable_rides(fleet), fleet.payments)


def debt_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fares outstanding on the closing date after FIFO payment allocation."""
    fleet = open_fleet(spark, folder)
    return billing.get_outstanding_fares(
        _get_billable_rides(fleet), fleet.payments, as_of=CLOSING_DATE
    )


def double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate payments made on the same card within one minute."""
    return billing.find_duplicate_charges(open_fleet(spark, folder).numbered_payments)


def linked_client_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group phone numbers into accounts linked directly or transitively by shared cards."""
    return clients.find_linked_accounts(open_fleet(spark, folder).orders)
