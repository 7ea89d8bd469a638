"""Fare and payment reconciliation. Payments have no ride ID, so match on card, amount and time."""

from datetime import date

from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs
from fareloom.functions.money import round_money, money_sum
from fareloom.functions.text import normalise_card_number
from fareloom.functions.times import seconds_between
from fareloom.operators.matching import match_greedily
from fareloom.operators.running import (
    FRAME_THROUGH_CURRENT_ROW,
    lag_struct,
    add_running_aggregates,
    time_slices,
    total,
)
from fareloom.scratch import checkpointed
from fareloom.warehouse.events import get_completed_rides

CURRENT_DEBT_DAYS = 7
OVERDUE_DEBT_DAYS = 21


def get_billable_rides(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return completed orders with a positive price and a card, normalised to match payments."""
    billable_orders = orders.filter("price > 0 AND card_num != ''").selectExpr(
        "* EXCEPT (card_num)", f"{normalise_card_number('card_num')} AS card_num"
    )
    return get_completed_rides(billable_orders, events).drop("plate_num")


def reconcile_payments(rides: DataFrame, payments: DataFrame) -> DataFrame:
    """Match billable rides to payments one-to-one, in time order within each card and amount.

    Unmatched rides are ``unpaid`` and unmatched payments are ``unexplained``. The output includes
    each ride's ``client_phone`` and ``order_dt``.
    """
    match_keys = ["card_num", "amount"]
    ranked_charges = add_running_aggregates(
        rides.selectExpr(
            "card_num",
            "price AS amount",
            "ride_id",
            "ride_end_dt",
            "client_phone",
            "dt AS order_dt",
        ),
        match_keys,
        ["ride_end_dt", "ride_id"],
        time_slices(rides, "ride_end_dt"),
        turn=total("1"),
    )
    # Use sampled range partitioning: time buckets can't split duplicates that share a timestamp.
    ranked_payments = add_running_aggregates(
        payments.selectExpr(
            "card_num", "transaction_amt AS amount", "transaction_id", "transaction_dt"
        ),
        match_keys,
        ["transaction_dt", "transaction_id"],
        turn=total("1"),
    )
    return ranked_charges.join(
        ranked_payments, [*match_keys, "turn"], "full"
    ).selectExpr(
        *match_keys,
        "ride_id",
        "ride_end_dt",
        "transaction_id",
        "transaction_dt",
        """CASE WHEN ride_id IS NULL THEN 'unexplained'
                WHEN transaction_id IS NULL THEN 'unpaid'
                ELSE 'matched'
           END AS status""",
        "client_phone",
        "order_dt",
    )


def match_partial_payments(reconciled: DataFrame) -> DataFrame:
    """Match unpaid rides, oldest first, to their card's largest unexplained payment up to the fare.

    Uses the same rule as the client report, except that each payment is matched at most once.
    """
    unmatched = checkpointed(
        reconciled.filter("status != 'matched' AND amount > 0").select(
            "card_num", "amount", "ride_id", "ride_end_dt", "transaction_id"
        )
    )
    rides = unmatched.filter("ride_id IS NOT NULL")
    payments = unmatched.filter("ride_id IS NULL")
    matches = match_greedily(
        rides.selectExpr(
            "card_num AS pool", "amount", "ride_id AS id", "ride_end_dt AS turn"
        ),
        payments.selectExpr("card_num AS pool", "amount", "transaction_id AS id"),
    ).toDF("ride_id", "transaction_id")
    paid = matches.join(
        payments.selectExpr("transaction_id", "amount AS paid"), "transaction_id"
    )
    return (
        rides.drop("transaction_id")
        .join(paid, "ride_id", "left")
        .selectExpr(
            "ride_id",
            "card_num",
            "amount AS price",
            "transaction_id",
            "CAST(coalesce(paid, 0) AS DECIMAL(12, 2)) AS paid_amt",
            "CAST(amount - coalesce(paid, 0) AS DECIMAL(12, 2)) AS debt_amt",
        )
    )


def build_card_statement(rides: DataFrame, payments: DataFrame) -> DataFrame:
    """Return daily charges, payments and running balance per card. A negative balance is debt.

    The balance is computed over daily totals, so a window partition has at most one row per day.
    """
    charges = rides.selectExpr(
        "card_num",
        "to_date(ride_end_dt) AS balance_date",
        "price AS charged",
        "NULL AS paid",
    )
    receipts = payments.selectExpr(
        "card_num", "to_date(transaction_dt)", "NULL", "transaction_amt"
    )
    window_spec = (
        f"PARTITION BY card_num ORDER BY balance_date {FRAME_THROUGH_CURRENT_ROW}"
    )
    return (
        charges.union(receipts)
        .groupBy("card_num", "balance_date")
        .agg(
            *exprs(
                f"{money_sum('charged')} AS charged_amt",
                f"{money_sum('paid')} AS paid_amt",
            )
        )
        .selectExpr(
            "*",
            round_money(f"sum(paid_amt - charged_amt) OVER ({window_spec})")
            + " AS balance_amt",
        )
    )


def get_outstanding_fares(
    rides: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return outstanding fares and their age after FIFO allocation of each card's payments."""
    # Model each card's total payments as one negative charge that sorts before all its fares.
    credits = payments.groupBy("card_num").agg(
        *exprs(f"{round_money('-greatest(sum(transaction_amt), 0)')} AS charge")
    )
    charges = rides.selectExpr(
        "card_num", "price AS charge", "ride_id", "ride_end_dt", "price"
    )
    balances = add_running_aggregates(
        charges.unionByName(credits, allowMissingColumns=True),
        ["card_num"],
        ["ride_end_dt", "ride_id"],
        f"coalesce({time_slices(rides, 'ride_end_dt')}, -1)",
        owed=total("charge"),
    )
    return (
        balances.filter("owed > 0")
        .selectExpr(
            "ride_id",
            "card_num",
            "ride_end_dt",
            "price",
            "CAST(least(owed, price) AS DECIMAL(12, 2)) AS open_amt",
            f"CAST(datediff(DATE '{as_of}', to_date(ride_end_dt)) AS BIGINT) AS age_days",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN age_days <= {CURRENT_DEBT_DAYS} THEN 'current'
                     WHEN age_days <= {OVERDUE_DEBT_DAYS} THEN 'late'
                     ELSE 'old'
                END AS age_band""",
        )
    )


def find_duplicate_charges(payments: DataFrame, max_gap_s: int = 60) -> DataFrame:
    """Find payments with the same card and amount as one at most ``max_gap_s`` seconds earlier.

    A duplicate with the same timestamp in a different file is ``resent``, else ``charged_again``.
    """
    payment_cols = ["transaction_id", "card_num", "transaction_amt", "transaction_dt"]
    # Use sampled range partitioning: time buckets can't split duplicates that share a timestamp.
    with_prior = add_running_aggregates(
        payments.filter("transaction_amt > 0").select(*payment_cols, "file_name"),
        ["card_num", "transaction_amt"],
        ["transaction_dt", "transaction_id"],
        prior=lag_struct("transaction_id", "transaction_dt", "file_name"),
    )
    gap_s = seconds_between("prior.transaction_dt", "transaction_dt")
    return with_prior.filter(f"{gap_s} <= {max_gap_s}").selectExpr(
        *payment_cols,
        "prior.transaction_id AS previous_id",
        f"{gap_s} AS gap_s",
        f"IF({gap_s} = 0 AND file_name != prior.file_name, 'resent', 'charged_again') AS kind",
    )
