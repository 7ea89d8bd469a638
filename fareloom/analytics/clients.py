"""Client analytics: cohort retention, account linking and active client estimates."""

from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs
from fareloom.functions.text import normalise_card_number
from fareloom.functions.times import week_start
from fareloom.operators.graph import connected_components
from fareloom.operators.joins import skew_join
from fareloom.operators.running import Measure, add_running_aggregates
from fareloom.scratch import checkpointed
from fareloom.warehouse.store import Table

CLIENT_SKETCHES = Table(
    "daily_client_sketches",
    "order_cnt BIGINT, phones BINARY, order_date DATE",
    day="order_date",
)

_HAS_PHONE_AND_DATE = "client_phone IS NOT NULL AND dt IS NOT NULL"

# 2 ** 15 registers give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def compute_weekly_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping phone numbers into cohorts by week of first order."""
    weekly_activity = (
        orders.filter(_HAS_PHONE_AND_DATE)
        .groupBy(*exprs("client_phone", f"{week_start('dt')} AS week"))
        .agg(*exprs("count(*) AS order_cnt"))
        .selectExpr("*", "min(week) OVER (PARTITION BY client_phone) AS cohort_week")
    )
    return (
        weekly_activity.groupBy(
            *exprs("cohort_week", "datediff(week, cohort_week) DIV 7 AS week_num")
        )
        .agg(*exprs("count(*) AS client_cnt", "sum(order_cnt) AS order_cnt"))
        .selectExpr(
            "*",
            "client_cnt / max(client_cnt) OVER (PARTITION BY cohort_week) AS retention",
        )
    )


def find_linked_accounts(orders: DataFrame) -> DataFrame:
    """Map each phone to its account: the connected component of phones linked by shared cards.

    Each phone is linked to the smallest phone number on the same card to avoid all-pairs edges.
    """
    card_usage = checkpointed(
        orders.filter("client_phone IS NOT NULL")
        .groupBy(
            *exprs(
                "client_phone AS phone_num",
                f"nullif({normalise_card_number('card_num')}, '') AS card",
            )
        )
        .agg(*exprs("count(*) AS order_cnt"))
    )
    holders = (
        card_usage.filter("card IS NOT NULL")
        .groupBy("card")
        .agg(*exprs("min(phone_num) AS holder"))
    )
    card_usage = skew_join(card_usage, holders, ["card"])
    components = connected_components(card_usage.select("phone_num", "holder")).toDF(
        "phone_num", "root"
    )
    phones = checkpointed(
        card_usage.groupBy("phone_num")
        .agg(
            *exprs(
                "count_if(holder = phone_num) AS card_cnt",
                "sum(order_cnt) AS order_cnt",
            )
        )
        .join(components, "phone_num", "left")
        .selectExpr("* EXCEPT (root)", "coalesce(root, phone_num) AS account_phone")
    )
    accounts = phones.groupBy("account_phone").agg(
        *exprs(
            "count(*) AS phone_cnt",
            "sum(card_cnt) AS card_cnt",
            "sum(order_cnt) AS order_cnt",
        )
    )
    members = phones.select("phone_num", "account_phone")
    return skew_join(members, accounts, ["account_phone"]).select(
        "phone_num", *accounts.columns
    )


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of client phone numbers for each order date."""
    # Add a prefix so that empty phone numbers are counted; the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(concat('#', client_phone), {_HLL_LG_CONFIG_K})"
    return (
        orders.filter(_HAS_PHONE_AND_DATE)
        .groupBy(*exprs("to_date(dt) AS order_date"))
        .agg(*exprs("count(*) AS order_cnt", f"{sketch_expr} AS phones"))
    )


def estimate_active_clients(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct phone counts."""
    hll_union = Measure(
        "phones",
        fold="hll_union_agg({})",
        merge="IF(hll_sketch_estimate({earlier}) > 0, hll_union({earlier}, {later}), {later})",
    )
    cumulative = add_running_aggregates(
        sketches, [], ["order_date"], "year(order_date)", ever=hll_union
    )
    trailing_week = (
        sketches.selectExpr(
            "explode(sequence(order_date, order_date + 6)) AS order_date", "phones"
        )
        .groupBy("order_date")
        .agg(*exprs("hll_union_agg(phones) AS week"))
    )
    return cumulative.join(trailing_week, "order_date").selectExpr(
        "order_date",
        "order_cnt",
        "hll_sketch_estimate(phones) AS day_clients",
        "hll_sketch_estimate(week) AS week_clients",
        "hll_sketch_estimate(ever) AS total_clients",
    )
