"""Demand analytics: order funnel, wait times, popular routes and address rankings."""

from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs
from fareloom.functions.times import hour_start, seconds_between
from fareloom.operators.graph import weighted_pagerank
from fareloom.operators.joins import skew_join
from fareloom.operators.running import amount_slices, add_running_aggregates, total
from fareloom.scratch import checkpointed
from fareloom.warehouse.events import EVENT_NAMES, get_event_times

ROUTE_COLUMNS = ["point_from", "point_to"]
HAS_ROUTE = "point_from != '' AND point_to != ''"
WAIT_S = seconds_between("dt", "ready_dt")

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_INVERSE_MIN_SUPPORT = 1000
# This many counters bound the frequent-items sketch error at 0.011% of the total row count.
_MAX_TRACKED_ROUTES = 24_576
_SKETCH_MERGE_GROUPS = 256


def build_hourly_funnel(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return order counts at each funnel stage and the mean pickup wait, by order hour."""
    return (
        orders.filter("dt IS NOT NULL")
        .join(get_event_times(events, *EVENT_NAMES), "ride_id", "left")
        .groupBy(*exprs(f"{hour_start('dt')} AS hour_start"))
        .agg(
            *exprs(
                "count(*) AS order_cnt",
                "count(ready_dt) AS arrived_cnt",
                "count(begin_dt) AS started_cnt",
                "count(end_dt) AS completed_cnt",
                "count_if(end_dt IS NULL AND cancel_dt IS NOT NULL) AS cancelled_cnt",
                "count_if(end_dt IS NULL AND cancel_dt IS NULL) AS open_cnt",
                f"avg(IF({WAIT_S} >= 0, {WAIT_S}, NULL)) AS mean_wait_s",
            )
        )
    )


def estimate_wait_quantiles(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 pickup wait times by hour of day."""
    quantiles_expr = (
        f"percentile_approx({WAIT_S}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        orders.join(get_event_times(events, "READY"), "ride_id")
        .filter(f"{WAIT_S} >= 0")
        .groupBy(*exprs("CAST(hour(dt) AS BIGINT) AS order_hour"))
        .agg(*exprs("count(*) AS wait_cnt", f"{quantiles_expr} AS waits"))
        .selectExpr(
            "* EXCEPT (waits)",
            "waits[0] AS p50_s",
            "waits[1] AS p90_s",
            "waits[2] AS p99_s",
        )
    )


def get_top_destinations(orders: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top destinations per pickup address, with order share and exact median fare.

    Spark keeps only the ``top_n`` rows per address in each task before the final ranking.
    Medians use cumulative counts of distinct fares to avoid collecting all fares for a route.
    """
    fare_counts = checkpointed(
        orders.filter(HAS_ROUTE)
        .groupBy(*ROUTE_COLUMNS, "price")
        .agg(*exprs("count(*) AS copies"))
    )
    routes = fare_counts.groupBy(ROUTE_COLUMNS).agg(
        *exprs(
            "sum(copies) AS order_cnt",
            "sum(IF(price IS NULL, 0, copies)) AS priced_cnt",
        )
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY point_from ORDER BY order_cnt DESC, point_to)"
    )
    top_routes = checkpointed(
        routes.selectExpr("*", f"{rank_expr} AS place").filter(f"place <= {top_n}")
    )

    non_null_fares = fare_counts.filter("price IS NOT NULL")
    top_route_fares = skew_join(
        non_null_fares,
        top_routes.select(*ROUTE_COLUMNS, "priced_cnt"),
        ROUTE_COLUMNS,
        "inner",
    )
    medians = (
        add_running_aggregates(
            top_route_fares,
            ROUTE_COLUMNS,
            ["price"],
            amount_slices(fare_counts, "price"),
            reached=total("copies"),
        )
        .filter("2 * reached >= priced_cnt AND 2 * (reached - copies) <= priced_cnt")
        .groupBy(ROUTE_COLUMNS)
        .agg(*exprs("CAST(avg(price) AS DOUBLE) AS median_price"))
    )
    pickup_counts = fare_counts.groupBy("point_from").agg(
        *exprs("sum(copies) AS pickup_cnt")
    )
    return (
        top_routes.join(medians, ROUTE_COLUMNS, "left")
        .join(pickup_counts, "point_from")
        .selectExpr(
            "point_from",
            "CAST(place AS BIGINT) AS place",
            "point_to",
            "order_cnt",
            "order_cnt / pickup_cnt AS share",
            "median_price",
        )
    )


def find_frequent_routes(orders: DataFrame) -> DataFrame:
    """Find routes with roughly 0.1% or more of all orders, using frequent-items sketches.

    Sketches are built per partition to avoid shuffling orders, then merged in two stages. Counts
    are never underestimated, and are overestimated by at most 0.011% of all orders.
    """
    # Length-prefix the pickup address so the key can be split whatever characters it contains.
    route_key = "concat(length(point_from), ':', point_from, point_to)"
    sketch_expr = f"approx_top_k_accumulate(route, {_MAX_TRACKED_ROUTES})"
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch), {2 * _INVERSE_MIN_SUPPORT})"
    return (
        orders.filter(HAS_ROUTE)
        .selectExpr(
            f"{route_key} AS route",
            f"pmod(spark_partition_id(), {_SKETCH_MERGE_GROUPS}) AS merger",
        )
        .groupBy("merger")
        .agg(*exprs(f"{sketch_expr} AS sketch", "count(*) AS n"))
        # Group by a constant because an ungrouped sketch merge fails on empty partitions.
        .groupBy(*exprs("true AS everything"))
        .agg(*exprs(f"{top_k_expr} AS leaders", "sum(n) AS total_cnt"))
        .selectExpr("inline(leaders) AS (route, order_cnt)", "total_cnt")
        .filter(f"order_cnt * {_INVERSE_MIN_SUPPORT} >= total_cnt")
        .selectExpr(
            "*",
            "int(substring_index(route, ':', 1)) AS cut",
            "substr(route, instr(route, ':') + 1) AS addresses",
        )
        .selectExpr(
            "left(addresses, cut) AS point_from",
            "substr(addresses, cut + 1) AS point_to",
            "order_cnt",
            "total_cnt",
        )
    )


def rank_addresses_by_flow(orders: DataFrame, iterations: int = 20) -> DataFrame:
    """Score addresses with PageRank over the route graph, weighting edges by order count."""
    edges = (
        orders.filter(HAS_ROUTE)
        .groupBy(ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )
    return weighted_pagerank(edges, iterations).toDF(
        "address", "pickup_cnt", "dropoff_cnt", "score"
    )
