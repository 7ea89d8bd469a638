"""Validate sketch-based estimates and samples against exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from fareloom.analytics import clients, drivers
from fareloom.plans.demand import queries
from fareloom.plans.workforce.queries import audit_sample_rides
from tests.support import bag, get_sample_folder, fetch_sql_rows


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else get_sample_folder(request.param)


def test_active_client_estimates_are_within_five_percent(spark, folder):
    phones_by_day = defaultdict(list)
    for order in fetch_sql_rows(folder, "trimmed_orders"):
        if order["dt"] and order["client_phone"] is not None:
            phones_by_day[order["dt"].date()].append(order["client_phone"])
    estimates = queries.approx_active_clients(spark, folder).collect()
    assert bag(row[:2] for row in estimates) == bag(
        (day, len(phones_by_day[day])) for day in phones_by_day
    )
    for day, _, *approx_counts in estimates:
        for estimate, window_days in zip(approx_counts, (1, 7, 10_000)):
            window_dates = [
                d for d in phones_by_day if day - timedelta(window_days) < d <= day
            ]
            exact = len({phone for d in window_dates for phone in phones_by_day[d]})
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_active_client_estimates_stay_accurate_at_high_cardinality(spark):
    orders = spark.range(600_000).selectExpr(
        "string(id) AS client_phone",
        "TIMESTAMP_NTZ '2023-12-31' + INTERVAL 1 DAY * (id % 2) AS dt",
    )
    last_row = (
        clients.estimate_active_clients(clients.build_daily_sketches(orders))
        .orderBy("order_date")
        .tail(1)[0]
    )
    assert last_row[2:] == pytest.approx((300_000, 600_000, 600_000), rel=0.03)


def test_wait_quantile_rank_error_is_within_half_a_percent(spark, folder):
    arrivals = {
        row["ride_id"]: row["ready_dt"]
        for row in fetch_sql_rows(folder, "ride_event_times")
    }
    waits_by_hour = defaultdict(list)
    for order in fetch_sql_rows(folder, "trimmed_orders"):
        ordered_at = order["dt"]
        arrived_at = arrivals.get(order["ride_id"])
        if (
            ordered_at
            and arrived_at
            and (wait := int((arrived_at - ordered_at).total_seconds())) >= 0
        ):
            waits_by_hour[ordered_at.hour].append(wait)
    estimates = queries.approx_wait_quantiles(spark, folder).collect()
    assert bag(row[:2] for row in estimates) == bag(
        (hour, len(waits_by_hour[hour])) for hour in waits_by_hour
    )
    for hour, count, *approx_quantiles in estimates:
        assert approx_quantiles == sorted(approx_quantiles)
        for estimate, quantile in zip(approx_quantiles, (0.5, 0.9, 0.99)):
            assert (
                sum(wait < estimate for wait in waits_by_hour[hour])
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(wait <= estimate for wait in waits_by_hour[hour])
                >= (quantile - 0.005) * count - 1
            )


def test_finds_all_frequent_routes_with_bounded_count_error(
    spark, folder, many_partitions
):
    routes = (
        (row["point_from"], row["point_to"])
        for row in fetch_sql_rows(folder, "trimmed_orders")
    )
    exact_counts = Counter(route for route in routes if all(route))
    estimates = queries.approx_frequent_routes(spark, folder).collect()
    total = exact_counts.total()
    assert {row[:2] for row in estimates} >= {
        route for route in exact_counts if exact_counts[route] >= 0.001 * total
    }
    for row in estimates:
        assert row.total_cnt == total
        assert exact_counts[row[:2]] >= 0.0008 * total
        assert abs(row.order_cnt - exact_counts[row[:2]]) <= 0.0002 * total


def test_audit_sample_has_exact_size_per_driver(spark, folder):
    rides_by_driver = defaultdict(set)
    for ride in fetch_sql_rows(folder, "fact_rides"):
        rides_by_driver[ride["driver_pers_num"]].add(
            (ride["ride_id"], ride["price_amt"])
        )
    del rides_by_driver[2147483647]
    sample = audit_sample_rides(spark, folder).collect()
    expected_sizes = {
        driver: math.ceil(len(rides_by_driver[driver]) / 20)
        for driver in rides_by_driver
    }
    assert Counter(row.personnel_num for row in set(sample)) == expected_sizes
    for driver, ride_id, price, ride_cnt, weight in sample:
        assert (ride_id, price) in rides_by_driver[driver]
        assert (ride_cnt, weight) == (
            len(rides_by_driver[driver]),
            ride_cnt / expected_sizes[driver],
        )


def test_audit_sample_is_uniform_and_depends_only_on_seed(spark):
    rides = spark.range(40_000).selectExpr(
        "id AS ride_id", "id DIV 20 AS driver_pers_num", "1 AS price_amt"
    )
    sample = bag(drivers.sample_rides_for_audit(rides).select("ride_id"))
    assert sample == bag(
        drivers.sample_rides_for_audit(rides.repartition(5)).select("ride_id")
    )
    assert sample != bag(
        drivers.sample_rides_for_audit(rides, seed=1).select("ride_id")
    )
    counts_by_position = Counter(ride_id % 20 for (ride_id,) in sample)
    assert len(counts_by_position) == 20 and all(
        60 < count < 140 for count in counts_by_position.values()
    )
