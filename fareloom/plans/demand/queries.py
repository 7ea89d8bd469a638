"""Analytics jobs for orders, routes, client retention, and car revenue and mileage."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.analytics import cars, clients, demand
from fareloom.plans.context import open_fleet, published
from fareloom.warehouse.events import get_completed_rides


def revenue_by_day_and_model(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of completed rides, distance, fares and commission by day and car model."""
    fleet = open_fleet(spark, folder)
    return cars.build_revenue_cube(
        get_completed_rides(fleet.orders, fleet.events), fleet.car_edits
    )


def car_distance_since_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each car's ride count and distance since its last inspection."""
    fleet = open_fleet(spark, folder)
    return cars.compute_distance_since_inspection(
        get_completed_rides(fleet.orders, fleet.events), fleet.car_edits
    )


def peak_concurrent_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent rides in each hour."""
    return cars.compute_hourly_peak_concurrency(open_fleet(spark, folder).events)


def hourly_ride_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Build an hourly order funnel covering arrival, start, completion and cancellation."""
    fleet = open_fleet(spark, folder)
    return demand.build_hourly_funnel(fleet.orders, fleet.events)


def approx_wait_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of pickup wait time by hour of day."""
    fleet = open_fleet(spark, folder)
    return demand.estimate_wait_quantiles(fleet.orders, fleet.events)


def top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three destinations per pickup address, with order share and median fare."""
    return demand.get_top_destinations(open_fleet(spark, folder).orders)


def approx_frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find routes that account for at least 0.1% of all orders, with approximate counts."""
    return demand.find_frequent_routes(open_fleet(spark, folder).orders)


def address_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank addresses by where cars end up over successive rides, to guide taxi stand placement."""
    return demand.rank_addresses_by_flow(open_fleet(spark, folder).orders)


def client_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clients in each weekly cohort who order again in subsequent weeks."""
    return clients.compute_weekly_retention(open_fleet(spark, folder).orders)


def approx_active_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and all-time active clients from one stored sketch per day."""
    sketches = clients.build_daily_sketches(open_fleet(spark, folder).orders)
    return clients.estimate_active_clients(published(clients.CLIENT_SKETCHES, sketches))
