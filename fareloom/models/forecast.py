"""Hourly demand forecasting, used to plan how many waybills to issue."""

from pyspark.sql import DataFrame

from fareloom.days import Days
from fareloom.functions.columns import exprs
from fareloom.scratch import checkpointed

# Weights of historical days decay exponentially with a two-week half-life.
_HALF_LIFE_DAYS = 14


def _compute_weekday_moments(history: DataFrame) -> DataFrame:
    """Compute the weighted mean day, mean orders (``level``) and regression sums per weekday."""
    return (
        history.filter("weight > 0")
        .groupBy("day", "weight")
        .agg(*exprs("sum(actual_cnt) AS orders"))
        .groupBy(*exprs("pmod(day, 7) AS weekday"))
        .agg(
            *exprs(
                "sum(weight) AS weight",
                "sum(weight * day) / sum(weight) AS mean_day",
                "sum(weight * orders) / sum(weight) AS level",
                "sum(weight * day * orders) AS moment",
                "sum(weight * day * day) AS square",
                "count(*) > 1 AS repeats",
            )
        )
    )


def forecast_hourly_orders(orders: DataFrame, days: Days) -> DataFrame:
    """Return the actual order count for each hour of ``days`` and a forecast from earlier days.

    The daily forecast is a per-weekday level plus a shared linear trend, fitted by weighted least
    squares. It is then split into hours using the historical hourly profile. Only the first step
    scans the orders; later steps use the hourly counts.
    """
    hourly_counts = checkpointed(
        orders.filter(Days(last=days.last).holds("dt"))
        .groupBy(
            *exprs(
                f"datediff(to_date(dt), DATE '{days.first}') AS day", "hour(dt) AS hour"
            )
        )
        .agg(*exprs("count(*) AS actual_cnt"))
    )
    # Days are offsets from the first forecast day, so historical days are negative.
    history = hourly_counts.filter("day < 0").selectExpr(
        "*", f"pow(2, day / {_HALF_LIFE_DAYS}) AS weight"
    )
    weekday_moments = _compute_weekday_moments(history)
    covariance = "sum(moment - weight * mean_day * level) FILTER (WHERE repeats)"
    variance = "sum(square - weight * mean_day * mean_day) FILTER (WHERE repeats)"
    trend, volume = weekday_moments.selectExpr(
        f"nvl(try_divide({covariance}, {variance}), 0)", "nvl(sum(weight * level), 1)"
    ).first()
    profile = history.groupBy("hour").agg(
        *exprs(f"sum(weight * actual_cnt) / {volume}D AS share")
    )
    return (
        orders.sparkSession.range(24 * len(days.dates()), numPartitions=1)
        .selectExpr(
            "id",
            "id DIV 24 AS day",
            "pmod(id, 24) AS hour",
            "pmod(id DIV 24, 7) AS weekday",
        )
        .join(hourly_counts, ["day", "hour"], "left")
        .join(weekday_moments, "weekday", "left")
        .join(profile, "hour", "left")
        .selectExpr(
            f"TIMESTAMP_NTZ '{days.first}' + INTERVAL 1 HOUR * id AS hour_start",
            "coalesce(actual_cnt, 0) AS actual_cnt",
            f"greatest((level + {trend}D * (day - mean_day)) * share, 0D) AS forecast_cnt",
        )
    )
