"""Fleet analytics: revenue, distance since inspection and peak ride concurrency."""

from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs, nulls_last
from fareloom.functions.money import STANDARD_TERMS, PayTerms, round_money, money_sum
from fareloom.functions.times import hour_start
from fareloom.operators.asof import asof_join
from fareloom.operators.joins import skew_join
from fareloom.operators.running import add_running_aggregates, time_slices, total
from fareloom.warehouse.events import get_event_times


def build_revenue_cube(
    completed_rides: DataFrame, car_edits: DataFrame, terms: PayTerms = STANDARD_TERMS
) -> DataFrame:
    """Aggregate ride count, distance, fares and commission in a cube over day and car model.

    Each completed ride is attributed to the model recorded for its plate as of the ride's end time.
    """
    model_history = car_edits.groupBy("plate_num", "update_dt").agg(
        *exprs(f"max({nulls_last('model')}).model AS model")
    )
    rides = asof_join(
        completed_rides.select("plate_num", "ride_end_dt", "distance", "price"),
        model_history,
        ["plate_num"],
        at="ride_end_dt",
        since="update_dt",
    ).selectExpr(
        "to_date(ride_end_dt) AS ride_date",
        "coalesce(model, 'unknown') AS model",
        "distance",
        "price",
    )
    return (
        rides.cube("ride_date", "model")
        .agg(
            *exprs(
                "elt(int(grouping_id()) + 1, 'day_model', 'day', 'model', 'total') AS level",
                "count(*) AS ride_cnt",
                f"{money_sum('distance')} AS distance_km",
                f"{money_sum('price')} AS fare_amt",
            )
        )
        .selectExpr(
            "level",
            "* EXCEPT (level)",
            round_money(f"{terms.commission:f} * fare_amt") + " AS commission_amt",
        )
    )


def compute_distance_since_inspection(
    completed_rides: DataFrame, car_edits: DataFrame
) -> DataFrame:
    """Return each car's ride count and distance since its last inspection (all time if none)."""
    cars = car_edits.groupBy("plate_num").agg(*exprs("max(revision_dt) AS revision_dt"))
    ride_totals = (
        skew_join(completed_rides, cars, ["plate_num"], "inner")
        .filter("revision_dt IS NULL OR ride_end_dt >= revision_dt")
        .groupBy("plate_num")
        .agg(
            *exprs(
                "count(*) AS rides",
                "sum(distance) AS km",
                "max(ride_end_dt) AS last_ride_dt",
            )
        )
    )
    return cars.join(ride_totals, "plate_num", "left").selectExpr(
        "plate_num",
        "revision_dt",
        "coalesce(rides, 0) AS ride_cnt",
        f"{round_money('coalesce(km, 0)')} AS distance_km",
        "last_ride_dt",
    )


def compute_hourly_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return peak concurrent rides, measured at ride starts, for each hour in which a ride starts.

    Starts and ends are netted per timestamp before computing the running total.
    """
    deltas = (
        get_event_times(events, "BEGIN", "END")
        .filter("end_dt > begin_dt")
        .selectExpr("stack(2, begin_dt, 1, end_dt, -1) AS (at, step)")
        .groupBy("at")
        .agg(*exprs("sum(step) AS net", "count_if(step > 0) AS started"))
    )
    return (
        add_running_aggregates(
            deltas, [], ["at"], time_slices(deltas, "at"), under_way=total("net")
        )
        .filter("started > 0")
        .groupBy(*exprs(f"{hour_start('at')} AS hour_start"))
        .agg(
            *exprs(
                "sum(started) AS started_cnt",
                "max(under_way) AS peak_cnt",
                "min(struct(-under_way, at)).at AS peak_dt",
            )
        )
    )
