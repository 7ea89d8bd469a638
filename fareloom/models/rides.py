"""Ride models that predict fare, duration, cancellation and non-payment."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.columns import exprs, comma_separated
from fareloom.functions.times import HOUR_S, seconds_between
from fareloom.operators.joins import skew_join
from fareloom.warehouse.events import get_event_times

MAX_RIDE_DURATION_S = 3 * HOUR_S

# Light L2 regularization keeps the fit well-defined for hours with no rides.
_RIDGE_PENALTY = 1e-3

_HOUR_FLAGS = [f"IF(hour(order_dt) = {hour}, 1D, 0D)" for hour in range(24)]


def _add_features(examples: DataFrame, *feature_exprs: str) -> DataFrame:
    """Add a ``features`` vector of ``feature_exprs`` and the one-hot encoded hour of day."""
    feature_array = F.expr(f"array({comma_separated([*feature_exprs, *_HOUR_FLAGS])})")
    return examples.withColumn("features", array_to_vector(feature_array))


def fit_tariff(orders: DataFrame) -> DataFrame:
    """Fit a least-squares base fare and per-km rate for each hour of day in one aggregation."""
    return (
        orders.filter("dt IS NOT NULL AND distance > 0 AND price > 0")
        .groupBy(*exprs("CAST(hour(dt) AS BIGINT) AS order_hour"))
        .agg(
            *exprs(
                "count(*) AS order_cnt",
                "regr_intercept(price, distance) AS base_fare",
                "regr_slope(price, distance) AS per_km",
                "try_divide(var_pop(distance), var_pop(price)) AS variance_ratio",
                "min(distance) < max(distance) AS distances_vary",
                "min(price) < max(price) AS prices_vary",
            )
        )
        .filter("distances_vary")
        .selectExpr(
            "order_hour",
            "order_cnt",
            "base_fare",
            "per_km",
            "IF(prices_vary, per_km * per_km * variance_ratio, NULL) AS r2",
        )
    )


class DurationModel:
    """Predicts ride duration at order time as a power law in distance, scaled by hour of day.

    Regressing on log duration targets the median, which is robust to a few very slow rides.
    """

    @staticmethod
    def examples(orders: DataFrame, events: DataFrame) -> DataFrame:
        """Return orders with a positive distance and a plausible BEGIN-to-END ``actual_s``."""
        return (
            orders.filter("dt IS NOT NULL AND distance > 0")
            .join(get_event_times(events, "BEGIN", "END"), "ride_id")
            .selectExpr(
                "ride_id",
                "dt AS order_dt",
                "distance",
                f"{seconds_between('begin_dt', 'end_dt')} AS actual_s",
            )
            .filter(f"actual_s BETWEEN 1 AND {MAX_RIDE_DURATION_S}")
        )

    def train(self, examples: DataFrame, path: str) -> None:
        labelled = self._features(examples).selectExpr(
            "features", "ln(actual_s) AS label"
        )
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(labelled).save(
            path
        )

    def score(self, examples: DataFrame, path: str) -> DataFrame:
        scored = LinearRegressionModel.load(path).transform(self._features(examples))
        duration_expr = f"least(greatest(exp(prediction), 1), {MAX_RIDE_DURATION_S})"
        return scored.selectExpr(*examples.columns, f"{duration_expr} AS prediction")

    @staticmethod
    def _features(examples: DataFrame) -> DataFrame:
        return _add_features(examples, "ln(distance)", "pow(ln(distance) - 2, 2)")


class ClientHistoryModel:
    """Estimates the ``label`` rate per client phone, smoothed towards the fleet-wide rate.

    The prior has a weight of ``prior_rides`` rides, so a short history has little effect and an
    unseen phone gets the fleet-wide rate. The model is stored as two Parquet tables.
    """

    def __init__(self, label: str, prior_rides: int):
        self.label = label
        self.prior_rides = prior_rides

    def train(self, examples: DataFrame, path: str) -> None:
        count_aggs = exprs("count(*) AS ride_cnt", f"count_if({self.label}) AS hit_cnt")
        examples.groupBy("client_phone").agg(*count_aggs).write.parquet(
            f"{path}/phones"
        )
        examples.selectExpr(f"avg(double({self.label})) AS rate").write.parquet(
            f"{path}/fleet"
        )

    def score(self, examples: DataFrame, path: str) -> DataFrame:
        """Add the ``prediction`` and baseline ``fleet_rate`` columns."""
        spark = examples.sparkSession
        prior = self.prior_rides
        rate = spark.read.schema("rate DOUBLE").parquet(f"{path}/fleet").first().rate
        schema = "client_phone STRING, ride_cnt BIGINT, hit_cnt BIGINT"
        phone_stats = spark.read.schema(schema).parquet(f"{path}/phones")
        return skew_join(examples, phone_stats, ["client_phone"]).selectExpr(
            *examples.columns,
            f"(nvl(hit_cnt, 0) + {prior * rate}D) / (nvl(ride_cnt, 0) + {prior}) AS prediction",
            f"{rate}D AS fleet_rate",
        )


class UnpaidRiskModel(ClientHistoryModel):
    """Predicts non-payment risk. The prior is weak because a few rides identify a bad payer."""

    def __init__(self):
        super().__init__("unpaid", prior_rides=4)

    @staticmethod
    def examples(reconciled: DataFrame) -> DataFrame:
        """Return reconciled rides with a boolean ``unpaid`` label."""
        return reconciled.filter("order_dt IS NOT NULL").selectExpr(
            "ride_id", "order_dt", "client_phone", "status = 'unpaid' AS unpaid"
        )


class CancellationModel:
    """Predicts the probability of cancellation after the car arrives.

    A logistic regression on wait time, distance and hour gives the odds for an average client.
    These are multiplied by the ratio of the client's cancellation rate to the fleet-wide rate.
    """

    habit = ClientHistoryModel("cancelled", prior_rides=40)

    @staticmethod
    def examples(orders: DataFrame, events: DataFrame) -> DataFrame:
        """Return closed rides whose car arrived, labelled ``cancelled`` if they have no END."""
        return (
            orders.join(get_event_times(events, "READY", "END", "CANCEL"), "ride_id")
            .filter("ready_dt >= dt AND coalesce(end_dt, cancel_dt) IS NOT NULL")
            .selectExpr(
                "ride_id",
                "dt AS order_dt",
                "client_phone",
                "distance",
                f"{seconds_between('dt', 'ready_dt')} AS wait_s",
                "end_dt IS NULL AS cancelled",
            )
        )

    def train(self, examples: DataFrame, path: str) -> None:
        labelled = self._features(examples).selectExpr(
            "features", "double(cancelled) AS label"
        )
        model = LogisticRegression(
            family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
        ).fit(labelled)
        model.save(f"{path}/ride")
        self.habit.train(examples, f"{path}/habit")

    def score(self, examples: DataFrame, path: str) -> DataFrame:
        with_rate_ratio = self.habit.score(examples, f"{path}/habit").selectExpr(
            *examples.columns, "nvl(try_divide(prediction, fleet_rate), 1) AS habit"
        )
        return (
            LogisticRegressionModel.load(f"{path}/ride")
            .transform(self._features(with_rate_ratio))
            .withColumn("p", vector_to_array("probability")[1])
            .selectExpr(
                *examples.columns, "habit * p / (habit * p + (1 - p)) AS prediction"
            )
        )

    @staticmethod
    def _features(examples: DataFrame) -> DataFrame:
        # Cap the wait at 30 minutes: longer waits add no signal and may be logging errors.
        return _add_features(
            examples, "least(wait_s, 1800) / 60", "ln(1 + greatest(distance, 0))"
        )
