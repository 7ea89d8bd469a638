"""Jobs that train models on the source data. Predictive models are scored on a holdout period."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.analytics import billing
from fareloom.days import Days
from fareloom.models import forecast, rides, segments
from fareloom.models.holdout import PersistedModel, train_and_score_holdout
from fareloom.plans.context import BUSINESS_DATE, HOLDOUT_START, open_fleet
from fareloom.scratch import checkpointed, new_scratch_folder


def _score_holdout(model: PersistedModel, examples: DataFrame) -> DataFrame:
    model_path = new_scratch_folder(examples.sparkSession, "model")
    return train_and_score_holdout(model, examples, HOLDOUT_START, model_path)


def fit_tariff(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the tariff from orders: a base fare and a per-km rate for each hour of the day."""
    return rides.fit_tariff(open_fleet(spark, folder).orders)


def predict_ride_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each holdout ride's actual duration and the duration predicted at order time."""
    fleet = open_fleet(spark, folder)
    model = rides.DurationModel()
    predictions = _score_holdout(model, model.examples(fleet.orders, fleet.events))
    return predictions.selectExpr("ride_id", "actual_s", "prediction AS predicted_s")


def predict_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each holdout ride's post-arrival cancellation label and predicted probability."""
    fleet = open_fleet(spark, folder)
    model = rides.CancellationModel()
    predictions = _score_holdout(model, model.examples(fleet.orders, fleet.events))
    return predictions.selectExpr("ride_id", "cancelled", "prediction AS probability")


def predict_unpaid_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Return each holdout ride's unpaid label and the risk predicted from prior client history."""
    fleet = open_fleet(spark, folder)
    model = rides.UnpaidRiskModel()
    billable = billing.get_billable_rides(fleet.orders, fleet.events)
    predictions = _score_holdout(
        model,
        model.examples(billing.reconcile_payments(billable, fleet.numbered_payments)),
    )
    return predictions.selectExpr("ride_id", "unpaid", "prediction AS risk")


def forecast_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and forecast order counts for each hour of the holdout week."""
    holdout_week = Days(HOLDOUT_START, BUSINESS_DATE)
    return forecast.forecast_hourly_orders(
        open_fleet(spark, folder).orders, holdout_week
    )


def segment_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster clients into five segments by activity, cancellations, spend and debt."""
    return segments.segment_clients(open_fleet(spark, folder).client_report)
