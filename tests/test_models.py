"""Evaluate models on holdout data."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from fareloom.days import Days
from fareloom.models import forecast, rides, segments
from fareloom.models.holdout import train_and_score_holdout
from fareloom.plans.learning import queries
from fareloom.scratch import checkpointed
from fareloom.warehouse.tables import REP_CLIENTS
from tests.support import at, bag, make_df, get_sample_folder, fetch_sql_rows

CUTOFF = datetime(2024, 1, 9)


@pytest.fixture(scope="module")
def folder():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="module")
def timed_orders(folder):
    orders_df = pd.DataFrame(fetch_sql_rows(folder, "trimmed_orders")).astype(
        {"distance": float}
    )
    return orders_df.merge(pd.DataFrame(fetch_sql_rows(folder, "ride_event_times")))


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_duration_model_beats_median_pace_baseline(spark, folder, timed_orders):
    durations_df = timed_orders.assign(
        s=(timed_orders.end_dt - timed_orders.begin_dt).dt.total_seconds()
    )
    valid_df = durations_df[
        durations_df.s.between(1, 10800) & (durations_df.distance > 0)
    ]
    train_df = valid_df[valid_df["dt"] < CUTOFF]
    holdout_df = valid_df[valid_df["dt"] >= CUTOFF]
    baseline = holdout_df.distance * (train_df.s / train_df.distance).median()
    result = queries.predict_ride_duration(spark, folder).toPandas()
    assert bag(zip(result.ride_id, result.actual_s)) == bag(
        zip(holdout_df.ride_id, holdout_df.s)
    )
    mae = (result.predicted_s - result.actual_s).abs().mean()
    assert mae <= 0.8 * (baseline - holdout_df.s).abs().mean()


def test_cancellation_model_meets_auc_and_calibration_thresholds(
    spark, folder, timed_orders
):
    closed_df = timed_orders.dropna(subset=["end_dt", "cancel_dt"], how="all")
    holdout_df = closed_df[
        (closed_df.ready_dt >= closed_df["dt"]) & (closed_df["dt"] >= CUTOFF)
    ]
    result = queries.predict_cancellation(spark, folder).toPandas()
    expected = zip(holdout_df.ride_id, holdout_df.end_dt.isna())
    assert bag(zip(result.ride_id, result.cancelled)) == bag(expected)
    assert area_under_roc(result.cancelled, result.probability) >= 0.62
    assert abs(result.probability.mean() - result.cancelled.mean()) <= 0.04


def test_unpaid_risk_model_meets_auc_threshold(spark, folder):
    result = queries.predict_unpaid_rides(spark, folder).toPandas()
    assert result.risk.between(0, 1).all()
    assert area_under_roc(result.unpaid, result.risk) >= 0.55


@pytest.mark.parametrize(
    "model",
    [rides.DurationModel(), rides.CancellationModel(), rides.UnpaidRiskModel()],
    ids=type,
)
def test_predictions_require_one_training_row_and_ignore_holdout_labels(
    spark, tmp_path, model
):
    schema = """order_dt TIMESTAMP_NTZ, client_phone STRING, distance DECIMAL(8, 2), wait_s BIGINT,
        actual_s BIGINT, cancelled BOOLEAN, unpaid BOOLEAN"""
    train_row = (at("03-03 23:59:59"), "+0", 5, 60, 600, False, False)
    holdout_rows = [
        (at("00:00"), "+0", 999_999, 10**7, s, s > 1, s > 1) for s in (1, 9000)
    ]

    def train_and_predict(*rows):
        scored_df = train_and_score_holdout(
            model, make_df(spark, schema, rows), date(2024, 3, 4), f"{tmp_path}/m"
        )
        return [row.prediction for row in scored_df.collect()]

    assert train_and_predict(*holdout_rows) == []
    first_pred, second_pred = train_and_predict(train_row, *holdout_rows)
    assert (
        first_pred
        == second_pred
        == pytest.approx(600 if isinstance(model, rides.DurationModel) else 0)
    )


def test_forecast_beats_constant_baseline(spark, folder):
    order_times = pd.DataFrame(fetch_sql_rows(folder, "trimmed_orders"))["dt"].dropna()
    result = (
        queries.forecast_hourly_demand(spark, folder).toPandas().set_index("hour_start")
    )
    hours = pd.date_range(CUTOFF, periods=168, freq="h")
    actual = order_times.dt.floor("h").value_counts().reindex(hours, fill_value=0)
    assert result.actual_cnt.to_dict() == actual.to_dict()
    baseline = (order_times < CUTOFF).sum() / (22 * 24)
    assert (result.forecast_cnt - actual).abs().mean() <= 0.75 * (
        baseline - actual
    ).abs().mean()


def test_forecast_uses_only_past_orders(spark):
    def get_nonzero_forecasts(*order_times):
        orders_df = make_df(spark, "dt TIMESTAMP_NTZ", zip([None, *order_times]))
        rows = forecast.forecast_hourly_orders(
            orders_df, Days.only(date(2024, 3, 4))
        ).collect()
        return {row.hour_start: row.forecast_cnt for row in rows if row.forecast_cnt}

    assert get_nonzero_forecasts(at("10:00")) == {}
    mondays = [
        at("02-19 10:00"),
        at("02-26 10:10"),
        at("02-26 10:20"),
        datetime(1900, 1, 1),
    ]
    assert get_nonzero_forecasts(*mondays, at("15:00")) == pytest.approx(
        {at("10:00"): 3}
    )


def test_clients_with_identical_features_share_a_segment(spark):
    identical_clients = [(phone, 1, 0, -5, None, None) for phone in "abc"]
    for rows in ([], identical_clients):
        result = segments.segment_clients(make_df(spark, REP_CLIENTS.schema, rows))
        assert bag(result) == bag((row[0], 1, 1) for row in rows)
