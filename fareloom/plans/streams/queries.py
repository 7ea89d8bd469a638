"""Replay the sources through each streaming job, with a restart, and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.plans.context import create_scratch_warehouse
from fareloom.sources.reader import FolderSources
from fareloom.streaming import files, orders, payouts, rides, sessions, takings
from fareloom.streaming.jobs import STREAM_JOBS
from fareloom.streaming.replay import replay
from fareloom.warehouse.store import Snapshot


def _replay_job(spark: SparkSession, folder: str, job_name: str) -> Snapshot:
    warehouse = create_scratch_warehouse(spark)
    replay(STREAM_JOBS[job_name], FolderSources(spark, folder), warehouse)
    return warehouse.snapshot()


def stream_payment_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each payment file exactly once as it lands and return the valid lines."""
    return _replay_job(spark, folder, "payment_lines").read(files.PAYMENT_LINES)


def stream_waybill_register(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert waybills into the live register, keeping the latest delivery per waybill number."""
    register = _replay_job(spark, folder, "waybill_register").read(
        files.WAYBILL_REGISTER
    )
    return register.drop("modified_at", "position")


def stream_client_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the client dimension from the order stream."""
    return (
        _replay_job(spark, folder, "client_versions")
        .read(orders.LIVE_CLIENTS)
        .drop("ride_id")
    )


def stream_demand_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per pickup address in one-hour sliding windows."""
    return _replay_job(spark, folder, "demand_windows").read(orders.DEMAND_WINDOWS)


def stream_ride_states(spark: SparkSession, folder: str) -> DataFrame:
    """Track the current state of each ride, handling duplicate and out-of-order events."""
    return _replay_job(spark, folder, "ride_states").read(rides.RIDE_STATES)


def stream_finished_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Match orders to their terminal events with a stream-stream join."""
    return _replay_job(spark, folder, "finished_rides").read(rides.FINISHED_RIDES)


def stream_overdue_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each order that has no terminal event within three hours."""
    return rides.get_due_alerts(
        _replay_job(spark, folder, "overdue_alerts"), input_ended=True
    )


def stream_speeding_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each ride averaging more than 85 km/h over its elapsed time."""
    return _replay_job(spark, folder, "speeding_alerts").read(rides.SPEEDING_ALERTS)


def stream_driver_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Update each driver's daily earnings incrementally from the ride event stream."""
    earnings = _replay_job(spark, folder, "payouts").read(payouts.LIVE_PAYOUTS)
    return earnings.drop("priced_cnt", "exact_amt")


def stream_car_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each car's working sessions from its event stream."""
    return _replay_job(spark, folder, "car_sessions").read(sessions.CAR_SESSIONS)


def stream_hourly_takings(spark: SparkSession, folder: str) -> DataFrame:
    """Sum card payments by hour, finalised by a daily watermark; record late payments separately."""
    return takings.hourly_takings(
        _replay_job(spark, folder, "hourly_takings"), input_ended=True
    )
