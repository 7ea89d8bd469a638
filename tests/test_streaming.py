"""Test streaming behaviour between micro-batches. Final tables are checked against reference SQL."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from fareloom.cli import main
from fareloom.sources.reader import FolderSources
from fareloom.sources.tables import EVENTS, ORDERS, PAYMENT_FILES
from fareloom.streaming import files, orders, payouts, rides, sessions, takings
from fareloom.streaming.jobs import STREAM_JOBS
from fareloom.streaming.replay import replay
from fareloom.streaming.sink import WarehouseSink
from fareloom.warehouse.facts import index_shifts
from fareloom.warehouse.tables import FACT_WAYBILLS
from tests.odd_fleet import make_landing_file_row
from tests.support import at, bag, make_df, fetch_sql_rows


def order(ride_id, time):
    return ride_id, at(time), "+0", "1", "Airport", "Quay", 30, 500


@pytest.fixture
def sink(warehouse):
    return WarehouseSink(warehouse)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends rows to a source and returns its streaming DataFrame."""
    sources = FolderSources(spark, tmp_path / "inbox")

    def append_rows(table, *rows):
        if rows:
            make_df(spark, table.schema, rows).coalesce(1).write.parquet(
                sources.path(table), "append"
            )
        return sources.stream(table)

    return append_rows


class CrashingSink(WarehouseSink):
    """Sink that fails after publishing a batch, before Spark commits it to the checkpoint."""

    def publish(self, *args):
        super().publish(*args)
        raise RuntimeError("lost")


def test_files_are_ingested_exactly_once_after_crash_and_idle_restart(
    warehouse, sink, arrive
):
    first_file, second_file = (
        make_landing_file_row(name, at("09:00"), f"{at('08:00')}\t1\t5\nbad")
        for name in "ab"
    )
    with pytest.raises(Exception, match="lost"):
        files.ingest_payments(
            CrashingSink(warehouse), arrive(PAYMENT_FILES, first_file)
        ).awaitTermination()
    for batch in ([second_file], []):
        files.ingest_payments(sink, arrive(PAYMENT_FILES, *batch)).awaitTermination()
    for table in (files.PAYMENT_LINES, files.LIVE_REJECTED_PAYMENTS):
        assert bag(warehouse.read(table).select("file_name")) == bag(["a", "b"])


def test_replayed_batch_is_counted_once_in_state(warehouse, sink, arrive):
    orders_stream = arrive(ORDERS, order(1, "10:00"), order(2, "10:29:59"))
    with pytest.raises(Exception, match="lost"):
        orders.watch_demand(CrashingSink(warehouse), orders_stream).awaitTermination()
    orders.watch_demand(sink, arrive(ORDERS, order(3, "10:30"))).awaitTermination()
    assert bag(warehouse.read(orders.DEMAND_WINDOWS).drop("point_from")) == bag(
        [(at("09:30"), 2, 1000), (at("10:00"), 3, 1500)]
    )


def test_earlier_begin_event_retracts_speeding_alert(spark, warehouse, sink, arrive):
    orders_df = make_df(spark, ORDERS.schema, [order(1, "09:00")])
    speeding_events = [(1, "BEGIN", "P1", at("10:00")), (1, "END", "P1", at("10:15"))]
    for batch, expected_speeds in (
        (speeding_events, [120]),
        ([(1, "BEGIN", "P1", at("09:30"))], []),
    ):
        rides.watch_speeds(sink, arrive(EVENTS, *batch), orders_df).awaitTermination()
        assert [
            alert.speed for alert in warehouse.read(rides.SPEEDING_ALERTS).collect()
        ] == expected_speeds


def test_deadline_alerts_fire_by_event_time_and_clear_on_timely_close(
    warehouse, sink, arrive
):
    orders_stream = arrive(ORDERS, order(1, "09:00"))
    batches = [
        ((1, "READY", "P1", at("09:10")), []),
        ((1, "END", "P1", at("12:00:01")), [(1, at("12:00"), "waiting")]),
        ((1, "CANCEL", "P1", at("12:00")), []),
    ]
    for event, expected in batches:
        rides.watch_deadlines(
            sink, orders_stream, arrive(EVENTS, event)
        ).awaitTermination()
        assert bag(rides.get_due_alerts(warehouse.snapshot())) == bag(expected)


def test_late_ready_event_reassigns_payout_to_another_driver(
    spark, warehouse, sink, arrive
):
    waybills = [
        ("W1", 1, "P1", at("08:00"), at("12:00"), None, date(2024, 3, 4)),
        ("W2", 2, "P1", at("12:01"), at("16:00"), None, date(2024, 3, 4)),
    ]
    shifts = index_shifts(make_df(spark, FACT_WAYBILLS.schema, waybills))
    orders_df = make_df(spark, ORDERS.schema, [order(1, "11:00")])
    for event, time, expected_drivers in (
        ("END", "13:00", []),
        ("READY", "12:30", [2]),
        ("READY", "11:30", [1]),
    ):
        events_stream = arrive(EVENTS, (1, event, "P1", at(time)))
        payouts.track_payouts(sink, events_stream, orders_df, shifts).awaitTermination()
        payouts_df = warehouse.read(payouts.LIVE_PAYOUTS).select(
            "personnel_num", "ride_cnt", "amount"
        )
        assert bag(payouts_df) == bag(
            (driver, 1, Decimal("150.75")) for driver in expected_drivers
        )


def test_late_event_merges_two_sessions(warehouse, sink, arrive):
    initial_events = [
        (1, "READY", "P1", at(time)) for time in ("08:00", "10:00", "11:00:01")
    ]
    for batch in (initial_events, [(1, "END", "P1", at("09:00"))]):
        sessions.track_sessions(sink, arrive(EVENTS, *batch)).awaitTermination()
    assert bag(warehouse.read(sessions.CAR_SESSIONS)) == bag(
        [
            ("P1", at("08:00"), at("10:00"), 3, 1),
            ("P1", at("11:00:01"), at("11:00:01"), 1, 0),
        ]
    )


def corrupt_partition(warehouse, table, day):
    """Overwrite a date partition's Parquet files with invalid bytes so any read of them fails."""
    parquet_files = list(Path(warehouse.root, table.name).glob(f"*/*={day}/*.parquet"))
    assert parquet_files
    for file in parquet_files:
        file.write_bytes(b"spoilt")


def test_batches_do_not_read_earlier_state_partitions(spark, warehouse, sink, arrive):
    waybill = ("W1", 1, "P1", at("00:00"), at("03-31 00:00"), None, date(2024, 3, 1))
    shifts = index_shifts(make_df(spark, FACT_WAYBILLS.schema, [waybill]))
    orders_df = make_df(
        spark, ORDERS.schema, [order(day, f"03-{day} 09:00") for day in (10, 20)]
    )
    for day in (10, 20):
        event_rows = [
            (day, event, "P1", at(f"03-{day} 09:30")) for event in ("READY", "END")
        ]
        events_stream = arrive(EVENTS, *event_rows)
        orders_stream = arrive(ORDERS, order(day, f"03-{day} 09:00"))
        payouts.track_payouts(sink, events_stream, orders_df, shifts).awaitTermination()
        sessions.track_sessions(sink, events_stream).awaitTermination()
        orders.version_clients(sink, orders_stream).awaitTermination()
        for table in (payouts.PAYOUT_EVENTS, sessions.CAR_SESSIONS, orders.CARD_USES):
            corrupt_partition(warehouse, table, date(2024, 3, day))
        corrupt_partition(warehouse, payouts.LIVE_PAYOUTS, date(2024, 3, day + 1))


def test_writes_no_rows_for_rides_that_never_alerted(spark, warehouse, sink, arrive):
    orders_df = make_df(
        spark, ORDERS.schema, [order(ride_id, "09:00") for ride_id in range(40)]
    )
    for ride_ids in (range(20), range(20, 40)):
        begin_events = [
            (n, "BEGIN", "P1", at("09:50" if n % 20 == 0 else "09:00"))
            for n in ride_ids
        ]
        end_events = [(n, "END", "P1", at("10:00")) for n in ride_ids]
        rides.watch_speeds(
            sink, arrive(EVENTS, *begin_events, *end_events), orders_df
        ).awaitTermination()
    written_df = spark.read.parquet(f"{warehouse.root}/{rides.SPEEDING_ALERTS.name}")
    assert bag(written_df.select("ride_id")) == bag([(0,), (20,)])


def test_hourly_window_closes_only_after_day_ends_and_stays_final(
    warehouse, sink, arrive
):
    monday = date(2024, 3, 4)
    batches = [
        ("13:00", ["09:10", "12:00"], (None, 1, 0)),
        ("23:00", ["09:20"], (None, 2, 0)),
        ("03-05 01:00", ["09:30"], (monday, 2, 1)),
        ("22:00", ["09:40"], (monday, 2, 2)),
    ]
    for landed_at, payment_times, expected in batches:
        file_row = make_landing_file_row(
            landed_at,
            at(landed_at),
            "\n".join(f"{at(time)}\t1\t5" for time in payment_times),
        )
        takings.close_hours(sink, arrive(PAYMENT_FILES, file_row)).awaitTermination()
        hour_row = (
            takings.hourly_takings(warehouse.snapshot())
            .filter("hour(hour_start) = 9")
            .first()
        )
        assert (hour_row.closed_on, hour_row.on_time_cnt, hour_row.late_cnt) == expected
    late_df = warehouse.read(takings.LATE_PAYMENTS).select("transaction_dt")
    assert bag(late_df) == bag([(at("09:30"),), (at("09:40"),)])


@pytest.mark.parametrize(
    ("job", "table"),
    [("client_versions", orders.LIVE_CLIENTS), ("car_sessions", sessions.CAR_SESSIONS)],
)
def test_multi_batch_replay_matches_reference_sql(odd_sources, warehouse, job, table):
    replay(STREAM_JOBS[job], odd_sources, warehouse, deliveries=5)
    expected = (
        row.values() for row in fetch_sql_rows(odd_sources.folder, f"stream_{job}")
    )
    assert warehouse.snapshot().number == 5
    assert bag(warehouse.read(table).drop("ride_id")) == bag(expected)


def test_event_arriving_before_its_order_and_redelivered_is_joined_once(
    spark, warehouse, arrive, tmp_path
):
    path_args = ["--sources", str(tmp_path / "inbox"), "--warehouse", warehouse.root]
    for ride_id in (2, 1):
        arrive(EVENTS, (1, "END", f"P{ride_id}", at("03-07 09:00")))
        arrive(ORDERS, order(ride_id, "09:00"))
        main(["stream", "finished_rides", *path_args], spark)
    assert bag(warehouse.read(rides.FINISHED_RIDES).select("ride_id")) == bag([(1,)])
