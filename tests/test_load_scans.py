"""Test how often loads scan source and warehouse tables. All data is synthetic."""

from datetime import date

import pytest

from fareloom.days import Days
from fareloom.plans.context import run_stages
from fareloom.sources.reader import FolderSources
from fareloom.sources.tables import (
    CARS,
    DRIVERS,
    EVENTS,
    ORDERS,
    PAYMENT_FILES,
    WAYBILL_FILES,
)
from fareloom.warehouse import daily, facts, ledger, reports, stages, tables
from fareloom.warehouse.daily import DailyLoad
from fareloom.warehouse.intake import Backlog
from fareloom.warehouse.totals import rows_removed
from tests.small_fleet import SmallFleet
from tests.support import RowCountingSources, at, bag, make_partial_df, write_sources

MAR_3, MAR_4, MAR_5, MAR_6 = (date(2024, 3, day) for day in (3, 4, 5, 6))


@pytest.fixture
def fleet():
    """Build two rides on separate days (the second with a duplicate END event) and invalid rows."""
    fleet = SmallFleet()
    fleet.driver("L1", edited="00:00")
    fleet.car("P1", edited="00:00")
    fleet.waybill("W1", stop="03-06 12:00")
    fleet.ride(1, READY="09:00", END="09:30")
    fleet.ride(
        2, placed="03-05 08:00", phone=None, READY="03-05 09:00", END="03-05 09:30"
    )
    fleet.events(2, END="03-05 09:30")
    fleet.ride(3, plate=None, CANCEL="09:00")
    fleet.ride(4, placed=None, READY="09:00", END="09:30")
    fleet.ride(None, READY="09:00", END="09:30")
    return fleet


def make_counting_sources(spark, folder, fleet):
    return RowCountingSources(FolderSources(spark, write_sources(folder, fleet.rows)))


def get_ride_drivers(warehouse):
    return bag(warehouse.read(tables.FACT_RIDES).select("ride_id", "driver_pers_num"))


def test_multi_day_load_scans_events_once(spark, tmp_path, warehouse, fleet):
    sources = make_counting_sources(spark, tmp_path, fleet)
    run_stages(sources, warehouse, stages.RIDE_CHAIN, days=Days.of([MAR_4, MAR_5]))
    assert sources.taken(EVENTS) == len(fleet.rows[EVENTS])
    assert get_ride_drivers(warehouse) == bag([(1, 1), (2, 1), (2, 1)])
    assert bag(warehouse.read(tables.REJECTED_RIDES).select("ride_id")) == bag([(3,)])


def test_backfill_computes_all_payouts_in_one_pass(
    spark, tmp_path, warehouse, monkeypatch
):
    original_payouts, calls = reports.payouts, []

    def spy_payouts(*args):
        calls.append(args)
        return original_payouts(*args)

    monkeypatch.setattr(reports, "payouts", spy_payouts)
    monkeypatch.setattr(daily, "DIMENSIONS_AND_FACTS", ())
    rides_df = make_partial_df(
        spark,
        tables.FACT_RIDES,
        "driver_pers_num ride_end_dt load_date",
        [
            (7, end and at(end), MAR_4)
            for end in ("09:00", "03-05 09:00", "03-06 09:00", None)
        ],
    )
    with warehouse.run() as run:
        run.replace(tables.FACT_RIDES, rides_df)
        ledger.record_days(run, [MAR_5])
    assert DailyLoad(FolderSources(spark, write_sources(tmp_path, {})), warehouse).run(
        MAR_5
    )
    assert len(calls) == 1
    assert bag(warehouse.read(tables.REP_PAYOUTS).select("report_dt")) == bag(
        [(MAR_5,), (MAR_6,)]
    )


def test_rows_removed_skips_partitions_that_cannot_have_deletions(spark, warehouse):
    def make_payments_df(*rows):
        return make_partial_df(spark, tables.FACT_PAYMENTS, "card_num load_date", rows)

    drivers_df = make_partial_df(
        spark,
        tables.DIM_DRIVERS,
        "personnel_num driver_license_num",
        [(1, "L1"), (2, "L2")],
    )
    rides_df = make_partial_df(
        spark,
        tables.FACT_RIDES,
        "driver_pers_num load_date",
        [(n, MAR_4) for n in (1, 2, None)],
    )
    with warehouse.run() as run:
        run.replace(
            tables.FACT_PAYMENTS, make_payments_df(("1", MAR_4), *[(None, MAR_5)] * 3)
        )
        run.replace(tables.DIM_DRIVERS, drivers_df)
        run.replace(tables.FACT_RIDES, rides_df)
    old_snapshot = warehouse.snapshot()
    with warehouse.run() as run:
        run.replace_days(tables.FACT_PAYMENTS, make_payments_df((None, MAR_5)), {MAR_5})
        run.append(tables.FACT_PAYMENTS, make_payments_df(("1", MAR_4), ("1", MAR_6)))
        run.replace(tables.DIM_DRIVERS, drivers_df.filter("personnel_num = 1"))

    removed_df = rows_removed(old_snapshot, warehouse.snapshot())
    removed_counts = {table: count for table, count in removed_df.collect() if count}
    assert removed_counts == {"fact_payments": 2, "dim_drivers": 1, "fact_rides": 1}
    scanned_files = [
        path for path in removed_df.inputFiles() if "/fact_payments/" in path
    ]
    assert scanned_files and all(f"load_date={MAR_5}" in path for path in scanned_files)


@pytest.fixture
def daily_load(warehouse, monkeypatch):
    """Return a DailyLoad factory with reports disabled and 3 March marked as loaded (no data)."""
    monkeypatch.setattr(daily, "ALL_REPORTS", ())
    monkeypatch.setattr(daily, "DAILY_REPORTS", ())
    monkeypatch.setattr(daily, "HISTORY_REPORTS", ())
    with warehouse.run() as run:
        ledger.record_days(run, [MAR_3])
    return lambda sources: DailyLoad(sources, warehouse)


def test_catch_up_scans_each_source_once(spark, tmp_path, warehouse, fleet, daily_load):
    fleet.payments(("10:00", "0001", 100))
    sources = make_counting_sources(spark, tmp_path, fleet)
    assert daily_load(sources).catch_up(MAR_5) == [MAR_4, MAR_5]
    expected_counts = {
        DRIVERS: 1,
        CARS: 1,
        ORDERS: 4,
        WAYBILL_FILES: 1,
        PAYMENT_FILES: 1,
    }
    assert {table: sources.taken(table) for table in expected_counts} == expected_counts
    assert sources.taken(EVENTS) == len(fleet.rows[EVENTS])
    assert get_ride_drivers(warehouse) == bag([(1, 1), (2, 1), (2, 1)])


def test_backlog_returns_events_by_order_date(spark, tmp_path, fleet):
    fleet.order(1)
    fleet.order(1, placed="03-05 08:00")
    fleet.events(1, plate=" P1 ", BEGIN=None, CANCEL="03-09 09:00")
    sources = FolderSources(spark, write_sources(tmp_path, fleet.rows))
    backlog = Backlog(sources, Days(MAR_4, MAR_6))
    for day, count in ((MAR_4, 5), (MAR_5, 7), (MAR_6, 0)):
        days = Days.only(day)
        expected = bag(
            facts.get_events_for_orders(
                sources.read(ORDERS, days), sources.read(EVENTS)
            )
        )
        assert bag(backlog.ride_events(days)) == expected and expected.total() == count
    assert bag(Backlog(sources, Days.only(MAR_3)).ride_events(Days.only(MAR_3))) == bag(
        []
    )


def test_catch_up_loads_days_before_unreadable_day(
    spark, tmp_path, warehouse, fleet, daily_load, monkeypatch
):
    class FailingSources(FolderSources):
        def raw(self, table, days=None):
            if table == CARS and MAR_5 in days:
                raise OSError("the day can't be read")
            return super().raw(table, days)

    monkeypatch.setattr(daily, "DIMENSIONS_AND_FACTS", [[stages.dim_cars]])
    with pytest.raises(OSError, match="can't be read"):
        daily_load(FailingSources(spark, write_sources(tmp_path, fleet.rows))).catch_up(
            MAR_6
        )
    assert ledger.get_loaded_days(warehouse.snapshot()) == {MAR_3, MAR_4}
    assert warehouse.read(tables.DIM_CARS).count() == 1


def test_daily_stages_share_one_scan_per_table(
    spark, tmp_path, warehouse, fleet, daily_load
):
    fleet.driver(" L1 ", edited="03-05 00:00", card=None)
    fleet.car("P1", edited="03-05 00:00", model=None)
    fleet.car("P1", edited="03-05 00:00", model=None)
    fleet.order(5, placed="03-05 07:00", card=None)
    fleet.order(5, placed="03-05 07:00", card=None)
    sources = make_counting_sources(spark, tmp_path, fleet)
    assert daily_load(sources.sources).run(MAR_5)
    assert daily_load(sources).run(MAR_6)

    expected_counts = {DRIVERS: 1, CARS: 2, ORDERS: 3}
    assert {table: sources.taken(table) for table in expected_counts} == expected_counts
    assert get_ride_drivers(warehouse) == bag([(1, 1), (2, 1), (2, 1)])
    dimensions = (tables.DIM_DRIVERS, tables.DIM_CARS, tables.DIM_CLIENTS)
    assert [warehouse.read(table).count() for table in dimensions] == [2, 3, 2]
