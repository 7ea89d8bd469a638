"""Test dimensions, facts and reports against hand-computed results. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from fareloom.sources.tables import CARS, DRIVERS, EVENTS, ORDERS, PAYMENT_FILES
from fareloom.warehouse import facts, reports, tables
from fareloom.warehouse.dimensions import (
    CAR_DIMENSION,
    CLIENT_DIMENSION,
    DRIVER_DIMENSION,
)
from fareloom.warehouse.facts import UNKNOWN_DRIVER
from tests.odd_fleet import make_landing_file_row
from tests.support import at, bag, make_df, make_partial_df

DAY, NEXT_DAY = date(2024, 3, 4), date(2024, 3, 5)


def versions(dimension, source_df):
    return dimension.versions(dimension.conform(source_df))


@pytest.fixture(scope="module")
def drivers(spark):
    updates = [
        ("L1", "Ash", "A", at("03-01 10:00")),
        ("L1", "Birch", "A", at("03-02 10:00")),
        ("L2", "Cedar", "C", at("03-02 11:00")),
        ("L1", "Birch", "B", at("03-03 10:00")),
    ]
    columns = "driver_license_num last_name card_num update_dt"
    return versions(DRIVER_DIMENSION, make_partial_df(spark, DRIVERS, columns, updates))


def test_only_card_change_creates_driver_version(drivers):
    assert bag(
        drivers.select("personnel_num", "last_name", "card_num", "end_dt")
    ) == bag(
        [
            (1, "Ash", "A", at("03-03 09:59:59")),
            (2, "Cedar", "C", None),
            (3, "Birch", "B", None),
        ]
    )


def test_every_car_update_creates_version_including_duplicates(spark):
    updates = [("P1", at("03-01 09:00"))] + [("P1", at("03-02 09:00"))] * 3
    cars = versions(
        CAR_DIMENSION, make_partial_df(spark, CARS, "plate_num update_dt", updates)
    )
    assert bag(cars.select("end_dt")) == bag([(at("03-02 08:59:59"),)] * 3 + [(None,)])


def test_reverting_to_previous_card_creates_client_version(spark):
    orders = [(n, at(f"{9 + n:02}:00"), "+0", card) for n, card in enumerate("AABA")]
    orders_df = make_partial_df(
        spark, ORDERS, "ride_id dt client_phone card_num", orders
    )
    assert bag(versions(CLIENT_DIMENSION, orders_df).drop("phone_num")) == bag(
        [
            (at("09:00"), "A", "0", at("10:59:59")),
            (at("11:00"), "B", "0", at("11:59:59")),
            (at("12:00"), "A", "0", None),
        ]
    )


@pytest.mark.parametrize(("version", "current"), [("first", 1), ("valid", 3)])
def test_licence_resolves_to_driver_version_known_at_the_time(
    spark, drivers, version, current
):
    cases = [
        ("L1", at("08:00"), DAY, current),
        ("L1", at("08:00"), date(2024, 3, 2), 1),
        ("L2", at("03-02 11:00"), DAY, 2),
        ("L2", at("03-02 10:59"), DAY, UNKNOWN_DRIVER),
        ("L2", at("08:00"), date(2024, 3, 1), UNKNOWN_DRIVER),
        ("L9", at("08:00"), DAY, UNKNOWN_DRIVER),
        (None, at("08:00"), DAY, UNKNOWN_DRIVER),
    ]
    schema = "driver_license_num STRING, work_start_dt TIMESTAMP_NTZ, load_date DATE"
    waybills = make_df(spark, schema, [case[:3] for case in cases])
    assert bag(facts.resolve_drivers(waybills, drivers, version)) == bag(cases)


def test_payment_ids_are_ordered_by_day_file_and_line_and_skip_invalid_lines(spark):
    format_line = "2024-03-01 10:00:00\t{}\t5\n".format
    files = [
        make_landing_file_row("a", at("03-05 00:00"), format_line("04")),
        make_landing_file_row("c", at("00:00"), format_line("03")),
        make_landing_file_row(
            "b",
            at("12:00"),
            format_line("02") + "bad\n" + format_line("01") + format_line("01"),
        ),
    ]
    payments = facts.assign_transaction_ids(
        make_df(spark, PAYMENT_FILES.schema, files), after=10
    )
    assert bag(payments.select("transaction_id", "card_num")) == bag(
        [(11, "02"), (None, None), (12, "01"), (13, "01"), (14, "03"), (15, "04")]
    )


def test_rides_match_earliest_shift_containing_arrival_time(spark):
    event_sequences = {
        1: "READY 09:00, BEGIN 09:05, END 09:25",
        2: "READY 10:00, CANCEL 10:03",
        3: "READY 12:05, READY 12:00, BEGIN 12:06, END 12:20, CANCEL 12:21",
        4: "READY 16:00, BEGIN 16:02, END 16:30",
        5: "READY 13:00, BEGIN 13:02",
        6: "READY 17:00, BEGIN 17:02, END 17:30",
        7: "CANCEL 11:00",
    }
    event_rows = [
        (ride_id, *event.split())
        for ride_id, sequence in event_sequences.items()
        for event in sequence.split(", ")
    ]
    events = make_df(
        spark,
        EVENTS.schema,
        [(ride_id, name, "P1", at(t)) for ride_id, name, t in event_rows],
    )
    orders = make_partial_df(
        spark,
        ORDERS,
        "ride_id dt",
        [(ride_id, at("08:30")) for ride_id in event_sequences],
    )
    waybills = [
        ("W2", 1, "P1", at("08:00"), at("12:00"), None, DAY),
        ("W1", 2, "P1", at("12:00"), at("16:00"), None, DAY),
        ("W0", 3, "P1", at("07:00"), at("18:00"), None, NEXT_DAY),
    ]
    shifts = facts.index_shifts(make_df(spark, tables.FACT_WAYBILLS.schema, waybills))
    rides = facts.match_shifts(facts.finished_rides(orders, events), shifts)
    assert bag(
        rides.select("ride_id", "driver_pers_num", "ride_start_dt", "reason")
    ) == bag(
        [
            (1, 1, at("09:05"), None),
            (2, 1, None, None),
            (3, 1, at("12:06"), None),
            (3, 1, at("12:06"), None),
            (4, 2, at("16:02"), None),
            (6, None, at("17:02"), "no_waybill"),
            (7, None, None, "no_arrival"),
        ]
    )
    recovered = facts.recovered_rides(rides).select(
        "ride_id", "driver_pers_num", "recovered_on"
    )
    assert bag(recovered) == bag([(6, 3, NEXT_DAY)])


def test_payouts_include_cancellations_and_are_rounded_once(spark, drivers):
    fares = [
        (1, 500, 10),
        (1, 200, 5),
        (2, 100, 25),
        (3, None, 1),
        (UNKNOWN_DRIVER, 300, 5),
    ]
    rows = [(*fare, at("12:00"), DAY) for fare in fares] + [
        (1, 900, 1, at("12:00"), NEXT_DAY)
    ]
    columns = "driver_pers_num price_amt distance_val ride_end_dt load_date"
    payouts = reports.payouts(
        make_partial_df(spark, tables.FACT_RIDES, columns, rows), drivers
    )
    assert bag(
        payouts.select("personnel_num", "card_num", "amount", "report_dt")
    ) == bag(
        [
            (1, "A", Decimal("435.38"), NEXT_DAY),
            (2, "C", Decimal("-127.71"), NEXT_DAY),
            (3, "B", None, NEXT_DAY),
        ]
    )


@pytest.mark.parametrize(
    ("duration", "expected"),
    [
        ("minute_field", [(1, 90, 0), (2, 240, 1), (3, 90, 2)]),
        ("elapsed", [(1, 90, 0), (4, 100, 1), (5, 160, 2)]),
    ],
)
def test_detects_speeding_in_each_duration_mode(spark, duration, expected):
    trips = [
        (30, "00:20"),
        (40, "01:10"),
        (3, "00:02:59"),
        (100, "01:00"),
        (2, "00:00:45"),
    ]
    trips += [(17, "00:12"), (-50, "03-03 23:50")]
    rows = [
        (ride_id, 1, km, at("00:00"), at(end))
        for ride_id, (km, end) in enumerate(trips, start=1)
    ]
    rows += [
        rows[0],
        (8, 1, 9, None, at("00:01")),
        (9, UNKNOWN_DRIVER, 90, at("00:00"), at("00:01")),
    ]
    columns = "ride_id driver_pers_num distance_val ride_start_dt ride_end_dt"
    violations = reports.build_violations_report(
        make_partial_df(spark, tables.FACT_RIDES, columns, rows), duration
    )
    assert bag(violations.drop("personnel_num")) == bag(expected)


@pytest.mark.parametrize(("merged", "overworked"), [(False, [1, 3, 5]), (True, [1, 5])])
def test_overtime_requires_over_seven_hours_per_shift_start_date(
    spark, merged, overworked
):
    shifts = {
        1: [("08:00", "12:00"), ("13:00", "17:00")],
        2: [("08:00", "15:00")],
        3: [("08:00", "12:00"), ("10:00", "14:00")],
        4: [("08:00", "12:00"), ("08:00", "12:00")],
        5: [("20:00", "03-05 04:00")],
        6: [("19:00", "23:00"), ("03-05 00:00", "03-05 04:00")],
        UNKNOWN_DRIVER: [("08:00", "20:00")],
    }
    rows = [
        (driver, at(start), at(end))
        for driver in shifts
        for start, end in shifts[driver]
    ]
    columns = "driver_pers_num work_start_dt work_end_dt"
    report = reports.build_overtime_report(
        make_partial_df(spark, tables.FACT_WAYBILLS, columns, rows), merged
    )
    assert bag(report) == bag(
        (driver, at(shifts[driver][0][0]), 8 * 3600) for driver in overworked
    )


def test_one_payment_can_settle_multiple_rides_in_client_report(spark):
    started_at = at("10:00")
    rides = [
        (1, "A", 300, started_at),
        (1, "A", 300, started_at),
        (2, "A", 500, started_at),
        (3, "A", 100, None),
    ]
    rides += [
        (4, "B", 250, started_at),
        (5, "D", None, started_at),
        (6, "E", None, started_at),
        (7, None, 1, started_at),
    ]
    clients = [("A", at("03-01 09:00"), "1111 0001"), ("A", at("09:00"), "1111 0002")]
    clients += [
        (phone, at("08:00"), card)
        for phone, card in zip("BCDE", ["2", "3", "11110002", None])
    ]
    report = reports.client_history(
        make_partial_df(
            spark,
            tables.FACT_RIDES,
            "ride_id client_phone_num price_amt ride_start_dt",
            rides,
        ),
        make_partial_df(
            spark, tables.DIM_CLIENTS, "phone_num start_dt card_num", clients
        ),
        make_partial_df(
            spark,
            tables.FACT_PAYMENTS,
            "card_num transaction_amt",
            [("11110001", 300), ("11110002", 900)],
        ),
    )
    assert bag(report) == bag(
        [
            ("A", 3, 1, 600, 100, at("09:00")),
            ("B", 1, 0, 0, 250, at("08:00")),
            ("D", 1, 0, 900, 0, at("08:00")),
            ("E", 1, 0, 0, None, at("08:00")),
        ]
    )
