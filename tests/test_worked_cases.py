"""Test jobs on small inputs against hand-computed results, on both sides of each rule's boundary.

Each case is named after its job's catalog key. It populates a fleet and returns the expected rows.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from fareloom.plans.catalog import discover_queries
from fareloom.sources.tables import PAYMENT_FILES, WAYBILL_FILES
from fareloom.warehouse.facts import UNKNOWN_DRIVER
from tests.odd_fleet import waybill_xml
from tests.small_fleet import SmallFleet
from tests.support import at, bag, write_sources

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY = (
    date(2024, 3, n) for n in range(3, 9)
)
NEXT_MONDAY = date(2024, 3, 11)
CASES = {}


def case(fill):
    CASES[fill.__name__] = fill
    return fill


@case
def reconcile_ride_payments(fleet):
    for ride_id, end in ((3, "10:00"), (1, "10:00"), (2, "09:00")):
        fleet.ride(ride_id, END=end)
    fleet.events(1, END="12:00")
    fleet.ride(4, END="09:00", price=0)
    fleet.ride(5, CANCEL="09:00")
    fleet.ride(6, END="09:00", card=" ")
    fleet.ride(7, END="09:00", price=0.01)
    fleet.payments(("11:00", "0001", 100), ("08:00", "0001", "100.00"))
    fleet.payments(("08:00", "0001", -100), ("08:00", "0002", 0.01))
    return [
        ("0001", 100, 2, at("09:00"), 2, at("08:00"), "matched"),
        ("0001", 100, 1, at("10:00"), 1, at("11:00"), "matched"),
        ("0001", 100, 3, at("10:00"), None, None, "unpaid"),
        ("0001", 0.01, 7, at("09:00"), None, None, "unpaid"),
        ("0001", -100, None, None, 3, at("08:00"), "unexplained"),
        ("0002", 0.01, None, None, 4, at("08:00"), "unexplained"),
    ]


@case
def card_daily_balance(fleet):
    fleet.ride(1, END="23:59:59")
    fleet.events(1, END="03-05 00:00")
    fleet.ride(2, END="03-05 00:00", price=40)
    fleet.ride(3, END="09:00", price=-5)
    fleet.payments(*[("03-05 09:00", "0001", 75)] * 2, ("03-07 09:00", "0001", -20))
    fleet.payments(("09:00", "0002", 0.5))
    return [
        ("0001", MONDAY, 100, 0, -100),
        ("0001", TUESDAY, 40, 150, 10),
        ("0001", THURSDAY, 0, -20, -10),
        ("0002", MONDAY, 0, 0.5, 0.5),
    ]


@case
def debt_aging(fleet):
    days = ("2023-12-27", "2023-12-28", "2023-12-29", "01-11", "01-12")
    end_times = [at(f"{day} 23:00") for day in days]
    for ride_id, end in enumerate(end_times):
        fleet.ride(ride_id, END=str(end))
    fleet.payments(("09:00", "0001", 200), ("09:00", "0001", -70))
    for ride_id, card in ((6, "2"), (5, "2"), (7, "3")):
        fleet.ride(ride_id, END="01-19 00:00", card=card)
    fleet.payments(("09:00", "2", 100), ("09:00", "3", -50))
    return [
        (1, "0001", end_times[1], 100, 70, 22, "old"),
        (2, "0001", end_times[2], 100, 100, 21, "late"),
        (3, "0001", end_times[3], 100, 100, 8, "late"),
        (4, "0001", end_times[4], 100, 100, 7, "current"),
        (6, "2", at("01-19 00:00"), 100, 100, 0, "current"),
        (7, "3", at("01-19 00:00"), 100, 100, 0, "current"),
    ]


@case
def double_charges(fleet):
    fleet.payments(
        ("09:00", "1", 310), ("09:01", "1", "310.00"), ("09:02:01", "1", 310)
    )
    fleet.payments(
        *[("09:02:01", "1", 310)] * 2, *[("10:00", "1", 0), ("10:00", "1", -5)] * 2
    )
    fleet.payments(("09:00", "2", 310), ("09:00", "1", 311))
    return [
        (2, "1", 310, at("09:01"), 1, 60, "charged_again"),
        (4, "1", 310, at("09:02:01"), 3, 0, "resent"),
        (5, "1", 310, at("09:02:01"), 4, 0, "charged_again"),
    ]


@case
def payout_corrections(fleet):
    fleet.driver("L1")
    fleet.waybill("in time", landed="23:59:59")
    fleet.waybill("late", plate="P2", landed="03-05 00:00")
    fleet.waybill("unknown driver", plate="P3", licence="L9", landed="03-05 00:00")
    fleet.ride(1, READY="09:00", END="10:00")
    fleet.ride(2, "P2", READY="08:00", END="10:00", km=25)
    fleet.ride(3, "P2", READY="12:00", CANCEL="12:01")
    fleet.ride(4, "P2", READY="12:00:01", END="13:00")
    fleet.ride(5, "P2", READY="09:00", END="03-05 00:00", price=None)
    fleet.ride(6, "P3", READY="09:00", END="10:00")
    # Rides 2 and 3 earn 160 - 25 * 8.3082 = -47.705.
    return [(1, TUESDAY, 2, 80, -47.71, 32.29), (1, WEDNESDAY, 1, 0, 0, 0)]


@case
def payout_transfers(fleet):
    fleet.driver("L1")
    fleet.waybill("W")
    for day, price in ((4, 100), (5, -100), (6, 50), (7, 100)):
        fleet.ride(day, READY="09:00", END=f"03-0{day} 10:00", price=price)
    return [
        (1, "1", TUESDAY, 80, 80, 0),
        (1, "1", WEDNESDAY, -80, 0, 80),
        (1, "1", THURSDAY, 40, 0, 40),
        (1, "1", FRIDAY, 80, 40, 0),
    ]


@case
def revenue_by_day_and_model(fleet):
    fleet.car("P1", "09:00", "Bus")
    fleet.car("P1", "09:00", "Van")
    fleet.car("P1", "03-05 09:00", "Van")
    fleet.car("P1", "03-05 09:00", None)
    fleet.ride(1, END="08:59:59", km=1, price=0.02)
    fleet.ride(2, END="09:00", km=2)
    fleet.events(2, "P2", END="09:00")
    fleet.ride(3, END="03-05 09:00", km=None, price=0.02)
    fleet.ride(4, CANCEL="10:00")
    return [
        ("day_model", MONDAY, "unknown", 1, 1, 0.02, 0),
        ("day_model", MONDAY, "Van", 1, 2, 100, 20),
        ("day_model", TUESDAY, "unknown", 1, 0, 0.02, 0),
        ("day", MONDAY, None, 2, 3, 100.02, 20),
        ("day", TUESDAY, None, 1, 0, 0.02, 0),
        ("model", None, "unknown", 2, 1, 0.04, 0.01),
        ("model", None, "Van", 1, 2, 100, 20),
        ("total", None, None, 3, 3, 100.04, 20.01),
    ]


@case
def payment_file_totals(fleet):
    fleet.payments(("03-03 23:59:59", "1", 10), ("00:00", "1", -2.5), landed="00:00")
    fleet.file(PAYMENT_FILES, "03-03 23:59:59", "date\tcard\tamount\n \n\nbad\nbad")
    fleet.file(PAYMENT_FILES, "09:00", "")
    return [
        ("f00", MONDAY, 2, 0, 1, 7.5, at("03-03 23:59:59"), at("00:00")),
        ("f01", SUNDAY, 0, 3, 0, 0, None, None),
        ("f02", MONDAY, 0, 0, 0, 0, None, None),
    ]


@case
def fit_tariff(fleet):
    fares = {
        "08:59:59": [(1, 10), (2, 30), (3, 20), (0, 99), (4, 0), (None, 5)],
        "09:00": [(1, 7), (2, 7)],
        "10:00": [(5, 10), (5, 20)],
    }
    for ride_id, (order_time, km, price) in enumerate(
        (t, *fare) for t in fares for fare in fares[t]
    ):
        fleet.order(ride_id, order_time, km=km, price=price)
    return [(8, 3, 10, 5, 0.25), (9, 2, 7, 0, None)]


@case
def compare_stored_cards(fleet):
    fleet.stored_version("open wins", "01:00", "02:00", card="9")
    fleet.stored_version("open wins", "01:00", card="1")
    fleet.order(1, phone="open wins", card="9")
    fleet.order(2, phone="open wins", card=" 1")
    fleet.stored_version("spaces", "01:00", card=None)
    fleet.stored_version("spaces", "01:00", card="0001")
    fleet.order(3, phone="spaces")
    fleet.stored_version("nulls", "01:00", card=None)
    fleet.order(4, phone="nulls", card=None)
    fleet.stored_version("gone", "01:00")
    fleet.order(5, None, phone="gone")
    fleet.order(6, phone="fresh")
    return [
        ("open wins", "1", at("01:00"), "1", at("08:00"), "same"),
        ("spaces", "0001", at("01:00"), "00 01", at("08:00"), "changed"),
        ("nulls", None, at("01:00"), None, at("08:00"), "same"),
        ("gone", "00 01", at("01:00"), None, None, "dormant"),
        ("fresh", None, None, "00 01", at("08:00"), "new"),
    ]


@case
def audit_stored_versions(fleet):
    first_version_end_times = {
        "tidy": "01:59:59",
        "gap": "01:59:58",
        "overlap": "02:00",
        "open": None,
    }
    for phone, end in first_version_end_times.items():
        fleet.stored_version(phone, "01:00", end, card="1")
        fleet.stored_version(phone, "02:00", card="2")
    fleet.stored_version("instant", "01:00", "01:00")
    fleet.stored_version("backward", "01:00", "00:59:59", card=None)
    for _ in range(3):
        fleet.stored_version("backward", "01:00", card=None)
    return [
        ("gap", 0, 1, 0, 1, 0, 0),
        ("overlap", 0, 1, 0, 0, 1, 0),
        ("open", 0, 2, 0, 0, 1, 0),
        ("instant", 0, 0, 0, 0, 0, 0),
        ("backward", 2, 1, 1, 0, 0, 1),
    ]


@case
def driver_change_log(fleet):
    fleet.driver("L1", "01:00")
    fleet.driver("L1", "01:00", name="Ash ")
    fleet.driver("L1", "02:00", name=" Ash")
    fleet.driver("L1", "03:00", card=None, valid_to=FRIDAY)
    fleet.driver("L1", "03:00", card="2")
    fleet.driver("L1", None, card="3")
    return [
        ("L1", 3, at("03:00"), "card_num", "1", "2"),
        ("L1", 4, at("03:00"), "card_num", "2", None),
        ("L1", 4, at("03:00"), "driver_valid_to", None, "2024-03-08"),
    ]


@case
def rides_point_in_time(fleet):
    fleet.driver("L1")
    fleet.driver("L1", "09:00", card="2")
    fleet.car("P1", "09:00", flag="Y")
    fleet.waybill("W1")
    fleet.waybill("W2", plate="P2", licence="L9")
    fleet.ride(1, READY="08:59:59", END="10:00", CANCEL="10:00")
    fleet.ride(2, READY="09:00", END="10:00", placed="09:00", card="new")
    fleet.ride(3, "P2", READY="09:00", END="10:00", phone=None)
    return [
        *[(1, "P1", at("08:59:59"), 100, None, None, "L1", "1", "00 01")] * 2,
        (2, "P1", at("09:00"), 100, "Van", "Y", "L1", "2", "new"),
        (3, "P2", at("09:00"), 100, None, None, None, None, None),
    ]


@case
def fleet_daily_snapshot(fleet):
    fleet.car("P1", "01-12 23:59:59", flag=None)
    fleet.car("P1", "01-14 00:00", flag="Y")
    fleet.car("P1", "01-16 00:00", model="Bus")
    fleet.car("P2", "01-15 09:00", model=None, flag="y")
    fleet.car("P2", "01-15 09:00", model="Bus")
    return [
        *[(date(2024, 1, day), "Van", 1, 0) for day in (12, 13)],
        *[(date(2024, 1, day), "Van", 0, 1) for day in (14, 15)],
        (date(2024, 1, 15), "unknown", 1, 0),
    ]


@case
def client_hist_by_version(fleet):
    fleet.waybill("W")
    completed_ride_events = {"READY": "11:00", "BEGIN": "11:01", "END": "11:30"}
    fleet.ride(1, card="A", **completed_ride_events)
    fleet.ride(2, card="A", placed="08:59:59", READY="11:00", CANCEL="11:01")
    fleet.ride(
        3, card="B", placed="09:00", price=7, CANCEL="11:30", **completed_ride_events
    )
    fleet.order(4, "09:00", card="C")
    fleet.order(5, "10:00", card="A")
    return [
        ("+1", at("08:00"), "A", at("08:59:59"), 2, 1, 100, 2, 100),
        ("+1", at("09:00"), "C", at("09:59:59"), 1, 0, 7, 3, 107),
        ("+1", at("10:00"), "A", None, 0, 0, 0, 3, 107),
    ]


@case
def violations_elapsed(fleet):
    fleet.driver("L1")
    fleet.waybill("W")
    trips = [(17, "09:12"), (17.01, "09:12"), (20, "10:10"), (90, "10:00")]
    trips += [(1, "09:00:30"), (1, "09:00")]
    for ride_id, (km, end) in enumerate(trips):
        fleet.ride(ride_id, READY="09:00", BEGIN="09:00", END=end, km=km)
    return [(1, 1, 85.05, 0, True), (1, 3, 90, 1, False), (1, 4, 120, 2, False)]


@case
def unfit_shifts(fleet):
    fleet.driver("L1", valid_to=MONDAY)
    fleet.driver("L1", "03-05 09:00", valid_to=FRIDAY)
    fleet.driver("L1", "03-05 09:00", valid_to=SUNDAY)
    start_times = {
        "last day": "23:59:59",
        "expired": "03-05 00:00",
        "renewed": "03-05 09:00",
    }
    for waybill_num, start in start_times.items():
        fleet.waybill(waybill_num, start=start)
    fleet.car("P2", "09:00", flag="Y")
    fleet.car("P2", "09:00", flag="N")
    for waybill_num, start in (
        ("before", "08:59:59"),
        ("retired", "09:00"),
        ("retired", "09:00"),
    ):
        fleet.waybill(waybill_num, "P2", licence="", start=start)
    return [
        ("expired", "L1", "P1", at("03-05 00:00"), MONDAY, True, False),
        ("retired", None, "P2", at("09:00"), None, False, True),
    ]


@case
def shift_utilisation(fleet):
    fleet.driver("L1")
    fleet.waybill("busy", stop="08:30")
    fleet.waybill("busy", stop="09:00")
    fleet.waybill("idle", start="08:00:01", stop="09:00:01", licence="L9")
    fleet.waybill("instant", start="20:00", stop="20:00")
    fleet.ride(1, READY="09:00", BEGIN="09:00", END="10:30", CANCEL="11:00")
    fleet.ride(2, READY="08:10", BEGIN="08:20", END="08:20")
    fleet.ride(3, READY="08:10", CANCEL="08:20")
    return [
        ("P1", at("08:00"), "busy", 1, 3600, 3, 100, 5400, 1.5),
        ("P1", at("08:00:01"), "idle", UNKNOWN_DRIVER, 3600, 0, 0, 0, 0),
        ("P1", at("20:00"), "instant", 1, 0, 0, 0, 0, None),
    ]


@case
def driver_weekly_scorecard(fleet):
    for driver_num, stop in ((1, "15:00"), (2, "15:00:01"), (3, "16:00")):
        fleet.driver(f"L{driver_num}")
        fleet.waybill("W", f"P{driver_num}", f"L{driver_num}", stop=stop)
    fleet.ride(1, READY="09:00", END="03-10 23:59:59")
    fleet.ride(2, "P2", READY="09:00", END="10:00")
    fleet.ride(3, READY="09:00", BEGIN="03-10 23:59", END="03-11 00:00", km=10)
    return [
        (1, MONDAY, 80, 0, 0, 0, 1),
        (2, MONDAY, 80, 0, 1, 1, 1),
        (3, MONDAY, 0, 0, 1, 3600, 3),
        (1, NEXT_MONDAY, -3.08, 1, 0, 0, 1),
    ]


@case
def car_distance_since_revision(fleet):
    fleet.car("P1", "01:00", inspected="09:00")
    fleet.car("P1", "02:00", inspected="07:00")
    fleet.car("P2")
    fleet.car("P3", flag="Y")
    fleet.ride(1, END="08:59:59", km=1)
    fleet.ride(2, END="09:00", km=2)
    fleet.events(2, "P3", END="09:00")
    fleet.ride(3, END="10:00", km=None)
    fleet.ride(4, "P2", END="01:00", km=-4)
    fleet.ride(5, "P9", END="10:00", km=8)
    return [
        ("P1", at("09:00"), 2, 2, at("10:00")),
        ("P2", None, 1, -4, at("01:00")),
        ("P3", None, 0, 0, None),
    ]


@case
def peak_concurrent_rides(fleet):
    fleet.events(1, BEGIN="08:59:59", END="03-05 00:00")
    fleet.events(2, BEGIN="09:00", END="09:20")
    fleet.events(3, BEGIN="09:20", END="09:40")
    fleet.events(4, BEGIN="09:30", END="09:30")
    for ride_id in (5, 6, 6):
        fleet.events(ride_id, BEGIN="15:10", END="15:11")
    return [
        (at("08:00"), 1, 1, at("08:59:59")),
        (at("09:00"), 2, 2, at("09:00")),
        (at("15:00"), 2, 3, at("15:10")),
    ]


@case
def hourly_ride_funnel(fleet):
    fleet.ride(1, READY="08:00", BEGIN="08:05", CANCEL="08:06", END="08:30")
    fleet.ride(2, placed="08:59:59", READY="09:00:02", CANCEL="09:10")
    fleet.ride(3, READY="07:59:59")
    fleet.order(4, "09:00")
    fleet.events(5, READY="10:00")
    return [(at("08:00"), 3, 3, 1, 1, 1, 1, 1.5), (at("09:00"), 1, 0, 0, 0, 0, 1, None)]


@case
def top_destinations(fleet):
    trips = [
        ("z", 1),
        ("z", 2),
        ("z", 9),
        ("z", 10),
        ("z", None),
        ("b", 5),
        ("C", None),
        ("A", 3),
    ]
    for ride_id, (destination, price) in enumerate([*trips, (" ", 1), (None, 1)]):
        fleet.order(ride_id, route=("A", destination), price=price)
    return [
        ("A", 1, "z", 5, 0.625, 5.5),
        ("A", 2, "A", 1, 0.125, 3),
        ("A", 3, "C", 1, 0.125, None),
    ]


@case
def client_retention(fleet):
    orders = [("+1", "00:00"), ("+1", "03-10 23:59:59"), ("+1", "03-18 00:00")]
    orders += [("+2", "03-09 12:00"), ("+3", "03-11 00:00"), (None, "09:00")]
    for ride_id, (phone, order_time) in enumerate(orders):
        fleet.order(ride_id, order_time, phone)
    return [(MONDAY, 0, 2, 3, 1), (MONDAY, 2, 1, 1, 0.5), (NEXT_MONDAY, 0, 1, 1, 1)]


@case
def pending_days(fleet):
    fleet.ledger(WEDNESDAY, MONDAY, MONDAY)
    for ride_id, order_time in enumerate(
        ["23:59:59", *["03-05 00:00"] * 2, "03-07 00:00", None]
    ):
        fleet.order(ride_id, order_time)
    fleet.driver("L1", "03-03 12:00")
    fleet.car("P1", "03-06 23:59:59")
    fleet.file(PAYMENT_FILES, "03-07 01:00", "")
    return [
        (SUNDAY, "gap", 1, 0, 0, 0, 0),
        (TUESDAY, "gap", 0, 0, 2, 0, 0),
        (THURSDAY, "new", 0, 0, 1, 0, 1),
    ]


@case
def landing_file_inventory(fleet):
    files = [
        ("00:00", "é"),
        ("03-03 23:59:59", "é"),
        ("09:00", "é "),
        ("09:00", ""),
        ("09:00", ""),
    ]
    for landed_at, body in files:
        fleet.file(PAYMENT_FILES, landed_at, body)
    fleet.file(WAYBILL_FILES, "09:00", "é")
    return [
        ("payments", SUNDAY, 1, 2, 0, 0),
        ("payments", MONDAY, 4, 5, 2, 1),
        ("waybills", MONDAY, 1, 2, 0, 0),
    ]


@case
def quarantine_rates(fleet):
    for waybill_num in ("W", "W", ""):
        fleet.waybill(waybill_num)
    fleet.file(WAYBILL_FILES, "23:59:59", "")
    fleet.payments(("09:00", "1", 5), ("09:00", "", 5), landed="03-05 00:00")
    fleet.ride(1, READY="12:00", END="13:00")
    fleet.ride(2, READY="12:00:01", END="13:00", CANCEL="13:00")
    fleet.ride(3, CANCEL="03-05 09:00")
    return [
        ("waybills", MONDAY, "no_number", 1, 0.25),
        ("waybills", MONDAY, "malformed_xml", 1, 0.25),
        ("payments", TUESDAY, "no_card", 1, 0.5),
        ("rides", MONDAY, "no_waybill", 2, 0.5),
        ("rides", MONDAY, "no_arrival", 1, 0.25),
    ]


@case
def source_profile(fleet):
    for plate in ("é🚕", "é🚕", "é🚕\N{EM SPACE}", " ", "", None):
        fleet.events(1, plate, END=None)
    string_columns = {
        "drivers": "driver_license_num first_name last_name middle_name card_num",
        "car_pool": "plate_num model finished_flag",
        "rides": "client_phone card_num point_from point_to",
    }
    other_columns = {
        "drivers": "driver_valid_to update_dt birth_dt",
        "car_pool": "revision_dt register_dt update_dt",
        "rides": "ride_id dt distance price",
    }
    return [
        ("movement", "ride", 6, 0, 1, None, None, None),
        ("movement", "event", 6, 0, 1, 0, 0, 3),
        ("movement", "car_plate_num", 6, 1, 4, 2, 2, 3),
        ("movement", "dt", 6, 6, 0, None, None, None),
        *(
            (table, name, 0, 0, 0, 0, 0, None)
            for table in string_columns
            for name in string_columns[table].split()
        ),
        *(
            (table, name, 0, 0, 0, None, None, None)
            for table in other_columns
            for name in other_columns[table].split()
        ),
    ]


@case
def unmatched_keys(fleet):
    fleet.driver(" L1", None)
    fleet.car("P1 ", None)
    fleet.ride(1, placed=None, END=None)
    fleet.order(2)
    fleet.events(-3, "p1", READY="09:00", END="10:00")
    fleet.events(1, None, READY="09:00")
    for plate, licence in (("P1", "L1"), ("P2", ""), ("P1", "l1")):
        fleet.waybill("W", plate, licence)
    fleet.payments(("09:00", "0001", 5), ("09:00", "00 01", 5))
    return [
        ("event_without_order", "-3", 2),
        ("order_without_event", "2", 1),
        ("event_plate_unknown", "p1", 2),
        ("waybill_plate_unknown", "P2", 1),
        ("waybill_licence_unknown", "l1", 1),
        ("payment_card_unknown", "00 01", 1),
    ]


@case
def ride_event_audit(fleet):
    for _ in range(2):
        fleet.events(1, END="09:00", BEGIN="09:00", READY="09:00")
    fleet.events(2, BEGIN="09:00:00.2", READY="09:00:00.7", END="10:00")
    fleet.events(3, AWAY="09:00", CANCEL="09:00", END="09:00")
    fleet.events(4, None, CANCEL="09:00")
    fleet.events(5, READY="09:00")
    fleet.events(5, "P2", CANCEL="10:00")
    return [
        (2, "BEGIN>READY>END", 3, 1, at("09:00:00.2"), at("10:00")),
        (3, "END>CANCEL>AWAY", 3, 1, at("09:00"), at("09:00")),
        (4, "CANCEL", 1, 0, at("09:00"), at("09:00")),
        (5, "READY>CANCEL", 2, 2, at("09:00"), at("10:00")),
    ]


@case
def stream_waybill_register(fleet):
    waybill_elements = "".join(
        waybill_xml("W", plate, "", at("08:00"), at("12:00")) for plate in ("P9", "P3")
    )
    fleet.waybill("W", "P1", landed="09:00")
    fleet.file(WAYBILL_FILES, "09:00", f"<waybills>{waybill_elements}</waybills>")
    fleet.waybill("W", "P4", landed="08:59:59")
    fleet.waybill("W", "", landed="10:00")
    fleet.waybill("w")
    return [
        ("W", "f01", "P3", None, at("08:00"), at("12:00"), 4),
        ("w", "f04", "P1", "L1", at("08:00"), at("12:00"), 1),
    ]


@case
def stream_ride_states(fleet):
    fleet.events(1, READY="09:00", BEGIN=None)
    fleet.events(2, BEGIN="09:05")
    fleet.events(2, BEGIN="09:04")
    fleet.events(3, "P0", CANCEL="10:00")
    for plate in (None, "P2", "P1"):
        fleet.events(3, plate, END="10:00")
    fleet.events(4, CANCEL="09:59:59", END="10:00")
    fleet.events(5, end="10:00")
    return [
        (1, "waiting", at("09:00"), None, None, None),
        (2, "under_way", None, at("09:04"), None, None),
        (3, "completed", None, None, at("10:00"), "P1"),
        (4, "cancelled", None, None, at("09:59:59"), "P1"),
    ]


@case
def stream_hourly_takings(fleet):
    # Monday's watermark is 10:00, which closes the 09:00 window but not the 10:00 window.
    fleet.payments(("12:00", "1", 1), landed="12:00")
    fleet.payments(("09:59:59", "1", 2), landed="23:59:59")
    late_lines = [
        ("09:00", "1", 4),
        ("07:30", "1", -8),
        ("10:00", "1", 16),
        ("14:59:59", "1", 32),
    ]
    fleet.payments(*late_lines, landed="03-05 00:00")
    return [
        (at("07:00"), MONDAY, 0, 0, 1, -8),
        (at("09:00"), MONDAY, 1, 2, 1, 4),
        (at("10:00"), TUESDAY, 1, 16, 0, 0),
        (at("12:00"), None, 1, 1, 0, 0),
        (at("14:00"), None, 1, 32, 0, 0),
    ]


@case
def stage_day_files(fleet):
    for landed_at in ("01-14 23:59:59.9", "01-15 00:00", "01-16 00:00"):
        fleet.waybill("W", landed=landed_at)
    fleet.file(WAYBILL_FILES, "01-15 23:59:59.9", "")
    fleet.file(PAYMENT_FILES, "01-15 09:00", "")
    fleet.file(PAYMENT_FILES, "01-15 09:00", "2024-01-01 00:00:00\té\t5\nbad\n")
    return [
        (
            "waybills",
            "f01",
            at("01-15 00:00"),
            len(fleet.rows[WAYBILL_FILES][1][-1]),
            1,
            0,
        ),
        ("waybills", "f03", at("01-15 23:59:59"), 0, 0, 1),
        ("payments", "f00", at("01-15 09:00"), 0, 0, 0),
        ("payments", "f01", at("01-15 09:00"), 29, 1, 1),
    ]


@case
def load_missed_day(fleet):
    """Backfill Tuesday, which has the driver's earliest record and a waybill for Wednesday."""
    fleet.ledger(MONDAY, WEDNESDAY)
    for day in ("03-05", "03-06"):
        fleet.driver("L1", f"{day} 01:00")
        fleet.car("P1", f"{day} 01:00")
        fleet.payments(("09:00", "0009", 5), landed=f"{day} 01:00")
    shift = {"start": "03-06 08:00", "stop": "03-06 12:00"}
    fleet.waybill("landed on Tuesday", "P1", landed="03-05 20:00", **shift)
    fleet.waybill("landed on Wednesday", "P2", landed="03-06 07:00", **shift)
    for n in (1, 2):
        fleet.ride(
            n, f"P{n}", placed="03-06 09:00", READY="03-06 09:00", END="03-06 10:00"
        )
    fleet.order(3, "03-05 09:00")
    return [
        ("dim_drivers", 1, 1, 1, None, 2),
        ("dim_cars", 1, 2, 0, None, None),
        ("dim_clients", 1, 1, 1, None, None),
        ("fact_waybills", 1, 2, 0, None, None),
        ("fact_payments", 1, 2, 0, 10, 2),
        ("fact_rides", 1, 2, 0, 200, None),
        ("rep_drivers_payments", 1, 1, 1, 160, None),
        ("rep_drivers_violations", 0, 0, 0, None, None),
        ("rep_drivers_overtime", 0, 0, 0, None, None),
        ("rep_clients_hist", 1, 1, 1, 200, None),
    ]


def plain(value):
    return round(float(value), 9) if isinstance(value, Decimal | float) else value


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected tests' jobs concurrently, since a single small job leaves most cores idle."""
    jobs = discover_queries()
    root = tmp_path_factory.mktemp("cases")

    def run_case(name):
        fleet = SmallFleet()
        expected = CASES[name](fleet)
        rows = jobs[name](spark, write_sources(root / name, fleet.rows)).collect()
        return bag(map(plain, row) for row in rows), bag(expected)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_case, name)
        for name in (i.callspec.params["name"] for i in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(outcomes, name):
    actual, expected = outcomes[name].result()
    assert actual == expected
