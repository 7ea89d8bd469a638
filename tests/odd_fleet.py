"""Generate a small synthetic fleet dataset covering the edge cases the sources allow.

Keys and timestamps have low cardinality, so ties, duplicates and adjacent or overlapping intervals
are common. The data also includes nulls in every nullable column, whitespace padding, fractional
seconds and malformed files. All names, phone numbers and card numbers are fictitious.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from fareloom.sources import tables

_DAYS = [datetime(2024, 1, day) for day in (7, 8, 13, 14, 15, 16)]
_LICENCES = ["L1", "L2", "L3", "l1", "Л4"]
_PLATES = ["P1", "P1", "P2", "P3", "p1"]
_PHONES = ["+0 1", "+0 1", "+0 1", "+0 2", "+0 3", "+0 4", "+0 5", ""]
_CARDS = [
    "0001 0001",
    "0001 0001",
    "00010001",
    "0002 0002",
    "0003 0003",
    "0004 0004",
    "",
]
_PLACES = [
    "Airport",
    "Airport",
    "airport",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "1:2",
    "🚕",
    "",
]
_AMOUNTS = ["100", "100.00", "150.5", "200", "0", "-100", "999.99"]
_PADDING = [" ", "\t", "\N{NO-BREAK SPACE}", "\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}"]


def waybill_xml(number: str, plate: str, licence: str, start, stop, issued=None) -> str:
    return (
        f'<waybill number="{number}" issuedt="{issued or start}"><car>{plate}</car>'
        f"<driver><name>N &amp; N</name><license>{licence}</license></driver>"
        f"<period><start>{start}</start><stop>{stop}</stop></period></waybill>"
    )


def make_landing_file_row(name: str, landed_at: datetime, body: str) -> tuple:
    return (
        name,
        landed_at,
        f"-rw-r--r-- 1 drop drop {len(body)} {landed_at:%b %d %H:%M} {name}",
        body,
    )


class EdgeCaseFleet:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def rows(self) -> dict[tables.SourceTable, list]:
        orders = [
            self._order(ride_id)
            for ride_id in self.random.sample(range(-50, 10**6), 160)
        ]
        events = [
            event for ride_id, dt, *_ in orders for event in self._events(ride_id, dt)
        ]
        ledger = [(3, date(2024, 1, 13)), (5, date(2024, 1, 7)), (9, date(2024, 1, 7))]
        return {
            tables.DRIVERS: self._with_repeats(
                [self._driver_edit() for _ in range(40)]
            ),
            tables.CARS: self._with_repeats([self._car_edit() for _ in range(40)]),
            tables.ORDERS: orders,
            tables.EVENTS: self._with_repeats(events + self._events(10**7, None)),
            tables.WAYBILL_FILES: self._files(
                "w", [self._waybill_body() for _ in range(45)]
            ),
            tables.PAYMENT_FILES: self._files(
                "p", [self._payment_body() for _ in range(30)]
            ),
            tables.INHERITED_CLIENTS: self._with_repeats(
                [self._version() for _ in range(40)]
            ),
            tables.INHERITED_LEDGER: ledger,
        }

    def _maybe(self, value):
        return None if self.random.random() < 0.07 else value

    def _padded(self, choices: list[str]) -> str:
        left, right = (self.pick([""] * 20 + _PADDING) for _ in range(2))
        return left + self.pick(choices) + right

    def _text(self, choices: list[str]) -> str | None:
        return self._maybe(self._padded(choices))

    def _hour(self) -> datetime:
        return self.pick(_DAYS) + timedelta(hours=self.pick([0, 0, 4, 8, 12, 20, 23]))

    def _time(self) -> datetime:
        return self._hour() + timedelta(
            seconds=self.pick([0, 0, 0, 0, 0.25, 1, -1, -0.5, 1800])
        )

    def _with_repeats(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def _driver_edit(self) -> tuple:
        names = [self._text(["Ash", "Бук", ""]) for _ in range(3)]
        valid_to, birth_date = (self._maybe(self.pick(_DAYS).date()) for _ in range(2))
        updated_at = self._maybe(self._time())
        return (
            self._padded(_LICENCES),
            *names,
            valid_to,
            self._text(_CARDS),
            updated_at,
            birth_date,
        )

    def _car_edit(self) -> tuple:
        inspected_at, registered_at, updated_at = (
            self._maybe(self._time()) for _ in range(3)
        )
        model = self._text(["Van", "van", "unknown"])
        flag = self._text(["Y", "N", "y"])
        return (
            self._padded([*_PLATES[:-1], "P9"]),
            model,
            inspected_at,
            registered_at,
            flag,
            updated_at,
        )

    def _order(self, ride_id: int) -> tuple:
        distance = self._maybe(Decimal(self.pick(["17", "3.5", "40", "0", "-2"])))
        price = self._maybe(Decimal(self.pick([*_AMOUNTS, "175", "50"])))
        text_fields = map(self._text, (_PHONES, _CARDS, _PLACES, _PLACES))
        return ride_id, self._maybe(self._time()), *text_fields, distance, price

    def _events(self, ride_id: int, ordered_at: datetime | None) -> list[tuple]:
        normal_sequences = ["READY BEGIN END"] * 6 + ["READY CANCEL"] * 2
        edge_case_sequences = [
            "CANCEL",
            "READY BEGIN",
            "READY READY BEGIN END CANCEL",
            "ready PAUSE END END",
            "",
        ]
        event_time = ordered_at or self._time()
        plate = self.pick(_PLATES)
        events = []
        for event_type in self.pick(normal_sequences + edge_case_sequences).split():
            event_time += timedelta(
                seconds=self.pick(
                    [0, 0, 0.5, 59, 720, 720, 3600, 4200, 10800, -720, 9e4]
                )
            )
            plates = [plate] * 20 + ["P2", ""]
            events.append(
                (
                    ride_id,
                    self._text([event_type]),
                    self._text(plates),
                    self._maybe(event_time),
                )
            )
        return events

    def _waybill_body(self) -> str:
        waybills = []
        for _ in range(self.pick([0, 1, 1, 2, 5])):
            start = self._hour()
            stop = start + timedelta(
                hours=self.pick([0, 3, 4, 4, 4, 7, 8, 12, 50, -4] * 3 + [900])
            )
            number = self._padded([f"W{n}" for n in range(15)] + [""])
            issued = self.pick([None] * 15 + ["2024-02-30 00:00:00"])
            plate = self._padded(_PLATES)
            licence = self._padded([*_LICENCES, "L9", ""])
            waybills.append(waybill_xml(number, plate, licence, start, stop, issued))
        return f"<waybills>{''.join(self._with_repeats(waybills))}</waybills>"

    def _payment_body(self) -> str:
        lines = []
        for _ in range(self.pick([0, 1, 4, 9, 12])):
            paid_at = self._hour() + timedelta(seconds=self.pick([0, 0, 60, 61]))
            card = self._padded([card.replace(" ", "") for card in _CARDS] + ["0009"])
            line = f"{paid_at}\t{card}\t{self._padded([*_AMOUNTS, '1,5'])}"
            lines.append(
                self.pick([line] * 12 + [f"{line}\r", " ", "date\tcard\tamount"])
            )
        return "\n".join(self._with_repeats(lines)) + self.pick(["", "\n"])

    def _files(self, prefix: str, bodies: list[str]) -> list[tuple]:
        bodies = [
            self.pick([body] * 12 + [body[: len(body) // 2], ""]) for body in bodies
        ]
        stems = [prefix, prefix, f"_{prefix}", f".{prefix}", f"{prefix}+%41:[é]"]
        return [
            make_landing_file_row(f"{self.pick(stems)}{index}", self._time(), body)
            for index, body in enumerate(self._with_repeats(bodies))
        ]

    def _version(self) -> tuple:
        start = self._time() - timedelta(days=self.pick([3, 6, 6]))
        end = self.pick([None, self._time() - timedelta(days=6, seconds=1)])
        return (
            self._padded([*_PHONES[:5], "+0 9"]),
            start,
            self._text(_CARDS),
            self.pick("0001"),
            end,
        )
