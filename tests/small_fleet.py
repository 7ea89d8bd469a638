"""Build a small synthetic fleet dataset row by row. Timestamps use the formats ``at`` accepts."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

from fareloom.sources import tables
from tests.odd_fleet import make_landing_file_row, waybill_xml
from tests.support import at

LONG_AGO = "01-01 00:00"


def _time(text: str | None):
    return text and at(text)


def _to_decimal(value: float | None) -> Decimal | None:
    return None if value is None else Decimal(str(value))


class SmallFleet:
    def __init__(self) -> None:
        self.rows: dict[tables.SourceTable, list] = defaultdict(list)

    def driver(
        self, licence, edited=LONG_AGO, card="1", valid_to=None, name="Ash"
    ) -> None:
        row = (licence, "Jo", name, None, valid_to, card, _time(edited), None)
        self.rows[tables.DRIVERS].append(row)

    def car(
        self, plate, edited=LONG_AGO, model="Van", flag="N", inspected=None
    ) -> None:
        self.rows[tables.CARS].append(
            (plate, model, _time(inspected), None, flag, _time(edited))
        )

    def order(
        self,
        ride_id,
        placed="08:00",
        phone="+1",
        card="00 01",
        price=100,
        km=0,
        route="AB",
    ) -> None:
        row = (
            ride_id,
            _time(placed),
            phone,
            card,
            *route,
            _to_decimal(km),
            _to_decimal(price),
        )
        self.rows[tables.ORDERS].append(row)

    def events(self, ride_id, plate="P1", **event_times) -> None:
        for event_type, event_time in event_times.items():
            self.rows[tables.EVENTS].append(
                (ride_id, event_type, plate, _time(event_time))
            )

    def ride(self, ride_id, plate="P1", **fields) -> None:
        """Add an order and its events. Lowercase kwargs set order fields; uppercase ones add events."""
        self.order(ride_id, **{name: fields[name] for name in fields if name.islower()})
        self.events(
            ride_id, plate, **{name: fields[name] for name in fields if name.isupper()}
        )

    def file(self, table: tables.SourceTable, landed: str, body: str) -> None:
        self.rows[table].append(
            make_landing_file_row(f"f{len(self.rows[table]):02}", at(landed), body)
        )

    def waybill(
        self,
        number,
        plate="P1",
        licence="L1",
        start="08:00",
        stop="12:00",
        landed="00:00",
    ) -> None:
        xml = waybill_xml(number, plate, licence, at(start), at(stop))
        self.file(tables.WAYBILL_FILES, landed, f"<waybills>{xml}</waybills>")

    def payments(self, *transactions: tuple, landed="23:00") -> None:
        body = "\n".join(
            f"{at(paid_at)}\t{card}\t{amount}" for paid_at, card, amount in transactions
        )
        self.file(tables.PAYMENT_FILES, landed, body)

    def stored_version(self, phone, start, end=None, card="00 01") -> None:
        self.rows[tables.INHERITED_CLIENTS].append(
            (phone, at(start), card, "0", _time(end))
        )

    def ledger(self, *days: date) -> None:
        self.rows[tables.INHERITED_LEDGER] += enumerate(days, 1)
