"""Warehouse dimensions and facts computed directly from the sources, without a stored warehouse."""

from functools import cached_property

from pyspark.sql import DataFrame

from fareloom.concurrency import run_concurrently
from fareloom.operators.layout import ensure_parallelism
from fareloom.operators.period_index import PeriodIndex
from fareloom.scratch import checkpointed
from fareloom.sources.payments import parse_payments
from fareloom.sources.reader import Sources
from fareloom.sources.tables import (
    CARS,
    DRIVERS,
    EVENTS,
    ORDERS,
    PAYMENT_FILES,
    WAYBILL_FILES,
)
from fareloom.sources.waybills import parse_valid_waybills
from fareloom.warehouse import facts, reports, tables
from fareloom.warehouse.dimensions import (
    CAR_DIMENSION,
    CLIENT_DIMENSION,
    DRIVER_DIMENSION,
)
from fareloom.warehouse.facts import ACCEPTED


class Fleet:
    """The fleet's full history, for analyses that don't need a stored warehouse.

    Each table is derived on first access and contains the rows that daily loads would have stored.
    """

    def __init__(self, sources: Sources):
        self.sources = sources

    @cached_property
    def driver_edits(self) -> DataFrame:
        return self.sources.read(DRIVERS)

    @cached_property
    def car_edits(self) -> DataFrame:
        return self.sources.read(CARS)

    @cached_property
    def orders(self) -> DataFrame:
        return self.sources.read(ORDERS)

    @cached_property
    def events(self) -> DataFrame:
        return self.sources.read(EVENTS)

    @cached_property
    def waybills(self) -> DataFrame:
        """Valid waybills, before licences are resolved to personnel numbers."""
        return parse_valid_waybills(self.sources.raw(WAYBILL_FILES))

    @cached_property
    def payments(self) -> DataFrame:
        """Valid payment lines, without the overhead of assigning transaction IDs."""
        return parse_payments(
            ensure_parallelism(self.sources.raw(PAYMENT_FILES))
        ).filter(ACCEPTED)

    @cached_property
    def numbered_payments(self) -> DataFrame:
        """Payment facts with their transaction ID, source file and line number."""
        return facts.assign_transaction_ids(self.sources.raw(PAYMENT_FILES)).filter(
            ACCEPTED
        )

    @cached_property
    def dim_drivers(self) -> DataFrame:
        return DRIVER_DIMENSION.versions(DRIVER_DIMENSION.changes(self.sources))

    @cached_property
    def dim_cars(self) -> DataFrame:
        return CAR_DIMENSION.versions(CAR_DIMENSION.changes(self.sources))

    @cached_property
    def dim_clients(self) -> DataFrame:
        return CLIENT_DIMENSION.versions(CLIENT_DIMENSION.changes(self.sources))

    @cached_property
    def fact_waybills(self) -> DataFrame:
        waybills, drivers = run_concurrently(
            self.sources.spark,
            lambda: checkpointed(self.waybills),
            lambda: self.dim_drivers,
        )
        return tables.FACT_WAYBILLS.conform(facts.resolve_drivers(waybills, drivers))

    @cached_property
    def shifts(self) -> PeriodIndex:
        return facts.index_shifts(self.fact_waybills)

    @cached_property
    def finished_rides(self) -> DataFrame:
        return facts.finished_rides(self.orders, self.events)

    @cached_property
    def matched_rides(self) -> DataFrame:
        """Finished rides matched to their shifts, including rejected rides."""
        return facts.matched_rides(self.orders, self.events, self.shifts)

    @cached_property
    def fact_rides(self) -> DataFrame:
        return tables.FACT_RIDES.conform(self.matched_rides.filter(ACCEPTED))

    @cached_property
    def client_report(self) -> DataFrame:
        rides, clients = run_concurrently(
            self.sources.spark,
            lambda: self.fact_rides,
            lambda: checkpointed(self.dim_clients),
        )
        return reports.client_history(rides, clients, self.payments)
