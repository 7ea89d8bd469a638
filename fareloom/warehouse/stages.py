"""Load stages. Each stage updates one table for a date range within a run."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import zip_longest
from operator import attrgetter

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from fareloom.concurrency import run_concurrently
from fareloom.days import ALL_DAYS, Days
from fareloom.functions.money import STANDARD_TERMS, PayTerms
from fareloom.operators.joins import skew_join
from fareloom.scratch import checkpointed
from fareloom.sources.reader import Sources
from fareloom.sources.tables import EVENTS, ORDERS, PAYMENT_FILES, WAYBILL_FILES
from fareloom.sources.waybills import parse_waybills
from fareloom.warehouse import facts, reports, tables
from fareloom.warehouse.dimensions import (
    CAR_DIMENSION,
    CLIENT_DIMENSION,
    DRIVER_DIMENSION,
    Dimension,
)
from fareloom.warehouse.facts import ACCEPTED, REJECTED
from fareloom.warehouse.store import Run, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """Inputs and settings shared by the stages of a load.

    ``later`` is the range of already loaded days after ``days``, if any. ``watch`` is called with
    each stage's name before the stage starts, and can abort the run by raising. ``events`` holds
    the events for the load's orders, if they were already extracted from the log.
    """

    run: Run
    sources: Sources
    days: Days = ALL_DAYS
    later: Days | None = None
    terms: PayTerms = STANDARD_TERMS
    watch: Callable[[str], None] | None = None
    events: DataFrame | None = None

    @property
    def is_history(self) -> bool:
        """Whether this is a multi-day historical load, which needs nearly all events."""
        return not self.days.first or len(self.days.among or ()) > 1

    @cached_property
    def waybill_sheets(self) -> DataFrame:
        """The parsed waybills that landed on ``days``, including invalid ones."""
        return checkpointed(parse_waybills(self.sources.raw(WAYBILL_FILES, self.days)))

    @cached_property
    def ride_events(self) -> DataFrame:
        """The events for orders placed on ``days``, or all events for a historical load."""
        if self.events is not None:
            return self.events
        orders = self.sources.read(ORDERS, self.days)
        events = self.sources.read(EVENTS)
        return (
            events if self.is_history else facts.get_events_for_orders(orders, events)
        )

    def perform(self, *chains: Chain) -> None:
        """Run the chains concurrently, and the stages within each chain sequentially."""
        run_concurrently(
            self.run.spark, *(partial(self._perform_chain, chain) for chain in chains)
        )

    def replace_days(
        self, dfs_by_table: dict[Table, DataFrame], in_day_order: Sequence[Table] = ()
    ) -> None:
        """Overwrite the load's days in several tables concurrently; see ``Run.replace_days``."""
        writes = (
            partial(self.run.replace_days, table, df, self.days, table in in_day_order)
            for table, df in dfs_by_table.items()
        )
        run_concurrently(self.run.spark, *writes)

    def _perform_chain(self, chain: Chain) -> None:
        for stage, next_stage in zip_longest(chain, chain[1:]):
            start_time = time.monotonic()
            try:
                if self.watch:
                    self.watch(stage.__name__)
                run_concurrently(
                    self.run.spark,
                    partial(stage, self),
                    partial(self._read_ahead, next_stage),
                )
            except Exception as error:
                log.error("%s failed for %s: %r", stage.__name__, self.days, error)
                raise
            elapsed_s = time.monotonic() - start_time
            log.info(
                "%s written for %s in %.1f s", stage.__name__, self.days, elapsed_s
            )

    def _read_ahead(self, stage: Stage | None) -> None:
        """Prefetch source data for ``stage``. Spark errors are ignored; they recur when it runs."""
        if stage in _EXTRACTS:
            with suppress(Py4JError, PySparkException):
                _EXTRACTS[stage](self)


Stage = Callable[[Load], None]
Chain = Sequence[Stage]


def _merge_dimension(load: Load, dimension: Dimension) -> None:
    """Merge the load's changes into the dimension, recomputing versions only for changed keys.

    Changes normally follow the open versions, but in a backfill they may fall anywhere in history.
    """
    run = load.run
    table = dimension.table
    surrogate = dimension.surrogate
    changes = dimension.changes(load.sources, load.days)
    last_key = run.last_key(table, surrogate) if surrogate else 0
    if not run.has(table):
        merged = dimension.versions(changes, last_key=last_key)
        run.replace(table, merged)
    elif load.later:
        applied_changes = dimension.changes(load.sources, load.later)
        unchanged, merged = dimension.spliced(
            run.read(table), applied_changes, changes, last_key
        )
        run.replace(table, unchanged.unionByName(merged))
    else:
        key = dimension.versioning.key
        current = run.read_open(table)
        changed_keys = changes.select(key).distinct()
        merged = dimension.versions(
            changes, current.join(changed_keys, key, "left_semi"), last_key
        )
        run.replace_open(
            table, current.join(changed_keys, key, "left_anti").unionByName(merged)
        )
    if surrogate:
        run.note_keys(table, merged, surrogate, after=last_key)


def dim_drivers(load: Load) -> None:
    """Merge the load's driver changes, assigning each new version a personnel number."""
    _merge_dimension(load, DRIVER_DIMENSION)


def dim_cars(load: Load) -> None:
    """Merge the load's car changes."""
    _merge_dimension(load, CAR_DIMENSION)


def dim_clients(load: Load) -> None:
    """Merge client card changes from the load's orders."""
    _merge_dimension(load, CLIENT_DIMENSION)


def fact_waybills(load: Load) -> None:
    """Write the waybills that landed on the load's days, and quarantine the invalid ones."""
    waybills = load.waybill_sheets
    resolved = facts.resolve_drivers(
        waybills.filter(ACCEPTED), load.run.read(tables.DIM_DRIVERS)
    )
    load.replace_days(
        {
            tables.LICENSED_WAYBILLS: resolved,
            tables.REJECTED_WAYBILLS: waybills.filter(REJECTED),
        }
    )


def _get_transaction_id_offset(
    load: Load, payments: DataFrame, last_assigned_id: int
) -> int:
    """Return the offset to add to the transaction IDs of ``payments``.

    This is normally ``last_assigned_id``. Reloaded days reuse their previous ID range instead, as
    long as it can't collide with another day's payments.
    """
    if not any(day in load.days for day in load.run.days_of(tables.FACT_PAYMENTS)):
        return last_assigned_id
    existing_payments = load.run.read(tables.FACT_PAYMENTS, load.days)
    offset, max_id, count = existing_payments.selectExpr(
        "min(transaction_id) - 1", "max(transaction_id)", "count(*)"
    ).first()
    can_reuse_ids = max_id - offset == count and (
        max_id == last_assigned_id or payments.count() <= count
    )
    return offset if can_reuse_ids else last_assigned_id


def fact_payments(load: Load) -> None:
    """Write the payments that landed on the load's days, and quarantine the invalid lines."""
    lines = facts.assign_transaction_ids(load.sources.raw(PAYMENT_FILES, load.days))
    valid_lines = lines.filter(ACCEPTED)
    last_assigned_id = load.run.last_key(tables.FACT_PAYMENTS, "transaction_id")
    id_offset = _get_transaction_id_offset(load, valid_lines, last_assigned_id)
    payments = valid_lines.withColumn(
        "transaction_id", valid_lines.transaction_id + id_offset
    )
    load.run.note_keys(
        tables.FACT_PAYMENTS, payments, "transaction_id", after=last_assigned_id
    )
    dfs_by_table = {
        tables.FACT_PAYMENTS: payments,
        tables.REJECTED_PAYMENTS: lines.filter(REJECTED),
    }
    load.replace_days(dfs_by_table, in_day_order=[tables.FACT_PAYMENTS])


def fact_rides(load: Load) -> None:
    """Write the finished rides ordered on the load's days, and quarantine those without a driver.

    Events aren't filtered by date, because a ride may close days after it was ordered.
    """
    orders = load.sources.read(ORDERS, load.days)
    events = load.ride_events
    waybills = load.run.read(tables.FACT_WAYBILLS)
    if not load.is_history:
        arrival_expr = "IF(event = 'READY', dt, NULL) AS ride_arrival_dt"
        waybills = facts.prefilter_waybills(
            events.selectExpr("car_plate_num", arrival_expr), waybills
        )
    matched = facts.matched_rides(
        orders, events, facts.index_shifts(waybills), with_shifts=False
    )
    output_cols = {*tables.FACT_RIDES.columns, *tables.REJECTED_RIDES.columns}
    rides = checkpointed(matched.select(*sorted(output_cols)))
    load.replace_days(
        {
            tables.FACT_RIDES: rides.filter(ACCEPTED),
            tables.REJECTED_RIDES: rides.filter(REJECTED),
        }
    )


def store_payouts(load: Load, rides: DataFrame, drivers: DataFrame) -> None:
    """Write the payouts for rides that ended on the load's days, overwriting them on a rerun."""
    payouts = reports.payouts(
        rides.filter(load.days.holds("ride_end_dt")), drivers, load.terms
    )
    load.run.replace_days(tables.REP_PAYOUTS, payouts, load.days.following())


def rep_drivers_payments(load: Load) -> None:
    """Write payouts dated the next day, excluding recovered rides, which back pay covers."""
    recovered = (
        load.run.read(tables.RECOVERED_RIDES)
        .select("ride_id", "car_plate_num")
        .distinct()
    )
    rides = skew_join(
        load.run.read(tables.FACT_RIDES), recovered, recovered.columns, "left_anti"
    )
    store_payouts(load, rides, load.run.read(tables.DIM_DRIVERS))


def rep_drivers_violations(load: Load) -> None:
    """Rebuild the speeding report from all stored rides."""
    load.run.replace(
        tables.REP_VIOLATIONS,
        reports.build_violations_report(load.run.read(tables.FACT_RIDES)),
    )


def rep_drivers_overtime(load: Load) -> None:
    """Rebuild the overtime report from all stored waybills."""
    load.run.replace(
        tables.REP_OVERTIME,
        reports.build_overtime_report(load.run.read(tables.FACT_WAYBILLS)),
    )


def rep_clients_hist(load: Load) -> None:
    """Rebuild the client report from all stored rides and payments."""
    inputs = map(
        load.run.read, (tables.FACT_RIDES, tables.DIM_CLIENTS, tables.FACT_PAYMENTS)
    )
    load.run.replace(tables.REP_CLIENTS, reports.client_history(*inputs))


_EXTRACTS = {
    fact_waybills: attrgetter("waybill_sheets"),
    fact_rides: attrgetter("ride_events"),
}

# Rides depend on waybills, and waybills on drivers. The other dimensions and facts are independent.
RIDE_CHAIN: Chain = (dim_drivers, fact_waybills, fact_rides)
DIMENSIONS_AND_FACTS: Sequence[Chain] = (
    RIDE_CHAIN,
    (dim_cars,),
    (dim_clients,),
    (fact_payments,),
)
DAILY_REPORTS: Sequence[Chain] = ((rep_drivers_payments,),)
HISTORY_REPORTS: Sequence[Chain] = (
    (rep_drivers_violations,),
    (rep_drivers_overtime,),
    (rep_clients_hist,),
)
ALL_REPORTS: Sequence[Chain] = (*DAILY_REPORTS, *HISTORY_REPORTS)
