"""Daily batch load of source data into three dimensions, three fact tables and four reports."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from fareloom.days import ONE_DAY, Days
from fareloom.functions.money import STANDARD_TERMS, PayTerms
from fareloom.sources.reader import FolderSources, Sources
from fareloom.warehouse import ledger
from fareloom.warehouse.corrections import CORRECTION_CHAIN
from fareloom.warehouse.intake import Backlog, CachedSources
from fareloom.warehouse.stages import (
    ALL_REPORTS,
    DAILY_REPORTS,
    DIMENSIONS_AND_FACTS,
    HISTORY_REPORTS,
    Chain,
    Load,
)
from fareloom.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def load_day(
    spark: SparkSession,
    run_date: date,
    sources: str,
    warehouse: str,
    days_back: int = 1,
) -> bool:
    """Run the nightly load for the given source and warehouse paths; see ``DailyLoad.run``."""
    loader = DailyLoad(FolderSources(spark, sources), Warehouse(spark, warehouse))
    return loader.run(run_date, days_back)


class DailyLoad:
    """Loads daily data from ``sources`` into ``warehouse``.

    Each run writes its ledger entry last and commits it atomically with all its tables, so a failed
    or interrupted run can be retried without cleanup. The ``watch`` callback receives each stage's
    name before the stage starts and can abort the run by raising an exception.
    """

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        terms: PayTerms = STANDARD_TERMS,
        watch: Callable[[str], None] | None = None,
    ):
        self.sources = sources
        self.warehouse = warehouse
        self.terms = terms
        self.watch = watch

    def run(self, run_date: date, days_back: int = 1) -> bool:
        """Load the day ``days_back`` days before ``run_date``; return False if already loaded.

        A missed day can be backfilled after later ones. The same run then corrects the affected
        later versions, facts and reports, preserving the IDs already assigned.
        """
        day = run_date - ONE_DAY * days_back
        loaded_days = self._loaded_days()
        if day in loaded_days:
            log.info("%s is already loaded", day)
            return False
        if later_days := [loaded_day for loaded_day in loaded_days if loaded_day > day]:
            # The correction stages compute this day's payouts together with the later days'.
            self._load(Days.only(day), [day], HISTORY_REPORTS, Days.of(later_days))
        else:
            self._load(Days.only(day), [day], ALL_REPORTS)
        return True

    def load_history(self, through: date) -> None:
        """Load all days up to and including ``through`` into an empty warehouse in a single run."""
        days = Days(last=through)
        # Safe to collect: one row per calendar day.
        daily_counts = (
            ledger.count_source_rows_by_day(self.sources, days)
            .select("date_load")
            .collect()
        )
        self._fill(days, {through, *(row.date_load for row in daily_counts)})

    def load_together(self, days: Collection[date]) -> None:
        """Load only the given days into an empty warehouse in a single run."""
        if days:
            self._fill(Days.of(days), days)

    def catch_up(self, through: date) -> list[date]:
        """Load each day after the latest ledger entry, oldest first, and return those days.

        Each day is committed separately, so a failure stops the load and a retry resumes from the
        failed day. Full-history reports are computed once: with the last day or, after a failure,
        for the completed days. The sources are read once for the whole range.
        """
        loaded_days = self._loaded_days()
        if not loaded_days:
            raise ValueError("the ledger is empty; load the history first")
        pending_days = Days(max(loaded_days) + ONE_DAY, through).dates()
        backlog = (
            self._backlog(Days(pending_days[0], through))
            if len(pending_days) > 1
            else None
        )
        for day in pending_days:
            reports = ALL_REPORTS if day == through else DAILY_REPORTS
            try:
                self._load(Days.only(day), [day], reports, backlog=backlog)
            except Exception:
                if day != pending_days[0]:
                    with self.warehouse.run() as run:
                        Load(run, self.sources, Days.before(day)).perform(
                            *HISTORY_REPORTS
                        )
                raise
        return pending_days

    def _loaded_days(self) -> set[date]:
        return ledger.get_loaded_days(self.warehouse.snapshot())

    def _backlog(self, days: Days) -> Backlog | None:
        """Read the sources for all ``days`` at once, or return None if that fails.

        The caller then falls back to per-day reads, so days before an unreadable one still load.
        """
        try:
            return Backlog(self.sources, days)
        except Exception as error:
            log.warning("%s will be read day by day: %r", days, error)
            return None

    def _fill(self, days: Days, ledger_days: Collection[date]) -> None:
        if self._loaded_days():
            raise ValueError("history can only be loaded into an empty warehouse")
        self._load(days, sorted(ledger_days), ALL_REPORTS)

    def _load(
        self,
        days: Days,
        ledger_days: list[date],
        reports: Sequence[Chain],
        later: Days | None = None,
        backlog: Backlog | None = None,
    ) -> None:
        sources = backlog.sources if backlog else self.sources
        events = backlog.ride_events(days) if backlog else None
        with self.warehouse.run() as run:
            load = Load(run, sources, days, later, self.terms, self.watch, events)
            if not load.is_history:
                load = replace(load, sources=CachedSources(sources, days))
            load.perform(*DIMENSIONS_AND_FACTS)
            if later:
                load.perform(CORRECTION_CHAIN)
            load.perform(*reports)
            ledger.record_days(run, ledger_days)
        log.info("published %s", days)
