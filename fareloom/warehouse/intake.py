"""Caching and staging of source data to avoid repeated reads."""

from collections import defaultdict
from threading import Lock

from pyspark.sql import DataFrame

from fareloom.days import Days
from fareloom.scratch import checkpointed, new_scratch_folder
from fareloom.sources.extract import extract
from fareloom.sources.reader import Sources
from fareloom.sources.tables import (
    CARS,
    DRIVERS,
    FILE_DROPS,
    EVENTS,
    ORDERS,
    SourceTable,
)
from fareloom.warehouse import facts


class CachedSources(Sources):
    """A ``Sources`` wrapper that caches the trimmed rows for ``days`` across stages.

    A day is a small part of its table, but reading it can require a full scan. Concurrent stages
    block until the first read completes. Other date ranges and ``raw`` reads aren't cached.
    """

    def __init__(self, sources: Sources, days: Days):
        super().__init__(sources.spark)
        self.sources = sources
        self.days = days
        self._kept: dict[str, DataFrame] = {}
        self._reading: dict[str, Lock] = defaultdict(Lock)

    def raw(self, table: SourceTable, days: Days | None = None) -> DataFrame:
        return self.sources.raw(table, days)

    def read(self, table: SourceTable, days: Days | None = None) -> DataFrame:
        if days != self.days:
            return self.sources.read(table, days)
        with self._reading[table.name]:
            if table.name not in self._kept:
                self._kept[table.name] = checkpointed(self.sources.read(table, days))
            return self._kept[table.name]


class Backlog:
    """Source data for several pending ``days``, staged in one pass and partitioned by date.

    Each daily load then reads only its own partitions. Events are partitioned by order date,
    regardless of when they were logged.
    """

    def __init__(self, sources: Sources, days: Days):
        staging_dir = new_scratch_folder(sources.spark, "backlog")
        self.sources = extract(
            sources, staging_dir, days, (DRIVERS, CARS, ORDERS, *FILE_DROPS)
        )
        self._events_path = f"{staging_dir}/ride_events"
        events = facts.get_events_for_orders(
            self.sources.read(ORDERS, days), sources.read(EVENTS), dated=True
        )
        events.write.partitionBy("load_date").parquet(self._events_path)

    def ride_events(self, days: Days) -> DataFrame:
        """Read the staged events for orders placed on ``days``."""
        reader = self.sources.spark.read.schema(f"{EVENTS.schema}, load_date DATE")
        return (
            reader.parquet(self._events_path)
            .filter(days.holds("load_date"))
            .drop("load_date")
        )
