"""A common interface for reading source data, independent of the storage backend."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareloom.days import ALL_DAYS, Days
from fareloom.functions.text import trim_string_columns
from fareloom.sources.database import Database
from fareloom.sources.landing import read_drop
from fareloom.sources.tables import FILE_DROPS, EVENTS, SourceTable


class Sources(ABC):
    """Base reader for the fleet's source tables and file drops."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def raw(self, table: SourceTable, days: Days | None = None) -> DataFrame:
        """Read raw rows, optionally filtered to those with a timestamp within ``days``."""

    def read(self, table: SourceTable, days: Days | None = None) -> DataFrame:
        """Read like ``raw``, but trim all string columns, since jobs compare trimmed values."""
        return trim_string_columns(self.raw(table, days))


class FolderSources(Sources):
    """Reader for a folder with one Parquet dataset per source. File drops have one row per file."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: SourceTable) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def raw(self, table: SourceTable, days: Days | None = None) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(self.path(table))
        # Extracts are partitioned by load_date, so filter on it for partition pruning.
        if "load_date" in df.columns:
            df = df.filter((days or ALL_DAYS).holds("load_date")).drop("load_date")
        return df.filter(days.holds(table.time)) if days else df

    def stream(self, table: SourceTable) -> DataFrame:
        """Stream raw rows as files are added to the dataset."""
        reader = self.spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", "true"
        )
        # A streaming source accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{table.name}.{{parquet}}")


class DatabaseSources(Sources):
    """Reader for a relational database with one table per source."""

    def __init__(self, database: Database):
        super().__init__(database.spark)
        self.database = database

    def raw(self, table: SourceTable, days: Days | None = None) -> DataFrame:
        return self.database.read_source(table, days)


class LiveSources(DatabaseSources):
    """Reader for the operational database and a landing folder containing the two file drops."""

    def __init__(self, database: Database, landing: str):
        super().__init__(database)
        self.landing = str(landing).rstrip("/")

    def raw(self, table: SourceTable, days: Days | None = None) -> DataFrame:
        if table in FILE_DROPS:
            return read_drop(
                self.spark, f"{self.landing}/{FILE_DROPS[table]}", days or ALL_DAYS
            )
        return super().raw(table, days)


class EventCutoffSources(Sources):
    """Wrapper around another reader that excludes events after the end of ``day``."""

    def __init__(self, sources: Sources, day: date):
        super().__init__(sources.spark)
        self.sources = sources
        self.day = day

    def raw(self, table: SourceTable, days: Days | None = None) -> DataFrame:
        df = self.sources.raw(table, days)
        return (
            df.filter(Days(last=self.day).holds(table.time)) if table == EVENTS else df
        )
