"""Parquet tables with atomic multi-table commits.

A run writes only new folders, ``<table>/run=<id>/[<partition>=<value>/]``. It commits by adding a
small manifest to ``_commits/`` that lists the folders of every table. Readers use the latest
manifest, so they never see uncommitted data, and no files are overwritten or deleted. Only one
writer is supported at a time; a concurrent writer fails on commit.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.days import ALL_DAYS, Days
from fareloom.functions.columns import comma_separated
from fareloom.operators.joins import skew_join, bloom_prefilter
from fareloom.operators.numbering import get_max_key
from fareloom.storage import Folder

# Tiered compaction merges this many small folders of one generation into one of the next. A row is
# therefore rewritten only O(log n) times, and never again once it is in a large folder.
_FOLDERS_PER_MERGE = 8
_SMALL_FOLDER_BYTES = 256 * 2**20


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    ``day`` is the date or timestamp column used for daily partitioning. A ``versioned`` (SCD
    Type 2) table is partitioned into open and closed versions instead. A table with a ``key``
    supports upserts. ``order`` lists the sort columns of a report.
    """

    name: str
    schema: str
    day: str | None = None
    versioned: bool = False
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    @cached_property
    def types(self) -> dict[str, str]:
        return {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(self.schema)
        }

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def conform(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the table's columns by name, in schema order, and cast to the declared types."""
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        return rows.selectExpr(*cast_exprs, *extra_exprs)


def _parse_partition_value(folder: str) -> str:
    """Return the value in ``run=<id>/<partition>=<value>``, or an empty string if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(_parse_partition_value(folder))


def _parse_generation(folder: str) -> int:
    """Return how many times the rows in ``run=<id>[-g<generation>]`` have been compacted."""
    return int(folder.partition("/")[0].partition("-g")[2] or 0)


def _is_open_partition(folder: str) -> bool:
    return _parse_partition_value(folder) == "true"


class Snapshot:
    """A view of the warehouse as of one commit, isolated from later runs."""

    def __init__(self, warehouse: Warehouse, version: int, commit: dict):
        self.spark = warehouse.spark
        self.root = warehouse.root
        self.number = version
        self.folders: dict[str, list[str]] = commit.get("folders", {})
        self.stream_batches: dict[str, int] = commit.get("stream_batches", {})
        self.last_keys: dict[str, int] = commit.get("last_keys", {})

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has any data folders in this snapshot."""
        return bool(self.folders.get(table.name))

    def read(
        self, table: Table, days: Days = ALL_DAYS, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with its schema if it was never written.

        Date-partitioned tables are pruned to ``days`` before any files are listed. An upsert can
        move a row to a later partition, so read upserted tables with an open-ended date range.
        ``matching`` holds distinct values of some key columns and is applied as a semi join.
        """
        folders = self.folders.get(table.name, [])
        selected_folders = [
            folder
            for folder in folders
            if not table.day or _parse_partition_date(folder) in days
        ]
        return self._rows(table, selected_folders, matching)

    def days_of(self, table: Table) -> set[date]:
        """Return the partition dates of a date-partitioned table."""
        return set(map(_parse_partition_date, self.folders.get(table.name, [])))

    def days_replaced(self, table: Table, later: Snapshot) -> set[date]:
        """Return the partition dates of folders that are no longer in the ``later`` snapshot."""
        old_folders, new_folders = (
            set(snapshot.folders.get(table.name, [])) for snapshot in (self, later)
        )
        return set(map(_parse_partition_date, old_folders - new_folders))

    def last_key(self, table: Table, column: str) -> int:
        """Return the high-water mark of the table's surrogate key, or 0 if none was assigned.

        The value is stored in the commit manifest. The table is scanned only if it is missing.
        """
        if table.name in self.last_keys or not self.has(table):
            return self.last_keys.get(table.name, 0)
        return get_max_key(self.read(table), column)

    def read_open(self, table: Table) -> DataFrame:
        """Read the open versions of a versioned table without scanning its closed history."""
        return self._rows(
            table, list(filter(_is_open_partition, self.folders.get(table.name, [])))
        )

    def read_sorted(self, table: Table) -> DataFrame:
        """Read the table sorted by its ``order`` columns, nulls last."""
        df = self.read(table)
        return df.orderBy(*map(F.asc_nulls_last, table.order)) if table.order else df

    def _rows(
        self, table: Table, folders: list[str], matching: DataFrame | None = None
    ) -> DataFrame:
        if not folders:
            null_exprs = (f"NULL AS {name}" for name in table.columns)
            return table.conform(
                self.spark.sql(f"SELECT {comma_separated(null_exprs)}")
            ).limit(0)
        df = self._scan(table, folders)
        if matching is not None:
            join_keys = matching.columns
            df = skew_join(
                bloom_prefilter(df, matching, *join_keys),
                matching,
                join_keys,
                "left_semi",
            )
        if table.key:
            is_single_write = len({folder.partition("/")[0] for folder in folders}) == 1
            df = (df if is_single_write else _get_latest_records(table, df)).filter(
                "_deleted IS NOT TRUE"
            )
        return df.selectExpr(*table.columns)

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the stored rows. Keyed tables include tombstones and each row's original run ID."""
        base_path = f"{self.root}/{table.name}"
        schema = f"{table.schema}, _deleted BOOLEAN, _written STRING, run STRING"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{name}" for name in folders))
        metadata_exprs = (
            ["_deleted", "nvl(_written, run) AS _written"] if table.key else []
        )
        return df.selectExpr(*table.columns, *metadata_exprs)


def _get_latest_records(table: Table, rows: DataFrame) -> DataFrame:
    row_number_expr = f"row_number() OVER (PARTITION BY {comma_separated(table.key)} ORDER BY _written DESC)"
    return (
        rows.selectExpr("*", f"{row_number_expr} AS _age")
        .filter("_age = 1")
        .drop("_age")
    )


class Run(Snapshot):
    """A write transaction on a snapshot. It reads its own writes; others see them on commit.

    Different tables may be written from different threads.
    """

    def __init__(self, warehouse: Warehouse, version: int, commit: dict):
        super().__init__(warehouse, version, commit)
        self._files = warehouse.files
        self._writes = itertools.count()

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``, even if ``rows`` is empty."""
        self._write(table, table.conform(rows), replaces=lambda folder: True)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._add(table, table.conform(rows))

    def replace_days(
        self,
        table: Table,
        rows: DataFrame,
        days: Days | set[date],
        in_day_order: bool = False,
    ) -> None:
        """Overwrite the partitions for ``days`` with ``rows``, clearing any that get no new rows.

        Set ``in_day_order`` to skip the shuffle when the input partitions are already in date order.
        """
        rows = table.conform(rows)
        self._write(
            table,
            rows,
            lambda folder: _parse_partition_date(folder) in days,
            in_day_order=in_day_order,
        )

    def replace_open(self, table: Table, rows: DataFrame) -> None:
        """Replace the open versions with ``rows`` without rewriting closed history."""
        self._write(table, table.conform(rows), replaces=_is_open_partition)

    def upsert(self, table: Table, rows: DataFrame, keep: str = "true") -> None:
        """Upsert ``rows``, which must be unique by key. Rows that fail ``keep`` delete their key.

        Uses merge-on-read: only changes are written, and readers select the latest row per key.
        """
        changes_df = table.conform(rows, f"({keep}) IS NOT TRUE AS _deleted")
        if not self.has(table):
            changes_df = changes_df.filter("NOT _deleted")
        self._add(table, changes_df)

    def truncate(self, table: Table) -> None:
        """Remove all rows. The table remains readable and keeps its schema."""
        self.folders[table.name] = []

    def note_keys(self, table: Table, rows: DataFrame, column: str, after: int) -> None:
        """Advance the high-water mark from ``after`` to the max key in ``rows`` to prevent reuse."""
        self.last_keys[table.name] = max(after, get_max_key(rows, column))

    def _add(self, table: Table, rows: DataFrame) -> None:
        self._write(table, rows, replaces=lambda folder: False)
        while to_compact := self._crowded(table):
            merged_df = self._scan(table, to_compact)
            merged_df = (
                _get_latest_records(table, merged_df) if table.key else merged_df
            )
            generation = _parse_generation(to_compact[0]) + 1
            self._write(
                table, merged_df.hint("rebalance"), to_compact.__contains__, generation
            )

    def _crowded(self, table: Table) -> list[str]:
        """Return same-generation folders due for compaction, excluding each partition's first."""
        folders_by_partition = defaultdict(list)
        candidates_by_generation = defaultdict(list)
        for folder in self.folders[table.name]:
            folders_by_partition[_parse_partition_value(folder)].append(folder)
        for folders in folders_by_partition.values():
            latest_folders = folders[1:][-_FOLDERS_PER_MERGE:]
            if (
                len(latest_folders) == _FOLDERS_PER_MERGE
                and len(set(map(_parse_generation, latest_folders))) == 1
            ):
                sizes = (
                    self._files.size_of(f"{table.name}/{folder}")
                    for folder in latest_folders
                )
                if max(sizes) < _SMALL_FOLDER_BYTES:
                    candidates_by_generation[
                        _parse_generation(latest_folders[0])
                    ] += latest_folders
        return candidates_by_generation[min(candidates_by_generation, default=0)]

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        replaces: Callable[[str], bool],
        generation: int = 0,
        in_day_order: bool = False,
    ) -> None:
        existing_folders = self.folders.get(table.name, [])
        # Folder names sort in write order. The UUID keeps a retry from colliding with a failed attempt.
        run_folder = (
            f"run={self.number + 1:010}-{next(self._writes):04}-{uuid.uuid4().hex[:12]}"
        )
        run_folder += f"-g{generation}" if generation else ""
        if table.day:
            partition_col = table.day if table.types[table.day] == "date" else "day"
            dated_df = rows.withColumn(partition_col, F.to_date(table.day))
            clustered_df = (
                dated_df if in_day_order else dated_df.hint("rebalance", partition_col)
            )
            writer = clustered_df.write.partitionBy(partition_col)
        elif table.versioned:
            writer = rows.selectExpr(
                "*", "end_dt IS NULL AS is_open"
            ).write.partitionBy("is_open")
        else:
            writer = rows.write
        writer.parquet(f"{self.root}/{table.name}/{run_folder}")

        new_folders = [run_folder]
        if table.day or table.versioned:
            entries = self._files.names_in(f"{table.name}/{run_folder}")
            new_folders = [f"{run_folder}/{entry}" for entry in entries if "=" in entry]
        self.folders[table.name] = [
            folder for folder in existing_folders if not replaces(folder)
        ] + new_folders


class Warehouse:
    """A collection of tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = Folder(spark, self.root)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self, *self._newest_commit())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def run(self) -> Iterator[Run]:
        """Commit the block's writes atomically on exit. Nothing is committed if it raises."""
        run = Run(self, *self._newest_commit())
        initial_manifest = self._commit_text(run)
        yield run
        manifest = self._commit_text(run)
        if manifest != initial_manifest:
            self.files.publish_text(self._commit_name(run.number + 1), manifest)

    def unused_folders(self) -> list[str]:
        """List run folders the latest commit doesn't reference, from failed or superseded writes.

        They are not deleted, because a reader of an older snapshot may still need them.
        Call this between runs, as an active run's uncommitted folders would also be listed.
        """
        if not self.files.has("."):
            return []
        referenced_folders = {
            (table, folder.partition("/")[0])
            for table, folders in self.snapshot().folders.items()
            for folder in folders
        }
        return [
            f"{self.root}/{table}/{folder}"
            for table in self.files.names_in(".")
            for folder in self.files.names_in(table)
            if folder.startswith("run=") and (table, folder) not in referenced_folders
        ]

    @staticmethod
    def _commit_name(version: int) -> str:
        return f"_commits/{version:010}.json"

    @staticmethod
    def _commit_text(run: Run) -> str:
        manifest_fields = ("folders", "stream_batches", "last_keys")
        return json.dumps(
            {name: getattr(run, name) for name in manifest_fields}, indent=1
        )

    def _newest_commit(self) -> tuple[int, dict]:
        """Find the latest commit by exponential search; gapless versions avoid a file listing."""
        version, step = 0, 1
        while step:
            if self.files.has(self._commit_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version, (
            json.loads(self.files.read_text(self._commit_name(version)))
            if version
            else {}
        )
