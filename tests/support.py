"""Shared test helpers for building small inputs and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.plans.catalog import build_reference_sql
from fareloom.sources import tables
from fareloom.sources.reader import Sources

SOURCE_TABLES = (
    *tables.OPERATIONAL_TABLES,
    *tables.FILE_DROPS,
    tables.INHERITED_CLIENTS,
    tables.INHERITED_LEDGER,
)


def get_sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    """Parse a timestamp such as ``03-05 09:30``. The year defaults to 2024 and the date to 4 March."""
    return datetime.fromisoformat(("2024-03-04 ", "2024-", "")[text.count("-")] + text)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_partial_df(
    spark: SparkSession, table, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame with ``table``'s schema, populating only the space-separated ``columns``."""
    column_names = StructType.fromDDL(table.schema).names
    partial_rows = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return make_df(
        spark,
        table.schema,
        ([row.get(name) for name in column_names] for row in partial_rows),
    )


def write_sources(folder: Path, rows_by_table: dict[tables.SourceTable, list]) -> str:
    """Write the source tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(table.schema, rows_by_table.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


class RowCountingSources(Sources):
    """A ``Sources`` wrapper that counts the rows Spark reads from each table, including rescans."""

    def __init__(self, sources: Sources):
        super().__init__(sources.spark)
        self.sources = sources
        self._counters = {
            table: self.spark.sparkContext.accumulator(0) for table in SOURCE_TABLES
        }

    def raw(self, table, days=None):
        df = self.sources.raw(table, days)
        counter = self._counters[table]

        def count_rows(batches):
            for batch in batches:
                counter.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    def taken(self, table: tables.SourceTable) -> int:
        return self._counters[table].value


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, for comparisons that count duplicates but ignore order."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(folder: str, definition: str) -> list[dict]:
    return run_sql(folder, build_reference_sql(definition)).to_pylist()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for got, wanted in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got} != {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
