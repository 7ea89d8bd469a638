"""DataFrame utilities shared by the corpus operators."""

import json
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from fareloom.scratch import new_scratch_folder

# Key columns added by ``keyed`` to identify and order documents, and SQL for a keyed row's text.
DOC_KEY = ("doc_key", "checksum")
TEXT_EXPR = "nvl(doc.text, '')"
TEXT_BYTES_EXPR = f"CAST({TEXT_EXPR} AS BINARY)"
NULL_ID_KEY = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_SAFE_BROADCAST_BYTES = 256 * 2**10
_AQE_COALESCE_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_INPUT_BYTES_PER_FILE = 16 * 2**20
_BATCH_ROWS = 1024
_BATCH_BYTES = 4 * 2**20


def keyed(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``doc`` struct to avoid column name collisions, and add ``DOC_KEY``."""
    return docs.selectExpr("struct(*) AS doc").selectExpr(
        "doc",
        f"nvl(CAST(doc.doc_id AS BIGINT), {NULL_ID_KEY}) AS doc_key",
        f"crc32({TEXT_BYTES_EXPR}) AS checksum",
    )


def unpack_doc(rows: DataFrame, **result_exprs: str) -> DataFrame:
    """Flatten ``doc`` and append ``result_exprs``, replacing same-named columns in place."""
    names = rows.schema["doc"].dataType.names
    result_cols = {name: F.expr(sql).alias(name) for name, sql in result_exprs.items()}
    doc_cols = [
        result_cols.pop(name.lower(), F.col("doc")[name].alias(name)) for name in names
    ]
    return rows.select(*doc_cols, *result_cols.values())


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a job ends instead of at a later garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


@contextmanager
def _use_adaptive_broadcast(spark: SparkSession) -> Iterator[None]:
    """Apply the session's broadcast threshold to AQE runtime sizes instead of planner estimates.

    Estimates are based on compressed file sizes and can be 100 times smaller than the in-memory
    size, so only tiny tables are broadcast based on an estimate.
    """
    conf_keys = (_BROADCAST_THRESHOLD_CONF, _AQE_BROADCAST_THRESHOLD_CONF)
    previous = {key: spark.conf.get(key, None) for key in conf_keys}
    threshold = spark._jconf.autoBroadcastJoinThreshold()
    spark.conf.set(
        _AQE_BROADCAST_THRESHOLD_CONF,
        previous[_AQE_BROADCAST_THRESHOLD_CONF] or threshold,
    )
    spark.conf.set(_BROADCAST_THRESHOLD_CONF, min(threshold, _SAFE_BROADCAST_BYTES))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in the shared scratch folder, which survives executor loss.

    Downstream plans get accurate size statistics and column pruning.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "corpus")
    with _enable_shuffle_cleanup(spark), _use_adaptive_broadcast(spark):
        _limit_output_files(rows).write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _limit_output_files(rows: DataFrame) -> DataFrame:
    """Repartition small tables to avoid many small files when AQE coalescing is disabled.

    Only the write uses fewer partitions; upstream computation keeps its full parallelism.
    """
    spark = rows.sparkSession
    if all(spark.conf.get(key) == "true" for key in _AQE_COALESCE_CONFS):
        return rows
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(inputs.apply(n).stats().sizeInBytes())) for n in range(inputs.size())
    )
    num_files = max(
        spark.sparkContext.defaultParallelism, input_bytes // _INPUT_BYTES_PER_FILE
    )
    return (
        rows.repartition(num_files)
        if num_files < get_shuffle_partitions(spark)
        else rows
    )


def map_partitions(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, transferred in small Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(chunk, arrow_schema)
            for chunk in _chunk_rows(func(_iter_batch_rows(batches)))
        )

    return rows.toDF(*(f"c{n}" for n in range(len(rows.columns)))).mapInArrow(
        map_batches, schema
    )


def create_literal_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a few driver-side rows as a literal, avoiding Python workers."""
    array_type = ArrayType(StructType.fromDDL(schema))
    records = F.from_json(
        F.lit(json.dumps(_to_named_fields(rows, array_type))), array_type
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def _to_named_fields(value, dtype: DataType):
    if isinstance(dtype, StructType):
        return {
            field.name: _to_named_fields(item, field.dataType)
            for item, field in zip(value, dtype)
        }
    if isinstance(dtype, ArrayType):
        return [_to_named_fields(item, dtype.elementType) for item in value]
    return value


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = ([row[n] for row in rows] for n in range(len(schema)))
    return pa.record_batch(list(map(pa.array, columns, schema.types)), schema)


def _iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, _BATCH_ROWS))
            )


def _chunk_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += sum(map(sys.getsizeof, row))
        if len(chunk) == _BATCH_ROWS or chunk_bytes >= _BATCH_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
