"""Read and write landing folders, where a file's UTC modification time determines its load date.

Files should be stored in date subfolders, such as ``2024-01-15/``, so that reading a day lists
only that subfolder. Files outside date subfolders are also found, but require a full listing.

Object stores don't let a writer set the modification time, and Spark can't name its output files.
On object stores, each file is therefore *wrapped*: stored as the only part file in the partition
``on=<day>/at=<time>/name=<name>/``. Wrapped and plain files yield the same rows when read.
"""

import os
import re
from datetime import date
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.days import ALL_DAYS, Days
from fareloom.operators.layout import ensure_parallelism
from fareloom.scratch import checkpointed
from fareloom.storage import Folder

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP_LTZ, length BIGINT, content BINARY"
)
_DAY_FOLDER_GLOB = "{,on=}[0-9][0-9][0-9][0-9]-[01][0-9]-[0-3][0-9]"
# A wrapped file's timestamp is in microseconds since the epoch.
_WRAPPED_PATH_PATTERN = "/on=[^/]+/at=(-?[0-9]+)/name=([^/]+)/[^/]+$"
# Files and folders that Spark's readers ignore.
_HIDDEN_PATH_PATTERN = r"/[.]|/_[^/=]*(/|$)|[.]_COPYING_(/|$)"
_LISTING_SCHEMA = "path STRING, millis BIGINT, length BIGINT"
# Estimated cost of opening a file, as the equivalent number of bytes read and parsed.
_OPEN_COST_BYTES = 4 * 2**10
_TASK_BYTES = 64 * 2**20
_BATCH_BYTES = 4 * 2**20


def _select_file_columns(df: DataFrame, name: str, micros: str, body: str) -> DataFrame:
    return df.selectExpr(
        f"coalesce(try_url_decode(replace({name}, '+', '%2B')), {name}) AS file_name",
        f"{_EPOCH} + INTERVAL 1 MICROSECOND * {micros} AS modified_at",
        f"{body} AS body",
    )


def _normalize_file_scan(scan: DataFrame) -> DataFrame:
    is_wrapped = f"path RLIKE '{_WRAPPED_PATH_PATTERN}'"
    micros, name = (
        f"regexp_extract(path, '{_WRAPPED_PATH_PATTERN}', {group})" for group in (1, 2)
    )
    # Strip the trailing newline that Spark's text writer adds to wrapped files.
    content = f"substring(content, 1, length(content) - INT({is_wrapped}))"
    return _select_file_columns(
        scan,
        name=f"IF({is_wrapped}, {name}, substring_index(path, '/', -1))",
        micros=f"IF({is_wrapped}, BIGINT({micros}), unix_micros(modificationTime))",
        body=f"make_valid_utf8(CAST({content} AS STRING))",
    )


def read_drop(spark: SparkSession, folder: str, days: Days = ALL_DAYS) -> DataFrame:
    """Return ``file_name``, ``modified_at`` and ``body`` for each file that landed on ``days``.

    Files from other days are pruned by folder or file metadata, without being opened. File names
    are percent-decoded, because names that Spark would hide or misread are stored percent-encoded.

    Plain files are listed and read on the executors. Spark's built-in scan would collect every
    file's status on the driver and skip empty files, which must be accounted for.
    """
    landing = Folder(spark, folder)
    day_folders = landing.names_like(_DAY_FOLDER_GLOB)
    selected_folders = [
        name
        for name in day_folders
        if date.fromisoformat(name.removeprefix("on=")) in days
    ]
    wrapped_folders = [name for name in selected_folders if name.startswith("on=")]
    plain_folders = [name for name in selected_folders if name not in wrapped_folders]
    if landing.count_like("[!._]*") > len(day_folders):
        plain_folders = ["", *day_folders]

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = _normalize_file_scan(
        reader.load([f"{folder}/{name}" for name in wrapped_folders])
    )
    if plain_folders:
        date_filter = days.holds(f"({_EPOCH} + INTERVAL 1 MILLISECOND * millis)")
        listing = _list_files(spark, landing, plain_folders).filter(
            f"{date_filter} AND path NOT RLIKE '{_WRAPPED_PATH_PATTERN}'"
        )
        files = files.union(
            _read_listed_files(_repartition_listing(checkpointed(listing)), landing)
        )
    return files.filter(days.holds("modified_at"))


def stream_drop(
    spark: SparkSession, folder: str, journal: str | None = None
) -> DataFrame:
    """Stream the files in a landing folder, with the same schema as ``read_drop``.

    Files are ingested regardless of age. Empty files are skipped unless wrapped.

    Spark's file source keeps every file's status on the driver. For a mounted folder with very
    many files, pass a shared ``journal`` folder that stays the same across restarts. Each call
    then appends new files to the journal from the executors, and the stream reads the journal.
    Call this again to make new files visible to a running stream.
    """
    landing = Folder(spark, folder)
    if journal and landing.is_mounted:
        _journal_new_files(spark, landing, journal)
        return _read_listed_files(
            spark.readStream.schema(_LISTING_SCHEMA).parquet(journal), landing
        )
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(maxFileAge="36500d", recursiveFileLookup=True)
    return _normalize_file_scan(reader.load(folder))


def _journal_new_files(spark: SparkSession, landing: Folder, journal: str) -> None:
    """Record new files in ``journal``. After a partial failure, the next call adds the rest."""
    Folder(spark, journal).create()
    known_files = spark.read.schema(_LISTING_SCHEMA).parquet(journal)
    listing = _list_files(
        spark, landing, ["", *landing.names_like(_DAY_FOLDER_GLOB)]
    ).filter("length > 0")
    new_files = checkpointed(
        listing.join(known_files.hint("merge"), "path", "left_anti")
    )
    if not new_files.isEmpty():
        _repartition_listing(new_files).write.mode("append").parquet(journal)


def _list_files(
    spark: SparkSession, landing: Folder, subfolders: list[str]
) -> DataFrame:
    """Recursively list the path, modification time and size of each file in ``subfolders``.

    An empty name covers everything outside the other subfolders. Each ``path`` starts with a slash
    and is relative to ``landing``.
    """
    uri = landing.arrow_uri

    def list_folders(batches):
        filesystem, root = fs.FileSystem.from_uri(uri)
        indices = (index for batch in batches for index in batch["id"].to_pylist())
        pending_folders = [
            f"{root}/{subfolders[index]}".rstrip("/") for index in indices
        ]
        while pending_folders:
            file_statuses = []
            for info in filesystem.get_file_info(
                fs.FileSelector(pending_folders.pop())
            ):
                path = info.path.removeprefix(root)
                if re.search(_HIDDEN_PATH_PATTERN, path):
                    continue
                if info.is_file:
                    file_statuses.append((path, info.mtime_ns // 1_000_000, info.size))
                elif info.type == fs.FileType.Directory and path[1:] not in subfolders:
                    pending_folders.append(info.path)
            if file_statuses:
                yield pa.record_batch(
                    list(zip(*file_statuses)), ["path", "millis", "length"]
                )

    num_partitions = min(len(subfolders), spark.sparkContext.defaultParallelism)
    folder_indices = spark.range(len(subfolders), numPartitions=num_partitions)
    return folder_indices.mapInArrow(list_folders, _LISTING_SCHEMA)


def _repartition_listing(listing: DataFrame) -> DataFrame:
    """Repartition a checkpointed ``listing`` based on estimated read cost and available cores."""
    cost_bytes = listing.selectExpr(
        f"nvl(sum(length + {_OPEN_COST_BYTES}), 0)"
    ).first()[0]
    cores = listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartition(max(2 * cores, cost_bytes // _TASK_BYTES), "path")


def _read_listed_files(listing: DataFrame, landing: Folder) -> DataFrame:
    """Read the contents of each file in ``listing``."""
    uri = landing.arrow_uri

    def read_files(batches):
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            start, contents, buffered_bytes = 0, [], 0
            for stop, path in enumerate(batch["path"].to_pylist(), start=1):
                with filesystem.open_input_file(root + path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or stop == batch.num_rows:
                    content = pa.array(contents, pa.binary())
                    yield batch[start:stop].append_column("content", content)
                    start, contents, buffered_bytes = stop, [], 0

    scan = listing.mapInArrow(read_files, f"{_LISTING_SCHEMA}, content BINARY")
    return _normalize_file_scan(
        scan.withColumn("modificationTime", F.timestamp_millis("millis"))
    )


def write_drop(files: DataFrame, folder: str) -> None:
    """Write one file per row to its date subfolder, preserving its name and modification time."""
    target = Folder(files.sparkSession, folder)
    target.create()
    epoch_seconds = f"CAST(modified_at - {_EPOCH} AS DECIMAL(18, 6))"
    output = files.selectExpr(
        "file_name AS name",
        "to_date(modified_at) AS `on`",
        f"CAST({epoch_seconds} * 1000000 AS BIGINT) AS at",
        "body",
    )
    if target.is_mounted:
        _write_plain_files(
            ensure_parallelism(output).withColumn("body", F.col("body").cast("binary")),
            target,
        )
    else:
        ensure_parallelism(output).write.mode("append").partitionBy(
            "on", "at", "name"
        ).text(folder)


def _write_plain_files(files: DataFrame, target: Folder) -> None:
    """Write files directly from the executors. Task retries are idempotent."""
    _, root = fs.FileSystem.from_uri(target.uri)

    def write_files(batches):
        for batch in batches:
            for name, day, micros, body in zip(*batch.to_pydict().values()):
                safe_name = re.sub(
                    r"^[._]", lambda m: f"%{ord(m[0]):02X}", quote(name, safe="")
                )
                os.makedirs(f"{root}/{day}", exist_ok=True)
                with open(f"{root}/{day}/{safe_name}", "wb") as file:
                    file.write(body)
                os.utime(file.name, ns=(micros * 1000, micros * 1000))
            yield batch.select(["name"])

    files.mapInArrow(write_files, "name STRING").count()


def land_files(files: DataFrame, folder: str) -> DataFrame:
    """Write archived ``files`` to a landing folder and read them back."""
    write_drop(files, folder)
    return read_drop(files.sparkSession, folder)
