"""Write WARC archives and read them in parallel splits with verified record boundaries.

A split can't locate its first record on its own, since a payload may contain the magic bytes or
entire records. Each task therefore treats every well-formed unit (plain record or gzip member) in
its split as a *candidate* and records its successor's offset. The real records form the chain
reachable from offset 0. Pointer jumping finds that chain in a logarithmic number of steps, first
within each split and then across splits. Only offsets are shuffled.

Tasks open archives through PyArrow, so they must be on a filesystem it supports, such as a mounted
directory, HDFS or a common object store.
"""

import math
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.columns import exprs
from fareloom.llm import warc_format
from fareloom.llm.frames import map_partitions, get_shuffle_partitions, stored
from fareloom.operators.joins import skew_join
from fareloom.storage import Folder

# The ``record_type`` for the remainder of an archive, starting at its first unreadable unit.
UNREADABLE = "unreadable"

# The profile that the WARC standard defines for revisits of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PRINTABLE = "".join(map(chr, range(33, 127)))
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SPLITS_PER_TASK = 16


def write_archives(
    pages: DataFrame,
    folder: str,
    compressed: bool = True,
    min_revisit_bytes: int = 100,
    captured_at: datetime = _EPOCH,
) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html`` to a new or empty ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits that refer to it. Each partition is written
    atomically as one archive, which a retried task overwrites. Returns each archive's ``name`` and
    ``n_records``.

    Null html becomes an empty payload, and a null url or id omits that header field. Null ids sort
    last. Duplicate rows are all written with the same record id, and ties on page id are broken by
    record id. URLs are percent-encoded. Extra columns are ignored. Empty input writes no archives.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.has(".") and output_dir.names_in("."):
        raise FileExistsError(f"{folder} isn't empty")
    output_dir.create()

    content = pages.selectExpr("page_id", "url", "BINARY(nvl(html, '')) AS payload")
    records = content.selectExpr("*", "sha2(payload, 256) AS digest").selectExpr(
        "*", "md5(to_json(struct(page_id, url, digest))) AS record_id"
    )
    originals = stored(
        records.filter(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(
            *exprs(
                "min((page_id IS NULL, page_id, record_id)).record_id original",
                "count(*) n",
            )
        )
        .filter("n > 1")
        .drop("n")
    )
    to_write = skew_join(
        records, originals, ["digest"], where="record_id != original"
    ).select("record_id", "page_id", "url", "digest", "payload", "original")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_fn = partial(_write_partition, output_dir.arrow_uri, compressed, date)
    return stored(map_partitions(to_write, write_fn, "name string, n_records long"))


def _write_partition(
    uri: str, compressed: bool, date: str, rows: Iterator
) -> Iterator[tuple]:
    if (first_row := next(rows, None)) is None:
        return
    filesystem, folder = fs.FileSystem.from_uri(uri)
    task_context = TaskContext.get()
    filename = f"part-{task_context.partitionId():05}.warc{'.gz' if compressed else ''}"
    temp_path = f"{folder}/.{filename}.{task_context.taskAttemptId()}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        for record_cnt, row in enumerate(chain([first_row], rows), 1):
            archive.write(warc_format.encode(*_record(date, *row), compressed))
    filesystem.move(temp_path, f"{folder}/{filename}")
    yield filename, record_cnt


def _record(
    date: str,
    record_id: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    payload: bytes,
    original_id: str | None,
) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{uuid.UUID(record_id, version=3).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, _PRINTABLE),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id and f"<{uuid.UUID(original_id, version=3).urn}>",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return fields, _HTTP_HEADER % len(payload) + (b"" if original_id else payload)


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int = 8 * 2**20,
    max_record_bytes: int = 2**30,
) -> DataFrame:
    """Recursively read all records from the ``.warc`` and ``.warc.gz`` files in ``folder``.

    Returns each record's ``archive``, the ``offset`` and ``length`` of its unit, ``record_type``,
    header ``fields`` keyed by lowercase name, and ``payload``, which is empty for a revisit.
    If an archive is truncated or corrupt, or a unit exceeds ``max_record_bytes``, the remainder of
    the archive becomes one ``unreadable`` row without fields or payload. Empty files and folders
    produce no rows.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = (
        reader.option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .filter("length > 0")
    )
    # PyArrow uses the s3 URI scheme where Hadoop uses s3a.
    uri_expr = "regexp_replace(_metadata.file_path, '^s3a:', 's3:')"
    archives = stored(files.selectExpr(f"{uri_expr} AS archive", "length AS size"))
    split_cnt_expr = f"ceil(size / {split_bytes})"
    split_cnt, max_splits = archives.selectExpr(
        f"nvl(sum({split_cnt_expr}), 1)", f"nvl(max({split_cnt_expr}), 1)"
    ).first()
    task_cnt = max(
        min(split_cnt, get_shuffle_partitions(spark)),
        math.ceil(split_cnt / _SPLITS_PER_TASK),
    )

    splits = archives.selectExpr(
        "archive", f"explode(sequence(0, size - 1, {split_bytes})) start"
    )
    candidates = map_partitions(
        splits.repartition(task_cnt),
        partial(_find_candidates, split_bytes, max_record_bytes),
        "archive string, start long, stop long",
    )
    verified = _find_reachable_candidates(stored(candidates), max_splits)
    records = map_partitions(
        verified.repartition(task_cnt),
        partial(_read_records, max_record_bytes),
        """archive string, offset long, length long, record_type string,
        fields map<string, string>, payload binary""",
    )
    end_offsets = verified.groupBy("archive").agg(*exprs("max(stop) AS stop"))
    unreadable = archives.join(end_offsets, "archive", "left").selectExpr(
        "archive",
        "nvl(stop, 0) AS offset",
        "size - nvl(stop, 0) AS length",
        f"'{UNREADABLE}' AS record_type",
    )
    return records.unionByName(
        unreadable.filter("length > 0"), allowMissingColumns=True
    )


def _iter_archive_ranges(limit: int, spans: Iterator[tuple]) -> Iterator[tuple]:
    for archive, start, stop in spans:
        filesystem, path = fs.FileSystem.from_uri(archive)
        with filesystem.open_input_file(path) as file:
            reader = warc_format.ArchiveRange(
                file, start, stop, path.endswith(".gz"), limit
            )
            yield archive, start, stop, reader


def _find_candidates(
    split_bytes: int, limit: int, splits: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each candidate's ``start`` and the ``stop`` where its chain exits the split or ends."""
    spans = ((archive, start, start + split_bytes) for archive, start in splits)
    for archive, _, _, reader in _iter_archive_ranges(limit, spans):
        edges = [
            (pos, end) for pos in reader.candidates() if (end := reader.successor(pos))
        ]
        offsets, successors = np.array(edges, np.int64).reshape(-1, 2).T
        # Point each candidate at its successor, or at itself if that isn't a candidate in this split.
        next_indices = np.searchsorted(offsets, successors)
        pointers = np.where(
            np.isin(successors, offsets), next_indices, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            pointers = pointers[pointers]
        for start, stop in zip(
            offsets.tolist(), successors[pointers].tolist(), strict=True
        ):
            yield archive, start, stop


def _find_reachable_candidates(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return the first candidate in each split that is reachable from offset 0.

    After n iterations, candidates under 2**n steps away are reached and pointers span 2**n steps.
    """
    join_keys = ["archive", "start"]
    targets = candidates.selectExpr(
        "archive", "explode(array(0, stop)) AS start"
    ).distinct()
    entries = candidates.join(targets, join_keys, "left_semi")
    entries = stored(entries.selectExpr("*", "stop AS pointer", "start = 0 AS reached"))
    for _ in range((max_splits - 1).bit_length()):
        frontier = entries.filter("reached").selectExpr(
            "archive", "pointer AS start", "true landed"
        )
        next_hops = entries.selectExpr(
            "archive", "start AS pointer", "pointer AS beyond"
        )
        entries = stored(
            skew_join(
                entries.join(frontier, join_keys, "left"),
                next_hops,
                ["archive", "pointer"],
            ).selectExpr(
                *join_keys,
                "stop",
                "beyond AS pointer",
                "reached OR landed IS NOT NULL AS reached",
            )
        )
    return entries.filter("reached").select(*join_keys, "stop")


def _read_records(limit: int, spans: Iterator[tuple]) -> Iterator[tuple]:
    for archive, offset, stop, reader in _iter_archive_ranges(limit, spans):
        while offset < stop:
            unit, end = reader.unit(offset)
            for record in warc_format.decode(unit):
                record_type = record.fields.get("warc-type")
                yield archive, offset, end - offset, record_type, record.fields, record.payload
            offset = end
