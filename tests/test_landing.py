import os
from datetime import UTC, date

import pytest

from fareloom.cli import main
from fareloom.days import Days
from fareloom.sources.landing import land_files, read_drop, stream_drop, write_drop
from fareloom.sources.tables import FILE_DROPS
from fareloom.streaming.files import PAYMENT_LINES, ingest_payments
from fareloom.streaming.sink import WarehouseSink
from fareloom.warehouse.tables import (
    FILE_RECEIPTS,
    REJECTED_PAYMENTS,
    REJECTED_WAYBILLS,
    STAGED_PAYMENTS,
)
from tests.support import at, bag, make_df

MONDAY = date(2024, 3, 4)
SCHEMA = "file_name STRING, modified_at TIMESTAMP_NTZ, body STRING"
NAMES = [
    "plain.xml",
    "_hidden",
    ".dot",
    "a b+c%41",
    "x:y[*]",
    "../up",
    "файл.gz",
    "empty",
]
FILES = [
    (name, at("10:00:00.25"), "" if name == "empty" else f"é\r\n{name}")
    for name in NAMES
]


@pytest.fixture
def remote(spark, tmp_path):
    """Return a ViewFS folder URI that only Spark's Hadoop configuration can resolve."""
    mount_table = f"drops{abs(hash(tmp_path))}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/shared/in"


def test_files_round_trip_through_remote_filesystem(spark, remote):
    assert bag(land_files(make_df(spark, SCHEMA, FILES), remote)) == bag(FILES)


@pytest.mark.parametrize("is_remote", [False, True])
def test_local_and_remote_filesystems_preserve_landing_dates(
    spark, tmp_path, remote, warehouse, is_remote
):
    folder = remote if is_remote else str(tmp_path / "in")
    line = f"{at('01:00')}\t1\t5"
    files = [("eve", at("03-03 23:59:59"), line), ("midnight", at("00:00"), line)]
    files += [("empty", at("00:00"), ""), ("next", at("03-05 00:00"), "")]
    write_drop(make_df(spark, SCHEMA, files), folder)

    monday_df = read_drop(spark, folder, Days.only(MONDAY))
    assert bag(monday_df) == bag(files[1:3])
    assert all(str(MONDAY) in name for name in monday_df.inputFiles())
    assert read_drop(spark, folder, Days.only(date(2024, 3, 9))).isEmpty()

    ingest_payments(
        WarehouseSink(warehouse), stream_drop(spark, folder)
    ).awaitTermination()
    ingested_df = warehouse.read(PAYMENT_LINES).select("file_name", "load_date")
    assert bag(ingested_df) == bag([("eve", date(2024, 3, 3)), ("midnight", MONDAY)])


def test_restaging_overwrites_only_target_day_even_with_empty_input(
    spark, tmp_path, warehouse
):
    files = [
        (time, at(time), f"{at('01:00')}\t1\t5\nbad")
        for time in ("09:00", "03-05 09:00")
    ]
    for landing_dir, landed_files in (("full", files), ("emptied", [])):
        for drop in FILE_DROPS.values():
            write_drop(
                make_df(spark, SCHEMA, landed_files), str(tmp_path / landing_dir / drop)
            )
    for landing_dir, days_back in (("full", "1"), ("full", "2"), ("emptied", "1")):
        path_args = [
            "--landing",
            str(tmp_path / landing_dir),
            "--warehouse",
            warehouse.root,
        ]
        main(
            [
                "stage-files",
                *path_args,
                "--run-date",
                "2024-03-06",
                "--days-back",
                days_back,
            ],
            spark,
        )
    for table in (STAGED_PAYMENTS, REJECTED_PAYMENTS, REJECTED_WAYBILLS, FILE_RECEIPTS):
        staged_df = warehouse.read(table).select("file_name", "load_date")
        assert set(bag(staged_df)) == {("09:00", MONDAY)}


def test_files_round_trip_through_local_landing_folder(spark, tmp_path):
    landed_df = land_files(make_df(spark, SCHEMA, FILES), str(tmp_path / "the drop"))
    assert bag(landed_df) == bag(FILES)
    assert os.listdir(tmp_path) == ["the drop"]
    assert (
        tmp_path / "the drop/2024-03-04/plain.xml"
    ).read_bytes() == "é\r\nplain.xml".encode()


def test_date_filter_includes_midnight_and_excludes_next_midnight(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    modified_times = {
        "eve": "03-03 23:59:59",
        "midnight": "00:00",
        "late": "23:59:59",
        "next": "03-05 00:00",
    }
    for name, time in modified_times.items():
        mtime = at(time).replace(tzinfo=UTC).timestamp()
        for path, body in ((tmp_path / name, "x"), (tmp_path / f"empty_{name}", "")):
            path.write_text(body)
            os.utime(path, (mtime, mtime))
    files = read_drop(spark, str(tmp_path), Days.only(MONDAY)).collect()
    assert {row.file_name for row in files} == {
        "midnight",
        "late",
        "empty_midnight",
        "empty_late",
    }


def test_local_files_are_listed_recursively_on_executors(spark, tmp_path):
    write_drop(make_df(spark, SCHEMA, FILES), str(tmp_path))
    for name in (
        "loose",
        "inbox/deep/nested",
        "_work/skipped",
        ".skipped",
        "part._COPYING_",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("x")
    files_df = read_drop(spark, str(tmp_path))
    assert files_df.inputFiles() == []
    assert sorted(row.file_name for row in files_df.collect()) == sorted(
        [*NAMES, "loose", "nested"]
    )


def test_date_filter_prunes_other_date_folders(spark, tmp_path):
    write_drop(
        make_df(spark, SCHEMA, [*FILES, ("stray", at("03-05 09:00"), "x")]),
        str(tmp_path),
    )
    mtime = at("09:00").replace(tzinfo=UTC).timestamp()
    os.utime(tmp_path / "2024-03-05/stray", (mtime, mtime))
    assert bag(read_drop(spark, str(tmp_path), Days.only(MONDAY))) == bag(FILES)


def test_journaled_stream_ingests_each_file_once_from_journal_source(
    spark, tmp_path, warehouse
):
    folder = str(tmp_path / "in")
    journal = str(tmp_path / "journal")
    for batch in (
        [("new", "09:00")],
        [("old", "2020-03-04 09:00"), ("_x", "10:00")],
        [],
    ):
        files = [(name, at(time), f"{at('01:00')}\t1\t5") for name, time in batch]
        write_drop(make_df(spark, SCHEMA, files), folder)
        query = ingest_payments(
            WarehouseSink(warehouse), stream_drop(spark, folder, journal)
        )
        query.awaitTermination()
        assert journal in query.lastProgress["sources"][0]["description"]
    names = [row.file_name for row in warehouse.read(PAYMENT_LINES).collect()]
    assert sorted(names) == ["_x", "new", "old"]
