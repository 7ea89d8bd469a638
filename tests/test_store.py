from datetime import date
from pathlib import Path

import pytest

from fareloom.days import Days
from fareloom.warehouse.store import Table, Warehouse
from tests.support import at, bag, make_df

PLAIN_TABLE = Table("plain", "k INT, v STRING", order=("v",))
KEYED_TABLE = Table("keyed", "k INT, v STRING", key=("k",))
DAILY_TABLE = Table("daily", "k INT, load_date DATE", day="load_date")
VERSIONED_TABLE = Table("versioned", "k INT, end_dt TIMESTAMP_NTZ", versioned=True)
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


@pytest.fixture
def write(spark, warehouse):
    def write_and_commit(method, table, rows, *args, **kwargs):
        with warehouse.run() as run:
            getattr(run, method)(
                table, make_df(spark, table.schema, rows), *args, **kwargs
            )

    return write_and_commit


def test_unwritten_or_truncated_table_is_empty_and_keeps_schema(warehouse, write):
    assert warehouse.read(DAILY_TABLE).dtypes == [("k", "int"), ("load_date", "date")]
    write("replace", DAILY_TABLE, [(1, MONDAY)])
    with warehouse.run() as run:
        run.truncate(DAILY_TABLE)
    assert warehouse.read(DAILY_TABLE).dtypes == [("k", "int"), ("load_date", "date")]
    assert warehouse.read(DAILY_TABLE).isEmpty()


def test_run_reads_own_writes_and_does_not_commit_on_failure(spark, warehouse, write):
    write("replace", PLAIN_TABLE, [(1, "old")])
    with pytest.raises(RuntimeError), warehouse.run() as run:
        run.replace(PLAIN_TABLE, make_df(spark, PLAIN_TABLE.schema, [(2, "new")]))
        assert bag(run.read(PLAIN_TABLE)) == bag([(2, "new")])
        assert bag(warehouse.read(PLAIN_TABLE)) == bag([(1, "old")])
        raise RuntimeError("stopped")
    assert bag(Warehouse(spark, warehouse.root).read(PLAIN_TABLE)) == bag([(1, "old")])
    assert len(warehouse.unused_folders()) == 1


def test_overwriting_table_from_itself_preserves_snapshot_isolation(warehouse, write):
    write("replace", PLAIN_TABLE, [(1, None), (2, "b"), (3, "a")])
    old_snapshot = warehouse.snapshot()
    with warehouse.run() as run:
        run.replace(PLAIN_TABLE, run.read(PLAIN_TABLE).filter("k > 3"))
    assert warehouse.read(PLAIN_TABLE).isEmpty()
    assert [row.k for row in old_snapshot.read_sorted(PLAIN_TABLE).collect()] == [
        3,
        2,
        1,
    ]


def test_replace_days_does_not_rewrite_other_partitions(warehouse, write):
    write("append", DAILY_TABLE, [(1, MONDAY), (2, TUESDAY)])
    monday_files = [
        name for name in warehouse.read(DAILY_TABLE).inputFiles() if str(MONDAY) in name
    ]
    write("replace_days", DAILY_TABLE, [(3, TUESDAY)], Days.only(TUESDAY))
    assert bag(warehouse.read(DAILY_TABLE)) == bag([(1, MONDAY), (3, TUESDAY)])
    write("replace_days", DAILY_TABLE, [], Days.only(TUESDAY))
    assert warehouse.read(DAILY_TABLE).inputFiles() == monday_files


def test_replacing_open_versions_keeps_closed_history(warehouse, write):
    write("replace", VERSIONED_TABLE, [(1, at("09:00")), (2, None)])
    write("replace_open", VERSIONED_TABLE, [(2, at("10:00")), (3, None)])
    assert bag(warehouse.read(VERSIONED_TABLE)) == bag(
        [(1, at("09:00")), (2, at("10:00")), (3, None)]
    )
    assert bag(warehouse.snapshot().read_open(VERSIONED_TABLE)) == bag([(3, None)])


def test_upserts_update_delete_and_compact_periodically(spark, warehouse, write):
    expected = {}
    for step in range(20):
        changes = {step % 5: f"v{step}", (step + 2) % 5: None}
        write("upsert", KEYED_TABLE, changes.items(), keep="v IS NOT NULL")
        expected = {k: v for k, v in (expected | changes).items() if v}
        assert bag(warehouse.read(KEYED_TABLE)) == bag(expected.items())
    snapshot = warehouse.snapshot()
    assert bag(snapshot.read(KEYED_TABLE)) == bag(expected.items())
    assert bag(
        snapshot.read(KEYED_TABLE, matching=make_df(spark, "k INT", [(4,), (1,)]))
    ) == bag([(4, "v19")])
    assert (snapshot.number, len(snapshot.folders["keyed"])) == (20, 6)


def test_only_partitions_with_many_appends_are_compacted(warehouse, write):
    write("append", DAILY_TABLE, [(-1, MONDAY)])
    monday_files = warehouse.read(DAILY_TABLE).inputFiles()
    for step in range(17):
        write("append", DAILY_TABLE, [(step, TUESDAY)])
    stored_df = warehouse.read(DAILY_TABLE)
    assert sorted(row.k for row in stored_df.collect()) == list(range(-1, 17))
    # Expect Monday's file, Tuesday's first file, and two compacted files of eight appends each.
    assert len(stored_df.inputFiles()) == 4 and set(monday_files) < set(
        stored_df.inputFiles()
    )


def test_many_appends_never_rewrite_the_whole_table(spark, warehouse, write):
    write("append", PLAIN_TABLE, [(0, "v")])
    initial_files = set(warehouse.read(PLAIN_TABLE).inputFiles())
    for step in range(1, 50):
        write("append", PLAIN_TABLE, [(step, "v")])
    stored_df = warehouse.read(PLAIN_TABLE)
    assert sorted(row.k for row in stored_df.collect()) == list(range(50))
    assert initial_files < set(stored_df.inputFiles())
    assert len(warehouse.snapshot().folders["plain"]) < 10
    assert spark.read.parquet(f"{warehouse.root}/plain").count() < 2 * 50


def test_upsert_to_later_partition_supersedes_compacted_version(warehouse, write):
    table = Table("moving", "k INT, seen TIMESTAMP_NTZ", day="seen", key=("k",))
    for key, seen_at in [
        (0, "01:00"),
        (1, "02:00"),
        (1, "03-05 01:00"),
        *[(0, "03:00")] * 8,
    ]:
        write("upsert", table, [(key, at(seen_at))])
    assert bag(warehouse.read(table)) == bag([(0, at("03:00")), (1, at("03-05 01:00"))])
    recent_df = warehouse.snapshot().read(table, Days(first=TUESDAY))
    assert recent_df.count() == len(recent_df.inputFiles()) == 1


def test_second_concurrent_commit_fails(spark, warehouse, write):
    with pytest.raises(FileExistsError), warehouse.run() as slow_run:
        slow_run.replace(PLAIN_TABLE, make_df(spark, PLAIN_TABLE.schema, [(1, "slow")]))
        write("replace", PLAIN_TABLE, [(2, "fast")])
    assert bag(warehouse.read(PLAIN_TABLE)) == bag([(2, "fast")])


def test_run_without_changes_creates_no_files(warehouse):
    with warehouse.run():
        pass
    assert not Path(warehouse.root).exists()
    assert warehouse.unused_folders() == []
