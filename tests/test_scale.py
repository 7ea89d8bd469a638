"""Test the query plan properties that determine scalability on a large cluster."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fareloom.days import Days
from fareloom.operators.joins import skew_join, bloom_prefilter
from fareloom.operators.layout import repeated
from fareloom.operators.running import add_running_aggregates, total
from fareloom.scratch import new_scratch_folder, get_shared_folder
from fareloom.sources.reader import FolderSources
from fareloom.sources.tables import EVENTS, ORDERS
from fareloom.warehouse import reports
from fareloom.warehouse.derived import Fleet
from fareloom.warehouse.dimensions import CLIENT_DIMENSION
from fareloom.warehouse.events import get_closing_events_with_times
from fareloom.warehouse.facts import get_events_for_orders, prefilter_waybills
from tests.support import bag, get_sample_folder

ROW_CNT = 60_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan()


def collect_shuffle_stages(df):
    """Execute ``df`` and return its shuffle stages, deduplicating reused shuffles by ID."""

    def iter_shuffle_stages(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
            yield node.mapStats().get().shuffleId(), node
        if node_type.endswith("QueryStageExec"):
            yield from iter_shuffle_stages(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_stages(node.children().apply(i))

    return list(
        dict(iter_shuffle_stages(get_executed_plan(df).finalPhysicalPlan())).values()
    )


def get_shuffle_partition_sizes(df):
    """Return the partition sizes in bytes for each shuffle."""
    return [
        list(stage.mapStats().get().bytesByPartitionId())
        for stage in collect_shuffle_stages(df)
    ]


def filter_stages_with_column(stages, column):
    return [stage for stage in stages if column in list(stage.schema().fieldNames())]


@pytest.fixture
def skewed(spark, many_partitions):
    """Return a month of skewed data in which half the rows share one key."""
    return spark.range(ROW_CNT).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id) AS k",
        "TIMESTAMP_NTZ '2024-03-01' + INTERVAL 43 SECONDS * id AS start_dt",
        "xxhash64(id) AS v",
    )


def test_running_totals_over_exploded_small_table_do_not_broadcast(spark):
    df = spark.range(10).selectExpr("id AS k", "explode(sequence(1, 1000)) AS step")
    result = add_running_aggregates(df, ["k"], ["step"], "step", n=total("1"))
    assert "Broadcast" not in get_executed_plan(result).finalPhysicalPlan().toString()
    assert result.filter("n = step").count() == 10_000


def test_ride_facts_scan_events_once_and_shuffle_order_text_once(
    odd_sources, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rides_df = Fleet(odd_sources).fact_rides
    plan = get_executed_plan(rides_df).toString()
    assert plan.count("FileScan parquet [ride#") == 1
    plate_joins = re.findall(r"Join \[(.*?car_plate_num.*?)\]", plan)
    assert plate_joins and all(
        re.search("_cell|_era", join_keys) for join_keys in plate_joins
    )
    assert (
        len(
            filter_stages_with_column(
                collect_shuffle_stages(rides_df), "point_from_txt"
            )
        )
        == 1
    )


def test_daily_load_prefilters_events_and_waybills_with_nonsequential_ride_ids(spark):
    sources = FolderSources(spark, get_sample_folder("sf0.01"))
    day = Days.only(date(2024, 1, 15))
    orders_df = sources.read(ORDERS, day).withColumn("ride_id", F.xxhash64("ride_id"))
    events_df = sources.read(EVENTS).withColumn("ride", F.xxhash64("ride"))
    waybills_df = Fleet(sources).fact_waybills
    order_events_df = get_events_for_orders(orders_df, events_df)
    candidate_waybills_df = prefilter_waybills(
        get_closing_events_with_times(order_events_df), waybills_df
    )
    ride_ids = {row.ride_id for row in orders_df.collect()}
    assert bag(order_events_df) == bag(
        row for row in events_df.collect() if row.ride in ride_ids
    )
    assert 0 < candidate_waybills_df.count() < waybills_df.count() / 5


def test_skew_join_splits_hot_key_between_aggregations(skewed, configure):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    first_ids_df = skewed.groupBy("k").agg(F.min("id").alias("first_id"))

    def splits_skewed_partitions(joined_df):
        result = joined_df.groupBy("k").agg(F.max(F.greatest("v", "first_id")))
        return "skew=true" in get_executed_plan(result).finalPhysicalPlan().toString()

    assert not splits_skewed_partitions(skewed.join(first_ids_df, "k", "left"))
    assert splits_skewed_partitions(skew_join(skewed, first_ids_df, ["k"]))


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_rows = bloom_prefilter(
        spark.range(100_000), spark.range(0, 100_000, 100), "id"
    ).collect()
    assert {row.id for row in filtered_rows} >= set(range(0, 100_000, 100)) and len(
        filtered_rows
    ) < 1100


def test_single_row_replication_is_distributed_across_tasks(spark, many_partitions):
    replicated_df = repeated(spark.range(1).selectExpr("id + 95000 AS n"), "n")
    stats_df = replicated_df.selectExpr("*", "spark_partition_id() AS task").selectExpr(
        "count(*)", "count(DISTINCT _copy)", "max(_copy)", "count(DISTINCT task) > 1"
    )
    assert tuple(stats_df.first()) == (95_000, 95_000, 95_000, True)


def test_daily_extract_uses_predicate_pushdown_and_column_pruning(
    odd_sources, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(
        CLIENT_DIMENSION.changes(odd_sources, Days.only(date(2024, 1, 15)))
    ).toString()
    assert (
        "GreaterThanOrEqual(dt,2024-01-15T00:00), LessThan(dt,2024-01-16T00:00)" in plan
    )
    assert "point_from" not in plan


def test_payout_plan_stays_in_jvm_and_uses_only_equi_joins(odd_sources):
    fleet = Fleet(odd_sources)
    plan = get_executed_plan(
        reports.payouts(fleet.fact_rides, fleet.dim_drivers)
    ).toString()
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition|point_from", plan
    )


def test_waybill_file_is_parsed_once(odd_sources):
    assert (
        get_executed_plan(Fleet(odd_sources).waybills)
        .toString()
        .count("from_strict_xml(")
        == 1
    )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    assert new_scratch_folder(spark, "a").startswith(get_shared_folder(spark))
    assert new_scratch_folder(spark, "a") != new_scratch_folder(spark, "a")


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
