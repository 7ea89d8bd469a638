"""Tests for the query plan properties that the corpus operators need in order to scale."""

import re

import pytest

from fareloom.llm.chat import format_turns
from fareloom.llm.chat_template import INSTRUCTION_TAGS
from fareloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_copies
from fareloom.llm.frames import stored
from fareloom.llm.jaccard_join import _select_rarest_segments
from fareloom.llm.licenses import scan_licenses
from tests.test_scale import get_executed_plan, get_shuffle_partition_sizes

ROW_CNT = 6000


@pytest.fixture
def corpus(spark, configure, many_partitions):
    """Return synthetic, poorly compressible 1 KB rows; half are duplicates in one conversation."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    return spark.range(ROW_CNT).selectExpr(
        "id AS doc_id",
        "id AS turn",
        "IF(id % 2 = 0, 0, id) AS conv_id",
        "'user' AS role",
        "concat('a/', id) AS path",
        "array_join(transform(sequence(1, 8), n -> sha2(conv_id || '.' || n, 512)), ' ') AS text",
    )


@pytest.mark.parametrize("operator", [scan_licenses, mark_exact_copies])
def test_results_are_joined_in_jvm_without_shuffling_unused_text(corpus, operator):
    result = operator(corpus).drop("text")
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result).toString()
    )
    assert sum(map(sum, get_shuffle_partition_sizes(result))) < 250 * ROW_CNT


def test_duplicates_are_combined_before_shuffle(corpus):
    (partition_sizes,) = get_shuffle_partition_sizes(drop_exact_duplicates(corpus))
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / len(partition_sizes)


def test_skewed_conversation_is_spread_across_partitions(corpus):
    turns = format_turns(corpus, INSTRUCTION_TAGS).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert (
        max(row["count"] for row in turns.groupBy("task").count().collect())
        < 0.3 * ROW_CNT
    )


def test_highly_compressed_large_table_is_not_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    configure("spark.sql.maxBroadcastTableSize", "10m")
    padded_df = stored(
        spark.range(300_000).selectExpr("id", "repeat('x', 200) AS text")
    )
    joined_df = stored(spark.range(2_000_000).join(padded_df, "id"))
    assert joined_df.count() == 300_000
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "10m"
    assert spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None


def test_segment_counts_are_not_broadcast(spark):
    candidates_df = spark.range(100).selectExpr(
        "struct(id AS doc_key, id AS checksum) AS node",
        "5L AS slack",
        "array(sequence(id, id + 500)) AS bands",
    )
    assert (
        "Broadcast"
        not in get_executed_plan(
            _select_rarest_segments(stored(candidates_df))
        ).toString()
    )
