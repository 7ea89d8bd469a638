"""Duplicate detection over large collections of mostly unique hashes."""

from pyspark.sql import DataFrame


def find_duplicate_hashes(
    hash_arrays: DataFrame, hash_cnt: int, shard_size: int = 2**20
) -> DataFrame:
    """Return each ``hash`` that occurs at least twice in a single column of 64-bit hash arrays.

    Map-side aggregation keeps frequent hashes from inflating the shuffle or skewing a task. Partial
    counts are merged in partitions of about ``shard_size`` hashes or more. ``hash_cnt`` is the
    approximate number of hashes and only sets the partition count. Null arrays count as empty.
    """
    counts = (
        hash_arrays.toDF("hashes")
        .selectExpr("explode(hashes) AS hash")
        .groupBy("hash")
        .count()
    )
    return (
        counts.filter("count > 1").select("hash").coalesce(hash_cnt // shard_size + 1)
    )
