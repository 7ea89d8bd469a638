import random
from collections import Counter

import pytest

from fareloom.llm.collisions import find_duplicate_hashes


def repeated(spark, arrays: list[list[int] | None], shard_size: int) -> list[int]:
    df = spark.createDataFrame([(array,) for array in arrays], "shard array<long>")
    duplicates_df = find_duplicate_hashes(
        df, sum(len(array or ()) for array in arrays), shard_size
    )
    return sorted(row.hash for row in duplicates_df.collect())


@pytest.mark.parametrize("shard_size", [100, 10**6])
def test_duplicate_hashes_match_reference_counts(spark, configure, shard_size):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(1)
    hash_pool = [rng.getrandbits(64) - 2**63 for _ in range(3000)]
    hot_hash = hash_pool[0]
    boundary_values = [-(2**63), -1, 0, 2**63 - 1]
    arrays = [
        boundary_values,
        *([hot_hash, *rng.sample(hash_pool, 4)] for _ in range(500)),
    ]
    arrays += [boundary_values, [5, 5], [6], *[[], None] * 10]
    counts = Counter(value for array in arrays for value in array or ())
    assert repeated(spark, arrays, shard_size) == sorted(
        h for h, n in counts.items() if n > 1
    )


@pytest.mark.parametrize("arrays", [[], [None, []], [[1], [2]]])
def test_returns_empty_when_no_duplicates(spark, arrays):
    assert repeated(spark, arrays, 100) == []
