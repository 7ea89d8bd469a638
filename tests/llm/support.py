"""Synthetic document generators and reference implementations for the operator tests."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# The operators' internal and output column names, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"doc doc_key checksum node digest size start stop kept count bucket root shard taken".split(),
    *"score verdict spans lines steps directory content n_words license a.b".split(),
)


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [
                [generate_random_text(rng, 1)],
                [],
                [words[pos], generate_random_text(rng, 1)],
            ]
        )
        words = words or ["left"]
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_columns_preserved(rows: list, *overwritten: str) -> None:
    """Assert that each conflicting column appears once and only the ``overwritten`` ones changed."""
    for row in rows:
        assert len(set(row.__fields__)) == len(row.__fields__)
        assert {
            name for name in CONFLICTING_COLUMN_NAMES if row[name] != "mine"
        } == set(overwritten)


def brute_force_component_ids(items: Sequence, has_edge: Callable) -> list[int]:
    """Return the minimum index in each item's connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def make_similarity_predicate(threshold_pct: int) -> Callable[[set, set], bool]:
    def meets_jaccard_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    return meets_jaccard_threshold


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()
