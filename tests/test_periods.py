import random
from datetime import datetime, timedelta

import pytest

from fareloom.operators.period_index import PeriodIndex
from tests.support import at, bag, make_df

SCHEMA = "k STRING, tier INT, s TIMESTAMP_NTZ, e TIMESTAMP_NTZ"
STEP = timedelta(minutes=20)


def get_candidate_lists(periods_df):
    cells = PeriodIndex.build(periods_df, "k", "s", "e", ["n"], "tier").cells.collect()
    return [candidates for cell in cells for candidates in cell[-1]]


def generate_random_periods(seed, lengths):
    rng = random.Random(seed)
    starts = [at("00:00") + STEP * rng.randrange(250) for _ in range(120)]
    periods = [
        (rng.choice("aab"), rng.randrange(3), s, s + STEP * rng.choice(lengths))
        for s in starts
    ]
    return periods + periods[:10]


@pytest.mark.parametrize("seed", range(2))
def test_index_finds_earliest_covering_period_per_tier(spark, seed):
    periods = generate_random_periods(seed, lengths=[-3, 0, 1, 5, 12, 12, 40])
    periods += [
        ("a", 1, at("03-06 00:00"), datetime(9999, 1, 1)),
        (None, 0, at("00:00"), at("23:00")),
    ]
    periods = [(*period, i % 5) for i, period in enumerate(periods)]
    timestamps = [at("00:00") + STEP * step for step in range(-2, 300)] + [
        None,
        datetime(5000, 1, 1),
    ]
    probes = [(key, ts) for key in ("a", "b", "c", None) for ts in timestamps]

    index = PeriodIndex.build(
        make_df(spark, f"{SCHEMA}, n INT", periods), "k", "s", "e", ["n"], "tier"
    )
    result = index.search(
        make_df(spark, "k STRING, t TIMESTAMP_NTZ", probes), "t", "hits"
    ).collect()

    assert bag(row[:2] for row in result) == bag(probes)
    for key, ts, hits in result:
        covering = {
            (s, n, e, tier)
            for k, tier, s, e, n in periods
            if k and k == key and ts and s <= ts <= e
        }
        assert set(map(tuple, hits)) <= covering
        for tier in {period[3] for period in covering}:
            assert min(period for period in covering if period[3] == tier) in hits


def test_index_size_does_not_grow_with_overlapping_periods(spark):
    periods_df = spark.range(20_000).selectExpr(
        "'pool' AS k",
        "0 AS tier",
        "id AS n",
        "TIMESTAMP_NTZ '2024-03-04' + INTERVAL 1 SECOND * id AS s",
        "TIMESTAMP_NTZ '2024-03-04 12:00' + INTERVAL 1 HOUR * (id % 3) AS e",
    )
    assert sum(map(len, get_candidate_lists(periods_df))) == 6


def test_staggered_periods_that_cannot_be_pruned_are_bucketed_by_minute(spark):
    periods_df = spark.range(20_000).selectExpr(
        "'pool' AS k",
        "0 AS tier",
        "id AS n",
        "TIMESTAMP_NTZ '2024-03-04' + INTERVAL 1 SECOND * id AS s",
        "TIMESTAMP_NTZ '2024-03-04 01:00' + INTERVAL 1 SECOND * id AS e",
    )
    assert max(map(len, get_candidate_lists(periods_df))) <= 61
    probes_df = spark.range(0, 25_000, 7).selectExpr(
        "id",
        "'pool' AS k",
        "TIMESTAMP_NTZ '2024-03-04 00:00:00.5' + INTERVAL 1 SECOND * id AS t",
    )
    result = PeriodIndex.build(periods_df, "k", "s", "e", ["n"], "tier").search(
        probes_df, "t", "hits"
    )
    assert bag(result.selectExpr("id", "array_min(hits).n")) == bag(
        (second, max(second - 3599, 0) if second < 23_599 else None)
        for second in range(0, 25_000, 7)
    )


def test_staggered_year_long_periods_have_bounded_candidate_lists(spark):
    periods_df = spark.range(20_000).selectExpr(
        "'pool' AS k",
        "0 AS tier",
        "id AS n",
        "TIMESTAMP_NTZ '2024-03-04' + INTERVAL 10 MINUTES * id AS s",
        "s + INTERVAL 365 DAYS AS e",
    )
    index = PeriodIndex.build(periods_df, "k", "s", "e", ["n"], "tier").checkpointed()
    assert (
        max(
            len(candidates) for cell in index.cells.collect() for candidates in cell[-1]
        )
        <= 25
    )
    assert {len(era[-1]) for era in index.eras.collect()} == {1}

    steps_per_year = 365 * 24 * 6
    probes_df = spark.range(0, 75_000, 13).selectExpr(
        "id",
        "'pool' AS k",
        "TIMESTAMP_NTZ '2024-03-04' + INTERVAL 10 MINUTES * id AS t",
    )
    assert bag(
        index.search(probes_df, "t", "hits").selectExpr("id", "array_min(hits).n")
    ) == bag(
        (
            step,
            max(step - steps_per_year, 0) if step < 20_000 + steps_per_year else None,
        )
        for step in range(0, 75_000, 13)
    )
