"""Test that partitioned operators match a sequential scan of each key."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fareloom.operators.asof import asof_join
from fareloom.operators.numbering import get_max_key, add_row_numbers
from fareloom.operators.running import (
    before,
    latest,
    running_min,
    lag_struct,
    add_running_aggregates,
    time_slices,
    total,
)
from tests.support import at, bag, make_df

pytestmark = pytest.mark.usefixtures("many_partitions")

KEYED_VALUES = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "cold", None]), st.none() | st.integers(-9, 9)
    ),
    min_size=30,
    max_size=80,
)


@pytest.mark.parametrize("slices", ["place DIV 7", None])
@given(values=KEYED_VALUES)
def test_running_aggregates_equal_sequential_scan(spark, slices, values):
    rows = [(key, position, value) for position, (key, value) in enumerate(values)]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        seen, previous = [], None
        for key, position, value in group:
            previous_min = min(seen, default=None)
            seen += [] if value is None else [value]
            aggregates = (sum(seen), seen[-1]) if seen else (None, None)
            expected.append((key, position, value, *aggregates, previous_min, previous))
            previous = (value,)
    result = add_running_aggregates(
        make_df(spark, "k STRING, place INT, v INT", rows).repartition(3),
        ["k"],
        ["place"],
        slices,
        summed=total("v"),
        last=latest("v"),
        low=before(running_min("v")),
        prior=lag_struct("v"),
    )
    assert bag(result) == bag(expected)


def test_running_aggregates_without_keys_are_global_with_nulls_last(spark):
    df = make_df(spark, "v INT", zip([None, 30, 1, 2, 11]))
    result = add_running_aggregates(df, [], ["v"], "v DIV 10", n=total("1"))
    assert bag(result) == bag([(1, 1), (2, 2), (11, 3), (30, 4), (None, 5)])


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    values = random.Random(1).sample(range(-5000, 5000), 500)
    df = make_df(spark, "v INT", zip([None, *values])).repartition(partitions)
    result = add_row_numbers(df, ["v"], "id", after=10, where="v IS NULL OR v > 0")
    numbered_values = [*sorted(value for value in values if value > 0), None]
    skipped_rows = [(value, None) for value in values if value <= 0]
    assert bag(result) == bag([*zip(numbered_values, range(11, 1000)), *skipped_rows])
    assert get_max_key(result, "id") == 10 + len(numbered_values)


def test_max_row_number_is_zero_for_empty_table(spark):
    assert (
        get_max_key(add_row_numbers(make_df(spark, "v INT", []), ["v"], "id"), "id")
        == 0
    )


@pytest.mark.parametrize("until", [None, "until"])
@pytest.mark.parametrize("slicer", [time_slices, None])
@pytest.mark.parametrize("record_cnt", [20, 300])
def test_asof_join_equals_brute_force(spark, slicer, record_cnt, until):
    rng = random.Random(record_cnt)
    timestamps = [
        at("00:00") + timedelta(minutes=10 * step) for step in range(2 * record_cnt)
    ]
    records = [
        (
            key,
            valid_from,
            rng.choice([None, valid_from, valid_from + timedelta(minutes=10)]),
            rng.choice([1, None]),
        )
        for key in ("a", "b", None)
        for valid_from in rng.sample(timestamps[3:], record_cnt)
    ]
    rows = [
        (rng.choice(["a", "b", "c", None]), rng.choice(timestamps)) for _ in range(200)
    ]
    rows += [("a", None), ("a", timestamps[0]), *rows[:20]]

    def find_expected_match(key, ts):
        candidates = [r for r in records if key and r[0] == key and ts and r[1] <= ts]
        record = max(candidates, key=lambda r: r[1], default=None)
        is_expired = until and record and record[2] and record[2] < ts
        return record[1:] if record and not is_expired else (None, None, None)

    result = asof_join(
        make_df(spark, "k STRING, t TIMESTAMP_NTZ", rows),
        make_df(
            spark, "k STRING, since TIMESTAMP_NTZ, until TIMESTAMP_NTZ, v INT", records
        ),
        ["k"],
        "t",
        "since",
        until,
        slicer,
    )
    assert bag(result) == bag((*row, *find_expected_match(*row)) for row in rows)
