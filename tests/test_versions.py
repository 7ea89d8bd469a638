from datetime import timedelta
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fareloom.operators.versions import IS_OPEN, Versioning
from tests.support import at, bag, make_df

SCHEMA = "k STRING, start_dt TIMESTAMP_NTZ, n INT, card STRING"
CARD_VERSIONING = Versioning("k", ties=["n"], tracked=["card"])
SECOND = timedelta(seconds=1)

# 20-minute steps put several changes in the same time bucket, and some exactly on its boundary.
CHANGES = st.lists(
    st.tuples(
        st.sampled_from("aab"),
        st.integers(0, 25),
        st.sampled_from(["A", "A", "B", None]),
    ),
    min_size=25,
    max_size=70,
).map(
    lambda rows: [
        (key, at("00:00") + timedelta(minutes=20 * step), n, card)
        for n, (key, step, card) in enumerate(rows)
    ]
)


def build_expected_versions(changes, tracked=True):
    versions = []
    for _, history in groupby(sorted(changes), key=lambda change: change[0]):
        effective_changes = [
            next(run)
            for _, run in groupby(history, key=lambda c: c[3] if tracked else c)
        ]
        end_times = [
            next_change[1] - SECOND for next_change in effective_changes[1:]
        ] + [None]
        versions += [
            (*change, end_dt) for change, end_dt in zip(effective_changes, end_times)
        ]
    return versions


@pytest.mark.parametrize("tracked", [["card"], []])
@given(changes=CHANGES)
def test_build_matches_applying_changes_sequentially(spark, tracked, changes):
    versions_df = Versioning("k", ["n"], tracked).build(
        make_df(spark, SCHEMA, changes).repartition(3)
    )
    assert bag(versions_df) == bag(build_expected_versions(changes, bool(tracked)))


@given(changes=CHANGES)
def test_extending_open_versions_matches_full_rebuild(spark, changes):
    changes_df = make_df(spark, SCHEMA, changes)
    before_cutoff = "start_dt < TIMESTAMP_NTZ '2024-03-04 03:30'"
    existing_df = CARD_VERSIONING.build(changes_df.filter(before_cutoff))
    extended_df = CARD_VERSIONING.extend(
        existing_df.filter(IS_OPEN), changes_df.filter(f"NOT {before_cutoff}")
    )
    assert bag(existing_df.filter(f"NOT {IS_OPEN}").union(extended_df)) == bag(
        build_expected_versions(changes)
    )


@given(changes=CHANGES)
def test_splicing_late_changes_matches_full_rebuild(spark, changes):
    existing_df = make_df(spark, SCHEMA, changes[4:])
    late_df = make_df(spark, SCHEMA, changes[:4])
    result = CARD_VERSIONING.splice(
        CARD_VERSIONING.build(existing_df), existing_df, late_df
    )
    assert bag(result.versions) == bag(build_expected_versions(changes))


def test_version_spans_time_buckets_with_unchanged_values(spark):
    card_by_time = {
        "01:00": "A",
        "02:00": "A",
        "03:00": "A",
        "03:10": "B",
        "03:20": "A",
        "05:00": "A",
    }
    changes = [("a", at(time), 0, card) for time, card in card_by_time.items()]
    versions_df = CARD_VERSIONING.build(make_df(spark, SCHEMA, changes)).select(
        "card", "start_dt", "end_dt"
    )
    assert bag(versions_df) == bag(
        [
            ("A", at("01:00"), at("03:09:59")),
            ("B", at("03:10"), at("03:19:59")),
            ("A", at("03:20"), None),
        ]
    )


def test_late_change_turns_noop_change_into_new_version(spark):
    existing_df = make_df(
        spark, SCHEMA, [("a", at("09:00"), 1, "A"), ("a", at("11:00"), 2, "A")]
    )
    late_df = make_df(spark, SCHEMA, [("a", at("10:00"), 3, "B")])
    versions_df = CARD_VERSIONING.splice(
        CARD_VERSIONING.build(existing_df), existing_df, late_df
    ).versions.orderBy("start_dt")
    assert [row.card for row in versions_df.collect()] == ["A", "B", "A"]


def test_changes_at_or_before_current_version_start_are_late(spark):
    current_df = make_df(spark, SCHEMA, [("a", at("10:00"), 0, "A")])
    changes = [
        ("a", at("09:00"), 1, "B"),
        ("a", at("10:00"), 2, "B"),
        ("a", at("11:00"), 3, "B"),
    ]
    changes.append(("new", at("09:00"), 4, "B"))
    on_time_df, late_df = CARD_VERSIONING.split_late(
        current_df, make_df(spark, SCHEMA, changes)
    )
    assert (bag(on_time_df), bag(late_df)) == (bag(changes[2:]), bag(changes[:2]))
