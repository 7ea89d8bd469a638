"""Test working-time calculations against manually computed results."""

import pytest

from fareloom.analytics import shifts
from tests.support import at, bag, make_df

SECONDS_PER_HOUR = 3600


@pytest.fixture
def islands(spark):
    periods = [
        ("night", "19:00", "23:00"),
        ("night", "20:00", "21:00"),
        ("night", "23:00", "03-05 02:00"),
        ("night", "03-05 18:00", "03-05 21:00"),
        ("marathon", "08:00", "03-06 10:00"),
        ("marathon", "03-07 08:00", "03-07 09:00"),
        ("backwards", "12:00", "08:00"),
        (None, "00:00", "23:00"),
    ]
    schema = "driver_license_num STRING, work_start_dt TIMESTAMP_NTZ, work_end_dt TIMESTAMP_NTZ"
    return shifts.build_work_islands(
        make_df(spark, schema, [(k, at(s), at(e)) for k, s, e in periods])
    )


def test_nested_shifts_merge_and_adjacent_shifts_do_not(islands):
    night_df = islands.filter("driver_license_num = 'night'")
    assert bag(night_df.select("island_start", "shift_cnt", "rest_before_s")) == bag(
        [
            (at("19:00"), 2, None),
            (at("23:00"), 1, 0),
            (at("03-05 18:00"), 1, 16 * SECONDS_PER_HOUR),
        ]
    )


def test_rolling_overtime_clips_islands_at_window_end(islands):
    assert bag(shifts.find_rolling_overtime(islands)) == bag(
        [
            ("night", at("19:00"), 8 * SECONDS_PER_HOUR, 3),
            ("marathon", at("08:00"), 24 * SECONDS_PER_HOUR, 1),
        ]
    )


@pytest.mark.parametrize("rows_per_batch", ["1", "100"])
def test_duty_window_starts_at_first_work_after_previous_window(
    islands, configure, rows_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    assert bag(shifts.build_duty_windows(islands)) == bag(
        [
            ("night", 1, at("19:00"), 8 * SECONDS_PER_HOUR, True),
            ("night", 2, at("03-05 19:00"), 2 * SECONDS_PER_HOUR, False),
            ("marathon", 1, at("08:00"), 24 * SECONDS_PER_HOUR, True),
            ("marathon", 2, at("03-05 08:00"), 24 * SECONDS_PER_HOUR, True),
            ("marathon", 3, at("03-06 08:00"), 2 * SECONDS_PER_HOUR, False),
            ("marathon", 4, at("03-07 08:00"), SECONDS_PER_HOUR, False),
        ]
    )
