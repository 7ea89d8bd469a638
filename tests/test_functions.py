import sys
from datetime import date, datetime
from decimal import Decimal

import pytest

from fareloom.days import Days
from fareloom.functions import times
from fareloom.functions.money import STANDARD_TERMS, PayTerms, round_money
from fareloom.functions.text import (
    trim_string_columns,
    trim_white_space,
    normalise_card_number,
    words,
)
from tests.support import at, make_df

# Exclude the four separator control characters that Python treats as whitespace but Unicode doesn't.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in range(sys.maxunicode + 1)
    if chr(code_point).isspace() and not 0x1C <= code_point <= 0x1F
)


def evaluate(spark, schema, rows, expression):
    return [
        row[0] for row in make_df(spark, schema, rows).selectExpr(expression).collect()
    ]


def test_trim_matches_unicode_whitespace_definition(spark):
    characters = [chr(code_point) for code_point in [*range(0x3100), 0xFEFF, 0x1F695]]
    texts = [
        text for c in characters for text in (f"{c}a", f"a{c}", f"{c} a{c}b {c}", c)
    ] + [""]
    result = evaluate(spark, "t STRING", zip(texts), trim_white_space("t"))
    assert result == [text.strip(WHITE_SPACE) for text in texts]


def test_trim_string_columns_preserves_nulls_and_other_types(spark):
    df = make_df(spark, "a STRING, n INT, b STRING", [("\t x ", 1, None)])
    assert tuple(trim_string_columns(df).first()) == ("x", 1, None)


def test_normalise_card_number_removes_only_ascii_spaces(spark):
    assert evaluate(spark, "c STRING", [("00 1\t2",)], normalise_card_number("c")) == [
        "001\t2"
    ]


def test_words_splits_on_any_whitespace(spark):
    text = " a\N{NO-BREAK SPACE}b \t c\n"
    assert evaluate(spark, "t STRING", [(text,), ("",)], words("t")) == [
        ["a", "b", "c"],
        [],
    ]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-1-1 10:00:00",
    ]
    invalid += [
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00.5",
        "2024-01-01 10:00:00\n",
        "2024-01-01",
    ]
    invalid += ["0000-01-01 00:00:00", "", None]
    result = evaluate(
        spark,
        "t STRING",
        zip(["2024-02-29 23:59:59", *invalid]),
        times.parse_strict_timestamp("t"),
    )
    assert result == [datetime(2024, 2, 29, 23, 59, 59)] + [None] * len(invalid)


def test_durations_truncate_fractional_seconds_and_minute_field_ignores_hours(spark):
    end_times = ["10:02:59.9", "11:10:00", "11:00:00", "09:59:58.5"]
    rows = [(at("10:00"), at(end)) for end in end_times]
    durations_expr = (
        f"array({times.seconds_between('a', 'b')}, {times.minute_field('a', 'b')})"
    )
    result = evaluate(spark, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", rows, durations_expr)
    assert result == [[179, 2], [4200, 10], [3600, 0], [-1, 0]]


def test_time_functions_ignore_dst_in_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    df = make_df(
        spark,
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        [(at("03-10 01:00"), at("03-10 02:30"))],
    )
    result = df.selectExpr(
        times.hour_start("b"), times.seconds_between("a", "b"), times.week_start("b")
    )
    assert tuple(result.first()) == (at("03-10 02:00"), 5400, date(2024, 3, 4))


@pytest.mark.parametrize(
    ("month", "day", "expected"),
    [
        ("Dec", "31", date(2023, 12, 31)),
        ("jAN", "1", date(2024, 1, 1)),
        ("Jan", "02", date(2023, 1, 2)),
        ("Feb", "29", None),
        ("дек", "31", None),
        ("Jan", "001", None),
        (None, None, None),
    ],
)
def test_listing_date_inference_handles_year_boundary(spark, month, day, expected):
    date_expr = times.infer_date_from_month_day("m", "d", run_date=date(2024, 1, 1))
    assert evaluate(spark, "m STRING, d STRING", [(month, day)], date_expr) == [
        expected
    ]


def test_net_fares_are_exact_and_round_half_away_from_zero(spark):
    schema = "p DECIMAL(12, 2), d DECIMAL(8, 2)"
    rows = [(Decimal(100), Decimal(25))]
    assert STANDARD_TERMS.cost_per_km == Decimal("8.3082")
    net_fare_expr = STANDARD_TERMS.net_fare("p", "d")
    assert evaluate(spark, schema, rows, net_fare_expr) == [Decimal("-127.705")]
    assert evaluate(spark, schema, rows, round_money(net_fare_expr)) == [
        Decimal("-127.71")
    ]
    custom_terms = PayTerms(
        commission=Decimal(0), litres_per_100_km=Decimal(0), wear_per_km=Decimal(1)
    )
    assert evaluate(spark, schema, rows, custom_terms.net_fare("p", "d")) == [75]


def test_single_day_range_is_half_open(spark):
    timestamps = [
        at("03-03 23:59:59.9"),
        at("00:00"),
        at("23:59:59.9"),
        at("03-05 00:00"),
        None,
    ]
    predicate = Days.only(date(2024, 3, 4)).holds("t")
    assert evaluate(spark, "t TIMESTAMP_NTZ", zip(timestamps), predicate) == [
        False,
        True,
        True,
        False,
        False,
    ]
