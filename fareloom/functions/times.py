"""Arithmetic and parsing for dates and timestamps without a time zone."""

from datetime import date

from fareloom.functions.columns import comma_separated

HOUR_S = 3600
DAY_S = 24 * HOUR_S

# Timestamp format in landing files: yyyy-MM-dd HH:mm:ss, from year 1 onwards.
TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# English month abbreviations, as used in directory listings.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01'"


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"CAST(({end}) - ({start}) AS BIGINT)"


def minute_field(start: str, end: str) -> str:
    """Extract the minute component of a duration; for example, 70 minutes gives 10."""
    return f"extract(MINUTE FROM ({end}) - ({start}))"


def second_before(timestamp: str) -> str:
    """Subtract one second from ``timestamp``, to end a version just before the next one starts."""
    return f"(({timestamp}) - INTERVAL 1 SECOND)"


def time_bucket(timestamp: str, bucket_size_s: int) -> str:
    """Return the non-negative index of the fixed-width bucket containing ``timestamp``."""
    return f"({seconds_between(_ORIGIN, timestamp)} DIV {bucket_size_s})"


def truncate_to_second(timestamp: str) -> str:
    """Truncate ``timestamp`` to whole seconds."""
    return f"({_ORIGIN} + INTERVAL 1 SECOND * {time_bucket(timestamp, 1)})"


def hour_start(timestamp: str) -> str:
    """Truncate to the hour without ``date_trunc``, which converts via the session time zone."""
    return f"(CAST(to_date({timestamp}) AS TIMESTAMP_NTZ) + INTERVAL 1 HOUR * hour({timestamp}))"


def week_start(timestamp: str) -> str:
    """Return the Monday of the week containing a date or timestamp."""
    return f"trunc(to_date({timestamp}), 'WEEK')"


def parse_strict_timestamp(text: str) -> str:
    """Parse a timestamp in the landing file format, returning null if malformed or invalid."""
    return (
        f"IF({text} RLIKE r'{TIME_PATTERN}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"
    )


def infer_date_from_month_day(month: str, day: str, run_date: date) -> str:
    """Return the latest date with this month and day on or before ``run_date``.

    ``month`` is a case-insensitive English abbreviation. Both the run year and the previous year
    are tried, so a run on 1 January finds files from 31 December. Returns null if neither matches.
    """
    month_num = (
        f"array_position(array({comma_separated(map(repr, MONTHS))}), lower({month}))"
    )
    this_year, last_year = (
        f"try_cast(concat('{year}-', {month_num}, '-', {day}) AS DATE)"
        for year in (run_date.year, run_date.year - 1)
    )
    latest_date = f"IF({this_year} <= DATE '{run_date}', {this_year}, {last_year})"
    return rf"IF({day} RLIKE r'^[0-9][0-9]?\z', {latest_date}, NULL)"
