"""Business date ranges. Jobs always take explicit dates and never read the system clock."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Days:
    """The dates from ``first`` to ``last`` inclusive, optionally restricted to those in ``among``.

    A bound of ``None`` leaves that end unbounded.
    """

    first: date | None = None
    last: date | None = None
    among: frozenset[date] | None = None

    @classmethod
    def of(cls, days: Collection[date]) -> Days:
        """Create a range containing exactly ``days``, which may be empty."""
        return cls(min(days, default=None), max(days, default=None), frozenset(days))

    @classmethod
    def only(cls, day: date) -> Days:
        return cls(day, day)

    @classmethod
    def before(cls, day: date) -> Days:
        return cls(last=day - ONE_DAY)

    def __contains__(self, day: date) -> bool:
        if self.among is not None:
            return day in self.among
        return (self.first or date.min) <= day <= (self.last or date.max)

    def __str__(self) -> str:
        if self.first and self.first == self.last:
            return str(self.first)
        return f"{self.first or ''}..{self.last or ''}"

    def dates(self) -> list[date]:
        """Return every date in a bounded range, in ascending order."""
        if self.among is not None:
            return sorted(self.among)
        if self.first is None or self.last is None:
            raise ValueError(f"the range {self} is unbounded")
        return [
            self.first + ONE_DAY * offset
            for offset in range((self.last - self.first).days + 1)
        ]

    def following(self) -> Days:
        """Return this range shifted forward by one day."""
        if self.among is not None:
            return Days.of([day + ONE_DAY for day in self.among])
        return Days(
            self.first and self.first + ONE_DAY, self.last and self.last + ONE_DAY
        )

    def holds(self, time_col: str) -> str:
        """Build a SQL predicate that is true when ``time_col`` falls within this range.

        The raw column is compared with midnight bounds to allow Parquet and JDBC predicate pushdown.
        """
        predicates = [f"{time_col} IS NOT NULL"]
        if self.first:
            predicates.append(f"{time_col} >= TIMESTAMP_NTZ '{self.first}'")
        if self.last:
            predicates.append(
                f"{time_col} < TIMESTAMP_NTZ '{self.last}' + INTERVAL 1 DAY"
            )
        if self.among is not None:
            date_literals = ", ".join(f"DATE '{day}'" for day in self.dates())
            predicates.append(
                f"to_date({time_col}) IN ({date_literals})"
                if date_literals
                else "false"
            )
        return " AND ".join(predicates)


ALL_DAYS = Days()


def collect_distinct_days(df: DataFrame, time_col: str) -> Days:
    """Return the distinct dates in ``time_col``, collecting one row per date to the driver."""
    days = df.selectExpr(f"to_date({time_col}) AS day").dropna().distinct().collect()
    return Days.of([day for (day,) in days])
