"""Point-in-interval joins for keys that may have many overlapping periods.

Comparing every timestamp with every open period is quadratic, and only the first match is needed.
Periods are therefore indexed by the four-hour *buckets* (``_cell``) they overlap. Each bucket keeps
only its *candidates*: periods that end later than all periods ordered before them. Buckets that are
still dense list their candidates per minute. A lookup is then a join to one row and a scan of one
short list.

A period that spans a whole *coarse bucket* (``_era``, 256 buckets) is indexed once at that level
instead, which limits the cost of a mistyped year. Only the first such period per tier is kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs, comma_separated
from fareloom.functions.times import time_bucket
from fareloom.operators.joins import skew_join
from fareloom.operators.layout import with_pushdown_barrier
from fareloom.operators.running import FRAME_THROUGH_CURRENT_ROW
from fareloom.scratch import checkpoint_in_parallel

_BUCKET_MINUTES = 240
_DENSE_BUCKET_THRESHOLD = 64
_BUCKETS_PER_COARSE_BUCKET = 256


def _bucket_expr(time: str) -> str:
    return time_bucket(time, 60 * _BUCKET_MINUTES)


def _coarse_bucket_expr(time: str) -> str:
    return time_bucket(time, 60 * _BUCKET_MINUTES * _BUCKETS_PER_COARSE_BUCKET)


def _minute_in_bucket_expr(time: str) -> str:
    return f"int({time_bucket(time, 60)} - _cell * {_BUCKET_MINUTES})"


def _find_candidate_periods(
    periods: DataFrame, bucket_keys: Sequence[str], tier: str, end_expr: str
) -> DataFrame:
    """Return each ``_period`` that ranks first in its bucket and tier at some point in time.

    It ranks first from ``_takes_over`` until ``_reach``, where null means the bucket boundary.
    Periods with the same end are deduplicated to the first before any shuffle.
    """
    window = f"PARTITION BY {comma_separated(bucket_keys)}, {tier} ORDER BY _reach DESC NULLS FIRST"
    return (
        periods.groupBy(*exprs(*bucket_keys, tier, f"{end_expr} AS _reach"))
        .agg(*exprs("min(_period) AS _period"))
        .repartition(*bucket_keys)
        .selectExpr(
            "*", f"min(_period) OVER ({window} {FRAME_THROUGH_CURRENT_ROW}) AS _leader"
        )
        .filter("_period = _leader")
        .selectExpr("*", f"lead(_reach) OVER ({window}) AS _takes_over")
    )


def _build_buckets(
    periods: DataFrame, key: str, start: str, end: str, tier: str
) -> DataFrame:
    """Build ``_lists`` per key and bucket: one candidate list, or one per minute if dense."""
    first_bucket = (
        f"greatest({_bucket_expr(start)}, _era * {_BUCKETS_PER_COARSE_BUCKET})"
    )
    last_bucket = (
        f"least({_bucket_expr(end)}, (_era + 1) * {_BUCKETS_PER_COARSE_BUCKET} - 1)"
    )
    buckets_expr = f"explode(sequence({first_bucket}, {last_bucket})) AS _cell"
    end_expr = f"IF(_cell = {_bucket_expr(end)}, {end}, NULL)"
    entry_expr = (
        f"struct(_period, nvl({_minute_in_bucket_expr('_takes_over')}, 0) AS since,"
        f" nvl({_minute_in_bucket_expr('_reach')}, {_BUCKET_MINUTES}) AS until)"
    )
    by_minute = (
        f"transform(sequence(0, {_BUCKET_MINUTES - 1}), minute ->"
        " filter(_entries, entry -> entry.since <= minute AND minute <= entry.until)._period)"
    )
    lists_expr = f"IF(size(_entries) > {_DENSE_BUCKET_THRESHOLD}, {by_minute}, array(_entries._period))"
    return (
        _find_candidate_periods(
            periods.selectExpr("*", buckets_expr), [key, "_cell"], tier, end_expr
        )
        .groupBy(key, "_cell")
        .agg(*exprs(f"collect_list({entry_expr}) AS _entries"))
        .selectExpr(key, "_cell", f"{lists_expr} AS _lists")
    )


@dataclass(frozen=True)
class PeriodIndex:
    """Index for looking up, by key, the first period in each tier that contains a timestamp."""

    cells: DataFrame
    eras: DataFrame
    key: str
    start: str
    end: str

    @classmethod
    def build(
        cls,
        periods: DataFrame,
        key: str,
        start: str,
        end: str,
        ties: Sequence[str],
        tier: str,
    ) -> PeriodIndex:
        """Index ``periods`` (bounds inclusive), ordered by ``start`` with tiebreakers ``ties``."""
        periods = periods.filter(f"{key} IS NOT NULL AND {end} >= {start}").selectExpr(
            "*",
            f"struct({comma_separated([start, *ties, end, tier])}) AS _period",
            f"explode(sequence({_coarse_bucket_expr(start)}, {_coarse_bucket_expr(end)})) AS _era",
        )
        spans_coarse_bucket = f"(_era > {_coarse_bucket_expr(start)} AND _era < {_coarse_bucket_expr(end)})"
        buckets = _build_buckets(
            periods.filter(f"NOT {spans_coarse_bucket}"), key, start, end, tier
        )
        coarse_buckets = (
            periods.filter(spans_coarse_bucket)
            .groupBy(key, "_era", tier)
            .agg(*exprs("min(_period) AS _period"))
            .groupBy(key, "_era")
            .agg(*exprs("collect_list(_period) AS _long"))
        )
        return cls(buckets, coarse_buckets, key, start, end)

    def checkpointed(self) -> PeriodIndex:
        """Return a checkpointed copy of the index for reuse across searches."""
        buckets, coarse_buckets = checkpoint_in_parallel(self.cells, self.eras)
        return replace(self, cells=buckets, eras=coarse_buckets)

    def search(self, rows: DataFrame, at: str, name: str) -> DataFrame:
        """Add an array column ``name`` of periods containing ``at``, including each tier's first."""
        probes = rows.selectExpr("*", f"{_bucket_expr(at)} AS _cell")
        # Select the list directly after the join to avoid copying a whole bucket into each row.
        with_candidates = with_pushdown_barrier(
            skew_join(probes, self.cells, [self.key, "_cell"]),
            _short=f"get(_lists, IF(size(_lists) > 1, {_minute_in_bucket_expr(at)}, 0))",
        )
        candidates = "coalesce(_short, array()) || coalesce(_long, array())"
        in_period = f"period.{self.start} <= {at} AND {at} <= period.{self.end}"
        coarse_probes = with_candidates.selectExpr(
            "*", f"{_coarse_bucket_expr(at)} AS _era"
        )
        return skew_join(coarse_probes, self.eras, [self.key, "_era"]).selectExpr(
            *rows.columns, f"filter({candidates}, period -> {in_period}) AS {name}"
        )
