"""SCD Type 2 history: one row per version of a key, valid from ``start_dt`` through ``end_dt``.

A version's ``end_dt`` is one second before the next version starts, even if that is earlier than
its own ``start_dt``. The latest version is open: its ``end_dt`` is null.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from fareloom.days import Days
from fareloom.functions.columns import ascending, exprs, comma_separated
from fareloom.functions.times import second_before
from fareloom.operators.joins import skew_join
from fareloom.operators.layout import repeated
from fareloom.operators.running import time_slices
from fareloom.scratch import checkpointed

IS_OPEN = "end_dt IS NULL"
EVER_VALID = "end_dt IS NULL OR end_dt >= start_dt"


class SpliceResult(NamedTuple):
    """The unaffected, outdated and rebuilt versions after merging late-arriving changes."""

    kept: DataFrame
    outdated: DataFrame
    rebuilt: DataFrame

    @property
    def versions(self) -> DataFrame:
        return self.kept.union(self.rebuilt)


@dataclass(frozen=True)
class Versioning:
    """Rules for building SCD Type 2 versions from the change records of each ``key``.

    Changes are ordered by ``start_dt``, with ``ties`` as tie-breakers. A change opens a version if
    it is the first for its key or differs from the previous change in a ``tracked`` column, using
    null-safe comparison. If no columns are tracked, every change opens a version.
    """

    key: str
    ties: Sequence[str] = ()
    tracked: Sequence[str] = ()

    def build(self, changes: DataFrame) -> DataFrame:
        """Keep the changes that open a version, and add their ``end_dt``."""
        if self.tracked:
            return self._chain(changes)
        # Collapse exact duplicates for versioning, then expand them again. Every duplicate but the
        # last is superseded immediately, so it ends one second before it starts.
        versions = self._chain(
            changes.groupBy(changes.columns).agg(*exprs("count(*) AS _copies"))
        )
        end_dt_expr = f"IF(_copy = _copies, end_dt, {second_before('start_dt')})"
        return repeated(versions, "_copies").selectExpr(
            *changes.columns, f"{end_dt_expr} AS end_dt"
        )

    def extend(self, current: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply ``changes`` incrementally to ``current``, which holds one version per key.

        Every change must be later than its key's current version. Returns the current versions,
        closed if superseded, along with the new versions.
        """
        return self.build(
            current.drop("end_dt").unionByName(changes, allowMissingColumns=True)
        )

    def split_late(
        self, current: DataFrame, changes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``changes`` into in-order and late-arriving changes.

        A change is late if it starts at or before the start of its key's ``current`` version.
        """
        current_starts = current.selectExpr(self.key, "start_dt AS _current_dt")
        flagged = checkpointed(
            skew_join(changes, current_starts, [self.key]).selectExpr(
                *changes.columns, "(start_dt <= _current_dt) IS TRUE AS _late"
            )
        )
        return flagged.filter("NOT _late").drop("_late"), flagged.filter("_late").drop(
            "_late"
        )

    def splice(
        self, versions: DataFrame, applied_changes: DataFrame, new_changes: DataFrame
    ) -> SpliceResult:
        """Merge ``new_changes`` of any age into the ``versions`` built from ``applied_changes``.

        A late-arriving change can split a version or make a previously redundant change open one,
        so each affected key is replayed, starting from its earliest new change. Other keys, and
        versions that had already ended by then, are left unchanged.
        """
        replay_starts = checkpointed(
            new_changes.groupBy(self.key).agg(*exprs("min(start_dt) AS _from"))
        )
        stored = skew_join(versions, replay_starts, [self.key])
        is_unaffected = (
            f"((_from IS NULL OR end_dt < {second_before('_from')}) IS TRUE)"
        )
        outdated = stored.filter(f"NOT {is_unaffected}")

        # A global lower bound lets the scan skip applied changes that predate every new change.
        first_day = replay_starts.selectExpr("to_date(min(_from))").first()[0]
        recent_changes = applied_changes.filter(
            Days(first=first_day or date.max).holds("start_dt")
        )
        to_replay = skew_join(
            recent_changes,
            replay_starts,
            [self.key],
            "left_semi",
            where="start_dt >= _from",
        )
        current = outdated.filter("start_dt < _from").drop("_from")
        rebuilt = self.extend(current, to_replay.unionByName(new_changes))
        parts = (stored.filter(is_unaffected), outdated, rebuilt)
        return SpliceResult(*(part.select(versions.columns) for part in parts))

    def _chain(self, changes: DataFrame) -> DataFrame:
        """Build versions within each time slice of a key, then reconcile the slice boundaries.

        Two things depend on adjacent slices: whether a slice's first change opens a version, and
        when its last version ends. Only those two rows are compared across slices, so no single
        task has to process all the rows of a hot key.
        """
        return self._settle_seams(self._within_slices(changes)).select(
            *changes.columns, "end_dt"
        )

    def _within_slices(self, changes: DataFrame) -> DataFrame:
        """Drop changes that repeat the previous tracked values within each time slice.

        Adds ``_first`` to flag the slice's first change, and ``_next`` with the ``start_dt`` of the
        next remaining change in the slice.
        """
        window = f"PARTITION BY {self.key}, _slice ORDER BY {ascending(['start_dt', *self.ties])}"
        return (
            changes.selectExpr("*", f"{time_slices(changes, 'start_dt')} AS _slice")
            .selectExpr(
                "*",
                f"row_number() OVER ({window}) = 1 AS _first",
                f"{self._repeats(window)} AS _repeats",
            )
            .filter("NOT _repeats")
            .selectExpr(
                "* EXCEPT (_repeats)", f"lead(start_dt) OVER ({window}) AS _next"
            )
        )

    def _settle_seams(self, sliced_changes: DataFrame) -> DataFrame:
        """Drop redundant changes at slice boundaries and compute each version's ``end_dt``."""
        window = f"PARTITION BY {self.key}, _inner_slice ORDER BY _slice, _first DESC"
        # Keep a redundant first change until end_dt is computed: the previous version needs its _next.
        next_start = (
            f"coalesce(_next, lead(IF(_repeats, _next, start_dt)) OVER ({window}))"
        )
        return (
            sliced_changes.selectExpr(
                "*", "IF(_first OR _next IS NULL, NULL, _slice) AS _inner_slice"
            )
            .selectExpr("*", f"_first AND {self._repeats(window)} AS _repeats")
            .filter("NOT _repeats OR _next IS NOT NULL")
            .selectExpr("*", f"{second_before(next_start)} AS end_dt")
            .filter("NOT _repeats")
        )

    def _repeats(self, window: str) -> str:
        """Return a SQL predicate testing if tracked values match the previous row in ``window``."""
        if not self.tracked:
            return "false"
        tracked_struct = f"struct({comma_separated(self.tracked)})"
        return f"{tracked_struct} <=> lag({tracked_struct}) OVER ({window})"
