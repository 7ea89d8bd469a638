"""Slowly changing dimensions (SCD Type 2) for drivers, cars and clients."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.days import ALL_DAYS, Days
from fareloom.functions.columns import comma_separated
from fareloom.operators.numbering import add_row_numbers
from fareloom.operators.versions import Versioning
from fareloom.sources import tables as source_tables
from fareloom.sources.reader import Sources
from fareloom.warehouse import tables
from fareloom.warehouse.store import Table


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension, defined by its change source and versioning rules.

    ``conform`` maps source columns to their warehouse names. ``surrogate`` names an optional
    surrogate key column, which gets a new value for every version.
    """

    table: Table
    source: source_tables.SourceTable
    conform: Callable[[DataFrame], DataFrame]
    versioning: Versioning
    surrogate: str | None = None

    def changes(self, sources: Sources, days: Days = ALL_DAYS) -> DataFrame:
        """Read and conform the source's change records for ``days``."""
        return self.conform(sources.read(self.source, days))

    def versions(
        self, changes: DataFrame, current: DataFrame | None = None, last_key: int = 0
    ) -> DataFrame:
        """Build versions from ``changes``, extending the ``current`` open versions if provided.

        Existing surrogate keys are preserved, and new keys start after ``last_key``.
        """
        if current is None:
            return self._keyed(self.versioning.build(changes), last_key)
        return self._keyed(self.versioning.extend(current, changes), last_key)

    def spliced(
        self,
        versions: DataFrame,
        applied_changes: DataFrame,
        late_changes: DataFrame,
        last_key: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Apply ``late_changes`` to ``versions`` and return the unchanged and rebuilt versions.

        ``applied_changes`` are the subsequent changes that are already loaded. A version keeps its
        surrogate key if its natural key, start time and tracked values are unchanged; new keys
        start after ``last_key``.
        """
        unchanged, outdated, rebuilt = self.versioning.splice(
            versions, applied_changes, late_changes
        )
        if self.surrogate:
            identity_expr = f"({comma_separated([self.versioning.key, 'start_dt', *self.versioning.tracked])})"
            existing_keys = outdated.selectExpr(
                f"{identity_expr} AS _identity", self.surrogate
            )
            rebuilt = rebuilt.drop(self.surrogate).selectExpr(
                "*", f"{identity_expr} AS _identity"
            )
            rebuilt = rebuilt.join(existing_keys, "_identity", "left")
        return unchanged, self._keyed(rebuilt, last_key)

    def _keyed(self, versions: DataFrame, last_key: int) -> DataFrame:
        """Assign any missing surrogate keys and conform ``versions`` to the table schema."""
        if key_col := self.surrogate:
            existing_key = key_col if key_col in versions.columns else "NULL"
            order_by = ["start_dt", self.versioning.key, *self.versioning.ties]
            versions = add_row_numbers(
                versions,
                order_by,
                "_new_key",
                last_key,
                where=f"{existing_key} IS NULL",
            )
            versions = versions.withColumn(
                key_col, F.expr(f"coalesce({existing_key}, _new_key)")
            )
        return self.table.conform(versions)


def _conform_driver_changes(edits: DataFrame) -> DataFrame:
    return edits.selectExpr(
        "driver_license_num",
        "update_dt AS start_dt",
        "card_num",
        "last_name",
        "first_name",
        "middle_name",
        "birth_dt",
        "driver_valid_to AS driver_license_dt",
    ).distinct()


def _conform_car_changes(edits: DataFrame) -> DataFrame:
    return edits.selectExpr(
        "plate_num",
        "update_dt AS start_dt",
        "model AS model_name",
        "revision_dt",
        "finished_flag AS deleted_flag",
    )


def _conform_client_changes(orders: DataFrame) -> DataFrame:
    return orders.filter("client_phone IS NOT NULL AND dt IS NOT NULL").selectExpr(
        "client_phone AS phone_num",
        "dt AS start_dt",
        "card_num",
        "'0' AS deleted_flag",
        "ride_id",
    )


# Only a payout card change creates a version; other edits appear with the next card change.
DRIVER_DIMENSION = Dimension(
    tables.DIM_DRIVERS,
    source_tables.DRIVERS,
    _conform_driver_changes,
    Versioning(
        "driver_license_num",
        ties=(
            "card_num",
            "last_name",
            "first_name",
            "middle_name",
            "birth_dt",
            "driver_license_dt",
        ),
        tracked=("card_num",),
    ),
    surrogate="personnel_num",
)

# Every update for a plate creates a version, even if no attribute changed.
CAR_DIMENSION = Dimension(
    tables.DIM_CARS,
    source_tables.CARS,
    _conform_car_changes,
    Versioning("plate_num", ties=("model_name", "revision_dt", "deleted_flag")),
)

# Clients have no source table, so each phone number is versioned by card changes in its orders.
CLIENT_DIMENSION = Dimension(
    tables.DIM_CLIENTS,
    source_tables.ORDERS,
    _conform_client_changes,
    Versioning("phone_num", ties=("ride_id",), tracked=("card_num",)),
)
