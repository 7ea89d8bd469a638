"""As-of joins: match each row to the record that was valid for its key at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fareloom.functions.columns import comma_separated
from fareloom.operators.running import (
    Slicer,
    latest,
    add_running_aggregates,
    time_slices,
)


def asof_join(
    rows: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    until: str | None = None,
    slicer: Slicer | None = time_slices,
) -> DataFrame:
    """Left-join each row on ``keys`` to the record with the greatest ``since`` <= ``at``.

    ``records`` must be unique by ``keys`` and ``since``. ``until`` optionally names an inclusive
    valid-to column (null if open-ended), in which case expired records don't match.

    Both sides are unioned into one sorted timeline and the records are forward-filled, so the cost
    scales with rows plus records, even for hot keys. Pass a custom ``slicer`` for a non-time axis,
    or ``None`` for range partitioning, which can also split rows with the same ``at``.
    """
    fields = [name for name in records.columns if name not in keys]
    timeline = rows.selectExpr("*", f"{at} AS _at", "true AS _asks").unionByName(
        records.dropna(subset=[*keys, since]).selectExpr(
            *keys,
            f"{since} AS _at",
            "false AS _asks",
            f"struct({comma_separated(fields)}) AS _record",
        ),
        allowMissingColumns=True,
    )
    order = (
        ["_at", "_asks"]
        if slicer
        else ["_at", "_asks", f"hash({comma_separated(rows.columns)})"]
    )
    is_valid = f"_at <= coalesce(_match.{until}, _at)" if until else "_at IS NOT NULL"
    return (
        add_running_aggregates(
            timeline,
            keys,
            order,
            slicer and slicer(rows, "_at"),
            _match=latest("_record"),
        )
        .filter("_asks")
        .selectExpr(
            *rows.columns,
            *(f"IF({is_valid}, _match.{name}, NULL) AS {name}" for name in fields),
        )
    )
