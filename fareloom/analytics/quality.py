"""Source data quality checks: column profiles, referential integrity and ride event sequences."""

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs, comma_separated
from fareloom.functions.text import trim_white_space, normalise_card_number
from fareloom.operators.joins import skew_join
from fareloom.operators.running import time_slices
from fareloom.scratch import checkpointed
from fareloom.warehouse.derived import Fleet
from fareloom.warehouse.events import EVENT_NAMES, first_time

VALID_EVENT_SEQUENCES = ("READY>BEGIN>END", "READY>CANCEL", "CANCEL")

# Maps each violation name to its referencing (table, key) and referenced (table, key).
_FOREIGN_KEYS = {
    "event_without_order": (("events", "ride"), ("orders", "ride_id")),
    "order_without_event": (("orders", "ride_id"), ("events", "ride")),
    "event_plate_unknown": (("events", "car_plate_num"), ("cars", "plate_num")),
    "waybill_plate_unknown": (("waybills", "car_plate_num"), ("cars", "plate_num")),
    "waybill_licence_unknown": (
        ("waybills", "driver_license_num"),
        ("drivers", "driver_license_num"),
    ),
    "payment_card_unknown": (
        ("payments", "card_num"),
        ("orders", normalise_card_number("card_num")),
    ),
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column.

    String columns also get padded and blank counts and a maximum length. Each table is scanned
    once, and rows are pre-aggregated by value so each distinct value is measured only once.
    """
    unpivoted_dfs = []
    for name, df in tables.items():
        column_labels = [
            f"'{name}', '{column}', {dtype == 'string'}" for column, dtype in df.dtypes
        ]
        stack_args = comma_separated(
            f"{label}, CAST({column} AS STRING)"
            for label, column in zip(column_labels, df.columns)
        )
        unpivoted_dfs.append(
            df.selectExpr(f"stack({len(column_labels)}, {stack_args})", "1L")
        )
        # Add a zero-count row per column so that empty tables still appear in the profile.
        unpivoted_dfs.append(
            df.sparkSession.sql(
                "VALUES " + comma_separated(f"({c}, NULL, 0L)" for c in column_labels)
            )
        )

    def count_strings_if(condition: str) -> str:
        return f"IF(is_text, sum(IF({condition}, copies, 0)), NULL)"

    return (
        reduce(DataFrame.union, unpivoted_dfs)
        .toDF("table_name", "column_name", "is_text", "value", "copies")
        .groupBy("table_name", "column_name", "is_text", "value")
        .agg(*exprs("sum(copies) AS copies"))
        .selectExpr("*", f"IF(is_text, {trim_white_space('value')}, NULL) AS core")
        .groupBy("table_name", "column_name", "is_text")
        .agg(
            *exprs(
                "sum(copies) AS row_cnt",
                "sum(IF(value IS NULL, copies, 0)) AS null_cnt",
                "count(value) AS distinct_cnt",
                f"{count_strings_if('core != value')} AS padded_cnt",
                f"{count_strings_if('length(core) = 0')} AS blank_cnt",
                "IF(is_text, CAST(max(length(value)) AS BIGINT), NULL) AS max_length",
            )
        )
        .drop("is_text")
    )


def _extract_key_occurrences(source: str, df: DataFrame) -> DataFrame:
    """Unpivot the referencing and referenced keys of ``source``, once per foreign key check."""
    stack_args = [
        f"'{violation}', CAST({key} AS STRING), {is_referenced}"
        for violation, sides in _FOREIGN_KEYS.items()
        for (table, key), is_referenced in zip(sides, (False, True))
        if table == source
    ]
    stack_expr = f"stack({len(stack_args)}, {comma_separated(stack_args)})"
    return df.selectExpr(f"{stack_expr} AS (problem, key_value, defines)")


def find_orphan_keys(fleet: Fleet) -> DataFrame:
    """Return foreign key values missing from the referenced table, with their row counts.

    All foreign keys are checked in one aggregation, with one scan of each source.
    """
    sources = {
        "drivers": fleet.driver_edits,
        "cars": fleet.car_edits,
        "orders": fleet.orders,
        "events": fleet.events,
        "waybills": fleet.waybills,
        "payments": fleet.payments,
    }
    return (
        reduce(
            DataFrame.union,
            (_extract_key_occurrences(name, df) for name, df in sources.items()),
        )
        .filter("key_value IS NOT NULL")
        .groupBy("problem", "key_value")
        .agg(*exprs("count(*) AS row_cnt", "bool_or(defines) AS is_defined"))
        .filter("NOT is_defined")
        .drop("is_defined")
    )


def compute_rejection_rates(validated_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected rows per source, day and reason, with their share of that day's rows.

    Each input has a ``load_date`` and a ``reason``, which is null for an accepted row.
    """
    outcome_dfs = (
        df.selectExpr(f"'{source}' AS source", "load_date", "reason")
        for source, df in validated_dfs.items()
    )
    return (
        reduce(DataFrame.union, outcome_dfs)
        .groupBy("source", "load_date", "reason")
        .agg(*exprs("count(*) AS row_cnt"))
        .selectExpr(
            "*", "row_cnt / sum(row_cnt) OVER (PARTITION BY source, load_date) AS share"
        )
        .filter("reason IS NOT NULL")
    )


def _matches_sequence(path: str) -> str:
    """Build a SQL predicate that checks a ride has exactly the events in ``path``, in order.

    The predicate reads the ride's ``row_cnt`` and the first timestamp of each event type.
    """
    time_cols = [f"{event.lower()}_dt" for event in path.split(">")]
    order_checks = (f"{earlier} <= {later}" for earlier, later in pairwise(time_cols))
    return " AND ".join(
        [f"row_cnt = {len(time_cols)}", f"{time_cols[0]} IS NOT NULL", *order_checks]
    )


def _find_irregular_candidates(events: DataFrame) -> DataFrame:
    """Return possibly irregular rides by filtering out the majority that are clearly valid."""
    is_valid = f"car_plate_num IS NOT NULL AND ({' OR '.join(map(_matches_sequence, VALID_EVENT_SEQUENCES))})"
    return (
        events.groupBy("ride", "car_plate_num")
        .agg(*exprs("count(*) AS row_cnt", *map(first_time, EVENT_NAMES)))
        .groupBy("ride")
        .agg(*exprs(f"count(*) > 1 OR count_if({is_valid}) = 0 AS is_suspect"))
        .filter("is_suspect")
        .select("ride")
    )


def _concat_in_order(column: str, order: str) -> str:
    """Build a SQL aggregate that concatenates ``column`` with ``>``, sorted by ``order``."""
    return (
        f"array_join(sort_array(collect_list(struct({order}, {column}))).{column}, '>')"
    )


def find_irregular_rides(events: DataFrame) -> DataFrame:
    """Return rides whose distinct events don't form a valid sequence on a single car.

    Sequences are built only for the few candidate rides, and are pre-aggregated per time slice,
    so a heavily skewed ride id concatenates partial strings instead of collecting all its rows.
    """
    events = events.filter("event IS NOT NULL AND dt IS NOT NULL")
    candidate_events = skew_join(
        events, _find_irregular_candidates(events), ["ride"], "left_semi"
    )
    distinct_events = checkpointed(candidate_events.distinct())
    known_event_rank = f"nullif(array_position(array({comma_separated(map(repr, EVENT_NAMES))}), event), 0)"
    event_rank = f"coalesce({known_event_rank}, {len(EVENT_NAMES) + 1})"
    sequences = (
        distinct_events.groupBy(*exprs("ride", f"{time_slices(events, 'dt')} AS slice"))
        .agg(*exprs(_concat_in_order("event", order=f"dt, {event_rank}") + " AS piece"))
        .groupBy("ride")
        .agg(*exprs(_concat_in_order("piece", order="slice") + " AS path"))
    )
    ride_stats = distinct_events.groupBy("ride").agg(
        *exprs(
            "count(*) AS event_cnt",
            "count(DISTINCT car_plate_num) AS car_cnt",
            "min(dt) AS first_dt",
            "max(dt) AS last_dt",
        )
    )
    return sequences.join(ride_stats, "ride").filter(
        f"car_cnt != 1 OR path NOT IN ({comma_separated(map(repr, VALID_EVENT_SEQUENCES))})"
    )
