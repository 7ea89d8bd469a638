"""Stages that correct later days after a missed day's tables have been backfilled.

The backfilled day may contain a driver's actual first version, or waybills that cover later rides.
These changes are propagated through the stored rows without rereading the later days' files or
events, and only date partitions with changed facts are overwritten.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.concurrency import run_concurrently
from fareloom.days import Days, collect_distinct_days
from fareloom.functions.columns import exprs
from fareloom.operators.joins import skew_join
from fareloom.scratch import checkpointed
from fareloom.warehouse import facts, stages
from fareloom.warehouse.stages import Chain, Load
from fareloom.warehouse.tables import (
    DIM_DRIVERS,
    FACT_RIDES,
    FACT_WAYBILLS,
    LICENSED_WAYBILLS,
    RECOVERED_RIDES,
    REJECTED_RIDES,
)

_LICENCE_KEY = ["driver_license_num"]
_PLATE_KEY = ["car_plate_num"]
_SHIFT_KEY = [*_PLATE_KEY, "work_start_dt", "work_end_dt"]
# Hash plates into a fixed number of buckets so that their time spans can always be broadcast.
_PLATE_HASH_BUCKET = f"pmod(xxhash64(car_plate_num), {2**19})"


def later_facts(load: Load) -> None:
    """Correct the drivers on later waybills and rides, and accept rides that now have a driver."""
    reassigned = _reassign_waybill_drivers(load)
    new_waybills = load.run.read(FACT_WAYBILLS, load.days)
    bounds = exprs("min(work_start_dt) AS span_start", "max(work_end_dt) AS span_end")
    shifts = reassigned.select(_SHIFT_KEY).union(new_waybills.select(_SHIFT_KEY))
    _rematch_rides(
        load,
        checkpointed(
            shifts.groupBy(*exprs(f"{_PLATE_HASH_BUCKET} AS slot")).agg(*bounds)
        ),
    )


def later_payouts(load: Load) -> None:
    """Recompute payouts for the backfilled day and the later days in one pass over the rides.

    Rides from the backfilled day may also have ended on a later day.
    """
    days = Days.of([*load.days.dates(), *load.later.dates()])
    stages.rep_drivers_payments(replace(load, days=days))


def _reassign_waybill_drivers(load: Load) -> DataFrame:
    """Re-resolve drivers for licences with a backfilled version and return the changed waybills."""
    run = load.run
    drivers = load.run.read(DIM_DRIVERS)
    licences = (
        drivers.filter(load.days.holds("start_dt")).select(_LICENCE_KEY).distinct()
    )
    existing = run.read(LICENSED_WAYBILLS, load.later)
    affected = skew_join(existing, licences, _LICENCE_KEY, "left_semi")
    resolved = checkpointed(
        facts.resolve_drivers(
            affected.withColumnRenamed("driver_pers_num", "booked_to"), drivers
        )
    )
    changed = resolved.filter("driver_pers_num != booked_to")
    days = collect_distinct_days(changed, "load_date")
    if days.dates():
        unaffected = skew_join(existing, licences, _LICENCE_KEY, "left_anti")
        merged = unaffected.unionByName(resolved.drop("booked_to"))
        run.replace_days(
            LICENSED_WAYBILLS, merged.filter(days.holds("load_date")), days
        )
    return changed


def _rematch_rides(load: Load, spans: DataFrame) -> None:
    """Rematch later rides within ``spans`` to shifts, including quarantined rides.

    A plate's span covers all its new and reassigned waybills, so rides outside it are unaffected.
    Waybills are never removed here, so no accepted ride loses its shift. Rides recovered by a late
    waybill also remain in the fact table.
    """
    run = load.run
    accepted, rejected = (
        run.read(table, load.later) for table in (FACT_RIDES, REJECTED_RIDES)
    )
    existing = accepted.withColumnRenamed("driver_pers_num", "booked_to").unionByName(
        rejected.drop("reason"), allowMissingColumns=True
    )
    affected = checkpointed(_join_spans(existing, spans, "left_semi"))
    shifts = facts.index_shifts(
        facts.prefilter_waybills(affected, run.read(FACT_WAYBILLS))
    )
    driver_expr = (
        "coalesce(driver_pers_num, nvl2(booked_to, late_shift.driver_pers_num, NULL))"
    )
    matched = checkpointed(
        facts.match_shifts(affected, shifts).withColumn(
            "driver_pers_num", *exprs(driver_expr)
        )
    )
    days = collect_distinct_days(
        matched.filter("NOT driver_pers_num <=> booked_to"), "load_date"
    )
    if not days.dates():
        return

    writes = []
    for table, null_check in ((FACT_RIDES, "IS NOT NULL"), (REJECTED_RIDES, "IS NULL")):
        unaffected = _join_spans(run.read(table, days), spans, "left_anti")
        updates = matched.filter(
            f"driver_pers_num {null_check} AND {days.holds('load_date')}"
        )
        writes.append(
            partial(
                run.replace_days, table, unaffected.union(table.conform(updates)), days
            )
        )
    if run.has(RECOVERED_RIDES):
        recovered = _update_recovered_drivers(matched, run.read(RECOVERED_RIDES))
        writes.append(partial(run.replace, RECOVERED_RIDES, recovered))
    run_concurrently(run.spark, *writes)


def _join_spans(rides: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    join_condition = f"slot = {_PLATE_HASH_BUCKET} AND ride_arrival_dt >= span_start AND ride_arrival_dt <= span_end"
    return rides.join(F.broadcast(spans), F.expr(join_condition), how)


def _update_recovered_drivers(matched: DataFrame, recovered: DataFrame) -> DataFrame:
    """Return the recovered rides log, which is used to compute back pay, with updated drivers."""
    join_keys = ["ride_id", *_PLATE_KEY]
    drivers = matched.selectExpr(*join_keys, "driver_pers_num AS present").distinct()
    return skew_join(recovered, drivers, join_keys).withColumn(
        "driver_pers_num", *exprs("coalesce(present, driver_pers_num)")
    )


CORRECTION_CHAIN: Chain = (later_facts, later_payouts)
