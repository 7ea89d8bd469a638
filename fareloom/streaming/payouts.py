"""Incremental updates of driver payouts from the ride event stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fareloom.concurrency import run_concurrently
from fareloom.days import collect_distinct_days
from fareloom.functions.columns import exprs
from fareloom.functions.money import STANDARD_TERMS, PayTerms, round_money
from fareloom.functions.text import trim_string_columns
from fareloom.operators.joins import skew_join, range_bloom_prefilter
from fareloom.operators.period_index import PeriodIndex
from fareloom.scratch import checkpointed
from fareloom.sources.tables import EVENTS
from fareloom.streaming.sink import WarehouseSink
from fareloom.warehouse.events import IS_CLOSING, filter_events
from fareloom.warehouse.facts import match_shifts
from fareloom.warehouse.reports import PAYABLE, PAYOUT_DATE
from fareloom.warehouse.store import Run, Table

# Events carry their order's fare and are partitioned by order date, so batches can prune reads.
PAYOUT_EVENTS = Table(
    "live_payout_events",
    f"{EVENTS.schema}, net_fare DECIMAL(28, 10), load_date DATE",
    day="load_date",
)
# Batches accumulate into ``exact_amt`` so that ``amount`` is rounded only once.
LIVE_PAYOUTS = Table(
    "live_payouts",
    """personnel_num BIGINT, report_dt DATE, ride_cnt BIGINT, amount DECIMAL(18, 2),
    priced_cnt BIGINT, exact_amt DECIMAL(28, 10)""",
    day="report_dt",
    key=("personnel_num", "report_dt"),
)

_SUM_EXPRS = tuple(
    f"sum({name}) AS {name}" for name in ("ride_cnt", "priced_cnt", "exact_amt")
)


def track_payouts(
    sink: WarehouseSink,
    events: DataFrame,
    orders: DataFrame,
    shifts: PeriodIndex,
    terms: PayTerms = STANDARD_TERMS,
) -> StreamingQuery:
    """Maintain ``LIVE_PAYOUTS`` as the payout report over all events received so far.

    A late READY event can reassign a ride to another driver. For each ride in a micro-batch, the
    previous earnings are therefore retracted and replaced with those computed from all its events.
    """
    shifts = shifts.checkpointed()

    def upsert_batch(run: Run, batch: DataFrame) -> None:
        batch = checkpointed(_with_fares(batch, orders, terms))
        ride_events = batch.selectExpr("*", "false AS is_old")
        if run.has(PAYOUT_EVENTS):
            ride_ids = batch.select("ride").distinct()
            existing = run.read(
                PAYOUT_EVENTS,
                collect_distinct_days(batch, "load_date"),
                matching=ride_ids,
            )
            ride_events = checkpointed(
                existing.selectExpr("*", "true AS is_old").unionByName(ride_events)
            )
        deltas = checkpointed(_compute_earning_deltas(ride_events, shifts))
        affected_keys = deltas.select(*LIVE_PAYOUTS.key)
        totals = (
            run.read(
                LIVE_PAYOUTS,
                collect_distinct_days(deltas, "report_dt"),
                matching=affected_keys,
            )
            .drop("amount")
            .unionByName(deltas)
            .groupBy(*LIVE_PAYOUTS.key)
            .agg(*exprs(*_SUM_EXPRS))
            .selectExpr(
                "*", f"IF(priced_cnt > 0, {round_money('exact_amt')}, NULL) AS amount"
            )
        )
        run_concurrently(
            run.spark,
            partial(run.upsert, LIVE_PAYOUTS, totals, keep="ride_cnt > 0"),
            partial(run.append, PAYOUT_EVENTS, batch),
        )

    return sink.start(
        "payouts",
        filter_events(trim_string_columns(events), "READY", "END", "CANCEL"),
        upsert_batch,
    )


def _with_fares(events: DataFrame, orders: DataFrame, terms: PayTerms) -> DataFrame:
    """Inner join events to their orders' fares and conform to the ``PAYOUT_EVENTS`` schema."""
    fares = orders.filter("dt IS NOT NULL").selectExpr(
        "ride_id AS ride",
        "to_date(dt) AS load_date",
        f"{terms.net_fare('price', 'distance')} AS net_fare",
    )
    fares = range_bloom_prefilter(fares, events, "ride")
    return PAYOUT_EVENTS.conform(skew_join(events, fares, ["ride"], "inner"))


def _compute_earning_deltas(events: DataFrame, shifts: PeriodIndex) -> DataFrame:
    """Return earnings from all ``events`` minus those from old ones, per driver and report date."""
    arrivals = (
        events.filter("event = 'READY'")
        .groupBy("ride")
        .agg(*exprs("min(dt) AS arrival", "min(IF(is_old, dt, NULL)) AS old_arrival"))
    )
    signed_entries = (
        skew_join(events.filter(IS_CLOSING), arrivals, ["ride"], "inner")
        .selectExpr(
            "car_plate_num",
            "dt AS ride_end_dt",
            "load_date",
            "net_fare",
            "stack(2, 1, arrival, -1, IF(is_old, old_arrival, NULL)) AS (sign, ride_arrival_dt)",
        )
        .filter("ride_arrival_dt IS NOT NULL")
    )
    return (
        match_shifts(signed_entries, shifts)
        .filter(PAYABLE)
        .selectExpr(
            "driver_pers_num AS personnel_num",
            f"{PAYOUT_DATE} AS report_dt",
            "sign AS ride_cnt",
            "IF(net_fare IS NULL, 0, sign) AS priced_cnt",
            "CAST(IF(sign > 0, net_fare, -net_fare) AS DECIMAL(28, 10)) AS exact_amt",
        )
        .groupBy(*LIVE_PAYOUTS.key)
        .agg(*exprs(*_SUM_EXPRS))
    )
