"""Reprocessing and backfilling of stored facts for late-arriving data and missed days."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from fareloom.concurrency import run_concurrently
from fareloom.days import Days
from fareloom.functions.columns import comma_separated
from fareloom.scratch import checkpointed
from fareloom.sources.reader import Sources
from fareloom.sources.tables import PAYMENT_FILES
from fareloom.warehouse import facts, ledger, stages, tables
from fareloom.warehouse.facts import ACCEPTED, REJECTED
from fareloom.warehouse.store import Run, Warehouse

log = logging.getLogger(__name__)


def reload_rides(
    sources: Sources,
    warehouse: Warehouse,
    day: date,
    reports: Sequence[stages.Chain] = stages.ALL_REPORTS,
) -> None:
    """Reload the latest day's ride facts to pick up rides that were in progress at load time.

    Earlier days raise ``ValueError``, because later payouts depend on them.
    """
    with warehouse.run() as run:
        latest_day = max(ledger.get_loaded_days(run), default=None)
        if day != latest_day:
            raise ValueError(
                f"only the newest loaded day, {latest_day}, can be reloaded, not {day}"
            )
        load = stages.Load(run, sources, Days.only(day))
        load.perform([stages.fact_rides])
        load.perform(*reports)


def retry_rejected_rides(warehouse: Warehouse) -> int:
    """Move quarantined rides that now have a waybill into the fact table and return their count.

    They keep their original ``load_date`` and are also appended to the recovered rides table,
    which is used to calculate back pay. Payouts that were already reported don't change.
    """
    with warehouse.run() as run:
        rejected = run.read(tables.REJECTED_RIDES).drop("reason")
        shifts = facts.index_shifts(run.read(tables.FACT_WAYBILLS))
        # Reloading a day's waybills can also produce an on-time match.
        retried = checkpointed(
            facts.match_shifts(rejected, shifts).selectExpr(
                "* EXCEPT (late_shift)", "coalesce(shift, late_shift) AS late_shift"
            )
        )
        recovered = facts.recovered_rides(retried)
        # Safe to collect: one row per calendar day.
        counts_by_day = dict(recovered.groupBy("load_date").count().collect())
        if counts_by_day:
            still_rejected = retried.filter(
                f"late_shift IS NULL AND load_date IN ({_format_date_literals(counts_by_day)})"
            )
            run_concurrently(
                run.spark,
                partial(run.append, tables.FACT_RIDES, recovered),
                partial(run.append, tables.RECOVERED_RIDES, recovered),
                partial(
                    run.replace_days,
                    tables.REJECTED_RIDES,
                    still_rejected,
                    set(counts_by_day),
                ),
            )
    log.info("recovered %d rides", sum(counts_by_day.values()))
    return sum(counts_by_day.values())


def load_payment_days(run: Run, sources: Sources, days: Sequence[date]) -> None:
    """Append the payments for ``days``, continuing the transaction IDs in the given day order."""
    if not days:
        return
    files = (
        sources.raw(PAYMENT_FILES, Days(min(days), max(days)))
        .selectExpr(
            "*",
            f"array_position(array({_format_date_literals(days)}), to_date(modified_at)) AS turn",
        )
        .filter("turn > 0")
    )
    last_id = run.last_key(tables.FACT_PAYMENTS, "transaction_id")
    lines = facts.assign_transaction_ids(files, after=last_id, first_by=["turn"])
    run_concurrently(
        run.spark,
        partial(
            run.note_keys, tables.FACT_PAYMENTS, lines, "transaction_id", after=last_id
        ),
        partial(run.append, tables.FACT_PAYMENTS, lines.filter(ACCEPTED)),
        partial(run.append, tables.REJECTED_PAYMENTS, lines.filter(REJECTED)),
    )


def backfill_payments(sources: Sources, warehouse: Warehouse) -> list[date]:
    """Backfill payments for days missing from both ledgers, oldest first, and return those days.

    Existing payments keep their IDs, and their files aren't rewritten.
    """
    with warehouse.run() as run:
        loaded_days = ledger.get_loaded_days(run) | ledger.get_loaded_days(
            run, tables.PAYMENT_LEDGER
        )
        # Safe to collect: one row per calendar day.
        source_days = (
            sources.raw(PAYMENT_FILES)
            .selectExpr("to_date(modified_at)")
            .distinct()
            .collect()
        )
        missing_days = sorted({day for (day,) in source_days} - loaded_days)
        if missing_days:
            load_payment_days(run, sources, missing_days)
            ledger.record_days(run, missing_days, tables.PAYMENT_LEDGER)
    log.info("backfilled the payments of %d days", len(missing_days))
    return missing_days


def _format_date_literals(days) -> str:
    return comma_separated(f"DATE '{day}'" for day in days)
