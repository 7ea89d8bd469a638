"""Streaming ingestion of payment and waybill files. Each input stream has one row per file."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fareloom.concurrency import run_concurrently
from fareloom.functions.columns import exprs, comma_separated
from fareloom.operators.layout import ensure_parallelism
from fareloom.scratch import checkpointed
from fareloom.sources.payments import parse_payments
from fareloom.sources.waybills import parse_waybills
from fareloom.streaming.sink import WarehouseSink
from fareloom.warehouse.facts import ACCEPTED, REJECTED
from fareloom.warehouse.store import Run, Table
from fareloom.warehouse.tables import REJECTED_PAYMENTS, REJECTED_WAYBILLS

PAYMENT_LINES = Table(
    "live_payment_lines",
    """file_name STRING, line_num BIGINT, transaction_dt TIMESTAMP_NTZ, card_num STRING,
    transaction_amt DECIMAL(12, 2), load_date DATE""",
    day="load_date",
)
# Column order matters: the columns after the key determine a waybill's latest record.
WAYBILL_REGISTER = Table(
    "live_waybill_register",
    """waybill_num STRING, modified_at TIMESTAMP_NTZ, file_name STRING, position BIGINT,
    car_plate_num STRING, driver_license_num STRING, work_start_dt TIMESTAMP_NTZ,
    work_end_dt TIMESTAMP_NTZ, delivery_cnt BIGINT""",
    key=("waybill_num",),
)
# Rejected rows are rare, so these tables are not partitioned by day.
LIVE_REJECTED_PAYMENTS = Table("live_rejected_payments", REJECTED_PAYMENTS.schema)
LIVE_REJECTED_WAYBILLS = Table("live_rejected_waybills", REJECTED_WAYBILLS.schema)


def ingest_payments(sink: WarehouseSink, files: DataFrame) -> StreamingQuery:
    """Append each file's valid lines to ``PAYMENT_LINES`` and quarantine the invalid ones."""

    def append_batch(run: Run, batch: DataFrame) -> None:
        lines = checkpointed(parse_payments(ensure_parallelism(batch)))
        run_concurrently(
            run.spark,
            partial(run.append, PAYMENT_LINES, lines.filter(ACCEPTED)),
            partial(run.append, LIVE_REJECTED_PAYMENTS, lines.filter(REJECTED)),
        )

    return sink.start("payment_lines", files, append_batch)


def register_waybills(sink: WarehouseSink, files: DataFrame) -> StreamingQuery:
    """Upsert each waybill number's latest record and delivery count into ``WAYBILL_REGISTER``."""
    record_cols = comma_separated(WAYBILL_REGISTER.columns[1:-1])

    def upsert_batch(run: Run, batch: DataFrame) -> None:
        waybills = checkpointed(parse_waybills(batch))
        incoming = WAYBILL_REGISTER.conform(
            waybills.filter(ACCEPTED).selectExpr("*", "1 AS delivery_cnt")
        )
        incoming_keys = incoming.select("waybill_num").distinct()
        merged = (
            run.read(WAYBILL_REGISTER, matching=incoming_keys)
            .union(incoming)
            .groupBy("waybill_num")
            .agg(
                *exprs(
                    f"max(struct({record_cols})) AS latest",
                    "sum(delivery_cnt) AS delivery_cnt",
                )
            )
            .select("waybill_num", "latest.*", "delivery_cnt")
        )
        run_concurrently(
            run.spark,
            partial(run.upsert, WAYBILL_REGISTER, merged),
            partial(run.append, LIVE_REJECTED_WAYBILLS, waybills.filter(REJECTED)),
        )

    return sink.start("waybill_register", files, upsert_batch)
