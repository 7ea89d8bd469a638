"""Streaming jobs over orders: the SCD2 client dimension and windowed demand."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareloom.concurrency import run_concurrently
from fareloom.days import Days
from fareloom.functions.columns import exprs
from fareloom.functions.money import money_sum
from fareloom.functions.text import trim_string_columns
from fareloom.scratch import checkpointed
from fareloom.streaming.sink import WarehouseSink
from fareloom.warehouse.dimensions import CLIENT_DIMENSION
from fareloom.warehouse.store import Run, Table
from fareloom.warehouse.tables import DIM_CLIENTS

# Each version is keyed by the order that created it.
LIVE_CLIENTS = Table(
    "live_dim_clients",
    f"{DIM_CLIENTS.schema}, ride_id BIGINT",
    key=("phone_num", "ride_id"),
)
# No-op changes are stored too: a late-arriving earlier order can turn one into a new version.
CARD_USES = Table(
    "live_card_uses",
    """phone_num STRING, start_dt TIMESTAMP_NTZ, card_num STRING, deleted_flag STRING,
    ride_id BIGINT""",
    day="start_dt",
)
DEMAND_WINDOWS = Table(
    "live_demand_windows",
    "point_from STRING, window_start TIMESTAMP_NTZ, order_cnt BIGINT, fare_amt DECIMAL(18, 2)",
    key=("point_from", "window_start"),
)


def version_clients(sink: WarehouseSink, orders: DataFrame) -> StreamingQuery:
    """Maintain ``LIVE_CLIENTS`` as the client dimension over all orders received so far.

    Each micro-batch reads the versions for its phone numbers and the orders from its earliest date
    onward. It upserts only the affected versions and deletes those that become obsolete.
    """

    def merge_batch(run: Run, batch: DataFrame) -> None:
        min_date = batch.selectExpr("to_date(min(start_dt))").first()[0]
        card_history = run.read(CARD_USES, Days(first=min_date or date.max))
        existing = checkpointed(
            run.read(LIVE_CLIENTS, matching=batch.select("phone_num").distinct())
        )
        _, outdated, rebuilt = CLIENT_DIMENSION.versioning.splice(
            existing, card_history, batch
        )
        changes = rebuilt.join(
            outdated.select(*LIVE_CLIENTS.key), list(LIVE_CLIENTS.key), "full"
        )
        run_concurrently(
            run.spark,
            partial(run.upsert, LIVE_CLIENTS, changes, keep="start_dt IS NOT NULL"),
            partial(run.append, CARD_USES, batch),
        )

    return sink.start(
        "client_versions",
        CLIENT_DIMENSION.conform(trim_string_columns(orders)),
        merge_batch,
    )


def watch_demand(
    sink: WarehouseSink, orders: DataFrame, least_orders: int = 2
) -> StreamingQuery:
    """Aggregate orders and fares by pickup address in one-hour windows sliding every 30 minutes."""
    windows = (
        trim_string_columns(orders)
        .filter("dt IS NOT NULL AND point_from != ''")
        .groupBy("point_from", F.window("dt", "60 minutes", "30 minutes"))
        .agg(*exprs("count(*) AS order_cnt", f"{money_sum('price')} AS fare_amt"))
        .filter(f"order_cnt >= {least_orders}")
        .selectExpr(
            "point_from", "window.start AS window_start", "order_cnt", "fare_amt"
        )
    )
    return sink.upsert(DEMAND_WINDOWS, windows)
