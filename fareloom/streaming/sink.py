"""Streaming sink that commits each micro-batch to the warehouse exactly once."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareloom.scratch import is_local
from fareloom.warehouse.store import Run, Table, Warehouse

log = logging.getLogger(__name__)

ApplyBatch = Callable[[Run, DataFrame], None]

# Late rows are never dropped, so use RocksDB to let streaming state grow beyond the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily fill in unset state store settings while a new query copies the session conf."""
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _STREAM_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class WarehouseSink:
    """Starts streaming queries that commit their micro-batches to ``warehouse``.

    A warehouse supports one writer at a time, so concurrent queries each need their own.
    ``trigger`` holds the arguments for ``DataStreamWriter.trigger``. By default a query processes
    the available data and stops; ``{"processingTime": "1 minute"}`` keeps it running.
    """

    def __init__(self, warehouse: Warehouse, trigger: Mapping[str, Any] | None = None):
        self.warehouse = warehouse
        self.trigger = trigger or {"availableNow": True}

    def start(
        self,
        name: str,
        stream: DataFrame,
        apply_batch: ApplyBatch,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the query ``name``, with its checkpoint under the warehouse root."""
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/_streams/{name}")
            .foreachBatch(
                lambda batch, batch_id: self.publish(name, batch_id, batch, apply_batch)
            )
            .trigger(**self.trigger)
        )
        with _apply_state_settings(stream.sparkSession):
            return writer.start()

    def append(self, table: Table, stream: DataFrame) -> StreamingQuery:
        """Append the rows of ``stream`` to ``table``."""
        return self.start(
            table.name, stream, lambda run, batch: run.append(table, batch)
        )

    def upsert(self, table: Table, stream: DataFrame) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation into ``table``."""
        return self.start(
            table.name, stream, lambda run, batch: run.upsert(table, batch), "update"
        )

    def publish(
        self, name: str, batch_id: int, batch: DataFrame, apply_batch: ApplyBatch
    ) -> None:
        """Apply a micro-batch and record its ID in a single warehouse run.

        Spark replays a batch if the query stopped before marking it complete. The recorded ID
        identifies batches that are already committed, making the write idempotent.
        """
        with self.warehouse.run() as run:
            if batch_id <= run.stream_batches.get(name, -1):
                log.info("batch %d of %s is already published", batch_id, name)
                # The batch must still be evaluated to update the state store.
                batch.write.format("noop").mode("append").save()
                return
            apply_batch(run, batch)
            run.stream_batches[name] = batch_id
