"""Run streaming queries that write micro-batches to warehouse tables with exactly-once semantics."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffinlake.session import checkpoint, is_local, set_defaults
from tiffinlake.sources.warehouse import Warehouse, empty_dataframe

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

STREAMING_DEFAULTS = {
    # Use RocksDB because two days of ping state do not fit in executor heap memory.
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits on the watermark, so state eviction can be deferred to the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_LOG = logging.getLogger(__name__)
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _streaming_defaults(spark: SparkSession, keeps_running: bool) -> Iterator[None]:
    """Apply streaming defaults temporarily. A query copies the session config at startup, so others need not inherit them."""
    # Changelog checkpointing makes commits cheap, but the changelog must be replayed on every start.
    defaults = {
        **STREAMING_DEFAULTS,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": str(
            keeps_running
        ),
    }
    if is_local(spark):
        # Each shuffle partition has its own state store, and the default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        applied_keys = set_defaults(spark, defaults)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Warehouse, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch of `stream_df` and checkpoints in the warehouse.

    Spark retries an interrupted batch. `process_batch` receives a batch-scoped warehouse, so a retry completes
    the missing writes without duplicating those already committed; see `Warehouse.for_batch`.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    with _streaming_defaults(
        warehouse.spark, keeps_running=trigger_interval is not None
    ):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(
                    warehouse.for_batch(f"{name}/{batch_id}"), batch_df
                )
            )
            .option("checkpointLocation", f"{warehouse.path}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )


def await_completion(query: StreamingQuery) -> None:
    """Wait for a self-terminating query, and warn if out-of-order files caused pings to fall behind the watermark."""
    query.awaitTermination()
    dropped_count = sum(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if dropped_count:
        _LOG.warning(
            "At least %d pings arrived behind the watermark and were set aside for reconciliation.",
            dropped_count,
        )


def materialize_batch(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Materialize a micro-batch so that it can be reused without recomputation.

    The result is bound to the warehouse's session, because a stateful query runs in a cloned session where
    adaptive query execution, and therefore skew handling, is disabled.
    """
    return empty_dataframe(warehouse.spark, batch_df.schema).union(checkpoint(batch_df))
