"""Streaming queries for order status events, current order state, and settlements.

These tables must accept arbitrarily late data, which rules out a watermark. State is therefore kept in the
tables themselves, where it can grow without bound, rather than in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffinlake.loads.orders import append_events
from tiffinlake.loads.settlements import post_settlement_files
from tiffinlake.loads.upsert import upsert
from tiffinlake.operators.events import merge_order_states, compute_order_states
from tiffinlake.sources.layout import (
    LIVE_ORDER_SETTLEMENTS,
    LIVE_ORDER_STATE,
    ORDER_EVENTS,
)
from tiffinlake.sources.warehouse import Warehouse
from tiffinlake.streaming.runner import materialize_batch, start_stream


def start_order_events(
    warehouse: Warehouse, status_log_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends deduplicated status events and quarantines incomplete rows."""
    return start_stream(
        ORDER_EVENTS.name, status_log_df, warehouse, append_events, trigger_interval
    )


def start_order_state(
    warehouse: Warehouse, status_log_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts order state by event time, so a late event never overwrites a newer one."""

    def merge_states(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return merge_order_states(existing_df.unionByName(updates_df))

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        upsert(
            batch_warehouse.table(LIVE_ORDER_STATE),
            materialize_batch(batch_warehouse, compute_order_states(batch_df)),
            merge_states,
        )

    return start_stream(
        LIVE_ORDER_STATE.name, status_log_df, warehouse, process_batch, trigger_interval
    )


def start_order_settlements(
    warehouse: Warehouse,
    raw_lines_df: DataFrame,
    orders_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that posts new settlement lines to their orders in the static order fact table.

    All lines of a file must arrive in the same batch, because identical lines are counted per file. Unmatched
    lines go to a backlog, which `loads.settlements.post_backlog_matches` reprocesses after a new orders dump.
    """

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        post_settlement_files(
            batch_warehouse, materialize_batch(batch_warehouse, batch_df), orders_df
        )

    return start_stream(
        LIVE_ORDER_SETTLEMENTS.name,
        raw_lines_df,
        warehouse,
        process_batch,
        trigger_interval,
    )
