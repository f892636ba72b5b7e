"""The order status event fact table, built from the status log, the order dump, or both."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bool_and, col, lit, struct, when

from tiffinlake.functions.keys import hash_key, format_key_timestamp
from tiffinlake.functions.time import HOUR, MINUTE, elapsed, time_bucket_start
from tiffinlake.operators.ordering import with_sequence_metrics

# The standard order statuses, in lifecycle order. The log may contain others.
LIFECYCLE_STATUSES = (
    "PLACED",
    "ACCEPTED",
    "COOKING",
    "ARRIVED_AT_VENDOR",
    "READY",
    "PICKED_UP",
    "DELIVERED",
    "CANCELLED",
)

# Maps each status that has a timestamp in the order dump to its column.
ALL_MILESTONES = {
    "PLACED": "created_at",
    "ACCEPTED": "accepted_at",
    "ARRIVED_AT_VENDOR": "arrived_at_vendor_at",
    "PICKED_UP": "picked_up_at",
    "DELIVERED": "delivered_at",
    "CANCELLED": "cancelled_at",
}
CORE_MILESTONES = {
    status: ALL_MILESTONES[status] for status in ("PLACED", "DELIVERED", "CANCELLED")
}

EVENT_KEY = ("order_id", "status", "status_ts")


def is_complete_event() -> Column:
    """Return whether a log row has a non-null `order_id`, `status` and `status_ts`."""
    return (
        col("order_id").isNotNull()
        & col("status").isNotNull()
        & col("status_ts").isNotNull()
    )


def _to_event_fact(events: DataFrame, event_source: str) -> DataFrame:
    source = lit(event_source)
    return events.select(
        hash_key("order_id", "status", format_key_timestamp("status_ts"), source).alias(
            "event_id"
        ),
        *EVENT_KEY,
        source.alias("event_source"),
        "ingested_at",
        "source_file",
    )


def deduplicate_logged_events(status_log: DataFrame) -> DataFrame:
    """Deduplicate the status log's complete events, keeping the lineage of the earliest ingested record."""
    earliest_lineage = F.min(struct("ingested_at", "source_file")).alias("first_copy")
    events = (
        status_log.filter(is_complete_event()).groupBy(*EVENT_KEY).agg(earliest_lineage)
    )
    return _to_event_fact(events.select(*EVENT_KEY, "first_copy.*"), "audit_log")


def derive_milestone_events(
    orders: DataFrame, milestones: Mapping[str, str] = CORE_MILESTONES
) -> DataFrame:
    """Unpivot orders into one event per non-null milestone timestamp. `milestones` maps each status to its column."""
    timestamp_columns = [
        col(column).alias(status) for status, column in milestones.items()
    ]
    events = (
        orders.unpivot("order_id", timestamp_columns, "status", "status_ts")
        .filter(col("status_ts").isNotNull())
        .withColumns(
            {
                "ingested_at": lit(None).cast("timestamp"),
                "source_file": lit(None).cast("string"),
            }
        )
    )
    return _to_event_fact(events, "derived_from_orders")


def combine_events(
    logged_events: DataFrame,
    orders: DataFrame,
    milestones: Mapping[str, str] = ALL_MILESTONES,
) -> DataFrame:
    """Union the logged events with derived events for any order and status missing from the log."""
    return logged_events.unionByName(
        derive_milestone_events(orders, milestones).join(
            logged_events, ["order_id", "status"], "anti"
        )
    )


def time_column(status: str) -> str:
    """Return the timestamp column name that `get_first_status_times` uses for a status, such as `picked_up_ts`."""
    return f"{status.lower()}_ts"


def get_first_status_times(events: DataFrame, statuses: Iterable[str]) -> DataFrame:
    """Return one row per order that has any of the statuses, with the earliest timestamp of each."""
    statuses = list(statuses)
    first_timestamps = [
        F.min(when(col("status") == status, col("status_ts"))).alias(
            time_column(status)
        )
        for status in statuses
    ]
    return (
        events.filter(is_complete_event() & col("status").isin(statuses))
        .groupBy("order_id")
        .agg(*first_timestamps)
    )


def _event_sort_key() -> Column:
    """Return a key that sorts an order's events by timestamp, then lifecycle position, with unknown statuses last."""
    position = array_position(lit(list(LIFECYCLE_STATUSES)), col("status"))
    return struct(
        "status_ts",
        when(position > 0, position)
        .otherwise(len(LIFECYCLE_STATUSES) + 1)
        .alias("step"),
        "status",
    )


def compute_status_durations(events: DataFrame) -> DataFrame:
    """Number each order's events and compute the minutes from each status to the next."""
    timeline = events.select("order_id", _event_sort_key().alias("event"))
    sequenced_events = with_sequence_metrics(
        timeline,
        ["order_id"],
        "event",
        slice_by=time_bucket_start("event.status_ts", HOUR),
    )
    return sequenced_events.select(
        "order_id",
        (col("preceding") + 1).cast("int").alias("event_number"),
        "event.status",
        "event.status_ts",
        col("following.status").alias("next_status"),
        elapsed("event.status_ts", "following.status_ts", MINUTE).alias(
            "minutes_in_status"
        ),
    )


def compute_order_states(events: DataFrame) -> DataFrame:
    """Compute each order's latest lifecycle status, its first event time, and whether it is still open."""
    partial_states = events.filter(
        is_complete_event() & col("status").isin(*LIFECYCLE_STATUSES)
    ).select(
        "order_id",
        col("status").alias("status_current"),
        "status_ts",
        col("status_ts").alias("first_event_ts"),
        (~col("status").isin("DELIVERED", "CANCELLED")).alias("is_open"),
    )
    return merge_order_states(partial_states)


def merge_order_states(states: DataFrame) -> DataFrame:
    """Merge partial states from different events into one row per order. The result is independent of row order."""
    latest_event = F.max(_event_sort_key())
    return (
        states.withColumnRenamed("status_current", "status")
        .groupBy("order_id")
        .agg(
            latest_event.status.alias("status_current"),
            latest_event.status_ts.alias("status_ts"),
            F.min("first_event_ts").alias("first_event_ts"),
            bool_and("is_open").alias("is_open"),
        )
    )
