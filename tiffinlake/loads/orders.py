"""Load daily dumps of the mutable order table and append new status log events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from tiffinlake.operators.events import (
    EVENT_KEY,
    is_complete_event,
    deduplicate_logged_events,
)
from tiffinlake.operators.quality import validate_order_dump
from tiffinlake.sources.layout import INCOMPLETE_EVENTS, ORDER_EVENTS, ORDER_SNAPSHOTS
from tiffinlake.sources.warehouse import Warehouse

CURRENT_ORDERS_TABLE = "orders_current"


def load_order_dump(
    warehouse: Warehouse, dump: DataFrame, snapshot_date: date
) -> DataFrame:
    """Write a dump to its snapshot partition, upsert it into the current orders table, and return that table.

    Each current order tracks the snapshot dates on which it was first seen, last changed and last seen.
    Orders missing from a dump are left unchanged, and an older dump never overwrites a newer one.
    """
    validate_order_dump(dump)
    dump_date = lit(snapshot_date)
    partitions = {snapshot_date.isoformat()}
    snapshots = warehouse.table(ORDER_SNAPSHOTS)
    snapshots.replace_partitions(
        dump.withColumn("source_snapshot_date", dump_date), partitions
    )

    payload = struct(*(column for column in dump.columns if column != "order_id"))
    date_cols = (
        "first_snapshot_date",
        "last_changed_snapshot_date",
        "source_snapshot_date",
    )
    current_table = warehouse.table(CURRENT_ORDERS_TABLE)
    existing = current_table.read(
        like=dump.withColumns(dict.fromkeys(date_cols, dump_date))
    )
    incoming = snapshots.read(partitions).select("order_id", payload.alias("arriving"))
    joined = existing.select("order_id", payload.alias("stored"), *date_cols).join(
        incoming, "order_id", "full"
    )

    seen_date = when(col("arriving").isNotNull(), dump_date)
    is_latest = seen_date >= coalesce("source_snapshot_date", dump_date)
    is_changed = is_latest & ~col("arriving").eqNullSafe(col("stored"))
    merged = joined.select(
        "order_id",
        when(is_changed, col("arriving")).otherwise(col("stored")).alias("values"),
        least("first_snapshot_date", seen_date).alias("first_snapshot_date"),
        when(is_changed, dump_date)
        .otherwise(col("last_changed_snapshot_date"))
        .alias("last_changed_snapshot_date"),
        greatest("source_snapshot_date", seen_date).alias("source_snapshot_date"),
    )
    return current_table.replace(
        merged.select("order_id", "values.*", *date_cols)
    ).read()


def append_events(warehouse: Warehouse, log: DataFrame) -> None:
    """Append the events in `log` that are not already stored, and quarantine incomplete rows.

    Duplicates of an event share its timestamp, so only the date partitions of the incoming events are scanned,
    however late they arrive.
    """
    table = warehouse.table(ORDER_EVENTS)
    events = deduplicate_logged_events(log)
    if table.exists():
        existing_keys = table.read(table.partitions_of(log)).select(*EVENT_KEY)
        events = events.join(existing_keys, list(EVENT_KEY), "anti").select(
            *events.columns
        )
    table.append(events)
    warehouse.table(INCOMPLETE_EVENTS).append(log.filter(~is_complete_event()))
