"""Incrementally update the vendor dimension as vendor sheet files arrive.

A sync can span several files, with no marker for the last one. Applying a partial sync would deactivate the
vendors in its remaining files, so the latest sync stays pending until a later one begins or
`apply_pending_sync` is called to declare it complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tiffinlake.loads.vendors import ensure_dimension, merge_syncs
from tiffinlake.operators.vendors import clean_vendors
from tiffinlake.sources.layout import REJECTED_VENDOR_ROWS
from tiffinlake.sources.warehouse import Warehouse
from tiffinlake.streaming.runner import start_stream

PENDING_SYNC = "vendor_sync_pending"


def start_vendor_history(
    warehouse: Warehouse,
    vendor_sheet_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges each batch's complete syncs into the vendor dimension.

    Rows without a vendor ID are quarantined. A sync with no vendor IDs is therefore rejected entirely instead
    of deactivating every vendor.
    """

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        has_vendor_id = col("vendor_id").isNotNull()
        sync_micros = unix_micros("ingested_at")
        pending_table = batch_warehouse.table(PENDING_SYNC)
        unapplied_df = pending_table.read(like=batch_df).unionByName(
            batch_df.filter(has_vendor_id)
        )
        earliest_sync, latest_sync = unapplied_df.select(
            F.min(sync_micros), F.max(sync_micros)
        ).first()
        if earliest_sync != latest_sync:
            merge_syncs(batch_warehouse, unapplied_df.filter(sync_micros < latest_sync))
        else:
            ensure_dimension(batch_warehouse, unapplied_df.limit(0))
        pending_table.replace(unapplied_df.filter(sync_micros == lit(latest_sync)))
        batch_warehouse.table(REJECTED_VENDOR_ROWS).append(
            batch_df.filter(~has_vendor_id)
        )

    return start_stream(
        "vendor_history",
        clean_vendors(vendor_sheet_df),
        warehouse,
        process_batch,
        trigger_interval,
    )


def apply_pending_sync(warehouse: Warehouse) -> None:
    """Apply the latest sync. Call only after the stream has stopped and all of the sync's files have arrived."""
    pending_df = warehouse.read(PENDING_SYNC)
    if not pending_df.isEmpty():
        merge_syncs(warehouse, pending_df)
