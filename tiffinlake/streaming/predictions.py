"""Streaming late-delivery predictions for newly placed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tiffinlake.models.delivery_time import DeliveryTimeModel
from tiffinlake.sources.layout import LIVE_DELIVERY_WARNINGS
from tiffinlake.sources.warehouse import Warehouse
from tiffinlake.streaming.runner import materialize_batch, start_stream

# Columns known when an order is placed. Outcome columns are excluded from the stream to prevent target leakage.
_ORDER_PLACEMENT_COLUMNS = (
    "order_id",
    "vendor_id",
    "created_at",
    "promised_eta_minutes",
    "dropoff_geo_area_id",
    "order_details",
)


def start_late_delivery_warnings(
    warehouse: Warehouse,
    orders_df: DataFrame,
    model: DeliveryTimeModel,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that scores each order once, on first arrival, and flags those predicted to miss the promised ETA."""

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        warnings_table = batch_warehouse.table(LIVE_DELIVERY_WARNINGS)
        incoming_df = materialize_batch(batch_warehouse, batch_df)
        scored_ids_df = warnings_table.read(
            warnings_table.partitions_of(incoming_df), like=incoming_df
        ).select("order_id")
        unscored_df = (
            incoming_df.join(scored_ids_df, "order_id", "anti")
            .groupBy("order_id")
            .agg(F.min(struct("*")).alias("row"))
        )
        overrun = col("predicted_minutes") - col("promised_eta_minutes")
        warning_columns = {
            "expected_overrun_minutes": overrun,
            "is_warning": coalesce(overrun > 0, lit(False)),
        }
        predictions_df = model.predict(unscored_df.select("row.*")).drop(
            "dropoff_geo_area_id", "order_details"
        )
        warnings_table.append(predictions_df.withColumns(warning_columns))

    return start_stream(
        LIVE_DELIVERY_WARNINGS.name,
        orders_df.select(*_ORDER_PLACEMENT_COLUMNS),
        warehouse,
        process_batch,
        trigger_interval,
    )
