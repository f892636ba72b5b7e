"""Jobs for delivery time, preparation time, driver wait and food waste metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffinlake.functions.time import week_start
from tiffinlake.operators import fulfillment, traffic
from tiffinlake.operators.zones import collect_area_centres
from tiffinlake.operators.tracks import TRACK_SLICE_DURATION
from tiffinlake.plans.star import StarSchema
from tiffinlake.sources.feeds import has_feed
from tiffinlake.sources.warehouse import Warehouse


def order_fulfillment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish delivery time, lateness and cancellation timing per order, with the vendor's neighborhood and cuisine.

    Falls back to the order timestamps when the source has no status log.
    """
    star = StarSchema(spark, source)
    events = star.events if has_feed(spark, source, "order_status_audit") else None
    mart = fulfillment.build_fulfillment_mart(star.orders, events, star.vendors)
    return Warehouse(spark, output).publish("order_fulfillment", mart)


def order_stage_times(spark: SparkSession, source: str) -> DataFrame:
    """Derive preparation time, driver wait and post-preparation cancellation per order from the status log."""
    star = StarSchema(spark, source)
    return fulfillment.with_stage_times(
        star.orders.select("order_id", "vendor_id"), star.events
    )


def late_rate_by_neighborhood(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of deliveries that take over 45 minutes, per vendor neighborhood."""
    return fulfillment.compute_late_rates(
        StarSchema(spark, source).fulfillment, by=["neighborhood_canonical"]
    )


def late_delivery_causes(spark: SparkSession, source: str) -> DataFrame:
    """Break down delivery delays by stage (dispatch, pickup, transit) for each curated area.

    Orders from vendors with no curated area are grouped into a single row with a null area.
    """
    star = StarSchema(spark, source)
    orders = star.with_vendor_area(star.orders, "geo_area_id")
    causes = fulfillment.compute_lateness_by_stage(
        orders, star.events, by=["geo_area_id"]
    )
    return (
        star.feed("geo_areas")
        .select("geo_area_id", "neighborhood_canonical")
        .join(causes, "geo_area_id", "right")
    )


def delivery_promise_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Compute how often and by how much deliveries miss the promised ETA, per vendor and week."""
    star = StarSchema(spark, source)
    week = week_start("placed_ts").alias("week_start_date")
    return fulfillment.compute_eta_accuracy(
        star.orders, star.events, by=["vendor_id", week]
    )


def area_traffic_hourly(
    spark: SparkSession, source: str, *, max_seconds: float = 120, max_kmh: float = 120
) -> DataFrame:
    """Compare driver speed during deliveries with the area's baseline speed, per area and hour."""
    star = StarSchema(spark, source)
    segments = traffic.build_delivery_segments(
        star.orders, star.tracks(TRACK_SLICE_DURATION)
    )
    return traffic.compute_hourly_traffic(
        segments, collect_area_centres(star.feed("geo_areas")), max_seconds, max_kmh
    )


def delivery_time_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate delivery time percentiles per neighborhood and month."""
    return fulfillment.compute_cycle_percentiles(StarSchema(spark, source).fulfillment)


def kitchen_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly mean preparation time, mean driver wait and post-preparation cancellation rate."""
    week = week_start("created_at").alias("week_start_date")
    return fulfillment.compute_stage_metrics(
        StarSchema(spark, source).staged_orders, by=[week]
    )


def prepared_food_waste(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count and value of orders cancelled after preparation, per vendor."""
    return fulfillment.compute_food_waste(
        StarSchema(spark, source).staged_orders, by=["vendor_id"]
    )


def vendor_wait_ranking(
    spark: SparkSession, source: str, *, top: int = 10
) -> DataFrame:
    """Return the `top` vendors with the longest driver wait at pickup."""
    star = StarSchema(spark, source)
    return fulfillment.rank_vendors_by_wait(star.staged_orders, star.vendors, top)
