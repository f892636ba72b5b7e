"""Data quality checks and profiling for the source feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tiffinlake.operators import baskets, quality
from tiffinlake.plans.star import StarSchema
from tiffinlake.sources.feeds import CORE_FEEDS, validate_feed_schema, read_feed
from tiffinlake.sources.warehouse import Warehouse


def source_quality_checks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the schemas of the five core feeds and publish the number of rows that violate each quality rule."""
    for feed in CORE_FEEDS:
        validate_feed_schema(spark, source, feed)
    star = StarSchema(spark, source)
    check_results = [
        quality.run_ping_checks(star.feed("gps_pings")),
        quality.run_order_checks(star.orders, star.feed("vendor_sheet")),
        quality.run_event_checks(star.feed("order_status_audit"), star.orders),
        quality.run_settlement_checks(star.clean_settlements),
        quality.run_vendor_checks(star.clean_vendors),
    ]
    return Warehouse(spark, output).publish(
        "source_quality_checks", reduce(DataFrame.unionByName, check_results)
    )


def order_audit_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Compare the order dump's timestamps with the status log to determine which are reliable."""
    star = StarSchema(spark, source)
    return quality.compare_milestone_times(star.orders, star.events)


def order_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile nulls and approximate distinct counts per order dump column, as an initial check on a new load."""
    return quality.profile_columns(read_feed(spark, source, "app_orders"))


def order_details_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report schema drift in the order JSON: every observed field and type, and when it was first and last seen."""
    return baskets.profile_json_fields(read_feed(spark, source, "app_orders"))


def order_items_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each order's subtotal with its line items to detect item discounts that were never applied."""
    return baskets.reconcile_baskets(read_feed(spark, source, "app_orders"))
