"""Jobs that build the vendor dimension and area mappings, and clean manually entered vendor sheet values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffinlake.operators import areas, vendors
from tiffinlake.operators.quality import validate_vendor_dimension
from tiffinlake.plans.star import StarSchema
from tiffinlake.session import checkpoint
from tiffinlake.sources.feeds import read_feed
from tiffinlake.sources.warehouse import Warehouse


def vendor_clean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish every vendor sheet row with its commission as a fraction and its neighborhood normalized."""
    clean_vendors = StarSchema(spark, source).clean_vendors
    return Warehouse(spark, output).publish(
        "vendor_clean", clean_vendors.drop("go_live_date")
    )


def vendor_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish vendor inserts, updates and deletes between consecutive syncs of the sheet."""
    changes = StarSchema(spark, source).vendor_changes
    return Warehouse(spark, output).publish(
        "vendor_changes", changes.drop("go_live_date")
    )


def vendor_dimension(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild, validate and publish the SCD Type 2 vendor dimension, preserving history across edits and deletions."""
    dimension = checkpoint(StarSchema(spark, source).vendors)
    validate_vendor_dimension(dimension)
    return Warehouse(spark, output).publish("vendor_dimension", dimension)


def order_vendor_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Join each order to the vendor version that was valid when the order was placed."""
    star = StarSchema(spark, source)
    orders = star.orders.select("order_id", "vendor_id", "created_at")
    attributes = (
        "is_active",
        "vendor_name",
        "cuisine_type",
        "commission_rate_decimal",
        "neighborhood_canonical",
    )
    return vendors.join_vendors_as_of(orders, star.vendors, "created_at", *attributes)


def vendor_suspect_deletions(spark: SparkSession, source: str) -> DataFrame:
    """Find vendors likely deleted from the sheet by accident, with the order value that earned no commission."""
    star = StarSchema(spark, source)
    return vendors.find_suspect_deletions(star.orders, star.vendors)


def vendor_geo_areas(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the spelling-to-area lookup table and use it to map each vendor's neighborhood to a curated area."""
    star = StarSchema(spark, source)
    spelling_mapping = Warehouse(spark, output).publish(
        "area_spellings", areas.build_spelling_mapping(star.feed("geo_areas"))
    )
    return areas.vendor_areas(star.vendors, spelling_mapping)


def vendor_commission_words(spark: SparkSession, source: str) -> DataFrame:
    """Parse each sheet row's commission, including rates written as words, and flag unparseable values."""
    return vendors.recover_commissions(read_feed(spark, source, "vendor_sheet"))


def neighborhood_spelling_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster similar spellings of vendor and driver neighborhoods as candidates for the curated area list."""
    vendor_neighborhoods = read_feed(spark, source, "vendor_sheet").select(
        "neighborhood"
    )
    driver_neighborhoods = read_feed(spark, source, "app_drivers").select("home_area")
    return areas.cluster_spellings(vendor_neighborhoods.union(driver_neighborhoods))
