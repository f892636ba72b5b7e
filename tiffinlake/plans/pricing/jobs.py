"""Jobs for hourly demand and supply per neighborhood, and surge pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffinlake.models import surge_fees
from tiffinlake.operators import pricing, zones
from tiffinlake.plans.star import StarSchema
from tiffinlake.sources.warehouse import Warehouse


def pricing_signals_hourly(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a surge signal per neighborhood and hour, comparing local demand with platform-wide driver supply."""
    star = StarSchema(spark, source)
    signals = pricing.compute_surge_signals(
        pricing.compute_hourly_demand(star.fulfillment),
        pricing.compute_platform_supply(star.availability),
    )
    return Warehouse(spark, output).publish("pricing_signals_hourly", signals)


def _compute_area_supply(star: StarSchema) -> DataFrame:
    return zones.compute_area_supply(
        star.pings, zones.collect_area_centres(star.feed("geo_areas"))
    )


def _with_area_name(star: StarSchema, df: DataFrame) -> DataFrame:
    leading_columns = ["hour_ts", "geo_area_id", "neighborhood_canonical"]
    joined = df.join(star.feed("geo_areas"), "geo_area_id")
    return joined.select(
        *leading_columns,
        *(column for column in df.columns if column not in leading_columns),
    )


def neighborhood_supply_hourly(spark: SparkSession, source: str) -> DataFrame:
    """Count active drivers per area and hour, assigning each driver to the area with most of their pings."""
    star = StarSchema(spark, source)
    return _with_area_name(star, _compute_area_supply(star))


def local_pricing_signals(spark: SparkSession, source: str) -> DataFrame:
    """Compute surge signals by comparing each curated area's demand with the driver supply in that area."""
    star = StarSchema(spark, source)
    demand = pricing.compute_hourly_demand(
        star.with_vendor_area(star.fulfillment, "geo_area_id"), area="geo_area_id"
    )
    return pricing.compute_surge_signals(demand, _compute_area_supply(star))


def surge_fee_recommendation(
    spark: SparkSession, source: str, *, max_increase: float = 1.0
) -> DataFrame:
    """Recommend the delivery fee increase that would cover the cost of the driver shortfall, per area and hour."""
    star = StarSchema(spark, source)
    rates = surge_fees.compute_baseline_rates(
        star.with_vendor_area(star.orders, "geo_area_id"), star.feed("driver_payouts")
    )
    fees = surge_fees.recommend_fees(
        local_pricing_signals(spark, source), rates, max_increase=max_increase
    )
    return _with_area_name(star, fees)
