"""Jobs for customer activation, retention and value, and cuisine demand trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffinlake.operators import customers
from tiffinlake.plans.star import AS_OF, StarSchema
from tiffinlake.sources.warehouse import Warehouse


def customer_dimension(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the customer dimension with sign-up, first order and acquisition channel."""
    return Warehouse(spark, output).publish(
        "customer_dimension", StarSchema(spark, source).customers
    )


def month1_retention(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the share of new customers who order again the next month, per acquisition channel and cohort."""
    star = StarSchema(spark, source)
    return customers.compute_next_month_retention(star.customers, star.orders, as_of)


def time_to_first_order(spark: SparkSession, source: str) -> DataFrame:
    """Compute time to first order and the number of users who never ordered, per sign-up month."""
    return customers.compute_time_to_first_order(StarSchema(spark, source).customers)


def top_customers(spark: SparkSession, source: str, *, percent: float = 1) -> DataFrame:
    """Return the highest-value customers and their usual delivery area, for targeting loyalty perks."""
    star = StarSchema(spark, source)
    return customers.find_top_customers(
        star.orders, star.feed("app_customers"), star.feed("geo_areas"), percent
    )


def cuisine_trends(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count orders per cuisine over the last three complete months and flag declining demand."""
    star = StarSchema(spark, source)
    return customers.compute_cuisine_demand_trends(star.orders, star.vendors, as_of)
