"""Build the order fact table and the metrics that depend only on it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date

from tiffinlake.functions.measures import (
    MONEY_TYPE,
    sum_money,
    null_to_zero,
    safe_divide,
)
from tiffinlake.functions.time import MINUTE, elapsed, month_start

# A delivery that takes longer than this is late.
LATE_THRESHOLD_MINUTES = 45

ORDER_ID_COLUMNS = ("order_id", "customer_id", "vendor_id", "driver_id")
ORDER_HEADER_COLUMNS = (
    *ORDER_ID_COLUMNS,
    "created_at",
    "delivered_at",
    "cancelled_at",
    "status_current",
    "order_value_app",
    "delivery_fee",
    "small_order_surcharge",
    "discount_amount",
)


def order_headers(orders: DataFrame) -> DataFrame:
    """Rename order dump columns to match the order fact schema. This is a no-op on the fact table itself."""
    return orders.withColumnsRenamed(
        {"status": "status_current", "subtotal_amount": "order_value_app"}
    )


def build_order_fact(orders: DataFrame, dumped_at: datetime) -> DataFrame:
    """Build one fact row per order in a dump. Outcome flags come from timestamps, not status, and can both be true."""
    return order_headers(orders).select(
        *ORDER_HEADER_COLUMNS,
        "promised_eta_minutes",
        col("cancelled_at").isNotNull().alias("is_cancelled"),
        col("delivered_at").isNotNull().alias("is_delivered"),
        lit(dumped_at).alias("ingested_at"),
        to_date(lit(dumped_at)).alias("source_snapshot_date"),
    )


def app_total() -> Column:
    """Return the total the app charged for an order. Null fees and discounts count as 0; a null order value gives null."""
    adjustments = (
        null_to_zero("delivery_fee")
        + null_to_zero("small_order_surcharge")
        - null_to_zero("discount_amount")
    )
    return (col("order_value_app") + adjustments).try_cast(MONEY_TYPE)


def compute_order_metrics(
    order_fact: DataFrame,
    group_by: Sequence[Column | str] = (),
    late_minutes: float = LATE_THRESHOLD_MINUTES,
) -> DataFrame:
    """Compute order counts, gross app revenue and the late delivery rate."""
    totals = order_fact.groupBy(*group_by).agg(
        count("*").alias("total_orders"),
        sum_money(app_total()).alias("gross_app_revenue"),
        count("delivered_at").alias("delivered_orders"),
        count_if(elapsed("created_at", "delivered_at", MINUTE) > late_minutes).alias(
            "late_orders"
        ),
    )
    return _with_late_rate(totals)


def _with_late_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "late_delivery_rate", safe_divide("late_orders", "delivered_orders")
    )


def compute_order_metrics_by_period(
    order_fact: DataFrame, late_minutes: float = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Compute order metrics at the DAY, MONTH and ALL levels. Daily totals are rolled up, so orders are read once."""
    daily = compute_order_metrics(
        order_fact, [to_date("created_at").alias("period_start")], late_minutes
    )
    rollup_exprs = [
        null_to_zero(F.sum("total_orders")).alias("total_orders"),
        sum_money("gross_app_revenue").alias("gross_app_revenue"),
        null_to_zero(F.sum("delivered_orders")).alias("delivered_orders"),
        null_to_zero(F.sum("late_orders")).alias("late_orders"),
    ]
    monthly = daily.groupBy(month_start("period_start").alias("period_start")).agg(
        *rollup_exprs
    )
    overall = daily.agg(lit(None).cast("date").alias("period_start"), *rollup_exprs)

    def with_period_level(level: str, totals: DataFrame) -> DataFrame:
        return _with_late_rate(totals).select(lit(level).alias("period_level"), "*")

    return (
        with_period_level("DAY", daily)
        .unionByName(with_period_level("MONTH", monthly))
        .unionByName(with_period_level("ALL", overall))
    )
