"""The customer dimension, and reports on activation, retention, lifetime value and cuisine demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    lit,
    lower,
    months_between,
    struct,
    when,
)

from tiffinlake.functions.measures import sum_money, safe_divide
from tiffinlake.functions.text import trim_to_null
from tiffinlake.functions.time import HOUR, elapsed, month_start
from tiffinlake.operators.joins import join_lookup
from tiffinlake.operators.ordering import (
    compute_exact_median,
    log_bucket,
    with_sequence_metrics,
)
from tiffinlake.operators.orders import app_total
from tiffinlake.operators.vendors import get_current_vendors
from tiffinlake.session import checkpoint


def build_customer_dimension(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per registered customer, with their first order time and normalized acquisition channel."""
    first_orders = orders.groupBy("customer_id").agg(
        F.min("created_at").alias("first_order_at")
    )
    return customers.join(first_orders, "customer_id", "left").select(
        "customer_id",
        "created_at",
        "first_order_at",
        lower(trim_to_null("acquisition_channel")).alias("acquisition_channel"),
        "acquisition_campaign",
        col("is_test_user").eqNullSafe(True).alias("is_test_user"),
    )


def compute_next_month_retention(
    customer_dim: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute the share of customers who reorder in the next calendar month, per channel and first-order month."""
    cohorts = customer_dim.filter(
        ~col("is_test_user") & col("first_order_at").isNotNull()
    ).withColumns(
        {
            "cohort_month": month_start("first_order_at"),
            "month": add_months(month_start("first_order_at"), 1),
        }
    )
    active_months = orders.groupBy(
        "customer_id", month_start("created_at").alias("month")
    ).count()
    return (
        cohorts.join(active_months, ["customer_id", "month"], "left")
        .groupBy("acquisition_channel", "cohort_month")
        .agg(
            count("*").alias("cohort_customers"),
            count("count").alias("retained_customers"),
        )
        .withColumns(
            {
                "retention_rate": safe_divide("retained_customers", "cohort_customers"),
                "is_complete": add_months("cohort_month", 2) <= lit(as_of),
            }
        )
    )


def compute_time_to_first_order(customer_dim: DataFrame) -> DataFrame:
    """Compute the never-ordered share and time to first order per sign-up month, clamping negative times to zero."""
    hours = elapsed("created_at", "first_order_at", HOUR)
    activation_times = checkpoint(
        customer_dim.filter(~col("is_test_user")).select(
            # Wrap the month in a struct so that the join to the medians is null-safe.
            struct(month_start("created_at").alias("signup_month")).alias("cohort"),
            col("first_order_at").isNull().alias("never_ordered"),
            when(hours < 0, 0.0).otherwise(hours).alias("hours"),
        )
    )
    never_ordered_count = count_if("never_ordered")
    totals = activation_times.groupBy("cohort").agg(
        count("*").alias("customers"),
        never_ordered_count.alias("never_ordered"),
        safe_divide(never_ordered_count, count("*")).alias("never_ordered_share"),
        avg("hours").alias("avg_hours_to_first_order"),
    )
    return totals.join(
        compute_exact_median(activation_times, "cohort", "hours"), "cohort", "left"
    ).select(
        "cohort.signup_month",
        *totals.columns[1:],
        col("median").alias("median_hours_to_first_order"),
    )


def find_top_customers(
    orders: DataFrame, customers: DataFrame, areas: DataFrame, top_percent: float = 1
) -> DataFrame:
    """Return the top `top_percent` percent of customers by delivered order value, with their most common drop-off area.

    All ties at the cutoff are included. Unregistered customers are also ranked.
    """
    test_users = customers.filter("is_test_user").select("customer_id")
    lifetime_values = checkpoint(
        orders.dropna(subset=["customer_id", "delivered_at"])
        .groupBy("customer_id", col("dropoff_geo_area_id").alias("area"))
        .agg(count("*").alias("orders"), sum_money(app_total()).alias("value"))
        .join(test_users, "customer_id", "anti")
        .groupBy("customer_id")
        .agg(
            sum_money("value").alias("lifetime_value"),
            F.sum("orders").alias("delivered_orders"),
            F.min(
                when(col("area").isNotNull(), struct(-col("orders"), "area"))
            ).area.alias("geo_area_id"),
        )
    )
    value_counts = (
        lifetime_values.groupBy("lifetime_value")
        .count()
        .withColumn("descending", -col("lifetime_value"))
    )
    value_bucket = log_bucket(col("descending"))
    top_value_ranks = (
        with_sequence_metrics(
            value_counts, [], "descending", slice_by=value_bucket, weight=col("count")
        )
        .filter(
            col("preceding") * 100
            < lifetime_values.select(count("*")).scalar() * top_percent
        )
        .select("lifetime_value", (col("preceding") + 1).alias("value_rank"))
    )
    top_customers = join_lookup(
        lifetime_values, top_value_ranks, ["lifetime_value"], "inner"
    )
    return top_customers.join(areas, "geo_area_id", "left").select(
        "customer_id",
        "value_rank",
        "lifetime_value",
        "delivered_orders",
        col("geo_area_id").alias("top_geo_area_id"),
        col("neighborhood_canonical").alias("top_neighborhood"),
    )


def compute_cuisine_demand_trends(
    orders: DataFrame, vendors: DataFrame, as_of: date
) -> DataFrame:
    """Count all orders per cuisine in each of the three full months before `as_of`, and fit a least-squares slope."""
    month_number = (
        months_between(month_start("created_at"), month_start(lit(as_of))) + 4
    )
    month_filters = {
        f"orders_month_{number}": month_number == number for number in (1, 2, 3)
    }
    period_start, period_end = (
        add_months(month_start(lit(as_of)), offset).cast("timestamp")
        for offset in (-3, 0)
    )
    slope = (col("orders_month_3") - col("orders_month_1")) / 2
    return (
        orders.filter(
            (col("created_at") >= period_start) & (col("created_at") < period_end)
        )
        .groupBy("vendor_id")
        .agg(
            *(
                count_if(is_in_month).alias(name)
                for name, is_in_month in month_filters.items()
            )
        )
        .join(get_current_vendors(vendors, "cuisine_type"), "vendor_id", "left")
        .groupBy(lower("cuisine_type").alias("cuisine_type"))
        .agg(*(F.sum(name).alias(name) for name in month_filters))
        .withColumns({"slope": slope, "is_trending_down": slope < 0})
    )
