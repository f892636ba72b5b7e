"""Compare hourly demand with driver supply to produce surge pricing signals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from tiffinlake.functions.measures import null_to_zero, safe_divide
from tiffinlake.functions.time import hour_start


@dataclass(frozen=True)
class SurgeRule:
    """Hourly thresholds for minimum order volume, degraded service and driver scarcity."""

    min_orders: int = 5
    late_share: float = 0.3
    orders_per_driver: float = 2.0


DEFAULT_SURGE_RULE = SurgeRule()


def compute_hourly_demand(
    fulfillment: DataFrame, area: str = "neighborhood_canonical"
) -> DataFrame:
    """Aggregate order counts and outcomes by hour placed and `area`."""
    return fulfillment.groupBy(hour_start("placed_ts").alias("hour_ts"), area).agg(
        count("*").alias("orders_placed"),
        count_if("is_late_delivery_45m").alias("late_orders"),
        count("cancelled_ts").alias("cancelled_orders"),
        avg("delivery_cycle_minutes").alias("avg_delivery_cycle_minutes"),
    )


def compute_platform_supply(driver_hours: DataFrame) -> DataFrame:
    """Count active drivers per hour across the platform. The input must have one row per hour and driver."""
    return driver_hours.groupBy("hour_ts").agg(count("*").alias("active_drivers"))


def compute_surge_signals(
    demand: DataFrame, supply: DataFrame, rule: SurgeRule = DEFAULT_SURGE_RULE
) -> DataFrame:
    """Label each `compute_hourly_demand` row. `supply` holds `active_drivers` per hour, or per hour and area."""
    join_keys = [column for column in supply.columns if column in demand.columns]
    order_count = col("orders_placed")
    driver_count = null_to_zero("active_drivers")
    signal = (
        when(order_count < rule.min_orders, "LOW_VOLUME")
        .when(driver_count == 0, "NO_SUPPLY")
        .when(
            safe_divide("late_orders", order_count) >= rule.late_share,
            "SERVICE_DEGRADED",
        )
        .when(
            safe_divide(order_count, driver_count) >= rule.orders_per_driver,
            "DRIVER_SCARCITY",
        )
        .otherwise("NORMAL")
    )
    return demand.join(supply, join_keys, "left").select(
        *demand.columns,
        driver_count.alias("active_drivers"),
        safe_divide(order_count, driver_count).alias("orders_per_active_driver"),
        signal.alias("surge_signal"),
    )
