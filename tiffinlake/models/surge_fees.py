"""Recommend delivery fee increases for the hours and areas in which demand exceeds supply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct, when

from tiffinlake.functions.measures import MONEY_TYPE, null_to_zero, safe_divide
from tiffinlake.operators.pricing import DEFAULT_SURGE_RULE, SurgeRule
from tiffinlake.operators.revenue import sum_payouts_by_order
from tiffinlake.session import checkpoint

# Area rates are smoothed toward the platform mean, which is weighted as this many additional orders.
_PLATFORM_PRIOR_WEIGHT = 20


def compute_baseline_rates(located_orders: DataFrame, payouts: DataFrame) -> DataFrame:
    """Return the smoothed `usual_delivery_fee` and `usual_surge_bonus` (over orders with a bonus) per `geo_area_id`."""
    amounts = {
        "usual_delivery_fee": when(col("delivery_fee") >= 0, col("delivery_fee")),
        "usual_surge_bonus": when(col("bonus") > 0, col("bonus")),
    }
    orders_with_payouts = located_orders.join(
        sum_payouts_by_order(payouts), "order_id", "left"
    )
    aggregates = [
        struct(
            null_to_zero(F.sum(amount)).alias("sum"), count(amount).alias("orders")
        ).alias(name)
        for name, amount in amounts.items()
    ]
    area_totals = checkpoint(
        orders_with_payouts.groupBy("geo_area_id").agg(*aggregates)
    )

    def compute_smoothed_mean(name: str) -> Column:
        platform_mean = area_totals.select(
            safe_divide(F.sum(f"{name}.sum"), F.sum(f"{name}.orders"))
        ).scalar()
        area_stats = col(name)
        return safe_divide(
            area_stats["sum"] + _PLATFORM_PRIOR_WEIGHT * platform_mean,
            area_stats["orders"] + _PLATFORM_PRIOR_WEIGHT,
        ).alias(name)

    return area_totals.select("geo_area_id", *map(compute_smoothed_mean, amounts))


def recommend_fees(
    signals: DataFrame,
    baseline_rates: DataFrame,
    rule: SurgeRule = DEFAULT_SURGE_RULE,
    max_increase: float = 1.0,
) -> DataFrame:
    """Add a recommended fee increase to each area-hour of local surge `signals`.

    The increase is meant to fund the bonuses that attract drivers. `shortage` is the larger of two shares of the
    hour's orders: those beyond driver capacity and those delivered late. In surge hours the increase starts at
    the area's baseline surge bonus and rises to twice that as the shortage grows, since drivers must come from
    further away. It is capped at `max_increase` times the baseline fee, and is 0 in LOW_VOLUME and NORMAL hours.
    This is a cost-based rule: the data has no declined orders from which to estimate price elasticity.
    """
    orders_placed = col("orders_placed")
    unserved_share = 1 - col("active_drivers") * rule.orders_per_driver / orders_placed
    is_surge = ~col("surge_signal").isin("LOW_VOLUME", "NORMAL")
    shortage = when(
        is_surge, greatest(unserved_share, safe_divide("late_orders", orders_placed))
    ).otherwise(0.0)
    fee, bonus = null_to_zero("usual_delivery_fee"), null_to_zero("usual_surge_bonus")
    increase = when(
        is_surge, least(bonus * (1 + shortage), fee * max_increase)
    ).otherwise(0.0)
    fee, bonus, increase = (
        F.round(amount, 2).cast(MONEY_TYPE) for amount in (fee, bonus, increase)
    )
    return signals.join(baseline_rates, "geo_area_id").select(
        "hour_ts",
        "geo_area_id",
        orders_placed,
        "active_drivers",
        "surge_signal",
        shortage.alias("shortage"),
        fee.alias("usual_delivery_fee"),
        bonus.alias("usual_surge_bonus"),
        increase.alias("recommended_fee_increase"),
        (fee + increase).cast(MONEY_TYPE).alias("recommended_delivery_fee"),
    )
