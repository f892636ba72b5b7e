"""Forecast order volume per drop-off area and hour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    median,
    sequence,
    weekday,
)

from tiffinlake.functions.measures import null_to_zero, safe_divide
from tiffinlake.functions.time import HOUR, elapsed, hour_start
from tiffinlake.session import checkpoint

WEEK = timedelta(weeks=1)

# Volume above this multiple of the median for that hour of day is treated as a promotion spike, not seasonality.
_PROMOTION_OUTLIER_FACTOR = 3


def count_hourly_orders(orders: DataFrame, areas: DataFrame) -> DataFrame:
    """Count `orders` per known drop-off area and hour."""
    return (
        orders.groupBy(
            col("dropoff_geo_area_id").alias("geo_area_id"),
            hour_start("created_at").alias("hour_ts"),
        )
        .agg(count("*").alias("orders"))
        .join(areas, "geo_area_id", "semi")
    )


def forecast_week(
    orders: DataFrame,
    areas: DataFrame,
    start: datetime,
    half_life: timedelta = 3 * WEEK,
) -> DataFrame:
    """Return `predicted_orders` for every area and each of the 168 hours from `start`, using only earlier orders.

    Individual area-hours are too sparse to model, so the forecast is the platform's weekly volume multiplied by
    the area, weekday and hour-of-day shares. All are estimated from the full history. Volume and area shares
    drift over time, so their weekly weights decay exponentially with the given `half_life`.
    """
    factors = {
        "geo_area_id": col("geo_area_id"),
        "weekday": weekday("hour_ts"),
        "hour": hour("hour_ts"),
    }
    decay = 0.5 ** (WEEK / half_life)
    age_weeks = elapsed("hour_ts", lit(start), WEEK)
    history = count_hourly_orders(
        orders.filter(col("created_at") < lit(start)), areas
    ).withColumns(factors)
    history = checkpoint(
        _cap_promotion_spikes(history).withColumn(
            "recent", col("orders") * decay ** (ceil(age_weeks) - 1)
        )
    )
    totals = {
        measure: history.select(F.sum(measure)).scalar()
        for measure in ("orders", "recent")
    }
    # Sum the decay weights of all full weeks, plus a prorated weight for the oldest, partial week.
    history_weeks = greatest(F.max(age_weeks), lit(1.0))
    oldest_weight = decay ** floor(history_weeks)
    effective_weeks = history.select(
        (1 - oldest_weight) / (1 - decay) + history_weeks % 1 * oldest_weight
    ).scalar()

    hours = sequence(lit(start), lit(start + WEEK - HOUR), lit(HOUR))
    forecast = areas.select("geo_area_id", explode(hours).alias("hour_ts")).withColumns(
        factors
    )
    prediction = totals["recent"] / effective_weeks
    for factor, measure in {
        "geo_area_id": "recent",
        "weekday": "orders",
        "hour": "orders",
    }.items():
        forecast = forecast.join(
            history.groupBy(factor).agg(F.sum(measure).alias(f"by_{factor}")),
            factor,
            "left",
        )
        prediction *= safe_divide(f"by_{factor}", totals[measure])
    return forecast.select(
        "geo_area_id", "hour_ts", null_to_zero(prediction).alias("predicted_orders")
    )


def _cap_promotion_spikes(history: DataFrame) -> DataFrame:
    """Scale down order counts in outlier hours so that platform-wide volume does not exceed the outlier threshold."""
    platform_volume = history.groupBy("hour_ts", "hour").agg(
        F.sum("orders").alias("volume")
    )
    threshold = _PROMOTION_OUTLIER_FACTOR * median("volume").over(
        Window.partitionBy("hour")
    )
    weights = platform_volume.select(
        "hour_ts", least(threshold / col("volume"), lit(1.0)).alias("weight")
    )
    return history.join(weights, "hour_ts").withColumn(
        "orders", col("orders") * col("weight")
    )
