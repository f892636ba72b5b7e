"""Predict an order's delivery time from features available when it is placed.

The model is a linear regression on log duration. This keeps predictions positive and targets the typical
duration rather than a mean skewed by a few very late orders. Vendors and trips are target-encoded from
historical durations held in a lookup table, so the regression stays small regardless of their cardinality
and is solved exactly in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    least,
    length,
    lit,
    ln,
)

from tiffinlake.functions.measures import null_to_zero, safe_divide
from tiffinlake.functions.time import MINUTE, elapsed
from tiffinlake.operators.joins import join_lookup
from tiffinlake.session import checkpoint
from tiffinlake.sources.folders import HadoopFolder

_TRIP_KEY = ("vendor_id", "dropoff_geo_area_id")

# Durations outside this range are recording errors; both training labels and predictions are clipped to it.
_VALID_MINUTES_RANGE = (1, 24 * 60)
_DEFAULT_ETA_MINUTES = 30

# Number of deliveries at which a vendor's or trip's own history gets 50% weight.
_SMOOTHING_WEIGHT = 3


def get_delivery_durations(orders: DataFrame) -> DataFrame:
    """Return the orders with a positive delivery duration, added as `actual_minutes`."""
    minutes = elapsed("created_at", "delivered_at", MINUTE)
    return orders.filter(minutes > 0).withColumn("actual_minutes", minutes)


@dataclass(frozen=True)
class DeliveryTimeModel:
    """Historical `trips` statistics per vendor and drop-off area, and a `regression` (None without training data)."""

    trips: DataFrame
    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, deliveries: DataFrame) -> DeliveryTimeModel:
        """Fit the model on the output of `get_delivery_durations`."""
        labelled = deliveries.withColumn(
            "label", ln(_clip(col("actual_minutes"), *_VALID_MINUTES_RANGE))
        )
        trip_stats = labelled.groupBy(*_TRIP_KEY).agg(
            F.count("*").alias("trip_count"), F.sum("label").alias("trip_sum")
        )
        trip_stats = checkpoint(trip_stats)
        if trip_stats.isEmpty():
            return cls(trip_stats, None)
        # Exclude each delivery from its own history to prevent target leakage.
        leave_one_out = {}
        for level in ("vendor", "trip"):
            leave_one_out[f"{level}_count"] = col(f"{level}_count") - 1
            leave_one_out[f"{level}_sum"] = col(f"{level}_sum") - col("label")
        training_data = (
            _with_trip_history(labelled, trip_stats)
            .withColumns(leave_one_out)
            .select("label", _feature_vector().alias("features"))
        )
        return cls(
            trip_stats,
            LinearRegression(solver="normal", regParam=0.001).fit(
                checkpoint(training_data)
            ),
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add `predicted_minutes` to order dump rows. An untrained model falls back to the promised ETA."""
        scored, minutes = orders, _promised_eta()
        if self.regression is not None:
            scored = self.regression.transform(
                _with_trip_history(orders, self.trips).withColumn(
                    "features", _feature_vector()
                )
            )
            minutes = exp("prediction")
        return scored.select(
            *orders.columns,
            _clip(minutes, *_VALID_MINUTES_RANGE).alias("predicted_minutes"),
        )

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.trips.write.parquet(f"{path}/trips")
        if self.regression is not None:
            self.regression.save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DeliveryTimeModel:
        """Load a saved model."""
        is_trained = HadoopFolder(spark, path).exists("regression")
        regression = (
            LinearRegressionModel.load(f"{path}/regression") if is_trained else None
        )
        return cls(spark.read.parquet(f"{path}/trips"), regression)


def _clip(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value.cast("double"), lit(lower)), lit(upper))


def _promised_eta() -> Column:
    return coalesce("promised_eta_minutes", lit(_DEFAULT_ETA_MINUTES))


def _with_trip_history(orders: DataFrame, trip_stats: DataFrame) -> DataFrame:
    vendor_aggs = [
        F.sum(f"trip_{measure}").alias(f"vendor_{measure}")
        for measure in ("count", "sum")
    ]
    return join_lookup(
        join_lookup(orders, trip_stats, _TRIP_KEY),
        trip_stats.groupBy("vendor_id").agg(*vendor_aggs),
        ["vendor_id"],
    )


def _feature_vector() -> Column:
    def get_mean_and_weight(level: str) -> tuple[Column, Column]:
        count = col(f"{level}_count")
        return safe_divide(f"{level}_sum", count), count / (count + _SMOOTHING_WEIGHT)

    (vendor_mean, vendor_weight), (trip_mean, trip_weight) = get_mean_and_weight(
        "vendor"
    ), get_mean_and_weight("trip")
    features = [
        vendor_weight,
        vendor_weight * vendor_mean,
        trip_weight * (trip_mean - vendor_mean),
        col("promised_eta_minutes").isNull(),
        ln(_clip(_promised_eta(), 5, 240)),
        ln(_clip(length("order_details"), 50, 2000)),
        *(F.hour("created_at") == hour for hour in range(24)),
        *(F.weekday("created_at") == weekday for weekday in range(7)),
    ]
    return array_to_vector(
        array(*(null_to_zero(feature.cast("double")) for feature in features))
    )
