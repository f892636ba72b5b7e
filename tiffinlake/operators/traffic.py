"""Estimate traffic per area and hour from the speed of drivers on active deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tiffinlake.functions.geo import distance_meters
from tiffinlake.functions.measures import safe_divide
from tiffinlake.functions.time import SECOND, elapsed, hour_start, time_bucket_start
from tiffinlake.operators.ordering import with_sequence_metrics
from tiffinlake.operators.pings import located_pings
from tiffinlake.operators.tracks import (
    TRACK_SLICE_DURATION,
    union_with_pings,
    ping_point,
)
from tiffinlake.operators.zones import Centres, with_nearest_spherical_centre

MPS_TO_KMH = 3.6


def build_delivery_segments(orders: DataFrame, pings: DataFrame) -> DataFrame:
    """Return each pair of consecutive pings within a delivery as `point` and `following`.

    A pair is within a delivery if the latest delivery time among orders picked up by the first ping is at or
    after the second ping. Pairs shared by overlapping deliveries are returned only once.
    """
    trips = orders.filter(
        col("driver_id").isNotNull() & (col("picked_up_at") <= col("delivered_at"))
    )
    pickups = trips.select(
        "driver_id",
        col("picked_up_at").alias("ping_ts"),
        col("delivered_at").alias("until"),
    )
    # Pickups have null coordinates, so they sort before pings with the same timestamp.
    timeline = union_with_pings(pickups, located_pings(pings), TRACK_SLICE_DURATION)
    segments = with_sequence_metrics(
        timeline.select("driver_id", ping_point().alias("point"), "until"),
        ["driver_id"],
        "point",
        slice_by=time_bucket_start("point.ping_ts", TRACK_SLICE_DURATION),
        weight=col("until").isNull(),
        peaks=["until"],
        follow_weighted=True,
        in_place=True,
    )
    delivery_segments = segments.filter(
        col("point.latitude").isNotNull() & (col("following.ping_ts") <= col("until"))
    )
    return delivery_segments.select("driver_id", "point", "following")


def compute_hourly_traffic(
    segments: DataFrame,
    centres: Centres,
    max_seconds: float = 120,
    max_kmh: float = 120,
) -> DataFrame:
    """Compute the average speed per area and hour, and its ratio to the area's overall average.

    Segments exceeding `max_seconds` or `max_kmh` are excluded as signal gaps or GPS jumps.
    """
    start = col("point")
    end = col("following")
    seconds = col("seconds")
    segment_metrics = segments.select(
        "driver_id",
        "point.*",
        distance_meters(start, end).alias("meters"),
        elapsed(start.ping_ts, end.ping_ts, SECOND).alias("seconds"),
    )
    speed = MPS_TO_KMH * safe_divide("meters", seconds)
    valid_segments = segment_metrics.filter(
        (seconds > 0) & (seconds <= max_seconds) & (speed <= max_kmh)
    )
    hourly_totals = (
        with_nearest_spherical_centre(valid_segments, centres)
        .groupBy(hour_start("ping_ts").alias("hour_ts"), "geo_area_id")
        .agg(
            count("*").alias("step_count"),
            count_distinct("driver_id").alias("driver_count"),
            F.sum("meters").alias("meters"),
            F.sum(seconds).alias("seconds"),
        )
        .filter(lit(bool(centres)))
    )
    # Each area has at most one row per hour, so the window partition size is bounded.
    area_spec = Window.partitionBy("geo_area_id")
    baseline_speed = MPS_TO_KMH * safe_divide(
        F.sum("meters").over(area_spec), F.sum(seconds).over(area_spec)
    )
    speed_cols = {
        "speed_kmh": speed,
        "usual_speed_kmh": baseline_speed,
        "speed_ratio": safe_divide(speed, baseline_speed),
    }
    return hourly_totals.withColumns(speed_cols).drop("meters", "seconds")
