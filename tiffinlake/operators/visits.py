"""Detect driver arrivals at and departures from an order's vendor using GPS pings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    lag,
    lead,
    least,
    lit,
    nullif,
    sequence,
    struct,
    unix_micros,
    when,
)

from tiffinlake.functions.geo import grid_cell_key, neighbor_cell_keys, distance_meters
from tiffinlake.functions.time import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    elapsed,
    hour_start,
    time_bucket_start,
)
from tiffinlake.operators.events import get_first_status_times
from tiffinlake.operators.joins import join_lookup
from tiffinlake.operators.ordering import with_sequence_metrics
from tiffinlake.operators.pings import located_pings
from tiffinlake.operators.tracks import TRACK_SLICE_DURATION, ping_point
from tiffinlake.session import checkpoint

# How long after acceptance to track an order that is neither delivered nor cancelled.
MAX_OPEN_ORDER_DURATION = timedelta(hours=2)

# Longer trips take their hourly buckets from the driver's pings, because a bad date can make a trip span centuries.
LONG_TRIP_THRESHOLD = timedelta(days=2)

_DRIVER_VENDOR_KEY = ["driver_id", "vendor_id"]
_DRIVER_HOUR_KEY = ["hour", "driver_id"]


def detect_pickup_visits(
    orders: DataFrame,
    events: DataFrame,
    pings: DataFrame,
    pickups: DataFrame,
    radius_meters: float = 50,
) -> DataFrame:
    """Detect the vendor arrival and departure for each accepted order that has a driver.

    The arrival is the driver's first ping within `radius_meters` of the vendor, and the departure is the next ping
    outside that radius. Only pings between acceptance and the end of the order are considered.

    To avoid joining orders to pings, geofence transitions are computed once per driver and vendor, for the hours in
    which they have an order. Each order then looks up its next arrival and departure.
    """
    status_times = get_first_status_times(
        events, ["ACCEPTED", "ARRIVED_AT_VENDOR", "DELIVERED", "CANCELLED"]
    )
    ended_ts = coalesce(
        least("delivered_ts", "cancelled_ts"),
        col("accepted_ts") + lit(MAX_OPEN_ORDER_DURATION),
    )
    trips = (
        orders.select("order_id", *_DRIVER_VENDOR_KEY)
        .join(status_times, "order_id")
        .dropna(subset=["driver_id", "accepted_ts"])
    )
    trips = checkpoint(
        join_lookup(trips.withColumn("ended_ts", ended_ts), pickups, ["vendor_id"])
    )
    transitions = checkpoint(
        _find_geofence_transitions(
            _find_pings_near_vendor(
                _build_hourly_timeline(trips, located_pings(pings)), radius_meters
            )
        )
    )
    first_pings = transitions.filter("is_first").select("driver_id", "ping_ts")
    arrivals = transitions.filter("arrives").select(*_DRIVER_VENDOR_KEY, "ping_ts")
    departures = transitions.filter("leaves").select(
        *_DRIVER_VENDOR_KEY, col("following").alias("ping_ts")
    )

    accepted_ts = col("accepted_ts")
    arrived_ts = col("gps_arrived_ts")
    departed_ts = col("gps_departed_ts")
    trip_first_pings = _find_next_ping_in_trip(
        trips, first_pings, accepted_ts, "first_ping_ts"
    )
    visits = checkpoint(
        trips.join(
            _find_next_ping_in_trip(trips, arrivals, accepted_ts, "gps_arrived_ts"),
            "order_id",
            "left",
        )
    )
    trip_departures = _find_next_ping_in_trip(
        visits, departures, arrived_ts + lit(MICROSECOND), "gps_departed_ts"
    )
    visits = visits.join(trip_departures, "order_id", "left")
    status = (
        when(col("pickup").isNull(), "NO_VENDOR_POSITION")
        .when(col("first_ping_ts").isNull(), "NO_GPS")
        .when(arrived_ts.isNull(), "NO_ARRIVAL")
        .when(departed_ts.isNull(), "NO_DEPARTURE")
        .otherwise("COMPLETE")
    )
    return visits.join(trip_first_pings, "order_id", "left").select(
        "order_id",
        *_DRIVER_VENDOR_KEY,
        arrived_ts,
        departed_ts,
        elapsed(arrived_ts, departed_ts, MINUTE).alias("gps_wait_minutes"),
        elapsed("arrived_at_vendor_ts", arrived_ts, SECOND).alias(
            "arrival_gap_seconds"
        ),
        status.alias("visit_status"),
    )


def _build_hourly_timeline(trips: DataFrame, pings: DataFrame) -> DataFrame:
    """Union pings, trip starts and a null-timestamp `stop` row per vendor and hour, partitioned by driver and hour.

    This is the only shuffle of the pings: every later step on them runs within a single driver-hour.
    """
    accepted_ts = col("accepted_ts")
    ended_ts = col("ended_ts")
    points = pings.select(
        hour_start("ping_ts").alias("hour"),
        "driver_id",
        "ping_ts",
        "latitude",
        "longitude",
    )
    trip_starts = trips.select(
        hour_start(accepted_ts).alias("hour"), "driver_id", accepted_ts.alias("ping_ts")
    )

    valid_trips = trips.dropna(subset=["vendor_id", "pickup"]).filter(
        accepted_ts < ended_ts
    )
    is_long = elapsed(accepted_ts, ended_ts, LONG_TRIP_THRESHOLD) > 1
    trip_hours = valid_trips.filter(~is_long).withColumn(
        "hour", explode(sequence(hour_start(accepted_ts), ended_ts, lit(HOUR)))
    )
    if not valid_trips.filter(is_long).isEmpty():
        candidate_hours = valid_trips.filter(is_long).join(
            points.select(*_DRIVER_HOUR_KEY).distinct(), "driver_id"
        )
        trip_hours = trip_hours.unionByName(
            candidate_hours.filter(
                col("hour").between(hour_start(accepted_ts), ended_ts)
            )
        )
    stops = trip_hours.select(
        *_DRIVER_HOUR_KEY, struct("vendor_id", "pickup").alias("stop")
    )

    timeline = points.unionByName(trip_starts, allowMissingColumns=True).unionByName(
        stops, allowMissingColumns=True
    )
    return timeline.repartition(*_DRIVER_HOUR_KEY)


def _find_pings_near_vendor(timeline: DataFrame, radius_meters: float) -> DataFrame:
    """Return the timestamps with a ping near the vendor, plus a null-timestamp row, per driver, hour and vendor.

    `following` is the next ping timestamp in the same hour. `is_first` marks the first ping timestamp since the start
    of the hour or of a trip; these rows are kept with a null `vendor_id` if no vendor is in range.
    """
    is_ping = col("latitude").isNotNull()
    stop = col("stop")
    # Trip starts have null coordinates, so they sort before pings with the same timestamp.
    hour_window = Window.partitionBy(*_DRIVER_HOUR_KEY).orderBy("ping_ts", "latitude")
    sequence_columns = {
        "following": expr(
            "lead(if(latitude IS NULL, NULL, ping_ts)) IGNORE NULLS"
        ).over(hour_window),
        "is_first": is_ping & lag("latitude").over(hour_window).isNull(),
    }
    timestamp_window = Window.partitionBy(*_DRIVER_HOUR_KEY, "ping_ts")
    timestamp_aggregates = {
        "pings": count("latitude").over(timestamp_window),
        "following": F.max("following").over(timestamp_window),
        "is_first": bool_or("is_first").over(timestamp_window),
    }
    cells = when(is_ping, array(grid_cell_key(ping_point(), radius_meters))).otherwise(
        neighbor_cell_keys(stop.pickup, radius_meters)
    )
    nearby_stops = F.filter(
        "around",
        lambda candidate: distance_meters(ping_point(), candidate.pickup)
        <= radius_meters,
    )
    return (
        timeline.withColumns(sequence_columns)
        .withColumns(timestamp_aggregates)
        .filter(is_ping | stop.isNotNull())
        .withColumn("cell", explode(cells))
        .withColumn(
            "around",
            collect_set(stop).over(Window.partitionBy("cell", *_DRIVER_HOUR_KEY)),
        )
        .withColumn(
            "vendor_id",
            explode_outer(when(is_ping, nearby_stops).otherwise(array(stop)).vendor_id),
        )
        .filter(col("vendor_id").isNotNull() | col("is_first"))
        .groupBy("hour", *_DRIVER_VENDOR_KEY, "ping_ts", *timestamp_aggregates)
        .agg(count("latitude").alias("near_pings"))
        .withColumn("following", nullif("following", "ping_ts"))
    )


def _find_geofence_transitions(nearby_pings: DataFrame) -> DataFrame:
    """Keep only first pings (`is_first`), geofence entries (`arrives`) and rows whose next ping is an exit (`leaves`)."""
    vendor_window = Window.partitionBy("hour", *_DRIVER_VENDOR_KEY).orderBy("ping_ts")
    has_vendor = col("vendor_id").isNotNull()
    ping_ts = col("ping_ts")
    next_ping_ts = col("following")
    was_inside = lag(next_ping_ts).over(vendor_window).eqNullSafe(ping_ts)
    # A shared login can have pings both inside and outside the geofence at the same timestamp.
    stays_inside = (
        lead(when(col("near_pings") == col("pings"), ping_ts))
        .over(vendor_window)
        .eqNullSafe(next_ping_ts)
    )
    is_entry = has_vendor & ping_ts.isNotNull() & (col("is_first") | ~was_inside)
    precedes_exit = has_vendor & next_ping_ts.isNotNull() & ~stays_inside
    flagged = nearby_pings.select(
        *_DRIVER_VENDOR_KEY,
        ping_ts,
        next_ping_ts,
        "is_first",
        is_entry.alias("arrives"),
        precedes_exit.alias("leaves"),
    )
    return flagged.filter("is_first OR arrives OR leaves")


def _find_next_ping_in_trip(
    trips: DataFrame, candidate_pings: DataFrame, start_ts: Column, output_col: str
) -> DataFrame:
    """Return each order's first `ping_ts` in [`start_ts`, `ended_ts`) as `output_col`.

    This is a forward as-of join, using the other columns of `candidate_pings` as join keys.
    """
    join_keys = [column for column in candidate_pings.columns if column != "ping_ts"]
    trip_lookups = trips.select(
        "order_id", "ended_ts", *join_keys, start_ts.alias("ping_ts")
    ).dropna()
    # Sort by descending time, with trips after pings on ties, so the ping preceding each trip row is its match.
    is_trip = col("order_id").isNotNull()
    sort_key = struct(
        (-unix_micros("ping_ts")).alias("age"), is_trip.alias("is_trip"), "ping_ts"
    )
    timeline = trip_lookups.unionByName(
        candidate_pings, allowMissingColumns=True
    ).withColumn("backwards", sort_key)
    slice_key = -unix_micros(time_bucket_start("ping_ts", TRACK_SLICE_DURATION))
    sequenced = with_sequence_metrics(
        timeline, join_keys, "backwards", slice_by=slice_key, weight=~is_trip
    )
    matched_ts = col("previous.ping_ts")
    return sequenced.filter(matched_ts < col("ended_ts")).select(
        "order_id", matched_ts.alias(output_col)
    )
