"""Aggregate a driver's pings over time windows without a range join.

Pings have no order id, so they can only be matched to orders by driver and time. A fleet login shared by
many phones has thousands of concurrent orders over the same pings, and a range join would produce every
order-ping pair. Instead, window boundaries are unioned with the pings and sorted within each time slice.

A window has a `driver_id` and covers the half-open interval [start, end). Its other columns are passed
through and must uniquely identify it. A point is a struct of `ping_ts`, `latitude` and `longitude`, and
points sort by those fields.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    first,
    last,
    least,
    lit,
    struct,
    when,
)

from tiffinlake.functions.geo import (
    distance_bound_meters,
    distance_meters,
    project_stereographic,
    directional_extents,
)
from tiffinlake.functions.time import SECOND, elapsed, time_bucket_start
from tiffinlake.operators.blocks import FAN_OUT, BlockIndex
from tiffinlake.operators.ordering import with_sequence_metrics
from tiffinlake.operators.pings import repartition_by_time_slice
from tiffinlake.session import checkpoint

# Maximum time range of one driver's pings that a single task sorts.
TRACK_SLICE_DURATION = timedelta(minutes=15)


def ping_point() -> Column:
    """Build a point struct from a ping's timestamp and coordinates."""
    return struct(
        "ping_ts",
        *(col(axis).cast("double").alias(axis) for axis in ("latitude", "longitude")),
    )


def _explode_window_boundaries(
    windows: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return one row per window boundary, with the `window` struct and an `opens` flag that is true at its start."""
    return windows.select(
        "driver_id",
        struct(*windows.columns).alias("window"),
        explode(create_map(lit(True), start, lit(False), end)).alias(
            "opens", "ping_ts"
        ),
    )


def union_with_pings(
    events: DataFrame, pings: DataFrame, duration: timedelta
) -> DataFrame:
    """Union ping positions with `events` that have a `driver_id` and `ping_ts`, partitioned in slices of `duration`.

    Each input is repartitioned separately, so pings already partitioned this way are not shuffled again.
    """
    positions = repartition_by_time_slice(
        pings.select("driver_id", "ping_ts", "latitude", "longitude"), duration
    )
    return repartition_by_time_slice(
        positions.unionByName(
            repartition_by_time_slice(events, duration), allowMissingColumns=True
        ),
        duration,
    )


def _build_sliced_timeline(
    windows: DataFrame, pings: DataFrame, start_col: str, duration: timedelta
) -> DataFrame:
    """Build a timeline of pings and fixed-duration windows, partitioned in slices of the same duration.

    Each window then covers a suffix of one slice and a prefix of the next, so slices can be sorted
    independently. Point structs are built after the shuffle to reduce shuffle size.
    """
    boundaries = _explode_window_boundaries(
        windows, col(start_col), col(start_col) + lit(duration)
    )
    is_ping = col("window").isNull()
    # Flag pings with a null driver instead of filtering them out. Spark would push the filter below the shuffle,
    # which would prevent exchange reuse with other consumers of the same pings.
    return union_with_pings(boundaries, pings, duration).select(
        time_bucket_start("ping_ts", duration).alias("slice"),
        "driver_id",
        (is_ping & col("driver_id").isNull()).alias("is_stray"),
        "ping_ts",
        when(is_ping, ping_point()).alias("point"),
        "window",
        "opens",
    )


def _slice_window_specs() -> tuple[WindowSpec, WindowSpec, WindowSpec]:
    """Return the ordered, running and full-frame specs for a slice. Boundaries sort before pings on timestamp ties."""
    slice_spec = Window.partitionBy("slice", "driver_id", "is_stray").orderBy(
        "ping_ts", "point"
    )
    running_spec = slice_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        slice_spec,
        running_spec,
        slice_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )


def with_window_endpoints(
    windows: DataFrame, pings: DataFrame, start_col: str, duration: timedelta
) -> DataFrame:
    """Add `ping_count`, `first_point` and `last_point` to windows that all have the same `duration`."""
    slice_spec, running_spec, full_spec = _slice_window_specs()
    prefix_stats = struct(
        count("point").over(running_spec).alias("pings"),
        first("point", ignorenulls=True).over(running_spec).alias("first"),
        last("point", ignorenulls=True).over(running_spec).alias("last"),
    )
    suffix_stats = struct(
        (count("point").over(full_spec) - count("point").over(running_spec)).alias(
            "pings"
        ),
        expr("lead(point) IGNORE NULLS").over(slice_spec).alias("first"),
        last("point", ignorenulls=True).over(full_spec).alias("last"),
    )
    partial_stats = col("half")
    return (
        _build_sliced_timeline(windows, pings, start_col, duration)
        .select(
            "window",
            when(col("opens"), suffix_stats).otherwise(prefix_stats).alias("half"),
        )
        .filter(col("window").isNotNull())
        .groupBy("window")
        .agg(
            F.sum(partial_stats.pings).alias("ping_count"),
            F.min(partial_stats["first"]).alias("first_point"),
            F.max(when(partial_stats.pings > 0, partial_stats["last"])).alias(
                "last_point"
            ),
        )
        .select("window.*", "ping_count", "first_point", "last_point")
    )


def _index_ping_spans(
    windows: DataFrame,
    pings: DataFrame,
    start_col: str,
    duration: timedelta,
    leap_meters: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the pings covered by any span, indexed by `number` within their slice, and each window's two index spans.

    A span covers the part of a window that falls in one slice. It is truncated at its first jump, meaning two
    consecutive pings in the span that are more than `leap_meters` apart.
    """
    slice_spec, running_spec, full_spec = _slice_window_specs()
    is_ping = col("point").isNotNull()
    is_start = col("opens")
    ping_index = col("number")
    sequence_cols = {
        "number": count("point").over(running_spec) - is_ping.cast("int"),
        "slice_pings": count("point").over(full_spec),
        "closings_ahead": count_if(~is_start).over(full_spec)
        - count_if(~is_start).over(running_spec),
        "previous": expr("lag(point) IGNORE NULLS").over(slice_spec),
    }
    jump_index = when(
        distance_meters(col("previous"), col("point")) > leap_meters, ping_index
    )
    next_jump, second_jump = (
        expr(f"lead(leap, {offset}) IGNORE NULLS").over(slice_spec) for offset in (1, 2)
    )
    # Ignore a jump to the span's first ping, since it starts outside the span.
    first_jump = (
        when(~is_start, F.min("leap").over(running_spec))
        .when(next_jump > ping_index, next_jump)
        .otherwise(second_jump)
    )
    latest_span_start = coalesce(
        F.max(when(is_start, ping_index)).over(running_spec),
        when(col("closings_ahead") > 0, 0),
    )
    previous_jump = coalesce(expr("lag(leap) IGNORE NULLS").over(slice_spec), lit(0))
    span_cols = {
        "low": when(is_start, ping_index).otherwise(0),
        "high": least(
            when(is_start, col("slice_pings")).otherwise(ping_index), first_jump + 1
        ),
        "is_needed": ~is_ping | (previous_jump <= latest_span_start),
    }
    timeline = (
        _build_sliced_timeline(windows, pings, start_col, duration)
        .withColumns(sequence_cols)
        .withColumn("leap", jump_index)
    )
    pruned = timeline.withColumns(span_cols).filter("is_needed")
    timeline = checkpoint(
        pruned.select(
            "slice",
            "driver_id",
            "window",
            "low",
            "high",
            ping_index,
            "slice_pings",
            "point",
        )
    )
    spans = timeline.filter(~is_ping).select(
        "slice", "driver_id", "window", "low", "high"
    )
    return (
        timeline.filter(is_ping).select(
            "slice", "driver_id", "number", "slice_pings", "point"
        ),
        spans,
    )


def find_first_moves(
    windows: DataFrame,
    pings: DataFrame,
    start_col: str,
    duration: timedelta,
    radius_meters: float,
) -> DataFrame:
    """Return windows with a ping over `radius_meters` from their first ping, with the earliest as `first_move_ts`.

    All pings must have both coordinates. This is a branch-and-bound search: it starts from the blocks that cover
    a window and splits only those whose bounding polygon could contain an earlier move than the best found so
    far. Dense pings are therefore cheap to search, whether they are stationary or disperse immediately.
    """
    # If two pings are over twice `radius_meters` apart, at least one is a move for any origin, so later pings can
    # be pruned. The extra metre allows for rounding error.
    indexed_pings, spans = _index_ping_spans(
        windows, pings, start_col, duration, leap_meters=2 * radius_meters + 1
    )
    extent_measures = {
        f"side_{i}": (extent, F.max)
        for i, extent in enumerate(directional_extents(col("place")))
    }
    index = BlockIndex(
        indexed_pings,
        keys=["slice", "driver_id"],
        measures={"opening": (col("point"), F.min), **extent_measures},
        derived={"place": project_stereographic(col("point"))},
        may_fill_block=col("slice_pings") >= FAN_OUT,
    )
    # Single-ping blocks are never split, so null out their extents (many times a ping's size) before the shuffle.
    extent_cols = {
        col_name: when(col("size") > 1, col(col_name)) for col_name in extent_measures
    }

    window_spec = Window.partitionBy("window")
    origin = col("origin")
    first_point = col("opening")
    moved_at = when(
        distance_meters(origin, first_point) > radius_meters, first_point.ping_ts
    )
    max_distance = distance_bound_meters(
        col("origin_place"), list(map(col, extent_measures))
    )
    is_earlier = coalesce(first_point.ping_ts < col("first_move_ts"), lit(True))

    blocks = (
        index.cover(spans)
        .withColumns(extent_cols)
        .withColumn("origin", F.min(first_point).over(window_spec))
    )
    while True:
        evaluated = (
            blocks.withColumns(
                {"moved_at": moved_at, "origin_place": project_stereographic(origin)}
            )
            .withColumn("first_move_ts", F.min("moved_at").over(window_spec))
            .withColumn(
                "is_doubtful",
                (col("size") > 1) & is_earlier & (max_distance >= radius_meters),
            )
        )
        candidates = checkpoint(
            evaluated.filter(
                col("is_doubtful") | (col("moved_at") == col("first_move_ts"))
            )
        )
        blocks_to_split = candidates.filter("is_doubtful").select(*blocks.columns)
        if blocks_to_split.isEmpty():
            return candidates.select("window.*", "first_move_ts").distinct()
        best_blocks = candidates.filter(~col("is_doubtful")).select(*blocks.columns)
        blocks = (
            index.split(blocks_to_split)
            .withColumns(extent_cols)
            .unionByName(best_blocks)
        )


def _build_indexed_timeline(
    windows: DataFrame, pings: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Build a timeline for variable-duration windows, with running counts of prior pings (`number`) and `open_windows`."""
    driver_pings = pings.filter(col("driver_id").isNotNull())
    # Boundaries have null coordinates, so they sort before pings with the same timestamp.
    timeline = union_with_pings(
        _explode_window_boundaries(windows, start, end),
        driver_pings,
        TRACK_SLICE_DURATION,
    ).select(
        "driver_id",
        "window",
        ping_point().alias("point"),
        when(col("opens"), 1).when(~col("opens"), -1).alias("open_windows"),
    )
    slice_start = time_bucket_start("point.ping_ts", TRACK_SLICE_DURATION)
    is_ping = col("window").isNull()
    sequenced = with_sequence_metrics(
        timeline,
        ["driver_id"],
        "point",
        slice_by=slice_start,
        weight=is_ping,
        running=["open_windows"],
        in_place=True,
    )
    return sequenced.withColumnRenamed("preceding", "number").drop("following")


def count_open_windows_at_pings(
    windows: DataFrame, pings: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return each ping's `driver_id` and `ping_ts`, with the number of windows that contain it as `open_windows`."""
    pings_with_dummy_coords = pings.withColumns(
        {"latitude": lit(0), "longitude": lit(0)}
    )
    timeline = _build_indexed_timeline(windows, pings_with_dummy_coords, start, end)
    return timeline.filter(col("window").isNull()).select(
        "driver_id", "point.ping_ts", "open_windows"
    )


def with_route_metrics(
    windows: DataFrame, pings: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Add `ping_count`, `route_meters`, `displacement_meters` and `longest_gap_seconds` to windows of any duration.

    All pings must have both coordinates. The last three columns are null for windows with fewer than two pings.
    """
    is_ping = col("window").isNull()
    timeline = checkpoint(
        _build_indexed_timeline(windows, pings, start, end).filter(
            ~is_ping | (col("open_windows") > 0)
        )
    )
    # Each ping represents the segment ending at it, so a window's first ping is excluded from its span.
    spans = (
        timeline.filter(~is_ping)
        .groupBy("driver_id", "window")
        .agg((F.min("number") + 1).alias("low"), F.max("number").alias("high"))
    )

    current_point = col("point")
    previous_point = col("previous")
    segment_measures = {
        "route_meters": (distance_meters(previous_point, current_point), F.sum),
        "longest_gap_seconds": (
            elapsed(previous_point.ping_ts, current_point.ping_ts, SECOND),
            F.max,
        ),
        "origin": (previous_point, F.min),
        "destination": (current_point, F.max),
    }
    index = BlockIndex(
        timeline.filter(is_ping).select("driver_id", "number", "point", "previous"),
        ["driver_id"],
        segment_measures,
    )
    routes = index.cover(spans).groupBy("driver_id", "window").agg(*index.combined())
    return spans.join(routes, ["driver_id", "window"], "left").select(
        "window.*",
        (col("high") - col("low") + 1).alias("ping_count"),
        "route_meters",
        distance_meters(col("origin"), col("destination")).alias("displacement_meters"),
        "longest_gap_seconds",
    )
