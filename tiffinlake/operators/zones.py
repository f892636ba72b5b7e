"""Spatial analysis of driver pings: supply per area, k-means supply zones and hotspot detection."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    least,
    lit,
    min_by,
    struct,
    transform,
)

from tiffinlake.functions.geo import distance_meters, to_unit_vector
from tiffinlake.functions.time import hour_start
from tiffinlake.operators.components import with_connected_components
from tiffinlake.operators.joins import join_lookup
from tiffinlake.operators.pings import located_pings
from tiffinlake.session import checkpoint

# Centre coordinates keyed by area id.
Centres = Mapping[int, Sequence[float]]

# Areas are manually curated and do not grow with the data, so their centres are collected into memory.
MAX_AREAS = 100_000

# Maximum centres compared in one generated expression. Additional centres require more passes over the points.
CENTRES_PER_PASS = 64

# Squared chord distances on the unit sphere within this tolerance may differ only by floating-point error.
_ROUNDING_TOLERANCE = 1e-13

_ZONE_SCHEMA = pa.schema(
    {
        "geo_area_id": "int64",
        "centre_latitude": "double",
        "centre_longitude": "double",
        "ping_count": "int64",
    }
)

# Offsets of the four neighbors that sort after a grid cell. The other four are covered by symmetry.
_FORWARD_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def collect_area_centres(areas: DataFrame) -> dict[int, tuple[float, float]]:
    """Collect each area's latitude and longitude, skipping areas with a missing coordinate."""
    rows = (
        areas.select("geo_area_id", "latitude", "longitude")
        .dropna()
        .take(MAX_AREAS + 1)
    )
    if len(rows) > MAX_AREAS:
        raise ValueError(
            f"A curated list of areas is expected to have at most {MAX_AREAS:,} rows."
        )
    return {
        area_id: (float(latitude), float(longitude))
        for area_id, latitude, longitude in rows
    }


def collect_zone_centres(zones: DataFrame) -> dict[int, tuple[float, float]]:
    """Collect the latitude and longitude of each zone returned by `fit_supply_zones`."""
    return collect_area_centres(
        zones.withColumnsRenamed(
            {"centre_latitude": "latitude", "centre_longitude": "longitude"}
        )
    )


def _min_distance_and_area(areas: Sequence[int]) -> Column:
    """Return a struct of the minimum value in `distances` and the corresponding id in `areas`."""
    min_distance = array_min("distances")
    nearest_area = element_at(
        lit(areas), array_position("distances", min_distance).cast("int")
    )
    return struct(
        min_distance.alias("distance"), nearest_area.cast("bigint").alias("area")
    )


def with_nearest_centre(
    points: DataFrame,
    axes: Sequence[str],
    centres: Centres,
    select_nearest: Callable[[Sequence[int]], Column] = _min_distance_and_area,
) -> DataFrame:
    """Add the `geo_area_id` of the nearest centre by Euclidean distance over `axes`, breaking ties by lowest id."""

    def squared_distance_sql(area_id: int) -> str:
        return " + ".join(
            f"({axis} - {coord!r}D) * ({axis} - {coord!r}D)"
            for axis, coord in zip(axes, centres[area_id])
        )

    area_ids = sorted(centres)
    assigned = points.withColumn(
        "nearest", lit(None).cast("struct<distance: double, area: bigint>")
    )
    for offset in range(0, len(area_ids), CENTRES_PER_PASS):
        batch = area_ids[offset : offset + CENTRES_PER_PASS]
        assigned = (
            (checkpoint(assigned) if offset else assigned)
            .withColumn(
                "distances",
                expr(f"array({', '.join(map(squared_distance_sql, batch))})"),
            )
            .select(
                *points.columns,
                least("nearest", select_nearest(batch)).alias("nearest"),
            )
        )
    return assigned.select(*points.columns, col("nearest.area").alias("geo_area_id"))


def with_nearest_spherical_centre(pings: DataFrame, centres: Centres) -> DataFrame:
    """Add the `geo_area_id` of the nearest centre by great-circle distance, breaking ties by lowest id.

    Chord distance gives the same ranking and is much cheaper, but floating-point error would decide its ties.
    All centres within the rounding tolerance of the minimum are therefore compared by great-circle distance.
    """
    position = struct(
        *(col(axis).cast("double").alias(axis) for axis in ("latitude", "longitude"))
    )

    def to_cartesian(latitude: float, longitude: float) -> tuple[float, float, float]:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    def select_nearest(areas: Sequence[int]) -> Column:
        centre_structs = ", ".join(
            f"struct({area_id}L, {centres[area_id][0]!r}D, {centres[area_id][1]!r}D)"
            for area_id in areas
        )
        centre_structs = expr(f"array({centre_structs})").cast(
            "array<struct<area: bigint, latitude: double, longitude: double>>"
        )

        def filter_by_distance(threshold: Column) -> Column:
            return F.filter(
                centre_structs, lambda _, index: col("distances")[index] <= threshold
            )

        def to_distance_struct(centre: Column) -> Column:
            return struct(
                distance_meters(position, centre).alias("distance"),
                centre.area.alias("area"),
            )

        candidates = flatten(
            transform(
                array(array_min("distances") + _ROUNDING_TOLERANCE), filter_by_distance
            )
        )
        return array_min(transform(candidates, to_distance_struct))

    axes = dict(zip("xyz", to_unit_vector(position)))
    cartesian_centres = {
        area_id: to_cartesian(*centre) for area_id, centre in centres.items()
    }
    return with_nearest_centre(
        pings.withColumns(axes), list(axes), cartesian_centres, select_nearest
    )


def compute_area_supply(pings: DataFrame, centres: Centres) -> DataFrame:
    """Count active drivers per hour and area. Each driver counts once per hour, in the area where they have the most pings."""
    positions = located_pings(pings).select(
        hour_start("ping_ts").alias("hour_ts"), "driver_id", "latitude", "longitude"
    )
    assigned = with_nearest_spherical_centre(positions, centres)
    return (
        assigned.groupBy("hour_ts", "driver_id", "geo_area_id")
        .count()
        .groupBy("hour_ts", "driver_id")
        .agg(
            F.min(struct(-col("count"), "geo_area_id")).geo_area_id.alias("geo_area_id")
        )
        .filter(col("geo_area_id").isNotNull())
        .groupBy("hour_ts", "geo_area_id")
        .agg(count("*").alias("active_drivers"))
    )


@contextmanager
def cached_positions(pings: DataFrame, *carried: str) -> Iterator[DataFrame]:
    """Yield located pings with coordinates cast to double, persisted within the block unless `pings` is already cached."""
    axes = (col(axis).cast("double") for axis in ("latitude", "longitude"))
    positions = located_pings(pings).select(*carried, *axes)
    if pings.is_cached:
        yield positions
        return
    try:
        yield positions.persist()
    finally:
        positions.unpersist()


def fit_supply_zones(
    pings: DataFrame, initial_centres: Centres, iterations: int = 10
) -> DataFrame:
    """Run k-means on all located pings from `initial_centres`, using Euclidean distance in degrees.

    MLlib's k-means does not accept initial centres, which are needed to map each zone to its source area.
    An empty cluster keeps its previous centre. Each iteration collects one row per zone.
    """
    axes = ("latitude", "longitude")
    centres, cluster_sizes = dict(initial_centres), {}
    with cached_positions(pings) as points:
        for _ in range(iterations if centres else 0):
            clusters = with_nearest_centre(points, axes, centres).groupBy("geo_area_id")
            cluster_stats = clusters.agg(*map(avg, axes), count("*")).collect()
            centres |= {
                area_id: (latitude, longitude)
                for area_id, latitude, longitude, _ in cluster_stats
            }
            cluster_sizes = {area_id: size for area_id, _, _, size in cluster_stats}
    rows = [
        dict(zip(_ZONE_SCHEMA.names, (area_id, *centre, cluster_sizes.get(area_id, 0))))
        for area_id, centre in centres.items()
    ]
    return pings.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _ZONE_SCHEMA))


def detect_hotspots(
    pings: DataFrame, cells_per_degree: int = 1000, density: float = 4
) -> DataFrame:
    """Find connected components of grid cells that each have at least `density` times the mean ping count.

    The mean is taken over non-empty cells. Cells are adjacent if they share a side or corner (8-connectivity).
    Each hotspot is identified by its minimum cell, ordered by latitude, then longitude.
    """
    # Cell ids are row-major. Rows span more than 360 degrees, so neighbor offsets never wrap into another row.
    row_width = 400 * cells_per_degree
    lat_cell, lon_cell = (
        floor(col(axis) * cells_per_degree).cast("int")
        for axis in ("latitude", "longitude")
    )
    driver_cell_counts = checkpoint(
        located_pings(pings)
        .groupBy(lat_cell.alias("lat_cell"), lon_cell.alias("lon_cell"), "driver_id")
        .agg(count("*").alias("pings"))
        .withColumn(
            "cell", col("lat_cell").cast("bigint") * row_width + col("lon_cell")
        )
    )
    cell_counts = driver_cell_counts.groupBy("cell").agg(F.sum("pings").alias("pings"))
    mean_pings = cell_counts.select(avg("pings")).scalar()
    dense_cells = checkpoint(
        cell_counts.filter(col("pings") >= density * mean_pings).select("cell")
    )

    neighbors = array(
        *(
            col("cell") + (lat_offset * row_width + lon_offset)
            for lat_offset, lon_offset in _FORWARD_NEIGHBOR_OFFSETS
        )
    )
    edges = dense_cells.withColumn("neighbor", explode(neighbors)).join(
        dense_cells.toDF("neighbor"), "neighbor"
    )
    return (
        join_lookup(
            driver_cell_counts,
            with_connected_components(dense_cells, "cell", edges),
            ["cell"],
            "inner",
        )
        .groupBy("component")
        .agg(
            F.min("lat_cell").alias("anchor_lat_cell"),
            min_by("lon_cell", "cell").alias("anchor_lon_cell"),
            count_distinct("cell").alias("cell_count"),
            F.sum("pings").alias("ping_count"),
            count_distinct("driver_id").alias("driver_count"),
        )
        .drop("component")
    )
