"""Geospatial functions on a spherical Earth. A point is a struct with `latitude` and `longitude` in degrees."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    cos,
    floor,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    tan,
    when,
    xxhash64,
)

EARTH_RADIUS_METERS = 6_371_000

# A bounding polygon with this many sides overestimates short distances by at most 2%.
_BOUNDING_POLYGON_SIDES = 16


def distance_meters(start: Column, end: Column) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""
    sin_lat = sin(radians(end.latitude - start.latitude) / 2)
    sin_lon = sin(radians(end.longitude - start.longitude) / 2)
    haversine = (
        sin_lat * sin_lat
        + cos(radians(start.latitude)) * cos(radians(end.latitude)) * sin_lon * sin_lon
    )
    # Floating-point error can push the value just outside [0, 1], where asin(sqrt(x)) is undefined.
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    return when(haversine.isNotNull(), 2 * EARTH_RADIUS_METERS * asin(sqrt(clamped)))


def to_unit_vector(point: Column) -> list[Column]:
    """Convert a point to Cartesian coordinates on the unit sphere."""
    lat = radians(point.latitude)
    lon = radians(point.longitude)
    return [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]


def grid_cell_key(point: Column, meters: float) -> Column:
    """Hash the point's 3D grid cell into a proximity join key. A 3D grid avoids pole and antimeridian edge cases."""
    return xxhash64(*(floor(coord) for coord in _to_grid_coordinates(point, meters)))


def neighbor_cell_keys(point: Column, meters: float) -> Column:
    """Return the eight `grid_cell_key` values that cover all points within `meters` of `point`."""
    lower_cells = [floor(coord - 0.5) for coord in _to_grid_coordinates(point, meters)]
    return array(
        *(
            xxhash64(*cell)
            for cell in product(*((lower, lower + 1) for lower in lower_cells))
        )
    )


def _to_grid_coordinates(point: Column, meters: float) -> list[Column]:
    # Pad the cell size by one meter to allow for rounding error.
    return [
        coord * (EARTH_RADIUS_METERS / (2 * meters + 1))
        for coord in to_unit_vector(point)
    ]


def project_stereographic(point: Column) -> Column:
    """Project a point to `x` and `y` with the north polar stereographic projection, which preserves local shapes."""
    radius = tan(radians(90 - point.latitude) / 2)
    lon = radians(point.longitude)
    return struct((radius * cos(lon)).alias("x"), (radius * sin(lon)).alias("y"))


def directional_extents(projected_point: Column) -> list[Column]:
    """Return the extent of a `project_stereographic` point in each direction.

    The per-direction maxima over a set of points define its bounding polygon.
    """
    x, y = projected_point.x, projected_point.y
    angles = (
        2 * math.pi * side / _BOUNDING_POLYGON_SIDES
        for side in range(_BOUNDING_POLYGON_SIDES)
    )
    return [x * math.cos(angle) + y * math.sin(angle) for angle in angles]


def distance_bound_meters(projected_point: Column, polygon: Sequence[Column]) -> Column:
    """Return an upper bound on the great-circle distance from a projected point to any point in a bounding polygon."""
    max_gap = greatest(
        *(
            bound - extent
            for bound, extent in zip(
                polygon, directional_extents(projected_point), strict=True
            )
        )
    )
    planar_bound = max_gap / math.cos(math.pi / _BOUNDING_POLYGON_SIDES)
    radius = hypot(projected_point.x, projected_point.y)
    # A given projected distance spans the most ground where it is closest to the pole.
    half_chord = planar_bound / (
        hypot(1.0, radius) * hypot(1.0, greatest(radius - planar_bound, lit(0.0)))
    )
    return 2 * EARTH_RADIUS_METERS * asin(least(half_chord, lit(1.0)))


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that the coordinates are non-null, in range and not (0, 0), which phones send without a GPS fix."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))
