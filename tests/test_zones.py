"""Tests for ping-to-area assignment, k-means supply zones and hotspot detection."""

import numpy as np
import pytest

from tests.builders import (
    NOON,
    minutes_after_noon,
    write_feeds,
    create_df,
    make_ping,
    make_ping_fact,
    values,
)
from tests.comparison import run_sql
from tiffinlake.operators import zones
from tiffinlake.plans.definitions import build_sql_definition
from tiffinlake.plans.pings.jobs import gps_supply_zones, zone_supply_hourly


def assign_nearest_centroid(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)


def test_assigns_nearest_centroid_across_multiple_passes(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 2))
    centroids = rng.normal(size=(zones.CENTRES_PER_PASS + 9, 2))
    centroids[-1] = centroids[3] = points[0]
    points_df = create_df(
        spark,
        "id int, x double, y double",
        [(point_id, *point) for point_id, point in enumerate(points.tolist())],
    )
    assigned_df = zones.with_nearest_centre(
        points_df, "xy", dict(enumerate(centroids.tolist()))
    )
    assert (
        values(assigned_df, "geo_area_id", by="id")
        == assign_nearest_centroid(points, centroids).tolist()
    )


def test_driver_counts_once_in_most_frequent_area_and_distance_wraps_at_antimeridian(
    spark,
):
    centroids = {1: (0.0, 10.0), 2: (0.0, 170.0), 3: (0.0, -179.0)}
    raw_pings = [
        make_ping(minutes_after_noon(1), 0, 11),
        make_ping(minutes_after_noon(2), 0, 179),
        make_ping(minutes_after_noon(3), 0, 179),
        make_ping(minutes_after_noon(4), 0, 0),
        make_ping(minutes_after_noon(5), 0, 0),
    ]
    raw_pings += [
        make_ping(minutes_after_noon(1), 0, 169, driver_id=2),
        make_ping(minutes_after_noon(2), 0, 9, driver_id=2),
        make_ping(minutes_after_noon(1), 0, 169, driver_id=None),
    ]
    supply_df = zones.compute_area_supply(make_ping_fact(spark, raw_pings), centroids)
    assert values(supply_df, *supply_df.columns) == [(NOON, 1, 1), (NOON, 3, 1)]
    assert zones.compute_area_supply(make_ping_fact(spark, raw_pings), {}).isEmpty()


def test_empty_zone_keeps_its_centroid(spark):
    fact_df = make_ping_fact(
        spark,
        [
            make_ping(NOON, 1, 1),
            make_ping(minutes_after_noon(1), 3, 1),
            make_ping(minutes_after_noon(2), 0, 0),
            make_ping(minutes_after_noon(3), 95, 1),
        ],
    )
    zones_df = zones.fit_supply_zones(
        fact_df, {1: (2.0, 1.0), 2: (2.0, 1.0), 3: (50.0, 50.0)}, iterations=2
    )
    assert values(zones_df, *zones_df.columns) == [
        (1, 2, 1, 2),
        (2, 2, 1, 0),
        (3, 50, 50, 0),
    ]


def test_supply_zones_match_numpy_kmeans(spark, sample_feeds, warehouse):
    coordinates_sql = "latitude::DOUBLE, longitude::DOUBLE"
    points = np.array(
        run_sql(
            sample_feeds,
            f"SELECT {coordinates_sql} FROM ({build_sql_definition('located_pings')})",
        ).columns
    ).T
    centroids = np.array(
        run_sql(
            sample_feeds,
            f"SELECT {coordinates_sql} FROM geo_areas ORDER BY geo_area_id",
        ).columns
    ).T
    for _ in range(10):
        labels = assign_nearest_centroid(points, centroids)
        for zone in np.unique(labels):
            centroids[zone] = points[labels == zone].mean(axis=0)
    gps_supply_zones(spark, sample_feeds, warehouse.path)
    stored_df = warehouse.read("gps_supply_zones")
    assert np.array(
        values(stored_df, "centre_latitude", "centre_longitude", by="geo_area_id")
    ) == pytest.approx(centroids)
    assert (
        values(stored_df, "ping_count", by="geo_area_id")
        == np.bincount(labels, minlength=len(centroids)).tolist()
    )


def test_new_pings_are_assigned_to_stored_zones(spark, warehouse, tmp_path):
    areas = [
        {"geo_area_id": area_id, "latitude": 1, "longitude": longitude}
        for area_id, longitude in [(1, 1), (2, 9)]
    ]
    historical_feeds = write_feeds(
        tmp_path / "history",
        geo_areas=areas,
        gps_pings=[make_ping(NOON, 1, 4), make_ping(minutes_after_noon(1), 1, 10)],
    )
    assert values(
        zone_supply_hourly(spark, historical_feeds, warehouse.path), "geo_area_id"
    ) == [1]
    new_feeds = write_feeds(
        tmp_path / "later",
        gps_pings=[make_ping(NOON, 1, 6), make_ping(NOON, 1, 8, driver_id=2)],
    )
    assert values(
        zone_supply_hourly(spark, new_feeds, warehouse.path),
        "geo_area_id",
        "active_drivers",
    ) == [(1, 1), (2, 1)]


def test_hotspots_merge_diagonal_cells_and_floor_cell_indices(spark):
    dense_points = [
        ("-0.0005", "0.0005"),
        ("0.0005", "-0.0005"),
        ("0.0015", "0.0005"),
        ("0.003", "0.0005"),
    ]
    dense_points += [("5", "180"), ("5.001", "-180")]
    raw_pings = [
        make_ping(minutes_after_noon(step), *point, driver_id=step % 2)
        for point in dense_points
        for step in range(12)
    ]
    raw_pings += [make_ping(NOON, 10 + step, 10) for step in range(60)]
    hotspots_df = zones.detect_hotspots(make_ping_fact(spark, raw_pings))
    expected = [
        (-1, 0, 3, 36, 2),
        (3, 0, 1, 12, 2),
        (5000, 180000, 1, 12, 2),
        (5001, -180000, 1, 12, 2),
    ]
    assert values(hotspots_df, *hotspots_df.columns) == expected


@pytest.mark.parametrize("place", [(2, 2), (5.5, -0.25), (-33, 151), (0, 1)])
def test_equidistant_centroids_break_ties_by_lowest_id(spark, place):
    fact_df = make_ping_fact(spark, [make_ping(NOON, *place)])
    east = (float(place[0]), place[1] + 1.0)
    west = (float(place[0]), place[1] - 1.0)
    for centroids in ({1: east, 2: west}, {1: west, 2: east}):
        assert values(zones.compute_area_supply(fact_df, centroids), "geo_area_id") == [
            1
        ]
