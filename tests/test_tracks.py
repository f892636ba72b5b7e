"""Tests for time-window queries over pings, checked against a brute-force reference."""

import math
import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from tests.builders import minutes_after_noon, create_df, values
from tiffinlake.functions.geo import (
    distance_bound_meters,
    distance_meters,
    project_stereographic,
    directional_extents,
)
from tiffinlake.operators import tracks
from tiffinlake.operators.blocks import FAN_OUT, BlockIndex

PING_SCHEMA = "driver_id bigint, ping_ts timestamp, latitude double, longitude double"
TEN_MINUTES = timedelta(minutes=10)


def meters(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[-2:], *b[-2:]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.fixture(scope="module")
def pings():
    """Return pings for a shared fleet login and two regular drivers, one at high latitude.

    The fleet pings are densely clustered at one location, with a few outliers.
    """
    rng = random.Random(7)

    def jitter(centre, max_offset):
        return centre + rng.uniform(-max_offset, max_offset)

    fleet_pings = [
        (
            1,
            minutes_after_noon(seconds=rng.randrange(2400)),
            jitter(2.4, 0.00015),
            jitter(0, 0.00015),
        )
        for _ in range(9000)
    ]
    outlier_pings = [
        (1, minutes_after_noon(seconds=second), 2.41, 0.0) for second in (500, 1900)
    ] + [(1, minutes_after_noon(seconds=700), 95.5, -200.0)]
    slow_driver_pings = [
        (2, minutes_after_noon(seconds=30 * step), 2.4 + 0.0001 * step, 0.0)
        for step in range(70)
        if not 20 < step < 45
    ]
    high_latitude_pings = [
        (3, minutes_after_noon(seconds=3 * step), 78.0, 0.00002 * step)
        for step in range(700)
    ]
    return [
        *fleet_pings,
        *outlier_pings,
        *slow_driver_pings,
        *high_latitude_pings,
        (None, minutes_after_noon(5), 9.0, 9.0),
    ]


@pytest.fixture(scope="module")
def starts():
    rng = random.Random(11)
    offsets = [
        -600,
        -1,
        0,
        600,
        900,
        2399,
        2400,
        *(rng.randrange(-700, 2500) for _ in range(40)),
    ]
    return sorted(
        {
            (driver_id, minutes_after_noon(seconds=offset))
            for driver_id in (1, 2, 3, 4)
            for offset in offsets
        }
    )


def get_expected_track(pings, driver_id, start, end):
    return sorted(
        ping[1:] for ping in pings if ping[0] == driver_id and start <= ping[1] < end
    )


def test_window_endpoints_match_brute_force(spark, pings, starts):
    windows_df = create_df(spark, "driver_id bigint, start timestamp", starts)
    result_df = tracks.with_window_endpoints(
        windows_df, create_df(spark, PING_SCHEMA, pings), "start", TEN_MINUTES
    )
    rows = values(
        result_df, "ping_count", "first_point", "last_point", by=["driver_id", "start"]
    )
    for (driver_id, start), (count, *endpoints) in zip(starts, rows, strict=True):
        track = get_expected_track(pings, driver_id, start, start + TEN_MINUTES)
        assert count == len(track)
        assert [tuple(point.values()) for point in endpoints if point] == track[
            :1
        ] + track[-1:]


def test_window_with_null_driver_matches_no_pings(spark, pings):
    windows_df = create_df(
        spark, "driver_id bigint, start timestamp", [(None, minutes_after_noon(1))]
    )
    assert values(
        tracks.with_window_endpoints(
            windows_df, create_df(spark, PING_SCHEMA, pings), "start", TEN_MINUTES
        ),
        "ping_count",
    ) == [0]


def test_first_moves_match_brute_force(spark, pings, starts):
    windows_df = create_df(spark, "driver_id bigint, start timestamp", starts)
    result_df = tracks.find_first_moves(
        windows_df, create_df(spark, PING_SCHEMA, pings), "start", TEN_MINUTES, 50
    )
    expected = []
    for driver_id, start in starts:
        track = get_expected_track(pings, driver_id, start, start + TEN_MINUTES)
        expected += [
            (driver_id, start, point[0])
            for point in track
            if meters(track[0], point) > 50
        ][:1]
    assert 0 < len(expected) < len(starts)
    assert values(result_df, "driver_id", "start", "first_move_ts") == expected


def test_jitter_below_move_threshold_does_not_split_blocks(spark, monkeypatch):
    jitter_pings = [
        (
            1,
            minutes_after_noon(seconds=step / 2),
            2 + 0.00021 * math.sin(step),
            0.00021 * math.cos(step),
        )
        for step in range(2400)
    ]
    windows_df = create_df(
        spark,
        "driver_id bigint, start timestamp",
        [(1, minutes_after_noon(seconds=7 * step)) for step in range(80)],
    )
    monkeypatch.delattr(BlockIndex, "split")
    assert tracks.find_first_moves(
        windows_df,
        create_df(spark, PING_SCHEMA, jitter_pings),
        "start",
        TEN_MINUTES,
        50,
    ).isEmpty()


def test_route_metrics_match_brute_force_for_short_and_long_windows(
    spark, pings, starts
):
    rng = random.Random(3)
    intervals = [
        (*start, start[1] + timedelta(seconds=rng.choice([1, 31, 200, 900, 4000])))
        for start in starts
    ]
    intervals.insert(
        0, (1, datetime(1900, 1, 1, tzinfo=UTC), datetime(2200, 1, 1, tzinfo=UTC))
    )
    windows_df = create_df(
        spark, "driver_id bigint, start timestamp, end timestamp", intervals
    )
    result_df = tracks.with_route_metrics(
        windows_df, create_df(spark, PING_SCHEMA, pings), col("start"), col("end")
    )
    for interval, row in zip(
        intervals,
        values(result_df, *result_df.columns[3:], by=["driver_id", "start"]),
        strict=True,
    ):
        track = get_expected_track(pings, *interval)
        expected = (len(track), None, None, None)
        if len(track) > 1:
            route_meters = sum(meters(a, b) for a, b in pairwise(track))
            max_gap_seconds = max(
                b[0] - a[0] for a, b in pairwise(track)
            ).total_seconds()
            expected = (
                len(track),
                route_meters,
                meters(track[0], track[-1]),
                max_gap_seconds,
            )
        assert row == pytest.approx(expected)


def test_block_index_covers_ranges_exactly_with_bounded_block_count(spark):
    df = spark.range(100_000).select(lit("a").alias("key"), col("id").alias("number"))
    index = BlockIndex(df, ["key"], {"total": (col("number"), F.sum)})
    ranges = [
        ("a", 0, 1),
        ("a", 0, 32),
        ("a", 1, 99_999),
        ("a", 31, 33),
        ("a", 1024, 3072),
        ("a", 5000, 5000),
    ]
    ranges_df = create_df(
        spark, "key string, low bigint, high bigint", ranges
    ).withColumn("span", array("low", "high"))
    totals_df = (
        index.cover(ranges_df)
        .groupBy("span")
        .agg(*index.combined(), F.count("*").alias("blocks"))
    )
    actual = values(totals_df, "span", "total", "blocks")
    assert [total for _, total, _ in actual] == [
        sum(range(low, high)) for _, low, high in ranges[:-1]
    ]
    assert max(count for *_, count in actual) < 6 * FAN_OUT


def test_distance_bound_never_underestimates_and_is_tight_at_short_range(spark):
    rng = random.Random(5)
    points = [
        (2.4, 0.0),
        (78.0, 179.9999),
        (-60.0, 30.0),
        (89.9999, 10.0),
        (95.5, -200.0),
        (-90.0, 0.0),
    ]
    pairs = [(*a, *b) for a in points for b in points]
    pairs += [
        (*a, *(coord + rng.uniform(-0.0004, 0.0004) for coord in a))
        for a in points[:-1]
        for _ in range(40)
    ]
    a, b = (
        expr(f"struct({prefix}_north AS latitude, {prefix}_east AS longitude)")
        for prefix in "ab"
    )
    pairs_df = create_df(
        spark, "a_north double, a_east double, b_north double, b_east double", pairs
    )
    projected_df = pairs_df.select(
        distance_meters(a, b).alias("exact"),
        project_stereographic(a).alias("a"),
        project_stereographic(b).alias("b"),
    )
    bounds_df = projected_df.withColumn(
        "bound", distance_bound_meters(col("a"), directional_extents(col("b")))
    )
    for exact, bound in values(bounds_df, "exact", "bound"):
        assert bound >= exact * (1 - 1e-9)
        assert exact > 100 or bound <= 1.02 * exact
