"""Tests for ping parsing, deduplication and rollups."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    NOON,
    minutes_after_noon,
    feed,
    make_ping,
    make_ping_fact,
    values,
)
from tests.comparison import run_sql
from tiffinlake.operators import pings
from tiffinlake.plans.definitions import build_sql_definition
from tiffinlake.plans.drivers.jobs import active_drivers_approx


def make_clean_pings(spark, records):
    return pings.clean_pings(feed(spark, "gps_pings", records))


def test_parses_only_supported_timestamp_formats(spark):
    valid = {
        "2025-01-08T12:00:00Z": NOON,
        " 2025-01-08 12:00:00 ": NOON,
        "2025-01-08T17:30:00+05:30": NOON,
        "2025-01-08T12:00:00.1234569": minutes_after_noon(microseconds=123456),
        "1970-01-01T00:00:09Z": datetime(1970, 1, 1, 0, 0, 9, tzinfo=UTC),
    }
    invalid = [
        None,
        "",
        "no fix",
        "2025",
        "2025-01-08",
        "2025-1-8 12:00:00",
        "2025-02-30 12:00:00",
    ]
    invalid += [
        "2025-01-08 24:00:00",
        "2025-01-08 12:00",
        "2025-01-08 12:00:00 UTC",
        "2025-01-08 12:00:00\n",
    ]
    cleaned_df = make_clean_pings(
        spark, [{"ping_ts": text} for text in [*valid, *invalid]]
    )
    assert values(cleaned_df, "ping_ts", by="source_row_number") == list(valid.values())


def test_invalid_numbers_become_null_without_dropping_the_ping(spark):
    battery_levels = {
        " 64 ": "64",
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "5e-1": "0.5",
        "1e-99999999": None,
    }
    battery_levels |= {"1e-0001": "0.1", "-1234e-2": "-12.34"}
    battery_levels |= dict.fromkeys(["", " ", "NaN", "Infinity", "64%", "1000", None])
    cleaned_df = make_clean_pings(
        spark, [make_ping(NOON, battery_level=text) for text in battery_levels]
    )
    expected = [level and Decimal(level) for level in battery_levels.values()]
    assert values(cleaned_df, "battery_level", by="source_row_number") == expected


def test_event_date_is_derived_from_utc_ping_timestamp(spark):
    cleaned_df = make_clean_pings(
        spark, [{"ping_ts": "2025-01-02T01:59:00+02:00", "ingested_at": NOON}]
    )
    assert values(cleaned_df, "event_date") == [date(2025, 1, 1)]


def test_deduplication_keeps_earliest_record_with_unrounded_coordinates(spark):
    fact_df = make_ping_fact(
        spark,
        [
            make_ping(
                NOON,
                "2.403711",
                source_file="a",
                ingested_at=minutes_after_noon(hours=2),
            ),
            make_ping(NOON, "2.403714", source_file="b")
            | {"ping_ts": "2025-01-08T13:00:00+01:00"},
            make_ping(NOON, "2.403712", source_file="c"),
            make_ping(NOON, "2.403715", source_file="d"),
        ],
    )
    assert values(fact_df, "source_file", "latitude") == [
        ("b", Decimal("2.403714")),
        ("d", Decimal("2.403715")),
    ]
    assert pings.deduplicate_pings(fact_df).exceptAll(fact_df).isEmpty()


def test_null_keys_compare_equal_and_are_omitted_from_ping_id(spark):
    fact_df = make_ping_fact(
        spark,
        [
            make_ping(NOON, None, "-0.000001", None),
            make_ping(NOON, "NaN", "0.000001", None),
        ],
    )
    expected_id = spark.sql("SELECT md5('2025-01-08 12:00:00.000000|0.00000')").first()[
        0
    ]
    assert values(fact_df, "ping_id") == [expected_id]


@pytest.mark.parametrize("partitions", [1, 7])
def test_exactly_one_record_is_unflagged_even_among_identical_rows(spark, partitions):
    original = make_ping(NOON, source_row_number=1)
    retry = make_ping(NOON, source_row_number=2)
    cleaned_df = make_clean_pings(
        spark,
        [retry] * 20
        + [original] * 30
        + [make_ping(minutes_after_noon(1), source_row_number=3)],
    ).repartition(partitions)
    counts_df = (
        pings.flag_duplicates(cleaned_df)
        .groupBy("source_row_number", "is_duplicate_flag")
        .count()
    )
    assert values(counts_df, *counts_df.columns) == [
        (1, False, 1),
        (1, True, 29),
        (2, True, 20),
        (3, False, 1),
    ]
    retries_df = pings.count_retries(cleaned_df)
    assert values(
        retries_df, "received_rows", "unique_pings", "duplicate_rows", "max_copies"
    ) == [(51, 2, 49, 50)]


def test_late_arrival_counts_ignore_late_duplicates(spark):
    fact_df = make_ping_fact(
        spark,
        [
            make_ping(NOON),
            make_ping(NOON, ingested_at=minutes_after_noon(days=5)),
            make_ping(minutes_after_noon(1), ingested_at=minutes_after_noon(hours=12)),
        ],
    )
    assert values(
        pings.count_late_arrivals(fact_df), "total_pings", "late_pings", "max_days_late"
    ) == [(2, 1, 1)]


def test_pre_epoch_timestamps_truncate_to_start_of_hour(spark):
    fact_df = make_ping_fact(
        spark, [make_ping(datetime(1969, 12, 31, 23, 30, tzinfo=UTC))]
    )
    assert values(pings.compute_hourly_availability(fact_df), "hour_ts") == [
        datetime(1969, 12, 31, 23, tzinfo=UTC)
    ]


def test_rolling_windows_count_distinct_drivers_over_calendar_days(spark):
    activity = [(0, 1), (0, 1), (0, 2), (6, 1), (7, 3), (28, 4), (29, None)]
    counts_df = pings.estimate_rolling_active_drivers(
        make_clean_pings(
            spark,
            [
                make_ping(minutes_after_noon(days=day), driver_id=driver_id)
                for day, driver_id in activity
            ],
        )
    )
    estimates = values(
        counts_df, "drivers_1d", "drivers_7d", "drivers_28d", by="event_date"
    )
    assert estimates == [(2, 2, 2), (1, 2, 2), (1, 2, 3), (1, 1, 3)]


def test_rolling_estimates_are_close_to_exact_counts(spark, large_feeds):
    daily_drivers_sql = f"SELECT event_date, list(DISTINCT driver_id) FROM ({build_sql_definition('gps_clean')}) WHERE driver_id NOT NULL"
    drivers_by_date = dict(
        zip(
            *run_sql(large_feeds, f"{daily_drivers_sql} GROUP BY 1")
            .to_pydict()
            .values()
        )
    )
    estimates = active_drivers_approx(spark, large_feeds).collect()
    assert {row.event_date for row in estimates} == set(drivers_by_date)
    for row in estimates:
        for window_days in (1, 7, 28):
            expected_drivers = {
                driver_id
                for days_ago in range(window_days)
                for driver_id in drivers_by_date.get(
                    row.event_date - timedelta(days_ago), []
                )
            }
            assert row[f"drivers_{window_days}d"] == pytest.approx(
                len(expected_drivers), rel=0.05, abs=2
            )
