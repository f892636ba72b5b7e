"""Tests for the order, event, fulfillment, pricing, customer and calendar operators."""

import math
from collections import defaultdict
from datetime import UTC, date, datetime

import pytest

from tests.builders import (
    NOON,
    minutes_after_noon,
    write_feeds,
    make_status_event,
    feed,
    create_df,
    make_vendor_row,
    values,
)
from tests.comparison import run_sql
from tiffinlake.operators import (
    calendar,
    customers,
    events,
    fulfillment,
    pricing,
    quality,
)
from tiffinlake.operators.orders import order_headers, compute_order_metrics_by_period
from tiffinlake.plans.definitions import build_sql_definition
from tiffinlake.plans.fulfillment.jobs import (
    delivery_time_percentiles,
    order_fulfillment,
)
from tiffinlake.plans.orders.jobs import order_facts
from tiffinlake.plans.quality.jobs import order_column_profile


@pytest.mark.parametrize(
    "dump",
    [
        [{"order_id": 1}] * 2,
        [{"order_id": None}],
        [{"order_id": 1, "created_at": None}],
    ],
)
def test_invalid_order_dump_is_rejected_before_any_write(
    spark, warehouse, tmp_path, dump
):
    with pytest.raises(quality.DataQualityError):
        order_facts(spark, write_feeds(tmp_path, app_orders=dump), warehouse.path)
    assert warehouse.table_names() == []


def test_order_metrics_include_total_row_for_empty_input(spark):
    metrics_df = compute_order_metrics_by_period(
        order_headers(feed(spark, "app_orders"))
    )
    assert values(metrics_df, *metrics_df.columns) == [("ALL", None, 0, 0, 0, 0, None)]


def test_delivery_time_buckets_use_order_timestamps_without_audit_log(spark, tmp_path):
    cases = {
        minutes_after_noon(-5): ("0-30", False),
        minutes_after_noon(30): ("0-30", False),
        minutes_after_noon(30, microseconds=1): ("31-45", False),
        minutes_after_noon(45): ("31-45", False),
        minutes_after_noon(45, microseconds=1): ("46-60", True),
        minutes_after_noon(60, seconds=1): ("60+", True),
        None: ("UNKNOWN", None),
    }
    orders = [
        {"order_id": order_id, "vendor_id": 1, "delivered_at": delivered_at}
        for order_id, delivered_at in enumerate(cases)
    ]
    mart_df = order_fulfillment(
        spark,
        write_feeds(
            tmp_path, app_orders=orders, vendor_sheet=[make_vendor_row(1, 0)] * 2
        ),
    )
    assert values(
        mart_df, "delivery_time_bucket", "is_late_delivery_45m", by="order_id"
    ) == list(cases.values())


def test_stage_times_use_the_earliest_event_of_each_status(spark):
    status_minutes = {
        "COOKING": 2,
        "READY": 10,
        "ARRIVED_AT_VENDOR": 12,
        "PICKED_UP": 15,
        "CANCELLED": 20,
    }
    audit_log = [
        make_status_event(1, status, minutes_after_noon(minute + delay))
        for status, minute in status_minutes.items()
        for delay in (0, 0, 7)
    ]
    audit_log += [
        make_status_event(2, "READY", minutes_after_noon(5)),
        make_status_event(2, "CANCELLED", minutes_after_noon(5)),
        make_status_event(2, "cooking", minutes_after_noon(1)),
    ]
    orders_df = feed(
        spark, "app_orders", [{"order_id": order_id} for order_id in (1, 2, 3)]
    ).select("order_id")
    stage_times_df = fulfillment.with_stage_times(
        orders_df, feed(spark, "order_status_audit", audit_log)
    )
    unknown = (None, None, None, False)
    assert values(stage_times_df, *stage_times_df.columns) == [
        (1, 8, 3, 0, True),
        (2, *unknown),
        (3, *unknown),
    ]


def test_wait_ranking_breaks_ties_by_vendor_id(spark):
    wait_times = [
        (3, 0.1),
        (3, 0.2),
        (2, 0.15),
        (1, 0.3),
        (1, 0.0),
        (4, 9.0),
        (None, 99.0),
        (5, None),
    ]
    stage_times_df = create_df(
        spark, "vendor_id bigint, wait_until_ready_minutes double", wait_times
    )
    dimension_df = create_df(
        spark,
        "vendor_id bigint, vendor_name string, is_current boolean",
        [(4, "Slow", True)],
    )
    ranking_df = fulfillment.rank_vendors_by_wait(stage_times_df, dimension_df, top=3)
    assert values(ranking_df, "wait_rank", "vendor_id", "vendor_name") == [
        (1, 4, "Slow"),
        (2, 1, None),
        (3, 2, None),
    ]


def test_percentile_rank_error_is_within_half_a_percent(spark, large_feeds):
    cycle_times = defaultdict(list)
    for order in run_sql(
        large_feeds, build_sql_definition("order_fulfillment")
    ).to_pylist():
        if order["delivery_cycle_minutes"] is not None:
            month = order["placed_ts"].date().replace(day=1)
            cycle_times[order["neighborhood_canonical"], month].append(
                order["delivery_cycle_minutes"]
            )
    rows = delivery_time_percentiles(spark, large_feeds).collect()
    assert len(rows) == len(cycle_times)
    for neighborhood, month, count, *percentiles in rows:
        sorted_times = sorted(cycle_times[neighborhood, month])
        assert count == len(sorted_times)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert sorted_times[min_rank - 1] <= value <= sorted_times[max_rank - 1]


def test_order_dump_backfills_only_statuses_missing_from_audit_log(spark):
    orders_df = feed(
        spark,
        "app_orders",
        [
            {
                "order_id": 1,
                "accepted_at": minutes_after_noon(2),
                "delivered_at": minutes_after_noon(30),
            }
        ],
    )
    audit_df = feed(
        spark,
        "order_status_audit",
        [
            make_status_event(1, "ACCEPTED", minutes_after_noon(3)),
            make_status_event(1, "DELIVERED", None),
        ],
    )
    combined_df = events.combine_events(
        events.deduplicate_logged_events(audit_df), orders_df
    )
    assert values(combined_df, "status_ts", "status", "event_source") == [
        (NOON, "PLACED", "derived_from_orders"),
        (minutes_after_noon(3), "ACCEPTED", "audit_log"),
        (minutes_after_noon(30), "DELIVERED", "derived_from_orders"),
    ]


def test_events_with_equal_timestamps_follow_lifecycle_order(spark):
    audit_log = [
        make_status_event(1, status, NOON) for status in ("ARRIVED", "READY", "PLACED")
    ] + [make_status_event(1, "DELIVERED", minutes_after_noon(days=2))]
    durations_df = events.compute_status_durations(
        events.deduplicate_logged_events(
            feed(spark, "order_status_audit", audit_log * 2)
        )
    )
    assert values(
        durations_df, "event_number", "status", "next_status", "minutes_in_status"
    ) == [
        (1, "PLACED", "READY", 0),
        (2, "READY", "ARRIVED", 0),
        (3, "ARRIVED", "DELIVERED", 2880),
        (4, "DELIVERED", None, None),
    ]


def test_surge_thresholds(spark):
    cases = {
        (4, 4, 0): "LOW_VOLUME",
        (5, 5, 0): "NO_SUPPLY",
        (10, 3, 1): "SERVICE_DEGRADED",
        (10, 2, 5): "DRIVER_SCARCITY",
        (10, 2, 6): "NORMAL",
    }
    hourly_rows = [
        (minutes_after_noon(hours=hour), *counts) for hour, counts in enumerate(cases)
    ]
    hourly_df = create_df(
        spark,
        "hour_ts timestamp, orders_placed bigint, late_orders bigint, active_drivers bigint",
        hourly_rows,
    )
    supply_df = hourly_df.filter("active_drivers > 0").select(
        "hour_ts", "active_drivers"
    )
    signals_df = pricing.compute_surge_signals(
        hourly_df.drop("active_drivers"), supply_df
    )
    assert values(signals_df, "surge_signal", by="hour_ts") == list(cases.values())


def test_calendar_truncates_fractional_seconds_and_uses_iso_weeks(spark):
    timestamps = [
        datetime(2024, 12, 28, 23, 59, 59, 999999, tzinfo=UTC),
        datetime(2024, 12, 30, 6, tzinfo=UTC),
    ]
    facts_df = create_df(spark, "paid_at timestamp", [(ts,) for ts in timestamps])
    keyed_df = calendar.with_calendar_keys(facts_df, "paid_at", prefix="paid")
    keyed_df = calendar.with_time_of_day(
        keyed_df, calendar.build_time_dimension(spark), "paid_time_id"
    )
    actual = values(keyed_df, "paid_date_id", "paid_time_id", "part_of_day")
    assert actual == [(20241228, 235959, "EVENING"), (20241230, 60000, "MORNING")]
    date_rows = values(
        calendar.build_date_dimension(facts_df, "paid_at"),
        "date_id",
        "week",
        "year",
        "is_weekend",
    )
    assert date_rows == [
        (20241228, 52, 2024, True),
        (20241229, 52, 2024, True),
        (20241230, 1, 2024, False),
    ]


def test_retention_counts_only_orders_in_next_calendar_month(spark):
    order_days = {1: [0, 30], 2: [0, 5, 60], 3: [0, 30]}
    order_rows = [
        {"customer_id": customer_id, "created_at": minutes_after_noon(days=day)}
        for customer_id in order_days
        for day in order_days[customer_id]
    ]
    orders_df = feed(spark, "app_orders", order_rows)
    customer_rows = [
        {"customer_id": 1, "acquisition_channel": " Social "},
        {"customer_id": 2, "acquisition_channel": "social"},
        {"customer_id": 3, "acquisition_channel": "social", "is_test_user": True},
    ]
    dimension_df = customers.build_customer_dimension(
        feed(spark, "app_customers", customer_rows), orders_df
    )
    for as_of, is_complete in ((date(2025, 2, 28), False), (date(2025, 3, 1), True)):
        cohorts_df = customers.compute_next_month_retention(
            dimension_df, orders_df, as_of
        )
        assert values(cohorts_df, *cohorts_df.columns) == [
            ("social", date(2025, 1, 1), 2, 1, 0.5, is_complete)
        ]


def test_top_customers_include_ties_at_cutoff(spark):
    purchases = [
        (1, 300, 7),
        (1, 300, 4),
        (1, 1, None),
        (1, 1, None),
        (2, 500, None),
        (3, 500, 9),
        (4, 9999, 4),
    ]
    purchases += [(customer_id, 10, 4) for customer_id in range(10, 108)]
    order_rows = [
        {
            "customer_id": customer_id,
            "subtotal_amount": amount,
            "dropoff_geo_area_id": area_id,
            "delivered_at": minutes_after_noon(30),
        }
        for customer_id, amount, area_id in purchases
    ]
    top_customers_df = customers.find_top_customers(
        order_headers(feed(spark, "app_orders", order_rows)),
        feed(spark, "app_customers", [{"customer_id": 4, "is_test_user": True}]),
        feed(
            spark, "geo_areas", [{"geo_area_id": 4, "neighborhood_canonical": "Quay"}]
        ),
    )
    actual = values(
        top_customers_df,
        "customer_id",
        "value_rank",
        "top_geo_area_id",
        "top_neighborhood",
    )
    assert actual == [(1, 1, 4, "Quay"), (2, 2, None, None), (3, 2, 9, None)]


def test_profile_distinguishes_empty_string_from_null(spark):
    df = create_df(
        spark,
        "text string, nothing int",
        [("", None), ("a", None), ("A", None), ("a", None), (None, None)],
    )
    profile_df = quality.profile_columns(df)
    assert values(profile_df, *profile_df.columns) == [
        ("nothing", 5, 5, 0),
        ("text", 5, 1, 3),
    ]


def test_profile_is_close_to_exact_counts(spark, large_feeds):
    orders = run_sql(large_feeds, "FROM app_orders")
    profile = order_column_profile(spark, large_feeds).collect()
    assert [row.column_name for row in profile] == orders.column_names
    for name, row_count, null_count, approx_distinct in profile:
        assert (row_count, null_count) == (orders.num_rows, orders[name].null_count)
        assert approx_distinct == pytest.approx(
            len(orders[name].drop_null().unique()), rel=0.05, abs=2
        )
