"""Boundary tests for driver ghosting, scorecards, dispatch, distance, sessions and churn."""

from datetime import date, timedelta

import pytest

from tests.builders import (
    NOON,
    minutes_after_noon,
    make_status_event,
    feed,
    create_df,
    make_ping,
    make_ping_fact,
    values,
)
from tiffinlake.operators import dispatch, drivers, ghosting
from tiffinlake.operators.vendors import get_pickup_positions

ACCEPTED = "order_id bigint, driver_id bigint, accepted_ts timestamp"
METERS_PER_DEGREE = 111_194.9266


def test_ghosting_status_classification(spark):
    cases = [
        ([(-0.01, 2.4), (10, 2.5)], "NO_GPS_AFTER_ACCEPTED", 0),
        ([(0, 2.4)], "ONLY_ONE_GPS_PING", 0),
        ([(0, 2.4), (9, 2.40044)], "LOW_MOVEMENT_<=50M", 48.926),
        ([(0, 2.4), (9, 2.40045)], "MOVED", 50.038),
        ([(0, 2.4), (4, 2.5), (9, 2.4)], "LOW_MOVEMENT_<=50M", 0),
        ([(0, 2.4), (0, None), (9, 2.4)], "MOVED", None),
    ]
    raw_pings = [
        make_ping(minutes_after_noon(3 + minute), latitude, driver_id=i)
        for i, (gps_track, _, _) in enumerate(cases)
        for minute, latitude in gps_track
    ]
    accepted_df = create_df(
        spark, ACCEPTED, [(i, i, minutes_after_noon(3)) for i in range(len(cases))]
    )
    ghosting_df = ghosting.detect_ghosting(
        accepted_df, make_ping_fact(spark, raw_pings * 2)
    )
    actual = values(
        ghosting_df,
        "ghosting_status",
        "movement_meters",
        "is_ghosting_candidate",
        by="order_id",
    )
    assert actual == [
        (status, pytest.approx(meters, abs=0.001), status != "MOVED")
        for _, status, meters in cases
    ]


def test_ghosting_window_and_distance_are_configurable(spark):
    pings_df = make_ping_fact(
        spark,
        [
            make_ping(NOON, 2.4),
            make_ping(minutes_after_noon(2), 2.401),
            make_ping(minutes_after_noon(4), 2.5),
        ],
    )
    rule = ghosting.GhostingRule(timedelta(minutes=3), 200)
    ghosting_df = ghosting.detect_ghosting(
        create_df(spark, ACCEPTED, [(1, 1, NOON)]), pings_df, rule
    )
    assert values(ghosting_df, "ping_count", "ghosting_status") == [
        (2, "LOW_MOVEMENT_<=200M")
    ]


def test_accepted_orders_require_a_driver_and_use_earliest_exact_status_match(spark):
    orders_df = create_df(
        spark, "order_id bigint, driver_id bigint", [(1, 1), (2, None), (3, 1)]
    )
    events = [
        make_status_event(1, "ACCEPTED", minutes_after_noon(5)),
        make_status_event(1, "ACCEPTED", minutes_after_noon(2)),
        make_status_event(1, "accepted", minutes_after_noon(1)),
    ]
    events += [
        make_status_event(2, "ACCEPTED", NOON),
        make_status_event(3, "ACCEPTED", None),
        make_status_event(4, "ACCEPTED", NOON),
    ]
    accepted_df = ghosting.accepted_orders(
        orders_df, feed(spark, "order_status_audit", events)
    )
    assert values(accepted_df, "order_id", "accepted_ts") == [
        (1, minutes_after_noon(2))
    ]


def test_moving_away_from_vendor_sets_refined_ghosting_flag(spark):
    vendor_rows = [
        {
            "vendor_id": 9,
            "pickup_latitude": 2.3,
            "pickup_longitude": 0.01,
            "ingested_at": minutes_after_noon(days=-2),
        },
        {
            "vendor_id": 9,
            "pickup_latitude": 2.5,
            "pickup_longitude": 0.01,
            "ingested_at": minutes_after_noon(days=-1),
        },
        {"vendor_id": 9, "pickup_latitude": 2.3},
    ]
    raw_pings = [
        make_ping(NOON, 2.4, driver_id=1),
        make_ping(minutes_after_noon(5), 2.41, driver_id=1),
    ]
    raw_pings += [
        make_ping(NOON, 2.4, driver_id=2),
        make_ping(minutes_after_noon(5), 2.39, driver_id=2),
    ]
    accepted_df = create_df(
        spark,
        f"{ACCEPTED}, vendor_id bigint",
        [(1, 1, NOON, 9), (2, 2, NOON, 9), (3, 2, NOON, None)],
    )
    pickups_df = get_pickup_positions(feed(spark, "vendor_sheet", vendor_rows))
    approach_df = ghosting.assess_pickup_approach(
        accepted_df, make_ping_fact(spark, raw_pings), pickups_df
    )
    actual = values(
        approach_df, "moved_toward_pickup", "is_ghosting_refined", by="order_id"
    )
    assert actual == [(True, False), (False, True), (None, False)]


def test_scorecard_thresholds(spark):
    cases = {
        (10, 5, 1): "HIGH_GHOSTING",
        (9, 5, 5): "OK",
        (10, 4, 4): "OK",
        (10, 6, 1): "OK",
        (0, 0, 0): "INACTIVE",
    }
    hourly_rows, order_rows = [], []
    for driver_id, (online_hours, accepted_count, ghosted_count) in enumerate(cases):
        hourly_rows += [
            (driver_id, minutes_after_noon(hours=hour), 2, True)
            for hour in range(online_hours)
        ]
        order_rows += [
            (driver_id, NOON, i < ghosted_count) for i in range(accepted_count)
        ]
    scorecard_df = ghosting.build_weekly_scorecard(
        create_df(
            spark,
            "driver_id bigint, hour_ts timestamp, ping_count bigint, is_active_in_hour boolean",
            hourly_rows,
        ),
        create_df(
            spark,
            "driver_id bigint, accepted_ts timestamp, is_ghosting_candidate boolean",
            order_rows,
        ),
        create_df(
            spark,
            "driver_id bigint, week_start_date date",
            [(0, date(2025, 1, 6)), (4, date(2025, 1, 6))],
        ),
    )
    assert values(scorecard_df, "driver_week_status", by="driver_id") == list(
        cases.values()
    )


def test_offers_are_numbered_and_outcome_is_attributed_to_last_accepted_offer(spark):
    offers = [
        {
            "order_id": 1,
            "driver_id": 1,
            "assigned_ts": NOON,
            "accepted_ts": minutes_after_noon(1),
            "rejected_ts": minutes_after_noon(2),
        },
        {"order_id": 1, "driver_id": 1, "assigned_ts": NOON},
        {
            "order_id": 1,
            "driver_id": 2,
            "assigned_ts": minutes_after_noon(hours=3),
            "accepted_ts": minutes_after_noon(hours=3),
        },
        {"order_id": 1, "driver_id": 3, "assigned_ts": minutes_after_noon(days=1)},
        {"order_id": 1, "assigned_ts": NOON},
    ]
    raw_pings = [
        make_ping(minutes_after_noon(1), None),
        make_ping(minutes_after_noon(2), 2.4),
        make_ping(minutes_after_noon(3), 2.4004),
        make_ping(minutes_after_noon(4), 2.4005),
        make_ping(minutes_after_noon(5), 2.4),
    ]
    audit_df = feed(
        spark,
        "order_status_audit",
        [make_status_event(1, "DELIVERED", minutes_after_noon(hours=4))],
    )
    assignments_df = dispatch.build_assignment_facts(
        feed(spark, "assignment_attempts", offers * 2),
        make_ping_fact(spark, raw_pings),
        audit_df,
    )
    rows = values(
        assignments_df,
        "assignment_attempt",
        "driver_id",
        "first_move_ts",
        "dropoff_ts",
        "assignment_id",
    )
    expected = [
        (1, 1, minutes_after_noon(4), None),
        (2, 1, None, None),
        (3, 2, None, minutes_after_noon(hours=4)),
        (4, 3, None, None),
    ]
    assert [row[:-1] for row in rows] == expected
    assert len({row[-1] for row in rows}) == 4


def test_daily_distance_skips_invalid_coordinates_spans_gaps_and_resets_at_midnight(
    spark,
):
    raw_pings = [
        make_ping(NOON, 2.4),
        make_ping(minutes_after_noon(1), 0, 0),
        make_ping(minutes_after_noon(hours=1), 95),
        make_ping(minutes_after_noon(hours=5), 2.5),
        make_ping(minutes_after_noon(hours=12), 3),
    ]
    activity_df = drivers.compute_daily_activity(make_ping_fact(spark, raw_pings))
    actual = values(activity_df, "active_minutes", "distance_meters", by="event_date")
    assert actual == [(2.0, pytest.approx(0.1 * METERS_PER_DEGREE)), (0.5, 0)]


def test_route_time_bounds_are_inclusive(spark):
    orders = [
        {
            "order_id": 1,
            "driver_id": 1,
            "picked_up_at": NOON,
            "delivered_at": minutes_after_noon(20),
        },
        {"order_id": 2, "driver_id": 1, "picked_up_at": NOON, "delivered_at": NOON},
        {
            "order_id": 3,
            "driver_id": 1,
            "picked_up_at": minutes_after_noon(1),
            "delivered_at": NOON,
        },
    ]
    pings_df = make_ping_fact(
        spark,
        [
            make_ping(NOON),
            make_ping(minutes_after_noon(20)),
            make_ping(minutes_after_noon(20, microseconds=1)),
        ],
    )
    routes_df = drivers.compute_delivery_routes(
        feed(spark, "app_orders", orders), pings_df
    )
    assert values(routes_df, "order_id", "ping_count", "longest_gap_seconds") == [
        (1, 2, 1200),
        (2, 1, None),
    ]


def test_gap_of_exactly_five_minutes_does_not_split_session(spark):
    pings_df = make_ping_fact(
        spark,
        [
            make_ping(minutes_after_noon(1)),
            make_ping(minutes_after_noon(6)),
            make_ping(minutes_after_noon(11, microseconds=1)),
            make_ping(minutes_after_noon(9), driver_id=None),
        ],
    )
    sessions_df = drivers.merge_sessions(drivers.build_partial_sessions(pings_df))
    assert values(sessions_df, "session_start", "ping_count") == [
        (minutes_after_noon(1), 2),
        (minutes_after_noon(11, microseconds=1), 1),
    ]


def test_churn_date_is_based_on_last_ping_or_onboarding_date(spark):
    as_of = minutes_after_noon(days=28).date()
    driver_rows = [{"driver_id": driver_id} for driver_id in (1, 2, 4)] + [
        {"driver_id": 3, "onboarding_date": minutes_after_noon(days=-2).date()}
    ]
    pings_df = make_ping_fact(
        spark,
        [
            make_ping(NOON),
            make_ping(minutes_after_noon(days=29)),
            make_ping(minutes_after_noon(days=1), driver_id=2),
        ],
    )
    driver_dim_df = drivers.build_driver_dimension(
        feed(spark, "app_drivers", driver_rows), pings_df, as_of
    )
    actual = values(driver_dim_df, "churn_date", "is_active", by="driver_id")
    assert actual == [
        (as_of, False),
        (None, True),
        (minutes_after_noon(days=26).date(), False),
        (None, True),
    ]


def test_first_month_churn_window_covers_days_30_to_57(spark):
    driver_rows = [
        {
            "driver_id": driver_id,
            "onboarding_date": minutes_after_noon(days=driver_id // 4).date(),
        }
        for driver_id in range(5)
    ]
    ping_days = {0: [-1, 0, 29, 58], 1: [30], 2: [57]}
    pings_df = make_ping_fact(
        spark,
        [
            make_ping(minutes_after_noon(days=day), driver_id=driver_id)
            for driver_id in ping_days
            for day in ping_days[driver_id]
        ],
    )
    outcomes_df = drivers.compute_first_month_outcomes(
        feed(spark, "app_drivers", driver_rows),
        pings_df,
        minutes_after_noon(days=58).date(),
    )
    assert values(outcomes_df, "active_days", "churned", by="driver_id") == [
        (2, True),
        (0, False),
        (0, False),
        (0, True),
    ]
