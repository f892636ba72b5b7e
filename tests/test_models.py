"""Tests for model accuracy on held-out data and for leakage of future data into predictions."""

import math
import random
from datetime import UTC, date, datetime

import numpy as np
import pytest

from tests.builders import NOON, minutes_after_noon, feed, create_df, values
from tiffinlake.models import churn, delivery_time, demand, surge_fees
from tiffinlake.models.store import get_latest_model_path, save_model
from tiffinlake.plans.pricing.jobs import surge_fee_recommendation


@pytest.mark.parametrize(
    ("history", "expected"),
    [([], [30, 40]), ([{"delivered_at": minutes_after_noon(20)}], [20, 20])],
)
def test_delivery_time_model_handles_little_or_no_training_data(
    spark, warehouse, history, expected
):
    deliveries = delivery_time.get_delivery_durations(
        feed(spark, "app_orders", history)
    )
    save_model(
        warehouse, "delivery_time", delivery_time.DeliveryTimeModel.fit(deliveries)
    )
    model = delivery_time.DeliveryTimeModel.load(
        spark, get_latest_model_path(warehouse, "delivery_time")
    )
    orders = feed(spark, "app_orders", [{"promised_eta_minutes": 40}, {}])
    assert values(model.predict(orders), "predicted_minutes") == pytest.approx(expected)


def rank_churn_factors(spark, drivers, pickups=()):
    """Return churn factors in rank order for drivers given as (vehicle_type, active_days, last_active_day, churned)."""
    rng = random.Random(5)
    activity_df = create_df(
        spark,
        "driver_id bigint, onboarding_date date, vehicle_type string, active_days bigint, last_active_day int,"
        "churned boolean, offers double, accepted_offers double, payouts double, pay double, bonus double",
        [
            (
                driver_id,
                NOON.date(),
                *driver,
                offers,
                offers * rng.random(),
                15.0,
                rng.uniform(100, 200),
                0.0,
            )
            for driver_id, driver in enumerate(drivers)
            for offers in [driver[1] * rng.uniform(2, 4)]
        ],
    )
    pickups_df = create_df(
        spark,
        "driver_id bigint, created_at timestamp, wait_until_ready_minutes double",
        pickups,
    )
    return churn.churn_factors(activity_df, pickups_df).orderBy("effect_rank").collect()


def test_simulated_churn_cause_ranks_first_despite_shorter_tenure_of_churned_drivers(
    spark,
):
    rng, drivers, pickups = random.Random(4), [], []
    for driver_id in range(300):
        wait_minutes = rng.uniform(0, 20)
        pickups += [
            (driver_id, NOON, wait_minutes),
            (driver_id, minutes_after_noon(days=40), rng.uniform(0, 200)),
        ]
        churned = wait_minutes + rng.gauss(0, 3) > 10
        last_active_day = rng.randrange(4, 12) if churned else 29
        active_days = 1 + sum(rng.random() < 0.6 for _ in range(last_active_day))
        drivers.append(
            (
                rng.choice(["Bicycle", " bicycle", "car", None]),
                active_days,
                last_active_day,
                churned,
            )
        )
    ranking = rank_churn_factors(spark, drivers, pickups)
    assert ranking[0].factor == "minutes_waited_per_pickup"
    assert (
        ranking[0].odds_ratio > 2 and ranking[0].avg_churned > ranking[0].avg_retained
    )
    assert {row.factor for row in ranking if row.factor_group == "vehicle"} == {
        "bicycle",
        "car",
        "unknown",
    }


def test_rare_vehicle_type_can_rank_first_and_inactive_drivers_are_reported_separately(
    spark,
):
    baseline_drivers = [
        (f"vehicle {index % 9}", 15, 29, index % 5 == 0) for index in range(360)
    ]
    ranking = rank_churn_factors(
        spark,
        baseline_drivers
        + [("handcart", 15, 29, True)] * 20
        + [("car", 0, None, True)] * 8,
    )
    assert (ranking[0].factor, ranking[0].avg_churned, ranking[0].avg_retained) == (
        "handcart",
        20 / 92,
        0,
    )
    assert sum(row.factor_group == "vehicle" for row in ranking) == 10
    assert tuple(ranking[-1]) == (17, "workload", "never_worked", None, 0.08, 0, 388)
    assert [row.measured_drivers for row in rank_churn_factors(spark, [])] == [0] * 7


def test_forecast_excludes_target_week_and_dampens_promotion_spike(spark):
    week_start = datetime(2025, 1, 6, tzinfo=UTC)
    baseline_times = [
        minutes_after_noon(days=-day) for day in range(3, 59) for _ in range(2)
    ]
    order_times = [*baseline_times, *[minutes_after_noon(days=-7)] * 500, *[NOON] * 500]
    orders = feed(
        spark,
        "app_orders",
        [
            {"dropoff_geo_area_id": 1, "created_at": created_at}
            for created_at in order_times
        ],
    )
    areas = feed(spark, "geo_areas", [{"geo_area_id": 1}, {"geo_area_id": 2}])
    rows = values(
        demand.forecast_week(orders, areas, week_start),
        "geo_area_id",
        "hour_ts",
        "predicted_orders",
    )
    assert len(rows) == 2 * 168
    for area_id, hour_ts, predicted in rows:
        assert predicted == pytest.approx(
            2 if (area_id, hour_ts.hour) == (1, 12) else 0, rel=0.3
        )


def test_forecast_includes_old_orders_with_decayed_weight(spark):
    rows = [
        {
            "dropoff_geo_area_id": area_id,
            "created_at": minutes_after_noon(weeks=-age_weeks),
        }
        for area_id, age_weeks in [(1, 1), (2, 13)]
    ]
    areas = feed(spark, "geo_areas", [{"geo_area_id": 1}, {"geo_area_id": 2}])
    forecast = demand.forecast_week(
        feed(spark, "app_orders", rows), areas, datetime(2025, 1, 6, tzinfo=UTC)
    )
    recent, old = values(
        forecast.filter("predicted_orders > 0"), "predicted_orders", by="geo_area_id"
    )
    assert old == pytest.approx(recent / 16)


def test_fee_increase_scales_with_driver_shortage_up_to_cap(spark):
    hourly_rows = [
        (1, 10, 9, "NORMAL"),
        (1, 4, 0, "LOW_VOLUME"),
        (1, 10, 5, "DRIVER_SCARCITY"),
    ]
    hourly_rows += [
        (1, 20, 5, "DRIVER_SCARCITY"),
        (1, 10, 0, "NO_SUPPLY"),
        (2, 10, 0, "NO_SUPPLY"),
    ]
    signals = create_df(
        spark,
        "hour_ts timestamp, geo_area_id bigint, orders_placed bigint, active_drivers bigint, surge_signal string,"
        "late_orders bigint",
        [
            (minutes_after_noon(hours=offset), *row, 0)
            for offset, row in enumerate(hourly_rows)
        ],
    )
    rates = create_df(
        spark,
        "geo_area_id bigint, usual_delivery_fee double, usual_surge_bonus double",
        [(1, 6.0, 2.0), (2, 3.0, 2.0)],
    )
    fees = surge_fees.recommend_fees(signals, rates)
    assert values(fees, "recommended_fee_increase", by="hour_ts") == [0, 0, 2, 3, 4, 3]


def test_fees_increase_in_all_surge_hours_and_no_others(spark, sample_feeds):
    hourly_rows = surge_fee_recommendation(spark, sample_feeds).collect()
    surge_flags = [
        row.surge_signal not in ("LOW_VOLUME", "NORMAL") for row in hourly_rows
    ]
    assert any(surge_flags)
    assert [row.recommended_fee_increase > 0 for row in hourly_rows] == surge_flags
    assert all(
        row.recommended_delivery_fee <= 2 * row.usual_delivery_fee
        for row in hourly_rows
    )
