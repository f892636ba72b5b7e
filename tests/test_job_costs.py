"""Tests that jobs reading GPS pings keep shuffle volume to a minimum."""

import pytest

from tests.builders import minutes_after_noon, write_feeds, make_status_event, values
from tests.shuffles import get_plan_metric, recording_checkpoints, generate_steady_pings
from tiffinlake.operators import pings
from tiffinlake.plans.drivers import jobs as drivers
from tiffinlake.plans.fulfillment.jobs import area_traffic_hourly
from tiffinlake.plans.orders.jobs import fact_calendar_keys
from tiffinlake.plans.pings.jobs import zone_supply_hourly
from tiffinlake.sources.feeds import get_feed_path

PING_COUNT = 6000


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Write synthetic feeds with six continuously moving drivers and one order in transit for eight hours."""
    order = {"order_id": 1, "driver_id": 1}
    source_dir = write_feeds(
        tmp_path_factory.mktemp("steady"),
        app_orders=[
            order
            | {
                "created_at": minutes_after_noon(0),
                "picked_up_at": minutes_after_noon(10),
                "delivered_at": minutes_after_noon(490),
            }
        ],
        assignment_attempts=[
            order
            | {
                "assigned_ts": minutes_after_noon(1),
                "accepted_ts": minutes_after_noon(2),
            }
        ],
        order_status_audit=[make_status_event(1, "ACCEPTED", minutes_after_noon(2))],
        app_drivers=[{"driver_id": 9, "onboarding_date": minutes_after_noon(0).date()}],
        geo_areas=[
            {
                "geo_area_id": 1,
                "neighborhood_canonical": "quay",
                "latitude": 2,
                "longitude": 1,
            }
        ],
        settlement_lines=[],
    )
    generate_steady_pings(spark, 6, PING_COUNT // 6).write.parquet(
        get_feed_path(source_dir, "gps_pings")
    )
    return source_dir


def run_with_shuffle_count(job, spark, source, **options):
    """Run the job and return its rows and the number of shuffle records written, including for checkpoints."""
    with recording_checkpoints(spark) as checkpoints:
        result = job(spark, source, **options)
    return result.collect(), sum(
        get_plan_metric([*checkpoints, result], "shuffleRecordsWritten")
    )


def test_calendar_keys_shuffle_pings_once_per_dependent_fact(spark, source):
    rows, shuffle_records = run_with_shuffle_count(fact_calendar_keys, spark, source)
    assert (
        sum(row.fact_rows for row in rows if row.fact_name == "gps_dedup") == PING_COUNT
    )
    assert values(spark.table("driver_assignment_facts_keyed"), "first_move_ts") == [
        minutes_after_noon(4)
    ]
    assert shuffle_records < 2.2 * PING_COUNT


def test_routes_reshuffle_only_delivery_pings(spark, source):
    [route], shuffle_records = run_with_shuffle_count(
        drivers.order_delivery_routes, spark, source
    )
    assert (route.ping_count, route.longest_gap_seconds) == (961, 30)
    assert shuffle_records < 1.5 * PING_COUNT


def test_zone_supply_deduplicates_pings_once(spark, source, warehouse, monkeypatch):
    original_deduplicate = pings.deduplicate_pings
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    def deduplicate_and_count(clean_df):
        deduplicated_df = original_deduplicate(clean_df)
        return deduplicated_df.mapInArrow(count_rows, deduplicated_df.schema)

    monkeypatch.setattr(pings, "deduplicate_pings", deduplicate_and_count)
    assert (
        values(zone_supply_hourly(spark, source, warehouse.path), "active_drivers")
        == [6] * 9
    )
    assert values(warehouse.read("gps_supply_zones"), "ping_count") == [PING_COUNT]
    assert row_counter.value == PING_COUNT


def test_area_traffic_computes_steps_without_reshuffling_pings(spark, source):
    rows, shuffle_records = run_with_shuffle_count(area_traffic_hourly, spark, source)
    assert sum(row.step_count for row in rows) == 960
    assert shuffle_records < 1.15 * PING_COUNT


def test_shared_login_detection_does_not_reshuffle_pings(spark, source):
    rows, shuffle_records = run_with_shuffle_count(
        drivers.driver_shared_logins, spark, source
    )
    assert [(row.steps, row.jumps) for row in rows] == [(999, 0)] * 6
    assert shuffle_records < 1.15 * PING_COUNT


def test_scorecard_shuffles_pings_once_and_checkpoints_only_aggregates(spark, source):
    with recording_checkpoints(spark) as checkpoints:
        scorecard = drivers.driver_scorecard_weekly(spark, source)
    assert values(scorecard, "total_pings", "orders_with_accepted_event") == [
        (1000, 0)
    ] * 5 + [(1000, 1)]
    assert (
        sum(get_plan_metric(checkpoints, "shuffleRecordsWritten")) < 1.15 * PING_COUNT
    )
    assert sum(checkpoint.count() for checkpoint in checkpoints) == 6 * 9 + 1


def test_roster_shuffles_pings_once_without_checkpointing(spark, source):
    with recording_checkpoints(spark) as checkpoints:
        rows, shuffle_records = run_with_shuffle_count(
            drivers.driver_roster_weekly,
            spark,
            source,
            as_of=minutes_after_noon(0).date(),
        )
    assert sorted(row.total_pings for row in rows) == [0] + [1000] * 6
    assert shuffle_records < 1.15 * PING_COUNT
    assert not checkpoints
