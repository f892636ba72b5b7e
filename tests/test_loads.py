"""Tests that incremental loads update only the affected rows and are idempotent."""

from datetime import date

import pytest

from tests.builders import (
    NOON,
    Stopped,
    minutes_after_noon,
    write_feeds,
    make_status_event,
    feed,
    make_settlement_line,
    make_vendor_row,
    make_ping,
    stopping_before,
    values,
)
from tests.comparison import assert_matches_reference_sql, assert_tables_equal
from tiffinlake.loads import ghosting, settlements, vendors
from tiffinlake.operators.pings import clean_pings
from tiffinlake.operators.quality import DataQualityError
from tiffinlake.operators.vendors import clean_vendors
from tiffinlake.plans.drivers.jobs import driver_ghosting
from tiffinlake.plans.loads import jobs
from tiffinlake.plans.star import StarSchema
from tiffinlake.sources.layout import DRIVER_GHOSTING, SETTLEMENT_LEDGER


def make_clean_pings(spark, *raw_pings):
    return clean_pings(feed(spark, "gps_pings", raw_pings))


def test_ping_restatement_matches_full_rebuild_and_is_idempotent(
    spark, sample_feeds, warehouse
):
    jobs.gps_late_restatement(spark, sample_feeds, warehouse.path)
    assert jobs.gps_late_restatement(spark, sample_feeds, warehouse.path).isEmpty()
    assert_matches_reference_sql(warehouse.read("gps_dedup"), sample_feeds, "gps_dedup")


def test_settlement_lines_are_deduplicated_across_redelivered_files(
    spark, warehouse, monkeypatch
):
    def make_settlement_file(name, week, *references):
        common_fields = {
            "source_file": name,
            "ingested_at": minutes_after_noon(weeks=week),
            "settlement_date": "pending",
        }
        rows = [
            make_settlement_line(
                reference, 5, source_row_number=index * 70_000, **common_fields
            )
            for index, reference in enumerate(references)
        ]
        return feed(spark, "settlement_lines", rows)

    ledger = warehouse.table(SETTLEMENT_LEDGER)
    settlements.append_settlements(
        ledger, make_settlement_file("cut short", 0, None, None)
    )
    complete_file = make_settlement_file("whole", 1, None, None, "7", None)
    with stopping_before(monkeypatch, SETTLEMENT_LEDGER.name, version=2), pytest.raises(
        Stopped
    ):
        settlements.append_settlements(ledger, complete_file)
    settlements.append_settlements(ledger, complete_file)
    settlements.append_settlements(
        ledger, complete_file.union(make_settlement_file("whole", 2, "7", " 7"))
    )
    assert values(ledger.read(), "reference_id", "occurrence", "ingested_at") == [
        (None, 1, minutes_after_noon(weeks=0)),
        (None, 2, minutes_after_noon(weeks=0)),
        (None, 3, minutes_after_noon(weeks=1)),
        (" 7", 1, minutes_after_noon(weeks=2)),
        ("7", 1, minutes_after_noon(weeks=1)),
    ]


def test_order_dumps_upsert_and_reloading_old_dump_overwrites_only_its_snapshot(
    spark, warehouse, tmp_path
):
    def load_dump(run_name, day, statuses):
        dump = [
            {"order_id": order_id, "status": status}
            for order_id, status in statuses.items()
        ]
        source = write_feeds(tmp_path / run_name, app_orders=dump)
        current = jobs.order_dump_load(
            spark, source, warehouse.path, snapshot_date=date(2025, 1, day)
        )
        rows = values(current, "order_id", "status", *current.columns[-3:])
        return [
            (order_id, status, *(snapshot_date.day for snapshot_date in snapshot_dates))
            for order_id, status, *snapshot_dates in rows
        ]

    load_dump("first", 1, {1: "COOKING", 2: None, 3: "PLACED"})
    second_dump = {1: "DELIVERED", 2: None, 4: "PLACED"}
    expected = [
        (1, "DELIVERED", 1, 2, 2),
        (2, None, 1, 1, 2),
        (3, "PLACED", 1, 1, 1),
        (4, "PLACED", 2, 2, 2),
    ]
    assert load_dump("second", 2, second_dump) == expected
    assert load_dump("repeated", 2, second_dump) == expected
    assert load_dump("old", 1, {1: "READY"}) == expected
    with pytest.raises(DataQualityError):
        load_dump("broken", 3, {None: "PLACED"})
    snapshot_counts = (
        warehouse.read("order_snapshots").groupBy("source_snapshot_date").count()
    )
    assert values(snapshot_counts, *snapshot_counts.columns) == [
        (date(2025, 1, 1), 1),
        (date(2025, 1, 2), 3),
    ]


def test_syncs_merge_incrementally_into_stored_dimension(spark, warehouse):
    def merge(*sheet_rows):
        changes = vendors.merge_syncs(
            warehouse, clean_vendors(feed(spark, "vendor_sheet", sheet_rows))
        )
        return values(changes, "vendor_id", "merge_action", "change_type")

    assert merge(make_vendor_row(1, 0), make_vendor_row(2, 0)) == [
        (1, "INSERTED", "NEW"),
        (2, "INSERTED", "NEW"),
    ]
    initial_keys = values(warehouse.read(vendors.DIMENSION_TABLE), "vendor_sk")
    assert merge(make_vendor_row(2, 1)) == [
        (1, "CLOSED", "DEACTIVATED"),
        (1, "INSERTED", "DEACTIVATED"),
    ]
    assert merge(make_vendor_row(2, 1), make_vendor_row(2, 2)) == []
    assert merge(make_vendor_row(1, 3), make_vendor_row(2, 3)) == [
        (1, "CLOSED", "CHANGED"),
        (1, "INSERTED", "CHANGED"),
    ]
    with pytest.raises(DataQualityError, match="no vendor"):
        merge(make_vendor_row(None, 4))
    assert set(initial_keys) < set(
        values(warehouse.read(vendors.DIMENSION_TABLE), "vendor_sk")
    )


def test_merged_dimension_matches_full_rebuild_including_surrogate_keys(
    spark, sample_feeds, warehouse
):
    jobs.vendor_sync_merge(spark, sample_feeds, warehouse.path)
    assert jobs.vendor_sync_merge(spark, sample_feeds, warehouse.path).isEmpty()
    assert_tables_equal(
        warehouse.read(vendors.DIMENSION_TABLE),
        StarSchema(spark, sample_feeds).vendors.toArrow(),
    )


def test_jobs_process_all_batches_since_last_run(spark, warehouse, tmp_path):
    for syncs in ([0], [1, 2], []):
        source = write_feeds(
            tmp_path,
            vendor_sheet=[
                make_vendor_row(1, sync, vendor_name=f"name {sync}") for sync in syncs
            ],
            settlement_lines=[
                make_settlement_line(
                    f"{order_id}", 5, ingested_at=minutes_after_noon(weeks=sync)
                )
                for sync in syncs
                for order_id in (9, sync)
            ],
        )
        jobs.vendor_sync_merge(spark, source, warehouse.path)
        ledger = jobs.settlement_load_once(spark, source, warehouse.path)
    assert values(warehouse.read(vendors.DIMENSION_TABLE), "vendor_name") == [
        "name 0",
        "name 1",
        "name 2",
    ]
    assert values(ledger, "reference_id") == ["0", "1", "2", "9"]


def test_restatement_updates_table_written_by_ghosting_job(spark, warehouse, tmp_path):
    source = write_feeds(
        tmp_path,
        app_orders=[{"order_id": 1, "driver_id": 1}],
        order_status_audit=[make_status_event(1, "ACCEPTED", NOON)],
        gps_pings=[make_ping(NOON, 2.4)],
    )
    assert values(
        driver_ghosting(spark, source, warehouse.path), "is_ghosting_candidate"
    ) == [True]
    write_feeds(
        tmp_path,
        gps_pings=[
            make_ping(
                minutes_after_noon(5), 2.5, ingested_at=minutes_after_noon(days=9)
            )
        ],
    )
    changes = jobs.ghosting_restatement(
        spark, source, warehouse.path, since=minutes_after_noon(days=9)
    )
    assert values(changes, "merge_action") == ["UPDATED"]
    assert values(warehouse.read("driver_ghosting"), "is_ghosting_candidate") == [False]


def test_late_arriving_acceptance_moves_ghosting_row_to_earlier_date(
    spark, warehouse, tmp_path
):
    feeds = {
        "app_orders": [{"order_id": 1, "driver_id": 1}],
        "gps_pings": [make_ping(NOON)],
    }
    source = write_feeds(
        tmp_path, order_status_audit=[make_status_event(1, "ACCEPTED", NOON)], **feeds
    )
    driver_ghosting(spark, source, warehouse.path)
    write_feeds(
        tmp_path,
        order_status_audit=[
            make_status_event(
                1,
                "ACCEPTED",
                minutes_after_noon(days=-20),
                ingested_at=minutes_after_noon(days=30),
            )
        ],
    )
    jobs.ghosting_restatement(
        spark, source, warehouse.path, since=minutes_after_noon(days=30)
    )
    assert values(warehouse.read(DRIVER_GHOSTING), "accepted_ts", "ping_count") == [
        (minutes_after_noon(days=-20), 0)
    ]


def test_ghosting_restatement_applies_driver_changes_long_after_acceptance(
    spark, warehouse, tmp_path
):
    def write_dump(name, driver_by_order):
        orders = [
            {"order_id": order_id, "driver_id": driver_id}
            for order_id, driver_id in driver_by_order.items()
        ]
        status_events = [
            make_status_event(order_id, "ACCEPTED", NOON, ingested_at=NOON)
            for order_id in range(1, 7)
        ]
        pings = [
            make_ping(
                minutes_after_noon(1), driver_id=2, ingested_at=minutes_after_noon(1)
            )
        ]
        return write_feeds(
            tmp_path / name,
            app_orders=orders,
            order_status_audit=status_events,
            gps_pings=pings,
        )

    driver_ghosting(
        spark, write_dump("first", {1: 1, 2: None, 3: 1, 4: 1, 5: 1}), warehouse.path
    )
    updated_source = write_dump("later", {1: 2, 2: 2, 3: None, 4: 1, 6: 2})
    jobs.ghosting_restatement(
        spark, updated_source, warehouse.path, since=minutes_after_noon(days=30)
    )
    stored = warehouse.read(DRIVER_GHOSTING)
    expected = [(1, 2, 1), (2, 2, 1), (4, 1, 0), (5, 1, 0), (6, 2, 1)]
    assert values(stored, "order_id", "driver_id", "ping_count") == expected
    jobs.ghosting_restatement(
        spark, updated_source, warehouse.path, since=minutes_after_noon(days=30)
    )
    assert set(warehouse.read(DRIVER_GHOSTING).inputFiles()) == set(stored.inputFiles())
