"""End-to-end tests for loading file drops into marts and building reports from them. File contents are synthetic."""

import json
import os

import pytest

from tests.builders import (
    NOON,
    Stopped,
    minutes_after_noon,
    write_feeds,
    make_status_event,
    make_settlement_line,
    make_vendor_row,
    make_ping,
    stopping_before,
    values,
)
from tests.comparison import assert_matches_reference_sql, assert_tables_equal
from tiffinlake.plans.warehouse.jobs import (
    TABLE_GRAINS,
    warehouse_from_dropped_files,
    warehouse_reports,
)
from tiffinlake.plans.warehouse.reports import REPORTS


def make_ping_log_line(ping_ts, latitude):
    return json.dumps(make_ping(ping_ts, latitude))


# Lines of each file drop, keyed by day and then by feed.
FILE_DROPS = {
    1: {
        "gps": [make_ping_log_line(NOON, 2.4), "cut off {"],
        "settlement": ["reference_id,amount_net", "1,30"],
        "vendor_sheet": ["vendor_id,commission_rate", "1,25%", "2,10%"],
    },
    2: {
        "gps": [
            make_ping_log_line(NOON, 2.4),
            make_ping_log_line(minutes_after_noon(1), 2.5),
        ],
        "settlement": ["Amount Net,Reference Id", "-5,#1", "7,2"],
        "vendor_sheet": ["vendor_id,commission_rate", "1,25%", '2,"10%'],
    },
}
APP_FEEDS = {
    "app_orders": [{"order_id": 1, "vendor_id": 1, "driver_id": 1}],
    "order_status_audit": [make_status_event(1, "ACCEPTED", NOON)],
}


def get_report_totals(report_df):
    return {
        name: (row_count, total)
        for name, row_count, total in values(report_df, *report_df.columns)
    }


def get_table_versions(warehouse):
    return {name: warehouse.table(name).version() for name in warehouse.table_names()}


def test_incremental_load_to_marts_recovers_from_interruption_and_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    source = write_feeds(tmp_path / "feeds", **APP_FEEDS)
    landing_dir = tmp_path / "drops"

    def run_daily_load(day):
        for feed, lines in FILE_DROPS[day].items():
            (landing_dir / feed).mkdir(parents=True, exist_ok=True)
            (landing_dir / feed / f"day {day}").write_text("\n".join(lines))
            os.utime(
                landing_dir / feed / f"day {day}",
                (0, minutes_after_noon(days=day).timestamp()),
            )
        return get_report_totals(
            warehouse_from_dropped_files(
                spark, source, warehouse.path, drops=str(landing_dir)
            )
        )

    with stopping_before(monkeypatch, "driver_ghosting"), pytest.raises(Stopped):
        run_daily_load(1)
    totals = run_daily_load(2)
    assert {
        name: (row_count, total and float(total))
        for name, (row_count, total) in totals.items()
    } == {
        "gps_clean": (3, None),
        "gps_dedup": (2, None),
        "settlement_clean": (3, None),
        "settlement_facts": (3, 32),
        "vendor_clean": (3, None),
        "vendor_changes": (3, None),
        "vendor_dimension": (3, 0.35),
        "order_facts": (1, None),
        "order_events_derived": (1, None),
        "order_events_audit": (1, None),
        "driver_availability_hourly": (1, 2),
        "driver_ghosting": (1, 2),
        "driver_scorecard_weekly": (1, 2),
        "order_fulfillment": (1, None),
        "order_profitability": (1, 25),
        "pricing_signals_hourly": (1, 1),
    }
    assert values(warehouse.read("raw_pings_quarantine"), "line_text") == ["cut off {"]
    versions = get_table_versions(warehouse)
    assert run_daily_load(2) == totals and get_table_versions(warehouse) == versions


def test_raw_tables_are_seeded_from_feeds_and_skip_already_ingested_files(
    spark, warehouse, tmp_path
):
    landing_rows = [
        dict(
            feed=feed,
            source_file=f"day {day}",
            ingested_at=minutes_after_noon(days=day),
            line_number=line_number,
            line_text=text,
        )
        for day, files in FILE_DROPS.items()
        for feed, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]
    ingested_lineage = {
        "source_file": "day 2",
        "ingested_at": minutes_after_noon(days=2),
    }
    historical_feeds = {
        "gps_pings": [
            make_ping(NOON, 2.4),
            {"ping_ts": "unreadable", **ingested_lineage},
        ],
        "settlement_lines": [make_settlement_line("1", 100, **ingested_lineage)],
        "vendor_sheet": [make_vendor_row(1, 0, go_live_date=NOON.date())],
    }
    source = write_feeds(
        tmp_path / "feeds", landing_lines=landing_rows, **historical_feeds, **APP_FEEDS
    )
    totals = get_report_totals(
        warehouse_from_dropped_files(spark, source, warehouse.path)
    )
    assert set(totals) == set(TABLE_GRAINS)
    assert [
        totals[name] for name in ("gps_clean", "gps_dedup", "settlement_facts")
    ] == [(2, None), (1, None), (2, 130)]
    vendor_history_df = warehouse.read("vendor_dimension").filter("vendor_id = 1")
    assert values(vendor_history_df, "valid_from", "go_live_date") == [
        (NOON, NOON.date()),
        (minutes_after_noon(days=1), None),
    ]


def test_reports_read_only_from_warehouse_and_do_not_modify_fact_tables(
    spark, tiny_feeds, warehouse, tmp_path
):
    first_result = warehouse_reports(spark, tiny_feeds, warehouse.path).toArrow()
    versions = get_table_versions(warehouse)
    report_names = {report.__name__ for report in REPORTS}
    assert_tables_equal(
        warehouse_reports(spark, str(tmp_path / "out of reach"), warehouse.path),
        first_result,
    )
    assert {
        name
        for name, version in get_table_versions(warehouse).items()
        if version != versions[name]
    } == report_names
    for name in report_names:
        assert_matches_reference_sql(spark.table(name), tiny_feeds, name)
