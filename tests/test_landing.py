"""Tests for parsing and ingesting landing files. The malformed lines used here are synthetic."""

import csv
import gzip
import os
from collections import defaultdict
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.builders import (
    NOON,
    Stopped,
    minutes_after_noon,
    feed,
    settings,
    stopping_before,
    values,
)
from tests.comparison import run_sql
from tiffinlake.loads.vendors import merge_syncs
from tiffinlake.operators import landing
from tiffinlake.operators.vendors import clean_vendors
from tiffinlake.plans.loads import jobs
from tiffinlake.sources.folders import HadoopFolder
from tiffinlake.sources.layout import RAW_PINGS
from tiffinlake.sources.schemas import LINEAGE_COLUMNS, SETTLEMENT_FIELDS
from tiffinlake.sources.text_files import read_lines

VALID_PING = '{"driver_id": 7, "ping_ts": "2025-01-08T12:00:00Z"}'


def make_landing_lines(spark, **files):
    records = [
        {"source_file": name, "line_number": line_number, "line_text": text}
        for name, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]
    return feed(spark, "landing_lines", records)


def test_parses_ping_log_lines(spark):
    cases = {
        '{"latitude": 2.123456789012345, "ping_ts": "2025-01-08 12:00:00", "driver_id": "7"}': (
            ("LOADED", 7, Decimal("2.123456789012345"))
        ),
        '{"driver_id": 7.0, "ping_ts": "2025-01-08 12:00:00", "app": {"latitude": 1}}': (
            "LOADED",
            None,
            None,
        ),
        '{"driver_id": 99999999999999999999, "Ping_ts": "2025-01-08 12:00:00"}': (
            "NO_TIMESTAMP",
            None,
            None,
        ),
        '{"driver_id": 7, "ping_ts": 1736337600, "latitude": 1e-4}': (
            "NO_TIMESTAMP",
            7,
            Decimal("0.0001"),
        ),
        '{"driver_id": true, "latitude": [1]}': ("NO_TIMESTAMP", None, None),
    }
    malformed_lines = [
        VALID_PING[:-3],
        VALID_PING * 2,
        f"[{VALID_PING}]",
        VALID_PING.replace('"', "'"),
        "null",
        "retrying",
        "\t",
    ]
    cases |= dict.fromkeys(malformed_lines, ("MALFORMED", None, None))
    parsed = landing.parse_ping_logs(
        make_landing_lines(spark, log=[*cases, "", "  ", None])
    )
    assert values(
        parsed, "load_status", "driver_id", "latitude", by="source_row_number"
    ) == list(cases.values())


def test_csv_columns_are_mapped_by_header_per_file(spark):
    header = '\N{BYTE ORDER MARK}"Amount Net",note,REFERENCE_ID,reference_id'
    lines = make_landing_lines(
        spark,
        a=[header, '"1,5",x, #7 ,8', "", '"say ""hi""",,"",8'],
        b=["reference_id", "9", '5" pizza'],
    )
    parsed = landing.parse_csv_files(lines, ["reference_id", "amount_net"])
    assert values(
        parsed,
        "source_file",
        "source_row_number",
        "load_status",
        "reference_id",
        "amount_net",
    ) == [
        ("a", 1, "LOADED", " #7 ", "1,5"),
        ("a", 3, "LOADED", None, 'say "hi"'),
        ("b", 1, "LOADED", "9", None),
        ("b", 2, "LOADED", '5" pizza', None),
    ]


def test_malformed_csv_lines(spark):
    lines = make_landing_lines(
        spark,
        a=["x,y", "1", "1,2,3", '1,"open', '1,"open""', " "],
        b=[None, "1,2"],
        c=['x,"y', "1,2"],
    )
    assert (
        values(landing.parse_csv_files(lines, ["x"]), "load_status", "x")
        == [("MALFORMED", None)] * 7
    )


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a "quoted", part ' * 20_000
    parsed = landing.parse_csv_files(
        make_landing_lines(spark, a=["x,y", '"' + text.replace('"', '""') + '",1']),
        ["x"],
    )
    assert values(parsed, "x") == [text]


def read_with_csv_module(source, feed_name, columns):
    """Parse landing lines with Python's strict CSV reader. Return fields keyed by lineage, with None for malformed lines."""

    def parse_line(text):
        try:
            return next(csv.reader([text], strict=True))
        except csv.Error:
            return []

    lines_by_file = defaultdict(dict)
    for row in run_sql(
        source, f"FROM landing_lines WHERE feed = '{feed_name}' AND line_text <> ''"
    ).to_pylist():
        lines_by_file[row["source_file"], row["ingested_at"]][row["line_number"]] = row[
            "line_text"
        ]
    records = {}
    for (source_file, ingested_at), lines in lines_by_file.items():
        header = parse_line(
            lines.pop(1, "")
            .removeprefix("\N{BYTE ORDER MARK}")
            .lower()
            .replace(" ", "_")
        )
        for line_number, text in lines.items():
            fields = dict(zip(header, parse_line(text)))
            matches_header = header and len(parse_line(text)) == len(header)
            records[source_file, line_number - 1, ingested_at] = (
                [fields.get(column) or None for column in columns]
                if matches_header
                else None
            )
    return records


def index_by_lineage(df):
    rows = values(df, *df.columns, by=list(LINEAGE_COLUMNS))
    return {row[:3]: None if row[3] == "MALFORMED" else list(row[4:]) for row in rows}


def test_settlement_ingest_matches_csv_module(spark, large_feeds):
    expected = read_with_csv_module(large_feeds, "settlement", SETTLEMENT_FIELDS)
    assert None in expected.values()
    assert index_by_lineage(jobs.settlement_csv_ingest(spark, large_feeds)) == expected


def test_vendor_sheet_ingest_matches_csv_module(spark, large_feeds):
    def try_parse(parser, text):
        try:
            return parser(text or "")
        except ValueError:
            return None

    expected = read_with_csv_module(large_feeds, "vendor_sheet", landing.SHEET_FIELDS)
    for record in filter(None, expected.values()):
        record[0] = try_parse(int, record[0])
        record[-1] = try_parse(
            lambda text: datetime.fromisoformat(text).replace(tzinfo=UTC), record[-1]
        )
    loaded = jobs.vendor_sheet_ingest(spark, large_feeds)
    assert index_by_lineage(loaded) == expected
    statuses = loaded.selectExpr(
        "load_status", "vendor_id IS NULL AS lacks_id"
    ).distinct()
    assert values(statuses, *statuses.columns) == [
        ("LOADED", False),
        ("MALFORMED", True),
        ("NO_VENDOR_ID", True),
    ]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    (tmp_path / "large export.txt").write_text(
        "".join(f"{number}\r\n" for number in range(1, 20_001))
    )
    (tmp_path / "small").write_text("1\n\n3")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        lines = values(
            read_lines(spark, str(tmp_path)),
            "line_number",
            "line_text",
            by=["source_file", "line_number"],
        )
    assert lines == [(number, str(number)) for number in range(1, 20_001)] + [
        (1, "1"),
        (2, ""),
        (3, "3"),
    ]


@pytest.mark.parametrize("unfinished", ["raw_pings_quarantine", "raw_pings"])
def test_log_files_load_exactly_once_after_partial_failure(
    spark, warehouse, tmp_path, monkeypatch, unfinished
):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (landing_dir / "12.jsonl").write_text(f"{VALID_PING}\n{VALID_PING}\nbroken\n")
    with stopping_before(monkeypatch, unfinished), pytest.raises(Stopped):
        jobs.gps_log_ingest(spark, str(landing_dir), warehouse.path, from_files=True)
    (landing_dir / "13.jsonl").write_text(f"{VALID_PING}\n")
    for _ in range(2):
        jobs.gps_log_ingest(spark, str(landing_dir), warehouse.path, from_files=True)
    assert values(warehouse.read("raw_pings"), "source_row_number") == [1, 1, 2]
    assert values(
        warehouse.read("raw_pings_quarantine"), "source_row_number", "line_text"
    ) == [(3, "broken")]
    assert warehouse.table(RAW_PINGS).partitions() == {"2025-01-08"}


def test_new_file_with_reused_name_is_loaded(spark, warehouse, tmp_path):
    file = tmp_path / "drop" / "latest.dat"
    file.parent.mkdir()
    for week, reference in enumerate(["7", "8"]):
        file.write_text(f"Reference Id\n{reference}\n")
        os.utime(file, (0, NOON.timestamp() + week * 7 * 86_400))
        loaded = jobs.settlement_csv_ingest(
            spark, str(file.parent), warehouse.path, from_files=True
        )
    assert values(loaded, "reference_id") == ["7", "8"]


def test_tabs_in_same_directory_merge_into_dimension_as_one_sync(
    spark, warehouse, tmp_path
):
    for offset_seconds, (tab_path, vendor_id) in enumerate(
        [("first/a.csv", 1), ("first/b.csv", 2), ("second/a.csv", 1)]
    ):
        file = tmp_path / "drop" / tab_path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f"vendor_id,vendor_name\n{vendor_id},Stew Pot\nnew,No Id Yet\n")
        os.utime(file, (0, NOON.timestamp() + offset_seconds))
    jobs.vendor_sheet_ingest(
        spark, str(tmp_path / "drop"), warehouse.path, from_files=True
    )
    changes = merge_syncs(warehouse, clean_vendors(warehouse.read("raw_vendor_sheet")))
    inserted = values(
        changes.filter("merge_action = 'INSERTED'"), "vendor_id", "change_type"
    )
    assert inserted == [(1, "NEW"), (2, "DEACTIVATED"), (2, "NEW")]
    assert (
        values(warehouse.read("raw_vendor_sheet_quarantine"), "load_status")
        == ["NO_VENDOR_ID"] * 3
    )


def write_vendor_export(landing_dir, name, vendor_ids, day):
    file = landing_dir / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f"{line}\n" for line in ["vendor_id", *vendor_ids]))
    os.utime(file, (0, minutes_after_noon(days=day).timestamp()))


def test_top_level_exports_load_exactly_once_as_separate_syncs(
    spark, warehouse, tmp_path
):
    for day, vendor_ids in enumerate([[1, 2], [1], [1]]):
        write_vendor_export(tmp_path / "drop", f"export {day}.csv", vendor_ids, day)
        loaded = jobs.vendor_sheet_ingest(
            spark, str(tmp_path / "drop"), warehouse.path, from_files=True
        )
    assert values(loaded, "ingested_at", "vendor_id") == [
        (NOON, 1),
        (NOON, 2),
        (minutes_after_noon(days=1), 1),
        (minutes_after_noon(days=2), 1),
    ]
    merge_syncs(warehouse, clean_vendors(warehouse.read("raw_vendor_sheet")))
    current = warehouse.read("vendor_dimension").filter("is_current")
    assert values(current, "vendor_id", "is_active", "valid_from") == [
        (1, True, NOON),
        (2, False, minutes_after_noon(days=1)),
    ]


def test_late_arriving_tab_reuses_existing_sync_timestamp(spark, warehouse, tmp_path):
    for vendor_id, day in enumerate([1, 2, 0]):
        write_vendor_export(
            tmp_path / "drop", f"sync/tab {vendor_id}.csv", [vendor_id], day
        )
        loaded = jobs.vendor_sheet_ingest(
            spark, str(tmp_path / "drop"), warehouse.path, from_files=True
        )
    assert values(loaded, "vendor_id", "ingested_at") == [
        (vendor_id, minutes_after_noon(days=1)) for vendor_id in range(3)
    ]


def test_files_with_special_characters_load_exactly_once_and_keep_their_names(
    spark, warehouse, tmp_path
):
    names = [
        "_a.csv",
        ".b.csv",
        "week 2025-01-06T08:00.csv",
        "50%+ [final]*.csv",
        "_old/c.csv",
        "é d.csv",
        "_e.csv.gz",
    ]
    landing_dir = tmp_path / "drop + 100%"
    (landing_dir / "_old").mkdir(parents=True)
    for name in names:
        content = f"reference_id\n{name}\n".encode()
        (landing_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    (landing_dir / "plain name.csv").write_text("reference_id\nplain name.csv")
    for _ in range(2):
        loaded = jobs.settlement_csv_ingest(
            spark, str(landing_dir), warehouse.path, from_files=True
        )
    expected = [(name, name) for name in sorted([*names, "plain name.csv"])]
    assert values(loaded, "source_file", "reference_id") == expected


def test_only_files_hidden_from_spark_are_copied_and_copying_runs_on_executors(
    spark, tmp_path, monkeypatch
):
    visible_files = [
        "08:00.log",
        "09:00/a.log",
        "a+b&c",
        "é#?",
        "[a]*.log",
        "{a,b}",
        "a\\b",
        "50%20",
        "_old/c",
        ".old/c",
    ]
    hidden_files = ["_a.log", "_old/.08:00 é%20.log", "[08:00].log"]
    landing_dir = tmp_path / "drop"
    for name in visible_files + hidden_files:
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(name)
    original_read_text = type(spark.read).text
    read_paths = []
    monkeypatch.setattr(
        type(spark.read),
        "text",
        lambda reader, files: read_paths.extend(files)
        or original_read_text(reader, files),
    )
    monkeypatch.delattr(HadoopFolder, "copy")
    lines = read_lines(spark, str(landing_dir))
    assert values(lines, "source_file", "line_text") == [
        (name, name) for name in sorted(visible_files + hidden_files)
    ]
    assert sum(str(landing_dir) not in path for path in read_paths) == len(hidden_files)
