"""Tests for warehouse tables, feed readers and the full build."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from tests.builders import (
    Stopped,
    write_feeds,
    feed,
    create_df,
    stopping_before,
    values,
)
from tests.comparison import assert_matches_reference_sql
from tiffinlake import session
from tiffinlake.plans.warehouse.jobs import (
    BUILD_REPORT_TABLE,
    TABLE_GRAINS,
    warehouse_build,
)
from tiffinlake.sources import feeds
from tiffinlake.sources.layout import TableLayout
from tiffinlake.sources.warehouse import Warehouse

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def make_dated_df(spark, *rows):
    return create_df(spark, "day date, value int", rows)


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_replace_partitions_preserves_other_partitions_and_earlier_snapshots(
    spark, tmp_path
):
    table = Warehouse(spark, str(tmp_path / "a folder with spaces")).table(
        TableLayout("t", "day")
    )
    snapshot_df = table.replace(
        make_dated_df(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3))
    ).read()
    table.replace_partitions(
        make_dated_df(spark, (TUESDAY, 4)), {str(TUESDAY), None}
    ).append(make_dated_df(spark, (MONDAY, 5)))
    assert values(table.read(), "day", "value") == [
        (MONDAY, 1),
        (MONDAY, 5),
        (TUESDAY, 4),
    ]
    assert values(table.read({str(TUESDAY)}), "value") == [4]
    assert values(snapshot_df, "value") == [1, 2, 3]


def test_direct_path_read_fails_instead_of_returning_all_versions(spark, warehouse):
    for _ in range(2):
        warehouse.publish("t", spark.range(3))
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{warehouse.path}/t")


@pytest.mark.parametrize("layout", [TableLayout("t"), TableLayout("t", "day")])
def test_repeated_appends_keep_directory_count_bounded(
    spark, warehouse, monkeypatch, layout
):
    monkeypatch.setattr("tiffinlake.sources.warehouse.MAX_FOLDERS_PER_PARTITION", 3)
    for value in range(8):
        stored_df = (
            warehouse.table(layout).append(make_dated_df(spark, (MONDAY, value))).read()
        )
    assert values(stored_df, "value") == list(range(8))
    assert len({Path(file).parent for file in stored_df.inputFiles()}) <= 3


def test_failed_write_is_not_visible(spark, warehouse):
    warehouse.publish("t", spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        warehouse.publish(
            "t",
            spark.range(100).filter(
                assert_true(col("id") < 90, "made to fail").isNull()
            ),
        )
    assert values(warehouse.read("t"), "id") == [0, 1, 2]


def test_empty_table_preserves_schema_and_missing_table_raises(spark, warehouse):
    assert warehouse.publish(TableLayout("t", "day"), make_dated_df(spark)).dtypes == [
        ("day", "date"),
        ("value", "int"),
    ]
    with pytest.raises(FileNotFoundError):
        warehouse.read("other")


def test_replayed_batch_reads_same_snapshot_and_is_idempotent(spark, warehouse):
    warehouse.publish("t", spark.range(1))
    for _ in range(2):
        table = warehouse.for_batch("first").table("t")
        assert table.read().count() == 1
        assert table.append(spark.range(1)).read().count() == 2
    assert (
        warehouse.for_batch("second").table("t").append(spark.range(1)).read().count()
        == 3
    )


def test_concurrent_write_conflict_fails_without_losing_committed_rows(
    spark, warehouse
):
    first_writer = warehouse.table("t")
    second_writer = warehouse.table("t")
    first_writer.append(spark.range(1))
    with pytest.raises(OSError, match="another job"):
        second_writer.append(spark.range(5))
    assert warehouse.read("t").count() == 1


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_scratch_root(spark)


def test_feed_schema_mismatch_fails_build_before_any_write(spark, warehouse, tmp_path):
    invalid_df = (
        feed(spark, "gps_pings").withColumn("driver_id", lit("7")).drop("latitude")
    )
    invalid_df.write.parquet(feeds.get_feed_path(str(tmp_path), "gps_pings"))
    with pytest.raises(
        feeds.SchemaError,
        match="driver_id should be bigint but is string; latitude .* missing",
    ):
        warehouse_build(spark, str(tmp_path), warehouse.path)
    assert warehouse.table_names() == []


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    source = write_feeds(tmp_path, app_orders=[{"order_id": 1}])
    initial_fingerprint = feeds.compute_feeds_fingerprint(spark, source, ["app_orders"])
    assert (
        feeds.compute_feeds_fingerprint(spark, source, ["app_orders"])
        == initial_fingerprint
    )
    write_feeds(tmp_path, app_orders=[{"order_id": 2}])
    assert (
        feeds.compute_feeds_fingerprint(spark, source, ["app_orders"])
        != initial_fingerprint
    )


def test_jdbc_read_is_partitioned_by_order_id(spark, monkeypatch):
    orders_df = feed(spark, "app_orders", [{"order_id": 5}, {"order_id": 90}])
    jdbc_calls = []

    def fake_jdbc(reader, url, table, *partition_args, properties):
        jdbc_calls.append(partition_args)
        return (
            orders_df.withColumn("extra", lit(1))
            if partition_args
            else orders_df.agg(F.min("order_id"), F.max("order_id"))
        )

    # Stub the JDBC reader so that no database is needed.
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    assert (
        feeds.read_orders_from_database(
            spark, "jdbc:made-up", "orders", partitions=4
        ).dtypes
        == orders_df.dtypes
    )
    assert jdbc_calls == [(), ("order_id", 5, 91, 4)]


def test_interrupted_build_resumes_without_rebuilding_and_matches_reference_sql(
    spark, tiny_feeds, warehouse, monkeypatch
):
    with stopping_before(monkeypatch, "driver_ghosting"), pytest.raises(Stopped):
        warehouse_build(spark, tiny_feeds, warehouse.path)
    assert {"gps_dedup", "driver_ghosting"} & set(warehouse.table_names()) == {
        "gps_dedup"
    }
    gps_dedup_files = list_parquet_files(f"{warehouse.path}/gps_dedup")
    assert all(file.parent.name.startswith("event_date=") for file in gps_dedup_files)

    warehouse_build(spark, tiny_feeds, warehouse.path)
    assert list_parquet_files(f"{warehouse.path}/gps_dedup") == gps_dedup_files
    for name in TABLE_GRAINS:
        definition = "vendor_versions" if name == "vendor_dimension" else name
        assert_matches_reference_sql(
            spark.table(name).drop("vendor_sk"), tiny_feeds, definition
        )
    assert set(values(warehouse.read(BUILD_REPORT_TABLE), "repeated_keys")) == {None, 0}

    all_files = list_parquet_files(warehouse.path)
    warehouse_build(spark, tiny_feeds, warehouse.path)
    assert list_parquet_files(warehouse.path) == all_files

    warehouse_build(
        spark,
        tiny_feeds,
        warehouse.path,
        dumped_at=datetime(2025, 3, 11, 2, tzinfo=UTC),
    )
    assert set(values(warehouse.read("order_facts"), "source_snapshot_date")) == {
        date(2025, 3, 11)
    }
