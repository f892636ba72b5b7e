"""Tests for the shuffle and storage costs of pings, which make up nearly all of the data."""

import pyarrow.parquet as pq
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    nullif,
    sequence,
    spark_partition_id,
    when,
)

from tests.builders import values
from tests.shuffles import get_plan_metric, generate_steady_pings
from tiffinlake.operators import pings
from tiffinlake.sources.layout import GPS_DEDUP


def test_ping_fact_is_shuffled_once_colocated_by_driver_and_zstd_compressed(
    spark, warehouse
):
    fact_df = pings.deduplicate_pings(
        pings.clean_pings(generate_steady_pings(spark, 20, 1000))
    )
    driver_partitions_df = fact_df.select("driver_id", spark_partition_id())
    assert len(set(driver_partitions_df.collect())) == 20
    assert (
        sum(get_plan_metric([driver_partitions_df], "shuffleRecordsWritten")) == 20_000
    )
    [file] = warehouse.publish(GPS_DEDUP, fact_df).inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_skewed_driver_is_deduplicated_before_shuffle_with_same_result(
    spark, monkeypatch
):
    base_df = pings.clean_pings(generate_steady_pings(spark, 3, 20)).withColumn(
        "driver_id", nullif("driver_id", lit(0))
    )
    duplicate_row_numbers = explode(
        sequence(lit(100), when(col("driver_id") == 2, 100).otherwise(199))
    )
    cleaned_df = base_df.withColumn(
        "source_row_number", duplicate_row_numbers
    ).unionByName(base_df)
    monkeypatch.setattr(pings, "LANE_ROWS", 50)
    fact_df = pings.deduplicate_pings(cleaned_df)
    assert sorted(row.source_row_number for row in fact_df.collect()) == list(range(60))
    assert sum(get_plan_metric([fact_df], "shuffleRecordsWritten")) < 200
    flagged_df = pings.flag_duplicates(cleaned_df)
    assert values(
        flagged_df.filter("NOT is_duplicate_flag"), "source_row_number"
    ) == list(range(60))
    assert values(pings.count_retries(flagged_df), "received_rows", "max_copies") == [
        (40, 2),
        (2020, 101),
        (2020, 101),
    ]


def test_flagging_and_counting_retries_shuffles_each_ping_once(spark):
    counts_df = pings.count_retries(
        pings.flag_duplicates(pings.clean_pings(generate_steady_pings(spark, 4, 500)))
    )
    assert [row.unique_pings for row in counts_df.collect()] == [500] * 4
    flagged_df = pings.flag_duplicates(
        pings.clean_pings(generate_steady_pings(spark, 4, 500))
    )
    assert (
        len(flagged_df.collect())
        == sum(get_plan_metric([flagged_df], "shuffleRecordsWritten"))
        == 2000
    )
    assert sum(get_plan_metric([counts_df], "shuffleRecordsWritten")) < 2100


def test_partition_count_scales_with_ping_volume(spark, monkeypatch):
    monkeypatch.setattr(pings, "LANE_ROWS", 100)
    monkeypatch.setattr(pings, "TASK_ROWS", 400, raising=False)
    fact_df = pings.deduplicate_pings(
        pings.clean_pings(generate_steady_pings(spark, 1000, 20))
    )
    partition_sizes = values(fact_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 1600


def test_pings_retried_once_are_not_reshuffled_for_daily_counts(spark):
    cleaned_df = pings.clean_pings(generate_steady_pings(spark, 200, 8))
    counts_df = pings.count_retries(
        cleaned_df.withColumn("is_duplicate_flag", explode(lit([False, True])))
    )
    assert [row[2:] for row in counts_df.collect()] == [(16, 8, 8, 2)] * 200
    assert sum(get_plan_metric([counts_df], "shuffleRecordsWritten")) <= 1600 + 2 * 200
