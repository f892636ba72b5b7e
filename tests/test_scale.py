"""Tests for the query plan properties that let jobs scale to large and skewed data."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.builders import settings, values
from tiffinlake.operators.joins import join_lookup
from tiffinlake.plans.finance.jobs import settlement_control_totals
from tiffinlake.plans.growth.jobs import cuisine_trends
from tiffinlake.plans.star import StarSchema
from tiffinlake.session import checkpoint

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def test_refunds_do_not_rescan_raw_settlement_lines(spark, tiny_feeds, capsys):
    assert "settlement_lines" not in get_query_plan(
        StarSchema(spark, tiny_feeds).refunds, capsys, "formatted"
    )


def test_control_totals_scan_raw_settlement_lines_once(spark, tiny_feeds, capsys):
    assert (
        get_query_plan(
            settlement_control_totals(spark, tiny_feeds), capsys, "formatted"
        ).count("settlement_lines")
        == 1
    )


def test_small_checkpoint_is_read_with_default_parallelism(spark):
    checkpointed_df = checkpoint(
        spark.range(0, 1000, numPartitions=5 * spark.sparkContext.defaultParallelism)
    )
    partition_ids = values(
        checkpointed_df.select(spark_partition_id().alias("task")), "task"
    )
    assert (len(partition_ids), len(set(partition_ids))) == (
        1000,
        spark.sparkContext.defaultParallelism,
    )


def test_pings_are_partially_deduplicated_before_shuffle(spark, tiny_feeds, capsys):
    pre_shuffle_plan = get_query_plan(
        StarSchema(spark, tiny_feeds).pings, capsys
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_report_uses_column_pruning_and_predicate_pushdown(spark, tiny_feeds, capsys):
    plan = get_query_plan(cuisine_trends(spark, tiny_feeds), capsys, "formatted")
    assert "ReadSchema: struct<vendor_id:bigint,created_at:timestamp>" in plan
    assert "GreaterThanOrEqual(created_at," in plan


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark, capsys):
    facts_df = spark.range(150_000).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    lookup_df = facts_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        joined_df = join_lookup(facts_df, lookup_df, ["key"]).agg(
            count("count"), F.sum("id")
        )
        assert joined_df.collect()[0][0] == 150_000
        assert "skew=true" in get_query_plan(joined_df, capsys)
