"""Helpers for measuring a job's shuffle volume from the metrics of its executed plans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def recording_checkpoints(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Yield a list that records every DataFrame checkpointed within the block."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
        )
        yield checkpointed_dfs


def get_plan_metric(dfs: Iterable[DataFrame], metric_name: str) -> list[int]:
    """Return the metric's value for each plan node that reports it. `dfs` must already be collected or checkpointed."""

    def walk_plan(node) -> Iterator[int]:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            yield from walk_plan(node.plan())
        else:
            if node.metrics().contains(metric_name):
                yield node.metrics().apply(metric_name).value()
            for i in range(node.children().size()):
                yield from walk_plan(node.children().apply(i))

    return [
        value
        for df in dfs
        for value in walk_plan(df._jdf.queryExecution().executedPlan())
    ]


def generate_steady_pings(
    spark: SparkSession, num_drivers: int, pings_per_driver: int
) -> DataFrame:
    """Generate synthetic raw pings for drivers moving north, one every 30 seconds starting at noon."""
    return spark.range(0, num_drivers * pings_per_driver, numPartitions=2).selectExpr(
        f"id DIV {pings_per_driver} AS driver_id",
        f"string(timestampadd(SECOND, id % {pings_per_driver} * 30, TIMESTAMP '2025-01-08 12:00:00')) AS ping_ts",
        f"string(2.4 + id % {pings_per_driver} * 0.000137) AS latitude",
        "string(1 + pmod(hash(id), 100) * 0.000001) AS longitude",
        "'50' AS battery_level",
        "'made-up' AS source_file",
        "id AS source_row_number",
        "TIMESTAMP '2025-01-09 12:00:00' AS ingested_at",
    )
