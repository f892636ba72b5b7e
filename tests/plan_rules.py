"""Query plan checks for every DataFrame that a job returns, writes or checkpoints."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from tiffinlake.sources.warehouse import Table


def assert_efficient_plan(df: DataFrame) -> DataFrame:
    """Assert that the plan has no cross joins, row-at-a-time Python UDFs or broadcast hints, and return `df`.

    Broadcast hints are allowed only for the time dimension (86,400 rows, one per second of the day).
    """
    execution = df._jdf.queryExecution()
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        execution.sparkPlan().toString(),
    )
    assert all(
        "time_id#" in join
        for join in re.findall(
            "(?m)^.*=broadcast", execution.optimizedPlan().toString()
        )
    )
    return df


@contextmanager
def refusing_costly_plans(spark: SparkSession) -> Iterator[None]:
    """Apply `assert_efficient_plan` to every DataFrame written to a table or checkpointed within the block."""
    df_class = type(spark.range(0))
    original_write = Table._write
    original_checkpoint = df_class.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Table,
            "_write",
            lambda table, df: original_write(table, assert_efficient_plan(df)),
        )
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: original_checkpoint(assert_efficient_plan(df)),
        )
        yield
