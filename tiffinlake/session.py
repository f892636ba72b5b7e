"""Spark session configuration and shared scratch space for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tiffinlake.sources.folders import HadoopFolder

Result = TypeVar("Result")

MIN_TASK_BYTES = 4 << 20

# These affect correctness, so they override any existing session values.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so existing session values take precedence.
TUNING_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feeds are highly compressed text that is expensive to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "262144",
    # A small table partitioned by day has many files, which a single task would otherwise write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "65536",
    # Shuffled pings expand sixfold in memory, so sorting a partition of the default 64 MB would spill.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # The default INT96 has no min/max statistics, which would prevent predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the static configs that must be set at startup. Jobs also work with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        # Recording the Python call site of every column expression doubles the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Micro-batches reuse more generated code than the default codegen cache can hold.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # A long-running stream would otherwise leave a checkpoint behind for every batch.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to the session and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    set_defaults(spark, TUNING_DEFAULTS)
    if is_local(spark):
        # In local mode, listing directories with a Spark job is slower than listing them on the driver.
        set_defaults(
            spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"}
        )
    return spark


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the `settings` that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared directory set by `spark.checkpoint.dir`, which may be unset only in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="tiffinlake-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch space."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage so that it survives executor loss.

    Unlike table files, checkpoint files are read one per task regardless of size. Small partitions are therefore
    coalesced, keeping at least one task per core.
    """
    spark = df.sparkSession
    get_scratch_root(spark)
    checkpointed_df = df.checkpoint()
    num_files, total_bytes = HadoopFolder(
        spark, checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    ).usage()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // MIN_TASK_BYTES
    )
    return (
        checkpointed_df.coalesce(num_partitions)
        if num_files > 2 * num_partitions
        else checkpointed_df
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        # The wrapper propagates job groups and tags, so cancelling the caller also cancels the steps.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
