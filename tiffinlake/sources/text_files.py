"""Read text files from a landing folder as numbered lines, the input to every landing parser."""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    struct,
    timestamp_millis,
    unix_millis,
    url_decode,
)

from tiffinlake.operators.joins import join_lookup
from tiffinlake.operators.ordering import with_sequence_metrics
from tiffinlake.session import configure_session, new_scratch_path
from tiffinlake.sources.folders import HadoopFolder

# Spark skips files whose base name starts with '_' or '.'. It also treats some characters as glob syntax, and cannot
# resolve a path that contains both escaped glob characters and a colon.
_HIDDEN_FILE_PATTERN = re.compile(r"(^|/)[_.][^/]*\Z")
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_SCHEME_AND_HOST_PATTERN = "^[^/]*(//[^/]*)?"
_COMPRESSION_SUFFIX_PATTERN = re.compile(r"(\.(bz2|deflate|gz|lz4|snappy|zst))?\Z")


def read_lines(
    spark: SparkSession,
    folder: str,
    by_folder: bool = False,
    loaded_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per line of every file under `folder`: source_file, line_number, ingested_at, line_text.

    `source_file` is the file's path relative to `folder`; any file name is supported. `ingested_at` is its
    modification time, so an unchanged file is recognized on a later read, while a new file with a reused name is
    treated as new. Files whose (source_file, ingested_at) key is already in `loaded_df` are skipped.

    With `by_folder`, the files in each subfolder form one delivery, such as the tabs of a sheet sync. They share the
    ingestion time of any that are already loaded, or else the oldest modification time. Top-level files are
    treated individually.

    Large files are read in parallel splits. Lines are numbered within each split, then offset by the line count of
    the preceding splits.
    """
    landing_folder = HadoopFolder(configure_session(spark), folder)
    modification_times = dict(landing_folder.files())
    loaded_keys = (
        set()
        if loaded_df is None
        else _get_loaded_file_keys(loaded_df, modification_times)
    )
    ingestion_times = (
        _resolve_ingestion_times(modification_times, loaded_keys)
        if by_folder
        else modification_times
    )
    new_files = {
        name: timestamp
        for name, timestamp in ingestion_times.items()
        if (name, timestamp) not in loaded_keys
    }
    paths = _resolve_readable_paths(spark, landing_folder, new_files)
    files_df = spark.createDataFrame(
        _build_file_listing(new_files).append_column(
            "path", pa.array(paths, pa.string())
        )
    )

    def strip_scheme_and_host(path: Column) -> Column:
        return regexp_replace(path, _SCHEME_AND_HOST_PATTERN, "").alias("path")

    line_position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("scan_order")
    )
    path = strip_scheme_and_host(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    )
    lines_df = _read_text(spark, paths).select(
        path, col("value").alias("line_text"), line_position.alias("place")
    )
    lines_df = with_sequence_metrics(
        lines_df, ["path"], "place", slice_by=col("place.file_block_start")
    )
    return join_lookup(
        lines_df,
        files_df.withColumn("path", strip_scheme_and_host(col("path"))),
        ["path"],
    ).select(
        coalesce("source_file", raise_error(concat(lit("Not listed: "), "path"))).alias(
            "source_file"
        ),
        (col("preceding") + 1).alias("line_number"),
        timestamp_millis("stamp").alias("ingested_at"),
        "line_text",
    )


def _build_file_listing(timestamps: dict[str, int]) -> pa.Table:
    return pa.table(
        {
            "source_file": pa.array(timestamps, pa.string()),
            "stamp": pa.array(timestamps.values(), pa.int64()),
        }
    )


def _get_loaded_file_keys(
    loaded_df: DataFrame, modification_times: dict[str, int]
) -> set[tuple[str, int]]:
    """Return the loaded (name, epoch milliseconds) keys that could match files still in the folder."""
    listing_df = loaded_df.sparkSession.createDataFrame(
        _build_file_listing(modification_times)
    )
    recent_df = loaded_df.filter(
        col("ingested_at")
        >= timestamp_millis(lit(min(modification_times.values(), default=0)))
    )
    file_keys_df = recent_df.select(
        "source_file", unix_millis("ingested_at").alias("stamp")
    ).distinct()
    matched_df = file_keys_df.join(listing_df, "source_file", "semi").join(
        listing_df, "stamp", "semi"
    )
    return {(row.source_file, row.stamp) for row in matched_df.collect()}


def _resolve_ingestion_times(
    modification_times: dict[str, int], loaded_keys: set[tuple[str, int]]
) -> dict[str, int]:
    def get_delivery_key(name: str) -> str:
        return name.rpartition("/")[0] or name

    delivery_mtimes = defaultdict(set)
    loaded_times = defaultdict(set)
    for name, timestamp in modification_times.items():
        delivery_mtimes[get_delivery_key(name)].add(timestamp)
    for name, timestamp in loaded_keys:
        loaded_times[get_delivery_key(name)].add(timestamp)
    ingestion_times = {
        key: min(mtimes & loaded_times[key] or mtimes)
        for key, mtimes in delivery_mtimes.items()
    }
    return {
        name: ingestion_times[get_delivery_key(name)] for name in modification_times
    }


def _read_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the lines of exactly these files, escaping any glob characters in their paths."""
    reader = spark.read
    if any(
        path.startswith("file:") and ":" in path.rpartition("/")[2] for path in paths
    ):
        # Bypass the local checksum layer, which cannot build a checksum path for file names containing a colon.
        reader = reader.option(
            "fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem"
        )
        reader = reader.option("fs.file.impl.disable.cache", "true")
    return reader.text([_GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path) for path in paths])


def _resolve_readable_paths(
    spark: SparkSession, landing_folder: HadoopFolder, names: Iterable[str]
) -> list[str]:
    """Return a path Spark can read for each file, staging a safely named copy in scratch space where needed."""
    root = landing_folder.qualified_path()
    staging_folder = HadoopFolder(spark, new_scratch_path(spark, "dropped"))
    paths = []
    staged_paths = {}
    staging_root = staging_folder.qualified_path()
    for index, name in enumerate(names):
        path = re.sub(_SCHEME_AND_HOST_PATTERN, "", f"{root}/{name}")
        if _HIDDEN_FILE_PATTERN.search(path) or (
            ":" in path and _GLOB_METACHAR_PATTERN.search(path)
        ):
            staged_paths[name] = (
                f"{staging_root}/{index}{_COMPRESSION_SUFFIX_PATTERN.search(name)[0]}"
            )
        paths.append(staged_paths.get(name, f"{root}/{name}"))

    if staged_paths and root.startswith("file:") and staging_root.startswith("file:"):
        staging_folder.make("")
        _copy_files_on_executors(
            spark, [(f"{root}/{name}", path) for name, path in staged_paths.items()]
        )
    else:
        # Copy on the driver: Python workers can only access mounted paths, not other Hadoop file systems.
        for name, path in staged_paths.items():
            landing_folder.copy(name, path)
    return paths


def _copy_files_on_executors(
    spark: SparkSession, path_pairs: list[tuple[str, str]]
) -> None:
    """Copy each source to its target. Both must be `file:` paths on storage shared by all executors."""

    def copy_partition(rows: Iterator[Row]) -> None:
        for source, target in rows:
            # Copy to a temp file and rename, so a task retry cannot truncate a file that is already being read.
            target = target.removeprefix("file:")
            os.replace(
                shutil.copyfile(
                    source.removeprefix("file:"), f"{target}-{uuid.uuid4().hex}"
                ),
                target,
            )

    spark.createDataFrame(path_pairs, "source string, target string").foreachPartition(
        copy_partition
    )
