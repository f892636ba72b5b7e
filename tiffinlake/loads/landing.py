"""Load landing files into raw tables. Rejected lines are written to `<table>_quarantine` with their raw text."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tiffinlake.operators.joins import join_lookup
from tiffinlake.operators.landing import (
    LOADED,
    parse_ping_logs,
    parse_settlement_files,
    parse_sheet_exports,
)
from tiffinlake.session import checkpoint
from tiffinlake.sources.feeds import read_feed
from tiffinlake.sources.layout import (
    RAW_PINGS,
    RAW_SETTLEMENTS,
    RAW_VENDOR_SHEET,
    TableLayout,
    partitioned_by_arrival,
)
from tiffinlake.sources.schemas import FILE_KEY_COLUMNS
from tiffinlake.sources.text_files import read_lines
from tiffinlake.sources.warehouse import Table, Warehouse


class FileFeed(NamedTuple):
    """A file feed's configuration: its name in the landing table, its parser, and its target raw table."""

    name: str
    parse: Callable[[DataFrame], DataFrame]
    raw_table: TableLayout
    # Whether the files in a subfolder form a single batch.
    by_folder: bool = False


PING_LOGS = FileFeed("gps", parse_ping_logs, RAW_PINGS)
SETTLEMENT_FEED = FileFeed("settlement", parse_settlement_files, RAW_SETTLEMENTS)
VENDOR_SHEET_FEED = FileFeed(
    "vendor_sheet", parse_sheet_exports, RAW_VENDOR_SHEET, by_folder=True
)


def load_file_feed(
    warehouse: Warehouse, feed: FileFeed, source: str, from_files: bool
) -> DataFrame:
    """Append the feed's new files to its raw table, and return every line processed so far with its load status.

    Lines are read from the landing table in `source`, or from the files in `source` if `from_files` is set. All new
    files are committed atomically, because readers would treat vendors missing from a partial sync as deleted.
    """
    raw_table = warehouse.table(feed.raw_table)
    quarantine_table = warehouse.table(
        partitioned_by_arrival(f"{feed.raw_table.name}_quarantine")
    )
    if from_files:
        lines = read_lines(
            warehouse.spark,
            source,
            feed.by_folder,
            raw_table.read() if raw_table.exists() else None,
        )
    else:
        landing_lines = read_feed(warehouse.spark, source, "landing_lines").filter(
            col("feed") == feed.name
        )
        lines = filter_new_files(landing_lines, raw_table)

    is_loaded = col("load_status") == LOADED
    parsed = checkpoint(
        feed.parse(lines).withColumn("line_text", when(~is_loaded, col("line_text")))
    )
    # Write the quarantine table first, because a file that is already in the raw table is not parsed again on retry.
    append_new_files(quarantine_table, parsed.filter(~is_loaded))
    _append_or_create(
        raw_table, parsed.filter(is_loaded).drop("load_status", "line_text")
    )
    rejected = quarantine_table.read().drop("line_text")
    return rejected.unionByName(
        raw_table.read()
        .withColumn("load_status", lit(LOADED))
        .select(*rejected.columns)
    )


def append_new_files(table: Table, df: DataFrame) -> None:
    """Append the rows from files that have not yet been loaded into `table`."""
    _append_or_create(table, filter_new_files(df, table))


def filter_new_files(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows from files not yet in `table`. Appends are atomic, so any stored row marks its file as loaded."""
    if not table.exists():
        return df
    # This lower bound lets the scan skip older data using Parquet statistics.
    min_ingested_at = df.select(F.min("ingested_at")).scalar()
    loaded_files = (
        table.read()
        .filter(col("ingested_at") >= min_ingested_at)
        .select(*FILE_KEY_COLUMNS)
        .distinct()
    )
    return join_lookup(df, loaded_files, FILE_KEY_COLUMNS, "anti").select(*df.columns)


def _append_or_create(table: Table, df: DataFrame) -> None:
    """Append `df`, skipping empty writes to an existing table so that downstream steps see an unchanged version."""
    if not (table.exists() and df.isEmpty()):
        table.append(df)
