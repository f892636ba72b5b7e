"""Readers for the raw feeds. All use declared schemas rather than schema inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from tiffinlake.session import configure_session
from tiffinlake.sources.folders import HadoopFolder
from tiffinlake.sources.schemas import FEED_SCHEMAS

# Source feeds for the core warehouse tables.
CORE_FEEDS = (
    "gps_pings",
    "app_orders",
    "order_status_audit",
    "settlement_lines",
    "vendor_sheet",
)


class SchemaError(ValueError):
    """Raised when a feed's columns or types do not match its declared schema."""


def get_feed_path(source: str, name: str) -> str:
    """Return the feed's path in the input folder, which may be a single Parquet file or a folder of them."""
    return f"{source.rstrip('/')}/{name}.parquet"


def has_feed(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether the feed exists in the input folder."""
    return HadoopFolder(spark, get_feed_path(source, name)).exists()


def read_feed(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the feed `name` from the input folder `source`."""
    return (
        configure_session(spark)
        .read.schema(FEED_SCHEMAS[name])
        .parquet(get_feed_path(source, name))
    )


def stream_feed(spark: SparkSession, input_path: str, name: str) -> DataFrame:
    """Stream the feed's Parquet files as they arrive anywhere under `input_path`, which may also be a single file."""
    # By default, Spark ignores files whose modification time is more than a week older than the newest file's.
    options = {"recursiveFileLookup": True, "maxFileAge": "9999d"}
    reader = (
        configure_session(spark)
        .readStream.schema(FEED_SCHEMAS[name])
        .options(**options)
    )
    # The file stream source accepts a single file only when the path is a glob pattern.
    input_path = input_path.rstrip("/")
    return reader.parquet(f"{input_path[:-1]}[{input_path[-1]}]")


def validate_feed_schema(spark: SparkSession, source: str, name: str) -> None:
    """Raise `SchemaError` unless the stored feed has every declared column with its declared type.

    Without this check, a column that the producer dropped or renamed would silently read as null.
    """
    # Timestamps stored without a time zone are read as UTC.
    actual_types = {
        column: dtype.removesuffix("_ntz")
        for column, dtype in spark.read.parquet(get_feed_path(source, name)).dtypes
    }
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in read_feed(spark, source, name).dtypes
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")


def compute_feeds_fingerprint(
    spark: SparkSession, source: str, names: Sequence[str]
) -> str:
    """Return a hash that changes when any feed file is added, removed or rewritten. Only file metadata is read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([get_feed_path(source, name) for name in names])
    return files_df.select(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def read_orders_from_database(
    spark: SparkSession,
    url: str,
    table: str,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read the orders table from a restored dump or a replica over JDBC, partitioned by `order_id` range."""
    bounds_query = f"(SELECT min(order_id) AS lowest, max(order_id) AS highest FROM {table}) extremes"
    min_id, max_id = (
        configure_session(spark)
        .read.jdbc(url, bounds_query, properties=properties)
        .fillna(0)
        .first()
    )
    orders_df = spark.read.jdbc(
        url, table, "order_id", min_id, max_id + 1, partitions, properties=properties
    )
    return orders_df.to(StructType.fromDDL(FEED_SCHEMAS["app_orders"]))
