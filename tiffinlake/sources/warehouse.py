"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses data if a job fails midway. Instead, every write goes to a new directory,
and a small version manifest, written last, lists the directories that make up the table:

    gps_dedup/_versions/00000002.json
    gps_dedup/_data/_write=w3fa1.../event_date=2025-03-06/part-....parquet
    gps_dedup/_data/_write=w90bc.../event_date=2025-03-07/part-....parquet

Files are never overwritten or deleted. Spark's readers ignore both top-level directories, so reading a table
directly by path fails instead of returning rows from every version. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tiffinlake.session import configure_session, new_scratch_path
from tiffinlake.sources.folders import HadoopFolder
from tiffinlake.sources.layout import TableLayout

# Partition values are kept as strings because a faulty clock can report a year outside Python's date range.
Partitions = set[str | None]

# A partition that reaches this many folders through appends is compacted into one.
MAX_FOLDERS_PER_PARTITION = 48

# Produces half the output size of the default codec, Snappy, on hexadecimal keys and coordinates.
COMPRESSION = "zstd"

_VERSIONS_DIR = "_versions"
_DATA_DIR = "_data"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any join or union."""
    return (
        spark.range(1)
        .select(
            *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
        .limit(0)
    )


def collect_distinct_partitions(df: DataFrame, partition_expr: Column) -> Partitions:
    """Collect the distinct partition values. Dates and range numbers have low cardinality, so the result is small."""
    return {
        row.value
        for row in df.select(partition_expr)
        .distinct()
        .toDF("value")
        .selectExpr("string(value)")
        .collect()
    }


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    batch: str | None = None
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)


class Table:
    """A versioned Parquet table. Use `Warehouse.table` to open one."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout, batch: str | None
    ) -> None:
        self.spark = spark
        self.layout = layout
        self._folder = HadoopFolder(spark, path)
        self._batch = batch
        latest_manifest = self._folder.names(_VERSIONS_DIR)[-1:]
        self._version = self._load(
            int(latest_manifest[0].removesuffix(".json")) if latest_manifest else 0
        )
        self._earlier_attempt = None
        if batch is not None and self._version.batch == batch:
            self._earlier_attempt, self._version = self._version, self._load(
                self._version.number - 1
            )

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self._version.number > 0

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._version.number

    def is_written(self) -> bool:
        """Return whether a previous attempt at the current batch already committed to this table."""
        return self._earlier_attempt is not None

    def partitions(self) -> Partitions:
        """Return the table's non-empty partitions."""
        return set(map(self._partition_of, self._version.folders))

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the partitions that the rows of `df` map to."""
        return collect_distinct_partitions(df, self.layout.partition())

    def read(
        self, partitions: Partitions | None = None, *, like: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, optionally limited to `partitions`. Later writes do not affect the result.

        If the table does not exist yet, return an empty DataFrame with the schema of `like`.
        """
        if not self.exists():
            if like is None:
                raise FileNotFoundError(
                    f"No table has been published at {self._folder.path}."
                )
            return empty_dataframe(self.spark, like.schema)
        schema, folders = (
            StructType.fromJson(self._version.schema),
            self._version.folders,
        )
        if partitions is not None:
            folders = [
                folder for folder in folders if self._partition_of(folder) in partitions
            ]
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self._folder.path}/{_DATA_DIR}"
        )
        return reader.parquet(
            *(f"{self._folder.path}/{folder}" for folder in folders)
        ).select(*schema.names)

    def replace(self, df: DataFrame) -> Table:
        """Overwrite the entire table with `df`."""
        return self._publish(df, kept=[])

    def append(self, df: DataFrame) -> Table:
        """Append `df` without changing existing rows. Columns missing from either side are filled with nulls."""
        return self.replace_partitions(df, set())

    def replace_partitions(self, df: DataFrame, partitions: Partitions) -> Table:
        """Atomically drop the existing rows in `partitions` and append `df`."""
        folder_counts = Counter(map(self._partition_of, self._version.folders))
        to_compact = {
            partition
            for partition, count in folder_counts.items()
            if count >= MAX_FOLDERS_PER_PARTITION
        } - partitions
        to_rewrite = partitions | to_compact
        retained_folders = [
            folder
            for folder in self._version.folders
            if self._partition_of(folder) not in to_rewrite
        ]
        return self._publish(
            self.read(to_compact, like=df).unionByName(df, allowMissingColumns=True),
            retained_folders,
        )

    def _partition_of(self, folder: str) -> str | None:
        column, _, value = "".join(folder.split("/")[2:]).partition("=")
        if column != (self.layout.partition_column or ""):
            raise ValueError(f"{self._folder.path} is not stored as {self.layout}.")
        return None if value in ("", _NULL_PARTITION) else value

    def _load(self, version_number: int) -> _TableVersion:
        if version_number == 0:
            return _TableVersion()
        return _TableVersion(
            **json.loads(
                self._folder.read_text(f"{_VERSIONS_DIR}/{version_number:08d}.json")
            )
        )

    def _publish(self, df: DataFrame, kept: list[str]) -> Table:
        if self._earlier_attempt is not None:
            self._version, self._earlier_attempt = self._earlier_attempt, None
            return self
        version = _TableVersion(
            self._version.number + 1,
            self._batch,
            df.schema.jsonValue(),
            kept + self._write(df),
        )
        self._folder.write_text(
            f"{_VERSIONS_DIR}/{version.number:08d}.json", json.dumps(asdict(version))
        )
        self._version = version
        return self

    def _write(self, df: DataFrame) -> list[str]:
        folder = f"{_DATA_DIR}/_write=w{uuid.uuid4().hex}"
        path = f"{self._folder.path}/{folder}"
        column = self.layout.partition_column
        if column is None:
            df.write.parquet(path, compression=COMPRESSION)
            return [folder]
        df = df.withColumn(column, self.layout.partition())
        if self.layout.gather:
            df = df.hint("rebalance", column)
        # Parquet v2 delta-encodes timestamps and row numbers, and the deltas within a GPS track are tiny.
        df.write.option("parquet.writer.version", "v2").partitionBy(column).parquet(
            path, compression=COMPRESSION
        )
        return [
            f"{folder}/{name}"
            for name in self._folder.names(folder)
            if name.startswith(f"{column}=")
        ]


class Warehouse:
    """A directory of named tables. `path` defaults to a new directory in the session's scratch space."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, batch: str | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self.path = (path or new_scratch_path(spark, "warehouse")).rstrip("/")
        self._batch = batch

    def for_batch(self, batch: str) -> Warehouse:
        """Return this warehouse scoped to `batch`, for idempotent retries. A batch may write each table at most once.

        If a previous attempt at `batch` committed a table's latest version, reads return the version before
        it, and a write reuses the existing commit. A retry therefore sees the same input as the first
        attempt and performs only the missing writes.
        """
        return Warehouse(self.spark, self.path, batch)

    def table(self, table: TableLayout | str) -> Table:
        """Open a table, which may not exist yet. A name is enough to read it; partitioned writes need its layout."""
        layout = TableLayout(table) if isinstance(table, str) else table
        return Table(self.spark, f"{self.path}/{layout.name}", layout, self._batch)

    def read(self, table: TableLayout | str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(table).read()

    def publish(self, table: TableLayout | str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the committed snapshot."""
        return self.table(table).replace(df).read()

    def table_names(self) -> list[str]:
        """Return the names of all published tables."""
        root = HadoopFolder(self.spark, self.path)
        return [name for name in root.names() if root.names(f"{name}/{_VERSIONS_DIR}")]

    def create_views(self) -> None:
        """Register every published table as a temporary view for `spark.sql`."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name)
