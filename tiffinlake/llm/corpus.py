"""Corpus loading and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    to_json,
    xxhash64,
)

from tiffinlake.operators.joins import join_lookup
from tiffinlake.session import checkpoint, configure_session, new_scratch_path
from tiffinlake.sources.feeds import get_feed_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from the input directory `source`."""
    return configure_session(spark).read.parquet(get_feed_path(source, name))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Deduplicate on `key`, keeping the row with the greatest `content` and dropping rows with a null key.

    Full rows are shuffled only if a check of the key column finds duplicates.
    """
    keyed_df = df.filter(col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return keyed_df
    sort_key = struct(content, xxhash64(to_json(struct("*"))))
    return (
        keyed_df.groupBy(key)
        .agg(max_by(struct("*"), sort_key).alias("kept"))
        .select("kept.*")
    )


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and let Spark delete the upstream shuffle files.

    Recovery starts from the checkpoint, so a chain of these steps only needs enough disk for its largest step.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        # A DataFrame captures this setting at creation, so derive a new one while it is enabled.
        cleanup_enabled_df = df.select("*")
    return checkpoint(cleanup_enabled_df)


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like `checkpoint_and_cleanup`, but write Parquet, which is far more compact for many short, repetitive rows."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "terms")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous)


def hash128(value: Column | str) -> Column:
    """Return a 128-bit hash of the value. A 64-bit hash would collide in a corpus with billions of values."""
    return struct(
        xxhash64(value).alias("high"), xxhash64(lit("digest"), value).alias("low")
    )


def uniform(*values: Column | str) -> Column:
    """Hash the values to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def constant_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build a non-empty array literal that stays a single plan node regardless of its length."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{element_type}>")


def assign_tiles(
    members: DataFrame, group: str, id_columns: Sequence[str], load: Column
) -> DataFrame:
    """Split each group's pairwise comparisons into tiles of bounded size. Adds `tile`, `block` and `crossing`.

    `load` is the fraction of a block that a member occupies. Each group is hash-partitioned into as many blocks as
    it needs, with one tile per block and one `crossing` tile per pair of blocks. Comparing all members in the
    former, and members of different blocks in the latter, covers every pair exactly once.
    """
    large_groups = (
        members.groupBy(group)
        .agg(ceil(F.sum(load)).alias("blocks"))
        .filter("blocks > 1")
    )
    num_blocks = coalesce("blocks", lit(1))
    replicated = join_lookup(members, large_groups, [group]).select(
        *members.columns,
        pmod(xxhash64(*id_columns), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("facing"),
    )
    tile = xxhash64(group, least("block", "facing"), greatest("block", "facing"))
    return replicated.withColumns(
        {"tile": tile, "crossing": col("block") != col("facing")}
    ).drop("facing")
