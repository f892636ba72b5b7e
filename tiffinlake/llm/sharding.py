"""Size-balanced sharding by range partitioning on sampled splitters. Executors run only built-in functions."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate, count
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tiffinlake.llm.corpus import (
    constant_array,
    deduplicate_by_key,
    checkpoint_and_cleanup,
    uniform,
)

# Bytes that each record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 16

RANGES_PER_SHARD = 8

# Records with the same key stay together up to this fraction of a shard or the largest record's size, if greater.
WHOLE_GROUP_SHARE = 0.02

MIN_KEY = -(2**63)

# A record's sort position: its key and a salt that distributes the records of an oversized group.
Position = tuple[int, int]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    key: Column | None = None,
    oversampling: int = 16,
    range_rows: int = 2_000_000,
) -> DataFrame:
    """Return each `doc_id` with its `size` in bytes, its `shard`, and its gapless 0-based `slot` in `key` order.

    `key` is an integer column. The default, a hash of the text, randomises the corpus order and co-locates duplicate
    texts, unless there are enough of them to skew the shards.

    Keys are sampled in proportion to record size, with `oversampling` samples per target range, and their quantiles
    become the range boundaries. A range that exceeds twice its target bytes or `range_rows` rows is resampled and
    split again. One task then sorts each range to compute exact record offsets, so a shard boundary is off target
    by at most half a record or group. Only samples and range totals are collected to the driver.

    Null or empty texts count only the record overhead, texts larger than a shard are not split, and null keys sort
    first. Ties are broken by `doc_id`. Rows with a null `doc_id` are dropped, duplicate IDs keep the greatest text,
    other columns are ignored, and empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key = (
        xxhash64("text") if key is None else coalesce(key.cast("bigint"), lit(MIN_KEY))
    )
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_OVERHEAD_BYTES
    records = checkpoint_and_cleanup(
        deduplicate_by_key(docs).select("doc_id", key.alias("key"), size.alias("size"))
    )
    num_rows, total_bytes, max_record_bytes = (
        records.agg(F.count("*"), F.sum("size"), F.max("size")).fillna(1).first()
    )

    records = _salt_oversized_groups(
        records,
        max(max_record_bytes, WHOLE_GROUP_SHARE * total_bytes / num_shards),
        range_rows,
    )
    range_bytes = total_bytes / max(
        num_shards * RANGES_PER_SHARD, 2 * num_rows / range_rows
    )
    ranged, loads = _range_partition(
        records,
        max(range_bytes, total_bytes / max(num_rows, 1)),
        range_rows,
        oversampling,
    )

    assignments = checkpoint_and_cleanup(
        _place(ranged, loads, total_bytes / num_shards)
    )
    first_ranks = assignments.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    slot = col("rank") - col("first_rank")
    return assignments.join(broadcast(first_ranks), "shard").select(
        "doc_id", "size", "shard", slot.alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, *, key: Column | None = None
) -> None:
    """Write `docs` as Parquet to the new directory `path`, partitioned by `shard` and sorted by `slot`.

    Existing `shard` and `slot` columns are replaced. Each shard can be written by multiple tasks.
    """
    docs = deduplicate_by_key(docs)
    assignments = assign_shards(docs, num_shards, key=key).drop("size")
    sorted_docs = (
        docs.drop("shard", "slot").join(assignments, "doc_id").orderBy("shard", "slot")
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _salt_oversized_groups(
    records: DataFrame, max_bytes: float, max_rows: int
) -> DataFrame:
    """Add the salt column `spread`: a per-record hash in oversized key groups, and 0 in all others."""
    is_oversized = (F.sum("size") > max_bytes) | (F.count("*") > max_rows)
    # Safe to broadcast: at most 50 groups per shard, plus one per `max_rows` rows, can be oversized.
    oversized_keys = broadcast(
        records.groupBy("key").agg(is_oversized.alias("oversized")).filter("oversized")
    )
    salt = when(col("oversized"), shiftrightunsigned(xxhash64("doc_id"), 2)).otherwise(
        0
    )
    return checkpoint_and_cleanup(
        records.join(oversized_keys, "key", "left").select(
            "doc_id", "size", "key", salt.alias("spread")
        )
    )


def _range_partition(
    records: DataFrame, range_bytes: float, range_rows: int, oversampling: int
) -> tuple[DataFrame, list[Row]]:
    """Add `range`, splitting until no range is oversized, and return each range's `bytes` and `rows` in order."""
    splitters = [(MIN_KEY, 0)]
    is_splittable = (F.min("key") < F.max("key")) | (F.min("spread") < F.max("spread"))
    aggregations = [
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
        is_splittable.alias("divisible"),
    ]
    for attempt in count():
        ranged = records.withColumn("range", _find_range_index(splitters))
        loads_by_range = {
            load.range: load
            for load in ranged.groupBy("range").agg(*aggregations).collect()
        }
        loads = [
            loads_by_range.get(index, Row(bytes=0, rows=0, divisible=False))
            for index in range(len(splitters))
        ]
        load_factors = [
            max(load.bytes / range_bytes, 2 * load.rows / range_rows) * load.divisible
            for load in loads
        ]
        sampling_rates = [
            oversampling * ceil(factor) / load.bytes if factor > 2 else 0.0
            for load, factor in zip(loads, load_factors)
        ]
        if not any(sampling_rates):
            return ranged, loads

        sampling_weight = (
            col("size") * constant_array(sampling_rates, "double")[col("range")]
        )
        sampled_records = ranged.filter(
            uniform("doc_id", lit(attempt)) < sampling_weight
        )
        samples = defaultdict(Counter)
        for index, key, salt, weight in sampled_records.select(
            "range", "key", "spread", sampling_weight
        ).collect():
            samples[index][key, salt] += max(weight, 1.0)
        new_splitters = (
            splitter
            for sample in samples.values()
            for splitter in _compute_splitters(sample, oversampling)
        )
        splitters = sorted({*splitters, *new_splitters})


def _compute_splitters(sample: Counter[Position], step: float) -> Iterator[Position]:
    """Yield a splitter every `step` of cumulative weight, and on both sides of any position weighing at least `step`."""
    cumulative_weight = 0.0
    for (key, salt), weight in sorted(sample.items()):
        if (cumulative_weight + weight) // step > cumulative_weight // step:
            yield key, salt
        if weight >= step:
            yield key, salt + 1
        cumulative_weight += weight


def _find_range_index(splitters: list[Position]) -> Column:
    """Binary search for the index of the last splitter at or before the record's position."""
    keys, salts = (constant_array(values, "bigint") for values in zip(*splitters))

    def advance(index: Column, step: Column) -> Column:
        key = get(keys, index + step)
        salt = get(salts, index + step)
        is_at_or_before = (key < col("key")) | (
            (key == col("key")) & (salt <= col("spread"))
        )
        return when(is_at_or_before, index + step).otherwise(index)

    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    return aggregate(constant_array(steps, "int"), lit(0), advance)


def _place(ranged: DataFrame, loads: list[Row], shard_bytes: float) -> DataFrame:
    """Assign each record its global `rank` and the `shard` that contains its group's byte midpoint."""

    def get_range_offset(metric: str) -> Column:
        return constant_array(
            accumulate((load[metric] for load in loads), initial=0), "bigint"
        )[col("range")]

    range_window = Window.partitionBy("range")
    group_end = get_range_offset("bytes") + F.sum("size").over(
        range_window.orderBy("key", "spread")
    )
    group_bytes = F.sum("size").over(Window.partitionBy("range", "key", "spread"))
    shard = floor((group_end - group_bytes / 2) / shard_bytes).cast("int")
    rank = get_range_offset("rows") + row_number().over(
        range_window.orderBy("key", "spread", "doc_id")
    )
    return ranged.select("doc_id", "size", shard.alias("shard"), rank.alias("rank"))
