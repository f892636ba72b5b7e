"""Tests for splitting documents into shards balanced by byte size."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import values
from tests.llm.corpora import make_documents
from tiffinlake.llm import jobs, sharding
from tiffinlake.llm.corpus import read_table


def validate_shard_sizes(sharded_df):
    """Assert that each shard's slots are contiguous from zero and return the bytes per shard."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for shard, slot, size in values(sharded_df, "shard", "slot", "size"):
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return shard_sizes


@pytest.mark.parametrize("oversampling", [1, 16])
def test_shards_match_global_sort_regardless_of_oversampling(spark, oversampling):
    rng = random.Random(1)
    texts = ["é" * int(rng.paretovariate(1.2) * 10) for _ in range(2000)]
    sharded_df = sharding.assign_shards(
        make_documents(spark, texts), 7, key=col("doc_id"), oversampling=oversampling
    )
    sizes = [len(text.encode()) + 16 for text in texts]
    expected = [
        int((end - size / 2) / (sum(sizes) / 7))
        for end, size in zip(accumulate(sizes), sizes)
    ]
    assert values(sharded_df, "size", "shard", by="doc_id") == list(
        zip(sizes, expected)
    )
    assert values(sharded_df, "doc_id", by=["shard", "slot"]) == list(range(2000))


def test_skewed_key_is_split_into_bounded_ranges_and_small_groups_stay_in_one_shard(
    spark, monkeypatch
):
    texts = ["a very common text"] * 3000 + [
        f"text number {i // 3:6}" for i in range(6000)
    ]
    original_place = sharding._place
    range_row_counts = []

    def place_spy(ranged_df, range_stats, shard_bytes):
        range_row_counts.extend(stats.rows for stats in range_stats)
        return original_place(ranged_df, range_stats, shard_bytes)

    monkeypatch.setattr(sharding, "_place", place_spy)
    sharded_df = sharding.assign_shards(
        make_documents(spark, texts), 10, range_rows=100
    )
    shard_sizes = validate_shard_sizes(sharded_df)
    shards = values(sharded_df, "shard", by="doc_id")
    assert sum(range_row_counts) == 9000 and max(range_row_counts) <= 100
    assert len(shard_sizes) == 10 and max(shard_sizes.values()) <= 1.01 * min(
        shard_sizes.values()
    )
    assert len(set(zip(texts[3000:], shards[3000:]))) == 2000


def test_written_shards_contain_all_documents_in_slot_order(spark, tmp_path):
    docs_df = make_documents(spark, [f"text {i}" for i in range(50)]).withColumn(
        "shard", lit("old")
    )
    sharding.write_shards(docs_df, str(tmp_path / "shards"), 3, key=-col("doc_id"))
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(output_df, "text", by=["shard", "slot"]) == [
        f"text {i}" for i in reversed(range(50))
    ]
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]


def test_sample_corpus_is_balanced_across_forty_shards(spark, sample_feeds):
    texts = [
        text.encode()
        for text in values(
            read_table(spark, sample_feeds, "documents"), "text", by="doc_id"
        )
    ]
    sharded_df = jobs.document_shards(spark, sample_feeds)
    expected = [(len(text) + 16, zlib.crc32(text), "bytes", None) for text in texts]
    assert (
        values(sharded_df, "size", "text_crc32", "law", "grown_shard", by="doc_id")
        == expected
    )
    shard_sizes = validate_shard_sizes(sharded_df)
    assert sorted(shard_sizes) == list(range(40))
    assert all(
        abs(size - shard_sizes.total() / 40) <= max(map(len, texts)) + 16
        for size in shard_sizes.values()
    )
