"""Corpus jobs. Each applies one operator with production parameters to a full table in the input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, size

from tiffinlake.llm.corpus import deduplicate_by_key, read_table
from tiffinlake.llm.decontamination import with_benchmark_matches
from tiffinlake.llm.embedding_duplicates import find_embedding_duplicates
from tiffinlake.llm.html_text import with_page_text
from tiffinlake.llm.language import LanguageModel
from tiffinlake.llm.line_dedup import deduplicate_lines
from tiffinlake.llm.near_duplicates import near_duplicate_groups
from tiffinlake.llm.packing import SequenceLimits, pack_examples
from tiffinlake.llm.quality import QualityModel
from tiffinlake.llm.sharding import assign_shards
from tiffinlake.llm.token_counts import count_tokens
from tiffinlake.llm.tokenizer import ByteLevelTokenizer
from tiffinlake.sources.feeds import has_feed

SEQUENCE_LIMITS = SequenceLimits(tokens=1024, segments=64, loss_tokens=1024)

# Documents are plain text, so they are split whenever a sequence would otherwise end with this many padding tokens.
MIN_GAP_TOKENS = 8


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the visible text of each web page, preserving paragraph, list and table layout."""
    return with_page_text(
        read_table(spark, source, "pages").select("page_id", "url", "html")
    ).drop("html")


def document_shards(spark: SparkSession, source: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balanced by byte size, with a checksum to verify the written shards."""
    docs = deduplicate_by_key(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    checksums = docs.select(
        "doc_id", crc32(coalesce("text", lit(""))).alias("text_crc32")
    )
    # Size-balanced shards are fully recomputed when the shard count changes, so `grown_shard` is always null.
    shard_cols = [
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    ]
    return (
        assign_shards(docs, shards)
        .join(checksums, "doc_id")
        .select("doc_id", "size", "text_crc32", *shard_cols)
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked `held_out` are excluded from training."""
    docs = read_table(spark, source, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate lines from each document and report the equivalence classes of the removed lines.

    Matching is fuzzy, allowing two edits, or one differing word in a long line.
    """
    deduped = deduplicate_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "text",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words=4, threshold=0.8
    )


def packed_documents(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the training sequences, with a checksum of its token ids."""
    segments = pack_documents(read_table(spark, source, "documents"), tokenizer_file)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Flag each document for benchmark contamination and list the matching benchmark items."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    flagged = with_benchmark_matches(docs, read_table(spark, source, "benchmark"))
    return flagged.select("doc_id", "contaminated", "containment", "benchmark_items")


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate group at a cosine similarity threshold of 0.95."""
    return find_embedding_duplicates(
        read_table(spark, source, "embeddings"), threshold=0.95
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for prose quality and civility, and flag whether to keep it."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return (
        QualityModel.fit(docs, ratings=read_moderation_ratings(spark, source))
        .classify(docs)
        .drop("text")
    )


def document_token_counts(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the training sequence length."""
    counts = count_tokens(
        read_table(spark, source, "documents"),
        ByteLevelTokenizer.from_file(tokenizer_file),
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LIMITS.tokens)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pack `docs` into sequences using the production limits, and return the segments with their token ids."""
    return pack_examples(
        docs,
        ByteLevelTokenizer.from_file(tokenizer_file),
        SEQUENCE_LIMITS,
        min_gap=MIN_GAP_TOKENS,
    )


def read_moderation_ratings(spark: SparkSession, source: str) -> DataFrame | None:
    """Read moderators' civility ratings, or return None if `source` has no `labels` table.

    These ratings cover abuse that word lists miss.
    """
    if not has_feed(spark, source, "labels"):
        return None
    return read_table(spark, source, "labels").select(
        "doc_id", (col("toxic") == 0).alias("civility")
    )
