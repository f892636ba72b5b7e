"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory. All but the last return
the `documents` schema and drop any extra columns. The first stage filters out null and blank texts; later stages
leave such texts unchanged. Rows with a null `doc_id` are dropped, and duplicate ids are resolved by keeping the
maximum text value. Nulls in other columns pass through, texts are never truncated, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tiffinlake.llm.corpus import (
    DOCUMENT_COLUMNS,
    deduplicate_by_key,
    read_table,
    checkpoint_and_cleanup,
)
from tiffinlake.llm.decontamination import with_benchmark_matches
from tiffinlake.llm.jobs import read_moderation_ratings, pack_documents
from tiffinlake.llm.line_dedup import deduplicate_lines
from tiffinlake.llm.near_duplicates import near_duplicate_groups
from tiffinlake.llm.quality import QualityModel
from tiffinlake.session import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the input documents and keep those it labels as well-formed, non-toxic prose."""
    docs = deduplicate_by_key(docs.select(*DOCUMENT_COLUMNS))
    model = QualityModel.fit(docs, ratings=read_moderation_ratings(spark, sf_dir))
    return model.classify(docs).filter("keep").select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank as a result."""
    deduplicated_df = deduplicate_lines(docs.select(*DOCUMENT_COLUMNS))
    has_removed_lines = size("removed_lines") > 0
    filtered_df = deduplicated_df.filter(~has_removed_lines | col("text").rlike(r"\S"))
    n_chars = when(has_removed_lines, length("text")).otherwise(col("n_chars"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    docs = deduplicate_by_key(docs.select(*DOCUMENT_COLUMNS))
    groups_df = near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    return docs.join(
        checkpoint_and_cleanup(groups_df.filter("not kept").select("doc_id")),
        "doc_id",
        "left_anti",
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain an item from the `benchmark` table in `sf_dir`."""
    flagged_df = with_benchmark_matches(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("not contaminated").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences. Return each chunk with its position and token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage writes Parquet to its own subdirectory of `output_dir`, which defaults to a new directory in the shared
    scratch space, and the next stage reads from there. Existing output is never overwritten.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{output_dir}/{stage_name}")
        df = spark.read.parquet(f"{output_dir}/{stage_name}")
    return df
