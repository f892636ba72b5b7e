"""Map free-text neighborhood names to curated areas, and cluster spellings to find unlisted variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    md5,
    overlay,
    replace,
    sequence,
    struct,
    substring,
)

from tiffinlake.operators.components import with_connected_components
from tiffinlake.operators.joins import join_lookup
from tiffinlake.operators.vendors import normalize_neighborhood
from tiffinlake.session import checkpoint


def build_spelling_mapping(areas: DataFrame) -> DataFrame:
    """Build a lookup table from normalized `spelling` to area. Ambiguous spellings map to the lowest area id."""
    raw_spelling = explode(
        array_prepend(coalesce("spellings", array()), col("neighborhood_canonical"))
    )
    area = struct("geo_area_id", "neighborhood_canonical", "city", "region")
    return (
        areas.withColumn("written", raw_spelling)
        .groupBy(normalize_neighborhood(col("written")).alias("spelling"))
        .agg(F.min(area).alias("area"))
        .filter(col("spelling") != "")
        .select("spelling", "area.*")
    )


def vendor_areas(dimension: DataFrame, spelling_mapping: DataFrame) -> DataFrame:
    """Map each vendor to an area using its latest active version, so vendors deleted from the sheet keep their area."""
    latest = F.max(struct("valid_from", "neighborhood_raw", "neighborhood_canonical"))
    vendors = (
        dimension.filter("is_active")
        .groupBy("vendor_id")
        .agg(
            latest.neighborhood_raw.alias("neighborhood_raw"),
            latest.neighborhood_canonical.alias("spelling"),
        )
    )
    return join_lookup(vendors, spelling_mapping, ["spelling"]).select(
        "vendor_id",
        "neighborhood_raw",
        "geo_area_id",
        coalesce("neighborhood_canonical", "spelling").alias("neighborhood_canonical"),
        "city",
        "region",
        col("geo_area_id").isNotNull().alias("is_mapped"),
    )


def _find_single_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Return edges between the `digest`s of spellings that differ by one inserted, deleted or substituted letter.

    Single-letter deletion variants avoid pairwise comparison: a variant matches either another spelling or another
    spelling's variant at the same position. Digits are never deleted, because 'ward7' and 'ward9' are
    different places. Only hashes are shuffled, so long strings do not increase the shuffle row size.
    """
    spelling = col("spelling")
    digest = col("digest")
    position = col("place")
    deletion_variants = (
        # Spellings are ASCII, so cast to binary to index by byte offset instead of scanning characters.
        spellings.select(digest, spelling.cast("binary"))
        .withColumn("place", explode(sequence(lit(1), length(spelling))))
        .filter(substring(spelling, position, 1).between(b"a", b"z"))
        .select(
            digest,
            position,
            md5(overlay(spelling, lit(b""), position, 1)).alias("rest"),
        )
    )
    # Window partitions stay small: at most 26 spellings share a deletion variant and position.
    min_digest = F.min(digest).over(Window.partitionBy("rest", position))
    substitution_edges = deletion_variants.select(
        digest, min_digest.alias("other")
    ).filter(digest != col("other"))
    deletion_edges = deletion_variants.join(
        spellings.select(digest.alias("rest")), "rest", "semi"
    ).select(digest, "rest")
    return substitution_edges.union(deletion_edges)


def cluster_spellings(neighborhoods: DataFrame) -> DataFrame:
    """Cluster near-duplicate `neighborhood` values and label each cluster with its most frequent spelling."""
    spelling = replace(normalize_neighborhood(col("neighborhood")), lit(" "))
    spelling_counts = neighborhoods.groupBy(spelling.alias("spelling")).agg(
        count("*").alias("uses")
    )
    spelling_counts = checkpoint(
        spelling_counts.filter(col("spelling") != "").withColumn(
            "digest", md5("spelling")
        )
    )
    clustered = with_connected_components(
        spelling_counts, "digest", _find_single_edit_pairs(spelling_counts)
    )
    clusters = clustered.groupBy("component").agg(
        F.min(struct(-col("uses"), "spelling")).spelling.alias("group_spelling"),
        count("*").alias("group_size"),
    )
    return join_lookup(clustered, clusters, ["component"]).drop("component", "digest")
