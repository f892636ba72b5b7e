"""Near-duplicate document clustering by the Jaccard similarity of word shingles."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tiffinlake.llm.batches import (
    map_groups,
    map_text_batches,
    find_equal_runs,
    slice_texts_by_bytes,
)
from tiffinlake.llm.chosen_path import find_candidate_groups
from tiffinlake.llm.corpus import deduplicate_by_key, checkpoint_and_cleanup
from tiffinlake.llm.minhash import compute_shingle_sets, minhash_signature
from tiffinlake.llm.overlaps import label_components, intersection_sizes
from tiffinlake.operators.components import with_connected_components
from tiffinlake.operators.joins import join_lookup

# When sizing comparison blocks, this many shingles count as one additional document.
LONG_DOCUMENT_SHINGLES = 1000


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    leaf_size: int = 256,
    block_docs: int = 512,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `n_shingles`, `component_id` and `kept` for each `doc_id`.

    `component_id` is the lowest id in the document's connected component, and `kept` is true for that document.
    Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`. Identical sets
    are deduplicated first. Chosen-path trees then generate candidate groups, using enough trees to find a pair at the
    threshold with probability `recall`. Every link is verified on the full sets, in tiles of about twice `block_docs`
    documents. Candidate pairs are skipped if they are already connected or if both have too many unique shingles, so
    cost stays linear in the size of a large group of near duplicates or templated documents.

    A text with fewer than `shingle_words` words yields one shingle. A text that is null or has no words yields none
    and matches nothing. Text is never truncated. Rows with a null `doc_id` are dropped, duplicate ids keep the
    lexicographically greatest text, other columns are ignored, and empty input returns an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
        )
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    schema = "doc_id bigint, n_shingles bigint, digest binary, signature array<int>, sketch binary"
    signatures = checkpoint_and_cleanup(
        map_text_batches(docs, partial(_compute_signatures, shingle_words), schema)
    )

    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    duplicated_digests = by_digest.agg(
        F.min("doc_id").alias("original"), count("*").alias("members")
    ).filter("members > 1")
    exact_duplicates = join_lookup(
        signatures.select("digest", "doc_id"), duplicated_digests, ["digest"], "inner"
    )
    exact_duplicates = checkpoint_and_cleanup(
        exact_duplicates.filter("doc_id != original").select("doc_id", "original")
    )
    distinct_sets = checkpoint_and_cleanup(
        signatures.filter("n_shingles > 0")
        .join(exact_duplicates, "doc_id", "left_anti")
        .drop("digest")
    )

    groups = checkpoint_and_cleanup(
        find_candidate_groups(distinct_sets, threshold, recall, leaf_size)
    )
    load = (1 + col("n_shingles") / LONG_DOCUMENT_SHINGLES) / block_docs
    candidates = checkpoint_and_cleanup(
        _assign_families(
            groups, distinct_sets.select("doc_id", "n_shingles", load.alias("load"))
        )
    )
    texts = checkpoint_and_cleanup(docs.join(candidates, "doc_id", "left_semi"))
    components = _assign_components(
        candidates,
        groups,
        texts,
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
    )

    with_originals = signatures.join(exact_duplicates, "doc_id", "left").withColumn(
        "original", coalesce("original", "doc_id")
    )
    labeled = join_lookup(
        with_originals,
        components.select(col("doc_id").alias("original"), "component"),
        ["original"],
    )
    component = coalesce("component", "original")
    is_representative = component == col("doc_id")
    return labeled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_representative.alias("kept"),
    )


def _assign_families(groups: DataFrame, loads: DataFrame) -> DataFrame:
    """Add each candidate's `family` (the lowest id it shares a group with) and that family's block count, `blocks`."""
    candidates = (
        groups.groupBy("doc_id")
        .agg(F.min("head").alias("family"))
        .join(loads, "doc_id")
    )
    return join_lookup(
        candidates, candidates.groupBy("family").agg(_blocks()), ["family"], "inner"
    )


def _assign_components(
    candidates: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    words: int,
    threshold: Fraction,
) -> DataFrame:
    """Add each candidate's `component`. A cheap first pass connects most candidates, and a second compares the rest."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        verify_batch = partial(_verify_candidates, words, threshold)
        return map_groups(
            tiles.join(texts, "doc_id"),
            "tile",
            ["doc_id"],
            verify_batch,
            "doc_id bigint, component bigint",
        )

    components = checkpoint_and_cleanup(
        with_connected_components(
            candidates, "doc_id", find_edges(_build_family_tiles(candidates))
        )
    )
    component_sizes = components.groupBy("family", "component").count()
    largest_components = component_sizes.groupBy("family").agg(
        max_by("component", struct("count", "component")).alias("core")
    )
    with_core = checkpoint_and_cleanup(
        join_lookup(components, largest_components, ["family"], "inner")
    )
    isolated_docs = _find_isolated_documents(
        with_core.filter("component != core and blocks > 2"), texts, words, threshold
    )
    remaining_tiles = checkpoint_and_cleanup(
        _build_remaining_tiles(with_core.join(isolated_docs, "doc_id", "left"), groups)
    )
    if remaining_tiles.isEmpty():
        return components
    return with_connected_components(
        candidates,
        "doc_id",
        components.select("doc_id", "component").union(find_edges(remaining_tiles)),
    )


def _build_family_tiles(candidates: DataFrame) -> DataFrame:
    """Pair each block of a family with the next block only, so that a document is in at most two tiles."""
    block = pmod(xxhash64("doc_id"), "blocks")
    last_tile = greatest(col("blocks") - 2, lit(0))
    tile_numbers = sequence(greatest(block - 1, lit(0)), least(block, last_tile))
    exploded = candidates.withColumn("number", explode(tile_numbers))
    return exploded.select("doc_id", xxhash64("family", "number").alias("tile"))


def _find_isolated_documents(
    non_core_docs: DataFrame, texts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return the `non_core_docs` with so many shingles unique within that set that no two can reach the threshold."""
    shingle_counts = map_text_batches(
        texts.join(non_core_docs, "doc_id", "left_semi"),
        partial(_count_shingle_owners, words),
        "shingle bigint, doc_id bigint, n_shingles bigint, owners bigint",
    )
    doc_aggs = [F.min(name).alias(name) for name in ("doc_id", "n_shingles")]
    unique_shingles = (
        shingle_counts.groupBy("shingle")
        .agg(F.sum("owners").alias("owners"), *doc_aggs)
        .filter("owners = 1")
    )
    max_unique_ratio = (1 - threshold) / (1 + threshold)
    is_isolated = (
        count("*") * max_unique_ratio.denominator
        > F.min("n_shingles") * max_unique_ratio.numerator
    )
    return (
        unique_shingles.groupBy("doc_id")
        .agg(is_isolated.alias("is_loner"))
        .filter("is_loner")
    )


def _build_remaining_tiles(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Build tiles for the candidate pairs that the family tiles neither compared nor connected.

    Each family is split into up to three subsets (`side`): its largest component, its isolated documents, and the
    rest. Two subsets are compared block by block if a candidate group has members of both, unless both are the same
    component, both are isolated, or they were already compared in a single tile.
    """
    in_core = col("component") == col("core")
    with_side = candidates.select(
        "doc_id",
        "load",
        "is_loner",
        xxhash64("family", in_core, "is_loner").alias("side"),
        when(in_core, col("core")).alias("core"),
        when(col("blocks") <= 2, col("family")).alias("compared_in"),
    )
    with_side = checkpoint_and_cleanup(with_side)

    pruning_fields = ("core", "is_loner", "compared_in")
    group_sides = (
        groups.join(with_side, "doc_id")
        .select("head", struct("side", *pruning_fields).alias("own"))
        .distinct()
    )
    can_skip = greatest(
        *(col("own")[field] == col("other")[field] for field in pruning_fields),
        lit(False),
    )
    side_pairs = (
        group_sides.join(group_sides.withColumnRenamed("own", "other"), "head")
        .filter(~can_skip)
        .select("own.side", col("other.side").alias("facing"))
        .distinct()
    )
    block_counts = checkpoint_and_cleanup(with_side.groupBy("side").agg(_blocks()))
    side_pairs = side_pairs.join(block_counts, "side").join(
        block_counts.toDF("facing", "facing_blocks"), "facing"
    )
    other_blocks = explode(sequence(lit(0), col("facing_blocks") - 1))
    exploded = with_side.join(side_pairs, "side").withColumn(
        "facing_block", other_blocks
    )
    own_key = xxhash64("side", pmod(xxhash64("doc_id"), "blocks"))
    other_key = xxhash64("facing", "facing_block")
    return exploded.select(
        "doc_id",
        xxhash64(least(own_key, other_key), greatest(own_key, other_key)).alias("tile"),
    )


def _blocks() -> Column:
    return ceil(F.sum("load")).alias("blocks")


def _compute_signatures(shingle_words: int, batch: pa.RecordBatch) -> dict:
    shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
    signatures = [minhash_signature(shingles) for shingles in shingle_sets]
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "signature": [signature.view(np.int32) for signature in signatures],
        "sketch": [signature.astype(np.uint8).tobytes() for signature in signatures],
    }


def _count_shingle_owners(shingle_words: int, batch: pa.RecordBatch) -> dict:
    """Return each distinct shingle in the batch with its document frequency (`owners`) and first document."""
    shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles, first_indices, doc_counts = np.unique(
        np.concatenate(shingle_sets).view(np.int64),
        return_index=True,
        return_counts=True,
    )
    rows = np.searchsorted(np.cumsum(sizes), first_indices, side="right")
    return {
        "shingle": shingles,
        "doc_id": batch["doc_id"].take(rows),
        "n_shingles": sizes[rows],
        "owners": doc_counts,
    }


def _verify_candidates(
    shingle_words: int, threshold: Fraction, batch: pa.RecordBatch
) -> dict:
    """Compute exact Jaccard similarity per tile, and link each document to the lowest id in its tile-local component."""
    doc_ids = batch["doc_id"].to_numpy()
    texts = batch["text"]
    shingle_sets = [
        shingles
        for span in slice_texts_by_bytes(texts)
        for shingles in compute_shingle_sets(texts[span], shingle_words)
    ]
    component_ids = doc_ids.copy()
    for tile in find_equal_runs(batch["tile"].to_numpy()):
        intersection = intersection_sizes(shingle_sets[tile])
        union = (
            intersection.diagonal()[:, None] + intersection.diagonal() - intersection
        )
        component_ids[tile] = doc_ids[tile][
            label_components(
                intersection * threshold.denominator >= union * threshold.numerator
            )
        ]
    return {
        "doc_id": doc_ids[component_ids != doc_ids],
        "component": component_ids[component_ids != doc_ids],
    }
