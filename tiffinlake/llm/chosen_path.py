"""Candidate generation with Chosen Path trees, which route similar sets to the same small nodes.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each node samples
MinHash signature positions using a hash of its path, and has one child per value at those positions. The number
of samples is set so that two sets at the similarity threshold share one child on average. Such pairs have a good
chance of staying together at any depth, while less similar pairs are quickly separated.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count
from math import comb, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tiffinlake.llm.batches import map_groups, find_equal_runs
from tiffinlake.llm.corpus import checkpoint_and_cleanup, uniform
from tiffinlake.llm.minhash import SIGNATURE_SIZE
from tiffinlake.llm.overlaps import label_components
from tiffinlake.operators.joins import join_lookup

# Every level costs a shuffle, so each sample uses several MinHash values at once.
TOKENS_PER_LEVEL = 2

# Maximum tree depth, used to compute the number of trees. Nearly all nodes terminate at the first level.
PLANNED_LEVELS = 4

# Branching barely shrinks a node whose mean pairwise similarity is at least this fraction of the threshold.
DENSE_GROUP_SIMILARITY = 0.8
DENSITY_BITS = 48

# A pair remains a candidate if its signature agreement is at most this many standard errors below the threshold.
SKETCH_TOLERANCE = 5


def required_tree_count(
    recall: float, threshold: float, levels: int = PLANNED_LEVELS
) -> int:
    """Return the number of trees needed to reach `recall` at depth `levels` for pairs at `threshold` similarity.

    All trees sample the same signature, so a pair with unusually few matching values does poorly in all of them.
    The trees are only conditionally independent given the match count, so the miss probability is summed over it.
    """
    match_counts = np.arange(SIGNATURE_SIZE + 1)
    binomial_coeffs = np.array(
        [comb(SIGNATURE_SIZE, k) for k in match_counts], dtype=float
    )
    match_count_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (SIGNATURE_SIZE - match_counts)
    )
    collision_prob = (match_counts / SIGNATURE_SIZE) ** TOKENS_PER_LEVEL
    num_samples, extra_sample_prob = divmod(threshold**-TOKENS_PER_LEVEL, 1)
    survival = match_counts >= _min_sketch_agreement(threshold)
    for _ in range(levels):
        survival = 1 - (1 - collision_prob * survival) ** num_samples * (
            1 - extra_sample_prob * collision_prob * survival
        )
    if match_count_pmf @ (survival == 0) >= 1 - recall:
        raise ValueError(
            f"No number of trees reaches a recall of {recall} at a threshold of {threshold}."
        )
    return next(
        num_trees
        for num_trees in count(1)
        if match_count_pmf @ (1 - survival) ** num_trees <= 1 - recall
    )


def find_candidate_groups(
    sets: DataFrame, threshold: float, recall: float, leaf_size: int
) -> DataFrame:
    """Return groups of potentially similar sets as rows of `doc_id` and `head`, the lowest id in the group.

    `sets` has `doc_id`, `signature` and `sketch` (one byte per signature value). A node with at most `leaf_size`
    sets is a leaf, which is grouped by comparing all of its sketches pairwise. A larger node branches again
    ("fork") or is emitted as a single group ("crowd"). The latter happens when its sets are too similar to split,
    or at the last level, where further branching would miss the `recall` target. No pair rows are materialized.
    """
    roots = explode(
        sequence(lit(1).cast("bigint"), lit(required_tree_count(recall, threshold)))
    )
    # Nearly all first-level nodes are singletons, so filter them out before joining the signatures back in.
    first_level = _branch(
        sets.select(roots.alias("node"), "doc_id", "signature"), threshold
    ).drop("signature")
    collisions = join_lookup(
        first_level,
        first_level.groupBy("node").count().filter("count > 1"),
        ["node"],
        "left_semi",
    )
    members = checkpoint_and_cleanup(
        collisions.join(sets.select("doc_id", "signature", "sketch"), "doc_id")
    )

    size = F.count("*")
    is_dense = _mean_similarity() >= DENSE_GROUP_SIMILARITY * threshold
    terminal_kind = (
        when(size == 1, None).when(size <= leaf_size, "leaf").when(is_dense, "crowd")
    )
    leaves, unsplit_groups = [], []
    for level in range(1, PLANNED_LEVELS + 1):
        kind = terminal_kind.otherwise("fork" if level < PLANNED_LEVELS else "crowd")
        nodes = (
            members.groupBy("node")
            .agg(kind.alias("kind"), F.min("doc_id").alias("head"))
            .dropna()
        )
        split_signature = when(col("kind") == "fork", col("signature"))
        labeled = checkpoint_and_cleanup(
            join_lookup(members, nodes, ["node"], "inner").withColumn(
                "signature", split_signature
            )
        )
        leaves.append(
            labeled.filter("kind = 'leaf'").select("node", "doc_id", "sketch")
        )
        unsplit_groups.append(labeled.filter("kind = 'crowd'").select("doc_id", "head"))
        to_split = labeled.filter("kind = 'fork'").drop("kind", "head")
        if to_split.isEmpty():
            break
        members = _branch(to_split, threshold)

    compare = partial(_compare_sketches, _min_sketch_agreement(threshold))
    leaf_groups = map_groups(
        reduce(DataFrame.union, leaves),
        "node",
        ["doc_id"],
        compare,
        "doc_id bigint, head bigint",
    )
    # Deduplicate, since most trees find the same groups.
    return reduce(DataFrame.union, unsplit_groups, leaf_groups).distinct()


def _min_sketch_agreement(threshold: float) -> float:
    return SIGNATURE_SIZE * threshold - SKETCH_TOLERANCE * sqrt(
        SIGNATURE_SIZE * threshold * (1 - threshold)
    )


def _branch(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each member of a `node` to child nodes, keyed by its `signature` values at the sampled positions."""
    num_samples = floor(threshold**-TOKENS_PER_LEVEL + uniform("node"))
    sampled = members.withColumn("selection", explode(sequence(lit(1), num_samples)))
    hashes = (
        xxhash64("node", "selection", lit(token_index))
        for token_index in range(TOKENS_PER_LEVEL)
    )
    tokens = (
        col("signature")[pmod(value, lit(SIGNATURE_SIZE)).cast("int")]
        for value in hashes
    )
    return sampled.withColumn("node", xxhash64("node", "selection", *tokens)).drop(
        "selection"
    )


def _mean_similarity() -> Column:
    """Return an aggregate that estimates a group's mean pairwise similarity from one bit per MinHash value."""
    signs = (
        col("signature")[position].bitwiseAND(1) * 2 - 1
        for position in range(DENSITY_BITS)
    )
    means = array(*map(avg, signs))
    return (
        aggregate(means, lit(0.0), lambda acc, mean: acc + mean * mean) / DENSITY_BITS
    )


def _compare_sketches(least_agreement: float, batch: pa.RecordBatch) -> dict:
    """Compare sketches pairwise within each leaf, and return members with a candidate match and their group `head`."""
    nodes = batch["node"].to_numpy()
    doc_ids = batch["doc_id"].to_numpy()
    sketches = np.frombuffer(
        b"".join(batch["sketch"].to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(batch), -1)
    head_indices = np.arange(len(batch))
    for leaf in find_equal_runs(nodes):
        agreement = (sketches[leaf, None] == sketches[None, leaf]).sum(
            axis=2, dtype=np.uint8
        )
        head_indices[leaf] = leaf.start + label_components(agreement >= least_agreement)
    has_match = np.bincount(head_indices, minlength=len(batch))[head_indices] > 1
    return {"doc_id": doc_ids[has_match], "head": doc_ids[head_indices[has_match]]}
