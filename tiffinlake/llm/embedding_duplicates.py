"""Find groups of near-duplicate embeddings using a random projection forest.

The trees follow Dasgupta and Sinha, "Randomized Partition Trees for Exact Nearest Neighbor Search" (2013): each node
is split along a random direction, and vectors close to the split point spill into both children (a spill tree).
"""

from __future__ import annotations

from functools import partial, reduce
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    first,
    forall,
    inline,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tiffinlake.llm.batches import map_batches, map_groups, find_equal_runs
from tiffinlake.llm.corpus import (
    hash128,
    deduplicate_by_key,
    checkpoint_and_cleanup,
    assign_tiles,
    uniform,
)
from tiffinlake.llm.overlaps import label_components, intersection_sizes
from tiffinlake.operators.components import with_connected_components
from tiffinlake.operators.joins import join_lookup

# Tree levels added in each pass over the vectors. Splits are fitted on a sample of each node.
LEVELS_PER_PASS = 5

# A split, or a whole pass, that leaves more than this fraction of a node's work is not worth the spill overhead.
USEFUL_SPLIT_RATIO = 0.9


def find_embedding_duplicates(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    trees: int = 8,
    spill: float = 0.4,
    leaf_size: int = 1024,
    sample_size: int = 1024,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components, returning one row per `vec_id`.

    `n_links` is the vector's number of links, `component_id` is the minimum id in its component, and `kept` is true
    for the vector with that id.

    Two vectors are linked if they share a leaf and the cosine similarity of their `embedding`, in double precision,
    is at least `threshold`. A vector spills into both children if its distance to the split is within `spill` times
    the maximum distance the threshold allows. With the defaults, about 3% of splits separate a pair at the threshold,
    so more `trees` are needed only for billions of vectors. Splits are fitted on about `sample_size` vectors per
    node, but every vector is indexed.

    Exact duplicates are collapsed first. A cluster too dense to split down to `leaf_size` is compared exhaustively,
    in tiles. Each link is counted only in the first leaf its endpoints share, so no list of pairs is materialized.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    lengths are never linked. Rows with a null `vec_id` are dropped, duplicate ids keep their maximum vector, and
    other columns are ignored. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or min(trees, leaf_size, sample_size) < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and trees, leaves and samples not empty."
        )
    vectors = deduplicate_by_key(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = coalesce(
        is_finite & exists("embedding", lambda value: value != 0), lit(False)
    )
    hashed = vectors.filter(is_valid).withColumn("digest", hash128("embedding"))
    aggs = [
        F.min("vec_id").alias("vec_id"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    ]
    distinct = checkpoint_and_cleanup(hashed.groupBy("digest").agg(*aggs))

    leaves = _build_forest(
        distinct, trees, spill * sqrt(2 - 2 * threshold), leaf_size, sample_size
    )
    tiles = assign_tiles(leaves, "node", ["vec_id"], lit(1 / leaf_size))
    tile_list = collect_list(struct("node", "tile", "block", "crossing")).alias("seats")
    assigned = (
        tiles.groupBy("vec_id")
        .agg(tile_list, collect_set("node").alias("leaves"))
        .join(distinct, "vec_id")
    )
    members = assigned.select(
        "vec_id", "copies", "embedding", "leaves", inline("seats")
    )
    schema = "vec_id bigint, lowest bigint, links bigint"
    edges = checkpoint_and_cleanup(
        map_groups(
            members,
            "tile",
            ["vec_id"],
            partial(_link_similar_vectors, threshold),
            schema,
        )
    )

    link_counts = edges.groupBy("vec_id").agg(F.sum("links").alias("links"))
    vertices = distinct.select("vec_id", "digest", "copies").join(
        link_counts, "vec_id", "left"
    )
    components = with_connected_components(
        vertices, "vec_id", edges.select("vec_id", "lowest")
    ).select(
        "digest",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        "component",
    )
    valid = join_lookup(hashed.drop("embedding"), components, ["digest"], "inner").drop(
        "digest"
    )
    invalid = vectors.filter(~is_valid).select(
        "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component")
    )
    is_canonical = col("component") == col("vec_id")
    return (
        valid.unionByName(invalid)
        .withColumn("kept", is_canonical)
        .withColumnRenamed("component", "component_id")
    )


def _build_forest(
    vectors: DataFrame, trees: int, margin: float, leaf_size: int, sample_size: int
) -> DataFrame:
    """Build the trees and return their leaf assignments as (`node`, `vec_id`) rows."""
    replicated = vectors.withColumn("tree", explode(sequence(lit(1), lit(trees))))
    root_id = xxhash64("tree", F.size("embedding"))
    members = replicated.select(
        root_id.alias("node"), "vec_id", lit(float("inf")).alias("parent_size")
    )
    leaves = []
    while True:
        size = count("*")
        should_split = (size > leaf_size) & (
            size <= USEFUL_SPLIT_RATIO * F.min("parent_size")
        )
        nodes_to_split = (
            members.groupBy("node").agg(when(should_split, size).alias("size")).dropna()
        )
        members = checkpoint_and_cleanup(
            join_lookup(members, nodes_to_split, ["node"]).select(
                "node", "size", "vec_id"
            )
        )
        leaves.append(members.filter(col("size").isNull()).drop("size"))
        pending = members.filter(col("size").isNotNull())
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, leaves)

        sample = pending.filter(
            uniform("node", "vec_id") * col("size") < sample_size
        ).join(vectors, "vec_id")
        fit = partial(_fit_splits, margin, leaf_size)
        splits = map_groups(
            sample.select("node", "size", "embedding"),
            "node",
            [],
            fit,
            "node bigint, cuts array<float>",
        )
        to_route = join_lookup(pending, splits, ["node"]).join(
            vectors.select("vec_id", "embedding"), "vec_id"
        )
        routed = map_batches(
            to_route,
            partial(_route_vectors, margin),
            "node bigint, slot int, vec_id bigint, size double",
        )
        members = routed.select(
            xxhash64("node", "slot").alias("node"),
            "vec_id",
            col("size").alias("parent_size"),
        )
        members = checkpoint_and_cleanup(members)


def _fit_splits(margin: float, leaf_size: int, batch: pa.RecordBatch) -> dict:
    """Fit the split points of each node's subtree.

    Splits are stored in binary heap order: slot 1 is the node itself, and slot s has children 2s and 2s + 1.
    """
    nodes = batch["node"].to_numpy()
    sizes = batch["size"].to_numpy()
    samples, node_splits = find_equal_runs(nodes), []
    for sample in samples:
        splits = np.full(1 << LEVELS_PER_PASS, np.inf, dtype=np.float32)
        points_by_slot = {
            1: _random_projections(nodes[sample.start], batch["embedding"][sample])
        }
        # Target half the leaf size to allow for sampling error.
        max_leaf_samples = max(
            1, leaf_size / 2 * len(points_by_slot[1]) / sizes[sample.start]
        )
        for slot in range(1, len(splits)):
            points = points_by_slot.pop(slot)
            values = points[:, slot.bit_length() - 1]
            if len(points) > max_leaf_samples:
                splits[slot] = _find_best_split(np.sort(values), margin)
            points_by_slot[2 * slot] = points[values <= splits[slot] + margin]
            points_by_slot[2 * slot + 1] = points[values > splits[slot] - margin]
        node_splits.append(splits)
    return {"node": nodes[[sample.start for sample in samples]], "cuts": node_splits}


def _find_best_split(values: np.ndarray, margin: float) -> float:
    """Return the split point that minimizes candidate pairs, including spill, or infinity if none is worthwhile.

    The best split is the median, unless a dense cluster lies there.
    """
    midpoints = (values[1:] + values[:-1]) / 2
    left_sizes = np.searchsorted(values, midpoints + margin, side="right")
    right_sizes = len(values) - np.searchsorted(
        values, midpoints - margin, side="right"
    )
    pair_counts = left_sizes**2 + right_sizes**2
    return (
        midpoints[pair_counts.argmin()]
        if pair_counts.min() <= USEFUL_SPLIT_RATIO * len(values) ** 2
        else np.inf
    )


def _route_vectors(margin: float, batch: pa.RecordBatch) -> dict:
    """Route each vector through its node's splits to one `slot`, or to several if it spills."""
    batch = batch.sort_by("node")
    nodes = batch["node"].to_numpy()
    routed_rows = []
    routed_slots = []
    for node_slice in find_equal_runs(nodes):
        splits = np.array(
            batch["cuts"][node_slice.start].as_py() or [np.inf] * (1 << LEVELS_PER_PASS)
        )
        points = _random_projections(
            nodes[node_slice.start], batch["embedding"][node_slice]
        )
        rows, slots = np.arange(len(points)), np.ones(len(points), dtype=np.int32)
        for level in range(LEVELS_PER_PASS):
            signed_distances = points[rows, level] - splits[slots]
            left = signed_distances <= margin
            right = signed_distances > -margin
            rows = np.concatenate([rows[left], rows[right]])
            slots = np.concatenate([2 * slots[left], 2 * slots[right] + 1])
        routed_rows.append(node_slice.start + rows)
        routed_slots.append(slots)
    rows = np.concatenate(routed_rows)
    return {
        **{name: batch[name].take(rows) for name in ("node", "vec_id", "size")},
        "slot": np.concatenate(routed_slots),
    }


def _link_similar_vectors(threshold: float, batch: pa.RecordBatch) -> dict:
    """Return the link count and `lowest` connected id of each linked vector in each tile.

    Pairs that also share an earlier leaf are skipped so that each link is counted once.
    """
    vec_ids, copies, nodes, blocks = (
        batch[name].to_numpy() for name in ("vec_id", "copies", "node", "block")
    )
    min_ids = vec_ids.copy()
    link_counts = np.zeros(len(batch), dtype=np.int64)
    for tile in find_equal_runs(batch["tile"].to_numpy()):
        unit_vectors = _normalize_embeddings(batch["embedding"][tile])
        adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        if batch["crossing"][tile.start].as_py():
            adjacency &= blocks[tile, None] != blocks[tile]
        adjacency |= adjacency.T
        linked_indices = np.flatnonzero(adjacency.any(axis=1))
        if len(linked_indices):
            rows = tile.start + linked_indices
            leaves = batch["leaves"].take(rows).to_numpy(zero_copy_only=False)
            shares_earlier_leaf = (
                intersection_sizes([ids[ids < nodes[tile.start]] for ids in leaves]) > 0
            )
            new_links = (
                adjacency[np.ix_(linked_indices, linked_indices)] & ~shares_earlier_leaf
            )
            min_ids[rows], link_counts[rows] = (
                vec_ids[rows][label_components(new_links)],
                new_links @ copies[rows],
            )
    return {
        "vec_id": vec_ids[link_counts > 0],
        "lowest": min_ids[link_counts > 0],
        "links": link_counts[link_counts > 0],
    }


def _random_projections(node_id: np.int64, embeddings: pa.ListArray) -> np.ndarray:
    """Project each normalized vector onto one random direction per level, seeded by the node id."""
    unit_vectors = _normalize_embeddings(embeddings)
    return unit_vectors @ np.random.default_rng(
        node_id.view(np.uint64)
    ).standard_normal((unit_vectors.shape[1], LEVELS_PER_PASS))


def _normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Rescale first to avoid overflow or underflow when squaring very large or very small values.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
