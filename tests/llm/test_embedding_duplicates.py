"""Tests for grouping near-duplicate embeddings."""

import math

import numpy as np
import pytest

from tests.builders import create_df, values
from tests.llm.corpora import brute_force_components, with_clashing_columns
from tiffinlake.llm import jobs
from tiffinlake.llm.corpus import read_table
from tiffinlake.llm.embedding_duplicates import find_embedding_duplicates


def make_embeddings(spark, rows):
    return create_df(spark, "vec_id bigint, embedding array<double>", rows)


def build_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def brute_force_groups(vectors):
    adjacency = build_adjacency_matrix(vectors)
    roots = brute_force_components(
        np.flatnonzero(adjacency.any(axis=1)).tolist(), lambda i, j: adjacency[i, j]
    )
    return [
        (vec_id, degree, roots.get(vec_id, vec_id), roots.get(vec_id, vec_id) == vec_id)
        for vec_id, degree in enumerate(adjacency.sum(1))
    ]


def test_groups_and_link_counts_match_brute_force_when_dense_clusters_exceed_leaf_size(
    spark,
):
    rng = np.random.default_rng(15)
    base_vectors = rng.normal(size=(900, 32))
    perturbed = base_vectors[:200] + rng.normal(size=(200, 32)) * rng.uniform(
        0, 0.5, size=(200, 1)
    )
    cluster = base_vectors[300] + rng.normal(size=(400, 32)) * 0.05
    duplicates = [base_vectors[1]] * 300
    vectors = rng.permutation(
        np.concatenate([base_vectors, perturbed, cluster, duplicates])
    )
    result_df = find_embedding_duplicates(
        make_embeddings(spark, enumerate(vectors.tolist())), leaf_size=100
    )
    assert values(result_df, *result_df.columns) == brute_force_groups(vectors)


@pytest.mark.parametrize("offset", [0, 1], ids=["spread evenly", "crowded to one side"])
def test_deep_trees_have_high_recall_and_no_false_positives_at_threshold(spark, offset):
    rng = np.random.default_rng(16)
    unit_vectors = rng.normal(size=(2000, 48)) + offset
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    cosines = np.repeat([0.9501, 0.9499], 1000)[:, None]
    rotated = unit_vectors * cosines + orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    ) * np.sqrt(1 - cosines**2)
    vectors = np.concatenate([unit_vectors, rotated])
    result_df = find_embedding_duplicates(
        make_embeddings(spark, enumerate(vectors.tolist())),
        leaf_size=64,
        sample_size=256,
    )
    link_counts = np.array(values(result_df, "n_links", by="vec_id"))
    expected = build_adjacency_matrix(vectors).sum(axis=1)
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.995 * expected.sum()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (22, [1e-300, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    rows += [(24, [1.0, 0.0, 0.0]), (20, [1.0, 0.0]), (20, None), (None, [1.0, 0.0])]
    embeddings_df = with_clashing_columns(make_embeddings(spark, rows))
    result_df = find_embedding_duplicates(embeddings_df)
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 23, 24)]
    assert values(result_df, *result_df.columns) == sorted(
        [*singletons, (20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    )
    assert find_embedding_duplicates(embeddings_df.limit(0)).isEmpty()


def test_sample_data_matches_brute_force(spark, large_feeds):
    vectors = np.array(
        values(read_table(spark, large_feeds, "embeddings"), "embedding", by="vec_id")
    )
    result_df = jobs.near_duplicate_embeddings(spark, large_feeds)
    assert values(result_df, *result_df.columns) == brute_force_groups(vectors)
