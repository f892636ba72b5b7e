"""Tests for grouping near-duplicate documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.builders import values
from tests.llm.corpora import (
    make_documents,
    brute_force_components,
    replace_random_words,
    words,
)
from tiffinlake.llm import chosen_path, jobs, near_duplicates
from tiffinlake.llm.chosen_path import required_tree_count
from tiffinlake.llm.corpus import read_table
from tiffinlake.llm.near_duplicates import near_duplicate_groups


def brute_force_groups(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[start : start + shingle_size])
                for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
            }
        )

    def is_linked(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap > 0 and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    roots = brute_force_components(range(len(shingle_sets)), is_linked)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def make_mixed_corpus():
    """Build near-duplicates of varying similarity, a long transitive chain, and unrelated texts sharing a passage."""
    rng = random.Random(6)
    originals = [" ".join(words(rng, length)) for length in (40, 60, 90, 150, 150, 400)]
    texts = [
        replace_random_words(rng, text, rng.randint(0, 4))
        for text in originals
        for _ in range(45)
    ]
    chain_words = words(rng, 700)
    shared_passage = words(rng, 50)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 8)]
    texts += [
        " ".join(shared_passage + words(rng, rng.randint(3, 60))) for _ in range(120)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("leaf_size", "block_docs"), [(256, 512), (16, 8)])
def test_groups_match_brute_force(spark, leaf_size, block_docs):
    texts = make_mixed_corpus()
    result_df = near_duplicate_groups(
        make_documents(spark, texts), leaf_size=leaf_size, block_docs=block_docs
    )
    assert values(result_df, *result_df.columns) == brute_force_groups(texts, 5)


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, texts = random.Random(7), []
    for num_dropped in [10] * 300 + [11] * 300:
        tokens = words(rng, 54)
        texts += [" ".join(tokens), " ".join(tokens[:-num_dropped])]
    kept_flags = values(
        near_duplicate_groups(make_documents(spark, texts)), "kept", by="doc_id"
    )
    assert kept_flags == [True, False] * 300 + [True] * 600


def test_handles_short_blank_and_very_long_texts(spark):
    long_text = " ".join(words(random.Random(8), 60_000))
    texts = [
        None,
        None,
        "",
        " \t\n",
        "a b",
        " A\x0b\rB ",
        "b a",
        "a b b",
        "É",
        "é",
        "a\N{NO-BREAK SPACE}b",
    ]
    texts += ["x " * 9, "x " * 99]
    texts += [long_text, f"{long_text} and more", long_text[: len(long_text) // 2]]
    result_df = near_duplicate_groups(make_documents(spark, texts), shingle_words=4)
    assert values(result_df, *result_df.columns) == brute_force_groups(texts, 4)


@pytest.mark.parametrize(
    ("own_words", "components"),
    [(1, 1), (45, 3000)],
    ids=["near copies", "filled-in template"],
)
def test_skewed_group_has_bounded_tile_size_and_replication(
    spark, monkeypatch, own_words, components
):
    rng = random.Random(9)
    original_map_groups = near_duplicates.map_groups
    tile_ids = []
    shared_words = words(rng, 300)
    texts = [" ".join(shared_words + words(rng, own_words)) for _ in range(3000)]

    def spy_map_groups(df, *args):
        tile_ids.extend(values(df, "tile"))
        return original_map_groups(df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    result_df = near_duplicate_groups(make_documents(spark, texts), block_docs=100)
    assert len(set(values(result_df, "component_id"))) == components
    assert (
        len(tile_ids) <= (2 if components == 1 else 3) * len(texts)
        and max(Counter(tile_ids).values()) <= 250
    )


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        required_tree_count(0.99, 1)
        < required_tree_count(0.99, 0.8)
        < required_tree_count(0.9999, 0.8)
        < required_tree_count(0.9999, 0.5)
    )


def test_trees_meet_target_recall_with_shared_signature():
    signature_size = chosen_path.SIGNATURE_SIZE
    collision_prob = (
        np.random.default_rng(10).binomial(signature_size, 0.8, 1_000_000)
        / signature_size
    ) ** 2
    survival_prob = 1
    second_branch_prob = 1 / 0.8**2 - 1
    for _ in range(chosen_path.PLANNED_LEVELS):
        survival_prob = 1 - (1 - collision_prob * survival_prob) * (
            1 - second_branch_prob * collision_prob * survival_prob
        )
    assert np.mean((1 - survival_prob) ** required_tree_count(0.9999, 0.8)) <= 0.0001


def test_frequent_passage_does_not_increase_tree_depth_beyond_planned_levels(
    spark, monkeypatch
):
    rng = random.Random(11)
    original_branch = chosen_path._branch
    branch_calls = []
    shared_passage = words(rng, 84)
    texts = [
        " ".join(shared_passage + words(rng, num_unique_words))
        for num_unique_words in [40] * 400 + [10] * 2
    ]

    def spy_branch(members, threshold):
        branch_calls.append(members)
        return original_branch(members, threshold)

    monkeypatch.setattr(chosen_path, "_branch", spy_branch)
    result_df = near_duplicate_groups(make_documents(spark, texts), leaf_size=16)
    assert values(result_df.filter("not kept"), "doc_id", "component_id") == [
        (401, 400)
    ]
    assert len(branch_calls) == chosen_path.PLANNED_LEVELS


def test_sample_data_matches_brute_force(spark, sample_feeds):
    texts = values(read_table(spark, sample_feeds, "documents"), "text", by="doc_id")
    result_df = jobs.near_duplicate_documents(spark, sample_feeds)
    assert values(result_df, *result_df.columns) == brute_force_groups(texts, 4)
