"""Tests for detecting benchmark contamination in documents. The benchmark items are synthetic."""

import random

import pytest
import regex

from tests.builders import create_df, settings, values
from tests.llm.corpora import make_documents, replace_random_words, words
from tiffinlake.llm import jobs
from tiffinlake.llm.corpus import read_table
from tiffinlake.llm.decontamination import find_candidate_items, with_benchmark_matches

MATCH_COLUMNS = ("contaminated", "benchmark_items", "containment")


def make_benchmark(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def shingles(text):
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    return {tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)}


def brute_force_matches(texts, items, min_containment=0.8):
    item_shingles = {item_id: shingles(text) for item_id, text in items}
    results = []
    for doc_shingles in map(shingles, texts):
        containments = {
            item_id: len(doc_shingles & item) / len(item)
            for item_id, item in item_shingles.items()
        }
        matches = {
            item_id: score
            for item_id, score in containments.items()
            if score >= min_containment
        }
        results.append(
            (bool(matches), sorted(matches), max(matches.values(), default=None))
        )
    return results


@pytest.mark.parametrize(
    ("shortest", "least", "broadcast_rows"),
    [(5, 0.8, 10**6), (80, 0.8, 0), (30, 0.5, 10**6)],
)
def test_contamination_matches_brute_force(spark, shortest, least, broadcast_rows):
    rng, texts = random.Random(12), []
    items = [
        (item_id, " ".join(words(rng, shortest + 2 * item_id))) for item_id in range(50)
    ]
    for _ in range(250):
        leaked_items = [
            replace_random_words(rng, text, rng.randint(0, 4))
            for _, text in rng.sample(items, 2)
        ]
        filler = [" ".join(words(rng, int(3000 ** rng.random()))) for _ in range(2)]
        texts.append(
            " ".join([filler[0], *leaked_items[: rng.randint(0, 2)], filler[1]])
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = with_benchmark_matches(
            make_documents(spark, texts),
            make_benchmark(spark, items),
            containment=least,
            broadcast_rows=broadcast_rows,
        )
        assert values(result_df, *MATCH_COLUMNS, by="doc_id") == brute_force_matches(
            texts, items, least
        )


def test_threshold_boundary_normalization_and_edge_case_items(spark):
    item_words = words(random.Random(13), 19)
    question = "what is the capital of Éireann"
    filler = " ".join(words(random.Random(14), 100_000))
    reformatted_item = ",\n".join(item_words).upper()
    texts = [
        " ".join(item_words[:16]),
        " ".join(item_words[:15]),
        f"{filler} {reformatted_item}!",
        question,
        "too short",
        None,
    ]
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (None, question),
        (2, question),
        (3, "too short"),
        (4, None),
        (5, ""),
    ]
    no_match = (False, [], None)
    result_df = with_benchmark_matches(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    expected = [
        (True, [1], 0.8),
        no_match,
        (True, [1], 1),
        (True, [2, None], 1),
        (True, [3], 1),
        no_match,
    ]
    assert values(result_df, *MATCH_COLUMNS, by="doc_id") == expected
    assert (
        values(
            with_benchmark_matches(
                make_documents(spark, texts), make_benchmark(spark, [])
            ),
            *MATCH_COLUMNS,
        )
        == [no_match] * 6
    )


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_items_shorter_than_a_shingle_require_full_phrase_match(spark, broadcast_rows):
    items = list(
        enumerate(
            [
                "zebra",
                "red fox",
                "one two three",
                "to be or not",
                "a rather longer item of seven words",
            ]
        )
    )
    filler = " ".join(words(random.Random(15), 2000))
    matching_texts = [
        text
        for _, item in items
        for text in (item, f"{filler} {item.upper()}, {filler}")
    ]
    non_matching_texts = [
        "zebras",
        "fox red",
        "red old fox",
        f"{filler} one two",
        "to be or",
    ]
    docs = make_documents(spark, matching_texts + non_matching_texts)
    result_df = with_benchmark_matches(
        docs, make_benchmark(spark, items), broadcast_rows=broadcast_rows
    )
    expected = [(True, [doc_id // 2], 1) for doc_id in range(10)] + [
        (False, [], None)
    ] * 5
    assert values(result_df, *MATCH_COLUMNS, by="doc_id") == expected


def test_shared_prompt_does_not_cause_candidate_explosion(spark):
    rng = random.Random(21)
    prompt = " ".join(words(rng, 25))
    texts = [" ".join([prompt, str(i), *words(rng, 24)]) for i in range(400)]
    items = list(enumerate(texts[:200]))
    docs = make_documents(spark, [texts[7], *texts[200:]])
    candidates_df = find_candidate_items(
        docs,
        make_benchmark(spark, items).withColumnRenamed("item_id", "item"),
        5,
        0.8,
        10**6,
    )
    assert values(candidates_df, "doc_id", "item") == [(0, 7)]


def test_detects_items_dominated_by_shared_prompt(spark):
    rng = random.Random(22)
    prompt = " ".join(words(rng, 40))
    items = [
        (item_id, " ".join([prompt, *words(rng, item_id)])) for item_id in range(30)
    ]
    texts = [
        replace_random_words(rng, text, num_changes)
        for _, text in items
        for num_changes in range(4)
    ]
    result_df = with_benchmark_matches(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert values(result_df, *MATCH_COLUMNS, by="doc_id") == brute_force_matches(
        texts, items
    )


def test_sample_data_matches_brute_force(spark, sample_feeds):
    texts = values(read_table(spark, sample_feeds, "documents"), "text", by="doc_id")
    expected = brute_force_matches(
        texts, values(read_table(spark, sample_feeds, "benchmark"), "item_id", "text")
    )
    assert any(contaminated for contaminated, _, _ in expected)
    assert (
        values(
            jobs.contaminated_documents(spark, sample_feeds),
            *MATCH_COLUMNS,
            by="doc_id",
        )
        == expected
    )
