"""Tests for exact and fuzzy line deduplication."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df, values
from tests.llm.corpora import (
    make_documents,
    brute_force_components,
    replace_random_words,
    words,
)
from tiffinlake.llm.edit_distance import is_within_edit_distance
from tiffinlake.llm.line_dedup import deduplicate_lines, find_repeated_lines


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(rng, line, num_edits):
    for _ in range(num_edits):
        position = rng.randrange(len(line) + 1)
        line = (
            line[:position]
            + rng.choice(["", *"abé𝄞"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


@settings(max_examples=1000, deadline=None, database=None)
@given(st.text("ab𝄞", max_size=9), st.text("ab𝄞", max_size=9), st.integers(0, 5))
def test_banded_edit_distance_matches_reference_on_short_strings(
    left, right, max_edits
):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def test_banded_edit_distance_matches_reference_on_long_near_duplicates():
    rng = random.Random(3)
    for _ in range(200):
        line = "".join(rng.choices("ab", k=90))
        edited_line = add_typos(rng, line, rng.randint(0, 6))
        distance = edit_distance(line, edited_line)
        assert [
            is_within_edit_distance(line, edited_line, bound) for bound in range(6)
        ] == [distance <= bound for bound in range(6)]


@pytest.mark.parametrize(
    ("max_edits", "block_lines"), [(0, 512), (2, 512), (2, 4), (3, 16)]
)
def test_similarity_join_matches_brute_force(spark, max_edits, block_lines):
    rng = random.Random(4)
    originals = ["".join(rng.choices("abé𝄞", k=rng.randint(9, 40))) for _ in range(25)]
    originals += [
        f"Common_opening_words_then_{suffix:04}" for suffix in range(0, 9000, 600)
    ]
    doc_lines = [
        [add_typos(rng, rng.choice(originals), rng.randint(0, 4)) for _ in range(8)]
        for _ in range(70)
    ]

    # Include the minimum and maximum bigint values as ids.
    doc_ids = [-(2**63), *range(-34, 34), 2**63 - 1]
    lines_by_key = {
        (doc_id, line_number): line
        for doc_id, lines in zip(doc_ids, doc_lines)
        for line_number, line in enumerate(lines)
    }
    first_key_by_line = {
        line: key for key, line in reversed(lines_by_key.items()) if line
    }

    def is_linked(left, right):
        return min(
            len(lines_by_key[left]), len(lines_by_key[right])
        ) >= 20 and is_within_edit_distance(
            lines_by_key[left], lines_by_key[right], max_edits
        )

    roots = brute_force_components(first_key_by_line.values(), is_linked)
    root_by_key = {
        key: roots[first_key_by_line[line]]
        for key, line in lines_by_key.items()
        if line in first_key_by_line
    }
    docs = create_df(
        spark, "doc_id bigint, text string", zip(doc_ids, map("\n".join, doc_lines))
    )
    result_df = find_repeated_lines(docs, max_edits, block_lines=block_lines)
    assert values(result_df, *result_df.columns) == [
        (*key, *root) for key, root in root_by_key.items() if key != root
    ]


def test_removes_duplicate_lines_and_preserves_remaining_text(spark):
    long_line = "".join(random.Random(5).choices("abcdef", k=300_000))
    cases = [
        (
            "Copyright 2023 Made-up Press\nSign in here\nYes.\n\nSign in here\n",
            "Copyright 2023 Made-up Press\nSign in here\nYes.\n\n",
        ),
        (
            "Own line \r\n  Copyright 2031 Made-up Press\r\nYes.\nSign up here",
            "Own line \r\nSign up here",
        ),
        ("Copyright 1990 Made-up Press", "Copyright 1990 Made-up Press"),
        ("Sign in here", ""),
        (long_line, long_line),
        (f"x{long_line}x\nend", "end"),
        ("", ""),
        (None, None),
    ]
    result_df = deduplicate_lines(
        make_documents(spark, [input_text for input_text, _ in cases])
    )
    texts, line_counts, removed_lines = zip(
        *values(result_df, "text", "n_lines", "removed_lines", by="doc_id")
    )
    assert list(texts) == [expected_text for _, expected_text in cases]
    assert line_counts == (6, 4, 1, 1, 1, 2, 1, 0)
    assert removed_lines[1] == [
        {"line_number": 1, "first_doc_id": 0, "first_line_number": 0},
        {"line_number": 2, "first_doc_id": 0, "first_line_number": 2},
    ]
    assert removed_lines[-1] == []


def test_long_lines_match_with_one_word_substitution_up_to_a_fifth_of_line_length(
    spark,
):
    rng = random.Random(6)
    originals = [" ".join(words(rng, num_words)) for num_words in (8, 14, 15, 30, 200)]
    lines = [
        replace_random_words(rng, line, rng.randint(0, 2))
        for line in originals
        for _ in range(30)
    ]
    lines += [
        f"{'a' * 39} {word} {'b' * 39}"
        for word in ("c" * 20, "d" * 20, "e" * 21, "f" * 19)
    ]
    lines += [f"{word} {originals[3]}" for word in ("Opening", "Start")]
    lines += [f"{originals[3]} {word}" for word in ("closing", "𝄞")]

    def is_linked(left, right):
        pair = lines[left], lines[right]
        left_words, right_words = (line.split(" ") for line in pair)
        mismatches = [
            word_pair
            for word_pair in zip(left_words, right_words)
            if word_pair[0] != word_pair[1]
        ]
        differs_by_one_word = (
            len(left_words) == len(right_words) and len(mismatches) == 1
        )
        is_substitution = differs_by_one_word and all(
            len(line) >= max(100, 5 * len(word))
            for line, word in zip(pair, mismatches[0])
        )
        return is_substitution or is_within_edit_distance(*pair, 2)

    expected = [
        pair
        for pair in brute_force_components(range(len(lines)), is_linked).items()
        if pair[0] != pair[1]
    ]
    assert (
        values(
            find_repeated_lines(make_documents(spark, lines)), "doc_id", "first_doc_id"
        )
        == expected
    )


def test_detects_max_length_word_substitution_at_every_offset_of_min_length_line(spark):
    rng, lines = random.Random(7), []
    for start in range(81):
        base_text = "a" + "".join(rng.choices("abcé𝄞 ", k=78)) + "z"
        prefix = base_text[: start - 1] + " " if start else ""
        suffix = " " + base_text[start + 1 :] if start < 80 else ""
        if " " not in (prefix, suffix):
            lines += [prefix + letter * 20 + suffix for letter in "xy"]
    expected = [
        (first_doc_id + 1, first_doc_id) for first_doc_id in range(0, len(lines), 2)
    ]
    assert (
        values(
            find_repeated_lines(make_documents(spark, lines)), "doc_id", "first_doc_id"
        )
        == expected
    )
