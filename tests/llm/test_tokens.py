"""Tests for token counting and sequence packing, compared with full-text encoding by the `tokenizers` library."""

import os
import random
import sys
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import create_df, values
from tests.llm.corpora import make_documents, generate_prose
from tiffinlake.llm import jobs
from tiffinlake.llm.corpus import read_table
from tiffinlake.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    plan_sequences,
)
from tiffinlake.llm.token_counts import count_tokens, build_pretoken_table
from tiffinlake.llm.tokenizer import DEFAULT_TOKENIZER_FILE, ByteLevelTokenizer

WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(sys.maxunicode) if chr(code_point).isspace()
]
WHITESPACE_CHARS += ["\N{MONGOLIAN VOWEL SEPARATOR}", "\N{ZERO WIDTH SPACE}"]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"   \n\n''.,<|>\0éß字😀²",
    "'s",
    "'ll",
    "'S",
    "the",
    "A",
    "12",
    "<|endoftext|>",
    "endoftext",
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelTokenizer.from_file()


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def validate_sequence_stats(segments_df, limits):
    """Check segment offsets and sequence limits, and return (tokens, segments, loss tokens) per sequence."""
    totals = defaultdict(lambda: np.zeros(3, dtype=int))
    for sequence_id, offset, length, loss_tokens in values(
        segments_df, "sequence_id", "offset", "length", "loss_tokens"
    ):
        assert offset == totals[sequence_id][0] and length > 0
        totals[sequence_id] += length, 1, loss_tokens
    stats = np.array(list(totals.values()))
    assert (stats <= limits).all()
    return stats


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
def test_pretoken_encoding_matches_full_text_encoding(tokenizer, ids_of, texts):
    assert [
        ids.tolist() for ids in tokenizer.encode(pa.array(texts, pa.string()))
    ] == list(map(ids_of, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="ByteLevel"):
        ByteLevelTokenizer.from_file(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_tokens_are_counted_once_per_distinct_pretoken(spark, tokenizer, ids_of):
    pretokens_df = build_pretoken_table(
        make_documents(spark, ["a zqxj, zqxj", " zqxj,"]), tokenizer
    )
    assert values(pretokens_df, *pretokens_df.columns) == [
        (" zqxj", 3, len(ids_of(" zqxj"))),
        (",", 2, 1),
        ("a", 1, 1),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 1 << 24])
def test_token_counts_are_exact_for_any_broadcast_size(
    spark, tokenizer, ids_of, broadcast_bytes
):
    rng = random.Random(10)
    texts = ["".join(rng.choices(FRAGMENTS, k=200)) for _ in range(50)]
    texts += [None, "", "x" * 50_000, generate_prose(rng, 5000)]
    counts_df = count_tokens(
        make_documents(spark, texts), tokenizer, broadcast_bytes=broadcast_bytes
    )
    expected = [(len((text or "").encode()), len(ids_of(text))) for text in texts]
    assert values(counts_df, "n_bytes", "n_tokens", by="doc_id") == expected


def test_instruction_data_is_packed_losslessly_within_all_limits(
    spark, tokenizer, ids_of
):
    rng = random.Random(11)
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=128)
    # Synthetic prompt/response pairs.
    pairs = [
        (generate_prose(rng, rng.randint(0, 3)), generate_prose(rng, rng.randint(0, 3)))
        for _ in range(300)
    ]
    pairs += [
        (None, None),
        (generate_prose(rng, 20), "Yes."),
        ("Why?", generate_prose(rng, 20)),
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    examples_df = create_df(spark, "doc_id bigint, question string, text string", rows)
    segments_df = pack_examples(
        examples_df, tokenizer, limits, prompt="question", end_id=7, pool_pieces=100
    ).cache()
    assert (validate_sequence_stats(segments_df, limits).max(axis=0) == limits).all()

    ids_by_doc = defaultdict(list)
    loss_token_counts = defaultdict(int)
    split_counts = defaultdict(int)
    for doc_id, start, loss_tokens, ids in values(
        segments_df, "doc_id", "start", "loss_tokens", "ids"
    ):
        assert start == len(ids_by_doc[doc_id])
        ids_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
        loss_token_counts[doc_id] += loss_tokens
        split_counts[doc_id] += start > 0
    assert list(ids_by_doc.values()) == [
        [*ids_of(question), *ids_of(text), 7] for question, text in pairs
    ]
    assert list(loss_token_counts.values()) == [
        len(ids_of(text)) + 1 for _, text in pairs
    ]
    assert [doc_id for doc_id in split_counts if split_counts[doc_id]] == [301, 302]

    ids_by_sequence = defaultdict(bytes)
    for sequence_id, _, ids in values(segments_df, "sequence_id", "offset", "ids"):
        ids_by_sequence[sequence_id] += ids
    assembled = values(
        assemble_sequences(segments_df, limits.tokens), "ids", by="sequence_id"
    )
    assert assembled == [
        ids.ljust(4 * limits.tokens, b"\0") for ids in ids_by_sequence.values()
    ]


def test_packing_pairs_examples_with_high_and_low_loss_token_counts(spark):
    lengths = [(doc_id, 50, 5 if doc_id < 20 else 45) for doc_id in range(40)]
    limits = SequenceLimits(tokens=100, segments=8, loss_tokens=50)
    plan_df = plan_sequences(
        create_df(
            spark, "doc_id bigint, doc_tokens bigint, prompt_tokens bigint", lengths
        ),
        limits,
    )
    assert validate_sequence_stats(plan_df, limits).tolist() == [[100, 2, 50]] * 20


def test_splitting_documents_to_fill_gaps_eliminates_padding(spark):
    rows = [(doc_id, 600, 0) for doc_id in range(512)]
    lengths_df = create_df(
        spark, "doc_id bigint, doc_tokens bigint, prompt_tokens bigint", rows
    )
    assert (
        len(validate_sequence_stats(plan_sequences(lengths_df), SequenceLimits()))
        == 512
    )
    assert (
        len(
            validate_sequence_stats(
                plan_sequences(lengths_df, min_gap=1), SequenceLimits()
            )
        )
        == 300
    )


def test_sample_corpus_has_exact_token_counts_and_minimal_padding(
    spark, sample_feeds, ids_of
):
    texts = values(read_table(spark, sample_feeds, "documents"), "doc_id", "text")
    ids_by_doc = {doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in texts}
    counts = values(
        jobs.document_token_counts(spark, sample_feeds),
        "n_tokens",
        "over_limit",
        by="doc_id",
    )
    assert counts == [
        (len(ids) - 1, len(ids) - 1 > 1024) for ids in ids_by_doc.values()
    ]

    segments_df = jobs.packed_documents(spark, sample_feeds).cache()
    packed_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens in values(
        segments_df, *segments_df.columns[:5]
    ):
        assert (start, doc_tokens) == (packed_lengths[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        packed_lengths[doc_id] += length
    assert packed_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        validate_sequence_stats(
            segments_df.selectExpr("*", "length AS loss_tokens"), SequenceLimits()
        )[:, 0].mean()
        >= 0.99 * 1024
    )
