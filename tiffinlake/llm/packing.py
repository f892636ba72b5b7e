"""Packing of examples into training sequences under multiple capacity constraints.

Placement follows the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    pmod,
    rpad,
    struct,
    transform,
    when,
    xxhash64,
)

from tiffinlake.llm.batches import map_groups, map_text_batches, find_equal_runs
from tiffinlake.llm.corpus import deduplicate_by_key, checkpoint_and_cleanup
from tiffinlake.llm.tokenizer import TOKEN_ID_DTYPE, ByteLevelTokenizer

PLACEMENT_COLUMNS = ("start", "length", "loss_tokens", "sequence_id", "offset")
PLAN_SCHEMA = ", ".join(f"{name} bigint" for name in ("doc_id", *PLACEMENT_COLUMNS))


class SequenceLimits(NamedTuple):
    """Capacity limits for a single packed sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


def pack_examples(
    examples: DataFrame,
    tokenizer: ByteLevelTokenizer,
    limits: SequenceLimits = SequenceLimits(),
    *,
    prompt: str | None = None,
    end_id: int = 0,
    min_gap: int | None = None,
    pool_pieces: int = 2048,
) -> DataFrame:
    """Tokenize `examples` and pack them into sequences. Returns one row per piece of an example.

    An example consists of the token ids of the optional `prompt` column, then those of `text`, then `end_id`. Prompt
    tokens are excluded from the loss. Each piece has the columns returned by `plan_sequences`, its example's
    `doc_tokens`, and its `ids` as little-endian unsigned 32-bit integers. Placement uses only lengths, and token ids
    are built afterwards, so they are never shuffled. See `plan_sequences` for `min_gap` and `pool_pieces`.

    A null text or prompt is treated as empty, and examples too long for a sequence are split without losing tokens.
    Rows with a null `doc_id` are dropped, duplicate ids keep the lexicographically greatest text, other columns are
    ignored, and empty input returns an empty result.
    """
    prompt_text = (col(prompt) if prompt else lit(None)).cast("string")
    examples = deduplicate_by_key(
        examples.select("doc_id", "text", prompt_text.alias("prompt"))
    )
    schema = "doc_id bigint, doc_tokens bigint, prompt_tokens bigint"
    lengths = checkpoint_and_cleanup(
        map_text_batches(examples, partial(_measure_token_lengths, tokenizer), schema)
    )
    plan = plan_sequences(lengths, limits, min_gap=min_gap, pool_pieces=pool_pieces)
    with_pieces = examples.join(
        plan.groupBy("doc_id").agg(
            collect_list(struct(*PLACEMENT_COLUMNS)).alias("pieces")
        ),
        "doc_id",
    )
    return map_text_batches(
        with_pieces,
        partial(_slice_token_ids, tokenizer, end_id),
        f"{PLAN_SCHEMA}, doc_tokens bigint, ids binary",
    )


def plan_sequences(
    lengths: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    min_gap: int | None = None,
    pool_pieces: int = 2048,
) -> DataFrame:
    """Assign examples to sequences, given `doc_id`, `doc_tokens` and the leading `prompt_tokens` excluded from the loss.

    Each piece has its `doc_id`, `start` in the example, `length`, trailing `loss_tokens`, `sequence_id` and `offset`
    in the sequence. Sequence ids are unique but not consecutive.

    Pieces are hash-partitioned into pools of about `pool_pieces`, which are packed independently. By default, an
    example that fits in a sequence is never split, as instruction data requires. For plain text, `min_gap` allows an
    extra split wherever at least that many tokens would otherwise be padding. Ties go to the lowest `doc_id`.
    """
    if min(limits) < 1 or (min_gap is not None and min_gap < 1):
        raise ValueError("Every limit, and min_gap if given, must be at least 1.")
    within_loss_limit = col("doc_tokens") - col("prompt_tokens") <= limits.loss_tokens
    max_piece_tokens = when(within_loss_limit, limits.tokens).otherwise(
        min(limits.tokens, limits.loss_tokens)
    )
    starts = explode(F.sequence(lit(0), col("doc_tokens") - 1, max_piece_tokens))
    pieces = lengths.filter("doc_tokens > 0").select(
        "doc_id", "prompt_tokens", "doc_tokens", starts.alias("start")
    )
    n_pools = max(1, ceil(pieces.count() / pool_pieces))
    pooled_pieces = pieces.select(
        pmod(xxhash64("doc_id", "start"), lit(n_pools)).alias("pool"),
        "doc_id",
        "start",
        least(col("start") + max_piece_tokens, "doc_tokens").alias("stop"),
        "prompt_tokens",
    )
    return map_groups(
        pooled_pieces,
        "pool",
        ["doc_id", "start"],
        partial(_pack_pools, limits, min_gap),
        PLAN_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, tokens: int = SequenceLimits().tokens
) -> DataFrame:
    """Return one training row per `sequence_id`, with its `segments` and its `ids` zero-padded to `tokens`."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "loss_tokens", "doc_id", "ids"))
    )
    ids = aggregate(
        col("parts.ids"), lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            rpad(ids, tokens * TOKEN_ID_DTYPE.itemsize, lit(b"\0")).alias("ids"),
            transform("parts", lambda piece: piece.dropFields("ids")).alias("segments"),
        )
    )


def _pack_pools(
    limits: SequenceLimits, min_gap: int | None, batch: pa.RecordBatch
) -> dict:
    pool_ids, doc_ids, starts, stops, prompt_tokens = (
        column.to_numpy() for column in batch.columns
    )
    placements = []
    for span in find_equal_runs(pool_ids):
        sequences = _fill_sequences(
            starts[span].tolist(),
            stops[span].tolist(),
            prompt_tokens[span].tolist(),
            limits,
            min_gap,
        )
        for sequence_id, sequence in enumerate(
            sequences, start=int(pool_ids[span.start]) << 32
        ):
            offset = 0
            for piece, start, length, loss_tokens in sequence:
                placements.append(
                    (
                        doc_ids[span.start + piece],
                        start,
                        length,
                        loss_tokens,
                        sequence_id,
                        offset,
                    )
                )
                offset += length
    return dict(zip(("doc_id", *PLACEMENT_COLUMNS), np.array(placements).T))


def _fill_sequences(
    starts: list[int],
    stops: list[int],
    prompt_tokens: list[int],
    limits: SequenceLimits,
    min_gap: int | None,
) -> Iterator[list[tuple[int, int, int, int]]]:
    """Greedily fill sequences one at a time, yielding each as an ordered list of (piece, start, length, loss tokens).

    Among the pieces that fit, each step picks the one whose demand has the largest dot product with the residual
    capacity. Each dimension is normalized by its limit and weighted by its scarcity in this pool.
    """

    def compute_demand(piece: int, stop: int) -> tuple[int, int, int]:
        return (
            stop - starts[piece],
            1,
            max(0, stop - max(starts[piece], prompt_tokens[piece])),
        )

    capacity = np.array(limits, dtype=float)
    demands = np.array(
        [compute_demand(piece, stop) for piece, stop in enumerate(stops)], dtype=float
    ).T.copy()
    weights = demands.sum(axis=1) / capacity**3
    n_pending = len(stops)
    while n_pending:
        residual, sequence = capacity.copy(), []
        while n_pending and residual[0] and residual[1]:
            scores = (
                (weights * residual)
                @ demands
                * ((demands[0] <= residual[0]) & (demands[2] <= residual[2]))
            )
            piece, gap = int(scores.argmax()), int(min(residual[0], residual[2]))
            if scores[piece] > 0:
                stop = stops[piece]
            elif min_gap and gap >= min_gap:
                piece = int(demands[0].argmax())
                stop = starts[piece] + gap
            else:
                break
            length, _, loss_tokens = consumed = compute_demand(piece, stop)
            sequence.append((piece, starts[piece], length, loss_tokens))
            residual -= consumed
            starts[piece] = stop
            demands[:, piece] = (
                compute_demand(piece, stops[piece]) if stop < stops[piece] else 0
            )
            n_pending -= stop == stops[piece]
        yield sequence


def _measure_token_lengths(
    tokenizer: ByteLevelTokenizer, batch: pa.RecordBatch
) -> dict:
    prompt_tokens = tokenizer.count(batch["prompt"])
    doc_tokens = prompt_tokens + tokenizer.count(batch["text"]) + 1
    return {
        "doc_id": batch["doc_id"],
        "doc_tokens": doc_tokens,
        "prompt_tokens": prompt_tokens,
    }


def _slice_token_ids(
    tokenizer: ByteLevelTokenizer, end_id: int, batch: pa.RecordBatch
) -> dict:
    end_token = np.array([end_id], TOKEN_ID_DTYPE)
    encoded = zip(tokenizer.encode(batch["prompt"]), tokenizer.encode(batch["text"]))
    examples = [
        np.concatenate([prompt_ids, text_ids, end_token])
        for prompt_ids, text_ids in encoded
    ]
    pieces = batch["pieces"].flatten()
    rows = pc.list_parent_indices(batch["pieces"]).to_numpy()
    spans = zip(
        rows, pieces.field("start").to_numpy(), pieces.field("length").to_numpy()
    )
    return {
        "doc_id": batch["doc_id"].take(rows),
        **{name: pieces.field(name) for name in PLACEMENT_COLUMNS},
        "doc_tokens": [len(examples[row]) for row in rows],
        "ids": [
            examples[row][start : start + length].tobytes()
            for row, start, length in spans
        ],
    }
