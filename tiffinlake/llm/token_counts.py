"""Count tokens per document without materialising each document's token IDs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, octet_length

from tiffinlake.llm.batches import map_text_batches
from tiffinlake.llm.corpus import deduplicate_by_key, checkpoint_to_parquet
from tiffinlake.llm.terms import MAX_BROADCAST_BYTES, count_terms, sum_term_values
from tiffinlake.llm.tokenizer import ByteLevelTokenizer


def build_pretoken_table(docs: DataFrame, tokenizer: ByteLevelTokenizer) -> DataFrame:
    """Return each distinct pre-token as `term`, with its corpus `occurrences` and its BPE token count as `pieces`."""

    def count_pieces(batch: pa.RecordBatch) -> dict:
        piece_counts = tokenizer.count_pieces(batch["term"])
        return {
            "term": batch["term"],
            "occurrences": batch["occurrences"],
            "pieces": piece_counts,
        }

    pretoken_counts = count_terms(docs, tokenizer.pretokens)
    return map_text_batches(
        pretoken_counts,
        count_pieces,
        "term string, occurrences bigint, pieces bigint",
        text="term",
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    *,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `n_bytes` (UTF-8) and `n_tokens` per `doc_id`, exactly matching the result of encoding the full text.

    BPE runs once per distinct pre-token in the corpus. The resulting token counts are joined to each document's
    pre-token frequencies and summed. The most frequent pre-tokens, up to `broadcast_bytes`, are broadcast to avoid
    a shuffle.

    Null and empty texts count as 0, and texts are never truncated. A special token's string counts as a single
    token. Rows with a null `doc_id` are dropped, duplicate IDs keep the greatest text, other columns are ignored,
    and empty input returns an empty result.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    values = array(octet_length("term"), "pieces").cast("array<double>")
    pretoken_table = checkpoint_to_parquet(
        build_pretoken_table(docs, tokenizer).select(
            "term", "occurrences", values.alias("values")
        )
    )
    sums = col("sums").cast("array<bigint>")
    totals = sum_term_values(
        docs, tokenizer.pretokens, pretoken_table, 2, broadcast_bytes
    )
    return totals.select("doc_id", sums[0].alias("n_bytes"), sums[1].alias("n_tokens"))
