"""Split texts into terms such as words, count term frequencies, and sum term lookup values per document."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, inline, lit, log2, octet_length

from tiffinlake.llm.batches import SLICE_BYTES, map_text_batches
from tiffinlake.llm.corpus import checkpoint_to_parquet

MAX_BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded terms. For each occurrence, `rows` holds its text index and `codes` its index in `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Terms:
        """Build terms from one list of strings per text, dropping empty strings."""
        strings = lists.flatten()
        is_non_empty = pc.not_equal(pc.binary_length(strings), 0)
        encoded = strings.filter(is_non_empty).dictionary_encode()
        rows = pc.list_parent_indices(lists).filter(is_non_empty)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy())

    def split_into(self, parts: pa.ListArray) -> Terms:
        """Replace each term with its `parts`, given per distinct term to avoid running a regex on every occurrence."""
        subterms = Terms.of_lists(parts)
        offsets = np.searchsorted(subterms.rows, np.arange(len(parts) + 1))
        subterm_codes = pa.ListArray.from_arrays(offsets, subterms.codes).take(
            self.codes
        )
        rows = self.rows[pc.list_parent_indices(subterm_codes).to_numpy()]
        return Terms(subterms.distinct, subterm_codes.flatten().to_numpy(), rows)


Splitter = Callable[[pa.Array], Terms]


def split_on_whitespace(texts: pa.Array) -> Terms:
    """Split texts on ASCII whitespace. Null texts yield no terms."""
    return Terms.of_lists(pc.ascii_split_whitespace(texts.fill_null("")))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), dtype=np.uint64, count=len(encoded)
    )


def count_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, code) pairs in sorted order, with their counts."""
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def count_terms(
    docs: DataFrame,
    splitter: Splitter,
    by: str | None = None,
    weight_col: str | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Count the `occurrences` of each `term` in the corpus.

    Counts are optionally grouped by the string column `by` and weighted per text by `weight_col`.
    """

    def count_batch(batch: pa.RecordBatch) -> dict:
        terms = splitter(batch["text"])
        labels = batch["label"].dictionary_encode(null_encoding="encode")
        pairs = (
            terms.codes.astype(np.int64) * len(labels.dictionary)
            + labels.indices.to_numpy()[terms.rows]
        )
        pairs = pa.array(pairs).dictionary_encode()
        counts = np.bincount(
            pairs.indices.to_numpy(), batch["weight"].to_numpy()[terms.rows]
        ).astype(np.int64)
        term_codes, label_codes = np.divmod(
            pairs.dictionary.to_numpy(), len(labels.dictionary)
        )
        return {
            "label": labels.dictionary.take(label_codes),
            "term": terms.distinct.take(term_codes),
            "occurrences": counts,
        }

    label = (col(by) if by else lit(None)).cast("string").alias("label")
    labelled = docs.select(
        label, (col(weight_col) if weight_col else lit(1)).alias("weight"), "text"
    )
    partial_counts = map_text_batches(
        labelled,
        count_batch,
        "label string, term string, occurrences bigint",
        slice_bytes=slice_bytes,
    )
    group_keys = ["term", col("label").alias(by)] if by else ["term"]
    return partial_counts.groupBy(*group_keys).agg(
        F.sum("occurrences").alias("occurrences")
    )


def sum_term_values(
    docs: DataFrame,
    splitter: Splitter,
    term_table: DataFrame,
    num_values: int,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the element-wise `sums` of term `values` per `doc_id`, weighted by term frequency in the document.

    `term_table` holds each `term`, its `occurrences` and a `values` array of length `num_values`. Unmatched terms
    are ignored. Term frequencies are heavily skewed, so the join is split in two. The most frequent terms, up to
    `broadcast_bytes`, are broadcast and joined map-side. Only the frequencies of the remaining terms are shuffled.
    """
    frequent_terms_broadcast = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_terms(term_table, num_values, broadcast_bytes)
    )

    def join_frequent_terms(batch: pa.RecordBatch) -> dict:
        frequent_terms, values = frequent_terms_broadcast.value
        terms = splitter(batch["text"])
        rows, codes, counts = count_pairs(terms.rows, terms.codes)
        lookup_indices = (
            pc.index_in(terms.distinct, value_set=frequent_terms)
            .fill_null(-1)
            .to_numpy()[codes]
        )
        matched = np.flatnonzero(lookup_indices >= 0)
        unmatched = np.flatnonzero(lookup_indices < 0)
        sums = [
            np.bincount(
                rows[matched],
                column[lookup_indices[matched]] * counts[matched],
                len(batch),
            )
            for column in values
        ]
        rare_terms = pa.StructArray.from_arrays(
            [terms.distinct.take(codes[unmatched]), counts[unmatched]],
            ["term", "frequency"],
        )
        return {
            "doc_id": batch["doc_id"],
            "sums": np.column_stack(sums).tolist(),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rows[unmatched], np.arange(len(batch) + 1)), rare_terms
            ),
        }

    schema = "doc_id bigint, sums array<double>, rare array<struct<term: string, frequency: bigint>>"
    partial_sums = checkpoint_to_parquet(
        map_text_batches(
            docs.select("doc_id", "text"),
            join_frequent_terms,
            schema,
            slice_bytes=slice_bytes,
        )
    )
    frequent_values = partial_sums.select(
        "doc_id", col("sums").alias("values"), lit(1).alias("frequency")
    )
    rare_values = partial_sums.select("doc_id", inline("rare")).join(term_table, "term")
    sums = [
        F.sum(col("values")[index] * col("frequency")) for index in range(num_values)
    ]
    all_values = frequent_values.unionByName(
        rare_values.select(*frequent_values.columns)
    )
    return all_values.groupBy("doc_id").agg(array(*sums).alias("sums"))


def _collect_frequent_terms(
    term_table: DataFrame, num_values: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect the terms in the top log2 frequency buckets that fit in `max_bytes`, with their values by column."""
    frequency_bucket = floor(log2("occurrences"))
    row_bytes = octet_length("term") + 4 + 8 * num_values
    bucket_sizes = sorted(
        term_table.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect(),
        reverse=True,
    )
    cumulative_bytes = accumulate(size for _, size in bucket_sizes)
    selected_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, cumulative_bytes)
        if total <= max_bytes
    ]
    frequent_terms = (
        term_table.filter(frequency_bucket.isin(selected_buckets))
        .select("term", "values")
        .toArrow()
    )
    values = (
        frequent_terms["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_values)
    )
    return frequent_terms["term"].combine_chunks(), np.ascontiguousarray(values.T)
