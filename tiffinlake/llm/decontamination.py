"""Benchmark contamination detection with MinHash containment search. Only built-in functions run on executors.

A short item and a long document have very low Jaccard similarity even when the document contains the item, so no
single signature length suits all sizes. Following Zhu et al., "LSH Ensemble" (2016), sets are partitioned by size,
and each partition's parameters are tuned for its upper bound.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_sort,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tiffinlake.llm.corpus import (
    constant_array,
    hash128,
    deduplicate_by_key,
    checkpoint_and_cleanup,
)
from tiffinlake.operators.joins import join_lookup

# Sets in one partition differ in size by at most this factor.
PARTITION_RATIO = 1.2
UPPER_BOUNDS = [ceil(PARTITION_RATIO**partition) for partition in range(118)]

# Prevents floating-point error from rounding a product such as 0.8 * 15 up to the next whole shingle.
ROUNDING_TOLERANCE = 1e-9

# A shingle found in more than this many items is treated as template text, such as a prompt shared by all questions.
TEMPLATE_ITEM_THRESHOLD = 8


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    containment: float = 0.8,
    broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Annotate `docs` with the items of `benchmark` (`item_id`, `text`) that they contain.

    A document contains an item if it has at least a `containment` fraction of the item's distinct word shingles.
    Words are lowercased runs of letters and digits, so formatting and punctuation are ignored. Adds the columns
    `contaminated`, `benchmark_items` (sorted) and `containment` (the highest among the matches, or null if none).

    Signatures are bottom-k MinHash sketches. An item's signature has more hashes than the number of shingles that
    a match may lack, and a document's extends to the highest hash of any item small enough to fit in it. The two
    therefore share a hash whenever the item is contained, so there are no false negatives. Candidates are verified
    against the shingle text. Item signatures are broadcast if they total at most `broadcast_rows` hashes, and are
    shuffled otherwise. They skip template shingles, so quoting a common prompt does not make a document a candidate.

    An item with fewer than `shingle_words` words is a single shingle that must match in full. Documents are also
    shingled at each of these shorter widths that occurs in the benchmark.

    Documents and items that are null or have no words never match, and long texts are not truncated. Duplicate
    items count once, and an item without an id is listed as null. Documents are deduplicated on `doc_id`, keeping
    the greatest text and dropping null ids. Other columns pass through unless their names clash with the added
    ones. Empty `docs` gives an empty result, and an empty `benchmark` marks all documents as uncontaminated.
    """
    if not 0 < containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1.")
    docs = deduplicate_by_key(docs)
    items = benchmark.select(
        "item_id", _item_shingles(shingle_words, _join_words).alias("shingles"), "text"
    )
    items = checkpoint_and_cleanup(
        items.select(hash128(to_json(struct("item_id", "shingles"))).alias("item"), "*")
    )
    items = items.filter(F.size("shingles") > 0).dropDuplicates(["item"])
    widths = benchmark.select(F.size(_extract_words()).alias("width")).filter(
        col("width").between(1, shingle_words - 1)
    )
    short_widths = sorted(row.width for row in widths.distinct().collect())

    candidates = find_candidate_items(
        docs, items, shingle_words, containment, broadcast_rows, short_widths
    )
    candidates_by_doc = (
        join_lookup(candidates, items.drop("text"), ["item"], "inner")
        .groupBy("doc_id")
        .agg(collect_list(struct("item_id", "shingles")).alias("benchmark_items"))
    )

    def verify_candidates(doc_shingles: Column) -> Column:
        def score_item(item: Column) -> Column:
            score = F.size(array_intersect(doc_shingles, item.shingles)) / F.size(
                item.shingles
            )
            return struct(item.item_id.alias("item_id"), score.alias("share"))

        return F.filter(
            transform("benchmark_items", score_item),
            lambda item: item.share >= containment - ROUNDING_TOLERANCE,
        )

    matches = col("benchmark_items")
    verified = when(
        matches.isNotNull(),
        _bind_once(
            _shingles([shingle_words, *short_widths], _join_words), verify_candidates
        ),
    )
    output_columns = {
        "contaminated": coalesce(F.size(matches) > 0, lit(False)),
        "containment": array_max(matches.share),
        "benchmark_items": coalesce(
            array_sort(array_distinct(matches.item_id)), array()
        ),
    }
    docs_with_candidates = docs.drop(*output_columns).join(
        candidates_by_doc, "doc_id", "left"
    )
    return docs_with_candidates.withColumn("benchmark_items", verified).withColumns(
        output_columns
    )


def find_candidate_items(
    docs: DataFrame,
    items: DataFrame,
    words: int,
    containment: float,
    broadcast_rows: int,
    short_widths: Sequence[int] = (),
) -> DataFrame:
    """Return the distinct (`doc_id`, `item`) pairs whose signatures, computed from `text`, share a hash.

    `words` is the shingle width, and `short_widths` lists the word counts of items shorter than that.
    """
    hashes = sort_array(_shingles([words, *short_widths], xxhash64)).alias("hashes")
    size = F.size("hashes")
    partition = F.ceil(log(PARTITION_RATIO, greatest(size, lit(1)))).cast("int")

    item_hashes = items.select(
        "item", _item_shingles(words, xxhash64).alias("hashes")
    ).select(
        "item",
        partition.alias("partition"),
        size.alias("size"),
        explode("hashes").alias("hash"),
    )
    index = checkpoint_and_cleanup(
        _item_signatures(checkpoint_and_cleanup(item_hashes), containment)
    )
    aggregates = [
        F.min("size").alias("smallest"),
        F.max("hash").alias("highest"),
        count("*").alias("rows"),
    ]
    partition_stats = index.groupBy("partition").agg(*aggregates).collect()
    index = index.select("hash", "item")
    if sum(row.rows for row in partition_stats) <= broadcast_rows:
        index = broadcast(index)

    cutoffs, lengths = zip(
        *(
            _tune_signature_params(bound, partition_stats, containment)
            for bound in UPPER_BOUNDS
        )
    )
    cutoff = constant_array(cutoffs, "bigint")[partition]
    length = constant_array(lengths, "int")[partition]
    # Fall back to all of a document's hashes in the rare case that its signature does not reach the cutoff.
    signature = when(
        get("hashes", length) > cutoff, F.slice("hashes", 1, length)
    ).otherwise(col("hashes"))
    probes = docs.select("doc_id", hashes).select(
        "doc_id", explode(signature).alias("hash")
    )
    return probes.join(index, "hash").select("doc_id", "item").distinct()


def _item_signatures(item_hashes: DataFrame, containment: float) -> DataFrame:
    """Select each item's lowest hashes, as many as its `partition` needs. Template hashes are a last resort.

    A document that contains the item overlaps every subset of this size, so the choice does not affect recall.
    """
    lengths = [
        bound - ceil(containment * bound - ROUNDING_TOLERANCE) + 1
        for bound in UPPER_BOUNDS
    ]
    template_hashes = (
        item_hashes.groupBy("hash")
        .count()
        .filter(col("count") > TEMPLATE_ITEM_THRESHOLD)
    )
    rank_window = Window.partitionBy("item").orderBy(asc_nulls_first("count"), "hash")
    ranked = join_lookup(item_hashes, template_hashes, ["hash"]).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.filter(
        col("rank") <= constant_array(lengths, "int")[col("partition")]
    ).drop("count", "rank")


def _tune_signature_params(
    upper_bound: int, partition_stats: list[Row], containment: float
) -> tuple[int, int]:
    """Return the hash cutoff and the signature length likely to reach it, for up to `upper_bound` document shingles."""
    max_hashes = [
        row.highest
        for row in partition_stats
        if containment * row.smallest - ROUNDING_TOLERANCE <= upper_bound
    ]
    cutoff = max(max_hashes, default=-(2**63))
    expected_length = upper_bound * (cutoff / 2**64 + 0.5)
    return cutoff, min(upper_bound, ceil(expected_length + 2 * sqrt(expected_length)))


def _shingles(widths: Sequence[int], combine: Callable[..., Column]) -> Column:
    """Apply `combine` to the word n-grams of `text` for each of `widths`, and return the distinct results."""
    ngrams = _bind_once(
        _extract_words(),
        lambda words: concat(
            *(_word_ngrams(words, width, combine) for width in widths)
        ),
    )
    return array_distinct(ngrams)


def _item_shingles(width: int, combine: Callable[..., Column]) -> Column:
    """Like `_shingles` for a single `width`, except that a `text` with fewer words becomes one shingle."""

    def build_shingles(words: Column) -> Column:
        short_shingles = (
            when(F.size(words) == n, _word_ngrams(words, n, combine))
            for n in range(1, width)
        )
        return coalesce(*short_shingles, _word_ngrams(words, width, combine))

    return array_distinct(_bind_once(_extract_words(), build_shingles))


def _word_ngrams(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    starts = sequence(lit(0), F.size(words) - width)
    shingles = transform(
        starts,
        lambda start: combine(*(get(words, start + offset) for offset in range(width))),
    )
    return when(F.size(words) >= width, shingles).otherwise(array())


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(value)`, evaluating `value` once per row even if it is used inside a higher-order function."""
    return transform(array(value), function)[0]
