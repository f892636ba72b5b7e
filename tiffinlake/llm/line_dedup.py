"""Exact and fuzzy line-level deduplication across a corpus, keeping the first occurrence of each line.

Fuzzy matching follows Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011): if a line is
split into `max_edits` + 1 segments, any similar line contains one of them unchanged, near its original position.
Long lines may also differ by one word, which is detected by comparing hashes with that word masked.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from tiffinlake.llm.batches import map_groups, map_text_batches, find_equal_runs
from tiffinlake.llm.corpus import (
    hash128,
    deduplicate_by_key,
    checkpoint_and_cleanup,
    assign_tiles,
)
from tiffinlake.llm.edit_distance import is_within_edit_distance
from tiffinlake.operators.components import with_connected_components
from tiffinlake.operators.joins import join_lookup

LINE_KEY_COLUMNS = ["doc_id", "line_number"]
REPEATED_LINE_COLUMNS = [*LINE_KEY_COLUMNS, "first_doc_id", "first_line_number"]

# A (doc_id, line_number) key is encoded as a single value of `RANK_TYPE`.
MAX_LINES = 1 << 31
RANK_TYPE = "decimal(29,0)"

# When sizing comparison blocks, this many characters count as one additional line.
LONG_LINE_CHARS = 4096

CHARACTER_BINS = 64

# Lines of at least this length still match with one word replaced, if the word is at most this fraction of the line.
MIN_WORD_EDIT_CHARS = 100
MAX_WORD_EDIT_RATIO = 0.2

# Replacing such a word leaves an unchanged prefix or suffix of at least this many characters.
AFFIX_CHARS = int(MIN_WORD_EDIT_CHARS * (1 - MAX_WORD_EDIT_RATIO) / 2)


def deduplicate_lines(
    docs: DataFrame,
    *,
    max_edits: int = 2,
    min_fuzzy_chars: int = 20,
    block_lines: int = 512,
) -> DataFrame:
    """Remove the duplicates found by `find_repeated_lines` from `text`, and add `n_lines` and `removed_lines`.

    `removed_lines` lists each `line_number` with its cluster, identified by `first_doc_id` and `first_line_number`.
    Remaining lines keep their order and bytes. Null text stays null and has no lines, a document that loses all its
    lines is kept with empty text, and lines and texts are never truncated for comparison. Rows with a null `doc_id`
    are dropped, and duplicate ids keep the lexicographically greatest text. Other columns pass through, unless their
    names collide with the added columns. Empty input returns an empty result.
    """
    docs = deduplicate_by_key(docs).drop("n_lines", "removed_lines")
    duplicates = find_repeated_lines(docs, max_edits, min_fuzzy_chars, block_lines)
    removals = duplicates.groupBy("doc_id").agg(
        sort_array(collect_list(struct(*REPEATED_LINE_COLUMNS[1:]))).alias(
            "removed_lines"
        )
    )

    def drop_removed_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), col("removed_lines.line_number")
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    deduplicated_text = transform(array(split("text", "\n")), drop_removed_lines)[0]
    output_columns = {
        "n_lines": coalesce(array_size(split("text", "\n")), lit(0)),
        "text": when(col("removed_lines").isNull(), col("text")).otherwise(
            deduplicated_text
        ),
        "removed_lines": coalesce("removed_lines", array()),
    }
    return docs.join(checkpoint_and_cleanup(removals), "doc_id", "left").withColumns(
        output_columns
    )


def find_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_fuzzy_chars: int = 20,
    block_lines: int = 512,
) -> DataFrame:
    """Return one row per line that is not the first in its duplicate cluster, by `doc_id` and then `line_number`.

    `doc_id` must be unique. Lines are numbered from 0 and trimmed before comparison. Blank lines are formatting and
    never count as duplicates. Two lines match if they are equal, regardless of length, or if both have at least
    `min_fuzzy_chars` characters and their edit distance is at most `max_edits`. Unless `max_edits` is 0, lines of 100
    characters or more also match if they differ in one word that is at most a fifth of each line. Clusters are the
    connected components of these matches. No task compares more than about twice `block_lines` lines at once.
    """
    if not 0 <= max_edits < min_fuzzy_chars:
        raise ValueError("max_edits must be from 0 to below min_fuzzy_chars.")
    lines = (
        docs.select(
            "doc_id", posexplode(split("text", "\n")).alias("line_number", "line")
        )
        .withColumn("line", btrim("line", lit(" \t\r")))
        .withColumns({"length": F.length("line"), "digest": hash128("line")})
    )
    probe_keys = when(col("length") >= min_fuzzy_chars, _substring_keys(max_edits))
    affix_keys = when(
        (col("length") >= MIN_WORD_EDIT_CHARS) & lit(max_edits > 0), _affix_keys()
    ).alias("ends")
    distinct_lines = (
        lines.select(
            "digest.*",
            "length",
            struct(*LINE_KEY_COLUMNS).alias("place"),
            probe_keys.alias("keys"),
            affix_keys,
        )
        .groupBy("high", "low")
        .agg(
            F.min("place").alias("place"),
            count("*").alias("copies"),
            *map(_any_value, ("length", "keys", "ends")),
        )
        .filter(col("length") > 0)
    )
    distinct_lines = checkpoint_and_cleanup(
        distinct_lines.select("high", "low", "place.*", "copies", "keys", "ends")
    )

    duplicated_digests = distinct_lines.filter("copies > 1").select(
        "high", "low", *(col(name).alias(f"first_{name}") for name in LINE_KEY_COLUMNS)
    )
    exact_duplicates = join_lookup(
        lines.select("digest.*", *LINE_KEY_COLUMNS),
        duplicated_digests,
        ["high", "low"],
        "inner",
    )
    exact_duplicates = exact_duplicates.select(
        _line_rank(*LINE_KEY_COLUMNS).alias("rank"),
        _line_rank(*REPEATED_LINE_COLUMNS[2:]).alias("original"),
    ).filter("rank != original")

    candidate_keys = checkpoint_and_cleanup(
        _probe_segment_index(distinct_lines, max_edits + 1, block_lines).join(
            _filter_shared_affixes(distinct_lines), LINE_KEY_COLUMNS, "full"
        )
    )
    candidates = lines.join(candidate_keys, LINE_KEY_COLUMNS).withColumn(
        "rank", _line_rank(*LINE_KEY_COLUMNS)
    )
    candidates = checkpoint_and_cleanup(
        candidates.select("rank", "line", "meetings", "shared_sides")
    )
    tiles = _assign_bounded_tiles(
        candidates.select("rank", "line", inline("meetings")), max_edits, block_lines
    )
    edit_distance_edges = map_groups(
        tiles,
        "tile",
        ["rank"],
        partial(_link_similar_lines, max_edits),
        f"rank {RANK_TYPE}, root {RANK_TYPE}",
    )
    edges = checkpoint_and_cleanup(
        edit_distance_edges.union(
            _link_word_edits(candidates.filter("shared_sides is not null"))
        )
    )
    vertices = edges.select(explode(array("rank", "root")).alias("rank")).distinct()
    fuzzy_duplicates = checkpoint_and_cleanup(
        with_connected_components(vertices, "rank", edges).filter("rank != component")
    )

    exact_duplicates = join_lookup(
        exact_duplicates,
        fuzzy_duplicates.withColumnRenamed("rank", "original"),
        ["original"],
    )
    duplicates = fuzzy_duplicates.union(
        exact_duplicates.select("rank", coalesce("component", "original"))
    )
    return duplicates.select(*_place("rank"), *_place("component")).toDF(
        *REPEATED_LINE_COLUMNS
    )


def _line_rank(doc_id: str, line_number: str) -> Column:
    """Encode (`doc_id`, `line_number`) as a single number with the same sort order."""
    return (col(doc_id).cast("decimal(19,0)") * MAX_LINES + col(line_number)).cast(
        RANK_TYPE
    )


def _place(rank: str) -> tuple[Column, Column]:
    line_number = pmod(rank, lit(MAX_LINES))
    return call_function(
        "div", col(rank) - line_number, lit(MAX_LINES)
    ), line_number.cast("int")


def _any_value(name: str) -> Column:
    return first(name).alias(name)


def _substring_keys(max_edits: int) -> Column:
    """Build the index probe keys from `line` and `length`. The first `max_edits` + 1 are the line's own segments.

    Each key hashes an indexed line's length, a segment number and the segment text. Probes only target lines of equal
    or shorter length, and only at shifts that the edits before and after the segment could produce.
    """
    n_segments = max_edits + 1

    def build_key(length_diff: int, segment: int, shift: int) -> Column:
        length = col("length").cast("bigint") - length_diff
        start, stop = (
            (length * boundary / n_segments).cast("int")
            for boundary in (segment, segment + 1)
        )
        # Skip the arithmetic for the outer boundaries to keep the generated method small enough for the JVM to compile.
        position, size = (
            (start + (shift + 1), stop - start) if segment else (lit(1), stop)
        )
        return xxhash64(
            length,
            lit(segment),
            substr("line", position, size if segment < max_edits else None),
        )

    probes = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return array(
        *(
            build_key(*probe)
            for probe in sorted(probes, key=lambda probe: (probe[0], abs(probe[2])))
        )
    )


def _prefix_and_suffix() -> tuple[Column, Column]:
    """Return the first and last `AFFIX_CHARS` characters of `line`. Requires the `length` column."""
    return substring("line", 1, AFFIX_CHARS), substr(
        "line", col("length") - (AFFIX_CHARS - 1)
    )


def _affix_keys() -> Column:
    return array(
        *(xxhash64(lit(side), affix) for side, affix in enumerate(_prefix_and_suffix()))
    )


def _filter_shared_affixes(distinct_lines: DataFrame) -> DataFrame:
    """Return long lines that share an affix with another line. `shared_sides` lists 0 (prefix), 1 (suffix) or both."""
    affixes = distinct_lines.select(
        *LINE_KEY_COLUMNS, posexplode("ends").alias("side", "end")
    )
    shared_affixes = join_lookup(
        affixes,
        affixes.groupBy("end").count().filter("count > 1"),
        ["end"],
        "left_semi",
    )
    return shared_affixes.groupBy(*LINE_KEY_COLUMNS).agg(
        collect_list("side").alias("shared_sides")
    )


def _link_word_edits(lines: DataFrame) -> DataFrame:
    """Link each `rank` to the earliest line (`root`) that differs from it by one word, without pairwise comparison.

    A line's digest is the XOR of its (position, word) hashes, so masking a word takes a single XOR.
    """

    def hash_word(word: Column, position: Column) -> Column:
        return hash128(struct(position, word)).withField("chars", F.length(word))

    def xor_word_hashes(field: str) -> Column:
        return aggregate(
            f"words.{field}", lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )

    hash_fields = ["high", "low"]
    # The replaced word must overlap any affix that is unique to this line.
    leading_words, trailing_words = (
        when(array_contains("shared_sides", side), F.size("words")).otherwise(
            F.size(split(affix, " "))
        )
        for side, affix in enumerate(_prefix_and_suffix())
    )
    position_bounds = {
        "lowest": F.size("words") - trailing_words,
        "highest": leading_words - 1,
    }
    line_hashes = {f"line_{field}": xor_word_hashes(field) for field in hash_fields}
    masked_hashes = (
        lines.withColumns(
            {
                "words": transform(split("line", " "), hash_word),
                "length": F.length("line"),
            }
        )
        .withColumns(position_bounds | line_hashes)
        .select(
            "rank",
            "length",
            *position_bounds,
            *line_hashes,
            posexplode_outer("words").alias("number", "word"),
        )
        .filter(
            col("number").between(*map(col, position_bounds))
            & (col("word.chars") <= col("length") * MAX_WORD_EDIT_RATIO)
        )
        .select(
            "rank",
            *(
                col("word")[field].bitwiseXOR(col(f"line_{field}")).alias(field)
                for field in hash_fields
            ),
        )
    )
    shared_hashes = (
        masked_hashes.groupBy(*hash_fields)
        .agg(F.min("rank").alias("root"), count("*").alias("lines"))
        .filter("lines > 1")
    )
    return (
        join_lookup(masked_hashes, shared_hashes, hash_fields, "inner")
        .filter("rank != root")
        .select("rank", "root")
    )


def _probe_segment_index(
    distinct_lines: DataFrame, n_segments: int, block_lines: int
) -> DataFrame:
    """Return lines that match another in the index. `meetings` lists each matched `key` and its skew flag, `crowded`."""
    index = (
        distinct_lines.select(
            *LINE_KEY_COLUMNS, explode(F.slice("keys", 1, n_segments)).alias("key")
        )
        .groupBy("key")
        .agg(
            (count("*") > 1).alias("shared"),
            *(F.min(name).alias(f"owner_{name}") for name in LINE_KEY_COLUMNS),
        )
    )
    # Lines sharing a segment are each emitted by their own probe. A key's only indexed line is emitted by the probing line.
    probe_line = struct(*LINE_KEY_COLUMNS)
    indexed_line = struct(
        *(col(f"owner_{name}").alias(name) for name in LINE_KEY_COLUMNS)
    )
    hits = join_lookup(
        distinct_lines.select(*LINE_KEY_COLUMNS, explode("keys").alias("key")),
        index,
        ["key"],
        "inner",
    )
    matched_lines = when(col("shared"), array(probe_line)).otherwise(
        array(probe_line, indexed_line)
    )
    matches = checkpoint_and_cleanup(
        hits.filter(col("shared") | (probe_line != indexed_line))
        .select("key", inline(matched_lines))
        .distinct()
    )

    skewed_keys = (
        matches.groupBy("key")
        .agg((count("*") > block_lines).alias("crowded"))
        .filter("crowded")
    )
    matched_key = struct("key", col("crowded").isNotNull().alias("crowded"))
    return (
        join_lookup(matches, skewed_keys, ["key"])
        .groupBy(*LINE_KEY_COLUMNS)
        .agg(collect_list(matched_key).alias("meetings"))
    )


def _assign_bounded_tiles(
    candidates: DataFrame, max_edits: int, block_lines: int
) -> DataFrame:
    """Assign each key's candidate lines to tiles so that every similar pair shares a tile.

    Skewed keys, such as a common prefix, are first split by applying the pigeonhole principle again. The alphabet is
    divided into 2 * `max_edits` + 1 classes. An edit affects at most two, so similar lines agree on all characters of
    at least one class.
    """
    schema = f"rank {RANK_TYPE}, line string, key bigint, projections array<bigint>"
    projected = map_text_batches(
        candidates.filter("crowded"),
        partial(_add_projections, 2 * max_edits + 1),
        schema,
        text="line",
    )
    subkeys = transform(
        "projections",
        lambda projection, class_index: xxhash64("key", class_index, projection),
    )
    rekeyed = checkpoint_and_cleanup(
        projected.select("rank", "line", explode(subkeys).alias("key"))
    )
    keyed_lines = candidates.filter("not crowded").drop("crowded").unionByName(rekeyed)
    load = (1 + octet_length("line") / LONG_LINE_CHARS) / block_lines
    return assign_tiles(keyed_lines, "key", ["rank"], load).drop("key")


def _add_projections(classes: int, batch: pa.RecordBatch) -> dict:
    projections = [
        [
            xxhash.xxh3_64_intdigest(
                code_points[code_points % classes == class_index].tobytes()
            )
            >> 1
            for class_index in range(classes)
        ]
        for code_points in map(_code_points, batch["line"].to_pylist())
    ]
    return {**dict(zip(batch.column_names, batch.columns)), "projections": projections}


def _link_similar_lines(max_edits: int, batch: pa.RecordBatch) -> dict:
    """Link each line to the first line of its connected component in the tile, skipping already connected pairs."""
    lines = batch["line"].to_numpy(zero_copy_only=False)
    blocks = batch["block"].to_numpy()
    is_cross_block = batch["crossing"].to_numpy(zero_copy_only=False)
    # An edit changes a line's character histogram by at most two, which cheaply prunes most candidates.
    histograms = [
        np.bincount(_code_points(line) % CHARACTER_BINS, minlength=CHARACTER_BINS)
        for line in lines
    ]
    histograms = np.array(histograms, dtype=np.int32)
    roots = np.arange(len(batch))
    for tile in find_equal_runs(batch["tile"].to_numpy()):
        for row in range(tile.start + 1, tile.stop):
            is_candidate = (
                np.abs(histograms[tile.start : row] - histograms[row]).sum(axis=1)
                <= 2 * max_edits
            )
            if is_cross_block[row]:
                is_candidate &= blocks[tile.start : row] != blocks[row]
            candidates = is_candidate.nonzero()[0] + tile.start
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if is_within_edit_distance(lines[candidate], lines[row], max_edits):
                    min_root, max_root = sorted((roots[candidate], roots[row]))
                    roots[tile][roots[tile] == max_root] = min_root
                    candidates = candidates[roots[candidates] != min_root]
    duplicate_rows = np.flatnonzero(roots != np.arange(len(batch)))
    return {
        "rank": batch["rank"].take(duplicate_rows),
        "root": batch["rank"].take(roots[duplicate_rows]),
    }


def _code_points(line: str) -> np.ndarray:
    return np.frombuffer(line.encode("utf-32-le"), dtype=np.int32)
