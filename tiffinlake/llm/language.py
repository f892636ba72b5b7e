"""Language identification by word frequencies, backing off to character n-grams for out-of-vocabulary words.

Based on Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    length,
    lit,
    log,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tiffinlake.llm.batches import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    strings_from_offsets,
)
from tiffinlake.llm.corpus import (
    constant_array,
    deduplicate_by_key,
    checkpoint_to_parquet,
)
from tiffinlake.llm.terms import (
    MAX_BROADCAST_BYTES,
    Terms,
    count_terms,
    sum_term_values,
    split_on_whitespace,
)

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 2000

# In the frequency table, `size` is the n-gram length. This sentinel value marks a whole word.
WORD = 0

# Pseudocount for a term missing from a language, normalized by the total of the language with the most text.
SMOOTHING_PSEUDOCOUNT = 0.1

# Use smaller slices for n-grams, since the same input yields many times more n-grams than words.
NGRAM_SLICE_BYTES = SLICE_BYTES // 16


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `frequencies` holds `occurrences` and per-language log frequency `scores` by `size` and `term`."""

    languages: list[str]
    frequencies: DataFrame
    longest_gram: int

    @classmethod
    def fit(cls, docs: DataFrame, *, longest_gram: int = 4) -> LanguageModel:
        """Fit word and character n-gram frequencies on rows with a non-null `lang`. Reads only `text` and `lang`."""
        word_counts = checkpoint_to_parquet(
            count_terms(docs.filter(col("lang").isNotNull()), letter_words, by="lang")
        )
        languages = sorted(
            lang
            for (lang,) in word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"`lang` has over {MAX_LANGUAGES} values, so it cannot be naming languages."
            )
        languages = languages or [UNDETERMINED_LANGUAGE]

        word_texts = word_counts.withColumnRenamed("term", "text")
        extract_ngrams = partial(character_grams, longest_gram)
        ngram_counts = checkpoint_to_parquet(
            count_terms(
                word_texts, extract_ngrams, "lang", "occurrences", NGRAM_SLICE_BYTES
            )
        )
        counts = word_counts.withColumn("size", lit(WORD)).unionByName(
            ngram_counts.withColumn("size", length("term"))
        )
        return cls(
            languages,
            checkpoint_to_parquet(_log_frequencies(counts, languages, longest_gram)),
            longest_gram,
        )

    def predict(
        self, docs: DataFrame, *, broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return the most likely language `lang_pred` and a confidence `score` from 0 to 1 for each `doc_id`.

        The score is the top language's softmax probability, with the square root of the word count as temperature.
        Ties are broken alphabetically. Text that is null or has no letters is labeled `und` with score 0, as is all
        text if the model had no training data. Text is never truncated. Rows with a null `doc_id` are dropped,
        duplicate ids keep the lexicographically greatest text, other columns are ignored, and empty input returns
        an empty result.
        """
        docs = deduplicate_by_key(docs.select("doc_id", "text"))
        # Prepend 1 so that the first sum is the word count.
        values = array_prepend("scores", 1.0).alias("values")
        scored_words = self._score_words(
            count_terms(docs, letter_words), broadcast_bytes
        )
        score_lookup = checkpoint_to_parquet(
            scored_words.select("term", "occurrences", values)
        )
        totals = sum_term_values(
            docs, letter_words, score_lookup, len(self.languages) + 1, broadcast_bytes
        )

        n_words = col("sums")[0]
        scores = F.slice("sums", 2, len(self.languages))
        best_score = array_max(scores)
        best_language = element_at(
            lit(self.languages), array_position(scores, best_score).cast("int")
        )
        normalizer = aggregate(
            scores,
            lit(0.0),
            lambda acc, score: acc + exp((score - best_score) / sqrt(n_words)),
        )
        has_prediction = (n_words > 0) & (best_language != UNDETERMINED_LANGUAGE)
        return totals.select(
            "doc_id",
            when(has_prediction, best_language)
            .otherwise(UNDETERMINED_LANGUAGE)
            .alias("lang_pred"),
            when(has_prediction, 1 / normalizer).otherwise(0.0).alias("score"),
        )

    def _score_words(self, words: DataFrame, broadcast_bytes: int) -> DataFrame:
        """Add `scores` by word lookup, backing off to the mean over the longest known n-grams, then to zeros."""
        vocabulary = self.frequencies.filter(col("size") == WORD).select(
            "term", "scores"
        )
        words = checkpoint_to_parquet(words.join(vocabulary, "term", "left"))
        # Score each out-of-vocabulary word as a document whose terms are its n-grams.
        oov_words = words.filter("scores IS NULL").withColumns(
            {"doc_id": xxhash64("term"), "text": col("term")}
        )

        # Each n-gram size has its own block of sums: the number of known n-grams, then their per-language scores.
        sizes = range(self.longest_gram, 0, -1)
        block_width = len(self.languages) + 1
        zeros = array_repeat(lit(0.0), block_width)
        blocks = (
            when(col("size") == size, array_prepend("scores", 1.0)).otherwise(zeros)
            for size in sizes
        )
        ngrams = self.frequencies.filter(col("size") != WORD).withColumn(
            "values", concat(*blocks)
        )
        extract_ngrams = partial(character_grams, self.longest_gram)
        totals = sum_term_values(
            oov_words,
            extract_ngrams,
            ngrams,
            len(sizes) * block_width,
            broadcast_bytes,
            NGRAM_SLICE_BYTES,
        )

        def mean_ngram_score(language_offset: int) -> Column:
            starts = range(0, len(sizes) * block_width, block_width)
            sums = col("sums")
            return coalesce(
                *(
                    try_divide(sums[start + language_offset], sums[start])
                    for start in starts
                ),
                lit(0.0),
            )

        backoff_scores = oov_words.join(totals, "doc_id").withColumn(
            "scores", array(*map(mean_ngram_score, range(1, block_width)))
        )
        return words.filter(col("scores").isNotNull()).unionByName(
            backoff_scores.select(*words.columns)
        )


def letter_words(texts: pa.Array) -> Terms:
    """Tokenize texts into lowercase runs of letters."""
    words = split_on_whitespace(texts)
    return words.split_into(
        pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"\PL+")
    )


def character_grams(longest: int, words: pa.Array) -> Terms:
    """Extract each word's n-grams of up to `longest` characters. For n > 1, spaces mark the word boundaries."""
    data, word_offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise("", words, "", " ")
    )
    is_continuation = data & 0xC0 == 0x80
    char_offsets = np.append(np.flatnonzero(~is_continuation), len(data))
    word_indices = np.repeat(
        np.arange(len(words)), np.diff(np.searchsorted(char_offsets, word_offsets))
    )
    ngrams, rows = [], []
    for size in range(1, longest + 1):
        for offset in range(size):
            starts = np.arange(offset, len(word_indices) - size + 1, size)
            is_ngram = (
                word_indices[starts] == word_indices[starts + size - 1]
                if size > 1
                else data[char_offsets[starts]] != ord(" ")
            )
            ngrams.append(
                strings_from_offsets(data, char_offsets[offset::size]).filter(is_ngram)
            )
            rows.append(word_indices[starts[is_ngram]])
    encoded = pa.concat_arrays(ngrams).dictionary_encode()
    return Terms(encoded.dictionary, encoded.indices.to_numpy(), np.concatenate(rows))


def _log_frequencies(
    counts: DataFrame, languages: list[str], longest_gram: int
) -> DataFrame:
    totals = {
        (size, lang): total
        for size, lang, total in counts.groupBy("size", "lang")
        .sum("occurrences")
        .collect()
    }
    totals_by_lang = {
        lang: [totals.get((size, lang), 1) for size in range(longest_gram + 1)]
        for lang in languages
    }
    unseen_frequency = (
        SMOOTHING_PSEUDOCOUNT
        / constant_array(map(max, zip(*totals_by_lang.values())), "bigint")[col("size")]
    )

    def log_frequency(lang: str) -> Column:
        occurrences = F.sum(when(col("lang") == lang, col("occurrences")))
        return log(
            coalesce(
                occurrences
                / constant_array(totals_by_lang[lang], "bigint")[col("size")],
                unseen_frequency,
            )
        )

    scores = array(*map(log_frequency, languages)).alias("scores")
    return counts.groupBy("size", "term").agg(
        F.sum("occurrences").alias("occurrences"), scores
    )
