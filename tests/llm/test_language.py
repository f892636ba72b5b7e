"""Tests for language identification."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, when

from tests.builders import create_df, values
from tests.llm.corpora import make_documents
from tiffinlake.llm import jobs
from tiffinlake.llm.corpus import read_table
from tiffinlake.llm.language import LanguageModel


def fit(spark, examples):
    return LanguageModel.fit(create_df(spark, "lang string, text string", examples))


def extract_terms(word, ngram_size):
    padded = word if ngram_size == 1 else f" {word} "
    return (
        [
            padded[start : start + ngram_size]
            for start in range(len(padded) - ngram_size + 1)
        ]
        if ngram_size
        else [word]
    )


def reference_predict(examples, text):
    languages = sorted({lang for lang, _ in examples})
    term_counts = {
        (ngram_size, lang): Counter() for ngram_size in range(5) for lang in languages
    }
    for lang, example in examples:
        for word in regex.findall(r"\p{L}+", example.lower()):
            for ngram_size in range(5):
                term_counts[ngram_size, lang].update(extract_terms(word, ngram_size))

    def score_word(word):
        for ngram_size in (0, 4, 3, 2, 1):
            counters = [term_counts[ngram_size, lang] for lang in languages]
            min_prob = 0.1 / max(counter.total() for counter in counters)
            if known_terms := [
                term
                for term in extract_terms(word, ngram_size)
                if any(term in counter for counter in counters)
            ]:
                return np.log(
                    [
                        [
                            counter[term] / counter.total() or min_prob
                            for counter in counters
                        ]
                        for term in known_terms
                    ]
                ).mean(0)
        return np.zeros(len(languages))

    tokens = regex.findall(r"\p{L}+", text.lower())
    log_scores = sum(map(score_word, tokens))
    return (
        languages[log_scores.argmax()],
        1 / np.exp((log_scores - log_scores.max()) / math.sqrt(len(tokens))).sum(),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1500])
def test_predictions_match_reference_implementation(spark, broadcast_bytes):
    rng = random.Random(2)
    alphabets = {"xa": "abcdeé", "xb": "cdefgß", "xc": "aefghж"}

    def generate_text(alphabet, num_words):
        return " ".join(
            "".join(rng.choices(f"{alphabet}A,", k=rng.randint(2, 7)))
            for _ in range(num_words)
        )

    examples = [
        (lang, generate_text(alphabet, 40))
        for lang, alphabet in alphabets.items()
        for _ in range(3)
    ]
    texts = [
        generate_text(alphabet + "z", num_words)
        for alphabet in alphabets.values()
        for num_words in (2, 3, 30)
    ]
    predictions_df = fit(spark, examples).predict(
        make_documents(spark, texts), broadcast_bytes=broadcast_bytes
    )
    languages, scores = zip(*values(predictions_df, "lang_pred", "score", by="doc_id"))
    expected_languages, expected_scores = zip(
        *(reference_predict(examples, text) for text in texts)
    )
    assert languages == expected_languages
    assert scores == pytest.approx(expected_scores)


def test_backoff_ties_and_texts_without_letters(spark):
    model = fit(
        spark,
        [
            ("xa", "walking talking"),
            ("xb", "zeitung meinung"),
            (None, "ignored"),
            ("xa", None),
        ],
    )
    texts = [
        "STALKING",
        "leitung",
        "жж",
        "12 + 3",
        "",
        None,
        "walking " * 10 + "zeitung " * 50_000,
        "ung" * 50_000,
    ]
    predictions = values(
        model.predict(make_documents(spark, texts)), "lang_pred", "score", by="doc_id"
    )
    assert [lang for lang, _ in predictions] == [
        "xa",
        "xb",
        "xa",
        "und",
        "und",
        "und",
        "xb",
        "xb",
    ]
    assert [score for _, score in predictions[2:6]] == [0.5, 0, 0, 0]


def test_model_fit_on_empty_data_predicts_undetermined(spark):
    assert values(
        fit(spark, []).predict(make_documents(spark, ["some words"])),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample_feeds, tmp_path
):
    docs = read_table(spark, sample_feeds, "documents")
    true_labels = dict(values(docs, "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    corrupted_label = when(col("doc_id").isin(held_out_ids), "wrong").otherwise(
        col("lang")
    )
    docs.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = dict(
        values(
            jobs.document_languages(spark, str(tmp_path)).filter("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    assert set(predictions) == held_out_ids and "wrong" not in predictions.values()
    assert (
        np.mean([predictions[doc_id] == true_labels[doc_id] for doc_id in predictions])
        >= 0.98
    )
