"""Edge-case tests for all document operators: nulls, duplicates, column name collisions and empty input."""

import random

import pytest

from tests.builders import create_df, values
from tests.llm.corpora import generate_prose, with_clashing_columns
from tiffinlake.llm.decontamination import with_benchmark_matches
from tiffinlake.llm.language import LanguageModel
from tiffinlake.llm.line_dedup import deduplicate_lines
from tiffinlake.llm.near_duplicates import near_duplicate_groups
from tiffinlake.llm.packing import pack_examples
from tiffinlake.llm.quality import QualityModel
from tiffinlake.llm.sharding import assign_shards
from tiffinlake.llm.token_counts import count_tokens
from tiffinlake.llm.tokenizer import ByteLevelTokenizer

TEXT = "The cat is in the hat. It is a red hat."
ROWS = [(1, TEXT, "en")] * 2 + [
    (2, None, None),
    (2, TEXT, None),
    (3, None, "en"),
    (4, "", ""),
    (None, TEXT, "en"),
]

# Maps each operator name to (transform, output column, expected values for doc_ids 1 to 4).
OPERATORS = {
    "sharding": (lambda docs: assign_shards(docs, 40), "size", [55, 55, 16, 16]),
    "language": (
        lambda docs: LanguageModel.fit(docs).predict(docs),
        "lang_pred",
        ["en", "en", "und", "und"],
    ),
    "lines": (deduplicate_lines, "text", [TEXT, "", None, ""]),
    "near duplicates": (near_duplicate_groups, "component_id", [1, 1, 3, 4]),
    "packing": (
        lambda docs: pack_examples(docs, ByteLevelTokenizer.from_file()),
        "length",
        [14, 14, 1, 1],
    ),
    "token counts": (
        lambda docs: count_tokens(docs, ByteLevelTokenizer.from_file()),
        "n_tokens",
        [13, 13, 0, 0],
    ),
    "decontamination": (
        lambda docs: with_benchmark_matches(
            docs, docs.withColumnRenamed("doc_id", "item_id")
        ),
        "contaminated",
        [True, True, False, False],
    ),
}


@pytest.fixture
def odd_documents(spark):
    return with_clashing_columns(
        create_df(spark, "doc_id bigint, text string, lang string", ROWS)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_id_and_handles_empty_input(odd_documents, name):
    transform, column, expected = OPERATORS[name]
    result_df = transform(odd_documents)
    empty_result_df = transform(odd_documents.limit(0))
    assert values(result_df, "doc_id", column) == list(enumerate(expected, start=1))
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert empty_result_df.dtypes == result_df.dtypes and empty_result_df.isEmpty()


def test_quality_classifier_labels_every_row_without_deduplicating(
    spark, odd_documents
):
    long_doc_df = create_df(
        spark,
        "doc_id bigint, text string",
        [(5, generate_prose(random.Random(20), 40_000))],
    )
    docs = odd_documents.unionByName(long_doc_df, allowMissingColumns=True)
    expected = [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
        (2, True),
        (3, False),
        (4, False),
        (5, True),
    ]
    assert values(QualityModel.fit(docs).classify(docs), "doc_id", "keep") == expected
    untrained_model = QualityModel.fit(docs.limit(0))
    assert untrained_model.classify(docs.limit(0)).isEmpty()
    assert values(untrained_model.classify(docs), "doc_id", "keep") == expected
