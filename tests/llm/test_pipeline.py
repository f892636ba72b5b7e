"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

import random

import pytest

import corpus_pipeline
from tests.builders import create_df, values
from tests.llm.corpora import (
    generate_prose,
    with_clashing_columns,
    replace_random_words,
    words,
)
from tiffinlake.llm.corpus import DOCUMENT_COLUMNS

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Synthetic benchmark item for the decontamination stage.
BENCHMARK_ITEM = generate_prose(random.Random(21), 2)


@pytest.fixture
def source(spark, tmp_path):
    create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_filters_its_target_documents_and_clean_documents_are_packed(
    spark, source, tmp_path
):
    rng = random.Random(22)
    clean_texts = [generate_prose(rng, 30) for _ in range(40)]
    bad_texts_by_stage = {
        "quality": [" | ".join(words(rng, 90)) for _ in range(8)] + [None, " "],
        "line_dedup": [clean_texts[0], f"{clean_texts[1]}!"],
        "near_dedup": [
            replace_random_words(rng, clean_texts[2], 3),
            f"{clean_texts[3]} {generate_prose(rng, 2)}",
        ],
        "decontamination": [
            f"{generate_prose(rng)} {BENCHMARK_ITEM} {generate_prose(rng)}"
        ],
    }
    rows = [
        (None, f"{text}\nAll rights reserved by the made-up press.")
        for text in clean_texts
    ]
    rows += [
        (stage, text) for stage, texts in bad_texts_by_stage.items() for text in texts
    ]
    docs = [
        (doc_id, text, "en", None, len(text or ""))
        for doc_id, (_, text) in enumerate(rows)
    ]
    create_df(spark, SCHEMA, docs).write.parquet(f"{source}/documents.parquet")

    segments_df = corpus_pipeline.run(spark, source, str(tmp_path / "output"))
    remaining_ids = list(range(len(rows)))
    for stage in bad_texts_by_stage:
        remaining_ids = [doc_id for doc_id in remaining_ids if rows[doc_id][0] != stage]
        output_df = spark.read.parquet(str(tmp_path / "output" / stage))
        assert tuple(output_df.columns) == DOCUMENT_COLUMNS
        assert values(output_df, "doc_id") == remaining_ids
    assert values(output_df, "text", "n_chars", by="doc_id") == [
        (text, len(text)) for text in [rows[0][1], *clean_texts[1:]]
    ]
    assert set(values(segments_df, "doc_id")) == set(range(40))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", [1, 2, 5]),
        ("line_dedup", [1, 3, 4, 5]),
        ("near_dedup", [1, 3, 4, 5]),
        ("decontamination", [1, 2, 3, 4, 5]),
        ("packing", [1, 2, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_documents_and_empty_input(spark, source, name, kept):
    rng = random.Random(23)
    stage = dict(corpus_pipeline.STAGES)[name]
    text = generate_prose(rng)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, None),
        (4, ""),
        (None, generate_prose(rng)),
        (5, generate_prose(rng, 10_000)),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, SCHEMA, [(*row, None, None, None) for row in rows])
    )
    result_df = stage(spark, docs_df, source)
    empty_result_df = stage(spark, docs_df.limit(0), source)
    assert (
        values(
            result_df.filter("start = 0") if name == "packing" else result_df, "doc_id"
        )
        == kept
    )
    assert (
        name == "packing"
        or result_df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes
    )
    assert empty_result_df.dtypes == result_df.dtypes and empty_result_df.isEmpty()


def test_line_dedup_fully_removes_duplicate_document_with_short_lines(spark, source):
    text = f"Menu\n\n{generate_prose(random.Random(24))}\n \n*"
    texts = [text, text, "*\nMenu", "Menu\n\nOwn"]
    docs_df = create_df(
        spark,
        SCHEMA,
        [(doc_id, text, "en", None, len(text)) for doc_id, text in enumerate(texts)],
    )
    assert values(
        corpus_pipeline.remove_repeated_lines(spark, docs_df, source), "doc_id", "text"
    ) == [
        (0, text),
        (3, "\nOwn"),
    ]
