"""Test the corpus pipeline by running each stage on the previous stage's output."""

import pytest

import corpus_pipeline
from playtally.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_each_stage_returns_expected_rows_and_preserves_columns(spark):
    words = generate_words(200, 1)
    clean_text = " ".join(words)
    long_text = " ".join(generate_words(80_000, 2))
    rows = [
        clean_text,
        clean_text.replace(" ", "\n"),
        " ".join(words[2:]),
        "spam " * 99,
        long_text,
        {"doc_id": 0, "text": clean_text},
    ]
    rows += [
        {"doc_id": None, "text": " ".join(generate_words(40, 3)), "source": "rare"},
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows),
        "kept",
        "size",
        "copies",
        "token_ids",
        "component_id",
    )
    expected_ids = [
        [None, 0, 0, 1, 2, 4],
        [None, 0, 2, 4],
        [None, 0, 4],
        [None, None, None, 0, 4],
    ]
    input_columns = docs_df.columns
    for (_, stage), ids in zip(corpus_pipeline.STAGES[:-1], expected_ids, strict=True):
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.columns == input_columns
        assert collect_sorted_rows(docs_df, "doc_id") == [(doc_id,) for doc_id in ids]
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, "")
    assert collect_sorted_rows(tokens_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in ids
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_run_reads_data_directory_and_returns_tokenized_documents(
    spark, tmp_path, count
):
    docs_df = make_documents(
        spark, [" ".join(generate_words(50, seed)) for seed in range(count)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(
        result_df.filter("round_trip AND n_tokens >= 50"), "doc_id"
    ) == [(doc_id,) for doc_id in range(count)]
