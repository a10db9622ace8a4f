"""Test source mixing targets against exact water-filling, and sampled sizes against their expected values."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from playtally.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from playtally.llm.queries import SOURCE_WEIGHTS, mixed_sources
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def exact_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: 1 + index % 3 for index, source in enumerate(sources)}
    targets = {}
    while True:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_query_plans_mix_for_full_table(spark, small_data):
    docs = read_stored_rows(small_data)
    rows_by_id = index_by_id(mixed_sources(spark, small_data))
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = exact_targets(sizes)
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        row = rows_by_id[doc["doc_id"]]
        size = len(split_words(doc["text"]))
        source = doc["source"]
        assert (row["size"], row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        full_copies = targets[source] // sizes[source]
        assert row.taken in (full_copies * size, min(full_copies + 1, 3) * size)


def test_redistributes_excess_until_no_source_exceeds_cap(spark, either_scale):
    sizes = {"Z": 4000, "a": 10, "b": 330, "é": 0, "￿": 500, "😀": 900, None: 300}
    docs_df = make_documents(
        spark,
        [{"source": source, "text": "w " * size} for source, size in sizes.items()],
    )
    planned_targets = dict(
        plan_mix(docs_df, SOURCE_WEIGHTS).select("source", "target").collect()
    )
    assert planned_targets == pytest.approx(
        {source: float(target) for source, target in exact_targets(sizes).items()}
    )


def test_sampling_approximates_targets_regardless_of_partitioning(spark):
    rows = [
        {"source": "big" if n % 4 else "small", "text": "w " * (1 + n % 7)}
        for n in range(20_000)
    ]
    docs_df = make_documents(spark, rows)
    weights = named_weights({"big": 2, "small": 3})
    mixed_df = mix_sources(docs_df, weights)
    sampled_sizes = dict(
        mixed_df.groupBy("source").agg(F.sum(length("text") / 2)).collect()
    )
    assert sampled_sizes == pytest.approx({"big": 32_000, "small": 48_000}, rel=0.03)
    assert collect_sorted_rows(mixed_df, "doc_id") == collect_sorted_rows(
        mix_sources(docs_df.repartition(5), weights), "doc_id"
    )
    assert collect_sorted_rows(mixed_df, "doc_id") != collect_sorted_rows(
        mix_sources(docs_df, weights, seed=1), "doc_id"
    )


def test_query_reports_every_duplicate_row(spark, tmp_path):
    rows = [{"doc_id": 1, "source": "a", "text": "w w"}] * 3 + [
        {"doc_id": 2, "source": "b", "text": None}
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = mixed_sources(spark, str(tmp_path))
    assert collect_sorted_rows(report_df, "doc_id", "target", "taken") == [
        (1, 6.0, 2)
    ] * 3 + [(2, 0.0, 0)]


def test_caps_oversized_budget_and_drops_unweighted_sources(spark):
    docs_df = make_documents(
        spark, [{"source": "a", "text": "w"}, {"source": None, "text": "w"}]
    )
    assert (
        collect_sorted_rows(
            mix_sources(docs_df, named_weights({"a": 1}), budget_share=10), "source"
        )
        == [("a",)] * 3
    )


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = [*EDGE_CASE_TEXTS, "w " * 400_000, *[{"doc_id": None, "text": "twice"}] * 2]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "size", "copies", "copy", "rate", "weight"
    )
    mixed_df = mix_sources(docs_df, cyclic_weights(1))
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(docs_df)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_no_rows(spark, texts):
    assert mix_sources(make_documents(spark, texts), SOURCE_WEIGHTS).isEmpty()
