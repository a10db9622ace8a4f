"""Test the kernel quality model using held-out accuracy and dense linear algebra references."""

import zlib

import numpy as np
import pytest

from playtally.llm.blocks import matrix_to_list_array
from playtally.llm.quality_model import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_regression,
    score_quality,
    with_statistics,
)
from playtally.llm.queries import quality_scores
from playtally.llm.tables import LABELS_SCHEMA, read_documents, read_labels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, small_data):
    result = index_by_id(quality_scores(spark, small_data))
    assert len(result) == len(read_stored_rows(small_data))
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labelled_rows = [
        (result[label["doc_id"]], label["quality"])
        for label in read_stored_rows(small_data, "labels")
    ]
    assert (
        np.mean(
            [
                row.predicted == true_label
                for row, true_label in labelled_rows
                if row.held_out
            ]
        )
        >= 0.95
    )
    assert (
        np.mean(
            [
                (row.score - true_label) ** 2
                for row, true_label in labelled_rows
                if row.held_out
            ]
        )
        <= 0.04
    )


def test_per_partition_sums_yield_global_ridge_solution(spark, tiny_data, as_if_huge):
    stats_df = with_statistics(read_documents(spark, tiny_data))
    labels_df = read_labels(spark, tiny_data)
    model = fit_quality_model(stats_df, labels_df, feature_count=32, ridge=0.5)
    examples = stats_df.join(labels_df, "doc_id").toArrow().combine_chunks()
    design_matrix = model.features(examples["statistics"].chunk(0))
    residuals = examples["quality"].to_numpy() - design_matrix @ model.weights
    assert design_matrix.T @ residuals == pytest.approx(0.5 * model.weights, abs=1e-8)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(np.zeros(3), bandwidths, 20_000, seed=0)(
        matrix_to_list_array(points)
    )[:, :-1]
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.04
    )


def test_isotonic_regression_pools_violators_by_weight():
    scores, probabilities = fit_isotonic_regression(
        [(0.0, 0, 2), (1.0, 3, 3), (2.0, 0, 1), (3.0, 1, 1)]
    )
    assert (scores.tolist(), probabilities.tolist()) == (
        [0.0, 1.25, 3.0],
        [0.0, 0.75, 1.0],
    )


def test_handles_edge_case_texts_and_labels_duplicates_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        "long text " * 100_000,
        *[{"doc_id": None, "text": "one"}] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "score", "statistics", "target"
    )
    labels_df = spark.createDataFrame(
        [(0, 0, 0), (4, 1, 0), (4, 0, 0), (5, None, 0), (None, 1, 0), (10, 1, 0)],
        LABELS_SCHEMA,
    )
    stats_df = with_statistics(docs_df)
    scored_df = score_quality(stats_df, fit_quality_model(stats_df, labels_df))
    assert scored_df.columns == docs_df.columns
    scores = collect_sorted_rows(scored_df, "text", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert len({score for text, score in scores if text == "one"}) == 1
    assert len({score for text, score in scores if not text}) == 1


@pytest.mark.parametrize("texts", [[], ["text"]])
def test_score_defaults_to_one_half_without_labels(spark, texts):
    stats_df = with_statistics(make_documents(spark, texts))
    model = fit_quality_model(stats_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_sorted_rows(score_quality(stats_df, model), "score") == [
        (0.5,)
    ] * len(texts)
