"""Score document quality with kernel ridge regression over text statistics.

Each text is reduced to a few statistics. Random Fourier features (Rahimi and Recht, "Random Features for
Large-Scale Kernel Machines", 2007) approximate a Gaussian kernel over them, which makes the problem linear:
each partition computes a partial sum of the normal equations, and one small system is solved. Training uses all
labelled rows. Isotonic regression then calibrates the ridge scores to probabilities. It is fitted to leave-one-out
scores, which have a closed form for ridge regression, so no holdout set is needed.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    stddev_pop,
)

from playtally.llm.blocks import (
    ROLLING_HASH_MULTIPLIER,
    TextBlock,
    byte_lookup_table,
    factorize,
    group_sums,
    map_blocks,
    matrix_to_list_array,
    offsets_to_group_ids,
    splitmix64_finalise,
    duplicate_mask,
)
from playtally.operators.joins import lookup_join
from playtally.scratch import materialize

_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops_and_commas": ".,",
    "other_punctuation": string.punctuation.replace(".", "").replace(",", ""),
}
STATISTICS = (
    "log_words",
    "log_bytes_per_word",
    "log_words_per_line",
    "short_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
    *_CHARACTER_CLASSES,
)

# Caps the number of partial sums of the normal equations, which bounds the group size when aggregating them.
_MAX_PARTITIONS = 2048
# Ridge scores are calibrated on a grid with this many bins per unit, from -1 to 2.
_CALIBRATION_GRID_SIZE = 1000


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, feature_count: int, seed: int
    ) -> FourierFeatures:
        """Sample ``feature_count`` random features for a kernel with one bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(centre), feature_count)) / bandwidths[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        """Return one feature row per list of statistics, ending in a constant 1 for the intercept."""
        centred = (
            statistics.flatten().to_numpy().reshape(-1, len(self.centre)) - self.centre
        )
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(
            centred @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(centred))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the monotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``statistics`` array over the full text, in ``STATISTICS`` order. Null or empty texts get zeros."""
    return docs.withColumn(
        "statistics",
        map_blocks(
            text, "array<double>", lambda texts: _compute_statistics(TextBlock(texts))
        ),
    )


def fit_quality_model(
    docs_with_stats: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    feature_count: int = 512,
    kernel_width: float = 3.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the rows from ``with_statistics`` whose ``doc_id`` has a 0 or 1 label in ``labels``.

    ``kernel_width`` is in standard deviations of the statistics. Null ids and labels are ignored, multiple
    labels for one document are averaged, and duplicate documents count as separate examples. With no labels,
    the model scores every document 0.5.
    """
    targets = materialize(
        labels.dropna(subset=["doc_id", label])
        .groupBy("doc_id")
        .agg(avg(label).alias("target"))
    )
    examples = materialize(
        lookup_join(
            docs_with_stats.select("doc_id", "statistics"), targets, ["doc_id"], "inner"
        )
    )

    columns = [col("statistics")[position] for position in range(len(STATISTICS))]
    means, stddevs = examples.agg(
        array(*(coalesce(avg(column), lit(0.0)) for column in columns)),
        array(*(greatest(stddev_pop(column), lit(1e-2)) for column in columns)),
    ).first()
    feature_map = FourierFeatures.draw(
        np.array(means), kernel_width * np.array(stddevs), feature_count, seed
    )

    gram, moments = _build_normal_equations(examples, feature_map)
    # Avoid LU decomposition: in some OpenBLAS builds, its threaded version hangs in a process that has forked the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = (eigenvectors / (eigenvalues + ridge)) @ eigenvectors.T
    weights = inverse @ moments

    @arrow_udf("double")
    def predict_leave_one_out(statistics: pa.Array, target: pa.Array) -> pa.Array:
        design_matrix = feature_map(statistics)
        leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
        return pa.array(
            np.clip(
                (design_matrix @ weights - leverage * target.to_numpy())
                / (1 - leverage),
                -1,
                2,
            )
        )

    score_bins = (
        examples.groupBy(
            (
                F.round(
                    predict_leave_one_out("statistics", "target")
                    * _CALIBRATION_GRID_SIZE
                )
                / _CALIBRATION_GRID_SIZE
            ).alias("score")
        )
        .agg(F.sum("target"), F.count("*"))
        .collect()
    )
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic_regression(sorted(score_bins) or [(0.0, 0.5, 1)]),
    )


def score_quality(docs_with_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, to the output of ``with_statistics``.

    Rows are scored independently, so identical texts get the same score. Null and empty texts are scored like
    any other. Other columns pass through, and an existing ``score`` column is replaced.
    """

    @arrow_udf("double")
    def predict_probability(statistics: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(
                model.features(statistics) @ model.weights,
                model.ridge_scores,
                model.probabilities,
            )
        )

    # Round because the trailing digits depend on the order in which partitions were summed.
    return docs_with_stats.withColumn(
        "score", F.round(predict_probability("statistics"), 6)
    )


def fit_isotonic_regression(
    score_bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators in ascending ``(score, label sum, count)`` bins; return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for score, positives, count in score_bins:
        pool = np.array([score * count, positives, count])
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.transpose(pools)
    return score_sums / counts, positives / counts


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix ``X.T @ X`` and the vector ``X.T @ y``, summed per partition and then per equation."""
    n_features = len(feature_map.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features + 1))
        for batch in batches:
            design_matrix = feature_map(batch["statistics"])
            total += design_matrix.T @ np.column_stack(
                [design_matrix, batch["target"].to_numpy()]
            )
        if total.any():
            yield pa.record_batch(
                {
                    "equation": np.arange(n_features),
                    "terms": matrix_to_list_array(total),
                }
            )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        terms = (
            partial_sums["terms"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_features + 1)
        )
        return pa.table(
            {
                "equation": partial_sums["equation"][:1],
                "terms": matrix_to_list_array(terms.sum(axis=0, keepdims=True)),
            }
        )

    schema = "equation long, terms array<double>"
    partial_sums = (
        examples.select("statistics", "target")
        .coalesce(_MAX_PARTITIONS)
        .mapInArrow(sum_partition, schema)
    )
    augmented_matrix = np.zeros((n_features, n_features + 1))
    for equation, terms in (
        partial_sums.groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    ):
        augmented_matrix[equation] = terms
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _compute_statistics(block: TextBlock) -> pa.ListArray:
    starts, ends = block.words()
    line_starts, line_ends = block.lines()
    word_offsets = block.per_text(starts)
    line_offsets = block.per_text(line_starts)
    n_words = np.diff(word_offsets)
    n_lines = np.diff(line_offsets)
    n_bytes = group_sums(ends - starts, word_offsets)

    def sqrt_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        # The square root spreads out small ratios, where most texts fall.
        return np.sqrt(counts / np.maximum(totals, 1))

    text_ids = offsets_to_group_ids(word_offsets)
    word_hashes = block.hashes(starts, ends) + splitmix64_finalise(text_ids)
    trigram_hashes = (
        np.roll(word_hashes, 2) * ROLLING_HASH_MULTIPLIER + np.roll(word_hashes, 1)
    ) * ROLLING_HASH_MULTIPLIER + word_hashes
    is_trigram_end = np.arange(len(word_hashes)) - word_offsets[text_ids] >= 2
    trigram_offsets = np.searchsorted(np.flatnonzero(is_trigram_end), word_offsets)
    line_hashes = block.hashes(line_starts, line_ends) + splitmix64_finalise(
        offsets_to_group_ids(line_offsets)
    )
    columns = [
        np.log1p(n_words),
        np.log1p(n_bytes / np.maximum(n_words, 1)),
        np.log1p(n_words / n_lines),
        sqrt_ratio(group_sums(ends - starts <= 3, word_offsets), n_words),
        sqrt_ratio(
            group_sums(duplicate_mask(factorize(word_hashes)), word_offsets), n_words
        ),
        sqrt_ratio(
            group_sums(
                duplicate_mask(factorize(trigram_hashes[is_trigram_end])),
                trigram_offsets,
            ),
            n_words,
        ),
        sqrt_ratio(
            group_sums(
                duplicate_mask(factorize(line_hashes)) & (line_ends > line_starts),
                line_offsets,
            ),
            n_lines,
        ),
        *(
            sqrt_ratio(block.count(byte_lookup_table(characters)[block.data]), n_bytes)
            for characters in _CHARACTER_CLASSES.values()
        ),
    ]
    return matrix_to_list_array(np.column_stack(columns))
