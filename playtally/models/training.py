"""Shared helpers for model training, evaluation and reporting."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from datetime import timedelta
from typing import Literal, NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, floor, lit

from playtally.scratch import cached

log = logging.getLogger(__name__)

WEEK = timedelta(days=7)

# Regularisation strength in pseudo-examples, so the penalty only matters for small training sets.
_PRIOR_EXAMPLES = 2.0
_PROBABILITY_BINS = 10_000


class ModelResult(NamedTuple):
    """A model's predictions and evaluation metrics."""

    rows: DataFrame
    report: dict


def log_model_result(
    model_name: str, predictions: DataFrame, **report: object
) -> ModelResult:
    """Log a model's evaluation report and return it with the predictions."""
    log.info("%s: %s", model_name, json.dumps(report))
    return ModelResult(predictions, report)


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: Literal["binomial", "gaussian"],
    untrained: Column,
) -> Column:
    """Fit a regularised linear model and return its linear predictor as a column expression.

    Training takes a few passes of distributed least squares, and inference is plain column arithmetic.
    Falls back to ``untrained`` if the training data has fewer than two distinct labels.
    """
    feature_cols = [feature.cast("double") for feature in features]
    assembled = train_df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        label.cast("double").alias("label"),
    )
    with cached(assembled):
        n_examples, has_distinct_labels = assembled.agg(
            count("*"), F.min("label") < F.max("label")
        ).first()
        if not has_distinct_labels:
            return untrained
        regression = GeneralizedLinearRegression(
            family=family, regParam=_PRIOR_EXAMPLES / n_examples, tol=1e-3
        )
        model = regression.fit(assembled)
    terms = [
        feature * float(weight)
        for feature, weight in zip(feature_cols, model.coefficients.toArray())
    ]
    return sum(terms, lit(model.intercept))


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the positive-class probability as a column expression."""
    logit = fit_linear(
        train_df, features, col(label_col), "binomial", untrained=lit(0.0)
    )
    return 1 / (1 + exp(-logit))


def area_under_roc(predictions: DataFrame, label_col: str) -> float | None:
    """Compute ROC AUC from the ``probability`` column, or return None if either class is missing.

    Probabilities are binned to four decimal places, so only a bounded histogram is collected to the driver.
    """
    bin_index = floor(col("probability") * _PROBABILITY_BINS).alias("step")
    histogram = (
        predictions.groupBy(bin_index)
        .agg(count_if(label_col), count_if(~col(label_col)))
        .collect()
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
