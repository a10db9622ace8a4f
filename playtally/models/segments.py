"""Behavioural segmentation: cluster users by their event type distribution."""

from __future__ import annotations

import itertools

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, get, lit, sqrt

from playtally.functions.metrics import is_event_type
from playtally.models.training import ModelResult, log_model_result
from playtally.schemas import EVENT_TYPES
from playtally.scratch import cached, materialize

SHARE_COLUMNS = [f"{event_type}_share" for event_type in EVENT_TYPES]


def segment_by_behaviour(
    events: DataFrame, seed: int, n_segments: int = 4
) -> ModelResult:
    """Return each user's event type shares, k-means ``segment`` and ``distance`` to the segment centroid."""
    valid_events = events.dropna(subset=["user_id", "event_type"])
    shares = [
        (count_if(is_event_type(event_type)) / count("*")).alias(name)
        for event_type, name in zip(EVENT_TYPES, SHARE_COLUMNS)
    ]
    user_shares = materialize(valid_events.groupBy("user_id").agg(*shares))
    feature_vector = array_to_vector(array(*SHARE_COLUMNS))

    # Many users have identical share profiles, so cluster the distinct profiles, weighted by user count.
    with cached(
        user_shares.groupBy(*SHARE_COLUMNS)
        .agg(count("*").alias("users"))
        .withColumn("features", feature_vector)
    ) as profiles:
        n_clusters = min(n_segments, profiles.count())
        if n_clusters < 2:
            user_segments = user_shares.withColumns(
                {"segment": lit(0), "distance": lit(0.0)}
            )
            segments = _summarise_segments(profiles.withColumn("segment", lit(0)))
            return log_model_result(
                "segments", user_segments, segments=[row.asDict() for row in segments]
            )
        model, segments = _fit_kmeans(profiles, n_clusters, seed)

    deltas = [
        col(name) - get(lit([row[name] for row in segments]), "segment")
        for name in SHARE_COLUMNS
    ]
    distance = sqrt(sum(delta * delta for delta in deltas))
    assignments = model.transform(user_shares.withColumn("features", feature_vector))
    user_segments = assignments.select(
        "user_id", *SHARE_COLUMNS, "segment", distance.alias("distance")
    )
    return log_model_result(
        "segments", user_segments, segments=[row.asDict() for row in segments]
    )


def _fit_kmeans(
    profiles: DataFrame, n_clusters: int, seed: int
) -> tuple[KMeansModel, list[Row]]:
    """Fit k-means with ``n_clusters`` clusters, retrying with a new seed in the rare case that one is empty."""
    kmeans = KMeans(
        k=n_clusters, weightCol="users", predictionCol="segment", maxIter=100, tol=1e-3
    )
    for attempt in itertools.count():
        model = (
            kmeans.setSeed(seed + attempt)
            .setInitMode("random" if attempt else "k-means||")
            .fit(profiles)
        )
        segments = _summarise_segments(model.transform(profiles))
        if len(segments) == n_clusters:
            return model, segments


def _summarise_segments(assignments: DataFrame) -> list[Row]:
    """Return the size and centroid of each segment, sorted by segment id."""
    means = [
        (F.sum(col(name) * col("users")) / F.sum("users")).alias(name)
        for name in SHARE_COLUMNS
    ]
    return sorted(
        assignments.groupBy("segment")
        .agg(F.sum("users").alias("size"), *means)
        .collect()
    )
