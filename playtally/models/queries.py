"""Predefined queries that run the models on a data directory. Each logs its metrics and returns its predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.defaults import SEED, TRAINING_CUTOFF
from playtally.models.activity import predict_churn_risk, forecast_events
from playtally.models.finish import predict_finish_probability
from playtally.models.recommend import recommend_items
from playtally.models.segments import segment_by_behaviour
from playtally.sources.tables import read_catalogue, read_events


def recommend_content(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unseen items per user using item-to-item collaborative filtering."""
    return recommend_items(read_events(spark, data_dir), cutoff).rows


def predict_finish(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a user finishes an item within 24 hours of first playing it."""
    return predict_finish_probability(
        read_events(spark, data_dir), read_catalogue(spark, data_dir), cutoff
    ).rows


def predict_user_churn(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each user's probability of being inactive for the next seven days."""
    return predict_churn_risk(read_events(spark, data_dir), cutoff).rows


def forecast_content_events(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each item's event count for the next week, alongside the previous week's count and the actual count."""
    return forecast_events(read_events(spark, data_dir), cutoff).rows


def segment_users(spark: SparkSession, data_dir: str, *, seed: int = SEED) -> DataFrame:
    """Cluster users into four behavioural segments by their shares of click, play, pause and finish events."""
    return segment_by_behaviour(read_events(spark, data_dir), seed).rows
