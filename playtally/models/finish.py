"""Predict at first play whether a user will finish an item."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    try_divide,
    unix_micros,
)

from playtally.models.training import (
    ModelResult,
    area_under_roc,
    fit_logistic,
    log_model_result,
)
from playtally.operators.changelog import first_per_key
from playtally.operators.enrichment import with_current_item
from playtally.operators.joins import lookup_join, forward_asof_join
from playtally.operators.sizes import materialize_if_needed
from playtally.schemas import CONTENT_TYPES
from playtally.scratch import materialize

FINISH_WINDOW = timedelta(hours=24)
# Pseudo-count of plays used to smooth finish rates towards 0.5.
_PRIOR_PLAYS = 4


def label_first_plays(events: DataFrame) -> DataFrame:
    """Return each user's first play of each item, labelled with whether they ``finished`` it within 24 hours."""
    keys = ["user_id", "content_id"]
    valid_events = events.dropna(subset=keys)
    plays = valid_events.filter(col("event_type") == "play").select(
        *keys, "event_ts", "id", "duration_ms", "device"
    )
    finishes = valid_events.filter(col("event_type") == "finish").selectExpr(
        *keys, "event_ts finish_ts", "id finish_id"
    )
    first_plays = materialize_if_needed(first_per_key(plays, keys, ["event_ts", "id"]))
    joined = forward_asof_join(
        first_plays,
        finishes,
        keys,
        fact_ts="event_ts",
        later_ts="finish_ts",
        later_id="finish_id",
    )
    in_window = unix_micros("finish_ts") - unix_micros(
        "event_ts"
    ) <= FINISH_WINDOW // timedelta(microseconds=1)
    return joined.withColumn("finished", coalesce(in_window, lit(False))).drop(
        "id", "finish_id", "finish_ts"
    )


def predict_finish_probability(
    events: DataFrame, catalogue: DataFrame, cutoff: datetime
) -> ModelResult:
    """Predict the finish ``probability`` for every first play at or after the cutoff.

    Features cover the play duration, the item's type and length, and historical finish rates by user,
    item and device. Training uses only plays whose finish window closed before the cutoff.
    """
    plays = materialize(label_first_plays(events))
    is_training = col("event_ts") < cutoff - FINISH_WINDOW
    enriched = with_current_item(plays, catalogue)
    features = _play_features()
    for key in ("user_id", "content_id", "device"):
        plays_col = f"{key}_plays"
        finishes_col = f"{key}_finishes"
        history = plays.filter(is_training).groupBy(key)
        counts = history.agg(
            count("*").alias(plays_col), count_if("finished").alias(finishes_col)
        )
        enriched = lookup_join(enriched, counts, [key])
        # Use leave-one-out counts for training rows to avoid target leakage.
        n_plays = coalesce(col(plays_col) - is_training.cast("int"), lit(0))
        n_finishes = coalesce(
            col(finishes_col) - (is_training & col("finished")).cast("int"), lit(0)
        )
        features += [
            log(n_finishes + _PRIOR_PLAYS / 2),
            log(n_plays - n_finishes + _PRIOR_PLAYS / 2),
        ]

    enriched = materialize(enriched)
    probability = fit_logistic(enriched.filter(is_training), features, "finished")
    predictions = enriched.filter(col("event_ts") >= cutoff).select(
        "user_id", "content_id", "finished", probability.alias("probability")
    )
    return log_model_result(
        "finish", predictions, area_under_roc=area_under_roc(predictions, "finished")
    )


def _play_features() -> list[Column]:
    play_seconds = greatest(col("duration_ms") / 1000, lit(0.0))
    item_seconds = greatest("length_seconds", lit(0))
    return [
        log1p(play_seconds),
        log1p(item_seconds),
        item_seconds == 0,
        least(coalesce(try_divide(play_seconds, item_seconds), lit(0.0)), lit(1.0)),
        *[
            col("content_type").eqNullSafe(content_type)
            for content_type in CONTENT_TYPES
        ],
    ]
