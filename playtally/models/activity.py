"""User churn prediction and item event forecasting for the next week.

Both models train on a feature snapshot taken one week before the cutoff, labelled with the following
week's activity. The fitted model is then applied to the snapshot at the cutoff.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    sqrt,
    unix_micros,
    when,
)

from playtally.functions.times import DAY, MICROS_PER_SECOND
from playtally.models.training import (
    WEEK,
    ModelResult,
    area_under_roc,
    fit_linear,
    fit_logistic,
    log_model_result,
)
from playtally.scratch import materialize


def predict_churn_risk(events: DataFrame, cutoff: datetime) -> ModelResult:
    """For each user seen before the cutoff, predict the ``probability`` of no events in the following week."""
    snapshots = _build_weekly_features(events, "user_id", cutoff).withColumn(
        "churned", col("next_week") == 0
    )
    features = [
        log1p("days_silent"),
        log1p("days_active"),
        log1p("days_active_last_week"),
        log1p("last_week"),
        log1p("week_before"),
        col("days_known") < WEEK.days,
    ]
    probability = fit_logistic(snapshots.filter("is_training"), features, "churned")
    predictions = snapshots.filter(~col("is_training")).select(
        "user_id", "churned", probability.alias("probability")
    )
    return log_model_result(
        "churn", predictions, area_under_roc=area_under_roc(predictions, "churned")
    )


def forecast_events(events: DataFrame, cutoff: datetime) -> ModelResult:
    """For each item seen before the cutoff, return a ``forecast`` of its event count in the following week.

    The model is fitted on square-root counts. This stabilises variance across low- and high-traffic items and
    approximately targets the median, which minimises absolute error.
    """
    snapshots = _build_weekly_features(events, "content_id", cutoff)
    is_new = (col("days_known") < WEEK.days).cast("double")
    features = [
        sqrt("last_week"),
        sqrt("week_before"),
        sqrt("last_two_days"),
        sqrt("last_week") * is_new,
        col("days_active"),
    ]
    sqrt_forecast = fit_linear(
        snapshots.filter("is_training"),
        features,
        sqrt("next_week"),
        "gaussian",
        sqrt("last_week"),
    )
    predictions = snapshots.filter(~col("is_training")).select(
        "content_id",
        "last_week",
        col("next_week").alias("actual"),
        F.pow(greatest(sqrt_forecast, lit(0.0)), 2).alias("forecast"),
    )
    errors = predictions.agg(
        *[
            avg(F.abs(col(pred_col) - col("actual")))
            for pred_col in ("forecast", "last_week")
        ]
    ).first()
    return log_model_result(
        "forecast",
        predictions,
        mean_absolute_error=errors[0],
        last_week_error=errors[1],
    )


def _build_weekly_features(events: DataFrame, key: str, cutoff: datetime) -> DataFrame:
    """Build activity features and the ``next_week`` label per key, as of the cutoff and one week earlier."""
    micros_since_cutoff = unix_micros("event_ts") - unix_micros(lit(cutoff))
    daily_counts = (
        events.filter(col(key).isNotNull() & (col("event_ts") < cutoff + WEEK))
        .groupBy(
            key, floor(micros_since_cutoff / (DAY * MICROS_PER_SECOND)).alias("day")
        )
        .count()
    )
    # Age in whole days at snapshot time: 0 is the last completed day, and future days are negative.
    age = -1 - col("day") - when(col("is_training"), WEEK.days).otherwise(0)
    counts_by_age = daily_counts.withColumn(
        "is_training", explode(lit([True, False]))
    ).withColumn("age", age)

    def in_window(min_age: int, days: int) -> Column:
        return col("age").between(min_age, min_age + days - 1)

    def count_events(min_age: int, days: int) -> Column:
        return F.sum(when(in_window(min_age, days), col("count")).otherwise(0))

    past_age = when(col("age") >= 0, col("age"))
    snapshots = counts_by_age.groupBy(key, "is_training").agg(
        count_events(-WEEK.days, WEEK.days).alias("next_week"),
        count_events(0, 2).alias("last_two_days"),
        count_events(0, WEEK.days).alias("last_week"),
        count_events(WEEK.days, WEEK.days).alias("week_before"),
        count_if(in_window(0, WEEK.days)).alias("days_active_last_week"),
        count_if(in_window(0, 2 * WEEK.days)).alias("days_active"),
        F.min(past_age).alias("days_silent"),
        F.max(past_age).alias("days_known"),
    )
    return materialize(snapshots.filter(col("days_silent").isNotNull()))
