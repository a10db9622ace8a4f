"""Overall traffic reports by day, device, app version and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    lit,
    pmod,
    sequence,
    stddev_samp,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from playtally.functions.json_fields import payload_field
from playtally.functions.metrics import is_event_type, play_ms
from playtally.functions.times import DAY, HOUR, floor_to_multiple, utc_date
from playtally.operators.enrichment import with_current_item


def cube(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build a cube of totals and exact distinct user counts over date, content type and device.

    ``rolled_up`` is the grouping id (date = 4, content type = 2, device = 1); it distinguishes subtotals from nulls.
    """
    dimensions = ["event_date", "content_type", "device"]
    enriched = with_current_item(events, catalogue).withColumn(
        "event_date", utc_date("event_ts")
    )
    # The cube expands its input eightfold, so pre-aggregate to one row per user and dimension combination.
    per_user = enriched.groupBy(*dimensions, "user_id").agg(
        count("*").alias("events"),
        count_if(is_event_type("finish")).alias("finishes"),
        F.sum(play_ms()).alias("play_ms"),
    )
    aggregated = per_user.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("events").alias("events"),
        count_distinct("user_id").alias("users"),
        F.sum("finishes").alias("finishes"),
        F.sum("play_ms").alias("play_ms"),
    )
    return aggregated.select(
        "rolled_up", *dimensions, "events", "users", "finishes", "play_ms"
    )


def compute_version_adoption(events: DataFrame) -> DataFrame:
    """Compute each app version's event count, distinct users and share of events per date and device."""
    # Use a struct join key so that rows with a null device still match.
    keyed_events = events.withColumn(
        "platform", struct(utc_date("event_ts").alias("event_date"), "device")
    )
    version_counts = keyed_events.groupBy(
        "platform", payload_field("app_version").alias("app_version")
    ).agg(count("*").alias("events"), count_distinct("user_id").alias("users"))
    totals = keyed_events.groupBy("platform").agg(count("*").alias("all_events"))
    share = col("events") / col("all_events")
    return version_counts.join(totals, "platform").select(
        "platform.*", "app_version", "events", "users", share.alias("share")
    )


def detect_hourly_anomalies(events: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the z-score of each hour's event count against the same hour of the previous ``baseline_days`` days.

    The z-score is null if the baseline has zero variance or includes a day with no events.
    """
    hourly_counts = events.groupBy(
        floor_to_multiple(unix_seconds("event_ts"), HOUR).alias("hour")
    ).count()
    # The data is now at hourly grain. Explode each row to all 24 hours of its day to zero-fill missing hours.
    day_start = floor_to_multiple(col("hour"), DAY)
    day_hours = explode(
        sequence(day_start, day_start + DAY - HOUR, lit(HOUR).cast("long"))
    ).alias("start")
    count_or_zero = when(col("start") == col("hour"), col("count")).otherwise(0)
    filled_counts = (
        hourly_counts.select("*", day_hours)
        .groupBy("start")
        .agg(F.sum(count_or_zero).alias("events"))
    )

    hour_of_day_window = Window.partitionBy(pmod("start", lit(DAY))).orderBy("start")
    baseline_window = hour_of_day_window.rangeBetween(-baseline_days * DAY, -DAY)
    mean = coalesce(F.sum("events").over(baseline_window), lit(0)) / baseline_days
    has_full_baseline = count("*").over(baseline_window) == baseline_days
    z_score = when(
        has_full_baseline,
        try_divide(col("events") - mean, stddev_samp("events").over(baseline_window)),
    )
    return filled_counts.select(
        timestamp_seconds("start").alias("hour_start"),
        "events",
        mean.alias("baseline_mean"),
        z_score.alias("z_score"),
    )
