"""Approximate distinct users and quantiles from mergeable sketches. Only sketches are shuffled, never user ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_union,
    when,
)

from playtally.functions import sketches
from playtally.functions.times import utc_date
from playtally.operators.enrichment import with_current_item
from playtally.operators.ordered import number_rows

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# The error bound must hold for every device pair, so these sketches are four times the default size.
_DEVICE_LG_K = sketches.DEFAULT_LG_K + 2


def estimate_unique_users(events: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct user count for each item."""
    return (
        events.filter(col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(
            count("*").alias("events"),
            sketches.estimate_cardinality(sketches.build_sketch("user_id")).alias(
                "users"
            ),
        )
    )


def build_daily_audience_sketches(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build one bounded-size ``audience`` sketch per date and content type, intended for storage."""
    enriched = with_current_item(events.filter(col("user_id").isNotNull()), catalogue)
    return enriched.groupBy(
        utc_date("event_ts").alias("event_date"), "content_type"
    ).agg(sketches.build_sketch("user_id").alias("audience"))


def estimate_rolling_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct users per date and content type."""
    exploded = daily_sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
    daily_users = when(col("age") == 0, sketches.estimate_cardinality("audience"))
    reach = exploded.groupBy(
        date_add("event_date", col("age")).alias("event_date"), "content_type"
    ).agg(
        F.max(daily_users).alias("daily_users"),
        sketches.estimate_cardinality(sketches.merge_sketches("audience")).alias(
            "weekly_users"
        ),
    )
    return reach.filter(col("daily_users").isNotNull())


def estimate_duration_quantiles(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 durations per content type and event type."""
    percentiles = (50, 90, 99)
    enriched = with_current_item(
        events.filter(col("duration_ms").isNotNull()), catalogue
    )
    quantiles = percentile_approx(
        "duration_ms",
        [percentile / 100 for percentile in percentiles],
        _PERCENTILE_ACCURACY,
    )
    return enriched.groupBy("content_type", "event_type").agg(
        count("*").alias("events"),
        *[
            quantiles[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ],
    )


def estimate_device_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of devices.

    The output requires all pairs. They are generated from one sketch per device rather than from raw events.
    """
    device_sketches = (
        events.dropna(subset=["device", "user_id"])
        .groupBy("device")
        .agg(sketches.build_sketch("user_id", _DEVICE_LG_K).alias("audience"))
    )
    devices, device_count = number_rows(device_sketches, ["device"], "number")
    left = devices.toDF("device_a", "a", "own")
    right = devices.toDF("device_b", "b", "number")
    right_index = explode(sequence(col("own") + 1, lit(device_count - 1).cast("long")))
    pairs = (
        left.filter(col("own") < device_count - 1)
        .withColumn("number", right_index)
        .join(right, "number")
    )
    union_size = sketches.estimate_cardinality(theta_union("a", "b", _DEVICE_LG_K))
    intersection_size = least(
        sketches.estimate_cardinality(theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "device_a",
        "device_b",
        union_size.alias("either_users"),
        intersection_size.alias("shared_users"),
    )
