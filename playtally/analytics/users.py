"""User reports: sessions, profiles, retention and abuse detection. Events with a null user id are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from playtally.functions.json_fields import payload_field
from playtally.functions.metrics import is_event_type, play_ms
from playtally.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_to_multiple,
    utc_date,
    utc_week,
)
from playtally.operators.enrichment import with_current_item
from playtally.operators.joins import lookup_join
from playtally.operators.sequences import (
    SESSION_GAP_SECONDS,
    peak_timestamp,
    sessionize,
    sweep_intervals,
)
from playtally.operators.sizes import repartition_small_input, materialize_if_needed

# Rolling window length in days for each active user metric.
_ACTIVITY_PERIODS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}


def build_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per session with its entry item, entry device, distinct item count and play time."""
    measures = [
        count("*").alias("events"),
        count_distinct("content_id").alias("distinct_items"),
        F.max(when(col("opens_session"), col("content_id"))).alias("entry_content_id"),
        F.max(when(col("opens_session"), col("device"))).alias("entry_device"),
        F.sum("play_ms").alias("play_ms"),
    ]
    activity = events.select(
        "user_id", "event_ts", "id", "content_id", "device", play_ms().alias("play_ms")
    )
    return sessionize(
        activity, ["event_ts", "id"], "event_ts", "event_ts", measures, gap_seconds
    )


def build_user_profiles(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per user with activity, play time, finishes, and most frequent device and content type."""
    enriched = with_current_item(_drop_null_users(events), catalogue).withColumn(
        "day", utc_date("event_ts")
    )
    dimensions = ["day", "device", "content_type"]
    # Aggregate by day, by device and by content type in one pass; each output row has at most one non-null dimension.
    counts = enriched.groupingSets(
        [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
    ).agg(
        count("*").alias("events"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        count_if(is_event_type("finish")).alias("finishes"),
        F.sum(play_ms()).alias("play_ms"),
    )

    def sum_across_days(measure: str) -> Column:
        return F.sum(when(col("day").isNotNull(), col(measure))).alias(measure)

    def get_most_frequent(dimension: str) -> Column:
        sort_key = when(
            col(dimension).isNotNull(),
            struct((-col("events")).alias("rarity"), dimension),
        )
        return F.min(sort_key)[dimension].alias(f"top_{dimension}")

    return counts.groupBy("user_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        count("day").alias("active_days"),
        sum_across_days("events"),
        sum_across_days("finishes"),
        sum_across_days("play_ms"),
        get_most_frequent("device"),
        get_most_frequent("content_type"),
    )


def count_active_users(events: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU and 28-day MAU per date, with new users and stickiness (DAU / MAU).

    Each user is counted once per window, on their last active day in it. This reduces rolling distinct counts
    to sums over a table of active days and gaps to the next activity, whose size is bounded by the date range.
    """
    max_period_days = max(_ACTIVITY_PERIODS.values())
    user_days = (
        _drop_null_users(events)
        .select("user_id", utc_date("event_ts").alias("day"))
        .distinct()
    )
    # Window partitions stay small: one row per active day.
    user_window = Window.partitionBy("user_id").orderBy("day")
    activity_gaps = user_days.select(
        "day",
        least(
            datediff(lead("day").over(user_window), "day"), lit(max_period_days)
        ).alias("pause"),
        lag("day").over(user_window).isNull().alias("is_first"),
    )
    day_offset = explode(sequence(lit(0), col("pause") - 1)).alias("age")
    exploded = (
        activity_gaps.groupBy("day", "pause", "is_first")
        .count()
        .select("*", day_offset)
    )

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    counts = exploded.groupBy(date_add("day", col("age")).alias("event_date")).agg(
        *[
            count_users_if(col("age") < period_days).alias(name)
            for name, period_days in _ACTIVITY_PERIODS.items()
        ],
        count_users_if((col("age") == 0) & col("is_first")).alias("new_users"),
    )
    stickiness = col("daily_users") / col("monthly_users")
    return counts.filter(col("daily_users") > 0).withColumn("stickiness", stickiness)


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute active users and retention by cohort (first active week) and week offset."""
    user_weeks = (
        _drop_null_users(events)
        .select("user_id", utc_week("event_ts").alias("week"))
        .distinct()
    )
    # Partitions stay small in both windows: one row per week.
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active_counts = cohorts.groupBy("cohort_week", week_offset).agg(
        count("*").alias("active_users")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    cohort_counts = active_counts.select(
        "cohort_week", "weeks_later", cohort_size.alias("cohort_users"), "active_users"
    )
    return cohort_counts.withColumn(
        "retention", col("active_users") / col("cohort_users")
    )


def compare_ab_variants(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compare the finish rates of variants A and B per content type using a two-proportion z-test.

    Each user is assigned to the first variant recorded in their event payloads.
    """
    enriched = with_current_item(
        repartition_small_input(_drop_null_users(events), "id").withColumn(
            "ab", payload_field("ab")
        ),
        catalogue,
    )
    assignment = when(col("ab").isin("A", "B"), struct("event_ts", "id", "ab"))
    per_user_type = enriched.groupBy("user_id", "content_type").agg(
        F.min(assignment).alias("assignment"),
        F.max(is_event_type("play")).alias("played"),
        F.max(is_event_type("finish")).alias("finished"),
    )
    # Window partitions stay small: one row per content type.
    with_variant = per_user_type.withColumn(
        "arm", F.min("assignment").over(Window.partitionBy("user_id"))["ab"]
    )
    count_exprs = []
    for variant in "AB":
        count_exprs.append(
            count_if(col("arm") == variant).alias(f"users_{variant.lower()}")
        )
        count_exprs.append(
            count_if((col("arm") == variant) & col("finished")).alias(
                f"finishers_{variant.lower()}"
            )
        )
    variant_counts = (
        with_variant.filter("played")
        .dropna(subset=["arm", "content_type"])
        .groupBy("content_type")
        .agg(*count_exprs)
    )

    users_a = col("users_a")
    users_b = col("users_b")
    rate_diff = try_divide("finishers_b", users_b) - try_divide("finishers_a", users_a)
    pooled_rate = (col("finishers_a") + col("finishers_b")) / (users_a + users_b)
    standard_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), users_a) + try_divide(lit(1), users_b))
    )
    return variant_counts.withColumns(
        {"rate_gap": rate_diff, "z_score": try_divide(rate_diff, standard_error)}
    )


def detect_burst_users(
    events: DataFrame, min_events: int = 20, window_seconds: int = MINUTE
) -> DataFrame:
    """Find users with at least ``min_events`` events in a sliding window of ``window_seconds``, with their peak."""
    event_times = _drop_null_users(events).select(
        "user_id", "id", unix_micros("event_ts").alias("time")
    )
    window_micros = window_seconds * MICROS_PER_SECOND
    # A burst spans at most two tumbling windows, so one holds at least half its events. This prunes most users.
    window_counts = event_times.groupBy(
        "user_id", floor_to_multiple(col("time"), window_micros)
    ).count()
    max_counts = window_counts.groupBy("user_id").agg(F.max("count").alias("busiest"))
    candidates = materialize_if_needed(
        max_counts.filter(col("busiest") * 2 >= min_events).select("user_id")
    )
    # An event belongs to every sliding window that starts in (time - window_micros, time].
    boundaries = sweep_intervals(
        lookup_join(event_times, candidates, ["user_id"], "left_semi"),
        "user_id",
        col("time") - window_micros,
        col("time"),
    )
    peaks = (
        boundaries.filter(~col("is_start"))
        .groupBy("user_id")
        .agg(
            F.max("open_before").alias("peak_events"),
            peak_timestamp(col("open_before")).alias("peak_start"),
            count("*").alias("events"),
        )
    )
    return peaks.filter(col("peak_events") >= min_events)


def _drop_null_users(events: DataFrame) -> DataFrame:
    return events.filter(col("user_id").isNotNull())
