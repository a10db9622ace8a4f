"""Content reports: publishing activity, engagement and completion."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
    rint,
    struct,
    try_divide,
    unix_micros,
    when,
)

from playtally.functions.draws import RowRandomGenerator
from playtally.functions.metrics import is_event_type, play_ms
from playtally.functions.times import DAY, MICROS_PER_SECOND, utc_date, utc_week
from playtally.operators.changelog import first_per_key
from playtally.operators.enrichment import enrich, with_current_item
from playtally.operators.joins import lookup_join
from playtally.operators.scores import rank_top_k
from playtally.operators.sequences import peak_timestamp, sweep_intervals
from playtally.operators.sizes import materialize_if_needed
from playtally.schemas import LOG_ORDER


def count_recently_published(
    catalogue: DataFrame, as_of: datetime, lookback: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Count items per content type published after ``as_of - lookback``, including scheduled items."""
    recent = catalogue.filter(col("publish_ts") > as_of - lookback)
    counts = recent.groupBy("content_type").agg(F.count("*").alias("inserted_now"))
    return counts.orderBy(asc_nulls_last("content_type"))


def sample_items(catalogue: DataFrame, count: int, seed: int) -> DataFrame:
    """Return a uniform sample of items, deterministic for a given seed. Null lengths default to 0."""
    sampled = catalogue.orderBy(
        RowRandomGenerator(seed, col("id")).bits("sample"), "id"
    ).limit(count)
    return sampled.select(
        "id", "content_type", coalesce("length_seconds", lit(0)).alias("length_seconds")
    )


def compute_daily_engagement(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate event counts by type, distinct users, total seconds and mean completion ratio per day and item."""

    def sum_hundredths(measure: str) -> Column:
        # Sum as integers for deterministic results; floating-point sums depend on row order.
        return F.sum(rint(col(measure) * 100).cast("long"))

    event_type_by_alias = {
        "plays": "play",
        "pauses": "pause",
        "finishes": "finish",
        "clicks": "click",
    }
    return (
        enrich(events, catalogue)
        .groupBy(utc_date("event_ts").alias("event_date"), "content_id", "content_type")
        .agg(
            F.count("*").alias("events"),
            *[
                count_if(is_event_type(event_type)).alias(name)
                for name, event_type in event_type_by_alias.items()
            ],
            count_distinct("user_id").alias("users"),
            (sum_hundredths("engagement_seconds") / 100).alias("total_seconds"),
            try_divide(
                sum_hundredths("engagement_pct"), F.count("engagement_pct") * 100
            ).alias("mean_pct"),
        )
    )


def rank_weekly_top_items(
    events: DataFrame, catalogue: DataFrame, k: int = 10
) -> DataFrame:
    """Rank the top ``k`` items by play time per week and content type, with their share of the group's total."""
    group_keys = ["week_start", "content_type"]
    plays = events.filter((col("event_type") == "play") & (col("duration_ms") > 0))
    weekly_play_time = plays.groupBy(
        utc_week("event_ts").alias("week_start"), "content_id"
    ).agg(F.sum("duration_ms").alias("play_ms"))
    # Each item has one row per week, so this join is not skewed. The struct key makes the totals join null-safe.
    items = catalogue.withColumnRenamed("id", "content_id")
    enriched = weekly_play_time.join(
        items.select("content_id", "content_type"), "content_id"
    ).withColumn("chart", struct(*group_keys))
    totals = enriched.groupBy("chart").agg(F.sum("play_ms").alias("chart_ms"))
    ranked = rank_top_k(enriched, group_keys, "play_ms", k).join(totals, "chart")
    share = col("play_ms") / col("chart_ms")
    return ranked.join(items.select("content_id", "title"), "content_id").select(
        *group_keys, "place", "content_id", "title", "play_ms", share.alias("share")
    )


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count users per item at each funnel stage: click, play, finish. Equal timestamps are treated as in order."""
    item_user_keys = ["content_id", "user_id"]
    event_ts = col("event_ts")
    funnel_events = events.dropna(subset=item_user_keys).filter(
        col("event_type").isin("click", "play", "finish")
    )
    time_bounds = (
        funnel_events.filter(col("event_type") != "play")
        .groupBy(*item_user_keys)
        .agg(
            F.min(when(is_event_type("click"), event_ts)).alias("first_click"),
            F.max(when(is_event_type("finish"), event_ts)).alias("last_finish"),
        )
        .filter(col("first_click").isNotNull())
    )
    # A finish follows the earliest post-click play if and only if one follows at least one post-click play.
    events_with_bounds = lookup_join(
        funnel_events.filter(col("event_type") != "finish"),
        time_bounds,
        item_user_keys,
        "inner",
    )
    is_play_after_click = is_event_type("play") & (event_ts >= col("first_click"))
    stage = (
        when(is_play_after_click & (event_ts <= col("last_finish")), 3)
        .when(is_play_after_click, 2)
        .otherwise(1)
    )
    user_stages = events_with_bounds.groupBy(*item_user_keys).agg(
        F.max(stage).alias("stage")
    )
    stages = {"clicked": 1, "played": 2, "finished": 3}
    counts = user_stages.groupBy("content_id").agg(
        *[
            count_if(col("stage") >= number).alias(name)
            for name, number in stages.items()
        ]
    )
    return counts.withColumn("finish_rate", col("finished") / col("clicked"))


def compute_drop_off(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the share of each item's users whose longest engagement reached each 10% increment of its length."""
    engagement_events = events.filter(
        col("event_type").isin("play", "finish")
        & (col("duration_ms") > 0)
        & col("user_id").isNotNull()
    )
    enriched = with_current_item(
        engagement_events, catalogue.filter(col("length_seconds") > 0), "inner"
    )
    tenths_completed = expr("duration_ms DIV (CAST(length_seconds AS BIGINT) * 100)")
    progress = enriched.groupBy("content_id", "user_id").agg(
        F.max(tenths_completed).alias("tenths")
    )
    curves = progress.groupBy("content_id").agg(
        F.count("*").alias("users"),
        array(*[count_if(col("tenths") >= tenth) for tenth in range(1, 11)]).alias(
            "curve"
        ),
    )
    points = curves.select(
        "content_id", "users", posexplode("curve").alias("index", "reached")
    )
    share = col("reached") / col("users")
    return points.select(
        "content_id",
        (col("index") + 1).alias("tenth"),
        "users",
        "reached",
        share.alias("share"),
    )


def compute_launch_curve(events: DataFrame, item_changes: DataFrame) -> DataFrame:
    """Count events by content type and full days since the item was first published. Earlier events map to day -1."""
    item_versions = item_changes.filter(~col("deleted")).withColumnRenamed(
        "id", "content_id"
    )
    launches = first_per_key(
        item_versions.select("content_id", "content_type", "publish_ts", *LOG_ORDER),
        ["content_id"],
    )
    micros_since_launch = unix_micros("event_ts") - unix_micros("publish_ts")
    age_days = greatest(
        floor(micros_since_launch / (DAY * MICROS_PER_SECOND)), lit(-1)
    ).cast("int")
    counts_by_age = (
        lookup_join(events, materialize_if_needed(launches), ["content_id"], "inner")
        .groupBy("content_type", age_days.alias("age_days"))
        .agg(
            F.count("*").alias("events"),
            count_distinct("content_id").alias("active_items"),
        )
    )
    # Window partitions stay small: one row per day since launch.
    type_window = Window.partitionBy("content_type")
    cumulative_events = F.sum("events").over(type_window.orderBy("age_days"))
    return counts_by_age.withColumn(
        "cumulative_share", cumulative_events / F.sum("events").over(type_window)
    )


def compute_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute each item's peak number of concurrent plays and the timestamp when it was first reached."""
    plays = events.filter(
        (col("event_type") == "play") & (col("duration_ms") > 0)
    ).dropna(subset=["content_id"])
    start_micros = unix_micros("event_ts")
    concurrency = col("open_before") + 1
    return (
        sweep_intervals(
            plays, "content_id", start_micros, start_micros + play_ms() * 1000
        )
        .filter("is_start")
        .groupBy("content_id")
        .agg(
            F.count("*").alias("plays"),
            F.max(concurrency).alias("peak"),
            peak_timestamp(concurrency).alias("peak_ts"),
        )
    )
