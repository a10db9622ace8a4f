"""Predefined analytics queries over the tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import content, estimates, graphs, traffic, users
from playtally.defaults import CATALOGUE_EXPORTED_AT, SEED
from playtally.operators.scores import build_leaderboards, aggregate_scores
from playtally.scratch import new_scratch_path
from playtally.sinks.files import publish
from playtally.sources.archive import read_item_changes, read_messages
from playtally.sources.envelopes import decode_item_hits
from playtally.sources.tables import read_catalogue, read_events


def recent_content_by_type(
    spark: SparkSession, data_dir: str, *, as_of: datetime = CATALOGUE_EXPORTED_AT
) -> DataFrame:
    """Count items per content type that were published in the last minute or are scheduled for later."""
    return content.count_recently_published(read_catalogue(spark, data_dir), as_of)


def sampled_items(
    spark: SparkSession, data_dir: str, *, count: int = 10, seed: int = SEED
) -> DataFrame:
    """Return a uniform random sample of catalogue items, deterministic for a given seed."""
    return content.sample_items(read_catalogue(spark, data_dir), count, seed)


def top_items(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Rank the top items in the mixed topic by message count and by recency."""
    return build_leaderboards(
        aggregate_scores(
            decode_item_hits(read_messages(spark, data_dir, "event_mixed_log"))
        ),
        k,
    )


def content_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily per-item summary for dashboards, partitioned by event date."""
    summary = content.compute_daily_engagement(
        read_events(spark, data_dir), read_catalogue(spark, data_dir)
    )
    return publish(summary, new_scratch_path(spark, "daily"), by_date=True)


def top_content_by_type(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Rank the top items by play time for each week and content type."""
    return content.rank_weekly_top_items(
        read_events(spark, data_dir), read_catalogue(spark, data_dir), k
    )


def content_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per item at each stage of the ordered click, play, finish funnel."""
    return content.compute_funnel(read_events(spark, data_dir))


def content_drop_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's audience retention curve in 10% increments of its length."""
    return content.compute_drop_off(
        read_events(spark, data_dir), read_catalogue(spark, data_dir)
    )


def content_launch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by content type and days since first publication."""
    changes = read_item_changes(spark, data_dir, "id", "content_type", "publish_ts")
    return content.compute_launch_curve(read_events(spark, data_dir), changes)


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's peak number of concurrent plays and when it occurred."""
    return content.compute_peak_concurrency(read_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the full event history, with each session's entry item, distinct item count and play time."""
    return users.build_sessions(read_events(spark, data_dir))


def user_engagement_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user: activity, play time, finishes, and most frequent device and content type."""
    return users.build_user_profiles(
        read_events(spark, data_dir), read_catalogue(spark, data_dir)
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU and 28-day MAU, with new users and stickiness."""
    return users.count_active_users(read_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with users assigned to cohorts by their first active week."""
    return users.compute_weekly_retention(read_events(spark, data_dir))


def ab_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare finish rates by content type for the A/B variants recorded in event payloads."""
    return users.compare_ab_variants(
        read_events(spark, data_dir), read_catalogue(spark, data_dir)
    )


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users with bot-like event bursts, which distort the leaderboards."""
    return users.detect_burst_users(read_events(spark, data_dir))


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over day, content type and device, with subtotals and exact distinct user counts."""
    return traffic.cube(read_events(spark, data_dir), read_catalogue(spark, data_dir))


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily app version adoption per device from event payloads."""
    return traffic.compute_version_adoption(read_events(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly volume with the same hour of the previous seven days to detect spikes and outages."""
    return traffic.detect_hourly_anomalies(read_events(spark, data_dir))


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's distinct user count, using bounded memory per item."""
    return estimates.estimate_unique_users(read_events(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling seven-day reach by content type using only stored daily sketches."""
    daily_sketches = estimates.build_daily_audience_sketches(
        read_events(spark, data_dir), read_catalogue(spark, data_dir)
    )
    return estimates.estimate_rolling_reach(
        publish(daily_sketches, new_scratch_path(spark, "audiences"))
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of engagement time by content type and event type."""
    return estimates.estimate_duration_quantiles(
        read_events(spark, data_dir), read_catalogue(spark, data_dir)
    )


def approx_device_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of devices."""
    return estimates.estimate_device_overlap(read_events(spark, data_dir))


def content_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-to-item transition counts and probabilities."""
    return graphs.transitions(read_events(spark, data_dir))


def content_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by PageRank on the item-to-item transition graph."""
    return graphs.compute_item_pagerank(read_events(spark, data_dir))


def co_engaged_content(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """For each item, find the most similar items by audience overlap."""
    return graphs.find_similar_items(read_events(spark, data_dir), k)


def content_audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items connected by high audience overlap."""
    return graphs.find_audience_clusters(read_events(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users by shared IP address to identify possible households and account rings."""
    return graphs.group_users_by_shared_ip(read_events(spark, data_dir))
