"""Seed a warehouse with realistic synthetic data for demos and load tests.

Generation is parallel for any row count and deterministic for a given seed on any cluster.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    greatest,
    initcap,
    least,
    lit,
    nullif,
    when,
)

from playtally.analytics.content import count_recently_published
from playtally.functions.draws import RowRandomGenerator
from playtally.functions.json_fields import to_json_object
from playtally.functions.metrics import is_event_type
from playtally.operators.inserts import next_serial_id
from playtally.operators.joins import random_join
from playtally.plans.loading import Warehouse, insert_new_slugs
from playtally.schemas import CONTENT_TYPES, EVENT_TYPES

log = logging.getLogger(__name__)

DEFAULT_ITEM_COUNT = 15
DEFAULT_EVENT_COUNT = 500

# Generator settings: slug prefixes and lengths in seconds by content type, devices,
# the percentage of each event type in live traffic, and timestamp lookback windows.
SLUG_PREFIXES = {"podcast": "pod", "video": "vid", "newsletter": "news"}
LENGTHS = {"podcast": (900, 1200, 1800, 2400), "video": (300, 600, 900)}
DEVICES = ("ios", "android", "web-chrome", "web-safari", "tv-os")
LIVE_TYPE_SHARES = {"play": 50, "pause": 20, "finish": 10, "click": 20}
PUBLISH_LOOKBACK = timedelta(days=30)
EVENT_LOOKBACK = timedelta(days=10)
MIN_PLAY_MS = 250
MAX_PLAY_MS = 300_000


class Traffic(NamedTuple):
    """Column expressions for the event fields that vary by traffic profile."""

    event_type: Column
    event_ts: Column
    play_ms: Column
    finish_ms: Column


def history_traffic(
    draws: RowRandomGenerator, length_ms: Column, now: datetime
) -> Traffic:
    """Build historical traffic: uniformly distributed event types, spread over the lookback window."""
    return Traffic(
        draws.choice("type", EVENT_TYPES),
        draws.moment("time", now, EVENT_LOOKBACK),
        draws.integer("duration", MIN_PLAY_MS, MAX_PLAY_MS - 1),
        length_ms,
    )


def live_traffic(
    draws: RowRandomGenerator, length_ms: Column, now: datetime
) -> Traffic:
    """Build live traffic at ``now``: mostly plays, roughly capped at item length. Finishes always have a duration."""
    nonzero_ms = nullif(length_ms, lit(0))
    max_ms = least(
        greatest(coalesce(nonzero_ms, lit(MAX_PLAY_MS)), lit(2000)), lit(MAX_PLAY_MS)
    )
    return Traffic(
        draws.weighted_choice("type", LIVE_TYPE_SHARES),
        lit(now),
        draws.integer("duration", MIN_PLAY_MS, max_ms),
        coalesce(nonzero_ms, draws.integer("length", 300, 1200) * 1000),
    )


Profile = Callable[[RowRandomGenerator, Column, datetime], Traffic]
PROFILES: dict[str, Profile] = {"history": history_traffic, "live": live_traffic}


def generate_items(
    spark: SparkSession, count: int, seed: int, now: datetime
) -> DataFrame:
    """Generate catalogue rows, numbered from 1 to ``count`` in column ``n``."""
    draws = RowRandomGenerator(seed, col("n"))
    type_col = col("content_type")
    prefix = coalesce(
        *[when(type_col == name, value) for name, value in SLUG_PREFIXES.items()]
    )
    length = coalesce(
        *[
            when(type_col == name, draws.choice("length", values))
            for name, values in LENGTHS.items()
        ]
    )
    base_df = (
        spark.range(1, count + 1)
        .toDF("n")
        .withColumn("content_type", draws.choice("type", CONTENT_TYPES))
    )
    return base_df.select(
        "n",
        draws.uuid("item").alias("id"),
        format_string("%s-%03d-%s", prefix, "n", draws.hex_digits("slug", 6)).alias(
            "slug"
        ),
        format_string("%s #%d", initcap(type_col), "n").alias("title"),
        type_col,
        length.alias("length_seconds"),
        draws.moment("published", now, PUBLISH_LOOKBACK).alias("publish_ts"),
    )


def generate_events(
    catalogue: DataFrame,
    first_id: int,
    count: int,
    seed: int,
    now: datetime,
    profile: Profile = history_traffic,
) -> DataFrame:
    """Generate events with consecutive ids for random catalogue items. An empty catalogue yields no events."""
    draws = RowRandomGenerator(seed, col("id"))
    items = catalogue.select(col("id").alias("content_id"), "length_seconds")
    joined_df = random_join(
        catalogue.sparkSession.range(first_id, first_id + count),
        items,
        "content_id",
        draws,
    )
    traffic = profile(draws, col("length_seconds").cast("long") * 1000, now)
    duration = when(is_event_type("finish"), traffic.finish_ms).when(
        ~is_event_type("click"), traffic.play_ms
    )
    version = concat_ws(
        ".", lit("1"), draws.integer("minor", 0, 9), draws.integer("patch", 0, 9)
    )
    ip = concat_ws(
        ".",
        lit("192.168"),
        draws.integer("subnet", 0, 255),
        draws.integer("host", 1, 254),
    )
    payload = to_json_object(
        version.alias("app_version"),
        ip.alias("ip"),
        draws.choice("arm", "AB").alias("ab"),
    )
    return joined_df.withColumn("event_type", traffic.event_type).select(
        "id",
        "content_id",
        draws.uuid("user").alias("user_id"),
        "event_type",
        traffic.event_ts.alias("event_ts"),
        duration.try_cast("int").alias("duration_ms"),
        draws.choice("device", DEVICES).alias("device"),
        payload.alias("raw_payload"),
    )


def seed_content(
    warehouse: Warehouse, seed: int, now: datetime, count: int = DEFAULT_ITEM_COUNT
) -> DataFrame:
    """Append generated items, skipping existing slugs, and log counts of recently published items by type."""
    items = generate_items(warehouse.spark, count, seed, now)
    inserted_df = insert_new_slugs(warehouse, items, f"seed-{seed}-{count}", order="n")
    recent_counts = count_recently_published(warehouse.catalogue.read(), now)
    log.info(
        "items published in the last minute, by type: %s", dict(recent_counts.collect())
    )
    return inserted_df


def seed_events(
    warehouse: Warehouse,
    seed: int,
    now: datetime,
    count: int = DEFAULT_EVENT_COUNT,
    profile: Profile = history_traffic,
) -> DataFrame:
    """Append generated events starting at the next serial id, log the count and return the inserted rows."""
    first_id = next_serial_id(warehouse.events.settled())
    events = generate_events(
        warehouse.catalogue.settled(), first_id, count, seed, now, profile
    )
    inserted_df = warehouse.events.append(
        events, f"seed-{len(warehouse.events.loads())}"
    )
    log.info("inserted %d events", inserted_df.count())
    return inserted_df
