"""Enrich events with their item's type and length, and two engagement metrics.

Batch and streaming jobs share these functions and differ only in which catalogue row an event is joined to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, unix_micros, when

from playtally.functions.metrics import engagement_pct, engagement_seconds
from playtally.functions.times import cut_to_millis, utc_text
from playtally.operators.changelog import last_per_key
from playtally.operators.joins import asof_join, lookup_join
from playtally.schemas import (
    ENRICHED,
    ITEM_ATTRIBUTES,
    LOG_ORDER,
    LOG_METADATA,
    build_schema,
)

# An item version, effective from ``version_ts``. A delete is represented as a version with null attributes.
ITEM_VERSION_SCHEMA = build_schema(
    build_schema(content_id="string", version_ts="timestamp"),
    ITEM_ATTRIBUTES,
    LOG_METADATA,
)


def to_item_versions(changes: DataFrame, effective_ts_col: str) -> DataFrame:
    """Convert catalogue changes to item versions effective from the timestamp in ``effective_ts_col``."""
    return changes.select(
        col("id").alias("content_id"),
        col(effective_ts_col).alias("version_ts"),
        *[
            when(~col("deleted"), col(name)).alias(name)
            for name in ITEM_ATTRIBUTES.names
        ],
        *LOG_ORDER,
    )


def filter_versions_effective_from(versions: DataFrame, epoch_micros: int) -> DataFrame:
    """Keep each item's version in effect at ``epoch_micros`` and all later versions."""
    is_after_cutoff = unix_micros("version_ts") > epoch_micros
    current_versions = last_per_key(
        versions.filter(~is_after_cutoff), ["content_id"], ["version_ts", *LOG_ORDER]
    )
    return versions.filter(is_after_cutoff).unionByName(current_versions)


def with_current_item(
    events: DataFrame, catalogue: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each event to its item's attributes in the current catalogue."""
    items = catalogue.select(col("id").alias("content_id"), *ITEM_ATTRIBUTES.names)
    return lookup_join(events, items, ["content_id"], how)


def with_item_as_of(events: DataFrame, versions: DataFrame, ts_col: str) -> DataFrame:
    """Join each event to its item's attributes as of the timestamp in ``ts_col``."""
    return asof_join(
        events,
        versions,
        ["content_id"],
        fact_time=col(ts_col),
        version_time=col("version_ts"),
        precedence=struct(*LOG_ORDER),
        attributes=ITEM_ATTRIBUTES.names,
    )


def select_enriched_columns(
    joined_events: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the ten enriched columns, for events already joined to items."""
    derived_cols = {
        "event_ts": cut_to_millis("event_ts"),
        "engagement_seconds": engagement_seconds("duration_ms"),
        "engagement_pct": engagement_pct("duration_ms", "length_seconds"),
    }
    return joined_events.withColumns(derived_cols).select(
        *passthrough_cols, *ENRICHED.names
    )


def enrich(
    events: DataFrame, catalogue: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Enrich events from the current catalogue, returning exactly one row per event."""
    return select_enriched_columns(
        with_current_item(events, catalogue), *passthrough_cols
    )


def enrich_at_event_time(
    events: DataFrame, versions: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Enrich events as of event time, returning exactly one row per event with ``event_ts`` as a UTC string."""
    events = events.drop("raw_payload").withColumn(
        "event_ts", cut_to_millis("event_ts")
    )
    enriched = select_enriched_columns(
        with_item_as_of(events, versions, "event_ts"), *passthrough_cols
    )
    return enriched.withColumn("event_ts", utc_text("event_ts"))
