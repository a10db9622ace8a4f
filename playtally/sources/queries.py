"""Predefined queries that read and decode the topics in a data directory."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from playtally.defaults import CATALOGUE_EXPORTED_AT
from playtally.schemas import CONTENT, EVENT, LOG_POSITION
from playtally.sources.archive import (
    archived_topic,
    read_event_changes,
    read_logged_events,
    read_messages,
)
from playtally.sources.decoding import decode_upserts, with_version_time
from playtally.sources.envelopes import decode_accepted_messages
from playtally.sources.inspection import (
    as_searchable_text,
    field_census,
    partition_report,
)
from playtally.sources.tables import TABLES, read_named


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows in each table, topic and staging file, as a sanity check of a data delivery."""

    def count_rows(table_name: str) -> DataFrame:
        df = read_named(spark, data_dir, table_name)
        return df.select(
            lit(table_name).alias("table_name"), count("*").alias("row_count")
        )

    return reduce(DataFrame.union, map(count_rows, TABLES))


def topic_scan(
    spark: SparkSession, data_dir: str, *, since: datetime = CATALOGUE_EXPORTED_AT
) -> DataFrame:
    """Summarize each partition of the mixed topic, from the earliest offset and from a given timestamp."""

    def scan_from(start_mode: str, start: datetime | str) -> DataFrame:
        report = partition_report(
            archived_topic(data_dir, "event_mixed_log", start).read(spark)
        )
        return report.select(lit(start_mode).alias("start_mode"), "*")

    return scan_from("earliest", "earliest").unionByName(scan_from("timestamp", since))


def decoded_event_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the event CDC log into typed rows: the before image for deletes, otherwise the after image."""
    return read_event_changes(spark, data_dir).select(
        *LOG_POSITION, "log_ts", "op", *EVENT.names
    )


def decoded_item_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the keyed catalogue topic into typed upserts and deletes. A malformed message is never a delete."""
    changes = decode_upserts(
        read_messages(spark, data_dir, "content_upsert_log"), CONTENT
    )
    op = when(col("deleted"), "delete").otherwise("upsert")
    return with_version_time(changes).select(
        *LOG_POSITION, op.alias("op"), "version_ts", *CONTENT.names
    )


def decoded_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the flat event topic into typed rows, skipping malformed messages and nulling invalid fields."""
    return read_logged_events(spark, data_dir).select(*LOG_POSITION, *EVENT.names)


def normalized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the mixed topic's accepted messages to one schema, with epoch time and engagement seconds."""
    return decode_accepted_messages(
        read_messages(spark, data_dir, "event_mixed_log")
    ).select(
        *LOG_POSITION,
        "shape",
        "id",
        "content_id",
        "user_id",
        "event_type",
        "duration_ms",
        "device",
        "event_ts",
        "ts_epoch",
        "engagement_seconds",
    )


def searchable_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every key and value of the mixed topic as text, including null, non-JSON and non-UTF-8 ones."""
    return as_searchable_text(read_messages(spark, data_dir, "event_mixed_log"))


def topic_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the mixed topic: fields and JSON types per shape, with counts and times seen."""
    return field_census(read_messages(spark, data_dir, "event_mixed_log"))
