"""Batch readers for the topics archived in a data directory.

Each reader decodes only the requested fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.schemas import CONTENT, EVENT, select_fields
from playtally.sources.decoding import decode_changes, decode_flat
from playtally.sources.topics import FileTopic, Start, repartition_for_parsing


def archived_topic(
    data_dir: str, topic_name: str, start: Start = "earliest"
) -> FileTopic:
    """Return the ``FileTopic`` for a topic archived in a data directory."""
    return FileTopic(f"{data_dir}/{topic_name}.parquet", start)


def read_messages(spark: SparkSession, data_dir: str, topic_name: str) -> DataFrame:
    """Read all raw messages of an archived topic, repartitioned for parsing."""
    return repartition_for_parsing(archived_topic(data_dir, topic_name).read(spark))


def read_item_changes(
    spark: SparkSession, data_dir: str, *fields: str, commits: bool = False
) -> DataFrame:
    """Read the catalogue CDC log, decoding the given fields (all by default)."""
    schema = select_fields(CONTENT, *fields or CONTENT.names)
    return decode_changes(
        read_messages(spark, data_dir, "content_cdc_log"), schema, commits=commits
    )


def read_event_changes(
    spark: SparkSession, data_dir: str, *fields: str, commits: bool = False
) -> DataFrame:
    """Read the event CDC log, decoding the given fields (all by default)."""
    schema = select_fields(EVENT, *fields or EVENT.names)
    return decode_changes(
        read_messages(spark, data_dir, "event_cdc_log"), schema, commits=commits
    )


def read_logged_events(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the well-formed messages of the flat event topic, decoding the given fields (all by default)."""
    return decode_flat(
        read_messages(spark, data_dir, "event_json_log"),
        select_fields(EVENT, *fields or EVENT.names),
    )
