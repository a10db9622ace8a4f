"""Built-in batch queries that run the sinks on a data directory, for backfills and dry runs.

Each writes to a new scratch directory and returns the sink's resulting contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.times import utc_date
from playtally.operators.changelog import as_initial_changes
from playtally.operators.enrichment import enrich
from playtally.schemas import ENRICHED, LOG_POSITION
from playtally.scratch import new_scratch_path
from playtally.sinks.delivery import Outbox, build_outbound_bodies
from playtally.sinks.files import publish
from playtally.sinks.json_topics import (
    append_json,
    read_appended,
    read_upserted,
    upsert_json,
)
from playtally.sinks.stand_ins import UnreliableReceiver
from playtally.sources.archive import read_messages
from playtally.sources.envelopes import decode_accepted_messages
from playtally.sources.tables import read_catalogue, read_events
from playtally.sources.topics import FileTopic


def backfilled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an unkeyed JSON topic from the enriched export and read its records back."""
    topic = FileTopic(new_scratch_path(spark, "enriched"))
    append_json(
        as_initial_changes(_enriched(spark, data_dir)), ENRICHED, topic, batch_id=0
    )
    return read_appended(spark, topic, ENRICHED)


def backfilled_keyed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a JSON topic keyed by event id from the enriched export and read its current state."""
    topic = FileTopic(new_scratch_path(spark, "enriched"))
    upsert_json(
        as_initial_changes(_enriched(spark, data_dir)), ENRICHED, topic, batch_id=0
    )
    return read_upserted(spark, topic, ENRICHED)


def backfilled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched export as Parquet partitioned by event date and read it back."""
    events = _enriched(spark, data_dir).withColumn("event_date", utc_date("event_ts"))
    return publish(events, new_scratch_path(spark, "days"), by_date=True)


def outbound_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact JSON request body for each accepted message without posting it."""
    return build_outbound_bodies(_accepted(spark, data_dir)).select(
        *LOG_POSITION, "body"
    )


def posted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post every accepted message to an unreliable stub receiver and return each payload with its outcome."""
    outbox = Outbox(spark, new_scratch_path(spark, "posts"), UnreliableReceiver())
    outbox.post(_accepted(spark, data_dir), batch_id=0)
    return outbox.read().drop("error")


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(read_events(spark, data_dir), read_catalogue(spark, data_dir))


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_accepted_messages(read_messages(spark, data_dir, "event_mixed_log"))
