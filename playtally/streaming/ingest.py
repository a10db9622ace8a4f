"""Streaming jobs that ingest a topic into tables, with routing, deduplication, enrichment or upserts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.times import utc_date
from playtally.operators.enrichment import enrich
from playtally.schemas import (
    ENRICHED,
    EVENT,
    EVENT_WITHOUT_PAYLOAD,
    LOG_METADATA,
    LOG_POSITION,
    select_fields,
    build_schema,
)
from playtally.scratch import cached
from playtally.sinks.dated import DailyArchive
from playtally.sinks.tables import BatchLog, KeyedTable
from playtally.sources.decoding import (
    classify_flat,
    classify_upserts,
    decode_flat,
    filter_valid_messages,
)
from playtally.sources.envelopes import (
    ACCEPTED_MESSAGE,
    decode_accepted_messages,
    classify_envelopes,
)
from playtally.sources.inspection import as_searchable_text
from playtally.sources.topics import Topic
from playtally.streaming.consumer import Consumer
from playtally.streaming.state import (
    REDELIVERY_PERIOD_SECONDS,
    WATERMARK_DELAY_SECONDS,
    Counters,
    PartitionWatermarks,
    Quarantine,
    TtlDeduplicator,
)

ARCHIVED_EVENT = build_schema(
    select_fields(LOG_METADATA, *LOG_POSITION),
    build_schema(event_date="date"),
    ENRICHED,
)
TIMED_EVENT = build_schema(LOG_METADATA, EVENT, watermark_ts="timestamp")


class SearchableTopic:
    """Appends every message of a raw topic, including malformed ones, to a plain Parquet table as text.

    ``run_no`` identifies the consumer run that appended a row, and ``read_at`` is its ingestion time.
    """

    schema = build_schema(
        select_fields(LOG_METADATA, *LOG_POSITION, "log_ts"),
        run_no="integer",
        read_at="timestamp",
        key_text="string",
        value_text="string",
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._texts = BatchLog(spark, path, self.schema)

    def run(self, topic: Topic, consumer: Consumer) -> StreamingQuery:
        """Consume a topic of any format, resuming from the consumer's checkpoint."""
        audit_columns = {
            "run_no": lit(consumer.begin_run(self.spark)),
            "read_at": current_timestamp(),
        }

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            self._texts.write(
                as_searchable_text(messages, "log_ts").withColumns(audit_columns),
                batch_id,
            )

        return consumer.follow(self.spark, topic, process_batch, [self.path])

    def read(self) -> DataFrame:
        """Return one row per message."""
        return self._texts.read()


class MessageRouter:
    """Routes each message of a mixed topic to the ``accepted`` or ``rejected`` table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.accepted = BatchLog(spark, f"{path}/accepted", ACCEPTED_MESSAGE)
        self.rejected = Quarantine(spark, f"{path}/rejected")

    def run(self, topic: Topic, consumer: Consumer) -> StreamingQuery:
        """Consume a topic of mixed envelopes."""

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            with cached(classify_envelopes(messages)) as classified:
                self.accepted.write(filter_valid_messages(classified), batch_id)
                self.rejected.add(classified, batch_id)

        return consumer.follow(self.spark, topic, process_batch, [self.path])


class LateEventRouter:
    """Routes each event of a flat topic to ``on_time`` or ``late`` based on its partition's watermark."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        delay_seconds: int = WATERMARK_DELAY_SECONDS,
    ) -> None:
        self.spark = spark
        self.path = path
        self.delay_seconds = delay_seconds
        self.on_time = BatchLog(spark, f"{path}/on_time", TIMED_EVENT)
        self.late = BatchLog(
            spark, f"{path}/late", build_schema(TIMED_EVENT, late_ms="long")
        )

    def run(self, topic: Topic, consumer: Consumer) -> StreamingQuery:
        """Consume a topic of flat events."""
        watermarks = PartitionWatermarks(self.spark, consumer, self.delay_seconds)
        late_ms = unix_millis("watermark_ts") - unix_millis("event_ts")

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            with (
                cached(
                    decode_flat(messages, EVENT).dropna(subset=["event_ts"])
                ) as events,
                cached(watermarks.mark_late(events, batch_id)) as flagged,
            ):
                self.on_time.write(flagged.filter(~col("late")), batch_id)
                self.late.write(
                    flagged.filter(col("late")).withColumn("late_ms", late_ms), batch_id
                )

        return consumer.follow(self.spark, topic, process_batch, [self.path])


class RedeliveryFilter:
    """Drops redeliveries from the accepted messages of a mixed topic and writes the rest to ``kept``.

    The ``dropped`` counter reports the number of duplicates removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period_seconds: int = REDELIVERY_PERIOD_SECONDS,
    ) -> None:
        self.spark = spark
        self.path = path
        self.period_seconds = period_seconds
        self.kept = BatchLog(spark, f"{path}/kept", ACCEPTED_MESSAGE)

    def run(self, topic: Topic, consumer: Consumer) -> StreamingQuery:
        """Consume a topic of mixed envelopes."""
        deduplicator = TtlDeduplicator(self.spark, consumer, self.period_seconds)
        counters = Counters(self.spark, consumer)

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            with cached(decode_accepted_messages(messages)) as events:
                deduplicated = self.kept.write(
                    deduplicator.unseen(events, batch_id), batch_id
                )
                deduplicator.remember(deduplicated, messages, batch_id)
                counters.add(
                    deduplicated.agg((events.count() - count("*")).alias("dropped")),
                    batch_id,
                )

        return consumer.follow(self.spark, topic, process_batch, [self.path])


class ColumnarLanding:
    """Enriches the events of a flat topic and writes them to ``store`` exactly once, partitioned by event date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.store = DailyArchive(spark, f"{path}/events", ARCHIVED_EVENT)
        self.rejected = Quarantine(spark, f"{path}/rejected")

    def run(
        self, topic: Topic, consumer: Consumer, load_catalogue: Callable[[], DataFrame]
    ) -> StreamingQuery:
        """Consume flat events, calling ``load_catalogue`` for every batch so a long-running job sees new items."""

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            with cached(
                classify_flat(messages, EVENT_WITHOUT_PAYLOAD, required=["event_ts"])
            ) as classified:
                self.rejected.add(classified, batch_id)
                enriched = enrich(
                    filter_valid_messages(classified), load_catalogue(), *LOG_POSITION
                )
                self.store.append(
                    enriched.withColumn("event_date", utc_date("event_ts")), batch_id
                )

        return consumer.follow(self.spark, topic, process_batch, [self.path])


def merge_upserts(
    spark: SparkSession, topic: Topic, consumer: Consumer, table: KeyedTable
) -> StreamingQuery:
    """Merge changes from a keyed topic into a table. The ``skipped`` counter reports invalid messages."""
    counters = Counters(spark, consumer)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(classify_upserts(messages, table.schema, table.key)) as classified:
            table.apply(filter_valid_messages(classified), batch_id)
            counters.add(classified.agg(count("reason").alias("skipped")), batch_id)

    return consumer.follow(spark, topic, process_batch, [table.path])
