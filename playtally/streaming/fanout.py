"""Streaming jobs that read events once and fan them out to multiple sinks.

Within a batch, scores are written before any events are posted. Events whose score updates are rejected
are not posted, and a failed post does not roll back earlier writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.times import utc_iso_text
from playtally.operators.changelog import as_initial_changes
from playtally.operators.picks import filter_by_serial_ids
from playtally.schemas import ENRICHED, EVENT, LOG_METADATA, select_fields, build_schema
from playtally.scratch import cached
from playtally.sinks.delivery import SENT, Outbox
from playtally.sinks.scoreboard import Scoreboard
from playtally.sinks.tables import KeyedTable, union_by_name
from playtally.sources.decoding import decode_flat, filter_valid_messages
from playtally.sources.envelopes import RECORD_FIELDS, classify_envelopes
from playtally.sources.topics import Topic, with_origin_position
from playtally.streaming.consumer import Consumer
from playtally.streaming.enrichment import (
    enrich_changes_to_log,
    stream_enriched_changes,
)
from playtally.streaming.state import (
    REDELIVERY_PERIOD_SECONDS,
    GlobalDeduplicator,
    Quarantine,
    TtlDeduplicator,
)


def fan_out(
    spark: SparkSession,
    topic: Topic,
    consumer: Consumer,
    scoreboard: Scoreboard,
    outbox: Outbox | None = None,
    quarantine: Quarantine | None = None,
    *,
    redelivery_seconds: int | None = None,
    pass_seconds: bool = False,
    flat_deletes: bool = False,
) -> StreamingQuery:
    """Score and post every valid message from a mixed-envelope topic.

    Invalid messages never fail the query. If ``redelivery_seconds`` is set, events are deduplicated by ID
    within that period. ``pass_seconds`` and ``flat_deletes`` are forwarded to ``classify_envelopes``.
    """
    deduplicator = (
        TtlDeduplicator(spark, consumer, redelivery_seconds)
        if redelivery_seconds
        else None
    )
    fields = RECORD_FIELDS if outbox else select_fields(RECORD_FIELDS, "id", "event_ts")

    def write_to_sinks(events: DataFrame, batch_id: int) -> None:
        scored = scoreboard.add(events, batch_id)
        if outbox:
            outbox.post(scored, batch_id)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        parsed = classify_envelopes(
            with_origin_position(messages),
            fields,
            flat_deletes=flat_deletes,
            pass_seconds=pass_seconds,
        )
        with cached(parsed) as classified:
            if quarantine:
                quarantine.add(classified, batch_id)
            if deduplicator is None:
                write_to_sinks(filter_valid_messages(classified), batch_id)
                return
            with cached(
                deduplicator.unseen(filter_valid_messages(classified), batch_id)
            ) as events:
                deduplicator.remember(events, messages, batch_id)
                write_to_sinks(events, batch_id)

    output_paths = [sink.path for sink in (scoreboard, outbox, quarantine) if sink]
    return consumer.follow(spark, topic, process_batch, output_paths)


def enrich_then_fan_out(
    spark: SparkSession,
    events: Topic,
    catalogue: Topic,
    enriched_topic: Topic,
    consumer: Consumer,
    scoreboard: Scoreboard,
    outbox: Outbox | None = None,
    *,
    redelivery_seconds: int = REDELIVERY_PERIOD_SECONDS,
    pass_seconds: bool = False,
) -> list[StreamingQuery]:
    """Run two chained queries: the first writes ``enriched_topic``, the second deduplicates and fans it out.

    The topic is keyed by event ID, so duplicates stay in order regardless of the second query's batch boundaries.
    Enriched records have no duration, so the posted payloads have null seconds unless ``pass_seconds`` is set.
    """
    return [
        enrich_changes_to_log(
            spark, events, catalogue, enriched_topic, consumer.stage("enrich"), key="id"
        ),
        fan_out(
            spark,
            enriched_topic,
            consumer.stage("fanout"),
            scoreboard,
            outbox,
            redelivery_seconds=redelivery_seconds,
            pass_seconds=pass_seconds,
        ),
    ]


def enriched_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the columnar table of enriched events maintained by ``deliver_to_all_sinks``."""
    return KeyedTable(spark, path, ENRICHED, "id")


def deliver_to_all_sinks(
    spark: SparkSession,
    events: Topic,
    catalogue: Topic,
    consumer: Consumer,
    table: KeyedTable,
    scoreboard: Scoreboard,
    outbox: Outbox | None = None,
) -> StreamingQuery:
    """Enrich CDC events once and write them to a columnar table, the scoreboard and an external receiver.

    All changes, including deletes, are applied to the table. Inserts and updates with a content ID are scored and posted.
    """

    def write_to_sinks(enriched: DataFrame, batch_id: int) -> None:
        with cached(enriched) as changes:
            table.apply(changes, batch_id)
            item_events = changes.filter(
                ~col("deleted") & (col("content_id") != "")
            ).withColumns(
                {
                    "ts_epoch": unix_seconds("event_ts"),
                    "event_ts": utc_iso_text("event_ts"),
                }
            )
            scored = scoreboard.add(item_events, batch_id)
            if outbox:
                outbox.post(scored, batch_id)

    output_paths = [sink.path for sink in (table, scoreboard, outbox) if sink]
    return stream_enriched_changes(
        spark, events, catalogue, consumer, write_to_sinks, output_paths
    )


def delivery_totals(
    table: KeyedTable, scoreboard: Scoreboard, outbox: Outbox
) -> DataFrame:
    """Return per-item totals for each sink of ``deliver_to_all_sinks``. Missing values default to 0."""
    sink_rows = union_by_name(
        table.read().select("content_id", "id", "content_type"),
        scoreboard.totals.read(),
        outbox.read().select("content_id", "outcome"),
    )
    return sink_rows.groupBy("content_id").agg(
        count("id").alias("stored_rows"),
        count("content_type").alias("typed_rows"),
        coalesce(F.sum("total"), lit(0.0)).alias("total"),
        count_if(col("outcome") == SENT).alias("posts"),
    )


class ScoreboardBackfill:
    """Backfills the scoreboard from a historical export, then consumes an overlapping topic of flat events.

    Each event ID is counted only once. The history is written as scoreboard batch 0, so restarts skip it.
    """

    _FIELDS = select_fields(EVENT, "id", "content_id", "event_ts")

    def __init__(
        self, history: DataFrame, consumer: Consumer, scoreboard: Scoreboard
    ) -> None:
        self.spark = history.sparkSession
        self.history = history
        self.consumer = consumer
        self.scoreboard = scoreboard

    def publish_history(self) -> None:
        """Score the historical events unless the scoreboard is already populated."""
        self.consumer.claim(self.spark, [self.scoreboard.path])
        if self.scoreboard.is_empty():
            self._score(as_initial_changes(self.history), 0)

    def run(self, topic: Topic) -> StreamingQuery:
        """Backfill the history if needed, then consume ``topic``."""
        self.publish_history()
        deduplicator = GlobalDeduplicator(
            self.spark, self.consumer, build_schema(LOG_METADATA, self._FIELDS)
        )

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            new_events = deduplicator.admit(
                decode_flat(messages, self._FIELDS).dropna(subset=["id"]), batch_id
            )
            backfilled_ids = filter_by_serial_ids(new_events)(self.history.select("id"))
            self._score(
                new_events.join(backfilled_ids, "id", "left_anti"), batch_id + 1
            )

        return self.consumer.follow(
            self.spark, topic, process_batch, [self.scoreboard.path]
        )

    def _score(self, events: DataFrame, batch_id: int) -> None:
        timestamped_events = events.withColumn(
            "ts_epoch", unix_seconds(coalesce("event_ts", "log_ts"))
        )
        self.scoreboard.add(
            timestamped_events.filter(col("content_id") != ""), batch_id
        )
