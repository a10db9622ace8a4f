"""Streaming jobs that enrich events against a changing catalogue.

CDC events are joined to the item version as of their log time. Flat events are joined as of their
event time, either immediately or once the watermark passes them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.times import DAY, MICROS_PER_SECOND
from playtally.operators.changelog import last_per_key
from playtally.operators.enrichment import (
    enrich_at_event_time,
    select_enriched_columns,
    with_item_as_of,
)
from playtally.operators.joins import lookup_join
from playtally.operators.picks import Transform, filter_by_serial_ids, filter_by_values
from playtally.operators.sizes import materialize_if_needed
from playtally.schemas import (
    ENRICHED,
    ENRICHED_WITH_TEXT_TIME,
    EVENT_WITHOUT_PAYLOAD,
    LOG_ORDER,
    LOG_METADATA,
    build_schema,
)
from playtally.scratch import cached
from playtally.sinks.json_topics import append_json, upsert_json
from playtally.sinks.tables import BatchLog
from playtally.sources.decoding import decode_changes, decode_timed_events
from playtally.sources.topics import Topic
from playtally.sources.versions import versions_by_arrival, versions_by_publication
from playtally.streaming.catalogue import LiveCatalogue
from playtally.streaming.consumer import Consumer, BatchProcessor
from playtally.streaming.state import (
    WATERMARK_DELAY_SECONDS,
    Counters,
    PartitionWatermarks,
)

# How long the watermarked job retains a version after the watermark passes the version that supersedes it.
VERSION_RETENTION_SECONDS = 7 * DAY

_LOGGED_EVENT = build_schema(LOG_METADATA, EVENT_WITHOUT_PAYLOAD)
_EVENT_OF_ITEM = build_schema(content_id="string", event_ts="timestamp", id="long")


def stream_enriched_changes(
    spark: SparkSession,
    events: Topic,
    catalogue: Topic,
    consumer: Consumer,
    write_batch: BatchProcessor,
    output_paths: Iterable[str],
    select: Transform = lambda changes: changes,
) -> StreamingQuery:
    """Enrich the CDC events returned by ``select`` and pass them to ``write_batch`` as a changelog DataFrame.

    Each change is joined to the item version as of its log time; later catalogue changes never
    update it. A malformed envelope on either topic fails the query.
    """
    live_catalogue = LiveCatalogue(spark, consumer, versions_by_arrival)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(
            select(decode_changes(messages, EVENT_WITHOUT_PAYLOAD).drop("op"))
        ) as changes:
            enriched = with_item_as_of(
                changes, live_catalogue.versions_for(changes), "log_ts"
            )
            write_batch(
                select_enriched_columns(enriched, *LOG_ORDER, "deleted"), batch_id
            )

    return live_catalogue.follow(events, catalogue, process_batch, output_paths)


def enrich_changes_to_keyed_topic(
    spark: SparkSession,
    events: Topic,
    catalogue: Topic,
    sink: Topic,
    consumer: Consumer,
) -> StreamingQuery:
    """Upsert enriched changes to a topic keyed by event ID. Deletes are written as tombstones (null values)."""
    return stream_enriched_changes(
        spark,
        events,
        catalogue,
        consumer,
        lambda changes, batch_id: upsert_json(changes, ENRICHED, sink, batch_id),
        sink.folders,
        select=lambda changes: last_per_key(changes, ["id"]),
    )


def enrich_changes_to_log(
    spark: SparkSession,
    events: Topic,
    catalogue: Topic,
    sink: Topic,
    consumer: Consumer,
    key: str | None = None,
) -> StreamingQuery:
    """Append one enriched message, unkeyed by default, for each insert and update. Deletes are ignored."""
    return stream_enriched_changes(
        spark,
        events,
        catalogue,
        consumer,
        lambda changes, batch_id: append_json(changes, ENRICHED, sink, batch_id, key),
        sink.folders,
        select=lambda changes: changes.filter(~col("deleted")),
    )


def enrich_by_event_time(
    spark: SparkSession,
    events: Topic,
    catalogue: Topic,
    sink: Topic,
    consumer: Consumer,
) -> StreamingQuery:
    """Enrich flat events on arrival with the item version as of their event time, and upsert them by ID.

    Out-of-order events are enriched normally and reported in the ``late_events`` counter.
    A version may be logged long after its effective time. The affected events are then upserted again,
    so the topic's final state does not depend on where the job was stopped.
    """
    live_catalogue = LiveCatalogue(spark, consumer, versions_by_publication)
    watermarks = PartitionWatermarks(spark, consumer)
    counters = Counters(spark, consumer)
    latest_events = consumer.state(
        spark, "latest_events", _LOGGED_EVENT, _latest_per_id, sort_key="id"
    )
    events_by_item = consumer.state(
        spark, "events_by_item", _EVENT_OF_ITEM, sort_key="content_id"
    )

    def get_affected_event_ids(batch_id: int) -> DataFrame:
        changed_items = (
            live_catalogue.versions.read_batch(batch_id)
            .groupBy("content_id")
            .agg(F.min("version_ts").alias("since"))
        )
        previous_events = events_by_item.read(
            before=batch_id, pick=filter_by_values(changed_items, "content_id")
        )
        return (
            lookup_join(previous_events, changed_items, ["content_id"], "inner")
            .filter("event_ts >= since")
            .select("id")
        )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(decode_timed_events(messages, EVENT_WITHOUT_PAYLOAD)) as new_events:
            flagged_events = watermarks.mark_late(
                new_events.select(*LOG_ORDER, "event_ts"), batch_id
            )
            counters.add(
                flagged_events.agg(count_if("late").alias("late_events")), batch_id
            )
            upserts = latest_events.write(_latest_per_id(new_events), batch_id)
        events_by_item.write(upserts.dropna(subset=["content_id"]), batch_id)
        if batch_id:
            event_ids = materialize_if_needed(
                upserts.select("id").union(get_affected_event_ids(batch_id))
            )
            upserts = materialize_if_needed(
                latest_events.read(
                    before=batch_id + 1, pick=filter_by_serial_ids(event_ids)
                )
            )
        _upsert_at_event_time(upserts, live_catalogue, sink, batch_id)

    return live_catalogue.follow(events, catalogue, process_batch, sink.folders)


class WatermarkedEnrichment:
    """Event-time enrichment that buffers events for late catalogue updates and retains only recent versions.

    Events are buffered until the watermark passes them, so a version logged shortly after an event still
    applies. The watermark is derived from events only, because an idle catalogue topic would stall it.
    It is capped at log time, because one fast client clock would otherwise make all other events late.
    A version expires ``retention_seconds`` after the watermark passes its successor. Events older than
    this retention period may no longer have a matching version and could overwrite a correct row, so
    they are written to ``expired`` instead of the sink and counted as ``expired_events``.
    """

    _BEFORE_ALL = -(2**62)

    def __init__(
        self,
        spark: SparkSession,
        consumer: Consumer,
        delay_seconds: int = WATERMARK_DELAY_SECONDS,
        retention_seconds: int = VERSION_RETENTION_SECONDS,
    ) -> None:
        self._delay = delay_seconds * MICROS_PER_SECOND
        self._retention = retention_seconds * MICROS_PER_SECOND
        self._live = LiveCatalogue(
            spark, consumer, versions_by_publication, self._horizon
        )
        self._counters = Counters(spark, consumer)
        self.expired = BatchLog(
            spark, f"{consumer.folder}/expired_events", _LOGGED_EVENT
        )
        self._held = consumer.state(spark, "held_events", _LOGGED_EVENT, _latest_per_id)
        self._watermarks = consumer.state(
            spark,
            "watermark",
            build_schema(micros="long"),
            lambda df: df.agg(F.max("micros").alias("micros")),
        )

    def run(self, events: Topic, catalogue: Topic, sink: Topic) -> StreamingQuery:
        """Consume both topics and upsert enriched events by ID once the watermark passes them."""

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            with cached(
                decode_timed_events(messages, EVENT_WITHOUT_PAYLOAD)
            ) as new_events:
                self._release(new_events, sink, batch_id)

        return self._live.follow(events, catalogue, process_batch, sink.folders)

    def waiting(self) -> DataFrame:
        """Return the buffered events, enriched with the versions received so far."""
        buffered = self._held.read().filter(unix_micros("event_ts") > self._watermark())
        return enrich_at_event_time(buffered, self._live.versions_for(buffered))

    def _release(self, new_events: DataFrame, sink: Topic, batch_id: int) -> None:
        event_micros = unix_micros("event_ts")
        prev_watermark = self._watermark(before=batch_id)
        candidate_watermark = (
            F.max(least(event_micros, unix_micros("log_ts"))) - self._delay
        )
        watermark_df = new_events.agg(
            greatest(candidate_watermark, lit(prev_watermark)).alias("micros")
        )
        (watermark,) = self._watermarks.write(watermark_df, batch_id).first()
        is_expired = event_micros < prev_watermark - self._retention
        counts = count_if(event_micros <= prev_watermark).alias(
            "late_events"
        ), count_if(is_expired).alias("expired_events")
        self._counters.add(new_events.agg(*counts), batch_id)
        self.expired.write(new_events.filter(is_expired), batch_id)

        # An update supersedes the buffered event with the same ID, whether the update is buffered or emitted.
        buffered = self._held.read(before=batch_id).filter(
            event_micros > prev_watermark
        )
        with cached(
            _latest_per_id(new_events.filter(~is_expired).unionByName(buffered))
        ) as latest:
            ready = latest.filter(event_micros <= watermark)
            buffer_updates = latest.filter(event_micros > watermark).unionByName(
                ready.join(buffered, "id", "left_semi")
            )
            self._held.write(
                buffer_updates,
                batch_id,
                retain=lambda df: df.filter(event_micros > prev_watermark),
            )
            _upsert_at_event_time(ready, self._live, sink, batch_id)

    def _horizon(self, batch_id: int) -> int:
        return self._watermark(before=batch_id) - self._retention

    def _watermark(self, before: int | None = None) -> int:
        row = self._watermarks.read(before).first()
        return row.micros if row else self._BEFORE_ALL


def enrich_behind_watermark(
    spark: SparkSession,
    events: Topic,
    catalogue: Topic,
    sink: Topic,
    consumer: Consumer,
) -> StreamingQuery:
    """Run ``WatermarkedEnrichment`` with its default delay and retention."""
    return WatermarkedEnrichment(spark, consumer).run(events, catalogue, sink)


def _latest_per_id(events: DataFrame) -> DataFrame:
    return last_per_key(events, ["id"])


def _upsert_at_event_time(
    events: DataFrame, live_catalogue: LiveCatalogue, sink: Topic, batch_id: int
) -> None:
    enriched = enrich_at_event_time(
        events, live_catalogue.versions_for(events), *LOG_ORDER
    )
    upsert_json(
        enriched.withColumn("deleted", lit(False)),
        ENRICHED_WITH_TEXT_TIME,
        sink,
        batch_id,
    )
