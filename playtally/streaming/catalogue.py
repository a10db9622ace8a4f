"""Consume a catalogue topic alongside an event topic.

Each micro-batch reads all available catalogue messages, regardless of the event rate limit, and
stores them as item versions first. Events are then matched to those versions with an as-of join,
so the result does not depend on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from playtally.operators.enrichment import (
    ITEM_VERSION_SCHEMA,
    filter_versions_effective_from,
)
from playtally.operators.picks import Transform, filter_by_values
from playtally.operators.sizes import is_small
from playtally.schemas import LOG_ORDER
from playtally.scratch import cached
from playtally.sources.topics import UNLIMITED, Topic, repartition_for_parsing
from playtally.streaming.consumer import Consumer, BatchProcessor

# Maps a batch ID to the retention cutoff, in epoch microseconds. No event will need a version as of an earlier time.
Horizon = Callable[[int], int]


class LiveCatalogue:
    """The persisted version history of a catalogue topic. ``decode`` converts its messages to item versions.

    Without a ``retention_cutoff`` the full history is retained, so any amount of partition lag is tolerated.
    """

    def __init__(
        self,
        spark: SparkSession,
        consumer: Consumer,
        decode: Transform,
        retention_cutoff: Horizon | None = None,
    ) -> None:
        self._spark = spark
        self._consumer = consumer
        self._decode = decode
        self._horizon = retention_cutoff
        self.versions = consumer.state(
            spark, "item_versions", ITEM_VERSION_SCHEMA, sort_key="content_id"
        )

    def follow(
        self,
        events: Topic,
        catalogue: Topic,
        processor: BatchProcessor,
        output_paths: Iterable[str],
    ) -> StreamingQuery:
        """Store each micro-batch's catalogue versions, then call ``processor`` on its event messages."""

        def subscribe(topic: Topic, role: str) -> DataFrame:
            messages = self._consumer.subscribe(self._spark, topic, role)
            return messages.select(
                *LOG_ORDER,
                "msg_key",
                "msg_value",
                lit(role == "events").alias("is_event"),
            )

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            with cached(repartition_for_parsing(messages)) as batch:
                new_versions = self._decode(batch.filter("NOT is_event"))
                self.versions.write(
                    new_versions,
                    batch_id,
                    lambda versions: self._unexpired(versions, batch_id),
                )
                processor(batch.filter("is_event"), batch_id)

        combined = subscribe(events, "events").union(
            subscribe(replace(catalogue, batch_limit=UNLIMITED), "catalogue")
        )
        return self._consumer.run(combined, process_batch, output_paths)

    def versions_for(self, events: DataFrame) -> DataFrame:
        """Read the stored versions, filtered to the content IDs in ``events`` if the history is large."""
        versions = self.versions.read()
        return (
            versions
            if is_small(versions)
            else filter_by_values(events, "content_id")(versions)
        )

    def _unexpired(self, versions: DataFrame, batch_id: int) -> DataFrame:
        return (
            filter_versions_effective_from(versions, self._horizon(batch_id))
            if self._horizon
            else versions
        )
