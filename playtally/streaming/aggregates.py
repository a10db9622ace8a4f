"""Streaming views, each defined by a single aggregation over a topic."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_seconds, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playtally.operators.scores import aggregate_scores
from playtally.operators.skew import max_rows_per_task
from playtally.schemas import select_fields, build_schema
from playtally.scratch import cached
from playtally.sinks.tables import GroupedTable
from playtally.sources.envelopes import (
    RECORD_FIELDS,
    classify_envelopes,
    decode_item_hits,
)
from playtally.sources.topics import Topic
from playtally.streaming.consumer import Consumer

log = logging.getLogger(__name__)


class RunningAggregate(ABC):
    """An aggregation backed by Spark's state store. It has no watermark, so late data is never dropped.

    Each batch writes its updated rows. These are cumulative values, not deltas, so reads need not sum them.
    """

    schema: StructType
    _KEYS: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._rows = GroupedTable(spark, path, self.schema, self._KEYS)

    def run(self, topic: Topic, consumer: Consumer) -> StreamingQuery:
        """Run the streaming aggregation over ``topic``."""
        totals = self._aggregate(consumer.subscribe(self.spark, topic))
        return consumer.run(totals, self._publish, [self.path], mode="update")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._rows.read()

    @abstractmethod
    def _aggregate(self, messages: DataFrame) -> DataFrame:
        """Aggregate messages into one row per key."""

    def _publish(self, updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            # Force full evaluation so the state store commits, even when the table skips a replayed batch.
            row_count = updates.count()
            self._rows.replace(
                updates.coalesce(1 + row_count // max_rows_per_task(updates)), batch_id
            )
        log.info("batch %d changed %d rows of %s", batch_id, row_count, self.path)


class RunningScores(RunningAggregate):
    """Total and last-seen time per item from a mixed-envelope topic, for use when the scoreboard is the only sink."""

    schema = build_schema(content_id="string", total="double", last_ts="long")
    _KEYS = ("content_id",)

    def _aggregate(self, messages: DataFrame) -> DataFrame:
        return aggregate_scores(decode_item_hits(messages))


class TopicHealth(RunningAggregate):
    """Mixed-envelope message counts by 10-minute log-time window and verdict (accepted or the rejection reason).

    ``max_age_seconds`` is the maximum lag between event time and log time. Windows never close,
    so messages from a stalled partition are counted however late they arrive.
    """

    schema = build_schema(
        window_start="timestamp",
        verdict="string",
        messages="long",
        max_age_seconds="long",
    )
    _KEYS = ("window_start", "verdict")

    def read(self) -> DataFrame:
        """Return the totals for each window and verdict."""

        def validate_cumulative_totals(df: DataFrame) -> DataFrame:
            # Rows without a batch ID would otherwise be silently dropped.
            if not df.filter(col("batch_id").isNull()).isEmpty():
                raise ValueError(
                    f"{self.path} holds totals per batch; fill a new folder under a new consumer name"
                )
            return df

        return self._rows.read(pick=validate_cumulative_totals)

    def _aggregate(self, messages: DataFrame) -> DataFrame:
        classified = classify_envelopes(
            messages, select_fields(RECORD_FIELDS, "event_ts")
        ).select(
            window("log_ts", "10 minutes")["start"].alias("window_start"),
            coalesce("reason", lit("accepted")).alias("verdict"),
            (unix_seconds("log_ts") - col("ts_epoch")).alias("age_seconds"),
        )
        return classified.groupBy(*self._KEYS).agg(
            count("*").alias("messages"), F.max("age_seconds").alias("max_age_seconds")
        )
