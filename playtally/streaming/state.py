"""Stateful operators shared by the streaming jobs.

Spark's built-in watermark is global and advances only between micro-batches, and its deduplication keeps
an arbitrary duplicate, so their results depend on batch boundaries. These operators evaluate each message
in log order. Each reads its state as of the start of the current batch, which makes replays
deterministic. Messages with the same key must arrive in log order; partitions may lag.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.types import StructType

from playtally.functions.times import MICROS_PER_SECOND
from playtally.operators.changelog import first_per_key
from playtally.operators.joins import lookup_join
from playtally.operators.ordered import max_before, with_running_aggregate
from playtally.operators.picks import Transform, filter_by_serial_ids
from playtally.operators.repeats import drop_redeliveries
from playtally.schemas import LOG_ORDER, LOG_POSITION, REJECTED_MESSAGE, build_schema
from playtally.scratch import cached
from playtally.sinks.tables import BatchLog, sum_by_key
from playtally.streaming.consumer import Consumer

log = logging.getLogger(__name__)

WATERMARK_DELAY_SECONDS = 5
REDELIVERY_PERIOD_SECONDS = 1200

# Maximum number of rejected messages logged individually per batch. The quarantine table stores them all.
_MAX_LOGGED_MESSAGES = 1000


def max_by_key(key: str, column: str) -> Transform:
    """Return a transform that computes the maximum of ``column`` per key."""
    return lambda df: df.groupBy(key).agg(F.max(column).alias(column))


class PartitionWatermarks:
    """Tracks one watermark per topic partition: the maximum event time seen so far, minus a delay."""

    def __init__(
        self,
        spark: SparkSession,
        consumer: Consumer,
        delay_seconds: int = WATERMARK_DELAY_SECONDS,
    ) -> None:
        self._delay = delay_seconds * MICROS_PER_SECOND
        self._per_partition = max_by_key("log_partition", "newest_ts")
        schema = build_schema(log_partition="integer", newest_ts="timestamp")
        self._newest = consumer.state(spark, "watermarks", schema, self._per_partition)

    def mark_late(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Add ``watermark_ts`` as of each event's arrival and a ``late`` flag. Scans ``events`` twice."""
        event_times = events.select("log_partition", col("event_ts").alias("newest_ts"))
        self._newest.write(self._per_partition(event_times), batch_id)
        joined = lookup_join(
            events, self._newest.read(before=batch_id), ["log_partition"]
        )
        with_max = with_running_aggregate(
            joined, ["log_partition"], LOG_ORDER, "_newest", max_before(col("event_ts"))
        )
        watermark = timestamp_micros(
            unix_micros(greatest("_newest", "newest_ts")) - self._delay
        )
        is_late = coalesce(col("event_ts") < watermark, lit(False))
        return with_max.select(
            *events.columns, watermark.alias("watermark_ts"), is_late.alias("late")
        )


class TtlDeduplicator:
    """Tracks emitted event ids and drops their redeliveries until the TTL expires."""

    def __init__(
        self,
        spark: SparkSession,
        consumer: Consumer,
        period_seconds: int = REDELIVERY_PERIOD_SECONDS,
    ) -> None:
        if period_seconds <= 0:
            raise ValueError("the redelivery period must be positive")
        self._period_seconds = period_seconds
        self._per_id = max_by_key("id", "kept_ts")
        schema = build_schema(id="long", kept_ts="timestamp")
        self.remembered = consumer.state(
            spark, "recent_ids", schema, self._per_id, sort_key="id"
        )
        clock_schema = build_schema(
            log_partition="integer", origin_partition="integer", log_ts="timestamp"
        )
        self._clocks = consumer.state(
            spark, "partition_clocks", clock_schema, self._per_partition
        )

    def unseen(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's events without redeliveries. Pass the result to ``remember`` afterwards."""
        seen_ids = self.remembered.read(
            before=batch_id, pick=filter_by_serial_ids(events)
        )
        return drop_redeliveries(events, seen_ids, self._period_seconds)

    def remember(
        self, deduplicated: DataFrame, messages: DataFrame, batch_id: int
    ) -> None:
        """Store the emitted ids and evict expired ones.

        ``messages`` is the whole raw batch. Expiry uses the log time of the slowest partition, even if
        it has no messages in this batch, so none of its redeliveries are missed.
        """
        self._clocks.write(self._per_partition(messages), batch_id)
        ids = deduplicated.filter(col("id").isNotNull()).select(
            "id", col("log_ts").alias("kept_ts")
        )
        unexpired_ids = self._per_id(self._still_running(ids, before=batch_id + 1))
        # Retain all state from earlier batches that a replay of this batch would need.
        self.remembered.write(
            unexpired_ids,
            batch_id,
            retain=lambda state: self._still_running(state, before=batch_id),
        )

    @staticmethod
    def _per_partition(messages: DataFrame) -> DataFrame:
        # A derived topic inherits timestamps from its source topic, whose partitions can also lag.
        return messages.groupBy("log_partition", "origin_partition").agg(
            F.max("log_ts").alias("log_ts")
        )

    def _still_running(self, ids: DataFrame, before: int) -> DataFrame:
        (min_clock,) = (
            self._clocks.read(before).agg(F.min(unix_seconds("log_ts"))).first()
        )
        return (
            ids
            if min_clock is None
            else ids.filter(unix_seconds("kept_ts") >= min_clock - self._period_seconds)
        )


class GlobalDeduplicator:
    """Deduplicates events by id across all batches, with no TTL, and stores the emitted events."""

    def __init__(
        self, spark: SparkSession, consumer: Consumer, schema: StructType
    ) -> None:
        self.events = consumer.state(spark, "first_deliveries", schema, sort_key="id")

    def admit(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the first message, in log order, for each id not seen in an earlier batch."""
        with cached(first_per_key(events, ["id"])) as first_deliveries:
            seen_events = self.events.read(
                before=batch_id, pick=filter_by_serial_ids(first_deliveries)
            )
            return self.events.write(
                first_deliveries.join(seen_events, "id", "left_anti"), batch_id
            )


class Quarantine:
    """Stores rejected messages with their raw bytes, log position and rejection reason."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._messages = BatchLog(spark, path, REJECTED_MESSAGE)

    def add(self, classified: DataFrame, batch_id: int) -> None:
        """Store the classified messages that have a ``reason``, and log their counts and positions."""
        rejected = self._messages.write(
            classified.filter(col("reason").isNotNull()), batch_id
        )
        if log.isEnabledFor(logging.INFO):
            for reason, count in rejected.groupBy("reason").count().collect():
                log.info("set aside %d x %s in %s", count, reason, self.path)
            for row in (
                rejected.select("reason", *LOG_POSITION)
                .orderBy(*LOG_POSITION)
                .take(_MAX_LOGGED_MESSAGES)
            ):
                log.info("%s at partition %d offset %d", *row)

    def read(self) -> DataFrame:
        """Return all quarantined messages."""
        return self._messages.read()


class Counters:
    """Named job counters that persist across restarts and are idempotent under batch replay."""

    def __init__(self, spark: SparkSession, consumer: Consumer) -> None:
        schema = build_schema(counter="string", value="long")
        self._counts = consumer.state(
            spark, "counters", schema, sum_by_key(["counter"], "value")
        )

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Increment the counters from a single-row DataFrame whose column names are the counter names."""
        stored = self._counts.write(
            counts.unpivot([], counts.columns, "counter", "value"), batch_id
        )
        if log.isEnabledFor(logging.INFO):
            log.info("batch %d: %s", batch_id, dict(stored.collect()))

    def totals(self) -> dict[str, int]:
        """Return each counter's total across all batches."""
        return dict(self._counts.read().collect())
