"""Streaming reports over event-time windows.

Late messages are never dropped: they update the windows they belong to. Spark's state store emits only
updated rows, but a ranking needs every item in its window. The leaderboards therefore store each batch's
totals per *pane*, a non-overlapping time slice that windows are composed of, and republish only the windows
whose panes changed. Each message is aggregated once, regardless of how many windows contain it.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playtally.functions import sketches
from playtally.functions.times import MINUTE, floor_to_multiple, period_start
from playtally.operators.enrichment import with_current_item
from playtally.operators.picks import Transform, filter_by_ranges, filter_by_keys
from playtally.operators.scores import rank_top_k
from playtally.schemas import EVENT, select_fields, build_schema
from playtally.scratch import cached
from playtally.sinks.tables import BatchTable, GroupedTable, sum_by_key
from playtally.sources.decoding import decode_flat
from playtally.sources.envelopes import decode_item_hits
from playtally.sources.topics import Topic
from playtally.streaming.aggregates import RunningAggregate
from playtally.streaming.consumer import Consumer
from playtally.streaming.state import WATERMARK_DELAY_SECONDS

LEADERBOARD_WINDOW_SECONDS = 600


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` seconds that start at every multiple of ``slide``; the end is exclusive."""

    length: int = LEADERBOARD_WINDOW_SECONDS
    slide: int = MINUTE

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")

    def pane(self, epoch_seconds: Column) -> Column:
        """Return the start of the pane that contains ``epoch_seconds``."""
        return floor_to_multiple(epoch_seconds, math.gcd(self.length, self.slide))

    def starts(self, pane: Column) -> Column:
        """Return the start times of all windows that contain ``pane``."""
        first_start = floor_to_multiple(pane - self.length, self.slide) + self.slide
        return sequence(
            first_start,
            floor_to_multiple(pane, self.slide),
            lit(self.slide).cast("long"),
        )


class _Panes:
    """Per-pane totals, used to recompute the windows affected by a batch."""

    def __init__(
        self,
        spark: SparkSession,
        consumer: Consumer,
        windows: Windows,
        totals_schema: StructType,
        combine: Transform,
    ) -> None:
        self._windows = windows
        self._table = consumer.state(
            spark,
            "panes",
            build_schema(totals_schema, pane="long"),
            combine,
            sort_key="pane",
        )

    def add(self, totals_df: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's totals and return all panes of each affected ``window``, keyed by its epoch start."""
        added_df = self._table.write(totals_df, batch_id)
        pane = col("pane")
        window_length = self._windows.length
        window = explode(self._windows.starts(pane)).alias("window")
        if batch_id == 0:
            return added_df.select("*", window)
        range_filter = filter_by_ranges(
            added_df,
            pane,
            lambda first, last: pane.between(
                first - window_length, last + window_length
            ),
        )
        return (
            self._table.read(pick=range_filter)
            .select("*", window)
            .transform(filter_by_keys(added_df.select(window), "window"))
        )


class _WindowedLeaderboardJob(ABC):
    """Base job that counts valid messages per item and pane, and publishes a leaderboard per window."""

    schema: StructType

    def __init__(
        self, spark: SparkSession, path: str, windows: Windows, k: int
    ) -> None:
        self.spark = spark
        self.path = path
        self.windows = windows
        self.k = k
        self._boards = GroupedTable(spark, path, self.schema, ["window_start"])

    def run(self, topic: Topic, consumer: Consumer) -> StreamingQuery:
        """Consume a topic with mixed envelope formats."""
        keys = ["pane", "content_id"]
        totals_schema = build_schema(content_id="string", messages="long")
        panes = _Panes(
            self.spark,
            consumer,
            self.windows,
            totals_schema,
            sum_by_key(keys, "messages"),
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            hits_df = decode_item_hits(batch_df).withColumn(
                "pane", self.windows.pane(col("ts_epoch"))
            )
            affected_panes_df = panes.add(
                hits_df.groupBy(*keys).agg(count("*").alias("messages")), batch_id
            )
            self._boards.replace(self._rank(affected_panes_df), batch_id)

        return consumer.follow(self.spark, topic, process_batch, [self.path])

    def read(self) -> DataFrame:
        """Return the current leaderboard for every window."""
        return self._boards.read()

    @abstractmethod
    def _rank(self, panes_df: DataFrame) -> DataFrame:
        """Compute the leaderboard for each window in ``panes_df``."""


class RollingLeaderboard(_WindowedLeaderboardJob):
    """The top ``k`` items by message count in every sliding window."""

    schema = build_schema(
        window_start="timestamp",
        window_end="timestamp",
        place="integer",
        content_id="string",
        messages="long",
    )

    def __init__(
        self, spark: SparkSession, path: str, windows: Windows = Windows(), k: int = 10
    ) -> None:
        super().__init__(spark, path, windows, k)

    def _rank(self, panes_df: DataFrame) -> DataFrame:
        counts_df = sum_by_key(["window", "content_id"], "messages")(panes_df)
        return rank_top_k(counts_df, ["window"], "messages", self.k).withColumns(
            {
                "window_start": timestamp_seconds("window"),
                "window_end": timestamp_seconds(col("window") + self.windows.length),
            }
        )


class TrendingItems(_WindowedLeaderboardJob):
    """The top ``k`` items by period-over-period increase in message count."""

    schema = build_schema(
        window_start="timestamp",
        place="integer",
        content_id="string",
        messages="long",
        previous_messages="long",
        gain="long",
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period_seconds: int = LEADERBOARD_WINDOW_SECONDS,
        k: int = 10,
    ) -> None:
        # Each window spans two periods and compares the second with the first.
        super().__init__(spark, path, Windows(2 * period_seconds, period_seconds), k)

    def read(self) -> DataFrame:
        """Return the current leaderboard for every period, limited to items with a positive gain."""
        # Non-positive gains are stored too, so a leaderboard is still overwritten when no positive gain remains.
        return super().read().filter(col("gain") > 0)

    def _rank(self, panes_df: DataFrame) -> DataFrame:
        is_previous = col("pane") == col("window")
        messages = col("messages")
        counts_df = panes_df.groupBy("window", "content_id").agg(
            F.sum(when(is_previous, 0).otherwise(messages)).alias("messages"),
            F.sum(when(is_previous, messages).otherwise(0)).alias("previous_messages"),
        )
        gains_df = counts_df.withColumn("gain", messages - col("previous_messages"))
        start = timestamp_seconds(col("window") + self.windows.slide)
        return rank_top_k(gains_df, ["window"], "gain", self.k).withColumn(
            "window_start", start
        )


class WindowAudience(RunningAggregate):
    """The flat event count and approximate distinct user count in every sliding window."""

    schema = build_schema(window_start="timestamp", messages="long", users="long")
    _KEYS = ("window_start",)

    def __init__(
        self, spark: SparkSession, path: str, windows: Windows = Windows()
    ) -> None:
        super().__init__(spark, path)
        self.windows = windows

    def _aggregate(self, messages_df: DataFrame) -> DataFrame:
        window_starts = self.windows.starts(self.windows.pane(unix_seconds("event_ts")))
        events_df = decode_flat(
            messages_df, select_fields(EVENT, "user_id", "event_ts")
        ).dropna()
        return (
            events_df.select("user_id", explode(window_starts).alias("start"))
            .groupBy(timestamp_seconds("start").alias("window_start"))
            .agg(
                count("*").alias("messages"),
                sketches.estimate_cardinality(sketches.build_sketch("user_id")).alias(
                    "users"
                ),
            )
        )


class MinuteEngagement:
    """Event counts and engagement seconds per minute and content type.

    Each one-minute window closes ``grace_seconds`` after its end, measured in log time. Events logged
    later are excluded from its metrics and counted as ``late_events``.
    """

    _KEYS = ("minute_start", "content_type")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grace_seconds: int = WATERMARK_DELAY_SECONDS,
    ) -> None:
        self.spark = spark
        self.path = path
        self.grace_seconds = grace_seconds
        schema = build_schema(
            minute_start="timestamp",
            content_type="string",
            events="long",
            late_events="long",
            engaged_ms="long",
        )
        self._minutes = BatchTable(
            spark, path, schema, sum_by_key(self._KEYS, *schema.names[2:])
        )

    def run(
        self, topic: Topic, consumer: Consumer, load_catalog: Callable[[], DataFrame]
    ) -> StreamingQuery:
        """Consume a topic, calling ``load_catalog`` for every batch so a long-running job sees new items."""
        event_schema = select_fields(EVENT, "content_id", "event_ts", "duration_ms")
        is_on_time = (
            unix_seconds("log_ts")
            < unix_seconds("minute_start") + MINUTE + self.grace_seconds
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                decode_flat(batch_df, event_schema).dropna(subset=["event_ts"])
            ) as events_df:
                enriched_df = with_current_item(events_df, load_catalog())
                windowed_df = enriched_df.withColumn(
                    "minute_start", period_start("event_ts", MINUTE)
                )
                totals_df = windowed_df.groupBy(*self._KEYS).agg(
                    count_if(is_on_time).alias("events"),
                    count_if(~is_on_time).alias("late_events"),
                    coalesce(F.sum(when(is_on_time, col("duration_ms"))), lit(0)).alias(
                        "engaged_ms"
                    ),
                )
                self._minutes.write(totals_df, batch_id)

        return consumer.follow(self.spark, topic, process_batch, [self.path])

    def read(self) -> DataFrame:
        """Return one row per minute and content type that has messages."""
        engagement_seconds = (col("engaged_ms") / 1000.0).alias("engagement_seconds")
        return self._minutes.read().select(
            *self._KEYS, "events", "late_events", engagement_seconds
        )
