"""Running per-item aggregates: net totals from CDC events and approximate heavy-hitter counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.metrics import is_event_type
from playtally.operators.changelog import last_per_key
from playtally.operators.picks import (
    filter_by_keys,
    filter_by_serial_ids,
    filter_by_values,
)
from playtally.operators.sizes import materialize_if_needed
from playtally.schemas import EVENT, select_fields, build_schema
from playtally.scratch import cached, materialize
from playtally.sinks.tables import (
    BatchTable,
    GroupedTable,
    KeyedTable,
    union_by_name,
    sum_by_key,
)
from playtally.sources.decoding import decode_changes
from playtally.sources.envelopes import decode_item_hits
from playtally.sources.topics import Topic
from playtally.streaming.consumer import Consumer


class NetScoreboard:
    """Maintains per-item totals over the current, non-deleted events of a CDC stream.

    Updates adjust the totals, deletes subtract from them and replays are idempotent. An envelope's ``before``
    image can be missing or incomplete, so the job computes retractions from its own copy of the current events.
    """

    _EVENT = select_fields(
        EVENT, "id", "content_id", "event_type", "event_ts", "duration_ms"
    )
    _SUMS = ("events", "finishes", "duration_ms")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        schema = build_schema(
            content_id="string",
            events="long",
            finishes="long",
            duration_ms="long",
            newest_ts="timestamp",
        )
        self._items = GroupedTable(spark, f"{path}/items", schema, ["content_id"])
        self._events = KeyedTable(spark, f"{path}/live_events", self._EVENT, "id")
        count_schema = build_schema(
            content_id="string", event_ts="timestamp", events="long"
        )
        self._moments = BatchTable(
            spark,
            f"{path}/moments",
            count_schema,
            self._net_per_moment,
            sort_key="content_id",
        )

    def run(self, topic: Topic, consumer: Consumer) -> StreamingQuery:
        """Consume a topic of CDC events."""
        return consumer.follow(self.spark, topic, self._apply, [self.path])

    def read(self) -> DataFrame:
        """Return one row per item that has non-deleted events."""
        return self._items.read().filter(col("events") > 0)

    def _apply(self, messages: DataFrame, batch_id: int) -> None:
        changes = self._events.apply(decode_changes(messages, self._EVENT), batch_id)
        previous = materialize_if_needed(
            self._events.last_changes(batch_id, filter_by_serial_ids(changes))
        )
        latest = last_per_key(changes.unionByName(previous), ["id"])
        deltas = union_by_name(
            self._signed(latest, 1, "added_ts"),
            self._signed(previous, -1, "removed_ts"),
        )
        timestamped_deltas = deltas.withColumn(
            "event_ts", coalesce("added_ts", "removed_ts")
        )
        self._moments.write(self._net_per_moment(timestamped_deltas), batch_id)
        previous_totals = self._items.read(
            batch_id, filter_by_keys(deltas, "content_id")
        )
        totals = (
            union_by_name(deltas, previous_totals)
            .groupBy("content_id")
            .agg(
                *[F.sum(name).alias(name) for name in self._SUMS],
                *[
                    F.max(name).alias(name)
                    for name in ("newest_ts", "added_ts", "removed_ts")
                ],
            )
        )
        self._items.replace(self._with_newest(materialize(totals)), batch_id)

    @staticmethod
    def _net_per_moment(deltas: DataFrame) -> DataFrame:
        return sum_by_key(["content_id", "event_ts"], "events")(deltas).filter(
            col("events") != 0
        )

    @staticmethod
    def _signed(changes: DataFrame, sign: int, ts_alias: str) -> DataFrame:
        return changes.filter(~col("deleted") & col("content_id").isNotNull()).select(
            "content_id",
            lit(sign).cast("long").alias("events"),
            (is_event_type("finish").cast("long") * sign).alias("finishes"),
            (coalesce("duration_ms", lit(0)).cast("long") * sign).alias("duration_ms"),
            col("event_ts").alias(ts_alias),
        )

    def _with_newest(self, totals: DataFrame) -> DataFrame:
        """Update ``newest_ts``. A max cannot be retracted, so recompute it for items whose latest event was removed."""
        is_replaced = coalesce(col("added_ts") >= col("removed_ts"), lit(False))
        needs_recompute = (
            coalesce(col("removed_ts") >= col("newest_ts"), lit(False)) & ~is_replaced
        )
        updated_totals = totals.filter(~needs_recompute).withColumn(
            "newest_ts", greatest("newest_ts", "added_ts")
        )
        stale_totals = totals.filter(needs_recompute).drop("newest_ts")
        if stale_totals.isEmpty():
            return updated_totals
        event_times = self._moments.read(
            pick=filter_by_values(stale_totals, "content_id")
        )
        latest_times = event_times.groupBy("content_id").agg(
            F.max("event_ts").alias("newest_ts")
        )
        return updated_totals.unionByName(
            stale_totals.join(latest_times, "content_id", "left")
        )


class HeavyHitters:
    """Finds the items that account for at least ``share`` of all messages, using fixed-size state.

    The state is a Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). There are no false
    negatives, no item below three quarters of ``share`` is reported, and counts are underestimated by at
    most a quarter of ``share`` of all messages.
    """

    # A sentinel row with a null content_id preserves the message total when no counters remain.
    _SUMMARY = build_schema(
        content_id="string", messages="long", all_messages="long", undercount="long"
    )

    def __init__(self, spark: SparkSession, path: str, share: float = 0.01) -> None:
        self.spark = spark
        self.path = path
        self.share = share
        self.counters = math.ceil(4 / share)
        self.summary = GroupedTable(spark, path, self._SUMMARY, [])

    def run(self, topic: Topic, consumer: Consumer) -> StreamingQuery:
        """Consume a topic of mixed envelopes."""
        return consumer.follow(self.spark, topic, self._merge, [self.path])

    def read(self) -> DataFrame:
        """Return one row per reported item, with its estimated ``messages`` and the exact ``all_messages``."""
        may_qualify = (
            col("messages") + col("undercount") >= col("all_messages") * self.share
        )
        candidates = self.summary.read().filter(
            col("content_id").isNotNull() & may_qualify
        )
        return candidates.select("content_id", "messages", "all_messages")

    def _merge(self, messages: DataFrame, batch_id: int) -> None:
        previous_summary = self.summary.read(before=batch_id)
        previous_total, undercount = previous_summary.select(
            "all_messages", "undercount"
        ).first() or (0, 0)
        hits = decode_item_hits(messages).select(
            "content_id", lit(1).alias("messages"), lit(1).alias("new")
        )
        counters = previous_summary.filter(col("content_id").isNotNull()).select(
            "content_id", "messages"
        )
        grouped = union_by_name(hits, counters).groupBy("content_id")
        with cached(
            grouped.agg(F.sum("messages").alias("messages"), count("new").alias("new"))
        ) as counts:
            (batch_total,) = counts.agg(coalesce(F.sum("new"), lit(0))).first()
            top_counts = (
                counts.orderBy(desc("messages"))
                .select("messages")
                .take(self.counters + 1)
            )
            # Subtracting the (k + 1)th largest count leaves at most k = ``self.counters`` positive counts.
            decrement = (
                top_counts[-1].messages if len(top_counts) > self.counters else 0
            )
            pruned = counts.select(
                "content_id", (col("messages") - decrement).alias("messages")
            ).filter("messages > 0")
            summary = union_by_name(pruned, self.spark.range(1).drop("id")).withColumns(
                {
                    "all_messages": lit(previous_total + batch_total).cast("long"),
                    "undercount": lit(undercount + decrement).cast("long"),
                }
            )
            self.summary.replace(summary.repartition(1), batch_id)
