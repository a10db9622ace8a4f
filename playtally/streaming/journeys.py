"""Streaming views of user activity over time. Events may arrive out of event-time order.

Events are deduplicated by id, keeping the first delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.metrics import is_event_type, play_ms
from playtally.functions.times import HOUR
from playtally.operators.joins import forward_asof_join
from playtally.operators.picks import filter_by_keys_and_time
from playtally.operators.sequences import SESSION_GAP_SECONDS, sessionize
from playtally.operators.sizes import materialize_if_needed
from playtally.schemas import EVENT, select_fields, build_schema
from playtally.sinks.tables import BatchTable, GroupedTable, sum_by_key
from playtally.sources.decoding import decode_timed_events
from playtally.sources.topics import Topic
from playtally.streaming.consumer import Consumer
from playtally.streaming.state import GlobalDeduplicator


class LiveSessions:
    """Builds user sessions incrementally, merging them when a late event bridges the gap.

    Each batch's events are merged with adjacent stored sessions, without rereading old events.
    Those sessions are retracted by negating their metrics, and the merged sessions are added.
    """

    _FIELDS = select_fields(
        EVENT, "id", "user_id", "event_type", "event_ts", "duration_ms"
    )
    _BOUNDS = ("session_start", "session_end")
    _SUMS = ("events", "play_ms")

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = SESSION_GAP_SECONDS
    ) -> None:
        self.spark = spark
        self.path = path
        self.gap_seconds = gap_seconds
        schema = build_schema(
            user_id="string",
            session_start="timestamp",
            session_end="timestamp",
            events="long",
            play_ms="long",
        )
        self._sessions = BatchTable(
            spark, path, schema, self._netted, sort_key="session_end"
        )

    def run(self, topic: Topic, consumer: Consumer) -> StreamingQuery:
        """Consume a topic of flat events."""
        deduplicator = GlobalDeduplicator(self.spark, consumer, self._FIELDS)

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            self._merge(
                deduplicator.admit(
                    decode_timed_events(messages, self._FIELDS), batch_id
                ),
                batch_id,
            )

        return consumer.follow(self.spark, topic, process_batch, [self.path])

    def read(self) -> DataFrame:
        """Return one row per session."""
        return self._sessions.read()

    def _merge(self, events: DataFrame, batch_id: int) -> None:
        event_sessions = events.select(
            "user_id",
            *[col("event_ts").alias(name) for name in self._BOUNDS],
            lit(1).alias("events"),
            play_ms().alias("play_ms"),
        )
        stored = self._sessions.read(
            batch_id,
            filter_by_keys_and_time(
                events, ["user_id"], *self._BOUNDS, self.gap_seconds
            ),
        )
        stored = materialize_if_needed(stored)
        sums = [F.sum(name).alias(name) for name in self._SUMS]
        merged = sessionize(
            event_sessions.unionByName(stored),
            self._BOUNDS,
            *self._BOUNDS,
            sums,
            self.gap_seconds,
        )
        retractions = stored.withColumns({name: -col(name) for name in self._SUMS})
        self._sessions.write(
            self._netted(merged.drop("session_no").unionByName(retractions)), batch_id
        )

    def _netted(self, sessions: DataFrame) -> DataFrame:
        return sum_by_key(["user_id", *self._BOUNDS], *self._SUMS)(sessions).filter(
            col("events") != 0
        )


class PlayFinishMatches:
    """Matches each play to the earliest subsequent finish for the same user and item within a time limit.

    An unmatched play counts as abandoned until a matching finish arrives.
    """

    _FIELDS = select_fields(
        EVENT, "id", "user_id", "content_id", "event_type", "event_ts"
    )
    _PAIR = ["user_id", "content_id"]

    def __init__(
        self, spark: SparkSession, path: str, within_seconds: int = HOUR
    ) -> None:
        self.spark = spark
        self.path = path
        self.within_seconds = within_seconds
        schema = build_schema(
            play_id="long",
            user_id="string",
            content_id="string",
            play_ts="timestamp",
            finish_id="long",
            wait_ms="long",
        )
        self._matches = GroupedTable(spark, path, schema, ["play_id"])

    def run(self, topic: Topic, consumer: Consumer) -> StreamingQuery:
        """Consume a topic of flat events."""
        deduplicator = GlobalDeduplicator(self.spark, consumer, self._FIELDS)
        event_state = consumer.state(
            self.spark, "plays_and_finishes", self._FIELDS, sort_key="event_ts"
        )

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            events = deduplicator.admit(
                decode_timed_events(messages, self._FIELDS), batch_id
            ).dropna(subset=self._PAIR)
            new_events = event_state.write(
                events.filter(is_event_type("play") | is_event_type("finish")), batch_id
            )

            def get_candidates(event_type: str, near: DataFrame) -> DataFrame:
                state_filter = filter_by_keys_and_time(
                    near, self._PAIR, "event_ts", "event_ts", self.within_seconds
                )
                prior = materialize_if_needed(
                    event_state.read(batch_id, state_filter).filter(
                        is_event_type(event_type)
                    )
                )
                return new_events.filter(is_event_type(event_type)).unionByName(prior)

            # Only a new finish can change the match of an earlier play.
            plays = get_candidates(
                "play", near=new_events.filter(is_event_type("finish"))
            )
            self._matches.replace(
                self._match(plays, get_candidates("finish", near=plays)), batch_id
            )

        return consumer.follow(self.spark, topic, process_batch, [self.path])

    def read(self) -> DataFrame:
        """Return one row per play."""
        return self._matches.read()

    def _match(self, plays: DataFrame, finishes: DataFrame) -> DataFrame:
        joined = forward_asof_join(
            plays.select(
                *self._PAIR,
                col("id").alias("play_id"),
                col("event_ts").alias("play_ts"),
            ),
            finishes.select(
                *self._PAIR,
                col("id").alias("finish_id"),
                col("event_ts").alias("finish_ts"),
            ),
            self._PAIR,
            fact_ts="play_ts",
            later_ts="finish_ts",
            later_id="finish_id",
        )
        wait_ms = unix_millis("finish_ts") - unix_millis("play_ts")
        is_within_limit = wait_ms <= self.within_seconds * 1000
        return joined.withColumns(
            {
                "finish_id": when(is_within_limit, col("finish_id")),
                "wait_ms": when(is_within_limit, wait_ms),
            }
        )
