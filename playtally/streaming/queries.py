"""Preconfigured queries that run the streaming jobs on the archived topics in a data folder.

Each query consumes its topics to the end, with sinks and checkpoints in a new scratch folder,
and returns the final sink contents. Posts are sent to stub receivers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from playtally.defaults import CATALOGUE_EXPORTED_AT
from playtally.schemas import CONTENT, ENRICHED, ENRICHED_WITH_TEXT_TIME, LOG_POSITION
from playtally.scratch import materialize, new_scratch_folder
from playtally.sinks.delivery import Outbox
from playtally.sinks.files import publish
from playtally.sinks.json_topics import read_appended, read_upserted
from playtally.sinks.scoreboard import Scoreboard
from playtally.sinks.stand_ins import (
    AcceptingReceiver,
    DeviceRejectingReceiver,
    FailingScoreStore,
)
from playtally.sinks.tables import KeyedTable
from playtally.sources.archive import archived_topic
from playtally.sources.tables import read_catalogue, read_events
from playtally.sources.topics import FileTopic
from playtally.streaming import (
    aggregates,
    drills,
    enrichment,
    fanout,
    ingest,
    journeys,
    totals,
    windows,
)
from playtally.streaming.consumer import Consumer
from playtally.streaming.state import Quarantine


def enriched_keyed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich CDC events with the catalogue as of arrival time and return the keyed topic's final state."""
    folder, consumer = _create_workspace(spark)
    sink = FileTopic(f"{folder}/enriched")
    enrichment.enrich_changes_to_keyed_topic(
        spark, *_change_topics(data_dir), sink, consumer
    )
    return read_upserted(spark, sink, ENRICHED)


def enriched_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich CDC inserts and updates, append them to an unkeyed topic and return all its records."""
    folder, consumer = _create_workspace(spark)
    sink = FileTopic(f"{folder}/enriched")
    enrichment.enrich_changes_to_log(spark, *_change_topics(data_dir), sink, consumer)
    return read_appended(spark, sink, ENRICHED)


def enriched_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich flat events with the catalogue as of event time and return the keyed topic's final state."""
    folder, consumer = _create_workspace(spark)
    sink = FileTopic(f"{folder}/enriched")
    enrichment.enrich_by_event_time(spark, *_flat_topics(data_dir), sink, consumer)
    return read_upserted(spark, sink, ENRICHED_WITH_TEXT_TIME)


def enriched_behind_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each flat event until the watermark passes it, then enrich it. Return one row per event id.

    ``held`` flags the last few events, which were still buffered when the topics ended.
    """
    folder, consumer = _create_workspace(spark)
    sink = FileTopic(f"{folder}/enriched")
    job = enrichment.WatermarkedEnrichment(spark, consumer)
    job.run(*_flat_topics(data_dir), sink)
    buffered = job.waiting()
    emitted = read_upserted(spark, sink, ENRICHED_WITH_TEXT_TIME).join(
        buffered, "id", "left_anti"
    )
    return emitted.withColumn("held", lit(False)).unionByName(
        buffered.withColumn("held", lit(True))
    )


def fanned_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every item and post every event in one pass over the mixed topic. Return the published scoreboard."""
    folder, consumer = _create_workspace(spark)
    scoreboard, outbox = _score_and_post_sinks(spark, folder)
    fanout.fan_out(
        spark,
        _mixed_topic(data_dir),
        consumer,
        scoreboard,
        outbox,
        Quarantine(spark, f"{folder}/rejected"),
    )
    return scoreboard.read()


def enriched_fanout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain enrichment and fan-out, deduplicating within 1,200 seconds. Return the published scoreboard."""
    folder, consumer = _create_workspace(spark)
    scoreboard, outbox = _score_and_post_sinks(spark, folder)
    intermediate_topic = FileTopic(f"{folder}/enriched")
    fanout.enrich_then_fan_out(
        spark,
        *_change_topics(data_dir),
        intermediate_topic,
        consumer,
        scoreboard,
        outbox,
    )
    return scoreboard.read()


def delivered_everywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver enriched changes to a table, a scoreboard and a receiver. Return each sink's per-item totals."""
    folder, consumer = _create_workspace(spark)
    table = fanout.enriched_table(spark, f"{folder}/enriched")
    scoreboard, outbox = _score_and_post_sinks(spark, folder)
    fanout.deliver_to_all_sinks(
        spark, *_change_topics(data_dir), consumer, table, scoreboard, outbox
    )
    return fanout.delivery_totals(table, scoreboard, outbox)


def fanout_failure_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fan-out with partial failures in both the store and the receiver. Return scores and posts per item."""
    store = FailingScoreStore(endings=("e", "f"))
    receiver = DeviceRejectingReceiver("tv-os")
    return drills.run_failure_drill(
        spark,
        _mixed_topic(data_dir),
        new_scratch_folder(spark, "stream"),
        store,
        receiver,
    )


def fanout_resume_drill(
    spark: SparkSession, data_dir: str, *, stop_at: datetime = CATALOGUE_EXPORTED_AT
) -> DataFrame:
    """Stop and resume the scoreboard stream, then replay it as a new consumer. Return the scores after each run."""
    return drills.run_resume_drill(
        spark, _mixed_topic(data_dir), new_scratch_folder(spark, "stream"), stop_at
    )


def followed_raw_topic(
    spark: SparkSession, data_dir: str, *, stop_at: datetime = CATALOGUE_EXPORTED_AT
) -> DataFrame:
    """Ingest the flat topic into a searchable text table, stopping once and resuming after new messages arrive."""
    folder, consumer = _create_workspace(spark)
    messages = _flat_event_topic(data_dir).read(spark)
    topic = FileTopic(f"{folder}/topic")
    job = ingest.SearchableTopic(spark, f"{folder}/texts")
    is_before_stop = col("log_ts") < stop_at
    for phase, condition in (
        ("before-stop", is_before_stop),
        ("after-stop", ~is_before_stop),
    ):
        publish(messages.filter(condition), f"{topic.path}/{phase}")
        job.run(topic, consumer)
    return job.read()


def backfilled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the scoreboard from the export, then stream the overlapping topic. Return item scores by source."""
    folder, consumer = _create_workspace(spark)
    scoreboard = Scoreboard(spark, f"{folder}/scores")
    job = fanout.ScoreboardBackfill(read_events(spark, data_dir), consumer, scoreboard)
    job.publish_history()
    history = materialize(
        scoreboard.totals.read().withColumnRenamed("total", "history")
    )
    job.run(_flat_event_topic(data_dir))
    backfilled = coalesce("history", lit(0.0)).cast("long")
    streamed = col("total").cast("long") - backfilled
    scores = scoreboard.totals.read().join(history, "content_id", "left")
    return scores.select(
        "content_id",
        backfilled.alias("backfilled"),
        streamed.alias("streamed"),
        "total",
    )


def landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched flat events exactly once to a columnar store partitioned by event date and return its rows."""
    folder, consumer = _create_workspace(spark)
    job = ingest.ColumnarLanding(spark, f"{folder}/landing")
    job.run(
        _flat_event_topic(data_dir), consumer, lambda: read_catalogue(spark, data_dir)
    )
    return job.store.read()


def merged_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream of keyed upserts and deletes into the exported catalogue and return the final table."""
    folder, consumer = _create_workspace(spark)
    table = KeyedTable(
        spark, f"{folder}/content", CONTENT, "id", base=read_catalogue(spark, data_dir)
    )
    ingest.merge_upserts(
        spark, archived_topic(data_dir, "content_upsert_log"), consumer, table
    )
    return table.read()


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat events routed to the late table for arriving behind their partition's 5-second watermark."""
    folder, consumer = _create_workspace(spark)
    job = ingest.LateEventRouter(spark, f"{folder}/events")
    job.run(_flat_event_topic(data_dir), consumer)
    return job.late.read().select(
        *LOG_POSITION, "id", "event_ts", "watermark_ts", "late_ms"
    )


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mixed topic's quarantined messages, each with its log position and rejection reason."""
    folder, consumer = _create_workspace(spark)
    job = ingest.MessageRouter(spark, f"{folder}/messages")
    job.run(_mixed_topic(data_dir), consumer)
    value_bytes = octet_length("msg_value").alias("value_bytes")
    return job.rejected.read().select(*LOG_POSITION, "log_ts", "reason", value_bytes)


def deduplicated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted messages, deduplicated by id within 1,200 seconds."""
    folder, consumer = _create_workspace(spark)
    job = ingest.RedeliveryFilter(spark, f"{folder}/messages")
    job.run(_mixed_topic(data_dir), consumer)
    return job.kept.read().select(*LOG_POSITION, "log_ts", "id", "content_id")


def running_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's total and last-seen time, using a streaming aggregation in Spark's state store."""
    return _run_and_read(aggregates.RunningScores, spark, _mixed_topic(data_dir))


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mixed topic's accepted and rejected counts and maximum message age per ten minutes of log time."""
    return _run_and_read(aggregates.TopicHealth, spark, _mixed_topic(data_dir))


def net_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net per-item totals from CDC events, applying updates and deletes and ignoring replays."""
    return _run_and_read(
        totals.NetScoreboard, spark, archived_topic(data_dir, "event_cdc_log")
    )


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with at least 1% of all accepted messages, using fixed-size state."""
    return _run_and_read(totals.HeavyHitters, spark, _mixed_topic(data_dir))


def rolling_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by message count per ten-minute window, sliding every minute."""
    return _run_and_read(windows.RollingLeaderboard, spark, _mixed_topic(data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by increase in message count between consecutive ten-minute windows."""
    return _run_and_read(windows.TrendingItems, spark, _mixed_topic(data_dir))


def window_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct user count per ten-minute window, sliding every minute."""
    return _run_and_read(windows.WindowAudience, spark, _flat_event_topic(data_dir))


def minute_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement and late event counts per minute and content type, with 5 seconds of allowed lateness."""
    return _run_and_read(
        windows.MinuteEngagement,
        spark,
        _flat_event_topic(data_dir),
        lambda: read_catalogue(spark, data_dir),
    )


def live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the flat event stream by user, merging sessions when a late event bridges the gap."""
    return _run_and_read(journeys.LiveSessions, spark, _flat_event_topic(data_dir))


def play_finish_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each play in the flat event stream to the finish that follows within an hour, if any."""
    return _run_and_read(journeys.PlayFinishMatches, spark, _flat_event_topic(data_dir))


def _create_workspace(spark: SparkSession) -> tuple[str, Consumer]:
    folder = new_scratch_folder(spark, "stream")
    return folder, Consumer(f"{folder}/progress")


def _run_and_read(
    job_type: type, spark: SparkSession, topic: FileTopic, *inputs: object
) -> DataFrame:
    folder, consumer = _create_workspace(spark)
    job = job_type(spark, f"{folder}/result")
    job.run(topic, consumer, *inputs)
    return job.read()


def _score_and_post_sinks(
    spark: SparkSession, folder: str
) -> tuple[Scoreboard, Outbox]:
    return Scoreboard(spark, f"{folder}/scores"), Outbox(
        spark, f"{folder}/posts", AcceptingReceiver()
    )


def _mixed_topic(data_dir: str) -> FileTopic:
    return archived_topic(data_dir, "event_mixed_log")


def _flat_event_topic(data_dir: str) -> FileTopic:
    return archived_topic(data_dir, "event_json_log")


def _flat_topics(data_dir: str) -> tuple[FileTopic, FileTopic]:
    return _flat_event_topic(data_dir), archived_topic(data_dir, "content_upsert_log")


def _change_topics(data_dir: str) -> tuple[FileTopic, FileTopic]:
    return archived_topic(data_dir, "event_cdc_log"), archived_topic(
        data_dir, "content_cdc_log"
    )
