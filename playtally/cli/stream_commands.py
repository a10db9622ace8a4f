"""Streaming commands that consume topics. A topic is a Parquet path or ``kafka://host:port/name``."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from playtally.cli.options import command, option, required_option, start, boolean_flag
from playtally.schemas import CONTENT, EVENT
from playtally.sinks.clients import HttpReceiver, RedisScoreStore
from playtally.sinks.delivery import Outbox
from playtally.sinks.scoreboard import Scoreboard
from playtally.sinks.tables import KeyedTable
from playtally.sources.tables import read_table
from playtally.sources.topics import Topic, open_topic
from playtally.streaming import (
    aggregates,
    enrichment,
    fanout,
    ingest,
    journeys,
    totals,
    windows,
)
from playtally.streaming.consumer import Consumer
from playtally.streaming.state import REDELIVERY_PERIOD_SECONDS, Quarantine

SOURCE_OPTIONS = (
    required_option("--topic", "topic to follow"),
    required_option("--progress", "folder for saved progress and state"),
    option("--consumer", "consumer identity; a new one starts over", default="default"),
    option(
        "--start",
        "where a new identity starts: earliest, latest or a time",
        type=start,
        default="earliest",
    ),
    option(
        "--batch-limit",
        "most files or Kafka messages per batch, or 0 for all that are there",
        type=int,
    ),
    boolean_flag(
        "--continuous", "keep running instead of stopping at the end of the topic"
    ),
)
OUTPUT_OPTION = required_option("--output", "folder for the job's tables")
CATALOGUE_TOPIC_OPTION = required_option(
    "--catalogue-topic", "topic of catalogue changes"
)
CATALOGUE_OPTION = required_option("--catalogue", "Parquet table of catalogue items")
SINK_OPTIONS = (
    OUTPUT_OPTION,
    option("--store", "Redis URL that also serves the scores"),
    option("--receiver", "URL that each event is posted to"),
    option("--connections", "number of tasks that post", type=int),
)
PARTITIONS_OPTION = option(
    "--partitions",
    "partitions of a new file topic, or tasks that write to Kafka",
    type=int,
)
PASS_SECONDS_OPTION = boolean_flag(
    "--pass-seconds", "post a record's own engagement_seconds if it has no duration"
)
WINDOW_OPTIONS = (
    option(
        "--window", "window length in seconds", type=int, default=windows.Windows.length
    ),
    option(
        "--slide",
        "seconds between window starts",
        type=int,
        default=windows.Windows.slide,
    ),
)

_ENRICHMENTS = {
    "keyed": enrichment.enrich_changes_to_keyed_topic,
    "append": enrichment.enrich_changes_to_log,
    "event-time": enrichment.enrich_by_event_time,
    "watermarked": enrichment.enrich_behind_watermark,
}
_VIEWS = {
    "raw-text": ingest.SearchableTopic,
    "quarantine": ingest.MessageRouter,
    "late-events": ingest.LateEventRouter,
    "deduplicated": ingest.RedeliveryFilter,
    "scores": aggregates.RunningScores,
    "health": aggregates.TopicHealth,
    "net-scores": totals.NetScoreboard,
    "heavy-hitters": totals.HeavyHitters,
    "trending": windows.TrendingItems,
    "audience": windows.WindowAudience,
    "sessions": journeys.LiveSessions,
    "play-finish": journeys.PlayFinishMatches,
}


@command(
    option(
        "variant",
        "how events meet the catalogue and how they are written",
        choices=_ENRICHMENTS,
    ),
    *SOURCE_OPTIONS,
    CATALOGUE_TOPIC_OPTION,
    required_option("--sink", "topic to write"),
    PARTITIONS_OPTION,
)
def enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich events from a source topic and write them to a sink topic."""
    job = _ENRICHMENTS[args.variant]
    sink = open_topic(args.sink, partitions=args.partitions)
    job(
        spark,
        _open_source_topic(args),
        open_topic(args.catalogue_topic),
        sink,
        _consumer(args),
    )


@command(
    *SOURCE_OPTIONS,
    *SINK_OPTIONS,
    option(
        "--redelivery-seconds",
        "drop an event id that comes again within this time",
        type=int,
    ),
    PASS_SECONDS_OPTION,
    boolean_flag("--flat-deletes", "also honour a delete mark at the top of a message"),
)
def fan_out(spark: SparkSession, args: Namespace) -> None:
    """Score and post events from a topic with mixed envelope formats."""
    fanout.fan_out(
        spark,
        _open_source_topic(args),
        _consumer(args),
        *_build_sinks(spark, args),
        Quarantine(spark, f"{args.output}/rejected"),
        redelivery_seconds=args.redelivery_seconds,
        pass_seconds=args.pass_seconds,
        flat_deletes=args.flat_deletes,
    )


@command(
    *SOURCE_OPTIONS,
    CATALOGUE_TOPIC_OPTION,
    required_option("--enriched-topic", "topic between the two stages"),
    PARTITIONS_OPTION,
    *SINK_OPTIONS,
    option(
        "--redelivery-seconds",
        "drop repeats within this time",
        type=int,
        default=REDELIVERY_PERIOD_SECONDS,
    ),
    PASS_SECONDS_OPTION,
)
def enrich_and_fan_out(spark: SparkSession, args: Namespace) -> None:
    """Write enriched CDC events to an intermediate topic and fan them out to the sinks."""
    fanout.enrich_then_fan_out(
        spark,
        _open_source_topic(args),
        open_topic(args.catalogue_topic),
        open_topic(args.enriched_topic, partitions=args.partitions),
        _consumer(args),
        *_build_sinks(spark, args),
        redelivery_seconds=args.redelivery_seconds,
        pass_seconds=args.pass_seconds,
    )


@command(*SOURCE_OPTIONS, CATALOGUE_TOPIC_OPTION, *SINK_OPTIONS)
def deliver(spark: SparkSession, args: Namespace) -> None:
    """Enrich CDC events once and deliver them to a columnar table, the scoreboard and an HTTP receiver."""
    table = fanout.enriched_table(spark, f"{args.output}/enriched")
    catalogue_topic = open_topic(args.catalogue_topic)
    fanout.deliver_to_all_sinks(
        spark,
        _open_source_topic(args),
        catalogue_topic,
        _consumer(args),
        table,
        *_build_sinks(spark, args),
    )


@command(
    *SOURCE_OPTIONS,
    required_option("--events", "Parquet table of exported events"),
    *SINK_OPTIONS[:2],
)
def backfill_scores(spark: SparkSession, args: Namespace) -> None:
    """Backfill scores from an export, then continue from a topic of flat events without double counting."""
    history = read_table(spark, args.events, EVENT)
    fanout.ScoreboardBackfill(
        history, _consumer(args), _build_scoreboard(spark, args)
    ).run(_open_source_topic(args))


@command(*SOURCE_OPTIONS, CATALOGUE_OPTION, OUTPUT_OPTION)
def land(spark: SparkSession, args: Namespace) -> None:
    """Enrich flat events and write them exactly once to a columnar store partitioned by event date."""
    job = ingest.ColumnarLanding(spark, args.output)
    job.run(
        _open_source_topic(args),
        _consumer(args),
        lambda: read_table(spark, args.catalogue, CONTENT),
    )


@command(*SOURCE_OPTIONS, CATALOGUE_OPTION, OUTPUT_OPTION)
def merge_catalogue(spark: SparkSession, args: Namespace) -> None:
    """Apply a topic of keyed upserts on top of a catalogue export."""
    table = KeyedTable(
        spark,
        args.output,
        CONTENT,
        "id",
        base=read_table(spark, args.catalogue, CONTENT),
    )
    ingest.merge_upserts(spark, _open_source_topic(args), _consumer(args), table)


@command(*SOURCE_OPTIONS, CATALOGUE_OPTION, OUTPUT_OPTION)
def minutes(spark: SparkSession, args: Namespace) -> None:
    """Aggregate engagement by minute and content type."""
    job = windows.MinuteEngagement(spark, args.output)
    job.run(
        _open_source_topic(args),
        _consumer(args),
        lambda: read_table(spark, args.catalogue, CONTENT),
    )


@command(
    *SOURCE_OPTIONS,
    OUTPUT_OPTION,
    *WINDOW_OPTIONS,
    option("--top", "places per board", type=int, default=10),
)
def leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Maintain a rolling leaderboard from a topic with mixed envelope formats."""
    job = windows.RollingLeaderboard(
        spark, args.output, windows.Windows(args.window, args.slide), args.top
    )
    job.run(_open_source_topic(args), _consumer(args))


@command(option("view", "what to keep", choices=_VIEWS), *SOURCE_OPTIONS, OUTPUT_OPTION)
def maintain(spark: SparkSession, args: Namespace) -> None:
    """Maintain the selected streaming view of a topic."""
    _VIEWS[args.view](spark, args.output).run(_open_source_topic(args), _consumer(args))


def _open_source_topic(args: Namespace) -> Topic:
    return open_topic(args.topic, args.start, args.batch_limit)


def _consumer(args: Namespace) -> Consumer:
    return Consumer(args.progress, args.consumer, args.continuous)


def _build_scoreboard(spark: SparkSession, args: Namespace) -> Scoreboard:
    return Scoreboard(
        spark,
        f"{args.output}/scores",
        RedisScoreStore(args.store) if args.store else None,
    )


def _build_sinks(
    spark: SparkSession, args: Namespace
) -> tuple[Scoreboard, Outbox | None]:
    if not args.receiver:
        return _build_scoreboard(spark, args), None
    outbox = Outbox(
        spark, f"{args.output}/posts", HttpReceiver(args.receiver), args.connections
    )
    return _build_scoreboard(spark, args), outbox


COMMANDS = (
    enrich,
    fan_out,
    enrich_and_fan_out,
    deliver,
    backfill_scores,
    land,
    merge_catalogue,
    minutes,
    leaderboard,
    maintain,
)
