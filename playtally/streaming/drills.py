"""Drills that run the fan-out on real traffic to measure the impact of sink failures and verify recovery.

Each drill runs the production stream with all of its tables and checkpoints under ``base_dir``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from playtally.sinks.clients import Receiver, ScoreStore
from playtally.sinks.delivery import FAILED, Outbox
from playtally.sinks.files import publish
from playtally.sinks.scoreboard import Scoreboard
from playtally.sinks.tables import union_by_name
from playtally.sources.topics import FileTopic, Topic
from playtally.streaming.consumer import Consumer
from playtally.streaming.fanout import fan_out


def run_failure_drill(
    spark: SparkSession,
    topic: Topic,
    base_dir: str,
    store: ScoreStore,
    receiver: Receiver,
) -> DataFrame:
    """Fan out a topic to sinks that may fail, and return each item's message count, stored total and post counts."""
    scoreboard = Scoreboard(spark, f"{base_dir}/scores", store)
    outbox = Outbox(spark, f"{base_dir}/posts", receiver)
    fan_out(spark, topic, Consumer(f"{base_dir}/progress"), scoreboard, outbox)
    sink_rows = union_by_name(
        scoreboard.totals.read(),
        scoreboard.refusals.read(),
        outbox.read().select("content_id", "outcome"),
    )
    return sink_rows.groupBy("content_id").agg(
        F.sum(coalesce("messages", col("total").cast("long"))).alias("messages"),
        F.sum("total").alias("total"),
        count("outcome").alias("posts_tried"),
        count_if(col("outcome") == FAILED).alias("posts_failed"),
    )


def run_resume_drill(
    spark: SparkSession, archive: Topic, base_dir: str, stop_at: datetime
) -> DataFrame:
    """Return the scoreboard after each of three runs. ``consumed`` counts only the messages read by that run.

    ``stopped`` processes messages logged before ``stop_at``. After the rest are published, ``resumed``
    continues from the same checkpoint and ``replayed`` starts over as a new consumer. Their scores must match.
    """
    messages = archive.read(spark)
    topic = FileTopic(f"{base_dir}/topic")

    def run_consumer(run_name: str, consumer_name: str) -> DataFrame:
        scoreboard = Scoreboard(spark, f"{base_dir}/scores-{consumer_name}")
        previous_totals = scoreboard.totals.read().withColumnRenamed("total", "earlier")
        fan_out(
            spark, topic, Consumer(f"{base_dir}/progress", consumer_name), scoreboard
        )
        consumed = (
            (col("total") - coalesce("earlier", lit(0.0)))
            .cast("long")
            .alias("consumed")
        )
        scores = scoreboard.read().join(previous_totals, "content_id", "left")
        return scores.select(
            lit(run_name).alias("run_name"), "content_id", "total", "last_ts", consumed
        )

    publish(messages.filter(col("log_ts") < stop_at), f"{topic.path}/before-stop")
    stopped_scores = run_consumer("stopped", "first")
    publish(messages.filter(col("log_ts") >= stop_at), f"{topic.path}/after-stop")
    return union_by_name(
        stopped_scores,
        run_consumer("resumed", "first"),
        run_consumer("replayed", "second"),
    )
