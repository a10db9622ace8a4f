"""Item scores and rankings computed from accepted messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from playtally.operators.ordered import top_k_per_group
from playtally.schemas import LOG_ORDER


def aggregate_scores(events: DataFrame) -> DataFrame:
    """Return each item's ``total`` and ``last_ts``, with the log position of its last message.

    All messages are counted, including duplicates. ``last_ts`` is the timestamp of the last message to
    arrive, not the maximum timestamp, so a late event moves it backwards.
    """
    scores = events.groupBy("content_id").agg(
        count("*").cast("double").alias("total"),
        F.max(struct(*LOG_ORDER, col("ts_epoch").alias("last_ts"))).alias("last"),
    )
    return scores.select("content_id", "total", "last.*")


def rank_top_k(scores: DataFrame, keys: list[str], score_col: str, k: int) -> DataFrame:
    """Return the top ``k`` items per group. Ties are broken by descending id, so ``place`` is unique per group."""
    return top_k_per_group(scores, keys, [desc(score_col), desc("content_id")], k)


def build_leaderboards(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` items for the ``total`` and ``last_ts`` leaderboards."""
    integer_scores = scores.select("content_id", col("total").cast("long"), "last_ts")
    entries = integer_scores.unpivot(
        "content_id", ["total", "last_ts"], "board", "score"
    )
    return rank_top_k(entries, ["board"], "score", k).select(
        "board", "place", "content_id", "score"
    )
