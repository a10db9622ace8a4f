"""Duplicate row detection and message deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    element_at,
    inline,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from playtally.functions.times import MICROS_PER_SECOND
from playtally.operators.changelog import first_per_key
from playtally.operators.joins import asof_join, lookup_join
from playtally.operators.sizes import is_small
from playtally.operators.skew import max_rows_per_task
from playtally.schemas import LOG_ORDER
from playtally.scratch import materialize


def find_duplicates(df: DataFrame, key: str = "id") -> DataFrame:
    """Find rows that match a row with a smaller ``key`` on all other columns.

    Returns each duplicate's ``key`` with its group's smallest key (``kept_id``) and size (``copies``).
    Hashing narrows the input to a few candidates, and only those are compared in full.
    """
    payload = struct(*[name for name in df.columns if name != key])
    hashed = df.select(key, payload.alias("_body"), xxhash64(payload).alias("_hash"))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    candidates = materialize(
        lookup_join(hashed, duplicate_hashes, ["_hash"], "left_semi")
    )
    groups = candidates.groupBy("_body").agg(
        F.min(key).alias("kept_id"), count("*").alias("copies")
    )
    # Force a sort-merge join: payloads compress so well that Spark's size estimate is unsafe for a broadcast.
    joined = lookup_join(candidates, groups.hint("merge"), ["_body"], "inner")
    return joined.filter(col(key) != col("kept_id")).select(key, "kept_id", "copies")


def drop_redeliveries(
    messages: DataFrame, last_kept: DataFrame, window_seconds: int
) -> DataFrame:
    """Drop each message whose ``id`` was last kept less than ``window_seconds`` earlier in log time.

    Dropped messages do not extend the window, and messages with a null id are always kept. ``last_kept``
    holds the state from before these messages: one ``kept_ts`` per ``id``.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    elapsed = unix_micros("log_ts") - unix_micros("kept_ts")
    candidates = (
        lookup_join(messages.filter(col("id").isNotNull()), last_kept, ["id"])
        .filter(elapsed.isNull() | (elapsed >= window_micros))
        .drop("kept_ts")
    )
    retained = messages.filter(col("id").isNull())
    if not is_small(candidates):
        hot_ids = materialize(
            candidates.groupBy("id")
            .count()
            .filter(col("count") > max_rows_per_task(candidates))
            .select("id")
        )
        if not hot_ids.isEmpty():
            retained = retained.unionByName(
                _deduplicate_by_pointer_doubling(
                    lookup_join(candidates, hot_ids, ["id"], "left_semi"), window_micros
                )
            )
            candidates = lookup_join(candidates, hot_ids, ["id"], "left_anti")
    return retained.unionByName(_deduplicate_by_fold(candidates, window_micros))


def _deduplicate_by_fold(messages: DataFrame, window_micros: int) -> DataFrame:
    """Deduplicate by folding over a sorted array of each id's messages. Each id must fit in one task."""
    payload_cols = [name for name in messages.columns if name not in (*LOG_ORDER, "id")]
    sorted_messages = sort_array(collect_list(struct(*LOG_ORDER, *payload_cols)))

    def append_if_outside_window(acc: Column, message: Column) -> Column:
        elapsed = unix_micros(message["log_ts"]) - unix_micros(
            element_at(acc, -1)["log_ts"]
        )
        return when(elapsed >= window_micros, concat(acc, array(message))).otherwise(
            acc
        )

    grouped = messages.groupBy("id").agg(sorted_messages.alias("_all"))
    return grouped.select(
        "id", inline(aggregate("_all", F.slice("_all", 1, 1), append_if_outside_window))
    )


def _deduplicate_by_pointer_doubling(
    messages: DataFrame, window_micros: int
) -> DataFrame:
    """Deduplicate like ``_deduplicate_by_fold``, but without collecting messages, so it scales to hot ids.

    Each message points to the first one at least a full window later, and those reachable from the id's
    first message are kept. Each iteration doubles the pointer distance and so the length of the known chain.
    """
    keys = ["id", "log_ts"]
    candidates = materialize(first_per_key(messages, keys))
    timestamps = candidates.select(*keys)
    # Negating the timestamps turns the backward as-of join into a forward one (earliest at or after).
    pointers = asof_join(
        timestamps,
        timestamps.select("id", col("log_ts").alias("next_ts")),
        ["id"],
        fact_time=-(unix_micros("log_ts") + window_micros),
        version_time=-unix_micros("next_ts"),
        precedence=lit(0),
        attributes=["next_ts"],
    )
    pointers = materialize(pointers.filter(col("next_ts").isNotNull()))
    chain = materialize(timestamps.groupBy("id").agg(F.min("log_ts").alias("log_ts")))
    while not pointers.isEmpty():
        reachable = chain.join(pointers, keys).select(
            "id", col("next_ts").alias("log_ts")
        )
        chain = materialize(chain.unionByName(reachable))
        first_hop = pointers.toDF("id", "log_ts", "via_ts")
        second_hop = pointers.toDF("id", "via_ts", "next_ts")
        two_hops = lookup_join(first_hop, second_hop, ["id", "via_ts"], "inner")
        pointers = materialize(two_hops.select(*keys, "next_ts"))
    return candidates.join(chain, keys, "left_semi")
