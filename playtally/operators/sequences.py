"""Event sequence operators for users and items: sessions, transitions, interval overlaps and peaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    min_by,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from playtally.functions.times import MICROS_PER_SECOND, MINUTE
from playtally.operators.ordered import (
    Scan,
    apply_ordered_scans,
    last_before,
    max_before,
    sum_before,
    with_running_aggregate,
)

# A session ends when the user is inactive for longer than this.
SESSION_GAP_SECONDS = 30 * MINUTE


def sessionize(
    activity: DataFrame,
    order_by: Sequence[str],
    start_col: str,
    end_col: str,
    aggregates: Sequence[Column],
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Merge each user's activity into sessions that are more than ``gap_seconds`` apart.

    Each row spans ``start_col`` to ``end_col``, so it can be a single event or an existing session.
    ``order_by`` must begin with ``start_col``. ``aggregates`` are evaluated per session and can use
    the ``opens_session`` column to identify its first row.
    """

    def build_sessions(df: DataFrame, scan: Scan) -> DataFrame:
        df = scan(df, "_active_until", max_before(unix_micros(end_col)))
        idle_micros = unix_micros(start_col) - col("_active_until")
        df = df.withColumn(
            "opens_session",
            idle_micros.isNull() | (idle_micros > gap_seconds * MICROS_PER_SECOND),
        )
        new_session_flag = col("opens_session").cast("int")
        return (
            scan(df, "_sessions_before", sum_before(new_session_flag))
            .groupBy(
                "user_id",
                (col("_sessions_before") + new_session_flag)
                .cast("int")
                .alias("session_no"),
            )
            .agg(
                F.min(start_col).alias("session_start"),
                F.max(end_col).alias("session_end"),
                *aggregates,
            )
        )

    return apply_ordered_scans(
        activity.filter(col("user_id").isNotNull()),
        ["user_id"],
        order_by,
        build_sessions,
    )


def item_transitions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per pair of a user's consecutive events on different items, at most ``gap_seconds`` apart."""
    visits = events.select("user_id", "event_ts", "id", "content_id").dropna(
        subset=["user_id", "content_id"]
    )
    previous = last_before(struct("content_id", "event_ts"))
    with_previous = with_running_aggregate(
        visits, ["user_id"], ["event_ts", "id"], "previous", previous
    )
    idle_micros = unix_micros("event_ts") - unix_micros("previous.event_ts")
    is_transition = (col("previous.content_id") != col("content_id")) & (
        idle_micros <= gap_seconds * MICROS_PER_SECOND
    )
    return with_previous.filter(is_transition).select(
        "user_id",
        col("previous.content_id").alias("from_id"),
        col("content_id").alias("to_id"),
    )


def sweep_intervals(
    intervals: DataFrame, key: str, start: Column, end: Column
) -> DataFrame:
    """Count concurrent intervals per key with a sweep line. ``intervals`` must have an ``id`` column.

    Returns one row per endpoint, with ``at`` in epoch microseconds and an ``is_start`` flag.
    ``open_before`` counts the key's intervals that were open just before that row. At equal times, ends
    sort before starts. The cost is that of a sort, regardless of how many intervals overlap.
    """
    endpoints = intervals.select(
        key, "id", posexplode(array(end, start)).alias("is_start", "at")
    )
    endpoints = endpoints.withColumn("is_start", col("is_start") == 1)
    delta = when(col("is_start"), 1).otherwise(-1)
    return with_running_aggregate(
        endpoints, [key], ["at", "is_start", "id"], "open_before", sum_before(delta)
    )


def peak_timestamp(metric: Column, time_col: str = "at") -> Column:
    """Return an aggregate for the earliest timestamp at which ``metric`` reaches its maximum."""
    return timestamp_micros(
        min_by(time_col, struct((-metric).alias("depth"), time_col))
    )
