"""Build snapshots and version histories from a change data capture (CDC) log.

A change DataFrame contains the table columns, the log position columns and a boolean ``deleted`` flag.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from playtally.operators.ordered import (
    Scan,
    apply_ordered_scans,
    last_before,
    sum_before,
)
from playtally.operators.sizes import materialize_if_needed
from playtally.schemas import LOG_ORDER


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the last row for each key. Map-side partial aggregation keeps hot keys from causing skew."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the first row for each key."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def as_initial_changes(df: DataFrame, key: str = "id") -> DataFrame:
    """Convert a table export to CDC inserts that are ordered by a serial key and precede all log messages."""
    return df.selectExpr(
        "*",
        "timestamp_seconds(0) AS log_ts",
        "-1 AS log_partition",
        f"{key} AS log_offset",
        "false AS deleted",
    )


def build_snapshot(
    changes: DataFrame, columns: Sequence[str], key: str = "id"
) -> DataFrame:
    """Return the latest state of each key, excluding deleted keys."""
    latest = last_per_key(changes.select(*columns, "deleted", *LOG_ORDER), [key])
    return latest.filter(~col("deleted")).select(*columns)


def build_version_history(
    changes: DataFrame, columns: Sequence[str], key: str = "id"
) -> DataFrame:
    """Build an SCD Type 2 history for each key, with ``version_no``, ``valid_from`` and ``valid_to``.

    No-op changes are ignored. A delete closes the current version without opening a new one.
    """
    state = when(~col("deleted"), struct(*[name for name in columns if name != key]))
    states = materialize_if_needed(
        changes.select(key, *LOG_ORDER, state.alias("state"))
    )

    def build_validity_intervals(df: DataFrame, scan: Scan) -> DataFrame:
        df = scan(df, "previous", last_before(struct("state")))
        transitions = df.filter(~col("state").eqNullSafe(col("previous.state")))
        opens_version = col("state").isNotNull()
        closes_version = col("previous.state").isNotNull()
        transitions = scan(
            transitions, "earlier", sum_before(opens_version.cast("int"))
        )
        # A change supplies valid_from for the new version and valid_to for the previous one.
        boundaries = array(
            when(
                opens_version,
                struct(
                    (col("earlier") + 1).alias("version_no"), lit(True).alias("starts")
                ),
            ),
            when(
                closes_version,
                struct(col("earlier").alias("version_no"), lit(False).alias("starts")),
            ),
        )
        is_start = col("starts")
        return (
            transitions.select(
                key, "state", "log_ts", inline(array_compact(boundaries))
            )
            .groupBy(key, "version_no")
            .agg(
                F.max(when(is_start, col("state"))).alias("state"),
                F.max(when(is_start, col("log_ts"))).alias("valid_from"),
                F.max(when(~is_start, col("log_ts"))).alias("valid_to"),
            )
        )

    history = apply_ordered_scans(states, [key], LOG_ORDER, build_validity_intervals)
    return history.select(
        key, "state.*", col("version_no").cast("int"), "valid_from", "valid_to"
    )


def compact_log(messages: DataFrame) -> DataFrame:
    """Keep the latest message for each raw key, including tombstones, and all messages with a null key.

    ``superseded`` is the number of older messages that each retained message replaces.
    """
    unkeyed = messages.filter(col("msg_key").isNull()).withColumn(
        "superseded", lit(0).cast("long")
    )
    non_key_cols = [name for name in messages.columns if name != "msg_key"]
    keyed = (
        messages.filter(col("msg_key").isNotNull())
        .groupBy("msg_key")
        .agg(
            max_by(struct(*non_key_cols), struct(*LOG_ORDER)).alias("kept"),
            (count("*") - 1).alias("superseded"),
        )
    )
    return unkeyed.unionByName(keyed.select("msg_key", "kept.*", "superseded"))


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*non_key_cols), struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
