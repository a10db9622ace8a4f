"""Maintenance jobs for tables and logs. Each writes a copy and leaves the source intact, so it is safe to interrupt."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    when,
)

from playtally.functions.times import utc_date
from playtally.operators.changelog import compact_log, last_per_key
from playtally.operators.picks import filter_by_serial_ids
from playtally.operators.repeats import find_duplicates
from playtally.schemas import MESSAGE
from playtally.scratch import cached, materialize
from playtally.sinks.files import publish

log = logging.getLogger(__name__)


class MergeResult(NamedTuple):
    """The merged table as written, with counts of inserted, replaced and deleted rows."""

    rows: DataFrame
    counts: dict[str, int]


def copy_by_date(events: DataFrame, path: str) -> DataFrame:
    """Write a date-partitioned copy of the events, preserving all input columns, and verify the row count."""
    copied_events = publish(
        events.withColumn("event_date", utc_date("event_ts")), path, by_date=True
    )
    expected_count = events.count()
    actual_count = copied_events.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"the copy in {path} has {actual_count} rows, but the source has {expected_count}"
        )
    return copied_events


def build_copy_manifest(copied_events: DataFrame) -> DataFrame:
    """Compute control totals for each date partition of a full copy."""
    return copied_events.groupBy("event_date").agg(
        count("*").alias("events"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("duration_ms").alias("duration_ms"),
        coalesce(F.sum(octet_length("raw_payload")), lit(0)).alias("payload_bytes"),
    )


def merge_changes(
    table: DataFrame, changes: DataFrame, path: str, key: str = "id"
) -> MergeResult:
    """Merge the latest change per key with the table and write the result to ``path``.

    The ``origin`` column records whether a row was ``kept``, ``replaced`` or ``inserted``.
    """
    latest_changes = materialize(
        last_per_key(changes, [key]).select(*table.columns, "deleted")
    )
    existing_keys = filter_by_serial_ids(latest_changes, key)(
        table.select(key)
    ).withColumn("existed", lit(True))
    is_matched = col("existed").isNotNull()
    is_deleted = col("deleted")
    with cached(latest_changes.join(existing_keys, key, "left")) as flagged_changes:
        upserts = flagged_changes.filter(~is_deleted).select(
            *table.columns,
            when(is_matched, "replaced").otherwise("inserted").alias("origin"),
        )
        unchanged = table.join(latest_changes, key, "left_anti").withColumn(
            "origin", lit("kept")
        )
        merged = publish(unchanged.unionByName(upserts), path)
        counts = flagged_changes.agg(
            count_if(~is_deleted & ~is_matched).alias("inserted"),
            count_if(~is_deleted & is_matched).alias("replaced"),
            count_if(is_deleted & is_matched).alias("deleted"),
        ).first()
    log.info("merged into %s: %s", path, counts.asDict())
    return MergeResult(merged, counts.asDict())


def compact_topic(messages: DataFrame, path: str) -> DataFrame:
    """Write a compacted topic with only the latest message per key, preserving keys, values and offsets.

    A CDC delete is reduced to its tombstone, which is not a change record. The result can therefore
    rebuild a table from scratch, but cannot delete rows from an older export.
    """
    return publish(compact_log(messages.select(*MESSAGE.names)), path)


def remove_retries(events: DataFrame, path: str) -> DataFrame:
    """Deduplicate events on all columns except id and write the result. Return the removed ids."""
    duplicates = materialize(find_duplicates(events))
    publish(events.join(duplicates.select("id"), "id", "left_anti"), path)
    return duplicates
