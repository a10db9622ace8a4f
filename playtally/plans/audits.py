"""Data quality and reconciliation checks across tables, topics and scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    max_by,
    struct,
    unix_millis,
    when,
)

from playtally.functions.metrics import engagement_pct
from playtally.functions.times import HOUR, cut_to_millis, period_start, utc_date
from playtally.operators.changelog import last_per_key, build_snapshot
from playtally.operators.constraints import (
    Rule,
    content_rules,
    event_rules,
    find_duplicate_keys,
    find_violations,
)
from playtally.operators.enrichment import with_current_item, with_item_as_of
from playtally.operators.joins import lookup_join
from playtally.operators.quantiles import cumulative_distribution, percentile
from playtally.operators.sizes import materialize_if_needed
from playtally.schemas import CONTENT, LOG_ORDER

SLOW_CAPTURE_MS = 5000


def load_violations(content_lines: DataFrame, event_lines: DataFrame) -> DataFrame:
    """Return all distinct row constraint violations in both load files. Input lines may be duplicated."""

    def validate(lines: DataFrame, table_name: str, rules: list[Rule]) -> DataFrame:
        return find_violations(
            lines.withColumn("table_name", lit(table_name)),
            rules,
            "table_name",
            "line_no",
        ).distinct()

    return validate(content_lines, "content_staging", content_rules()).unionByName(
        validate(event_lines, "event_staging", event_rules())
    )


def duplicate_keys(
    catalogue: DataFrame, content_lines: DataFrame, logged_events: DataFrame
) -> DataFrame:
    """Find item ids and slugs that loading every line would duplicate, and duplicate event ids in a topic."""
    items = catalogue.select("id", "slug").union(content_lines.select("id", "slug"))
    return find_duplicate_keys(
        items, content_id=lower("id"), content_slug=col("slug")
    ).unionByName(find_duplicate_keys(logged_events, event_id=col("id")))


def find_orphaned_events(
    events: DataFrame, catalogue: DataFrame, item_changes: DataFrame
) -> DataFrame:
    """Find events whose item is not in the catalogue, inferring the ``cause`` from the item's latest change."""
    events_with_content_id = events.select("id", "content_id", "event_ts").filter(
        col("content_id").isNotNull()
    )
    latest_changes = last_per_key(
        item_changes.select("id", "deleted", *LOG_ORDER), ["id"]
    )
    known_items = catalogue.select("id", lit(True).alias("is_listed")).join(
        latest_changes, "id", "full"
    )
    item_status = known_items.select(
        col("id").alias("content_id"), "is_listed", "deleted"
    )
    cause = (
        when(col("deleted"), "deleted")
        .when(~col("deleted"), "not_exported")
        .otherwise("unknown")
    )
    orphans = lookup_join(
        events_with_content_id, materialize_if_needed(item_status), ["content_id"]
    ).filter(col("is_listed").isNull())
    return orphans.select("id", "content_id", "event_ts", cause.alias("cause"))


def compare_replica(
    catalogue: DataFrame, item_changes: DataFrame, exported_at: datetime
) -> DataFrame:
    """Reconcile a catalogue export, by id, against a snapshot built from the changes logged before it."""
    value_columns = CONTENT.names[1:]
    source = catalogue.withColumn("publish_ts", cut_to_millis("publish_ts"))
    replica = build_snapshot(
        item_changes.filter(col("log_ts") < exported_at), CONTENT.names
    )
    joined = source.select("id", struct(*value_columns).alias("source")).join(
        replica.select("id", struct(*value_columns).alias("replica")), "id", "full"
    )
    source_row = col("source")
    replica_row = col("replica")
    status = (
        when(replica_row.isNull(), "only_in_source")
        .when(source_row.isNull(), "only_in_replica")
        .when(source_row != replica_row, "different")
        .otherwise("equal")
    )
    diff_columns = concat_ws(
        ",",
        *[
            when(~source_row[name].eqNullSafe(replica_row[name]), name)
            for name in value_columns
        ],
    )
    return joined.select(
        "id",
        status.alias("status"),
        when(source_row != replica_row, diff_columns).alias("differing_columns"),
    )


def redelivery_effects(changes: DataFrame) -> DataFrame:
    """Find ids whose changes were redelivered or ended out of commit order, and report the effect on a replica.

    ``effect`` is ``none``, ``reverted`` (the row has stale values), ``revived`` (a deleted row
    reappears) or ``lost`` (a live row is missing).
    """
    commit = struct("commit_lsn", "op")
    per_id = changes.groupBy("id").agg(
        (count("commit_lsn") - count_distinct("commit_lsn")).alias("repeats"),
        max_by(commit, struct(*LOG_ORDER)).alias("applied"),
        F.max(commit).alias("newest"),
    )
    applied_lsn = col("applied.commit_lsn")
    newest_lsn = col("newest.commit_lsn")
    deleted_in_replica = col("applied.op") == "d"
    deleted_in_source = col("newest.op") == "d"
    mismatch_type = (
        when(deleted_in_replica, "lost")
        .when(deleted_in_source, "revived")
        .otherwise("reverted")
    )
    effect = when(
        (applied_lsn < newest_lsn) & ~(deleted_in_replica & deleted_in_source),
        mismatch_type,
    ).otherwise("none")
    return per_id.select(
        col("id").cast("string"),
        "repeats",
        applied_lsn.alias("applied_lsn"),
        newest_lsn.alias("newest_lsn"),
        effect.alias("effect"),
    ).filter("repeats > 0 OR effect != 'none'")


def compare_enrichments(
    events: DataFrame, catalogue: DataFrame, versions: DataFrame
) -> DataFrame:
    """Count, per day, the events whose current-catalogue enrichment differs from their point-in-time enrichment."""
    normalized_events = events.select(
        "id", "content_id", "duration_ms", cut_to_millis("event_ts").alias("event_ts")
    )
    current = with_current_item(normalized_events, catalogue)
    current = current.withColumnsRenamed(
        {"content_type": "type_now", "length_seconds": "length_now"}
    )

    def count_mismatches(current_value: Column, as_of_value: Column) -> Column:
        return count_if(~current_value.eqNullSafe(as_of_value))

    ratios = [
        engagement_pct("duration_ms", length_column)
        for length_column in ("length_now", "length_seconds")
    ]
    return (
        with_item_as_of(materialize_if_needed(current), versions, "event_ts")
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(
            count("*").alias("events"),
            count_if(col("type_now").isNull()).alias("untyped_now"),
            count_if(col("content_type").isNull()).alias("untyped_then"),
            count_mismatches(col("type_now"), col("content_type")).alias("other_type"),
            count_mismatches(col("length_now"), col("length_seconds")).alias(
                "other_length"
            ),
            count_mismatches(*ratios).alias("other_pct"),
        )
    )


def compare_capture(events: DataFrame, logged_events: DataFrame) -> DataFrame:
    """Reconcile event ids between the table and the topic per day, and count duplicate deliveries."""
    table_events = events.select(
        "id", col("event_ts").alias("table_ts"), lit(0).alias("messages")
    )
    topic_events = logged_events.filter(col("id").isNotNull()).select(
        "id", col("event_ts").alias("topic_ts"), lit(1).alias("messages")
    )
    per_id = (
        table_events.unionByName(topic_events, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            utc_date(coalesce(F.min("table_ts"), F.min("topic_ts"))).alias(
                "event_date"
            ),
            (F.min("messages") == 0).alias("is_stored"),
            F.sum("messages").alias("messages"),
        )
    )
    in_table = col("is_stored")
    in_topic = col("messages") > 0
    return per_id.groupBy("event_date").agg(
        count_if(in_table & in_topic).alias("in_both"),
        count_if(~in_topic).alias("only_in_table"),
        count_if(~in_table).alias("only_in_topic"),
        (F.sum("messages") - count_if(in_topic)).alias("extra_messages"),
    )


def scoreboard_drift(accepted_events: DataFrame) -> DataFrame:
    """Measure, per item, the overcount from duplicates and how far late events move its last-seen time back."""
    per_event = accepted_events.groupBy("content_id", "id").agg(
        count("*").alias("messages"),
        F.max(struct(*LOG_ORDER, "ts_epoch")).alias("last"),
        F.max("ts_epoch").alias("newest_ts"),
    )
    per_item = per_event.groupBy("content_id").agg(
        F.sum("messages").alias("messages"),
        # Messages without an id cannot be deduplicated, so each counts as a distinct event.
        F.sum(when(col("id").isNull(), col("messages")).otherwise(1)).alias(
            "distinct_events"
        ),
        F.max("last")["ts_epoch"].alias("last_ts"),
        F.max("newest_ts").alias("newest_ts"),
    )
    return per_item.select(
        "content_id",
        "messages",
        "distinct_events",
        (col("messages") - col("distinct_events")).alias("overcount"),
        "last_ts",
        "newest_ts",
        (col("newest_ts") - col("last_ts")).alias("behind_seconds"),
    )


def capture_lag(
    changes: DataFrame, slow_threshold_ms: int = SLOW_CAPTURE_MS
) -> DataFrame:
    """Compute exact hourly percentiles of CDC lag, from database commit to topic."""
    lags = changes.filter(col("commit_ms").isNotNull()).select(
        period_start("log_ts", HOUR).alias("hour_start"),
        (unix_millis("log_ts") - col("commit_ms")).alias("lag_ms"),
    )
    return (
        cumulative_distribution(lags, ["hour_start"], "lag_ms")
        .groupBy("hour_start")
        .agg(
            F.sum("weight").alias("changes"),
            percentile("lag_ms", 50).alias("p50_ms"),
            percentile("lag_ms", 99).alias("p99_ms"),
            F.max("lag_ms").alias("max_ms"),
            F.sum(
                when(col("lag_ms") > slow_threshold_ms, col("weight")).otherwise(0)
            ).alias("slow_changes"),
        )
    )
