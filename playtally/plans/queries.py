"""Preconfigured entry points that run the batch jobs against a data directory.

Jobs that write output use a fresh scratch directory and return the stored result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from playtally.defaults import (
    CATALOGUE_EXPORTED_AT,
    EVENTS_EXPORTED_AT,
    LOADED_AT,
    SEED,
)
from playtally.operators.changelog import build_snapshot, build_version_history
from playtally.operators.enrichment import enrich, enrich_at_event_time
from playtally.operators.sizes import materialize_if_needed
from playtally.plans import (
    audits,
    database_load,
    enriched_store,
    erasure,
    loading,
    maintenance,
    seeding,
    tuning,
)
from playtally.schemas import (
    CONTENT,
    ENRICHED,
    EVENT,
    EVENT_WITHOUT_PAYLOAD,
    LOG_POSITION,
    select_fields,
)
from playtally.scratch import new_scratch_path
from playtally.sinks.database import EVENT_TABLE, ITEM_TABLE, FolderDatabase
from playtally.sinks.files import with_primary_key, publish
from playtally.sinks.tables import KeyedTable, union_by_name
from playtally.sources.archive import (
    archived_topic,
    read_event_changes,
    read_item_changes,
    read_logged_events,
    read_messages,
)
from playtally.sources.decoding import decode_changes
from playtally.sources.envelopes import decode_item_hits
from playtally.sources.tables import (
    read_catalogue,
    read_content_load,
    read_event_load,
    read_events,
    read_named,
)
from playtally.sources.versions import versions_by_publication


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored event with its item's current type and length, engagement time and completion ratio."""
    enriched = enrich(read_events(spark, data_dir), read_catalogue(spark, data_dir))
    return publish(enriched, new_scratch_path(spark, "enriched"))


def enriched_events_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored event with the catalogue version that was valid at its event time."""
    enriched = enrich_at_event_time(
        read_events(spark, data_dir), _published_versions(spark, data_dir)
    )
    return publish(
        with_primary_key(enriched, "id"), new_scratch_path(spark, "enriched")
    )


def rebuilt_sink(
    spark: SparkSession, data_dir: str, *, table: str = "playtally_trial_sink"
) -> DataFrame:
    """Recreate the enriched sink as a keyed table and return its stored schema and column statistics."""
    events = read_events(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    enriched_store.rebuild_sink(
        events, catalogue, table, new_scratch_path(spark, "sink")
    )
    return enriched_store.describe_sink(spark, table)


def restated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the enriched events made stale by catalogue corrections and return their old and new values."""
    events = read_events(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    enriched = publish(enrich(events, catalogue), new_scratch_path(spark, "enriched"))
    table = KeyedTable(
        spark, new_scratch_path(spark, "corrections"), ENRICHED, "id", base=enriched
    )
    changes = read_item_changes(spark, data_dir, "id", "content_type", "length_seconds")
    return enriched_store.restate_stale_events(table, events, catalogue, changes)


def refreshed_days(
    spark: SparkSession, data_dir: str, *, since: datetime = EVENTS_EXPORTED_AT
) -> DataFrame:
    """Apply post-export changes to the date-partitioned enriched store and return row counts per partition."""
    catalogue = read_catalogue(spark, data_dir)
    store = enriched_store.enriched_days(spark, new_scratch_path(spark, "days"))
    enriched_store.backfill_daily_store(store, read_events(spark, data_dir), catalogue)
    messages = read_messages(spark, data_dir, "event_cdc_log").filter(
        col("log_ts") >= since
    )
    return enriched_store.refresh_daily_partitions(
        store, decode_changes(messages, EVENT_WITHOUT_PAYLOAD), catalogue
    )


def bootstrapped_catalogue(
    spark: SparkSession, data_dir: str, *, now: datetime = EVENTS_EXPORTED_AT
) -> DataFrame:
    """Bootstrap a warehouse from the exports, twice to show idempotency, and return its items with event counts."""
    warehouse = loading.Warehouse(spark, new_scratch_path(spark, "warehouse"))
    for _ in range(2):
        loading.bootstrap(
            warehouse,
            read_catalogue(spark, data_dir),
            read_events(spark, data_dir),
            now,
        )
    event_counts = (
        warehouse.events.read().groupBy(col("content_id").alias("id")).count()
    )
    items = warehouse.catalogue.read().join(event_counts, "id", "left")
    return items.select(*CONTENT.names[1:], coalesce("count", lit(0)).alias("events"))


def seeded_content(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SEED,
    now: datetime = EVENTS_EXPORTED_AT,
) -> DataFrame:
    """Double the catalogue with synthetic items and return the inserted items."""
    warehouse = _warehouse(spark, data_dir)
    return seeding.seed_content(
        warehouse, seed, now, count=warehouse.catalogue.read().count()
    )


def seeded_events(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SEED,
    now: datetime = EVENTS_EXPORTED_AT,
) -> DataFrame:
    """Double the event table with synthetic events for catalogue items and return them with their ids."""
    warehouse = _warehouse(spark, data_dir)
    return seeding.seed_events(
        warehouse, seed, now, count=warehouse.events.read().count()
    )


def content_load(
    spark: SparkSession, data_dir: str, *, now: datetime = LOADED_AT
) -> DataFrame:
    """Load the staged catalogue rows, enforcing table constraints, and return every line with its outcome."""
    return loading.load_content(
        _warehouse(spark, data_dir), read_content_load(spark, data_dir), "staging", now
    )


def loaded_database(
    spark: SparkSession, data_dir: str, *, now: datetime = LOADED_AT
) -> DataFrame:
    """Load staged items and events into a file-backed source database and return its items with event counts."""
    exports = {
        ITEM_TABLE: read_catalogue(spark, data_dir),
        EVENT_TABLE: read_events(spark, data_dir),
    }
    database = FolderDatabase(spark, new_scratch_path(spark, "database"), exports)
    warehouse = database_load.DatabaseWarehouse(
        spark, new_scratch_path(spark, "journal"), database
    )
    staged_lines = read_content_load(spark, data_dir), read_event_load(spark, data_dir)
    database_load.load_items_and_events(warehouse, *staged_lines, "staging", now)
    return database_load.summarize_catalogue_load(warehouse, "staging")


def erased_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the database's user erasures to copies of the events and the mixed topic and return counts per user."""
    changes, messages = (
        read_messages(spark, data_dir, topic)
        for topic in ("event_cdc_log", "event_mixed_log")
    )
    return erasure.erase_users(
        changes,
        read_events(spark, data_dir),
        messages,
        new_scratch_path(spark, "erased"),
    )


def event_load(
    spark: SparkSession, data_dir: str, *, now: datetime = LOADED_AT
) -> DataFrame:
    """Load the staged events, enforcing table constraints, and return every line with its outcome and new id."""
    return loading.load_events(
        _warehouse(spark, data_dir), read_event_load(spark, data_dir), "staging", now
    )


def inserted_new_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first staged row for each slug not in the catalogue and return the appended rows."""
    return loading.insert_new_slugs(
        _warehouse(spark, data_dir), read_content_load(spark, data_dir), "staging"
    )


def appended_events(
    spark: SparkSession, data_dir: str, *, now: datetime = LOADED_AT
) -> DataFrame:
    """Append the staged events without validation and return them with serial ids and default timestamps."""
    return loading.append_events(
        _warehouse(spark, data_dir), read_event_load(spark, data_dir), "staging", now
    )


def dated_copy_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a date-partitioned copy of the event table and return control totals to verify its completeness."""
    copied_events = maintenance.copy_by_date(
        read_events(spark, data_dir), new_scratch_path(spark, "events")
    )
    return maintenance.build_copy_manifest(copied_events)


def merged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported event table with CDC inserts, updates and deletes applied."""
    changes = read_event_changes(spark, data_dir)
    return maintenance.merge_changes(
        read_events(spark, data_dir), changes, new_scratch_path(spark, "events")
    ).rows


def compacted_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the event CDC log to the latest message per key. Return retained positions and what they supersede."""
    messages = archived_topic(data_dir, "event_cdc_log").read(spark)
    compacted = maintenance.compact_topic(messages, new_scratch_path(spark, "topic"))
    return compacted.select(
        *LOG_POSITION,
        "log_ts",
        col("msg_value").isNull().alias("is_tombstone"),
        "superseded",
    )


def removed_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table with client retries deduplicated and return each removed id with its retained id."""
    return maintenance.remove_retries(
        read_events(spark, data_dir), new_scratch_path(spark, "events")
    )


def replayed_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current catalogue from its CDC topic alone."""
    return build_snapshot(read_item_changes(spark, data_dir), CONTENT.names)


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue's SCD Type 2 history table, with one validity period per version of each item."""
    history = build_version_history(read_item_changes(spark, data_dir), CONTENT.names)
    return publish(history, new_scratch_path(spark, "history"))


def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run both load files and return all row constraint violations, not only the first for each line."""
    staged_lines = [
        read_named(spark, data_dir, name)
        for name in ("content_staging", "event_staging")
    ]
    return audits.load_violations(*staged_lines)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique key violations in the pending catalogue load and in the flat event topic."""
    logged_events = read_logged_events(spark, data_dir, "id")
    return audits.duplicate_keys(
        read_catalogue(spark, data_dir),
        read_content_load(spark, data_dir),
        logged_events,
    )


def orphaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose item is missing from the catalogue, with the inferred cause."""
    changes = read_item_changes(spark, data_dir, "id")
    return audits.find_orphaned_events(
        read_events(spark, data_dir), read_catalogue(spark, data_dir), changes
    )


def replica_differences(
    spark: SparkSession, data_dir: str, *, exported_at: datetime = CATALOGUE_EXPORTED_AT
) -> DataFrame:
    """Check whether replaying the CDC topic up to the export time reproduces each item's exported row."""
    changes = read_item_changes(spark, data_dir)
    return audits.compare_replica(read_catalogue(spark, data_dir), changes, exported_at)


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the event table with the flat topic, counting lost, unexported and redelivered events per day."""
    return audits.compare_capture(
        read_events(spark, data_dir),
        read_logged_events(spark, data_dir, "id", "event_ts"),
    )


def scoreboard_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the scoreboard's overcount from duplicates and how far late events move its last-seen times back."""
    return audits.scoreboard_drift(
        decode_item_hits(read_messages(spark, data_dir, "event_mixed_log"), "id")
    )


def capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly lag from database commit to topic, to help detect CDC stalls."""
    return audits.capture_lag(read_event_changes(spark, data_dir, "id", commits=True))


def redelivered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items and events with redelivered CDC records and report whether they leave a replica inconsistent."""

    def audit_topic(topic: str, schema: StructType) -> DataFrame:
        changes = decode_changes(
            read_messages(spark, data_dir, topic),
            select_fields(schema, "id"),
            commits=True,
        )
        return audits.redelivery_effects(changes).select(lit(topic).alias("topic"), "*")

    item_reports = [
        audit_topic(topic, CONTENT)
        for topic in ("content_cdc_log", "content_redelivery_log")
    ]
    event_reports = [
        audit_topic(topic, EVENT) for topic in ("event_cdc_log", "event_redelivery_log")
    ]
    return union_by_name(*item_reports, *event_reports)


def enrichment_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily differences between current-catalogue and point-in-time enrichment."""
    events = read_events(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    return audits.compare_enrichments(
        events, catalogue, _published_versions(spark, data_dir)
    )


def watermark_delay_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flat events that would be late under each candidate watermark delay."""
    return tuning.lateness_by_delay(read_logged_events(spark, data_dir, "event_ts"))


def redelivery_period_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the redeliveries in the mixed topic that each candidate deduplication window would catch."""
    return tuning.redeliveries_by_period(
        decode_item_hits(read_messages(spark, data_dir, "event_mixed_log"), "id")
    )


def _published_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_if_needed(
        versions_by_publication(read_messages(spark, data_dir, "content_upsert_log"))
    )


def _warehouse(spark: SparkSession, data_dir: str) -> loading.Warehouse:
    exports = read_catalogue(spark, data_dir), read_events(spark, data_dir)
    return loading.Warehouse(spark, new_scratch_path(spark, "warehouse"), *exports)
