"""Maintain stored enriched events: rebuild the table, restate stale rows and refresh daily partitions."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from playtally.functions.metrics import engagement_pct
from playtally.functions.times import utc_date
from playtally.operators.changelog import last_per_key
from playtally.operators.enrichment import (
    enrich,
    select_enriched_columns,
    to_item_versions,
    with_current_item,
)
from playtally.operators.joins import lookup_join
from playtally.operators.picks import filter_by_serial_ids
from playtally.operators.sizes import materialize_if_needed
from playtally.schemas import ENRICHED, ITEM_ATTRIBUTES, LOG_ORDER, build_schema
from playtally.scratch import materialize
from playtally.sinks.dated import VersionedDailyStore
from playtally.sinks.tables import KeyedTable

log = logging.getLogger(__name__)

ENRICHED_BY_DAY = build_schema(ENRICHED, event_date="date")

_KEY_PROPERTY = "primary_key"


def rebuild_sink(
    events: DataFrame, catalogue: DataFrame, table_name: str, path: str
) -> None:
    """Replace a catalog table, regardless of its schema, with a table of enriched events keyed by id.

    The new table uses a fresh directory under ``path``, so it cannot expose old rows. The data is
    written before the old table is dropped, so the table is only briefly unavailable to readers.
    """
    spark = events.sparkSession
    location = f"{path}/build-{uuid.uuid4().hex}"
    enrich(events, catalogue).write.parquet(location)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table_name})
    spark.catalog.createTable(
        table_name, path=location, source="parquet", schema=ENRICHED
    )
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES ('{_KEY_PROPERTY}' = 'id')",
        {"table": table_name},
    )
    log.info(
        "rebuilt: %s",
        spark.sql(
            "SHOW CREATE TABLE IDENTIFIER(:table)", {"table": table_name}
        ).first()[0],
    )


def describe_sink(spark: SparkSession, table_name: str) -> DataFrame:
    """Return one row per column of a catalog table, with its type, key flag, and total and non-null row counts."""
    df = spark.table(table_name)
    properties = dict(
        spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:table)", {"table": table_name}
        ).collect()
    )
    column_stats = [
        struct(
            lit(ordinal).alias("ordinal"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            lit(name == properties.get(_KEY_PROPERTY)).alias("is_key"),
            count("*").alias("table_rows"),
            count(name).alias("filled_rows"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def restate_stale_events(
    table: KeyedTable, events: DataFrame, catalogue: DataFrame, item_changes: DataFrame
) -> DataFrame:
    """Upsert only the stale events into a table that was enriched from ``catalogue``.

    A stored row is stale if its type or length differs from its item's latest change. Earlier corrections
    that no longer apply are also reverted, and a rerun with the same changes upserts nothing.
    Return the events that now differ from ``catalogue``, with their old and new attributes and engagement ratio.
    """
    attributes = ITEM_ATTRIBUTES.names
    corrections = table.last_changes()
    latest_versions = last_per_key(
        to_item_versions(item_changes, "log_ts").drop("version_ts"), ["content_id"]
    )
    latest_attributes = latest_versions.select(
        "content_id", *LOG_ORDER, struct(*attributes).alias("new")
    )
    previously_corrected = corrections.select(
        "content_id", lit(True).alias("was_corrected")
    ).distinct()
    affected_items = (
        with_current_item(materialize_if_needed(latest_attributes), catalogue)
        .join(previously_corrected, "content_id", "left")
        .withColumn("old", struct(*attributes))
        .filter((col("new") != col("old")) | col("was_corrected"))
        .withColumnsRenamed({name: f"old_{name}" for name in attributes})
        .select("*", "new.*")
    )
    affected_events = materialize(
        lookup_join(
            events.drop("raw_payload"),
            materialize_if_needed(affected_items),
            ["content_id"],
            "inner",
        )
    )
    stored_attributes = corrections.select("id", struct(*attributes).alias("stored"))
    stale_events = affected_events.join(stored_attributes, "id", "left").filter(
        col("new") != coalesce("stored", "old")
    )
    table.apply(
        select_enriched_columns(stale_events, *LOG_ORDER).withColumn(
            "deleted", lit(False)
        ),
        table.next_batch(),
    )
    return affected_events.filter(col("new") != col("old")).select(
        "id",
        "content_id",
        "old_content_type",
        col("content_type").alias("new_content_type"),
        "old_length_seconds",
        col("length_seconds").alias("new_length_seconds"),
        engagement_pct("duration_ms", "old_length_seconds").alias("old_pct"),
        engagement_pct("duration_ms", "length_seconds").alias("new_pct"),
    )


def enriched_days(spark: SparkSession, path: str) -> VersionedDailyStore:
    """Return a store of enriched events partitioned by event date."""
    return VersionedDailyStore(spark, path, ENRICHED_BY_DAY)


def backfill_daily_store(
    store: VersionedDailyStore, events: DataFrame, catalogue: DataFrame
) -> None:
    """Enrich all events and write them to a new store. Do nothing if the store already exists."""
    if not store.exists():
        store.revise(_enrich_by_day(events, catalogue))


def refresh_daily_partitions(
    store: VersionedDailyStore, event_changes: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Apply the latest change per id to the store, rewriting only the affected date partitions.

    Return one row of counts per date. An updated row counts as both removed and added.
    """
    latest_changes = materialize(
        last_per_key(event_changes.drop("raw_payload"), ["id"])
    )
    existing = store.read()
    upserts = _enrich_by_day(latest_changes.filter(~col("deleted")), catalogue)

    steps = {
        "rows_before": existing,
        "removed": filter_by_serial_ids(latest_changes)(existing),
        "added": upserts,
    }
    before, removed, added = (
        df.select("event_date", lit(name).alias("step")) for name, df in steps.items()
    )
    grouped_by_date = before.union(removed).union(added).groupBy("event_date")
    report = materialize(
        grouped_by_date.agg(
            *[count_if(col("step") == name).alias(name) for name in steps]
        ).withColumns(
            {
                "rows_after": col("rows_before") - col("removed") + col("added"),
                "rewritten": col("removed") + col("added") > 0,
            }
        )
    )

    affected_dates = [
        row.event_date
        for row in report.filter("rewritten").select("event_date").collect()
    ]
    if affected_dates:
        unchanged = existing.filter(col("event_date").isin(affected_dates)).join(
            latest_changes, "id", "left_anti"
        )
        store.revise(unchanged.unionByName(upserts), affected_dates)
    else:
        store.archive_superseded()
    return report


def _enrich_by_day(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    return enrich(events, catalogue).withColumn("event_date", utc_date("event_ts"))
