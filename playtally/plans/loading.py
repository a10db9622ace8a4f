"""The warehouse's catalogue and event tables, and the loads that enforce their constraints.

An invalid line never fails a load. Every line is assigned an ``outcome``, and rejected lines are
quarantined with that outcome.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, lower, struct, when
from pyspark.sql.types import StructType

from playtally.operators.constraints import content_rules, event_rules, first_violation
from playtally.operators.inserts import filter_insertable_rows, with_serial_ids
from playtally.operators.joins import lookup_join
from playtally.schemas import CONTENT, CONTENT_LOAD, EVENT, build_schema
from playtally.scratch import cached, materialize
from playtally.sinks.tables import AppendTable

log = logging.getLogger(__name__)

INSERTED = "inserted"

# Seed items for every new warehouse, as (slug, title, type, length). Existing slugs are skipped.
SEED_ITEMS = (
    ("pod-hello", "Hello Podcast", "podcast", 1800),
    ("vid-101", "Intro Video", "video", 600),
    ("news-weekly", "Weekly Newsletter", "newsletter", None),
)


class ResumableLoadTable(AppendTable):
    """A table whose validated loads can be interrupted at any point and safely rerun.

    Each line's outcome is persisted first and then drives the append and quarantine writes, so
    a restart reuses the validation results and appends each line exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        base: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, path, schema, base)
        outcome_schema = build_schema(
            build_schema(line_no="long", outcome="string"), schema
        )
        self.outcomes = AppendTable(spark, f"{path}_outcomes", outcome_schema)
        self.quarantine = AppendTable(spark, f"{path}_quarantine", outcome_schema)

    def load(
        self, name: str, assign_outcomes: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run a load idempotently. ``assign_outcomes`` takes the existing rows and returns lines with outcomes."""
        if name not in self.outcomes.loads():
            self.outcomes.append(assign_outcomes(self.settled()), name)
        self.settled()
        lines = self.outcomes.read_load(name)
        if log.isEnabledFor(logging.INFO):
            log.info("load %s into %s: %s", name, self.path, outcome_counts(lines))
        return lines

    def settled(self) -> DataFrame:
        """Complete any interrupted loads, then return the table's rows."""
        is_inserted = col("outcome") == INSERTED
        for name in sorted(set(self.outcomes.loads()) - set(self.loads())):
            lines = self.outcomes.read_load(name)
            self.quarantine.append(lines.filter(~is_inserted), name)
            self.append(lines.filter(is_inserted), name)
        return self.read()


class Warehouse:
    """The catalogue and event tables under one directory, optionally layered over exports that are read in place."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalogue_export: DataFrame | None = None,
        events_export: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.catalogue = ResumableLoadTable(
            spark, f"{path}/content", CONTENT, catalogue_export
        )
        self.events = ResumableLoadTable(
            spark, f"{path}/engagement_events", EVENT, events_export
        )


def outcome_counts(lines: DataFrame) -> dict[str, int]:
    """Count a load's lines by outcome."""
    return dict(sorted(lines.groupBy("outcome").count().collect()))


def bootstrap(
    warehouse: Warehouse,
    catalogue_export: DataFrame,
    events_export: DataFrame,
    now: datetime,
) -> None:
    """Create missing tables, restore the exports into empty tables and insert any missing seed items.

    This operation is idempotent.
    """
    for table, export in (
        (warehouse.catalogue, catalogue_export),
        (warehouse.events, events_export),
    ):
        table.create()
        if not table.loads():
            table.append(export, "export")

    def build_seed_columns(line_no: int, item: tuple) -> list:
        values = (line_no, str(uuid.uuid4()), *item, now)
        return [
            lit(value).cast(field.dataType).alias(field.name)
            for value, field in zip(values, CONTENT_LOAD)
        ]

    if "starter-items" not in warehouse.catalogue.loads():
        lines = array(
            *[
                struct(*build_seed_columns(line_no, item))
                for line_no, item in enumerate(SEED_ITEMS)
            ]
        )
        insert_new_slugs(
            warehouse, warehouse.spark.range(1).select(inline(lines)), "starter-items"
        )


def insert_new_slugs(
    warehouse: Warehouse, items: DataFrame, load_name: str, order: str = "line_no"
) -> DataFrame:
    """Append the first item for each slug not in the catalogue, without validation. Return the appended items."""
    existing = warehouse.catalogue.settled()
    if load_name in warehouse.catalogue.loads():
        return items.limit(0)
    new_items = materialize(filter_insertable_rows(items, existing, ["slug"], order))
    warehouse.catalogue.append(new_items, load_name)
    return new_items


def append_events(
    warehouse: Warehouse, lines: DataFrame, load_name: str, now: datetime
) -> DataFrame:
    """Append events from a trusted producer without validation. Return them with ids and default timestamps."""
    existing = warehouse.events.settled()
    if load_name in warehouse.events.loads():
        return warehouse.events.read_load(load_name)
    timestamped = lines.withColumn("event_ts", coalesce("event_ts", lit(now)))
    return warehouse.events.append(
        with_serial_ids(timestamped, existing, "line_no"), load_name
    )


def load_content(
    warehouse: Warehouse, lines: DataFrame, load_name: str, now: datetime
) -> DataFrame:
    """Load catalogue lines in ascending ``line_no`` order. Return every line with its outcome.

    A valid line is inserted unless it conflicts with the catalogue or an earlier inserted line on
    id (``id_taken``, case-insensitive) or slug (``slug_taken``).
    """

    def assign_outcomes(existing: DataFrame) -> DataFrame:
        validated = materialize(
            lines.withColumn("violation", first_violation(content_rules()))
        )
        valid_lines = validated.filter(col("violation").isNull()).select(
            "line_no", lower("id").alias("id"), "slug"
        )
        insertable = filter_insertable_rows(
            valid_lines, existing, ["id", "slug"], "line_no"
        )
        used_ids = insertable.select(
            col("id").alias("claimed_id"), col("line_no").alias("owner")
        ).unionByName(
            existing.select(
                col("id").alias("claimed_id"), lit(True).alias("is_stored")
            ),
            allowMissingColumns=True,
        )
        joined = lookup_join(
            validated.withColumn("claimed_id", lower("id")), used_ids, ["claimed_id"]
        )
        is_inserted = col("owner") == col("line_no")
        uniqueness_outcome = (
            when(is_inserted, INSERTED)
            .when(col("is_stored") | (col("owner") < col("line_no")), "id_taken")
            .otherwise("slug_taken")
        )
        return joined.withColumns(
            {
                "outcome": coalesce("violation", uniqueness_outcome),
                "id": when(is_inserted, col("claimed_id")).otherwise(col("id")),
                "publish_ts": coalesce("publish_ts", when(is_inserted, now)),
            }
        )

    return warehouse.catalogue.load(load_name, assign_outcomes)


def load_events(
    warehouse: Warehouse, lines: DataFrame, load_name: str, now: datetime
) -> DataFrame:
    """Load event lines. Return every line with its outcome and, if inserted, its assigned id.

    A valid line is inserted unless it references an item that is not in the catalogue (``unknown_content``).
    """

    def assign_outcomes(existing: DataFrame) -> DataFrame:
        items = warehouse.catalogue.settled().select(
            col("id").alias("item"), lit(True).alias("is_known")
        )
        joined = lookup_join(
            lines.withColumn("item", lower("content_id")), items, ["item"]
        )
        foreign_key_violation = when(
            col("item").isNotNull() & col("is_known").isNull(), "unknown_content"
        )
        outcome = coalesce(
            first_violation(event_rules()), foreign_key_violation, lit(INSERTED)
        )
        is_inserted = col("outcome") == INSERTED
        with cached(
            joined.select(*lines.columns, outcome.alias("outcome"))
        ) as validated:
            lines_with_ids = with_serial_ids(
                validated, existing, "line_no", is_inserted
            )
        normalized_ids = {
            name: when(is_inserted, lower(name)).otherwise(col(name))
            for name in ("content_id", "user_id")
        }
        return lines_with_ids.withColumns(
            {**normalized_ids, "event_ts": coalesce("event_ts", when(is_inserted, now))}
        )

    return warehouse.events.load(load_name, assign_outcomes)
