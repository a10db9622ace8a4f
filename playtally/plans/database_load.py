"""Load staged items and events into the source database, where CDC propagates them downstream.

Lines are validated against the existing database rows with the same rules as warehouse loads. A *journal*
directory stores each line's outcome, the quarantined lines and the completed loads. The job assigns event ids
itself, so no other writer may insert events while it runs, and the table's sequence must be advanced afterwards.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from playtally.operators.picks import filter_by_serial_ids
from playtally.plans.loading import (
    INSERTED,
    ResumableLoadTable,
    Warehouse,
    load_content,
    load_events,
)
from playtally.scratch import materialize
from playtally.sinks.database import DATABASE_TABLES, EVENT_TABLE, ITEM_TABLE, Database


class DatabaseTable(ResumableLoadTable):
    """A database table whose loads are tracked in the journal."""

    def __init__(
        self, spark: SparkSession, journal: str, database: Database, name: str
    ) -> None:
        super().__init__(spark, f"{journal}/{name}", DATABASE_TABLES[name])
        self._database, self._name = database, name

    def read(self) -> DataFrame:
        """Read the table's current rows from the database."""
        return self._database.read(self._name)

    def append(self, df: DataFrame, load_name: str) -> DataFrame:
        """Insert the rows not already written by an earlier attempt, then mark the load as complete."""
        if load_name not in self.loads():
            existing = (
                filter_by_serial_ids(df)(self.read())
                if self._name == EVENT_TABLE
                else self.read()
            )
            # Materialize first so a retried task does not rerun the anti join against a table it has modified.
            missing = materialize(
                df.join(existing, "id", "left_anti").select(*self.schema.names)
            )
            self._database.insert(self._name, missing)
        return super().append(df, load_name)


class DatabaseWarehouse(Warehouse):
    """A warehouse whose catalogue and event tables are backed by the database."""

    def __init__(self, spark: SparkSession, journal: str, database: Database) -> None:
        super().__init__(spark, journal)
        self.catalogue = DatabaseTable(spark, journal, database, ITEM_TABLE)
        self.events = DatabaseTable(spark, journal, database, EVENT_TABLE)


def load_items_and_events(
    warehouse: Warehouse,
    item_lines: DataFrame,
    event_lines: DataFrame,
    load_name: str,
    now: datetime,
) -> dict[str, int]:
    """Load items first, since events may reference them, then events. Return the inserted row counts."""
    outcomes = {
        "items": load_content(warehouse, item_lines, load_name, now),
        "events": load_events(warehouse, event_lines, load_name, now),
    }
    return {
        name: lines.filter(col("outcome") == INSERTED).count()
        for name, lines in outcomes.items()
    }


def summarize_catalogue_load(warehouse: Warehouse, load_name: str) -> DataFrame:
    """Return each item with its total ``events``; ``is_new`` and ``new_events`` show what this load inserted."""
    new_items = warehouse.catalogue.read_load(load_name).select(
        "id", lit(True).alias("is_new")
    )
    # A load's event ids are consecutive, so a range check avoids a join with the event table.
    min_id, max_id = (
        warehouse.events.read_load(load_name).agg(F.min("id"), F.max("id")).first()
    )
    event_counts = (
        warehouse.events.read()
        .groupBy("content_id")
        .agg(
            count("*").alias("events"),
            count_if(col("id").between(min_id, max_id)).alias("new_events"),
        )
    )
    items = warehouse.catalogue.read().join(new_items, "id", "left")
    items_with_counts = items.join(
        event_counts.withColumnRenamed("content_id", "id"), "id", "left"
    )
    return items_with_counts.fillna({"is_new": False, "events": 0, "new_events": 0})
