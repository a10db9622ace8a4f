"""The source database that load jobs insert into, with JDBC and file-backed implementations."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from playtally.schemas import CONTENT, EVENT
from playtally.sinks.tables import AppendTable
from playtally.sources.tables import as_declared, read_database_table

ITEM_TABLE = "content"
EVENT_TABLE = "engagement_events"
DATABASE_TABLES = {ITEM_TABLE: CONTENT, EVENT_TABLE: EVENT}


class Database(Protocol):
    """A database containing the ``DATABASE_TABLES``."""

    def read(self, table: str) -> DataFrame:
        """Read a table, returning each row exactly once."""

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert rows. Not atomic: a failure may leave a partial write."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A PostgreSQL database, limited to ``connections`` at a time. Requires its JDBC driver on the classpath."""

    spark: SparkSession
    url: str
    connections: int = 16
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, table: str) -> DataFrame:
        """Read a table, range-partitioned by serial id for events and by UUID for items."""
        if table == EVENT_TABLE:
            return read_database_table(
                self.spark, self.url, table, EVENT, "id", self.connections, self.options
            )
        predicates = uuid_ranges("id", self.connections)
        properties = {"fetchsize": "10000", **self.options}
        return as_declared(
            self.spark.read.jdbc(
                self.url, table, predicates=predicates, properties=properties
            ),
            CONTENT,
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert rows using one transaction per task."""
        # Send strings untyped so that PostgreSQL casts them for UUID and JSON columns.
        properties = {
            "stringtype": "unspecified",
            "numPartitions": str(self.connections),
            **self.options,
        }
        df.write.jdbc(self.url, table, mode="append", properties=properties)


class FolderDatabase:
    """A file-backed database that needs no server. Initial rows come from ``exports``, which are read in place."""

    def __init__(
        self, spark: SparkSession, path: str, exports: Mapping[str, DataFrame]
    ) -> None:
        self._tables = {
            name: AppendTable(spark, f"{path}/{name}", schema, exports.get(name))
            for name, schema in DATABASE_TABLES.items()
        }

    def read(self, table: str) -> DataFrame:
        """Return the table's current rows."""
        return self._tables[table].read()

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows. Like a database insert, this is not idempotent."""
        self._tables[table].append(df, uuid.uuid4().hex)


def uuid_ranges(column: str, num_ranges: int) -> list[str]:
    """Return SQL predicates that split the UUID space into ``num_ranges`` equal, non-overlapping ranges."""
    bounds = [2**128 * i // num_ranges for i in range(num_ranges + 1)]
    return [
        f"{column} BETWEEN '{uuid.UUID(int=start)}' AND '{uuid.UUID(int=end - 1)}'"
        for start, end in itertools.pairwise(bounds)
    ]
