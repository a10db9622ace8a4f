"""Mutable tables backed by Parquet.

Parquet cannot be updated in place, so every write adds one named directory. Writing to an existing
name is a no-op, which makes restarted loads and replayed micro-batches idempotent. Each table
expects a single writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from playtally.operators.changelog import last_per_key
from playtally.operators.picks import Transform
from playtally.schemas import LOG_ORDER, LOG_METADATA, build_schema
from playtally.sinks.files import publish_once
from playtally.storage import Location, ManagedFolders


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune the joins and unions that use it."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_frame(spark, schema)
    )


class AppendTable:
    """An append-only table made up of named loads.

    ``base`` holds rows that are included in reads but stored elsewhere, so a large export does not
    have to be copied before the first load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        base: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.base = base

    def create(self) -> None:
        """Create the table if it does not exist; raise if it exists with a different schema."""
        declared_schema = self.schema.simpleString()
        stored_schema = Location(self.spark, f"{self.path}/_definition").text_or_create(
            declared_schema
        )
        if stored_schema != declared_schema:
            raise ValueError(
                f"{self.path} is defined as {stored_schema}, not as {declared_schema}"
            )

    def loads(self) -> list[str]:
        """List the names of the loads in the table."""
        return [
            name.removeprefix("load-")
            for name in Location(self.spark, self.path).names("load-")
        ]

    def append(self, df: DataFrame, load_name: str) -> DataFrame:
        """Append rows unless a load with this name already exists, and return that load's stored rows."""
        publish_once(df.select(*self.schema.names), self._folder(load_name))
        return self.read_load(load_name)

    def read_load(self, load_name: str) -> DataFrame:
        """Read the rows of a single load."""
        return read_folders(self.spark, self.schema, [self._folder(load_name)])

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later loads do not appear in the returned DataFrame."""
        df = read_folders(
            self.spark,
            self.schema,
            [self._folder(load_name) for load_name in self.loads()],
        )
        return df if self.base is None else self.base.unionByName(df)

    def _folder(self, load_name: str) -> str:
        if not re.fullmatch(r"[\w.-]+", load_name):
            raise ValueError(
                f"a load name may hold letters, digits, '_', '.' and '-', unlike {load_name!r}"
            )
        return f"{self.path}/load-{load_name}"


class BatchLog:
    """An append-only streaming sink with one directory per micro-batch, readable as plain Parquet."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it already exists, and return its stored rows."""
        batch_path = f"{self.path}/batch={batch_id:010d}"
        publish_once(df.select(*self.schema.names), batch_path)
        return read_folders(self.spark, self.schema, [batch_path])

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not Location(self.spark, self.path).exists():
            return empty_frame(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )


class _BatchRange(NamedTuple):
    """The inclusive range of micro-batch IDs stored in one directory."""

    first: int
    last: int


class BatchTable:
    """A state table that a stream appends to and reads back, with one directory per micro-batch.

    ``combine`` merges the rows of several batches into one row per key, for example by summing or by
    keeping the latest. It must be associative. It runs at read time (merge-on-read), so write cost
    scales with the batch size rather than the table size. Whenever ``FAN_IN`` adjacent directories
    with equally sized batch ranges are complete, they are compacted into one, which keeps both the
    directory count and write amplification logarithmic in the number of batches. Compacted
    directories are sorted by ``sort_key``, so range filters on that column skip most files.
    """

    FAN_IN = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Transform | None = None,
        sort_key: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.combine, self.sort_key = combine, sort_key
        self._written = ManagedFolders()

    def write(
        self, df: DataFrame, batch_id: int, retain: Transform | None = None
    ) -> DataFrame:
        """Write a batch of already combined rows and return them as stored.

        ``retain`` selects the rows to keep when older directories are compacted.
        """
        if batch_id and batch_id % self.FAN_IN == 0:
            self._fold_before(batch_id, retain)
        self._publish(df, _BatchRange(batch_id, batch_id))
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by the current batch."""
        return read_folders(
            self.spark, self.schema, [self._folder(_BatchRange(batch_id, batch_id))]
        )

    def read(
        self, before: int | None = None, pick: Transform | None = None
    ) -> DataFrame:
        """Return the combined rows of all batches, or of those ``before`` a batch ID.

        ``pick`` filters by key before rows are combined, so excluded keys are never shuffled.
        """
        ranges = [
            r
            for r in self._current(self._spans())
            if before is None or r.first < before
        ]
        if ranges and before is not None and ranges[-1].last >= before:
            raise ValueError(
                f"{self.path} no longer holds its state before batch {before}"
            )
        return self._combined(ranges, pick)

    def next_batch(self) -> int:
        """Return the next batch ID, for non-streaming writers."""
        return max((r.last + 1 for r in self._spans()), default=0)

    def _combined(self, ranges: list[_BatchRange], pick: Transform | None) -> DataFrame:
        df = read_folders(self.spark, self.schema, [self._folder(r) for r in ranges])
        if pick and ranges:
            df = pick(df)
        if self.combine and len(ranges) > 1:
            df = self.combine(df)
        return df.select(*self.schema.names)

    def _fold_before(self, batch_id: int, retain: Transform | None) -> None:
        # Exclude the current batch from compaction: a replay needs the table state from before it.
        num_batches = self.FAN_IN
        while batch_id % (num_batches * self.FAN_IN) == 0:
            num_batches *= self.FAN_IN
        target_range = _BatchRange(batch_id - num_batches, batch_id - 1)
        stored_ranges = self._spans()
        active_ranges = self._current(stored_ranges)
        # Delete directories superseded by the previous compaction; their readers have had time to finish.
        self._written.remove(
            self.spark,
            [self._folder(r) for r in stored_ranges if r not in active_ranges],
        )
        df = self._combined(
            [
                r
                for r in active_ranges
                if target_range.first <= r.first <= target_range.last
            ],
            None,
        )
        self._publish(self._laid_out(retain(df) if retain else df), target_range)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        if self.sort_key is None:
            return df.hint("rebalance")
        # Salt with a row hash so that rows with the same sort key can span several files.
        return df.repartitionByRange(
            self.sort_key, F.hash(*df.columns)
        ).sortWithinPartitions(self.sort_key)

    def _publish(self, df: DataFrame, batch_range: _BatchRange) -> None:
        if publish_once(df.select(*self.schema.names), self._folder(batch_range)):
            self._written.add(self._folder(batch_range))

    def _spans(self) -> list[_BatchRange]:
        dir_names = Location(self.spark, self.path).names("batches-")
        return [_BatchRange(*map(int, name.split("-")[1:])) for name in dir_names]

    @staticmethod
    def _current(ranges: list[_BatchRange]) -> list[_BatchRange]:
        """Return the batch ranges that are not superseded by a wider range."""
        active_ranges: list[_BatchRange] = []
        for batch_range in sorted(ranges, key=lambda r: (r.first, -r.last)):
            if not active_ranges or batch_range.first > active_ranges[-1].last:
                active_ranges.append(batch_range)
        return active_ranges

    def _folder(self, batch_range: _BatchRange) -> str:
        return f"{self.path}/batches-{batch_range.first:010d}-{batch_range.last:010d}"


def sum_by_key(keys: Sequence[str], *measures: str) -> Transform:
    """Return a transform that groups by ``keys`` and sums ``measures``."""
    return lambda df: df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in measures]
    )


class KeyedTable:
    """A table with one row per key, maintained by upserts and deletes (last write wins, in log order).

    ``base`` is the initial snapshot from before the first change. It is read in place, not copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        base: DataFrame | None = None,
    ) -> None:
        self.path = path
        self.schema = schema
        self.key = key
        self.base = base
        change_schema = build_schema(schema, LOG_METADATA, deleted="boolean")
        self._changes = BatchTable(
            spark, path, change_schema, lambda df: last_per_key(df, [key]), sort_key=key
        )

    def apply(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Apply a batch of changes and return the latest change for each key in the batch."""
        changes = changes.select(*self.schema.names, *LOG_ORDER, "deleted")
        return self._changes.write(last_per_key(changes, [self.key]), batch_id)

    def next_batch(self) -> int:
        """Return the next batch ID, for non-streaming writers."""
        return self._changes.next_batch()

    def last_changes(
        self, before: int | None = None, pick: Transform | None = None
    ) -> DataFrame:
        """Return the latest change for each key, including deletes."""
        return self._changes.read(before, pick)

    def read(
        self, before: int | None = None, pick: Transform | None = None
    ) -> DataFrame:
        """Return the current, non-deleted rows; see ``BatchTable.read`` for the arguments."""
        changes = self.last_changes(before, pick)
        upserts = changes.filter(~col("deleted")).select(*self.schema.names)
        if self.base is None:
            return upserts
        base_df = pick(self.base) if pick else self.base
        return upserts.unionByName(base_df.join(changes, self.key, "left_anti"))


class GroupedTable:
    """A table in which each batch overwrites whole groups, such as all ranks of one leaderboard."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        group_keys: Sequence[str],
    ) -> None:
        self.path = path
        self.schema = schema
        self.group = list(group_keys)
        self._versions = BatchTable(
            spark, path, build_schema(schema, batch_id="long"), self._newest
        )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the stored rows of every group present in ``df``."""
        self._versions.write(
            df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )

    def read(
        self, before: int | None = None, pick: Transform | None = None
    ) -> DataFrame:
        """Return the current rows; see ``BatchTable.read`` for the arguments."""
        return self._versions.read(before, pick).drop("batch_id")

    def _newest(self, df: DataFrame) -> DataFrame:
        # Wrap the group keys in a struct to make the join null-safe.
        df = df.withColumn("_group", struct(*self.group))
        latest_batches = df.groupBy("_group").agg(F.max("batch_id").alias("batch_id"))
        return df.join(latest_batches, ["_group", "batch_id"], "left_semi")
