"""Partitioned message logs backed by Kafka or Parquet, with a common batch and streaming interface.

Every topic exposes the columns of ``schemas.MESSAGE``. Messages written by a job also carry the timestamp,
partition and offset of their source message, so downstream stages can preserve the original log order.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from datetime import datetime
from typing import Literal
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
)

from playtally.operators.ordered import ROWS_PER_TASK, row_index_in_partition
from playtally.operators.sizes import repartition_small_input, materialize_if_needed
from playtally.schemas import LOG_ORDER, LOG_POSITION, MESSAGE, build_schema
from playtally.session import shuffle_partitions
from playtally.sinks.files import publish_once
from playtally.storage import Location

# Starting position: the earliest or latest offset, or each partition's first message at or after a timestamp.
Start = Literal["earliest", "latest"] | datetime

_ORIGIN = build_schema(origin_partition="integer", origin_offset="long")
_STORED = build_schema(MESSAGE, _ORIGIN)
_START_OFFSETS = build_schema(log_partition="integer", first_offset="long")
_KAFKA_SCHEME = "kafka://"
_KAFKA_RECORDS_PER_TASK = 500_000
# By default, a micro-batch is limited to about one task's worth of input per shuffle partition.
_FILE_BYTES_PER_TASK = 64 * 1024 * 1024

# ``batch_limit`` value that disables rate limiting, so each micro-batch reads all available messages.
UNLIMITED = 0


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet file, or by a directory of files appended in log order."""

    path: str
    start: Start = "earliest"
    # Maximum number of files per micro-batch.
    batch_limit: int | None = None
    # Partition count, fixed on the first write. Defaults to the number of shuffle partitions.
    partitions: int | None = None

    @property
    def folders(self) -> list[str]:
        """The directories modified by writes to this topic."""
        return [self.path]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""
        messages = self._all(spark)
        if self.start == "earliest":
            return messages
        return self._from_offsets(
            messages, materialize_if_needed(self._start_offsets(spark))
        )

    def stream(self, spark: SparkSession, offsets_path: str) -> DataFrame:
        """Read the topic as a stream. Starting offsets are resolved once and saved to ``offsets_path``."""
        path = self.path
        if Location(spark, path).is_file():
            # The file source requires a directory or a glob, so match a single file with a glob.
            directory, filename = posixpath.split(path)
            path = posixpath.join(directory, f"{{{filename}}}")
        reader = spark.readStream.schema(_STORED).option("recursiveFileLookup", True)
        if self.batch_limit:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        elif self.batch_limit is None:
            reader = reader.option(
                "maxBytesPerTrigger", _FILE_BYTES_PER_TASK * shuffle_partitions(spark)
            )
        messages = reader.parquet(path)
        if self.start == "earliest":
            return messages
        publish_once(self._start_offsets(spark), offsets_path)
        return self._from_offsets(
            messages, spark.read.schema(_START_OFFSETS).parquet(offsets_path)
        )

    def write(self, messages: DataFrame, batch_id: int, keyed: bool) -> None:
        """Append a batch with exactly-once semantics. See ``assign_partitions`` for the partitioning."""
        records = assign_partitions(
            messages, self._partition_count(messages.sparkSession), keyed
        ).select(
            "log_ts",
            spark_partition_id().alias("log_partition"),
            (batch_id * ROWS_PER_TASK + row_index_in_partition()).alias("log_offset"),
            lit(posixpath.basename(self.path.rstrip("/"))).alias("topic"),
            "msg_key",
            "msg_value",
            col("log_partition").alias("origin_partition"),
            col("log_offset").alias("origin_offset"),
        )
        publish_once(records, f"{self.path}/batch-{batch_id:010d}")

    def _partition_count(self, spark: SparkSession) -> int:
        # Persist the count with the topic so that a key maps to the same partition across restarts.
        requested_count = self.partitions or shuffle_partitions(spark)
        return int(
            Location(spark, f"{self.path}/_partitions").text_or_create(
                str(requested_count)
            )
        )

    def _all(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(_STORED)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def _start_offsets(self, spark: SparkSession) -> DataFrame:
        if self.start == "latest":
            messages = self._all(spark)
            first_offset = F.max("log_offset") + 1
        else:
            messages = self._all(spark).filter(col("log_ts") >= self.start)
            first_offset = F.min("log_offset")
        return messages.groupBy("log_partition").agg(first_offset.alias("first_offset"))

    def _from_offsets(self, messages: DataFrame, offsets: DataFrame) -> DataFrame:
        # Partitions without a starting offset are filtered by the start timestamp, or read in full for "latest".
        fallback_condition = (
            lit(True) if self.start == "latest" else col("log_ts") >= self.start
        )
        is_in_range = coalesce(
            col("log_offset") >= col("first_offset"), fallback_condition
        )
        return (
            messages.join(offsets, "log_partition", "left")
            .filter(is_in_range)
            .select(*_STORED.names)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    start: Start = "earliest"
    # Maximum number of messages per micro-batch.
    batch_limit: int | None = None
    # Number of write tasks. Defaults to the number of shuffle partitions.
    partitions: int | None = None
    # Kafka client properties, such as ``security.protocol``, as name-value pairs.
    client_settings: tuple[tuple[str, str], ...] = ()

    @property
    def folders(self) -> list[str]:
        """The directories modified by writes to this topic (none for Kafka)."""
        return []

    def read_options(self) -> dict[str, str]:
        """Build the Kafka source options. Large partitions are split across multiple tasks."""
        options = {
            **self._client_options(),
            "subscribe": self.name,
            "includeHeaders": "true",
            "maxRecordsPerPartition": str(_KAFKA_RECORDS_PER_TASK),
        }
        if isinstance(self.start, datetime):
            options["startingTimestamp"] = str(round(self.start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = self.start
        return options

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, spark: SparkSession, offsets_path: str) -> DataFrame:
        """Read the topic as a stream. The connector checkpoints its starting offsets, so ``offsets_path`` is unused."""
        reader = spark.readStream.format("kafka").options(**self.read_options())
        if self.batch_limit != UNLIMITED:
            limit = self.batch_limit or _KAFKA_RECORDS_PER_TASK * shuffle_partitions(
                spark
            )
            reader = reader.option("maxOffsetsPerTrigger", limit)
        return from_kafka_records(reader.load())

    def write(self, messages: DataFrame, batch_id: int, keyed: bool) -> None:
        """Append a batch with at-least-once semantics."""
        options = {**self._client_options(), "topic": self.name}
        if not keyed:
            options["kafka.partitioner.class"] = (
                "org.apache.kafka.clients.producer.RoundRobinPartitioner"
            )
        records = to_kafka_records(assign_partitions(messages, self.partitions, keyed))
        records.write.format("kafka").options(**options).save()

    def _client_options(self) -> dict[str, str]:
        return {
            f"kafka.{name}": value
            for name, value in (
                ("bootstrap.servers", self.servers),
                *self.client_settings,
            )
        }


Topic = FileTopic | KafkaTopic


def open_topic(
    location: str,
    start: Start = "earliest",
    batch_limit: int | None = None,
    partitions: int | None = None,
) -> Topic:
    """Return the topic for a ``kafka://host:port/name?client.setting=value`` URL or a file system path."""
    if location.startswith(_KAFKA_SCHEME):
        url = urlsplit(location)
        servers = url.netloc
        name = url.path.removeprefix("/")
        if not servers or not name:
            raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, got {location}")
        return KafkaTopic(
            servers, name, start, batch_limit, partitions, tuple(parse_qsl(url.query))
        )
    return FileTopic(location, start, batch_limit, partitions)


def repartition_for_parsing(messages: DataFrame) -> DataFrame:
    """Repartition small inputs so that decoding uses all available cores."""
    return repartition_small_input(messages, *LOG_POSITION)


def assign_partitions(
    messages: DataFrame, partitions: int | None, keyed: bool
) -> DataFrame:
    """Repartition by message key if ``keyed``, otherwise round-robin, and sort each partition in log order."""
    num_partitions = partitions or shuffle_partitions(messages.sparkSession)
    partitioned = (
        messages.repartition(num_partitions, "msg_key")
        if keyed
        else messages.repartition(num_partitions)
    )
    return partitioned.sortWithinPartitions(*LOG_ORDER)


def with_origin_position(messages: DataFrame) -> DataFrame:
    """Replace each derived message's partition and offset with those of its source message."""
    return messages.withColumns(
        {
            "log_partition": coalesce("origin_partition", "log_partition"),
            "log_offset": coalesce("origin_offset", "log_offset"),
        }
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""

    def get_header(name: str) -> Column:
        matching_headers = F.filter("headers", lambda header: header["key"] == name)
        return get(matching_headers, 0)["value"].cast("string")

    return records.select(
        coalesce(
            timestamp_micros(get_header("origin_micros").try_cast("long")), "timestamp"
        ).alias("log_ts"),
        col("partition").alias("log_partition"),
        col("offset").alias("log_offset"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        *[
            get_header(field.name).try_cast(field.dataType).alias(field.name)
            for field in _ORIGIN
        ],
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, with the source timestamp, partition and offset as headers."""
    origin_columns = {
        "origin_micros": unix_micros("log_ts"),
        "origin_partition": col("log_partition"),
        "origin_offset": col("log_offset"),
    }
    headers = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in origin_columns.items()
    ]
    return messages.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        array(*headers).alias("headers"),
    )
