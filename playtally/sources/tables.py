"""Readers for source tables and staging files, from a data directory or a database.

A data directory holds one Parquet file or directory per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from playtally.schemas import (
    CONTENT,
    CONTENT_LOAD,
    EVENT,
    EVENT_LOAD,
    MESSAGE,
    select_fields,
)
from playtally.session import shuffle_partitions

# Contents of a data directory: two exports, two staging files and seven archived topics.
TABLES = {
    "content_catalog": CONTENT,
    "engagement_events": EVENT,
    "content_staging": CONTENT_LOAD,
    "event_staging": EVENT_LOAD,
    "content_cdc_log": MESSAGE,
    "content_upsert_log": MESSAGE,
    "event_cdc_log": MESSAGE,
    "event_json_log": MESSAGE,
    "event_mixed_log": MESSAGE,
    "content_redelivery_log": MESSAGE,
    "event_redelivery_log": MESSAGE,
}


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the selected columns of a Parquet file or directory tree using its declared schema."""
    read_schema = select_fields(schema, *columns) if columns else schema
    return (
        spark.read.schema(read_schema).option("recursiveFileLookup", True).parquet(path)
    )


def read_load(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a staging file of numbered lines, dropping exact duplicates caused by redelivery."""
    return read_table(spark, path, schema).distinct()


def read_named(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read one of the ``TABLES`` from a data directory, as stored."""
    return read_table(
        spark, f"{data_dir}/{table_name}.parquet", TABLES[table_name], columns
    )


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue export, which has one row per item."""
    return read_named(spark, data_dir, "content_catalog")


def read_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns (all by default) of the telemetry export, which has one row per event."""
    return read_named(spark, data_dir, "engagement_events", columns)


def read_content_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue rows staged for insert."""
    return read_load(spark, f"{data_dir}/content_staging.parquet", CONTENT_LOAD)


def read_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events staged for insert."""
    return read_load(spark, f"{data_dir}/event_staging.parquet", EVENT_LOAD)


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    split_column: str,
    connections: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns of ``schema`` over JDBC in parallel, partitioned on an auto-increment column.

    Rows inserted after this call are excluded, so reads of a growing table are repeatable.
    """

    def read_jdbc(**extra_options: object) -> DataFrame:
        return spark.read.load(
            format="jdbc", url=url, **(options or {}), **extra_options
        )

    lower_bound, upper_bound = read_jdbc(
        query=f"SELECT MIN({split_column}) AS low, MAX({split_column}) AS high FROM {table}"
    ).first()
    df = read_jdbc(
        dbtable=table,
        partitionColumn=split_column,
        lowerBound=lower_bound or 0,
        upperBound=upper_bound or 0,
        numPartitions=connections or shuffle_partitions(spark),
        fetchsize=10_000,
    )
    return as_declared(df.filter(col(split_column) <= lit(upper_bound)), schema)


def as_declared(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` and cast them to their declared types."""
    return df.select(
        *[col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )
