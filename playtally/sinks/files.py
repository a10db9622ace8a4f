"""Atomic writes of Parquet tables.

Rows are written to a hidden staging directory that is renamed on completion, so a failed job leaves
no partial table and never modifies an existing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playtally.storage import Location, staging_path

DATE_COLUMN = "event_date"


def with_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Mark ``key`` as the primary key in its column metadata, which is persisted with the table schema."""
    return df.withMetadata(key, {"primary_key": True})


def write_staging(df: DataFrame, path: str, by_date: bool = False) -> Location:
    """Write ``df`` to a hidden staging directory next to ``path``, optionally partitioned by ``event_date``."""
    staging_dir = staging_path(path)
    if by_date:
        # Rebalancing coalesces small date partitions into few files and splits skewed ones across tasks.
        df.hint("rebalance", DATE_COLUMN).write.partitionBy(DATE_COLUMN).parquet(
            staging_dir
        )
    else:
        df.write.parquet(staging_dir)
    return Location(df.sparkSession, staging_dir)


def publish_once(df: DataFrame, path: str, by_date: bool = False) -> bool:
    """Write a table unless it already exists. Return whether it was written."""
    if Location(df.sparkSession, path).exists():
        return False
    write_staging(df, path, by_date).move_to(path)
    return True


def publish(df: DataFrame, path: str, by_date: bool = False) -> DataFrame:
    """Write a new table and read it back. Raise ``FileExistsError`` if ``path`` already exists."""
    if not publish_once(df, path, by_date):
        raise FileExistsError(f"{path} exists already; tables are never overwritten")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
