"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.definitions import load_sql_definition
from playtally.operators.sizes import SMALL_INPUT_BYTES
from playtally.operators.skew import HOT_GROUP_ROWS, HOT_GROUP_SHARE
from playtally.schemas import EVENT, MESSAGE
from playtally.scratch import scratch_scope

BASE_TIME = datetime(2025, 3, 10)

# Force the large-input code paths: treat no input as small, disable auto-broadcast joins, and treat groups of a few rows as skewed.
HUGE_INPUT_SETTINGS = {
    SMALL_INPUT_BYTES: "0",
    HOT_GROUP_ROWS: "8",
    HOT_GROUP_SHARE: "0.03",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def timestamp_at(seconds: float) -> datetime:
    """Return ``BASE_TIME`` plus the given number of seconds."""
    return BASE_TIME + timedelta(seconds=seconds)


def iso_timestamp_at(seconds: float) -> str:
    return timestamp_at(seconds).isoformat() + "Z"


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build an events DataFrame from dicts. ``id`` defaults to the 1-based row number and ``event_ts`` to ``BASE_TIME``."""
    return make_df(
        spark,
        (
            {"id": event_id, "event_ts": BASE_TIME, **row}
            for event_id, row in enumerate(rows, 1)
        ),
        EVENT,
    )


def encode_value(value: object) -> bytes | None:
    """Return bytes and None unchanged, encode strings as UTF-8, and serialize anything else as JSON."""
    if value is None or isinstance(value, bytes):
        return value
    return (value if isinstance(value, str) else json.dumps(value)).encode()


def message(
    offset: int,
    value: object,
    key: object = None,
    seconds: float | None = None,
    partition: int = 0,
) -> dict:
    """Build a topic message logged ``seconds`` after ``BASE_TIME``. ``seconds`` defaults to ``offset``."""
    return {
        "log_ts": timestamp_at(offset if seconds is None else seconds),
        "log_partition": partition,
        "log_offset": offset,
        "topic": "test",
        "msg_key": encode_value(key),
        "msg_value": encode_value(value),
    }


def make_messages_df(spark: SparkSession, values: Iterable[object]) -> DataFrame:
    return make_df(
        spark, (message(offset, value) for offset, value in enumerate(values)), MESSAGE
    )


def make_cdc_envelope(op: str, **row: object) -> dict:
    """Build a change data capture (CDC) envelope."""
    return {
        "op": op,
        "before": row if op == "d" else None,
        "after": None if op == "d" else row,
    }


def append_messages(topic_dir: Path, messages: Iterable[dict] | pa.Table) -> None:
    """Append messages to a topic directory as one Parquet file, ordered after the existing files."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(topic_dir.iterdir()))
    path = topic_dir / f"{file_index:04d}.parquet"
    pq.write_table(
        (
            messages
            if isinstance(messages, pa.Table)
            else make_arrow_table(messages, MESSAGE)
        ),
        path,
    )
    # The streaming file source orders files by modification time, which can tie for consecutive writes.
    os.utime(path, (BASE_TIME.timestamp() + file_index,) * 2)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding error."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, query: Callable, data_dir: str) -> None:
    """Assert that ``df`` has the columns and rows produced by running the query's SQL definition in DuckDB."""
    expected = connect_duckdb(data_dir).sql(load_sql_definition(query))
    assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def run_checks_concurrently(
    request: pytest.FixtureRequest, spark: SparkSession, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` on the ``name`` parameter of each selected test that uses the calling fixture, and return futures by name.

    Spark query planning dominates the runtime on small data, so the checks run concurrently.
    """

    def check_in_scratch_scope(name: str) -> None:
        with scratch_scope(spark):
            check(name)

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check_in_scratch_scope, name) for name in names}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-14)
    return actual == expected
