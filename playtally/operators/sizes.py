"""File-based DataFrame size estimates, used to decide when to broadcast, repartition or materialize.

A source of unknown size, such as a broker or a database, is treated as very large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, count, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from playtally.scratch import materialize

SMALL_INPUT_BYTES = "spark.playtally.smallInputBytes"

_KIB, _MIB = 1024, 1024 * 1024
_DEFAULT_SMALL_INPUT_BYTES = 8 * _MIB
# Spark's minimum file split size, which takes several seconds to parse.
_MIN_SPLIT_BYTES = 4 * _MIB
# Parsing this much compressed JSON takes about as long as starting a task.
_PARSE_BYTES_PER_TASK = 128 * _KIB
# Repartitioning is worth the shuffle if it increases parallelism by at least this factor.
_MIN_PARALLELISM_GAIN = 1.5
_MEASURE_THRESHOLD_MULTIPLIER = 6
_MAX_BROADCAST_ROWS = 1_000_000
_MAX_BROADCAST_BYTES = 96 * _MIB
# Fixed size of each field in an in-memory row, excluding variable-length data such as strings.
_SLOT_BYTES = 8


def is_small(df: DataFrame) -> bool:
    """Return whether the total input of ``df`` is small enough for a single task."""
    limit = df.sparkSession.conf.get(SMALL_INPUT_BYTES, str(_DEFAULT_SMALL_INPUT_BYTES))
    return _input_bytes(df) < int(limit)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Compressed files can expand to any size, so file sizes only decide which DataFrames are worth measuring.
    Avoiding a fact table shuffle is worth more than the session's broadcast threshold assumes, so
    DataFrames up to a few times that threshold are measured.
    """
    if not estimate_fits_broadcast(df, _MEASURE_THRESHOLD_MULTIPLIER):
        return False
    row_bytes = sum(
        _value_bytes(df[index], field.dataType) for index, field in enumerate(df.schema)
    )
    row_count, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return (
        row_count <= _MAX_BROADCAST_ROWS and (total_bytes or 0) <= _MAX_BROADCAST_BYTES
    )


def estimate_fits_broadcast(df: DataFrame, multiplier: int = 1) -> bool:
    """Return whether Spark's size estimate for ``df`` is at most ``multiplier`` times the broadcast threshold."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        estimated_bytes
        <= multiplier * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive parsing if the input files are too small to use every core.

    Larger inputs are returned unchanged, so the shuffle volume is bounded by the cluster size.
    ``keys`` should uniquely identify a row.
    """
    input_bytes = _input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = 1 + input_bytes // _MIN_SPLIT_BYTES
    num_partitions = min(num_cores, input_bytes // _PARSE_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions >= _MIN_PARALLELISM_GAIN * num_splits
        else df
    )


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless its input is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    payload_bytes = lit(0).cast("long")
    if isinstance(data_type, StructType):
        payload_bytes += sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            payload_bytes,
            lambda acc, element: acc + _value_bytes(element, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType, MapType, VariantType)):
        payload_bytes += octet_length(value.cast("string"))
    return coalesce(payload_bytes, lit(0)) + _SLOT_BYTES


def _input_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).computeStats().sizeInBytes())
        for index in range(sources.size())
    )
