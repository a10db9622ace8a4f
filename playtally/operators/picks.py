"""Filters that select the rows of a large stored table that are relevant to a batch.

Serial ids and timestamps increase as a table grows, so the relevant rows are concentrated in a few files.
Range predicates let the scan skip the other files using their statistics. The cost of a batch then
depends on how far back its oldest rows go, not on the total size of the table.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log,
    percentile_approx,
    signum,
    timestamp_micros,
    unix_micros,
)

from playtally.functions.times import MICROS_PER_SECOND
from playtally.operators.joins import lookup_join
from playtally.operators.sizes import is_small

Transform = Callable[[DataFrame], DataFrame]

# Maximum number of values pushed down to a scan as an IN predicate.
_MAX_PUSHDOWN_VALUES = 512


def filter_by_keys(keys_df: DataFrame, *keys: str) -> Transform:
    """Return a semi-join transform that keeps all rows whose ``keys`` occur in ``keys_df``, including duplicates."""
    return lambda df: lookup_join(
        df, keys_df.select(*keys).distinct(), keys, "left_semi"
    )


def filter_by_values(keys_df: DataFrame, key: str) -> Transform:
    """Like ``filter_by_keys``, for a table's sort key whose values do not cluster, such as a UUID.

    A small set of values is pushed down as an IN predicate, so the scan skips files with no matches.
    """

    def apply_filter(df: DataFrame) -> DataFrame:
        if not is_small(df):
            values = (
                keys_df.select(key).dropna().distinct().take(_MAX_PUSHDOWN_VALUES + 1)
            )
            if len(values) <= _MAX_PUSHDOWN_VALUES:
                return df.filter(col(key).isin([value for (value,) in values]))
        return filter_by_keys(keys_df, key)(df)

    return apply_filter


def filter_by_serial_ids(keys_df: DataFrame, key: str = "id") -> Transform:
    """Like ``filter_by_keys``, for a serial key. Uses range predicates for data skipping."""
    range_filter = filter_by_ranges(keys_df, col(key), col(key).between)
    return lambda df: range_filter(df).join(
        keys_df.select(key).distinct(), key, "left_semi"
    )


def filter_by_keys_and_time(
    events: DataFrame, keys: list[str], start: str, end: str, reach_seconds: int
) -> Transform:
    """Like ``filter_by_keys``, but may drop rows whose interval is over ``reach_seconds`` from every ``event_ts``."""
    margin = reach_seconds * MICROS_PER_SECOND

    def overlaps(lower: int, upper: int) -> Column:
        earliest = timestamp_micros(lit(lower - margin))
        latest = timestamp_micros(lit(upper + margin))
        return (col(end) >= earliest) & (col(start) <= latest)

    range_filter = filter_by_ranges(events, unix_micros("event_ts"), overlaps)
    return lambda df: filter_by_keys(events, *keys)(range_filter(df))


def filter_by_ranges(
    keys_df: DataFrame, value: Column, range_predicate: Callable[[int, int], Column]
) -> Transform:
    """Return a transform that keeps rows satisfying ``range_predicate`` for any covering range of ``keys_df``.

    The ranges come from ``compute_covering_ranges``. Small tables are returned unfiltered.
    """

    def apply_filter(df: DataFrame) -> DataFrame:
        if is_small(df):
            return df
        conditions = [
            range_predicate(lower, upper)
            for lower, upper in compute_covering_ranges(keys_df, value)
        ]
        return df.filter(reduce(operator.or_, conditions, lit(False)))

    return apply_filter


def compute_covering_ranges(df: DataFrame, value: Column) -> list[tuple[int, int]]:
    """Return at most 65 closed ranges that cover all non-null values of an integer expression.

    Values are bucketed by their signed distance from the median on a log scale, so an outlier, such as
    a timestamp from a reset clock, gets its own range and does not widen the others.
    """
    values = df.select(value.alias("value")).dropna()
    (median,) = values.agg(percentile_approx("value", 0.5, 100)).first()
    distance = col("value").cast("double") - lit(median)
    bucket = signum(distance) * floor(log(4.0, F.abs(distance) + 1))
    bounds = values.groupBy(bucket).agg(F.min("value"), F.max("value")).collect()
    return sorted((lower, upper) for _, lower, upper in bounds)
