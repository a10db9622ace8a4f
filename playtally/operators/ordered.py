"""Skew-tolerant running aggregates and ranking over ordered groups of any size.

A window function processes each group in a single task, so plain windows are used only for non-skewed
groups. Hot groups are range-partitioned by their sort order. Each range is scanned independently and
combined with the aggregate of the preceding ranges (a parallel prefix scan).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from playtally.operators.skew import detect_hot_groups
from playtally.scratch import materialize
from playtally.session import shuffle_partitions

# Number of ids that ``monotonically_increasing_id`` reserves for each partition.
ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over the rows that strictly precede the current row in its group."""

    value: Column
    # Window function that aggregates values in order.
    fold: Callable[[Column], Column]
    # Aggregate function for an entire range, given its values and their sort key.
    summarise: Callable[[Column, Column], Column]
    # Merges the aggregate of the preceding ranges with the running aggregate within a range.
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum of the preceding values; 0 for the first row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda values, _: F.sum(values),
        lambda prefix, local: coalesce(prefix, lit(0)) + coalesce(local, lit(0)),
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum of the preceding values; null for the first row."""
    return RunningAggregate(value, F.max, lambda values, _: F.max(values), greatest)


def last_before(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null preceding value."""
    return RunningAggregate(
        value,
        lambda values: last(values, ignorenulls=True),
        lambda values, sort_key: max_by(values, when(values.isNotNull(), sort_key)),
        lambda prefix, local: coalesce(local, prefix),
    )


# Adds a running aggregate to a DataFrame under the given column name.
Scan = Callable[[DataFrame, str, RunningAggregate], DataFrame]


def apply_ordered_scans(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Run ``transform(df, scan)`` with a range-partitioned scan for hot groups and a window scan for the rest.

    All scans and per-group aggregates in one transform share a single shuffle of the non-skewed groups.
    A large ``df`` is read more than once, so it should be cheap to recompute, cached or materialized.
    """

    def window_scan(
        subset_df: DataFrame, output_col: str, aggregate: RunningAggregate
    ) -> DataFrame:
        return with_window_aggregate(subset_df, keys, order_by, output_col, aggregate)

    def range_scan(
        subset_df: DataFrame, output_col: str, aggregate: RunningAggregate
    ) -> DataFrame:
        return _scan_range_partitions(subset_df, keys, order_by, output_col, aggregate)

    is_hot = detect_hot_groups(df, keys)
    if is_hot is None:
        return transform(df, window_scan)
    return transform(df.filter(~is_hot), window_scan).unionByName(
        transform(df.filter(is_hot), range_scan)
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    aggregate: RunningAggregate,
) -> DataFrame:
    """Add a running aggregate, computed within each group in ascending order of ``order_by``."""
    return apply_ordered_scans(
        df,
        keys,
        order_by,
        lambda subset_df, scan: scan(subset_df, output_col, aggregate),
    )


def with_window_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    aggregate: RunningAggregate,
) -> DataFrame:
    """Compute ``with_running_aggregate`` using a plain window, for data known to have no hot groups."""
    window_agg = aggregate.fold(aggregate.value).over(
        _preceding_rows_window(keys, order_by)
    )
    return df.withColumn(output_col, aggregate.combine(lit(None), window_agg))


def row_index_in_partition() -> Column:
    """Return a row's zero-based index within its partition, always less than ``ROWS_PER_TASK``."""
    return monotonically_increasing_id() % ROWS_PER_TASK


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    first: int = 0,
    only_if: Column | None = None,
) -> tuple[DataFrame, int]:
    """Number rows consecutively by ascending ``order_by``. Return the DataFrame and the count of numbered rows.

    Rows that fail ``only_if`` get null. Each range partition is numbered independently, and one count per
    partition is collected to compute the starting offsets.
    """
    skipped = lit(False) if only_if is None else ~only_if.eqNullSafe(True)
    sorted_df = (
        df.repartitionByRange(*order_by)
        .withColumn("_skipped", skipped)
        .sortWithinPartitions("_skipped", *order_by)
    )
    # Spark resamples range boundaries on every execution, so the row positions must be materialized.
    indexed = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_row": row_index_in_partition()}
        )
    )
    counts_by_partition = dict(
        indexed.filter(~col("_skipped")).groupBy("_range").count().collect()
    )
    partition_sizes = [
        counts_by_partition.get(index, 0)
        for index in range(max(counts_by_partition, default=0) + 1)
    ]
    offsets = lit(list(accumulate(partition_sizes, initial=first))).cast("array<long>")
    row_number = when(~col("_skipped"), get(offsets, "_range") + col("_row"))
    return indexed.withColumn(output_col, row_number).drop(
        "_skipped", "_range", "_row"
    ), sum(partition_sizes)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the ``place`` column.

    Spark applies the limit map-side first, so each task shuffles at most ``k`` rows per group
    regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _scan_range_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    aggregate: RunningAggregate,
) -> DataFrame:
    # Include a row hash so that rows with equal sort keys can be split across partitions.
    partitioned = df.repartitionByRange(*keys, *order_by, xxhash64(*df.columns))
    with_range_id = materialize(partitioned.withColumn("_range", spark_partition_id()))
    join_key = struct(*keys, "_range").alias("_piece")
    prefix_aggs = (
        with_range_id.groupBy(*keys, "_range")
        .agg(aggregate.summarise(aggregate.value, struct(*order_by)).alias("_summary"))
        .select(
            join_key,
            aggregate.fold(col("_summary"))
            .over(_preceding_rows_window(keys, ["_range"]))
            .alias("_carried"),
        )
    )
    local_agg = aggregate.fold(aggregate.value).over(
        _preceding_rows_window([*keys, "_range"], order_by)
    )
    # ``prefix_aggs`` is safe to broadcast: it has at most one row per range plus one per hot group.
    return (
        with_range_id.repartitionById(shuffle_partitions(df.sparkSession), "_range")
        .select("*", join_key, local_agg.alias("_within"))
        .join(broadcast(prefix_aggs), "_piece")
        .select(
            *df.columns,
            aggregate.combine(col("_carried"), col("_within")).alias(output_col),
        )
    )
