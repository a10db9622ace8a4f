"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from playtally.operators.joins import lookup_join
from playtally.operators.ordered import sum_before, with_running_aggregate
from playtally.scratch import materialize


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return a cumulative histogram with one row per group and distinct value.

    ``weight`` counts the rows with that value, ``weight_below`` those with smaller values, and
    ``group_weight`` all rows in the group. This avoids Spark's built-in exact percentile, which holds
    all of a group's distinct values in the memory of one task.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("weight"))
    )
    totals = histogram.groupBy(*keys).agg(F.sum("weight").alias("group_weight"))
    with_totals = lookup_join(histogram, totals, keys, "inner")
    return with_running_aggregate(
        with_totals, keys, [value_col], "weight_below", sum_before(col("weight"))
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile of a ``cumulative_distribution``.

    This is the smallest value with at least ``percent`` percent of the group at or below it.
    """
    reaches_percentile = (col("weight_below") + col("weight")) * 100 >= col(
        "group_weight"
    ) * percent
    return F.min(when(reaches_percentile, col(value_col)))
