"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    regexp_count,
    sequence,
    transform,
    when,
    xxhash64,
)

from playtally.session import shuffle_partitions

# A word is a maximal run of characters other than ASCII whitespace (space, and tab through carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once where Spark would re-evaluate it for every array element."""
    return transform(array(value), func)[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def slice_array(values: Column, start: Column, end: Column) -> Column:
    """Return ``values[start:end]``, which must be non-empty. Inside a lambda, ``slice`` would copy the whole array."""
    return transform(sequence(start, end - 1), lambda i: values[i])


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, overwriting any with the same name."""
    temp_col = unique_column_name(df, "record")
    staged_df = df.withColumn(temp_col, struct_col)
    return staged_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in staged_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_group_min_and_size(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``least`` (the minimum ``value_col``) and ``group_size`` over rows with the same non-null keys.

    To handle skew, each group is salted into as many buckets as there are shuffle partitions. Only the partial
    aggregates, one per bucket, go to a single task, so a group may hold any share of the rows. ``df`` is read twice.
    """
    salted_df = df.withColumn(
        "lane", pmod(xxhash64(value_col), lit(shuffle_partitions(df.sparkSession)))
    )
    group_window = Window.partitionBy(*keys)
    group_stats_df = (
        salted_df.groupBy(*keys, "lane")
        .agg(F.min(value_col).alias("least"), F.count("*").alias("group_size"))
        .withColumns(
            {
                "least": F.min("least").over(group_window),
                "group_size": F.sum("group_size").over(group_window),
            }
        )
        .filter("group_size > 1")
    )
    return salted_df.join(group_stats_df, [*keys, "lane"], "left").select(
        *df.columns,
        coalesce("least", value_col).alias("least"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
