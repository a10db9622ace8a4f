"""Prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it, which would
    parse a message several times. A generator acts as an optimization barrier. The expression gets its
    own projection because a generator containing a JSON parser is excluded from whole-stage code generation.
    """
    return df.withColumn(output_col, expr).withColumn(
        output_col, F.expr(f"explode(array({output_col}))")
    )
