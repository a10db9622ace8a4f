"""Approximate distinct counts using bounded-size theta sketches.

A theta sketch retains the smallest hashes of a set. It is exact until it reaches capacity, is
unaffected by row order and duplicates, and supports both union and intersection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

# 4,096 hashes: at most 32 KB per sketch, and a standard error of 1.6%.
DEFAULT_LG_K = 12


def build_sketch(column: str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate a column's non-null values into a theta sketch."""
    # Hash the values first: sketches ignore empty strings, which must count as a value here.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return theta_sketch_agg(hashed, lg_k)


def merge_sketches(sketches: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate theta sketches into their union."""
    return theta_union_agg(sketches, lg_k)


def estimate_cardinality(sketch: Column | str) -> Column:
    """Estimate the distinct count from a sketch."""
    return theta_sketch_estimate(sketch)
