"""Detection of skewed groups that are too large for a single task.

A *hot group* holds more than ``hotGroupShare`` of the rows (by default two tasks' worth) and more
than ``hotGroupRows`` rows. Operators use a separate plan for hot groups. Both plans return the same
rows, so misclassifying a group affects performance but never correctness.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, xxhash64

from playtally.operators.sizes import is_small
from playtally.session import shuffle_partitions

HOT_GROUP_ROWS = "spark.playtally.hotGroupRows"
HOT_GROUP_SHARE = "spark.playtally.hotGroupShare"

_DEFAULT_HOT_GROUP_ROWS = 100_000
_PROBES_PER_HOT_GROUP = 1_000


def max_rows_per_task(df: DataFrame) -> int:
    """Return the number of rows that a single task can always process without skew handling."""
    return int(df.sparkSession.conf.get(HOT_GROUP_ROWS, str(_DEFAULT_HOT_GROUP_ROWS)))


def detect_hot_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` that matches the hot groups, or None if there are none.

    Group sizes are estimated by sampling the key columns in one pass. Only hashes of hot keys are
    collected, and by definition there are fewer than ``1 / hotGroupShare`` of them at any input size.
    """
    if is_small(df):
        return None
    spark = df.sparkSession
    share_threshold = float(
        spark.conf.get(HOT_GROUP_SHARE, str(min(0.25, 2 / shuffle_partitions(spark))))
    )
    sample_fraction = min(1.0, _PROBES_PER_HOT_GROUP / max_rows_per_task(df))
    count_threshold = max_rows_per_task(df) * sample_fraction
    key_hash = xxhash64(*keys)
    sample_counts = (
        df.select(key_hash.alias("group"))
        .sample(sample_fraction, seed=0)
        .groupBy("group")
        .count()
    )
    # Collapse all smaller groups into one null-keyed row, so the same pass also yields the total.
    top_groups = (
        sample_counts.groupBy(
            when(col("count") > count_threshold, col("group")).alias("group")
        )
        .agg(F.sum("count").alias("size"))
        .orderBy(desc("size"))
        .take(math.ceil(2 / share_threshold))
    )
    total = sum(row["size"] for row in top_groups)
    hot_hashes = [
        row["group"]
        for row in top_groups
        if row["group"] is not None and row["size"] > share_threshold * total
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
