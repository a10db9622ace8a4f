"""Many-to-one joins from a large fact table to a dimension table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    col,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)

from playtally.functions.draws import RowRandomGenerator
from playtally.operators.ordered import (
    last_before,
    number_rows,
    with_running_aggregate,
    with_window_aggregate,
)
from playtally.operators.sizes import fits_broadcast, is_small, estimate_fits_broadcast
from playtally.operators.skew import detect_hot_groups, max_rows_per_task
from playtally.session import shuffle_partitions

# Comparing a fact with this many versions of its key costs about as much as shuffling and sorting it.
_MAX_JOIN_VERSIONS_PER_KEY = 256


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join facts to a dimension that has one row, or a few, per key.

    The dimension is broadcast if its measured size allows. Otherwise hot keys, including null, are salted
    across all partitions and their dimension rows replicated. Either way the plan reads the facts once.
    """
    keys = list(keys)
    if is_small(facts) and is_small(dimension):
        return facts.join(dimension, keys, how)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)
    # Force a sort-merge join: based on its estimate, Spark would broadcast a dimension measured as too large.
    if estimate_fits_broadcast(dimension):
        dimension = dimension.hint("merge")
    return _salted_join(facts, dimension, keys, how)


def shuffle_lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``lookup_join``, for a dimension that grows with the facts, such as one row per graph node.

    Neither side is broadcast at any size, since a broadcast first collects all of its rows on the driver.
    """
    return _salted_join(facts, dimension.hint("merge"), list(keys), how)


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    fact_time: Column,
    version_time: Column,
    precedence: Column,
    attributes: Sequence[str],
) -> DataFrame:
    """Join each fact to the ``attributes`` of its key's latest version at or before ``fact_time``.

    Ties on time are broken by the highest ``precedence``. Unmatched facts get nulls. Both sides are
    unioned into one timeline per key, so the cost is that of a sort rather than facts times versions.
    Versions are forward-filled as whole structs, so null attributes do not fall back to older values.

    Facts with a hot key are salted across all partitions and the key's versions replicated. If there
    are too many versions to replicate, the timeline is range-partitioned by time instead. If the versions
    are small enough to broadcast and every key has a short history, the facts are not shuffled at all.
    """
    history = versions.select(
        *keys,
        version_time.alias("_time"),
        lit(False).alias("_is_fact"),
        precedence.alias("_precedence"),
        struct(*attributes).alias("_version"),
    ).dropna(subset=[*keys, "_time"])
    if (
        not is_small(facts)
        and fits_broadcast(history)
        and _has_short_histories(history, keys)
    ):
        return _broadcast_range_join(
            facts.withColumn("_time", fact_time), history, keys
        ).select(*facts.columns, "_version.*")
    timeline = facts.withColumns(
        {"_time": fact_time, "_is_fact": lit(True)}
    ).unionByName(history, allowMissingColumns=True)
    order_by = ["_time", "_is_fact", "_precedence"]
    latest_version = last_before(col("_version"))
    is_hot = detect_hot_groups(timeline, keys)
    if is_hot is None:
        matched = with_window_aggregate(
            timeline, keys, order_by, "_match", latest_version
        )
    elif timeline.filter(is_hot & ~col("_is_fact")).count() <= max_rows_per_task(
        timeline
    ):
        salted = _salt_hot_keys(timeline, keys, is_hot)
        matched = with_window_aggregate(
            salted, [*keys, "_lane"], order_by, "_match", latest_version
        )
    else:
        matched = with_running_aggregate(
            timeline, keys, order_by, "_match", latest_version
        )
    return matched.filter("_is_fact").select(*facts.columns, "_match.*")


def forward_asof_join(
    facts: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    fact_ts: str,
    later_ts: str,
    later_id: str,
) -> DataFrame:
    """Join each fact to the timestamp and id of its key's earliest ``candidates`` row at or after ``fact_ts``.

    Ties on time are broken by the lowest integer id. Unmatched facts get nulls.
    """
    # Negated times and ids turn "the latest at or before" into "the earliest at or after".
    return asof_join(
        facts,
        candidates,
        keys,
        fact_time=-unix_micros(fact_ts),
        version_time=-unix_micros(later_ts),
        precedence=bitwise_not(later_id),
        attributes=[later_id, later_ts],
    )


def random_join(
    facts: DataFrame, dimension: DataFrame, dimension_key: str, rng: RowRandomGenerator
) -> DataFrame:
    """Join each fact to one uniformly sampled dimension row. An empty dimension produces an empty result."""
    numbered, row_count = number_rows(dimension, [dimension_key], "_pick")
    facts_with_index = facts.withColumn(
        "_pick", rng.integer("pick", 0, max(row_count, 1) - 1)
    )
    return facts_with_index.join(numbered, "_pick").drop("_pick")


def _salted_join(
    facts: DataFrame, dimension: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted across all partitions, replicating their dimension rows for each salt value."""
    is_hot = detect_hot_groups(facts, keys)
    if is_hot is None:
        return facts.join(dimension, keys, how)
    # Hot keys are identified by their hash, which depends on the data type.
    if facts.select(keys).dtypes != dimension.select(keys).dtypes:
        raise TypeError(f"the columns {keys} must have the same types on both sides")
    salt_col = "_lane".ljust(1 + max(map(len, facts.columns + dimension.columns)), "_")
    num_salts = when(is_hot, shuffle_partitions(facts.sparkSession)).otherwise(1)
    hash_cols = [
        facts[i]
        for i, (_, dtype) in enumerate(facts.dtypes)
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted_facts = facts.withColumn(salt_col, pmod(F.hash(*hash_cols), num_salts))
    replicated_dimension = dimension.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dimension, [*keys, salt_col], how).drop(
        salt_col
    )


def _has_short_histories(versions: DataFrame, keys: Sequence[str]) -> bool:
    return (
        versions.groupBy(*keys)
        .count()
        .filter(col("count") > _MAX_JOIN_VERSIONS_PER_KEY)
        .isEmpty()
    )


def _broadcast_range_join(
    facts: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast the versions' validity intervals and range-join the facts to them."""
    valid_to = lead("_time").over(
        Window.partitionBy(*keys).orderBy("_time", "_precedence")
    )
    intervals = versions.select(
        struct(*keys).alias("_key"),
        col("_time").alias("_from"),
        valid_to.alias("_until"),
        "_version",
    )
    in_range = (col("_from") <= col("_time")) & (
        col("_until").isNull() | (col("_time") < col("_until"))
    )
    return facts.join(
        broadcast(intervals),
        [*(col(key) == col("_key")[key] for key in keys), in_range],
        "left",
    )


def _salt_hot_keys(
    timeline: DataFrame, keys: Sequence[str], is_hot: Column
) -> DataFrame:
    """Add the salt column ``_lane`` and repartition to one partition per salt value.

    For hot keys, facts are salted by row hash and versions are replicated to every partition.
    All other rows are partitioned by key hash.
    """
    num_salts = shuffle_partitions(timeline.sparkSession)

    def hash_salt(columns: Sequence[str]) -> Column:
        return array(pmod(F.hash(*columns), lit(num_salts)))

    all_salts = sequence(lit(0), lit(num_salts - 1))
    salts = (
        when(~is_hot, hash_salt(keys))
        .when(col("_is_fact"), hash_salt(timeline.columns))
        .otherwise(all_salts)
    )
    return timeline.withColumn("_lane", explode(salts)).repartitionById(
        num_salts, "_lane"
    )
