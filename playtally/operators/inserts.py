"""Enforce unique constraints and assign serial ids as if rows were inserted sequentially."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import cycle
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    isnotnull,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from playtally.operators.changelog import first_per_key
from playtally.operators.components import connected_components
from playtally.operators.joins import lookup_join
from playtally.operators.ordered import number_rows, top_k_per_group
from playtally.operators.skew import max_rows_per_task
from playtally.scratch import materialize

# Largest per-group limit that Spark applies map-side, before the shuffle.
_MAX_REPLAY_ROWS = 1000


def filter_insertable_rows(
    incoming: DataFrame, existing: DataFrame, unique: Sequence[str], order: str
) -> DataFrame:
    """Return the incoming rows that satisfy the ``unique`` constraints when inserted in ascending ``order``.

    A row is accepted if none of its unique values is null, already in the table, or used by an earlier
    accepted row. Rejected rows do not block later rows. ``order`` must uniquely identify a row.
    """
    candidates = _drop_conflicting_rows(
        incoming.dropna(subset=list(unique)), existing, unique
    )
    if len(unique) == 1:
        return first_per_key(candidates, unique, [order]).select(*incoming.columns)
    accepted = _resolve_unique_conflicts(
        candidates.select(order, *unique), unique, order
    )
    return incoming.join(accepted, order, "left_semi").select(*incoming.columns)


def with_serial_ids(
    df: DataFrame, existing: DataFrame, order: str, only_if: Column | None = None
) -> DataFrame:
    """Assign consecutive ids in ascending ``order``, after the existing ids. Rows that fail ``only_if`` get null."""
    return number_rows(df, [order], "id", next_serial_id(existing), only_if)[0]


def next_serial_id(existing: DataFrame) -> int:
    """Return the maximum ``id`` plus one, or 1 for an empty table."""
    (max_id,) = existing.agg(F.max("id")).first()
    return 1 if max_id is None else max_id + 1


def _drop_conflicting_rows(
    df: DataFrame, existing: DataFrame, unique: Sequence[str]
) -> DataFrame:
    for key in unique:
        df = lookup_join(df, existing.select(key), [key], "left_anti")
    return df


def _resolve_unique_conflicts(
    claims: DataFrame, unique: Sequence[str], order: str
) -> DataFrame:
    """Resolve conflicts on multiple unique columns, where one row's outcome can depend on a chain of others.

    Three strategies, all using built-in functions, run in rotation until every candidate row in ``claims``
    is resolved. Candidates that are earliest on all of their keys are accepted immediately, which resolves
    nearly everything, including hot keys. The rest are grouped into connected components of the conflict
    graph, whose earliest rows are replayed in order. Linear chains longer than a replay batch are resolved
    in parallel, in a number of iterations that is logarithmic in their length.
    """
    accepted_dfs: list[DataFrame] = []
    pending = materialize(claims)
    for strategy in cycle(
        (
            _find_earliest_on_all_keys,
            _replay_earliest_candidates,
            _resolve_conflict_chains,
        )
    ):
        accepted_dfs.append(materialize(strategy(pending, unique, order)))
        pending = materialize(_drop_conflicting_rows(pending, accepted_dfs[-1], unique))
        if pending.isEmpty():
            break
        # Resolving conflicts never merges components, so compute them only once.
        if len(accepted_dfs) == 1:
            pending = _group_by_conflict_component(pending, unique, order)
    return reduce(DataFrame.unionByName, accepted_dfs)


def _find_earliest_on_all_keys(
    claims: DataFrame, unique: Sequence[str], order: str
) -> DataFrame:
    earliest = [claims.groupBy(key).agg(F.min(order).alias(order)) for key in unique]
    return reduce(lambda left, right: left.join(right, order), earliest)


def _group_by_conflict_component(
    claims: DataFrame, unique: Sequence[str], order: str
) -> DataFrame:
    """Add a group id, ``_tangle``, such that conflicting candidates are always in the same group."""
    if claims.count() <= _replay_batch_size(claims):
        return claims.withColumn("_tangle", lit(0))
    edge_dfs = [
        lookup_join(
            claims, claims.groupBy(key).agg(F.min(order).alias("_rival")), [key]
        ).select(order, "_rival")
        for key in unique
    ]
    components = connected_components(reduce(DataFrame.unionByName, edge_dfs)).toDF(
        order, "_tangle"
    )
    return materialize(
        claims.join(components, order, "left").withColumn(
            "_tangle", coalesce("_tangle", order)
        )
    )


def _replay_earliest_candidates(
    claims: DataFrame, unique: Sequence[str], order: str
) -> DataFrame:
    """Replay each component's earliest candidates in order and return those accepted.

    Later candidates cannot affect the result, so they can remain pending.
    """
    packed = claims.select("_tangle", struct(order, *unique).alias("claim"))
    earliest = top_k_per_group(
        packed, ["_tangle"], [col("claim")[order]], _replay_batch_size(claims)
    )
    queues = earliest.groupBy("_tangle").agg(
        sort_array(collect_list("claim")).alias("queue")
    )

    def accept_if_unique(accepted: Column, candidate: Column) -> Column:
        has_conflict = reduce(
            or_, (array_contains(accepted[key], candidate[key]) for key in unique)
        )
        return when(has_conflict, accepted).otherwise(
            concat(accepted, array(candidate))
        )

    return queues.select(
        inline(aggregate("queue", F.slice("queue", 1, 0), accept_if_unique))
    )


def _replay_batch_size(claims: DataFrame) -> int:
    return min(max_rows_per_task(claims), _MAX_REPLAY_ROWS)


def _resolve_conflict_chains(
    claims: DataFrame, unique: Sequence[str], order: str
) -> DataFrame:
    """Resolve linear conflict chains by pointer jumping and return the accepted candidates.

    A chain's head has no earlier conflict, and every other candidate has exactly one conflicting predecessor.
    A candidate is accepted if and only if its predecessor is rejected, that is, at an even distance from the
    head. Each iteration doubles the span of the ``ahead`` pointer. Candidates whose chain reaches a row with
    multiple predecessors remain pending.
    """
    pointers = materialize(
        _with_sole_predecessor(claims, unique, order).withColumn(
            "odd", isnotnull("ahead")
        )
    )
    while not (unresolved := pointers.filter("ahead IS NOT NULL")).isEmpty():
        advanced = unresolved.join(
            pointers.toDF("ahead", "further", "odd_ahead"), "ahead"
        )
        advanced = advanced.select("claim", "further", col("odd") != col("odd_ahead"))
        pointers = materialize(pointers.filter("ahead IS NULL").union(advanced))
    accepted = pointers.filter("NOT odd").select(col("claim").alias(order))
    return claims.join(accepted, order, "left_semi").select(order, *unique)


def _with_sole_predecessor(
    claims: DataFrame, unique: Sequence[str], order: str
) -> DataFrame:
    """Return each candidate (``claim``) with at most one earlier conflict, and that predecessor (``ahead``)."""

    def first_two_per_value(key: str) -> DataFrame:
        values = claims.select(col(key).alias("value"), col(order).alias("claim"))
        predecessor = lag("claim").over(Window.partitionBy("value").orderBy("claim"))
        return top_k_per_group(values, ["value"], [col("claim")], 2).select(
            "claim", predecessor.alias("ahead")
        )

    at_most_one_predecessor = (count("*") == len(unique)) & F.min("ahead").eqNullSafe(
        F.max("ahead")
    )
    grouped = reduce(DataFrame.union, map(first_two_per_value, unique)).groupBy("claim")
    return (
        grouped.agg(
            at_most_one_predecessor.alias("sole"), F.min("ahead").alias("ahead")
        )
        .filter("sole")
        .drop("sole")
    )
