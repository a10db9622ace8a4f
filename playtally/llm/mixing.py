"""Upsample and downsample documents so that each source makes up a target share of the corpus.

Sizes are summed per source, each source gets a target size, and its sampling *rate* is target / size. Each
document is emitted ``floor(rate)`` times, plus once more with probability equal to the rate's fractional part.
Sampling is hash-based, so it is deterministic across reruns and task retries. The sources table stays in Spark
regardless of its size, and documents are not shuffled as long as it is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode_outer,
    floor,
    greatest,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    try_element_at,
    when,
)

from playtally.functions.draws import RowRandomGenerator
from playtally.llm.columns import (
    index_range,
    unique_column_name,
    with_struct_fields,
    word_count,
)
from playtally.operators.joins import lookup_join
from playtally.operators.ordered import number_rows
from playtally.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_RANDOM_RESOLUTION = 1 << 53


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name. Unlisted sources, including the null source, get ``default_weight``."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = create_map(
            *(
                lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        matched_weight = try_element_at(
            weight_map.cast("map<string, double>"), "source"
        )
        return sources.withColumn(
            "weight", coalesce(matched_weight, lit(default_weight))
        )

    return add_weights


def cyclic_weights(*weights: float) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""
    if not weights or min(weights) < 0:
        raise ValueError("weights must be given and not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = number_rows(
            sources.withColumn("unnamed", isnull("source")),
            ["unnamed", "source"],
            "number",
        )
        weight = lit([float(weight) for weight in weights])[
            (col("number") % len(weights)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    size: Column | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each row's ``size`` and ``copies``, and its source's ``source_size``, ``target`` and ``rate``.

    A budget of ``budget_share`` times the corpus size is allocated to sources by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed by weight to sources below their cap.
    ``size`` is a row's token count and defaults to the word count of ``text``. Null or negative sizes count as 0.

    Null is treated as a regular source. A source with zero size or weight gets no copies. Sampling depends on the
    seed and the row's id, source and size, so duplicate rows get the same number of copies. All of them count
    towards their source's size. Other columns pass through unless an output column of the same name replaces them.
    """
    join_key = unique_column_name(docs, "source")
    plan_col = unique_column_name(docs, "plan")
    token_count = greatest(
        word_count("text") if size is None else size.cast("long"), lit(0)
    )
    docs_with_size = docs.withColumns(
        {"size": token_count, join_key: struct(col(source).alias("source"))}
    )
    source_sizes = docs_with_size.groupBy(col(source).alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(weighting(materialize(source_sizes)))

    uncapped_target = col("weight") * _solve_size_per_weight(
        sources, budget_share, max_rate
    )
    max_target = _max_target_size(max_rate)
    rate = when(
        col("source_size") > 0,
        least(uncapped_target / col("source_size"), lit(max_rate)),
    ).otherwise(0.0)
    source_plans = sources.select(
        struct("source").alias(join_key),
        struct(
            "source_size",
            least(uncapped_target, max_target).alias("target"),
            rate.alias("rate"),
        ).alias(plan_col),
    )
    docs_with_plan = with_struct_fields(
        lookup_join(docs_with_size, source_plans, [join_key]), col(plan_col)
    )

    uniform_sample = (
        RowRandomGenerator(seed, struct(doc_id, join_key, "size")).integer(
            "extra copy", 0, _RANDOM_RESOLUTION - 1
        )
        / _RANDOM_RESOLUTION
    )
    copies = floor("rate") + (uniform_sample < col("rate") - floor("rate")).cast("int")
    return docs_with_plan.withColumn("copies", copies.cast("int")).drop(
        join_key, plan_col
    )


def explode_copies(mix_plan: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Repeat each row of a mix plan ``copies`` times, adding a zero-based ``copy`` index.

    With ``keep_unused``, a row with zero copies is emitted once with a null ``copy``.
    """
    explode = explode_outer if keep_unused else F.explode
    return mix_plan.withColumn("copy", explode(index_range(col("copies"))))


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus according to ``plan_mix``, preserving all input columns regardless of their names."""
    row_col = unique_column_name(docs, "row")
    packed = docs.select(struct("*").alias(row_col), "doc_id", "source", "text")
    return explode_copies(
        plan_mix(packed, weighting, budget_share, max_rate, seed)
    ).select(f"{row_col}.*")


def _max_target_size(max_rate: float) -> Column:
    return col("source_size") * float(max_rate)


def _solve_size_per_weight(
    sources: DataFrame, budget_share: float, max_rate: float
) -> float:
    """Return the target size per unit of weight after redistributing the excess from capped sources."""
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight > _max_target_size(max_rate)
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, _max_target_size(max_rate)).otherwise(0.0)
        )
        (next_estimate,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate
