"""Item-to-item recommendations.

The model is a Markov chain over items. Two items are neighbours if they are consecutive among any user's first
interactions, and each neighbour is weighted by its share of the source item's transitions. A candidate's score
for a user is its highest transition weight from any item in their history, plus its popularity.

The top-k results are exact under that score, because pruning only removes candidates that cannot qualify. For a
user with ``n`` seen items, the top ``k + n`` neighbours of a source item include ``k`` unseen ones that outrank the
rest. Among items with no transition weight, only the user's ``k`` most popular unseen items can qualify.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    length,
    lit,
    sequence,
    shiftright,
    struct,
)

from playtally.models.training import ModelResult, log_model_result
from playtally.operators.joins import lookup_join
from playtally.operators.ordered import (
    Scan,
    apply_ordered_scans,
    last_before,
    number_rows,
    sum_before,
    top_k_per_group,
)
from playtally.operators.sizes import materialize_if_needed
from playtally.scratch import materialize

_PAIR = ["user_id", "content_id"]
# Pseudo-count added to each item's transition total to down-weight transitions from rare items.
_SHRINKAGE = 10
# Scores are fixed-point integers at this scale, which keeps their sums, and so the ranking, deterministic.
_SCORE_SCALE = 10**9


def recommend_items(events: DataFrame, cutoff: datetime, k: int = 10) -> ModelResult:
    """For each user active before the cutoff, recommend the top ``k`` items they had not yet interacted with.

    The report gives the hit rate (the fraction of users who later interacted with a recommended item) for
    both the model and a baseline of each user's most popular unseen items.
    """
    valid_events = events.dropna(subset=_PAIR)
    history = materialize(
        valid_events.filter(col("event_ts") < cutoff)
        .groupBy(*_PAIR)
        .agg(F.min("event_ts").alias("since"))
    )
    negated_user_counts = history.groupBy("content_id").agg(
        (-count("*")).alias("obscurity")
    )
    ranked_items, n_items = number_rows(
        negated_user_counts, ["obscurity", "content_id"], "rank", first=1
    )
    popularity = _to_fixed_point(-col("obscurity") / max(history.count(), 1))
    ranked_items = materialize(
        ranked_items.select("content_id", "rank", popularity.alias("popularity"))
    )

    # Use the popularity rank as a surrogate key from here on, since it is much more compact than the item id.
    interactions = materialize(
        lookup_join(history, ranked_items, ["content_id"], "inner").select(
            "user_id", "rank", "since"
        )
    )
    baseline = materialize(
        lookup_join(
            _most_popular_unseen(interactions, n_items, k),
            ranked_items,
            ["rank"],
            "inner",
        )
    )
    scores = (
        _generate_candidates(interactions, ranked_items, k)
        .unionByName(
            baseline.select("user_id", "rank", col("popularity").alias("score"))
        )
        .unionByName(
            interactions.select("user_id", "rank", lit(True).alias("seen")),
            allowMissingColumns=True,
        )
        .groupBy("user_id", "rank")
        .agg(
            (F.max("score") / _SCORE_SCALE).alias("score"), F.max("seen").alias("seen")
        )
        .filter(col("seen").isNull())
    )
    top_items = materialize(
        top_k_per_group(scores, ["user_id"], [desc("score"), asc("rank")], k)
    )
    recommendations = lookup_join(top_items, ranked_items, ["rank"], "inner").select(
        "user_id", "place", "content_id", "score"
    )

    hit_rates = _compute_hit_rates(
        valid_events.filter(col("event_ts") >= cutoff),
        hit_rate=recommendations,
        popularity_hit_rate=baseline,
    )
    return log_model_result("recommendations", recommendations, **hit_rates)


def _find_item_neighbours(
    interactions: DataFrame, ranked_items: DataFrame
) -> DataFrame:
    """Return all neighbours of each source item (``voter``) with ``rank``, ``score`` and 0-based position (``better``)."""

    def add_previous_item(df: DataFrame, scan: Scan) -> DataFrame:
        return scan(df, "voter", last_before(col("rank")))

    def add_position(df: DataFrame, scan: Scan) -> DataFrame:
        return scan(df, "better", sum_before(lit(1)))

    transitions = apply_ordered_scans(
        interactions, ["user_id"], ["since", "rank"], add_previous_item
    ).dropna(subset=["voter"])
    reversed_pair = struct(col("voter").alias("rank"), col("rank").alias("voter"))
    symmetric_pairs = transitions.select(
        inline(array(struct("rank", "voter"), reversed_pair))
    )
    pair_counts = materialize(symmetric_pairs.groupBy("voter", "rank").count())

    totals = materialize_if_needed(
        pair_counts.groupBy("voter").agg(F.sum("count").alias("total"))
    )
    pair_stats = lookup_join(
        lookup_join(pair_counts, ranked_items, ["rank"], "inner"),
        totals,
        ["voter"],
        "inner",
    )
    score = _to_fixed_point(col("count") / (col("total") + _SHRINKAGE)) + col(
        "popularity"
    )
    scored = pair_stats.select(
        "voter", "rank", score.alias("score"), (-score).alias("weakness")
    )
    return materialize_if_needed(
        apply_ordered_scans(scored, ["voter"], ["weakness", "rank"], add_position)
    )


def _generate_candidates(
    interactions: DataFrame, ranked_items: DataFrame, k: int
) -> DataFrame:
    """Return ``user_id, rank, score`` for the neighbours of each user's items that could reach the top ``k``."""

    def to_band(position: Column) -> Column:
        """Bucket neighbour positions into bands of doubling size, so each user joins only the bands they need."""
        return length(F.bin(shiftright(position, 3)))

    depths = materialize_if_needed(
        interactions.groupBy("user_id").agg((count("*") + k).alias("depth"))
    )
    source_items = lookup_join(
        interactions.withColumnRenamed("rank", "voter"), depths, ["user_id"], "inner"
    )
    source_items = source_items.withColumn(
        "band", explode(sequence(lit(1), to_band(col("depth") - 1)))
    )
    candidates = source_items.join(
        _find_item_neighbours(interactions, ranked_items).withColumn(
            "band", to_band(col("better"))
        ),
        ["voter", "band"],
    )
    return candidates.filter("better < depth").select("user_id", "rank", "score")


def _most_popular_unseen(interactions: DataFrame, n_items: int, k: int) -> DataFrame:
    """Return the ranks of each user's ``k`` most popular unseen items.

    Unseen items lie in the gaps between the user's seen ranks, so only the first ``k`` gaps are needed.
    """
    end_sentinels = (
        interactions.select("user_id").distinct().withColumn("rank", lit(n_items + 1))
    )

    def find_top_unseen_ranks(df: DataFrame, scan: Scan) -> DataFrame:
        gap_start = coalesce("previous", lit(0)) + 1
        gaps = scan(df, "previous", last_before(col("rank"))).filter(
            gap_start < col("rank")
        )
        unseen_rank = explode(
            sequence(gap_start, least(gap_start + k, "rank") - 1)
        ).alias("rank")
        candidates = top_k_per_group(gaps, ["user_id"], [asc("rank")], k).select(
            "user_id", unseen_rank
        )
        return top_k_per_group(candidates, ["user_id"], [asc("rank")], k).drop("place")

    gap_bounds = interactions.select("user_id", "rank").union(end_sentinels)
    return materialize_if_needed(
        apply_ordered_scans(gap_bounds, ["user_id"], ["rank"], find_top_unseen_ranks)
    )


def _compute_hit_rates(
    held_out_events: DataFrame, **recommendations: DataFrame
) -> dict[str, float]:
    """For each of two named recommendation sets, compute the fraction of its users with a hit in the held-out events."""
    first, second = (
        df.select(*_PAIR, lit(name).alias("list"))
        for name, df in recommendations.items()
    )
    interactions = held_out_events.select(*_PAIR).distinct().withColumn("hit", lit(1))
    user_hits = (
        first.union(second)
        .join(interactions, _PAIR, "left")
        .groupBy("list", "user_id")
        .agg(F.max("hit").alias("hit"))
    )
    return dict(user_hits.groupBy("list").agg(count("hit") / count("*")).collect())


def _to_fixed_point(fraction: Column) -> Column:
    return (fraction * _SCORE_SCALE).cast("long")
