"""Graph analytics on items and users: transitions, audience overlap and shared IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from playtally.functions.json_fields import payload_field
from playtally.operators.components import label_components
from playtally.operators.evaluation import with_column_evaluated_once
from playtally.operators.joins import lookup_join, shuffle_lookup_join
from playtally.operators.overlap import (
    HEAVY_USER_ITEMS,
    distinct_item_users,
    find_top_overlaps,
    find_connecting_pairs,
)
from playtally.operators.random_walk import compute_pagerank
from playtally.operators.sequences import item_transitions
from playtally.operators.sizes import repartition_small_input
from playtally.scratch import materialize


def transitions(events: DataFrame) -> DataFrame:
    """Compute the transition count, distinct users and transition probability for each ordered item pair."""
    pairs = materialize(
        item_transitions(events)
        .groupBy("from_id", "to_id")
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("users"))
    )
    outgoing_totals = pairs.groupBy("from_id").agg(F.sum("moves").alias("departures"))
    probability = col("moves") / col("departures")
    return lookup_join(pairs, outgoing_totals, ["from_id"], "inner").select(
        *pairs.columns, probability.alias("probability")
    )


def compute_item_pagerank(events: DataFrame) -> DataFrame:
    """Compute PageRank on the item transition graph, with edges weighted by transition count."""
    edges = (
        item_transitions(events)
        .groupBy("from_id", "to_id")
        .agg(count("*").alias("weight"))
    )
    return compute_pagerank(_select_distinct_non_null(events, "content_id"), edges)


def find_similar_items(
    events: DataFrame,
    k: int = 10,
    min_shared_users: int = 2,
    heavy_user_items: int = HEAVY_USER_ITEMS,
) -> DataFrame:
    """Find each item's exact top ``k`` neighbors by Jaccard similarity of their audiences."""
    return find_top_overlaps(
        distinct_item_users(events), min_shared_users, k, heavy_user_items
    )


def find_audience_clusters(
    events: DataFrame,
    min_shared_users: int = 3,
    min_percent: int = 10,
    heavy_user_items: int = HEAVY_USER_ITEMS,
) -> DataFrame:
    """Cluster items into connected components by audience overlap.

    An edge requires at least ``min_shared_users`` common users, making up at least ``min_percent`` of both audiences.
    """
    edges = find_connecting_pairs(
        distinct_item_users(events), min_shared_users, min_percent, heavy_user_items
    )
    return label_components(
        _select_distinct_non_null(events, "content_id"),
        edges,
        "cluster_id",
        "cluster_size",
    )


def group_users_by_shared_ip(events: DataFrame) -> DataFrame:
    """Group users into connected components by shared IP address.

    Each user is linked only to the lowest user id seen on the same IP, which yields the same components as
    linking all pairs.
    """
    events_with_ip = with_column_evaluated_once(
        repartition_small_input(events.filter(col("user_id").isNotNull()), "id"),
        "ip",
        payload_field("ip"),
    )
    user_ips = materialize(
        events_with_ip.filter(col("ip") != "").select("user_id", "ip").distinct()
    )
    anchors = user_ips.groupBy("ip").agg(
        F.min("user_id").alias("anchor"), count("*").alias("users")
    )
    edges = shuffle_lookup_join(
        user_ips, anchors.filter(col("users") > 1), ["ip"], "inner"
    )
    return label_components(
        _select_distinct_non_null(events, "user_id"),
        edges.select("user_id", "anchor"),
        "group_id",
        "group_size",
    )


def _select_distinct_non_null(events: DataFrame, column: str) -> DataFrame:
    return events.select(column).dropna().distinct()
