"""Exact audience overlap between items, avoiding a full self-join on heavy users.

An ordinary user has few items, so counting item pairs for ordinary users takes linear time. A shared
account or a crawler may touch most of the catalogue, and counting its pairs would be quadratic.

Heavy users are therefore ranked by descending item count, and each item stores its heavy users as a bitmap
split into 64-bit *words*. Pairs that share an ordinary user add the popcount of their bitmap intersection.
Pairs that share only heavy users are found by a similarity join with three lossless pruning rules:

- *Representatives.* Among items with the same heavy users, those with the smallest audiences are the best
  matches, so only a few of them are added to the users' posting lists.
- *Prefix filter* (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007). A pair is
  generated at its least active common user. An item skips a user if that user and all heavier ones are too
  few to reach its similarity threshold. The skipped users have the longest posting lists.
- *Length filter.* The join emits a pair only if its common bits and audience sizes can reach that threshold.

A trial pass against a few items from each posting list first raises the thresholds.

Tables with one row per item grow with event volume, so they are shuffled and never broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    bit_get,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
)

from playtally.operators.components import connected_components
from playtally.operators.joins import lookup_join, shuffle_lookup_join
from playtally.operators.ordered import (
    number_rows,
    sum_before,
    top_k_per_group,
    with_running_aggregate,
)
from playtally.operators.sizes import materialize_if_needed
from playtally.scratch import materialize
from playtally.session import shuffle_partitions

# Users with more items than this are treated as heavy users.
HEAVY_USER_ITEMS = 256

_WORD_USERS = 64
# A heavy user's posting list is split into blocks of about this many items, distributed across tasks.
_BLOCK_ITEMS = 256
_TRIAL_BLOCK_ITEMS = 32
_PAIR = ["content_id", "other_id", "audience", "other_audience"]


def distinct_item_users(events: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(content_id, user_id)`` pairs in ``events``."""
    return events.select("content_id", "user_id").dropna().distinct()


def find_top_overlaps(
    item_users: DataFrame,
    min_shared: int,
    k: int,
    heavy_user_items: int = HEAVY_USER_ITEMS,
) -> DataFrame:
    """Return ``content_id, place, other_id, shared_users, similarity`` for each item's top ``k`` matches.

    Pairs need at least ``min_shared`` common users. They are ranked by descending Jaccard similarity, then
    descending ``shared_users``, then ascending id. ``heavy_user_items`` affects performance only.
    """
    search = _OverlapSearch(item_users, min_shared, 0.0, k, heavy_user_items)

    def merge_top_pairs(top_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
        # If both searches find a pair, only the ordinary-user search has its full count, so take the maximum.
        combined = top_pairs.unionByName(_top_similar_pairs(new_pairs, k))
        return _top_similar_pairs(
            combined.groupBy(*_PAIR).agg(F.max("shared_users").alias("shared_users")), k
        )

    top_pairs = _top_similar_pairs(
        _symmetrize_pairs(search.through_ordinary_users()), k
    )
    if search.heavy_users >= min_shared:
        top_pairs = materialize(merge_top_pairs(top_pairs, search.trial()))
        kth_pairs = top_pairs.filter(col("place") == k)
        thresholds = kth_pairs.select(
            "content_id",
            col("similarity").alias("to_beat"),
            col("content_id").alias("family"),
        )
        top_pairs = merge_top_pairs(top_pairs, search.through_heavy_users(thresholds))
    return top_pairs.select(
        "content_id", "place", "other_id", "shared_users", "similarity"
    )


def find_connecting_pairs(
    item_users: DataFrame,
    min_shared: int,
    min_percent: int,
    heavy_user_items: int = HEAVY_USER_ITEMS,
) -> DataFrame:
    """Return item pairs that form the same connected components as the full similarity graph.

    Two items are linked if they share at least ``min_shared`` users and their Jaccard similarity is at least
    ``min_percent`` percent. Using representatives preserves connectivity: if only heavy users link two items,
    each is also linked to the other's representative, and the representatives to each other.
    """
    search = _OverlapSearch(
        item_users, min_shared, min_percent / 100, 1, heavy_user_items
    )

    def to_edges(pairs: DataFrame) -> DataFrame:
        shared = col("shared_users")
        return pairs.filter(shared * 100 >= _union_size(shared) * min_percent).select(
            "content_id", "other_id"
        )

    edges = to_edges(search.through_ordinary_users())
    if search.heavy_users < min_shared:
        return edges
    # Two edges per item connect most of a dense component, so the join can prune its remaining pairs.
    components = connected_components(
        edges.union(to_edges(_top_similar_pairs(search.trial(), 2)))
    ).toDF("content_id", "family")
    return to_edges(
        search.through_heavy_users(
            components.withColumn("to_beat", lit(min_percent / 100))
        )
    ).union(components)


class _OverlapSearch:
    """Pair search over materialized audiences. Public methods return the ``_PAIR`` columns and ``shared_users``."""

    def __init__(
        self,
        item_users: DataFrame,
        min_shared: int,
        min_similarity: float,
        k: int,
        heavy_user_items: int,
    ) -> None:
        self._min_shared = min_shared
        self._min_similarity = lit(min_similarity)
        self._partners = k
        # The joins have a high fan-out, so Spark must not coalesce their partitions based on input size.
        self._tasks = shuffle_partitions(item_users.sparkSession)
        item_users = materialize(item_users)
        heavy_counts = (
            item_users.groupBy("user_id")
            .count()
            .filter(col("count") > heavy_user_items)
        )
        sort_keys = heavy_counts.select((-col("count")).alias("lightness"), "user_id")
        heavy_ranks, self.heavy_users = number_rows(
            sort_keys, sort_keys.columns, "rank"
        )
        self._members = materialize_if_needed(
            lookup_join(item_users, heavy_ranks.drop("lightness"), ["user_id"])
        )

        rank = col("rank")
        digest_parts = (
            bit_xor(when(rank.isNotNull(), xxhash64(lit(seed), rank)))
            for seed in range(2)
        )
        items = self._members.groupBy("content_id").agg(
            count("*").alias("audience"),
            count(rank).alias("heavy"),
            bit_or(when(rank < _WORD_USERS, _bit_mask(rank)).otherwise(0)).alias(
                "first_word"
            ),
            # 128-bit digest of the item's set of heavy users.
            array(*digest_parts).alias("signature"),
        )
        self._items = materialize(items.filter(col("audience") >= min_shared))

    def through_ordinary_users(self) -> DataFrame:
        """Return pairs that share an ordinary user, once each, counting both ordinary and heavy users."""
        items = self._items.drop("signature")
        # Join item stats before the self-join, as there are far fewer item-user rows than pairs to shuffle.
        item_users = shuffle_lookup_join(
            self._members.filter(isnull("rank")).drop("rank"),
            items,
            ["content_id"],
            "inner",
        )
        item_users = item_users.repartition(self._tasks, "user_id")
        joined = item_users.join(
            _with_other_prefix(item_users, "user_id"), "user_id"
        ).drop("user_id")
        length_filter = self._suffice(
            least("audience", "other_audience"), self._min_similarity
        )
        pairs = (
            joined.filter((col("content_id") < col("other_id")) & length_filter)
            .groupBy(*joined.columns)
            .count()
        )
        ordinary_count = col("count")
        can_qualify = self._suffice(
            ordinary_count + least("heavy", "other_heavy"), self._min_similarity
        )
        return self._counted(pairs.filter(can_qualify), ordinary_count)

    def trial(self) -> DataFrame:
        """Return a sample of pairs with their shared heavy-user counts.

        Each item is compared with one small block per user, so the cost is linear.
        """
        entries = self._entries.withColumns(
            {"to_beat": self._min_similarity, "family": col("content_id")}
        )
        bucketed = entries.withColumn("block", _block_id(_TRIAL_BLOCK_ITEMS))
        return self._meet(bucketed, bucketed)

    def through_heavy_users(self, thresholds: DataFrame) -> DataFrame:
        """Pair each item with all representatives that can still qualify, counting shared heavy users.

        ``thresholds`` may give a ``content_id`` a minimum similarity (``to_beat``) and a ``family``.
        Pairs within the same family are skipped.
        """
        entries = shuffle_lookup_join(
            self._entries, thresholds, ["content_id"]
        ).withColumns(
            {
                "to_beat": coalesce("to_beat", self._min_similarity),
                "family": coalesce("family", "content_id"),
            }
        )
        all_blocks = explode(sequence(lit(0), _block_count(_BLOCK_ITEMS) - 1))
        prefixes = entries.filter(col("reach") >= col("to_beat")).withColumn(
            "block", all_blocks
        )
        return self._meet(
            prefixes, entries.withColumn("block", _block_id(_BLOCK_ITEMS))
        )

    @cached_property
    def _words(self) -> DataFrame:
        """Heavy-user bitmaps as ``content_id, word, bits``, with one row per non-zero word."""
        rank = col("rank")
        by_word = self._members.dropna().groupBy(
            "content_id", floor(rank / _WORD_USERS).alias("word")
        )
        return materialize(by_word.agg(bit_or(_bit_mask(rank)).alias("bits")))

    @cached_property
    def _entries(self) -> DataFrame:
        """Inverted index with one row per item and heavy user that can generate a candidate pair.

        ``listed`` marks representatives, and ``heavier`` counts the item's users in earlier words. ``reach`` is
        the fraction of the item's audience made up of this user and all heavier ones, which is an upper bound
        on the similarity of any pair generated at this entry.
        """
        items = self._items.filter(col("heavy") >= self._min_shared)
        # Keep one extra, because an item may be among the representatives of its own signature.
        representatives = top_k_per_group(
            items,
            ["signature"],
            [asc("audience"), asc("content_id")],
            self._partners + 1,
        )
        listed_flags = representatives.select("content_id", lit(True).alias("listed"))
        items = items.join(listed_flags.hint("merge"), "content_id", "left")
        words = with_running_aggregate(
            self._words,
            ["content_id"],
            ["word"],
            "heavier",
            sum_before(bit_count("bits")),
        )
        set_bits = F.filter(
            lit(list(range(_WORD_USERS))), lambda bit: bit_get("bits", bit) == 1
        )
        max_shared = col("heavier") + col("position") + 1
        entries = materialize(
            words.join(items.hint("merge"), "content_id")
            .select("*", posexplode(set_bits).alias("position", "bit"))
            .withColumns(
                {
                    "rank": col("word") * _WORD_USERS + col("bit"),
                    "reach": max_shared / col("audience"),
                }
            )
            .filter(
                (max_shared >= self._min_shared)
                & (col("reach") >= self._min_similarity)
            )
            .drop("signature", "word", "position")
        )
        list_sizes = (
            entries.filter("listed").groupBy("rank").agg(count("*").alias("list_size"))
        )
        return materialize_if_needed(
            lookup_join(entries, materialize_if_needed(list_sizes), ["rank"], "inner")
        )

    def _meet(self, probes: DataFrame, entries: DataFrame) -> DataFrame:
        """Join each probe row to the representatives in its ``block`` of a user's posting list."""
        join_keys = ["rank", "block"]
        representatives = _with_other_prefix(entries.filter("listed"), *join_keys)
        joined = probes.repartition(self._tasks, *join_keys).join(
            representatives.repartition(self._tasks, *join_keys), join_keys
        )
        common_bits = col("bits").bitwiseAND(col("other_bits"))
        is_highest_common_bit = (
            call_function("shiftrightunsigned", common_bits, col("bit")) == 1
        )
        can_qualify = self._suffice(
            bit_count(common_bits) + least("heavier", "other_heavier"), col("to_beat")
        )
        is_cross_family = col("family") != col("other_family")
        return self._counted(
            joined.filter(is_highest_common_bit & can_qualify & is_cross_family),
            lit(0).cast("long"),
        )

    def _suffice(self, shared: Column, min_similarity: Column) -> Column:
        """Check whether ``shared`` common users would satisfy both the minimum overlap and ``min_similarity``."""
        return (shared >= self._min_shared) & (
            shared / _union_size(shared) >= min_similarity
        )

    def _counted(self, pairs: DataFrame, ordinary_count: Column) -> DataFrame:
        """Add shared heavy users to ``ordinary_count`` and keep the pairs that reach the minimum overlap."""
        first_word_count = bit_count(
            col("first_word").bitwiseAND(col("other_first_word"))
        )
        pairs = pairs.withColumn("shared_users", ordinary_count + first_word_count)
        if self.heavy_users > _WORD_USERS:
            pairs = self._with_later_words(pairs)
        return pairs.select(*_PAIR, "shared_users").filter(
            col("shared_users") >= self._min_shared
        )

    def _with_later_words(self, pairs: DataFrame) -> DataFrame:
        """Add the shared heavy users from all bitmap words after the first.

        Joins the sparser item's words to the denser item's, so no item's full bitmap is collected.
        """
        later_words = self._words.filter("word > 0")
        ids = array("content_id", "other_id")
        ids = when(col("heavy") <= col("other_heavy"), ids).otherwise(reverse(ids))
        oriented = pairs.select(
            *_PAIR, "shared_users", ids[0].alias("sparse"), ids[1].alias("dense")
        )
        pair_words = shuffle_lookup_join(
            materialize(oriented.distinct()),
            later_words.toDF("sparse", "word", "sparse_bits"),
            ["sparse"],
        )
        matched = shuffle_lookup_join(
            pair_words,
            later_words.toDF("dense", "word", "dense_bits"),
            ["dense", "word"],
        )
        common_count = coalesce(
            F.sum(bit_count(col("sparse_bits").bitwiseAND(col("dense_bits")))), lit(0)
        )
        return matched.groupBy(*_PAIR).agg(
            (F.max("shared_users") + common_count).alias("shared_users")
        )


def _top_similar_pairs(pairs: DataFrame, k: int) -> DataFrame:
    shared = col("shared_users")
    scored = pairs.withColumn("similarity", shared / _union_size(shared))
    return top_k_per_group(
        scored, ["content_id"], [desc("similarity"), shared.desc(), asc("other_id")], k
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped_names = zip(["other_id", "content_id", "other_audience", "audience"], _PAIR)
    directions = array(
        struct(*_PAIR), struct(*[col(old).alias(new) for old, new in swapped_names])
    )
    return pairs.select(inline(directions), "shared_users")


def _union_size(shared: Column) -> Column:
    return col("audience") + col("other_audience") - shared


def _bit_mask(rank: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), (rank % _WORD_USERS).cast("int")
    )


def _block_count(block_size: int) -> Column:
    return ceil(col("list_size") / block_size)


def _block_id(block_size: int) -> Column:
    return pmod(xxhash64("content_id", "rank"), _block_count(block_size))


def _with_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix non-key columns with ``other_`` for a self-join. ``content_id`` becomes ``other_id``."""
    return df.toDF(
        *(
            name if name in join_keys else f"other_{name.removeprefix('content_')}"
            for name in df.columns
        )
    )
