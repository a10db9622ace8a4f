"""Group near-duplicate documents using a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are linked directly, and the one with the lowest id represents them.
2. Representatives are indexed by the keys from ``minhash.py``. Instead of being paired, documents that share a key
   join the candidate cluster (the ``circle`` column) led by the key's lowest id, and each cluster is merged into
   the lowest-id cluster that contains its leader. The output therefore grows linearly with the number of
   documents, and documents that share fifty keys are still compared only once or twice.
3. Each cluster is verified in one task: signatures are compared, close pairs are confirmed against their full
   shingle sets, and already connected pairs are skipped. Only a spanning forest is emitted.
4. A cluster too large for one task is hash-partitioned into bounded tiles. Cross-tile pairs are resolved exactly:
   documents that share too few shingles with other components are pruned, which eliminates clusters caused by
   boilerplate, and those remaining outside a cluster's largest component are compared with the rest in tiles.

Only the texts of documents in a candidate cluster are read a second time.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playtally.llm.blocks import (
    factorize,
    group_sums,
    to_list_array,
    map_blocks,
    matrix_to_list_array,
    concat_ranges,
    to_struct_array,
)
from playtally.llm.columns import (
    index_range,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
    with_group_min_and_size,
)
from playtally.llm.minhash import MinHashScheme
from playtally.operators.components import connected_components
from playtally.operators.joins import lookup_join
from playtally.operators.skew import detect_hot_groups
from playtally.scratch import materialize

# Each document counts as at least this many shingles when sizing tiles, which also caps the documents per tile.
_MIN_SHINGLES = 256


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    tile_shingles: int = 500_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row. Ids must be integers.

    Documents are linked if their word shingle sets have a Jaccard similarity of at least ``threshold``.
    ``component_id`` is the lowest id in the connected component, and that document is kept. Every edge is verified
    against the full sets. A pair exactly at the threshold is missed with probability at most ``miss_rate``, and
    more similar pairs far less often. ``tile_shingles`` bounds memory per task and never affects the result.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which are kept with a
    null component. Rows that share an id are treated as one document with the edges of all their texts, and get
    the same ``component_id`` and ``kept``. Other columns are ignored, and empty input gives empty output.
    """
    scheme = MinHashScheme.for_similarity(shingle_words, threshold, miss_rate)
    texts = docs.select(col(doc_id).cast("long").alias("node"), col(text).alias("text"))
    signatures = materialize(_signed(texts, scheme))

    valid_signatures = signatures.filter(
        col("node").isNotNull() & (col("n_shingles") > 0)
    )
    exact_groups = materialize(
        with_group_min_and_size(valid_signatures, ["set_digest"], "node").drop(
            "set_digest", "group_size"
        )
    )
    members = materialize(
        find_candidate_clusters(exact_groups.filter("node = least"), scheme)
    )
    nodes = materialize(
        members.unionByName(
            exact_groups.select("node", "n_shingles"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.min("circle").alias("home"),
            greatest(F.max("n_shingles"), lit(_MIN_SHINGLES)).alias("weight"),
        )
        .filter(col("home").isNotNull())
    )
    merge_targets = nodes.select(col("node").alias("circle"), "home")
    merged_members = (
        lookup_join(members, merge_targets, ["circle"], "inner")
        .select(col("home").alias("circle"), "node")
        .distinct()
    )
    weighted_members = merged_members.join(
        nodes.select("node", (col("weight") / tile_shingles).alias("weight")), "node"
    )
    candidate_texts = lookup_join(
        texts, nodes.select("node"), ["node"], "left_semi"
    ).distinct()
    near_duplicate_edges = _find_edges_in_clusters(
        materialize(weighted_members), materialize(candidate_texts), scheme
    )
    components = connected_components(
        exact_groups.select("node", "least").union(near_duplicate_edges)
    )

    return lookup_join(
        signatures.select("node", "n_shingles"), components, ["node"]
    ).select(
        col("node").alias("doc_id"),
        "n_shingles",
        coalesce("root", "node").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns unchanged."""
    join_key = unique_column_name(docs, "node")
    dedup_results = find_near_duplicates(
        docs, shingle_words, threshold, doc_id=doc_id, text=text
    )
    duplicate_ids = materialize(
        dedup_results.filter("not kept")
        .select(col("doc_id").alias(join_key))
        .distinct()
    )
    return lookup_join(
        docs.withColumn(join_key, col(doc_id).cast("long")),
        duplicate_ids,
        [join_key],
        "left_anti",
    ).drop(join_key)


def find_candidate_clusters(signatures: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return ``circle, node`` rows such that any two nodes whose signatures share an index key share a cluster."""
    chunks = signatures.select("node", posexplode("signature").alias("number", "chunk"))
    index_entries = chunks.select(
        "node", explode(scheme.index_keys(col("number"), col("chunk"))).alias("key")
    )
    min_node = F.min("node").over(Window.partitionBy("key"))
    is_hot_key = detect_hot_groups(index_entries, ["key"])
    if is_hot_key is None:
        assignments = index_entries.withColumn("circle", min_node)
    else:
        # There are fewer hot keys than tasks, so their leaders are safe to broadcast.
        leaders = (
            index_entries.filter(is_hot_key)
            .groupBy("key")
            .agg(F.min("node").alias("circle"))
        )
        assignments = (
            index_entries.filter(~is_hot_key)
            .withColumn("circle", min_node)
            .unionByName(index_entries.join(broadcast(leaders), "key"))
        )
    return (
        assignments.filter("node != circle")
        .select("circle", explode(array("circle", "node")).alias("node"))
        .distinct()
    )


def _signed(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    def compute_signatures(block: pa.Array) -> pa.StructArray:
        shingles, offsets = scheme.shingle_sets(block)
        shingle_sets = (
            shingles[start:end] for start, end in itertools.pairwise(offsets)
        )
        return to_struct_array(
            n_shingles=np.diff(offsets),
            set_digest=pa.array(
                [
                    hashlib.blake2b(shingle_set, digest_size=16).digest()
                    for shingle_set in shingle_sets
                ]
            ),
            signature=matrix_to_list_array(
                scheme.signatures(shingles, offsets).view("<i8")
            ),
        )

    result_type = "n_shingles long, set_digest binary, signature array<long>"
    return with_struct_fields(
        texts, map_blocks("text", result_type, compute_signatures)
    ).drop("text")


def _find_edges_in_clusters(
    members: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return verified edges that connect the near-duplicates in each cluster. A ``weight`` of 1 is one full tile."""
    tile_counts = members.groupBy("circle").agg(ceil(F.sum("weight")).alias("tiles"))
    large_clusters = materialize(tile_counts.filter("tiles > 1"))
    # Partition large clusters twice with different salts to connect components across tiles.
    n_tiles = col("tiles")
    tile_ids = when(
        n_tiles > 1,
        array(_hash_bucket(n_tiles), n_tiles + _hash_bucket(n_tiles, dealing=1)),
    ).otherwise(lit([0]))
    tile_assignments = lookup_join(members, large_clusters, ["circle"]).withColumn(
        "tile", explode(tile_ids)
    )
    edges = _verify_tile_candidates(
        tile_assignments.withColumn("group", col("node")), texts, scheme
    )
    if large_clusters.isEmpty():
        return edges

    large_cluster_members = lookup_join(
        members, large_clusters, ["circle"], "left_semi"
    )
    grouped_members = lookup_join(
        large_cluster_members, connected_components(edges), ["node"]
    )
    grouped_members = materialize(
        grouped_members.select(
            *members.columns, coalesce("root", "node").alias("group")
        )
    )
    candidates = grouped_members.join(
        materialize(_filter_cross_group_candidates(grouped_members, texts, scheme)),
        "node",
    )
    return edges.union(
        _verify_tile_candidates(_assign_cross_group_tiles(candidates), texts, scheme)
    )


def _filter_cross_group_candidates(
    grouped_members: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return the nodes that share enough shingles with all other groups combined to reach the threshold."""

    def compute_shingle_lists(block: pa.Array) -> pa.ListArray:
        shingles, offsets = scheme.shingle_sets(block)
        return to_list_array(shingles.view(np.int64), offsets)

    nodes = texts.join(grouped_members.select("node", "group").distinct(), "node")
    shingle_sets = materialize(
        nodes.select(
            "node",
            "group",
            map_blocks("text", "array<long>", compute_shingle_lists).alias("set"),
        )
    )
    node_shingles = shingle_sets.select(
        "node", "group", size("set").alias("size"), explode("set").alias("shingle")
    )
    cross_group_flags = node_shingles.groupBy("shingle").agg(
        (F.min("group") != F.max("group")).alias("in_several")
    )
    shared_shingles = lookup_join(
        node_shingles,
        materialize(cross_group_flags.filter("in_several").select("shingle")),
        ["shingle"],
        "left_semi",
    )
    overlap_counts = shared_shingles.groupBy("node").agg(
        count("*").alias("common"), F.min("size").alias("size")
    )
    return overlap_counts.filter(
        scheme.similar(col("common"), col("size") + col("common"))
    ).select("node")


def _assign_cross_group_tiles(grouped_members: DataFrame) -> DataFrame:
    """Assign tiles so that any two members of a cluster share one, unless both are in its main (largest) group."""
    layouts = (
        grouped_members.groupBy("circle", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("circle")
        .agg(
            F.max(struct("weight", "group"))["group"].alias("main"),
            ceil(F.max("weight")).alias("main_blocks"),
            ceil(F.sum("weight") - F.max("weight")).alias("outside_blocks"),
        )
        .filter("outside_blocks > 0")
    )
    # Blocks outside the main group are numbered first. Each tile pairs one of them with any other block.
    n_outside_blocks = col("outside_blocks")
    n_main_blocks = col("main_blocks")
    is_main = col("group") == col("main")
    block_id = when(is_main, n_outside_blocks + _hash_bucket(n_main_blocks)).otherwise(
        _hash_bucket(n_outside_blocks)
    )
    paired_block_ids = index_range(
        when(is_main, n_outside_blocks).otherwise(n_outside_blocks + n_main_blocks)
    )
    block_assignments = lookup_join(
        grouped_members, materialize(layouts), ["circle"], "inner"
    ).withColumn("block", block_id)
    block_pairs = block_assignments.withColumn(
        "partner", explode(paired_block_ids)
    ).filter("partner != block")
    return block_pairs.withColumn("tile", sort_array(array("block", "partner")))


def _hash_bucket(n_buckets: Column, dealing: int = 0) -> Column:
    """Hash a member into one of ``n_buckets`` buckets, independently for each cluster and salt (``dealing``)."""
    return pmod(xxhash64("circle", "node", lit(dealing)), n_buckets)


def _verify_tile_candidates(
    tile_assignments: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Join texts to their tile assignments and materialize the edges found per ``circle`` and ``tile``."""
    text = make_valid_utf8(null_to_empty("text")).alias("text")
    tiles = (
        tile_assignments.join(texts, "node")
        .select("circle", "tile", "group", text)
        .groupBy("circle", "tile")
    )
    return materialize(
        tiles.applyInArrow(
            lambda tile: _build_spanning_forest(tile, scheme), "node long, root long"
        )
    )


def _build_spanning_forest(tile: pa.Table, scheme: MinHashScheme) -> pa.Table:
    """Return a minimal set of edges between ``group`` labels that connects all similar texts in a tile."""
    shingles, offsets = scheme.shingle_sets(tile["text"].combine_chunks())
    signatures = scheme.signatures(shingles, offsets)
    sizes = np.diff(offsets)
    shingle_ids = factorize(shingles)
    # A shingle that occurs in only one text cannot be part of any intersection.
    max_overlap = group_sums(np.bincount(shingle_ids)[shingle_ids] > 1, offsets)
    last_row_by_shingle = np.full(len(shingle_ids), -1, np.int32)
    groups = tile["group"].to_numpy().copy()
    edges: dict[str, list[int]] = {"node": [], "root": []}
    for row in range(len(groups) - 1):
        candidates = row + 1 + np.flatnonzero(groups[row + 1 :] != groups[row])
        candidates = candidates[
            scheme.similar(
                np.minimum(max_overlap[row], max_overlap[candidates]),
                sizes[row] + sizes[candidates],
            )
        ]
        candidates = candidates[
            np.count_nonzero(signatures[candidates] != signatures[row], axis=1)
            <= scheme.max_distance
        ]
        if len(candidates):
            last_row_by_shingle[shingle_ids[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_row_by_shingle[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            intersection_sizes = np.add.reduceat(
                is_shared,
                np.cumsum(sizes[candidates]) - sizes[candidates],
                dtype=np.int64,
            )
            matched_groups = np.unique(
                groups[
                    candidates[
                        scheme.similar(
                            intersection_sizes, sizes[row] + sizes[candidates]
                        )
                    ]
                ]
            )
            edges["node"] += matched_groups.tolist()
            edges["root"] += [groups[row]] * len(matched_groups)
            groups[np.isin(groups, matched_groups)] = groups[row]
    return pa.table(
        {endpoint: pa.array(ids, pa.int64()) for endpoint, ids in edges.items()}
    )
