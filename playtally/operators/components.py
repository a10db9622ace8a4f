"""Distributed connected components for graphs of any size and topology.

Edges are rewritten until each component is a star rooted at its minimum node. Two phases alternate,
and neither increases the edge count. Partition-local contraction does most of the work without a
shuffle. The large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), merge components across partitions. Even a long chain converges in a number of
iterations that is polylogarithmic in its length.

The lookup tables are as large as the graph and change every iteration, so they are shuffled, never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from playtally.operators.joins import shuffle_lookup_join
from playtally.operators.skew import max_rows_per_task
from playtally.scratch import materialize
from playtally.session import shuffle_partitions


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node of its component. Roots get no row.

    ``edges`` must have two columns of the same type, one for each endpoint.
    """
    non_loop_edges = materialize(
        edges.toDF("node", "root").filter(col("node") != col("root"))
    )
    # Local contraction is more effective with more edges per task, so prefer fewer, larger partitions.
    num_chunks = 1 + non_loop_edges.count() // max_rows_per_task(non_loop_edges)
    num_partitions = min(num_chunks, shuffle_partitions(edges.sparkSession))
    forest = materialize(_contract_within_partitions(non_loop_edges, num_partitions))
    while num_chunks > 1 and not _is_star_forest(forest):
        forest = materialize(
            _contract_within_partitions(
                _small_star(materialize(_large_star(forest))), num_partitions
            )
        )
    return forest


def label_components(
    nodes: DataFrame, edges: DataFrame, label_col: str, size_col: str
) -> DataFrame:
    """Label each row of the single-column DataFrame ``nodes`` with its component's minimum node and size."""
    (node_col,) = nodes.columns
    stars = connected_components(edges)
    sizes = stars.groupBy("root").agg((count("*") + 1).alias(size_col))
    members = shuffle_lookup_join(stars, sizes, ["root"], "inner").unionByName(
        sizes.withColumn("node", col("root"))
    )
    return nodes.join(
        members.withColumnRenamed("node", node_col).hint("merge"), node_col, "left"
    ).select(
        node_col,
        coalesce("root", node_col).alias(label_col),
        coalesce(size_col, lit(1)).alias(size_col),
    )


def _large_star(forest: DataFrame) -> DataFrame:
    """Connect each edge's larger endpoint to the minimum of the smaller endpoint and its neighbours."""
    min_neighbours = forest.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = shuffle_lookup_join(
        forest.withColumnRenamed("root", "via"), min_neighbours, ["via"]
    )
    return joined.select("node", coalesce("least", "via").alias("root")).distinct()


def _small_star(forest: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = forest.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = shuffle_lookup_join(forest, min_neighbours, ["node"], "inner")
    return joined.select(source_node.alias("node"), col("least").alias("root"))


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = forest.select(posexplode(array("root", "node")).alias("points", "end"))
    node_flags = endpoints.groupBy("end").agg(
        ((F.max("points") == 1) & (count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _contract_within_partitions(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Split each partition into bounded chunks of edges and contract each chunk's components to stars."""
    chunk_size = max_rows_per_task(edges)

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        node_ids = pc.unique(
            pa.chunked_array(chunk["node"].chunks + chunk["root"].chunks)
        ).sort()
        left, right = (
            pc.index_in(column, node_ids).to_numpy() for column in chunk.columns
        )
        indices = np.arange(len(node_ids))
        root = indices.copy()
        while not np.array_equal(root[left], root[right]):
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        leaves = indices[root != indices]
        return pa.record_batch(
            {"node": node_ids.take(leaves), "root": node_ids.take(root[leaves])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_batches: list[pa.RecordBatch] = []
        for batch in batches:
            pending = pa.Table.from_batches([*buffered_batches, batch])
            while pending.num_rows >= chunk_size:
                yield contract_chunk(pending.slice(0, chunk_size))
                pending = pending.slice(chunk_size)
            buffered_batches = pending.to_batches() if pending.num_rows else []
        if buffered_batches:
            yield contract_chunk(pa.Table.from_batches(buffered_batches))

    non_loops = edges.filter(col("node") != col("root"))
    edges_df = (
        non_loops.coalesce(1)
        if num_partitions == 1
        else non_loops.repartition(num_partitions, "node", "root")
    )
    return edges_df.mapInArrow(contract_partition, edges.schema.toNullable())
