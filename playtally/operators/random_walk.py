"""Long-run shares of a random walk with restarts (PageRank).

With ``M`` the damped transition matrix, the shares are proportional to the solution of
``x = 1 + M x``; jumps and dead ends only change the factor. A guess ``x`` leaves the residual
``r = 1 + M x - x``, and no node's relative error exceeds the largest residual, which gives a stopping
rule with a guarantee.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from playtally.operators.joins import lookup_join
from playtally.operators.skew import detect_hot_groups
from playtally.scratch import materialize
from playtally.session import shuffle_partitions

_STEPS_PER_PASS = 8

# Adds a named column to the nodes' values: what reaches each node if the last column moves one step.
PropagateFn = Callable[[DataFrame, str], DataFrame]


def compute_pagerank(
    nodes: DataFrame, edges: DataFrame, follow: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Each node's ``score``, within the relative ``tolerance`` of its limit. Scores sum to 1.

    ``nodes`` has one column. ``edges`` has ``from_id``, ``to_id`` and ``weight``. The walk follows an
    edge with probability ``follow``, in proportion to the weights, and otherwise jumps anywhere.
    """
    # Every step shuffles the nodes, so they travel as numbers. Storing these makes them stable.
    numbered = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    edges = materialize(edges)
    origins = edges.groupBy("from_id").agg(F.sum("weight").alias("outflow"))
    flows = lookup_join(
        edges,
        origins.join(numbered.toDF("from_id", "node"), "from_id"),
        ["from_id"],
        "inner",
    )
    flows = lookup_join(flows, numbered.toDF("to_id", "target"), ["to_id"], "inner")
    moves = flows.selectExpr(
        "node", "target", f"{follow}D * weight / outflow AS chance", "false AS stays"
    )
    # An edge of no chance from each node to itself carries the node's earlier values through a step.
    stays = numbered.selectExpr(
        "node", "node AS target", "0D AS chance", "true AS stays"
    )
    push = _make_propagator(materialize(moves.union(stays)))

    state = numbered.selectExpr("node", "0D AS x", "1D AS r")
    worst = 1.0
    total = 1.0
    # Dividing by the total can double a relative error.
    while worst > tolerance / (2 + tolerance):
        state, worst, total = _run_propagation_pass(state, push)
    return numbered.join(state, "node").select(
        *nodes.columns, (col("x") / total).alias("score")
    )


def _make_propagator(flows: DataFrame) -> PropagateFn:
    """One step along the edges. Those of a hot node are dealt over all tasks, which each get its values."""
    lanes = shuffle_partitions(flows.sparkSession)
    hot = detect_hot_groups(flows, ["node"])
    if hot is not None:
        flows = flows.withColumn(
            "lane", when(hot, pmod(F.hash("target"), lit(lanes))).otherwise(0)
        )

    def push(values: DataFrame, name: str) -> DataFrame:
        _, *earlier = values.columns
        if hot is not None:
            last_lane = when(hot, lanes - 1).otherwise(0)
            values = values.withColumn("lane", explode(sequence(lit(0), last_lane)))
        moved = flows.join(
            values.hint("shuffle_hash"), ["node"] if hot is None else ["node", "lane"]
        )
        kept = [expr(f"sum(if(stays, {column}, 0)) AS {column}") for column in earlier]
        arrived = expr(f"sum({earlier[-1]} * chance) AS {name}")
        # The next join implies this filter. Stating it makes all steps alike, so they share one shuffle of the edges.
        return (
            moved.groupBy(expr("target AS node"))
            .agg(*kept, arrived)
            .filter("node IS NOT NULL")
        )

    return push


def _run_propagation_pass(
    state: DataFrame, push: PropagateFn
) -> tuple[DataFrame, float, float]:
    """Push the residual along the edges several times. Returns the state, its worst residual and total.

    Instead of the last step it continues from the blend of all steps that has the least residual
    (reduced rank extrapolation), which saves more than half of the shuffles. The blend is taken only
    if it is better, so convergence is never slower than that of the plain iteration.
    """
    names = [f"r{step}" for step in range(_STEPS_PER_PASS + 1)]
    steps = materialize(reduce(push, names[1:], state.withColumnRenamed("r", names[0])))

    # The guess of a step holds the residuals of the steps before it.
    blends = _min_residual_weights(steps, names), np.eye(len(names))[-1]
    candidates = [
        (
            f"x + {_weighted_sum_sql(names, 1 - np.cumsum(blend))}",
            _weighted_sum_sql(names, blend),
        )
        for blend in blends
    ]
    figures = steps.selectExpr(
        *[f"array(sum(abs({r})), max(abs({r})), sum({x}))" for x, r in candidates]
    ).first()
    (_, worst, total), (x, r) = min(
        zip(figures, candidates), key=lambda scored: scored[0][0] or 0
    )
    return steps.selectExpr("node", f"{x} AS x", f"{r} AS r"), worst or 0, total


def _min_residual_weights(steps: DataFrame, names: Sequence[str]) -> np.ndarray:
    """Weights that sum to 1 and minimise the squared length of the blended residuals."""
    upper = np.triu_indices(len(names))
    products = [f"coalesce(sum({names[i]} * {names[j]}), 0)" for i, j in zip(*upper)]
    gram = np.zeros((len(names), len(names)))
    gram[upper] = gram.T[upper] = steps.selectExpr(*products).first()
    # Scaling and a slight ridge keep the nearly dependent columns solvable.
    scale = 1 / np.sqrt(np.maximum(gram.diagonal(), 1e-100))
    blend = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-13 * np.eye(len(names)), scale
    )
    return blend / blend.sum()


def _weighted_sum_sql(names: Sequence[str], weights: np.ndarray) -> str:
    return " + ".join(f"{name} * {weight:.17e}" for name, weight in zip(names, weights))
