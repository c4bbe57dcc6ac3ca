"""Graph algorithms implemented as joins and aggregations over an edge table.

Adjacency lists are never collected, so a high-degree node costs no more than its edge rows. State
is checkpointed to shared storage, so losing an executor costs at most one checkpoint interval.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from hiremill.functions.aggregates import total
from hiremill.operators.joins import lookup
from hiremill.operators.sizing import is_broadcastable
from hiremill.scratch import materialize, materialize_with_totals

# Number of PageRank round trips (to the large side and back) between checkpoints.
_CHECKPOINT_INTERVAL = 3

# Maximum number of nodes whose scores PageRank rebroadcasts on every round trip.
_MAX_BROADCAST_NODES = 200_000


class ConvergenceError(RuntimeError):
    """Raised when an algorithm reaches its iteration limit without converging."""


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its connected component's ``root``.

    The root is the component's smallest node and has no row of its own. Alternating small-star and
    large-star steps (Kiveris et al., 2014) resolve a chain of length n in O(log n) iterations.
    """
    src, dst = pairs.columns
    edges = pairs.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(edges.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's smallest parent."""
    child = when(expr("root = smallest"), col("node")).otherwise(col("root"))
    joined = lookup(edges, _get_min_parents(edges), "node")
    return joined.select(child.alias("node"), col("smallest").alias("root")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    joined = lookup(edges, _get_min_parents(edges).toDF("root", "smallest"), "root")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_parent)"
    )
    node_flags = endpoints.groupBy("node").agg(
        expr("any(has_parent) AND count(*) > 1").alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def bipartite_pagerank(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return the PageRank ``score`` per ``side`` and ``node`` after exactly ``steps`` steps.

    ``edges`` has one undirected, weighted edge per row: ``left``, ``right``, ``weight``. Scores
    start uniform and update synchronously. Each side depends only on the other side's previous
    scores, so one right-left-right round trip computes two consecutive steps.

    ``right`` should be the side with fewer nodes. If it can be broadcast, which also bounds each
    left node's degree, the edges are partitioned once and only sums per right node are shuffled.
    """
    if steps < 2:
        raise ValueError("PageRank takes at least two steps")
    edges = materialize(edges)
    right_degrees, totals = materialize_with_totals(
        _compute_weighted_degrees(edges, "right"), nodes=count("*")
    )
    is_narrow = totals["nodes"] <= _MAX_BROADCAST_NODES and is_broadcastable(
        right_degrees
    )
    if is_narrow:
        edges = edges.repartition("left").sortWithinPartitions("left").persist()
    try:
        left_degrees = _compute_weighted_degrees(edges, "left")
        initial_score = 1 / max(left_degrees.count() + totals["nodes"], 1)
        propagate = partial(_propagate_scores, edges, is_narrow, damping, initial_score)
        left = left_degrees.withColumns(
            {"earlier": lit(initial_score), "later": lit(initial_score)}
        )
        right = propagate(left, "left", "right").withColumn(
            "earlier", lit(initial_score)
        )
        for remaining_rounds in reversed(range(steps // 2)):
            if remaining_rounds % _CHECKPOINT_INTERVAL == 0:
                right = materialize(right)
            left = propagate(right, "right", "left")
            right = propagate(left, "left", "right")
        # The right side now holds the scores for the last even step and the step after it.
        if steps % 2:
            left, left_col, right_col = (
                propagate(right, "right", "left"),
                "earlier",
                "later",
            )
        else:
            left_col, right_col = "later", "earlier"
        scores = left.selectExpr(
            "'left' AS side", "left AS node", f"{left_col} AS score"
        )
        return materialize(scores.union(right.select(lit("right"), "right", right_col)))
    finally:
        edges.unpersist()


def _compute_weighted_degrees(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(node_col).agg(F.sum("weight").alias("strength"))


def _propagate_scores(
    edges: DataFrame,
    is_narrow: bool,
    damping: float,
    start: float,
    scores: DataFrame,
    sender: str,
    receiver: str,
) -> DataFrame:
    """Propagate both score columns one step from the ``sender`` side to the ``receiver`` side."""
    if not is_narrow:
        contributions = lookup(edges, materialize(scores), sender, how="inner")
    elif sender == "right":
        contributions = edges.join(broadcast(scores), "right")
    else:
        contributions = edges.join(scores.hint("merge"), "left")
    updated_scores = (
        (
            expr(f"sum({score} * weight / strength)") * damping + (1 - damping) * start
        ).alias(score)
        for score in ("earlier", "later")
    )
    return contributions.groupBy(receiver).agg(
        *updated_scores, F.sum("weight").alias("strength")
    )


def detect_communities(
    edges: DataFrame, max_passes: int = 200, tolerance: float = 0.002
) -> DataFrame:
    """Return ``community``, ``strength`` and intra-community weight (``inside``) per ``node``.

    ``edges`` has one undirected edge per row: two nodes and a ``weight``. Nodes start as singleton
    communities. Each pass moves them to the neighbouring community with the highest modularity
    gain (Barber and Clark, 2009), until the total potential gain is within ``tolerance``. Raises
    ``ConvergenceError`` if that takes more than ``max_passes``.
    """
    src, dst = edges.drop("weight").columns
    arcs = edges.selectExpr(
        f"stack(2, {src}, {dst}, {dst}, {src}) AS (node, neighbour)", "weight"
    )
    arcs = materialize(arcs)
    singletons = _compute_weighted_degrees(arcs, "node").withColumn(
        "community", col("node")
    )
    assignments, totals = materialize_with_totals(singletons, volume=total("strength"))
    # Add zero-weight self-loops so that a node's current community is always a candidate.
    arcs = arcs.union(assignments.select("node", "node", lit(0)))
    for iteration in range(max_passes):
        best_moves = _find_best_communities(
            arcs, assignments, totals["volume"], only_larger=iteration == 0
        )
        # Skip a pseudo-random fifth of the nodes per pass so neighbours don't oscillate forever.
        is_skipped = pmod(xxhash64("node", lit(iteration)), lit(5)) == 0
        updated = best_moves.select(
            "node",
            when(is_skipped, col("own")).otherwise(col("best")).alias("community"),
            "strength",
            "gain",
        )
        assignments, pass_totals = materialize_with_totals(updated, gain=total("gain"))
        if 2 * pass_totals["gain"] <= tolerance * totals["volume"]:
            break
    else:
        raise ConvergenceError(f"the communities still move after {max_passes} passes")
    internal_weights = _compute_node_community_weights(arcs, assignments).filter(
        "community = own"
    )
    return internal_weights.select(
        "node", "community", "strength", col("weight").alias("inside")
    )


def _compute_node_community_weights(
    arcs: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Sum ``weight`` per node and adjacent ``community``. ``own`` is the node's current one."""
    weights = (
        lookup(
            arcs, assignments.selectExpr("node AS neighbour", "community"), "neighbour"
        )
        .groupBy("node", "community")
        .agg(F.sum("weight").alias("weight"))
    )
    return lookup(
        weights, assignments.selectExpr("node", "community AS own", "strength"), "node"
    )


def _find_best_communities(
    arcs: DataFrame, assignments: DataFrame, total_volume: int, only_larger: bool
) -> DataFrame:
    volumes = assignments.groupBy("community").agg(F.sum("strength").alias("volume"))
    candidates = lookup(
        _compute_node_community_weights(arcs, assignments), volumes, "community"
    )
    if only_larger:
        candidates = candidates.filter("volume >= strength")
    degree_product = expr(
        "double(strength) * (volume - if(community = own, strength, 0))"
    )
    score = col("weight") - degree_product / total_volume
    is_current = expr("community = own")
    return candidates.groupBy("node", "own", "strength").agg(
        F.max(struct(score, is_current, "community"))["community"].alias("best"),
        (F.max(score) - F.max(when(is_current, score))).alias("gain"),
    )
