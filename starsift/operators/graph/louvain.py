"""Louvain community detection (Blondel et al., 2008), for graphs too large for iterative edge removal.

Vertices move in parallel, using joins, to the neighbouring community with the highest modularity gain. Each
community is then contracted to a vertex and the smaller graph is solved recursively. During uncoarsening, each
level repeats local moving and is then refined region by region (``refinement``), so a community that is too large
for a region at one level is refined at a coarser one. The same code path handles graphs of every size.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starsift.operators.graph.components import connected_components
from starsift.operators.graph.model import Graph
from starsift.operators.graph.refinement import refine_communities
from starsift.operators.skew import HotKeys, shuffle_partitions, skew_join
from starsift.session import clone_session
from starsift.workspace import materialize

# Concurrent moves can cancel each other out, so allow this many sweeps without a gain before stopping.
MAX_STALLED_SWEEPS = 4
# Automatic broadcast joins are disabled for graphs with more edges than this.
BROADCAST_EDGES = 2_000
# Shuffle partitions are capped at one per core or one per this many edges, whichever gives more.
TASK_EDGES = 100_000

# Gains are summed as fixed-point integers with this scale, so the result does not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def _run_sweep(
    graph: Graph, labels: DataFrame, two_m: int, sweep_index: int
) -> tuple[DataFrame, float, float]:
    """Run one local-moving sweep over ``(id, degree, community)`` and return the updated labels.

    Also return the modularity of the input labels, up to a constant, and the total potential gain of single moves.
    Half of the vertices may move in one sweep and the other half in the next, so neighbours rarely swap communities.
    Between two singleton communities, only the one with the larger id may join the other (Lu et al., 2015).
    """
    targets = labels.selectExpr("id AS neighbour", "community AS target")
    target_arcs = graph.by_neighbour.to(targets).select("id", "target", "weight")
    link_weights = target_arcs.union(
        labels.selectExpr("id", "community", "0L")
    ).groupBy("id", "target")
    link_weights = link_weights.agg(F.sum("weight").alias("pull"))
    community_totals = labels.groupBy(col("community").alias("target"))
    community_totals = community_totals.agg(
        F.sum("degree").alias("total"), expr("count(*) = 1 AS alone")
    )
    candidates = HotKeys(labels, "community").join(
        link_weights, community_totals, "target"
    )

    gain_sql = f"pull - degree / {two_m} * (total - IF(target = community, degree, 0))"
    move_sql = f"struct({gain_sql} AS gain, target = community AS stays, hash(target) AS lot, target, alone) AS option"
    scored_moves = graph.hubs.join(candidates, labels, "id").selectExpr(
        "id", "degree", move_sql
    )
    best_moves = scored_moves.groupBy("id", "degree").agg(
        expr("max(option) AS best"),
        expr("max(option) FILTER (WHERE option.stays) AS own"),
    )
    observation = Observation()
    metrics = (
        expr(
            f"sum(bigint({name}.gain * {_FIXED_POINT_SCALE})) / {_FIXED_POINT_SCALE * two_m} AS {name}"
        )
        for name in ("own", "best")
    )
    is_active = f"pmod(hash(id, {sweep_index // 2}), 2) = {sweep_index % 2}"
    can_move = (
        f"{is_active} AND NOT (own.alone AND best.alone AND best.target > own.target)"
    )
    new_labels = best_moves.observe(observation, *metrics).selectExpr(
        "id", "degree", f"IF({can_move}, best, own).target AS community"
    )
    return (
        materialize(new_labels),
        observation.get["own"],
        2 * (observation.get["best"] - observation.get["own"]),
    )


def _move_vertices(
    graph: Graph, labels: DataFrame, two_m: int, min_gain: float
) -> DataFrame:
    """Sweep until convergence and return the best labels, or the ``labels`` object itself if nothing improves."""
    best_labels = labels
    best_modularity = -math.inf
    last_improved_sweep = 0
    for sweep_index in count():
        new_labels, modularity, potential_gain = _run_sweep(
            graph, labels, two_m, sweep_index
        )
        if modularity > best_modularity + min_gain:
            last_improved_sweep = sweep_index
        if modularity > best_modularity:
            best_labels, best_modularity = labels, modularity
        if (
            potential_gain <= min_gain
            or sweep_index - last_improved_sweep >= MAX_STALLED_SWEEPS
        ):
            return best_labels
        labels = new_labels


def _optimize_modularity(
    graph: Graph, degrees: DataFrame, two_m: int, min_gain: float
) -> DataFrame:
    """Return ``(id, degree, community)`` for the vertices ``(id, degree)``. Edges need a ``weight`` column."""
    singleton_labels = materialize(degrees.withColumn("community", col("id")))
    labels = (
        _move_vertices(graph, singleton_labels, two_m, min_gain)
        if graph.n_edges
        else singleton_labels
    )
    if labels is singleton_labels:
        return labels
    community_degrees = labels.groupBy("community").sum("degree").toDF("id", "degree")
    coarse_labels = _optimize_modularity(
        graph.contracted(labels), community_degrees, two_m, min_gain
    )
    labels = skew_join(
        labels,
        coarse_labels.selectExpr("id AS community", "community AS merged"),
        "community",
    )
    labels = materialize(labels.selectExpr("id", "degree", "merged AS community"))
    return refine_communities(
        graph, _move_vertices(graph, labels, two_m, min_gain), two_m, min_gain
    )


def _create_iteration_session(graph: Graph) -> SparkSession:
    """Create a session that limits driver load from broadcasts and task reports over hundreds of iterations."""
    spark = graph.edges.sparkSession
    n_tasks = max(spark.sparkContext.defaultParallelism, graph.n_edges // TASK_EDGES)
    settings = {
        "spark.sql.shuffle.partitions": str(
            min(n_tasks, shuffle_partitions(graph.edges))
        )
    }
    if graph.n_edges > BROADCAST_EDGES:
        settings |= {
            f"spark.sql.{prefix}autoBroadcastJoinThreshold": "-1"
            for prefix in ("", "adaptive.")
        }
    return clone_session(spark, settings)


def louvain(graph: Graph, min_gain: float = 1e-4) -> DataFrame:
    """Return ``(id, community)``. Each community is connected and labelled with its minimum vertex id.

    The result is deterministic. Vertices stop moving once the modularity gain is at most ``min_gain``.
    """
    weighted_graph = Graph(
        materialize(
            graph.edges.selectExpr("src", "dst", "1L AS weight"),
            session=_create_iteration_session(graph),
        )
    )
    labels = _optimize_modularity(
        weighted_graph, weighted_graph.degrees, 2 * graph.n_edges, min_gain
    )
    internal_edges = weighted_graph.label_ends(
        weighted_graph.edges, labels, "community"
    ).where("src_community = dst_community")
    return materialize(
        connected_components(internal_edges, labels), session=graph.edges.sparkSession
    )
