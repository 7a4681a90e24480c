"""Vertex brokerage metrics: betweenness centrality and the effect of removing a vertex on connectivity.

Neither needs a separate traversal. A path through a vertex uses two of its edges and a path ending at it uses one,
so vertex betweenness can be derived from edge betweenness. The components left after removing a vertex are its
branches in the block-cut tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starsift.operators.graph.blocks import assign_edge_blocks
from starsift.operators.graph.model import Graph
from starsift.operators.graph.paths import edge_betweenness
from starsift.operators.skew import skew_join
from starsift.workspace import materialize


def brokerage(graph: Graph) -> DataFrame:
    """Return ``(id, degree, betweenness, n_parts, n_cut_off, n_parted_pairs)`` for every vertex.

    ``betweenness`` is the fraction of shortest paths through the vertex, summed over all pairs of other vertices.
    Removing the vertex splits its component into ``n_parts`` components, leaves ``n_cut_off`` vertices outside the
    largest one, and disconnects ``n_parted_pairs`` vertex pairs.
    """
    block_vertices = assign_edge_blocks(graph).selectExpr(
        "block", "stack(2, src, src_weight, dst, dst_weight) AS (id, weight)"
    )
    block_vertices = materialize(block_vertices.distinct())
    component_sizes = block_vertices.groupBy("block").agg(
        F.sum("weight").alias("n_connected")
    )
    branches = skew_join(block_vertices, component_sizes, "block").selectExpr(
        "id", "n_connected - weight AS size", "weight - 1 rest"
    )
    removal_stats = branches.groupBy("id").agg(
        F.sum("size").alias("n_others"),
        count("*").alias("n_parts"),
        expr("min(rest) AS n_cut_off"),
        expr("sum(size * rest) DIV 2 AS n_parted_pairs"),
    )
    endpoints = edge_betweenness(graph).selectExpr(
        "explode(array(src, dst)) AS id", "betweenness"
    )
    vertex_totals = endpoints.groupBy("id").agg(
        count("*").alias("degree"), F.sum("betweenness").alias("carried")
    )
    betweenness_sql = "greatest(carried - n_others, 0) / 2 AS betweenness"
    return vertex_totals.join(removal_stats, "id").selectExpr(
        "id", "degree", betweenness_sql, "n_parts", "n_cut_off", "n_parted_pairs"
    )
