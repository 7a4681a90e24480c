"""Blocks, bridges and cut vertices computed with joins (Tarjan and Vishkin, 1985), for graphs of any size and depth.

Two edges are in the same *block* (biconnected component) if a simple cycle contains both. The blocks and their
shared vertices form the block-cut tree, and every path between two vertices passes through the same blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_distinct, expr, greatest, least

from starsift.operators.graph.components import connected_components
from starsift.operators.graph.forests import (
    root_forest,
    spanning_forest,
    subtree_min_max,
)
from starsift.operators.graph.model import Graph
from starsift.operators.skew import HotKeys, skew_join
from starsift.workspace import materialize


def assign_edge_blocks(graph: Graph) -> DataFrame:
    """Return ``(src, dst, block, src_weight, dst_weight)`` for every edge, materialized as a scratch table.

    A vertex's weight in a block is the number of vertices whose paths enter the block through it, including itself.
    The weight is greater than 1 if and only if the vertex is a cut vertex.
    """
    forest = root_forest(spanning_forest(graph))
    tour_intervals = forest.selectExpr("id", "struct(enter, leave, id) AS place")
    edges = materialize(
        graph.label_ends(graph.edges.select("src", "dst"), tour_intervals, "place")
    )
    blocks = materialize(_assign_tree_edge_blocks(graph, forest, edges))

    # Each edge is in the same block as the parent edge of its later-visited endpoint.
    edges = edges.selectExpr("src", "dst", "greatest(src_place, dst_place).id AS id")
    edges = materialize(graph.hubs.join(edges, blocks, "id").drop("id"))
    subtree_size_sql = "(leave - enter + 1) DIV 2"
    opposite_sizes_sql = f"stack(2, id, tree_size - {subtree_size_sql}, parent, {subtree_size_sql}) AS (vertex, beyond)"
    weights = forest.join(blocks, "id").selectExpr(
        "block", "tree_size", opposite_sizes_sql
    )
    weights = weights.groupBy(expr("array(block, vertex) AS joint")).agg(
        expr("max(tree_size) - sum(beyond)")
    )
    weighted_edges = edges
    for endpoint in ("src", "dst"):
        join_key = array("block", endpoint)
        hot_keys = HotKeys(
            edges.withColumn("joint", join_key), "joint", at_most=graph.n_edges
        )
        weighted_edges = hot_keys.join(
            weighted_edges.withColumn("joint", join_key),
            weights.toDF("joint", f"{endpoint}_weight"),
            "joint",
        )
    return materialize(
        weighted_edges.select("src", "dst", "block", "src_weight", "dst_weight")
    )


def describe_blocks(graph: Graph) -> DataFrame:
    """Return ``(src, dst, block_src, block_dst, block_size, is_bridge, src_is_cut, dst_is_cut)`` for every edge.

    A block is identified by its minimum edge, and its size is its vertex count. A bridge is a single-edge block,
    and a cut vertex belongs to multiple blocks; removing either disconnects its component.
    """
    edges = assign_edge_blocks(graph)
    endpoints = edges.selectExpr(
        "block", "explode(array(src, dst)) AS id", "struct(src, dst) AS edge"
    )
    blocks = endpoints.groupBy("block").agg(
        F.min("edge").alias("name"), count_distinct("id").alias("block_size")
    )
    return skew_join(edges, blocks, "block").selectExpr(
        *("src", "dst", "name.src AS block_src", "name.dst AS block_dst", "block_size"),
        *(
            "block_size = 2 AS is_bridge",
            "src_weight > 1 AS src_is_cut",
            "dst_weight > 1 AS dst_is_cut",
        ),
    )


def _assign_tree_edge_blocks(
    graph: Graph, forest: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return ``(id, block)`` for the parent edge of each non-root vertex.

    Two tree edges share a cycle if an edge connects their child vertices and neither is an ancestor of the other,
    or if one is directly below the other and its subtree has an edge that leaves the other's subtree.
    """
    earlier_sql = "least(src_place, dst_place)"
    later_sql = "greatest(src_place, dst_place)"
    cross_edges = edges.where(f"{earlier_sql}.leave < {later_sql}.enter").select(
        "src", "dst"
    )

    neighbour_entry_times = edges.selectExpr(
        "stack(2, src, dst_place.enter, dst, src_place.enter) AS (id, step)"
    )
    subtree_bounds = subtree_min_max(
        forest,
        neighbour_entry_times.groupBy("id").agg(
            F.min("step").alias("low"), F.max("step").alias("high")
        ),
    )
    children = forest.where("parent IS NOT NULL").select("id", "parent")
    parents = forest.selectExpr("id AS parent", "enter", "leave")
    children_with_external_edges = graph.hubs.join(
        children.join(subtree_bounds, "id"), parents, "parent"
    ).where("low < enter OR high > leave")
    parent_edges = children_with_external_edges.select(
        least("id", "parent"), greatest("id", "parent")
    )
    return connected_components(cross_edges.union(parent_edges), children).toDF(
        "id", "block"
    )
