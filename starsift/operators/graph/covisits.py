"""Build the co-visit graph, which connects users who have visited the same businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starsift.operators.graph.components import connected_components
from starsift.operators.graph.model import Graph
from starsift.operators.sets.overlap import (
    OverlapThreshold,
    to_memberships,
    overlapping_pairs,
)
from starsift.workspace import materialize


def build_covisit_edges(visits: DataFrame, min_common: int) -> DataFrame:
    """Return ``(src, dst, n_common)`` for user pairs that share at least ``min_common`` distinct businesses."""
    pairs = overlapping_pairs(
        to_memberships(visits, "user_id", "business_id"), OverlapThreshold(min_common)
    )
    return pairs.selectExpr("id1 AS src", "id2 AS dst", "n_common")


def build_covisit_graph(visits: DataFrame, min_common: int) -> Graph:
    """Build a graph from ``build_covisit_edges``. Users with no edges are excluded."""
    return Graph(build_covisit_edges(visits, min_common).drop("n_common"))


def sweep_thresholds(visits: DataFrame, lowest: int, highest: int) -> DataFrame:
    """Return ``(min_common, n_users, n_edges, n_components, largest_component)`` for a range of thresholds.

    Overlaps are computed once. Vertex ids are prefixed with the threshold, so a single connected
    components run covers the graphs for all thresholds.
    """
    edges = materialize(build_covisit_edges(visits, lowest))
    thresholds_met = f"sequence({lowest}, int(least(n_common, {highest})))"
    threshold_edges = edges.selectExpr(
        "src", "dst", f"explode({thresholds_met}) AS min_common"
    )
    prefixed_edges = threshold_edges.selectExpr(
        "concat(min_common, ':', src) AS src", "concat(min_common, ':', dst) AS dst"
    )
    component_sizes = connected_components(prefixed_edges).groupBy("community").count()
    partial_counts = (
        component_sizes.selectExpr(
            "int(substring_index(community, ':', 1)) AS min_common",
            "count AS users",
            "0 AS edges",
        )
        .union(threshold_edges.selectExpr("min_common", "0", "1"))
        .union(
            visits.sparkSession.range(lowest, highest + 1, numPartitions=1).selectExpr(
                "int(id)", "0", "0"
            )
        )
    )
    return partial_counts.groupBy("min_common").agg(
        F.sum("users").alias("n_users"),
        F.sum("edges").alias("n_edges"),
        expr("count_if(users > 0) AS n_components"),
        F.max("users").alias("largest_component"),
    )
