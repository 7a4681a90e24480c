"""Overlapping community detection from triangles that share edges (clique percolation; Palla et al., 2005)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from starsift.operators.graph.components import (
    connected_components,
    contract_small_stars,
)
from starsift.operators.graph.model import Graph
from starsift.operators.graph.twins import build_quotient_graph, find_twin_classes
from starsift.operators.ranking import with_row_numbers
from starsift.operators.sets.tiles import bucket_matches
from starsift.operators.skew import HotKeys, skew_join
from starsift.workspace import get_cached_row_count, materialize


def triangle_communities(graph: Graph) -> DataFrame:
    """Return ``(community_src, community_dst, id, size, n_communities)`` for each community and member.

    A community is identified by its smallest edge. ``size`` is its member count and ``n_communities`` is the number
    of communities the member belongs to. Sharing only a vertex does not merge triangles, and vertices in no
    triangle are omitted.

    Two twins form a triangle with each of their neighbours, so all edges incident to a twin class are in one
    community. Only three members per class are searched; the rest inherit their representative's communities.
    """
    classes = find_twin_classes(graph)
    graph = build_quotient_graph(graph, classes, n_kept=3)
    with_degrees = graph.label_ends(
        graph.edges.select("src", "dst"), graph.degrees, "degree"
    )
    edges = with_row_numbers(with_degrees, ["src", "dst"], "edge")
    edge_pairs = _enumerate_triangles(edges).selectExpr(
        "sides[0] AS src", "explode(slice(sides, 2, 2)) AS dst"
    )
    # Dense subgraphs have far more triangles than edges, so contract them within each task before the shuffle.
    components = connected_components(contract_small_stars(edge_pairs)).toDF(
        "edge", "community"
    )

    endpoints = components.join(edges, "edge").selectExpr(
        "community", "explode(array(src, dst)) AS id"
    )
    representatives = classes.selectExpr(
        "IF(place > 3, leader, id) AS id", "id AS member"
    )
    endpoints = materialize(endpoints.distinct())
    members = materialize(
        skew_join(endpoints, representatives, "id").selectExpr(
            "community", "member AS id"
        )
    )
    labels = edges.selectExpr(
        "edge AS community", "src AS community_src", "dst AS community_dst"
    )
    sizes = (
        members.groupBy("community")
        .agg(count("*").alias("size"))
        .join(labels, "community")
    )
    membership_counts = members.groupBy("id").agg(count("*").alias("n_communities"))
    enriched = HotKeys(members, "id").join(
        skew_join(members, sizes, "community"), membership_counts, "id"
    )
    return enriched.select(
        "community_src", "community_dst", "id", "size", "n_communities"
    )


def _enumerate_triangles(edges: DataFrame) -> DataFrame:
    """Return each triangle once, as the sorted array ``sides`` of its three edge ids.

    Edges are oriented towards the higher-degree endpoint, and only edges with the same source are paired. The
    out-degree is at most ``sqrt(2 * edges)``, which avoids pairing all the neighbours of a hub.
    """
    n_edges = get_cached_row_count(edges)
    src = "struct(src_degree AS degree, src AS id)"
    dst = "struct(dst_degree AS degree, dst AS id)"
    oriented = edges.selectExpr(
        f"least({src}, {dst}).id AS corner", f"greatest({src}, {dst}) AS id", "edge"
    )
    wedges = bucket_matches(oriented, "corner", largest=math.isqrt(2 * n_edges))
    wedges = wedges.selectExpr("array(id1.id, id2.id) AS ends", "edge1", "edge2")
    closing_edges = oriented.selectExpr("array(corner, id.id) AS ends", "edge")
    triangles = HotKeys(wedges, "ends", at_most=n_edges // 2).join(
        wedges, closing_edges, "ends"
    )
    return triangles.selectExpr("sort_array(array(edge, edge1, edge2)) AS sides")
