"""Detect and collapse true twins: adjacent vertices with identical closed neighbourhoods.

Users who share the same few businesses form large twin classes, and each class is a clique. Algorithms that are
cubic in the clique size run on the quotient graph instead, where each class is reduced to one representative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, row_number

from starsift.operators.graph.model import Graph
from starsift.operators.skew import skew_join
from starsift.workspace import materialize


def find_twin_classes(graph: Graph) -> DataFrame:
    """Return ``(id, degree, leader, n_twins, place)`` for each vertex.

    ``leader`` is the class representative (its minimum id), ``n_twins`` is the class size and ``place`` is the
    vertex's 1-based rank in the class.

    Neighbourhoods are compared by size, minimum id and a 128-bit XOR checksum, so they are never collected.
    A class is a clique, so it has at most about ``sqrt(2 * edges)`` members.
    """
    checksums = (
        expr(
            f"bit_xor(xxhash64({seed}, neighbour)) ^ xxhash64({seed}, id) AS sum{seed}"
        )
        for seed in (1, 2)
    )
    min_id = expr("least(id, min(neighbour)) AS least")
    signatures = graph.arcs.groupBy("id").agg(
        count("*").alias("degree"), min_id, *checksums
    )
    class_window = Window.partitionBy("degree", "least", "sum1", "sum2").orderBy("id")
    unbounded_window = class_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    class_cols = (
        F.min("id").over(unbounded_window),
        count("*").over(unbounded_window),
        row_number().over(class_window),
    )
    return materialize(
        signatures.select("id", "degree", *class_cols).toDF(
            "id", "degree", "leader", "n_twins", "place"
        )
    )


def build_quotient_graph(graph: Graph, classes: DataFrame, n_kept: int = 1) -> Graph:
    """Return the subgraph induced by the ``n_kept`` smallest ids of each class from ``find_twin_classes``."""
    representatives = classes.where(f"place <= {n_kept}")
    return Graph(
        graph.label_ends(
            graph.edges.select("src", "dst"), representatives, "place"
        ).select("src", "dst")
    )


def collapse_twins(graph: Graph, classes: DataFrame) -> Graph:
    """Return the quotient graph with the other members attached to their representative as leaves, keeping all vertices.

    Edges include ``src_twins`` and ``dst_twins``, the class sizes of their endpoints.
    """
    class_edges = graph.label_ends(
        graph.edges.select("src", "dst"), classes.where("place = 1"), "n_twins"
    )
    leaf_edges = classes.where("place > 1").select("leader", "id", "n_twins", "n_twins")
    return Graph(
        class_edges.selectExpr(
            "src", "dst", "src_n_twins AS src_twins", "dst_n_twins AS dst_twins"
        ).union(leaf_edges)
    )


def summarize_twin_classes(classes: DataFrame, quotient_graph: Graph) -> DataFrame:
    """Return ``(id, leader, n_twins, degree, n_linked_classes)``, given the result of ``build_quotient_graph``."""
    summary = skew_join(
        classes,
        quotient_graph.degrees.toDF("leader", "n_linked_classes"),
        "leader",
        "left",
    )
    return summary.select(
        "id", "leader", "n_twins", "degree", "n_linked_classes"
    ).fillna({"n_linked_classes": 0})
