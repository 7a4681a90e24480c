"""Label propagation, and metrics that apply to any partition of a graph."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, lit, sort_array

from starsift.operators.graph.model import Graph
from starsift.operators.ranking import with_row_numbers
from starsift.operators.skew import skew_join
from starsift.workspace import materialize, ensure_materialized

# Number of label propagation iterations between materializations of the labels.
_ITERATIONS_PER_PLAN = 5


def label_propagation(graph: Graph, iterations: int = 5) -> DataFrame:
    """Return ``(id, community)`` after ``iterations`` rounds of each vertex adopting its neighbours' most common label.

    Labels are initialized to the vertex ids, updates are synchronous, and ties go to the smallest label (Raghavan,
    Albert and Kumara, 2007). Votes for high-degree vertices are partially aggregated rather than sent to one task.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    # In the first iteration every label has one vote, so the smallest neighbour id is chosen.
    labels = graph.arcs.groupBy("id").agg(F.min("neighbour").alias("community"))
    for iteration in range(2, iterations + 1):
        votes = graph.by_neighbour.to(labels.toDF("neighbour", "vote"))
        vote_counts = graph.hubs.colocate(votes, "id").groupBy("id", "vote").count()
        labels = vote_counts.groupBy("id").agg(
            expr("min(struct(-count, vote)).vote AS community")
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            labels = materialize(labels)
    return ensure_materialized(labels)


def _community_names_and_sizes(partition: DataFrame) -> DataFrame:
    return partition.groupBy("community").agg(
        F.min("id").alias("name"), count("*").alias("size")
    )


def with_community_sizes(partition: DataFrame) -> DataFrame:
    """Return ``(id, community, size)`` with each community labelled by its smallest member id."""
    partition = ensure_materialized(partition)
    return skew_join(
        partition, _community_names_and_sizes(partition), "community"
    ).selectExpr("id", "name AS community", "size")


def with_community_positions(partition: DataFrame) -> DataFrame:
    """Return ``(position, id, is_first)``, numbering communities from 1 by size, then by smallest member id."""
    partition = ensure_materialized(partition)
    positions = with_row_numbers(
        _community_names_and_sizes(partition), ["size", "name"], "position", start=1
    )
    return skew_join(partition, positions, "community").selectExpr(
        "position", "id", "id = name AS is_first"
    )


def collect_community_members(members: DataFrame) -> DataFrame:
    """Aggregate the output of ``with_community_positions`` into ``(position, size, members)``.

    For display only; no algorithm or report depends on it.
    """
    sorted_ids = sort_array(collect_list("id"))
    return members.groupBy("position").agg(
        count("*").alias("size"), sorted_ids.alias("members")
    )


def _arcs_with_communities(graph: Graph, partition: DataFrame) -> DataFrame:
    """Return ``(id, community, size, other)`` for every arc, where ``other`` is the neighbour's community."""
    vertex_communities = with_community_sizes(partition)
    labelled_arcs = graph.hubs.join(
        graph.arcs.select("id", "neighbour"), vertex_communities, "id"
    )
    return graph.hubs.join(
        labelled_arcs,
        vertex_communities.selectExpr("id AS neighbour", "community AS other"),
        "neighbour",
    )


def modularity_by_community(graph: Graph, partition: DataFrame) -> DataFrame:
    """Return ``(community, size, inner_edges, total_degree, contribution)``; contributions sum to the modularity."""
    totals = (
        _arcs_with_communities(graph, partition)
        .groupBy("community", "size")
        .agg(
            expr("count_if(other = community) DIV 2 AS inner_edges"),
            count("*").alias("total_degree"),
        )
    )
    n_edges = graph.n_edges
    return totals.withColumn(
        "contribution",
        expr(f"inner_edges / {n_edges} - pow(total_degree / {2 * n_edges}, 2)"),
    )


def compare_partitions(graph: Graph, partitions: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(method, n_communities, n_singletons, largest, modularity)`` for each named partition."""
    modularity_dfs = (
        modularity_by_community(graph, partition).withColumn("method", lit(name))
        for name, partition in partitions.items()
    )
    return (
        reduce(DataFrame.union, modularity_dfs)
        .groupBy("method")
        .agg(
            count("*").alias("n_communities"),
            expr("count_if(size = 1) AS n_singletons"),
            F.max("size").alias("largest"),
            F.sum("contribution").alias("modularity"),
        )
    )


def find_bridge_vertices(graph: Graph, partition: DataFrame) -> DataFrame:
    """Return ``(id, community, degree, outside_links, n_other_communities)`` for vertices with inter-community edges."""
    edge_counts = (
        _arcs_with_communities(graph, partition)
        .groupBy("id", "community", "other")
        .count()
    )
    vertex_stats = edge_counts.groupBy("id", "community").agg(
        F.sum("count").alias("degree"),
        expr("sum(IF(other = community, 0, count)) AS outside_links"),
        expr("count_if(other <> community) AS n_other_communities"),
    )
    return vertex_stats.where("outside_links > 0")
