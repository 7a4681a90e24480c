"""Jobs on the co-visit graph, where an edge connects users with at least ``min_common`` businesses in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.graph.blocks import describe_blocks
from starsift.operators.graph.brokers import brokerage
from starsift.operators.graph.communities import (
    label_propagation,
    collect_community_members,
    with_community_positions,
)
from starsift.operators.graph.covisits import build_covisit_edges, build_covisit_graph
from starsift.operators.graph.evolution import community_evolution
from starsift.operators.graph.girvan_newman import girvan_newman
from starsift.operators.graph.louvain import louvain
from starsift.operators.graph.model import Graph
from starsift.operators.graph.pagerank import pagerank
from starsift.operators.graph.paths import edge_betweenness
from starsift.operators.graph.suggestions import suggest_links
from starsift.operators.graph.triangles import triangle_communities
from starsift.operators.graph.twins import (
    summarize_twin_classes,
    build_quotient_graph,
    find_twin_classes,
)
from starsift.sources.readers import read_reviews, read_visits
from starsift.sources.reports import write_betweenness_report, write_community_report
from starsift.sources.versions import Versions, claim_checkpoint_dir
from starsift.sources.writers import write_table
from starsift.workspace import materialize


def _report_communities(assignments: DataFrame, output: str) -> DataFrame:
    members = with_community_positions(assignments)
    write_community_report(members, output)
    return collect_community_members(members)


def _report_betweenness(
    graph: Graph, output: str, max_error: float | None = None
) -> DataFrame:
    scores = materialize(edge_betweenness(graph, max_error))
    write_betweenness_report(scores, output)
    return scores


def _write_user_table(vertices: DataFrame, output: str) -> DataFrame:
    return write_table(vertices.withColumnRenamed("id", "user_id"), output)


def store_user_graph(
    spark: SparkSession, min_common: int, visits: str, output: str
) -> DataFrame:
    """Write the user graph as ``edges`` and ``vertices`` tables."""
    edges = write_table(
        build_covisit_edges(read_visits(spark, visits), min_common), f"{output}/edges"
    )
    write_table(
        edges.selectExpr("explode(array(src, dst)) AS user_id").distinct(),
        f"{output}/vertices",
    )
    return edges


def report_label_communities(
    spark: SparkSession, min_common: int, visits: str, output: str, iterations: int = 5
) -> DataFrame:
    """Report the communities detected by label propagation."""
    graph = build_covisit_graph(read_visits(spark, visits), min_common)
    return _report_communities(label_propagation(graph, iterations), output)


def report_modularity_communities(
    spark: SparkSession, min_common: int, visits: str, output: str
) -> DataFrame:
    """Report the communities detected by Louvain modularity optimisation."""
    return _report_communities(
        louvain(build_covisit_graph(read_visits(spark, visits), min_common)), output
    )


def report_betweenness(
    spark: SparkSession,
    min_common: int,
    visits: str,
    output: str,
    max_error: float | None = None,
) -> DataFrame:
    """Report edge betweenness in descending order; set ``max_error`` to approximate it within that total error."""
    return _report_betweenness(
        build_covisit_graph(read_visits(spark, visits), min_common), output, max_error
    )


def report_cut_communities(
    spark: SparkSession,
    min_common: int,
    visits: str,
    betweenness_output: str,
    community_output: str,
) -> DataFrame:
    """Report the original graph's edge betweenness and the communities of the best Girvan-Newman partition."""
    graph = build_covisit_graph(read_visits(spark, visits), min_common)
    scores = _report_betweenness(graph, betweenness_output)
    return _report_communities(
        girvan_newman(graph, scores=scores).best_partition(), community_output
    )


def store_cutting_log(
    spark: SparkSession, min_common: int, visits: str, output: str
) -> DataFrame:
    """Write every Girvan-Newman round and the round in which each edge was removed; reruns resume from the checkpoint.

    Creates the ``graph``, ``progress``, ``cuts`` and ``rounds`` directories under ``output``.
    """
    claim_checkpoint_dir(spark, output, min_common=min_common, visits=visits)
    edge_store = Versions(spark, f"{output}/graph")
    if edge_store.latest() < 0:
        edge_store.write(0, build_covisit_edges(read_visits(spark, visits), min_common))
    result = girvan_newman(
        Graph(edge_store.read_all("src string, dst string")), f"{output}/progress"
    )
    Versions(spark, f"{output}/cuts").write(0, result.cuts)
    return Versions(spark, f"{output}/rounds").write(
        0, result.rounds.drop("exact_score")
    )


def store_user_circles(
    spark: SparkSession, min_common: int, visits: str, output: str
) -> DataFrame:
    """Write the overlapping communities formed by adjacent triangles; a user can belong to several."""
    return _write_user_table(
        triangle_communities(
            build_covisit_graph(read_visits(spark, visits), min_common)
        ),
        output,
    )


def store_user_influence(
    spark: SparkSession,
    min_common: int,
    visits: str,
    output: str,
    damping: float = 0.85,
    max_error: float = 1e-4,
) -> DataFrame:
    """Write the degree and PageRank of each user in the graph; ``max_error`` bounds PageRank's relative error."""
    return _write_user_table(
        pagerank(
            build_covisit_graph(read_visits(spark, visits), min_common),
            damping,
            max_error,
        ),
        output,
    )


def suggest_user_links(
    spark: SparkSession,
    min_common: int,
    visits: str,
    output: str,
    n_suggestions: int = 5,
) -> DataFrame:
    """Write link predictions for each user in the graph, ranking non-adjacent users by weighted common neighbours."""
    return _write_user_table(
        suggest_links(
            build_covisit_graph(read_visits(spark, visits), min_common), n_suggestions
        ),
        output,
    )


def store_graph_blocks(
    spark: SparkSession, min_common: int, visits: str, output: str
) -> DataFrame:
    """Write each edge's biconnected component, flagging bridges and articulation points."""
    return write_table(
        describe_blocks(build_covisit_graph(read_visits(spark, visits), min_common)),
        output,
    )


def store_user_brokerage(
    spark: SparkSession, min_common: int, visits: str, output: str
) -> DataFrame:
    """Write each user's betweenness centrality and the components that removing them would split the graph into."""
    return _write_user_table(
        brokerage(build_covisit_graph(read_visits(spark, visits), min_common)), output
    )


def store_twin_classes(
    spark: SparkSession, min_common: int, visits: str, output: str
) -> DataFrame:
    """Write the classes of true twins (users with identical closed neighbourhoods), such as account rings.

    Creates two tables under ``output``: ``classes``, and ``edges`` with the quotient graph of class representatives.
    """
    graph = build_covisit_graph(read_visits(spark, visits), min_common)
    classes = find_twin_classes(graph)
    quotient_graph = build_quotient_graph(graph, classes)
    write_table(quotient_graph.edges, f"{output}/edges")
    return _write_user_table(
        summarize_twin_classes(classes, quotient_graph), f"{output}/classes"
    )


def store_community_evolution(
    spark: SparkSession, min_common: int, reviews: str, output: str, iterations: int = 5
) -> DataFrame:
    """Write the reviewer communities for each year, each matched to its predecessor in the previous year."""
    return write_table(
        community_evolution(read_reviews(spark, reviews), min_common, iterations),
        output,
    )
