"""Graph analysis and community detection on the co-visit graph of users who share at least seven businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import communities as jobs
from starsift.operators.graph import communities, interests, paths
from starsift.operators.graph.covisits import build_covisit_graph, sweep_thresholds
from starsift.operators.graph.girvan_newman import cut_top_edges, girvan_newman
from starsift.operators.graph.louvain import louvain
from starsift.operators.graph.model import Graph
from starsift.operators.reviews import visits_in_state
from starsift.sources.dataset import Dataset

# Minimum number of shared businesses for an edge between two users.
MIN_COMMON = 7


def _build_user_graph(spark: SparkSession, data_dir: str) -> Graph:
    return build_covisit_graph(Dataset(spark, data_dir).visits, MIN_COMMON)


def _rename_id_to_user_id(vertices: DataFrame) -> DataFrame:
    return vertices.withColumnRenamed("id", "user_id")


def covisit_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the graph and return its edges with their shared business counts."""
    dataset = Dataset(spark, data_dir)
    return jobs.store_user_graph(
        spark, MIN_COMMON, dataset.path("visits"), dataset.output("graph")
    )


def graph_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and connectivity of the graph at each threshold from 3 to 10."""
    return sweep_thresholds(Dataset(spark, data_dir).visits, lowest=3, highest=10)


def graph_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency list and degree of each user in the graph."""
    return _rename_id_to_user_id(_build_user_graph(spark, data_dir).adjacency)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component and component size for each user in the graph."""
    return communities.with_community_sizes(
        _build_user_graph(spark, data_dir).components
    ).toDF("user_id", "component", "size")


def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and number of shortest paths for each pair of connected users."""
    return _rename_id_to_user_id(
        paths.shortest_path_counts(_build_user_graph(spark, data_dir))
    )


def edge_betweenness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact betweenness centrality of every edge."""
    dataset = Dataset(spark, data_dir)
    return jobs.report_betweenness(
        spark, MIN_COMMON, dataset.path("visits"), dataset.output("betweenness")
    )


def approx_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate edge betweenness from a sample of users sized for a total error of 30%."""
    estimates = paths.edge_betweenness(
        _build_user_graph(spark, data_dir), max_error=0.3
    )
    return estimates.toDF("src", "dst", "approx_betweenness")


def top_edge_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's component before and after one round of removing the highest-betweenness edges."""
    return _rename_id_to_user_id(cut_top_edges(_build_user_graph(spark, data_dir)))


def girvan_newman_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the communities of the best Girvan-Newman partition."""
    dataset = Dataset(spark, data_dir)
    return jobs.report_cut_communities(
        spark,
        MIN_COMMON,
        dataset.path("visits"),
        dataset.output("betweenness"),
        dataset.output("communities"),
    )


def girvan_newman_round_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of Girvan-Newman rounds with the modularity of each."""
    dataset = Dataset(spark, data_dir)
    return jobs.store_cutting_log(
        spark, MIN_COMMON, dataset.path("visits"), dataset.output("cutting")
    )


def label_propagation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the communities after five iterations of label propagation."""
    dataset = Dataset(spark, data_dir)
    return jobs.report_label_communities(
        spark, MIN_COMMON, dataset.path("visits"), dataset.output("communities")
    )


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user in the graph to a community using Louvain modularity optimisation."""
    return _rename_id_to_user_id(louvain(_build_user_graph(spark, data_dir)))


def state_reviewer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect label propagation communities among users who reviewed the same businesses in NV."""
    dataset = Dataset(spark, data_dir)
    graph = build_covisit_graph(
        visits_in_state(dataset.reviews, dataset.businesses, "NV"), MIN_COMMON
    )
    return _rename_id_to_user_id(
        communities.with_community_sizes(communities.label_propagation(graph)).join(
            graph.degrees, "id"
        )
    )


def community_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label propagation community's contribution to modularity."""
    graph = _build_user_graph(spark, data_dir)
    return communities.modularity_by_community(
        graph, communities.label_propagation(graph)
    )


def community_bridge_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with neighbours outside their label propagation community."""
    graph = _build_user_graph(spark, data_dir)
    return _rename_id_to_user_id(
        communities.find_bridge_vertices(graph, communities.label_propagation(graph))
    )


def community_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most visited categories for each label propagation community."""
    dataset = Dataset(spark, data_dir)
    partition = communities.label_propagation(_build_user_graph(spark, data_dir))
    return interests.top_categories_by_community(
        communities.with_community_sizes(partition),
        dataset.visits,
        dataset.businesses,
        k=3,
    )


def community_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user in the graph three unvisited businesses that are popular in their community."""
    partition = communities.label_propagation(_build_user_graph(spark, data_dir))
    return interests.recommend_within_community(
        partition, Dataset(spark, data_dir).visits, k=3
    )


def community_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the partitions from connected components, label propagation and Girvan-Newman."""
    graph = _build_user_graph(spark, data_dir)
    partitions = {
        "components": graph.components,
        "label_propagation": communities.label_propagation(graph),
        "girvan_newman": girvan_newman(graph).best_partition(),
    }
    return communities.compare_partitions(graph, partitions)


def overlapping_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect overlapping communities by triangle (3-clique) percolation, with one row per user and community."""
    dataset = Dataset(spark, data_dir)
    return jobs.store_user_circles(
        spark, MIN_COMMON, dataset.path("visits"), dataset.output("circles")
    )


def user_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each user in the graph to a relative tolerance of 1e-4."""
    dataset = Dataset(spark, data_dir)
    return jobs.store_user_influence(
        spark, MIN_COMMON, dataset.path("visits"), dataset.output("influence")
    )


def user_link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five non-adjacent users for each user in the graph, based on common neighbours."""
    dataset = Dataset(spark, data_dir)
    return jobs.suggest_user_links(
        spark, MIN_COMMON, dataset.path("visits"), dataset.output("suggestions")
    )


def user_graph_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with its biconnected component (block), flagging bridges and articulation points."""
    dataset = Dataset(spark, data_dir)
    return jobs.store_graph_blocks(
        spark, MIN_COMMON, dataset.path("visits"), dataset.output("blocks")
    )


def user_brokerage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's betweenness centrality and how many other users their removal would disconnect."""
    dataset = Dataset(spark, data_dir)
    return jobs.store_user_brokerage(
        spark, MIN_COMMON, dataset.path("visits"), dataset.output("brokerage")
    )


def user_twin_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's twin class (users with identical neighbourhoods) and its edges to other classes."""
    dataset = Dataset(spark, data_dir)
    return jobs.store_twin_classes(
        spark, MIN_COMMON, dataset.path("visits"), dataset.output("twins")
    )


def community_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how communities form, grow, merge and split across cumulative yearly snapshots of the reviews."""
    dataset = Dataset(spark, data_dir)
    return jobs.store_community_evolution(
        spark, MIN_COMMON, dataset.path("reviews"), dataset.output("evolution")
    )
