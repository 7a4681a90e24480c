"""Test the task-local and join-based graph algorithms against brute-force references."""

import random
from collections import Counter
from itertools import combinations, count, pairwise
from pathlib import Path

import pytest

from starsift.operators.graph import components
from starsift.operators.graph.communities import label_propagation
from starsift.operators.graph.components import connected_components
from starsift.operators.graph.girvan_newman import girvan_newman
from starsift.operators.graph.louvain import louvain
from starsift.operators.graph.paths import edge_betweenness, shortest_path_counts
from starsift.plans import graphs, graphs_sql
from starsift.sources.versions import Versions
from tests.support import brute_force, limits
from tests.support.faults import stopped_before
from tests.support.graphs import (
    SAMPLE_EDGES,
    circles,
    normalize_edges,
    make_graph,
    grid,
    path,
    tree,
)
from tests.support.results import assert_same_rows, collect_rows, run_queries, run_sql


@pytest.fixture(params=["in tasks", "in root slices", "by joins"])
def any_search(request, monkeypatch):
    if request.param == "in root slices":
        monkeypatch.setattr("starsift.operators.graph.paths.TASK_WORK", 10)
        monkeypatch.setattr("starsift.operators.graph.paths.SLICE_ROOTS", 1)
    if request.param == "by joins":
        monkeypatch.setattr("starsift.operators.graph.paths.TASK_EDGES", 4)
        monkeypatch.setattr("starsift.operators.graph.paths.JOIN_WORK", 50)


def test_components_of_long_path_and_hub_across_partitions(unmerged_spark, any_limits):
    chain = random.Random(0).sample(range(400), 400)
    edges = normalize_edges(
        [*pairwise(chain), *((600, leaf) for leaf in range(500, 560))]
    )
    vertices_df = unmerged_spark.createDataFrame([(7,), (999,), (999,)], "id bigint")
    actual_df = connected_components(
        unmerged_spark.createDataFrame(edges, ["src", "dst"]), vertices_df
    )
    assert_same_rows(
        actual_df,
        [(v, 0) for v in chain]
        + [(v, 500) for v in [*range(500, 560), 600]]
        + [(999, 999)],
    )


@pytest.mark.parametrize(
    "setting",
    [
        ("spark.sql.adaptive.enabled", "false"),
        ("spark.sql.execution.arrow.maxRecordsPerBatch", "3"),
    ],
    ids=[
        "without adaptive execution",
        "with partitions larger than a task contracts at once",
    ],
)
def test_components_converge(spark, monkeypatch, setting):
    session = spark.newSession()
    iteration_counter = count(1)
    has_converged = components._are_disjoint_stars
    session.conf.set(*setting)

    def has_converged_within_limit(edges_df):
        assert next(iteration_counter) <= 15
        return has_converged(edges_df)

    monkeypatch.setattr(components, "_are_disjoint_stars", has_converged_within_limit)
    monkeypatch.setattr(components, "CONTRACT_EDGES", 5)
    chain = random.Random(1).sample(range(100), 100)
    actual_df = connected_components(
        session.createDataFrame(normalize_edges(pairwise(chain)), ["src", "dst"])
    )
    assert_same_rows(actual_df, [(vertex, 0) for vertex in chain])


def test_shortest_path_counts(spark, any_search):
    paths = brute_force.shortest_paths(SAMPLE_EDGES)
    expected = [
        (root, vertex, dist, float(n))
        for root in paths
        for vertex, (dist, n) in paths[root].items()
    ]
    assert_same_rows(shortest_path_counts(make_graph(spark, SAMPLE_EDGES)), expected)


def test_betweenness(spark, any_search):
    expected = {
        edge: float(score)
        for edge, score in brute_force.betweenness(SAMPLE_EDGES).items()
    }
    assert [expected[tuple(edge)] for edge in ("cd", "ab", "hk", "gj", "mn", "qr")] == [
        9,
        1,
        11 / 3,
        8 / 3,
        2,
        1,
    ]
    assert_same_rows(
        edge_betweenness(make_graph(spark, SAMPLE_EDGES)),
        [(*edge, score) for edge, score in expected.items()],
    )


def estimate_from_first_roots(monkeypatch, graph, n_roots):
    """Estimate betweenness from ``n_roots`` roots per component, with an error bound loose enough to stop there."""
    monkeypatch.setattr("starsift.operators.graph.paths.FIRST_ROOTS", n_roots // 2)
    return collect_rows(edge_betweenness(graph, max_error=1000))


def test_sampled_betweenness_counts_direct_path_between_endpoints(
    spark, monkeypatch, any_search
):
    clique = normalize_edges(combinations("abcdef", 2))
    assert_same_rows(
        estimate_from_first_roots(monkeypatch, make_graph(spark, clique), 2),
        [(*edge, 1.0) for edge in clique],
    )


def test_sampled_betweenness_is_exact_when_max_error_is_zero(
    spark, monkeypatch, any_search
):
    monkeypatch.setattr("starsift.operators.graph.paths.FIRST_ROOTS", 2)
    expected = [
        (*edge, float(score))
        for edge, score in brute_force.betweenness(SAMPLE_EDGES).items()
    ]
    assert_same_rows(
        edge_betweenness(make_graph(spark, SAMPLE_EDGES), max_error=0), expected
    )


def test_task_local_and_join_based_searches_sample_same_roots(spark, monkeypatch):
    graph = make_graph(spark, SAMPLE_EDGES)
    task_local_estimates = estimate_from_first_roots(monkeypatch, graph, 2)
    monkeypatch.setattr("starsift.operators.graph.paths.TASK_EDGES", 0)
    assert_same_rows(
        estimate_from_first_roots(monkeypatch, graph, 2), task_local_estimates
    )


@pytest.mark.parametrize("with_hub", [False, True])
def test_sampled_betweenness_approximates_exact_scores(spark, monkeypatch, with_hub):
    edges = circles(10, 8, seed=3)
    edges += (
        [("hub", vertex) for vertex in brute_force.neighbours(edges)]
        if with_hub
        else []
    )
    exact = brute_force.betweenness(edges)
    estimates = estimate_from_first_roots(monkeypatch, make_graph(spark, edges), 30)
    assert (
        0
        < sum(abs(score - exact[src, dst]) for src, dst, score in estimates)
        < 0.15 * sum(exact.values())
    )


def test_sampled_betweenness_meets_error_bound_on_clique_dense_and_sparse_graphs(spark):
    rng = random.Random(0)
    topologies = {
        "clique": combinations(range(150), 2),
        "dense": (rng.sample(range(600), 2) for _ in range(20_000)),
        "sparse": (rng.sample(range(2000), 2) for _ in range(5000)),
    }
    graph = make_graph(
        spark,
        normalize_edges(
            (f"{name}-{a}", f"{name}-{b}")
            for name in topologies
            for a, b in topologies[name]
        ),
    )
    exact = {
        (src, dst): score for src, dst, score in collect_rows(edge_betweenness(graph))
    }
    errors, totals = Counter(), Counter()
    for src, dst, estimate in collect_rows(edge_betweenness(graph, max_error=0.3)):
        errors[src.partition("-")[0]] += abs(estimate - exact[src, dst])
        totals[src.partition("-")[0]] += exact.pop((src, dst))
    assert not exact and errors["clique"] == 0
    assert all(0 < errors[name] <= 0.3 * totals[name] for name in ("dense", "sparse"))


def assert_matches_girvan_newman(result, edges):
    round_log, cuts, best_labels = brute_force.edge_cutting(edges)
    assert_same_rows(result.rounds.drop("exact_score"), round_log)
    assert_same_rows(result.cuts, cuts)
    assert_same_rows(result.best_partition(), best_labels.items())


def test_parallel_girvan_newman_preserves_global_edge_removal_order(unmerged_spark):
    edges = SAMPLE_EDGES + [
        edge for seed in range(8) for edge in circles(3, 5, seed, prefix=f"s{seed}-")
    ]
    # Isomorphic copies with different vertex IDs tie in every round, but sum their scores in a different order.
    edges += normalize_edges(
        (f"{src[::-1]}'", f"{dst[::-1]}'") for src, dst in edges[:80]
    )
    assert_matches_girvan_newman(
        girvan_newman(make_graph(unmerged_spark, edges)), edges
    )


@pytest.mark.parametrize(
    ("limit", "value"),
    [("TASK_EDGES", 6), ("CUT_WORK", 30), ("PASS_WORK", 50), ("SPREAD_EDGES", 3)],
)
def test_multi_pass_girvan_newman_resumes_from_checkpoint(
    spark, monkeypatch, tmp_path, limit, value
):
    monkeypatch.setattr(f"starsift.operators.graph.girvan_newman.{limit}", value)
    edges = SAMPLE_EDGES + normalize_edges(
        "AB AC BC AD BD CD EF EG FG DE AF GH".split()
    )
    graph = make_graph(spark, edges)
    checkpoint_dir = tmp_path / "progress"
    with stopped_before("progress", version=1):
        girvan_newman(graph, str(checkpoint_dir))
    assert_matches_girvan_newman(girvan_newman(graph, str(checkpoint_dir)), edges)
    assert len(list(checkpoint_dir.glob("v00000000-*"))) == 1
    # Only the "pieces" partition written by the interrupted run remains.
    assert [
        pieces_dir.parent.name[:9]
        for pieces_dir in checkpoint_dir.glob("v*/kind=pieces")
    ] == ["v00000000"]


@pytest.mark.parametrize(
    "edges", [circles(50, 20, seed=2), circles(36, 12, seed=2)], ids=len
)
def test_connected_graph_is_distributed_across_tasks_after_splitting(
    spark, tmp_path, edges
):
    graph = make_graph(spark, edges)
    checkpoint_dir = str(tmp_path / "progress")
    assert graph.components.select("community").distinct().count() == 1
    girvan_newman(graph, checkpoint_dir)
    store = Versions(spark, checkpoint_dir)
    latest_events_dir = Path(
        store.folder(store.latest()).removeprefix("file:"), "kind=events"
    )
    assert len(list(latest_events_dir.glob("part-*"))) > 1


def test_distributed_score_updates_match_brute_force(spark, monkeypatch):
    limit_overrides = {
        "girvan_newman.CUT_WORK": 60,
        "girvan_newman.SLICE_WORK": 20,
        "cutting_kernels.FRESH_WORK": 0,
    }
    for limit, value in limit_overrides.items():
        monkeypatch.setattr(f"starsift.operators.graph.{limit}", value)
    edges = tree(14, 3, n_extra=8) + tree(13, 4, n_extra=7, prefix="w")
    assert_matches_girvan_newman(girvan_newman(make_graph(spark, edges)), edges)


def test_precomputed_scores_determine_first_edge_removal(spark):
    graph = make_graph(spark, normalize_edges("ab bc cd".split()))
    # Deliberately incorrect scores, so the result shows whether they were used.
    scores_df = graph.edges.selectExpr(
        "src", "dst", "IF(src = 'a', 9D, 1D) AS betweenness"
    )
    assert_same_rows(
        girvan_newman(graph, scores=scores_df).cuts,
        [("a", "b", 1), ("b", "c", 2), ("c", "d", 2)],
    )


def test_best_partition_excludes_initial_graph(spark):
    result = girvan_newman(make_graph(spark, normalize_edges("ab bc cd ad".split())))
    assert collect_rows(result.rounds.drop("exact_score")) == [(1, 2.0, 4, 0, 4, -0.25)]
    assert_same_rows(result.best_partition(), zip("abcd", "abcd", strict=True))


def test_girvan_newman_queries_on_dirty_visits(spark, odd_dir):
    edges = [row[:2] for row in run_sql(odd_dir, graphs_sql.COVISIT_GRAPH_EDGES)[1]]
    round_log, _, best_labels = brute_force.edge_cutting(edges)
    communities = brute_force.group(
        (label, vertex) for vertex, label in best_labels.items()
    )
    sorted_communities = sorted(
        (len(members), sorted(members)) for members in communities.values()
    )
    label_propagation_rows = run_sql(odd_dir, graphs_sql.LABEL_PROPAGATION_COMMUNITIES)[
        1
    ]
    labels_by_method = {
        "components": brute_force.components(edges),
        "label_propagation": {
            member: position
            for position, _, members in label_propagation_rows
            for member in members
        },
        "girvan_newman": best_labels,
    }
    comparison = []
    for method, labels in labels_by_method.items():
        sizes = list(Counter(labels.values()).values())
        modularity = float(brute_force.modularity(edges, labels))
        comparison.append((method, len(sizes), sizes.count(1), max(sizes), modularity))
    expected = {
        "girvan_newman_round_log": round_log,
        "girvan_newman_communities": [
            (position, *community)
            for position, community in enumerate(sorted_communities, 1)
        ],
        "community_method_comparison": comparison,
    }
    for name, future in run_queries(spark, odd_dir, expected).items():
        assert_same_rows(future.result(), expected[name])


@pytest.mark.parametrize(("iterations", "labels"), [(1, "ba"), (5, "ba"), (6, "ab")])
def test_label_propagation_oscillates_on_single_edge(spark, iterations, labels):
    assert_same_rows(
        label_propagation(make_graph(spark, [("a", "b")]), iterations),
        zip("ab", labels, strict=True),
    )


def assert_modularity_near_girvan_newman(spark, edges, labels):
    internal_edges = [(src, dst) for src, dst in edges if labels[src] == labels[dst]]
    assert labels == brute_force.components(
        internal_edges, brute_force.neighbours(edges)
    )
    best_modularity = max(
        row.modularity
        for row in girvan_newman(make_graph(spark, edges)).rounds.collect()
    )
    assert brute_force.modularity(edges, labels) >= best_modularity - 0.02


def test_louvain_communities_are_connected_and_deterministic_with_high_modularity(
    spark, unmerged_spark, sample_dir
):
    edges = [row[:2] for row in run_sql(sample_dir, graphs_sql.COVISIT_GRAPH_EDGES)[1]]
    labels = dict(collect_rows(graphs.modularity_communities(spark, sample_dir)))
    assert_modularity_near_girvan_newman(spark, edges, labels)
    with limits.tiny():
        assert (
            dict(collect_rows(louvain(make_graph(unmerged_spark, edges[::-1]))))
            == labels
        )


def test_louvain_on_chain_of_clusters(spark):
    edges = SAMPLE_EDGES + circles(20, 8, seed=1)
    assert_modularity_near_girvan_newman(
        spark, edges, dict(collect_rows(louvain(make_graph(spark, edges))))
    )


@pytest.mark.parametrize(
    "edges", [path(6), grid(6, 6), tree(40, 5)], ids=["path", "grid", "tree"]
)
def test_louvain_escapes_local_optima_of_single_vertex_moves(spark, edges):
    assert_modularity_near_girvan_newman(
        spark, edges, dict(collect_rows(louvain(make_graph(spark, edges))))
    )
