"""Test blocks (biconnected components), cut vertices, and betweenness with block decomposition and twin contraction."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from starsift.operators.graph import paths
from starsift.operators.graph.blocks import describe_blocks
from starsift.operators.graph.model import Graph
from starsift.operators.graph.paths import edge_betweenness
from starsift.plans import graphs, graphs_sql
from tests.support import brute_force
from tests.support.graphs import SAMPLE_EDGES, normalize_edges, make_graph, grid, tree
from tests.support.results import assert_same_rows, run_sql


def components_without_vertex(adjacency, removed_vertex):
    """Map each vertex to its connected component label after removing ``removed_vertex``, which maps to None."""
    labels = {removed_vertex: None}
    for start in adjacency:
        stack = [start]
        while stack:
            if (vertex := stack.pop()) not in labels:
                labels[vertex] = start
                stack += adjacency[vertex]
    return labels


def reference_blocks(edges):
    """Compute blocks by brute force: two edges share a block if no single vertex removal disconnects them."""
    adjacency = brute_force.neighbours(edges)
    labels_by_removed = {
        vertex: components_without_vertex(adjacency, vertex) for vertex in adjacency
    }
    signatures = {
        (a, b): tuple(
            labels[b if a == removed else a]
            for removed, labels in labels_by_removed.items()
        )
        for a, b in edges
    }
    blocks = brute_force.group(
        (signature, edge) for edge, signature in signatures.items()
    ).values()
    blocks = [
        (block, {endpoint for edge in block for endpoint in edge}) for block in blocks
    ]
    n_blocks = Counter(vertex for _, vertices in blocks for vertex in vertices)
    return [
        (
            a,
            b,
            *min(block),
            len(vertices),
            len(block) == 1,
            n_blocks[a] > 1,
            n_blocks[b] > 1,
        )
        for block, vertices in blocks
        for a, b in block
    ]


def test_blocks_match_brute_force_on_varied_graphs(unmerged_spark):
    edges = SAMPLE_EDGES + [
        edge
        for seed in range(12)
        for edge in tree(25, seed, n_extra=seed, prefix=f"t{seed}-")
    ]
    edges += normalize_edges("AB BC CA CD DE EC".split() + [("", "C"), ("", "é")])
    assert_same_rows(
        describe_blocks(make_graph(unmerged_spark, edges)), reference_blocks(edges)
    )


def test_blocks_of_large_cycle_with_long_path_and_hub(spark):
    cycle = [*range(3000), 0]
    tail = [0, *range(3000, 5000)]
    pairs = [
        *pairwise(cycle),
        *pairwise(tail),
        *((4999, leaf) for leaf in range(5000, 9000)),
    ]
    blocks_df = describe_blocks(
        Graph(spark.createDataFrame(normalize_edges(pairs), "src long, dst long"))
    )
    summary_df = blocks_df.groupBy(
        "block_size", "is_bridge", "src_is_cut", "dst_is_cut"
    ).count()
    expected = [(3000, False, False, False, 2998), (3000, False, True, False, 2)]
    assert_same_rows(
        summary_df,
        expected + [(2, True, True, True, 2000), (2, True, True, False, 4000)],
    )


def test_blocks_match_brute_force_on_sample_data(spark, sample_dir):
    edges = [row[:2] for row in run_sql(sample_dir, graphs_sql.COVISIT_GRAPH_EDGES)[1]]
    assert_same_rows(
        graphs.user_graph_blocks(spark, sample_dir), reference_blocks(edges)
    )


def test_join_based_betweenness_uses_only_roots_in_large_blocks(spark, monkeypatch):
    edges = grid(2, 3, "g") + normalize_edges(
        [("g0000", "u0000"), ("g0005", "a"), ("g0005", "b"), "ab", *tree(30, 1)]
    )
    roots = []
    original_search = paths._betweenness_by_joins

    def search_spy(graph, batch, far_half):
        roots.extend(row.root.id for row in batch.collect())
        return original_search(graph, batch, far_half)

    monkeypatch.setattr(paths, "_betweenness_by_joins", search_spy)
    monkeypatch.setattr(paths, "TASK_EDGES", 4)
    expected = [
        (*edge, float(score)) for edge, score in brute_force.betweenness(edges).items()
    ]
    assert_same_rows(edge_betweenness(make_graph(spark, edges)), expected)
    assert sorted(roots) == [f"g{n:04}" for n in range(6)]


def expand_to_cliques(edges, seed):
    """Replace each vertex with a clique of one to three twins (vertices with the same neighbours)."""
    rng = random.Random(seed)
    twins = {
        vertex: [f"{n}{vertex}" for n in range(rng.randint(1, 3))]
        for vertex in brute_force.neighbours(edges)
    }
    return normalize_edges(
        pair for a, b in edges for pair in combinations(twins[a] + twins[b], 2)
    )


@pytest.mark.parametrize("task_edges", [1000, 5], ids=["in tasks", "by joins"])
def test_betweenness_with_twin_contraction_matches_brute_force(
    spark, monkeypatch, task_edges
):
    monkeypatch.setattr(paths, "UNFOLDED_EDGES", 0)
    monkeypatch.setattr(paths, "TASK_EDGES", task_edges)
    edges = expand_to_cliques(SAMPLE_EDGES + tree(9, 1, n_extra=4), seed=0)
    expected = [
        (*edge, float(score)) for edge, score in brute_force.betweenness(edges).items()
    ]
    assert_same_rows(edge_betweenness(make_graph(spark, edges)), expected)


def test_clique_is_reduced_to_star_before_search(spark, monkeypatch):
    clique_df = spark.range(1, 1000).selectExpr(
        "explode(sequence(0L, id - 1)) AS src", "id AS dst"
    )
    edge_counts = []
    original_search = paths._by_blocks
    monkeypatch.setattr(
        paths,
        "_by_blocks",
        lambda graph: edge_counts.append(graph.n_edges) or original_search(graph),
    )
    scores_df = edge_betweenness(
        Graph(clique_df.union(spark.createDataFrame([(0, 1000), (1, 1000)])))
    )
    assert_same_rows(
        scores_df.groupBy("betweenness").count(),
        [(500.0, 2), (1.5, 2 * 998), (1.0, 998 * 997 // 2 + 1)],
    )
    assert edge_counts == [1000]
