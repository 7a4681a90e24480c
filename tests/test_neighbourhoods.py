"""Test PageRank, link suggestions and triangle communities against reference implementations and on skewed graphs."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from starsift.operators.graph.model import Graph
from starsift.operators.graph.pagerank import pagerank
from starsift.operators.graph.suggestions import suggest_links
from starsift.operators.graph.triangles import triangle_communities
from starsift.operators.graph.twins import build_quotient_graph, find_twin_classes
from tests.support.results import assert_same_rows, collect_rows


def _generate_edges():
    """Generate sparse random edges, three hubs with shared neighbours, a star, an isolated edge and twin vertices."""
    rng = random.Random(0)
    names = [f"v{i:02}" for i in range(40)]
    pairs = [rng.sample(names, 2) for _ in range(35)] + [("A", "é"), ("", "Z")]
    pairs += [(hub, name) for hub in ("A", "w", "é") for name in rng.sample(names, 16)]
    pairs += [("star", f"leaf{i}") for i in range(20)]
    twins = {
        name: [name, *(f"{n}{name}" for n in range(i % 6 + 1))]
        for i, name in enumerate([*names[:12], "w"])
    }
    pairs = [
        (a, b)
        for src, dst in pairs
        for a in twins.get(src, [src])
        for b in twins.get(dst, [dst])
    ]
    pairs += [
        pair
        for members in [*twins.values(), "KLMNO"]
        for pair in combinations(members, 2)
    ]
    return sorted({tuple(sorted(pair)) for pair in pairs})


EDGES = _generate_edges()
NEIGHBOURS = defaultdict(set)
for _src, _dst in EDGES:
    NEIGHBOURS[_src].add(_dst)
    NEIGHBOURS[_dst].add(_src)


def make_graph(spark, edges=EDGES):
    return Graph(spark.createDataFrame(edges, "src string, dst string"))


def make_two_hub_graph(spark, n_spokes):
    """Build a graph with adjacent hubs -2 and -1, both connected to ``n_spokes`` vertices numbered from 0."""
    spoke_edges_df = spark.range(n_spokes).selectExpr(
        "explode(array(-2L, -1L)) AS src", "id AS dst"
    )
    return Graph(spoke_edges_df.union(spark.sql("SELECT -2L, -1L")))


def test_pagerank_matches_linear_solution_within_tolerance(spark, any_limits):
    ids = list(NEIGHBOURS)
    transition_matrix = np.array(
        [[(a in NEIGHBOURS[b]) / len(NEIGHBOURS[b]) for b in ids] for a in ids]
    )
    solution = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition_matrix, np.full(len(ids), 0.15)
    )
    actual = {
        (vertex, degree): rank
        for vertex, degree, rank in collect_rows(pagerank(make_graph(spark)))
    }
    assert actual == pytest.approx(
        {(v, len(NEIGHBOURS[v])): rank for v, rank in zip(ids, solution)}, rel=1e-4
    )


def test_pagerank_rejects_non_convergent_damping(spark):
    with pytest.raises(ValueError, match="damping"):
        pagerank(make_graph(spark), damping=1.0)


def test_suggestions_match_brute_force_adamic_adar(spark, any_limits):
    expected = []
    for vertex, neighbours in NEIGHBOURS.items():
        common = {
            other: neighbours & adjacent
            for other, adjacent in NEIGHBOURS.items()
            if other not in {vertex, *neighbours}
        }
        scores = {
            other: sum(1 / math.log(len(NEIGHBOURS[v])) for v in ids)
            for other, ids in common.items()
            if ids
        }
        top_candidates = sorted(
            (-round(score, 9), other) for other, score in scores.items()
        )[:3]
        expected += [
            (vertex, rank, v, len(common[v]), scores[v])
            for rank, (_, v) in enumerate(top_candidates, 1)
        ]
    assert_same_rows(suggest_links(make_graph(spark), k=3), expected)


def test_suggestions_avoid_pair_explosion_around_hubs(spark):
    counts_df = (
        suggest_links(make_two_hub_graph(spark, 50_000), k=2)
        .groupBy("suggested_id", "n_common", "score")
        .count()
    )
    score = 2 / math.log(50_001)
    assert_same_rows(
        counts_df, [(0, 2, score, 49_999), (1, 2, score, 49_999), (2, 2, score, 2)]
    )


def test_triangle_communities_match_brute_force(spark, any_limits):
    components = []
    for a, b in EDGES:
        for c in NEIGHBOURS[a] & NEIGHBOURS[b]:
            triangle_edges = set(combinations(sorted((a, b, c)), 2))
            overlapping = [edges for edges in components if edges & triangle_edges]
            components = [edges for edges in components if edges not in overlapping] + [
                triangle_edges.union(*overlapping)
            ]
    members = {
        min(edges): {vertex for edge in edges for vertex in edge}
        for edges in components
    }
    counts = Counter(member for group in members.values() for member in group)
    assert max(counts.values()) > 1
    expected = [
        (*key, member, len(group), counts[member])
        for key, group in members.items()
        for member in group
    ]
    assert_same_rows(triangle_communities(make_graph(spark)), expected)


def test_four_cycle_has_no_triangle_community(spark):
    assert triangle_communities(
        make_graph(spark, [("a", "b"), ("b", "c"), ("c", "d"), ("a", "d")])
    ).isEmpty()


def test_triangle_communities_avoid_pair_explosion_around_hubs(spark):
    counts_df = (
        triangle_communities(make_two_hub_graph(spark, 50_000))
        .groupBy("community_src", "community_dst", "size")
        .count()
    )
    assert_same_rows(counts_df, [(-2, -1, 50_002, 50_002)])


def test_large_clique_collapses_to_few_twin_classes(spark):
    clique_df = spark.range(1999).selectExpr(
        "id AS src", "explode(sequence(id + 1, 1999)) AS dst"
    )
    graph = Graph(clique_df.union(spark.sql("VALUES (-1L, 7L), (-1, 8), (-2, 9)")))
    assert (
        build_quotient_graph(graph, find_twin_classes(graph), n_kept=3).n_edges
        == 15 + 3
    )

    community_counts_df = (
        triangle_communities(graph)
        .groupBy("community_src", "community_dst", "size")
        .count()
    )
    assert_same_rows(community_counts_df, [(-1, 7, 2001, 2001)])
    suggestion_counts_df = (
        suggest_links(graph, k=2).groupBy("rank", "suggested_id", "n_common").count()
    )
    non_clique_rows = [
        (rank, rank - 1, n_common, 1) for rank in (1, 2) for n_common in (1, 2)
    ]
    assert_same_rows(
        suggestion_counts_df,
        [(1, -1, 2, 1998), (2, -2, 1, 1997), (1, -2, 1, 2), *non_clique_rows],
    )
