"""Test graphs with known topologies, as sorted edge lists."""

import random
from itertools import combinations, pairwise

from starsift.operators.graph.model import Graph


def normalize_edges(pairs):
    return sorted({tuple(sorted(pair)) for pair in pairs})


def make_graph(spark, edges):
    return Graph(spark.createDataFrame(edges, ["src", "dst"]))


def make_prefixed_edges(pairs, prefix="u"):
    return normalize_edges((f"{prefix}{a:04}", f"{prefix}{b:04}") for a, b in pairs)


def circles(n_communities, community_size, seed, prefix="v"):
    """Generate a chain of dense communities with a few extra random edges."""
    rng = random.Random(seed)
    vertices = [
        f"{prefix}{number:03}"
        for number in rng.sample(range(1000), n_communities * community_size)
    ]
    communities = [
        vertices[start : start + community_size]
        for start in range(0, len(vertices), community_size)
    ]
    pairs = [
        pair
        for members in communities
        for pair in combinations(members, 2)
        if rng.random() < 0.6
    ]
    pairs += [(rng.choice(a), rng.choice(b)) for a, b in pairwise(communities)]
    return normalize_edges(
        pairs + [rng.sample(vertices, 2) for _ in range(n_communities // 2)]
    )


def path(n, prefix="u"):
    return make_prefixed_edges(pairwise(range(n)), prefix)


def grid(rows, columns, prefix="u"):
    horizontal_edges = [(n, n + 1) for n in range(rows * columns) if (n + 1) % columns]
    return make_prefixed_edges(
        horizontal_edges + [(n, n + columns) for n in range((rows - 1) * columns)],
        prefix,
    )


def tree(n, seed, n_extra=0, prefix="u"):
    """Generate a random tree with shuffled vertex IDs, plus up to ``n_extra`` edges that create cycles."""
    rng = random.Random(seed)
    vertices = rng.sample(range(n), n)
    pairs = [(vertices[i], rng.choice(vertices[:i])) for i in range(1, n)]
    return make_prefixed_edges(
        pairs + [rng.sample(vertices, 2) for _ in range(n_extra)], prefix
    )


# Two triangles joined by a bridge, a 2x3 grid, a 4-cycle, and a single edge.
SAMPLE_EDGES = normalize_edges(
    "ab ac bc cd de df ef  gh hi jk kl gj hk il  mn no op mp  qr".split()
)
