"""Brute-force reference implementations, using exact arithmetic where ties matter."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def group(pairs):
    """Group ``(key, member)`` pairs into ``{key: set of members}``, skipping pairs that contain a null."""
    sets = defaultdict(set)
    for key, member in pairs:
        if key is not None and member is not None:
            sets[key].add(member)
    return sets


def overlaps(sets):
    """Return ``(id1, id2, n1, n2, n_common)`` for every pair of sets."""
    return [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]


def frequent_itemsets(baskets, min_support):
    """Return ``{itemset: support}`` for the frequent itemsets by counting every subset of every basket."""
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    return {
        itemset: support
        for itemset, support in counts.items()
        if support >= min_support
    }


def neighbours(edges):
    return group([*edges, *(edge[::-1] for edge in edges)])


def shortest_paths(edges):
    """Return ``{root: {vertex: (distance, number of shortest paths)}}`` by counting walks of increasing length."""
    adjacency, paths = neighbours(edges), {}
    for root in list(adjacency):
        paths[root], walks, length = {}, Counter([root]), 0
        while walks.keys() - paths[root].keys():
            paths[root] = {
                vertex: (length, count) for vertex, count in walks.items()
            } | paths[root]
            walks = sum(
                (
                    Counter(dict.fromkeys(adjacency[end], count))
                    for end, count in walks.items()
                ),
                Counter(),
            )
            length += 1
    return paths


def components(edges, vertices=()):
    """Map each vertex to the smallest vertex in its connected component."""
    return {vertex: vertex for vertex in vertices} | {
        root: min(reachable) for root, reachable in shortest_paths(edges).items()
    }


def betweenness(edges):
    """Return ``{edge: betweenness}``, summing over vertex pairs the fraction of shortest paths that use the edge."""
    paths = shortest_paths(edges)
    return {
        (u, v): sum(
            Fraction(n_paths_to_u * n_paths_from_v, paths[s][t][1])
            for s, (dist_to_u, n_paths_to_u) in paths[u].items()
            for t, (dist_from_v, n_paths_from_v) in paths[v].items()
            if dist_to_u + 1 + dist_from_v == paths[s][t][0]
        )
        for u, v in edges
    }


def modularity(edges, labels):
    n_internal_edges = sum(labels[u] == labels[v] for u, v in edges)
    degrees = Counter(labels[vertex] for edge in edges for vertex in edge)
    return Fraction(n_internal_edges, len(edges)) - sum(
        Fraction(total, 2 * len(edges)) ** 2 for total in degrees.values()
    )


def edge_cutting(edges):
    """Run Girvan-Newman on the whole graph; return the step log, each edge's removal step, and the best partition."""
    remaining_edges = set(edges)
    log = []
    removal_steps = []
    partitions = []
    while remaining_edges:
        scores = betweenness(remaining_edges)
        max_score = max(scores.values())
        removed_edges = {edge for edge, score in scores.items() if score == max_score}
        remaining_edges -= removed_edges
        labels = components(remaining_edges, neighbours(edges))
        partitions.append(labels)
        modularity_score = float(modularity(edges, labels))
        log.append(
            (
                len(log) + 1,
                float(max_score),
                len(removed_edges),
                len(remaining_edges),
                len(set(labels.values())),
                modularity_score,
            )
        )
        removal_steps += [(*edge, len(log)) for edge in removed_edges]
    return (
        log,
        removal_steps,
        max(partitions, key=lambda labels: modularity(edges, labels)),
    )
