"""Test the task-local graph kernels: per-block betweenness, updates after edge removal, and region optimization."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starsift.operators.graph import cutting_kernels
from starsift.operators.graph.cutting_kernels import CutLimits, cut_component
from starsift.operators.graph.kernels import BetweennessPlan
from starsift.operators.graph.refinement import N_STARTS
from starsift.operators.graph.refinement_kernels import optimize_region
from tests.support import brute_force
from tests.support.graphs import circles, normalize_edges, grid, path, tree

DELTA_COLUMNS = ("new_communities", "parted_edges", "degree_squares")
EVENTS = pa.schema(
    [("src", pa.string()), ("dst", pa.string()), ("history", pa.list_(pa.float64()))]
)
EVENTS = pa.schema([*EVENTS, *((name, pa.int64()) for name in DELTA_COLUMNS)])


def index_edges(edges):
    ids, (src, dst) = np.unique(list(zip(*edges)), return_inverse=True)
    return len(ids), src, dst


def reference_scores(edges, all_edges):
    scores = brute_force.betweenness(edges)
    return [float(scores.get(edge, 0)) for edge in all_edges]


def run_local_girvan_newman(edges):
    """Run Girvan-Newman to completion on a connected graph and return the edge removal events."""
    degrees = Counter(endpoint for edge in edges for endpoint in edge)
    initial_state = {
        "alive": True,
        "pending": False,
        "betweenness": np.nan,
        "turnover": 0.0,
        "history": [],
    }
    rows = [
        {
            "src": a,
            "dst": b,
            "src_degree": degrees[a],
            "dst_degree": degrees[b],
            **initial_state,
        }
        for a, b in edges
    ]
    return cut_component(
        pa.Table.from_pylist(rows), EVENTS, 1e-9, CutLimits(*[10**15] * 4)
    ).to_pylist()


@pytest.mark.parametrize("seed", range(12))
def test_block_scores_match_brute_force_before_and_after_each_edge_removal(seed):
    edges = tree(12, seed, n_extra=seed)
    n, src, dst = index_edges(edges)
    scores = sum(
        BetweennessPlan.by_blocks(np.ones(n), src, dst).share(slice_index, 3)
        for slice_index in range(3)
    )
    assert scores == pytest.approx(reference_scores(edges, edges))
    for edge_index, edge in enumerate(edges):
        updated = scores + sum(
            BetweennessPlan.of_removal(n, src, dst, edge_index).share(slice_index, 2)
            for slice_index in range(2)
        )
        updated[edge_index] = 0
        assert updated == pytest.approx(
            reference_scores([other for other in edges if other != edge], edges)
        )


def test_plan_skips_trees_and_limits_updates_to_block_of_removed_edge():
    edges = normalize_edges(
        [*"ab bc cd da  de ef fd".split(), ("f", "u0000"), *tree(200, 0)]
    )
    n, src, dst = index_edges(edges)
    assert sorted(
        len(flows.roots)
        for flows in BetweennessPlan.by_blocks(np.ones(n), src, dst).flows
    ) == [3, 4]
    removal_plan = BetweennessPlan.of_removal(n, src, dst, edges.index(("e", "f")))
    assert [(len(flows.roots), len(flows.edges)) for flows in removal_plan.flows] == [
        (1, 3),
        (1, 2),
    ]


@pytest.mark.parametrize(
    "edges",
    [circles(8, 10, 1), tree(90, 1, 150), grid(9, 11)],
    ids=["circles", "sparse", "grid"],
)
def test_incremental_updates_match_full_recomputation_with_less_work(
    monkeypatch, edges
):
    original_share = BetweennessPlan.share
    work_by_run = []
    histories = []
    monkeypatch.setattr(
        BetweennessPlan,
        "share",
        lambda plan: work_by_run[-1].append(plan.work) or original_share(plan),
    )
    for recompute_threshold in (0, 10**15):
        monkeypatch.setattr(cutting_kernels, "FRESH_WORK", recompute_threshold)
        work_by_run.append([])
        histories.append(
            {
                (event["src"], event["dst"]): event["history"]
                for event in run_local_girvan_newman(edges)
            }
        )
    assert histories[0] == {
        edge: pytest.approx(history, rel=1e-11)
        for edge, history in histories[1].items()
    }
    assert len(histories[0]) == len(edges) and sum(work_by_run[0]) <= sum(
        work_by_run[1]
    ) * (1 if edges == grid(9, 11) else 0.6)


def best_girvan_newman_modularity(edges):
    """Return the maximum modularity over all Girvan-Newman rounds."""
    m, delta_by_round = len(edges), {}
    for event in run_local_girvan_newman(edges):
        round_key = tuple(-round(score, 6) for score in event["history"])
        delta_by_round[round_key] = (
            delta_by_round.get(round_key, 0)
            - 4 * m * (event["parted_edges"] or 0)
            - (event["degree_squares"] or 0)
        )
    return np.cumsum(
        [delta_by_round[round_key] for round_key in sorted(delta_by_round)]
    ).max() / (4 * m * m)


def search_best_partition(edges, labels):
    """Optimize the whole graph as one region and return the modularity gain and labels of the best restart."""
    adjacency = {
        v: [{"id": neighbour, "weight": 1} for neighbour in neighbours]
        for v, neighbours in brute_force.neighbours(edges).items()
    }
    rows = [
        {"id": v, "degree": len(links), "community": labels[v], "links": links}
        for v, links in adjacency.items()
    ]
    input_tables = (
        pa.Table.from_pylist([row | {"region": 0, "start": start} for row in rows])
        for start in range(N_STARTS)
    )
    results = (
        optimize_region(table, 2 * len(edges), min_gain=1e-4).to_pylist()[0]
        for table in input_tables
    )
    best = max(results, key=lambda result: result["gain"])
    return best["gain"], {
        member["id"]: member["community"] for member in best["members"]
    }


def test_region_optimization_escapes_local_optimum_of_single_moves_and_merges():
    initial_labels = {f"u{n:04}": f"u{n - n % 2:04}" for n in range(6)}
    gain, labels = search_best_partition(path(6), initial_labels)
    assert gain == pytest.approx(0.04) and sorted(Counter(labels.values()).items()) == [
        ("u0000", 3),
        ("u0003", 3),
    ]


@pytest.mark.parametrize("kind", ["paths", "grids", "trees", "sparse"])
def test_region_optimization_modularity_is_comparable_to_girvan_newman(kind):
    graphs_by_kind = {
        "paths": [path(n) for n in range(2, 40)],
        "grids": [
            grid(rows, columns) for rows in range(2, 8) for columns in range(rows, 9)
        ],
        "trees": [tree(5 + seed, seed) for seed in range(60)],
        "sparse": [tree(8 + seed, seed, n_extra=seed // 2) for seed in range(40)],
    }
    for edges in graphs_by_kind[kind]:
        singleton_labels = {vertex: vertex for edge in edges for vertex in edge}
        gain, labels = search_best_partition(edges, singleton_labels)
        modularity = float(brute_force.modularity(edges, labels))
        assert gain == pytest.approx(
            modularity - brute_force.modularity(edges, singleton_labels)
        )
        assert modularity >= best_girvan_newman_modularity(edges) - 0.01
