"""PageRank for undirected graphs, with a guaranteed relative error bound.

The transition matrix of such a graph has only real eigenvalues, so the Chebyshev semi-iterative method applies
(Golub and Varga, 1961). At a damping of 0.85, each iteration scales the error by 0.56, versus 0.85 for power iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsift.operators.graph.model import Graph
from starsift.operators.repeated_join import RepeatedJoin
from starsift.workspace import materialize, materialize_with_metrics

# Materialize the ranks and check convergence after this many iterations.
_STEPS_PER_PLAN = 4


def pagerank(graph: Graph, damping: float = 0.85, max_error: float = 1e-4) -> DataFrame:
    """Return ``(id, degree, pagerank)``, with each rank's relative error at most ``max_error``.

    A vertex's rank is ``1 - damping`` plus ``damping`` times the sum of ``rank / degree`` over its neighbours.
    If every residual is at most ``max_error * (1 - damping)``, every relative error is at most ``max_error``.
    Iteration stops at the first convergence check that meets this bound.
    """
    if not 0 < damping < 1 or not 0 < max_error < 1:
        raise ValueError("damping and max_error must lie between 0 and 1")
    degrees = materialize(graph.degrees)
    tolerance = max_error * (1 - damping)
    # Self-loops carry each vertex's state forward, so that each iteration reads the previous one only once.
    arcs = graph.arcs.select("id", "neighbour").union(degrees.select("id", "id"))
    arc_join = RepeatedJoin(arcs, "id", graph.hubs, 2 * graph.n_edges)
    ranks = degrees.selectExpr("id", "degree", "1D AS rank", "1D AS previous")
    weights = islice(
        _chebyshev_weights(damping), _max_iterations(damping, tolerance, graph.n_edges)
    )
    for weight_batch in batched(weights, _STEPS_PER_PLAN):
        for weight in weight_batch:
            ranks = _update_ranks(arc_join.to(ranks), damping, weight)
        ranks, residual = materialize_with_metrics(ranks, "max(residual)")
        if residual <= tolerance:
            break
    return ranks.selectExpr("id", "degree", "previous AS pagerank")


def _update_ranks(messages: DataFrame, damping: float, weight: float) -> DataFrame:
    """Aggregate per-arc messages into new ranks. ``residual`` refers to the ``previous`` rank, not the new one."""
    aggregated = messages.groupBy("neighbour").agg(
        expr("count(*) - 1 AS degree"),
        expr(
            f"1 - {damping}D + {damping}D * sum(rank / degree) FILTER (WHERE id != neighbour) AS plain"
        ),
        expr("max(rank) FILTER (WHERE id = neighbour) AS latest"),
        expr("max(previous) FILTER (WHERE id = neighbour) AS older"),
    )
    return aggregated.selectExpr(
        "neighbour AS id",
        "degree",
        f"older + {weight}D * (plain - older) AS rank",
        "latest AS previous",
        "abs(plain - latest) AS residual",
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _max_iterations(damping: float, tolerance: float, n_edges: int) -> int:
    """Return the worst-case iterations to reach ``tolerance``, in case rounding keeps the residual check failing."""
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    return (
        math.ceil(math.log(tolerance / (8 * max(n_edges, 1) ** 1.5), convergence_rate))
        + 1
    )
