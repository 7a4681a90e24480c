"""Executor-side kernels that cut and score one bounded-size component; see ``girvan_newman`` for the row layout."""

from __future__ import annotations

import math
from bisect import insort
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.operators.graph.kernels import (
    BetweennessPlan,
    sort_edges,
    index_edges,
    label_components,
    gather_vertex_attribute,
    get_task_slice,
)

# Up to this cost (roots * edges), recomputing a component's scores is faster than an incremental update.
FRESH_WORK = 20_000
# Incremental updates accumulate rounding error in proportion to the sum of earlier top scores (``turnover``).
# Recompute once that sum exceeds this multiple of the current top score, to keep the error well below the tie tolerance.
MAX_TURNOVER = 1_000


class CutLimits(NamedTuple):
    """Limits at which a task stops cutting; see the ``girvan_newman`` constants. ``task_work`` is the cost per root slice."""

    cut_work: int
    pass_work: int
    spread_edges: int
    task_work: int


class _Component(NamedTuple):
    edges: np.ndarray
    history: list[float]
    turnover: float


class _EdgeCutter:
    """Track the state of a task's input edges and accumulate its output rows.

    Unknown scores are NaN. If a component has a ``pending`` edge, its scores do not yet reflect that edge's removal.
    """

    def __init__(self, edges: pa.Table) -> None:
        self.table = sort_edges(edges)
        self._ids, self._src, self._dst = index_edges(self.table)
        self._degree = gather_vertex_attribute(
            self.table, "degree", len(self._ids), self._src, self._dst
        )
        self._alive, self._pending, self.score = (
            self.table[name].to_numpy().copy()
            for name in ("alive", "pending", "betweenness")
        )
        self.rows: list[tuple[int, dict]] = []

    def whole(self) -> _Component:
        return _Component(
            np.arange(len(self.table)),
            self.table["history"][0].as_py(),
            self.table["turnover"][0].as_py(),
        )

    def is_scored(self, component: _Component) -> bool:
        return (
            not self._pending[component.edges].any()
            and not np.isnan(self.score[self._live(component)]).any()
        )

    def scoring(self, component: _Component) -> tuple[np.ndarray, BetweennessPlan]:
        """Return the edges with stale scores and a plan for computing their deltas. NaN scores count as 0."""
        edges = component.edges[
            self._alive[component.edges] | self._pending[component.edges]
        ]
        vertices, src, dst = self._local(edges)
        if self._pending[edges].any():
            return edges, BetweennessPlan.of_removal(
                len(vertices), src, dst, self._pending[edges].argmax()
            )
        if len(vertices) * len(edges) <= FRESH_WORK:
            return edges, BetweennessPlan.from_all_roots(len(vertices), src, dst)
        return edges, BetweennessPlan.by_blocks(np.ones(len(vertices)), src, dst)

    def rescore(self, edges: np.ndarray, plan: BetweennessPlan) -> None:
        self.score[edges], self._pending[edges] = (
            np.nan_to_num(self.score[edges]) + plan.share(),
            False,
        )

    def cut(self, component: _Component, tolerance: float) -> list[_Component]:
        """Remove a scored component's top-scoring edges, record the events, and return the remaining components."""
        live_edges = self._live(component)
        top_score = float(self.score[live_edges].max())
        if component.turnover > MAX_TURNOVER * top_score:
            self.score[live_edges] = np.nan
            return [component._replace(turnover=0.0)]
        history = [
            past_score
            for past_score in component.history
            if past_score * (1 - tolerance) <= top_score
        ] + [top_score]
        cut_edges = live_edges[self.score[live_edges] >= top_score * (1 - tolerance)]
        self._alive[cut_edges] = False
        self.rows += [(edge, {"history": history}) for edge in cut_edges.tolist()]

        vertices, src, dst = self._local(component.edges)
        is_alive = self._alive[component.edges]
        labels = label_components(len(vertices), src[is_alive], dst[is_alive])
        is_internal = labels[src] == labels[dst]
        degree_sums = np.bincount(labels, self._degree[vertices]).astype(np.int64)
        self.rows[-1][1].update(
            new_communities=np.count_nonzero(degree_sums) - 1,
            parted_edges=np.count_nonzero(~is_internal),
            degree_squares=degree_sums @ degree_sums - degree_sums.sum() ** 2,
        )

        if len(cut_edges) > 1 or len(vertices) * len(live_edges) <= FRESH_WORK:
            self.score[live_edges], turnover = np.nan, 0.0
        else:
            self._pending[cut_edges], turnover = True, component.turnover + top_score
            if not is_internal.all():
                self.rescore(*self.scoring(component))
        internal_edges = component.edges[is_internal]
        edge_labels = labels[src[is_internal]]
        return [
            _Component(internal_edges[edge_labels == label], history, turnover)
            for label in np.unique(edge_labels)
        ]

    def hand_back(self, component: _Component, n_slices: int = 0) -> None:
        component_state = {
            "component": self._ids[self._src[component.edges[0]]].as_py(),
            "component_size": len(component.edges),
        }
        component_state |= {
            "history": component.history,
            "turnover": component.turnover,
            "n_slices": n_slices,
        }
        for edge in component.edges.tolist():
            score = None if math.isnan(self.score[edge]) else self.score[edge]
            edge_state = {
                "alive": self._alive[edge],
                "pending": self._pending[edge],
                "betweenness": score,
            }
            self.rows.append((edge, component_state | edge_state))

    def _live(self, component: _Component) -> np.ndarray:
        return component.edges[self._alive[component.edges]]

    def _local(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct vertices of ``edges``, and the ``src`` and ``dst`` endpoints as indices into them."""
        vertices, (src, dst) = np.unique(
            [self._src[edges], self._dst[edges]], return_inverse=True
        )
        return vertices, src, dst


def rescoring_part(edges: pa.Table) -> pa.Table:
    """Return the score deltas from one slice of a component's roots, as ``(src, dst, change)``."""
    cutter = _EdgeCutter(edges)
    stale_edges, plan = cutter.scoring(cutter.whole())
    deltas = plan.share(*get_task_slice(edges))
    changed_edges = cutter.table.select(["src", "dst"]).take(stale_edges[deltas != 0])
    return changed_edges.append_column("change", pa.array(deltas[deltas != 0]))


def cut_component(
    edges: pa.Table, schema: pa.Schema, tolerance: float, limits: CutLimits
) -> pa.Table:
    """Cut a component, largest subcomponent first, until it is finished or the work should be redistributed.

    Returns the event rows and the edges of any unfinished components.
    """
    cutter, work_done = _EdgeCutter(edges), 0
    components = [cutter.whole()]

    def should_redistribute() -> bool:
        n_queued_edges = sum(len(component.edges) for component in components[:-1])
        return len(edges) >= 2 * limits.spread_edges and 3 * n_queued_edges >= max(
            len(components[-1].edges), limits.spread_edges
        )

    while components and work_done < limits.pass_work and not should_redistribute():
        component = components.pop()
        if not cutter.is_scored(component):
            stale_edges, plan = cutter.scoring(component)
            if plan.work > limits.cut_work:
                cutter.hand_back(component, math.ceil(plan.work / limits.task_work))
                continue
            cutter.rescore(stale_edges, plan)
            work_done += plan.work
        for subcomponent in cutter.cut(component, tolerance):
            insort(components, subcomponent, key=lambda queued: len(queued.edges))
    for component in components:
        cutter.hand_back(component)
    endpoints = cutter.table.select(
        ["src", "dst", "src_degree", "dst_degree"]
    ).to_pylist()
    return pa.Table.from_pylist(
        [endpoints[edge] | values for edge, values in cutter.rows], schema
    )
