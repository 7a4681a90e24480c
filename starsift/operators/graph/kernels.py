"""Per-task NumPy/Arrow kernels for bounded subgraphs. Spark partitions the graph and combines the results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of (root, edge) pairs per BFS batch, sized to fit in a core's CPU cache.
_BATCH_CELLS = 150_000


def index_edges(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted vertex ids, and each edge's ``src`` and ``dst`` as indices into them."""
    ids = pc.unique(pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)).sort()
    src, dst = (
        pc.index_in(edges[endpoint], ids).to_numpy().astype(np.int64)
        for endpoint in ("src", "dst")
    )
    return ids, src, dst


def sort_edges(edges: pa.Table) -> pa.Table:
    """Sort edges by ``(src, dst)`` so that results are bitwise reproducible regardless of shuffle order."""
    return edges.sort_by([("src", "ascending"), ("dst", "ascending")])


def gather_vertex_attribute(
    edges: pa.Table, name: str, n: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Build a per-vertex integer array from the edge columns ``src_<name>`` and ``dst_<name>``."""
    values = np.zeros(n, np.int64)
    values[src], values[dst] = (
        edges[f"src_{name}"].to_numpy(),
        edges[f"dst_{name}"].to_numpy(),
    )
    return values


def label_components(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex with the minimum vertex index in its connected component."""
    labels = np.arange(n)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def contract_to_stars(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of about ``max_edges`` edges with one star per component, centred on its minimum vertex.

    The input must be sorted by ``dst``. Edges with the same ``dst`` stay in one chunk unless they alone fill it.
    """

    def build_star_edges(edges: pa.Table) -> pa.RecordBatch:
        ids, src, dst = index_edges(edges)
        labels = label_components(len(ids), src, dst)
        leaves = np.flatnonzero(labels != np.arange(len(ids)))
        return pa.record_batch(
            {"src": ids.take(labels[leaves]), "dst": ids.take(leaves)}
        )

    pending = []
    for batch in batches:
        chunk = pa.Table.from_batches([*pending, batch])
        if len(chunk) >= max_edges:
            split_index = pc.index(chunk["dst"], chunk["dst"][-1]).as_py() or len(chunk)
            yield build_star_edges(chunk[:split_index])
            chunk = chunk[split_index:]
        pending = [part for part in chunk.to_batches() if len(part)]
    if pending:
        yield build_star_edges(pa.Table.from_batches(pending))


class _BfsBatch(NamedTuple):
    """BFS results for a batch of roots. Cell ``i * n + v`` holds vertex ``v`` in the search from ``roots[i]``."""

    roots: np.ndarray
    dist: np.ndarray
    n_paths: np.ndarray
    hops: list[tuple[np.ndarray, ...]]


def _iter_bfs_batches(
    n: int,
    src: np.ndarray,
    dst: np.ndarray,
    roots: np.ndarray,
    twin_counts: np.ndarray | None = None,
) -> Iterator[_BfsBatch]:
    """Run BFS from all roots in batches. Paths leaving a vertex are multiplied by its entry in ``twin_counts``.

    ``hops`` lists each level's parent cells, child cells, edge indices and per-edge path counts.
    """
    arc_src = np.concatenate([src, dst])
    arc_order = np.argsort(arc_src, kind="stable")
    arc_delta = np.concatenate([dst - src, src - dst])[arc_order]
    arc_to_edge = arc_order % len(src)
    degrees = np.bincount(arc_src, minlength=n)
    end_offsets = degrees.cumsum()
    batch_size = max(1, _BATCH_CELLS // len(src))
    for start in range(0, len(roots), batch_size):
        batch = roots[start : start + batch_size]
        dist = np.full(len(batch) * n, -1, np.int32)
        n_paths = np.zeros(len(batch) * n)
        hops = []
        discovered_by = np.empty(len(dist), np.int64)
        frontier = np.arange(len(batch)) * n + batch
        dist[frontier], n_paths[frontier] = 0, 1.0
        while len(frontier):
            out_degrees = degrees[frontier % n]
            parent = frontier.repeat(out_degrees)
            arc = np.arange(len(parent)) + (
                end_offsets[frontier % n] - out_degrees.cumsum()
            ).repeat(out_degrees)
            child = parent + arc_delta[arc]
            unvisited = np.flatnonzero(dist[child] < 0)
            parent = parent[unvisited]
            child = child[unvisited]
            edge_paths = (
                n_paths[parent]
                if twin_counts is None
                else n_paths[parent] * twin_counts[parent % n]
            )
            hops.append((parent, child, arc_to_edge[arc[unvisited]], edge_paths))
            dist[child] = len(hops)
            np.add.at(n_paths, child, edge_paths)
            discovered_by[child] = parent
            frontier = child[discovered_by[child] == parent]
        yield _BfsBatch(batch, dist, n_paths, hops)


class _FlowProblem(NamedTuple):
    """A shortest-path flow problem on a subset of ``edges``, with ``src`` and ``dst`` as local vertex indices.

    Each of the ``roots`` sends ``sent[root] * received[vertex]`` to each vertex, split evenly over the shortest paths.
    """

    edges: np.ndarray
    src: np.ndarray
    dst: np.ndarray
    roots: np.ndarray
    sent: np.ndarray
    received: np.ndarray
    twins: np.ndarray | None = None

    def carried(self, roots: np.ndarray) -> np.ndarray:
        """Return the flow on each edge from the given roots, by dependency accumulation (Brandes, 2001)."""
        total = np.zeros(len(self.edges))
        for bfs in _iter_bfs_batches(
            len(self.sent), self.src, self.dst, roots, self.twins
        ):
            vertex_flow = np.outer(self.sent[bfs.roots], self.received).ravel()
            for parent, child, edge, edge_paths in reversed(bfs.hops):
                edge_flow = vertex_flow[child] * edge_paths / bfs.n_paths[child]
                np.add.at(vertex_flow, parent, edge_flow)
                np.add.at(total, edge, edge_flow)
        return total

    def without(self, edge: int) -> _FlowProblem:
        mask = self.edges != edge
        return self._replace(
            edges=self.edges[mask], src=self.src[mask], dst=self.dst[mask]
        )


def block_cut_tree(
    weights: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's block (biconnected component) and a two-row array of its endpoint weights in that block.

    The graph must be connected. A vertex's weight in a block is the total weight of all vertices whose paths enter
    the block through it. A single depth-first search computes both results (Hopcroft and Tarjan, 1973).
    """
    n = len(weights)
    tails = np.concatenate([src, dst])
    heads = np.concatenate([dst, src])[np.argsort(tails, kind="stable")].tolist()
    offsets = np.cumulative_sum(
        np.bincount(tails, minlength=n), include_initial=True
    ).tolist()
    preorder = [0]
    parent = [0] * n
    discovery = [0] + [-1] * (n - 1)
    stack = [(0, iter(heads[: offsets[1]]))]
    while stack:
        for neighbour in stack[-1][1]:
            if discovery[neighbour] < 0:
                discovery[neighbour], parent[neighbour] = len(preorder), stack[-1][0]
                preorder.append(neighbour)
                stack.append(
                    (
                        neighbour,
                        iter(heads[offsets[neighbour] : offsets[neighbour + 1]]),
                    )
                )
                break
        else:
            stack.pop()

    discovery_arr = np.array(discovery)
    low = np.minimum.reduceat(discovery_arr[heads], offsets[:-1]).tolist()
    subtree_weight = weights.tolist()
    local_weight = weights.tolist()
    for vertex in preorder[:0:-1]:
        pred = parent[vertex]
        low[pred], subtree_weight[pred] = (
            min(low[pred], low[vertex]),
            subtree_weight[pred] + subtree_weight[vertex],
        )
        local_weight[pred] += (
            subtree_weight[vertex] if low[vertex] >= discovery[pred] else 0
        )
    # A block's id is its first vertex in DFS order after the cut vertex (or DFS root) that it is attached to.
    block_ids = list(range(n))
    for vertex in preorder[1:]:
        block_ids[vertex] = (
            vertex
            if low[vertex] >= discovery[parent[vertex]]
            else block_ids[parent[vertex]]
        )
    block_ids = np.array(block_ids)
    local_weight = np.array(local_weight)
    subtree_weight = np.array(subtree_weight)
    endpoints = np.array([src, dst])
    block = block_ids[np.where(discovery_arr[src] > discovery_arr[dst], src, dst)]
    return block, np.where(
        block_ids[endpoints] == block,
        local_weight[endpoints],
        subtree_weight[0] - subtree_weight[block],
    )


def _build_block_flows(
    edges: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    endpoint_weights: np.ndarray,
    twin_counts: np.ndarray | None = None,
) -> _FlowProblem:
    """Build the all-pairs flow problem for one block. Flows are halved because each pair is counted twice."""
    vertices, endpoints = np.unique([src[edges], dst[edges]], return_inverse=True)
    weights = np.empty(len(vertices))
    weights[endpoints] = endpoint_weights[:, edges]
    block_twin_counts = None if twin_counts is None else twin_counts[vertices]
    return _FlowProblem(
        edges,
        *endpoints,
        np.arange(len(vertices)),
        weights / 2,
        weights,
        block_twin_counts,
    )


class BetweennessPlan(NamedTuple):
    """A plan for a connected graph's edge betweenness, or its delta: precomputed ``known`` scores plus ``flows``."""

    known: np.ndarray
    flows: list[_FlowProblem]

    @classmethod
    def from_all_roots(
        cls, n: int, src: np.ndarray, dst: np.ndarray
    ) -> BetweennessPlan:
        """Plan a BFS over the whole graph from every vertex."""
        flows = _FlowProblem(
            np.arange(len(src)), src, dst, np.arange(n), np.full(n, 0.5), np.ones(n)
        )
        return cls(np.zeros(len(src)), [flows])

    @classmethod
    def by_blocks(
        cls,
        weights: np.ndarray,
        src: np.ndarray,
        dst: np.ndarray,
        twin_counts: np.ndarray | None = None,
    ) -> BetweennessPlan:
        """Plan an independent search per block (Puzis et al., 2012). Bridges, and therefore trees, need no search."""
        block, endpoint_weights = block_cut_tree(weights, src, dst)
        is_bridge = np.bincount(block)[block] == 1
        non_bridges = np.flatnonzero(~is_bridge)[
            np.argsort(block[~is_bridge], kind="stable")
        ]
        blocks = (
            np.split(non_bridges, np.flatnonzero(np.diff(block[non_bridges])) + 1)
            if len(non_bridges)
            else []
        )
        flows = [
            _build_block_flows(edges, src, dst, endpoint_weights, twin_counts)
            for edges in blocks
        ]
        return cls(is_bridge * endpoint_weights.prod(axis=0), flows)

    @classmethod
    def of_removal(
        cls, n: int, src: np.ndarray, dst: np.ndarray, edge: int
    ) -> BetweennessPlan:
        """Plan the change in the other edges' betweenness when ``edge`` is removed.

        Removing a bridge drops all paths between its two sides, each of which passed through its endpoints. Removing
        any other edge affects only its block, and only pairs with one vertex closer to each endpoint. Those pairs
        are searched with and without the edge, using the smaller side as roots.
        """
        block, endpoint_weights = block_cut_tree(np.ones(n), src, dst)
        edges = np.flatnonzero(block == block[edge])
        zero_delta = np.zeros(len(src))
        if len(edges) == 1:
            endpoints = np.array([src[edge], dst[edge]])
            flow_delta = np.zeros(n)
            flow_delta[endpoints] = -endpoint_weights[::-1, edge]
            return cls(
                zero_delta,
                [
                    _FlowProblem(
                        np.arange(len(src)), src, dst, endpoints, flow_delta, np.ones(n)
                    ).without(edge)
                ],
            )
        flows = _build_block_flows(edges, src, dst, endpoint_weights)
        endpoints = np.concatenate([flows.src[edges == edge], flows.dst[edges == edge]])
        bfs_batches = _iter_bfs_batches(
            len(flows.roots), flows.src, flows.dst, endpoints
        )
        src_dist, dst_dist = np.concatenate([bfs.dist for bfs in bfs_batches]).reshape(
            2, -1
        )
        smaller_side, larger_side = sorted(
            [src_dist < dst_dist, dst_dist < src_dist], key=np.count_nonzero
        )
        flows = flows._replace(
            roots=np.flatnonzero(smaller_side),
            sent=flows.received,
            received=flows.received * larger_side,
        )
        return cls(zero_delta, [flows._replace(sent=-flows.sent), flows.without(edge)])

    @property
    def work(self) -> int:
        """The estimated cost: roots times edges, summed over all flow problems."""
        return sum(len(flows.roots) * len(flows.edges) for flows in self.flows)

    def share(self, slice_index: int = 0, n_slices: int = 1) -> np.ndarray:
        """Compute partial scores for one of ``n_slices`` equal-cost slices. All slices sum to the full result."""
        total = self.known * (slice_index == 0)
        work_offset = 0
        total_work = max(self.work, 1)
        for flows in self.flows:
            root_slices = (
                (work_offset + len(flows.edges) * np.arange(len(flows.roots)))
                * n_slices
                // total_work
            )
            if len(flows.edges) and len(
                roots := flows.roots[root_slices == slice_index]
            ):
                total[flows.edges] += flows.carried(roots)
            work_offset += len(flows.edges) * len(flows.roots)
        return total


def _distance_scaled_betweenness(
    n: int, src: np.ndarray, dst: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Return each edge's distance-scaled betweenness over the shortest paths that start at ``roots``.

    A path has weight 2 on its far half, 1 on its middle edge and 0 on its near half. Single-edge paths are excluded.
    """
    total = np.zeros(len(src))
    for bfs in _iter_bfs_batches(n, src, dst, roots):
        # Flow column j holds the paths that end j levels deeper. Row 0 is a placeholder for cells without children.
        row_index = np.zeros(len(bfs.dist), np.int64)
        downstream_flow = np.zeros((1, 0))
        for level, (parent, child, edge, edge_paths) in reversed(
            list(enumerate(bfs.hops[1:], 2))
        ):
            vertex_flow = np.column_stack(
                [np.ones(len(child)), downstream_flow[row_index[child], : level - 1]]
            )
            edge_flow = vertex_flow * (edge_paths / bfs.n_paths[child])[:, None]
            np.add.at(total, edge, edge_flow.sum(1) + edge_flow[:, : level - 1].sum(1))
            row_index[parent] = np.arange(1, len(parent) + 1)
            downstream_flow = np.zeros((len(parent) + 1, edge_flow.shape[1]))
            np.add.at(downstream_flow, row_index[parent], edge_flow)
    return total


def get_task_slice(edges: pa.Table) -> tuple[int, int]:
    """Return the task's slice index and the total number of slices."""
    return edges["slice"][0].as_py(), edges["n_slices"][0].as_py()


def _select_slice_roots(roots: np.ndarray, edges: pa.Table) -> np.ndarray:
    slice_index, n_slices = get_task_slice(edges)
    return roots[slice_index::n_slices]


def path_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(root, id, dist, n_paths)`` for one slice of a component's roots."""
    edges = pa.Table.from_batches(batches)
    ids, src, dst = index_edges(edges)
    n = len(ids)
    for bfs in _iter_bfs_batches(n, src, dst, _select_slice_roots(np.arange(n), edges)):
        root_ids = ids.take(bfs.roots.repeat(n))
        vertex_ids = ids.take(np.tile(np.arange(n), len(bfs.roots)))
        yield pa.record_batch(
            {
                "root": root_ids,
                "id": vertex_ids,
                "dist": bfs.dist,
                "n_paths": bfs.n_paths,
            }
        )


def compute_partial_betweenness(edges: pa.Table, sample: slice | None) -> pa.Table:
    """Return the partial ``(src, dst, betweenness)`` for one slice of a component's roots.

    Without ``sample``, the edges need ``weight`` and ``twins`` columns for both endpoints. With it, they need ``draw``
    columns: ``sample`` selects roots from the vertices sorted by ``draw``, and only the far half of each path counts.
    """
    edges = sort_edges(edges)
    ids, src, dst = index_edges(edges)
    if sample is None:
        weights, twin_counts = (
            gather_vertex_attribute(edges, name, len(ids), src, dst).astype(float)
            for name in ("weight", "twins")
        )
        score = BetweennessPlan.by_blocks(weights, src, dst, twin_counts).share(
            *get_task_slice(edges)
        )
    else:
        roots = np.argsort(
            gather_vertex_attribute(edges, "draw", len(ids), src, dst), kind="stable"
        )[sample]
        score = (
            _distance_scaled_betweenness(
                len(ids), src, dst, _select_slice_roots(roots, edges)
            )
            / 2
        )
    return pa.table({"src": edges["src"], "dst": edges["dst"], "betweenness": score})
