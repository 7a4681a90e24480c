"""Shortest paths and edge betweenness.

Searches from different roots are independent. A component whose edges fit in a task is replicated to a number of
tasks based on its cost, each handling a slice of the roots. Larger components use a join-based BFS, one level
at a time.

Exact betweenness is computed per block (biconnected component), with attached subgraphs represented as vertex weights.
No search starts in a tree or crosses a cut vertex, and the small blocks of a large component are processed in tasks.
Each class of twin vertices is first collapsed into one vertex, so the cost of a clique is linear in its edges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from starsift.operators.graph import kernels
from starsift.operators.graph.blocks import assign_edge_blocks
from starsift.operators.graph.model import Graph
from starsift.operators.graph.twins import collapse_twins, find_twin_classes
from starsift.operators.ranking import top_k_per_group
from starsift.operators.skew import HotKeys, shuffle_partitions, skew_join
from starsift.workspace import (
    get_cached_row_count,
    materialize,
    promote_to_parent_scope,
    scratch_scope,
)

# Maximum edge count of a component that a single task holds in memory.
TASK_EDGES = 2_000_000
# Target work per task, in roots times edges.
TASK_WORK = 20_000_000
# Replicating a component is only worth the shuffle if each replica handles about this many roots.
SLICE_ROOTS = 256
# Work per batch of the join-based BFS, in roots times edges. This bounds the size of its scratch tables.
JOIN_WORK = 50_000_000_000
# Up to this many edges, searching the graph directly is faster than collapsing its twins.
UNFOLDED_EDGES = 100_000
# Estimation starts with two samples of this many roots per component.
FIRST_ROOTS = 32


def _group_by_root_slice(
    edges: DataFrame, *columns: str, sample: slice | None = None
) -> GroupedData:
    """Replicate the edges and their ``columns`` once per slice of roots, and group by component and slice."""
    n_partitions = shuffle_partitions(edges)
    n_roots = (
        "component_size"
        if sample is None
        else f"least(component_size, {sample.stop - sample.start})"
    )
    roots_per_slice = f"greatest({TASK_WORK} / component_size, {SLICE_ROOTS})"
    n_slices = f"int(least(ceil({n_roots} / {roots_per_slice}), {4 * n_partitions})) AS n_slices"
    return (
        edges.selectExpr("component", "src", "dst", *columns, n_slices)
        .selectExpr("*", "explode(sequence(0, n_slices - 1)) AS slice")
        .repartition(n_partitions, "component", "slice")
        .groupBy("component", "slice")
    )


def _split_root_batches(graph: Graph, sample: slice | None = None) -> list[DataFrame]:
    """Return batches of ``(root)``. ``sample`` selects from each component's vertices ordered by hash."""
    roots = graph.arcs.select("id", "component", "component_size").distinct()
    if sample is not None:
        ranked_roots = top_k_per_group(
            roots, ["component"], [xxhash64("id"), "id"], sample.stop
        )
        roots = ranked_roots.where(col("rank") > sample.start)
    roots = materialize(roots)
    n_batches = math.ceil(
        roots.agg(expr("coalesce(sum(double(component_size)), 0)")).first()[0]
        / JOIN_WORK
    )
    roots = roots.selectExpr("id AS root")
    return [
        roots.where(f"pmod(hash(root), {n_batches}) = {batch}")
        for batch in range(n_batches)
    ]


def _bfs_levels(
    graph: Graph, roots: DataFrame, twin_count_sql: str = "1"
) -> list[DataFrame]:
    """Return ``(root, id, n_paths)`` for each BFS level. The last level is empty.

    ``twin_count_sql`` is a SQL expression for the number of vertices that an ``id`` represents.
    """
    arcs = graph.arcs.select("id", "neighbour")
    path_count = expr(f"sum(n_paths * {twin_count_sql})")
    levels = [materialize(roots.selectExpr("root", "root AS id", "1D AS n_paths"))]
    while get_cached_row_count(levels[-1]):
        reached = (
            graph.hubs.join(arcs, levels[-1], "id")
            .groupBy("root", "neighbour")
            .agg(path_count)
        )
        # In an undirected graph, a visited neighbour can only be in one of the last two levels.
        visited = reduce(DataFrame.union, levels[-2:])
        levels.append(
            materialize(
                reached.toDF("root", "id", "n_paths").join(
                    visited, ["root", "id"], "left_anti"
                )
            )
        )
    return levels


def _betweenness_by_joins(graph: Graph, roots: DataFrame, far_half: bool) -> DataFrame:
    """Propagate flow back from the deepest BFS level and return the partial ``(src, dst, betweenness)`` for ``roots``.

    Flow propagates back to level ``stop``: the root, or the path's midpoint if ``far_half`` is set. With ``far_half``,
    single-edge paths are excluded. Without it, the ids must be structs with ``weight`` and ``twins`` fields.
    """
    arcs = graph.arcs.select("id", "neighbour")
    twin_count_sql = "1" if far_half else "id.twins"
    levels = _bfs_levels(graph, roots, twin_count_sql)
    flows = [
        levels[-1].selectExpr(
            "root",
            "id AS parent",
            "id AS child",
            "0 AS depth",
            "0D AS stop",
            "0D AS share",
        )
    ]
    for depth in range(len(levels) - 2, 0, -1):
        stop_depth, flow_sql = (
            ((depth + 1) / 2, "1D")
            if far_half
            else (0, "double(root.weight) * id.weight")
        )
        terminal_flow = levels[depth].selectExpr(
            "root", "id", f"{stop_depth}D AS stop", f"{flow_sql} AS share"
        )
        transit_flow = (
            flows[-1]
            .where(f"stop <= {depth}")
            .select("root", "parent", "stop", "share")
        )
        vertex_flow = (
            terminal_flow.union(transit_flow)
            .groupBy("root", "id", "stop")
            .agg(F.sum("share").alias("reach"))
        )
        children = vertex_flow.join(
            levels[depth].toDF("root", "id", "child_paths"), ["root", "id"]
        )
        parents = levels[depth - 1].selectExpr(
            "root", "id AS neighbour", f"n_paths * {twin_count_sql} AS n_paths"
        )
        hops = graph.hubs.join(arcs, children, "id").join(
            parents, ["root", "neighbour"]
        )
        flow_sql = "reach * n_paths / child_paths AS share"
        flow_cols = (
            "neighbour AS parent",
            "id AS child",
            f"{depth} AS depth",
            "stop",
            flow_sql,
        )
        flows.append(materialize(hops.selectExpr("root", *flow_cols)))
    edge_flows = reduce(DataFrame.union, flows).where(
        "depth > 1" if far_half else "true"
    )
    by_edge = edge_flows.groupBy(
        least("parent", "child").alias("src"), greatest("parent", "child").alias("dst")
    )
    # Halve any flow that is also counted by the search from the path's other endpoint.
    return by_edge.agg(expr("sum(share / IF(stop IN (0, depth), 2, 1)) AS betweenness"))


def shortest_path_counts(graph: Graph) -> DataFrame:
    """Return ``(root, id, dist, n_paths)`` for every pair of connected vertices, including each root with itself."""
    small_edges, large_graph = graph.split_by_size(TASK_EDGES)
    schema = f"root {graph.id_type}, id {graph.id_type}, dist int, n_paths double"
    parts = [
        _group_by_root_slice(small_edges).applyInArrow(kernels.path_counts, schema)
    ]
    if large_graph:
        for roots in _split_root_batches(large_graph):
            parts += [
                level.withColumn("dist", lit(dist))
                for dist, level in enumerate(_bfs_levels(large_graph, roots))
            ]
    return reduce(DataFrame.unionByName, parts)


def _betweenness_in_tasks(
    graph: Graph,
    edges: DataFrame,
    endpoint_exprs: Sequence[str],
    sample: slice | None = None,
) -> DataFrame:
    """Compute partial betweenness for components that fit in a task.

    ``endpoint_exprs`` are SQL templates for the kernel's endpoint columns; ``{end}`` expands to ``src`` and ``dst``.
    """
    slices = _group_by_root_slice(
        edges,
        *(
            sql.format(end=endpoint)
            for sql in endpoint_exprs
            for endpoint in ("src", "dst")
        ),
        sample=sample,
    )
    schema = f"src {graph.id_type}, dst {graph.id_type}, betweenness double"
    return slices.applyInArrow(
        lambda table: kernels.compute_partial_betweenness(table, sample), schema
    )


def _shares_by_joins(graph: Graph, sample: slice | None = None) -> list[DataFrame]:
    parts = []
    for roots in _split_root_batches(graph, sample):
        with scratch_scope(graph.edges.sparkSession):
            parts.append(
                promote_to_parent_scope(
                    materialize(_betweenness_by_joins(graph, roots, sample is not None))
                )
            )
    return parts


def _sum_betweenness(parts: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("src", "dst")
        .agg(F.sum("betweenness").alias("betweenness"))
    )


def _by_blocks(graph: Graph) -> DataFrame:
    """Compute betweenness per block for a graph returned by ``collapse_twins``.

    Small components are decomposed into blocks within a task, and large ones with joins.
    """
    small_edges, large_graph = graph.split_by_size(TASK_EDGES)
    parts = [
        _betweenness_in_tasks(graph, small_edges, ["1L AS {end}_weight", "{end}_twins"])
    ]
    if large_graph:
        edges = assign_edge_blocks(large_graph)
        sizes = edges.groupBy("block").agg(count("*").alias("component_size"))
        edges = skew_join(edges, sizes, "block").join(graph.edges, ["src", "dst"])
        edges = materialize(edges.withColumnRenamed("block", "component"))
        bridges = edges.where("component_size = 1")
        small_blocks = edges.where(f"component_size BETWEEN 2 AND {TASK_EDGES}")
        parts.append(
            bridges.selectExpr(
                "src", "dst", "double(src_weight) * dst_weight AS betweenness"
            )
        )
        parts.append(
            _betweenness_in_tasks(graph, small_blocks, ["{end}_weight", "{end}_twins"])
        )
        # Include the block in the vertex id, so that a cut vertex becomes a separate vertex in each block.
        endpoint_structs = map(
            "struct(component, {0} AS id, {0}_weight AS weight, {0}_twins AS twins) {0}".format,
            ("src", "dst"),
        )
        large_blocks = edges.where(f"component_size > {max(TASK_EDGES, 1)}").selectExpr(
            *endpoint_structs, "component", "component_size"
        )
        for partial_scores in _shares_by_joins(Graph(large_blocks)):
            parts.append(
                partial_scores.selectExpr(
                    "src.id AS src", "dst.id AS dst", "betweenness"
                )
            )
    return _sum_betweenness(parts)


def _exact_betweenness(graph: Graph) -> DataFrame:
    """Compute exact edge betweenness, collapsing twins first unless the graph is small.

    Edges between two twin classes split their score evenly. An edge within a class scores 1, as it only carries
    the path between its own endpoints.
    """
    if graph.n_edges <= min(UNFOLDED_EDGES, TASK_EDGES):
        return _sum_betweenness(
            [
                _betweenness_in_tasks(
                    graph,
                    graph.component_edges,
                    ["1L AS {end}_weight", "1L AS {end}_twins"],
                )
            ]
        )
    twin_classes = find_twin_classes(graph)
    collapsed_graph = collapse_twins(graph, twin_classes)
    scores = _by_blocks(collapsed_graph).join(collapsed_graph.edges, ["src", "dst"])
    scores = scores.selectExpr(
        "array(src, dst) AS leaders",
        "betweenness / (src_twins * dst_twins) AS betweenness",
    )
    keyed_edges = graph.label_ends(
        graph.edges.select("src", "dst"), twin_classes, "leader"
    )
    keyed_edges = materialize(
        keyed_edges.selectExpr(
            "src", "dst", "sort_array(array(src_leader, dst_leader)) AS leaders"
        )
    )
    return skew_join(keyed_edges, scores, "leaders", "left").selectExpr(
        "src", "dst", "coalesce(betweenness, 1D) betweenness"
    )


def _sampled_betweenness(graph: Graph, sample: slice) -> DataFrame:
    """Return the partial ``(src, dst, betweenness)`` for a sample of each component's roots."""
    small_edges, large_graph = graph.split_by_size(TASK_EDGES)
    parts = [
        _betweenness_in_tasks(
            graph, small_edges, ["xxhash64({end}) AS {end}_draw"], sample
        )
    ]
    if large_graph:
        # Add zero scores so that edges on no sampled path still appear in the output.
        parts += [
            large_graph.edges.selectExpr("src", "dst", "0D AS betweenness"),
            *_shares_by_joins(large_graph, sample),
        ]
    return _sum_betweenness(parts)


def _estimate_betweenness(graph: Graph, max_error: float) -> DataFrame:
    """Double each component's root sample until its two halves agree within ``max_error`` or all roots are used.

    The expected difference between two independent estimates is an upper bound on the expected error of their mean.
    """
    hot_components = HotKeys(graph.component_edges, "component")
    endpoints = graph.component_edges.selectExpr(
        "component", "explode(array(src, dst)) AS id"
    )
    vertex_counts = endpoints.groupBy("component").agg(
        count_distinct("id").alias("n_vertices")
    )
    initial_scores = _sampled_betweenness(
        graph, slice(0, FIRST_ROOTS)
    ).withColumnRenamed("betweenness", "old")
    edges = hot_components.join(graph.component_edges, vertex_counts, "component").join(
        initial_scores, ["src", "dst"]
    )
    converged_parts, n_roots = [], FIRST_ROOTS
    while True:
        graph = Graph.of_components(edges)
        new_scores = _sampled_betweenness(
            graph, slice(n_roots, 2 * n_roots)
        ).withColumnRenamed("betweenness", "new")
        estimate_sql = (
            f"1 + (old + new) * greatest(n_vertices / {2 * n_roots}, 1) AS betweenness"
        )
        edges = materialize(
            graph.edges.join(new_scores, ["src", "dst"]).selectExpr("*", estimate_sql)
        )
        exceeds_tolerance = f"sum(abs(old - new) * n_vertices / {n_roots}) > {max_error}D * sum(betweenness) AS is_open"
        unconverged = (
            edges.where(f"n_vertices > {2 * n_roots}")
            .groupBy("component")
            .agg(expr(exceeds_tolerance))
        )
        unconverged = materialize(unconverged.where("is_open"))
        edges = hot_components.join(edges, unconverged, "component", "left")
        converged_parts.append(
            edges.where("is_open IS NULL").select("src", "dst", "betweenness")
        )
        if not get_cached_row_count(unconverged):
            return reduce(DataFrame.union, converged_parts)
        edges = (
            edges.where("is_open")
            .withColumn("old", expr("old + new"))
            .drop("new", "betweenness", "is_open")
        )
        n_roots *= 2


def edge_betweenness(graph: Graph, max_error: float | None = None) -> DataFrame:
    """Return ``(src, dst, betweenness)``: the fraction of shortest paths through each edge, summed over vertex pairs.

    With ``max_error``, the result is estimated from as few roots as needed to keep the expected total absolute
    error within that fraction of the total betweenness. The path between an edge's own endpoints is counted
    exactly. Only the far half of longer paths is counted, to avoid overestimating edges near a sampled root
    (Geisberger, Sanders and Schultes, 2008).
    """
    if max_error is not None and max_error < 0:
        raise ValueError("max_error must not be negative")
    return (
        _exact_betweenness(graph)
        if max_error is None
        else _estimate_betweenness(graph, max_error)
    )
