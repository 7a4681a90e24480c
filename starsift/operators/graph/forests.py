"""Join-based spanning forests and Euler tours. The pass count is logarithmic in tree size, regardless of depth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from starsift.operators.graph.components import connected_components
from starsift.operators.graph.model import Graph
from starsift.operators.ranking import with_row_numbers
from starsift.operators.skew import HotKeys, skew_join
from starsift.workspace import (
    get_cached_row_count,
    materialize,
    materialize_with_metrics,
)

# Number of pointer jumps per list-ranking pass.
_JUMPS_PER_PASS = 7


def spanning_forest(graph: Graph) -> Graph:
    """Return a spanning tree of every component (Boruvka, 1926).

    Each round selects every vertex's minimum edge and contracts the resulting components, until no edges remain.
    """
    contracted = Graph(graph.edges.selectExpr("src", "dst", "struct(src, dst) AS edge"))
    selected_edges = [contracted.edges.limit(0)]
    while contracted.n_edges:
        incident_edges = contracted.edges.selectExpr(
            "explode(array(src, dst)) AS id", "struct(edge, src, dst) AS pick"
        )
        min_edges = (
            incident_edges.groupBy("id")
            .agg(F.min("pick").alias("pick"))
            .select("pick.src", "pick.dst", "pick.edge")
        )
        selected_edges.append(materialize(min_edges.distinct()))
        contracted = contracted.contracted(
            materialize(connected_components(selected_edges[-1])), "min(edge) AS edge"
        )
    return Graph(reduce(DataFrame.union, selected_edges).select("edge.*"))


def root_forest(forest: Graph) -> DataFrame:
    """Return ``(id, parent, enter, leave, tree, tree_size)``, where ``tree`` is the root: the tree's minimum id.

    ``enter`` and ``leave`` are the Euler tour steps at which a vertex is first entered and last left. A vertex's
    interval therefore contains exactly those of its descendants, and spans two steps per vertex in its subtree.
    """
    trees = materialize(forest.components.toDF("id", "tree"))
    arcs = with_row_numbers(forest.arcs, ["id", "neighbour"], "arc")
    arc_ranges = (
        arcs.groupBy("id")
        .agg(F.min("arc").alias("first"), F.max("arc").alias("last"))
        .join(trees, "id")
    )
    # The successor of arc (u, v) is the arc after (v, u) in v's circular adjacency list. The tour ends at the root's last.
    successors = forest.hubs.join(arcs, arc_ranges, "id").selectExpr(
        "neighbour AS id",
        "id AS neighbour",
        "CASE WHEN arc < last THEN arc + 1 WHEN id <> tree THEN first END AS next",
    )
    arc_ranks = _rank_linked_lists(
        arcs.join(successors, ["id", "neighbour"]).select("arc", "next")
    )
    # Ranks count from the end, as the reversed tour is also an Euler tour. An edge's higher-ranked arc points to the child.
    arcs_by_edge = arcs.join(arc_ranks, "arc").groupBy(
        least("id", "neighbour"), greatest("id", "neighbour")
    )
    children = arcs_by_edge.agg(
        expr("max(struct(steps, neighbour, id)) AS down"), F.min("steps").alias("enter")
    )
    children = children.selectExpr(
        "down.neighbour AS id", "down.id AS parent", "enter", "down.steps AS leave"
    )
    trees_with_size = skew_join(
        trees, trees.groupBy("tree").agg(count("*").alias("tree_size")), "tree"
    )
    interval_exprs = (
        "zeroifnull(enter) AS enter",
        "coalesce(leave, 2 * tree_size - 1) AS leave",
    )
    return materialize(
        trees_with_size.join(children, "id", "left").selectExpr(
            "id", "parent", *interval_exprs, "tree", "tree_size"
        )
    )


def subtree_min_max(trees: DataFrame, values: DataFrame) -> DataFrame:
    """Return each subtree's minimum ``low`` and maximum ``high``, given ``(id, low, high)`` per ``root_forest`` vertex.

    A subtree is an Euler tour interval, so this is a segment tree range query using at most two segments per level.
    """
    level_expr = "explode(sequence(0, length(bin(tree_size)))) AS level"
    values_by_level = trees.join(values, "id").selectExpr("*", level_expr)
    segments = values_by_level.groupBy(
        expr("struct(tree, level, shiftright(enter, level) AS place) AS cell")
    )
    min_max_aggs = F.min("low").alias("low"), F.max("high").alias("high")

    start_expr = "shiftright(enter - 1, level) + 1 AS start"
    end_expr = "shiftright(leave + 1, level) AS end"
    ranges = (
        trees.selectExpr("*", level_expr)
        .selectExpr("id", "tree", "level", start_expr, end_expr)
        .where("start < end")
    )
    position_expr = "explode(array_compact(array(IF(start % 2 = 1, start, NULL), IF(end % 2 = 1, end - 1, NULL)))) AS place"
    lookups = ranges.selectExpr("*", position_expr).selectExpr(
        "id", "struct(tree, level, place) AS cell"
    )
    matched_segments = HotKeys(
        lookups, "cell", at_most=get_cached_row_count(trees)
    ).join(lookups, segments.agg(*min_max_aggs), "cell")
    return matched_segments.groupBy("id").agg(*min_max_aggs)


def _rank_linked_lists(pointers: DataFrame) -> DataFrame:
    """Given linked lists of ``(arc, next)``, return ``(arc, steps)``: the number of arcs from each to its list's end.

    Uses pointer jumping (Wyllie, 1979): each pass follows the shortcuts built by the previous one. A pointer past
    the end of a list gets a unique negative sentinel to avoid a hot join key.
    """
    pointers = pointers.selectExpr(
        "arc", "coalesce(next, -1 - arc) AS next", "1L AS steps"
    )
    while True:
        pointers, n_unresolved = materialize_with_metrics(
            pointers, "count_if(next >= 0)"
        )
        if not n_unresolved:
            return pointers.drop("next")
        successors = pointers.toDF("next", "further", "more")
        for _ in range(_JUMPS_PER_PASS):
            jump_exprs = (
                "IF(further >= 0, further, -1 - arc) AS next",
                "steps + zeroifnull(more) AS steps",
            )
            pointers = pointers.join(successors, "next", "left").selectExpr(
                "arc", *jump_exprs
            )
