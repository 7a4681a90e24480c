"""Link prediction with the Adamic-Adar score: the sum of ``1 / ln(degree)`` over common neighbours.

Twins are interchangeable both as sources and as candidates, so paths are enumerated in the quotient graph,
where each common neighbour is weighted by the size of its twin class.

Enumerating two-hop paths from every vertex is quadratic in a hub's degree. However, vertices adjacent to the
same set of hubs (keyed by the ``following`` column) reach the same candidates through them with the same scores.
Those paths are scored once per hub set, and each vertex joins only the candidates that can enter its top k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sha2, sort_array, to_json, unhex

from starsift.functions.scores import nanos
from starsift.operators.graph.model import Graph
from starsift.operators.graph.twins import build_quotient_graph, find_twin_classes
from starsift.operators.ranking import top_k_per_group
from starsift.operators.skew import shuffle_partitions, skew_join
from starsift.workspace import materialize, materialize_with_metrics

# Vertices above this degree are hubs. The threshold affects performance only, not results.
HUB_DEGREE = 256

_METRIC_COLUMNS = ("n_common", "score")


def suggest_links(graph: Graph, k: int) -> DataFrame:
    """Return ``(id, rank, suggested_id, n_common, score)`` for the top ``k`` non-neighbours of each vertex.

    The result is exact. Scores are compared to nine decimal places, and ties are broken by the smallest id.
    """
    classes = find_twin_classes(graph)
    top_classes = materialize(
        _top_candidate_classes(build_quotient_graph(graph, classes), classes, k)
    )
    # The top k vertices are among the first k members of the top k classes.
    first_members = classes.where(f"place <= {k}").selectExpr(
        "leader AS suggested_id", "id AS member"
    )
    candidates = skew_join(top_classes, first_members, "suggested_id").selectExpr(
        "id AS leader", "member AS suggested_id", *_METRIC_COLUMNS
    )
    top_by_class = top_k_per_group(candidates, ["leader"], _suggestion_order(), k)
    suggestions = skew_join(classes, top_by_class, "leader")
    return suggestions.selectExpr(
        "id", "rank", "suggested_id", "n_common", "double(score) AS score"
    )


def _top_candidate_classes(graph: Graph, classes: DataFrame, k: int) -> DataFrame:
    """Return ``(id, suggested_id, n_common, score)`` for the top ``k`` candidates of each quotient graph vertex."""
    is_hub_arc = f"degree <= {HUB_DEGREE} AND via_degree > {HUB_DEGREE}"
    vertex_attrs = graph.degrees.join(
        classes.selectExpr("id", "struct(degree, n_twins) AS class"), "id"
    )
    edges = graph.label_ends(
        graph.edges,
        vertex_attrs.selectExpr("id", "struct(degree, class) AS about"),
        "about",
    )
    arc_template = "{0}, {0}_about.degree, {1}, {1}_about.degree, {1}_about.class"
    symmetrize_expr = f"stack(2, {arc_template.format('src', 'dst')}, {arc_template.format('dst', 'src')})"
    arcs = edges.selectExpr(
        f"{symmetrize_expr} AS (id, degree, via, via_degree, via_class)"
    )
    arcs, n_hub_arcs = materialize_with_metrics(arcs, f"count_if({is_hub_arc})")

    candidates = _score_two_hop_paths(
        graph, arcs, arcs.where(f"NOT ({is_hub_arc})"), "id"
    )
    if n_hub_arcs:
        candidates = _add_hub_contributions(
            graph, arcs, arcs.where(is_hub_arc), candidates, k
        )
    existing_links = arcs.selectExpr("id", "via AS suggested_id")
    new_links = candidates.where("id != suggested_id").join(
        existing_links, existing_links.columns, "left_anti"
    )
    return top_k_per_group(new_links, ["id"], _suggestion_order(), k).drop("rank")


def _suggestion_order() -> list[Column]:
    return [nanos(col("score").cast("double")).desc(), col("suggested_id")]


def _totals(paths: DataFrame, *group_cols: str) -> DataFrame:
    return paths.groupBy(*group_cols, "suggested_id").agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )


def _score_two_hop_paths(
    graph: Graph, arcs: DataFrame, first_hops: DataFrame, source_col: str
) -> DataFrame:
    """Extend ``(source_col, via)`` rows by one hop and return ``(source_col, suggested_id, n_common, score)``."""
    # Decimal sums are order-independent, so both directions of a pair get the same score.
    weight = "CAST(1 / ln(via_class.degree) AS decimal(18, 17)) * CAST(via_class.n_twins AS decimal(9, 0)) AS score"
    second_hops = arcs.where("via_degree > 1").selectExpr(
        "via", "id AS suggested_id", "via_class.n_twins n_common", weight
    )
    first_hops = first_hops.select(source_col, "via").repartition(
        shuffle_partitions(arcs), "via"
    )
    return _totals(graph.hubs.join(second_hops, first_hops, "via"), source_col)


def _add_hub_contributions(
    graph: Graph, arcs: DataFrame, hub_arcs: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Add the scores of paths through ``hub_arcs`` to ``candidates``, including top candidates reached only via hubs."""
    hub_sets = hub_arcs.groupBy("id", "degree").agg(
        sort_array(collect_list("via")).alias("hubs")
    )
    hub_sets = materialize(
        hub_sets.withColumn("following", unhex(sha2(to_json("hubs"), 256)))
    )
    first_hops = hub_sets.selectExpr("following", "explode(hubs) AS via").distinct()
    hub_scores = materialize(_score_two_hop_paths(graph, arcs, first_hops, "following"))

    # Truncation is safe: only the vertex and its neighbours are filtered out later, and other paths only raise scores.
    top_by_hub_set = top_k_per_group(
        hub_scores, ["following"], _suggestion_order(), k + HUB_DEGREE + 1
    )
    hub_candidates = skew_join(hub_sets, top_by_hub_set, "following").where(
        f"rank <= {k} + degree + 1"
    )
    candidates = materialize(
        _totals(
            candidates.union(hub_candidates.selectExpr("id", "suggested_id", "0", "0")),
            "id",
        )
    )

    join_key_expr = "struct(following, suggested_id) AS route"
    keyed_candidates = skew_join(
        candidates, hub_sets.select("id", "following"), "id", "left"
    )
    keyed_candidates = materialize(
        keyed_candidates.selectExpr(*candidates.columns, join_key_expr)
    )
    contributions = hub_scores.selectExpr(
        join_key_expr, "n_common AS n_hubs", "score AS hub_score"
    )
    return skew_join(keyed_candidates, contributions, "route", "left").selectExpr(
        "id",
        "suggested_id",
        "n_common + zeroifnull(n_hubs) AS n_common",
        "CAST(score AS decimal(28, 17)) + CAST(zeroifnull(hub_score) AS decimal(28, 17)) AS score",
    )
