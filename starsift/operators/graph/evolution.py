"""Detect communities in yearly cumulative snapshots of the user graph and track them across years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, count, expr

from starsift.operators.graph.communities import label_propagation, with_community_sizes
from starsift.operators.graph.model import Graph
from starsift.operators.ranking import build_dense_index, top_k_per_group
from starsift.operators.sets.overlap import OverlapThreshold, overlapping_pairs
from starsift.operators.skew import HotKeys, skew_join
from starsift.workspace import get_cached_row_count, materialize, project


def community_evolution(
    reviews: DataFrame, min_common: int, iterations: int = 5
) -> DataFrame:
    """Return ``(year, community, size, n_new, n_sources, predecessor, n_shared)``.

    For each year in the data, label propagation runs on the graph of all reviews up to and including that year.
    A community's sources are the previous snapshot's communities that share a member with it. The ``predecessor``
    is the source with the largest overlap, ``n_shared``, with ties broken by the smallest label. ``n_new`` counts
    members that previously had no edges. Reviews without a user, a business or a leading year in ``date`` are dropped.

    Overlaps are computed once. Vertex ids are prefixed with the year's index, so a single label propagation
    run covers all snapshots.
    """
    valid_reviews = reviews.where(
        "user_id IS NOT NULL AND business_id IS NOT NULL AND date RLIKE '^[0-9]{4}'"
    )
    visits = valid_reviews.selectExpr(
        "user_id AS id", "business_id AS member", "int(left(date, 4)) AS year"
    )
    visits = materialize(visits.distinct())
    # Years have four digits, so the index has at most 10,000 rows and fits a four-digit prefix.
    year_index = build_dense_index(visits, "year", "step")
    edges = covisit_edges_with_year(visits, min_common).join(
        broadcast(year_index), "year"
    )
    snapshot_edges = edges.selectExpr(
        "src",
        "dst",
        f"explode(sequence(step, {get_cached_row_count(year_index) - 1})) AS step",
    )
    graph = Graph(
        snapshot_edges.selectExpr(
            *(
                f"lpad(step, 4, '0') || {endpoint} AS {endpoint}"
                for endpoint in ("src", "dst")
            )
        )
    )
    members = with_community_sizes(label_propagation(graph, iterations)).selectExpr(
        "bigint(left(id, 4)) AS step",
        "substring(id, 5) AS id",
        "substring(community, 5) AS community",
    )
    lineage = track_communities(materialize(members)).join(
        broadcast(year_index), "step"
    )
    return lineage.select(
        "year", "community", "size", "n_new", "n_sources", "predecessor", "n_shared"
    )


def covisit_edges_with_year(visits: DataFrame, min_common: int) -> DataFrame:
    """Given ``(id, member, year)``, return ``(src, dst, year)``: when each pair first shared ``min_common`` members."""
    first_visits = materialize(
        visits.groupBy("id", "member").agg(F.min("year").alias("year"))
    )
    pairs = overlapping_pairs(
        project(first_visits, "id", "member"), OverlapThreshold(min_common)
    )
    # Probe the larger set with the members of the smaller one.
    pairs = materialize(
        pairs.selectExpr(
            "IF(n1 <= n2, id1, id2) AS id", "IF(n1 <= n2, id2, id1) AS other"
        )
    )
    probe_visits = skew_join(pairs, first_visits, "id").withColumn(
        "visit", array("other", "member")
    )
    lookup_visits = first_visits.selectExpr(
        "array(id, member) AS visit", "year AS their_year"
    )
    covisits = HotKeys(probe_visits, "visit", at_most=get_cached_row_count(pairs)).join(
        probe_visits, lookup_visits, "visit"
    )
    covisits = covisits.selectExpr(
        "least(id, other) src",
        "greatest(id, other) dst",
        "greatest(year, their_year) AS year",
    )
    return (
        top_k_per_group(covisits, ["src", "dst"], ["year"], min_common)
        .where(f"rank = {min_common}")
        .drop("rank")
    )


def track_communities(members: DataFrame) -> DataFrame:
    """Match the communities in ``(step, id, community)`` to those of the previous step; see ``community_evolution``."""
    previous_members = members.selectExpr(
        "step + 1 AS step", "id", "community AS source"
    )
    transitions = (
        members.join(previous_members, ["step", "id"], "left")
        .groupBy("step", "community", "source")
        .count()
    )
    return transitions.groupBy("step", "community").agg(
        F.sum("count").alias("size"),
        expr("sum(IF(source IS NULL, count, 0)) AS n_new"),
        count("source").alias("n_sources"),
        expr(
            "(min(struct(-count, source)) FILTER (WHERE source IS NOT NULL)).source AS predecessor"
        ),
        expr("max(IF(source IS NULL, 0, count)) AS n_shared"),
    )
