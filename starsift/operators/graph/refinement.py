"""Community refinement that accepts temporary modularity losses to escape the local optima of single-vertex moves.

Modularity is a sum over communities, so a *region* of whole communities can be optimised independently of the
rest. Nearby communities are grouped into regions of bounded size. Each region runs a multi-start local search, one
seeded start per task, that dissolves, splits and merges communities, and the best result is kept. Regions are
reassigned until the gain is at most ``min_gain``. Modularity never decreases between iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starsift.operators.graph.model import Graph
from starsift.operators.graph.refinement_kernels import optimize_region
from starsift.operators.skew import shuffle_partitions, skew_join
from starsift.workspace import materialize, materialize_with_metrics

# Approximate maximum region size, in vertices plus edge endpoints. Larger communities are left unchanged.
MAX_REGION_LOAD = 100_000
# Maximum distance from a region's centre, in hops between communities.
REGION_RADIUS = 3
N_STARTS = 4


def refine_communities(
    graph: Graph, labels: DataFrame, two_m: int, min_gain: float
) -> DataFrame:
    """Deterministically refine the materialized ``(id, degree, community)`` labels. Edges need a ``weight`` column."""
    member_type = (
        f"struct<id: {graph.id_type}, degree: bigint, community: {graph.id_type}>"
    )
    schema = f"region bigint, start int, gain double, members array<{member_type}>"
    for iteration in count():
        assignments = materialize(_assign_regions(graph, labels, iteration))
        refinable = assignments.where("region IS NOT NULL")
        arcs = graph.hubs.join(graph.arcs, refinable.select("id"), "id")
        adjacency = arcs.groupBy("id").agg(
            expr("collect_list(struct(neighbour AS id, weight)) AS links")
        )
        vertices = refinable.join(adjacency, "id", "left").withColumn(
            "links", expr("coalesce(links, array())")
        )
        starts = vertices.withColumn(
            "start", expr(f"explode(sequence(0, {N_STARTS - 1}))")
        )
        starts = starts.repartition(
            shuffle_partitions(labels), "region", "start"
        ).groupBy("region", "start")
        results = starts.applyInArrow(
            lambda region: optimize_region(region, two_m, min_gain), schema
        )
        best_results = results.groupBy("region").agg(
            expr("max(struct(gain, -start, members)) AS best")
        )
        best_results, gain = materialize_with_metrics(
            best_results, "sum(CAST(best.gain AS decimal(20, 18)))"
        )
        unchanged = assignments.where("region IS NULL").drop("region")
        labels = materialize(
            best_results.selectExpr("inline(best.members)").unionByName(unchanged)
        )
        if gain <= min_gain:
            return labels


def _assign_regions(graph: Graph, labels: DataFrame, seed: int) -> DataFrame:
    """Add each vertex's ``region``, null if its community is too large, and relabel communities by their minimum id.

    Each community gets a seeded hash (``lot``) and is grouped by the minimum hash within ``REGION_RADIUS`` hops.
    Groups that exceed ``MAX_REGION_LOAD`` are split into hash buckets.
    """
    loads = labels.join(graph.degrees.toDF("id", "n_links"), "id", "left").groupBy(
        "community"
    )
    loads = materialize(
        loads.agg(
            F.min("id").alias("name"), expr("sum(1 + zeroifnull(n_links)) AS load")
        )
    )
    community_graph = graph.contracted(labels)
    arcs = community_graph.arcs.select("id", "neighbour").union(
        loads.select("community", "community")
    )
    min_hashes = loads.selectExpr("community AS id", f"xxhash64(name, {seed}) AS lot")
    for _ in range(REGION_RADIUS):
        min_hashes = (
            community_graph.hubs.join(arcs, min_hashes, "id")
            .groupBy("neighbour")
            .min("lot")
            .toDF("id", "lot")
        )

    communities = materialize(
        loads.join(min_hashes.toDF("community", "lot"), "community")
    )
    within_limit = f"load <= {MAX_REGION_LOAD}"
    bucket_counts = (
        communities.where(within_limit)
        .groupBy("lot")
        .agg(expr(f"ceil(sum(load) / {MAX_REGION_LOAD}) AS n_shares"))
    )
    region_sql = f"IF({within_limit}, xxhash64(lot, pmod(xxhash64(name, lot), n_shares)), NULL) AS region"
    regions = skew_join(communities, bucket_counts, "lot", "left").selectExpr(
        "community", "name", region_sql
    )
    assignments = skew_join(labels, regions, "community")
    return assignments.selectExpr("id", "degree", "name AS community", "region")
