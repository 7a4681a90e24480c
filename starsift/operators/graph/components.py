"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starsift.operators.graph import kernels
from starsift.operators.skew import HotKeys, skew_join
from starsift.workspace import materialize

# Approximate maximum number of edges that a task contracts per batch.
CONTRACT_EDGES = 2_000_000


def contract_small_stars(partitioned_edges: DataFrame) -> DataFrame:
    """Contract each partition-local component into a star centred on its minimum vertex id.

    This subsumes the small-star operation for any vertex whose edges to smaller ids are all in one partition.
    """
    contract_partition = partial(kernels.contract_to_stars, max_edges=CONTRACT_EDGES)
    links = partitioned_edges.select("src", "dst").sortWithinPartitions("dst")
    return materialize(links.mapInArrow(contract_partition, links.schema))


def _contract_large_stars(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that vertex's minimum neighbour, if it has a smaller one."""
    min_neighbours = links.groupBy("dst").agg(F.min("src")).toDF("src", "least")
    return skew_join(links, min_neighbours, "src", "left").selectExpr(
        "coalesce(least, src) AS src", "dst"
    )


def _are_disjoint_stars(links: DataFrame) -> bool:
    """Return whether the edges form disjoint stars, i.e. every leaf (``dst``) appears in exactly one edge."""
    endpoints = links.selectExpr("stack(2, src, false, dst, true) AS (id, is_leaf)")
    return (
        endpoints.groupBy("id")
        .agg(expr("bool_or(is_leaf) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .isEmpty()
    )


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Return ``(id, community)``, labelling each vertex with the minimum id in its component.

    ``vertices`` may supply additional ids; isolated vertices become singleton components. The number
    of iterations is logarithmic in component size rather than proportional to the diameter.
    """
    stars = contract_small_stars(edges.select("src", "dst").hint("rebalance", "dst"))
    while not _are_disjoint_stars(stars):
        stars = contract_small_stars(
            HotKeys(stars, "dst").partition(_contract_large_stars(stars), "dst")
        )
    labels = stars.selectExpr("explode(array(src, dst)) AS id", "src AS community")
    if vertices is not None:
        labels = labels.union(vertices.selectExpr("id", "id AS community"))
    return labels.groupBy("id").agg(F.min("community").alias("community"))
