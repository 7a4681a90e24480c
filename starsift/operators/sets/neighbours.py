"""Exact nearest-neighbour search and clustering of sets by Jaccard similarity.

The output is linear in the number of sets, so two sources of quadratic pair growth are avoided:

* A frequent member would pair every set that contains it. Among the sets that share only that member with a
  given set, the smallest are the most similar, so pairs are generated only with each member's smallest sets.
* Duplicate sets would all pair with each other. They are equally similar to any other set and ties are broken
  by lowest id, so pairs are generated only with the first few duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from starsift.operators.graph.communities import with_community_sizes
from starsift.operators.graph.components import connected_components
from starsift.operators.numbering import IdEncoding
from starsift.operators.ranking import top_k_per_group
from starsift.operators.sets.overlap import (
    OverlapThreshold,
    symmetrize_pairs,
    overlapping_pairs,
    with_jaccard,
)
from starsift.operators.skew import HotKeys, skew_join
from starsift.workspace import materialize, ensure_materialized, project


def _mark_duplicate_sets(sets: DataFrame, max_copies: int) -> DataFrame:
    """Add each set's size ``n`` and ``is_first``, which flags the first ``max_copies`` sets with identical members."""
    digest = expr(
        "struct(bit_xor(xxhash64(0, member)), bit_xor(xxhash64(1, member))) AS digest"
    )
    digests = sets.groupBy("id").agg(count("*").alias("n"), digest)
    first_copies = top_k_per_group(digests, ["n", "digest"], ["id"], max_copies).select(
        "id", "rank"
    )
    flags = digests.join(first_copies, "id", "left").selectExpr(
        "id", "n", "rank IS NOT NULL AS is_first"
    )
    return materialize(skew_join(sets, flags, "id"))


def _top_k_candidate_pairs(sets: DataFrame, k: int, min_jaccard: float) -> DataFrame:
    """Return ``(id, neighbour_id, sim)`` candidates covering each set's top ``k``, where ``k`` counts the set itself.

    A pair can appear more than once; its true similarity is the maximum ``sim`` over its rows.
    """
    flagged_sets = _mark_duplicate_sets(sets, k)
    threshold = OverlapThreshold(min_common=2, min_jaccard=min_jaccard)
    multi_member_pairs = overlapping_pairs(
        project(flagged_sets, "id", "member", "is_first"), threshold, focus="is_first"
    )
    smallest_sets = top_k_per_group(flagged_sets, ["member"], ["n", "id"], k)
    single_member_pairs = (
        skew_join(
            flagged_sets,
            smallest_sets.selectExpr(
                "member", "id AS neighbour_id", "n AS neighbour_n"
            ),
            "member",
        )
        .selectExpr("id", "neighbour_id", "1 / (n + neighbour_n - 1) AS sim")
        .where(f"id <> neighbour_id AND sim >= {min_jaccard}D")
    )
    return symmetrize_pairs(
        with_jaccard(multi_member_pairs), "id", "neighbour_id"
    ).unionByName(single_member_pairs)


def nearest_sets(sets: DataFrame, k: int) -> DataFrame:
    """Return ``(id, rank, neighbour_id, sim)`` for each set's ``k`` nearest neighbours, breaking ties by lowest id."""
    sets = ensure_materialized(sets)
    encoding = IdEncoding.of("id", sets)
    sets = materialize(encoding.encode(sets, "id"))
    candidates = encoding.hot_numbers.colocate(
        _top_k_candidate_pairs(sets, k + 1, min_jaccard=0.0), "id"
    )
    scored = candidates.groupBy("id", "neighbour_id").agg(F.max("sim").alias("sim"))
    neighbours = top_k_per_group(scored, ["id"], [desc("sim"), "neighbour_id"], k)
    return encoding.decode(
        neighbours.select("id", "rank", "neighbour_id", "sim"), "id", "neighbour_id"
    )


def cluster_sets(sets: DataFrame, min_jaccard: float) -> DataFrame:
    """Return ``(id, community, size)`` for every set, linking those with a similarity of ``min_jaccard`` or more."""
    sets = ensure_materialized(sets)
    edge_exprs = "least(id, neighbour_id) AS src", "greatest(id, neighbour_id) AS dst"
    return with_community_sizes(
        connected_components(
            _top_k_candidate_pairs(sets, 1, min_jaccard).selectExpr(*edge_exprs), sets
        )
    )
