"""Set similarity plans: compare businesses by their users, and users by their businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.similarity import find_similar_businesses
from starsift.operators.sets import minhash, neighbours
from starsift.operators.sets.overlap import (
    OverlapThreshold,
    to_memberships,
    overlapping_pairs,
    with_jaccard,
)
from starsift.sources.dataset import Dataset

# Two businesses are similar when the Jaccard similarity of their user sets is at least 0.05.
SIMILARITY_THRESHOLD = OverlapThreshold(min_jaccard=0.05)


def _load_users_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_memberships(Dataset(spark, data_dir).reviews, "business_id", "user_id")


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the similarity job and return the written business pairs with a Jaccard similarity of at least 0.05."""
    dataset = Dataset(spark, data_dir)
    return find_similar_businesses(
        spark,
        dataset.path("reviews"),
        dataset.output("similar"),
        SIMILARITY_THRESHOLD.min_jaccard,
        exact=True,
    )


def similar_businesses_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all business pairs with a Jaccard similarity of at least 0.05."""
    pairs = with_jaccard(
        overlapping_pairs(
            _load_users_by_business(spark, data_dir), SIMILARITY_THRESHOLD
        )
    )
    return pairs.selectExpr(
        "id1 AS b1", "id2 AS b2", "n_common", "n1 + n2 - n_common AS n_union", "sim"
    )


def business_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all business pairs with at least three users in common."""
    pairs = overlapping_pairs(
        _load_users_by_business(spark, data_dir), OverlapThreshold(min_common=3)
    )
    return pairs.selectExpr("id1 AS b1", "id2 AS b2", "n_common", "n1", "n2")


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user pairs with a Jaccard similarity of at least 0.25, among users with three or more businesses."""
    memberships = to_memberships(
        Dataset(spark, data_dir).reviews, "user_id", "business_id"
    )
    pairs = with_jaccard(
        overlapping_pairs(memberships, OverlapThreshold(min_jaccard=0.25, min_size=3))
    )
    return pairs.selectExpr("id1 AS u1", "id2 AS u2", "n_common", "sim")


def similar_business_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ten nearest neighbours by Jaccard similarity of their user sets."""
    return neighbours.nearest_sets(
        _load_users_by_business(spark, data_dir), k=10
    ).withColumnRenamed("id", "business_id")


def similar_business_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster businesses into the connected components of the similarity graph."""
    clusters = neighbours.cluster_sets(
        _load_users_by_business(spark, data_dir), SIMILARITY_THRESHOLD.min_jaccard
    )
    return clusters.toDF("business_id", "cluster_id", "cluster_size")


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a MinHash signature of length 100 for each business's user set."""
    return minhash.compute_signatures(
        _load_users_by_business(spark, data_dir), 100
    ).toDF("business_id", "n_users", "signature")


def lsh_band_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unverified LSH candidate pairs: businesses that match in at least one of 25 bands of four rows."""
    candidates = minhash.band_candidates(
        _load_users_by_business(spark, data_dir), bands=25, rows=4
    )
    return candidates.selectExpr("id1 AS b1", "id2 AS b2", "n_bands")


def lsh_recall_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure LSH recall against the exact similar pairs for 50, 100 and 200 hash functions."""
    return minhash.recall_by_hash_count(
        _load_users_by_business(spark, data_dir), SIMILARITY_THRESHOLD, [50, 100, 200]
    )
