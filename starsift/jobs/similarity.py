"""Search for businesses that have similar sets of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.sets.minhash import lsh_pairs
from starsift.operators.sets.overlap import (
    OverlapThreshold,
    to_memberships,
    overlapping_pairs,
    with_jaccard,
)
from starsift.sources.models import write_similarities
from starsift.sources.readers import read_reviews


def find_similar_businesses(
    spark: SparkSession,
    reviews: str,
    output: str,
    min_jaccard: float = 0.05,
    bands: int = 100,
    rows: int = 1,
    exact: bool = False,
) -> DataFrame:
    """Write business pairs whose user sets meet the Jaccard threshold, as JSON lines with b1, b2 and sim.

    Candidate pairs come from MinHash LSH unless ``exact`` is set; the similarity is always computed exactly.
    """
    memberships = to_memberships(read_reviews(spark, reviews), "business_id", "user_id")
    threshold = OverlapThreshold(1, min_jaccard)
    pairs = (
        overlapping_pairs(memberships, threshold)
        if exact
        else lsh_pairs(memberships, threshold, bands, rows)
    )
    return write_similarities(with_jaccard(pairs), output, "item_based")
