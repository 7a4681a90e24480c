"""Extracts of the review dump that other jobs take as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from starsift.operators.ranking import build_dense_index
from starsift.operators.recommend.ratings import (
    RATING_COLUMNS,
    join_user_and_business_tables,
    mean_stars,
    rating_matrix,
)
from starsift.operators.reviews import visits_by_state, visits_in_state
from starsift.sources.readers import (
    read_businesses,
    read_review_columns,
    read_reviews,
    read_visits,
)
from starsift.sources.versions import replace_partitions
from starsift.sources.writers import (
    CSV_OPTIONS,
    write_table,
    write_user_averages,
    write_visits,
)
from starsift.workspace import materialize


def export_state_visits(
    spark: SparkSession, reviews: str, businesses: str, output: str, state: str
) -> DataFrame:
    """Export one state's visits (user-business pairs) as CSV for the basket and graph jobs."""
    write_visits(
        visits_in_state(
            read_reviews(spark, reviews), read_businesses(spark, businesses), state
        ),
        output,
    )
    return read_visits(spark, output, multiline=True)


def export_all_states(
    spark: SparkSession, reviews: str, businesses: str, output: str
) -> DataFrame:
    """Export visits as CSV partitioned by state, and return a manifest of per-state counts.

    ``output`` contains only the latest run's ``state=...`` partitions. The previous run's partitions, including
    states no longer present, are moved to ``output/_replaced``, which readers ignore.
    """
    pairs = read_review_columns(spark, reviews, "user_id", "business_id")
    visits = materialize(
        visits_by_state(pairs, read_businesses(spark, businesses).where("state <> ''"))
    )
    replace_partitions(
        spark,
        output,
        visits.write.format("csv").options(**CSV_OPTIONS).partitionBy("state"),
    )
    return visits.groupBy("state").agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("business_id").alias("n_businesses"),
    )


def export_user_averages(spark: SparkSession, reviews: str, output: str) -> DataFrame:
    """Export each user's mean rating as the lookup file for user-based prediction."""
    averages = materialize(mean_stars(read_reviews(spark, reviews), "user_id"))
    write_user_averages(averages, output)
    return averages


def export_rating_matrix(spark: SparkSession, reviews: str, output: str) -> DataFrame:
    """Export the latest ratings with contiguous integer indices, as ``users``, ``businesses`` and ``matrix`` tables."""
    ratings = materialize(
        rating_matrix(read_review_columns(spark, reviews, *RATING_COLUMNS))
    )
    users = write_table(
        build_dense_index(ratings, "user_id", "user_idx"), f"{output}/users"
    )
    businesses = write_table(
        build_dense_index(ratings, "business_id", "business_idx"),
        f"{output}/businesses",
    )
    indexed_ratings = join_user_and_business_tables(ratings, users, businesses)
    write_table(
        indexed_ratings.select("user_idx", "business_idx", "stars"), f"{output}/matrix"
    )
    return indexed_ratings.select(
        "user_id", "business_id", "user_idx", "business_idx", "stars"
    )
