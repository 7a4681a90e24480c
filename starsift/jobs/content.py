"""Training and prediction jobs for the content-based recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.recommend.content import build_profiles, matching_pairs
from starsift.operators.recommend.neighbour_descent import DescentConfig
from starsift.operators.recommend.profile_search import (
    recommend_by_content,
    search_recall,
    similar_profiles,
)
from starsift.sources.models import read_content_model, write_content_model
from starsift.sources.readers import (
    read_pairs,
    read_review_columns,
    read_reviews,
    read_stopwords,
)
from starsift.sources.writers import write_json_lines, write_table


def train_content_model(
    spark: SparkSession,
    reviews: str,
    model: str,
    stopwords: str,
    business_size: int = 200,
    user_size: int = 500,
) -> DataFrame:
    """Build and save a profile of top terms for every business and user, encoded as term IDs."""
    review_texts = read_review_columns(spark, reviews, "user_id", "business_id", "text")
    profiles = build_profiles(
        review_texts, read_stopwords(spark, stopwords), business_size, user_size
    )
    write_content_model(profiles.model(), model)
    return read_content_model(spark, model)


def predict_content_matches(
    spark: SparkSession, pairs: str, model: str, output: str, min_sim: float = 0.01
) -> DataFrame:
    """Score user-business pairs with a saved content model and write those that meet the ``min_sim`` threshold."""
    return write_json_lines(
        matching_pairs(
            read_pairs(spark, pairs), read_content_model(spark, model), min_sim
        ),
        output,
    )


def find_similar_profiles(
    spark: SparkSession,
    model: str,
    output: str,
    n_neighbours: int = 5,
    n_trees: int = 8,
    exact: bool = False,
) -> DataFrame:
    """Write the nearest neighbours of each business in a saved content model, by profile similarity.

    More trees improve recall. Exact search has full recall but compares all pairs.
    """
    descent_config = None if exact else DescentConfig(n_trees)
    return write_table(
        similar_profiles(
            read_content_model(spark, model), n_neighbours, descent_config
        ),
        output,
    )


def recommend_from_profiles(
    spark: SparkSession,
    model: str,
    reviews: str,
    output: str,
    n_businesses: int = 5,
    n_trees: int = 8,
    exact: bool = False,
) -> DataFrame:
    """Write the top business recommendations for each user in a saved content model, excluding those they reviewed.

    More trees improve recall. Exact search has full recall but compares all pairs.
    """
    content_model = read_content_model(spark, model)
    descent_config = None if exact else DescentConfig(n_trees)
    return write_table(
        recommend_by_content(
            content_model, read_reviews(spark, reviews), n_businesses, descent_config
        ),
        output,
    )


def measure_profile_recall(
    spark: SparkSession,
    model: str,
    lists: str,
    output: str,
    reviews: str | None = None,
    n_matches: int = 5,
    one_in: int = 100,
) -> DataFrame:
    """Write the recall of saved top-k lists against an exact search, sampling one in ``one_in`` profiles.

    ``lists`` holds similar profiles, or user recommendations if ``reviews`` is given. Use this to tune ``n_trees``.
    """
    reviews_df = read_reviews(spark, reviews) if reviews else None
    recall = search_recall(
        read_content_model(spark, model),
        spark.read.parquet(lists),
        n_matches,
        reviews_df,
        one_in,
    )
    return write_json_lines(recall, output)
