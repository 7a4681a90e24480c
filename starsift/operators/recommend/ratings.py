"""The rating matrix and other inputs shared by the recommenders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, expr

from starsift.functions.dates import is_in_year
from starsift.operators.bloom import split_possible_duplicates
from starsift.operators.skew import HotKeys, skew_join

PAIR_COLUMNS = ["user_id", "business_id"]
# Review columns required to derive the ratings.
RATING_COLUMNS = [*PAIR_COLUMNS, "stars", "date", "review_id"]


def rated(reviews: DataFrame) -> DataFrame:
    """Filter to reviews with non-null ``user_id``, ``business_id`` and ``stars``."""
    return reviews.where(
        "user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL"
    )


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, business_id)`` without a null."""
    return (
        df.where("user_id IS NOT NULL AND business_id IS NOT NULL")
        .select(*PAIR_COLUMNS)
        .distinct()
    )


def latest_ratings(reviews: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``(user_id, business_id, review_id, stars, date, *aggregates)`` from each pair's latest review.

    Dates compare as text, null lowest, and ties go to the greatest ``review_id``. Also works on a stream.
    """
    grouped = (
        rated(reviews)
        .groupBy(*PAIR_COLUMNS)
        .agg(expr("max(struct(date, review_id, stars)) AS latest"), *aggregates)
    )
    return grouped.select(
        *PAIR_COLUMNS,
        "latest.review_id",
        "latest.stars",
        "latest.date",
        *grouped.columns[3:],
    )


def rating_matrix(reviews: DataFrame) -> DataFrame:
    """Return ``(user_id, business_id, stars)`` with the latest stars of each pair.

    Most pairs have one review, which needs no shuffle. Telling them from the others takes three scans of ``reviews``.
    """
    possible_duplicates, unique_reviews = split_possible_duplicates(
        rated(reviews), *PAIR_COLUMNS
    )
    return unique_reviews.select(*PAIR_COLUMNS, "stars").union(
        latest_ratings(possible_duplicates).select(*PAIR_COLUMNS, "stars")
    )


def mean_stars(reviews: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``(*group_cols, n_reviews, avg_stars)`` over all rated reviews, without deduplication."""
    return (
        rated(reviews)
        .groupBy(*group_cols)
        .agg(count("*").alias("n_reviews"), avg("stars").alias("avg_stars"))
    )


def join_user_and_business_tables(
    pairs: DataFrame, users: DataFrame, businesses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``pairs`` to ``users`` on ``user_id`` and to ``businesses`` on ``business_id``, splitting hot keys."""
    return HotKeys(pairs, "user_id").join(
        skew_join(pairs, businesses, "business_id", how), users, "user_id", how
    )


def split_by_year(reviews: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Split reviews into ``(training, held_out)``, holding out ``year``. Rows with null dates go to training."""
    is_held_out = is_in_year("date", year)
    return reviews.where(~is_held_out), reviews.where(is_held_out)
