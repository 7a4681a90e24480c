"""Plans for review reports and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import reports
from starsift.operators import layout, reviews, words
from starsift.sources.dataset import Dataset

# A business counts as busy when its review count exceeds this threshold.
BUSY_REVIEW_THRESHOLD = 50
# Number of partitions used for custom partitioning.
N_PARTITIONS = 20


def review_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with totals, the 2021 review count, and the top ten users and words by frequency."""
    dataset = Dataset(spark, data_dir)
    return reports.report_summary(
        spark,
        dataset.path("reviews"),
        dataset.output("summary"),
        dataset.path("stopwords"),
        year=2021,
        n_users=10,
        n_words=10,
    )


def top_categories_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 categories by average rating."""
    dataset = Dataset(spark, data_dir)
    return reports.report_top_categories(
        spark,
        dataset.path("reviews"),
        dataset.path("businesses"),
        dataset.output("categories"),
        n_categories=20,
    )


def busy_businesses_default_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return businesses with more than 50 reviews; the written report also includes input partition sizes."""
    dataset = Dataset(spark, data_dir)
    return reports.report_busy_businesses(
        spark,
        dataset.path("reviews"),
        dataset.output("busy"),
        more_than=BUSY_REVIEW_THRESHOLD,
    )


def busy_businesses_custom_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return businesses with more than 50 reviews, with their partition ids when partitioned by business key."""
    dataset = Dataset(spark, data_dir)
    return reports.report_busy_businesses(
        spark,
        dataset.path("reviews"),
        dataset.output("busy"),
        "customized",
        N_PARTITIONS,
        BUSY_REVIEW_THRESHOLD,
    )


def partition_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile partition skew when reviews are split into 20 partitions by business key."""
    return layout.profile_partitions(Dataset(spark, data_dir).reviews, N_PARTITIONS)


def yearly_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review, user and business counts and the average rating per year."""
    return reviews.yearly_stats(Dataset(spark, data_dir).reviews)


def top_reviewers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by review count in each state."""
    dataset = Dataset(spark, data_dir)
    return reviews.top_users_by_state(dataset.reviews, dataset.businesses, k=10)


def category_ratings_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review and business counts and the average rating per state and category."""
    dataset = Dataset(spark, data_dir)
    return reviews.category_ratings(dataset.reviews, dataset.businesses, "state")


def approx_category_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct user count per category."""
    dataset = Dataset(spark, data_dir)
    return reviews.estimate_category_users(dataset.reviews, dataset.businesses)


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review with both the simple and profile tokenizers."""
    return words.tokenize_reviews(Dataset(spark, data_dir).reviews)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's total count and the number of reviews containing it."""
    dataset = Dataset(spark, data_dir)
    return words.count_words(dataset.reviews, dataset.stopwords)


def category_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per category."""
    dataset = Dataset(spark, data_dir)
    return words.top_words_by_category(
        dataset.reviews, dataset.businesses, dataset.stopwords, k=10
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that account for at least 0.1% of all word occurrences, with approximate counts."""
    dataset = Dataset(spark, data_dir)
    return words.dominant_words(dataset.reviews, dataset.stopwords, share=0.001)
