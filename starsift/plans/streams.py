"""Plans that run each streaming query over a full table and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.collaborative import train_neighbourhood_model
from starsift.plans.graphs import MIN_COMMON
from starsift.plans.reviews import BUSY_REVIEW_THRESHOLD
from starsift.sources.dataset import Dataset
from starsift.streaming import feeds, reviews, scoring, visits


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct version of every valid review in the feed."""
    dataset = Dataset(spark, data_dir)
    return feeds.follow_review_feed(
        spark, dataset.path("review_feed"), dataset.output("ingest")
    )


def stream_feed_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of total lines, invalid lines and late-arriving reviews per arrival date."""
    dataset = Dataset(spark, data_dir)
    return feeds.follow_feed_quality(
        spark, dataset.path("review_feed"), dataset.output("quality")
    )


def stream_monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct review count and average rating per month."""
    dataset = Dataset(spark, data_dir)
    return reviews.follow_monthly_reviews(
        spark, dataset.path("reviews"), dataset.output("months")
    )


def stream_busy_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return businesses with more than 50 reviews."""
    dataset = Dataset(spark, data_dir)
    return reviews.follow_busy_businesses(
        spark, dataset.path("reviews"), dataset.output("busy"), BUSY_REVIEW_THRESHOLD
    )


def stream_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and average rating per category."""
    dataset = Dataset(spark, data_dir)
    return reviews.follow_category_ratings(
        spark,
        dataset.path("reviews"),
        dataset.path("businesses"),
        dataset.output("tags"),
    )


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words."""
    dataset = Dataset(spark, data_dir)
    return reviews.follow_top_words(
        spark,
        dataset.path("reviews"),
        dataset.path("stopwords"),
        dataset.output("words"),
    )


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each user-business pair."""
    dataset = Dataset(spark, data_dir)
    return reviews.follow_latest_ratings(
        spark, dataset.path("reviews"), dataset.output("ratings")
    )


def stream_item_cf_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an item-based collaborative filtering model and score the test pairs as a stream of requests."""
    dataset = Dataset(spark, data_dir)
    model_path = dataset.output("model")
    train_neighbourhood_model(spark, dataset.path("reviews"), model_path, "item_based")
    return scoring.follow_requests(
        spark,
        dataset.path("test_pairs"),
        dataset.path("reviews"),
        model_path,
        dataset.output("answers"),
    )


def stream_covisit_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct edges of the user co-visit graph."""
    dataset = Dataset(spark, data_dir)
    return visits.follow_user_graph(
        spark, MIN_COMMON, dataset.path("visits"), dataset.output("graph")
    )


def stream_candidate_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the support count of each candidate itemset of businesses."""
    dataset = Dataset(spark, data_dir)
    return visits.follow_set_support(
        spark,
        dataset.path("visits"),
        dataset.path("candidate_sets"),
        dataset.output("support"),
    )
