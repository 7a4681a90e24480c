"""Plans for raw feed ingestion, upserts and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from starsift.jobs import exports, ingest
from starsift.operators.feeds import parse_user_averages
from starsift.operators.recommend import ratings
from starsift.sources.dataset import Dataset
from starsift.sources.readers import read_numbered_lines


def review_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review feed and return each line's validation status, with parsed fields for valid lines."""
    dataset = Dataset(spark, data_dir)
    return ingest.ingest_reviews(
        spark,
        dataset.path("review_feed"),
        dataset.output("reviews"),
        dataset.output("quarantine"),
    )


def basket_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV and return each line's validation status, with user and business ids for valid lines."""
    dataset = Dataset(spark, data_dir)
    return ingest.ingest_visits(
        spark,
        dataset.path("basket_lines"),
        dataset.output("visits"),
        dataset.output("quarantine"),
    )


def business_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the business feed into the catalogue and return the result with each record's origin."""
    dataset = Dataset(spark, data_dir)
    return ingest.upsert_businesses(
        spark,
        dataset.path("businesses"),
        dataset.path("business_feed"),
        dataset.output("catalog"),
        dataset.output("quarantine"),
    )


def review_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the review feed into the review table and return the result with each review's origin."""
    dataset = Dataset(spark, data_dir)
    return ingest.upsert_reviews(
        spark,
        dataset.path("reviews"),
        dataset.path("review_feed"),
        dataset.output("reviews"),
        dataset.output("quarantine"),
    )


def user_averages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sidecar file of average user ratings as one row per user."""
    return parse_user_averages(
        read_numbered_lines(spark, Dataset(spark, data_dir).path("user_averages"))
    )


def user_averages_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's average rating to a sidecar file and return the averages."""
    dataset = Dataset(spark, data_dir)
    return exports.export_user_averages(
        spark, dataset.path("reviews"), dataset.output("averages")
    )


def state_visits_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the user-business pairs of NV reviews to CSV and return the rows read back from it."""
    dataset = Dataset(spark, data_dir)
    return exports.export_state_visits(
        spark,
        dataset.path("reviews"),
        dataset.path("businesses"),
        dataset.output("visits"),
        state="NV",
    )


def all_states_visits_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export visits to one directory per state and return the export manifest."""
    dataset = Dataset(spark, data_dir)
    return exports.export_all_states(
        spark,
        dataset.path("reviews"),
        dataset.path("businesses"),
        dataset.output("states"),
    )


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review and the distinct review count for each user-business pair."""
    return ratings.latest_ratings(
        Dataset(spark, data_dir).reviews, count_distinct("review_id").alias("n_reviews")
    )


def indexed_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the latest ratings with zero-based user and business indices."""
    dataset = Dataset(spark, data_dir)
    return exports.export_rating_matrix(
        spark, dataset.path("reviews"), dataset.output("matrix")
    )
