"""Item-based and user-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.collaborative import (
    predict_stars,
    refresh_item_model,
    store_item_model,
    train_neighbourhood_model,
)
from starsift.operators.recommend import correlation, evaluation, prediction, top_lists
from starsift.operators.recommend.ratings import distinct_pairs, rating_matrix
from starsift.plans import HOLDOUT_YEAR
from starsift.plans.loading import user_averages_load
from starsift.sources.dataset import Dataset
from starsift.workspace import materialize


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(rating_matrix(Dataset(spark, data_dir).reviews))


def business_pearson_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed Pearson correlation of each business pair with at least three common raters."""
    return correlation.business_correlations(_load_ratings(spark, data_dir))


def item_cf_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the item-based model."""
    dataset = Dataset(spark, data_dir)
    return train_neighbourhood_model(
        spark, dataset.path("reviews"), dataset.output("model"), "item_based"
    )


def user_cf_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the user-based model with the job's defaults, which keep every qualifying pair."""
    dataset = Dataset(spark, data_dir)
    return train_neighbourhood_model(
        spark, dataset.path("reviews"), dataset.output("model"), "user_based"
    )


def user_cf_train_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the exact user-based model, which includes every qualifying pair."""
    dataset = Dataset(spark, data_dir)
    return train_neighbourhood_model(
        spark, dataset.path("reviews"), dataset.output("model"), "user_based"
    )


def item_cf_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the review feed to the stored item-based model and return the added, removed and changed pairs."""
    dataset = Dataset(spark, data_dir)
    store_path = dataset.output("store")
    store_item_model(spark, dataset.path("reviews"), store_path)
    return refresh_item_model(spark, dataset.path("review_feed"), store_path)


def item_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for the test pairs using the saved item-based model."""
    dataset = Dataset(spark, data_dir)
    reviews_path = dataset.path("reviews")
    model_path = dataset.output("model")
    train_neighbourhood_model(spark, reviews_path, model_path, "item_based")
    return predict_stars(
        spark,
        reviews_path,
        dataset.path("test_pairs"),
        model_path,
        dataset.output("stars"),
        "item_based",
    )


def user_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for the test pairs using the saved user-based model and the user averages file."""
    dataset = Dataset(spark, data_dir)
    reviews_path = dataset.path("reviews")
    model_path = dataset.output("model")
    averages_path = dataset.path("user_averages")
    train_neighbourhood_model(spark, reviews_path, model_path, "user_based")
    return predict_stars(
        spark,
        reviews_path,
        dataset.path("test_pairs"),
        model_path,
        dataset.output("stars"),
        "user_based",
        averages_path,
    )


def item_cf_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbour ratings used for each item-based prediction."""
    dataset = Dataset(spark, data_dir)
    model = correlation.fit_item_model(_load_ratings(spark, data_dir))
    return prediction.item_neighbours(
        distinct_pairs(dataset.test_pairs), dataset.reviews, model
    )


def hybrid_rating_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every test pair, falling back to mean ratings when neither model has a prediction."""
    dataset = Dataset(spark, data_dir)
    ratings = _load_ratings(spark, data_dir)
    return prediction.predict_with_fallbacks(
        distinct_pairs(dataset.test_pairs),
        dataset.reviews,
        correlation.fit_item_model(ratings),
        correlation.fit_user_model(ratings),
        user_averages_load(spark, data_dir),
    )


def item_cf_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five unrated businesses per user using the item-based model."""
    ratings = _load_ratings(spark, data_dir)
    return top_lists.recommend_item_based(ratings, correlation.fit_item_model(ratings))


def user_cf_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five unrated businesses per user based on similar users' ratings."""
    ratings = _load_ratings(spark, data_dir)
    return top_lists.recommend_user_based(ratings, correlation.fit_user_model(ratings))


def cf_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the coverage and error of item-based and user-based predictions on the holdout year."""
    return evaluation.evaluate_neighbourhood_models(
        Dataset(spark, data_dir).reviews, HOLDOUT_YEAR
    )


def top_list_holdout_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count top-five recommendation hits on the holdout year for both models and a popularity baseline."""
    return evaluation.evaluate_top_k_hits(
        Dataset(spark, data_dir).reviews, HOLDOUT_YEAR, k=5
    )
