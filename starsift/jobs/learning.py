"""Model training jobs on review data. Jobs with a holdout year save their model and predict with the saved copy."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from starsift.operators.learning.categories import predict_categories
from starsift.operators.learning.factors import FactorModel, fit_factors
from starsift.operators.learning.text_stars import fit_text_model, predict_from_text
from starsift.operators.recommend.content import business_profiles
from starsift.operators.recommend.offsets import adjusted_stars
from starsift.operators.recommend.ratings import (
    PAIR_COLUMNS,
    RATING_COLUMNS,
    distinct_pairs,
    latest_ratings,
    rating_matrix,
    split_by_year,
)
from starsift.operators.recommend.top_lists import (
    fit_covisit_model,
    recommend_by_covisits,
)
from starsift.sources.readers import (
    read_businesses,
    read_review_columns,
    read_reviews,
    read_stopwords,
)
from starsift.sources.writers import write_table
from starsift.workspace import materialize


def learn_factors(
    spark: SparkSession, reviews: str, model: str, output: str, holdout_year: int
) -> DataFrame:
    """Train a latent factor model on the latest ratings and predict ratings for the holdout year."""
    train_df, holdout_df = split_by_year(
        materialize(latest_ratings(read_reviews(spark, reviews))), holdout_year
    )
    fit_factors(train_df.select(*PAIR_COLUMNS, "stars")).save(model)
    return write_table(
        FactorModel.load(spark, model).predict(
            holdout_df.select(*PAIR_COLUMNS, "stars")
        ),
        output,
    )


def learn_text_stars(
    spark: SparkSession,
    reviews: str,
    stopwords: str,
    model: str,
    output: str,
    holdout_year: int,
) -> DataFrame:
    """Train a model that predicts star ratings from review text and apply it to the holdout year."""
    train_df, holdout_df = split_by_year(
        read_reviews(spark, reviews).where("stars IS NOT NULL"), holdout_year
    )
    stopword_list = read_stopwords(spark, stopwords)
    fit_text_model(train_df, stopword_list).save(model)
    return write_table(
        predict_from_text(PipelineModel.load(model), holdout_df, stopword_list), output
    )


def learn_covisits(
    spark: SparkSession,
    reviews: str,
    model: str,
    output: str,
    holdout_year: int,
    n_businesses: int = 10,
    n_partners: int = 20,
    min_common: int = 2,
) -> DataFrame:
    """Train a co-visit model on implicit feedback, ignoring ratings, and recommend new businesses to every active user.

    The model keeps each business's ``n_partners`` nearest neighbours with at least ``min_common`` users in common.
    """
    train_df, _ = split_by_year(read_reviews(spark, reviews), holdout_year)
    pairs = materialize(distinct_pairs(train_df))
    covisit_model = write_table(fit_covisit_model(pairs, n_partners, min_common), model)
    return write_table(
        recommend_by_covisits(pairs, covisit_model, n_businesses), output
    )


def learn_adjusted_stars(
    spark: SparkSession, reviews: str, output: str, shrinkage: float = 5.0
) -> DataFrame:
    """Estimate user and business rating biases and write bias-adjusted ratings for both.

    ``shrinkage`` regularizes each bias towards zero, equivalent to adding that many ratings at the global mean.
    """
    ratings = rating_matrix(read_review_columns(spark, reviews, *RATING_COLUMNS))
    return write_table(adjusted_stars(ratings, shrinkage), output)


def learn_categories(
    spark: SparkSession,
    reviews: str,
    businesses: str,
    stopwords: str,
    output: str,
    n_categories: int = 3,
) -> DataFrame:
    """Predict categories for every reviewed business from review text, holding out its own category labels."""
    review_texts = read_review_columns(spark, reviews, "business_id", "text")
    profiles = business_profiles(review_texts, read_stopwords(spark, stopwords))
    return write_table(
        predict_categories(profiles, read_businesses(spark, businesses), n_categories),
        output,
    )
