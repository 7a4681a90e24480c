"""Predict star ratings from review text with bag-of-words ridge regression."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, explode_outer, expr, lit

from starsift.functions.scores import clamp_stars
from starsift.functions.text import profile_tokens
from starsift.operators.learning.factors import NEUTRAL_STARS
from starsift.operators.skew import skew_join
from starsift.workspace import get_cached_row_count, materialize

# Maximum number of stopwords for a broadcast join.
BROADCAST_STOPWORDS = 100_000


def _prepare_documents(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return deduplicated ``(review_id, stars, terms)`` for reviews with non-null text, excluding stopwords."""
    texts = (
        reviews.where("text IS NOT NULL")
        .select("review_id", "stars", "text")
        .distinct()
    )
    stop_terms = stopwords.select(
        explode(profile_tokens("word")).alias("term"), lit(True).alias("ignored")
    )
    terms = texts.select(
        "review_id", "stars", explode_outer(profile_tokens("text")).alias("term")
    )
    stop_terms = materialize(stop_terms.distinct())
    if get_cached_row_count(stop_terms) <= BROADCAST_STOPWORDS:
        flagged = terms.join(broadcast(stop_terms), "term", "left")
    else:
        flagged = skew_join(terms, stop_terms, "term", "left")
    return flagged.groupBy("review_id", "stars").agg(
        expr("collect_set(IF(ignored, NULL, term)) AS terms")
    )


def fit_text_model(
    reviews: DataFrame,
    stopwords: DataFrame,
    n_features: int = 2**18,
    l2_penalty: float = 2.0,
    iterations: int = 40,
) -> PipelineModel:
    """Fit a ridge regression on terms hashed into ``n_features`` features, with no minimum term frequency.

    ``l2_penalty`` is relative to the total error, not the mean. With no training data, the model predicts
    ``NEUTRAL_STARS``.
    """
    documents = materialize(
        _prepare_documents(reviews.where("stars IS NOT NULL"), stopwords)
    )
    if not get_cached_row_count(documents):
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {NEUTRAL_STARS}D AS prediction FROM __THIS__"
                )
            ]
        )
    hashing_tf = HashingTF(inputCol="terms", outputCol="counts", numFeatures=n_features)
    regression = LinearRegression(
        labelCol="stars", standardization=False, solver="l-bfgs", maxIter=iterations
    )
    regression.setRegParam(l2_penalty / get_cached_row_count(documents))
    return Pipeline(
        stages=[
            hashing_tf,
            Normalizer(inputCol="counts", outputCol="features"),
            regression,
        ]
    ).fit(documents)


def predict_from_text(
    model: PipelineModel, reviews: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Return ``(review_id, stars, predicted)``, where the prediction uses only the text and is clamped to 1-5."""
    scored = model.transform(_prepare_documents(reviews, stopwords))
    return scored.select(
        "review_id", "stars", clamp_stars(col("prediction")).alias("predicted")
    )
