"""Offline evaluation of the recommenders on a held-out year of reviews."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit, try_divide

from starsift.functions.scores import nanos
from starsift.operators.numbering import PairEncoding
from starsift.operators.recommend import top_lists
from starsift.operators.recommend.content import build_profiles, score_pairs
from starsift.operators.recommend.correlation import fit_item_model, fit_user_model
from starsift.operators.recommend.prediction import (
    predict_item_based,
    predict_user_based,
)
from starsift.operators.recommend.ratings import (
    PAIR_COLUMNS,
    distinct_pairs,
    rated,
    rating_matrix,
    split_by_year,
)
from starsift.workspace import materialize, project


def evaluate_neighbourhood_models(reviews: DataFrame, year: int) -> DataFrame:
    """Return ``(method, n_test, n_predicted, rmse, mae)`` for item-based and user-based prediction."""
    reviews = rated(reviews).select(*PAIR_COLUMNS, "review_id", "stars", "date")
    training, held_out = split_by_year(
        materialize(PairEncoding(reviews).encode(reviews)), year
    )
    train_ratings = materialize(rating_matrix(training))
    test_ratings = materialize(rating_matrix(held_out))
    requests = project(test_ratings, *PAIR_COLUMNS)

    def compute_metrics(method: str, predictions: DataFrame) -> DataFrame:
        return test_ratings.join(
            predictions.selectExpr(*PAIR_COLUMNS, "stars AS predicted"),
            PAIR_COLUMNS,
            "left",
        ).selectExpr(
            f"'{method}' AS method",
            "count(*) AS n_test",
            "count(predicted) AS n_predicted",
            "sqrt(avg(pow(predicted - stars, 2))) AS rmse",
            "avg(abs(predicted - stars)) AS mae",
        )

    item_metrics = compute_metrics(
        "item_based",
        predict_item_based(requests, training, fit_item_model(train_ratings)),
    )
    return item_metrics.union(
        compute_metrics(
            "user_based",
            predict_user_based(requests, training, fit_user_model(train_ratings)),
        )
    )


def evaluate_top_k_hits(reviews: DataFrame, year: int, k: int) -> DataFrame:
    """Return ``(method, n_users, n_recommended, n_hits)`` for top-``k`` recommendations from the training set.

    A hit is a recommended business that the user reviewed in the held-out year.
    """
    training, held_out = split_by_year(reviews, year)
    ratings = materialize(rating_matrix(training))
    encoding = PairEncoding(ratings)
    ratings = materialize(encoding.encode(ratings))
    test_pairs = materialize(
        encoding.encode(distinct_pairs(held_out)).dropna()
    ).withColumn("hit", lit(True))
    recommendations = {
        "popular": top_lists.recommend_popular(ratings, k),
        "item_based": top_lists.recommend_item_based(
            ratings, fit_item_model(ratings), k
        ),
        "user_based": top_lists.recommend_user_based(
            ratings, fit_user_model(ratings), k
        ),
    }
    count_exprs = (
        "count(DISTINCT user_id) AS n_users",
        "count(*) AS n_recommended",
        "count(hit) AS n_hits",
    )
    metrics = (
        df.join(test_pairs, PAIR_COLUMNS, "left").selectExpr(
            f"'{method}' AS method", *count_exprs
        )
        for method, df in recommendations.items()
    )
    return reduce(DataFrame.union, metrics)


def evaluate_content_recall(
    reviews: DataFrame, stopwords: DataFrame, year: int, cutoff_percents: Sequence[int]
) -> DataFrame:
    """Return ``(cutoff_percent, n_test, n_matched, recall)`` over the held-out pairs for each similarity cutoff."""
    training, held_out = split_by_year(reviews, year)
    scored = score_pairs(
        materialize(distinct_pairs(held_out)),
        build_profiles(training, stopwords).model(),
    )
    cutoff_structs = ", ".join(
        f"struct({percent} AS cutoff_percent, count(*) AS n_test, count_if(nanos >= {percent * 10**7}) AS n_matched)"
        for percent in cutoff_percents
    )
    counts = scored.select(nanos("sim").alias("nanos")).selectExpr(
        f"array({cutoff_structs}) AS cutoffs"
    )
    return counts.select(inline("cutoffs")).withColumn(
        "recall", try_divide("n_matched", "n_test")
    )
