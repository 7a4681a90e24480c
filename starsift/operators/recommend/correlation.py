"""Neighbourhood models: ``(id1, id2, sim)`` tables of Pearson correlations between businesses or between users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from starsift.functions.scores import pearson
from starsift.operators.sets.minhash import lsh_pairs
from starsift.operators.sets.overlap import (
    OverlapThreshold,
    changed_pairs,
    overlapping_pairs,
)
from starsift.operators.skew import skew_join
from starsift.workspace import materialize, ensure_materialized, project

# Minimum overlap between two businesses, or two users, for their correlation to be considered reliable.
ITEM_THRESHOLD = OverlapThreshold(min_common=3)
USER_THRESHOLD = OverlapThreshold(min_common=3, min_jaccard=0.01)

_BUSINESS_SET_EXPRS = ("business_id AS id", "user_id AS member", "stars AS value")
_USER_SET_EXPRS = ("user_id AS id", "business_id AS member", "stars AS value")
_PEARSON_SUM_EXPRS = {
    "x": "value1",
    "y": "value2",
    "xx": "value1 * value1",
    "yy": "value2 * value2",
    "xy": "value1 * value2",
}


def _pearson_from_sums() -> Column:
    return pearson(col("n_common"), *map(col, _PEARSON_SUM_EXPRS))


def _by_business(ratings: DataFrame) -> DataFrame:
    return project(ensure_materialized(ratings), *_BUSINESS_SET_EXPRS)


def _by_user(ratings: DataFrame) -> DataFrame:
    return project(ensure_materialized(ratings), *_USER_SET_EXPRS)


def _keep_positive_correlations(pairs: DataFrame) -> DataFrame:
    """Compute each pair's correlation from its aggregated sums and return the positive ones as ``(id1, id2, sim)``."""
    ordered_ids = least("id1", "id2").alias("id1"), greatest("id1", "id2").alias("id2")
    return pairs.select(*ordered_ids, _pearson_from_sums().alias("sim")).where(
        "sim > 0"
    )


def business_correlations(
    ratings: DataFrame, threshold: OverlapThreshold = ITEM_THRESHOLD
) -> DataFrame:
    """Return ``(b1, b2, n_common, mean1, mean2, pearson)``, computed over the users who rated both businesses."""
    pairs = overlapping_pairs(
        _by_business(ratings), threshold, _PEARSON_SUM_EXPRS
    ).withColumn("pearson", _pearson_from_sums())
    mean_exprs = "x / n_common AS mean1", "y / n_common AS mean2"
    return pairs.selectExpr(
        "id1 AS b1", "id2 AS b2", "n_common", *mean_exprs, "pearson"
    )


def fit_item_model(
    ratings: DataFrame, threshold: OverlapThreshold = ITEM_THRESHOLD
) -> DataFrame:
    """Return the business pairs whose ratings are positively correlated across the users who rated both."""
    return _keep_positive_correlations(
        overlapping_pairs(_by_business(ratings), threshold, _PEARSON_SUM_EXPRS)
    )


def fit_user_model(
    ratings: DataFrame, threshold: OverlapThreshold = USER_THRESHOLD
) -> DataFrame:
    """Return the user pairs whose ratings are positively correlated across the businesses both rated."""
    return _keep_positive_correlations(
        overlapping_pairs(_by_user(ratings), threshold, _PEARSON_SUM_EXPRS)
    )


def fit_user_model_lsh(
    ratings: DataFrame,
    threshold: OverlapThreshold = USER_THRESHOLD,
    bands: int = 50,
    rows: int = 1,
) -> DataFrame:
    """Approximate ``fit_user_model`` using MinHash LSH candidate pairs. Pairs with low overlap may be missed."""
    user_sets = _by_user(ratings)
    smaller_first_exprs = (
        "IF(n1 <= n2, id1, id2) AS id",
        "IF(n1 <= n2, id2, id1) AS id2",
    )
    pairs = lsh_pairs(user_sets, threshold, bands, rows).selectExpr(
        *smaller_first_exprs
    )
    smaller_sets = skew_join(user_sets, materialize(pairs), "id").withColumnsRenamed(
        {"id": "id1", "value": "value1"}
    )
    co_ratings = smaller_sets.join(
        user_sets.toDF("id2", "member", "value2"), ["id2", "member"]
    )
    sums = (
        F.expr(f"sum({expr}) AS {name}") for name, expr in _PEARSON_SUM_EXPRS.items()
    )
    return _keep_positive_correlations(
        co_ratings.groupBy("id1", "id2").agg(count("*").alias("n_common"), *sums)
    )


def diff_item_model(
    model: DataFrame,
    ratings: DataFrame,
    changed_businesses: DataFrame,
    min_common: int = ITEM_THRESHOLD.min_common,
) -> DataFrame:
    """Return ``(id1, id2, old_sim, new_sim)`` where ``model`` differs from a model fitted to ``ratings``.

    ``changed_businesses`` holds the ``business_id`` of every rating that changed since ``model`` was fitted. Only
    pairs involving those businesses are recomputed. A null similarity means the pair is absent from that model.
    """
    changed_ids = materialize(
        changed_businesses.selectExpr("business_id AS id").distinct()
    )
    new_pairs = _keep_positive_correlations(
        changed_pairs(
            ratings.selectExpr(*_BUSINESS_SET_EXPRS),
            changed_ids,
            min_common,
            _PEARSON_SUM_EXPRS,
        )
    )
    pairs_by_id = model.selectExpr(
        "explode(array(id1, id2)) AS id", "id1", "id2", "sim AS old_sim"
    )
    old_pairs = skew_join(pairs_by_id, changed_ids, "id").drop("id").distinct()
    return old_pairs.join(
        new_pairs.withColumnRenamed("sim", "new_sim"), ["id1", "id2"], "full"
    ).where("NOT old_sim <=> new_sim")
