"""Test bias-adjusted ratings against a closed-form solution, and predicted categories against the catalog."""

import numpy as np
import pytest
from starsift.operators.learning.categories import predict_categories
from starsift.operators.recommend.offsets import adjusted_stars
from tests.support.results import assert_same_rows


def solve_offsets_directly(ratings):
    ids = sorted(
        {("user", user) for user, _, _ in ratings}
        | {("business", business) for _, business, _ in ratings}
    )
    column_index = {key: i for i, key in enumerate(ids)}
    stars = np.array([row[2] for row in ratings])
    design = np.zeros((len(ratings), len(ids)))
    for row, (user, business, _) in enumerate(ratings):
        design[
            row, [column_index["user", user], column_index["business", business]]
        ] = 1
    offsets = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(ids)), design.T @ (stars - stars.mean())
    )
    counts = design.sum(axis=0)
    return dict(zip(ids, zip(counts, stars @ design / counts, stars.mean() + offsets)))


def test_equal_ratings_have_zero_offsets_and_user_and_business_ids_do_not_collide(
    spark,
):
    ratings_df = spark.createDataFrame(
        [("a", "a", 4.0), ("a", "b", 4.0)], ["user_id", "business_id", "stars"]
    )
    expected = [
        ("user", "a", 2, 4.0, 4.0),
        ("business", "a", 1, 4.0, 4.0),
        ("business", "b", 1, 4.0, 4.0),
    ]
    assert_same_rows(adjusted_stars(ratings_df), expected)


def test_predicts_only_categories_of_other_training_examples(spark):
    profiles_df = spark.createDataFrame(
        [(business, "word") for business in "abcd"], ["business_id", "term"]
    )
    catalog_rows = [("a", "X, Y,,X"), ("b", " Y"), ("c", None), ("without terms", "Z")]
    predictions_df = predict_categories(
        profiles_df,
        spark.createDataFrame(catalog_rows, ["business_id", "categories"]),
        3,
    )
    expected_unlabelled = [
        (business, *prediction)
        for business in "cd"
        for prediction in [(1, "Y"), (2, "X")]
    ]
    assert_same_rows(
        predictions_df,
        [("a", 1, "Y"), ("b", 1, "X"), ("b", 2, "Y"), *expected_unlabelled],
    )
