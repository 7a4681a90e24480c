"""Test neighbourhood-based collaborative filtering: training, prediction and incremental refresh."""

import pytest

from starsift.jobs.collaborative import (
    item_model_tables,
    refresh_item_model,
    store_item_model,
)
from starsift.operators.recommend.correlation import fit_item_model
from starsift.operators.recommend.prediction import (
    predict_item_based,
    predict_user_based,
)
from starsift.plans import collaborative, collaborative_sql
from starsift.sources import schemas
from starsift.sources.models import read_similarities
from tests.support.faults import stopped_before
from tests.support.results import assert_same_rows, collect_rows, run_sql

RATINGS_SCHEMA = f"{schemas.PAIRS}, stars double"
MODEL_SCHEMA = "id1 string, id2 string, sim double"


def test_item_model_and_prediction(spark):
    stars = {
        "i1": [1, 2, 3],
        "i2": [2, 3, 5, 4],
        "i3": [1, 3, 2, 2],
        "constant": [4, 4, 4],
        "opposite": [3, 2, 1],
    }
    rows = [
        (f"u{user}", item, float(value))
        for item in stars
        for user, value in enumerate(stars[item], 1)
    ]
    ratings_df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    model_df = fit_item_model(ratings_df)
    top_similarity = 9 / 84**0.5
    assert_same_rows(
        model_df,
        [("i1", "i2", top_similarity), ("i1", "i3", 0.5), ("i2", "i3", 0.1**0.5)],
    )
    requests_df = spark.createDataFrame(
        [("u4", "i1"), ("u4", "constant"), ("new", "i1")], schemas.PAIRS
    )
    expected = (4 * top_similarity + 2 * 0.5) / (top_similarity + 0.5)
    assert_same_rows(
        predict_item_based(requests_df, ratings_df, model_df),
        [("u4", "i1", expected, 2)],
    )


def test_user_based_prediction_is_unclamped_and_omitted_when_deviations_cancel(spark):
    ratings = [
        ("u1", "own", 1.0),
        ("u2", "a", 5.0),
        ("u3", "a", 1.0),
        ("u2", "b", 3.5),
        ("u3", "b", 1.0),
    ]
    predictions_df = predict_user_based(
        spark.createDataFrame([("u1", "a"), ("u1", "b")], schemas.PAIRS),
        spark.createDataFrame(ratings, RATINGS_SCHEMA),
        spark.createDataFrame([("u1", "u2", 1.0), ("u1", "u3", 0.5)], MODEL_SCHEMA),
        spark.createDataFrame(
            [("u1", 4.5), ("u2", 3.0), ("u3", 2.0)], ["user_id", "avg_stars"]
        ),
    )
    assert_same_rows(predictions_df, [("u1", "a", 5.5)])


def test_lsh_user_model_is_high_recall_subset_of_exact_model(spark, sample_dir):
    exact = {
        (u1, u2): sim
        for u1, u2, sim in run_sql(sample_dir, collaborative_sql.USER_CF_TRAIN_EXACT)[1]
    }
    actual = collect_rows(collaborative.user_cf_train(spark, sample_dir))
    assert_same_rows(actual, {(u1, u2, exact[u1, u2]) for u1, u2, _ in actual})
    assert len(actual) >= 0.95 * len(exact)


def test_interrupted_refresh_matches_full_retraining_after_retry(
    spark, odd_dir, tmp_path
):
    store_dir = str(tmp_path / "store")
    feed_path = f"{odd_dir}/review_feed.parquet"
    export_dir = str(tmp_path / "export")
    with pytest.raises(FileNotFoundError):
        refresh_item_model(spark, feed_path, store_dir)
    initial_rows = collect_rows(
        store_item_model(spark, f"{odd_dir}/reviews.parquet", store_dir)
    )
    with stopped_before("ratings/changes", version=1):
        refresh_item_model(spark, feed_path, store_dir)
    refresh_item_model(spark, feed_path, store_dir, export_dir)

    ratings_table, model_table = item_model_tables(spark, store_dir)
    retrained_rows = collect_rows(fit_item_model(ratings_table.read()))
    assert sorted(retrained_rows) != sorted(initial_rows)
    assert_same_rows(model_table.read(), retrained_rows)
    assert_same_rows(read_similarities(spark, export_dir, "item_based"), retrained_rows)
    assert refresh_item_model(spark, feed_path, store_dir).isEmpty()
