"""Training, incremental refresh and prediction for item-based and user-based collaborative filtering."""

from __future__ import annotations

from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from starsift.operators.bloom import apply_bloom_filter, without
from starsift.operators.feeds import (
    get_latest_records,
    parse_review_lines,
    parse_user_averages,
)
from starsift.operators.recommend.correlation import (
    fit_item_model,
    fit_user_model,
    fit_user_model_lsh,
    diff_item_model,
)
from starsift.operators.recommend.prediction import (
    predict_item_based,
    predict_user_based,
)
from starsift.operators.recommend.ratings import (
    PAIR_COLUMNS,
    RATING_COLUMNS,
    distinct_pairs,
    rating_matrix,
)
from starsift.sources.models import read_similarities, write_similarities
from starsift.sources.readers import (
    read_numbered_lines,
    read_pairs,
    read_review_columns,
)
from starsift.sources.versions import KeyedTable
from starsift.sources.writers import write_json_lines
from starsift.workspace import mark_materialized, materialize

ModelKind = Literal["item_based", "user_based"]

# A refresh reports a similarity as changed only if the absolute difference exceeds this threshold.
_MIN_REPORTED_CHANGE = 1e-9


def _validate_model_kind(kind: str) -> None:
    if kind not in get_args(ModelKind):
        raise ValueError(f"unknown model kind: {kind!r}")


def train_neighbourhood_model(
    spark: SparkSession,
    reviews: str,
    model: str,
    kind: ModelKind,
    lsh_bands: int | None = None,
    lsh_rows: int = 1,
) -> DataFrame:
    """Train and save a model of the business or user pairs with positively correlated ratings.

    The model is exact by default. If ``lsh_bands`` is set, candidate user pairs come from MinHash LSH with
    ``lsh_rows`` rows per band.
    """
    _validate_model_kind(kind)
    ratings = rating_matrix(read_review_columns(spark, reviews, *RATING_COLUMNS))
    if kind == "item_based":
        pairs = fit_item_model(ratings)
    elif lsh_bands is None:
        pairs = fit_user_model(ratings)
    else:
        pairs = fit_user_model_lsh(ratings, bands=lsh_bands, rows=lsh_rows)
    return write_similarities(pairs, model, kind)


def predict_stars(
    spark: SparkSession,
    reviews: str,
    pairs: str,
    model: str,
    output: str,
    kind: ModelKind,
    averages: str | None = None,
    n_neighbours: int = 10,
) -> DataFrame:
    """Predict star ratings for user-business pairs using a saved model.

    User-based prediction reads mean user ratings from ``averages`` if given, otherwise computes them from the reviews.
    """
    _validate_model_kind(kind)
    requests = distinct_pairs(read_pairs(spark, pairs))
    history = read_review_columns(spark, reviews, *PAIR_COLUMNS, "stars")
    similarities = read_similarities(spark, model, kind)
    if kind == "item_based":
        predictions = predict_item_based(requests, history, similarities, n_neighbours)
    else:
        user_means = (
            parse_user_averages(read_numbered_lines(spark, averages))
            if averages
            else None
        )
        predictions = predict_user_based(
            requests, history, similarities, user_means, n_neighbours
        )
    return write_json_lines(predictions.select(*PAIR_COLUMNS, "stars"), output)


def item_model_tables(spark: SparkSession, store: str) -> tuple[KeyedTable, KeyedTable]:
    """Return the ratings table and the item-based model table under ``store``."""
    return (
        KeyedTable(
            spark,
            f"{store}/ratings",
            "user_id string, business_id string, stars double",
            PAIR_COLUMNS,
        ),
        KeyedTable(
            spark,
            f"{store}/model",
            "id1 string, id2 string, sim double",
            ["id1", "id2"],
        ),
    )


def store_item_model(spark: SparkSession, reviews: str, store: str) -> DataFrame:
    """Initialize the ratings and item-based model tables for incremental refresh, leaving existing tables unchanged."""
    ratings_table, model_table = item_model_tables(spark, store)
    if ratings_table.next_version() == 0:
        ratings_table.merge(
            rating_matrix(read_review_columns(spark, reviews, *RATING_COLUMNS))
        )
    if model_table.next_version() == 0:
        model_table.merge(fit_item_model(mark_materialized(ratings_table.read())))
    return model_table.read()


def refresh_item_model(
    spark: SparkSession, feed: str, store: str, export: str | None = None
) -> DataFrame:
    """Incrementally update the stored ratings and item-based model from a review feed, and return the changed pairs.

    Only pairs involving a business with new or changed ratings are recomputed. The model is written before the
    ratings, so a retry after a failure between the two writes detects the same rating changes. If ``export`` is
    set, the updated model is also written there in the format used for prediction.
    """
    ratings_table, model_table = item_model_tables(spark, store)
    if model_table.next_version() == 0:
        raise FileNotFoundError(f"no item-based model is stored at {store}")
    existing = ratings_table.read()
    incoming = materialize(
        get_latest_records(
            parse_review_lines(read_numbered_lines(spark, feed)),
            PAIR_COLUMNS,
            existing.columns,
        )
    )
    updates = materialize(
        incoming.join(
            apply_bloom_filter(existing, incoming, *PAIR_COLUMNS),
            existing.columns,
            "left_anti",
        )
    )
    merged_ratings = without(existing, updates, *PAIR_COLUMNS).unionByName(updates)
    changes = materialize(diff_item_model(model_table.read(), merged_ratings, updates))
    model_table.merge(
        changes.withColumnRenamed("new_sim", "sim"), delete_where="sim IS NULL"
    )
    ratings_table.merge(updates)
    if export:
        write_similarities(model_table.read(), export, "item_based")

    change_type = (
        when(isnull("old_sim"), "added")
        .when(isnull("new_sim"), "removed")
        .otherwise("changed")
    )
    reported_changes = changes.where(
        f"(abs(new_sim - old_sim) <= {_MIN_REPORTED_CHANGE}) IS NOT TRUE"
    ).withColumn("change", change_type)
    return reported_changes.selectExpr(
        "id1 AS b1", "id2 AS b2", "change", "old_sim", "new_sim"
    )
