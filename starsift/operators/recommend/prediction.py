"""Rating prediction with neighbourhood models (Resnick et al., 1994; Sarwar et al., 2001).

``requests`` are distinct ``(user_id, business_id)`` pairs. A pair without neighbours gets no prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, expr, isnotnull, lit, when

from starsift.functions.scores import clamp_stars, nanos
from starsift.operators.bloom import apply_bloom_filter
from starsift.operators.numbering import IdEncoding, PairEncoding
from starsift.operators.ranking import top_k_per_group
from starsift.operators.recommend.ratings import (
    PAIR_COLUMNS,
    join_user_and_business_tables,
    mean_stars,
    rated,
)
from starsift.operators.sets.overlap import symmetrize_pairs
from starsift.operators.skew import HotKeys, two_sided_skew_join
from starsift.workspace import (
    get_cached_row_count,
    materialize,
    materialize_with_metrics,
    ensure_materialized,
    project,
)

# A user-based prediction is dropped if it, or its deviation from the user's mean, is this close to 0.
_EPSILON = 1e-12


def _find_neighbours(
    requests: DataFrame,
    reviews: DataFrame,
    model: DataFrame,
    history_key: str,
    model_key: str,
    k: int,
) -> DataFrame:
    """Return ``(user_id, business_id, rank, neighbour_id, neighbour_stars, sim)``.

    A request's neighbours are the ratings that have its ``fixed`` id and a model partner of its
    ``modelled`` id. Either list can be very long, so each request walks the shorter and looks up the other.
    """
    requests, model = ensure_materialized(requests), ensure_materialized(model)
    ratings = rated(reviews).selectExpr(
        history_key, f"{model_key} AS neighbour_id", "stars AS neighbour_stars"
    )
    history = ratings.distinct()
    similarities = symmetrize_pairs(model, model_key, "neighbour_id")

    def find_hot_request_keys(df: DataFrame, key: str) -> HotKeys:
        return HotKeys(df, key, at_most=get_cached_row_count(requests))

    history_sizes = history.groupBy(history_key).agg(count("*").alias("n_history"))
    history_sizes, max_history_size = materialize_with_metrics(
        history_sizes, "max(n_history)"
    )
    neighbour_counts = similarities.groupBy(model_key).agg(
        count("*").alias("n_partners")
    )
    requests_with_counts = find_hot_request_keys(requests, history_key).join(
        requests, history_sizes, history_key
    )
    requests_with_counts = materialize(
        find_hot_request_keys(requests, model_key).join(
            requests_with_counts, neighbour_counts, model_key
        )
    )

    def expand_requests(
        condition: str, right: DataFrame, key: str, right_hot_keys: HotKeys
    ) -> DataFrame:
        filtered_requests = requests_with_counts.where(condition).select(*PAIR_COLUMNS)
        return two_sided_skew_join(
            filtered_requests,
            right,
            key,
            find_hot_request_keys(filtered_requests, key),
            right_hot_keys,
        )

    hot_model_keys = HotKeys(
        similarities, model_key, at_most=get_cached_row_count(model)
    )
    hot_history_keys = HotKeys.from_counts(
        history_sizes, history_key, "n_history", at_most=max_history_size
    )
    via_history = expand_requests(
        "n_history <= n_partners", history, history_key, hot_history_keys
    )
    via_model = expand_requests(
        "n_history > n_partners", similarities, model_key, hot_model_keys
    )
    candidates = via_history.join(
        similarities, [model_key, "neighbour_id"]
    ).unionByName(via_model.join(history, [history_key, "neighbour_id"]))
    top_neighbours = top_k_per_group(
        candidates,
        PAIR_COLUMNS,
        [nanos("sim").desc(), "neighbour_id", "neighbour_stars"],
        k,
    )
    return top_neighbours.select(
        *PAIR_COLUMNS, "rank", "neighbour_id", "neighbour_stars", "sim"
    )


def item_neighbours(
    requests: DataFrame, reviews: DataFrame, model: DataFrame, k: int = 10
) -> DataFrame:
    """Return the user's ``k`` ratings of the businesses most similar to the requested one, including superseded ratings."""
    return _find_neighbours(requests, reviews, model, "user_id", "business_id", k)


def predict_item_based(
    requests: DataFrame, reviews: DataFrame, model: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``(user_id, business_id, stars, n_neighbours)``: the neighbours' mean stars, weighted by similarity."""
    by_request = item_neighbours(requests, reviews, model, k).groupBy(*PAIR_COLUMNS)
    stars = expr("try_divide(sum(neighbour_stars * sim), sum(abs(sim))) AS stars")
    return by_request.agg(stars, expr("int(count(*)) AS n_neighbours")).where(
        "stars IS NOT NULL"
    )


def predict_user_based(
    requests: DataFrame,
    reviews: DataFrame,
    model: DataFrame,
    averages: DataFrame | None = None,
    k: int = 10,
) -> DataFrame:
    """Return ``(user_id, business_id, stars)``: the user's mean plus the weighted deviation of ``k`` similar raters.

    A user's mean is taken from ``averages`` if it is there, else from ``reviews``. Stars are not clamped.
    """
    requests = ensure_materialized(requests)
    reviews = rated(reviews)
    model = ensure_materialized(model)
    if {dict(reviews.dtypes)["user_id"], dict(model.dtypes)["id1"]} != {"string"}:
        return _predict_from_deviations(requests, reviews, model, averages, k)
    user_encoding = IdEncoding.of(
        "id", project(model, "id1 AS id"), project(model, "id2 AS id")
    )
    requests = materialize(
        user_encoding.encode(
            requests.select(*PAIR_COLUMNS), "user_id", hot=HotKeys(requests, "user_id")
        ).dropna()
    )
    business_encoding = IdEncoding.of("business_id", requests)
    hot_users = HotKeys(requests, "user_id")
    requests = business_encoding.encode(requests, "business_id")
    model = user_encoding.encode(model, "id1", "id2")
    if averages is not None:
        averages = materialize(
            user_encoding.encode(averages, "user_id").where("user_id IS NOT NULL")
        )
    predictions = _predict_from_deviations(
        requests,
        _encode_reviews(reviews, user_encoding, business_encoding),
        model,
        averages,
        k,
    )
    return business_encoding.decode(
        user_encoding.decode(predictions, "user_id", hot=hot_users), "business_id"
    )


def _encode_reviews(
    reviews: DataFrame, user_encoding: IdEncoding, business_encoding: IdEncoding
) -> DataFrame:
    """Return all ``(user_id, business_id, stars)`` of the ``users`` by numbers; an unknown business gives null."""
    user_reviews = apply_bloom_filter(
        reviews.select(*PAIR_COLUMNS, "stars"),
        project(user_encoding.table, "id AS user_id"),
        "user_id",
    )
    user_reviews = user_encoding.encode(
        user_reviews, "user_id", hot=HotKeys(reviews, "user_id")
    ).where("user_id IS NOT NULL")
    return materialize(
        business_encoding.encode(
            user_reviews, "business_id", hot=HotKeys(reviews, "business_id")
        )
    )


def _predict_from_deviations(
    requests: DataFrame,
    reviews: DataFrame,
    model: DataFrame,
    averages: DataFrame | None,
    k: int,
) -> DataFrame:
    """Run user-based prediction on ids that are cheap to shuffle. Every row of ``reviews`` counts towards its user's mean."""
    user_means = reviews.groupBy("user_id").agg(avg("stars").alias("mean"))
    if averages is not None:
        user_means = user_means.join(averages, "user_id", "full").selectExpr(
            "user_id", "coalesce(avg_stars, mean) AS mean"
        )
    requests = ensure_materialized(requests)
    model = ensure_materialized(model)
    hot_model_keys = HotKeys(
        symmetrize_pairs(model, "user_id", "neighbour_id"),
        "user_id",
        at_most=get_cached_row_count(model),
    )
    neighbours = _find_neighbours(requests, reviews, model, "business_id", "user_id", k)
    deviations = (
        hot_model_keys.join(
            neighbours,
            user_means.toDF("neighbour_id", "neighbour_mean"),
            "neighbour_id",
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(
            expr("sum((neighbour_stars - neighbour_mean) * sim) AS deviation"),
            expr("sum(abs(sim)) AS weight"),
        )
        .where(F.abs("deviation") >= _EPSILON)
    )
    with_means = HotKeys(requests, "user_id").join(deviations, user_means, "user_id")
    predictions = with_means.selectExpr(
        *PAIR_COLUMNS, "mean + try_divide(deviation, weight) AS stars"
    )
    return predictions.where(F.abs("stars") >= _EPSILON)


def predict_with_fallbacks(
    requests: DataFrame,
    reviews: DataFrame,
    item_model: DataFrame,
    user_model: DataFrame,
    averages: DataFrame | None = None,
) -> DataFrame:
    """Return ``(user_id, business_id, stars, source)`` for every request, clamped to the rating scale.

    The source is the first with an answer: item_based, user_based, business_mean, user_mean, global_mean.
    """
    requests = ensure_materialized(requests)
    reviews = rated(reviews).select(*PAIR_COLUMNS, "stars")
    encoding = PairEncoding(requests, reviews)
    requests = materialize(encoding.encode(requests))
    reviews = materialize(encoding.encode(reviews))
    item_model = encoding.businesses.encode(item_model, "id1", "id2")
    user_model = encoding.users.encode(user_model, "id1", "id2")
    if averages is not None:
        averages = encoding.users.encode(averages, "user_id").where(
            "user_id IS NOT NULL"
        )
    item_based = predict_item_based(requests, reviews, item_model).selectExpr(
        *PAIR_COLUMNS, "stars AS item_based"
    )
    user_based = predict_user_based(requests, reviews, user_model, averages).toDF(
        *PAIR_COLUMNS, "user_based"
    )
    user_means = mean_stars(reviews, "user_id").selectExpr(
        "user_id", "avg_stars AS user_mean"
    )
    business_means = mean_stars(reviews, "business_id").selectExpr(
        "business_id", "avg_stars AS business_mean"
    )
    predictions = (
        join_user_and_business_tables(requests, user_means, business_means, "left")
        .join(item_based, PAIR_COLUMNS, "left")
        .join(user_based, PAIR_COLUMNS, "left")
        .withColumn("global_mean", mean_stars(reviews).select("avg_stars").scalar())
    )
    sources = ["item_based", "user_based", "business_mean", "user_mean"]
    source = coalesce(
        *(when(isnotnull(name), name) for name in sources), lit("global_mean")
    )
    stars = clamp_stars(coalesce(*sources, "global_mean"))
    return encoding.decode(
        predictions.select(*PAIR_COLUMNS, stars.alias("stars"), source.alias("source"))
    )
