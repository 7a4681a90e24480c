"""Model scoring for a stream of prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from starsift.operators.recommend.prediction import predict_item_based
from starsift.operators.recommend.ratings import PAIR_COLUMNS, rated
from starsift.operators.skew import HotKeys, skew_join
from starsift.sources.models import read_similarities
from starsift.sources.readers import read_reviews
from starsift.sources.versions import Versions
from starsift.streaming.runner import AVAILABLE_NOW, Pace, run
from starsift.streaming.sources import stream_pairs
from starsift.workspace import materialize

_PREDICTIONS_SCHEMA = (
    "user_id string, business_id string, stars double, n_neighbours int"
)


def follow_requests(
    spark: SparkSession,
    pairs: str,
    reviews: str,
    model: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score each request with the saved item-based model and append the predictions to ``output/answers``.

    Requests that the model cannot score get null stars and 0 neighbours.
    """
    similarities = materialize(read_similarities(spark, model, "item_based"))
    ratings = materialize(
        rated(read_reviews(spark, reviews)).select(*PAIR_COLUMNS, "stars").distinct()
    )
    hot_users = HotKeys(ratings, "user_id")
    prediction_store = Versions(spark, f"{output}/answers")

    def score_batch(requests: DataFrame, batch_id: int) -> None:
        user_ratings = materialize(
            hot_users.join(ratings, requests.select("user_id").distinct(), "user_id")
        )
        predictions = predict_item_based(
            requests.distinct(), user_ratings, similarities
        )
        # The same request can be repeated many times, so handle skew on the composite (user, business) key.
        pair = struct(*PAIR_COLUMNS).alias("pair")
        scored = skew_join(
            requests.select(pair),
            predictions.select(pair, "stars", "n_neighbours"),
            "pair",
            "left",
        )
        prediction_store.write(
            batch_id,
            scored.selectExpr(
                "pair.*", "stars", "coalesce(n_neighbours, 0) AS n_neighbours"
            ),
        )

    run(stream_pairs(spark, pairs, pace).dropna(), output, score_batch, pace)
    return prediction_store.read_all(_PREDICTIONS_SCHEMA)
