"""Top-k recommendations of unseen businesses for each user, as ``(user_id, rank, business_id, score)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from starsift.functions.scores import nanos
from starsift.operators.numbering import PairEncoding
from starsift.operators.ranking import join_top_entries, top_k_per_group
from starsift.operators.recommend.ratings import (
    PAIR_COLUMNS,
    join_user_and_business_tables,
)
from starsift.operators.sets.overlap import (
    OverlapThreshold,
    symmetrize_pairs,
    overlapping_pairs,
)
from starsift.operators.skew import HotKeys, skew_join
from starsift.workspace import (
    get_cached_row_count,
    materialize,
    ensure_materialized,
    project,
)


def _top_neighbours(
    similarities: DataFrame, key: str, neighbour_col: str, n: int
) -> DataFrame:
    return top_k_per_group(
        similarities, [key], [nanos("sim").desc(), neighbour_col], n
    ).drop("rank")


def _top_k_unseen(scores: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """Total the ``(user_id, business_id, score)`` votes and keep each user's ``k`` best outside ``seen``."""
    # Union in the seen pairs with a null score so that aggregation, exclusion and ranking share one shuffle.
    scores_and_seen = HotKeys(seen, "user_id").colocate(
        scores.union(seen.selectExpr(*PAIR_COLUMNS, "NULL")), "user_id"
    )
    totals = scores_and_seen.groupBy(*PAIR_COLUMNS).agg(
        F.sum("score").alias("score"), expr("bool_or(score IS NULL) AS vetoed")
    )
    ranked = top_k_per_group(
        totals.where("NOT vetoed"),
        ["user_id"],
        [nanos("score").desc(), "business_id"],
        k,
    )
    return ranked.select("user_id", "rank", "business_id", "score")


def recommend_item_based(
    ratings: DataFrame, model: DataFrame, k: int = 5, n_neighbours: int = 10
) -> DataFrame:
    """Recommend from the ``n_neighbours`` nearest neighbours of each business a user rated, scored by ``sum(stars * sim)``."""
    ratings = ensure_materialized(ratings)
    neighbours = _top_neighbours(
        symmetrize_pairs(model, "business_id", "candidate"),
        "business_id",
        "candidate",
        n_neighbours,
    )
    candidates = skew_join(ratings, neighbours, "business_id")
    return _top_k_unseen(
        candidates.selectExpr(
            "user_id", "candidate AS business_id", "stars * sim AS score"
        ),
        ratings,
        k,
    )


def recommend_user_based(
    ratings: DataFrame, model: DataFrame, k: int = 5, n_neighbours: int = 10
) -> DataFrame:
    """Recommend businesses rated by a user's ``n_neighbours`` most similar users, scored by ``sum(stars * sim)``.

    A very active user is a neighbour of many others, so the ratings of each user's most active neighbour are
    not joined in full. A business rated only by that neighbour can reach the top ``k`` only if it is among their
    highest rated. Their ratings of all other candidates are looked up, so the result is still exact.
    """
    ratings = ensure_materialized(ratings)
    neighbours = _top_neighbours(
        symmetrize_pairs(model, "user_id", "neighbour_id"),
        "user_id",
        "neighbour_id",
        n_neighbours,
    )
    if dict(ratings.dtypes)["business_id"] != "string":
        return _recommend_from_neighbours(ratings, neighbours, k, n_neighbours)
    neighbours = materialize(neighbours)
    encoding = PairEncoding(ratings, neighbours)
    neighbours = encoding.users.encode(neighbours, "user_id", "neighbour_id")
    return encoding.decode(
        _recommend_from_neighbours(
            materialize(encoding.encode(ratings)), neighbours, k, n_neighbours
        )
    )


def _recommend_from_neighbours(
    ratings: DataFrame, neighbours: DataFrame, k: int, n_neighbours: int
) -> DataFrame:
    """Compute recommendations from materialized ``ratings`` and ``(user_id, neighbour_id, sim)`` neighbours."""
    neighbour_ratings = project(
        ratings, "user_id AS neighbour_id", "business_id", "stars"
    )
    rating_counts = ratings.groupBy("user_id").count()
    hot_users = HotKeys(ratings, "user_id")
    with_counts = hot_users.join(
        neighbours, rating_counts.toDF("neighbour_id", "n_rated"), "neighbour_id"
    )
    ranked_neighbours = materialize(
        top_k_per_group(
            with_counts, ["user_id"], [desc("n_rated"), "neighbour_id"], n_neighbours
        )
    )
    most_active = ranked_neighbours.where("rank = 1").select(
        "user_id", "neighbour_id", "sim"
    )
    score_exprs = [*PAIR_COLUMNS, "stars * sim AS score"]

    other_scores = hot_users.join(
        neighbour_ratings, ranked_neighbours.where("rank > 1"), "neighbour_id"
    ).selectExpr(*score_exprs)
    user_limits = most_active.join(rating_counts, "user_id").selectExpr(
        "user_id", "neighbour_id", f"count + {k} AS depth"
    )
    top_rated = join_top_entries(
        user_limits, neighbour_ratings, "neighbour_id", [desc("stars"), "business_id"]
    )
    candidates = (
        other_scores.select(*PAIR_COLUMNS)
        .union(top_rated.select(*PAIR_COLUMNS))
        .distinct()
    )
    most_active_ratings = candidates.join(most_active, "user_id").join(
        neighbour_ratings, ["neighbour_id", "business_id"]
    )
    return _top_k_unseen(
        other_scores.union(most_active_ratings.selectExpr(*score_exprs)), ratings, k
    )


def fit_covisit_model(
    pairs: DataFrame, n_neighbours: int = 20, min_common: int = 2, damping: float = 10.0
) -> DataFrame:
    """Learn from distinct ``(user_id, business_id)`` pairs where the users of each business also go.

    Returns ``(business_id, candidate, sim)`` for each business's ``n_partners`` likeliest. ``sim`` is the share
    of its users who went to the candidate, damped towards 0 for small businesses (Deshpande and Karypis, 2004).
    """
    business_sets = project(
        ensure_materialized(pairs), "business_id AS id", "user_id AS member"
    )
    directed_pairs = overlapping_pairs(
        business_sets, OverlapThreshold(min_common)
    ).selectExpr(
        "stack(2, id1, id2, n1, id2, id1, n2) AS (business_id, candidate, n)",
        "n_common",
    )
    similarities = directed_pairs.select(
        "business_id",
        "candidate",
        (col("n_common") / (col("n") + damping)).alias("sim"),
    )
    return _top_neighbours(similarities, "business_id", "candidate", n_neighbours)


def _popularity_votes(pairs: DataFrame, user_counts: DataFrame, k: int) -> DataFrame:
    """Score the ``count + k`` most visited businesses for each ``(user_id, count)`` row, enough to include ``k`` unseen ones."""
    visit_fraction = count("*") / max(get_cached_row_count(pairs), 1)
    popularity = pairs.groupBy("business_id").agg(
        visit_fraction.alias("score"), lit(0).alias("list")
    )
    user_limits = user_counts.selectExpr(
        "user_id", "0 AS list", f"count + {k} AS depth"
    )
    return join_top_entries(
        user_limits, popularity, "list", [desc("score"), "business_id"]
    ).select(*PAIR_COLUMNS, "score")


def recommend_popular(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Recommend the ``k`` most visited businesses that each user has not visited, as a popularity baseline."""
    pairs = ensure_materialized(pairs)
    return _top_k_unseen(
        _popularity_votes(pairs, pairs.groupBy("user_id").count(), k), pairs, k
    )


def recommend_by_covisits(
    pairs: DataFrame, model: DataFrame, k: int = 10, min_businesses: int = 5
) -> DataFrame:
    """Recommend ``k`` businesses by co-visitation score to each user who visited at least ``min_businesses``.

    A small popularity score is added, which backfills the results when the model yields too few candidates.
    """
    pairs = ensure_materialized(pairs)
    active_users = (
        pairs.groupBy("user_id").count().where(col("count") >= min_businesses)
    )
    covisit_scores = join_user_and_business_tables(
        pairs, active_users.select("user_id"), model
    ).select("user_id", "candidate", "sim")
    return _top_k_unseen(
        _popularity_votes(pairs, active_users, k).union(covisit_scores), pairs, k
    )
