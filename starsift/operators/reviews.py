"""Review statistics by user, year, state and category.

Where possible, reviews are pre-aggregated per business before joining the businesses table, so a
business with a large share of the reviews does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    xxhash64,
)

from starsift.functions.categories import distinct_tags, listed_tags
from starsift.functions.dates import is_in_year, year_of
from starsift.operators.bloom import apply_bloom_filter
from starsift.operators.ranking import top_k, top_k_per_group
from starsift.operators.skew import skew_join
from starsift.operators.words import top_words
from starsift.workspace import materialize, materialize_with_metrics

# Broadcast threshold, in bytes, for a state's business ids.
BROADCAST_ID_BYTES = 16 << 20


def review_summary(
    reviews: DataFrame, stopwords: DataFrame, year: int, n_users: int, n_words: int
) -> DataFrame:
    """Return one row: ``n_reviews``, ``n_in_year``, ``n_users``, ``top_users`` and ``top_words``."""
    by_user = materialize(
        reviews.groupBy("user_id").agg(
            count("*").alias("n_reviews"),
            count_if(is_in_year("date", year)).alias("n_in_year"),
        )
    )
    users = top_k(
        by_user.where("user_id IS NOT NULL"), "n_reviews", "user_id", n_users
    ).selectExpr(
        "sort_array(collect_list(struct(rank, struct(user_id, n_reviews) AS entry))).entry"
    )
    words = top_words(reviews, stopwords, n_words).selectExpr(
        "sort_array(collect_list(struct(rank, word))).word"
    )
    totals = by_user.selectExpr(
        "coalesce(sum(n_reviews), 0) AS n_reviews",
        "coalesce(sum(n_in_year), 0) AS n_in_year",
        "count(user_id) AS n_users",
    )
    return totals.withColumns(
        {"top_users": users.scalar(), "top_words": words.scalar()}
    )


def yearly_stats(reviews: DataFrame) -> DataFrame:
    """Return ``(year, n_reviews, n_users, n_businesses, avg_stars)``. Unparseable dates are grouped under a null year."""
    return reviews.groupBy(year_of("date").alias("year")).agg(
        count("*").alias("n_reviews"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("business_id").alias("n_businesses"),
        avg("stars").alias("avg_stars"),
    )


def category_totals(
    reviews: DataFrame, businesses: DataFrame, *group_cols: str
) -> DataFrame:
    """Return ``(*group_cols, category, n_reviews, n_businesses, total_stars)`` over reviews with non-null stars.

    A review is counted once for each tag its business lists, so a duplicated tag counts it twice.
    """
    by_business = (
        reviews.where("stars IS NOT NULL")
        .groupBy("business_id")
        .agg(count("*").alias("n_reviews"), F.sum("stars").alias("total_stars"))
    )
    tagged = by_business.join(businesses, "business_id").withColumn(
        "tags", listed_tags("categories")
    )
    exploded = tagged.select("*", posexplode("tags").alias("place", "category"))
    return exploded.groupBy(*group_cols, "category").agg(
        F.sum("n_reviews").alias("n_reviews"),
        expr("count_if(array_position(tags, category) = place + 1) AS n_businesses"),
        F.sum("total_stars").alias("total_stars"),
    )


def with_average_stars(totals: DataFrame) -> DataFrame:
    """Replace ``total_stars`` with ``avg_stars``, computed as ``total_stars / n_reviews``."""
    return totals.withColumn("avg_stars", expr("total_stars / n_reviews")).drop(
        "total_stars"
    )


def category_ratings(
    reviews: DataFrame, businesses: DataFrame, *group_cols: str
) -> DataFrame:
    """Return ``(*group_cols, category, n_reviews, n_businesses, avg_stars)``, averaging over reviews."""
    return with_average_stars(category_totals(reviews, businesses, *group_cols))


def top_categories(reviews: DataFrame, businesses: DataFrame, k: int) -> DataFrame:
    """Return ``(rank, category, avg_stars)`` for the ``k`` highest rated categories."""
    return top_k(category_ratings(reviews, businesses), "avg_stars", "category", k)


def estimate_category_users(
    reviews: DataFrame, businesses: DataFrame, precision: int = 14
) -> DataFrame:
    """Return ``(category, n_reviews, approx_users)`` by merging one HyperLogLog sketch per business.

    The relative standard error is about ``1.04 / sqrt(2 ** precision)``.
    """
    # Hash the id first because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), precision)
    by_business = (
        reviews.where("user_id IS NOT NULL")
        .groupBy("business_id")
        .agg(count("*").alias("n_reviews"), sketch.alias("users"))
    )
    tagged = by_business.join(businesses, "business_id").withColumn(
        "category", explode(distinct_tags("categories"))
    )
    return tagged.groupBy("category").agg(
        F.sum("n_reviews").alias("n_reviews"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def visits_by_state(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return ``(user_id, business_id, state)`` for every review of a business that has a state."""
    business_states = businesses.select("business_id", "state").dropna()
    visits = skew_join(
        reviews.select("user_id", "business_id"), business_states, "business_id"
    )
    return visits.select("user_id", "business_id", "state")


def visits_in_state(reviews: DataFrame, businesses: DataFrame, state: str) -> DataFrame:
    """Return ``(user_id, business_id)`` for every review of a business in exactly ``state``.

    The reviews are read once. If the state has too many businesses to broadcast, a Bloom filter of them keeps
    the reviews of other states out of the shuffle.
    """
    business_ids = businesses.where(col("state") == state).select("business_id")
    business_ids, n_bytes = materialize_with_metrics(
        business_ids, "sum(octet_length(business_id) + 16)"
    )
    visits = reviews.select("user_id", "business_id")
    if n_bytes <= BROADCAST_ID_BYTES:
        return visits.join(broadcast(business_ids), "business_id").select(
            visits.columns
        )
    candidate_visits = materialize(
        apply_bloom_filter(visits, business_ids, "business_id")
    )
    return skew_join(candidate_visits, business_ids, "business_id").select(
        visits.columns
    )


def top_users_by_state(reviews: DataFrame, businesses: DataFrame, k: int) -> DataFrame:
    """Return ``(state, rank, user_id, n_reviews)`` for the ``k`` most active users in each state."""
    visits = visits_by_state(reviews.where("user_id IS NOT NULL"), businesses)
    counts = visits.groupBy("state", "user_id").agg(count("*").alias("n_reviews"))
    top_users = top_k_per_group(counts, ["state"], [desc("n_reviews"), "user_id"], k)
    return top_users.select("state", "rank", "user_id", "n_reviews")
