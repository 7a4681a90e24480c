"""Top categories and business recommendations for each user community."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr

from starsift.functions.categories import distinct_tags
from starsift.operators.ranking import join_top_entries, top_k_per_group
from starsift.operators.skew import skew_join
from starsift.workspace import materialize


def _member_visits(communities: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, business_id, community)`` of the users in ``partition``."""
    members = communities.selectExpr("id AS user_id", "community")
    return skew_join(
        visits.select("user_id", "business_id").dropna(), members, "user_id"
    ).distinct()


def top_categories_by_community(
    communities: DataFrame, visits: DataFrame, businesses: DataFrame, k: int
) -> DataFrame:
    """Return ``(community, rank, category, n_visits)`` for each community's ``k`` most visited categories."""
    business_counts = (
        _member_visits(communities, visits).groupBy("community", "business_id").count()
    )
    categories = businesses.select(
        "business_id", explode(distinct_tags("categories")).alias("category")
    )
    with_categories = skew_join(materialize(business_counts), categories, "business_id")
    category_counts = with_categories.groupBy("community", "category").agg(
        F.sum("count").alias("n_visits")
    )
    top_categories = top_k_per_group(
        category_counts, ["community"], [desc("n_visits"), "category"], k
    )
    return top_categories.select("community", "rank", "category", "n_visits")


def recommend_within_community(
    communities: DataFrame, visits: DataFrame, k: int
) -> DataFrame:
    """Return ``(user_id, rank, business_id, n_members)``: the community's top businesses that the user has not visited.

    For a user who has visited ``n`` businesses, the top ``k`` unvisited ones are within the community's top ``n + k``,
    so the join is limited to those rows.
    """
    visited = materialize(_member_visits(communities, visits))
    popularity = visited.groupBy("community", "business_id").agg(
        count("*").alias("n_members")
    )
    user_limits = visited.groupBy("user_id", "community").agg(
        expr(f"count(*) + {k} AS depth")
    )
    order_by = [desc("n_members"), "business_id"]
    top_businesses = join_top_entries(user_limits, popularity, "community", order_by)
    candidates = top_businesses.join(visited, ["user_id", "business_id"], "left_anti")
    return top_k_per_group(candidates, ["user_id"], order_by, k).select(
        "user_id", "rank", "business_id", "n_members"
    )
