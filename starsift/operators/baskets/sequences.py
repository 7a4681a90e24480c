"""Sequential pattern mining on the order in which users first review businesses.

Sequences grow from their rarest business to their most popular one rather than by appending, and the review
day determines where each new business is inserted. A popular business is therefore added last, so it never
causes the businesses before it to be paired with those after it.

The state is a table of *occurrences* ``(user_id, base, id)``. ``base`` holds the user and the first reviews
matched so far, and ``id`` holds one additional first review as ``(popularity, business_id, day)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest

from starsift.functions.dates import parse_date
from starsift.operators.numbering import IdEncoding, PairEncoding
from starsift.operators.sets.overlap import OverlapThreshold, overlapping_pairs
from starsift.operators.sets.tiles import bucket_matches
from starsift.operators.skew import HotKeys, skew_join
from starsift.workspace import (
    get_cached_row_count,
    materialize,
    materialize_with_metrics,
    ensure_materialized,
    project,
)


def first_review_days(reviews: DataFrame) -> DataFrame:
    """Return ``(user_id, business_id, day)`` for each pair's earliest review that has both ids and a real day."""
    valid_reviews = reviews.select(
        "user_id", "business_id", parse_date("date").alias("day")
    ).dropna()
    return valid_reviews.groupBy("user_id", "business_id").agg(
        F.min("day").alias("day")
    )


def frequent_sequences(
    first_reviews: DataFrame, min_support: int, max_size: int | None = None
) -> DataFrame:
    """Return ``(business_ids, size, support)`` for sequences of two or more businesses that meet ``min_support``.

    ``first_reviews`` is the output of ``first_review_days``. A user supports a sequence if they first reviewed
    each of its businesses on a later day than the previous one; other businesses may occur in between.
    """
    if max_size is not None and max_size < 2:
        raise ValueError("max_size must be at least 2")
    first_reviews = ensure_materialized(first_reviews)
    encoding = PairEncoding(first_reviews)
    levels = []
    candidates = _pair_occurrences(
        materialize(encoding.encode(first_reviews)), min_support
    )
    while True:
        candidates = materialize(candidates).withColumn(
            "business_ids", expr(f"{_extended_path_sql('id')}.business_id")
        )
        support_counts = candidates.groupBy("business_ids").agg(
            count("*").alias("support")
        )
        level, max_support = materialize_with_metrics(
            support_counts.where(col("support") >= min_support), "max(support)"
        )
        levels.append(
            level.selectExpr("business_ids", "size(business_ids) AS size", "support")
        )
        size = len(levels) + 1
        # A frequent sequence of length size + 1 requires size + 1 frequent subsequences at this level.
        if size == max_size or get_cached_row_count(level) <= size:
            return _restore_business_ids(
                reduce(DataFrame.union, levels), encoding.businesses
            )
        hot_keys = HotKeys.from_counts(
            level, "business_ids", "support", at_most=max_support
        )
        frequent_occurrences = hot_keys.join(
            candidates, level.select("business_ids"), "business_ids"
        )
        candidates = _extend_occurrences(
            frequent_occurrences.select("base", "id"), get_cached_row_count(level)
        )


def _restore_business_ids(
    sequences: DataFrame, business_encoding: IdEncoding
) -> DataFrame:
    """Decode the integers in ``business_ids`` back to the original ids."""
    exploded = sequences.selectExpr("*", "posexplode(business_ids) AS (place, id)")
    ordered_ids = expr("sort_array(collect_list(struct(place, id))).id AS ids")
    decoded = (
        business_encoding.decode(exploded, "id")
        .groupBy(sequences.columns)
        .agg(ordered_ids)
    )
    return decoded.selectExpr("ids AS business_ids", "size", "support")


def _extended_path_sql(review_col: str) -> str:
    """Return SQL that adds the review in ``review_col`` to ``base.path`` and sorts the result by day."""
    return f"sort_array(array_append(base.path, struct({review_col}.day, {review_col}.business_id)))"


def _pair_occurrences(first_reviews: DataFrame, min_support: int) -> DataFrame:
    """Return the occurrences of pairs that are frequent in either order, joining on the rarer business first."""
    direction_exprs = {
        "n_forward": "int(value1 < value2)",
        "n_backward": "int(value1 > value2)",
    }
    memberships = project(
        first_reviews, "business_id AS id", "user_id AS member", "day AS value"
    )
    pairs = overlapping_pairs(
        memberships, OverlapThreshold(min_support), direction_exprs
    )
    frequent_pairs = pairs.where(greatest(*direction_exprs) >= min_support).selectExpr(
        "IF(n1 <= n2, id1, id2) AS business_id",
        "IF(n1 <= n2, id2, id1) AS partner",
        "greatest(n1, n2) AS popularity",
    )
    partner_days = first_reviews.selectExpr(
        "user_id", "business_id AS partner", "day AS partner_day"
    )
    cooccurrences = skew_join(first_reviews, frequent_pairs, "business_id").join(
        partner_days, ["user_id", "partner"]
    )
    return cooccurrences.where("day != partner_day").selectExpr(
        "user_id",
        "struct(user_id, array(struct(day, business_id)) AS path) AS base",
        "struct(popularity, partner AS business_id, partner_day AS day) AS id",
    )


def _extend_occurrences(occurrences: DataFrame, n_sequences: int) -> DataFrame:
    """Combine each pair of frequent extensions of a base. The rarer business becomes part of the new base."""
    extension_pairs = bucket_matches(occurrences, "base", largest=n_sequences).where(
        "id1.day != id2.day"
    )
    return extension_pairs.selectExpr(
        "base.user_id",
        f"struct(base.user_id, {_extended_path_sql('id1')} AS path) AS base",
        "id2 AS id",
    )
