"""Word counts over review texts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    spark_partition_id,
)

from starsift.functions.categories import distinct_tags
from starsift.functions.text import profile_tokens, simple_tokens
from starsift.operators.ranking import top_k, top_k_per_group
from starsift.operators.skew import skew_join, ensure_min_parallelism
from starsift.workspace import materialize

# Per-partition sketches are merged into this many groups before the final merge.
_SKETCH_GROUPS = 256


def remove_stopwords(
    df: DataFrame, stopwords: DataFrame, column: str = "word"
) -> DataFrame:
    """Drop the rows whose ``column`` is a stopword."""
    return df.join(stopwords.select(col("word").alias(column)), column, "left_anti")


def explode_words(reviews: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one ``(*keep_cols, word)`` row per word occurrence in the review texts."""
    return ensure_min_parallelism(reviews.select(*keep_cols, "text")).select(
        *keep_cols, explode(simple_tokens("text")).alias("word")
    )


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Return ``(review_id, simple_tokens, profile_tokens)`` for each distinct review."""
    texts = reviews.select("review_id", "text").distinct()
    return texts.select(
        "review_id",
        simple_tokens("text").alias("simple_tokens"),
        profile_tokens("text").alias("profile_tokens"),
    )


def count_words(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return ``(word, n, n_reviews)``: each word's occurrences across all rows and its number of distinct reviews.

    Duplicate reviews are collapsed first, which makes both metrics plain sums that aggregate map-side.
    A distinct count would instead shuffle a review id with every word.
    """
    tokenized = (
        reviews.groupBy("review_id", "text")
        .count()
        .select("count", simple_tokens("text").alias("tokens"))
    )
    weighted = tokenized.selectExpr(
        "stack(2, tokens, count, 0, array_distinct(tokens), 0L, 1) AS (words, n, n_reviews)"
    )
    counts = (
        weighted.select(explode("words").alias("word"), "n", "n_reviews")
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.sum("n_reviews").alias("n_reviews"))
    )
    return remove_stopwords(counts, stopwords)


def top_words(reviews: DataFrame, stopwords: DataFrame, k: int) -> DataFrame:
    """Return ``(rank, word, n)`` for the ``k`` most frequent words."""
    counts = explode_words(reviews).groupBy("word").agg(count("*").alias("n"))
    return top_k(remove_stopwords(counts, stopwords), "n", "word", k)


def top_words_by_category(
    reviews: DataFrame, businesses: DataFrame, stopwords: DataFrame, k: int
) -> DataFrame:
    """Return ``(category, rank, word, n)`` for the ``k`` most frequent words in each category."""
    business_counts = remove_stopwords(
        explode_words(reviews, "business_id").groupBy("business_id", "word").count(),
        stopwords,
    )
    categories = businesses.select(
        "business_id", explode(distinct_tags("categories")).alias("category")
    )
    joined = skew_join(materialize(business_counts), categories, "business_id")
    category_counts = joined.groupBy("category", "word").agg(F.sum("count").alias("n"))
    return top_k_per_group(
        category_counts, ["category"], [desc("n"), "word"], k
    ).select("category", "rank", "word", "n")


def dominant_words(
    reviews: DataFrame, stopwords: DataFrame, share: float = 0.001
) -> DataFrame:
    """Return ``(word, approx_n)`` for the heavy hitters, using a frequent-items sketch instead of exact counts.

    Every word with at least ``share`` of all occurrences is returned, and no word with less than ``share / 2``.
    The error of each count is at most ``share / 4`` of the total.
    """
    # The sketch's error is at most 3.5 / capacity of the total.
    capacity = math.ceil(3.5 * 4 / share)
    sketches = (
        remove_stopwords(explode_words(reviews), stopwords)
        .withColumn("sketch_group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("sketch_group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {capacity}) AS sketch"),
            count("*").alias("total"),
        )
    )
    # Spark cannot combine zero sketches, so group by a constant key: empty input then produces no group.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        F.sum("total").alias("total"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))", "total"
    )
    return estimates.where(col("count") >= col("total") * (0.75 * share)).selectExpr(
        "item AS word", "count AS approx_n"
    )
