"""Streaming aggregations that are updated incrementally as reviews arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from starsift.functions.dates import month_of
from starsift.operators.ranking import top_k
from starsift.operators.recommend.ratings import PAIR_COLUMNS, latest_ratings
from starsift.operators.reviews import category_totals
from starsift.operators.words import remove_stopwords, explode_words
from starsift.sources.readers import read_businesses, read_stopwords
from starsift.sources.versions import KeyedTable, Versions
from starsift.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    add_to_totals,
    deduplicate_stream,
    upsert_streaming_aggregate,
    run,
)
from starsift.streaming.sources import stream_reviews


def follow_monthly_reviews(
    spark: SparkSession, reviews: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the review count and average stars per month, deduplicating reviews by ``review_id``."""
    review_stream = stream_reviews(spark, reviews, pace).select(
        "review_id", month_of("date").alias("month"), "stars"
    )
    by_month = deduplicate_stream(review_stream, "review_id").groupBy("month")
    monthly_stats = by_month.agg(
        count("*").alias("n_reviews"), avg("stars").alias("avg_stars")
    )
    return upsert_streaming_aggregate(monthly_stats, output, ["month"], pace)


def follow_busy_businesses(
    spark: SparkSession,
    reviews: str,
    output: str,
    more_than: int = 50,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the businesses with over ``more_than`` reviews. Counts only increase, so no deletes are needed."""
    valid_reviews = stream_reviews(spark, reviews, pace).where(
        "business_id IS NOT NULL"
    )
    review_counts = valid_reviews.groupBy("business_id").agg(
        count("*").alias("n_reviews")
    )
    return upsert_streaming_aggregate(
        review_counts.where(col("n_reviews") > more_than), output, ["business_id"], pace
    )


def follow_category_ratings(
    spark: SparkSession,
    reviews: str,
    businesses: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the average stars per category. Each batch is pre-aggregated by business before the join."""
    businesses_df = read_businesses(spark, businesses)
    schema = "category string, n_reviews bigint, total_stars double, avg_stars double"
    totals_table = KeyedTable(spark, f"{output}/table", schema, ["category"])

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        increments = category_totals(batch_df, businesses_df).drop("n_businesses")
        add_to_totals(
            totals_table,
            increments,
            batch_id,
            avg_stars=try_divide("total_stars", "n_reviews"),
        )

    run(
        stream_reviews(spark, reviews, pace).select("business_id", "stars"),
        output,
        update_totals,
        pace,
    )
    return totals_table.read().drop("total_stars")


def follow_top_words(
    spark: SparkSession,
    reviews: str,
    stopwords: str,
    output: str,
    n_words: int = 100,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write the ranking of the most frequent words to ``output/ranking`` after each batch.

    Counts only increase, so each ranking needs only the previous ranking and the counts updated by the batch.
    """
    stopwords_df = read_stopwords(spark, stopwords)
    ranking_store = Versions(spark, f"{output}/ranking")

    def read_ranking(batch_id: int) -> DataFrame:
        return ranking_store.read_all(
            "rank int, word string, n bigint", batch_id, batch_id + 1
        )

    def write_ranking(updated_counts: DataFrame, batch_id: int) -> None:
        candidates = remove_stopwords(updated_counts, stopwords_df).unionByName(
            read_ranking(batch_id - 1).drop("rank")
        )
        ranking_store.write(
            batch_id,
            top_k(
                candidates.groupBy("word").agg(F.max("n").alias("n")),
                "n",
                "word",
                n_words,
            ),
        )

    word_counts = (
        explode_words(stream_reviews(spark, reviews, pace))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    run(word_counts, output, write_ranking, pace)
    return read_ranking(ranking_store.latest())


def follow_latest_ratings(
    spark: SparkSession, reviews: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the latest rating per user and business. A late-arriving review never overwrites a newer one."""
    return upsert_streaming_aggregate(
        latest_ratings(stream_reviews(spark, reviews, pace)), output, PAIR_COLUMNS, pace
    )
