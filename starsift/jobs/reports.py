"""Reports on the review dump."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.layout import (
    measure_input_layout,
    measure_business_layout,
    partition_by_business,
)
from starsift.operators.reviews import review_summary, top_categories
from starsift.sources.readers import read_businesses, read_reviews, read_stopwords
from starsift.sources.reports import (
    write_category_report,
    write_layout_report,
    write_summary_report,
)
from starsift.sources.writers import write_table
from starsift.workspace import materialize


def report_summary(
    spark: SparkSession,
    reviews: str,
    output: str,
    stopwords: str,
    year: int,
    n_users: int = 10,
    n_words: int = 10,
) -> DataFrame:
    """Report the total review count, the review count for ``year``, distinct users, and the top users and words."""
    summary = review_summary(
        read_reviews(spark, reviews),
        read_stopwords(spark, stopwords),
        year,
        n_users,
        n_words,
    )
    summary = materialize(summary)
    write_summary_report(summary, output)
    return summary


def report_top_categories(
    spark: SparkSession,
    reviews: str,
    businesses: str,
    output: str,
    n_categories: int = 20,
) -> DataFrame:
    """Report the business categories with the highest average rating."""
    top_categories_df = materialize(
        top_categories(
            read_reviews(spark, reviews),
            read_businesses(spark, businesses),
            n_categories,
        )
    )
    write_category_report(top_categories_df, output)
    return top_categories_df


def report_busy_businesses(
    spark: SparkSession,
    reviews: str,
    output: str,
    layout: Literal["default", "customized"] = "default",
    n_partitions: int = 20,
    more_than: int = 50,
    copy: str | None = None,
) -> DataFrame:
    """Report the businesses with more than ``more_than`` reviews, and the review count per partition.

    The default layout keeps the input partitioning. The customized layout uses ``n_partitions`` keyed by business ID.
    If ``copy`` is set, the reviews are also written there in that layout, as one Parquet file per partition.
    """
    if layout not in ("default", "customized"):
        raise ValueError(f"unknown layout: {layout!r}")
    reviews_df = read_reviews(spark, reviews)
    layout_stats = (
        measure_input_layout(reviews_df)
        if layout == "default"
        else measure_business_layout(reviews_df, n_partitions)
    )
    busy_businesses = layout_stats.busy_businesses(more_than)
    write_layout_report(busy_businesses, layout_stats.partition_rows, output)
    if copy:
        write_table(
            (
                reviews_df
                if layout == "default"
                else partition_by_business(reviews_df, n_partitions)
            ),
            copy,
        )
    return busy_businesses
