"""Jobs that mine frequent itemsets and sequences."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.exports import export_state_visits
from starsift.operators.baskets.itemsets import (
    apriori,
    filter_large_baskets,
    summarize_levels,
    to_baskets,
)
from starsift.operators.baskets.sequences import first_review_days, frequent_sequences
from starsift.operators.baskets.two_pass import two_pass_itemsets
from starsift.operators.feeds import parse_visit_lines
from starsift.sources.readers import read_lines, read_reviews, read_visits
from starsift.sources.reports import write_itemset_report
from starsift.sources.versions import claim_checkpoint_dir
from starsift.sources.writers import write_table

# (basket key column, item column) for each basket type.
_BASKET_COLUMNS = {
    "user": ("user_id", "business_id"),
    "business": ("business_id", "user_id"),
}


def _mine_and_report(
    baskets: DataFrame, output: str, support: int, n_chunks: int, max_size: int | None
) -> DataFrame:
    candidates, frequent_itemsets = two_pass_itemsets(
        baskets, support, n_chunks, max_size
    )
    write_itemset_report(candidates, frequent_itemsets, output)
    return frequent_itemsets


def report_itemsets(
    spark: SparkSession,
    baskets_by: Literal["user", "business"],
    support: int,
    lines: str,
    output: str,
    more_than: int = 0,
    n_chunks: int = 1,
    max_size: int | None = None,
) -> DataFrame:
    """Report the frequent sets in raw ``user_id,business_id`` lines.

    Baskets by user give sets of businesses, and baskets by business give sets of users. Only baskets with
    more than ``more_than`` items count. With several chunks, the report's candidates are those of two-pass mining.
    """
    visits = parse_visit_lines(read_lines(spark, lines))
    baskets = to_baskets(visits, *_BASKET_COLUMNS[baskets_by])
    if more_than:
        baskets = filter_large_baskets(baskets, more_than)
    return _mine_and_report(baskets, output, support, n_chunks, max_size)


def report_state_itemsets(
    spark: SparkSession,
    state: str,
    more_than: int,
    support: int,
    reviews: str,
    businesses: str,
    export: str,
    output: str,
    n_chunks: int = 1,
    max_size: int | None = None,
) -> DataFrame:
    """Export one state's visits as CSV and report the frequent business itemsets among its most active users."""
    visits = export_state_visits(spark, reviews, businesses, export, state)
    baskets = filter_large_baskets(
        to_baskets(visits, "user_id", "business_id"), more_than
    )
    return _mine_and_report(baskets, output, support, n_chunks, max_size)


def store_itemset_levels(
    spark: SparkSession, support: int, visits: str, output: str
) -> DataFrame:
    """Mine business itemsets with Apriori, checkpointing each level; reruns resume after the last completed level."""
    claim_checkpoint_dir(spark, output, support=support, visits=visits)
    baskets = to_baskets(read_visits(spark, visits), "user_id", "business_id")
    return summarize_levels(apriori(baskets, support, output)).withColumnRenamed(
        "n_items", "n_businesses"
    )


def store_business_sequences(
    spark: SparkSession,
    support: int,
    reviews: str,
    output: str,
    max_size: int | None = None,
) -> DataFrame:
    """Write the business sequences, ordered by first review date, that are shared by at least ``support`` users."""
    return write_table(
        frequent_sequences(
            first_review_days(read_reviews(spark, reviews)), support, max_size
        ),
        output,
    )
