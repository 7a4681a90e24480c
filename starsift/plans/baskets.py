"""Frequent itemsets of businesses, users and categories, and association rules."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from starsift.functions.categories import distinct_tags
from starsift.jobs.itemsets import (
    report_itemsets,
    report_state_itemsets,
    store_business_sequences,
    store_itemset_levels,
)
from starsift.operators.baskets import containment, itemsets, rules, two_pass
from starsift.sources.dataset import Dataset
from starsift.sources.readers import read_candidate_sets
from starsift.workspace import materialize

# Minimum support (in baskets) for the reports and for the visits table, and minimum confidence for association rules.
REPORT_SUPPORT = 9
VISIT_SUPPORT = 6
MIN_CONFIDENCE = 0.8


def _visit_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.to_baskets(
        Dataset(spark, data_dir).visits, "user_id", "business_id"
    )


def frequent_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the raw CSV lines for business itemsets shared by at least nine users."""
    dataset = Dataset(spark, data_dir)
    return report_itemsets(
        spark,
        "user",
        REPORT_SUPPORT,
        dataset.path("basket_lines"),
        dataset.output("itemsets"),
    )


def frequent_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the raw CSV lines for sets of users with at least nine businesses in common."""
    dataset = Dataset(spark, data_dir)
    return report_itemsets(
        spark,
        "business",
        REPORT_SUPPORT,
        dataset.path("basket_lines"),
        dataset.output("itemsets"),
    )


def large_basket_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of NV businesses among users who reviewed more than ten of them."""
    dataset = Dataset(spark, data_dir)
    return report_state_itemsets(
        spark,
        state="NV",
        more_than=10,
        support=REPORT_SUPPORT,
        reviews=dataset.path("reviews"),
        businesses=dataset.path("businesses"),
        export=dataset.output("visits"),
        output=dataset.output("itemsets"),
    )


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket of each user who visited more than five businesses."""
    return itemsets.collect_basket_items(
        _visit_baskets(spark, data_dir), more_than=5
    ).toDF("user_id", "business_ids", "size")


def itemset_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run resumable, level-wise itemset mining and return a summary per itemset size."""
    dataset = Dataset(spark, data_dir)
    return store_itemset_levels(
        spark, VISIT_SUPPORT, dataset.path("visits"), dataset.output("levels")
    )


def son_chunk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first SON pass, splitting users into two chunks by the first character of their ID."""
    baskets = _visit_baskets(spark, data_dir)
    return two_pass.mine_chunk_candidates(
        baskets, REPORT_SUPPORT, n_chunks=2, chunk_key=F.ascii("basket")
    )


def candidate_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the second SON pass, counting the support of each supplied candidate itemset."""
    raw_candidates = read_candidate_sets(
        spark, Dataset(spark, data_dir).path("candidate_sets")
    )
    candidates = raw_candidates.select(
        "set_id", containment.as_itemset("business_ids").alias("itemset")
    )
    support_counts = containment.with_support(
        candidates, _visit_baskets(spark, data_dir)
    )
    return support_counts.selectExpr(
        "set_id",
        "size(itemset) AS size",
        "support",
        f"support >= {VISIT_SUPPORT} AS frequent",
    )


def two_pass_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both SON passes over two chunks to find business itemsets shared by at least nine users."""
    _, frequent_itemsets = two_pass.two_pass_itemsets(
        _visit_baskets(spark, data_dir), REPORT_SUPPORT, n_chunks=2
    )
    return frequent_itemsets


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent business itemsets that have no proper superset with the same support."""
    return rules.closed_itemsets(
        itemsets.frequent_itemsets(_visit_baskets(spark, data_dir), VISIT_SUPPORT)
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from a set of visited businesses to a single consequent business."""
    return rules.association_rules(
        _visit_baskets(spark, data_dir), VISIT_SUPPORT, MIN_CONFIDENCE
    )


def rule_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three businesses per user from the association rules that match their visits."""
    baskets = materialize(_visit_baskets(spark, data_dir))
    # Rules with confidence 1 yield no recommendations: every matching basket already contains the consequent.
    candidate_rules = rules.association_rules(
        baskets, VISIT_SUPPORT, MIN_CONFIDENCE
    ).where("confidence < 1")
    return rules.recommend_by_rules(baskets, candidate_rules, k=3).toDF(
        "user_id", "rank", "business_id", "confidence"
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category itemsets shared by at least three businesses and at least 0.5% of tagged businesses."""
    tags = explode(distinct_tags("categories")).alias("item")
    baskets = materialize(
        Dataset(spark, data_dir).businesses.select(
            col("business_id").alias("basket"), tags
        )
    )
    n_tagged = baskets.select("basket").distinct().count()
    return itemsets.frequent_itemsets(baskets, max(3, math.ceil(n_tagged / 200)))


def frequent_business_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequences of businesses that at least four users first reviewed in the same order."""
    dataset = Dataset(spark, data_dir)
    return store_business_sequences(
        spark, 4, dataset.path("reviews"), dataset.output("sequences")
    )
