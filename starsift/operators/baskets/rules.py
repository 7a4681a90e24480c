"""Closed itemsets, association rules and recommendations derived from a complete table of frequent itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, explode, expr

from starsift.operators.baskets.containment import find_containing_baskets
from starsift.operators.baskets.itemsets import frequent_itemsets
from starsift.operators.ranking import top_k_per_group
from starsift.operators.skew import HotKeys, skew_join
from starsift.workspace import get_cached_row_count, materialize, ensure_materialized


def _generate_candidate_rules(itemsets: DataFrame) -> DataFrame:
    """Return ``(antecedent, consequent, support)`` for each item of each itemset with two or more items."""
    itemset_items = itemsets.where("size > 1").select(
        "itemset", "support", explode("itemset").alias("consequent")
    )
    return itemset_items.selectExpr(
        "array_remove(itemset, consequent) AS antecedent", "consequent", "support"
    )


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Keep the itemsets with no superset of equal support; ``maximal`` flags those with no frequent superset.

    Support never increases as an itemset grows, so only supersets with one more item need to be checked.
    """
    itemsets = ensure_materialized(itemsets)
    superset_supports = (
        _generate_candidate_rules(itemsets)
        .groupBy("antecedent")
        .max("support")
        .toDF("itemset", "superset_support")
    )
    return (
        itemsets.join(superset_supports, "itemset", "left")
        .where("NOT support <=> superset_support")
        .selectExpr("itemset", "size", "support", "superset_support IS NULL AS maximal")
    )


def association_rules(
    baskets: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Return ``(antecedent, consequent, support, confidence, lift)`` for the rules with a single-item consequent."""
    baskets = ensure_materialized(baskets)
    itemsets = materialize(frequent_itemsets(baskets, min_support))
    candidate_rules = _generate_candidate_rules(itemsets)
    confident_rules = (
        candidate_rules.join(
            itemsets.selectExpr(
                "itemset AS antecedent", "support AS antecedent_support"
            ),
            "antecedent",
        )
        .withColumn("confidence", expr("support / antecedent_support"))
        .where(col("confidence") >= min_confidence)
    )
    item_supports = itemsets.where("size = 1").selectExpr(
        "itemset[0] AS consequent", "support AS consequent_support"
    )
    rules = HotKeys(
        candidate_rules, "consequent", at_most=get_cached_row_count(itemsets)
    ).join(confident_rules, item_supports, "consequent")
    n_baskets = baskets.agg(count_distinct("basket")).scalar()
    lift = col("confidence") / (col("consequent_support") / n_baskets)
    return rules.select(
        "antecedent", "consequent", "support", "confidence", lift.alias("lift")
    )


def recommend_by_rules(baskets: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """Return ``(basket, rank, item, confidence)`` for each basket's top ``k`` new items by rule confidence."""
    baskets = ensure_materialized(baskets)
    rules = materialize(
        rules.selectExpr("antecedent AS itemset", "consequent AS item", "confidence")
    )
    matched_rules = skew_join(
        materialize(find_containing_baskets(rules, baskets)), rules, "itemset"
    )
    scored_items = matched_rules.groupBy("basket", "item").agg(
        F.max("confidence").alias("confidence")
    )
    new_items = scored_items.join(baskets, ["basket", "item"], "left_anti")
    ranked = top_k_per_group(new_items, ["basket"], [desc("confidence"), "item"], k)
    return ranked.select("basket", "rank", "item", "confidence")
