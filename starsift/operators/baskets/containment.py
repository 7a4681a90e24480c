"""Set containment joins between itemsets and baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    count,
    explode,
    expr,
    sort_array,
    zeroifnull,
)

from starsift.operators.skew import HotKeys, shuffle_partitions, skew_join
from starsift.workspace import materialize, ensure_materialized


def as_itemset(items: Column | str) -> Column:
    """Return the sorted, distinct, non-null values of an array, or an empty array for null input."""
    return sort_array(array_distinct(array_compact(coalesce(items, array()))))


def find_containing_baskets(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return ``(itemset, basket)`` for each distinct non-empty ``itemset`` and each basket that has all its items.

    Each itemset is joined only to the baskets containing its rarest item, which are then checked for the rest.
    """
    baskets = ensure_materialized(baskets)
    hot_items = HotKeys(baskets, "item")
    itemset_items = (
        itemsets.select("itemset").distinct().withColumn("item", explode("itemset"))
    )
    rarest_items = materialize(
        hot_items.join(itemset_items, baskets.groupBy("item").count(), "item")
        .groupBy("itemset")
        .agg(expr("min(struct(count, item)).item AS item"), count("*").alias("n_known"))
        .where("n_known = size(itemset)")
        .drop("n_known")
    )
    candidates = hot_items.join(baskets, rarest_items, "item").repartition(
        shuffle_partitions(baskets), "itemset", "basket"
    )
    matched_items = candidates.select(
        "itemset", "basket", explode("itemset").alias("item")
    ).join(baskets, ["basket", "item"])
    return (
        matched_items.groupBy("itemset", "basket")
        .count()
        .where("count = size(itemset)")
        .drop("count")
    )


def with_support(candidates: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add the ``support`` of each row's ``itemset``; it is 0 for the empty set."""
    support_counts = (
        find_containing_baskets(candidates, baskets)
        .groupBy("itemset")
        .agg(count("*").alias("support"))
    )
    joined = skew_join(candidates, support_counts, "itemset", "left")
    return joined.select(*candidates.columns, zeroifnull("support").alias("support"))
