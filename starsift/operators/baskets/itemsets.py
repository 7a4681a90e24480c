"""Frequent itemset mining by prefix projection.

Frequent pairs come from the exact overlap search, which never explodes a large basket into its pairs.
After that, the state is a table of *projections* ``(itemset, support, tail)``, with one row per frequent
itemset and basket that can extend it. The tail holds the basket's later items, in order of ascending
support, that are frequent together with the itemset's rarest item. Popular items therefore sort last in
every tail and never become a skewed grouping key as a prefix.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    posexplode,
    sort_array,
)

from starsift.operators.baskets import kernels
from starsift.operators.sets.overlap import (
    OverlapThreshold,
    to_memberships,
    overlapping_pairs,
)
from starsift.operators.skew import shuffle_partitions, skew_join
from starsift.sources.versions import Versions
from starsift.workspace import (
    materialize,
    materialize_with_metrics,
    ensure_materialized,
    project,
)

# Maximum support of an itemset whose extensions are all mined in a single task.
TASK_BASKETS = 2_000
# Maximum total tail items for such an itemset, estimated as its support times its longest tail's length.
TASK_ITEMS = 2_000_000


def to_baskets(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return the distinct, non-null ``(basket, item)`` rows from the two given columns."""
    return to_memberships(df, basket_col, item_col).toDF("basket", "item")


def filter_large_baskets(baskets: DataFrame, more_than: int) -> DataFrame:
    """Keep the rows of the baskets with more than ``more_than`` items."""
    baskets = ensure_materialized(baskets)
    large_basket_ids = (
        baskets.groupBy("basket")
        .count()
        .where(col("count") > more_than)
        .select("basket")
    )
    return skew_join(baskets, large_basket_ids, "basket")


def collect_basket_items(baskets: DataFrame, more_than: int = 0) -> DataFrame:
    """Return ``(basket, items, size)`` for display, for the baskets with more than ``more_than`` items."""
    item_lists = baskets.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return item_lists.withColumn("size", F.size("items")).where(col("size") > more_than)


def frequent_items(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return ``(itemset, size, support)`` for the frequent single items."""
    return _count_and_filter_by_support(
        baskets.select(array("item").alias("itemset")), min_support
    )


def _count_and_filter_by_support(occurrences: DataFrame, min_support: int) -> DataFrame:
    support_counts = occurrences.groupBy("itemset").agg(count("*").alias("support"))
    return _with_size(support_counts.where(col("support") >= min_support))


def _with_size(itemsets: DataFrame) -> DataFrame:
    return itemsets.selectExpr("itemset", "size(itemset) AS size", "support")


def _item_projections(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return the projections of the single-item itemsets."""
    pairs = overlapping_pairs(
        project(baskets, "item AS id", "basket AS member"),
        OverlapThreshold(min_support),
    )
    ordered_pairs = pairs.selectExpr(
        "IF(n1 <= n2, id1, id2) AS item",
        "least(n1, n2) AS support",
        "IF(n1 <= n2, id2, id1) AS partner",
        "greatest(n1, n2) AS partner_support",
    )
    candidates = skew_join(baskets, ordered_pairs, "item")
    cooccurrences = candidates.join(
        baskets.withColumnRenamed("item", "partner"), ["basket", "partner"]
    )
    tail = expr(
        "sort_array(collect_list(struct(partner_support, partner))).partner AS tail"
    )
    tails = cooccurrences.groupBy("item", "support", "basket").agg(tail)
    return tails.selectExpr("array(item) AS itemset", "support", "tail")


def _extend_itemsets(projections: DataFrame) -> DataFrame:
    """Return one ``(itemset, tail)`` row per tail item, with that item added to the itemset."""
    return projections.select("itemset", "tail", posexplode("tail")).selectExpr(
        "sort_array(array_append(itemset, col)) AS itemset",
        "slice(tail, pos + 2, size(tail)) AS tail",
    )


def _next_projections(projections: DataFrame, level: DataFrame) -> DataFrame:
    """Return the projections of ``level``, the frequent extensions of ``projections``."""
    return (
        _extend_itemsets(projections)
        .where("size(tail) > 0")
        .join(level.drop("size"), "itemset")
    )


def _split_by_weight(projections: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Materialize projections and split them into itemsets that fit in one task and the rest (``None`` if empty)."""
    exceeds_basket_limit = f"support > {TASK_BASKETS}"
    exceeds_item_limit = f"support * size(tail) > {TASK_ITEMS}"
    projections, n_heavy = materialize_with_metrics(
        projections, f"count_if({exceeds_basket_limit} OR {exceeds_item_limit})"
    )
    if not n_heavy:
        return projections, None
    low_support = projections.where(f"NOT {exceeds_basket_limit}")
    long_tail_itemsets = (
        low_support.where(exceeds_item_limit).select("itemset").distinct()
    )
    heavy_projections = projections.where(exceeds_basket_limit).unionByName(
        low_support.join(long_tail_itemsets, "itemset")
    )
    return (
        low_support.join(long_tail_itemsets, "itemset", "left_anti"),
        heavy_projections,
    )


def _mine_in_tasks(
    projections: DataFrame, min_support: int, max_size: float
) -> DataFrame:
    by_prefix = projections.repartition(
        shuffle_partitions(projections), "itemset"
    ).groupBy("itemset")
    mine_partition = partial(
        kernels.mine_tails, min_support=min_support, max_size=max_size
    )
    schema = projections.select("itemset", "support").schema
    return _with_size(
        by_prefix.agg(collect_list("tail").alias("tails")).mapInArrow(
            mine_partition, schema
        )
    )


def frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int | None = None
) -> DataFrame:
    """Return ``(itemset, size, support)`` for every itemset contained in at least ``min_support`` baskets.

    Itemsets grow by one item per pass, using aggregations and joins. Once an itemset's tails are small
    enough, it leaves the loop and a single task mines all its extensions.
    """
    size_limit = math.inf if max_size is None else max_size
    baskets = ensure_materialized(baskets)
    results = [frequent_items(baskets, min_support)]
    projections = _item_projections(baskets, min_support)
    size = 1
    while size < size_limit:
        light_projections, heavy_projections = _split_by_weight(projections)
        results.append(_mine_in_tasks(light_projections, min_support, size_limit))
        if heavy_projections is None:
            break
        results.append(
            materialize(
                _count_and_filter_by_support(
                    _extend_itemsets(heavy_projections), min_support
                )
            )
        )
        projections = _next_projections(heavy_projections, results[-1])
        size = size + 1
    return reduce(DataFrame.union, results)


def apriori(baskets: DataFrame, min_support: int, checkpoint_dir: str) -> DataFrame:
    """Return the same result as ``frequent_itemsets``, mined strictly level by level (Agrawal and Srikant, 1994).

    Each completed level is stored as a version of ``checkpoint_dir/itemsets``. The directory is only valid for
    the same baskets and ``min_support``; an interrupted run resumes after its last completed level.
    """
    spark = baskets.sparkSession
    level_store = Versions(spark, f"{checkpoint_dir}/itemsets")
    projection_store = Versions(spark, f"{checkpoint_dir}/projections")
    size = projection_store.latest()
    if size < 0:
        baskets, size = ensure_materialized(baskets), 1
        level_store.write(size, frequent_items(baskets, min_support))
        projections = projection_store.write(
            size, _item_projections(baskets, min_support)
        )
    else:
        projections = projection_store.read(size)
    while not projections.isEmpty():
        size += 1
        level = level_store.write(
            size,
            _count_and_filter_by_support(_extend_itemsets(projections), min_support),
        )
        projections = projection_store.write(
            size, _next_projections(projections, level)
        )
    return level_store.read_all(frequent_items(baskets, min_support).schema)


def summarize_levels(itemsets: DataFrame) -> DataFrame:
    """Return ``(size, n_itemsets, n_items, max_support, total_support)``."""
    itemset_items = itemsets.select("size", "support", posexplode("itemset"))
    return itemset_items.groupBy("size").agg(
        expr("count_if(pos = 0) AS n_itemsets"),
        count_distinct("col").alias("n_items"),
        F.max("support").alias("max_support"),
        expr("sum(IF(pos = 0, support, 0)) AS total_support"),
    )
