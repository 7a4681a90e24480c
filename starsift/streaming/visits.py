"""Incremental computations over the stream of visits.

Visits are deduplicated in Spark's keyed state. Historical visits that are not held in state are looked up in tables
with ``n_buckets`` partitions. With more partitions, a small batch reads less data but writes more files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, explode

from starsift.operators.baskets.containment import as_itemset, find_containing_baskets
from starsift.operators.bloom import apply_bloom_filter
from starsift.operators.ranking import top_k_per_group
from starsift.operators.recommend.ratings import PAIR_COLUMNS
from starsift.operators.sets.overlap import changed_pairs
from starsift.operators.skew import skew_join
from starsift.sources import schemas
from starsift.sources.readers import read_candidate_sets
from starsift.sources.versions import KeyedTable, Versions, claim_checkpoint_dir
from starsift.streaming.baskets import update_baskets
from starsift.streaming.buckets import BucketedTable
from starsift.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    add_to_totals,
    deduplicate_stream,
    run,
)
from starsift.streaming.sources import stream_visits
from starsift.workspace import is_empty, materialize, project

# A business with more visitors than this is treated as a hot key. Affects which data is read, but not results.
CROWD_VISITORS = 1_000


def _stream_non_null_visits(spark: SparkSession, visits: str, pace: Pace) -> DataFrame:
    return stream_visits(spark, visits, pace).select(*PAIR_COLUMNS).dropna()


class _VisitHistory:
    """Historical visits bucketed by user and by business, with per-batch visit counts for each business."""

    def __init__(self, spark: SparkSession, output: str, n_buckets: int) -> None:
        self._by_user = BucketedTable(
            spark, f"{output}/by_user", schemas.PAIRS, "user_id", n_buckets
        )
        self._by_business = BucketedTable(
            spark, f"{output}/by_business", schemas.PAIRS, "business_id", n_buckets
        )
        self._counts = BucketedTable(
            spark,
            f"{output}/counts",
            "business_id string, n bigint",
            "business_id",
            n_buckets,
        )

    def append(self, new_visits: DataFrame, batch_id: int) -> None:
        self._by_user.append(new_visits, batch_id)
        self._by_business.append(new_visits, batch_id)
        self._counts.append(
            new_visits.groupBy("business_id").agg(count("*").alias("n")), batch_id
        )

    def around(
        self, new_visits: DataFrame, batch_id: int, min_common: int
    ) -> DataFrame:
        """Return the historical visits needed to compute edges for the users in ``new_visits``.

        Uses prefix filtering: two users with ``min_common`` shared businesses still share one after any
        ``min_common - 1`` are excluded. Up to that many hot businesses are therefore excluded per user, and only
        visitors of the remaining businesses are candidate neighbours. Visits to excluded businesses are looked
        up by candidate user, which avoids reading their full visitor lists.
        """
        user_history = self._by_user.lookup(new_visits, batch_id).select(*PAIR_COLUMNS)
        if not batch_id:
            return user_history
        baskets = materialize(user_history.union(new_visits))
        visitor_counts = (
            self._counts.lookup(baskets, batch_id)
            .groupBy("business_id")
            .agg(F.sum("n").alias("n"))
        )
        hot_visits = skew_join(
            baskets, visitor_counts.where(f"n > {CROWD_VISITORS}"), "business_id"
        )
        excluded_visits = top_k_per_group(
            hot_visits, ["user_id"], [desc("n"), "business_id"], min_common - 1
        )
        prefix_businesses = materialize(
            baskets.join(excluded_visits, list(PAIR_COLUMNS), "left_anti")
            .select("business_id")
            .distinct()
        )
        candidate_visits = self._by_business.lookup(prefix_businesses, batch_id).select(
            *PAIR_COLUMNS
        )
        excluded_businesses = materialize(
            baskets.select("business_id").subtract(prefix_businesses)
        )
        if is_empty(excluded_businesses):
            return user_history.union(candidate_visits).distinct()
        candidate_hot_visits = skew_join(
            self._by_user.lookup(candidate_visits, batch_id),
            excluded_businesses,
            "business_id",
        )
        return (
            user_history.union(candidate_visits)
            .union(candidate_hot_visits.select(*PAIR_COLUMNS))
            .distinct()
        )


def follow_user_graph(
    spark: SparkSession,
    min_common: int,
    visits: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    n_buckets: int = 32,
) -> DataFrame:
    """Append an edge to ``output/edges`` when two users first reach ``min_common`` shared businesses.

    An edge is new if the pair was below the threshold before the batch, so batches never read the stored edges.
    """
    claim_checkpoint_dir(spark, output, min_common=min_common, n_buckets=n_buckets)
    history = _VisitHistory(spark, output, n_buckets)
    edge_store = Versions(spark, f"{output}/edges")

    def write_new_edges(new_visits: DataFrame, batch_id: int) -> None:
        history.append(new_visits, batch_id)
        user_sets = (
            history.around(new_visits, batch_id, min_common)
            .selectExpr("*", "1")
            .union(new_visits.selectExpr("*", "0"))
        )
        user_sets = materialize(user_sets.toDF("id", "member", "value"))
        changed_users = new_visits.selectExpr("user_id AS id").distinct()
        pairs = changed_pairs(
            user_sets, changed_users, min_common, {"n_before": "value1 * value2"}
        )
        new_edges = pairs.where(f"n_before < {min_common}")
        edge_store.write(
            batch_id,
            new_edges.selectExpr("least(id1, id2) AS src", "greatest(id1, id2) AS dst"),
        )

    run(
        deduplicate_stream(_stream_non_null_visits(spark, visits, pace), *PAIR_COLUMNS),
        output,
        write_new_edges,
        pace,
    )
    return edge_store.read_all("src string, dst string")


def follow_set_support(
    spark: SparkSession,
    visits: str,
    candidate_sets: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    n_buckets: int = 32,
) -> DataFrame:
    """Maintain the support count of each candidate itemset of businesses.

    A user counts towards an itemset's support once, in the batch where their basket first contains all its items.
    The first batch writes every itemset, including those with zero support. Baskets of candidate businesses are
    kept in Spark's keyed state, so historical visits are read from files only for the rare users whose baskets
    exceed the state limit.
    """
    claim_checkpoint_dir(spark, output, overflow_buckets=n_buckets)
    raw_candidates = read_candidate_sets(spark, candidate_sets)
    candidates = materialize(
        raw_candidates.select("set_id", as_itemset("business_ids").alias("itemset"))
    )
    support_table = KeyedTable(
        spark, f"{output}/table", "set_id bigint, support bigint", ["set_id"]
    )
    overflow_table = BucketedTable(
        spark, f"{output}/overflow", schemas.PAIRS, "user_id", n_buckets
    )

    def update_support(baskets: DataFrame, batch_id: int) -> None:
        basket_items = project(baskets, "user_id AS basket", "business_id AS item")
        if not (
            overflow_visits := baskets.where("overflows").select(*PAIR_COLUMNS)
        ).isEmpty():
            overflow_table.append(overflow_visits, batch_id)
            basket_items = basket_items.union(
                overflow_table.lookup(overflow_visits, batch_id).select(*PAIR_COLUMNS)
            )
        matched_items = find_containing_baskets(candidates, basket_items).withColumn(
            "item", explode("itemset")
        )
        new_items = baskets.where("is_new").selectExpr(
            "user_id AS basket", "business_id AS item"
        )
        new_matches = matched_items.join(new_items, ["basket", "item"], "left_semi")
        increments = new_matches.groupBy("itemset").agg(
            count_distinct("basket").alias("support")
        )
        increments = skew_join(
            candidates, increments, "itemset", "inner" if batch_id else "left"
        ).fillna({"support": 0})
        add_to_totals(support_table, increments.drop("itemset"), batch_id)

    candidate_businesses = candidates.selectExpr(
        "explode(itemset) AS business_id"
    ).distinct()
    filtered_visits = apply_bloom_filter(
        _stream_non_null_visits(spark, visits, pace),
        candidate_businesses,
        "business_id",
    )
    run(
        update_baskets(deduplicate_stream(filtered_visits, *PAIR_COLUMNS)),
        output,
        update_support,
        pace,
    )
    return (
        candidates.select("set_id")
        .join(support_table.read(), "set_id", "left")
        .fillna({"support": 0})
    )
