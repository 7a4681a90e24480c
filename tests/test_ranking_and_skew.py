"""Tests for salted joins, running totals, dense indexing and top-k selection."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from starsift.operators.ranking import (
    build_dense_index,
    join_top_entries,
    with_running_totals,
    top_k,
)
from starsift.operators.skew import HotKeys, skew_join, two_sided_skew_join
from tests.support.results import assert_same_rows, collect_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, any_limits, how):
    skewed_df = spark.createDataFrame(
        [("hot", 1)] * 30 + [(None, 2)] * 9 + [("cold", 3), ("lost", 4)],
        "key string, n int",
    )
    lookup_df = spark.createDataFrame(
        [("hot", "a"), ("hot", "b"), ("cold", "c"), (None, "d")],
        "key string, value string",
    )
    assert_same_rows(
        skew_join(skewed_df, lookup_df, "key", how),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_two_sided_skew_join_matches_plain_join(spark, any_limits):
    left_df = spark.createDataFrame(
        enumerate("a" * 20 + "b" * 20 + "cd"), "left_row int, key string"
    )
    right_df = spark.createDataFrame(
        enumerate("a" * 20 + "b" + "c" * 20 + "e" * 20), "right_row int, key string"
    )
    joined_df = two_sided_skew_join(
        left_df, right_df, "key", HotKeys(left_df, "key"), HotKeys(right_df, "key")
    )
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key")))


def test_salting_spreads_duplicate_hot_key_rows_across_partitions(
    unmerged_spark, monkeypatch
):
    monkeypatch.setattr("starsift.operators.skew.HOT_KEY_ROWS", 300)
    skewed_df = unmerged_spark.range(30_000, numPartitions=64).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = unmerged_spark.range(30_000).toDF("key")

    def get_max_partition_size(df):
        sizes_df = df.withColumn("task", spark_partition_id()).groupBy("task").count()
        return max(size for _, size in sizes_df.collect())

    assert HotKeys(skewed_df, "key") and not HotKeys(lookup_df, "key")
    assert get_max_partition_size(skewed_df.join(lookup_df, "key")) > 10_000
    assert get_max_partition_size(skew_join(skewed_df, lookup_df, "key")) < 6_000


def test_running_totals_accumulate_across_partitions(unmerged_spark):
    totals_df = with_running_totals(
        unmerged_spark.range(500).repartition(5), "id", {"total": "id"}
    )
    assert_same_rows(totals_df, enumerate(accumulate(range(500))))


def test_dense_index_orders_by_code_point(unmerged_spark):
    values = ["b", "B", "", "\U0001f600", "Ａ", "28", "3"]
    df = unmerged_spark.createDataFrame(
        [(value,) for value in [*values, "b", None]], "value string"
    )
    assert_same_rows(
        build_dense_index(df, "value", "number"),
        [(value, n) for n, value in enumerate(sorted(values))],
    )


def test_top_k_breaks_ties_by_name(spark):
    df = spark.createDataFrame(
        [("c", 2), ("b", 2), ("a", 1), ("d", 3)], "name string, n int"
    )
    assert collect_rows(top_k(df, "n", "name", 2)) == [(1, "d", 3), (2, "b", 2)]


def test_join_top_entries_limits_each_request_to_its_depth(spark, any_limits):
    entries_df = spark.createDataFrame(
        [("long", n) for n in range(40)] + [("short", 0)], "list string, entry int"
    )
    requests = [
        (name, depth)
        for name in ("long", "short", "missing")
        for depth in (1, 2, 3, 4, 7, 8, 99)
    ]
    requests_df = spark.createDataFrame(
        requests, "list string, depth bigint"
    ).withColumn("wanted", col("depth"))
    lengths = {"long": 40, "short": 1, "missing": 0}
    expected = [
        (name, depth, entry)
        for name, depth in requests
        for entry in range(min(depth, lengths[name]))
    ]
    assert_same_rows(
        join_top_entries(requests_df, entries_df, "list", ["entry"]), expected
    )


def test_join_top_entries_replicates_only_hot_tiers(spark, monkeypatch):
    replicated_counts = []
    original_repeat = HotKeys.repeat

    def count_and_repeat(*args):
        replicated_counts.append(original_repeat(*args).count())
        return original_repeat(*args)

    monkeypatch.setattr("starsift.operators.skew.HOT_KEY_ROWS", 1000)
    monkeypatch.setattr(HotKeys, "repeat", count_and_repeat)
    requests_df = spark.range(2000).selectExpr(
        "id AS reader", "0 AS list", "3 AS depth"
    )
    entries_df = spark.range(1000).selectExpr("id AS entry", "0 AS list")
    assert (
        join_top_entries(requests_df, entries_df, "list", ["entry"]).count() == 2000 * 3
    )
    assert 1000 < sum(replicated_counts) <= 1000 + 3 * 32
