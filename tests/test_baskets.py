"""Test the three itemset mining algorithms against brute force, plus closed itemsets and association rules."""

import random

import pytest

from starsift.operators.baskets import itemsets
from starsift.operators.baskets.itemsets import (
    apriori,
    frequent_itemsets,
    filter_large_baskets,
)
from starsift.operators.baskets.rules import association_rules, closed_itemsets
from starsift.operators.baskets.two_pass import two_pass_itemsets
from tests.support import brute_force
from tests.support.faults import stopped_before
from tests.support.results import assert_same_rows, collect_rows

_RNG = random.Random(0)
BASKETS = [
    {
        "hot",
        *_RNG.sample(["3", "28", "07", "7", "a:b", "", "é", "Z"], _RNG.randint(0, 7)),
    }
    for _ in range(45)
]
MIN_SUPPORT = 6


def make_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return spark.createDataFrame(rows, "basket int, item string")


def expected_itemsets(baskets=BASKETS):
    return [
        (list(s), len(s), support)
        for s, support in brute_force.frequent_itemsets(baskets, MIN_SUPPORT).items()
    ]


def test_prefix_mining_matches_brute_force(spark, any_limits):
    assert_same_rows(
        frequent_itemsets(make_baskets_df(spark, BASKETS), MIN_SUPPORT),
        expected_itemsets(),
    )


def test_projections_with_long_suffixes_respect_task_item_limit(spark, monkeypatch):
    original_mine = itemsets._mine_in_tasks
    item_counts = []

    def mine_spy(projections, *args):
        sizes_df = (
            projections.selectExpr("itemset", "size(tail) AS n")
            .groupBy("itemset")
            .sum("n")
        )
        item_counts.extend(n for _, n in collect_rows(sizes_df))
        return original_mine(projections, *args)

    monkeypatch.setattr(itemsets, "TASK_ITEMS", 40)
    monkeypatch.setattr(itemsets, "_mine_in_tasks", mine_spy)
    assert_same_rows(
        frequent_itemsets(make_baskets_df(spark, BASKETS), MIN_SUPPORT),
        expected_itemsets(),
    )
    assert max(item_counts) <= 40


@pytest.mark.parametrize("max_size", [1, 3])
def test_mining_respects_max_size(spark, any_limits, max_size):
    expected = [row for row in expected_itemsets() if row[1] <= max_size]
    assert_same_rows(
        frequent_itemsets(make_baskets_df(spark, BASKETS), MIN_SUPPORT, max_size),
        expected,
    )


def test_two_pass_mining_filters_false_positive_candidates(spark):
    candidates_df, frequent_df = two_pass_itemsets(
        make_baskets_df(spark, BASKETS), MIN_SUPPORT, n_chunks=3
    )
    assert_same_rows(frequent_df, expected_itemsets())
    assert {tuple(row.itemset) for row in candidates_df.collect()} > {
        tuple(row[0]) for row in expected_itemsets()
    }


def test_two_pass_mining_rejects_per_chunk_support_of_one(spark):
    with pytest.raises(ValueError, match="n_chunks"):
        two_pass_itemsets(
            make_baskets_df(spark, BASKETS), MIN_SUPPORT, n_chunks=MIN_SUPPORT
        )


def test_apriori_resumes_from_checkpoint_without_rereading_baskets(spark, tmp_path):
    with stopped_before("projections", version=3):
        apriori(make_baskets_df(spark, BASKETS), MIN_SUPPORT, str(tmp_path))
    assert_same_rows(
        apriori(make_baskets_df(spark, []), MIN_SUPPORT, str(tmp_path)),
        expected_itemsets(),
    )


def test_basket_containing_all_items_is_not_exploded_into_pairs(spark):
    baskets_df = spark.range(30_000).selectExpr(
        "explode(array(-1, id DIV 3)) AS basket", "id AS item"
    )
    counts_df = frequent_itemsets(baskets_df, 2).groupBy("size", "support").count()
    assert_same_rows(counts_df, [(1, 2, 30_000), (2, 2, 30_000), (3, 2, 10_000)])


def test_basket_size_threshold_is_exclusive(spark):
    assert {
        basket
        for basket, _ in collect_rows(
            filter_large_baskets(make_baskets_df(spark, ["ab", "abc"]), more_than=2)
        )
    } == {1}


def test_closed_and_maximal_itemsets_match_brute_force(spark):
    frequent = expected_itemsets()
    expected = []
    for itemset, size, support in frequent:
        superset_supports = [
            other_support
            for other, _, other_support in frequent
            if set(itemset) < set(other)
        ]
        expected += (
            []
            if support in superset_supports
            else [(itemset, size, support, not superset_supports)]
        )
    frequent_df = spark.createDataFrame(
        frequent, "itemset array<string>, size int, support bigint"
    )
    assert_same_rows(closed_itemsets(frequent_df), expected)


def test_rule_confidence_threshold_is_inclusive(spark):
    baskets_df = make_baskets_df(spark, ["ab"] * 4 + ["a", "b", "b", "c"])
    assert_same_rows(
        association_rules(baskets_df, 4, 0.8), [(["a"], "b", 4, 0.8, 0.8 / (6 / 8))]
    )
