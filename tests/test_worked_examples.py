"""Tests against hand-computed results on synthetic ratings.

Users a, b and c are perfectly correlated on businesses x, y and z, so every similarity among them is 1.
In the training data, only c has rated w, and d has rated only x.
"""

from starsift.operators.baskets.rules import recommend_by_rules
from starsift.operators.graph.communities import find_bridge_vertices
from starsift.operators.graph.model import Graph
from starsift.plans import collaborative
from tests.support import odd_tables
from tests.support.results import assert_same_rows

TRAIN_RATINGS = "ax1 ay2 az3  bx2 by3 bz4  cx3 cy4 cz5 cw2  dx4"
TEST_RATINGS = "dy5 aw2"


def reviews(ratings, date):
    return [
        (rating, rating[0], rating[1], float(rating[2]), "", date)
        for rating in ratings.split()
    ]


def test_hybrid_prediction_uses_each_fallback(spark, tmp_path):
    expected = [
        ("d", "y", 4.0, "item_based"),
        # User a's mean is 2 and user c rated w 1.5 below their own mean; the resulting 0.5 is clamped to 1.
        ("a", "w", 1.0, "user_based"),
        ("d", "w", 2.0, "business_mean"),
        ("d", "new", 4.0, "user_mean"),
        ("new", "new", 33 / 11, "global_mean"),
    ]
    tables = {
        "reviews": reviews(TRAIN_RATINGS, "2020"),
        "test_pairs": [row[:2] for row in expected],
        "user_averages": [],
    }
    assert_same_rows(
        collaborative.hybrid_rating_predict(spark, odd_tables.write(tables, tmp_path)),
        expected,
    )


def test_prediction_errors_and_top_k_hits_on_holdout_year(spark, tmp_path):
    data_dir = odd_tables.write(
        {"reviews": reviews(TRAIN_RATINGS, "2020") + reviews(TEST_RATINGS, "2023")},
        tmp_path,
    )
    expected_errors = [("item_based", 2, 1, 1.0, 1.0), ("user_based", 2, 1, 1.5, 1.5)]
    assert_same_rows(collaborative.cf_holdout_error(spark, data_dir), expected_errors)
    expected_hits = [
        ("popular", 3, 5, 2),
        ("item_based", 1, 2, 1),
        ("user_based", 2, 2, 1),
    ]
    assert_same_rows(
        collaborative.top_list_holdout_hits(spark, data_dir), expected_hits
    )


def test_rule_applies_when_basket_has_full_antecedent_and_lacks_consequent(spark):
    baskets = spark.createDataFrame(
        map(tuple, "ax ay bx bz cw".split()), "basket string, item string"
    )
    rules = [
        (["x"], "z", 0.6),
        (["x", "y"], "z", 0.9),
        (["x"], "w", 0.6),
        (["x"], "v", 0.6),
    ]
    rules = spark.createDataFrame(
        rules, "antecedent array<string>, consequent string, confidence double"
    )
    expected = [
        ("a", 1, "z", 0.9),
        ("a", 2, "v", 0.6),
        ("b", 1, "v", 0.6),
        ("b", 2, "w", 0.6),
    ]
    assert_same_rows(recommend_by_rules(baskets, rules, 2), expected)


def test_bridge_vertices_report_edge_and_community_counts(spark):
    graph = Graph(
        spark.createDataFrame(map(tuple, "ab bc bd be cd".split()), ["src", "dst"])
    )
    communities = spark.createDataFrame(
        zip("abcde", "aacce", strict=True), ["id", "community"]
    )
    expected = [
        ("b", "a", 4, 3, 2),
        ("c", "c", 2, 1, 1),
        ("d", "c", 2, 1, 1),
        ("e", "e", 1, 1, 1),
    ]
    assert_same_rows(find_bridge_vertices(graph, communities), expected)
