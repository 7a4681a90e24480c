"""Test frequent sequence mining against brute-force subsequence counts."""

import random
from collections import Counter
from itertools import combinations

from starsift.operators.baskets.sequences import first_review_days, frequent_sequences
from tests.support.results import assert_same_rows

_RNG = random.Random(0)
HISTORIES = [
    {
        name: i + _RNG.randint(1, 3)
        for i, name in enumerate(["é", "hot", "", "Z", "z"])
        if _RNG.random() < 0.8
    }
    for _ in range(40)
]


def make_first_reviews_df(spark, rows):
    return first_review_days(
        spark.createDataFrame(rows, "user_id string, business_id string, date string")
    )


def test_frequent_sequences_match_brute_force(spark, any_limits):
    support_counts = Counter(
        sequence
        for days in HISTORIES
        for size in range(2, len(days) + 1)
        for sequence in combinations(sorted(days, key=days.get), size)
        if len({days[name] for name in sequence}) == size
    )
    expected = [
        (list(sequence), len(sequence), support)
        for sequence, support in support_counts.items()
        if support >= 3
    ]
    assert max(size for _, size, _ in expected) >= 4
    rows = [
        (f"u{n}", name, f"2020-01-0{day}")
        for n, days in enumerate(HISTORIES)
        for name, day in days.items()
    ]
    assert_same_rows(
        frequent_sequences(make_first_reviews_df(spark, rows), 3), expected
    )


def test_uses_earliest_valid_date_and_treats_same_day_reviews_as_unordered(spark):
    dates = {
        "a": ["2020-03-01 23:00:00", "2020-03-01 23:00:00", "2021-01-01"],
        "b": ["2020-02-30", "2020-03-02 08:00:00", "", None],
        "c": ["2020-03-02 09:00:00"],
        None: ["2020-01-01"],
    }
    rows = [
        (user, name, date)
        for user in ("u", None)
        for name in dates
        for date in dates[name]
    ]
    assert_same_rows(
        frequent_sequences(make_first_reviews_df(spark, rows), 1),
        [(["a", "b"], 2, 1), (["a", "c"], 2, 1)],
    )


def test_max_size_limits_sequence_length(spark):
    rows = [("u", name, f"2020-01-0{day}") for day, name in enumerate("abc", 1)]
    expected = [(list(pair), 2, 1) for pair in combinations("abc", 2)]
    assert_same_rows(
        frequent_sequences(make_first_reviews_df(spark, rows), 1, max_size=2), expected
    )


def test_avoids_pair_explosion_around_popular_business(spark):
    # User -1 reviews every business, and all users review business -1 after the even IDs and before the odd IDs.
    reviews_df = spark.range(40_000).selectExpr(
        "explode(array(-1, id)) AS user_id", "id AS business_id", "id % 2 * 2 AS day"
    )
    sequences_df = frequent_sequences(
        reviews_df.union(spark.range(-1, 40_000).selectExpr("id", "-1", "1")), 2
    )
    assert_same_rows(sequences_df.groupBy("size", "support").count(), [(2, 2, 40_000)])
