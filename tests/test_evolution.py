"""Test community evolution against a reference implementation that rebuilds the graph for each year."""

import re
from collections import Counter
from itertools import combinations

from starsift.operators.graph.evolution import community_evolution
from starsift.plans import graphs
from starsift.sources.dataset import Dataset
from tests.support import brute_force, limits
from tests.support.results import assert_same_rows, run_sql


def reference_label_propagation(adjacency):
    labels = {vertex: vertex for vertex in adjacency}
    for _ in range(5):
        votes = {
            vertex: Counter(labels[neighbour] for neighbour in neighbours)
            for vertex, neighbours in adjacency.items()
        }
        labels = {
            vertex: min((-n, label) for label, n in counts.items())[1]
            for vertex, counts in votes.items()
        }
    return brute_force.group(
        (label, vertex) for vertex, label in labels.items()
    ).values()


def reference_evolution(reviews, min_common):
    valid_reviews = [
        row for row in reviews if None not in row and re.match("[0-9]{4}", row[2])
    ]
    rows, previous_labels = [], {}
    for year in sorted({date[:4] for _, _, date in valid_reviews}):
        baskets = brute_force.group(
            (user, business)
            for user, business, date in valid_reviews
            if date[:4] <= year
        )
        active_users = [
            user for user, basket in baskets.items() if len(basket) >= min_common
        ]
        edges = [
            (a, b)
            for a, b in combinations(active_users, 2)
            if len(baskets[a] & baskets[b]) >= min_common
        ]
        communities = reference_label_propagation(brute_force.neighbours(edges))
        for members in communities:
            overlaps = Counter(
                previous_labels[member]
                for member in members
                if member in previous_labels
            )
            neg_overlap, predecessor = min(
                ((-n, label) for label, n in overlaps.items()), default=(0, None)
            )
            n_new = len(members) - overlaps.total()
            rows.append(
                (
                    int(year),
                    min(members),
                    len(members),
                    n_new,
                    len(overlaps),
                    predecessor,
                    -neg_overlap,
                )
            )
        previous_labels = {
            member: min(members) for members in communities for member in members
        }
    return rows


def load_expected_evolution(data_dir, min_common):
    expected = reference_evolution(
        run_sql(data_dir, "SELECT user_id, business_id, date FROM reviews")[1],
        min_common,
    )
    assert any(row[5] is not None for row in expected)
    return expected


def test_evolution_matches_yearly_recomputation(spark, sample_dir):
    assert_same_rows(
        graphs.community_evolution(spark, sample_dir),
        load_expected_evolution(sample_dir, 7),
    )


def test_evolution_handles_dirty_reviews_when_all_keys_are_hot(spark, odd_dir):
    with limits.tiny(True):
        assert_same_rows(
            community_evolution(Dataset(spark, odd_dir).reviews, 3),
            load_expected_evolution(odd_dir, 3),
        )


def test_evolution_reports_merges_and_years_without_new_edges(spark):
    reviews = [(user, "x", "0999") for user in "abc"] + [
        (user, "y", "2001-01-01") for user in "def"
    ]
    reviews += [("a", "x", "2005")] + [(user, "z", "20100") for user in "abcdefg"]
    reviews += [
        ("h", "z", None),
        ("i", "z", "201"),
        (None, "z", "2020"),
        ("j", "z", "٢٠١٠"),
    ]
    actual_df = community_evolution(
        spark.createDataFrame(reviews, ["user_id", "business_id", "date"]), min_common=1
    )
    expected = [
        (999, "a", 3, 3, 0, None, 0),
        (2001, "a", 3, 0, 1, "a", 3),
        (2001, "d", 3, 3, 0, None, 0),
    ]
    expected += [
        (2005, "a", 3, 0, 1, "a", 3),
        (2005, "d", 3, 0, 1, "d", 3),
        (2010, "a", 7, 1, 2, "a", 3),
    ]
    assert_same_rows(actual_df, expected)
