"""Test exact set overlap search and MinHash against brute-force pairwise comparison."""

import random
from statistics import mean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.jobs.similarity import find_similar_businesses
from starsift.operators.sets import minhash, overlap
from starsift.operators.sets.neighbours import cluster_sets, nearest_sets
from starsift.operators.sets.overlap import (
    OverlapThreshold,
    changed_pairs,
    overlapping_pairs,
)
from starsift.operators.sets.tiles import bucket_matches
from starsift.plans import similarity
from tests.support import brute_force, limits
from tests.support.results import assert_same_rows, collect_rows, run_sql


def make_sets_df(spark, sets):
    return spark.createDataFrame(
        [(key, member) for key in sets for member in sets[key]], "id int, member int"
    )


def expected_similar_pairs(sets, threshold):
    return [
        (a, b, n1, n2, common)
        for a, b, n1, n2, common in brute_force.overlaps(sets)
        if common >= threshold.min_common
        and common / (n1 + n2 - common) >= threshold.min_jaccard
        and min(n1, n2) >= threshold.min_size
    ]


def make_skewed_sets():
    rng = random.Random(0)
    sets = {
        key: {int(rng.paretovariate(0.4)) % 60 for _ in range(rng.randint(1, 20))}
        for key in range(50)
    }
    return sets | {50: set(range(60)), 51: set(range(5, 55)), 52: sets[0]}


@pytest.fixture(scope="module")
def sample_sets(sample_dir):
    return brute_force.group(
        run_sql(sample_dir, "SELECT business_id, user_id FROM reviews")[1]
    )


@pytest.fixture(scope="module")
def sample_jaccard(sample_sets):
    return {
        (a, b): common / (n1 + n2 - common)
        for a, b, n1, n2, common in brute_force.overlaps(sample_sets)
    }


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    extra=st.dictionaries(st.integers(60, 70), st.sets(st.integers(0, 12), min_size=1)),
    threshold=st.builds(
        OverlapThreshold,
        st.integers(1, 5),
        st.sampled_from([0, 0.05, 0.25, 1 / 3, 1]),
        st.integers(1, 4),
    ),
)
def test_overlap_search_is_exact_at_any_threshold(spark, extra, threshold):
    sets = make_skewed_sets() | extra
    with limits.tiny():
        assert_same_rows(
            overlapping_pairs(make_sets_df(spark, sets), threshold),
            expected_similar_pairs(sets, threshold),
        )


def test_jaccard_threshold_is_inclusive(spark):
    sets = {1: set(range(1, 11)), 2: set(range(10, 21)), 3: set(range(20, 31))}
    assert collect_rows(
        overlapping_pairs(make_sets_df(spark, sets), OverlapThreshold(min_jaccard=0.05))
    ) == [(1, 2, 10, 11, 1)]


@pytest.mark.parametrize("parts", [3, 10, 20])
def test_min_overlap_bound_is_tight_for_any_set_sizes(spark, parts):
    threshold = OverlapThreshold(min_jaccard=1 / parts)
    sizes_df = spark.range(1, 100_000).selectExpr("id AS n1", "id + id % 2 * id AS n2")
    bounds_df = sizes_df.selectExpr("*", f"{threshold.least_common()} AS bound")
    assert bounds_df.where(
        f"NOT {threshold.met('bound')} OR {threshold.met('(bound - 1)')}"
    ).isEmpty()


@pytest.mark.parametrize(
    "threshold",
    [OverlapThreshold(min_common=2), OverlapThreshold(min_jaccard=0.25, min_size=3)],
)
def test_member_of_every_set_is_counted_but_not_used_as_join_key(
    spark, monkeypatch, threshold
):
    match_dfs = []
    monkeypatch.setattr(
        overlap,
        "bucket_matches",
        lambda *args: match_dfs.append(bucket_matches(*args)) or match_dfs[-1],
    )
    sets_df = spark.range(20_000).selectExpr(
        "id", "explode(array(-1, id DIV 2, 20000 + id)) AS member"
    )
    assert collect_rows(
        overlapping_pairs(sets_df, threshold).groupBy("n_common").count()
    ) == [(2, 10_000)]
    assert match_dfs[0].count() == 10_000


@pytest.mark.parametrize("n_listed", [0, 6, 64])
def test_pair_sums_are_independent_of_listed_members_limit(
    spark, monkeypatch, n_listed
):
    monkeypatch.setattr(overlap, "RARE_MEMBER_SETS", 2)
    monkeypatch.setattr(overlap, "LISTED_MEMBERS", n_listed)
    sets = make_skewed_sets()
    threshold = OverlapThreshold(min_common=3)
    values_df = make_sets_df(spark, sets).selectExpr("*", "100 * id + member AS value")
    sum_exprs = {"first": "value1", "odd_second": "IF(value2 % 2 = 1, value2, NULL)"}
    expected = []
    for a, b, *counts in expected_similar_pairs(sets, threshold):
        shared = sets[a] & sets[b]
        odd_values = [100 * b + member for member in shared if member % 2]
        expected.append(
            (
                a,
                b,
                *counts,
                sum(100 * a + member for member in shared),
                sum(odd_values) if odd_values else None,
            )
        )
    assert_same_rows(overlapping_pairs(values_df, threshold, sum_exprs), expected)


def test_changed_pairs_returns_pairs_involving_a_changed_set(spark, any_limits):
    sets = make_skewed_sets()
    changed_ids = {0, 7, 8, 51}
    threshold = OverlapThreshold(min_common=3)
    pairs_df = changed_pairs(
        make_sets_df(spark, sets),
        spark.createDataFrame(changed_ids, "int").toDF("id"),
        min_common=3,
    )
    expected = [
        (a, b, common)
        for a, b, _, _, common in expected_similar_pairs(sets, threshold)
        if changed_ids & {a, b}
    ]
    assert_same_rows(
        pairs_df.selectExpr("least(id1, id2)", "greatest(id1, id2)", "n_common"),
        expected,
    )


def test_neighbours_and_clusters_are_exact_with_many_duplicate_sets(spark, any_limits):
    sets = make_skewed_sets()
    sets |= {key: sets[key % 4] for key in range(60, 90)}
    similar_pairs = [
        (a, b, common / (n1 + n2 - common))
        for a, b, n1, n2, common in expected_similar_pairs(sets, OverlapThreshold())
    ]
    neighbours = brute_force.group(
        (a, (-sim, b)) for x, y, sim in similar_pairs for a, b in ((x, y), (y, x))
    )
    top_neighbours = [
        (a, rank, b, -sim)
        for a in neighbours
        for rank, (sim, b) in enumerate(sorted(neighbours[a])[:3], 1)
    ]
    assert_same_rows(nearest_sets(make_sets_df(spark, sets), k=3), top_neighbours)
    clusters = brute_force.components(
        [(a, b) for a, b, sim in similar_pairs if sim >= 0.5], sets
    )
    assert_same_rows(
        cluster_sets(make_sets_df(spark, sets), 0.5).drop("size"), clusters.items()
    )


def test_nearest_sets_avoids_pair_explosion_on_duplicate_sets(spark):
    sets_df = spark.range(50_000).selectExpr("id", "explode(array(1, 2, 3)) AS member")
    counts_df = nearest_sets(sets_df, k=1).groupBy("neighbour_id", "sim").count()
    assert_same_rows(counts_df, [(0, 1.0, 49_999), (1, 1.0, 1)])


def test_threshold_rejects_zero_min_common():
    with pytest.raises(ValueError, match="min_common"):
        OverlapThreshold(min_common=0)


@pytest.mark.parametrize("rows", [1, 2])
def test_lsh_with_enough_bands_matches_brute_force(spark, any_limits, rows):
    sets = make_skewed_sets()
    threshold = OverlapThreshold(min_common=2, min_jaccard=0.3)
    assert_same_rows(
        minhash.lsh_pairs(make_sets_df(spark, sets), threshold, 150, rows),
        expected_similar_pairs(sets, threshold),
    )


@pytest.mark.parametrize(("bands", "rows"), [(130, 1), (25, 4)])
def test_band_candidates_are_pairs_with_a_matching_signature_band(
    spark, any_limits, bands, rows
):
    sets = make_skewed_sets()
    sets_df = make_sets_df(spark, sets)
    signatures = {
        key: values
        for key, _, values in collect_rows(
            minhash.compute_signatures(sets_df, bands * rows)
        )
    }
    expected = []
    for a, b, *_ in brute_force.overlaps(sets):
        matching_bands = [
            n
            for n in range(bands)
            if signatures[a][n * rows :][:rows] == signatures[b][n * rows :][:rows]
        ]
        expected += (
            [(a, b, len(matching_bands), matching_bands[0])] if matching_bands else []
        )
    assert_same_rows(minhash.band_candidates(sets_df, bands, rows), expected)


def test_signatures_estimate_jaccard(spark, sample_dir, sample_sets, sample_jaccard):
    rows = collect_rows(similarity.minhash_signatures(spark, sample_dir))
    assert {key: (n, len(values)) for key, n, values in rows} == {
        key: (len(s), 100) for key, s in sample_sets.items()
    }
    signatures = {key: values for key, _, values in rows}

    def compute_error(a, b):
        return abs(
            sum(x == y for x, y in zip(signatures[a], signatures[b], strict=True)) / 100
            - sample_jaccard[a, b]
        )

    assert (
        mean(compute_error(*pair) for pair, sim in sample_jaccard.items() if sim >= 0.2)
        < 0.04
    )
    assert all(
        compute_error(*pair) == 0
        for pair, sim in sample_jaccard.items()
        if sim in (0, 1)
    )
    subset_pairs = [
        (a, b) for a, b in sample_jaccard if sample_sets[a] < sample_sets[b]
    ]
    assert subset_pairs and all(
        x >= y
        for a, b in subset_pairs
        for x, y in zip(signatures[a], signatures[b], strict=True)
    )


def test_four_row_bands_separate_similar_from_dissimilar_pairs(
    spark, sample_dir, sample_jaccard
):
    candidates = {
        (a, b): n_bands
        for a, b, n_bands in collect_rows(
            similarity.lsh_band_candidates(spark, sample_dir)
        )
    }
    assert all(
        candidates[pair] == 25 for pair, sim in sample_jaccard.items() if sim == 1
    )
    assert (
        mean(
            pair in candidates for pair, sim in sample_jaccard.items() if 0.5 <= sim < 1
        )
        > 0.6
    )
    assert (
        mean(
            pair in candidates for pair, sim in sample_jaccard.items() if 0 < sim < 0.1
        )
        < 0.02
    )
    assert all(sample_jaccard[pair] > 0 for pair in candidates)


def test_100_hashes_reach_99_percent_recall_without_false_positives(
    spark, sample_dir, sample_jaccard, tmp_path
):
    expected = {(*pair, sim) for pair, sim in sample_jaccard.items() if sim >= 0.05}
    actual = collect_rows(
        find_similar_businesses(
            spark, f"{sample_dir}/reviews.parquet", str(tmp_path / "out")
        )
    )
    assert set(actual) <= expected and len(set(actual)) == len(actual) >= 0.99 * len(
        expected
    )


def test_recall_increases_with_hash_count(spark, sample_dir, sample_jaccard):
    rows = sorted(similarity.lsh_recall_sweep(spark, sample_dir).collect())
    for row, min_recall in zip(rows, [0.95, 0.99, 0.999], strict=True):
        assert row.n_true == sum(sim >= 0.05 for sim in sample_jaccard.values())
        assert min_recall <= row.recall == row.n_found / row.n_true <= 1
        assert (
            row.n_found
            <= row.n_candidates
            <= sum(sim > 0 for sim in sample_jaccard.values())
        )


def test_lsh_results_are_independent_of_hot_bucket_threshold(spark):
    sets = make_skewed_sets()
    threshold = OverlapThreshold(min_common=1, min_jaccard=0.1)
    baseline = collect_rows(
        minhash.lsh_pairs(make_sets_df(spark, sets), threshold, bands=3)
    )
    assert len(baseline) < len(expected_similar_pairs(sets, threshold))
    with limits.tiny():
        assert_same_rows(
            minhash.lsh_pairs(make_sets_df(spark, sets), threshold, bands=3), baseline
        )


def test_recall_counts_duplicate_sets_without_enumerating_pairs(spark):
    duplicates_df = spark.range(100_000).selectExpr(
        "id", "explode(array('a', 'b', string(id % 2))) AS member"
    )
    n_pairs = 100_000 * 99_999 // 2
    assert collect_rows(
        minhash.recall_by_hash_count(duplicates_df, OverlapThreshold(1, 0.5), [50])
    ) == [(50, *[n_pairs] * 3, 1.0)]
