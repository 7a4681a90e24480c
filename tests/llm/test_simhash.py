"""Tests for SimHash near-duplicate grouping and the vantage-point trees used to find close pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import vantage_trees
from starsift.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df
from tests.support.results import assert_same_rows, collect_rows


def make_clustered_fingerprints(n_clusters):
    """Generate chains of fingerprints a few bits apart, plus a skewed group that shares its upper 32 bits."""
    rng = random.Random(1)
    fingerprints = {rng.getrandbits(32) for _ in range(n_clusters)}
    for _ in range(n_clusters):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(
                fingerprint := fingerprint
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    return np.array(sorted(fingerprints), np.uint64)


@pytest.mark.parametrize("max_distance", [3, 6])
def test_edges_match_pairs_within_hamming_distance(session, max_distance):
    fingerprints = np.sort(make_clustered_fingerprints(120).view(np.int64))
    expected = [
        (a, b)
        for a, b in combinations(fingerprints.tolist(), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert_same_rows(
        find_fingerprint_edges(
            session.createDataFrame(pa.table({"fingerprint": fingerprints})),
            max_distance,
        ),
        expected,
    )


def test_shard_size_and_replication_are_bounded():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 400_000, np.uint64)
    tree = vantage_trees.fit(fingerprints[::256], vantage_trees.HALF_MASKS[0], 3, 32)
    shard_sizes = np.bincount(
        np.concatenate(
            [leaves for leaves, _ in vantage_trees.route(tree, fingerprints)]
        )
    )
    assert shard_sizes.max() < len(fingerprints) / 10 and shard_sizes.sum() < 3.5 * len(
        fingerprints
    )


def test_edge_case_groups_match_brute_force(session, odd_rows):
    actual = collect_rows(find_near_duplicate_groups(make_docs_df(session, odd_rows)))
    assert (
        len({fingerprint for _, fingerprint, group_id in actual if group_id == 50}) > 1
    )
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        brute_force.simhash_groups(odd_rows),
    )


def test_keeps_one_row_per_group(spark, odd_rows):
    docs_df = make_docs_df(spark, odd_rows)
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, group_id in brute_force.simhash_groups(odd_rows)
        if doc_id == group_id
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(doc_id, "fingerprint") for doc_id, _ in representatives],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).collect() == []
