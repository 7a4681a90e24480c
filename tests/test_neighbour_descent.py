"""Tests for approximate nearest-neighbour profile search on catalogs with a fixed-size vocabulary."""

import numpy as np
import pyarrow as pa
import pytest

from starsift.operators.recommend.neighbour_descent import (
    DescentConfig,
    match_within_catalog,
)
from starsift.workspace import materialize


def make_clustered_profiles(spark, n_profiles, seed=0):
    """Build clusters of six profiles that share 60 of 500 terms, plus up to 30 more each, sampled using ``seed``."""
    shared_terms = (
        np.random.default_rng(99)
        .random((n_profiles // 6, 500))
        .argsort()[:, :60]
        .repeat(6, axis=0)
    )
    terms = np.hstack(
        [shared_terms, np.random.default_rng(seed).integers(500, size=(n_profiles, 30))]
    )
    df = spark.createDataFrame(
        pa.table({"id": np.arange(n_profiles), "terms": list(terms)})
    )
    return materialize(
        df.repartition(8).selectExpr(
            "string(id) AS id", "array_distinct(terms) AS terms"
        )
    )


def make_self_matches(profiles_df):
    return profiles_df.selectExpr("id", "id AS match_id")


def test_finds_matches_when_a_third_of_profiles_are_duplicates(spark):
    catalog_df = make_clustered_profiles(spark, 1_200).selectExpr(
        "id", "IF(id % 3 = 0, sequence(0L, 59), terms) AS terms"
    )
    result = match_within_catalog(
        catalog_df, 5, DescentConfig(n_trees=2, block_profiles=50, min_gain=1)
    )
    assert (
        result.matches.where("id % 3 = 0 AND sim = 1 AND id <> match_id").count()
        == 5 * 400
    )


def test_config_rejects_zero_trees():
    with pytest.raises(ValueError, match="positive"):
        DescentConfig(n_trees=0)
