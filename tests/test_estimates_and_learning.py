"""Test sketch estimates against exact counts, and trained models on held-out data."""

import math
import random
from statistics import mean

import pytest
from starsift.operators.words import dominant_words
from starsift.plans import reviews, reviews_sql
from starsift.plans.common_sql import TAGS
from starsift.sources.dataset import Dataset
from tests.support.results import collect_rows, run_sql


def rmse(pairs):
    return math.sqrt(mean((actual - predicted) ** 2 for actual, predicted in pairs))


def test_approx_distinct_reviewers_per_category_are_within_three_percent(
    spark, sample_dir
):
    sql = f"""WITH {TAGS} SELECT category, count(*), count(DISTINCT user_id)
              FROM reviews JOIN tags USING (business_id) WHERE user_id IS NOT NULL GROUP BY 1"""
    estimates = sorted(
        collect_rows(reviews.approx_category_reviewers(spark, sample_dir))
    )
    assert estimates == [
        (*row[:2], pytest.approx(row[2], rel=0.03))
        for row in sorted(run_sql(sample_dir, sql)[1])
    ]


@pytest.mark.parametrize("share", [0.001, 0.01])
def test_dominant_word_counts_are_within_error_bounds(spark, sample_dir, share):
    dataset = Dataset(spark, sample_dir)
    exact = {word: n for word, n, _ in run_sql(sample_dir, reviews_sql.WORD_COUNTS)[1]}
    threshold = share * sum(exact.values())
    estimates = dict(
        collect_rows(dominant_words(dataset.reviews, dataset.stopwords, share))
    )
    assert (
        set()
        < {word for word, n in exact.items() if n >= threshold}
        <= estimates.keys()
    )
    assert all(
        exact[word] >= threshold / 2 and abs(n - exact[word]) <= threshold / 4
        for word, n in estimates.items()
    )
