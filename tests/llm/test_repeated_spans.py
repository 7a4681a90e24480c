"""Tests for repeated byte span removal and the underlying suffix sort."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm.repeated_spans import remove_repeated_spans
from starsift.llm.suffix_sort import deep_shallow_sort
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df
from tests.support.results import assert_same_rows


@given(
    st.lists(
        st.dictionaries(st.integers(0, 49), st.sampled_from([1, 200]), max_size=3),
        min_size=1,
    )
)
def test_deep_shallow_sort_orders_strings_with_long_common_prefixes(mutations):
    strings = [
        bytes(mutation.get(offset, 0) for offset in range(50)) for mutation in mutations
    ]
    result = deep_shallow_sort(np.array([list(string) for string in strings], np.uint8))
    sorted_strings = [strings[row] for row in np.argsort(result.places)]
    assert sorted_strings == sorted(strings)
    lcp_lengths = [
        max(n for n in range(51) if a[:n] == b[:n])
        for a, b in zip(sorted_strings, sorted_strings[1:])
    ]
    assert result.shared.tolist() == [0, *lcp_lengths]


def test_edge_case_documents_match_brute_force(session, odd_rows):
    assert_same_rows(
        remove_repeated_spans(make_docs_df(session, odd_rows)),
        brute_force.repeated_spans(odd_rows, 100),
    )


@pytest.mark.parametrize("length", [1, 13])
def test_repetitive_two_letter_texts_match_brute_force(session, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(60)]
    assert_same_rows(
        remove_repeated_spans(make_docs_df(session, rows), length),
        brute_force.repeated_spans(rows, length),
    )


def test_repeated_span_must_reach_min_length_within_one_document(spark):
    rows = [(1, "abcdefgh"), (2, "ijklmnop"), (3, "fghijk-abcde-cdefgh")]
    expected = [
        (1, 8, [], b"abcdefgh"),
        (2, 8, [], b"ijklmnop"),
        (3, 19, [{"start": 13, "end": 19}], b"fghijk-abcde-"),
    ]
    assert_same_rows(remove_repeated_spans(make_docs_df(spark, rows), 6), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_docs_df(spark, [])).collect() == []
