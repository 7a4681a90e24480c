"""Tests for line deduplication and the underlying edit-distance join."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    banded_distance,
    compute_sketches,
)
from starsift.llm.line_dedup import dedup_lines, remove_duplicate_lines
from starsift.llm.segment_join import SAMPLE_LINES, EarliestMatches, EditBudget
from tests.llm import brute_force
from tests.llm.corpus import FOOTER, make_docs_df
from tests.support.results import assert_same_rows


def apply_random_edits(line, rng, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@settings(max_examples=1000, deadline=None)
@given(
    st.text("ab😀", max_size=30), st.integers(), st.integers(0, 6), st.integers(0, 4)
)
def test_distance_and_filters_match_reference(line, seed, n_edits, limit):
    shorter, longer = sorted(
        [line, apply_random_edits(line, random.Random(seed), n_edits)], key=len
    )
    distance = brute_force.edit_distance(shorter, longer, limit)
    assert (
        banded_distance(shorter, longer, limit)
        == banded_distance(longer, shorter, limit)
        == distance
    )

    budget = EditBudget(max_edits=limit, chars_per_edit=2)
    if distance <= budget.allowed(len(shorter)):
        segments = {
            (p.slot, shorter[p.start : p.end])
            for p in budget.probes(len(shorter))
            if p.is_segment
        }
        assert segments & {
            (p.slot, longer[p.start : p.end]) for p in budget.probes(len(longer))
        }
        a, b = compute_sketches([shorter, longer]).T
        assert np.bitwise_count(a ^ b).max() <= SKETCH_BITS_PER_EDIT * distance


def test_edge_cases_and_near_duplicates_match_reference(session, odd_rows):
    rng = random.Random(2)
    base_lines = [FOOTER, FOOTER[:20], FOOTER[:40]]
    rows = odd_rows + [
        (
            100 + n,
            "\n".join(apply_random_edits(s, rng, rng.randrange(5)) for s in base_lines),
        )
        for n in range(60)
    ]
    assert_same_rows(
        dedup_lines(make_docs_df(session, rows)),
        brute_force.deduplicate_lines(rows, *EditBudget()),
    )


@pytest.mark.parametrize("block_chars", [3000, 10**6])
def test_partitions_templated_lines_by_variable_segment(
    spark, monkeypatch, block_chars
):
    monkeypatch.setattr("starsift.llm.line_dedup.BLOCK_CHARS", block_chars)
    rng = random.Random(3)
    rows = [
        (n, f"{FOOTER} of {rng.randrange(10 ** rng.choice([5, 6, 6, 6, 7]))}")
        for n in range(400)
    ]
    assert_same_rows(
        dedup_lines(make_docs_df(spark, rows)),
        brute_force.deduplicate_lines(rows, *EditBudget()),
    )


def test_templated_lines_with_counter_need_few_comparisons_per_line(monkeypatch):
    comparisons = []
    monkeypatch.setattr(
        "starsift.llm.segment_join.banded_distance",
        lambda *args: comparisons.append(args) or banded_distance(*args),
    )
    lines = [f"{FOOTER} of {n}" for n in range(10_000, 30_000)]
    matches = EarliestMatches(lines, EditBudget())
    matches.search(np.arange(len(lines)), np.ones(len(lines), bool))
    assert lines[matches.sources[-1]].endswith("10999") and matches.edits[1:].all()
    assert len(comparisons) < SAMPLE_LINES * len(lines)


def test_preserves_schema_and_blank_lines_and_matches_short_lines_exactly(spark):
    line = "A line that is long enough for two edits, surely."
    rows = [
        (1, f"Hi\n\n \n{line}\n{line}!"),
        (2, f"{line[2:]}\nHi\nHo\n\n \n{line[:-3]}"),
        (3, line),
        (4, None),
    ]
    docs_df = make_docs_df(spark, rows)
    deduped_df = remove_duplicate_lines(docs_df)
    expected = [
        (1, f"Hi\n\n \n{line}", 55),
        (2, f"Ho\n\n \n{line[:-3]}", 52),
        (3, "", 0),
        (4, None, None),
    ]
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text", "n_chars"), expected)


def test_drop_thresholds_apply_only_to_rows_with_removed_lines(spark):
    rows = [
        (1, "abcd"),
        (2, "abcd\nx y z"),
        (3, "abcd\nabcd\nu v w"),
        (4, "abcd\n two words "),
        (5, "e"),
        (6, None),
    ]
    deduped_df = remove_duplicate_lines(
        make_docs_df(spark, rows), min_words=3, max_lost_percent=50
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, "abcd"), (2, "x y z"), (5, "e"), (6, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_docs_df(spark, [])).collect() == []
