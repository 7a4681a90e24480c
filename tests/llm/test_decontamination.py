"""Tests for benchmark decontamination."""

import random

import pytest

from starsift.llm.decontamination import (
    OverlapConfig,
    decontaminate,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df, generate_text
from tests.support.results import assert_same_rows


def benchmark(spark, items):
    return make_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_ngram_overlap_matches_reference_on_edge_cases(session, odd_rows):
    words = generate_text("item", 30).split()
    items = [
        (1, generate_text("passage", 70)),
        (2, " ".join(words)),
        (10, " ".join(words)),
        (3, "ONE"),
        (4, "a, b!"),
    ]
    items += [
        (5, "la di " * 8),
        (6, None),
        (7, "..."),
        (None, generate_text("twice", 12)),
        (8, generate_text("long7", 100)),
    ]
    items += [(9, "x y z x y z x y z x"), (2, " ".join(words))]
    rows = odd_rows + [
        (100, " ".join(words[:9])),
        (101, "-\n".join(words[3:13]).title()),
        (102, "y z x y z x y z x y"),
    ]
    result_df = find_contamination(
        make_docs_df(session, rows), benchmark(session, items)
    )
    hits = [
        (
            row[0],
            *brute_force.find_ngram_matches(
                row[1], brute_force.build_ngram_index(items)
            ),
        )
        for row in rows
    ]
    expected = [(*hit, hit[2] > 0) for hit in hits]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_detects_edited_items_by_containment(session):
    rng = random.Random(3)
    items = [
        (n, generate_text(f"item{n}", size)) for n, size in enumerate([2, 12, 40, 60])
    ]
    rows = []
    for doc_id in range(80):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = ["other"] * rng.randrange(4)
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 7)} {' '.join(words)} {generate_text(-doc_id, doc_id % 5)}",
            )
        )

    expected = []
    for doc_id, text in rows:
        scores = {n: brute_force.best_containment(text, item, 3) for n, item in items}
        matches = {n: score for n, score in scores.items() if score >= 0.8}
        expected.append((doc_id, sorted(matches), max(matches.values(), default=0.0)))
    assert any(0.8 <= score < 1 for _, _, score in expected)
    containment_config = OverlapConfig(
        window_words=None, min_containment=0.8, shingle_words=3
    )
    result_df = find_contamination(
        make_docs_df(session, rows), benchmark(session, items), containment_config
    )
    assert_same_rows(result_df.select("doc_id", "item_ids", "containment"), expected)


def test_drops_only_contaminated_rows(spark):
    item = generate_text("item", 10)
    docs_df = make_docs_df(
        spark,
        [
            (1, f"Quiz: {item}?"),
            (1, "clean"),
            (None, item),
            (None, None),
            (2, ""),
            (2, ""),
        ],
    )
    clean_df = decontaminate(docs_df, benchmark(spark, [(1, item)]))
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [(1, "clean"), (None, None), (2, ""), (2, "")],
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_docs_df(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_docs_df(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert_same_rows(result_df, [(1, 2, [], 0, [], 0.0, False)])


@pytest.mark.parametrize("window_words", [0, -1])
def test_rejects_non_positive_window_size(window_words):
    with pytest.raises(ValueError, match="need a word"):
        OverlapConfig(window_words=window_words)
