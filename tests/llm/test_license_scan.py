"""Tests for license detection. All edits to the notices are synthetic."""

import random

import pytest

from starsift.llm.license_scan import find_licenses
from starsift.llm.license_templates import NAMES, NOTICES, LicenseTemplate
from tests.llm.brute_force import best_notice_score, find_phrase_spans, tokenize_words
from tests.llm.corpus import make_docs_df, generate_text
from tests.support.results import assert_same_rows


def notices_by_document(result_df):
    return {
        row.doc_id: [match for match in row.matches if not match.is_phrase]
        for row in result_df.collect()
    }


def test_finds_all_phrase_occurrences(session, odd_rows):
    texts = [
        "cc by CC-BY cc cc_by by",
        "GNU general\npublic LICENSE; MIT license",
        "gnu general public",
        "MİT license",
    ]
    texts += [
        "apache licensed; écc by; general public license",
        "x " * 50_000 + "Apache License",
        "mit license " * 999,
    ]
    rows = (
        odd_rows
        + [(100 + n, text) for n, text in enumerate(texts)]
        + [(None, texts[0]), (100, texts[0])]
    )
    results = find_licenses(make_docs_df(session, rows)).collect()
    actual = [
        (row.doc_id, row.n_words, [match[:3] for match in row.matches])
        for row in results
    ]
    assert_same_rows(
        actual,
        [
            (row[0], len(tokenize_words(row[1])), find_phrase_spans(row[1]))
            for row in rows
        ],
    )


def test_distinguishes_similar_notices(spark):
    rows = [
        (n, f"{generate_text(n, 7)} {notice.text} {generate_text(-n, 7)}")
        for n, notice in enumerate(NAMES + NOTICES)
    ]
    actual = notices_by_document(find_licenses(make_docs_df(spark, rows)))
    expected = [
        [(7, 7 + len(tokenize_words(t.text)), t.label, False, 1.0)]
        for t in NAMES + NOTICES
    ]
    assert actual == dict(enumerate(expected))


def test_edits_shift_alignment_and_lower_score(spark):
    words = [f"w{n}" for n in range(40)]
    texts = {
        1: words[:10] + ["new", "words"] + words[10:25] + words[26:],
        2: words[:10] + ["x", "w11", "y"] + words[13:],
        3: words + words,
        4: words[:30],
        5: words[:29],
        6: words[20:] + words[:20],
    }
    docs_df = make_docs_df(spark, [(n, " ".join(text)) for n, text in texts.items()])
    actual = notices_by_document(
        find_licenses(
            docs_df,
            [LicenseTemplate(label, " ".join(words)) for label in ("own", "tie")],
        )
    )
    assert {match.label for matches in actual.values() for match in matches} == {"own"}
    assert {
        n: [(m.start, m.end, m.score) for m in matches] for n, matches in actual.items()
    } == {
        1: [(0, 41, pytest.approx(1 - 3 / 41))],
        2: [(0, 40, 0.95)],
        3: [(0, 40, 1.0), (40, 80, 1.0)],
        4: [(0, 30, 0.75)],
        5: [],
        6: [],
    }


@pytest.mark.parametrize(("min_score", "most"), [(0.75, 22), (0.6, 44)])
def test_min_score_determines_max_insertion_length(spark, min_score, most):
    mit_words = next(
        tokenize_words(notice.text) for notice in NOTICES if notice.label == "mit"
    )
    rows = [
        (n, " ".join(mit_words[:33] + ["filler"] * n + mit_words[33:]))
        for n in (8, 9, most, most + 1)
    ]
    actual = notices_by_document(
        find_licenses(make_docs_df(spark, rows), min_score=min_score)
    )
    expected = {
        n: [(0, 67 + n, "mit", False, pytest.approx(67 / (67 + n)))]
        for n in (8, 9, most)
    }
    assert actual == expected | {most + 1: []}


def test_spurious_partial_matches_do_not_extend_or_merge_notices(spark):
    words = [f"w{n}" for n in range(40)]
    repeated_suffixes = (["filler"] * 6 + words[36:]) * 4
    texts = {
        1: words + repeated_suffixes,
        2: words + repeated_suffixes + (words[:4] + ["filler"] * 6) * 4 + words,
    }
    docs_df = make_docs_df(spark, [(n, " ".join(text)) for n, text in texts.items()])
    actual = notices_by_document(
        find_licenses(docs_df, [LicenseTemplate("own", " ".join(words))])
    )
    assert actual == {
        1: [(0, 40, "own", False, 1.0)],
        2: [(0, 40, "own", False, 1.0), (120, 160, "own", False, 1.0)],
    }


@pytest.mark.parametrize(
    ("label", "min_score"),
    [("mit", 0.75), ("cc-by", 0.75), ("bsd-2-clause", 0.75), ("isc", 0.6)],
)
def test_edited_notices_get_best_span_score(spark, label, min_score):
    notice = next(notice for notice in NOTICES if notice.label == label)
    rng = random.Random(label)
    notice_words = tokenize_words(notice.text)
    texts = [
        [
            word
            for i, word in enumerate(notice_words, 1)
            for word in [word, "x"][: 1 + (i % 3 == 0)]
        ]
    ]
    for _ in range(150):
        words = list(notice_words)
        for _ in range(
            rng.randint(1, round(1.7 * (1 - min_score) * len(notice_words)))
        ):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choice(
                [[], ["x"], ["x"], [rng.choice(notice_words)]]
            )
        texts.append(
            rng.choices(["x", *notice_words[:3]], k=rng.randrange(6))
            + words
            + ["y"] * rng.randrange(6)
        )
    docs_df = make_docs_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    actual = notices_by_document(find_licenses(docs_df, [notice], min_score))
    scores = [best_notice_score(words, notice_words) for words in texts]
    expected = {
        n: pytest.approx(score)
        for n, score in enumerate(scores)
        if score >= min_score - 1e-9
    }
    assert {
        n: match.score for n, matches in actual.items() for match in matches
    } == expected
    assert 0 in expected and 75 < len(expected) < 150


def test_license_name_does_not_fuzzy_match_similar_license(spark):
    (result,) = find_licenses(
        make_docs_df(
            spark, [(1, "the GNU General Public License, some rights reserved")]
        )
    ).collect()
    assert [match.label for match in result.matches] == ["gpl"]


def test_handles_empty_documents_or_templates(spark):
    assert find_licenses(make_docs_df(spark, [])).collect() == []
    assert_same_rows(
        find_licenses(make_docs_df(spark, [(1, "MIT License")]), []), [(1, 2, [])]
    )
