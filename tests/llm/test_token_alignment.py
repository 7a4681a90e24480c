"""Tests for aligning two tokenizers and for the perfect hash that indexes the token pair counts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.perfect_hash import PerfectHash
from starsift.llm.token_alignment import align_documents, count_pairs, score_alignments
from starsift.llm.token_groups import Aligner, broadcast_tokenizers
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df
from tests.support.results import assert_same_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u2581\0",
    " ",
    " ",
    "  ",
    "the",
    "'s",
    "7",
    "!",
]
TEXT_FRAGMENTS += ["é", "漢", "😀", "…", "©", "<s>", "<|endoftext|>", "<0x41>"]


@pytest.fixture(scope="module")
def aligner(spark):
    return Aligner(broadcast_tokenizers(spark))


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 100_000])
def test_perfect_hash_is_minimal_and_uses_few_bits_per_key(n_keys):
    keys = np.arange(n_keys) * 32_000 - 5
    perfect_hash = PerfectHash.of(keys)
    slots = perfect_hash.slots(keys)
    assert (
        sorted(slots) == list(range(n_keys))
        and 64 * len(perfect_hash.words) <= 6 * n_keys + 256
    )
    assert (PerfectHash.of(keys[::-1].copy()).slots(keys) == slots).all()
    with pytest.raises(KeyError):
        perfect_hash.verified_slots(np.append(keys, 1), keys[np.argsort(slots)])


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.array([1, 2, 1]))


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=100,
        max_size=100,
    )
)
def test_chunked_alignment_matches_full_text_alignment(aligner, texts):
    expected, _ = brute_force.alignments(list(enumerate(texts)))
    aligned = aligner.align(pa.array(texts))
    assert list(zip(aligned.link_totals(), aligned.groups().to_pylist())) == [
        row[4:6] for row in expected
    ]


def test_edge_case_counts_and_scores_match_brute_force(session, odd_rows):
    texts = ["has a \u2581 mark", "\u2581", " ", "ends in a space ", "two  spaces  "]
    texts += ["<s>a<|endoftext|></s>", " " * 999]
    rows = odd_rows + [(100 + n, text) for n, text in enumerate(texts)]
    docs_df, (expected, expected_counts) = make_docs_df(
        session, rows
    ), brute_force.alignments(rows)
    counts = count_pairs(docs_df, broadcast_tokenizers(session))
    assert_same_rows(
        counts.table(), [(*pair, count) for pair, count in expected_counts.items()]
    )
    assert_same_rows(score_alignments(docs_df, counts), expected)


def test_scoring_raises_on_unseen_token_pairs(spark):
    counts = count_pairs(
        make_docs_df(spark, [(1, "counted words")]), broadcast_tokenizers(spark)
    )
    with pytest.raises(Exception, match="KeyError"):
        score_alignments(make_docs_df(spark, [(2, "something else")]), counts).collect()


def test_handles_documents_without_tokens_and_empty_input(session):
    assert_same_rows(
        align_documents(make_docs_df(session, [(1, None), (2, "")])),
        [(n, 0, 0, 0, 0, "", 0, 0) for n in (1, 2)],
    )
    assert align_documents(make_docs_df(session, [])).collect() == []
