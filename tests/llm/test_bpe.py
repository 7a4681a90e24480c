"""Tests for BPE encoding with chunk deduplication, using the tokenizers library as the reference."""

import os
import random
import struct
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from starsift.llm import bpe
from starsift.llm.vocabulary import (
    DEFAULT_TOKENIZER_FILE,
    Vocabulary,
    broadcast_vocabulary,
)
from tests.llm.corpus import make_docs_df, generate_text
from tests.support.results import assert_same_rows, collect_rows

# Strings whose tokenization depends on the surrounding text.
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\u00a0",
    "\u3000",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "ll",
    "。",
    "😀",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )


def assert_encoding_matches(tokenizer, spark, rows, **options):
    tokens_df = bpe.encode_documents(make_docs_df(spark, rows), **options)
    result_df = tokens_df.select(
        "doc_id", "token_ids", bpe.decoded(spark, col("token_ids")).alias("text")
    )
    assert_same_rows(
        result_df,
        [(row[0], tokenizer.encode(row[1] or "").ids, row[1] or "") for row in rows],
    )


def test_edge_case_documents_match_reference(session, library, odd_rows):
    assert_encoding_matches(library, session, odd_rows)


def test_repairs_chunk_boundaries_inside_words_whitespace_and_special_tokens(
    spark, library
):
    rng = random.Random(4)
    fragments = [
        *EDGE_CASE_STRINGS,
        "the",
        "ing",
        "1",
        "200",
        "<|endoftext|>",
        "unbelievable" * 5,
        " " * 40,
    ]
    passages = ["".join(rng.choices(fragments, k=30)) for _ in range(60)]
    rows = [(n, "".join(rng.choices(passages + fragments, k=8))) for n in range(300)]
    assert_encoding_matches(library, spark, rows, chunk_bytes=16)


def test_deduplicates_shared_passage_at_any_offset(spark):
    passage = generate_text("passage", 2000)
    rows = [
        (1, passage),
        (2, f"{generate_text(2, 333)} {passage} end"),
        (3, generate_text(3, 2000)),
    ]
    shared_bytes = dict(
        collect_rows(
            bpe.encode_documents(make_docs_df(spark, rows)).select(
                "doc_id", "n_shared_bytes"
            )
        )
    )
    assert (
        shared_bytes[1] == shared_bytes[2] > 0.8 * len(passage) and shared_bytes[3] == 0
    )


def test_encodes_million_character_runs(spark, library):
    vocabulary = Vocabulary(broadcast_vocabulary(spark))
    for text in (" " * 1_100_000 + "x", "ab" * 550_000):
        assert vocabulary.encode(text).tolist() == library.encode(text).ids


def test_decodes_and_packs_arbitrary_token_ids(spark, library):
    ids = [187, 50256, 160, 15]
    ids_df = spark.createDataFrame([(ids,), ([],), (None,)], "ids array<int>")
    result_df = ids_df.select(
        bpe.decoded(spark, col("ids")), bpe.as_uint32_bytes(col("ids"))
    )
    expected = (
        library.decode(ids, skip_special_tokens=False),
        struct.pack("<4I", *ids),
    )
    assert_same_rows(result_df, [expected, ("", b""), ("", b"")])


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_vocabulary(
            spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode_documents(make_docs_df(spark, [])).collect() == []
