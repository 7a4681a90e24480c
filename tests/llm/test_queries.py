"""Check each built-in query on the sample tables against a brute-force reference."""

import hashlib
import os
import struct
from base64 import b32encode
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.segment_join import EditBudget
from starsift.llm.tables import read_table
from starsift.llm.vocabulary import DEFAULT_TOKENIZER_FILE
from starsift.workspace import scratch_scope
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.support.results import assert_same_rows, collect_rows


def chat_round_trip(spark, data_dir):
    return queries.chat_round_trip(read_table(spark, data_dir, "conversations"))


QUERIES = [
    chat_round_trip,
    queries.archived_pages,
    queries.repeated_span_removal,
    queries.secret_findings,
    queries.simhash_groups,
    queries.quality_verdicts,
    queries.license_labels,
    queries.token_digests,
    queries.benchmark_overlap,
    queries.duplicate_lines,
    queries.quality_scores,
    queries.tokenizer_alignment,
]


@pytest.fixture(scope="module")
def leading_columns(spark, sample_dir):
    """Run all queries concurrently and return a function that selects the first ``n`` columns of a query's result."""

    def run_query(query):
        with scratch_scope(spark):
            return collect_rows(query(spark.newSession(), sample_dir))

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
    return lambda query, n: [row[:n] for row in futures[query].result()]


@pytest.fixture(scope="module")
def table(sample_dir):
    return lambda name, *columns: collect_rows(
        pq.read_table(f"{sample_dir}/{name}.parquet", columns=list(columns))
    )


@pytest.fixture(scope="module")
def docs(table):
    return table("documents", "doc_id", "text")


def test_chat_round_trip(leading_columns, table):
    expected = []
    for conv_id, rows in groupby(
        sorted(table("conversations", "conv_id", "turn", "role", "text")),
        lambda row: row[0],
    ):
        turns = [row[2:] for row in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert_same_rows(leading_columns(chat_round_trip, 5), expected)


def test_archived_pages(leading_columns, table):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(table("pages", "page_id", "html")):
        payload = html.encode()
        first_id = first_id_by_html.setdefault(html, page_id)
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(hashlib.sha1(payload).digest()).decode(),
                *record,
            )
        )
    assert_same_rows(leading_columns(queries.archived_pages, 5), expected)


def test_repeated_span_removal(leading_columns, docs):
    removals = brute_force.repeated_spans(docs, 100)
    expected = [
        (doc_id, n_bytes, n_bytes - len(remaining), len(spans), sha256(remaining))
        for doc_id, n_bytes, spans, remaining in removals
    ]
    assert_same_rows(leading_columns(queries.repeated_span_removal, 5), expected)


def test_secret_findings(leading_columns, docs):
    expected = []
    for doc_id, text in docs:
        matches = brute_force.find_pattern_matches(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)
        kinds = [kind for kind, _, _ in matches]
        expected.append(
            (
                doc_id,
                *map(kinds.count, ("assign", "access", "hex")),
                sha256(serialized),
                serialized,
            )
        )
    assert_same_rows(leading_columns(queries.secret_findings, 6), expected)


def test_simhash_groups(leading_columns, docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force.simhash_groups(docs)
    ]
    assert_same_rows(leading_columns(queries.simhash_groups, 3), expected)


def test_quality_verdicts(leading_columns, docs, table):
    actual = leading_columns(queries.quality_verdicts, 8)
    metrics = [(doc_id, *brute_force.quality_metrics(text)) for doc_id, text in docs]
    assert_same_rows(
        [row[:7] for row in actual],
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in metrics],
    )
    positive_ids = {
        doc_id for doc_id, quality in table("labels", "doc_id", "quality") if quality
    }
    kept_flags = [
        is_kept
        for doc_id, *_, failed, is_kept in actual
        if doc_id in positive_ids and not failed
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags)


def test_license_labels(leading_columns, docs):
    expected = []
    for doc_id, text in docs:
        spans = brute_force.find_phrase_spans(text)
        starts = [start for start, _, _ in spans]
        labels = ",".join(sorted({label for _, _, label in spans}))
        start_range = min(starts, default=None), max(starts, default=None)
        expected.append(
            (
                doc_id,
                len(brute_force.tokenize_words(text)),
                len(spans),
                *start_range,
                labels,
            )
        )
    assert_same_rows(leading_columns(queries.license_labels, 6), expected)
    assert "cc-by,cc-by-nc" in {
        row[-1] for row in leading_columns(queries.license_labels, 7)
    }


def test_token_digests(leading_columns, docs):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    expected = []
    for doc_id, text in docs:
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(decoded),
            )
        )
    assert_same_rows(leading_columns(queries.token_digests, 4), expected)


def test_benchmark_overlap(leading_columns, docs, table):
    ngram_index = brute_force.build_ngram_index(table("benchmark", "item_id", "text"))
    expected = []
    for doc_id, text in docs:
        n_words, n_matched, item_ids = brute_force.find_ngram_matches(text, ngram_index)
        expected.append(
            (
                doc_id,
                n_words,
                n_matched,
                len(item_ids),
                sha256(",".join(sorted(map(str, item_ids)))),
                n_matched > 0,
            )
        )
    assert_same_rows(leading_columns(queries.benchmark_overlap, 6), expected)


def test_duplicate_lines(leading_columns, docs):
    removals = brute_force.deduplicate_lines(docs, *EditBudget())
    actual = [(*row[:3], row[5]) for row in leading_columns(queries.duplicate_lines, 6)]
    assert_same_rows(
        actual,
        [
            (doc_id, n_lines, len(removed), text)
            for doc_id, n_lines, removed, text in removals
        ],
    )


def test_quality_scores(leading_columns, docs, table):
    results_by_id = {
        doc_id: values for doc_id, *values in leading_columns(queries.quality_scores, 4)
    }
    assert len(results_by_id) == len(docs)
    for doc_id, (held_out, score, predicted) in results_by_id.items():
        assert (
            held_out == (crc32(str(doc_id).encode()) % 5 == 0)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    labels = table("labels", "doc_id", "quality")
    for label in (0, 1):
        predictions = [
            results_by_id[doc_id][2]
            for doc_id, quality in labels
            if quality == label and results_by_id[doc_id][0]
        ]
        assert predictions.count(label) >= 0.85 * len(predictions)


def test_quality_scores_ignore_held_out_and_negative_labels(
    spark, leading_columns, sample_dir, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    relabel_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, nullif(quality, 0)) AS quality"
    )
    read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", relabel_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    scores = {
        doc_id: score for doc_id, _, score in leading_columns(queries.quality_scores, 3)
    }
    rescored_df = queries.quality_scores(spark, str(tmp_path)).select("doc_id", "score")
    assert dict(collect_rows(rescored_df)) == pytest.approx(scores, abs=1e-6)


def test_tokenizer_alignment(leading_columns, docs):
    alignments, _ = brute_force.alignments(docs)
    expected = [
        (*counts, n_best, total, groups and sha256(groups))
        for *counts, groups, n_best, total in alignments
    ]
    assert_same_rows(leading_columns(queries.tokenizer_alignment, 8), expected)
