"""Predefined queries that each run an operator over a full table in a data directory and return a per-row summary.

Long outputs are reported as digests, so runs can be compared without storing the full output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starsift.llm import bpe, warc
from starsift.llm.character_models import (
    generate_labelled_samples,
    train_character_models,
)
from starsift.llm.chat_trees import format_conversations, decode_paths
from starsift.llm.decontamination import find_contamination
from starsift.llm.license_scan import find_licenses
from starsift.llm.line_dedup import dedup_lines
from starsift.llm.manifest import build_manifest, verify_documents
from starsift.llm.quality import METRIC_COLUMNS, evaluate_quality
from starsift.llm.quality_classifier import classify_quality
from starsift.llm.repeated_spans import remove_repeated_spans
from starsift.llm.secret_scan import find_secrets
from starsift.llm.simhash import find_near_duplicate_groups
from starsift.llm.tables import read_table
from starsift.llm.token_alignment import align_documents
from starsift.workspace import new_scratch_path


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations as prefix trees, then decode the tokens and summarize each conversation."""
    trees = format_conversations(turns)
    summaries = decode_paths(trees.sequences).selectExpr(
        "path_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )
    return trees.by_conversation(summaries)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared scratch directory, then read it back and summarize each page."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of at least 100 bytes, keeping the first occurrence, and report the removals per document."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials in each document using fixed patterns and character models trained on the corpus's words."""

    def format_findings_sql(findings_sql: str) -> str:
        return f"array_join(transform({findings_sql}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"

    docs = read_table(spark, data_dir, "documents")
    kinds = ("assign", "access", "hex")
    pattern_findings_sql = "filter(findings, f -> f.kind != 'random')"
    return find_secrets(
        docs, train_character_models(generate_labelled_samples(docs))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_findings_sql(pattern_findings_sql)}, 256) AS base_sha256",
        f"{format_findings_sql('findings')} AS spans",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "bigint(size(boilerplate_lines)) AS n_boilerplate_lines",
        "n_boilerplate_words",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, from exact phrase matches alone and with license notice matches included."""
    licenses = find_licenses(read_table(spark, data_dir, "documents"))
    return licenses.withColumn(
        "phrases", expr("filter(matches, m -> m.is_phrase)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "bigint(array_min(phrases.start)) AS first_word",
        "bigint(array_max(phrases.start)) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of the token ids and the decoded text."""
    tokens = bpe.encode_documents(
        read_table(spark, data_dir, "documents"), also=["uint32_bytes", "decoded"]
    )
    return tokens.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(uint32_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "n_shared_bytes",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that belong to a 10-gram shared with a benchmark item."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate lines removed, and the earlier line that each removed line duplicates."""
    removed_line_sql = (
        "concat_ws(':', r.line_no, r.source_doc_id, r.source_line_no, r.edits)"
    )
    return dedup_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed)) AS n_removed",
        "bigint(size(filter(removed, r -> r.edits > 0))) AS n_edited",
        f"array_join(transform(removed, r -> {removed_line_sql}), ',') AS removed_lines",
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on those labelled good, holding out the labels of 20% of the ids."""
    held_out_sql = "(crc32(string(doc_id)) % 5 = 0) IS TRUE"
    trusted = read_table(spark, data_dir, "labels").where(
        f"quality = 1 AND NOT {held_out_sql}"
    )
    scores = classify_quality(read_table(spark, data_dir, "documents"), trusted)
    return scores.selectExpr(
        "doc_id",
        f"{held_out_sql} AS held_out",
        "score",
        "int(score >= 0.3D) AS predicted",
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the two default tokenizers on each document and report the corpus frequency of its alignment links."""
    return align_documents(read_table(spark, data_dir, "documents")).selectExpr(
        *("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"),
        "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
    )


def audit_manifest(docs: DataFrame, docs_copy: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` and report whether each document is unchanged in ``docs_copy``."""
    return verify_documents(docs_copy, build_manifest(docs)).selectExpr(
        *("doc_id", "leaf", "subroot", "root"),
        "sha2(array_join(transform(proof, step -> step.before || step.after), ''), 256) AS proof_sha256",
        *("folded_root", "verified"),
    )
