"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes a session, the previous stage's output and the input table directory. All but the last
preserve the document schema. This module is part of ``starsift.llm``.

All stages treat null text as empty and never truncate text. Ties are broken by the lowest ``doc_id``, nulls
last. Duplicate rows are processed identically until near-duplicate removal keeps one of them. Extra columns
pass through regardless of name, including null values, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import bpe
from starsift.llm.decontamination import decontaminate
from starsift.llm.line_dedup import remove_duplicate_lines
from starsift.llm.quality import QualityRules, apply_quality_rules
from starsift.llm.simhash import drop_near_duplicates
from starsift.llm.tables import read_table, store
from starsift.workspace import promote_to_parent_scope, release, scratch_scope

QUALITY_RULES = QualityRules()


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that are null, short, repetitive or lose too much text."""
    return apply_quality_rules(docs, QUALITY_RULES)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents left with too little text.

    Thresholds come from the quality rules. A document with no lines removed is kept, even if it is null or empty.
    """
    return remove_duplicate_lines(
        docs,
        min_words=QUALITY_RULES.min_words,
        max_lost_percent=QUALITY_RULES.max_boilerplate_percent,
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates share a cluster, as do all empty texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row and add the SHA-256 hash of the decoded text. Null text yields no tokens."""
    return bpe.encode_documents(docs, also=["decoded"]).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage.

    Once an output is written, the stage's scratch tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark):
            result = promote_to_parent_scope(store(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result
    return docs
