"""Rule-based quality filters for documents that are short, repetitive or mostly their host's boilerplate."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, inline, xxhash64

from starsift.llm import arrays
from starsift.llm.batches import select_columns, map_batches
from starsift.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    keyed_rows,
    keyed_texts,
    drop_lines_from_rows,
)
from starsift.llm.tables import store
from starsift.operators.skew import skew_join

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# The characters that count as symbols.
_SYMBOLS = b"#*$%&|<>"
_SYMBOL_MASK_TABLE = bytes(byte in _SYMBOLS for byte in range(256))
_NORMALIZE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits).encode(), (ascii_lowercase + "0" * len(digits)).encode()
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A document fails the base rules if it has fewer than ``min_words`` words, or if over ``max_repeat_percent``
    of them are in repeated word trigrams. A line is boilerplate if it appears in more than ``max_line_documents``
    of a host's documents and also in more than ``max_line_share`` of them. A line in more than
    ``line_documents_ceiling`` of them is boilerplate regardless of host size. A document is also dropped if more
    than ``max_boilerplate_percent`` of its words are in boilerplate lines, or fewer than ``min_words`` are outside them.
    """

    host: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.01
    max_boilerplate_percent: int = 50
    line_documents_ceiling: int = 100


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each row, find its boilerplate lines, and flag whether it passes the rules.

    Returns ``doc_id``, the ``METRIC_COLUMNS``, ``boilerplate_lines`` (0-based line numbers), ``n_boilerplate_words``,
    ``base_failed`` and ``kept``. Words are split on ASCII whitespace. Lines are compared by a hash of their
    words, after lowercasing A to Z and mapping all digits to 0. Documents with identical text count once, so
    frequently copied pages are left to deduplication rather than treated as boilerplate.

    A null or empty text has no words and fails. Null hosts form one group, rows with null ids are evaluated
    normally, and duplicate rows get identical results. A count equal to its threshold passes. Other columns are
    ignored, empty input returns no rows, and texts are never truncated.
    """
    return _evaluate_rules(docs, rules).drop(*DOC_KEY_COLUMNS)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns preserved and boilerplate lines removed."""
    changes = _evaluate_rules(docs, rules).where("NOT kept OR n_boilerplate_words > 0")
    changes = store(
        changes.select(*DOC_KEY_COLUMNS, "kept", "boilerplate_lines").distinct()
    )
    filtered = (
        keyed_rows(docs, host=rules.host)
        .join(changes, DOC_KEY_COLUMNS, "left")
        .where("kept IS NOT false")
    )
    return drop_lines_from_rows(filtered, "boilerplate_lines")


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = keyed_texts(docs, host=rules.host)
    texts = texts.withColumns({"host": xxhash64("host"), "content": xxhash64("text")})
    metrics_ddl = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    lines_ddl = "lines array<struct<line_no: int, line_hash: long, line_words: int>>"
    schema = f"doc_id long, {DOC_KEY_SCHEMA}, host long, content long, {metrics_ddl}, {lines_ddl}"
    metrics = store(map_batches(texts, _compute_metrics, schema))

    boilerplate = (
        _find_boilerplate_lines(metrics, rules)
        .groupBy(DOC_KEY_COLUMNS)
        .agg(expr("collect_set((line_no, line_words)) AS found"))
    )
    evaluated = metrics.join(boilerplate, DOC_KEY_COLUMNS, "left").selectExpr(
        "doc_id",
        *DOC_KEY_COLUMNS,
        *METRIC_COLUMNS,
        "coalesce(sort_array(found.line_no), array()) AS boilerplate_lines",
        "coalesce(aggregate(found.line_words, 0L, (total, n) -> total + n), 0) AS n_boilerplate_words",
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
    )
    boilerplate_failed = 100 * col(
        "n_boilerplate_words"
    ) > rules.max_boilerplate_percent * col("n_words")
    boilerplate_failed |= col("n_words") - col("n_boilerplate_words") < rules.min_words
    return evaluated.withColumn("kept", ~col("base_failed") & ~boilerplate_failed)


def _find_boilerplate_lines(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the lines that exceed the thresholds. To avoid skew, rows are pre-aggregated before grouping by host alone."""
    lines = metrics.select(*DOC_KEY_COLUMNS, "host", "content", inline("lines"))
    lines = lines.withColumn("host_line", xxhash64("host", "line_hash"))
    line_counts = lines.groupBy("host_line", "host").agg(
        count_distinct("content").alias("n_documents")
    )
    above_ceiling = col("n_documents") > rules.line_documents_ceiling
    above_share = expr(f"n_documents > {rules.max_line_share} * host_documents")
    candidates = store(
        line_counts.where(
            (col("n_documents") > rules.max_line_documents) | above_ceiling
        )
    )
    host_counts = metrics.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    boilerplate = skew_join(candidates, host_counts, "host").where(
        above_share | above_ceiling
    )
    occurrences = lines.select(*DOC_KEY_COLUMNS, "host_line", "line_no", "line_words")
    return skew_join(occurrences, store(boilerplate.select("host_line")), "host_line")


def _compute_metrics(batch: pa.RecordBatch) -> Iterator[dict]:
    def sum_by_row(row_indices: np.ndarray, weights=None) -> np.ndarray:
        return np.bincount(row_indices, weights, len(batch)).astype(np.int64)

    lines_by_row = pc.split_pattern(batch["text"], "\n")
    words_by_line, word_counts = arrays.split_words(lines_by_row.flatten())
    non_blank = np.flatnonzero(word_counts)
    line_rows = lines_by_row.value_parent_indices().to_numpy()[non_blank]
    word_counts = word_counts[non_blank]
    line_ids = lines_by_row.flatten().dictionary_encode().indices.to_numpy()[non_blank]
    normalized = arrays.translate_ascii(
        pc.binary_join(words_by_line, " ").drop_null(), _NORMALIZE_TABLE
    )
    lines = arrays.to_struct_array(
        line_no=non_blank - lines_by_row.offsets.to_numpy()[line_rows],
        line_hash=arrays.hash_texts(normalized).view(np.int64),
        line_words=word_counts,
    )

    words = words_by_line.flatten()
    word_rows = np.repeat(line_rows, word_counts)
    data, offsets = arrays.concat_to_buffer(batch["text"])
    symbol_positions = np.flatnonzero(
        np.frombuffer(data.translate(_SYMBOL_MASK_TABLE), bool)
    )
    yield select_columns(batch, ["doc_id", *DOC_KEY_COLUMNS, "host", "content"]) | {
        "n_words": sum_by_row(line_rows, word_counts),
        "word_chars": sum_by_row(
            line_rows, pc.utf8_length(normalized).to_numpy() - (word_counts - 1)
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": sum_by_row(
            line_rows[pd.Index(line_rows << 32 | line_ids).duplicated()]
        ),
        "n_repeat_words": sum_by_row(
            word_rows[_repeated_trigram_mask(words, word_rows)]
        ),
        "lines": arrays.group_values_by_row(lines, line_rows, len(batch)),
    }


def _repeated_trigram_mask(words: pa.Array, word_rows: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words that belong to a trigram occurring more than once in their row."""
    word_ids = words.dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(word_rows[:-2] == word_rows[2:])
    trigram_ids = word_rows[starts]
    for offset in range(3):
        trigram_ids, _ = pd.factorize(
            trigram_ids * len(words) + word_ids[starts + offset]
        )
    starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(words), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
