"""Document keys, and helpers for applying operator results to the original rows.

A document table has an integer ``doc_id`` and a ``text``. Both are nullable and ids need not be unique, so
operators use a surrogate key. The key also defines the corpus order: by id with nulls last, then by hash for
different texts with the same id. Rows with the same id and text are treated as one document.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    explode,
    flatten,
    length,
    lit,
    make_valid_utf8,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

DOC_KEY_COLUMNS = ["doc_order", "doc_hash"]
DOC_KEY_SCHEMA = "doc_order long, doc_hash long"
SPANS_SCHEMA = "array<struct<start: int, end: int>>"

_MAX_LONG = 2**63 - 1


def _build_doc_key(*extra_columns: str) -> list[Column]:
    doc_order = coalesce(col("doc_id").cast("long"), lit(_MAX_LONG))
    return [
        doc_order.alias("doc_order"),
        xxhash64("doc_id", "text", *extra_columns).alias("doc_hash"),
    ]


def text_or_empty(column: str = "text") -> Column:
    """Return the column as a string, replacing null with the empty string and malformed UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def keyed_texts(docs: DataFrame, **extra_columns: str) -> DataFrame:
    """Select ``doc_id``, the document key and the text.

    ``extra_columns`` maps output aliases to additional source columns, which are also hashed into the key.
    """
    aliased_columns = [
        col(column).alias(alias) for alias, column in extra_columns.items()
    ]
    return docs.select(
        col("doc_id").cast("long"),
        *_build_doc_key(*extra_columns.values()),
        text_or_empty().alias("text"),
        *aliased_columns,
    )


def keyed_rows(docs: DataFrame, **extra_columns: str) -> DataFrame:
    """Select the same key as ``keyed_texts``, nesting each row in a ``document`` struct to avoid name collisions."""
    return docs.select(
        *_build_doc_key(*extra_columns.values()), struct("*").alias("document")
    )


def drop_lines(text: Column, line_numbers: Column) -> Column:
    """Drop the lines at the sorted, zero-based ``line_numbers``, each with one line break. A null array drops none."""

    def join_remaining_lines(lines: Column) -> Column:
        lower_bounds = array_prepend(line_numbers, -1)
        upper_bounds = array_append(line_numbers, size(lines))
        return array_join(
            flatten(
                zip_with(
                    lower_bounds,
                    upper_bounds,
                    lambda lo, hi: F.slice(lines, lo + 2, hi - lo - 1),
                )
            ),
            "\n",
        )

    return when(
        size(line_numbers) > 0, bind_once(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)


def drop_lines_from_rows(
    rows: DataFrame, line_numbers_column: str, keep_condition: str = "true"
) -> DataFrame:
    """Drop lines from ``keyed_rows`` output and restore its columns, updating ``n_chars`` (if present) on changed rows.

    A changed row is kept only if it satisfies ``keep_condition``, a SQL predicate that can reference the new
    ``text`` and the original ``document.text``.
    """
    doc_schema = rows.schema["document"].dataType
    # The generator blocks predicate pushdown, which would compute the new text a second time.
    new_text = explode(
        array(drop_lines(col("document.text"), col(line_numbers_column)))
    )
    rows = rows.select(
        "document",
        new_text.alias("text"),
        (size(line_numbers_column) > 0).alias("changed"),
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in doc_schema.names:
        n_chars = when(
            col("changed"), length("text").cast(doc_schema["n_chars"].dataType)
        )
        document = document.withField(
            "n_chars", n_chars.otherwise(col("document.n_chars"))
        )
    return (
        rows.where(f"IF(changed, {keep_condition}, true)")
        .select(document.alias("document"))
        .select("document.*")
    )


def normalized_words(text: Column) -> Column:
    """Tokenize a text by lowercasing A to Z and splitting on non-alphanumeric ASCII characters."""
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return array_remove(split(lowercased, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def bind_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row even if it is referenced inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]
