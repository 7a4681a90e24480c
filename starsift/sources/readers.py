"""Batch readers.

Every input can be supplied in its interchange format (JSON Lines, CSV or plain text) or as Parquet with the same
columns. A path that ends in ``.parquet`` is read as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    raise_error,
)

from starsift.functions.json_values import parse_json_object
from starsift.functions.text import trimmed
from starsift.operators.ranking import with_row_numbers
from starsift.sources import schemas
from starsift.workspace import materialize

# With a custom nullValue, an unquoted empty field is read as null while a quoted one stays an empty string.
CSV_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\0"}
# Concatenated CSV files contain repeated header rows.
NOT_HEADER_FILTER = "NOT (user_id <=> 'user_id' AND business_id <=> 'business_id')"


def is_parquet(path: str) -> bool:
    """Return whether ``path`` has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")


def parse_records(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each ``line`` as a single JSON object with ``schema``. Skip blank lines and fail on malformed ones.

    Spark's JSON source would accept ``{...}{...}`` and drop the second record. Fields are expanded with a
    generator (``inline``), so predicate pushdown and column pruning cannot bypass validation.
    """
    parse_error = raise_error(
        concat(lit("[MALFORMED_RECORD] Not one JSON object: "), left("line", lit(200)))
    )
    record = coalesce(
        parse_json_object(col("line"), f"struct<{schema}>", mode="FAILFAST"),
        parse_error,
    )
    return lines.where(col("line").rlike(r"\S")).select(inline(array(record)))


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines with an explicit schema. Extra fields are ignored; a malformed line fails the job."""
    if is_parquet(path):
        return spark.read.schema(schema).parquet(path)
    return parse_records(read_lines(spark, path), schema)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews from JSON Lines."""
    return read_records(spark, path, schemas.REVIEWS)


def read_review_columns(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Read the selected review columns for a job that scans them multiple times.

    JSON Lines input is materialized to a scratch table, since each scan would otherwise reparse every field,
    including the review text.
    """
    reviews = read_reviews(spark, path).select(*columns)
    return reviews if is_parquet(path) else materialize(reviews)


def read_businesses(spark: SparkSession, path: str) -> DataFrame:
    """Read the business catalogue from JSON Lines."""
    return read_records(spark, path, schemas.BUSINESSES)


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``(user_id, business_id)`` pairs to score from JSON lines."""
    return read_records(spark, path, schemas.PAIRS)


def read_candidate_sets(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(set_id, business_ids)`` from JSON Lines."""
    return read_records(spark, path, schemas.CANDIDATE_SETS)


def read_visits(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read ``user_id,business_id`` CSV with ids as text, dropping the header wherever it recurs.

    ``multiline`` accepts line breaks inside quoted ids, at the price of one task per file.
    """
    reader = spark.read.schema(schemas.PAIRS)
    if is_parquet(path):
        return reader.parquet(path)
    return (
        reader.options(**CSV_OPTIONS)
        .csv(path, multiLine=multiline)
        .where(NOT_HEADER_FILTER)
    )


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read one stopword per line as ``(word)``, trimming whitespace and preserving case."""
    reader = spark.read.schema(schemas.STOPWORDS)
    lines = reader.parquet(path) if is_parquet(path) else reader.text(path)
    return lines.select(trimmed("word").alias("word"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text as ``(line)``."""
    reader = spark.read.schema("line string")
    return reader.parquet(path) if is_parquet(path) else reader.text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text as ``(line_id, line)``, numbering lines from 1 across all files in path order."""
    if is_parquet(path):
        return spark.read.schema(schemas.NUMBERED_LINES).parquet(path)
    lines_with_position = read_lines(spark, path).select(
        "line",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    return with_row_numbers(
        lines_with_position,
        ["file_path", "file_block_start", "row"],
        "line_id",
        start=1,
    ).select("line_id", "line")
