"""Parsing and validation of raw lines. The parsers keep their input columns and also work on streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    posexplode,
    split,
    struct,
    to_date,
    when,
)

from starsift.functions.dates import parse_date
from starsift.functions.json_values import (
    json_number,
    parse_json_number_entries,
    parse_json_object,
    json_string,
)
from starsift.functions.text import trimmed

REVIEW_FIELDS = ("review_id", "user_id", "business_id", "stars", "text", "date")
BUSINESS_FIELDS = ("business_id", "name", "state", "categories")
# The header line of a visits file.
VISITS_HEADER = "user_id,business_id"


def _with_pushdown_barrier(value: Column) -> Column:
    """Wrap a value in a generator to block predicate pushdown, so later filters reuse it instead of recomputing it."""
    return explode(array(value))


def _with_json_fields(
    lines: DataFrame, fields: Sequence[str], numbers: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_object`` and one column per field, null where the value is missing or has the wrong JSON type."""
    schema = f"struct<{', '.join(f'{field}: variant' for field in fields)}>"
    parsed = lines.withColumn(
        "record", _with_pushdown_barrier(parse_json_object(trimmed("line"), schema))
    )
    field_cols = [
        (json_number if field in numbers else json_string)(parsed.record[field]).alias(
            field
        )
        for field in fields
    ]
    return parsed.select(
        *lines.columns, isnotnull("record").alias("is_object"), *field_cols
    )


def _with_status(
    records: DataFrame, lines: DataFrame, status: Column, fields: Sequence[str]
) -> DataFrame:
    """Return the columns of ``lines``, the ``status`` and the fields, which are null unless the status is ok."""
    field_exprs = (f"IF(status = 'ok', {field}, NULL) AS {field}" for field in fields)
    return records.withColumn("status", status).selectExpr(
        *lines.columns, "status", *field_exprs
    )


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Add the review fields and a ``status``: malformed, bad_id, bad_stars, bad_date or ok."""
    status = (
        when(expr("NOT is_object"), "malformed")
        .when(
            expr(
                "(review_id <> '' AND user_id <> '' AND business_id <> '') IS NOT TRUE"
            ),
            "bad_id",
        )
        .when(expr("(stars >= 1 AND stars <= 5) IS NOT TRUE"), "bad_stars")
        .when(parse_date("date").isNull(), "bad_date")
        .otherwise("ok")
    )
    return _with_status(
        _with_json_fields(lines, REVIEW_FIELDS, numbers=["stars"]),
        lines,
        status,
        REVIEW_FIELDS,
    )


def parse_business_lines(lines: DataFrame) -> DataFrame:
    """Add the business fields and a ``status``: malformed, bad_id or ok."""
    status = expr(
        "CASE WHEN NOT is_object THEN 'malformed' WHEN business_id <> '' THEN 'ok' ELSE 'bad_id' END"
    )
    return _with_status(
        _with_json_fields(lines, BUSINESS_FIELDS), lines, status, BUSINESS_FIELDS
    )


def parse_visit_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``business_id`` and a ``status``: header, bad or ok.

    Lines are split on commas without trimming or quote handling, and fields after the second are ignored.
    """
    fields = split("line", ",", 3)
    records = lines.withColumns(
        {"user_id": get(fields, 0), "business_id": get(fields, 1)}
    )
    status = (
        when(col("line") == VISITS_HEADER, "header")
        .when(expr("user_id <> '' AND business_id <> ''"), "ok")
        .otherwise("bad")
    )
    return _with_status(records, lines, status, ["user_id", "business_id"])


def parse_user_averages(lines: DataFrame) -> DataFrame:
    """Return ``(user_id, avg_stars)`` from numbered lines of JSON objects, keeping each user's latest numeric value.

    Lines that are not a single complete object are skipped entirely, as are non-numeric entries.
    """
    entries = lines.select(
        "line_id", posexplode(parse_json_number_entries(trimmed("line")))
    )
    numeric_entries = entries.select("line_id", "pos", "col.*").where(
        "value IS NOT NULL"
    )
    latest_value = max_by("value", struct("line_id", "pos"))
    return numeric_entries.groupBy(col("key").alias("user_id")).agg(
        latest_value.alias("avg_stars")
    )


def get_latest_records(
    parsed: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Deduplicate valid lines by ``keys``, returning the ``fields`` of the line with the highest ``line_id``."""
    latest_record = max_by(struct(*fields), "line_id").alias("record")
    return (
        parsed.where("status = 'ok'")
        .groupBy(*keys)
        .agg(latest_record)
        .select("record.*")
    )


def merge_records(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``existing`` and add each row's ``origin``: kept, replaced or inserted."""
    unchanged = existing.join(updates.select(key), key, "left_anti").withColumn(
        "origin", lit("kept")
    )
    matched_keys = existing.join(updates, key, "left_semi").select(
        key, lit("replaced").alias("origin")
    )
    return unchanged.unionByName(
        updates.join(matched_keys, key, "left").fillna({"origin": "inserted"})
    )


def summarize_daily_feed_quality(parsed: DataFrame, late_after_days: int) -> DataFrame:
    """Return ``(received_day, n_lines, n_invalid, n_late)`` for parsed review lines."""
    received_day = to_date("received_at")
    return parsed.groupBy(received_day.alias("received_day")).agg(
        count("*").alias("n_lines"),
        count_if(col("status") != "ok").alias("n_invalid"),
        count_if(datediff(received_day, parse_date("date")) > late_after_days).alias(
            "n_late"
        ),
    )
