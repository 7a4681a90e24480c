"""Writers for the interchange formats. Each writes a directory of part files and fails if the path already exists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from starsift.workspace import get_cached_row_count, ensure_materialized

# Use standard CSV quoting and preserve whitespace around IDs.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row and return the written rows."""
    df.write.json(path)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return the written rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_visits(visits: DataFrame, path: str) -> None:
    """Write CSV with the header ``user_id,business_id``."""
    visits.select("user_id", "business_id").write.options(**CSV_OPTIONS).csv(path)


def write_user_averages(
    averages: DataFrame, path: str, users_per_line: int = 1000
) -> None:
    """Write JSON objects that map ``user_id`` to ``avg_stars``, with about ``users_per_line`` entries each."""
    averages = ensure_materialized(averages)
    n_lines = get_cached_row_count(averages) // users_per_line + 1
    entries = sort_array(collect_list(struct("user_id", "avg_stars")))
    lines = averages.groupBy(pmod(xxhash64("user_id"), n_lines)).agg(
        to_json(map_from_entries(entries)).alias("line")
    )
    lines.select("line").write.text(path)
