"""Raw feed ingestion. Invalid lines are quarantined unchanged, along with the rejection reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import feeds
from starsift.sources import schemas
from starsift.sources.readers import read_businesses, read_numbered_lines, read_reviews
from starsift.sources.versions import KeyedTable
from starsift.sources.writers import write_table
from starsift.workspace import materialize


def review_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the review table, keyed by ``review_id``."""
    return KeyedTable(spark, path, schemas.REVIEWS, ["review_id"])


def catalog_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the business catalogue table, keyed by ``business_id``."""
    return KeyedTable(spark, path, schemas.BUSINESSES, ["business_id"])


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of lines rejected by upserts. Replaying a feed adds no duplicates."""
    return KeyedTable(
        spark, path, f"{schemas.NUMBERED_LINES}, status string", ["line_id", "line"]
    )


def ingest_reviews(
    spark: SparkSession, feed: str, output: str, quarantine: str
) -> DataFrame:
    """Write the valid lines of a review feed to a typed table and return every line's status."""
    parsed = materialize(feeds.parse_review_lines(read_numbered_lines(spark, feed)))
    write_table(
        parsed.where("status = 'ok'").select("line_id", *feeds.REVIEW_FIELDS), output
    )
    write_table(
        parsed.where("status <> 'ok'").select("line_id", "line", "status"), quarantine
    )
    return parsed.drop("line")


def ingest_visits(
    spark: SparkSession, lines: str, output: str, quarantine: str
) -> DataFrame:
    """Store the pairs in raw ``user_id,business_id`` lines as a table and return every line's status."""
    parsed = feeds.parse_visit_lines(read_numbered_lines(spark, lines))
    write_table(parsed.where("status = 'ok'").select("user_id", "business_id"), output)
    write_table(
        parsed.where("status = 'bad'").select("line_id", "line", "status"), quarantine
    )
    return parsed.drop("line")


def _upsert(
    table: KeyedTable,
    snapshot: DataFrame,
    parsed: DataFrame,
    fields: Sequence[str],
    quarantine: str,
) -> DataFrame:
    if table.next_version() == 0:
        table.merge(snapshot)
    existing = table.read()
    parsed = materialize(parsed)
    quarantine_table(parsed.sparkSession, quarantine).merge(
        parsed.where("status <> 'ok'")
    )
    updates = feeds.get_latest_records(parsed, table.keys, fields)
    table.merge(updates)
    return feeds.merge_records(existing, updates, *table.keys)


def upsert_reviews(
    spark: SparkSession, reviews: str, feed: str, table: str, quarantine: str
) -> DataFrame:
    """Upsert a feed of new and edited reviews into the review table.

    The first run bootstraps the table from the ``reviews`` snapshot. The latest line per key replaces the whole review.
    Only changed rows are written, and replaying the same feed is idempotent.
    """
    parsed = feeds.parse_review_lines(read_numbered_lines(spark, feed))
    snapshot = read_reviews(spark, reviews).distinct()
    return _upsert(
        review_table(spark, table), snapshot, parsed, feeds.REVIEW_FIELDS, quarantine
    )


def upsert_businesses(
    spark: SparkSession, businesses: str, feed: str, table: str, quarantine: str
) -> DataFrame:
    """Upsert a feed of new and changed businesses into the catalogue table.

    The first run bootstraps the table from the ``businesses`` snapshot. The latest line per key replaces the whole record.
    Only changed rows are written, and replaying the same feed is idempotent.
    """
    parsed = feeds.parse_business_lines(read_numbered_lines(spark, feed))
    snapshot = read_businesses(spark, businesses)
    return _upsert(
        catalog_table(spark, table), snapshot, parsed, feeds.BUSINESS_FIELDS, quarantine
    )
