"""Streaming ingestion and data quality monitoring for the raw review feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct, to_json, unhex

from starsift.operators.feeds import (
    REVIEW_FIELDS,
    summarize_daily_feed_quality,
    parse_review_lines,
)
from starsift.sources import schemas
from starsift.sources.versions import Versions
from starsift.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    upsert_streaming_aggregate,
    run,
)
from starsift.streaming.sources import stream_feed


def follow_review_feed(
    spark: SparkSession, feed: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append each version of a review once to ``output/reviews``, and invalid lines to ``output/quarantine``.

    Redelivered reviews are deduplicated by a digest in the stream's state, however late they arrive, so no
    batch has to read earlier output.
    """
    review_store = Versions(spark, f"{output}/reviews")
    quarantine_store = Versions(spark, f"{output}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_store.write(
            batch_id,
            batch_df.where("status <> 'ok'").select("received_at", "line", "status"),
        )
        review_store.write(
            batch_id, batch_df.where("status = 'ok'").select(*REVIEW_FIELDS)
        )

    parsed = parse_review_lines(stream_feed(spark, feed, pace))
    valid = parsed.where("status = 'ok'").withColumn(
        "digest", unhex(sha2(to_json(struct(*REVIEW_FIELDS)), 256))
    )
    run(
        deduplicate_stream(valid, "digest")
        .drop("digest")
        .union(parsed.where("status <> 'ok'")),
        output,
        write_batch,
        pace,
    )
    return review_store.read_all(schemas.REVIEWS)


def follow_feed_quality(
    spark: SparkSession,
    feed: str,
    output: str,
    late_after_days: int = 7,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of total lines, invalid lines and late reviews per arrival date."""
    daily_metrics = summarize_daily_feed_quality(
        parse_review_lines(stream_feed(spark, feed, pace)), late_after_days
    )
    return upsert_streaming_aggregate(daily_metrics, output, ["received_day"], pace)
