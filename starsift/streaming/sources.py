"""Streaming file sources for the formats supported by the batch readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import readers, schemas
from starsift.sources.filesystem import is_file
from starsift.streaming.runner import Pace


def _read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    pace: Pace,
    file_format: str,
    **options: str,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    reader = (
        reader.format("parquet")
        if readers.is_parquet(path)
        else reader.format(file_format).options(**options)
    )
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # The file source only accepts a directory or a glob, so convert a single file path to a glob.
    return reader.load(f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path)


def _stream_records(
    spark: SparkSession, path: str, schema: str, pace: Pace
) -> DataFrame:
    if readers.is_parquet(path):
        return _read_stream(spark, path, schema, pace, "parquet")
    return readers.parse_records(
        _read_stream(spark, path, "line string", pace, "text"), schema
    )


def stream_reviews(spark: SparkSession, path: str, pace: Pace) -> DataFrame:
    """Stream reviews from JSON Lines or Parquet files."""
    return _stream_records(spark, path, schemas.REVIEWS, pace)


def stream_pairs(spark: SparkSession, path: str, pace: Pace) -> DataFrame:
    """Stream prediction requests from JSON Lines or Parquet files."""
    return _stream_records(spark, path, schemas.PAIRS, pace)


def stream_visits(spark: SparkSession, path: str, pace: Pace) -> DataFrame:
    """Stream visits from CSV files with a header, or from Parquet files."""
    return _read_stream(
        spark, path, schemas.PAIRS, pace, "csv", **readers.CSV_OPTIONS
    ).where(readers.NOT_HEADER_FILTER)


def stream_feed(spark: SparkSession, path: str, pace: Pace) -> DataFrame:
    """Stream raw ``(received_at, line)`` rows. For text files, ``received_at`` is the file's modification time."""
    if readers.is_parquet(path):
        return _read_stream(spark, path, schemas.RECEIVED_LINES, pace, "parquet")
    lines = _read_stream(spark, path, "line string", pace, "text")
    return lines.selectExpr(
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS received_at", "line"
    )
