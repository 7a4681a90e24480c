"""Indexed WARC archives that support reading any subset of pages without a full scan.

An archive is a directory containing ``records/*.warc.gz`` and the Parquet table ``index``. Tasks open the record
files through ``pyarrow.fs``, so the directory must be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from uuid import UUID, uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from starsift.llm import warc_format
from starsift.llm.batches import (
    select_columns,
    map_batches,
    map_partitions,
    split_batch,
)
from starsift.llm.documents import text_or_empty
from starsift.llm.tables import store
from starsift.llm.warc_format import RecordLocation
from starsift.operators.skew import HotKeys, skew_join
from starsift.sources.filesystem import resolve_hadoop_path

# Roll over to a new file once the current one reaches this many bytes or records.
TARGET_FILE_BYTES = 1 << 30
FILE_RECORDS = 100_000
# Records that start in the same block of a file are read by the same task.
READ_BLOCK_BYTES = 8 << 20

INDEX_SCHEMA = """
    page_id long, url string, record_id string, record_type string, refers_to string,
    payload_digest string, payload_bytes long, file string, offset long, length long"""
PAGE_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row and return the index (``INDEX_SCHEMA``).

    The index must not already exist. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the lowest id, then URL, is written as a response record and the rest as revisit records. Files get
    their final name only when complete and the index is committed last, so task retries are safe.

    Null html is treated as empty, and null ids sort last. Duplicate rows are written as identical records. Other
    columns are ignored, empty input produces an empty index, and payloads are never truncated.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    # Deduplicate on SHA-256, because web data contains real SHA-1 collisions.
    pages = pages.selectExpr(
        "*",
        "unhex(sha2(payload, 256)) AS content",
        "bigint(length(payload)) AS payload_bytes",
    )
    pages = pages.selectExpr(
        "*", "md5(to_json(struct(page_id, url, content))) AS record_hash"
    )

    duplicates = pages.where(col("payload_bytes") >= min_revisit_bytes).groupBy(
        "content"
    )
    canonical_page = expr(
        "min(struct(page_id IS NULL, page_id, url, record_hash)) AS first"
    )
    duplicates = duplicates.agg(canonical_page, count("*").alias("n")).where("n > 1")
    duplicates = store(
        duplicates.selectExpr(
            "content", "n", "first.url AS first_url", "first.record_hash AS first_hash"
        )
    )
    records = HotKeys.from_counts(duplicates, "content", "n").join(
        pages, duplicates.drop("n"), "content", "left"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_files, uri=_records_uri(pages.sparkSession, archive_dir), date=date
    )
    return store(
        map_partitions(records.drop("content"), write_fn, INDEX_SCHEMA),
        f"{archive_dir}/index",
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's index table (``INDEX_SCHEMA``)."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_archive(
    spark: SparkSession, archive_dir: str, where: Column | str = "true"
) -> DataFrame:
    """Return the pages (``PAGE_SCHEMA``) whose index rows match ``where``, reading only the required byte ranges.

    A revisit record is resolved to the payload and ``page_id`` of its response, even if that response does not
    match the filter. The read fails if a payload does not match its record's digest.

    All written rows are preserved, including duplicates. Null html is returned as an empty payload, null ids and
    URLs stay null, and payloads are never truncated. Other columns are not archived, and an empty archive returns
    no rows.
    """
    index = read_index(spark, archive_dir).withColumn(
        "location", struct(*RecordLocation._fields)
    )
    selected = index.where(where).select(
        "url", "refers_to", "payload_bytes", "location"
    )
    responses = index.where("refers_to IS NULL").groupBy(
        col("record_id").alias("refers_to")
    )
    responses = responses.agg(F.min("location").alias("response"))
    revisits = skew_join(
        selected.where("refers_to IS NOT NULL"), responses, "refers_to", "left"
    )
    to_read = (
        selected.where("refers_to IS NULL")
        .withColumn("response", col("location"))
        .unionByName(revisits)
    )

    # Index rows are tiny compared with the I/O they trigger, so derive the partition count from the payload size.
    n_bytes = selected.agg(
        expr("coalesce(sum(payload_bytes + location.length), 0)")
    ).first()[0]
    block_keys = [col("location.file"), expr(f"location.offset DIV {READ_BLOCK_BYTES}")]
    to_read = to_read.repartition(
        n_bytes // (2 * READ_BLOCK_BYTES) + 1, *block_keys
    ).sortWithinPartitions("location")
    return map_batches(
        to_read, partial(_read_pages, uri=_records_uri(spark, archive_dir)), PAGE_SCHEMA
    )


def _records_uri(spark: SparkSession, archive_dir: str) -> str:
    fs, path = resolve_hadoop_path(spark, f"{archive_dir}/records")
    return fs.makeQualified(path).toString()


def _serialize_page(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's index row (without the location fields) and its serialized WARC record."""
    is_revisit = page["first_hash"] not in (None, page["record_hash"])
    entry = {name: page[name] for name in ("page_id", "url", "payload_bytes")} | {
        "record_id": f"<{UUID(page['record_hash'], version=3).urn}>",
        "record_type": "revisit" if is_revisit else "response",
        "refers_to": (
            f"<{UUID(page['first_hash'], version=3).urn}>" if is_revisit else None
        ),
        "payload_digest": warc_format.sha1_base32(page["payload"]),
    }
    headers = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": entry["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.to_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{entry['payload_digest']}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": entry["refers_to"],
            "WARC-Refers-To-Target-URI": warc_format.to_target_uri(page["first_url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    return entry, warc_format.pack_record(
        headers, b"" if is_revisit else page["payload"], page["payload_bytes"]
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, date: str
) -> Iterator[dict]:
    """Write a partition's WARC files. Names include a content hash, so retries never change an existing file."""
    fs, records_dir = warc_format.resolve_filesystem(uri)
    records = (
        _serialize_page(page, date) for batch in batches for page in batch.to_pylist()
    )
    for first_record in records:
        fs.create_dir(records_dir)
        temp_path, hasher, entries, size = (
            f"{records_dir}/.{uuid4().hex}.open",
            hashlib.sha256(),
            [],
            0,
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as sink:
            for entry, record in chain([first_record], records):
                entries.append(entry | {"offset": size, "length": len(record)})
                size += sink.write(record)
                hasher.update(record)
                if size >= TARGET_FILE_BYTES or len(entries) >= FILE_RECORDS:
                    break
        name = f"{TaskContext.get().partitionId():05}-{b32encode(hasher.digest()[:15]).decode().lower()}.warc.gz"
        fs.move(temp_path, f"{records_dir}/{name}")
        yield {
            column: [entry[column] for entry in entries] for column in entries[0]
        } | {"file": [name] * len(entries)}


def _read_pages(batch: pa.RecordBatch, uri: str) -> Iterator[dict]:
    def get_page_id(record: warc_format.WarcRecord) -> int | None:
        return int(record.headers["Page-ID"]) if "Page-ID" in record.headers else None

    for part in split_batch(batch, batch["payload_bytes"].to_numpy()):
        record_locs, response_locs = (
            [RecordLocation(**loc) for loc in part[name].to_pylist()]
            for name in ("location", "response")
        )
        records = warc_format.read_ranges(uri, record_locs + response_locs)
        digests = {
            loc: warc_format.sha1_base32(records[loc].payload)
            for loc in set(response_locs)
        }
        for loc, response_loc in zip(record_locs, response_locs):
            if (
                records[loc].headers["WARC-Payload-Digest"]
                != f"sha1:{digests[response_loc]}"
            ):
                raise ValueError(
                    f"the payload of the record at {loc} does not match its digest"
                )
        yield select_columns(part, ["url"]) | {
            "page_id": [get_page_id(records[loc]) for loc in record_locs],
            "record_type": [records[loc].headers["WARC-Type"] for loc in record_locs],
            "refers_to": [
                None if loc == response_loc else get_page_id(records[response_loc])
                for loc, response_loc in zip(record_locs, response_locs)
            ],
            "payload_digest": [digests[loc] for loc in response_locs],
            "payload": [records[loc].payload for loc in response_locs],
        }
