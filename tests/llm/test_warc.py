"""Tests for writing WARC archives and reading them through their index. The pages are synthetic."""

import gzip
import hashlib
from base64 import b32encode

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import lit

from starsift.llm import warc, warc_format
from starsift.llm.warc_format import RecordLocation
from tests.llm.corpus import generate_text
from tests.support.results import assert_same_rows

# (page, refers_to) pairs, where refers_to is the original page's ID for a revisit record and None otherwise.
PAGES = [
    (
        (
            9,
            "http://example.com/é x\r\nWARC-Type: forged",
            "<p>é\r\n\r\nWARC/1.1\r\n\r\n</p>",
        ),
        None,
    ),
    ((3, None, None), None),
    ((4, "", ""), 3),
    ((None, "http://example.com/nameless", "<p>same</p>"), 20),
    ((5, "http://example.com/long", generate_text(5, 100_000)), None),
    ((6, "http://example.com/twice", "<p>twice</p>"), None),
    ((6, "http://example.com/twice", "<p>twice</p>"), None),
    *(
        ((20 + n, f"http://example.com/{n}", "<p>same</p>"), 20 if n else None)
        for n in range(30)
    ),
]


def make_pages_df(spark, pages=PAGES):
    pages_df = spark.createDataFrame(
        [page for page, _ in pages], "page_id long, url string, html string"
    )
    return pages_df.withColumns(
        {name: lit(name) for name in ("payload", "content", "offset", "n")}
    )


def expected_record(page, refers_to):
    payload = (page[2] or "").encode()
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        *page[:2],
        "response" if refers_to is None else "revisit",
        refers_to,
        digest,
        payload,
    )


def test_pages_round_trip_with_and_without_filter(session, tmp_path):
    archive_dir = f"{tmp_path}/an archive 100%"
    warc.write_archive(make_pages_df(session), archive_dir)
    assert_same_rows(
        warc.read_archive(session, archive_dir),
        [expected_record(*page) for page in PAGES],
    )
    assert_same_rows(
        warc.read_archive(session, archive_dir, "page_id = 49"),
        [expected_record(*PAGES[-1])],
    )


def test_index_covers_files_with_valid_warc_records(spark, tmp_path):
    index = warc.write_archive(
        make_pages_df(spark), str(tmp_path), min_revisit_bytes=1
    ).collect()
    assert sum(entry.length for entry in index) == sum(
        file.stat().st_size for file in tmp_path.glob("records/*")
    )
    assert {entry.record_type for entry in index if entry.payload_bytes == 0} == {
        "response"
    }
    for entry in index:
        gzip_member = (tmp_path / "records" / entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        header, _, block = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        lines = header.decode("ascii").split("\r\n")
        assert (
            lines[:2] == ["WARC/1.1", f"WARC-Type: {entry.record_type}"]
            and "WARC-Type: forged" not in lines
        )
        assert f"Content-Length: {len(block) - 4}" in lines and block.startswith(
            b"HTTP/1.1 200"
        )
        assert (f"WARC-Refers-To: {entry.refers_to}" in lines) == (
            entry.record_type == "revisit"
        )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        warc.write_archive(make_pages_df(spark), str(tmp_path))


def test_corrupt_record_fails_only_reads_that_include_it(spark, tmp_path):
    index_df = warc.write_archive(make_pages_df(spark).coalesce(1), str(tmp_path))
    entry = index_df.where("page_id = 5").first()
    with (tmp_path / "records" / entry.file).open("r+b") as file:
        file.seek(entry.offset + entry.length // 2)
        file.write(b"damage made up for this test")
    assert (
        len(warc.read_archive(spark, str(tmp_path), "page_id != 5").collect())
        == len(PAGES) - 2
    )
    with pytest.raises(PythonException):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_coalesces_nearby_byte_ranges():
    a = RecordLocation("1", 0, 10)
    b = RecordLocation("1", 500, 10)
    distant = RecordLocation("1", 10**6, 10)
    other_file = RecordLocation("2", 0, 10)
    assert list(warc_format.coalesce([other_file, distant, b, a, b])) == [
        [a, b],
        [distant],
        [other_file],
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert warc.write_archive(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert warc.read_archive(spark, str(tmp_path)).collect() == []
