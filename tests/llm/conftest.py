"""Fixtures for a small edge-case corpus, with size limits low enough to exercise the large-data and skew code paths."""

import pytest

from tests.llm import corpus
from tests.support import limits

TINY_LIMITS = {
    "batches.BATCH_BYTES": 8192,
    "batches.GROUPED_ROWS": 64,
    "decontamination.MAX_BITMAP_BITS": 256,
    "license_scan.BROADCAST_WORDS": 0,
    "line_dedup.BLOCK_CHARS": 300,
    "manifest.TASK_BUCKETS": 1,
    "repeated_spans.SHARE_STRETCHES": 3,
    "repeated_spans.BLOCK_WINDOWS": 997,
    "simhash.SAMPLE_STEP": 2,
    "simhash.SAMPLED_PER_SHARD": 16,
    "token_alignment.BROADCAST_PAIRS": -1,
    "token_alignment.SHARD_PAIRS": 300,
    "token_alignment.SLICE_ROWS": 400,
    "token_alignment.TALLY_PAIRS": 200,
    "token_groups.MEMO_BYTES": 100_000,
    "vantage_trees.LEAF_SIZE": 12,
    "vector_sums.FAN_IN": 2,
    "warc.FILE_RECORDS": 4,
    "warc.READ_BLOCK_BYTES": 100_000,
    "warc_format.MAX_REQUEST_BYTES": 600,
}


@pytest.fixture(params=["usual limits", "tiny limits"])
def session(request, spark, unmerged_spark, monkeypatch):
    """Yield the default session, then one with automatic broadcast joins disabled and every key treated as hot."""
    is_tiny = request.param == "tiny limits"
    for name, value in TINY_LIMITS.items() if is_tiny else ():
        monkeypatch.setattr(f"starsift.llm.{name}", value)
    with limits.tiny(is_tiny):
        yield unmerged_spark if is_tiny else spark


@pytest.fixture(scope="session")
def odd_rows():
    return corpus.make_edge_case_rows()
