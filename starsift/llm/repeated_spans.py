"""Exact substring deduplication with a sparse, distributed suffix array.

A *window* is ``min_length`` bytes of a text, and its *anchor* (minimizer) is the short substring with the
smallest hash. Equal windows have equal anchors at equal offsets, so only suffixes that start at a repeated
anchor need sorting, and Spark can partition them by anchor. A *segment* is a run of consecutive windows with
the same anchor. Each task sorts its segments forward and backward from their anchors: two windows are equal
if and only if their common prefixes are long enough in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, explode, expr, lit, struct

from starsift.llm import arrays
from starsift.llm.batches import (
    select_columns,
    map_batches,
    map_groups,
    rows_with_duplicate_keys,
)
from starsift.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    SPANS_SCHEMA,
    keyed_texts,
)
from starsift.llm.packing import packed, unpacked
from starsift.llm.suffix_sort import deep_shallow_sort
from starsift.llm.tables import store
from starsift.operators.skew import skew_join
from starsift.workspace import is_empty

# Anchors with more segments than this are salted across several shards (the ``share`` column).
SHARE_STRETCHES = 8192
# Number of windows hashed per block, chosen to fit in the CPU cache.
BLOCK_WINDOWS = 65_536

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_SEGMENT_SCHEMA = f"share long, is_split boolean, {DOC_KEY_SCHEMA}, start int, lead int, echoes int, bytes binary"
_SORTED_SEGMENT_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int, origin int, bytes binary, undecided array<int>"


def remove_repeated_spans(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also starts earlier in the corpus.

    Returns ``(doc_id, n_bytes, removed, kept)`` for each row: the maximal removed spans as offsets into the
    UTF-8 text, and the remaining bytes, which may be split mid-character. Substrings are matched against the
    original input, may overlap, and never cross document boundaries.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Duplicate rows get the
    same result and do not count as repeats of each other. Null IDs sort last, and texts with the same ID are
    ordered deterministically. Other columns are ignored, empty input returns no rows, and task memory scales
    with the longest text.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = keyed_texts(docs)
    spans = _find_repeated_spans(texts.drop("doc_id"), min_length)
    spans_by_doc = store(
        spans.groupBy(DOC_KEY_COLUMNS).agg(
            collect_list(struct("start", "end")).alias("spans")
        )
    )
    schema = f"doc_id long, n_bytes long, removed {SPANS_SCHEMA}, kept binary"
    return map_batches(
        texts.join(spans_by_doc, DOC_KEY_COLUMNS, "left"), _remove_spans, schema
    )


def _find_repeated_spans(texts: DataFrame, min_length: int) -> DataFrame:
    """Return overlapping spans that together cover the repeated windows."""
    find_repeats = partial(_find_repeated_windows, min_length=min_length)
    extract = partial(_extract_segments, min_length=min_length)
    anchored_texts = (
        packed(texts)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(_find_repeated_anchors(texts, min_length), DOC_KEY_COLUMNS)
    )
    segments = map_batches(
        anchored_texts,
        lambda batch: chain.from_iterable(map(extract, unpacked(batch))),
        _SEGMENT_SCHEMA,
    )
    spans = store(map_groups(segments, "share", find_repeats, _SORTED_SEGMENT_SCHEMA))

    # Each shard of a salted anchor reports its own first occurrence of a window. Regroup these by content
    # hash to deduplicate across shards.
    first_occurrences = spans.select(
        *DOC_KEY_COLUMNS, "origin", "bytes", explode("undecided").alias("offset")
    )
    window = f"substring(bytes, offset + 1, {min_length})"
    first_occurrences = first_occurrences.selectExpr(
        f"xxhash64({window}) AS share",
        "false AS is_split",
        *DOC_KEY_COLUMNS,
        "origin + offset AS start",
        "0 AS lead",
        "0 AS echoes",
        f"{window} AS bytes",
    )
    return (
        spans.union(
            map_groups(first_occurrences, "share", find_repeats, _SORTED_SEGMENT_SCHEMA)
        )
        .where("start < end")
        .select(*DOC_KEY_COLUMNS, "start", "end")
    )


def _find_repeated_anchors(texts: DataFrame, min_length: int) -> DataFrame:
    """Return each document's anchors that occur more than once in the corpus, with their shard counts."""
    count_anchors = partial(_count_anchors, min_length=min_length)
    anchors = store(
        rows_with_duplicate_keys(
            texts, count_anchors, f"key long, n int, {DOC_KEY_SCHEMA}"
        )
    )
    shard_counts = anchors.groupBy("key").agg(
        ceil(F.sum("n") / SHARE_STRETCHES).alias("n_shares")
    )
    hot_keys = store(shard_counts.where("n_shares > 1"))
    if is_empty(hot_keys):
        anchors = anchors.withColumn("n_shares", lit(1))
    else:
        anchors = skew_join(anchors, hot_keys, "key", "left").fillna({"n_shares": 1})
    return store(
        anchors.groupBy(DOC_KEY_COLUMNS).agg(
            expr("collect_set((key, n_shares)) AS anchors")
        )
    )


class _Segments(NamedTuple):
    """Segments of a batch as parallel arrays: row index, anchor hash, and offsets into the batch's byte buffer."""

    row: np.ndarray
    key: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray

    def where(self, mask: np.ndarray) -> _Segments:
        return _Segments(*(field[mask] for field in self))


def _anchor_width(min_length: int) -> int:
    """Return a power of two near a third of the window length.

    Wider anchors have fewer chance matches, while narrower ones are sparser.
    """
    return 1 << max(min_length // 3, 1).bit_length() - 1


def _find_segments(
    data: bytes, offsets: np.ndarray, min_length: int
) -> Iterator[_Segments]:
    width = _anchor_width(min_length)
    doc_bounds = np.concatenate([offsets, offsets - min_length + 1])
    for base in range(0, len(data) - min_length + 1, BLOCK_WINDOWS):
        hashes = arrays.rolling_hashes(
            data[base : base + BLOCK_WINDOWS + min_length - 1], width
        )
        minimizers = hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, min_length - width + 1 - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        is_boundary = np.ones(len(minimizers) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        is_boundary[
            doc_bounds[(doc_bounds >= base) & (doc_bounds < base + len(is_boundary))]
            - base
        ] = True
        bounds = np.flatnonzero(is_boundary)
        anchor = (minimizers[bounds[:-1]] & _LOW_32_BITS_MASK).astype(np.int64)
        start = base + bounds[:-1]
        end = base + bounds[1:] - 1 + min_length
        row = np.searchsorted(offsets, start, "right") - 1
        yield _Segments(
            row, hashes[anchor].view(np.int64), start, base + anchor, end
        ).where(end <= offsets[row + 1])


def _count_anchors(batch: pa.RecordBatch, min_length: int) -> dict:
    """Return one row per run of segments with the same anchor hash. Periodic text produces long runs."""
    runs = [np.empty((3, 0), np.int64)]
    for segments in _find_segments(*arrays.concat_to_buffer(batch["text"]), min_length):
        run_starts = np.flatnonzero(
            np.diff(segments.key, prepend=0) | np.diff(segments.row, prepend=-1)
        )
        runs.append(
            [
                segments.row[run_starts],
                segments.key[run_starts],
                np.diff(run_starts, append=len(segments.key)),
            ]
        )
    row, key, n = np.concatenate(runs, axis=1)
    return {"key": key, "n": n} | select_columns(batch, DOC_KEY_COLUMNS, row)


def _extract_segments(batch: pa.RecordBatch, min_length: int) -> Iterator[dict]:
    """Extract the segments of repeated anchors, collapsing consecutive duplicates into the first."""
    data, offsets = arrays.concat_to_buffer(batch["text"])
    anchors = batch["anchors"].flatten()
    shard_counts = pd.Series(
        anchors.field("n_shares").to_numpy(), anchors.field("key").to_numpy()
    )
    shard_counts = shard_counts[~shard_counts.index.duplicated()]
    for segments in _find_segments(data, offsets, min_length):
        segments = segments.where(shard_counts.index.get_indexer(segments.key) >= 0)
        if not len(segments.key):
            continue
        segment_bytes = np.array(
            [data[a:b] for a, b in zip(segments.start.tolist(), segments.end.tolist())],
            object,
        )
        is_adjacent = (segments.start[1:] == segments.end[:-1] - min_length + 1) & (
            segments.row[1:] == segments.row[:-1]
        )
        is_duplicate = is_adjacent & (segment_bytes[1:] == segment_bytes[:-1])
        is_first = np.append(True, ~is_duplicate)
        is_last = np.append(~is_duplicate, True)
        repeat_lengths, segments = segments.end[is_last] - segments.end[
            is_first
        ], segments.where(is_first)

        n_shards = shard_counts.to_numpy()[shard_counts.index.get_indexer(segments.key)]
        start = segments.start - offsets[segments.row]
        salt = (batch["doc_hash"].to_numpy()[segments.row] + start).view(
            np.uint64
        ) * arrays.MULTIPLIER >> np.uint64(32)
        yield select_columns(batch, DOC_KEY_COLUMNS, segments.row) | {
            "share": segments.key ^ salt.view(np.int64) % n_shards,
            "is_split": n_shards > 1,
            "start": start,
            "lead": segments.anchor - segments.start,
            "echoes": repeat_lengths,
            "bytes": segment_bytes[is_first],
        }


def _find_repeated_windows(batch: pa.RecordBatch, min_length: int) -> Iterator[dict]:
    """Find each segment's repeated windows, which overlap and therefore form a single span."""
    batch = batch.sort_by([(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")])
    data, offsets = arrays.concat_to_buffer(batch["bytes"])
    origin = batch["start"].to_numpy()
    repeat_lengths = batch["echoes"].to_numpy()

    # Align the segments in a byte matrix so that every anchor starts at ``anchor_col``.
    anchor_col = min_length - _anchor_width(min_length)
    left = anchor_col - batch["lead"].to_numpy()
    right = left + np.diff(offsets)
    columns = np.arange(anchor_col + min_length)
    aligned = np.zeros((len(batch), len(columns)), np.uint8)
    aligned[(columns >= left[:, None]) & (columns < right[:, None])] = np.frombuffer(
        data, np.uint8
    )
    forward_index = deep_shallow_sort(np.ascontiguousarray(aligned[:, anchor_col:]))
    backward_index = deep_shallow_sort(
        np.ascontiguousarray(aligned[:, min_length - 1 :: -1])
    )

    repeated, first_seen = np.zeros((2, anchor_col + 1, len(batch)), bool)
    for column in range(anchor_col + 1):
        rows = np.flatnonzero((left <= column) & (column + min_length <= right))
        forward_ids = forward_index.classes(column + min_length - anchor_col, rows)
        backward_ids = backward_index.classes(min_length - column, rows)
        is_duplicate = pd.Index(
            forward_ids * (len(batch) + 1) + backward_ids
        ).duplicated()
        repeated[column, rows], first_seen[column, rows] = is_duplicate, ~is_duplicate

    has_repeat = repeated.any(axis=0)
    start = np.where(has_repeat, repeated.argmax(axis=0), right - min_length + 1)
    end = np.where(
        has_repeat, anchor_col - repeated[::-1].argmax(axis=0) + min_length, start
    )
    end = np.where(repeat_lengths > 0, right + repeat_lengths, end)
    first_seen &= batch["is_split"].to_numpy(zero_copy_only=False)
    rows, unresolved_cols = np.nonzero(first_seen.T)
    yield select_columns(batch, DOC_KEY_COLUMNS) | {
        "start": origin + start - left,
        "end": origin + end - left,
        "origin": origin,
        "bytes": pc.if_else(first_seen.any(axis=0), batch["bytes"], None),
        "undecided": arrays.group_values_by_row(
            unresolved_cols - left[rows], rows, len(batch)
        ),
    }


def _remove_spans(batch: pa.RecordBatch) -> Iterator[dict]:
    data, offsets = arrays.concat_to_buffer(batch["text"])
    rows, starts, ends = arrays.merge_spans(batch["spans"])
    keep_starts = np.append(0, offsets[rows] + ends)
    keep_ends = np.append(offsets[rows] + starts, len(data))
    kept_bytes = b"".join(
        [data[a:b] for a, b in zip(keep_starts.tolist(), keep_ends.tolist())]
    )
    n_removed = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
    yield {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": arrays.group_values_by_row(
            arrays.to_struct_array(start=starts, end=ends), rows, len(batch)
        ),
        "kept": arrays.array_from_buffer(
            kept_bytes, offsets - arrays.sizes_to_offsets(n_removed)
        ),
    }
