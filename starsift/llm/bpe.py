"""BPE encoding and decoding, with deduplication so that text shared across documents is encoded only once.

Content-defined chunking with a rolling hash splits identical passages into identical chunks at any offset.
Chunk boundaries ignore word boundaries, so the text around each one is re-encoded until its tokens match
those on both sides. The result is identical to encoding each text in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, struct
from xxhash import xxh3_128_digest

from starsift.llm import arrays
from starsift.llm.batches import (
    select_columns,
    map_partitions,
    rows_with_duplicate_keys,
)
from starsift.llm.documents import DOC_KEY_COLUMNS, DOC_KEY_SCHEMA, keyed_texts
from starsift.llm.packing import packed, unpacked
from starsift.llm.tables import store
from starsift.llm.vocabulary import Vocabulary, broadcast_vocabulary
from starsift.operators.skew import skew_join

_EXTRA_COLUMN_TYPES = {"decoded": "string", "uint32_bytes": "binary"}
_HASH_WINDOW_BYTES = 16
_BLOCK_BYTES = 65_536
_INITIAL_REPAIR_RADIUS = 16
# Whitespace not preceded by ASCII or Unicode whitespace. No pre-tokenized word spans such a position.
_WORD_BREAK = re.compile(
    rb"(?s)(?<![\t-\r ])(?<!\xc2[\x85\xa0])(?<![\xe1\xe2][\x80\x81\x9a].)(?<!\xe3\x80\x80)[\t-\r ]"
)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = 512,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return ``(doc_id, token_ids, n_shared_bytes)`` per row, where ``n_shared_bytes`` counts bytes in shared chunks.

    Token ids match the output of the ``tokenizers`` library without added special tokens, truncation or padding.
    ``chunk_bytes`` is the approximate mean chunk size and does not affect the ids. ``also`` lists extra output
    columns: ``decoded`` or ``uint32_bytes``. These match the results of ``decoded`` and ``as_uint32_bytes``,
    but avoid a second Python worker per task.

    Null or empty texts produce no tokens. Null ids, duplicate ids and duplicate rows are encoded normally.
    Other columns are ignored, empty input returns no rows, and texts of any length are encoded in full.
    """
    if chunk_bytes < 8:
        raise ValueError("chunk_bytes must be at least 8")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    texts = keyed_texts(docs)
    split_chunks = partial(_split_into_chunks, chunk_bytes=chunk_bytes)
    chunks = rows_with_duplicate_keys(
        texts,
        split_chunks,
        f"key long, n int, digest binary, {DOC_KEY_SCHEMA}, start int, end int",
    )
    chunks = store(chunks.drop("key", "n").distinct())

    first_occurrences = chunks.groupBy("digest").agg(
        F.min(struct(*DOC_KEY_COLUMNS, "start", "end")).alias("first")
    )
    chunks_to_encode = first_occurrences.select("digest", "first.*").groupBy(
        DOC_KEY_COLUMNS
    )
    chunks_to_encode = chunks_to_encode.agg(
        collect_list(struct("digest", "start", "end")).alias("chunks")
    )
    source_docs = (
        packed(texts)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(chunks_to_encode, DOC_KEY_COLUMNS)
    )
    encoded_chunks = store(
        map_partitions(
            source_docs,
            partial(_encode_chunks, shipped=vocabulary),
            "digest binary, ids binary",
        )
    )

    chunks_by_doc = (
        skew_join(chunks, encoded_chunks, "digest")
        .repartition(*DOC_KEY_COLUMNS)
        .groupBy(DOC_KEY_COLUMNS)
    )
    chunks_by_doc = store(
        chunks_by_doc.agg(collect_list(struct("start", "end", "ids")).alias("chunks"))
    )
    schema = "doc_id long, token_ids array<int>, n_shared_bytes long"
    schema += "".join(f", {name} {_EXTRA_COLUMN_TYPES[name]}" for name in also)
    assemble = partial(_assemble_documents, shipped=vocabulary, also=also)
    return map_partitions(
        packed(texts).join(chunks_by_doc, DOC_KEY_COLUMNS, "left"), assemble, schema
    )


def decoded(
    spark: SparkSession, token_ids: Column, tokenizer_path: str | None = None
) -> Column:
    """Decode a column of token ids to text, including special tokens.

    A null list decodes to an empty string, null ids are skipped, and out-of-vocabulary ids raise an error.
    """
    vocabulary_broadcast = broadcast_vocabulary(spark, tokenizer_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(vocabulary_broadcast)
        return (pa.array(vocabulary.decode(ids), pa.string()) for ids in batches)

    return decode(token_ids)


def as_uint32_bytes(token_ids: Column) -> Column:
    """Pack token ids as contiguous little-endian uint32 values, the format that trainers memory-map."""

    @arrow_udf("binary")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_pack_uint32, batches)

    return pack(token_ids)


def _pack_uint32(ids: pa.ListArray) -> pa.Array:
    offsets = 4 * arrays.sizes_to_offsets(ids.value_lengths().fill_null(0))
    return arrays.array_from_buffer(
        ids.flatten().to_numpy().astype("<u4"), offsets
    ).cast(pa.binary())


def _iter_texts_with_chunks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[bytes, list[dict]]]:
    return zip(
        batch["text"].to_pylist(),
        (chunks or [] for chunks in batch["chunks"].to_pylist()),
    )


def _split_into_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> dict:
    """Split texts at character boundaries where the rolling hash is below a threshold.

    Candidate boundaries too close to the previous one are skipped. Chunks below the minimum size are not shared.
    """
    data, offsets = arrays.concat_to_buffer(batch["text"])
    candidates = [np.empty(0, np.int64)]
    min_chunk_bytes = chunk_bytes // 8
    for block_start in range(0, len(data), _BLOCK_BYTES):
        hashes = arrays.rolling_hashes(
            data[block_start : block_start + _BLOCK_BYTES + _HASH_WINDOW_BYTES - 1],
            _HASH_WINDOW_BYTES,
        )
        candidates.append(block_start + np.flatnonzero(hashes < 2**64 // chunk_bytes))
    candidates = np.concatenate(candidates)
    rows = np.searchsorted(offsets, candidates, "right") - 1
    has_min_gap = (
        np.minimum(np.diff(candidates, prepend=0), candidates - offsets[rows])
        >= min_chunk_bytes
    )
    is_char_start = np.frombuffer(data, np.uint8)[candidates] & 0xC0 != 0x80
    boundaries = np.union1d(
        offsets,
        candidates[
            has_min_gap
            & is_char_start
            & (candidates + _HASH_WINDOW_BYTES <= offsets[rows + 1])
        ],
    )

    has_min_size = np.diff(boundaries) >= min_chunk_bytes
    starts = boundaries[:-1][has_min_size]
    ends = boundaries[1:][has_min_size]
    rows = np.searchsorted(offsets, starts, "right") - 1
    digests = [
        xxh3_128_digest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return select_columns(batch, DOC_KEY_COLUMNS, rows) | {
        "key": np.frombuffer(b"".join(digests), np.int64)[::2],
        "n": np.ones(len(rows), np.int32),
        "digest": digests,
        "start": starts - offsets[rows],
        "end": ends - offsets[rows],
    }


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], shipped: Broadcast
) -> Iterator[dict]:
    vocabulary = Vocabulary(shipped)
    for batch in chain.from_iterable(map(unpacked, batches)):
        ids_by_digest = {
            chunk["digest"]: vocabulary.encode(
                text[chunk["start"] : chunk["end"]].decode()
            ).tobytes()
            for text, chunks in _iter_texts_with_chunks(batch)
            for chunk in chunks
        }
        yield {"digest": list(ids_by_digest), "ids": list(ids_by_digest.values())}


def _assemble_documents(
    batches: Iterator[pa.RecordBatch], shipped: Broadcast, also: Sequence[str]
) -> Iterator[dict]:
    vocabulary = Vocabulary(shipped)
    column_builders = {"decoded": vocabulary.decode, "uint32_bytes": _pack_uint32}
    for batch in chain.from_iterable(map(unpacked, batches)):
        ids, n_shared_bytes = zip(
            *(
                _encode_with_shared_chunks(text, chunks, vocabulary)
                for text, chunks in _iter_texts_with_chunks(batch)
            )
        )
        ids = arrays.to_list_array(ids)
        extra_columns = {name: column_builders[name](ids) for name in also}
        yield {
            "doc_id": batch["doc_id"],
            "token_ids": ids,
            "n_shared_bytes": n_shared_bytes,
        } | extra_columns


def _encode_with_shared_chunks(
    text: bytes, chunks: list[dict], vocabulary: Vocabulary
) -> tuple[np.ndarray, int]:
    """Encode a text, reusing its pre-encoded shared chunks. Return the token ids and the number of shared bytes."""
    sorted_chunks = sorted(
        (chunk["start"], chunk["end"], chunk["ids"]) for chunk in chunks
    )
    segments, boundaries, offset = [], [], 0
    for start, end, ids in sorted_chunks:
        if offset < start:
            segments.append(vocabulary.encode(text[offset:start].decode()))
        segments.append(np.frombuffer(ids, vocabulary.id_type))
        boundaries += start, end
        offset = end
    ids = np.concatenate([*segments, vocabulary.encode(text[offset:].decode())])
    return (
        _repair_chunk_boundaries(text, ids, boundaries, vocabulary)
        if boundaries
        else ids
    ), sum(end - start for start, end, _ in sorted_chunks)


def _repair_chunk_boundaries(
    text: bytes, ids: np.ndarray, boundaries: list[int], vocabulary: Vocabulary
) -> np.ndarray:
    """Re-encode a window around each chunk boundary, widening it until both ends match the existing tokens.

    Windows are aligned to word breaks, so a match at both ends guarantees correctness and cannot be coincidental.
    """
    token_starts = arrays.sizes_to_offsets(vocabulary.byte_lengths[ids])
    repaired = []
    verified_bytes = 0
    verified_tokens = 0
    for boundary in boundaries:
        radius = _INITIAL_REPAIR_RADIUS
        while verified_bytes < boundary < len(text):
            start = (
                verified_bytes
                if boundary - radius <= verified_bytes
                else _find_next_word_break(text, boundary - radius, boundary)
            )
            end = _find_next_word_break(text, boundary + radius // 2, len(text))
            radius = 2 * radius
            if start == boundary:
                continue
            window_ids, (start_token, end_token) = vocabulary.encode(
                text[start:end].decode()
            ), token_starts.searchsorted((start, end))
            left_matches = start == verified_bytes or (
                token_starts[start_token] == start and ids[start_token] == window_ids[0]
            )
            right_matches = end == len(text) or (
                token_starts[end_token] == end and ids[end_token - 1] == window_ids[-1]
            )
            if left_matches and right_matches:
                repaired += ids[verified_tokens:start_token], window_ids
                verified_bytes, verified_tokens = end, end_token
    return np.concatenate([*repaired, ids[verified_tokens:]])


def _find_next_word_break(text: bytes, start: int, end: int) -> int:
    match = _WORD_BREAK.search(text, start, end)
    return match.start() if match else end
