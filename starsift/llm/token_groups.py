"""Executor-side alignment of two tokenizers by byte offset.

Tokenizer A is a byte-level BPE and B is a SentencePiece model. Both encode the text with a leading space. The
token boundaries they share split the tokens into *groups*, and every A token in a group is *linked* to every
B token in that group. Neither tokenizer merges a word with the following space, so texts are split into *chunks*
at those positions, and each task caches the alignment of distinct chunks.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from starsift.llm import arrays
from starsift.llm.vocabulary import Vocabulary, broadcast_vocabulary

DEFAULT_PIECE_FILE = "piece_bpe_32k.model"
# Once a task's chunk cache exceeds this size, chunks not used by the current batch are evicted.
MEMO_BYTES = 48 << 20

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_ASCII_WHITESPACE_MASK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
# Maximum chunks encoded as one run. This reduces tokenizer calls while keeping the BPE merge queues short.
_CHUNKS_PER_RUN = 16


class TokenizerPair(NamedTuple):
    """Broadcast variables for both tokenizers. The id pair ``(a, b)`` is encoded as ``a * n_b + b``."""

    byte_level: Broadcast
    pieces: Broadcast
    n_b: int


def broadcast_tokenizers(
    spark: SparkSession, path_a: str | None = None, path_b: str | None = None
) -> TokenizerPair:
    """Broadcast a ``tokenizers`` file and a SentencePiece model, loaded from ``$TOKENIZER_DIR`` by default.

    Raises ``ValueError`` if the model adds no leading space, collapses spaces, or has pieces that span words.
    """
    model_proto = Path(
        path_b or Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_FILE)
    ).read_bytes()
    model = SentencePieceProcessor(model_proto=model_proto)
    piece_bytes = [
        _piece_bytes(model, piece_id) for piece_id in range(model.get_piece_size())
    ]
    preserves_spaces = (
        b"".join(piece_bytes[piece_id] for piece_id in model.encode(" a  b "))
        == b"  a  b "
    )
    if not preserves_spaces or any(b" " in piece.lstrip(b" ") for piece in piece_bytes):
        raise ValueError(
            "only SentencePiece models that add one space and split at spaces are supported"
        )
    pieces_bc = spark.sparkContext.broadcast((model_proto, piece_bytes))
    return TokenizerPair(
        broadcast_vocabulary(spark, path_a), pieces_bc, len(piece_bytes)
    )


def _piece_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    return (
        bytes.fromhex(piece[3:5])
        if model.is_byte(piece_id)
        else piece.replace(_SPACE_MARKER, " ").encode()
    )


class AlignedTexts(NamedTuple):
    """A dictionary-encoded batch of texts. Text ``n`` is rows ``uses[offsets[n] : offsets[n + 1]]`` of ``chunks``.

    Each chunk has token counts ``n_a`` and ``n_b``, a group count ``n_groups``, the formatted ``groups``, the
    linked id ``pairs``, and the number of ``links`` per pair. A text without tokens has no chunks.
    """

    chunks: pa.RecordBatch
    uses: np.ndarray
    offsets: np.ndarray

    def totals(self, chunk_values) -> np.ndarray:
        """Sum per-chunk integer values for each text."""
        return np.diff(
            arrays.sizes_to_offsets(np.asarray(chunk_values)[self.uses])[self.offsets]
        )

    def link_totals(self, pair_weights=1) -> np.ndarray:
        """Sum integer weights over each text's links, given one weight per entry of the chunks' ``pairs``."""
        links = self.chunks["links"]
        return self.totals(
            np.diff(
                arrays.sizes_to_offsets(links.flatten().to_numpy() * pair_weights)[
                    links.offsets
                ]
            )
        )

    def groups(self) -> pa.Array:
        """Return each text's token ids by group, formatted as ``a1,a2|b1;a3|b2,b3``."""
        return pc.binary_join(
            pa.ListArray.from_arrays(
                self.offsets, self.chunks["groups"].take(self.uses)
            ),
            ";",
        )

    def entries(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``pairs`` or ``links`` column flattened in text order, and the entry count per text."""
        lists = self.chunks[name].take(self.uses)
        return lists.flatten().to_numpy(), np.diff(
            lists.offsets.to_numpy()[self.offsets]
        )


class Aligner:
    """Aligns batches of texts, caching chunk alignments across batches."""

    def __init__(self, tokenizers: TokenizerPair) -> None:
        model_proto, piece_bytes = tokenizers.pieces.value
        self._a = Vocabulary(tokenizers.byte_level)
        self._b = SentencePieceProcessor(model_proto=model_proto)
        self._b_bytes = pa.array(piece_bytes, pa.large_binary())
        self._b_lengths = np.array([len(piece) for piece in piece_bytes])
        self._numerals = pa.array(
            range(max(len(self._a.byte_lengths), len(piece_bytes)))
        ).cast(pa.string())
        self._memo = self._align_chunks(pa.array([], pa.large_string()))

    def align(self, texts: pa.Array) -> AlignedTexts:
        """Align non-null texts. Texts that are empty or do not round-trip exactly through B get no tokens."""
        chunks, rows = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        table = self._recall(encoded.dictionary)
        chunk_indices = encoded.indices.to_numpy()
        is_invalid = np.zeros(len(texts), bool)
        is_invalid[rows[(table["n_groups"].to_numpy() == 0)[chunk_indices]]] = True
        if is_invalid.any():
            used_indices, chunk_indices = np.unique(
                chunk_indices[~is_invalid[rows]], return_inverse=True
            )
            table = table.take(used_indices)
            rows = rows[~is_invalid[rows]]
        return AlignedTexts(
            table, chunk_indices, np.searchsorted(rows, np.arange(len(texts) + 1))
        )

    def _recall(self, chunks: pa.Array) -> pa.RecordBatch:
        batch_indices = (
            pc.index_in(self._memo["chunk"], chunks).fill_null(len(chunks)).to_numpy()
        )
        cache_indices = np.full(len(chunks) + 1, -1)
        cache_indices[batch_indices] = np.arange(len(batch_indices))
        cache_indices = cache_indices[:-1]
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(batch_indices) + np.arange(len(misses))
        cache = pa.concat_batches([self._memo, self._align_chunks(chunks.take(misses))])
        table = cache.take(cache_indices)
        self._memo = table if cache.nbytes > MEMO_BYTES else cache
        return table

    def _encode_b(self, runs: Sequence[str]) -> list[list[int]]:
        return self._b.encode([run[1:] for run in runs], num_threads=1) if runs else []

    def _spelled_by_b(self, ids: Sequence[int]) -> bytes:
        return arrays.concat_to_buffer(self._b_bytes.take(np.asarray(ids, np.int64)))[0]

    def _align_chunks(self, chunks: pa.Array) -> pa.RecordBatch:
        """Return one alignment row per chunk. Chunks that do not round-trip through B get no tokens."""
        runs = _merge_chunks_into_runs(chunks)
        data, offsets = arrays.concat_to_buffer(chunks)
        ids_b = np.fromiter(chain.from_iterable(self._encode_b(runs)), np.int64)
        if self._spelled_by_b(ids_b) != data:
            runs = chunks.to_pylist()
            is_lossless = [
                self._spelled_by_b(ids) == run.encode()
                for run, ids in zip(runs, self._encode_b(runs))
            ]
            runs, offsets = chunks.filter(
                is_lossless
            ).to_pylist(), arrays.sizes_to_offsets(np.diff(offsets) * is_lossless)
            ids_b = np.fromiter(chain.from_iterable(self._encode_b(runs)), np.int64)
        ids_a = np.fromiter(
            chain.from_iterable(map(self._a.encode_plain, runs)), np.int64
        )

        ends_a = arrays.sizes_to_offsets(self._a.byte_lengths[ids_a])
        ends_b = arrays.sizes_to_offsets(self._b_lengths[ids_b])
        boundaries, bounds_a, bounds_b = np.intersect1d(
            ends_a, ends_b, assume_unique=True, return_indices=True
        )
        group_offsets = np.searchsorted(boundaries, offsets)
        id_strings = (
            _join_texts(self._numerals.take(ids), bounds, ",")
            for ids, bounds in ((ids_a, bounds_a), (ids_b, bounds_b))
        )
        pairs, links, pair_offsets = _links(
            ids_a, bounds_a, ids_b, bounds_b, len(self._b_lengths)
        )
        return pa.record_batch(
            {
                "chunk": chunks,
                "n_a": np.diff(bounds_a[group_offsets]).astype(np.int32),
                "n_b": np.diff(bounds_b[group_offsets]).astype(np.int32),
                "n_groups": np.diff(group_offsets).astype(np.int32),
                "groups": _join_texts(
                    pc.binary_join_element_wise(*id_strings, "|"), group_offsets, ";"
                ),
                "pairs": pa.ListArray.from_arrays(pair_offsets[group_offsets], pairs),
                "links": pa.ListArray.from_arrays(pair_offsets[group_offsets], links),
            }
        )


def _join_texts(texts: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, texts), separator)


def _may_end_in_whitespace(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Check whether the character before each offset may be whitespace, based on its UTF-8 lead byte."""
    last, second_last, third_last = (
        data.take(ends - shift, mode="clip") for shift in (1, 2, 3)
    )
    return (
        _ASCII_WHITESPACE_MASK[last]
        | (second_last == 0xC2)
        | (third_last >= 0xE1) & (third_last <= 0xE3)
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each non-empty text and split before each space that follows a word.

    A trailing space stays attached to its word. Returns the chunks and the row index of each chunk.
    """
    texts = texts.cast(pa.large_binary())
    prefixed = pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    buffer, offsets = arrays.concat_to_buffer(prefixed)
    data = np.frombuffer(buffer, np.uint8)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~_may_end_in_whitespace(data, spaces)]] = True
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.arange(len(texts)).repeat(np.diff(np.searchsorted(boundaries, offsets)))
    return arrays.array_from_buffer(buffer, boundaries, pa.large_string()), rows


def _merge_chunks_into_runs(chunks: pa.Array) -> list[str]:
    """Concatenate chunks into runs without changing their tokenization. Trailing whitespace ends a run."""
    buffer, offsets = arrays.concat_to_buffer(chunks)
    positions = np.arange(1, len(offsets))
    is_run_end = _may_end_in_whitespace(np.frombuffer(buffer, np.uint8), offsets[1:])
    is_run_end |= (positions % _CHUNKS_PER_RUN == 0) | (positions == len(chunks))
    return arrays.array_from_buffer(
        buffer, np.append(0, offsets[1:][is_run_end]), pa.large_string()
    ).to_pylist()


def _links(
    a: np.ndarray, bounds_a: np.ndarray, b: np.ndarray, bounds_b: np.ndarray, n_b: int
) -> tuple[np.ndarray, ...]:
    """Return each group's distinct id pairs, the link count per pair, and the offsets of each group's pairs.

    Duplicate ids within a group are aggregated before the cross product, because a long run of one character
    can form a single group.
    """

    def count_ids_by_group(
        ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, counts = np.unique(
            np.arange(len(bounds) - 1).repeat(np.diff(bounds)) << 32 | ids,
            return_counts=True,
        )
        return keys & 0xFFFFFFFF, counts, np.bincount(keys >> 32)

    (a, counts_a, sizes_a), (b, counts_b, sizes_b) = count_ids_by_group(
        a, bounds_a
    ), count_ids_by_group(b, bounds_b)
    fan_out = sizes_b.repeat(sizes_a)
    left = np.arange(len(a)).repeat(fan_out)
    right = arrays.concat_ranges(
        arrays.sizes_to_offsets(sizes_b)[:-1].repeat(sizes_a), fan_out
    )
    return (
        a[left] * n_b + b[right],
        counts_a[left] * counts_b[right],
        arrays.sizes_to_offsets(sizes_a * sizes_b),
    )
