"""Operations on whole batches of texts, for use inside tasks."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# An odd number with evenly mixed bits: 2^64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_HASHES = np.array(
    [xxh3_64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)


def concat_to_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the bytes of all texts, and the offsets at which each starts and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def array_from_buffer(
    data, offsets: np.ndarray, kind: pa.DataType = pa.large_binary()
) -> pa.Array:
    """The inverse of ``end_to_end``."""
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """The offsets of consecutive pieces with these sizes, and their total."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, range after range."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_values_by_row(
    values: pa.Array, rows: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Gather values, which are sorted by their ``rows``, into one list per row."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)), values
    )


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """A list for each of one or more arrays."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, rows))), np.concatenate(rows)
    )


def translate_ascii(texts: pa.Array, table: bytes) -> pa.Array:
    """Replace ASCII characters by a table of ``bytes.maketrans``."""
    data, offsets = concat_to_buffer(texts)
    return array_from_buffer(data.translate(table), offsets, pa.large_string())


def split_words(texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """Split at ASCII white space. Return the lists of words, which are null where there is none, and their sizes."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words, words.value_lengths().fill_null(0).to_numpy()


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text."""
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """A polynomial hash of the ``width`` bytes at each position; ``width`` is a power of two."""
    hashes = _BYTE_HASHES.take(np.frombuffer(data, np.uint8))
    done = 1
    while done < width:
        hashes = (
            hashes[:-done] * np.uint64(pow(int(MULTIPLIER), done, 2**64))
            + hashes[done:]
        )
        done *= 2
    return hashes


def common_prefix_length(a: Sequence, b: Sequence) -> int:
    """The number of leading characters or bytes in which two strings agree."""
    return bisect_left(
        range(1, min(len(a), len(b)) + 1), True, key=lambda n: a[:n] != b[:n]
    )


def merge_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping and touching ``(start, end)`` spans. Return their rows, starts and ends, sorted."""
    flat = spans.flatten()
    base = spans.value_parent_indices().to_numpy() << 32
    starts, ends = (
        np.sort(base + flat.field(name).to_numpy()) for name in ("start", "end")
    )
    apart = np.ones(len(flat) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    starts, ends = starts[apart[:-1]], ends[apart[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def to_struct_array(**fields) -> pa.StructArray:
    """An array of structs from its columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
