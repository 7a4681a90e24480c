"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import common_prefix_length, concat_ranges

# Prefix length compared by quicksort, eight bytes at a time. Remaining ties are resolved with a blind trie.
SHALLOW_BYTES = 32


class SuffixArray(NamedTuple):
    """The rank of each suffix (``places``) and the longest common prefix (LCP) array in rank order (``shared``)."""

    places: np.ndarray
    shared: np.ndarray

    def classes(self, depth: int, suffix_ids: np.ndarray) -> np.ndarray:
        """Return an equivalence class ID for each given suffix, based on its first ``depth`` bytes."""
        return np.cumsum(self.shared < depth)[self.places[suffix_ids]]


def deep_shallow_sort(suffixes: np.ndarray) -> SuffixArray:
    """Sort the rows of a byte matrix, where each row is a suffix truncated to the comparison length."""
    n, width = suffixes.shape
    prefixes = np.zeros((n, SHALLOW_BYTES), np.uint8)
    prefixes[:, :width] = suffixes[:, :SHALLOW_BYTES]
    order, ties = _multikey_quicksort(prefixes.view(">u8").astype(np.uint64))

    strings = suffixes[order].view(f"V{width}").ravel().tolist()
    rows = order.tolist()
    for start, end in ties:
        rows[start:end] = _blind_trie_sort(strings[start:end], rows[start:end])

    ranks = np.empty(n, np.int64)
    lcp = np.zeros(n, np.int32)
    ranks[rows] = np.arange(n)
    mismatches = np.diff(suffixes[rows], axis=0) != 0
    lcp[1:] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    return SuffixArray(ranks, lcp)


def _multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the row indices in sorted order, and the ranges of that order that contain ties.

    Each iteration splits every unsorted partition three ways around a pivot. Rows equal to the pivot advance
    to the next key.
    """
    rng = np.random.default_rng(0)
    order, ties = np.empty(len(keys), np.int64), []
    rows, starts, sizes, depths = (
        np.arange(len(keys)),
        np.array([0]),
        np.array([len(keys)]),
        np.array([0]),
    )
    while len(rows):
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        values = keys[rows, depths[partition_ids]]
        pivot = values[np.cumsum(sizes) - 1 - rng.integers(sizes)][partition_ids]
        sides = (values >= pivot).astype(np.int64) + (values > pivot)

        counts = np.bincount(
            sides * len(sizes) + partition_ids, minlength=3 * len(sizes)
        ).reshape(3, -1)
        rows = np.concatenate([rows[sides == side] for side in range(3)])
        starts = (starts + counts.cumsum(axis=0) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths + [[0], [1], [0]]).ravel()

        is_done = (sizes < 2) | (depths == keys.shape[1])
        is_row_done = np.repeat(is_done, sizes)
        is_tied = is_done & (sizes > 1)
        order[concat_ranges(starts[is_done], sizes[is_done])] = rows[is_row_done]
        ties += zip(starts[is_tied].tolist(), (starts + sizes)[is_tied].tolist())
        rows, starts, sizes, depths = (
            rows[~is_row_done],
            starts[~is_done],
            sizes[~is_done],
            depths[~is_done],
        )
    return order, ties


def _blind_trie_sort(strings: list[bytes], rows: list[int]) -> list[int]:
    """Sort ``rows`` by their equal-length strings, comparing each string in full against only one other.

    An internal node is a ``(depth, children)`` tuple, with children keyed by the byte at that depth. Bytes
    between nodes are not stored. A leaf is a ``[string, *rows]`` list.
    """
    root = {0: [strings[0]]}
    for string, row in zip(strings, rows):
        node = root[0]
        while type(node) is tuple:
            depth, children = node
            node = children.get(string[depth]) or next(iter(children.values()))
        leaf_string = node[0]
        if leaf_string == string:
            node.append(row)
            continue

        lcp, children, byte = common_prefix_length(leaf_string, string), root, 0
        while type(node := children[byte]) is tuple and node[0] < lcp:
            children, byte = node[1], string[node[0]]
        if type(node) is not tuple or node[0] > lcp:
            node = children[byte] = (lcp, {leaf_string[lcp]: node})
        node[1][string[lcp]] = [string, row]

    sorted_rows, stack = [], [root[0]]
    while stack:
        if type(node := stack.pop()) is tuple:
            stack += (node[1][byte] for byte in sorted(node[1], reverse=True))
        else:
            sorted_rows += node[1:]
    return sorted_rows
