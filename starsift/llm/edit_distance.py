"""Banded edit distance, and bit sketches that give a cheap lower bound on it."""

from __future__ import annotations

import numpy as np

from starsift.llm.arrays import MULTIPLIER, common_prefix_length, sizes_to_offsets

# One edit removes up to two character bigrams and adds up to two.
SKETCH_BITS_PER_EDIT = 4


def compute_sketches(lines: list[str]) -> np.ndarray:
    """Return 64-bit parity sketches of each line's character bigrams, with one row for each of three hash functions.

    A bit is set if an odd number of the line's bigrams hash to it.
    """
    code_points = np.frombuffer(
        "\n".join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    )
    bigram_hashes = code_points[:-1] * MULTIPLIER + code_points[1:]
    line_starts = sizes_to_offsets([len(line) + 1 for line in lines])[:-1]
    sketches = []
    for _ in range(3):
        bigram_hashes *= MULTIPLIER
        sketches.append(
            np.bitwise_xor.reduceat(
                np.uint64(1) << (bigram_hashes >> np.uint64(58)), line_starts
            )
        )
    return np.array(sketches)


def banded_distance(a: str, b: str, limit: int) -> int:
    """Return the Levenshtein distance in code points, or ``limit + 1`` if it exceeds ``limit``.

    Uses Myers' bit-parallel algorithm on a band of ``2 * limit + 1`` diagonals (Hyyrö, 2003). Bit ``t``
    corresponds to row ``column - limit + t`` of the distance matrix.
    """
    distance = abs(len(a) - len(b))
    if distance > limit:
        return limit + 1
    for _ in ("front", "back"):
        prefix_length = common_prefix_length(a, b)
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]

    band_mask = (2 << 2 * limit) - 1
    last_diagonal_bit = 1 << limit + len(a) - len(b)
    vertical_neg = (1 << limit) - 1
    vertical_pos = band_mask ^ vertical_neg
    char_masks = {}
    for column in range(-limit, len(b)):
        if column + limit < len(a):
            last_column, row_mask = char_masks.get(a[column + limit], (column, 0))
            char_masks[a[column + limit]] = (
                column,
                row_mask >> column - last_column | 1 << 2 * limit,
            )
        if column < 0:
            continue
        last_column, row_mask = char_masks.get(b[column], (column, 0))
        match_mask = row_mask >> column - last_column
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        distance += not diagonal_zero & last_diagonal_bit
        if distance > limit:
            break
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return distance
