"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints, for finding all pairs within a Hamming distance.

Each internal node routes a fingerprint to its inner or outer child by its distance from a vantage point. By the
triangle inequality, the distances of two fingerprints from that point differ by at most the distance between
them. Extending the inner child past the boundary by the distance threshold therefore guarantees that every
close pair shares a leaf.

This overlap replicates fingerprints at each level, and a lower threshold needs less of it. One tree is therefore
built for each half of the bits: a close pair is within half the threshold in at least one of the halves.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np

HALF_MASKS = (0xFFFFFFFF00000000, 0x00000000FFFFFFFF)
# Nodes with at most this many fingerprints are searched by brute force.
LEAF_SIZE = 256

_FULL_MASK = 0xFFFFFFFFFFFFFFFF
_VANTAGE_TRIALS = 4
# A split must reduce comparisons below this fraction of the original, or it is not worth the replication.
_MAX_SPLIT_COST_RATIO = 0.9
_COMPARISONS_PER_BATCH = 1 << 20
# The children of an internal node are at indices ``inner`` and ``inner + 1``. Leaves have ``inner == 0``.
_NODE_DTYPE = np.dtype(
    [
        ("bits", "u8"),
        ("vantage", "u8"),
        ("radius", "i2"),
        ("overlap", "i2"),
        ("inner", "i8"),
    ]
)


def fit(
    sample: np.ndarray, half_mask: int, max_distance: int, leaf_size: int
) -> np.ndarray:
    """Build a tree with about ``leaf_size`` sampled fingerprints per leaf and return its nodes."""
    return np.array(
        [node for node, _ in _build_tree(sample, half_mask, max_distance, leaf_size)],
        _NODE_DTYPE,
    )


def route(
    tree: np.ndarray, points: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of leaf ids and fingerprints. Fingerprints near a boundary go to multiple leaves."""
    node_ids = np.zeros(len(points), np.int64)
    while len(points):
        is_leaf = tree["inner"][node_ids] == 0
        yield node_ids[is_leaf], points[is_leaf]
        nodes = tree[node_ids[~is_leaf]]
        points = points[~is_leaf]
        inner, outer = _child_masks(points, nodes)
        node_ids = np.concatenate([nodes["inner"][inner], nodes["inner"][outer] + 1])
        points = np.concatenate([points[inner], points[outer]])


def find_close_pairs(
    points: np.ndarray, half_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within ``max_distance``, possibly with duplicates. Searching both halves finds every pair."""
    for node, leaf in _build_tree(points, half_mask, max_distance, LEAF_SIZE):
        if node["inner"]:
            continue
        step = max(_COMPARISONS_PER_BATCH // len(leaf), 1)
        for start in range(0, len(leaf), step):
            a, b = np.nonzero(
                np.bitwise_count(leaf[start : start + step, None] ^ leaf[start:])
                <= max_distance
            )
            if (a < b).any():
                yield leaf[start + a[a < b]], leaf[start + b[a < b]]


def _build_tree(
    points: np.ndarray, half_mask: int, max_distance: int, leaf_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each node and its fingerprints breadth-first. Fall back to all bits if ``half_mask`` gives no split."""
    queue, n_nodes = deque([points]), 1
    while queue:
        members, node = queue.popleft(), np.zeros((), _NODE_DTYPE)
        if len(members) > leaf_size:
            if split := _find_best_split(
                members, half_mask, max_distance // 2
            ) or _find_best_split(members, _FULL_MASK, max_distance):
                node, n_nodes = np.array((*split, n_nodes), _NODE_DTYPE), n_nodes + 2
                queue += [
                    members[child_mask] for child_mask in _child_masks(members, node)
                ]
        yield node, members


def _find_best_split(points: np.ndarray, bit_mask: int, overlap: int) -> tuple | None:
    best_split = None
    best_cost = _MAX_SPLIT_COST_RATIO
    for vantage in points[:: max(len(points) // _VANTAGE_TRIALS, 1)]:
        distances = np.bitwise_count((points ^ vantage) & np.uint64(bit_mask))
        cdf = np.bincount(distances, minlength=65 + overlap).cumsum() / len(points)
        costs = cdf[overlap:] ** 2 + (1 - cdf[:65]) ** 2
        if costs.min() < best_cost:
            best_split = (bit_mask, vantage, costs.argmin(), overlap)
            best_cost = costs.min()
    return best_split


def _child_masks(points: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count((points ^ node["vantage"]) & node["bits"])
    return distances <= node["radius"] + node["overlap"], distances > node["radius"]
