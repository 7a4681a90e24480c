"""Segment partitioning and per-bucket search for an edit distance join (Pass-Join; Li et al., 2011).

A line allowed k edits is split into k + 1 segments, so any match leaves at least one segment unchanged,
wherever the boundaries are. Lines from the same template share their constant segments and create skewed
buckets. These are repartitioned with boundaries that spread the variable characters across all segments.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starsift.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    banded_distance,
    compute_sketches,
)

# Number of indexed lines sampled from a bucket to choose new boundaries. Buckets with fewer are searched
# directly. Sampling affects performance only, not results.
SAMPLE_LINES = 48

# Repartition only if less than this fraction of the candidate pairs would remain.
_MAX_SPLIT_COST_RATIO = 0.9
_CHARS_PER_COMPARISON_BATCH = 1 << 22


class Probe(NamedTuple):
    """A substring to look up among the segments in ``slot``. ``is_segment`` marks the line's own segments."""

    start: int
    end: int
    slot: int
    is_segment: bool


def generate_probes(
    boundaries: Sequence[int], length_diff: int, first_slot: int = 0
) -> Iterator[Probe]:
    """Yield the probes for matches that are ``length_diff`` characters shorter and split at ``boundaries``.

    At least one unchanged segment has no more edits than segments on each side of it, which bounds how far
    it can have shifted.
    """
    for n_before, (start, end) in enumerate(pairwise(boundaries)):
        n_after = len(boundaries) - 2 - n_before
        for shift in range(
            max(-n_before, length_diff - n_after),
            min(n_before, length_diff + n_after) + 1,
        ):
            yield Probe(
                start + shift,
                end + shift,
                first_slot + n_before,
                length_diff == shift == 0,
            )


class EditBudget(NamedTuple):
    """Edit distance threshold: one edit per ``chars_per_edit`` characters of the shorter line, up to ``max_edits``.

    A line shorter than ``chars_per_edit`` therefore matches only exact duplicates.
    """

    max_edits: int = 2
    chars_per_edit: int = 20

    def allowed(self, length: int) -> int:
        """Return the maximum edit distance between a line of this length and one at least as long."""
        return min(self.max_edits, length // self.chars_per_edit)

    def probes(self, length: int) -> Iterator[Probe]:
        """Yield the probes that find all matches of equal or shorter length, assuming evenly split lines."""
        for match_length in range(max(length - self.max_edits, 0), length + 1):
            n_segments = self.allowed(match_length) + 1
            boundaries = [match_length * n // n_segments for n in range(n_segments + 1)]
            yield from generate_probes(
                boundaries,
                length - match_length,
                first_slot=match_length * (self.max_edits + 1),
            )

    def finer_probes(self, sample: Sequence[str]) -> dict[int, list[Probe]]:
        """Return probes for repartitioning a bucket, keyed by line length, from a ``sample`` of its indexed lines.

        The result is empty if the sampled lines differ in length or repartitioning would prune too few pairs.
        """
        length = len(sample[0])
        if any(len(line) != length for line in sample):
            return {}
        sample, n_segments = (
            sample[: _CHARS_PER_COMPARISON_BATCH // (length + 1) + 2],
            self.allowed(length) + 1,
        )
        chars = np.frombuffer("".join(sample).encode("utf-32-le"), np.uint32).reshape(
            len(sample), length
        )
        mismatches = sum(
            (chars != np.roll(chars, step, axis=0)).sum(axis=0) for step in (1, 2, 3)
        )
        thresholds = mismatches.sum() * np.arange(1, n_segments) / n_segments
        boundaries = [
            0,
            *np.searchsorted(mismatches.cumsum() - mismatches / 2, thresholds).tolist(),
            length,
        ]

        bucket_sizes = Counter(
            (n, line[start:end])
            for line in sample
            for n, (start, end) in enumerate(pairwise(boundaries))
        )
        if sum(
            n * (n - 1) for n in bucket_sizes.values()
        ) >= _MAX_SPLIT_COST_RATIO * len(sample) * (len(sample) - 1):
            return {}
        return {
            length + length_diff: list(generate_probes(boundaries, length_diff))
            for length_diff in range(n_segments)
        }


class EarliestMatches:
    """Track each line's earliest match so far (initially itself) and the edit distance to it.

    Lines must be distinct and in corpus order.
    """

    def __init__(self, lines: list[str], budget: EditBudget) -> None:
        self.sources = np.arange(len(lines))
        self.edits = np.zeros(len(lines), np.int32)
        self._lines = lines
        self._budget = budget
        self._sketches = compute_sketches(lines)
        self._draws = np.random.default_rng(0)

    def search(self, line_ids: np.ndarray, is_indexed: np.ndarray) -> None:
        """Join a bucket's indexed lines against all of its ``line_ids``, which must be in ascending order."""
        unresolved = np.flatnonzero(self.sources[line_ids] > line_ids[0])
        indexed_ids = line_ids[is_indexed]
        if not len(unresolved) or not len(indexed_ids):
            return
        if len(indexed_ids) >= SAMPLE_LINES:
            sample = [
                self._lines[line_id]
                for line_id in self._draws.choice(
                    indexed_ids, SAMPLE_LINES, replace=False
                )
            ]
            if probes := self._budget.finer_probes(sample):
                for bucket in self._partition(line_ids, is_indexed, probes):
                    self.search(
                        np.fromiter(bucket, np.int64),
                        np.fromiter(bucket.values(), bool),
                    )
                return
        candidates = {
            True: (line_ids, self._sketches[0, line_ids]),
            False: (indexed_ids, self._sketches[0, indexed_ids]),
        }
        for line_id, is_line_indexed in zip(
            line_ids[unresolved].tolist(), is_indexed[unresolved].tolist()
        ):
            self._try_in_order(line_id, *candidates[is_line_indexed])

    def _partition(
        self,
        line_ids: np.ndarray,
        is_indexed: np.ndarray,
        probes: dict[int, list[Probe]],
    ) -> list[dict]:
        buckets = defaultdict(lambda: defaultdict(bool))
        for line_id, was_indexed in zip(line_ids.tolist(), is_indexed.tolist()):
            text = self._lines[line_id]
            for start, end, slot, is_segment in probes.get(len(text), ()):
                buckets[slot, text[start:end]][line_id] |= was_indexed and is_segment
        return [bucket for bucket in buckets.values() if len(bucket) > 1]

    def _try_in_order(
        self, line_id: int, candidates: np.ndarray, candidate_sketches: np.ndarray
    ) -> None:
        n_earlier = candidates.searchsorted(self.sources[line_id])
        max_bits = SKETCH_BITS_PER_EDIT * self._budget.max_edits
        filtered = candidates[:n_earlier][
            np.bitwise_count(
                candidate_sketches[:n_earlier] ^ self._sketches[0, line_id]
            )
            <= max_bits
        ]
        if len(filtered) > 1:
            filtered = filtered[
                np.bitwise_count(
                    self._sketches[1:, filtered] ^ self._sketches[1:, [line_id]]
                ).max(axis=0)
                <= max_bits
            ]
        for candidate_id in filtered:
            a = self._lines[line_id]
            b = self._lines[candidate_id]
            max_edits = self._budget.allowed(min(len(a), len(b)))
            if (edits := banded_distance(a, b, max_edits)) <= max_edits:
                self.sources[line_id], self.edits[line_id] = candidate_id, edits
                return
