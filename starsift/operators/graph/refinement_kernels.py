"""Per-task local search that refines the communities within one bounded region of a graph."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Sequence
from itertools import count

import pyarrow as pa

# Stop the search after this many consecutive sweeps without improvement.
_PATIENCE = 3


class _RegionPartition:
    """Community assignment of a region's vertices (indexed from 0) and its ``gain`` over the initial assignment.

    The gain is an integer: the change in modularity times half the square of ``two_m``.
    """

    def __init__(self, vertices: list[dict], two_m: int, rng: random.Random) -> None:
        index_by_id = {vertex["id"]: index for index, vertex in enumerate(vertices)}
        self._links = [
            sorted(
                (index_by_id[link["id"]], link["weight"])
                for link in vertex["links"]
                if link["id"] in index_by_id
            )
            for vertex in vertices
        ]
        self._degrees = [vertex["degree"] for vertex in vertices]
        self._two_m = two_m
        self._draw = rng
        self.labels = [index_by_id[vertex["community"]] for vertex in vertices]
        self.gain = 0
        self.members = defaultdict(set)
        self._totals = Counter()
        self._unused_labels = count(len(vertices))
        self._moves = []
        for vertex, label in enumerate(self.labels):
            self.members[label].add(vertex)
            self._totals[label] += self._degrees[vertex]

    def start_afresh(self) -> None:
        """Reset to singleton communities, then run local moving in random vertex order."""
        for vertex in range(len(self.labels)):
            self._move(vertex, next(self._unused_labels))
        self._settle(self._draw.sample(range(len(self.labels)), len(self.labels)))

    def sweep(self) -> None:
        """Try each type of perturbation on every community."""
        dissolve = self._dissolve
        split = self._split
        merge = self._merge
        for steps in ([merge], [dissolve], [split, dissolve], [merge, split], [split]):
            for label in self._draw.sample(sorted(self.members), len(self.members)):
                if label in self.members:
                    self._attempt(self._draw.choice(sorted(self.members[label])), steps)

    def _attempt(self, vertex: int, steps: Sequence[Callable[[int], None]]) -> None:
        """Apply the steps unconditionally, run local moving, and roll back if modularity decreased."""
        previous_gain, self._moves = self.gain, []
        for step in steps:
            step(vertex)
        self._settle(
            affected
            for moved, _ in list(self._moves)
            for affected, _ in [(moved, 0), *self._links[moved]]
        )
        if self.gain < previous_gain:
            for moved, label in reversed(self._moves):
                self._relabel(moved, label)
            self.gain = previous_gain

    def _dissolve(self, vertex: int) -> None:
        """Reassign each member of a community to its best adjacent community, from the boundary inwards."""
        label = self.labels[vertex]
        queue = deque(
            self._draw.sample(sorted(self.members[label]), len(self.members[label]))
        )
        while queue:
            member = queue.popleft()
            if self.labels[member] == label and len(gains := self._worth(member)) > 1:
                self._move(
                    member,
                    max(
                        gains.keys() - {label},
                        key=lambda target: (gains[target], target),
                    ),
                    gains,
                )
                queue.extend(
                    neighbour
                    for neighbour, _ in self._links[member]
                    if self.labels[neighbour] == label
                )

    def _split(self, vertex: int) -> None:
        """Move a random number of members to a new community, in breadth-first order from the vertex."""
        label = self.labels[vertex]
        new_label = next(self._unused_labels)
        queue = deque([vertex])
        n_remaining = self._draw.randint(1, max(1, 2 * len(self.members[label]) // 3))
        while queue and n_remaining:
            if self.labels[member := queue.popleft()] == label:
                self._move(member, new_label)
                queue.extend(neighbour for neighbour, _ in self._links[member])
                n_remaining -= 1

    def _merge(self, vertex: int) -> None:
        """Merge a community into an adjacent one, chosen by sampling a boundary edge."""
        label = self.labels[vertex]
        members = sorted(self.members[label])
        if external := [
            other
            for member in members
            for other, _ in self._links[member]
            if self.labels[other] != label
        ]:
            target = self.labels[self._draw.choice(external)]
            for member in members:
                self._move(member, target)

    def _settle(self, vertices: Iterable[int]) -> None:
        """Run local moving: starting from ``vertices``, greedily move single vertices while modularity improves."""
        queue = deque(dict.fromkeys(vertices))
        queued = set(queue)
        while queue:
            queued.remove(vertex := queue.popleft())
            gains = self._worth(vertex)
            if gains[target := max(gains, key=gains.get)] > gains[self.labels[vertex]]:
                self._move(vertex, target, gains)
                to_revisit = [
                    neighbour
                    for neighbour, _ in self._links[vertex]
                    if self.labels[neighbour] != target
                ]
                queue.extend(
                    neighbour for neighbour in to_revisit if neighbour not in queued
                )
                queued.update(to_revisit)

    def _worth(self, vertex: int) -> dict[int, int]:
        """Return the vertex's gain, relative to being a singleton, in its current and each adjacent community."""
        labels = self.labels
        degree = self._degrees[vertex]
        weights = {labels[vertex]: 0}
        for neighbour, weight in self._links[vertex]:
            weights[labels[neighbour]] = weights.get(labels[neighbour], 0) + weight
        gains = {
            label: self._two_m * total - degree * self._totals[label]
            for label, total in weights.items()
        }
        gains[labels[vertex]] += degree * degree
        return gains

    def _move(
        self, vertex: int, target: int, gains: dict[int, int] | None = None
    ) -> None:
        gains = gains or self._worth(vertex)
        label = self.labels[vertex]
        self.gain += (
            gains.get(target, -self._degrees[vertex] * self._totals[target])
            - gains[label]
        )
        self._moves.append((vertex, label))
        self._relabel(vertex, target)

    def _relabel(self, vertex: int, target: int) -> None:
        label, self.labels[vertex] = self.labels[vertex], target
        self.members[label].remove(vertex)
        self.members[target].add(vertex)
        self._totals[label] -= self._degrees[vertex]
        self._totals[target] += self._degrees[vertex]
        if not self.members[label]:
            del self.members[label], self._totals[label]


def optimize_region(region: pa.Table, two_m: int, min_gain: float) -> pa.Table:
    """Run one local search and return ``(region, start, gain, members)`` with each member's new community.

    Start 0 uses the input communities; other starts use singletons. Communities are labelled by their minimum id.
    A sweep counts as an improvement only above the region's share of ``min_gain``, which bounds the number of sweeps.
    """
    vertices = region.sort_by("id").to_pylist()
    start = vertices[0]["start"]
    partition = _RegionPartition(
        vertices, two_m, random.Random(f"{vertices[0]['region']} {start}")
    )
    if start:
        partition.start_afresh()
    n_stalled = 0
    gain_threshold = min_gain * sum(vertex["degree"] for vertex in vertices) * two_m / 2
    while n_stalled < _PATIENCE:
        previous_gain = partition.gain
        partition.sweep()
        n_stalled = (
            0 if partition.gain - previous_gain > gain_threshold else n_stalled + 1
        )
    community_ids = {
        label: vertices[min(members)]["id"]
        for label, members in partition.members.items()
    }
    members = [
        {
            "id": vertex["id"],
            "degree": vertex["degree"],
            "community": community_ids[label],
        }
        for vertex, label in zip(vertices, partition.labels)
    ]
    member_type = pa.struct(
        region.schema.field(name).with_nullable(True) for name in members[0]
    )
    result = {
        "gain": [2 * partition.gain / two_m**2],
        "members": pa.array([members], pa.list_(member_type)),
    }
    return pa.table(
        {"region": region["region"][:1], "start": region["start"][:1], **result}
    )
