"""Collinear chaining of the seed matches between a text and a source."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Penalty per word skipped in either text. A chain's score is its matched word count minus these penalties.
GAP_COST = 0.02


class Anchor(NamedTuple):
    """A match of ``size`` words, starting at ``start`` in the text and at ``origin`` in the source."""

    start: int
    origin: int
    size: int

    @property
    def stop(self) -> int:
        return self.start + self.size

    @property
    def source_stop(self) -> int:
        return self.origin + self.size


class MaxFenwickTree:
    """A Fenwick tree supporting point updates and prefix maximum queries in logarithmic time."""

    def __init__(self, size: int):
        self._tree = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self._tree):
            if entry > self._tree[index]:
                self._tree[index] = entry
            index += index & -index

    def best_before(self, index: int) -> tuple[float, int]:
        best = self._tree[0]
        while index:
            if self._tree[index] > best:
                best = self._tree[index]
            index &= index - 1
        return best


def chain_anchors(
    anchors: Sequence[Anchor], gap_cost: float = GAP_COST
) -> Iterator[list[Anchor]]:
    """Partition anchors into collinear chains of non-overlapping anchors, yielding the highest-scoring chain first.

    The gap cost separates into one term for the preceding anchor and one for the following anchor. The best
    predecessor is therefore a prefix maximum over source end positions, among the anchors that a sweep line has
    already passed in the text.
    """
    pending_by_end = sorted(
        range(len(anchors)), key=lambda i: -anchors[i].start - anchors[i].size
    )
    source_ends = sorted({anchor.origin + anchor.size for anchor in anchors})
    tree = MaxFenwickTree(len(source_ends))
    scores = [0.0] * len(anchors)
    predecessors = [-1] * len(anchors)
    for i in sorted(range(len(anchors)), key=anchors.__getitem__):
        start, source_start, size = anchors[i]
        while (
            candidate := anchors[pending_by_end[-1]]
        ).start + candidate.size <= start:
            adjusted_score = scores[pending_by_end[-1]] + gap_cost * (
                candidate.start + candidate.origin + 2 * candidate.size
            )
            tree.offer(
                bisect_left(source_ends, candidate.origin + candidate.size),
                (adjusted_score, pending_by_end.pop()),
            )
        adjusted_score, best_predecessor = tree.best_before(
            bisect_left(source_ends, source_start + 1)
        )
        gain = adjusted_score - gap_cost * (start + source_start)
        scores[i], predecessors[i] = (
            (size + gain, best_predecessor) if gain > 0 else (size, -1)
        )

    visited = {-1}
    for i in sorted(range(len(anchors)), key=lambda i: -scores[i]):
        chain = []
        while i not in visited:
            visited.add(i)
            chain.append(anchors[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def score(chain: Sequence[Anchor], gap_cost: float = GAP_COST) -> float:
    """Return the chain's matched word count minus its gap penalties."""
    n_matches = sum(anchor.size for anchor in chain)
    total_span = (
        chain[-1].stop - chain[0].start + chain[-1].source_stop - chain[0].origin
    )
    return n_matches - gap_cost * (total_span - 2 * n_matches)
