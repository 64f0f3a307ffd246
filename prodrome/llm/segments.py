"""Pigeonhole signatures for an exact Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Two sets that meet the similarity threshold differ in at most H shingles, where H depends on their sizes. Shingles are
hashed into more than H segments, so the two sets must agree on some segment. More generally, if each segment is
allocated a budget of 0, 1 or 2 and the budgets sum to H + 1, the sets differ by less than the budget in some segment.
A budget of 1 probes for an identical subset. A budget of 2 also probes for subsets with one shingle added or removed,
using the one-deletion neighbourhood.

The number of segments is fixed per band of set sizes, and a pair is compared in the band of its smaller set. Each set
therefore has one *view* per band that can contain the set itself or a smaller match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from prodrome.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from prodrome.llm.blocks import add_up
from prodrome.llm.words import TokenizedTexts

# The maximum set size of each band; each bound is about 1.5 times the previous one.
_BAND_UPPER_BOUNDS = np.array(
    list(accumulate(range(54), lambda bound, _: bound * 3 // 2 + 1, initial=1))
)
# Signature collisions only add candidates, so signatures are truncated to reduce shuffle size.
_SIGNATURE_MASK = np.uint64(2**52 - 1)
# Add one spare segment per this many required, so a few common phrases or empty segments don't make a set a candidate.
_SEGMENTS_PER_SPARE = 8


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their word shingle sets is at least ``min_percent``.

    A text with fewer than ``shingle_words`` words is a single shingle. The signatures are exact at any threshold, but
    below about 60% they lose selectivity and the join degrades towards an all-pairs comparison.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent above 0 and at most 100"
            )

    def shingle_windows(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and word count of each shingle."""
        n_windows = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        text_indices = offsets_to_row_indices(lengths_to_offsets(n_windows))
        return (
            text_indices,
            concat_ranges(words.offsets[:-1], n_windows),
            np.minimum(words.counts, self.shingle_words)[text_indices],
        )

    def links(
        self, overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.min_percent * (sizes + other_sizes - overlap)

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * 100 // self.min_percent

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.min_percent // 100)

    def max_difference(
        self, sizes: np.ndarray, other_sizes: np.ndarray | int
    ) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two matching sets of these sizes."""
        return (
            (sizes + other_sizes) * (100 - self.min_percent) // (100 + self.min_percent)
        )


class SegmentedViews:
    """The views of the texts in a block. A *slot* is one segment of one view; ``offsets`` delimits each view's slots."""

    def __init__(self, words: TokenizedTexts, similarity: Similarity):
        text_indices, starts, lengths = similarity.shingle_windows(words)
        shingles = words.window_hashes(starts, lengths)
        is_distinct = ~pd.Index(shingles + mix64(text_indices)).duplicated()
        self.sizes = sizes = np.bincount(
            text_indices[is_distinct], minlength=len(words.counts)
        )

        max_band, min_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, [sizes, similarity.smallest_partner(sizes)]
        )
        n_views = (max_band - min_band + 1) * (sizes > 0)
        self.texts = offsets_to_row_indices(lengths_to_offsets(n_views))
        bands = concat_ranges(min_band, n_views)
        view_sizes = sizes[self.texts]
        upper_bounds = _BAND_UPPER_BOUNDS[bands]
        self.differences = similarity.max_difference(
            view_sizes,
            np.where(
                view_sizes > upper_bounds,
                upper_bounds,
                similarity.largest_partner(view_sizes),
            ),
        )
        max_band_diff = similarity.max_difference(
            upper_bounds, similarity.largest_partner(upper_bounds)
        )
        self.n_segments = max_band_diff + 1 + max_band_diff // _SEGMENTS_PER_SPARE
        self.offsets = lengths_to_offsets(self.n_segments)

        self._shingles = shingles[is_distinct][
            concat_ranges(lengths_to_offsets(sizes)[self.texts], view_sizes)
        ]
        segments = (self._shingles >> np.uint64(33)).view(np.int64) * np.repeat(
            self.n_segments, view_sizes
        ) >> 31
        self.slots = np.repeat(self.offsets[:-1], view_sizes) + segments
        # A subset's signature is the sum of its hashes, so deleting a shingle takes one subtraction.
        self._sums = mix64(concat_ranges(bands << 40, self.n_segments))
        np.add.at(self._sums, self.slots, self._shingles)

    def subsets(self) -> np.ndarray:
        """Return the signature of each slot."""
        return (self._sums & _SIGNATURE_MASK).view(np.int64)

    def deletions(self) -> np.ndarray:
        """For each shingle of each view, return the signature of its slot (see ``slots``) with that shingle removed."""
        return (self._sums[self.slots] - self._shingles & _SIGNATURE_MASK).view(
            np.int64
        )


class CandidatePrefilter:
    """Counts the occurrences of each subset to prune texts that share too few subsets to have a match."""

    def __init__(self, rows: pa.RecordBatch, similarity: Similarity):
        self._rows = rows
        self._views = SegmentedViews(TokenizedTexts(rows["text"]), similarity)
        self.keys = self._views.subsets()
        self.values = [np.ones(len(self.keys), np.int8)]

    def finish(self, subset_counts: np.ndarray) -> dict:
        """Return each row's ``key``, ``n_shingles`` and ``text`` (its words joined by spaces, or null if pruned)."""
        views = self._views
        has_enough_shared = (
            row_sums(subset_counts > 1, views.offsets)
            >= views.n_segments - views.differences
        )
        is_candidate = (
            np.bincount(views.texts[has_enough_shared], minlength=len(self._rows)) > 0
        )
        words = TokenizedTexts(pc.if_else(is_candidate, self._rows["text"], ""))
        joined = pc.binary_join(
            to_list_array(words.spelled(), words.offsets), b" "
        ).view(pa.string())
        return {
            "key": self._rows["key"],
            "n_shingles": views.sizes,
            "text": pc.if_else(is_candidate, joined, None),
        }


class ProbeAllocator:
    """Measures the inverted lists of all subsets and deletions, and allocates each view's budget to the shortest.

    A subset is indexed by its signature, and a deletion by the bitwise complement of its signature.
    """

    def __init__(self, rows: pa.RecordBatch, similarity: Similarity):
        self._rows = rows
        self._views = SegmentedViews(TokenizedTexts(rows["text"]), similarity)
        self._subsets, self._deletions = self._views.subsets(), self._views.deletions()
        self._view_of_slot = offsets_to_row_indices(self._views.offsets)
        self._view_of_entry = np.concatenate(
            [self._view_of_slot, self._view_of_slot[self._views.slots]]
        )
        self._ids = rows["key"].field("id").to_numpy()
        self.keys = np.concatenate([self._subsets, self._deletions])
        is_subset = np.arange(len(self.keys)) < len(self._subsets)
        self.values = [
            is_subset,
            ~is_subset,
            self._ids[self._views.texts[self._view_of_entry]],
        ]

    @staticmethod
    def combine(
        values: Sequence[np.ndarray], group_offsets: np.ndarray
    ) -> list[np.ndarray]:
        return [
            *add_up(values[:2], group_offsets),
            np.minimum.reduceat(values[2], group_offsets[:-1]),
        ]

    def finish(
        self,
        subset_counts: np.ndarray,
        deletion_counts: np.ndarray,
        min_ids: np.ndarray,
    ) -> dict:
        """Return the rows with their ``probes``, ``postings`` and ``anchor`` (the smallest id in the probed lists).

        Lists with no other member are omitted. A row with no probes has no match, so its text is set to null.
        """
        views, n_slots = self._views, len(self._subsets)
        n_equal = subset_counts[:n_slots] - 1
        n_larger = deletion_counts[:n_slots]
        n_smaller = subset_counts[n_slots:]
        has_first_unit, has_second_unit = self._allowances(
            n_equal,
            n_larger + np.bincount(views.slots, n_smaller, n_slots).astype(np.int64),
        )
        subset_probes = np.flatnonzero(
            np.concatenate(
                [
                    has_first_unit & (n_equal > 0),
                    has_second_unit[views.slots] & (n_smaller > 0),
                ]
            )
        )
        deletion_probes = np.flatnonzero(has_second_unit & (n_larger > 0))
        probe_entries = np.concatenate([subset_probes, deletion_probes])

        # Matches are symmetric, so a view with no probes does not need to be indexed.
        should_index = np.isin(
            self._view_of_entry, self._view_of_entry[probe_entries], kind="table"
        )
        subset_postings = np.flatnonzero(
            should_index[:n_slots] & (n_equal + n_larger > 0)
        )
        deletion_postings = n_slots + np.flatnonzero(
            should_index[n_slots:] & (n_smaller > 0)
        )

        anchors = self._ids.copy()
        probe_rows = views.texts[self._view_of_entry[probe_entries]]
        np.minimum.at(anchors, probe_rows, min_ids[probe_entries])
        return {name: self._rows[name] for name in ("key", "digest", "copies")} | {
            "n_shingles": views.sizes,
            "text": pc.if_else(
                np.bincount(probe_rows, minlength=len(anchors)) > 0,
                self._rows["text"],
                None,
            ),
            "anchor": anchors,
            "probes": self._lists(subset_probes, deletion_probes),
            "postings": self._lists(subset_postings, deletion_postings),
        }

    def _allowances(
        self, first_cost: np.ndarray, second_cost: np.ndarray
    ) -> list[np.ndarray]:
        """Return masks of the slots given a first and a second budget unit, greedily choosing each view's cheapest."""
        costs = np.concatenate([first_cost, np.maximum(first_cost, second_cost)])
        view_indices = np.tile(self._view_of_slot, 2)
        order = np.lexsort((costs, view_indices))
        is_allocated = np.empty(len(costs), bool)
        is_allocated[order] = (
            concat_ranges(0, 2 * self._views.n_segments)
            <= self._views.differences[view_indices[order]]
        )
        return np.split(is_allocated, 2)

    def _lists(
        self, subset_entries: np.ndarray, deletion_entries: np.ndarray
    ) -> pa.Array:
        list_keys = np.concatenate(
            [self.keys[subset_entries], ~self.keys[deletion_entries]]
        )
        text_indices = self._views.texts[
            self._view_of_entry[np.concatenate([subset_entries, deletion_entries])]
        ]
        return to_list_array(
            list_keys[np.argsort(text_indices, kind="stable")],
            lengths_to_offsets(np.bincount(text_indices, minlength=len(self._ids))),
        )
