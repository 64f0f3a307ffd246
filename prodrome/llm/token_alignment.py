"""Token alignment between two tokenizers on the same texts, for cross-vocabulary distillation.

Each text is prefixed with a space before encoding. A *shared boundary* is a byte offset at which both tokenizers end a
token. Shared boundaries split the tokens into *groups* that decode to the same bytes on both sides, and the two tokens
that end at a shared boundary form a *link*.

Boundaries are found by divide and conquer: each interval is split at a shared boundary near its midpoint, located by
binary search, and an interval without one is a group. All intervals in a batch are processed together, level by level.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.basics import make_arrow_udf
from prodrome.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    rebatch_by_bytes,
    flatten_lists,
    concat_ranges,
    row_sums,
    iter_text_slices,
)
from prodrome.llm.corpus import text_or_empty
from prodrome.llm.token_spelling import ByteMappedTokenizer

ALIGNMENT_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"

_ENCODE_SLICE_BYTES = 2 << 20
_ALIGN_SLICE_BYTES = 256 << 10
# The separator after an id in ``groups``: between ids, between sides, between groups, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")


class TokenizerPair:
    """Two tokenizers, with a link id for each pair of token ids that can form a link.

    Tokens that end at the same offset share their trailing bytes, so one is a suffix of the other. The number of
    pairs is therefore roughly the total size of the vocabularies in bytes, regardless of corpus size.
    """

    def __init__(self, a: ByteMappedTokenizer, b: ByteMappedTokenizer):
        self.a, self.b = a, b
        pairs = {*_suffix_pairs(a, b), *(pair[::-1] for pair in _suffix_pairs(b, a))}
        self.a_ids, self.b_ids = np.array(sorted(pairs), np.int32).T


class TokenBatch(NamedTuple):
    """One tokenizer's output for a batch: token ids, their end byte offsets, and per-text offsets into both arrays."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return one ``ALIGNMENT_SCHEMA`` row per row of ``docs``, without a shuffle.

    ``groups`` lists token ids in the format ``a1,a2|b1;a3|b2,b3`` (see ``parse_groups``). ``links`` holds the link id in
    ``pair`` of each group's final token pair, as little-endian unsigned 32-bit integers.

    Texts that are null, empty or do not round-trip byte for byte through both tokenizers get zero counts and empty
    values. Texts are never truncated, duplicate rows are preserved, and other columns are ignored.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a = pair.a.encoder()
        encode_b = pair.b.encoder()
        aligner = _Aligner(pair)
        for batch in rebatch_by_bytes(batches, _ENCODE_SLICE_BYTES):
            encoded = batch.append_column("a", encode_a(batch["text"])).append_column(
                "b", encode_b(batch["text"])
            )
            yield from map(
                aligner.align, rebatch_by_bytes([encoded], _ALIGN_SLICE_BYTES)
            )

    prefixed = docs.select(
        F.col("doc_id").cast("bigint"),
        F.concat(F.lit(" "), text_or_empty()).alias("text"),
    )
    return prefixed.mapInArrow(align_partition, ALIGNMENT_SCHEMA)


def parse_groups(groups: Column | str = "groups") -> Column:
    """Parse an alignment's ``groups`` string into an array of structs with token id arrays ``a`` and ``b``."""

    def parse_ids(group: Column, side: int) -> Column:
        return F.split(F.substring_index(group, "|", side), ",").cast("array<int>")

    group_strings = F.array_remove(F.split(groups, ";"), "")
    return F.transform(
        group_strings,
        lambda group: F.struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, -1).alias("b")
        ),
    )


def count_links(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return one row per linked token pair: its ``link`` id, ``a_id``, ``b_id`` and total ``count``.

    Counts are pre-aggregated within each task, so frequent pairs do not skew the shuffle.
    """
    a_ids, b_ids = pair.a_ids, pair.b_ids

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(a_ids), np.int64)
        for batch in batches:
            counts += np.bincount(_numbers(batch["links"])[0], minlength=len(counts))
        link_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "link": link_ids,
                "a_id": a_ids[link_ids],
                "b_id": b_ids[link_ids],
                "count": counts[link_ids],
            }
        )

    partial_counts = aligned.select("links").mapInArrow(
        count_partition, "link bigint, a_id int, b_id int, count bigint"
    )
    return partial_counts.groupBy("link", "a_id", "b_id").agg(
        F.sum("count").alias("count")
    )


def link_scores(
    link_counts: DataFrame, pair: TokenizerPair, links: Column | str = "links"
) -> Column:
    """Score a text's links by their frequency in ``count_links``, returning ``n_links``, ``n_best`` and ``count_sum``.

    A link is best if it has the highest count for its B token id, including ties. The counts are collected on the
    driver and sent to every task; their size is bounded by the number of pairs in ``TokenizerPair``.
    """
    table = link_counts.select("link", "count").toArrow()
    counts = np.zeros(len(pair.b_ids), np.int64)
    counts[table["link"].to_numpy()] = table["count"].to_numpy()
    max_counts = np.zeros(len(pair.b.token_bytes), np.int64)
    np.maximum.at(max_counts, pair.b_ids, counts)
    is_best = counts == max_counts[pair.b_ids]

    def score(packed_links: pa.Array) -> pa.Array:
        scores = []
        for row_slice in iter_text_slices(packed_links, _ENCODE_SLICE_BYTES):
            link_ids, offsets = _numbers(packed_links[row_slice])
            sums = [
                np.diff(offsets),
                row_sums(is_best[link_ids], offsets),
                row_sums(counts[link_ids], offsets),
            ]
            scores.append(
                pa.StructArray.from_arrays(sums, ["n_links", "n_best", "count_sum"])
            )
        return pa.concat_arrays(scores)

    return make_arrow_udf(
        score, "struct<n_links: bigint, n_best: bigint, count_sum: bigint>"
    )(links)


def find_shared_boundaries(
    a: TokenBatch, b: TokenBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the A and B tokens that end each group, in order."""
    a_to_b = np.full(len(a.ids), -1)
    has_tokens = np.diff(a.offsets) > 0
    # An interval holds the first and last token index of each side. Both last tokens end at the same byte offset.
    intervals = np.stack(
        [a.offsets[:-1], a.offsets[1:] - 1, b.offsets[:-1], b.offsets[1:] - 1]
    )[:, has_tokens]
    a_to_b[intervals[1]] = intervals[3]
    while intervals.size:
        intervals = intervals.compress(
            (intervals[0] < intervals[1]) & (intervals[2] < intervals[3]), axis=1
        )
        splittable, a_split, b_split = _boundaries_near_midpoint(
            a.ends, b.ends, intervals[0], intervals[1]
        )
        a_to_b[a_split] = b_split
        intervals = intervals.take(np.repeat(splittable, 2), axis=1)
        intervals[1::2, 0::2], intervals[0::2, 1::2] = (a_split, b_split), (
            a_split + 1,
            b_split + 1,
        )
    a_last = np.flatnonzero(a_to_b >= 0)
    return a_last, a_to_b[a_last]


def _boundaries_near_midpoint(
    a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the A intervals with an interior shared boundary, and the A and B tokens ending at one near each midpoint.

    A's end offsets around the midpoint are binary-searched in B's, doubling the search window until one matches.
    """
    midpoints = (first + last) // 2
    a_split = midpoints.copy()
    b_split = np.searchsorted(b_ends, a_ends[midpoints])
    pending = np.flatnonzero((b_ends[b_split] != a_ends[a_split]) & (last - first > 1))
    radius = 1
    while len(pending):
        start = np.maximum(midpoints[pending] - radius, first[pending])
        n_probes = np.minimum(midpoints[pending] + radius + 1, last[pending]) - start
        probes = concat_ranges(start, n_probes)
        interval_indices = np.repeat(pending, n_probes)
        b_indices = np.searchsorted(b_ends, a_ends[probes])
        hits = np.flatnonzero(b_ends[b_indices] == a_ends[probes])
        hits = hits[np.diff(interval_indices[hits], prepend=-1) > 0]
        a_split[interval_indices[hits]], b_split[interval_indices[hits]] = (
            probes[hits],
            b_indices[hits],
        )
        has_more = n_probes < last[pending] - first[pending]
        pending = pending[has_more & (a_split[pending] == midpoints[pending])]
        radius = 2 * radius + 1
    splittable = np.flatnonzero(b_ends[b_split] == a_ends[a_split])
    return splittable, a_split[splittable], b_split[splittable]


class _Aligner:
    """Converts batches of texts with token id columns ``a`` and ``b`` into ``ALIGNMENT_SCHEMA`` rows."""

    def __init__(self, pair: TokenizerPair):
        self._sides = {"a": pair.a.token_bytes, "b": pair.b.token_bytes}
        self._links = pd.Index(_pair_keys(pair.a_ids, pair.b_ids))
        n_ids = max(map(len, self._sides.values()))
        self._written = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in range(n_ids)
                for separator in _SEPARATORS
            ]
        )

    def align(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].cast(pa.binary())
        (a, decoded_a), (b, decoded_b) = (
            self._spell(side, batch[side]) for side in self._sides
        )
        is_lossless = pc.and_(pc.equal(decoded_a, texts), pc.equal(decoded_b, texts))
        is_valid = pc.and_(is_lossless, pc.not_equal(texts, b" "))
        if is_valid.false_count:
            a, b = (
                self._spell(side, pc.if_else(is_valid, batch[side], None))[0]
                for side in self._sides
            )

        a_last, b_last = find_shared_boundaries(a, b)
        group_offsets = np.searchsorted(a_last, a.offsets)
        links = self._links.get_indexer(
            _pair_keys(a.ids[a_last], b.ids[b_last])
        ).astype("<u4")
        count_cols = {
            "n_a": np.diff(a.offsets),
            "n_b": np.diff(b.offsets),
            "n_groups": np.diff(group_offsets),
        }
        serialized_cols = {
            "groups": self._write(a, b, a_last, b_last),
            "links": to_binary_array(links, 4 * group_offsets),
        }
        return pa.record_batch(
            {"doc_id": batch["doc_id"]} | count_cols | serialized_cols
        )

    def _spell(self, side: str, encoded: pa.Array) -> tuple[TokenBatch, pa.Array]:
        ids, offsets = flatten_lists(encoded)
        data, byte_offsets = to_byte_buffers(self._sides[side].take(ids))
        return TokenBatch(ids.to_numpy(), byte_offsets[1:], offsets), to_binary_array(
            data, byte_offsets[offsets]
        )

    def _write(
        self, a: TokenBatch, b: TokenBatch, a_last: np.ndarray, b_last: np.ndarray
    ) -> pa.Array:
        a_entries = len(_SEPARATORS) * a.ids
        b_entries = len(_SEPARATORS) * b.ids
        a_entries[a_last] += _SEPARATORS.index("|")
        b_entries[b_last] += _SEPARATORS.index(";")
        b_entries[b.offsets[1:][np.diff(b.offsets) > 0] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        sizes = np.diff(np.column_stack([a_last, b_last]), axis=0, prepend=-1).ravel()
        from_a = np.repeat(np.tile([True, False], len(a_last)), sizes)
        entries = np.empty(len(from_a), np.int32)
        entries[from_a], entries[~from_a] = a_entries, b_entries
        data, byte_offsets = to_byte_buffers(self._written.take(entries))
        return to_binary_array(data, byte_offsets[a.offsets + b.offsets]).view(
            pa.string()
        )


def _suffix_pairs(
    tokenizer: ByteMappedTokenizer, suffix_tokenizer: ByteMappedTokenizer
) -> Iterator[tuple[int, int]]:
    ids_by_token = defaultdict(list)
    for token_id, token in enumerate(suffix_tokenizer.token_bytes.to_pylist()):
        ids_by_token[token].append(token_id)
    for token_id, token in enumerate(tokenizer.token_bytes.to_pylist()):
        yield from (
            (token_id, suffix_id)
            for start in range(len(token))
            for suffix_id in ids_by_token.get(token[start:], ())
        )


def _pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _numbers(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffers(links)
    return np.frombuffer(data.tobytes(), "<u4"), offsets // 4
