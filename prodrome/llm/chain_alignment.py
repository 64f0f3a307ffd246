"""Align a text to a source along a chain of anchors and extract the matching passages.

An alignment is a list of runs of matching words. The number of edits between two runs is the larger of the text gap
and the source gap.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from prodrome.llm.chaining import Anchor

# When extending past the outermost anchors, prune a path once its score falls this far below the best.
_EXTENSION_X_DROP = 6


class Passage(NamedTuple):
    """A span of words from ``start`` to ``stop``. ``verbatim`` is true if it matches the source with no edits."""

    start: int
    stop: int
    verbatim: bool


def align(
    text: list[int], source: list[int], chain: Sequence[Anchor], max_edit: int
) -> Iterator[list[Anchor]]:
    """Yield the alignments along a chain, using global alignment for its gaps and X-drop extension for its ends.

    The chain is split at any gap where edits come to outnumber matches by more than ``max_edit``. Anchors caused by
    hash collisions are dropped.
    """
    chain = [
        run
        for run in chain
        if text[run.start : run.stop] == source[run.origin : run.source_stop]
    ]
    if not chain:
        return
    runs = [chain[0]]
    for prev_anchor, anchor in pairwise(chain):
        start, source_start = prev_anchor.stop, prev_anchor.source_stop
        gap_runs = _align_gap(
            text[start : anchor.start], source[source_start : anchor.origin], max_edit
        )
        if gap_runs is None:
            yield _extend_ends(text, source, runs)
            runs = [anchor]
        else:
            runs += [
                *(
                    Anchor(start + text_offset, source_start + source_offset, size)
                    for text_offset, source_offset, size in gap_runs
                ),
                anchor,
            ]
    yield _extend_ends(text, source, runs)


def passages(
    runs: Sequence[Anchor], min_words: int, min_identity: float
) -> Iterator[Passage]:
    """Yield the union of all alignment spans with at least ``min_words`` matches and ``min_identity`` identity."""
    # Round so that floating-point error can't push a span of exactly ``min_identity`` just below zero.
    penalty = round(min_identity / (1 - min_identity), 9)
    cum_matches = [0, *accumulate(run.size for run in runs)]
    gaps = (
        max(run.start - prev_run.start, run.origin - prev_run.origin) - prev_run.size
        for prev_run, run in pairwise(runs)
    )
    cum_edits = [0, *accumulate(gaps)]
    # A span meets the threshold if the cumulative score (matches minus penalized edits) is no lower at its end than
    # at its start.
    suffix_max = list(
        accumulate(
            (
                cum_matches[i + 1] - penalty * cum_edits[i]
                for i in reversed(range(len(runs)))
            ),
            max,
        )
    )
    merged_spans: list[list[int]] = []
    for first in range(len(runs)):
        last = (
            len(runs)
            - 1
            - bisect_left(suffix_max, cum_matches[first] - penalty * cum_edits[first])
        )
        if cum_matches[last + 1] - cum_matches[first] >= min_words:
            if merged_spans and first <= merged_spans[-1][1]:
                merged_spans[-1][1] = max(merged_spans[-1][1], last)
            else:
                merged_spans.append([first, last])
        if last == len(runs) - 1:
            break
    for first, last in merged_spans:
        yield Passage(
            runs[first].start, runs[last].stop, cum_edits[first] == cum_edits[last]
        )


def _align_gap(
    text: list[int], source: list[int], max_edit: int
) -> list[tuple[int, int, int]] | None:
    if text == source:
        return [(0, 0, len(text))] if text else []
    return _wavefront_align(text, source, max_edit, to_end=True)


def _extend_ends(
    text: list[int], source: list[int], runs: list[Anchor]
) -> list[Anchor]:
    start = runs[0].start
    source_start = runs[0].origin
    stop = runs[-1].stop
    source_stop = runs[-1].source_stop
    left_runs = _wavefront_align(
        text[:start][::-1], source[:source_start][::-1], _EXTENSION_X_DROP, to_end=False
    )
    right_runs = _wavefront_align(
        text[stop:], source[source_stop:], _EXTENSION_X_DROP, to_end=False
    )
    return [
        *(
            Anchor(
                start - text_offset - size, source_start - source_offset - size, size
            )
            for text_offset, source_offset, size in reversed(left_runs)
        ),
        *runs,
        *(
            Anchor(stop + text_offset, source_stop + source_offset, size)
            for text_offset, source_offset, size in right_runs
        ),
    ]


def _wavefront_align(
    text: list[int], source: list[int], x_drop: int, to_end: bool
) -> list[tuple[int, int, int]] | None:
    """Align two sequences from their first words and return the matching runs.

    With ``to_end``, find the path to the end of both with the fewest edits; otherwise find the best-scoring extension.
    This evaluates the edit distance DP in order of edit count, with each wavefront holding the furthest-reaching point
    on every diagonal. A match scores 1 and an edit -1. Only paths within ``x_drop`` of the best score are kept. Returns
    ``None`` if ``to_end`` is set and none of them reaches the end.
    """
    n_text, n_source = len(text), len(source)
    wavefront = {0: (0, 0, [])}
    n_edits = 0
    best_score = 0
    best_runs = []
    while wavefront:
        next_wavefront: dict[int, tuple[int, int, list]] = {}
        for diagonal, (start, n_matches, runs) in wavefront.items():
            stop = start
            limit = min(n_text, n_source - diagonal)
            while stop < limit and text[stop] == source[stop + diagonal]:
                stop += 1
            if stop > start:
                n_matches = n_matches + stop - start
                runs = [*runs, (start, start + diagonal, stop - start)]
                if n_matches - n_edits >= best_score:
                    best_score, best_runs = n_matches - n_edits, runs
            if to_end and stop == n_text == n_source - diagonal:
                return runs
            if n_matches - n_edits > best_score - x_drop:
                for next_diagonal, next_start in (
                    (diagonal, stop + 1),
                    (diagonal - 1, stop + 1),
                    (diagonal + 1, stop),
                ):
                    if (
                        next_start <= n_text
                        and next_start + next_diagonal <= n_source
                        and (next_start, n_matches)
                        > next_wavefront.get(next_diagonal, ())
                    ):
                        next_wavefront[next_diagonal] = (next_start, n_matches, runs)
        wavefront, n_edits = next_wavefront, n_edits + 1
    return None if to_end else best_runs
