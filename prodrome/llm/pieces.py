"""Per-task tokenization cache that avoids re-encoding repeated pieces of text."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from prodrome.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    flatten_lists,
    to_list_array,
    iter_text_slices,
)

_SLICE_BYTES = 4 << 20
_MAX_CACHED_PIECES = 1_250_000
_MAX_CACHED_BYTES = 32 << 20

# Non-ASCII Unicode whitespace characters.
_UNICODE_SPACES = (
    "\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:], "big") for space in _UNICODE_SPACES
]
_PUNCTUATION_SUFFIXES = [
    ord(letter) << 8 | ord(mark) for letter in string.ascii_letters for mark in ".,"
]


class PieceCache:
    """Encodes texts by splitting them after each word and caching the token ids of each piece.

    Texts are split before a space or line feed that follows a non-whitespace character, and between an ASCII letter
    and a word-final period or comma. This is valid for any tokenizer whose tokens never span those boundaries.
    ``encode_pieces`` maps an array of strings to their lists of token ids.
    """

    def __init__(self, encode_pieces: Callable[[pa.Array], pa.Array]):
        self._encode_pieces = encode_pieces
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield each text's token ids in input order, processing a few megabytes at a time."""
        for rows in iter_text_slices(texts, _SLICE_BYTES):
            data, offsets = to_byte_buffers(texts[rows])
            split_points = np.sort(
                np.concatenate([offsets, *_find_word_ends(data)]), kind="stable"
            )
            ids, id_offsets = flatten_lists(
                self._look_up(to_binary_array(data, split_points))
            )
            pa.default_memory_pool().release_unused()
            yield to_list_array(ids, id_offsets[np.searchsorted(split_points, offsets)])

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        # Frequent pieces tend to appear early, so evict the newer half when the cache is full.
        while (
            len(self._pieces) > _MAX_CACHED_PIECES
            or self._pieces.nbytes > _MAX_CACHED_BYTES
        ):
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        dict_encoded = pc.dictionary_encode(pieces)
        n_cached = len(self._pieces)
        hits = pc.index_in(self._pieces, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = n_cached + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_pieces(misses.cast(pa.string()))]
        )
        return self._ids.take(cache_indices).take(dict_encoded.indices)


def can_be_cut(added_token: str) -> bool:
    """Return whether a split point could fall inside an added token, in which case the cache cannot be used."""
    return re.search(r"\s|[.,]$", added_token) is not None


def _find_word_ends(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ends = (
        np.flatnonzero(
            ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (data[1:-1] > ord(" "))
        )
        + 2
    )
    last_two_bytes = data[ends - 2].astype(np.int32) << 8 | data[ends - 1]
    is_space, is_punctuation = (
        np.isin(last_two_bytes, suffixes, kind="table")
        for suffixes in (_SPACE_SUFFIXES, _PUNCTUATION_SUFFIXES)
    )
    return ends[~is_space], ends[is_punctuation] - 1
