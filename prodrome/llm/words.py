"""Vectorized tokenization and word hashing for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from prodrome.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

# An odd multiplier for the polynomial hash of word sequences, and its inverse modulo 2^64.
_HASH_BASE = 0xD1342543DE82EF95
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class TokenizedTexts:
    """A batch of texts, ASCII-lowercased and split on ASCII whitespace into one flat sequence of words.

    With ``split_at_punctuation``, every non-alphanumeric ASCII character is a delimiter.
    ``offsets`` delimits the words of each text.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, split_at_punctuation: bool = False
    ):
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        self.data, self.text_offsets = to_byte_buffers(
            pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
        )
        if split_at_punctuation:
            in_word = (
                _in_char_range(self.data, "a", "z")
                | _in_char_range(self.data, "0", "9")
                | (self.data >= 0x80)
            )
        else:
            in_word = (self.data != ord(" ")) & ~_in_char_range(self.data, "\t", "\r")
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, stable across batches."""
        lengths = self.ends - self.starts
        hashes = mix64(self._eight_bytes(self.starts, lengths)) + lengths.astype(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_extra_chunks = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, n_extra_chunks)
            byte_offsets = 8 * concat_ranges(1, n_extra_chunks)
            chunk_hashes = mix64(
                self._eight_bytes(
                    self.starts[word_indices] + byte_offsets,
                    lengths[word_indices] - byte_offsets,
                )
                ^ mix64(byte_offsets)
            )
            hashes[long_words] += np.add.reduceat(
                chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
            )
        return mix64(hashes)

    def stems(self, prefix_length: int) -> np.ndarray:
        """Hash the first ``prefix_length`` bytes of each word. ``prefix_length`` must be at most 8."""
        return mix64(
            self._eight_bytes(
                self.starts, np.minimum(self.ends - self.starts, prefix_length)
            )
        ) + np.uint64(prefix_length)

    def spelled(self) -> pa.Array:
        """Return the words as a binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            2 * np.arange(len(self.starts))
        )

    def window_starts(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each sliding window within a text, and per-text offsets into the windows."""
        n_windows = np.maximum(self.counts - window_size + 1, 0)
        return concat_ranges(self.offsets[:-1], n_windows), lengths_to_offsets(
            n_windows
        )

    def window_hashes(
        self, starts: np.ndarray, window_size: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the word window at each of ``starts``. Cost is independent of window size."""
        n_words = len(self.starts)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(n_words, _HASH_BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        return mix64(
            (prefix_sums[starts + window_size] - prefix_sums[starts])
            * np.cumprod(np.full(n_words, _HASH_BASE_INVERSE, np.uint64))[starts]
        )

    def _eight_bytes(self, byte_offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        sliding_view = np.ndarray((len(self.data),), "<u8", padded, strides=(1,))
        return sliding_view[byte_offsets] << (8 * np.maximum(8 - lengths, 0)).astype(
            np.uint64
        )


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
