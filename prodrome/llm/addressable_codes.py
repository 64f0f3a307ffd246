"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integer codes with random access.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of every value, level 1 the
second chunk of those that have one, and so on. Each level but the last has a continuation bitmap and a rank directory
with the cumulative count of set bits before each 512-bit block. A value's index in the next level is its rank in that
bitmap. All data is packed into 64-bit words, least significant bit first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

_WORDS_PER_RANK = 8
_BITMAP_COST = 1 + 1 / _WORDS_PER_RANK
_ONE = np.uint64(1)


class WordArray(Protocol):
    """An in-memory or file-backed array of 64-bit words."""

    def __getitem__(self, indices: np.ndarray | slice) -> np.ndarray: ...


@dataclass(frozen=True)
class Level:
    width: int
    size: int
    chunks: WordArray
    continues: WordArray
    ranks: WordArray


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit ``values`` into levels, using the chunk widths that minimize the encoded size."""
    levels = []
    remaining = values.astype(np.uint32, copy=False)
    widths = optimal_bit_widths(values)
    for width in widths[:-1]:
        continues = remaining >= 1 << width
        bitmap = np.packbits(continues, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % (8 * _WORDS_PER_RANK))).view("<u8")
        counts = (
            np.bitwise_count(bitmap)
            .reshape(-1, _WORDS_PER_RANK)
            .sum(axis=1, dtype=np.uint64)
        )
        levels.append(
            Level(
                width,
                len(remaining),
                _pack_bits(remaining, width),
                bitmap,
                np.cumsum(counts) - counts,
            )
        )
        remaining = remaining.compress(continues) >> width
    empty = np.zeros(0, np.uint64)
    return [
        *levels,
        Level(
            widths[-1], len(remaining), _pack_bits(remaining, widths[-1]), empty, empty
        ),
    ]


def decode(levels: Sequence[Level]) -> np.ndarray:
    """Decode all values in order. Sequential decoding does not need the rank directories."""
    values = _unpack_bits(levels[-1])
    for level in reversed(levels[:-1]):
        high_bits, values = values, _unpack_bits(level)
        continues = np.unpackbits(
            level.continues[:].view(np.uint8), count=level.size, bitorder="little"
        )
        values[np.flatnonzero(continues.view(bool))] |= high_bits << level.width
    return values


def decode_at(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at ``indices``. Each lookup reads about 12 words per level, regardless of sequence length."""
    values = np.zeros(len(indices), np.uint64)
    active, shift = np.arange(len(indices)), 0
    for level in levels:
        values[active] |= _read_bits(
            level.chunks, indices * level.width, level.width
        ) << np.uint64(shift)
        if level is not levels[-1]:
            continues = _read_bits(level.continues, indices, 1).astype(bool)
            active = active[continues]
            indices = _rank(level, indices[continues])
            shift = shift + level.width
    return values.astype(np.uint32)


def optimal_bit_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size, by dynamic programming from the highest bit down."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    level_sizes = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {}
    for low in reversed(range(n_bits)):
        single_level_candidate = (level_sizes[low] * (n_bits - low), [n_bits - low])
        split_candidates = [
            (
                level_sizes[low] * (high - low + _BITMAP_COST) + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, n_bits)
        ]
        best[low] = min([single_level_candidate, *split_candidates])
    return best[0][1]


def _rank(level: Level, indices: np.ndarray) -> np.ndarray:
    """Count the set bits before each index in the continuation bitmap."""
    blocks = indices // (64 * _WORDS_PER_RANK)
    word_indices = blocks[:, None] * _WORDS_PER_RANK + np.arange(_WORDS_PER_RANK)
    mask_widths = np.clip(indices[:, None] - 64 * word_indices, 0, 64).astype(np.uint64)
    masks = np.where(
        mask_widths == 64, ~np.uint64(0), (_ONE << mask_widths % 64) - _ONE
    )
    in_block_ranks = np.bitwise_count(level.continues[word_indices] & masks).sum(
        axis=1, dtype=np.int64
    )
    return level.ranks[blocks].astype(np.int64) + in_block_ranks


def _read_bits(words: WordArray, start_bits: np.ndarray, width: int) -> np.ndarray:
    low, high = words[np.stack([start_bits // 64, (start_bits + width - 1) // 64])]
    bit_offsets = (start_bits % 64).astype(np.uint64)
    return (low >> bit_offsets | high << _ONE << (63 - bit_offsets)) & np.uint64(
        (1 << width) - 1
    )


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each value. 64 values fill ``width`` words, so each of 64 lanes is vectorized."""
    lanes = np.pad(values, (0, -len(values) % 64)).reshape(-1, 64)
    words = np.zeros((width, len(lanes)), np.uint64)
    for lane in range(64):
        word_index, bit_offset = divmod(lane * width, 64)
        chunk = lanes[:, lane] & np.uint64((1 << width) - 1)
        words[word_index] |= chunk << np.uint64(bit_offset)
        if bit_offset + width > 64:
            words[word_index + 1] |= chunk >> np.uint64(64 - bit_offset)
    return words.T.ravel()


def _unpack_bits(level: Level) -> np.ndarray:
    words = np.ascontiguousarray(level.chunks[:].reshape(-1, level.width).T)
    lanes = np.empty((64, words.shape[1]), np.uint32)
    for lane in range(64):
        word_index, bit_offset = divmod(lane * level.width, 64)
        chunk = words[word_index] >> np.uint64(bit_offset)
        if bit_offset + level.width > 64:
            chunk |= words[word_index + 1] << np.uint64(64 - bit_offset)
        lanes[lane] = chunk & np.uint64((1 << level.width) - 1)
    return lanes.T.ravel()[: level.size]
