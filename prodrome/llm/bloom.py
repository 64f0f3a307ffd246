"""A blocked Bloom filter over 64-bit hashes, built with Spark and probed inside tasks.

Each hash selects one block of eight 64-bit words (one cache line) and sets one bit in each word. A probe therefore
reads a single memory location, and blocks from different tasks can be merged with a bitwise OR.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.llm.arrays import mix64

BITS_PER_KEY = 16
MAX_BYTES = 32 << 20

_WORD_COLUMNS = [f"word{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


class BlockedBloomFilter:
    """A broadcast Bloom filter built from a single-column DataFrame of hashes, which is scanned twice.

    The filter allocates ``bits_per_key`` bits per hash, capped at ``max_bytes`` in total to bound executor memory.
    It has no false negatives; reaching the cap only increases the false positive rate.
    """

    def __init__(
        self,
        hashes: DataFrame,
        bits_per_key: float = BITS_PER_KEY,
        max_bytes: int = MAX_BYTES,
    ):
        n_bytes = min(hashes.count() * bits_per_key / 8, max_bytes)
        n_blocks = max(math.ceil(n_bytes / _BLOCK_BYTES), 1)

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_indices, bit_selectors = _locate_hashes(
                    batch[0].to_numpy(), n_blocks
                )
                masks = {
                    name: _bit_mask(bit_selectors, word).view(np.int64)
                    for word, name in enumerate(_WORD_COLUMNS)
                }
                yield pa.record_batch({"block": block_indices, **masks})

        masks_df = hashes.mapInArrow(
            compute_masks,
            ", ".join(f"{name} bigint" for name in ("block", *_WORD_COLUMNS)),
        )
        merged = (
            masks_df.groupBy("block")
            .agg(*(F.bit_or(name).alias(name) for name in _WORD_COLUMNS))
            .toArrow()
        )
        blocks = np.zeros((n_blocks, len(_WORD_COLUMNS)), np.int64)
        for word, name in enumerate(_WORD_COLUMNS):
            blocks[merged["block"].to_numpy(), word] = merged[name].to_numpy()
        self._blocks = hashes.sparkSession.sparkContext.broadcast(
            blocks.view(np.uint64)
        )

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is false for hashes that are definitely not in the filter."""
        blocks = self._blocks.value
        block_indices, bit_selectors = _locate_hashes(hashes, len(blocks))
        candidates = np.arange(len(hashes))
        for word in range(len(_WORD_COLUMNS)):
            candidates = candidates[
                blocks[block_indices[candidates], word]
                & _bit_mask(bit_selectors[candidates], word)
                != 0
            ]
        return np.bincount(candidates, minlength=len(hashes)) > 0


def _locate_hashes(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index and a pseudorandom selector, with six bits per word to pick the bit to set."""
    mixed = mix64(hashes)
    return (mixed % np.uint64(n_blocks)).view(np.int64), mix64(mixed)


def _bit_mask(bit_selectors: np.ndarray, word: int) -> np.ndarray:
    return np.uint64(1) << (bit_selectors >> np.uint64(6 * word) & np.uint64(63))
