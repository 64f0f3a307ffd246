"""Seed selection for repeated passages, and the join of each seed to its first occurrence in the corpus.

*Short seeds* are word k-mers whose hash is in the lowest third of the range or is the minimum of ``WINDOW_SIZE``
consecutive k-mers (a minimizer). The first rule depends only on the k-mer, so nearby edits cannot remove a seed. The
second guarantees a seed in every window. *Long seeds* distinguish documents that contain a whole passage from those
that contain only fragments: they are passage-length n-grams and gapped k-mer pairs, which tolerate edits in the gap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodrome.llm.arrays import mix64
from prodrome.runtime import Materializer

WINDOW_SIZE = 8

_LOWEST_THIRD_THRESHOLD = np.uint32(2**32 // 3)
_SAMPLE_TEXTS = 8192
_HOT_SEED_MIN_COUNT = 8
_MAX_HOT_SEEDS = 1 << 17
# The low bits of a seed are reserved for its salt, which is 0 unless the seed is a hot key.
_SALT_MASK = 0xFFF


def kmer_hashes(word_codes: np.ndarray, k: int) -> np.ndarray:
    """Return a 64-bit hash of the ``k`` words starting at each position of ``word_codes``."""
    hashes, length = mix64(word_codes), 1
    while length < k:
        step = min(length, k - length)
        hashes = mix64(3 * hashes + np.roll(hashes, -step))
        length = length + step
    return hashes


def select_short_seeds(kmers: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
    """Return the seed positions in ``kmers``.

    ``n_remaining`` is the number of complete k-mers in the same text that start at or after each position.
    """
    ranks = _ranks(kmers)
    thresholds = _sliding_window_reduce(
        np.maximum,
        np.where(
            n_remaining >= WINDOW_SIZE, _sliding_window_reduce(np.minimum, ranks, 1), 0
        ),
        -1,
    )
    return np.flatnonzero(
        (ranks <= np.maximum(thresholds, _LOWEST_THIRD_THRESHOLD)) & (n_remaining > 0)
    )


def select_linked_seeds(
    kmers: np.ndarray, n_remaining: np.ndarray, distances: Iterable[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each distance, yield the short seed positions, the minimizer positions that far ahead, and the pair hashes."""
    seed_positions = select_short_seeds(kmers, n_remaining)
    ranks = _ranks(kmers)
    for distance in distances:
        positions = seed_positions[n_remaining[seed_positions] > distance]
        window_offsets = np.minimum(
            distance + np.arange(WINDOW_SIZE), n_remaining[positions, None] - 1
        )
        linked_positions = (
            positions
            + distance
            + ranks[positions[:, None] + window_offsets].argmin(axis=1)
        )
        yield positions, linked_positions, mix64(
            5 * kmers[positions] + kmers[linked_positions]
        )


def with_first_occurrence(
    texts: DataFrame,
    extract_seeds: Callable[[DataFrame], DataFrame],
    materialize: Materializer,
) -> DataFrame:
    """Return the occurrences of seeds shared by multiple ids, each with the ``first`` occurrence and the total count.

    ``extract_seeds`` returns ``seed``, ``id``, ``version`` and any extra columns; column order determines which
    occurrence is first. Matching only against the first keeps the cost linear, not quadratic, in the number of
    documents that contain a passage.

    Hot seeds are detected from a sample of the texts and salted to spread them across tasks. Their partial aggregates
    are merged afterwards, so sampling does not affect the result.
    """

    def extract_masked_seeds(df: DataFrame) -> DataFrame:
        return extract_seeds(df).withColumn(
            "seed", F.col("seed").bitwiseAND(~_SALT_MASK)
        )

    sample = texts.sample(min(_SAMPLE_TEXTS / max(texts.count(), 1), 1.0), seed=0)
    frequent_seeds = (
        extract_masked_seeds(sample)
        .groupBy("seed")
        .count()
        .filter(F.col("count") >= _HOT_SEED_MIN_COUNT)
    )
    hot_seeds = frequent_seeds.orderBy(F.desc("count"), "seed").limit(_MAX_HOT_SEEDS)

    seeds = extract_masked_seeds(texts)
    occurrence_cols = seeds.drop("seed").columns
    salt = F.when(F.col("count").isNull(), 0).otherwise(
        1 + F.pmod(F.xxhash64("id", "version"), F.lit(_SALT_MASK))
    )
    salted = seeds.join(F.broadcast(hot_seeds), "seed", "left").select(
        (F.col("seed") + salt).alias("seed"), *occurrence_cols
    )
    seed_window = Window.partitionBy("seed")
    is_shared = F.col("first.id") < F.col("last_id")
    windowed = salted.select(
        F.nullif(F.col("seed").bitwiseAND(~_SALT_MASK), F.col("seed")).alias(
            "crowded_seed"
        ),
        *occurrence_cols,
        F.min(F.struct(*occurrence_cols)).over(seed_window).alias("first"),
        F.max("id").over(seed_window).alias("last_id"),
        F.count("*").over(seed_window).alias("n_occurrences"),
    )
    partials = materialize(
        windowed.filter(is_shared | F.col("crowded_seed").isNotNull())
    )

    agg_fns = {"first": F.min, "last_id": F.max, "n_occurrences": F.count}
    totals_struct = F.struct(
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    )
    hot_seed_totals = (
        partials.dropna(subset="crowded_seed")
        .groupBy("crowded_seed")
        .agg(totals_struct.alias("whole"))
    )
    joined = partials.join(F.broadcast(hot_seed_totals), "crowded_seed", "left")
    merged = joined.select(
        *occurrence_cols,
        *(F.coalesce(f"whole.{name}", name).alias(name) for name in agg_fns),
    )
    return merged.filter(is_shared).drop("last_id")


def _ranks(kmers: np.ndarray) -> np.ndarray:
    return (kmers >> np.uint64(32)).astype(np.uint32)


def _sliding_window_reduce(
    reduce_fn: np.ufunc, values: np.ndarray, direction: int
) -> np.ndarray:
    """Reduce the ``WINDOW_SIZE`` values from each position, forwards or backwards, doubling the span at each step."""
    for power in range(WINDOW_SIZE.bit_length() - 1):
        values = reduce_fn(values, np.roll(values, -direction << power))
    return values
