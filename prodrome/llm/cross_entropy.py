"""Score documents by how much better a target language model predicts them than a background model.

This is the cross-entropy difference of Moore and Lewis (2010). The two word n-gram models use the same order, smoothing
and vocabulary, and the background counts are scaled to the size of the target. The vocabulary and the models stay
distributed: each block of documents looks up the token ids of its own words, then the counts of its own n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.llm.arrays import (
    flatten_lists,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from prodrome.llm.blocks import (
    BLOCK_BYTES,
    add_up,
    pack_blocks,
    map_blocks,
    transform_blocks,
    aggregate_blocks_by_key,
)
from prodrome.llm.corpus import stored_steps
from prodrome.llm.words import TokenizedTexts
from prodrome.operators.numbering import number_rows
from prodrome.runtime import Materializer, materialize, scratch_tables

SCORES_SCHEMA = "doc_id bigint, is_target boolean, n_tokens bigint, target_loss double, background_loss double, score double"

# Reserved token ids; word ids start after them. Id 0 is unused, so n-grams of different orders get different keys.
_BOUNDARY, _UNKNOWN = 1, 2


@dataclass(frozen=True)
class LanguageModelConfig:
    """Settings shared by the target and background n-gram models.

    The vocabulary contains the words that occur at least ``min_count`` times in the target; all other words map to a
    single unknown token. An n-gram's probability is (count + ``prior_weight`` * lower-order probability) /
    (context count + ``prior_weight``). Unigrams use add-one smoothing.
    """

    order: int = 2
    min_count: int = 2
    prior_weight: float = 1000.0
    block_bytes: int = BLOCK_BYTES


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    models: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Compute each row's target and background loss in nats per token, and their difference as ``score``.

    Returns one ``SCORES_SCHEMA`` row per input row. A lower score means the text is more similar to the target.

    The target model is trained on the rows where ``is_target`` is true (null counts as false), and the background model
    on all rows. Scoring is leave-one-out: a row's own counts are excluded from both models, so target rows have no
    advantage, although its duplicates still count. A text's tokens are its words plus an end token, so a null or empty
    text has only the end token. With no target rows, every score is 0. Texts are never truncated, and empty input
    returns no rows.
    """
    if models.order < 1:
        raise ValueError("order must be at least 1")
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(is_target, F.lit(False)).alias("is_target"),
    )
    with stored_steps(docs.sparkSession) as materializer:
        with scratch_tables(docs.sparkSession) as temp_materializer:
            text_blocks = temp_materializer(pack_blocks(rows, models.block_bytes))
            token_lookup, n_types = _lookup_block_tokens(
                text_blocks, models, temp_materializer
            )
            token_blocks = materializer(
                transform_blocks(text_blocks, token_lookup, _tokenize_block)
            )
        return materialize(
            aggregate_blocks_by_key(
                token_blocks,
                partial(_NGrams, n_types=n_types, models=models),
                add_up,
                SCORES_SCHEMA,
            )
        )


def _lookup_block_tokens(
    text_blocks: DataFrame, models: LanguageModelConfig, materializer: Materializer
) -> tuple[DataFrame, int]:
    """Return the ``token`` id of each block's in-vocabulary words, and the number of token types.

    Words are identified by their block-local index, ``number``. Their hashes don't compress, so they are dropped
    before the texts are shuffled.
    """
    with scratch_tables(text_blocks.sparkSession) as temp_materializer:
        word_counts = temp_materializer(
            map_blocks(
                text_blocks, _count_words, "word bigint, number bigint, n bigint"
            )
        )
        vocabulary = temp_materializer(
            _build_vocabulary(word_counts, models, temp_materializer)
        )
        return (
            materializer(
                word_counts.join(vocabulary, "word").select("block", "number", "token")
            ),
            vocabulary.count() + _UNKNOWN,
        )


def _count_words(rows: pa.RecordBatch) -> dict:
    """Index a block's distinct words in order of first occurrence, and count their occurrences in target rows."""
    words = TokenizedTexts(rows["text"])
    word_ids, unique_hashes = pd.factorize(words.hashes.view(np.int64))
    in_target = np.repeat(
        rows["is_target"].to_numpy(zero_copy_only=False), words.counts
    )
    counts = np.bincount(word_ids[in_target], minlength=len(unique_hashes))
    return {"word": unique_hashes, "number": np.arange(len(unique_hashes)), "n": counts}


def _build_vocabulary(
    word_counts: DataFrame, models: LanguageModelConfig, materializer: Materializer
) -> DataFrame:
    """Assign a ``token`` id to each vocabulary ``word``, most frequent first so that common n-gram keys stay small."""
    target_counts = (
        word_counts.where(F.col("n") > 0).groupBy("word").agg(F.sum("n").alias("n"))
    )
    frequent_words = materializer(
        target_counts.where(F.col("n") >= models.min_count).select(
            "word", (-F.col("n")).alias("rarity")
        )
    )
    ranked_words = number_rows(frequent_words, "place", ["rarity", "word"])
    return ranked_words.select("word", (F.col("place") + _UNKNOWN).alias("token"))


def _tokenize_block(rows: pa.RecordBatch, known: pa.Table) -> pa.RecordBatch:
    """Replace a block's ``text`` column with ``tokens``, given the token ids of its in-vocabulary words in ``known``."""
    words = TokenizedTexts(rows["text"])
    word_ids, unique_hashes = pd.factorize(words.hashes.view(np.int64))
    tokens = np.full(len(unique_hashes), _UNKNOWN)
    tokens[known["number"].to_numpy()] = known["token"].to_numpy()
    downcast_tokens = tokens.astype(np.min_scalar_type(tokens.max(initial=_UNKNOWN)))
    return rows.drop_columns("text").append_column(
        "tokens", to_list_array(downcast_tokens[word_ids], words.offsets)
    )


class _NGrams:
    """The n-grams of one block. Each token ends one n-gram of every order, and key 0 holds the total token count.

    An n-gram's key packs its token ids as digits of one integer, falling back to a 64-bit hash if that exceeds 63 bits.
    """

    def __init__(self, rows: pa.RecordBatch, n_types: int, models: LanguageModelConfig):
        tokens, offsets = flatten_lists(rows["tokens"])
        self._rows = rows
        self._models = models
        self._n_types = n_types
        self._sizes = np.diff(offsets) + 1
        self._offsets = lengths_to_offsets(self._sizes)
        self._owners = offsets_to_row_indices(self._offsets)
        self._is_target = rows["is_target"].to_numpy(zero_copy_only=False)

        lagged_tokens = np.insert(
            tokens.to_numpy().astype(np.int64), offsets[1:], _BOUNDARY
        )
        self._grams = [lagged_tokens]
        for lag in range(1, models.order):
            lagged_tokens = self._previous(lagged_tokens, _BOUNDARY)
            if (n_types + 1) ** (lag + 1) < 2**63:
                self._grams.append(
                    lagged_tokens * (n_types + 1) ** lag + self._grams[-1]
                )
            else:
                self._grams.append(
                    mix64(mix64(self._grams[-1]).view(np.int64) + lagged_tokens).view(
                        np.int64
                    )
                )

        self.keys = np.concatenate([*self._grams, [0]])
        target_counts = np.append(
            np.tile(self._is_target[self._owners], models.order),
            self._sizes[self._is_target].sum(),
        )
        self.values = [
            target_counts,
            np.append(np.ones(len(self.keys) - 1, np.int64), len(self._owners)),
        ]

    def finish(self, target_totals: np.ndarray, background_totals: np.ndarray) -> dict:
        row_indices = self._owners
        end_positions = self._offsets[1:] - 1
        row_counts = [
            self._sizes[row_indices],
            *map(self._counts_within_rows, self._grams),
        ]
        in_target = self._is_target[row_indices]
        target_counts = [
            counts - held_out * in_target
            for counts, held_out in zip(self._by_order(target_totals), row_counts)
        ]
        background_counts = [
            counts - held_out
            for counts, held_out in zip(self._by_order(background_totals), row_counts)
        ]
        scale = target_counts[0] / np.maximum(background_counts[0], 1)

        def mean_loss(counts: list[np.ndarray]) -> np.ndarray:
            probability = (counts[1] + 1) / (counts[0] + self._n_types)
            for lower_order_counts, ngram_counts in zip(counts[1:], counts[2:]):
                # Every text has one start and one end, so the end token count is also the start context count.
                context_counts = self._previous(
                    lower_order_counts, counts[1][end_positions]
                )
                probability = (
                    ngram_counts + self._models.prior_weight * probability
                ) / (context_counts + self._models.prior_weight)
            return (
                np.add.reduceat(-np.log(probability), self._offsets[:-1]) / self._sizes
            )

        losses = {
            "target_loss": mean_loss(target_counts),
            "background_loss": mean_loss(
                [scale * counts for counts in background_counts]
            ),
        }
        doc_columns = {
            "doc_id": self._rows["doc_id"],
            "is_target": self._is_target,
            "n_tokens": self._sizes,
        }
        return (
            doc_columns
            | losses
            | {"score": losses["target_loss"] - losses["background_loss"]}
        )

    def _by_order(self, totals: np.ndarray) -> list[np.ndarray]:
        return [totals[-1], *np.split(totals[:-1], self._models.order)]

    def _counts_within_rows(self, ngrams: np.ndarray) -> np.ndarray:
        codes = pd.factorize(ngrams + mix64(self._owners).view(np.int64))[0]
        return np.bincount(codes)[codes]

    def _previous(self, values: np.ndarray, fill_value: np.ndarray | int) -> np.ndarray:
        """Lag ``values`` by one token within each row, using ``fill_value`` for the row's first token."""
        shifted = np.roll(values, 1)
        shifted[self._offsets[:-1]] = fill_value
        return shifted
