"""Tests for word hashing, corpus-wide aggregation and connected components."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prodrome.llm import blocks
from prodrome.llm.arrays import to_byte_buffers, row_sums, iter_slices
from prodrome.llm.components import find_connected_components, label_components
from prodrome.llm.corpus import KEY_TYPE, select_keyed_texts
from prodrome.llm.words import TokenizedTexts
from prodrome.runtime import materialize, create_local_dataframe
from tests.llm.corpora import make_corpus, plain_words, make_random_words, text_of
from tests.test_lost_executors import simulate_executor_loss

TEXTS = st.lists(st.text("aAbÉé0\x00 \n\t.\xa0", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_and_window_hashes_are_consistent_and_collision_free(texts):
    tokenized = TokenizedTexts(pa.array(["ignored", *texts])[1:])
    words = [word.decode() for word in tokenized.spelled().to_pylist()]
    assert [words[start:stop] for start, stop in pairwise(tokenized.offsets)] == list(
        map(plain_words, texts)
    )
    assert (
        len(set(words))
        == len(set(tokenized.hashes))
        == len(set(zip(words, tokenized.hashes)))
    )
    starts, _ = tokenized.window_starts(2)
    bigrams = [tuple(words[pos : pos + 2]) for pos in starts]
    hashes = tokenized.window_hashes(starts, 2)
    assert len(set(bigrams)) == len(set(hashes)) == len(set(zip(bigrams, hashes)))


def test_long_words_are_hashed_without_truncation():
    stem = "x" * 100_000
    assert (
        len(set(TokenizedTexts(pa.array([f"{stem}a {stem}b a{stem} {stem}a"])).hashes))
        == 3
    )


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
@settings(deadline=None, database=None)
def test_varints_round_trip(numbers):
    encoded = blocks._encode_varints(
        np.array(numbers, np.int64), np.array([0, len(numbers)])
    )
    assert blocks._decode_varints(to_byte_buffers(encoded)[0]).tolist() == numbers


def test_slices_are_bounded_and_cover_all_rows():
    bounds = [
        (chunk.start, chunk.stop)
        for chunk in iter_slices(
            np.array([4, 4, 4, 50, 0, 0, 0, 0]), max_size=10, max_rows=3
        )
    ]
    assert bounds == [(0, 2), (2, 3), (3, 4), (4, 7), (7, 8)]


@pytest.mark.parametrize("fan_out", [blocks.MAX_FAN_OUT, 6, 3])
def test_blocks_receive_global_totals_before_and_after_executor_loss(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)

    class WordCounts:
        def __init__(self, rows):
            self.rows = rows
            self.words = TokenizedTexts(rows["text"])
            self.keys, self.values = self.words.hashes.view(np.int64), [
                np.ones(len(self.words.hashes), np.int64)
            ]

        def finish(self, counts):
            return {
                "id": self.rows["key"].field("id"),
                "total": row_sums(counts, self.words.offsets),
            }

    texts = [
        text_of(make_random_words(seed, seed % 50, 30), ["the"] * 20)
        for seed in range(100)
    ] + [" " * 2000, None]
    blocks_df = materialize(
        blocks.pack_blocks(
            select_keyed_texts(make_corpus(spark, enumerate(texts))), block_bytes=1000
        )
    )
    totals = blocks.aggregate_blocks_by_key(
        blocks_df, WordCounts, blocks.add_up, "id bigint, total bigint"
    )
    counts = Counter(word for text in texts for word in plain_words(text))
    assert blocks_df.count() > 10
    for _ in range(2):
        assert dict(totals.collect()) == {
            doc_id: sum(map(counts.get, plain_words(text)))
            for doc_id, text in enumerate(texts)
        }
        simulate_executor_loss(spark)


def test_finds_connected_components_across_tasks(spark):
    path = random.Random(1).sample(range(60), 60)
    pairs = [
        *zip(path, path[1:]),
        *((100, leaf) for leaf in range(101, 160)),
        (200, 201),
        (200, 201),
    ]
    edges = create_local_dataframe(
        spark,
        [((max(pair), 0), (min(pair), 0)) for pair in pairs],
        f"key {KEY_TYPE}, root {KEY_TYPE}",
    )
    roots = find_connected_components(edges, materialize, edges_per_task=40)
    root_by_node = dict(roots.select("key.id", "root.id").collect())
    assert root_by_node == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        range(101, 160), 100
    ) | {201: 200}
    assert label_components(202, *np.array(pairs).T)[
        list(root_by_node)
    ].tolist() == list(root_by_node.values())
