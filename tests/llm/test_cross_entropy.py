"""Tests for cross-entropy difference, using pure-Python leave-one-out n-gram models as the reference."""

import math
from collections import Counter
from pathlib import Path
from statistics import mean

import pytest
from pyspark.sql import functions as F

from prodrome.llm import queries
from prodrome.llm.cross_entropy import LanguageModelConfig, cross_entropy_difference
from tests.llm.corpora import make_corpus, plain_words, make_random_words, text_of
from tests.support import assert_same_rows, to_rows, read_table_rows


def score_documents(spark, rows, models=LanguageModelConfig()):
    return cross_entropy_difference(
        make_corpus(spark, rows), F.col("doc_id") % 3 == 0, models
    )


def reference_cross_entropy(rows, models):
    in_target = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    word_counts = Counter(
        word
        for (_, text), is_target in zip(rows, in_target)
        if is_target
        for word in plain_words(text)
    )
    vocabulary = {
        word for word, count in word_counts.items() if count >= models.min_count
    }

    def get_token_ngrams(text):
        words = [word if word in vocabulary else "<?>" for word in plain_words(text)]
        tokens = [*["<s>"] * (models.order - 1), *words, "<s>"]
        positions = range(models.order - 1, len(tokens))
        return [
            [
                tuple(tokens[pos - context_len : pos + 1])
                for context_len in range(models.order)
            ]
            for pos in positions
        ]

    def compute_loss(text, train_texts, scale):
        ngram_counts = Counter(
            ngram
            for doc in train_texts
            for ngrams in get_token_ngrams(doc)
            for ngram in ngrams
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
        losses = []
        for unigram, *higher_order_ngrams in get_token_ngrams(text):
            prob = (scale * ngram_counts[unigram] + 1) / (
                scale * context_counts[()] + len(vocabulary) + 2
            )
            for ngram in higher_order_ngrams:
                context_count = scale * context_counts[ngram[:-1]]
                weight = models.prior_weight
                prob = (scale * ngram_counts[ngram] + weight * prob) / (
                    context_count + weight
                )
            losses.append(-math.log(prob))
        return mean(losses)

    expected = []
    for held_out_idx, (doc_id, text) in enumerate(rows):
        background = [doc for idx, (_, doc) in enumerate(rows) if idx != held_out_idx]
        target = [
            doc
            for idx, (_, doc) in enumerate(rows)
            if idx != held_out_idx and in_target[idx]
        ]
        scale = sum(len(get_token_ngrams(doc)) for doc in target) / sum(
            len(get_token_ngrams(doc)) for doc in background
        )
        losses = {
            "target_loss": compute_loss(text, target, 1),
            "background_loss": compute_loss(text, background, scale),
        }
        score = losses["target_loss"] - losses["background_loss"]
        metadata = {
            "doc_id": doc_id,
            "is_target": in_target[held_out_idx],
            "n_tokens": len(get_token_ngrams(text)),
        }
        expected.append(metadata | losses | {"score": score})
    return expected


@pytest.mark.parametrize(
    "models",
    [
        LanguageModelConfig(),
        LanguageModelConfig(order=3, prior_weight=2, block_bytes=500),
        LanguageModelConfig(order=3, min_count=32, prior_weight=2, block_bytes=500),
        LanguageModelConfig(order=1),
    ],
)
def test_losses_match_leave_one_out_reference(spark, models):
    rows = [
        (doc_id, text_of(make_random_words(doc_id, 5 * doc_id, 10 + doc_id % 3 * 20)))
        for doc_id in range(20)
    ]
    rows += [
        (21, None),
        (22, " "),
        (None, "W1 w2 w1"),
        rows[6],
        rows[7],
        (23, text_of(make_random_words(0, 3000, 15))),
    ]
    assert_same_rows(
        score_documents(spark, rows, models), reference_cross_entropy(rows, models)
    )


def test_losses_match_reference_when_ngrams_are_too_long_for_exact_keys(spark):
    rows = [
        (
            doc_id,
            text_of(
                make_random_words(doc_id % 4, 60, 40), make_random_words(doc_id, 20, 40)
            ),
        )
        for doc_id in range(10)
    ]
    models = LanguageModelConfig(order=14, prior_weight=2)
    assert_same_rows(
        score_documents(spark, rows, models), reference_cross_entropy(rows, models)
    )


def test_million_word_vocabulary_retains_rare_words(spark):
    words_per_text, n_texts = 100_001, 10
    texts = [
        text_of(
            f"{word:x}" for word in range(i * words_per_text, (i + 1) * words_per_text)
        )
        for i in range(n_texts)
    ]
    rows = [(3 * i, text) for i, text in enumerate(texts * 2)] + [
        (1, "abc"),
        (2, "unseen"),
    ]
    losses = {
        row.doc_id: row.target_loss
        for row in score_documents(spark, rows, LanguageModelConfig(order=1)).collect()
    }
    denominator = 2 * n_texts * (words_per_text + 1) + n_texts * words_per_text + 2
    for doc_id, count in ((1, 2), (2, 0)):
        assert losses[doc_id] == pytest.approx(
            mean(-math.log((n + 1) / denominator) for n in (count, 2 * n_texts))
        )


@pytest.mark.parametrize("rows", [[], [(1, "a b a"), (2, None)]])
def test_scores_are_zero_without_target_documents(spark, rows):
    assert [row.score for row in score_documents(spark, rows).collect()] == [0] * len(
        rows
    )


def test_shuffle_files_are_cleaned_up(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    score_documents(
        spark,
        [(doc_id, text_of(make_random_words(doc_id, 50, 30))) for doc_id in range(9)],
    )
    assert list_shuffle_files() <= files_before


def test_high_quality_documents_tend_to_score_lower(spark, sample_dir):
    scores = {
        row["doc_id"]: row["score"]
        for row in to_rows(queries.quality_cross_entropy(spark, sample_dir))
    }
    labels = read_table_rows(sample_dir, "labels")
    bad_scores, good_scores = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert len(scores) == len(read_table_rows(sample_dir, "documents"))
    assert mean(good < bad for good in good_scores for bad in bad_scores) > 0.6
