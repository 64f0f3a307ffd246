"""Test the positive-unlabelled (PU) toxicity classifier. The toxic words in these tests are made up."""

import math
import random
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from prodrome.llm import queries, toxicity
from prodrome.llm.words import TokenizedTexts
from prodrome.runtime import scratch_tables, create_local_dataframe
from tests.llm.corpora import (
    make_corpus,
    edited,
    plain_words,
    make_random_words,
    text_of,
)
from tests.support import to_rows, read_table_rows

INSULTS = ["grobble", "Snarkle!", "zwibbet", "plonkish"]


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


def make_synthetic_text(seed, is_toxic):
    return text_of(
        make_random_words(seed, 40, 300),
        random.Random(seed).sample(INSULTS, 2 * is_toxic),
    )


def test_drops_unlabelled_toxic_documents_and_keeps_clean_ones(spark):
    rows = [
        (doc_id, make_synthetic_text(doc_id, doc_id % 5 == 0)) for doc_id in range(600)
    ]
    # One labelled positive with unique harmless words has enough copies to dominate training unless deduplicated.
    duplicated_words = [
        "harmless",
        "wording",
        *make_random_words(1, 200, 300),
        *INSULTS,
    ]
    near_duplicates = [
        (1000 + i, text_of(edited(duplicated_words, i, i % 2))) for i in range(300)
    ]
    edge_cases = [
        (2000, None),
        (2001, ""),
        (2002, "harmless wording"),
        (None, "grobble zwibbet"),
        rows[1],
        rows[5],
    ]
    long_row = (2003, text_of(make_random_words(2, 20_000, 300), INSULTS * 100))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(240)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    docs_df = make_corpus(spark, [*rows, *near_duplicates, *edge_cases, long_row])
    classifier = toxicity.fit_classifier(
        docs_df,
        make_labels_df(spark, [*labels, (None, 1), (301, None), (0, 0), (9999, 1)]),
    )
    filtered_df = toxicity.drop_toxic(docs_df, classifier)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        1,
        *(n for n in range(600) if n % 5),
        2000,
        2001,
        2002,
    ]


@pytest.mark.parametrize(
    ("prior", "clean_labels"), [(0.2, []), (None, []), (None, [(1, 0), (2, 0)])]
)
def test_trains_with_few_or_no_negative_labels_and_capped_sample(
    spark, prior, clean_labels
):
    docs_df = make_corpus(
        spark,
        [
            (doc_id, make_synthetic_text(doc_id, doc_id % 5 == 0))
            for doc_id in range(1000)
        ],
    )
    config = toxicity.TrainingConfig(prior=prior, max_confirmed=40, max_unlabelled=300)
    labels_df = make_labels_df(
        spark, [(doc_id, 1) for doc_id in range(0, 500, 5)] + clean_labels
    )
    classifier = toxicity.fit_classifier(docs_df, labels_df, config)
    filtered_df = toxicity.drop_toxic(docs_df, classifier)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(1000) if n % 5
    ]


def test_training_sample_merges_only_near_duplicates_and_keeps_labelled_text(spark):
    # Synthetic texts: unrelated ones with a shared suffix, and a near-duplicate cluster with one labelled positive.
    unrelated = [
        text_of(make_random_words(seed, 30), make_random_words(99, 15))
        for seed in range(40)
    ]
    near_duplicates = [
        text_of(make_random_words(100, 400), [f"end{i}"]) for i in range(20)
    ]
    docs_df = make_corpus(spark, enumerate(unrelated + near_duplicates))
    labels_df = make_labels_df(spark, [(n, 1) for n in range(0, 41, 2)])
    with scratch_tables(spark) as materialize:
        sample = toxicity._build_training_sample(
            docs_df, labels_df, toxicity.TrainingConfig(), materialize
        ).collect()
    assert sorted(row.text for row in sample) == sorted(
        [*unrelated, near_duplicates[0]]
    )
    assert {row.text for row in sample if row.confirmed} == {
        *unrelated[::2],
        near_duplicates[0],
    }


def test_negative_class_risk_stays_near_zero_when_model_can_overfit():
    rows = np.arange(200)
    positive_weights = (rows < 50) / 50
    unlabelled_weights = (rows >= 50) / 150
    config = toxicity.TrainingConfig(dropout=0, sparsity=0)
    weights, bias = toxicity.minimize_risk(
        (rows, rows, np.ones(200)),
        200,
        positive_weights,
        unlabelled_weights,
        0.4,
        config,
    )
    # Overfitting would drive the estimated negative-class risk down to -prior.
    assert (unlabelled_weights - 0.4 * positive_weights) @ (
        1 / (1 + np.exp(-weights - bias))
    ) > -0.02


def test_fitted_risk_is_no_worse_than_grid_search():
    rng = np.random.default_rng(3)
    rows = np.arange(400)
    prior = 0.3
    is_toxic = (rows < 100) | (rng.random(400) < prior)
    feature_values = np.abs(rng.normal(2 * is_toxic, 1))
    config = toxicity.TrainingConfig(dropout=0, sparsity=3, steps=2000)

    def risk(weight, bias):
        probabilities = 1 / (1 + np.exp(-weight * feature_values - bias))
        negative_class_risk = max(
            probabilities[100:].mean() - prior * probabilities[:100].mean(), 0
        )
        return (
            prior * (1 - probabilities[:100]).mean()
            + negative_class_risk
            + config.sparsity * prior / 100 * weight
        )

    sample_weights = ((rows < 100) / 100, (rows >= 100) / 300)
    (weight,), bias = toxicity.minimize_risk(
        (rows, 0 * rows, feature_values), 1, *sample_weights, prior, config
    )
    assert risk(weight, bias) <= 1e-4 + min(
        risk(w, b) for w in np.arange(0, 8, 0.1) for b in np.arange(-12, 2, 0.1)
    )


def test_scores_match_reference_based_on_word_and_stem_counts(spark):
    tokenized = TokenizedTexts(pa.array(["grobble zwibbet"]))
    feature_hashes = np.array([tokenized.hashes[0], tokenized.stems(5)[1]]).view(
        np.int64
    )
    texts = [
        None,
        "",
        "Grobble, grobbles; GROBBLE!",
        "zwibb zwibbing zwibbet",
        text_of(make_random_words(1, 9000), INSULTS),
    ]

    def reference_score(text):
        words = plain_words(text, "[a-z0-9]+")
        counts = Counter(word[:5] + "-" for word in words if len(word) > 5) + Counter(
            words
        )
        feature_values = {
            feature: math.sqrt(counts[feature] / (1 + len(words) / 300))
            for feature in ("grobble", "zwibb-")
        }
        return 1 / (
            1
            + math.exp(
                3 - 2 * feature_values["grobble"] - 0.5 * feature_values["zwibb-"]
            )
        )

    score_col = toxicity.ToxicityClassifier(
        feature_hashes, np.array([2, 0.5]), -3
    ).score()
    scores = dict(
        make_corpus(spark, enumerate(texts)).select("doc_id", score_col).collect()
    )
    assert scores == pytest.approx(dict(enumerate(map(reference_score, texts))))


def test_feature_count_is_not_capped(spark):
    insults = [f"{n:x}" for n in range(0x1000, 0x1000 + 2500)]
    rows = [
        (
            doc_id,
            text_of(make_random_words(doc_id, 40, 300), insults * (doc_id % 5 == 0)),
        )
        for doc_id in range(100)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)]
    )
    unregularized_config = toxicity.TrainingConfig(sparsity=0, dropout=0, steps=1)
    assert (
        len(
            toxicity.fit_classifier(
                make_corpus(spark, rows), labels_df, unregularized_config
            ).cues
        )
        >= 2500
    )


@pytest.mark.parametrize(
    "rows, labels",
    [([], [(1, 1)]), ([(1, "grobble"), (2, None)], []), ([(1, "fine")], [(1, 0)])],
)
def test_scores_are_zero_without_positive_examples(spark, rows, labels):
    docs_df = make_corpus(spark, rows)
    assert docs_df.select(
        toxicity.fit_classifier(docs_df, make_labels_df(spark, labels)).score()
    ).collect() == [(0,)] * len(rows)


def test_query_predicts_held_out_labels(spark, large_dir):
    results = {
        row["doc_id"]: row for row in to_rows(queries.toxicity_scores(spark, large_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in results.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in results.values()
    )
    held_out = [
        row
        for row in read_table_rows(large_dir, "labels")
        if results[row["doc_id"]]["held_out"]
    ]
    predictions = [
        [
            results[row["doc_id"]]["predicted"]
            for row in held_out
            if row["toxic"] == label
        ]
        for label in (0, 1)
    ]
    false_positive_rate, recall = map(mean, predictions)
    assert recall > 0.85 and false_positive_rate < 0.02
