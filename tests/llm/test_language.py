"""Test hyperdimensional language profiles against a reference implementation and on held-out documents."""

import re
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from prodrome.llm import language, queries
from prodrome.runtime import create_local_dataframe
from tests.llm.corpora import make_corpus
from tests.support import to_rows, read_table_rows


def reference_trigram_vector(text, dimensions):
    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    vectors = 1 - 2 * language.letter_hypervectors(
        np.array(list(map(ord, letters))), dimensions, seed=3
    ).astype(int)
    trigrams = zip(vectors, vectors[1:], vectors[2:])
    trigram_vectors = (
        np.roll(first, 2) * np.roll(second, 1) * third
        for first, second, third in trigrams
    )
    return sum(trigram_vectors, np.zeros(dimensions))


def test_profile_equals_sum_of_trigram_vectors():
    large_alphabet_text = "".join(chr(0x4E00 + i * 7 % 3000) for i in range(5000))
    texts = [
        "The cat, the HAT.",
        "",
        "a",
        "12 ?",
        "Ärger  über\nÖl",
        large_alphabet_text,
    ]
    profiles = language.bundle_trigrams(
        pa.array(texts), np.arange(len(texts)), dimensions=128, seed=3
    )
    assert np.array_equal(
        profiles, [reference_trigram_vector(text, 128) for text in texts]
    )


def test_prototypes_and_predictions_match_reference(spark):
    rng = np.random.default_rng(0)
    alphabets = {"aa": "abcde  ", "bb": "cdefgÄ ,", "cc": "aeiouß1 "}
    examples = [
        (lang, "".join(rng.choice(list(letters), 60)))
        for lang, letters in [*alphabets.items()] * 6
    ]
    examples += [examples[0], ("aa", None), (None, "unlabelled")]
    texts = ["".join(rng.choice(list("abcdefgÄiouß "), size)) for size in range(3, 43)]

    def normalized_profile(texts):
        total = sum(reference_trigram_vector(text or "", 256) for text in texts)
        return total / np.linalg.norm(total)

    expected = np.array(
        [
            normalized_profile(text for label, text in examples if label == lang)
            for lang in alphabets
        ]
    )
    train_df = create_local_dataframe(
        spark, examples, "lang string, text string"
    ).repartition(3)
    prototypes = language.fit_prototypes(train_df, dimensions=256, seed=3)
    assert prototypes.languages == tuple(alphabets) and np.allclose(
        prototypes.vectors, expected
    )

    similarities = np.array([expected @ normalized_profile([text]) for text in texts])
    predictions = sorted(
        language.identify_languages(
            make_corpus(spark, enumerate(texts)), prototypes
        ).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        prototypes.languages[best] for best in similarities.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        similarities.max(axis=1, initial=0)
    )


def test_handles_edge_cases_ties_and_long_texts(spark):
    english = "the quick brown fox jumps over the lazy dog"
    german = "der schnelle braune fuchs springt über den hund"
    examples = [
        ("en", english),
        ("twin", english),
        ("de", german),
        (None, "zzz"),
        ("digits", "123"),
        ("none", None),
    ]
    prototypes = language.fit_prototypes(
        create_local_dataframe(spark, examples, "lang string, text string")
    )
    assert prototypes.languages == ("de", "en", "twin")
    texts = [
        english.upper(),
        english * 100 + german * 30_000,
        None,
        "",
        "42 !?",
        "der hund",
        "der hund",
    ]
    predictions = sorted(
        language.identify_languages(
            make_corpus(spark, enumerate(texts)), prototypes
        ).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "en",
        "de",
        "und",
        "und",
        "und",
        "de",
        "de",
    ]
    assert 0.999 < predictions[0].score <= 1 and [
        row.score for row in predictions[2:5]
    ] == [0, 0, 0]


def test_language_is_undetermined_without_training_data(spark):
    empty_df = make_corpus(spark, []).withColumn("lang", F.lit("en"))
    prototypes = language.fit_prototypes(empty_df)
    assert language.identify_languages(
        make_corpus(spark, [(None, "words")]), prototypes
    ).collect() == [(None, "und", 0)]
    assert language.identify_languages(empty_df, prototypes).collect() == []


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    lang_by_doc_id = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = to_rows(queries.language_profiles(spark, sample_dir))
    assert (
        len(predictions) == len(lang_by_doc_id)
        and 0.2 < mean(row["held_out"] for row in predictions) < 0.3
    )
    assert (
        mean(
            row["lang_pred"] == lang_by_doc_id[row["doc_id"]]
            for row in predictions
            if row["held_out"]
        )
        > 0.97
    )
