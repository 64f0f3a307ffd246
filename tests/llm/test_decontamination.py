"""Tests for phrase search against a brute-force scan, and for edge cases of the contamination rule."""

import hashlib

import pytest

from prodrome.llm import decontamination, positional_index, queries
from prodrome.operators import relational
from prodrome.runtime import materialize, create_local_dataframe
from tests.llm.corpora import make_corpus, plain_words, make_random_words, text_of
from tests.support import assert_same_rows, run_sql

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def items(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def test_split_words_uses_ascii_rules_only(spark):
    texts = ["ÉTÉ Été_KK a-b\xa0C 12x \U0001f600İ", "", None, "?!"]
    actual = (
        create_local_dataframe(spark, zip(texts), "text string")
        .select(positional_index.split_words("text"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        plain_words(text, WORD_PATTERN) for text in texts
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_finds_all_phrase_occurrences(spark, monkeypatch, broadcast):
    monkeypatch.setattr(relational, "fits_broadcast", lambda *_: broadcast)
    texts = [make_random_words(seed, 150, vocabulary=3) for seed in range(12)]
    random_phrases = [
        make_random_words(50 + size, size, vocabulary=3) for size in range(1, 8)
    ]
    phrases = list(enumerate([*random_phrases, ["w0"] * 4, ["w0", "absent"]]))
    index = materialize(
        positional_index.build_index(make_corpus(spark, enumerate(map(text_of, texts))))
    )
    phrases_df = create_local_dataframe(
        spark, phrases, "phrase_id int, words array<string>"
    )
    matches = (
        positional_index.find_phrases(index, phrases_df, materialize)
        .select("phrase_id", "id", "start")
        .collect()
    )
    assert sorted(map(tuple, matches)) == [
        (phrase_id, doc_id, start)
        for phrase_id, phrase in phrases
        for doc_id, words in enumerate(texts)
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]


def test_proximity_search_matches_within_slop(spark):
    texts = [
        "a b rare c",
        "x a b y rare c",
        "b a rare y c",
        "a y y b rare c",
        "a b rare",
        "a b c a b c a b c",
    ]
    index = materialize(
        positional_index.build_index(make_corpus(spark, enumerate(texts)))
    )
    phrases_df = create_local_dataframe(
        spark, [(1, ["a", "b", "rare", "c"])], "phrase_id int, words array<string>"
    )
    matches = positional_index.find_phrases(index, phrases_df, materialize, slop=1)
    assert sorted(map(tuple, matches.select("id", "start").collect())) == [
        (0, 0),
        (1, 2),
        (2, 0),
    ]


def reference_contamination(text, benchmark):
    words = plain_words(text, WORD_PATTERN)
    matched_positions = set()
    item_ids = set()
    for item_id, item in benchmark:
        item = plain_words(item, WORD_PATTERN)
        for window in (
            item[offset : offset + 13]
            for offset in range(max(len(item) - 12, 1))
            if item
        ):
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    matched_positions.update(range(start, start + len(window)))
                    item_ids.add(str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(item_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def test_report_matches_brute_force_reference(spark):
    # With a two-word vocabulary, windows match by chance, overlap, and belong to several items.
    benchmark = [
        (size, text_of(make_random_words(100 + size, size, vocabulary=2)))
        for size in (0, 9, 11, 12, 13, 14, 20, 40)
    ]
    texts = [
        ", ".join(make_random_words(seed, 12 * seed, vocabulary=2)).upper()
        for seed in range(50)
    ] + [None]
    report = decontamination.contamination_report(
        make_corpus(spark, enumerate(texts)), items(spark, benchmark)
    )
    expected = [
        (doc_id, *reference_contamination(text, benchmark))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(map(tuple, report.drop("key").collect())) == expected
    assert {(row[2] > 0, row[4]) for row in expected} == {
        (False, False),
        (True, False),
        (True, True),
    }


def test_report_counts_matched_words_once_and_flags_at_five_percent(spark):
    item = make_random_words(1, 30)
    filler = make_random_words(2, 60_000)
    benchmark = [(10, text_of(item))] * 2 + [
        (9, text_of(item[:13])),
        (3, "Short, ONE!"),
        (4, None),
        (5, "?"),
    ]
    rows = [
        (1, text_of(item[:13], filler[:247])),
        (2, text_of(item[:13], filler[:248])),
        (3, text_of(item[1:13], ["x"], item[14:26])),
        (4, text_of(filler, item[5:25])),
        (5, "short-one short one"),
        (5, "short-one short one"),
        (5, "short"),
        (None, "no name"),
        (6, None),
        (7, ""),
    ]
    docs = make_corpus(spark, rows)
    benchmark = items(spark, [*benchmark, (None, "no name")])
    report = decontamination.contamination_report(docs, benchmark).drop("key")
    expected = [
        (1, 260, 13, ["10", "9"], True),
        (2, 261, 13, ["10", "9"], False),
        (3, 25, 0, [], False),
        (4, 60_020, 20, ["10"], False),
        (5, 4, 4, ["3"], True),
        (5, 4, 4, ["3"], True),
        (5, 1, 0, [], False),
        (None, 2, 2, [], True),
        (6, 0, 0, [], False),
        (7, 0, 0, [], False),
    ]
    assert_same_rows(report, [dict(zip(report.columns, row)) for row in expected])
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("rows, benchmark", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, benchmark):
    assert decontamination.drop_contaminated(
        make_corpus(spark, rows), items(spark, benchmark)
    ).count() == len(rows)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        sample_dir, queries.load_query_sql(queries.benchmark_contamination)
    )
    assert any(expected["contaminated"].to_pylist())
    assert hashlib.sha256().hexdigest() in expected["items_sha256"].to_pylist()
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)
