"""Test anchor chaining against all-pairs dynamic programming, and span removal against a full n-gram index."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prodrome.llm import (
    chain_alignment,
    chaining,
    passage_search,
    passages,
    queries,
    seeds,
)
from prodrome.llm.chaining import Anchor
from tests.llm.corpora import make_corpus, plain_words, make_random_words, text_of
from tests.support import assert_same_rows, to_rows, read_table_rows, with_settings

POSITIONS = st.integers(0, 60)
ANCHORS = st.lists(
    st.builds(Anchor, POSITIONS, POSITIONS, st.integers(1, 9)), min_size=1, max_size=25
)


def gap(before, after):
    skipped = (
        after.start - before.start - before.size,
        after.origin - before.origin - before.size,
    )
    return sum(skipped) if min(skipped) >= 0 else None


def find_exact_duplicate_words(rows):
    """Return each document's word positions covered by a 50-gram that also occurs in a document with a lower ID."""
    first_doc_by_ngram, duplicate_positions = {}, {}
    for doc_id, text in sorted(rows):
        words = plain_words(text)
        first_doc_ids = [
            first_doc_by_ngram.setdefault(hash(tuple(words[i : i + 50])), doc_id)
            for i in range(len(words) - 49)
        ]
        duplicate_starts = [
            i for i, first_doc_id in enumerate(first_doc_ids) if first_doc_id < doc_id
        ]
        duplicate_positions[doc_id] = {
            position
            for start in duplicate_starts
            for position in range(start, start + 50)
        }
    return duplicate_positions


def get_removed_word_positions(row):
    return {
        span["first_word"] + offset
        for span in row["removed"]
        for offset in range(span["n_words"])
    }


@given(ANCHORS)
@settings(deadline=None, database=None)
def test_first_chain_is_optimal_and_chains_partition_anchors(anchors):
    best_scores = {}
    for anchor in sorted(anchors):
        gains = [
            score - 0.25 * gap(previous, anchor)
            for previous, score in best_scores.items()
            if gap(previous, anchor) is not None
        ]
        best_scores[anchor] = anchor.size + max([0, *gains])
    chains = list(chaining.chain_anchors(anchors, gap_cost=0.25))
    scores = [
        sum(anchor.size for anchor in chain) - 0.25 * sum(map(gap, chain, chain[1:]))
        for chain in chains
    ]
    assert (
        scores[0]
        == max(best_scores.values())
        == chaining.score(chains[0], gap_cost=0.25)
    )
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)


def test_alignment_spans_small_edits_and_stops_at_unrelated_text():
    source = list(range(100))
    text = [
        -1,
        -2,
        *source[10:30],
        -3,
        *source[31:50],
        *source[52:70],
        -4,
        -5,
        *source[70:90],
        *range(-40, -10),
    ]
    (runs,) = chain_alignment.align(
        text, source, [Anchor(25, 33, 7), Anchor(44, 54, 7)], max_edit=8
    )
    assert [i for run in runs for i in range(run.start, run.stop)] == [
        *range(2, 22),
        *range(23, 60),
        *range(62, 82),
    ]
    assert list(chain_alignment.passages(runs, 50, 0.8)) == [(2, 82, False)]


@given(*[st.lists(st.integers(0, 3), max_size=12)] * 2)
@settings(deadline=None, database=None)
def test_gap_alignment_minimizes_edit_distance(left, right):
    distances = list(range(len(right) + 1))
    for left_word in left:
        previous_row = distances
        distances = [distances[0] + 1]
        for i, right_word in enumerate(right):
            distances.append(
                min(
                    previous_row[i] + (left_word != right_word),
                    previous_row[i + 1] + 1,
                    distances[i] + 1,
                )
            )
    text, source = [8, *left, 9], [8, *right, 9]
    (runs,) = chain_alignment.align(
        text, source, [Anchor(0, 0, 1), Anchor(len(left) + 1, len(right) + 1, 1)], 99
    )
    assert all(
        text[run.start : run.stop] == source[run.origin : run.source_stop]
        for run in runs
    )
    edit_counts = [
        max(run.start - previous.stop, run.origin - previous.source_stop)
        for previous, run in zip(runs, runs[1:])
    ]
    assert sum(edit_counts) == distances[-1]


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(1, 12)), min_size=1, max_size=20)
)
@settings(deadline=None, database=None)
def test_passages_cover_all_spans_meeting_match_and_identity_thresholds(gaps_and_sizes):
    runs = []
    for gap_size, size in gaps_and_sizes:
        start = gap_size + (runs[-1].stop if runs else 0)
        runs.append(Anchor(start, start, size))
    expected = set()
    for first, stop in combinations(range(len(runs) + 1), 2):
        n_matches = sum(run.size for run in runs[first:stop])
        span = range(runs[first].start, runs[stop - 1].stop)
        expected.update(
            span if n_matches >= 15 and 5 * n_matches >= 4 * len(span) else ()
        )
    assert {
        i
        for start, stop, _ in chain_alignment.passages(runs, 15, 0.8)
        for i in range(start, stop)
    } == expected


@given(st.lists(st.integers(0, 2), min_size=11, max_size=11), st.integers(0, 99))
@settings(deadline=None, database=None)
def test_eleven_shared_words_yield_a_common_seed_in_any_context(shared, seed):
    def select_seed_offsets(before, after):
        codes = np.array([*before, *shared, *after])
        return set(
            seeds.select_short_seeds(
                seeds.kmer_hashes(codes, 4), len(codes) - 3 - np.arange(len(codes))
            )
            - len(before)
        )

    assert select_seed_offsets([], []) and select_seed_offsets(
        [], []
    ) <= select_seed_offsets(*np.random.default_rng(seed).integers(9, size=(2, 20)))


def test_removes_exact_and_fuzzy_duplicate_spans_and_keeps_unique_text(spark):
    shared = make_random_words(1, 120)
    unique = [make_random_words(10 + i, 40) for i in range(20)]
    fuzzy = [f"typo{i}" if i % 24 == 12 else word for i, word in enumerate(shared)]
    long_doc = make_random_words(2, 40_000)
    rows = [
        (1, text_of(unique[0], shared, unique[1])),
        (
            2,
            "Éa\n"
            + text_of(unique[2], map(str.upper, shared[:50]))
            + "\n\n"
            + text_of(unique[3]),
        ),
        (3, text_of(unique[4], shared[:49], unique[5])),
        (4, text_of(unique[6], fuzzy, unique[7])),
        (5, text_of(shared[:60], unique[8], shared[60:])),
        (6, text_of(unique[0], shared, unique[1])),
        (7, text_of(unique[9], unique[10], unique[9], unique[10])),
        (8, text_of(long_doc)),
        (9, text_of(unique[11], long_doc[39_000:])),
        (9, text_of(unique[11], long_doc[39_000:])),
        (None, text_of(shared, unique[12])),
        (10, None),
        (11, ""),
    ]
    docs_df = make_corpus(spark, rows)
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        report = to_rows(passages.duplicate_span_report(docs_df))
    assert len(report) == len(rows)
    assert {row["doc_id"]: row["text"] for row in report} == dict(rows) | {
        2: "Éa\n" + text_of(unique[2], unique[3]),
        4: text_of(unique[6], unique[7]),
        5: text_of(unique[8], [""]),
        6: "",
        9: text_of(unique[11], [""]),
        None: text_of(unique[12]),
    }
    (fuzzy_span,) = next(row["removed"] for row in report if row["doc_id"] == 4)
    assert (
        fuzzy_span["first_word"],
        fuzzy_span["n_words"],
        fuzzy_span["source_doc_id"],
    ) == (40, 120, 1)

    deduplicated_df = passages.remove_duplicate_spans(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_texts = {
        row["doc_id"]: row["text"] for row in report if row["doc_id"] != 6
    }
    assert {row.doc_id: row.text for row in deduplicated_df.collect()} == expected_texts


def test_finds_passage_whose_seeds_first_occur_in_other_documents(spark):
    passage = make_random_words(3, 60)
    periodic_words = make_random_words(4, 3) * 40
    fragments = [
        (i, text_of(make_random_words(100 + i, 5), passage[i : i + 18]))
        for i in range(43)
    ]
    later_rows = list(
        enumerate(
            map(
                text_of,
                [
                    passage,
                    make_random_words(5, 9) + passage,
                    periodic_words,
                    periodic_words,
                ],
            ),
            50,
        )
    )
    report = to_rows(
        passages.duplicate_span_report(
            make_corpus(spark, random.Random(0).sample(fragments + later_rows, 47))
        )
    )
    assert {
        row["doc_id"]: row["n_removed_words"] for row in report if row["removed"]
    } == {51: 60, 53: 120}


def find_fuzzy_duplicate_words(text, source):
    """Return word positions in ungapped alignments with 50+ matches, identity >= 0.8 and four matches at each end."""
    duplicate_positions = set()
    for shift in range(-len(text), len(source)):
        is_match = [
            0 <= i + shift < len(source) and word == source[i + shift]
            for i, word in enumerate(text)
        ]
        seed_starts = [i for i in range(len(text)) if sum(is_match[i : i + 4]) == 4]
        for first, last in combinations(seed_starts, 2):
            if sum(is_match[first : last + 4]) >= max(50, 0.8 * (last + 4 - first)):
                duplicate_positions.update(range(first, last + 4))
    return duplicate_positions


def test_removal_of_densely_edited_passages_matches_brute_force(spark):
    rows, expected = [], {}
    for case_id, (period, size, _) in enumerate(
        product(range(5, 13), (60, 100), range(4))
    ):
        passage = make_random_words(1000 + case_id, size // period * period + 4)
        edited_copy = [
            f"typo{i}" if i % period == period - 1 else word
            for i, word in enumerate(passage)
        ]
        source = make_random_words(2000 + case_id, 9) + passage
        text = (
            make_random_words(3000 + case_id, 20)
            + edited_copy
            + make_random_words(4000 + case_id, 20)
        )
        rows += [(case_id, text_of(source)), (100 + case_id, text_of(text))]
        expected |= {
            case_id: set(),
            100 + case_id: find_fuzzy_duplicate_words(text, source),
        }
    actual = {
        row["doc_id"]: get_removed_word_positions(row)
        for row in to_rows(passages.duplicate_span_report(make_corpus(spark, rows)))
    }
    assert sum(map(bool, actual.values())) == sum(map(bool, expected.values())) == 64
    assert actual == expected


def test_matches_edited_copy_to_source_despite_earlier_fragments(spark):
    passage = make_random_words(6, 80)
    other_passage = make_random_words(7, 60)
    fragments = [
        make_random_words(200 + i, 5) + (passage[:49], passage[31:])[i % 2]
        for i in range(100)
    ]
    copies = [passage, [*passage[:39], "typo", *passage[40:]]]
    # The last text overlaps two sources; the words only the second source covers also occur in many fragments.
    overlapping = [
        other_passage,
        other_passage[30:] + passage[:25],
        other_passage + ["typo", *passage[1:25]],
    ]
    rows = list(enumerate(map(text_of, fragments + copies + overlapping)))
    report = to_rows(passages.duplicate_span_report(make_corpus(spark, rows)))
    assert {
        row["doc_id"]: row["n_removed_words"] for row in report if row["removed"]
    } == {101: 80, 104: 85}


def has_matching_passage(text, source):
    """Return whether any local alignment has at least 50 matches and at least four matches per edit."""
    # Track the best alignment score for each end position in the source and each match count (capped at 50).
    gap_costs = 4.0 * np.arange(len(source) + 1)[:, None]
    scores = np.full((len(source) + 1, 51), -np.inf)
    for word in text:
        scores[:, 0] = 0
        match_scores = (
            np.column_stack(
                [
                    scores[:-1, 0] - np.inf,
                    scores[:-1, :49],
                    scores[:-1, 49:].max(axis=1),
                ]
            )
            + 1
        )
        diagonal = np.where(
            (np.array(source) == word)[:, None], match_scores, scores[:-1] - 4
        )
        scores = scores - 4
        scores[1:] = np.maximum(scores[1:], diagonal)
        scores = np.maximum.accumulate(scores + gap_costs) - gap_costs
        if scores[:, 50].max() >= 0:
            return True
    return False


def test_recall_against_full_alignment_is_high_under_random_edits(
    spark, record_property
):
    rng, rows, expected_by_scenario = random.Random(5), [], {}
    scenarios = list(
        product([(60, 6), (64, 12), (80, 12), (100, 15), (100, 20), (100, 30)], (1, 3))
    )
    for case_id, (((size, n_edits), n_edit_types), _) in enumerate(
        product(scenarios, range(50))
    ):
        passage = make_random_words(5000 + case_id, size)
        edited_copy = [[word] for word in passage]
        for i in rng.sample(range(size), n_edits):
            edited_copy[i] = [[f"typo{i}"], [], [f"typo{i}", passage[i]]][
                rng.randrange(n_edit_types)
            ]
        source = make_random_words(6000 + case_id, 9) + passage
        text = sum(
            edited_copy, make_random_words(7000 + case_id, 9)
        ) + make_random_words(8000 + case_id, 9)
        rows += [(case_id, text_of(source)), (1000 + case_id, text_of(text))]
        if has_matching_passage(text, source):
            expected_by_scenario.setdefault((size, n_edits, n_edit_types), set()).add(
                1000 + case_id
            )
    detected_ids = {
        row["doc_id"]
        for row in to_rows(passages.find_duplicate_spans(make_corpus(spark, rows)))
    }
    assert (
        detected_ids <= set().union(*expected_by_scenario.values())
        and len(detected_ids) > 450
    )
    recalls = {
        scenario: (len(detected_ids & expected_ids), len(expected_ids))
        for scenario, expected_ids in expected_by_scenario.items()
    }
    record_property("recalls", recalls)
    assert all(
        n_detected >= 0.9 * n_expected for n_detected, n_expected in recalls.values()
    )


def test_finds_source_despite_many_heavily_edited_variants(spark, record_property):
    rng, rows, expected_by_scenario = random.Random(6), [], {}

    def make_variant(passage, n_edits):
        edit_positions = set(rng.sample(range(len(passage)), n_edits))
        return [
            f"typo{rng.randrange(10**9)}" if i in edit_positions else word
            for i, word in enumerate(passage)
        ]

    for case_id, (n_variants, n_edits, _) in enumerate(
        product((3, 20, 100), (5, 15), range(20))
    ):
        passage = make_random_words(9000 + case_id, 100)
        rows += [
            *(make_variant(passage, 40) for _ in range(n_variants)),
            passage,
            make_variant(passage, n_edits),
        ]
        expected_by_scenario.setdefault((n_variants, n_edits), set()).add(len(rows) - 1)
    detected_ids = {
        row["doc_id"]
        for row in to_rows(
            passages.find_duplicate_spans(
                make_corpus(spark, enumerate(map(text_of, rows)))
            )
        )
    }
    recalls = {
        scenario: len(detected_ids & expected_ids) / len(expected_ids)
        for scenario, expected_ids in expected_by_scenario.items()
    }
    record_property("recalls", recalls)
    assert min(recalls.values()) >= 0.9, recalls


def test_merging_short_matches_across_long_insertion_requires_chaining(spark):
    rows, expected = [], {}
    for case_id, n_words in enumerate((9, 15, 22, 23, 40)):
        left, right, inserted = (
            make_random_words(300 + 3 * case_id + i, size)
            for i, size in enumerate((45, 45, n_words))
        )
        rows += [
            (case_id, text_of(left, right)),
            (10 + case_id, text_of(left, inserted, right)),
        ]
        expected |= {10 + case_id: 90 + n_words} if n_words <= 22 else {}
    report = to_rows(passages.duplicate_span_report(make_corpus(spark, rows)))
    assert {
        row["doc_id"]: row["n_removed_words"] for row in report if row["removed"]
    } == expected

    source = list(range(90))
    (single_anchor_runs,) = chain_alignment.align(
        [*source[:45], *[-1] * 9, *source[45:]], source, [Anchor(0, 0, 45)], 24
    )
    assert single_anchor_runs == [Anchor(0, 0, 45)]


def test_keeps_unique_text_between_two_long_duplicate_spans(spark):
    left = make_random_words(20, 400)
    right = make_random_words(21, 400)
    unique = make_random_words(22, 30)
    deduplicated_df = passages.remove_duplicate_spans(
        make_corpus(
            spark, [(1, text_of(left, right)), (2, text_of(left, unique, right))]
        )
    )
    assert deduplicated_df.filter("doc_id = 2").first().text == text_of(unique, [""])


@pytest.fixture
def alignments(monkeypatch):
    """Record the number of candidates aligned in each search pass."""
    counts = []
    original_aligned = passage_search._aligned

    def count_and_align(chained_df, *args):
        counts.append(sum(len(row["candidates"]) for row in to_rows(chained_df)))
        return original_aligned(chained_df, *args)

    monkeypatch.setattr(passage_search, "_aligned", count_and_align)
    return counts


def test_alignment_count_scales_linearly_with_templated_documents(spark, alignments):
    header = make_random_words(30, 45)
    footer = make_random_words(31, 45)
    rows = [
        (
            doc_id,
            text_of(header, make_random_words(400 + doc_id, 30 + doc_id % 9), footer),
        )
        for doc_id in range(400)
    ]
    for n_docs in (200, 400):
        assert passages.find_duplicate_spans(
            make_corpus(spark, rows[:n_docs])
        ).isEmpty()
    assert 199 <= sum(alignments[:2]) <= 4 * 200 and sum(alignments[2:]) <= 2.2 * sum(
        alignments[:2]
    )


def test_deduplicates_long_run_of_one_word_with_few_alignments(spark, alignments):
    deduplicated_df = passages.remove_duplicate_spans(
        make_corpus(spark, [(1, "la " * 70), (2, "la " * 50_000 + "end")])
    )
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        1: "la " * 70,
        2: "end",
    }
    assert sum(alignments) <= 50_000 // 25


def test_results_are_unaffected_by_frequent_seeds_and_partitioning(spark):
    shared = make_random_words(40, 70)
    rows = [
        (doc_id, text_of(make_random_words(500 + doc_id, 20), shared[doc_id % 7 :]))
        for doc_id in range(60)
    ]
    multi_partition_rows, single_partition_rows = (
        to_rows(passages.find_duplicate_spans(make_corpus(spark, rows, partitions)))
        for partitions in (7, 1)
    )
    assert_same_rows(multi_partition_rows, single_partition_rows)
    actual = sorted(
        (row["doc_id"], row["first_word"], row["n_words"], row["source_doc_id"])
        for row in single_partition_rows
    )
    assert actual == [(doc_id, 20, 70 - doc_id % 7, 0) for doc_id in range(1, 60)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_is_unchanged(spark, rows):
    assert (
        sorted(
            (row.doc_id, row.text)
            for row in passages.remove_duplicate_spans(
                make_corpus(spark, rows)
            ).collect()
        )
        == rows
    )


def test_query_removes_all_exact_duplicate_spans_with_high_precision(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    texts = dict(rows)
    expected = find_exact_duplicate_words(rows)
    report = to_rows(queries.repeated_passages(spark, sample_dir))
    assert len(report) == len(rows) and sum(map(len, expected.values())) > 10_000
    for row in report:
        removed_positions = get_removed_word_positions(row)
        assert (
            removed_positions >= expected[row["doc_id"]]
            and len(removed_positions) == row["n_removed_words"]
        )
        remaining_words = [
            word
            for i, word in enumerate(plain_words(texts[row["doc_id"]]))
            if i not in removed_positions
        ]
        assert plain_words(row["text"]) == remaining_words
        for span in row["removed"]:
            span_words = plain_words(texts[row["doc_id"]])[span["first_word"] :][
                : span["n_words"]
            ]
            source_words = set(plain_words(texts[span["source_doc_id"]]))
            assert len(span_words) < 50 or sum(
                word in source_words for word in span_words
            ) >= 0.8 * len(span_words)
