"""Tests for training and applying the complaint-to-question matcher. All complaints are synthetic."""

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from prodrome.operators import matcher, relational
from prodrome.plans.complaint_matching import match_complaints, train_complaint_matcher
from prodrome.runtime import scratch_tables, create_local_dataframe
from prodrome.sources.dataset import InputConfig
from tests import clinic
from tests.support import (
    list_all_versions,
    assert_same_rows,
    read_json_report,
    read_table_rows,
)

CUTOFF = datetime(2024, 3, 1, tzinfo=timezone.utc)
HISTORICAL_COMPLAINTS = [
    ("so itchy", ["E_30", "E_30", "E_999", None]),
    ("so wobbly", ["E_3"]),
    ("so", None),
    (" ", ["E_4"]),
] * 12


def write_consultations_dir(path, train_visits, test_visits):
    rows = [(CUTOFF, *visit) for visit in test_visits] + [
        (CUTOFF - timedelta(microseconds=1), *visit) for visit in train_visits
    ]
    columns = ("consultation_id", "started_at", "complaint", "yes_evidences")
    return clinic.write_data_dir(
        path,
        consultations=[dict(zip(columns, (i, *row))) for i, row in enumerate(rows)],
    )


def to_ranked_lists(ranked_df):
    rankings = {}
    for row in sorted(ranked_df.collect()):
        rankings.setdefault(row.consultation_id, []).append((-row.score, row.evidence))
    assert all(
        ranking == sorted(ranking) and len({code for _, code in ranking}) == 25
        for ranking in rankings.values()
    )
    return rankings


def test_top_ranked_question_meets_hit_rate_target(spark, large_dir, output_dir):
    rankings = to_ranked_lists(train_complaint_matcher(spark, large_dir, output_dir))
    confirmed_by_id = {
        row["consultation_id"]: row["yes_evidences"]
        for row in read_table_rows(large_dir, "consultations")
    }
    hit_rate = np.mean(
        [
            ranking[0][1] in confirmed_by_id[key]
            for key, ranking in rankings.items()
            if confirmed_by_id[key]
        ]
    )
    (report,) = read_json_report(output_dir, "first_question_hits")
    assert hit_rate >= 0.95 and report[
        "share_of_those_with_evidences"
    ] == pytest.approx(hit_rate)
    assert report["n_consultations"] == len(rankings)


def test_learns_synonyms_only_from_visits_before_cutoff(
    spark, tmp_path, output_dir, monkeypatch
):
    complaints = [
        "itchy",
        " ITCHY\n",
        "blah " * 5000 + "wobbly",
        "unseen",
        "🤔",
        None,
        "\t",
        *["unseen"] * 20,
    ]
    data_dir = write_consultations_dir(
        tmp_path / "data",
        HISTORICAL_COMPLAINTS,
        [(text, ["E_4"]) for text in complaints],
    )
    ranked_df = train_complaint_matcher(spark, data_dir, output_dir)
    rankings = to_ranked_lists(ranked_df)
    assert set(rankings) == set(range(len(complaints))) - {5, 6}
    assert rankings[0] == rankings[1] and (rankings[0][0][1], rankings[2][0][1]) == (
        "E_30",
        "E_3",
    )
    assert rankings[3] == rankings[4] and [
        code for score, code in rankings[3] if score
    ] == ["E_3", "E_30"]

    versions_before = list_all_versions(output_dir)
    monkeypatch.setattr(relational, "fits_broadcast", lambda *_: False)
    consultations_config = InputConfig(
        "nowhere", tables={"consultations": f"{data_dir}/consultations.parquet"}
    )
    assert_same_rows(
        match_complaints(
            spark, consultations_config, matcher_dir=output_dir, cutoff="2024-03-01"
        ),
        ranked_df,
        0,
    )
    assert list_all_versions(output_dir) == versions_before


def test_falls_back_to_question_text_without_training_data(spark, tmp_path):
    rankings = to_ranked_lists(
        train_complaint_matcher(
            spark,
            write_consultations_dir(tmp_path, [], [("heat in my toe", []), ("🤔", [])]),
        )
    )
    assert rankings[0][0][1] == "E_30" and rankings[1] == [
        (0, code) for code in sorted(clinic.EVIDENCE_CODES)[:25]
    ]


def test_posting_weights_match_hand_computed_values(spark):
    rows = [("ouch", ["E_1"])] * 27 + [("hello", [])] * 71 + [("any", [])] * 9
    visits_df = create_local_dataframe(
        spark, rows, "text string, confirmed array<string>"
    )
    questions_df = create_local_dataframe(
        spark,
        [("E_1", "pain"), ("E_2", "any pain"), ("E_3", "")],
        "evidence string, text string",
    )
    with scratch_tables(spark) as materialize:
        postings = matcher.learn_postings(
            visits_df, questions_df, materialize
        ).collect()
    # 27 hits out of 27 give a lower bound of 3/4, two thirds of the way from the 1/4 base rate to 1.
    # Nine misses halve the weight of "any".
    expected = {
        ("any", "E_2"): math.log(4) / 2,
        ("", "E_1"): math.log(28) / 2,
        ("", "E_2"): 0,
        ("", "E_3"): 0,
    }
    for code in ("E_1", "E_2"):
        expected |= {("pain", code): math.log(2), ("ouch", code): math.log(2) * 2 / 3}
    assert {
        (row.word, row.evidence): row.weight / 1e6 for row in postings
    } == pytest.approx(expected, abs=1e-6)
