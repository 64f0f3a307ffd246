"""Tests for the questionnaire jobs and their outputs, checked against a per-patient reference implementation."""

import ast
import math

import pandas as pd
import pytest

from prodrome.jobs import load_job_sql, prepend_ctes
from prodrome.plans import questionnaire
from prodrome.plans.diagnosis import questionnaire_diagnoses
from prodrome.sources.dataset import InputConfig
from prodrome.streaming.patients import stream_evidence_rates
from tests import clinic
from tests.support import (
    list_all_versions,
    assert_same_rows,
    read_csv_report,
    read_json_report,
    to_rows,
    run_sql,
    stop_at,
)


def query_common_table(data_dir, name):
    return to_rows(
        run_sql(data_dir, prepend_ctes(f"-- uses: {name}\nSELECT * FROM {name}"))
    )


def simulate_interview(vectors, initial_evidence, findings, budget):
    asked, confirmed = [initial_evidence], [initial_evidence]
    while len(asked) < min(budget, len(vectors)):
        centroid = [
            sum(column) / len(confirmed)
            for column in zip(*(vectors[code] for code in confirmed))
        ]
        distances = {}
        for code in vectors.keys() - asked:
            norm_product = math.hypot(*centroid) * math.hypot(*vectors[code])
            dot_product = sum(a * b for a, b in zip(centroid, vectors[code]))
            distances[code] = (
                round(1 - dot_product / norm_product, 9) if norm_product else 1
            )
        asked.append(min(sorted(distances), key=distances.get))
        confirmed += [asked[-1]] if asked[-1] in findings else []
    return asked, confirmed


def reference_interviews(data_dir, budget):
    vectors = {
        row["evidence"]: row["rates"]
        for row in query_common_table(data_dir, "rate_vectors")
    }
    return {
        row["id"]: (
            *simulate_interview(
                vectors, row["initial_evidence"], row["found_binary"], budget
            ),
            row["found_binary"],
        )
        for row in query_common_table(data_dir, "patient_cases")
        if row["data_split"] == "validate" and row["initial_evidence"] in vectors
    }


@pytest.mark.parametrize("budget", [1, 7, 500])
def test_replay_matches_reference_interviews(spark, clinic_dir, budget):
    replayed = questionnaire.replay_questionnaire(
        spark, clinic_dir, budget=budget
    ).collect()
    expected = {
        key: (asked, confirmed)
        for key, (asked, confirmed, _) in reference_interviews(
            clinic_dir, budget
        ).items()
    }
    assert {row.patient_id: (row.asked, row.confirmed) for row in replayed} == expected


def test_replay_logs_interviews_and_skipped_patients(spark, clinic_dir, output_dir):
    replayed = questionnaire.replay_questionnaire(
        spark, clinic_dir, output_dir, budget=4
    ).collect()
    log_by_id = {
        int(row["patient_id"]): row
        for row in read_csv_report(output_dir, "interview_log")
    }
    for row in replayed:
        logged = [
            ast.literal_eval(log_by_id[row.patient_id][name])
            for name in ("binary_evidences", "missed_evidences")
        ]
        assert logged == [row.confirmed, row.missed]
    skipped_ids = [
        int(row["patient_id"])
        for row in read_csv_report(output_dir, "set_aside_patients")
    ]
    validation_ids = [
        row["patient_id"]
        for row in clinic.tables()["patients"]
        if row["data_split"] == "validate"
    ]
    assert skipped_ids and sorted([*skipped_ids, *log_by_id]) == sorted(validation_ids)
    most_missed = read_json_report(output_dir, "most_missed")
    assert len(most_missed) == 10
    assert all(
        entry["n_patients"] == sum(entry["evidence"] in row.missed for row in replayed)
        for entry in most_missed
    )


def test_budget_sweep_matches_separate_run_per_budget(spark, clinic_dir, output_dir):
    budgets, expected = [1, 3, 4, 10, 208], []
    for budget in budgets:
        interviews = reference_interviews(clinic_dir, budget)
        rates = {
            key: len(confirmed) / len(findings)
            for key, (_, confirmed, findings) in interviews.items()
            if findings
        }
        diagnoses = questionnaire_diagnoses(spark, clinic_dir, budget=budget).toPandas()
        for model_name, group in diagnoses.assign(
            rate=diagnoses.patient_id.map(rates)
        ).groupby("model_name"):
            misdiagnosed = group[~group.is_matched]
            expected.append(
                {
                    "model_name": model_name,
                    "budget": budget,
                    "n_matched": len(group) - len(misdiagnosed),
                    "n_unmatched": len(misdiagnosed),
                    "error_rate": len(misdiagnosed) / len(group),
                    "mean_hit_rate": group.rate.mean(),
                    "mean_hit_rate_misdiagnosed": misdiagnosed.rate.mean(),
                }
            )
    assert_same_rows(
        questionnaire.question_budget_sweep(
            spark, clinic_dir, output_dir, budgets=budgets
        ),
        expected,
    )
    assert_same_rows(read_json_report(output_dir, "budget_metrics"), expected)

    sweep_pdf = questionnaire.question_budget_sweep(
        spark, clinic_dir, output_dir
    ).toPandas()
    assert "sweep_interviews/v000002" not in list_all_versions(output_dir)
    hit_rates = pd.pivot_table(sweep_pdf, "mean_hit_rate", "budget", "model_name")
    assert hit_rates.shape == (42, 4) and (hit_rates.nunique(axis=1) == 1).all()
    assert hit_rates.random_forest.is_monotonic_increasing


def test_refresh_is_idempotent_with_late_data_and_interruptions(
    spark, tmp_path, output_dir
):
    lines = clinic.tables()["patient_lines"]
    # The initial batch contains one complete file and only the first lines of the others.
    initial_lines = [
        row for row in lines if row["file_name"].endswith("2") or row["line_no"] < 20
    ]
    data_dir = clinic.write_data_dir(tmp_path, patient_lines=initial_lines)
    questionnaire.build_evidence_rates(spark, data_dir, output_dir)
    questionnaire.refresh_evidence_rates(spark, data_dir, output_dir)
    clinic.write_data_dir(tmp_path)
    with stop_at("evidence_rates"):
        questionnaire.refresh_evidence_rates(spark, data_dir, output_dir)
    expected = run_sql(data_dir, load_job_sql(questionnaire.refresh_evidence_rates))
    for _ in range(2):
        assert_same_rows(
            questionnaire.refresh_evidence_rates(spark, data_dir, output_dir), expected
        )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (questionnaire.build_evidence_rates, "evidence_rates"),
        (stream_evidence_rates, "current_rates"),
    ],
)
def test_next_questions_uses_stored_rates_without_patients_table(
    spark, clinic_dir, output_dir, job, name
):
    job(spark, clinic_dir, output_dir)
    input_config = InputConfig(
        clinic_dir,
        tables={"evidence_rates": f"{output_dir}/{name}", "patients": "nowhere"},
    )
    expected = run_sql(clinic_dir, load_job_sql(questionnaire.next_questions))
    assert_same_rows(questionnaire.next_questions(spark, input_config), expected)
