"""Tests for jobs against hand-computed results on a small synthetic dataset.

Among the training patients, the binary evidence codes have these rates for (Ache, Burn, Cold):
E_1 (1, 0, 0), E_2 (1/2, 1, 0), E_3 and E_10 both (0, 1, 0), and E_4 (0, 0, 1).
"""

import json
import math

import pytest

from prodrome.jobs import discover_jobs
from tests import clinic
from tests.support import assert_same_rows

ACHE = "Ache"
BURN = "Burn"
COLD = "Cold"
NA = "NA"
TREE = "decision_tree"
FOREST = "random_forest"
BOOST = "gradient_boost"
LOGISTIC = "logistic_regression"


def records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def scores(**probabilities):
    return [
        {"disease": disease, "probability": probability}
        for disease, probability in probabilities.items()
    ]


def make_unit_vector(index):
    return [float(i == index) for i in range(32)]


TABLES = {
    "evidence_catalog": records(
        "evidence data_type question_en question_vector possible_values default_value",
        ("E_1", "B", "Pain?", make_unit_vector(1)),
        ("E_2", "B", "Heat?", make_unit_vector(2)),
        ("E_3", "B", None, make_unit_vector(3)),
        ("E_10", "B", "Blisters?", None),
        ("E_4", "B", "Cough?", make_unit_vector(4)),
        ("E_5", "C", "How bad?", None, "[0, 1, 2]", "0"),
    ),
    "condition_catalog": records(
        "condition_name severity in_scope symptoms antecedents",
        (ACHE, 3, True, '{"E_1": {}, "E_9": {}}', '{"E_1": {}, "E_4": {}}'),
        (BURN, 1, True, "{broken", None),
        (COLD, None, False, "{}", '{"E_4": {}}'),
    ),
    "patients": records(
        "patient_id data_split age sex pathology evidences initial_evidence differential_diagnosis",
        (
            1,
            "train",
            10,
            "M",
            ACHE,
            "['E_1', 'E_2', 'E_5_@_2', 'E_5_@_1']",
            "E_1",
            "[['Ache', 1]]",
        ),
        (2, "train", None, "m", ACHE, "['E_1']", "E_2", "[['Ache', 1], ['Gout', 1]]"),
        (3, "train", 30, "F", BURN, "['E_2', 'E_3', 'E_10']", "E_3", "[['Burn', 1]]"),
        (4, "train", 0, "F", COLD, "['E_4']", "E_4", "[['Cold', 0."),
        (
            11,
            "validate",
            40,
            "F",
            ACHE,
            "['E_1', 'E_2']",
            "E_1",
            "[['Ache', 2], ['Burn', 1], ['Cold', 1]]",
        ),
        (
            12,
            "validate",
            50,
            "M",
            BURN,
            "[E_2, E_3, E_10, E_4]",
            "E_2",
            "[['Ache', 99], ['Burn', 1], ['Cold', 0]]",
        ),
        (
            13,
            "validate",
            -1,
            "F",
            None,
            None,
            None,
            "[['Ache', 0], ['Burn', 0], ['Cold', 0]]",
        ),
    ),
    "questionnaire_log": records(
        "patient_id initial_evidence binary_evidences",
        (11, "E_1", "['E_1', 'E_1']"),
        (12, "E_3", "['E_2']"),
        (13, "E_1", "[]"),
        (99, None, "['E_4', 'E_5_@_1']"),
    ),
    "saved_differentials": records(
        "patient_id run_name scores",
        (11, "full", scores(Ache=0.01, Burn=0.001, Cold=0.009)),
        (12, "full", scores(Ache=0.005, Burn=0.5, Cold=0.5)),
        (13, "full", scores(Ache=clinic.NAN, Burn=0.0009)),
        (99, "full", scores(Ache=1.0)),
    ),
    "saved_scores": records(
        "model_name patient_id run_name pathology scores",
        (TREE, 11, "full", ACHE, scores(Burn=0.5, Ache=0.5)),
        (TREE, 11, "questionnaire", ACHE, scores(Ache=0.49)),
        (TREE, 12, "full", BURN, scores(Ache=clinic.NAN, Burn=0.9)),
        (TREE, 12, "questionnaire", BURN, scores(Ache=0.6, Burn=None)),
        (TREE, 13, "full", None, scores(Burn=0.15)),
        (TREE, 13, "questionnaire", None, None),
        (TREE, 14, "full", COLD, []),
        (TREE, 14, "questionnaire", COLD, scores(Burn=1.0)),
        (TREE, 15, "questionnaire", BURN, scores(Ache=0.7)),
        (TREE, 16, "questionnaire", BURN, []),
        (TREE, 17, "full", ACHE, scores(Burn=0.55)),
    ),
    "consultations": records(
        "consultation_id age sex complaint_vector yes_evidences",
        (1, " 20 ", "m", make_unit_vector(3), ["E_1", "E_2"]),
        (2, "20", "M", None, None),
        (3, "twenty", "f", make_unit_vector(4), ["E_4"]),
    ),
    "model_weights": records(
        "model_name disease feature weight",
        (LOGISTIC, ACHE, "(Intercept)", -1.0),
        (LOGISTIC, ACHE, "E_1", 2.0),
        (LOGISTIC, ACHE, "E_2", -2.0),
        (LOGISTIC, ACHE, "SEX", 1.0),
        (LOGISTIC, ACHE, "E_4", 5.0),
    ),
    "model_trees": records(
        "model_name disease tree_no node_no feature threshold node_value",
        (TREE, BURN, 1, 1, "E_2", 0.5, 0.25),
        (TREE, BURN, 1, 2, None, 0.0, 0.0),
        (TREE, BURN, 1, 3, "E_3", 0.5, 0.5),
        (TREE, BURN, 1, 6, None, 0.0, 0.75),
        (TREE, BURN, 1, 7, None, 0.0, 0.25),
    ),
}


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    default_dir = clinic.write_data_dir(tmp_path_factory.mktemp("by_hand"), **TABLES)

    def assert_job_output(job_name, *expected, where="true", tables=None, **job_kwargs):
        data_dir = (
            clinic.write_data_dir(tmp_path_factory.mktemp("changed"), **TABLES | tables)
            if tables
            else default_dir
        )
        result_df = discover_jobs()[job_name](spark, data_dir, **job_kwargs).filter(
            where
        )
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_job_output


def test_audit_counts_each_issue_type(check):
    check(
        "audit_patient_records",
        ("train", "age", 1, 1 / 4, 2),
        ("train", "sex", 1, 1 / 4, 2),
        ("train", "pathology", 0, 0.0, None),
        ("train", "no_findings", 0, 0.0, None),
        ("train", "dropped_tokens", 1, 1 / 4, 1),
        ("train", "initial_evidence", 1, 1 / 4, 2),
        ("train", "no_differential", 1, 1 / 4, 4),
        ("train", "unknown_diagnosis", 1, 1 / 4, 2),
        *(
            ("validate", issue, 1, 1 / 3, 13)
            for issue in ("age", "pathology", "no_findings", "initial_evidence")
        ),
        where="data_split = 'train' OR n_patients > 0",
    )


def test_catalog_check_prefers_symptoms_and_ignores_malformed_json(check):
    check(
        "catalog_evidence_check",
        (ACHE, "E_1", "symptom", 2, 1.0),
        (ACHE, "E_9", "symptom", 0, 0.0),
        (ACHE, "E_4", "antecedent", 0, 0.0),
        (ACHE, "E_2", "unlisted", 1, 0.5),
        (ACHE, "E_5", "unlisted", 1, 0.5),
        *((BURN, code, "unlisted", 1, 1.0) for code in ("E_2", "E_3", "E_10")),
        (COLD, "E_4", "antecedent", 1, 1.0),
    )


def test_cross_products_treat_null_age_as_zero_and_use_first_scale_value(check):
    check(
        "design_cross_products",
        ("(Intercept)", "AGE", 2, 40.0),
        ("AGE", "AGE", 2, 1000.0),
        ("AGE", "E_1", 1, 10.0),
        ("AGE", "E_10", 1, 30.0),
        ("AGE", "E_2", 2, 40.0),
        ("AGE", "E_3", 1, 30.0),
        ("AGE", "E_5", 1, 20.0),
        ("AGE", "SEX", 1, 10.0),
        where="'AGE' IN (predictor_a, predictor_b)",
    )


def test_severity_override_adds_diseases_at_or_above_lower_threshold(check):
    # The ground-truth sets are {Ache, Burn, Cold}, {Ache, Burn} with Burn at exactly 0.01, and the empty set.
    check(
        "severity_override_sweep",
        ("full", 0, 3, 3 / 3, 2 / 3, (1 / 3 + 1 / 2) / 2, (1 + 1 / 2) / 2),
        ("full", 1, 3, 4 / 3, 2 / 3, (2 / 3 + 1 / 2) / 2, (1 + 1 / 2) / 2),
        ("full", 5, 3, 5 / 3, 2 / 3, (2 / 3 + 1) / 2, (1 + 2 / 3) / 2),
        limits=[0, 1, 5],
    )


def test_metrics_break_ties_by_name_and_respect_actual_threshold(check):
    undefined_row = (13, "full", 0, 0, None, None, None)
    check(
        "differential_metrics",
        (11, "full", 1, 1, 2 / 3, 1.0, 1.0),
        (12, "full", 1, 1, 1 / 2, 1 / 2, 1.0),
        undefined_row,
    )
    high_threshold_rows = (11, "full", 1, 1, 1.0, 1 / 2, 1.0), (
        12,
        "full",
        1,
        1,
        0.0,
        0.0,
        None,
    )
    check(
        "differential_metrics",
        *high_threshold_rows,
        undefined_row,
        actual_threshold=0.5,
    )


def test_ranking_by_recall_sorts_nulls_last(check):
    check(
        "rank_patients_by_recall",
        (11, 1, 1 / 3, [BURN, COLD], 1),
        (12, 2, 1 / 2, [ACHE], 0),
        (13, 3, None, [], 0),
    )


def test_positive_threshold_is_inclusive(check):
    check(
        "positive_threshold_sweep",
        (TREE, "full", 15, 3, 0, 1, 1, 2 / 5),
        (TREE, "full", 50, 4, 0, 0, 1, 1 / 5),
        (TREE, "full", 55, 3, 1, 0, 1, 2 / 5),
        (TREE, "full", 95, 2, 3, 0, 0, 3 / 5),
        where="run_name = 'full' AND threshold_pct IN (15, 50, 55, 95)",
    )


def test_neighbourhoods_have_incoming_edges_only_for_misclassified_diseases(check):
    edges = [
        (ACHE, NA, 1.0),
        (BURN, ACHE, 0.66667),
        (BURN, NA, 0.33333),
        (NA, BURN, 1.0),
    ]
    check(
        "confusion_neighbourhoods",
        (TREE, "full", ACHE, ACHE, BURN, "out", 1.0),
        *(
            (TREE, "questionnaire", actual, actual, predicted, "out", weight)
            for actual, predicted, weight in edges
        ),
        *(
            (TREE, "questionnaire", predicted, actual, predicted, "in", weight)
            for actual, predicted, weight in edges
        ),
    )


def test_degraded_cases_include_no_disease_label_and_skip_unpaired_rows(check):
    check(
        "degraded_cases",
        (11, TREE, ACHE, NA, "E_1", "['E_1', 'E_1']"),
        (12, TREE, BURN, ACHE, "E_3", "['E_2']"),
        (14, TREE, NA, BURN, None, None),
    )
    counts = (
        (TREE, ACHE, 1, 1, 0, 1, 0, 1),
        (TREE, BURN, 1, 1, 0, 1, 0, 2),
        (TREE, NA, 2, 2, 1, 1, 0, 3),
    )
    check("degraded_pathology_counts", *counts)
    check(
        "degraded_initial_evidences",
        (TREE, 1, "E_1", "Pain?", 1, 2),
        (TREE, 2, "E_3", "E_3", 1, 1),
    )


def test_error_shift_report_sorts_codes_lexicographically(check):
    check(
        "error_shift_report",
        (TREE, ACHE, "missed", "E_2", 1, 1, "Heat?"),
        (TREE, ACHE, "initial", "E_1", 1, 1, "Pain?"),
        (TREE, BURN, "missed", "E_10", 1, 1, "Blisters?"),
        (TREE, BURN, "missed", "E_3", 2, 1, "E_3"),
        (TREE, BURN, "missed", "E_4", 3, 1, "Cough?"),
        (TREE, BURN, "initial", "E_3", 1, 1, "E_3"),
    )


def test_hit_rate_is_undefined_for_patient_without_findings(check):
    check("hit_rate_by_outcome", (TREE, 3, 2, (1 / 2 + 1 / 4) / 2, (1 / 2 + 1 / 4) / 2))


def test_next_question_is_nearest_with_ties_broken_by_code(check):
    check(
        "next_questions",
        (11, "E_2", "Heat?", 1 - 1 / math.sqrt(5)),
        (12, "E_10", "Blisters?", 1 - 2 / math.sqrt(5)),
        (99, "E_1", "Pain?", 1.0),
    )
    chains = {
        11: ["E_2", "E_10", "E_3", "E_4"],
        12: ["E_10", "E_3", "E_1", "E_4"],
        99: ["E_1", "E_2", "E_10", "E_3"],
    }
    check(
        "question_chains",
        *(
            (patient_id, step, code)
            for patient_id in chains
            for step, code in enumerate(chains[patient_id], 2)
        ),
    )


def test_run_comparison_retains_patient_without_interview(check):
    check(
        "compare_prediction_runs",
        (11, TREE, ACHE, BURN, BURN, "both_wrong", "E_1", []),
        (12, TREE, BURN, NA, BURN, "improved", "E_2", ["E_3", "E_4"]),
        (13, TREE, NA, NA, None, "unpaired", None, None),
        where=f"model_name = '{TREE}'",
        budget=2,
    )


def test_pathology_frequency_excludes_null_pathology(check):
    check(
        "pathology_frequency",
        ("train", ACHE, 2, 1 / 2, True, 1),
        ("train", BURN, 1, 1 / 4, True, 2),
        ("train", COLD, 1, 1 / 4, False, 3),
        ("validate", ACHE, 1, 1 / 2, True, 1),
        ("validate", BURN, 1, 1 / 2, True, 2),
    )


def test_top_values_count_distinct_training_patients_and_break_ties_lexicographically(
    check,
):
    sites = [f"V_{value_no}" for value_no in range(1, 13)]
    catalog = records(
        "evidence data_type possible_values value_meaning",
        (
            "E_55",
            "M",
            json.dumps(sites),
            '{"V_2": {"en": "knee"}, "V_3": {"fr": "coude"}}',
        ),
        ("E_550", "M", '["V_1"]'),
    )
    patients = records(
        "patient_id data_split evidences",
        (1, "train", str([f"E_55_@_{site}" for site in [*sites, "V_0"]])),
        (2, "train", "['E_55_@_V_2', 'E_55_@_V_2', 'E_55_@_V_0', 'E_550_@_V_1']"),
        (3, "validate", "['E_55_@_V_9']"),
    )
    tied_values = enumerate([1, 10, 11, 12, 3, 4, 5, 6, 7], 2)
    check(
        "top_multichoice_values",
        ("E_55", 1, "E_55_@_V_2", 2, "knee"),
        *(
            ("E_55", rank, f"E_55_@_V_{value_no}", 1, None)
            for rank, value_no in tied_values
        ),
        tables={"evidence_catalog": catalog, "patients": patients},
    )


def test_mean_metrics_skip_nulls_and_total_includes_all_patients(check):
    check(
        "differential_metrics_by_pathology",
        ("full", ACHE, 1, 1.0, 1.0, 2 / 3, 1.0, 1.0, 1),
        ("full", BURN, 1, 1.0, 1.0, 1 / 2, 1 / 2, 1.0, 1),
        (
            "full",
            "(all)",
            3,
            2 / 3,
            2 / 3,
            (2 / 3 + 1 / 2) / 2,
            (1 + 1 / 2) / 2,
            1.0,
            2,
        ),
    )


def test_error_frequency_treats_out_of_scope_pathology_as_no_disease(check):
    check(
        "error_frequency",
        (TREE, "full", ACHE, 2, 1, 0, 1),
        (TREE, "questionnaire", BURN, 3, 3, 1, 1),
        (TREE, "questionnaire", ACHE, 1, 1, 1, 2),
        (TREE, "questionnaire", NA, 2, 1, 0, 3),
    )


def test_questionnaire_edges_include_only_matching_full_run_errors(check):
    full_run_errors = records(
        "model_name patient_id run_name pathology scores",
        (TREE, 15, "full", BURN, scores(Ache=0.5)),
    )
    check(
        "questionnaire_confusion_edges",
        (TREE, ACHE, NA, 1, 1, 0, 1.0),
        (TREE, NA, BURN, 2, 1, 0, 1.0),
        (TREE, BURN, ACHE, 3, 2, 1, 0.66667),
        (TREE, BURN, NA, 4, 1, 0, 0.33333),
        tables={"saved_scores": TABLES["saved_scores"] + full_run_errors},
    )


def test_false_positive_code_increases_hit_rate_and_counts_as_missed(check):
    log = records(
        "patient_id binary_evidences",
        (11, "[E_1, E_1, E_2, E_4]"),
        (12, "[E_2]"),
        (13, None),
        (99, "[E_4]"),
    )
    expected_rates = (
        (11, 2, 3, 3 / 2, ["E_4"]),
        (12, 4, 1, 1 / 4, ["E_10", "E_3", "E_4"]),
        (13, 0, 0, None, []),
    )
    check("questionnaire_hit_rates", *expected_rates, tables={"questionnaire_log": log})
    expected_missed = (
        (1, "E_4", "Cough?", 2, 1),
        (2, "E_10", "Blisters?", 1, 1),
        (3, "E_3", "E_3", 1, 1),
    )
    check("top_missed_evidences", *expected_missed, tables={"questionnaire_log": log})
