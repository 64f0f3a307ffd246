"""Tests for the reports written by the diagnosis, explanation and error analysis jobs, and for upserting edits."""

import csv
from collections import Counter

import pytest

from prodrome.jobs import load_job_sql
from prodrome.operators.errors import build_misdiagnosis_graph
from prodrome.plans import diagnosis, error_analysis, prototypes
from prodrome.plans.differential_analysis import (
    compare_differentials,
    differential_metrics,
)
from prodrome.runtime import create_local_dataframe
from prodrome.sources.dataset import InputConfig
from prodrome.sources.store import VersionedStore
from tests import clinic
from tests.support import (
    assert_same_rows,
    read_csv_report,
    read_json_report,
    to_rows,
    run_sql,
    stop_at,
)


def write_csv(path, header, rows):
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def test_builds_misdiagnosis_graph_from_saved_predictions_csv(
    spark, clinic_dir, output_dir
):
    predictions = diagnosis.evaluate_single_diagnosis(
        spark, clinic_dir, output_dir
    ).collect()
    csv_rows = {
        (int(row["patient_id"]), row["model_name"]): row
        for row in read_csv_report(output_dir, "full/predictions")
    }
    for row in predictions:
        csv_row = csv_rows[row.patient_id, row.model_name]
        assert (
            max(
                float(csv_row[f"p_{disease}"]) for disease in clinic.IN_SCOPE_CONDITIONS
            )
            == row.best_probability
        )
    misdiagnosed = [row for row in predictions if not row.is_matched]
    summary = {
        row["model_name"]: row["n_unmatched"]
        for row in read_json_report(output_dir, "full/match_summary")
    }
    assert summary == Counter(row.model_name for row in misdiagnosed)

    predictions_path = f"{output_dir}/full/predictions"
    edges = error_analysis.confusion_edges(
        spark, clinic_dir, output_dir, predictions_csv=predictions_path
    ).collect()
    assert {
        (edge.model_name, edge.actual, edge.predicted): edge.n_misses for edge in edges
    } == Counter(
        (row.model_name, row.label or "NA", *(row.predicted_diagnosis or ["NA"]))
        for row in misdiagnosed
    )
    saved_edges = [
        row
        for row in read_csv_report(output_dir, "full/confusion_edges")
        if row["model_name"] == "random_forest"
    ]
    sort_keys = [(row["actual"], float(row["weight"])) for row in saved_edges]
    assert len(sort_keys) > 3 and sort_keys == sorted(sort_keys, reverse=True)
    assert sum(
        int(row["n_misses"]) for row in read_csv_report(output_dir, "full/miss_counts")
    ) == len(misdiagnosed)


def test_missing_model_store_raises_file_not_found(spark, clinic_dir, output_dir):
    with pytest.raises(FileNotFoundError, match="no model store"):
        diagnosis.disease_probabilities(
            spark, InputConfig(clinic_dir, models_dir=output_dir)
        )


@pytest.mark.parametrize(
    ("run_name", "weights"),
    [
        ("full", {"c": 0.002, "d": 0.002, "e": 0.996}),
        ("pilot", {"b": 0.0005, "c": 0.0015, "d": 0.0025, "e": 0.9955}),
    ],
)
def test_edge_weights_are_rounded_half_to_even_and_zeros_dropped(
    spark, run_name, weights
):
    counts = {"a": 50, "b": 1, "c": 3, "d": 5, "e": 1991}
    schema = "model_name string, run_name string, label string, diagnosis string, n_patients bigint"
    counts_df = create_local_dataframe(
        spark, [("family", run_name, "a", *item) for item in counts.items()], schema
    )
    assert {
        edge.predicted: edge.weight
        for edge in build_misdiagnosis_graph(counts_df).collect()
    } == weights


def test_error_shift_report_includes_every_condition(spark, clinic_dir, output_dir):
    result_rows = error_analysis.error_shift_report(
        spark, clinic_dir, output_dir
    ).collect()
    reports = read_json_report(output_dir, "error_shift_report")
    assert len(reports) == 4 and all(
        set(report["conditions"]) == set(clinic.CONDITIONS) for report in reports
    )
    report_rows = [
        (
            report["model_name"],
            condition,
            kind,
            item["evidence"],
            item["place"],
            item["n_patients"],
            item["question"],
        )
        for report in reports
        for condition, evidence_lists in report["conditions"].items()
        for kind in ("missed", "initial")
        for item in evidence_lists[f"{kind}_evidences"]
    ]
    assert sorted(report_rows) == sorted(map(tuple, result_rows))


def test_compare_differentials_filters_by_patient_id(spark, clinic_dir):
    all_rows = to_rows(run_sql(clinic_dir, load_job_sql(compare_differentials)))
    patient_id = all_rows[0]["patient_id"]
    expected = [row for row in all_rows if row["patient_id"] == patient_id]
    assert_same_rows(
        compare_differentials(spark, clinic_dir, patient_id=patient_id), expected
    )


def test_prototypes_are_read_from_csv_by_header_name(spark, clinic_dir, tmp_path):
    edits = clinic.tables()["prototype_edits"]
    columns = sorted(edits[0].keys() - {"edited_at"})
    path = write_csv(
        tmp_path / "prototypes.csv",
        columns,
        [[row[name] for name in columns] for row in edits],
    )
    scored_df = prototypes.score_prototypes(spark, clinic_dir, prototypes_csv=path)
    assert_same_rows(
        scored_df, run_sql(clinic_dir, load_job_sql(prototypes.score_prototypes))
    )


def test_explains_custom_prototypes_with_selected_evidences(
    spark, clinic_dir, tmp_path
):
    edits = clinic.tables()["prototype_edits"]
    rows = [
        [row[name] for name in ("edit_id", "age", "sex", "evidences")] for row in edits
    ]
    path = write_csv(
        tmp_path / "prototypes.csv", ["patientId", "AGE", "SEX", "EVIDENCES"], rows
    )
    explanations_df = prototypes.explain_prototypes(
        spark, clinic_dir, prototypes_csv=path, evidences=["E_1", "E_2"]
    )
    all_rows = to_rows(
        run_sql(clinic_dir, load_job_sql(prototypes.explain_prototypes)).drop_columns(
            "place"
        )
    )
    expected = [
        row for row in all_rows if row["feature"] in ("AGE", "SEX", "E_1", "E_2")
    ]
    assert 0 < len(expected) < len(all_rows)
    assert_same_rows(explanations_df.drop("place"), expected)


def test_upsert_is_idempotent_with_out_of_order_edits_and_interruptions(
    spark, tmp_path, output_dir
):
    edits = sorted(
        clinic.tables()["prototype_edits"],
        key=lambda row: row["edited_at"],
        reverse=True,
    )
    expected = run_sql(
        clinic.write_data_dir(tmp_path), load_job_sql(prototypes.upsert_prototype_edits)
    )

    def upsert(rows):
        return prototypes.upsert_prototype_edits(
            spark, clinic.write_data_dir(tmp_path, prototype_edits=rows), output_dir
        )

    initial_df = upsert(edits[:8])
    with stop_at("edited_patients"):
        upsert(edits[8:])
    assert (
        VersionedStore(spark, output_dir).read("edited_patients").count()
        == initial_df.count()
    )
    upsert(edits[20:])
    assert_same_rows(upsert(edits[4:30]), expected)
