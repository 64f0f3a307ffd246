"""Tests for job settings that select patients, runs and thresholds."""

import pytest

from prodrome import cli
from prodrome.plans import diagnosis, differential_model, error_analysis, run_comparison
from prodrome.plans.questionnaire import replay_questionnaire
from prodrome.plans.sampling import sample_patient_records
from prodrome.sources.dataset import InputConfig
from tests.support import assert_same_rows, read_csv_report, read_json_report, to_rows


def test_comparing_stored_runs_requires_no_models(spark, clinic_dir, output_dir):
    diagnosis.evaluate_single_diagnosis(spark, clinic_dir, output_dir)
    diagnosis.questionnaire_diagnoses(spark, clinic_dir, output_dir, budget=3)
    replay_questionnaire(spark, clinic_dir, output_dir, budget=3)
    csv_paths = {
        f"{run}_csv": f"{output_dir}/{run}/predictions"
        for run in ("full", "questionnaire")
    }
    no_models_config = InputConfig(
        clinic_dir, tables={"model_weights": "nowhere", "model_trees": "nowhere"}
    )
    csv_paths["log_csv"] = f"{output_dir}/interview_log"
    comparison_df = run_comparison.compare_stored_runs(
        spark, no_models_config, output_dir, **csv_paths
    )
    assert_same_rows(
        comparison_df,
        run_comparison.compare_prediction_runs(spark, clinic_dir, budget=3),
    )

    columns = ["patient_id", "model_name", "label", "questionnaire_diagnosis"]
    degraded = to_rows(comparison_df.where("shift = 'degraded'").select(columns))
    table_args = [
        f"--table=saved_scores={output_dir}/{run}/verdicts"
        for run in ("full", "questionnaire")
    ]
    both_runs_config = cli.parse_args(["degraded_cases", clinic_dir, *table_args])[
        "source"
    ]
    assert_same_rows(
        error_analysis.degraded_cases(spark, both_runs_config).select(columns), degraded
    )
    assert (
        sum(
            int(row["n_degraded"])
            for row in read_csv_report(output_dir, "degraded_counts")
        )
        == len(degraded)
        > 0
    )
    assert len(read_json_report(output_dir, "error_shift_report")) == 4
    n_misses = sum(
        int(edge["n_misses"])
        for edge in read_csv_report(output_dir, "questionnaire/confusion_edges")
    )
    assert n_misses == comparison_df.where("questionnaire_diagnosis != label").count()


def test_evaluation_with_separate_thresholds_matches_sweep_row(spark, clinic_dir):
    sweep_df = differential_model.differential_threshold_sweep(
        spark, clinic_dir, actual_permilles=[250], predicted_permilles=[50]
    )
    metrics_df = differential_model.evaluate_differential_model(
        spark, clinic_dir, threshold=0.05, actual_threshold=0.25, severity_limit=2
    )
    means = metrics_df.toPandas().drop(columns="patient_id").mean()
    without_override, with_override = (
        sweep_df.orderBy("with_override").select(*means.index).collect()
    )
    assert (
        with_override == pytest.approx(list(means))
        and without_override != with_override
    )
