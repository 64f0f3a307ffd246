"""Jobs that compare a stored questionnaire run with a stored full-evidence run, per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodrome.defaults import (
    FULL_RUN,
    POSITIVE_THRESHOLD,
    QUESTION_BUDGET,
    QUESTIONNAIRE_RUN,
)
from prodrome.functions.evidences import tokens
from prodrome.operators import errors
from prodrome.operators.interviews import flatten_interview_log
from prodrome.operators.relational import union_by_name
from prodrome.plans.diagnosis import store_run
from prodrome.plans.error_analysis import (
    RUN_KEYS,
    build_graph_reports,
    build_degradation_output,
)
from prodrome.plans.questionnaire import replay_validation_patients
from prodrome.plans.steps import load_classifier_cases, fit_questionnaire
from prodrome.runtime import scratch_tables
from prodrome.sources.csv_files import (
    MISSED_EVIDENCES_SCHEMA,
    PREDICTIONS_SCHEMA,
    read_csv,
)
from prodrome.sources.dataset import Dataset, Source
from prodrome.sources.store import VersionedStore, as_csv


def compare_stored_runs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    full_csv: str,
    questionnaire_csv: str,
    log_csv: str,
) -> DataFrame:
    """Match two runs' stored predictions by patient and model family, and add missed evidences, without rescoring.

    The three CSV inputs are the ``predictions`` of ``evaluate_single_diagnosis`` and of ``questionnaire_diagnoses``,
    and the ``interview_log`` of ``replay_questionnaire``. Every row of the full run is assigned a ``shift``. Also
    writes the degraded counts, the error-shift report and the questionnaire run's confusion edges.
    """
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    run_paths = {FULL_RUN: full_csv, QUESTIONNAIRE_RUN: questionnaire_csv}
    predictions_df = union_by_name(
        read_csv(spark, run_paths[name], PREDICTIONS_SCHEMA).withColumn(
            "run_name", F.lit(name)
        )
        for name in run_paths
    )
    missed = F.sort_array(tokens("missed_evidences")).alias("missed")
    log_df = read_csv(spark, log_csv, MISSED_EVIDENCES_SCHEMA).select(
        "patient_id", missed
    )
    interviews_df = (
        data.patients()
        .select("patient_id", "initial_evidence")
        .join(log_df, "patient_id", "left")
    )

    is_correct = (
        F.col(col_name) == F.col("label")
        for col_name in ("full_diagnosis", "questionnaire_diagnosis")
    )
    pivoted_df = errors.pivot_runs(predictions_df).dropna(subset="full_diagnosis")
    shifts_df = pivoted_df.withColumn("shift", errors.shift(*is_correct))
    comparison_df = store.publish(
        "run_comparison", shifts_df.join(interviews_df, "patient_id", "left")
    )
    matched_df = comparison_df.dropna(subset="questionnaire_diagnosis")
    with scratch_tables(spark) as materialize_temp:
        counts_df = materialize_temp(
            errors.count_verdicts(
                predictions_df.filter(F.col("run_name") == QUESTIONNAIRE_RUN), *RUN_KEYS
            )
        )
        store.write_all(
            {
                "degraded_counts": as_csv(
                    errors.count_run_differences(matched_df), "model_name"
                ),
                "error_shift_report": build_degradation_output(
                    data, comparison_df, _get_degraded_interviews(comparison_df)
                ),
                **build_graph_reports(counts_df, QUESTIONNAIRE_RUN),
            }
        )
    return comparison_df


def compare_prediction_runs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    budget: int = QUESTION_BUDGET,
    threshold: float = POSITIVE_THRESHOLD,
) -> DataFrame:
    """Diagnose the validation patients with full evidence and after an interview, store both runs, and compare them."""
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    classifiers = data.classifiers()
    store_run(
        data,
        store.root,
        FULL_RUN,
        load_classifier_cases(data),
        threshold,
        classifiers=classifiers,
    )
    with scratch_tables(spark) as materialize_temp:
        interviews_df = materialize_temp(
            replay_validation_patients(data, fit_questionnaire(data), budget)
        )
        cases_df = interviews_df.withColumn("findings", F.col("confirmed"))
        store_run(
            data,
            store.root,
            QUESTIONNAIRE_RUN,
            cases_df,
            threshold,
            classifiers=classifiers,
        )
        store.write("interview_log", as_csv(flatten_interview_log(interviews_df)))
    return compare_stored_runs(
        spark,
        source,
        store.root,
        full_csv=f"{store.root}/{FULL_RUN}/predictions",
        questionnaire_csv=f"{store.root}/{QUESTIONNAIRE_RUN}/predictions",
        log_csv=f"{store.root}/interview_log",
    )


def _get_degraded_interviews(comparison_df: DataFrame) -> DataFrame:
    """Return the interviews of patients whose diagnosis degraded, deduplicated across model families."""
    family_rank = F.rank().over(Window.partitionBy("patient_id").orderBy("model_name"))
    ranked_df = comparison_df.filter(errors.is_degraded()).withColumn(
        "family_no", family_rank
    )
    return ranked_df.filter(F.col("family_no") == 1).select(
        "patient_id", "initial_evidence", "missed"
    )
