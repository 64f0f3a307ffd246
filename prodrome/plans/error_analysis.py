"""Error analysis of the predictions in ``saved_scores``, including how the questionnaire affects the errors.

A row's diagnosis is its highest-scoring disease if that reaches the threshold, and its label is the pathology if
that is in scope. Both default to "NA", so an out-of-scope patient with no diagnosis counts as a match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.defaults import (
    FULL_RUN,
    NA_LABEL,
    POSITIVE_THRESHOLD,
    QUESTIONNAIRE_RUN,
    TOP_N,
)
from prodrome.functions.basics import equals, string_array
from prodrome.functions.scores import scope_label
from prodrome.operators import errors
from prodrome.operators.relational import rank_within_groups, with_question
from prodrome.operators.scoring import explode_positive_diseases, with_verdict
from prodrome.plans.steps import load_known_interviews
from prodrome.runtime import cached, materialize
from prodrome.sources.csv_files import PREDICTIONS_SCHEMA, read_csv
from prodrome.sources.dataset import Dataset, Source
from prodrome.sources.store import OutputSpec, VersionedStore, as_csv, as_json

RUN_KEYS = ("model_name", "run_name")


def _load_verdicts(data: Dataset, threshold: float) -> DataFrame:
    return with_verdict(data.spread("saved_scores"), data.scope, threshold)


def _load_verdict_counts(data: Dataset, threshold: float) -> DataFrame:
    return errors.count_verdicts(_load_verdicts(data, threshold), *RUN_KEYS)


def build_graph_reports(counts_df: DataFrame, run_name: str) -> dict[str, OutputSpec]:
    """Build a run's CSV outputs per model family: sorted misdiagnosis edges and error counts per actual disease."""
    run_counts_df = counts_df.filter(F.col("run_name") == run_name)
    sort_cols = (
        [F.desc("actual"), F.desc("weight")]
        if run_name == FULL_RUN
        else [F.desc("weight"), "actual"]
    )
    # A graph has at most one edge per pair of diseases, so each model family fits in a single file.
    edges_df = (
        errors.build_misdiagnosis_graph(run_counts_df)
        .drop("run_name")
        .repartition("model_name")
    )
    sorted_edges_df = edges_df.sortWithinPartitions(
        "model_name", *sort_cols, "predicted"
    )
    totals_df = (
        errors.count_misdiagnoses(run_counts_df, "model_name")
        .groupBy("model_name", "actual")
        .agg(F.sum("n_misses").alias("n_misses"))
    )
    return {
        f"{run_name}/confusion_edges": as_csv(sorted_edges_df, "model_name"),
        f"{run_name}/miss_counts": as_csv(totals_df, "model_name"),
    }


def build_degradation_output(
    data: Dataset, pairs_df: DataFrame, interviews_df: DataFrame
) -> OutputSpec:
    """Build a nested JSON report per model family of the missed and initial evidences in degraded in-scope cases."""
    degraded_df = pairs_df.filter(
        errors.is_degraded() & (F.col("label") != NA_LABEL)
    ).withColumnRenamed("label", "pathology")
    ranked_df = errors.rank_degraded_evidences(
        degraded_df.select("patient_id", "model_name", "pathology"), interviews_df
    )
    evidences_df = with_question(ranked_df, data.evidences, "evidence")
    return as_json(
        errors.build_degradation_report(
            evidences_df, pairs_df.select("model_name"), data.conditions
        ),
        "model_name",
    )


def diagnoses_over_threshold(
    spark: SparkSession, source: Source, *, threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    """Rank the diseases that pass the threshold in each saved prediction, allowing ties, and flag the selected one."""
    return explode_positive_diseases(
        Dataset(spark, source).spread("saved_scores"),
        threshold,
        "patient_id",
        *RUN_KEYS,
    )


def match_summary(
    spark: SparkSession, source: Source, *, threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    """Summarize the saved predictions as match counts and an error rate per model family and run."""
    return errors.count_matches(
        _load_verdict_counts(Dataset(spark, source), threshold), *RUN_KEYS
    )


def error_frequency(
    spark: SparkSession, source: Source, *, threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    """Count misdiagnoses by true label for each model family and run."""
    return errors.rank_labels_by_errors(
        _load_verdict_counts(Dataset(spark, source), threshold), *RUN_KEYS
    )


def positive_threshold_sweep(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = tuple(range(5, 100, 5)),
) -> DataFrame:
    """Report false negatives, false positives and misclassifications at each positive threshold."""
    data = Dataset(spark, source)
    labeled_df = data.spread("saved_scores").withColumn(
        "label", scope_label(F.col("pathology"), data.scope)
    )
    return errors.sweep_thresholds(labeled_df, sorted(set(percents)), *RUN_KEYS)


def confusion_edges(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    predictions_csv: str | None = None,
    threshold: float = POSITIVE_THRESHOLD,
) -> DataFrame:
    """Build the weighted misdiagnosis graph of actual and predicted diseases for the full-evidence run.

    ``predictions_csv`` is a directory of precomputed diagnoses with one subdirectory per model family, as written by
    ``evaluate_single_diagnosis``. If omitted, the full run in ``saved_scores`` is used.
    """
    if predictions_csv:
        predictions_df = read_csv(spark, predictions_csv, PREDICTIONS_SCHEMA)
        verdicts_df = predictions_df.withColumn("run_name", F.lit(FULL_RUN))
    else:
        verdicts_df = _load_verdicts(Dataset(spark, source), threshold).filter(
            F.col("run_name") == FULL_RUN
        )
    counts_df = materialize(errors.count_verdicts(verdicts_df, *RUN_KEYS))
    VersionedStore(spark, output_dir).write_all(
        build_graph_reports(counts_df, FULL_RUN)
    )
    return errors.build_misdiagnosis_graph(counts_df).drop("run_name")


def questionnaire_confusion_edges(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    threshold: float = POSITIVE_THRESHOLD,
) -> DataFrame:
    """Build the misdiagnosis graph for the questionnaire run, joined with each edge's count in the full run."""
    counts_df = materialize(_load_verdict_counts(Dataset(spark, source), threshold))
    VersionedStore(spark, output_dir).write_all(
        build_graph_reports(counts_df, QUESTIONNAIRE_RUN)
    )
    join_keys = ["model_name", "actual", "predicted"]
    edges_df = errors.build_misdiagnosis_graph(
        counts_df.filter(F.col("run_name") == QUESTIONNAIRE_RUN)
    )
    full_run_df = errors.count_misdiagnoses(
        counts_df.filter(F.col("run_name") == FULL_RUN), "model_name"
    )
    joined_df = edges_df.join(
        full_run_df.withColumnRenamed("n_misses", "n_misses_full"), join_keys, "left"
    ).fillna(0, "n_misses_full")
    ranked_df = rank_within_groups(
        joined_df, ["model_name"], [F.desc("weight"), "actual", "predicted"]
    )
    return ranked_df.select(*join_keys, "place", "n_misses", "n_misses_full", "weight")


def confusion_neighbourhoods(
    spark: SparkSession, source: Source, *, threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    """Extract each disease's incoming and outgoing edges from the misdiagnosis graphs."""
    edges_df = errors.build_disease_neighbourhoods(
        materialize(_load_verdict_counts(Dataset(spark, source), threshold))
    )
    return edges_df.select(
        *RUN_KEYS, "focus", "actual", "predicted", "direction", "weight"
    )


def degraded_cases(
    spark: SparkSession, source: Source, *, threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    """List the patients diagnosed correctly with full evidence but incorrectly with the questionnaire."""
    data = Dataset(spark, source)
    degraded_df = errors.pair_runs(_load_verdicts(data, threshold)).filter(
        errors.is_degraded()
    )
    cases_df = degraded_df.select(
        "patient_id", "model_name", "label", "questionnaire_diagnosis"
    )
    return cases_df.join(data.table("questionnaire_log"), "patient_id", "left")


def degraded_pathology_counts(
    spark: SparkSession, source: Source, *, threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    """Count the diagnoses that the questionnaire degrades or corrects, per model family and true label."""
    counts_df = errors.count_run_differences(
        errors.pair_runs(_load_verdicts(Dataset(spark, source), threshold))
    )
    return rank_within_groups(
        counts_df, ["model_name"], [F.desc("n_degraded"), "label"]
    )


def degraded_initial_evidences(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = POSITIVE_THRESHOLD,
    top: int = TOP_N,
) -> DataFrame:
    """Return the initial evidences with the most diagnoses degraded by the questionnaire, per model family."""
    data = Dataset(spark, source)
    interviews_df = data.table("questionnaire_log").filter(
        F.col("initial_evidence").isNotNull()
    )
    pairs_df = errors.pair_runs(_load_verdicts(data, threshold)).join(
        interviews_df, "patient_id"
    )
    counts_df = pairs_df.groupBy("model_name", "initial_evidence").agg(
        F.count_if(errors.is_degraded()).alias("n_degraded"),
        F.count("*").alias("n_pairs"),
    )
    sort_cols = [F.desc("n_degraded"), "initial_evidence"]
    top_evidences_df = rank_within_groups(
        counts_df.filter(F.col("n_degraded") > 0), ["model_name"], sort_cols, top
    )
    return with_question(top_evidences_df, data.evidences, "initial_evidence").select(
        "model_name", "place", "initial_evidence", "question", "n_degraded", "n_pairs"
    )


def error_shift_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    threshold: float = POSITIVE_THRESHOLD,
    top: int = TOP_N,
) -> DataFrame:
    """Report the top missed and initial evidences per disease for diagnoses degraded by the questionnaire.

    Each row's diagnosis is compared with that row's pathology. The report is also written as one nested JSON
    document per model family.
    """
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    run_col = F.col("run_name")
    is_correct = equals(F.col("diagnosis"), F.col("pathology"))
    # Encode the disease as its index in the scope so that Spark can use a hash aggregate.
    scope_index = F.nullif(
        F.array_position(string_array(data.scope), F.col("pathology")), F.lit(0)
    )
    outcomes_df = (
        _load_verdicts(data, threshold)
        .groupBy("patient_id", "model_name")
        .agg(
            F.max(F.when((run_col == FULL_RUN) & is_correct, scope_index))
            .cast("int")
            .alias("right_about"),
            F.max((run_col == QUESTIONNAIRE_RUN) & ~is_correct).alias("wrong_after"),
        )
    )
    with cached(outcomes_df) as pairs_df:
        degraded_pairs_df = pairs_df.filter(
            F.col("right_about").isNotNull() & F.col("wrong_after")
        )
        degraded_df = degraded_pairs_df.withColumn(
            "pathology", F.element_at(string_array(data.scope), F.col("right_about"))
        )
        top_evidences_df = errors.rank_degraded_evidences(
            degraded_df, load_known_interviews(data), top
        )
        report_df = store.publish(
            "error_shift", with_question(top_evidences_df, data.evidences, "evidence")
        )
        nested_df = errors.build_degradation_report(
            report_df, pairs_df.select("model_name"), data.conditions
        )
        store.write("error_shift_report", as_json(nested_df, "model_name"))
    return report_df.select(
        "model_name", "pathology", "kind", "evidence", "place", "n_patients", "question"
    )


def hit_rate_by_outcome(
    spark: SparkSession, source: Source, *, threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    """Compare the mean interview hit rate of misdiagnosed patients with that of all patients, per model family."""
    data = Dataset(spark, source)
    verdicts_df = _load_verdicts(data, threshold).filter(
        F.col("run_name") == QUESTIONNAIRE_RUN
    )
    is_misdiagnosed = ~F.col("is_matched")
    return (
        verdicts_df.join(load_known_interviews(data), "patient_id")
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n_patients"),
            F.count_if(is_misdiagnosed).alias("n_misdiagnosed"),
            F.avg("hit_rate").alias("mean_hit_rate"),
            F.avg(F.when(is_misdiagnosed, F.col("hit_rate"))).alias(
                "mean_hit_rate_misdiagnosed"
            ),
        )
    )
