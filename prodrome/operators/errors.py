"""Classifier error analysis over *verdicts*: rows with a label, a diagnosis and ``is_matched``.

Every report aggregates to counts first, so window functions only process a few rows per pair of diseases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.defaults import (
    FULL_RUN,
    FULL_WEIGHT_DECIMALS,
    NA_LABEL,
    OTHER_WEIGHT_DECIMALS,
    POSITIVE_THRESHOLD,
    QUESTIONNAIRE_RUN,
    TOP_N,
)
from prodrome.functions.basics import typed_literal, string_array
from prodrome.functions.scores import best
from prodrome.models.catalogs import ConditionCatalog
from prodrome.operators.relational import unnest, rank_within_groups

MISSED, INITIAL = "missed", "initial"
CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def compute_confusion_matrix(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count tp, fp, fn and tn per group from a binary ``label``, treating a ``probability`` above 0.5 as positive."""
    actual = F.col("label") == 1
    predicted = F.col("probability") > POSITIVE_THRESHOLD
    cells = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return df.groupBy(*group_cols).agg(
        *(F.count_if(cell).alias(name) for name, cell in zip(CONFUSION_CELLS, cells))
    )


def with_binary_metrics(matrices: DataFrame) -> DataFrame:
    """Add accuracy, recall and F1 to confusion matrices, using 0 where a metric is undefined."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    ratios = {
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return matrices.withColumns(
        {
            name: F.coalesce(F.try_divide(*ratio), F.lit(0.0))
            for name, ratio in ratios.items()
        }
    )


def count_verdicts(verdicts: DataFrame, *group_cols: str) -> DataFrame:
    """Count verdicts by group, label and diagnosis as ``n_patients``, as input for the reports below."""
    return verdicts.groupBy(*group_cols, "label", "diagnosis").agg(
        F.count("*").alias("n_patients")
    )


def _count_patients_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n_patients")).otherwise(0))


def _is_misdiagnosed() -> Column:
    return F.col("label") != F.col("diagnosis")


def count_matches(verdict_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Count matched, unmatched and undiagnosed patients per group, and compute the error rate."""
    return verdict_counts.groupBy(*group_cols).agg(
        _count_patients_where(~_is_misdiagnosed()).alias("n_matched"),
        _count_patients_where(_is_misdiagnosed()).alias("n_unmatched"),
        _count_patients_where(F.col("diagnosis") == NA_LABEL).alias("n_undiagnosed"),
        (_count_patients_where(_is_misdiagnosed()) / F.sum("n_patients")).alias(
            "error_rate"
        ),
    )


def rank_labels_by_errors(verdict_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Rank labels by error count within each group, excluding labels with no errors."""
    counts_df = verdict_counts.groupBy(*group_cols, "label").agg(
        F.sum("n_patients").alias("n_patients"),
        _count_patients_where(_is_misdiagnosed()).alias("n_errors"),
        _count_patients_where(
            _is_misdiagnosed() & (F.col("diagnosis") == NA_LABEL)
        ).alias("n_undiagnosed"),
    )
    return rank_within_groups(
        counts_df.filter(F.col("n_errors") > 0),
        group_cols,
        [F.desc("n_errors"), "label"],
    )


def count_misdiagnoses(verdict_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's misdiagnoses as ``actual``, ``predicted`` and ``n_misses``."""
    df = verdict_counts.filter(_is_misdiagnosed())
    return df.select(*group_cols, "label", "diagnosis", "n_patients").toDF(
        *group_cols, "actual", "predicted", "n_misses"
    )


def build_misdiagnosis_graph(verdict_counts: DataFrame) -> DataFrame:
    """Build edges per model and run, weighted by their share of the actual disease's misdiagnoses.

    Shares are rounded half to even in decimal arithmetic, and edges that round to 0 are dropped.
    """
    edges_df = count_misdiagnoses(verdict_counts, "model_name", "run_name")
    total = F.sum("n_misses").over(
        Window.partitionBy("model_name", "run_name", "actual")
    )
    share = F.col("n_misses").cast("decimal(18, 0)") / total.cast("decimal(18, 0)")
    weight = F.when(
        F.col("run_name") == FULL_RUN, F.bround(share, FULL_WEIGHT_DECIMALS)
    ).otherwise(F.bround(share, OTHER_WEIGHT_DECIMALS))
    return edges_df.withColumn("weight", weight.cast("double")).filter(
        F.col("weight") > 0
    )


def build_disease_neighbourhoods(verdict_counts: DataFrame) -> DataFrame:
    """Return the outgoing and incoming graph edges of each misdiagnosed disease, identified by ``focus``."""
    edges_df = build_misdiagnosis_graph(verdict_counts)
    endpoints = F.stack(
        F.lit(2), "actual", F.lit("out"), "predicted", F.lit("in")
    ).alias("focus", "direction")
    focus_df = count_misdiagnoses(
        verdict_counts, "model_name", "run_name"
    ).withColumnRenamed("actual", "focus")
    return edges_df.select("*", endpoints).join(
        focus_df, ["model_name", "run_name", "focus"], "left_semi"
    )


def sweep_thresholds(
    df: DataFrame, threshold_pcts: list[int], *group_cols: str
) -> DataFrame:
    """Count errors by type at each decision threshold, from rows with a ``label`` and ``scores``.

    Rows are pre-aggregated by the highest threshold their top score meets, so only the counts are exploded.
    """
    thresholds = typed_literal(threshold_pcts, "array<int>")
    top_scores_df = df.select(*group_cols, "label", best(F.col("scores")).alias("best"))
    passed = F.filter(
        thresholds, lambda percent: F.col("best.probability") >= percent / 100
    )
    counts_df = top_scores_df.groupBy(
        *group_cols, "label", "best.disease", F.array_max(passed).alias("passes_up_to")
    ).agg(F.count("*").alias("n_patients"))
    exploded_df = counts_df.withColumn(
        "threshold_pct", F.explode(thresholds)
    ).withColumn(
        "diagnosis",
        F.when(
            F.col("threshold_pct") <= F.col("passes_up_to"), F.col("disease")
        ).otherwise(NA_LABEL),
    )
    is_undiagnosed = F.col("diagnosis") == NA_LABEL
    is_healthy = F.col("label") == NA_LABEL
    return exploded_df.groupBy(*group_cols, "threshold_pct").agg(
        _count_patients_where(~_is_misdiagnosed()).alias("n_matched"),
        _count_patients_where(_is_misdiagnosed() & is_undiagnosed).alias(
            "n_overlooked"
        ),
        _count_patients_where(_is_misdiagnosed() & is_healthy).alias("n_false_alarm"),
        _count_patients_where(_is_misdiagnosed() & ~is_undiagnosed & ~is_healthy).alias(
            "n_confused"
        ),
        (_count_patients_where(_is_misdiagnosed()) / F.sum("n_patients")).alias(
            "error_rate"
        ),
    )


def pivot_runs(verdicts: DataFrame) -> DataFrame:
    """Pivot to one row per patient and model family: the full run's ``label`` and each run's diagnosis, or null."""

    def get_run_value(run_name: str, column: str) -> Column:
        return F.max(F.when(F.col("run_name") == run_name, F.col(column)))

    return verdicts.groupBy("patient_id", "model_name").agg(
        get_run_value(FULL_RUN, "label").alias("label"),
        get_run_value(FULL_RUN, "diagnosis").alias("full_diagnosis"),
        get_run_value(QUESTIONNAIRE_RUN, "diagnosis").alias("questionnaire_diagnosis"),
    )


def pair_runs(verdicts: DataFrame) -> DataFrame:
    """Apply ``pivot_runs`` and keep only the patients present in both runs."""
    return pivot_runs(verdicts).dropna(
        subset=["full_diagnosis", "questionnaire_diagnosis"]
    )


def shift(full_correct: Column, questionnaire_correct: Column) -> Column:
    """Classify how a diagnosis changed between runs. A null input means that the run has no matching row."""
    return (
        F.when(full_correct & questionnaire_correct, "both_right")
        .when(full_correct & ~questionnaire_correct, "degraded")
        .when(~full_correct & questionnaire_correct, "improved")
        .when(~full_correct & ~questionnaire_correct, "both_wrong")
        .when(full_correct.isNotNull() | questionnaire_correct.isNotNull(), "unpaired")
    )


def is_degraded() -> Column:
    """Return whether the diagnosis is correct in the full run but incorrect in the questionnaire run."""
    return (F.col("full_diagnosis") == F.col("label")) & (
        F.col("questionnaire_diagnosis") != F.col("label")
    )


def count_run_differences(pairs: DataFrame) -> DataFrame:
    """Per model family and label, count each run's correct diagnoses and those correct in only one run."""
    full_ok, questionnaire_ok = (
        F.col(c) == F.col("label")
        for c in ("full_diagnosis", "questionnaire_diagnosis")
    )
    return pairs.groupBy("model_name", "label").agg(
        F.count("*").alias("n_patients"),
        F.count_if(full_ok).alias("n_right_full"),
        F.count_if(questionnaire_ok).alias("n_right_questionnaire"),
        F.count_if(full_ok & ~questionnaire_ok).alias("n_degraded"),
        F.count_if(questionnaire_ok & ~full_ok).alias("n_improved"),
    )


def rank_degraded_evidences(
    degraded: DataFrame, interviews: DataFrame, top: int = TOP_N
) -> DataFrame:
    """Rank the ``top`` missed and ``top`` initial evidences of degraded patients per model family and pathology.

    ``degraded`` has patient_id, model_name and pathology; ``interviews`` has patient_id, initial_evidence and
    the array ``missed``.
    """

    def tag_evidence(kind: str, evidence: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), evidence.alias("evidence"))

    joined_df = degraded.join(
        interviews.select("patient_id", "initial_evidence", "missed"), "patient_id"
    )
    evidences = F.array_append(
        F.transform("missed", lambda code: tag_evidence(MISSED, code)),
        tag_evidence(INITIAL, F.col("initial_evidence")),
    )
    exploded_df = unnest(joined_df, evidences, "model_name", "pathology").dropna(
        subset="evidence"
    )
    counts_df = exploded_df.groupBy(exploded_df.columns).agg(
        F.count("*").alias("n_patients")
    )
    return rank_within_groups(
        counts_df,
        ["model_name", "pathology", "kind"],
        [F.desc("n_patients"), "evidence"],
        top,
    )


def build_degradation_report(
    report: DataFrame, families: DataFrame, conditions: ConditionCatalog
) -> DataFrame:
    """Build one row per ``model_name`` in ``families`` with both evidence lists for every condition, even if empty."""

    def collect_top(kind: str) -> Column:
        entry = F.when(
            F.col("kind") == kind,
            F.struct("place", "evidence", "question", "n_patients"),
        )
        return F.sort_array(F.collect_list(entry))

    grid_df = families.distinct().withColumn(
        "pathology", F.explode(string_array(conditions.names))
    )
    grouped = grid_df.join(report, ["model_name", "pathology"], "left").groupBy(
        "model_name", "pathology"
    )
    top_df = grouped.agg(
        collect_top(MISSED).alias("missed_evidences"),
        collect_top(INITIAL).alias("initial_evidences"),
    )
    entry = F.struct("pathology", F.struct("missed_evidences", "initial_evidences"))
    return top_df.groupBy("model_name").agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("conditions")
    )
