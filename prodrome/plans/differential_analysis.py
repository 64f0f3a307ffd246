"""Evaluate the predicted differentials in ``saved_differentials`` against the patients' recorded differentials.

A predicted disease is included if its share reaches ``threshold``. To avoid ruling out dangerous diseases too early,
those with a severity of at most ``severity_limit`` use the lower ``severe_threshold``. Actual shares are filtered
by ``actual_threshold`` if given, and by ``threshold`` otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.defaults import (
    FULL_RUN,
    SEVERE_SHARE_THRESHOLD,
    SEVERITY_LIMIT,
    SHARE_THRESHOLD,
)
from prodrome.functions.differentials import lookup_severity
from prodrome.functions.scores import is_scored, sort_scores
from prodrome.operators import evaluation
from prodrome.operators.evaluation import ShareThresholds
from prodrome.operators.numbering import number_rows
from prodrome.operators.relational import unnest
from prodrome.runtime import materialize
from prodrome.sources.dataset import Dataset, Source

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each quantile estimate is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _load_comparisons(dataset: Dataset, thresholds: ShareThresholds) -> DataFrame:
    differentials = thresholds.actual(dataset.conditions), thresholds.predicted(
        dataset.conditions
    )
    return evaluation.compare_saved_predictions(
        dataset.spread("saved_differentials"), dataset.records(), *differentials
    )


def threshold_differentials(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = SHARE_THRESHOLD,
    severity_limit: int = SEVERITY_LIMIT,
    severe_threshold: float = SEVERE_SHARE_THRESHOLD,
) -> DataFrame:
    """Rank the diagnoses that pass the thresholds in each saved differential, flagging severity overrides."""
    dataset = Dataset(spark, source)
    predicted = evaluation.predicted_differential(
        dataset.conditions, threshold, severity_limit, severe_threshold
    )
    return unnest(
        dataset.spread("saved_differentials"),
        sort_scores(predicted),
        "patient_id",
        "run_name",
        number="place",
    ).select(
        "patient_id",
        "run_name",
        F.col("disease").alias("diagnosis"),
        "probability",
        lookup_severity(F.col("disease"), dataset.conditions).alias("severity"),
        (F.col("probability") < threshold).alias("by_override"),
        "place",
    )


def compare_differentials(
    spark: SparkSession,
    source: Source,
    *,
    patient_id: int | None = None,
    run_name: str = FULL_RUN,
    threshold: float = SHARE_THRESHOLD,
    actual_threshold: float | None = None,
    severity_limit: int = SEVERITY_LIMIT,
    severe_threshold: float = SEVERE_SHARE_THRESHOLD,
) -> DataFrame:
    """Compare the actual and predicted differentials side by side, for all patients or a single ``patient_id``."""
    dataset = Dataset(spark, source)
    thresholds = ShareThresholds(
        threshold, actual_threshold, severity_limit, severe_threshold
    )
    comparisons_df = _load_comparisons(dataset, thresholds).filter(
        F.col("run_name") == run_name
    )
    if patient_id is not None:
        comparisons_df = comparisons_df.filter(F.col("patient_id") == patient_id)
    return evaluation.align_differentials(
        comparisons_df, dataset.conditions, "patient_id"
    )


def _compute_metrics(dataset: Dataset, thresholds: ShareThresholds) -> DataFrame:
    return evaluation.patient_metrics(
        _load_comparisons(dataset, thresholds), "patient_id", "run_name", "pathology"
    )


def differential_metrics(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = SHARE_THRESHOLD,
    actual_threshold: float | None = None,
    severity_limit: int = SEVERITY_LIMIT,
    severe_threshold: float = SEVERE_SHARE_THRESHOLD,
) -> DataFrame:
    """Compute the five evaluation metrics for each saved differential.

    gtpa1 and gtpa indicate whether the true pathology is ranked first and whether it is predicted at all. ddr and ddp
    are the recall and precision of the predicted set. spearman is the rank correlation of the shared diagnoses.
    """
    thresholds = ShareThresholds(
        threshold, actual_threshold, severity_limit, severe_threshold
    )
    return _compute_metrics(Dataset(spark, source), thresholds).drop("pathology")


def differential_metrics_by_pathology(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = SHARE_THRESHOLD,
    actual_threshold: float | None = None,
    severity_limit: int = SEVERITY_LIMIT,
    severe_threshold: float = SEVERE_SHARE_THRESHOLD,
) -> DataFrame:
    """Average the five metrics by run and true pathology, including an overall "(all)" group."""
    dataset = Dataset(spark, source)
    thresholds = ShareThresholds(
        threshold, actual_threshold, severity_limit, severe_threshold
    )
    metrics_df = evaluation.with_overall_group(
        _compute_metrics(dataset, thresholds), dataset.conditions
    )
    return evaluation.mean_metrics(metrics_df, "run_name", "pathology")


def severity_override_sweep(
    spark: SparkSession,
    source: Source,
    *,
    limits: Sequence[int] = (0, 1, 2, 3, 4, 5),
    threshold: float = SHARE_THRESHOLD,
    actual_threshold: float | None = None,
    severe_threshold: float = SEVERE_SHARE_THRESHOLD,
) -> DataFrame:
    """Compute the precision-recall trade-off for each severity limit in a single pass."""
    dataset = Dataset(spark, source)
    loosest_thresholds = ShareThresholds(
        threshold, actual_threshold, max(limits), severe_threshold
    )
    return evaluation.sweep_severity_limits(
        _load_comparisons(dataset, loosest_thresholds),
        dataset.conditions,
        limits,
        threshold,
    )


def rank_patients_by_recall(
    spark: SparkSession,
    source: Source,
    *,
    run_name: str = FULL_RUN,
    threshold: float = SHARE_THRESHOLD,
    actual_threshold: float | None = None,
    severity_limit: int = SEVERITY_LIMIT,
) -> DataFrame:
    """Rank all evaluated patients from worst to best recall, listing the missed diagnoses.

    The severity override is not applied; ``severity_limit`` only determines which misses count as severe.
    """
    dataset = Dataset(spark, source)
    comparisons_df = _load_comparisons(
        dataset, ShareThresholds(threshold, actual_threshold)
    ).filter(F.col("run_name") == run_name)
    missed_df = comparisons_df.withColumn(
        "left_out", F.sort_array(F.array_except("actual.disease", "predicted.disease"))
    )
    severe_diseases = dataset.conditions.severe(severity_limit)
    recall_df = missed_df.select(
        "patient_id",
        (F.size("actual") == 0).alias("is_undefined"),
        F.try_divide(F.size("actual") - F.size("left_out"), F.size("actual")).alias(
            "ddr"
        ),
        "left_out",
        F.size(
            F.filter("left_out", lambda disease: disease.isin(severe_diseases))
        ).alias("n_severe_left_out"),
    )
    ranked_df = number_rows(
        materialize(recall_df), "place", ["is_undefined", "ddr", "patient_id"]
    )
    return ranked_df.select(
        "patient_id", "place", "ddr", "left_out", "n_severe_left_out"
    )


def approx_score_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of the predicted shares per run and disease, to help choose thresholds."""
    differentials_df = Dataset(spark, source).spread("saved_differentials")
    scores_df = differentials_df.select("run_name", F.explode("scores").alias("score"))
    valid_df = scores_df.filter(is_scored(F.col("score"))).select("run_name", "score.*")
    quantiles = F.percentile_approx(
        "probability", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return valid_df.groupBy("run_name", "disease").agg(
        F.count("*").alias("n_scores"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )
