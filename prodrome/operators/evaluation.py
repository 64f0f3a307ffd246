"""Evaluate predicted differentials against actual ones.

A *comparison* row holds a patient's ``pathology`` and two thresholded score lists, ``actual`` and
``predicted``. All five metrics are computed within that row, which avoids a join on diagnosis.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.defaults import (
    OVERALL_LABEL,
    SEVERE_SHARE_THRESHOLD,
    SEVERITY_LIMIT,
    SHARE_THRESHOLD,
)
from prodrome.functions.basics import lookup_by_name, equals, let, typed_literal
from prodrome.functions.differentials import (
    parse_differential_shares,
    lookup_severity,
    filter_shares,
    spearman,
    filter_with_severe_override,
)
from prodrome.models.catalogs import ConditionCatalog
from prodrome.operators.relational import unnest

# True pathology ranked first, true pathology included, differential recall and precision, rank correlation.
METRICS = ("gtpa1", "gtpa", "ddr", "ddp", "spearman")


def predicted_differential(
    conditions: ConditionCatalog,
    threshold: float = SHARE_THRESHOLD,
    severity_limit: int | None = SEVERITY_LIMIT,
    severe_threshold: float = SEVERE_SHARE_THRESHOLD,
) -> Column:
    """Filter ``scores`` by ``threshold``. Diseases up to ``severity_limit`` only need to meet ``severe_threshold``."""
    severe_diseases = (
        [] if severity_limit is None else conditions.severe(severity_limit)
    )
    return filter_with_severe_override(
        F.col("scores"), threshold, severe_diseases, severe_threshold
    )


def recorded_differential(
    conditions: ConditionCatalog, threshold: float = SHARE_THRESHOLD
) -> Column:
    """The conditions of the packed ``differential_diagnosis`` whose closed share reaches ``threshold``."""
    return filter_shares(parse_differential_shares(conditions), conditions, threshold)


class ShareThresholds(NamedTuple):
    """Thresholds for ``predicted_differential`` and for actual shares, which default to the same ``threshold``."""

    threshold: float = SHARE_THRESHOLD
    actual_threshold: float | None = None
    severity_limit: int | None = None
    severe_threshold: float = SEVERE_SHARE_THRESHOLD

    def actual(self, conditions: ConditionCatalog) -> Column:
        min_share = (
            self.threshold if self.actual_threshold is None else self.actual_threshold
        )
        return recorded_differential(conditions, min_share)

    def predicted(self, conditions: ConditionCatalog) -> Column:
        return predicted_differential(
            conditions, self.threshold, self.severity_limit, self.severe_threshold
        )


def compare_saved_predictions(
    saved_df: DataFrame, patients: DataFrame, actual: Column, predicted: Column
) -> DataFrame:
    """Build comparison rows by joining saved predictions to known patients.

    Predictions are thresholded before the join to reduce shuffle size. Differentials are parsed after it, since most
    patients have no prediction.
    """
    predicted_df = saved_df.select(
        "patient_id", "run_name", predicted.alias("predicted")
    )
    joined_df = predicted_df.join(
        patients.select("patient_id", "pathology", "differential_diagnosis"),
        "patient_id",
    )
    return joined_df.select(
        "patient_id", "run_name", "pathology", actual.alias("actual"), "predicted"
    )


def _lookup_probabilities(names: Column, scores_col: str) -> Column:
    """Look up the probability of each of ``names`` in the score list ``scores_col``, or null if it is absent."""
    return let(
        F.col(f"{scores_col}.disease"),
        lambda diseases: F.transform(
            names,
            lambda name: lookup_by_name(F.col(scores_col), diseases, name).probability,
        ),
    )


def patient_metrics(comparisons: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and the five metrics for each comparison row. Undefined metrics are null."""
    df = comparisons.withColumns(
        {"names": F.col("predicted.disease"), "shares": F.col("predicted.probability")}
    )

    def lookup_share(name: Column) -> Column:
        return lookup_by_name(F.col("shares"), F.col("names"), name)

    predicted_shares = F.transform("actual.disease", lookup_share)
    pairs = F.arrays_zip(
        F.col("actual.probability").alias("x"), predicted_shares.alias("y")
    )
    matched_df = df.withColumns(
        {
            "shared": F.filter(pairs, lambda pair: pair.y.isNotNull()),
            "own_share": lookup_share(F.col("pathology")),
        }
    )
    pathology_share = F.col("own_share")
    n_shared = F.size("shared")
    loses_tie = F.exists(
        "predicted",
        lambda x: (x.probability == pathology_share) & (x.disease < F.col("pathology")),
    )
    return matched_df.select(
        *keep_cols,
        (equals(pathology_share, F.array_max("shares")) & ~loses_tie)
        .cast("int")
        .alias("gtpa1"),
        pathology_share.isNotNull().cast("int").alias("gtpa"),
        F.try_divide(n_shared, F.size("actual")).alias("ddr"),
        F.try_divide(n_shared, F.size("predicted")).alias("ddp"),
        spearman(F.col("shared.x"), F.col("shared.y")).alias("spearman"),
    )


def mean_metrics(metrics: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the patient count, the mean of each metric (ignoring nulls) and ``n_spearman`` per group."""
    return metrics.groupBy(*group_cols).agg(
        F.count("*").alias("n_patients"),
        *(F.avg(metric).alias(metric) for metric in METRICS),
        F.count("spearman").alias("n_spearman"),
    )


def with_overall_group(df: DataFrame, conditions: ConditionCatalog) -> DataFrame:
    """Emit each row under the pathology "(all)", and again under its own pathology if that is in the catalog."""
    known_pathology = F.when(
        F.col("pathology").isin(list(conditions.names)), F.col("pathology")
    )
    exploded_df = df.withColumn(
        "pathology", F.explode(F.array(F.lit(OVERALL_LABEL), known_pathology))
    )
    return exploded_df.filter(F.col("pathology").isNotNull())


def align_differentials(
    comparisons: DataFrame, conditions: ConditionCatalog, *keep_cols: str
) -> DataFrame:
    """Return one row per diagnosis in either differential, with both shares and the severity."""
    names_df = comparisons.withColumn(
        "names", F.array_union("actual.disease", "predicted.disease")
    )
    aligned = F.arrays_zip(
        F.col("names").alias("diagnosis"),
        _lookup_probabilities(F.col("names"), "actual").alias("actual_share"),
        _lookup_probabilities(F.col("names"), "predicted").alias("predicted_share"),
    )
    found_in = (
        F.when(F.col("predicted_share").isNull(), "actual")
        .when(F.col("actual_share").isNull(), "predicted")
        .otherwise("both")
    )
    return unnest(names_df, aligned, *keep_cols, "pathology").select(
        *keep_cols,
        "diagnosis",
        "actual_share",
        "predicted_share",
        found_in.alias("found_in"),
        lookup_severity(F.col("diagnosis"), conditions).alias("severity"),
        equals(F.col("diagnosis"), F.col("pathology")).alias("is_pathology"),
    )


def with_severities(comparisons: DataFrame, conditions: ConditionCatalog) -> DataFrame:
    """Add a ``severity`` field to each element of ``actual`` and ``predicted`` for storage."""

    def add_severity(item: Column) -> Column:
        return item.withField("severity", lookup_severity(item.disease, conditions))

    return comparisons.withColumns(
        {side: F.transform(side, add_severity) for side in ("actual", "predicted")}
    )


def sweep_severity_limits(
    comparisons: DataFrame,
    conditions: ConditionCatalog,
    limits: Sequence[int],
    threshold: float,
) -> DataFrame:
    """Compute mean differential size, hit rate, recall and precision per run and severity limit.

    ``predicted`` must already be filtered with the highest limit. Lower limits are applied within each row.
    """
    # The lowest limit that keeps each element. Elements that meet the threshold are kept under every limit.
    min_limits = F.transform(
        "predicted",
        lambda item: F.when(item.probability >= threshold, min(limits)).otherwise(
            lookup_severity(item.disease, conditions)
        ),
    )
    limits_df = comparisons.select(
        "run_name",
        "pathology",
        "actual",
        "predicted.disease",
        min_limits.alias("needs"),
    )

    def lookup_min_limit(name: Column) -> Column:
        return lookup_by_name(F.col("needs"), F.col("disease"), name)

    def evaluate_all_limits(shared_limits: Column) -> Column:
        def evaluate_limit(limit: Column) -> Column:
            n_kept, n_shared = (
                F.size(F.filter(arr, lambda x: x <= limit))
                for arr in ("needs", shared_limits)
            )
            is_hit = F.coalesce(
                lookup_min_limit(F.col("pathology")) <= limit, F.lit(False)
            )
            fields = {
                "severity_limit": limit,
                "n_kept": n_kept,
                "n_shared": n_shared,
                "is_hit": is_hit,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return F.transform(typed_literal(list(limits), "array<int>"), evaluate_limit)

    results = let(F.transform("actual.disease", lookup_min_limit), evaluate_all_limits)
    exploded_df = unnest(
        limits_df, results, "run_name", F.size("actual").alias("n_actual")
    )
    return exploded_df.groupBy("run_name", "severity_limit").agg(
        F.count("*").alias("n_patients"),
        F.avg("n_kept").alias("mean_size"),
        F.avg(F.col("is_hit").cast("int")).alias("gtpa"),
        F.avg(F.try_divide("n_shared", "n_actual")).alias("ddr"),
        F.avg(F.try_divide("n_shared", "n_kept")).alias("ddp"),
    )


def sweep_thresholds(
    comparisons: DataFrame,
    actual_permilles: Sequence[int],
    predicted_permilles: Sequence[int],
    severe_diseases: list[str],
    severe_threshold: float,
) -> DataFrame:
    """Compute mean sizes and metrics per threshold pair, with and without the override for ``severe_diseases``.

    Both lists must already be filtered with the lowest thresholds and the override; each setting filters them further.
    """
    param_cols = ("actual_permille", "predicted_permille", "with_override")
    grid = product(
        sorted(set(actual_permilles)), sorted(set(predicted_permilles)), (False, True)
    )
    schema = "array<struct<actual_permille: int, predicted_permille: int, with_override: boolean>>"
    settings = typed_literal([dict(zip(param_cols, values)) for values in grid], schema)
    exploded_df = unnest(comparisons, settings, "pathology", "actual", "predicted")

    def is_predicted(item: Column) -> Column:
        override = (
            F.col("with_override")
            & (item.probability >= severe_threshold)
            & item.disease.isin(severe_diseases)
        )
        return (item.probability >= F.col("predicted_permille") / 1000) | override

    actual = F.filter(
        "actual", lambda item: item.probability >= F.col("actual_permille") / 1000
    )
    filtered_df = exploded_df.withColumns(
        {"actual": actual, "predicted": F.filter("predicted", is_predicted)}
    )
    return (
        patient_metrics(filtered_df, *param_cols, "actual", "predicted")
        .groupBy(*param_cols)
        .agg(
            F.count("*").alias("n_patients"),
            *(
                F.avg(F.size(side)).alias(f"mean_{side}_size")
                for side in ("actual", "predicted")
            ),
            *(F.avg(metric).alias(metric) for metric in METRICS),
        )
    )
