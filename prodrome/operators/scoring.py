"""Score cases with models and convert the probabilities into diagnoses.

Scoring maps over Arrow batches with no shuffle and no join to the model tables, so it also works on streams.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.defaults import NA_LABEL, POSITIVE_THRESHOLD, PROBABILITY_DECIMALS
from prodrome.functions.basics import (
    make_arrow_udf,
    deduplicate_column_names,
    lookup_by_name,
    equals,
    evaluate_once,
)
from prodrome.functions.scores import (
    SCORE_LIST_TYPE,
    filter_scores,
    best,
    min_rank,
    sort_scores,
    round_half_even,
    scope_label,
    build_score_list,
)
from prodrome.models import Model
from prodrome.operators.cases import CASE_COLUMNS
from prodrome.operators.relational import unnest


def predictions(model: Model) -> Column:
    """Return an array of each case's predicted shares or probabilities, in the order of ``model.diseases``."""

    def predict(age: pa.Array, sex: pa.Array, findings: pa.Array) -> pa.Array:
        return model.predict(age, sex, findings)

    return make_arrow_udf(predict, "array<double>")(*CASE_COLUMNS)


def scores(model: Model, rounded: bool = False) -> Column:
    """Return each case's score list from ``model``. If ``rounded``, round to the two decimals used for diagnoses."""
    probabilities = predictions(model)
    if rounded:
        probabilities = F.transform(
            probabilities,
            lambda probability: round_half_even(probability, PROBABILITY_DECIMALS),
        )
    return build_score_list(model.diseases, probabilities)


def score_families(
    cases_df: DataFrame,
    classifiers: Mapping[str, Model],
    rounded: bool | Sequence[str] = True,
) -> DataFrame:
    """Score all model families in one pass, returning one row per case and family with ``model_name`` and ``scores``.

    ``rounded`` is either a boolean that applies to all families or the names of the families to round.
    """
    families_to_round = (
        [family for family in classifiers if rounded]
        if isinstance(rounded, bool)
        else rounded
    )
    family_structs = [
        F.struct(
            F.lit(family).alias("model_name"),
            scores(model, family in families_to_round).alias("scores"),
        )
        for family, model in classifiers.items()
    ]
    family_scores = F.array(*family_structs).cast(
        f"array<struct<model_name: string, scores: {SCORE_LIST_TYPE}>>"
    )
    return unnest(cases_df, family_scores, *cases_df.columns)


def with_diagnosis(
    scored_df: DataFrame, threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    """Add ``best_probability`` and ``diagnosis``, the most likely disease if it reaches ``threshold``, else "NA"."""
    top_score = F.col("_best")
    return (
        scored_df.withColumn("_best", best(F.col("scores")))
        .withColumns(
            {
                "diagnosis": F.when(
                    top_score.probability >= threshold, top_score.disease
                ).otherwise(NA_LABEL),
                "best_probability": top_score.probability,
            }
        )
        .drop("_best")
    )


def with_verdict(
    scored_df: DataFrame, scope: Iterable[str], threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    """Apply ``with_diagnosis``, then add the ground-truth ``label`` and ``is_matched``, true if the two agree."""
    labelled_df = with_diagnosis(scored_df, threshold).withColumn(
        "label", scope_label(F.col("pathology"), scope)
    )
    return labelled_df.withColumn("is_matched", F.col("label") == F.col("diagnosis"))


def filter_positive_cases(
    scored_df: DataFrame, threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    """Keep rows with a positive score, adding all positives as ``diagnoses`` and the top one as ``disease`` and ``probability``."""
    diagnoses_df = scored_df.withColumn(
        "diagnoses",
        evaluate_once(sort_scores(filter_scores(F.col("scores"), threshold))),
    )
    positive_df = diagnoses_df.filter(F.size("diagnoses") > 0).withColumn(
        "_first", F.col("diagnoses")[0]
    )
    return positive_df.select("*", "_first.*").drop("scores", "_first")


def explode_positive_diseases(
    scored_df: DataFrame, threshold: float, *keep: str
) -> DataFrame:
    """Return one row per score that reaches ``threshold``. Ties share a ``min_rank``; ``is_chosen`` marks one per case."""
    positives_df = scored_df.withColumn(
        "positives", sort_scores(filter_scores(F.col("scores"), threshold))
    )
    exploded_df = unnest(
        positives_df,
        "positives",
        *keep,
        F.col("positives.probability").alias("falling"),
        number="place",
    )
    rank_cols = {
        "min_rank": min_rank(F.col("probability"), F.col("falling")),
        "is_chosen": F.col("place") == 1,
    }
    return exploded_df.withColumns(rank_cols).drop("falling", "place")


def explode_one_vs_rest(scored_df: DataFrame, *keep: str) -> DataFrame:
    """Return one row per scored case and disease, with the ``keep`` columns, disease, a 0/1 label and probability."""
    exploded_df = unnest(scored_df, "scores", *keep, "pathology")
    label = equals(F.col("pathology"), F.col("disease")).cast("int")
    return exploded_df.select(*keep, "disease", label.alias("label"), "probability")


def predict_target_probability(model: Model) -> Column:
    """Predict each case's probability for the disease named in its ``disease`` column."""

    def predict(
        disease: pa.Array, age: pa.Array, sex: pa.Array, findings: pa.Array
    ) -> pa.Array:
        probabilities = np.empty(len(disease))
        for name in disease.unique().to_pylist():
            indices = np.flatnonzero(pc.equal(disease, name))
            probabilities[indices] = (
                model.only(name)
                .predict(age.take(indices), sex.take(indices), findings.take(indices))
                .flatten()
            )
        return pa.array(probabilities)

    return make_arrow_udf(predict, "double")("disease", *CASE_COLUMNS)


def flatten_predictions(
    verdicts_df: DataFrame, diseases: Sequence[str], *keep: str
) -> DataFrame:
    """Flatten verdicts for CSV export, with one ``p_`` probability column per disease."""
    base_cols = [*keep, "patient_id", "label", "diagnosis", "is_matched"]
    arrays_df = verdicts_df.select(*base_cols, "scores.disease", "scores.probability")
    probability_cols = [
        lookup_by_name(F.col("probability"), F.col("disease"), F.lit(disease))
        for disease in diseases
    ]
    return arrays_df.select(*base_cols, *probability_cols).toDF(
        *deduplicate_column_names([*base_cols, *(f"p_{name}" for name in diseases)])
    )
