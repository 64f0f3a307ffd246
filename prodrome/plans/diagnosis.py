"""Diagnose patients with stored classifiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.defaults import (
    FULL_RUN,
    LOGISTIC,
    NA_LABEL,
    POSITIVE_THRESHOLD,
    QUESTION_BUDGET,
    QUESTIONNAIRE_RUN,
    TEST,
)
from prodrome.functions.basics import equals
from prodrome.functions.scores import filter_scores, sort_scores
from prodrome.models import Model
from prodrome.operators import errors, scoring
from prodrome.operators.interviews import replay_interviews
from prodrome.operators.relational import unnest
from prodrome.plans.steps import load_classifier_cases, fit_questionnaire
from prodrome.runtime import create_local_dataframe
from prodrome.sources.dataset import Dataset, Source
from prodrome.sources.store import VersionedStore, as_csv, as_json


def disease_probabilities(spark: SparkSession, source: Source) -> DataFrame:
    """Score every validation patient with every stored classifier for the in-scope diseases, rounded to two decimals."""
    dataset = Dataset(spark, source)
    scored_df = scoring.score_families(
        load_classifier_cases(dataset), dataset.classifiers()
    )
    return unnest(scored_df, "scores", "patient_id", "model_name")


def store_run(
    dataset: Dataset,
    output_dir: str | None,
    run_name: str,
    cases_df: DataFrame,
    threshold: float,
    *keep: str,
    classifiers: Mapping[str, Model] | None = None,
) -> DataFrame:
    """Score the cases and write the run's verdicts (with the ``saved_scores`` columns and as CSV) and error rates.

    Jobs with several runs can pass in the stored ``classifiers`` so that they are loaded only once.
    """
    store = VersionedStore(dataset.spark, output_dir).child(run_name)
    classifiers = dataset.classifiers() if classifiers is None else classifiers
    scored_df = scoring.score_families(cases_df, classifiers).withColumn(
        "run_name", F.lit(run_name)
    )
    saved_scores_df = scored_df.select(
        "patient_id", "model_name", "run_name", "pathology", "scores", *keep
    )
    verdicts_df = store.publish(
        "verdicts", scoring.with_verdict(saved_scores_df, dataset.scope, threshold)
    )
    summary_df = errors.count_matches(
        errors.count_verdicts(verdicts_df, "model_name"), "model_name"
    )
    store.write_all(
        {
            "predictions": as_csv(
                scoring.flatten_predictions(verdicts_df, dataset.scope, "model_name"),
                "model_name",
            ),
            "match_summary": as_json(summary_df, "model_name"),
        }
    )
    return verdicts_df.select(
        "patient_id",
        "model_name",
        *keep,
        F.when(F.col("label") == NA_LABEL, "").otherwise(F.col("label")).alias("label"),
        F.array_remove(F.array("diagnosis"), NA_LABEL).alias("predicted_diagnosis"),
        "best_probability",
        "is_matched",
    )


def evaluate_single_diagnosis(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    threshold: float = POSITIVE_THRESHOLD,
) -> DataFrame:
    """Predict one diagnosis per validation patient and model family, and flag whether it is correct.

    A patient whose pathology is out of scope has an empty label, which matches only when no diagnosis is predicted.
    """
    dataset = Dataset(spark, source)
    return store_run(
        dataset, output_dir, FULL_RUN, load_classifier_cases(dataset), threshold
    )


def questionnaire_diagnoses(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    budget: int = QUESTION_BUDGET,
    threshold: float = POSITIVE_THRESHOLD,
) -> DataFrame:
    """Diagnose every validation patient using only findings confirmed in an adaptive interview of ``budget`` questions."""
    dataset = Dataset(spark, source)
    interviews_df = replay_interviews(
        load_classifier_cases(dataset, keep=["initial_evidence"]),
        fit_questionnaire(dataset),
        budget,
    )
    cases_df = interviews_df.withColumns(
        {"findings": F.col("confirmed"), "n_confirmed": F.size("confirmed")}
    )
    return store_run(
        dataset, output_dir, QUESTIONNAIRE_RUN, cases_df, threshold, "n_confirmed"
    )


def top_three_diagnoses(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = POSITIVE_THRESHOLD,
    top: int = 3,
) -> DataFrame:
    """Score all patients with every stored logistic model and keep each patient's ``top`` most likely positive diagnoses."""
    dataset = Dataset(spark, source)
    model = dataset.models.classifiers(
        dataset.evidences, diseases=None, families=[LOGISTIC]
    )[LOGISTIC]
    top_scores = F.slice(
        sort_scores(filter_scores(scoring.scores(model), threshold)), 1, top
    )
    ranked_df = unnest(
        load_classifier_cases(dataset, split=None),
        top_scores,
        "patient_id",
        "pathology",
        number="place",
    )
    return ranked_df.withColumn(
        "is_pathology", equals(F.col("disease"), F.col("pathology"))
    ).drop("pathology")


def classifier_test_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate each stored classifier on the test split: confusion matrix, accuracy, recall and F1."""
    dataset = Dataset(spark, source)
    classifiers = dataset.classifiers()
    scored_df = scoring.score_families(
        load_classifier_cases(dataset, TEST), classifiers, rounded=False
    )
    confusion_df = errors.compute_confusion_matrix(
        scoring.explode_one_vs_rest(scored_df, "model_name"), "model_name", "disease"
    )
    classifier_keys = [
        (family, disease)
        for family, model in classifiers.items()
        for disease in model.diseases
    ]
    classifiers_df = create_local_dataframe(
        spark, classifier_keys, "model_name string, disease string"
    )
    return errors.with_binary_metrics(
        classifiers_df.join(confusion_df, classifiers_df.columns, "left").fillna(0)
    )
