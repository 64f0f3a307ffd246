"""Jobs that fit, apply and evaluate the differential diagnosis model.

Evaluation filters predicted shares by ``threshold`` and actual shares by ``actual_threshold``, which defaults to
``threshold``. If ``severity_limit`` is set, diseases up to that severity use ``severe_threshold`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.defaults import (
    COMPOSITION,
    FULL_RUN,
    QUESTION_BUDGET,
    QUESTIONNAIRE_RUN,
    SEVERE_SHARE_THRESHOLD,
    SEVERITY_LIMIT,
    SHARE_THRESHOLD,
    SWEEP_PERMILLES,
    TRAIN,
    VALIDATE,
)
from prodrome.functions.evidences import predictor_values
from prodrome.models.batches import to_matrix
from prodrome.models.design import FeatureSpec
from prodrome.operators import evaluation, ingest, regression, scoring
from prodrome.operators.cases import to_full_cases
from prodrome.operators.evaluation import ShareThresholds
from prodrome.operators.interviews import replay_interviews
from prodrome.operators.relational import unnest
from prodrome.plans.steps import (
    load_classifier_cases,
    fit_questionnaire,
    fit_feature_spec,
)
from prodrome.runtime import scratch_tables, create_local_dataframe
from prodrome.sources.csv_files import INTERVIEW_LOG_SCHEMA, read_csv
from prodrome.sources.dataset import Dataset, Source
from prodrome.sources.model_store import MODELS_FOLDER, build_linear_model
from prodrome.sources.store import VersionedStore, Version, as_json

_GROUND_TRUTH_COLUMNS = ("patient_id", "pathology", "differential_diagnosis")
_EQUATIONS_NAME = "equations"


def solve_and_store_model(
    data: Dataset,
    store: VersionedStore,
    feature_spec: FeatureSpec,
    equations: np.ndarray,
    model_name: str,
    **metadata: object,
) -> Version:
    """Solve the normal equations and save a new model version, with the equations and metadata needed to refit it."""
    model_store = store.child(MODELS_FOLDER)
    equations_df = create_local_dataframe(
        data.spark, enumerate(equations.tolist()), "row int, sums array<double>"
    )
    default_metadata = {
        "training_source": data.paths("patients"),
        "n_patients": int(equations[0, 0]),
        "scaled_predictors": False,
        "predictors": feature_spec.inputs,
        "conditions": data.conditions.names,
        _EQUATIONS_NAME: model_store.write(
            f"{model_name}/{_EQUATIONS_NAME}", equations_df
        ).number,
    }
    weights_df = regression.solve_least_squares(
        data.spark, equations, feature_spec, data.conditions, model_name
    )
    return model_store.write(model_name, weights_df, **{**default_metadata, **metadata})


def _fit(data: Dataset, store: VersionedStore, model_name: str) -> Version:
    feature_spec = fit_feature_spec(data)
    return solve_and_store_model(
        data,
        store,
        feature_spec,
        _compute_equations(data, data.records(TRAIN), feature_spec),
        model_name,
    )


def _refit(
    data: Dataset,
    store: VersionedStore,
    base: Version,
    model_name: str,
    refit_metadata: dict,
) -> Version:
    """Refit incrementally by adding new training records to the normal equations of ``base``, using its predictors."""
    feature_spec = FeatureSpec.of(data.evidences, base.metadata["predictors"])
    if (feature_spec.inputs, list(data.conditions.names)) != (
        base.metadata["predictors"],
        base.metadata["conditions"],
    ):
        raise ValueError(
            f"the catalogs have changed since {base.path} was fitted; fit the model anew"
        )
    base_equations_df = store.child(MODELS_FOLDER).read(
        f"{model_name}/{_EQUATIONS_NAME}", base.metadata[_EQUATIONS_NAME]
    )
    with scratch_tables(data.spark) as materialize:
        validated_df = ingest.validate_deliveries(
            ingest.filter_by_split(data.table("patient_lines"), TRAIN), materialize
        )
        new_equations = _compute_equations(
            data, ingest.accepted(validated_df), feature_spec
        )
    equations = (
        to_matrix(
            base_equations_df.toArrow().sort_by("row")["sums"], new_equations.shape[1]
        )
        + new_equations
    )
    source_paths = [*base.metadata["training_source"], *data.paths("patient_lines")]
    return solve_and_store_model(
        data,
        store,
        feature_spec,
        equations,
        model_name,
        training_source=source_paths,
        refit=refit_metadata,
    )


def _compute_equations(
    data: Dataset, records_df: DataFrame, feature_spec: FeatureSpec
) -> np.ndarray:
    cases_df = regression.to_cases_with_outcome(
        records_df, data.evidences, data.conditions
    )
    features_df = cases_df.withColumn("predictors", predictor_values(feature_spec))
    return regression.compute_normal_equations(
        features_df, feature_spec, data.conditions
    )


def design_cross_products(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cross products of the regression features, which reveal co-occurrence and collinearity."""
    data = Dataset(spark, source)
    feature_spec = fit_feature_spec(data)
    return regression.compute_cross_products(
        to_full_cases(data.records(TRAIN), data.evidences), feature_spec
    )


def fit_differential_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    model_name: str = COMPOSITION,
) -> DataFrame:
    """Fit a least-squares model that predicts the normalized differential, and save it as a new version.

    Features that are constant or collinear in the training set are marked as aliased and get a coefficient of 0.
    Returns the coefficients as reloaded from the model store.
    """
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    weights_df = store.load(_fit(data, store, model_name)).select(
        "disease", "feature", "weight", "is_aliased"
    )
    return weights_df.toDF("diagnosis", "predictor", "coefficient", "is_aliased")


def refit_differential_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    model_name: str = COMPOSITION,
) -> DataFrame:
    """Refit the model with newly delivered training files and compare it with the base model on the validation set.

    The base model is the latest one that ``fit_differential_model`` saved in ``output_dir``, and is fitted if none
    exists. The refit adds the new files' cross products to the stored ones, so existing records are not reread, and
    is reused as long as those files are unchanged. Returns each version's root mean square error per condition.
    """
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    history = [
        version
        for version in store.child(MODELS_FOLDER).history(model_name)
        if _EQUATIONS_NAME in version.metadata
    ]
    base = next(
        (version for version in history if "refit" not in version.metadata), None
    ) or _fit(data, store, model_name)
    refit_metadata = {"base": base.number, **data.origin("patient_lines")}
    existing_refit = next(
        (
            version
            for version in history
            if version.metadata.get("refit") == refit_metadata
        ),
        None,
    )
    versions = [
        base,
        existing_refit or _refit(data, store, base, model_name, refit_metadata),
    ]
    condition_names = data.conditions.names

    models = {
        version.number: build_linear_model(
            store.load(version), data.evidences, logistic=False
        )
        for version in versions
    }
    validation_df = regression.to_cases_with_outcome(
        data.records(VALIDATE), data.evidences, data.conditions
    )
    grid_rows = [
        (version.number, name, version.metadata["n_patients"])
        for version in versions
        for name in condition_names
    ]
    grid_df = create_local_dataframe(
        spark, grid_rows, "model_version int, diagnosis string, n_train bigint"
    )
    return grid_df.join(
        regression.compute_rmse(validation_df, models),
        ["model_version", "diagnosis"],
        "left",
    )


def predict_differential(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    model_name: str = COMPOSITION,
    split: str = VALIDATE,
) -> DataFrame:
    """Predict the unclipped share of every condition for each patient in a split, using a stored model.

    The predictions are saved with the same columns as ``saved_differentials``.
    """
    data = Dataset(spark, source)
    cases_df = to_full_cases(data.records(split), data.evidences, "patient_id")
    scores = scoring.scores(data.composition(model_name)).alias("scores")
    predictions_df = cases_df.select(
        "patient_id", F.lit(FULL_RUN).alias("run_name"), scores
    )
    published_df = VersionedStore(spark, output_dir).publish(
        f"{FULL_RUN}/predictions", predictions_df
    )
    return unnest(published_df, "scores", "patient_id").toDF(
        "patient_id", "diagnosis", "predicted_share"
    )


def _build_comparisons(
    data: Dataset, predicted: DataFrame, thresholds: ShareThresholds
) -> DataFrame:
    differential_cols = thresholds.actual(data.conditions).alias(
        "actual"
    ), thresholds.predicted(data.conditions).alias("predicted")
    return predicted.select("patient_id", "pathology", *differential_cols)


def _evaluate(
    data: Dataset,
    store: VersionedStore,
    predicted: DataFrame,
    thresholds: ShareThresholds,
) -> DataFrame:
    """Save the thresholded differentials, per-patient metrics and mean metrics; return the per-patient metrics."""
    comparisons_df = _build_comparisons(data, predicted, thresholds)
    differentials_df = store.publish(
        "differentials", evaluation.with_severities(comparisons_df, data.conditions)
    )
    metrics_df = store.publish(
        "patient_metrics", evaluation.patient_metrics(differentials_df, "patient_id")
    )
    store.write("mean_metrics", as_json(evaluation.mean_metrics(metrics_df)))
    return metrics_df


def _predict(
    data: Dataset, cases_df: DataFrame, model_name: str, pathology: str | None
) -> DataFrame:
    filtered_df = (
        cases_df
        if pathology is None
        else cases_df.filter(F.col("pathology") == pathology)
    )
    return filtered_df.select(
        *_GROUND_TRUTH_COLUMNS,
        scoring.scores(data.composition(model_name)).alias("scores"),
    )


def evaluate_differential_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    model_name: str = COMPOSITION,
    threshold: float = SHARE_THRESHOLD,
    actual_threshold: float | None = None,
    severity_limit: int | None = None,
    severe_threshold: float = SEVERE_SHARE_THRESHOLD,
    pathology: str | None = None,
) -> DataFrame:
    """Compute the five metrics for a stored model on the validation set, optionally filtered by ``pathology``."""
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir).child(FULL_RUN)
    cases_df = to_full_cases(
        data.records(VALIDATE), data.evidences, *_GROUND_TRUTH_COLUMNS
    )
    thresholds = ShareThresholds(
        threshold, actual_threshold, severity_limit, severe_threshold
    )
    return _evaluate(
        data, store, _predict(data, cases_df, model_name, pathology), thresholds
    )


def evaluate_adaptive_differential(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    log_csv: str | None = None,
    model_name: str = COMPOSITION,
    threshold: float = SHARE_THRESHOLD,
    actual_threshold: float | None = None,
    severity_limit: int | None = None,
    severe_threshold: float = SEVERE_SHARE_THRESHOLD,
    pathology: str | None = None,
) -> DataFrame:
    """Compute the five metrics for a stored model, using only the evidences confirmed in logged interviews.

    The log is read from ``log_csv`` if given (e.g. the ``interview_log`` output of ``replay_questionnaire``), and
    otherwise from the ``questionnaire_log`` table. Results are saved separately from those of the full run.
    """
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir).child(QUESTIONNAIRE_RUN)
    if log_csv:
        log_df = read_csv(spark, log_csv, INTERVIEW_LOG_SCHEMA)
    else:
        log_df = data.table("questionnaire_log")
    confirmed_df = log_df.select(
        "patient_id", F.col("binary_evidences").alias("evidences")
    )
    cases_df = to_full_cases(
        data.records().drop("evidences").join(confirmed_df, "patient_id"),
        data.evidences,
        *_GROUND_TRUTH_COLUMNS,
    )
    predictions_df = _predict(data, cases_df, model_name, pathology).withColumn(
        "run_name", F.lit(QUESTIONNAIRE_RUN)
    )
    thresholds = ShareThresholds(
        threshold, actual_threshold, severity_limit, severe_threshold
    )
    return _evaluate(
        data, store, store.publish("predictions", predictions_df), thresholds
    )


def evaluate_replayed_differential(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    budget: int = QUESTION_BUDGET,
    model_name: str = COMPOSITION,
    threshold: float = SHARE_THRESHOLD,
    actual_threshold: float | None = None,
    severity_limit: int | None = None,
    severe_threshold: float = SEVERE_SHARE_THRESHOLD,
    pathology: str | None = None,
) -> DataFrame:
    """Replay interviews of ``budget`` questions and compute a stored model's five metrics on the confirmed findings."""
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir).child(QUESTIONNAIRE_RUN)
    patients_df = load_classifier_cases(
        data, keep=["initial_evidence", "differential_diagnosis"]
    )
    cases_df = replay_interviews(
        patients_df, fit_questionnaire(data), budget
    ).withColumn("findings", F.col("confirmed"))
    thresholds = ShareThresholds(
        threshold, actual_threshold, severity_limit, severe_threshold
    )
    return _evaluate(
        data, store, _predict(data, cases_df, model_name, pathology), thresholds
    )


def differential_threshold_sweep(
    spark: SparkSession,
    source: Source,
    *,
    model_name: str = COMPOSITION,
    actual_permilles: Sequence[int] = SWEEP_PERMILLES,
    predicted_permilles: Sequence[int] = SWEEP_PERMILLES,
    severity_limit: int = SEVERITY_LIMIT,
    severe_threshold: float = SEVERE_SHARE_THRESHOLD,
) -> DataFrame:
    """Evaluate a stored model at every actual/predicted threshold pair, with and without the severity override.

    Thresholds are in thousandths. Each validation patient is parsed and scored only once for the whole sweep.
    """
    data = Dataset(spark, source)
    predictions_df = _predict(
        data,
        to_full_cases(data.records(VALIDATE), data.evidences, *_GROUND_TRUTH_COLUMNS),
        model_name,
        None,
    )
    min_thresholds = ShareThresholds(
        min(predicted_permilles) / 1000,
        min(actual_permilles) / 1000,
        severity_limit,
        severe_threshold,
    )
    comparisons_df = _build_comparisons(data, predictions_df, min_thresholds)
    severe_conditions = data.conditions.severe(severity_limit)
    return evaluation.sweep_thresholds(
        comparisons_df,
        actual_permilles,
        predicted_permilles,
        severe_conditions,
        severe_threshold,
    )
