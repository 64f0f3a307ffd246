"""The differential model: multi-output least-squares regression of condition probabilities on patient predictors.

A single pass sums the cross products of inputs and outcomes, and all conditions are solved from the
resulting matrix. The sums are additive across tables, so a refit only has to read the new records.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.functions.basics import lookup_by_name, string_array
from prodrome.functions.differentials import parse_differential_shares
from prodrome.functions.evidences import predictor_values
from prodrome.models.batches import owners, positions
from prodrome.models.catalogs import ConditionCatalog, EvidenceCatalog
from prodrome.models.design import FeatureSpec
from prodrome.models.linear import LinearModel
from prodrome.operators.cases import to_full_cases
from prodrome.operators.matrices import partial_sums, sum_matrix
from prodrome.operators.relational import unnest
from prodrome.operators.scoring import scores
from prodrome.runtime import create_local_dataframe
from prodrome.sources.tables import SCHEMAS

# An input is aliased (collinear) if earlier inputs explain all but this fraction of its sum of squares.
_ALIAS_TOLERANCE = 1e-10


def to_cases_with_outcome(
    records: DataFrame, evidences: EvidenceCatalog, conditions: ConditionCatalog
) -> DataFrame:
    """Convert packed records to cases, with the differential normalized to sum to 1 as ``outcome``."""
    return to_full_cases(
        records, evidences, parse_differential_shares(conditions).alias("outcome")
    )


def _build_outcome_matrix(
    outcomes: pa.StructArray, condition_names: Sequence[str]
) -> np.ndarray:
    listed, unlisted = outcomes.flatten()
    diseases, probabilities = listed.flatten().flatten()
    matrix = np.repeat(unlisted.to_numpy()[:, None], len(condition_names), axis=1)
    matrix[owners(listed), positions(diseases, condition_names)] = (
        probabilities.to_numpy()
    )
    return matrix


def _build_design_matrix(
    predictors: pa.ListArray, input_names: list[str]
) -> np.ndarray:
    names, values = predictors.flatten().flatten()
    matrix = np.zeros((len(predictors), len(input_names)))
    matrix[:, 0] = 1.0
    matrix[owners(predictors), positions(names, input_names)] = values.to_numpy()
    return matrix


def compute_cross_products(cases: DataFrame, feature_spec: FeatureSpec) -> DataFrame:
    """Return predictor_a, predictor_b, n_both and cross_product for each pair of co-occurring inputs.

    The products are summed as matrices within each task, which avoids emitting a row per patient and pair.
    """
    input_names = feature_spec.inputs

    def compute_gram_matrices(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray]]:
        design_matrix = _build_design_matrix(batch["predictors"], input_names)
        indicators = (design_matrix != 0).astype(np.float64)
        yield 0, np.triu(indicators.T @ indicators)
        yield 1, np.triu(design_matrix.T @ design_matrix)

    def sum_entries(matrix_id: int) -> Column:
        return F.sum(
            F.when(F.col("matrix") == matrix_id, F.col("value")).otherwise(0.0)
        )

    predictors = cases.select(predictor_values(feature_spec).alias("predictors"))
    grouped_entries = partial_sums(predictors, compute_gram_matrices).groupBy(
        "row", "column"
    )
    sums = grouped_entries.agg(
        sum_entries(0).cast("bigint").alias("n_both"),
        sum_entries(1).alias("cross_product"),
    )
    pair = F.get(string_array(input_names), "row"), F.get(
        string_array(input_names), "column"
    )
    return sums.select(
        F.least(*pair).alias("predictor_a"),
        F.greatest(*pair).alias("predictor_b"),
        "n_both",
        "cross_product",
    )


def compute_normal_equations(
    df: DataFrame, feature_spec: FeatureSpec, conditions: ConditionCatalog
) -> np.ndarray:
    """Compute ``X'[X Y]`` over the rows that have an outcome. The top-left entry is the number of those rows."""
    input_names = feature_spec.inputs
    condition_names = conditions.names

    def compute_batch_products(batch: pa.RecordBatch) -> np.ndarray:
        labelled = batch.filter(batch["outcome"].field("unlisted").is_valid())
        design_matrix = _build_design_matrix(labelled["predictors"], input_names)
        return np.hstack(
            [
                design_matrix.T @ design_matrix,
                design_matrix.T
                @ _build_outcome_matrix(labelled["outcome"], condition_names),
            ]
        )

    return sum_matrix(
        df.select("predictors", "outcome"),
        compute_batch_products,
        (len(input_names), len(input_names) + len(condition_names)),
    )


def _find_independent_columns(gram: np.ndarray) -> np.ndarray:
    """Return a mask of columns linearly independent of earlier ones, via a Cholesky factorisation that skips the rest."""
    factor = np.zeros_like(gram)
    for column in range(len(gram)):
        residual = (
            gram[column:, column] - factor[column:, :column] @ factor[column, :column]
        )
        if residual[0] > _ALIAS_TOLERANCE * gram[column, column]:
            factor[column:, column] = residual / np.sqrt(residual[0])
    return factor.diagonal() > 0


def solve_least_squares(
    spark: SparkSession,
    equations: np.ndarray,
    feature_spec: FeatureSpec,
    conditions: ConditionCatalog,
    model_name: str,
) -> DataFrame:
    """Solve the normal equations, returning the weights in the ``model_weights`` schema plus ``is_aliased``.

    Aliased inputs get weight 0, rather than the weight a pseudo-inverse would assign them. This keeps the predicted
    probabilities summing to 1 even for a patient who violates a collinearity present in the training set.
    """
    gram, moments = np.hsplit(equations, [len(equations)])
    independent = _find_independent_columns(gram)
    scale = np.sqrt(gram.diagonal()[independent])[:, None]
    weights = np.zeros_like(moments)
    weights[independent] = (
        np.linalg.solve(
            gram[np.ix_(independent, independent)] / scale / scale.T,
            moments[independent] / scale,
        )
        / scale
    )
    rows = (
        (model_name, disease, feature, weight, not is_independent)
        for feature, is_independent, feature_weights in zip(
            feature_spec.inputs, independent, weights.tolist()
        )
        for disease, weight in zip(conditions.names, feature_weights)
    )
    return create_local_dataframe(
        spark, rows, f"{SCHEMAS['model_weights']}, is_aliased boolean"
    )


def compute_rmse(cases: DataFrame, models: Mapping[int, LinearModel]) -> DataFrame:
    """Compute the ``rmse`` against each case's ``outcome`` per model_version and diagnosis, in a single pass."""
    version_scores = [
        F.struct(F.lit(version).alias("model_version"), scores(model).alias("scores"))
        for version, model in models.items()
    ]
    outcome_cols = [
        F.col("outcome.listed.disease").alias("names"),
        F.col("outcome.listed.probability").alias("shares"),
    ]
    scored = unnest(cases, F.array(*version_scores), *outcome_cols, "outcome.unlisted")
    predictions = unnest(
        scored, "scores", "model_version", "names", "shares", "unlisted"
    )
    actual = F.coalesce(
        lookup_by_name(F.col("shares"), F.col("names"), F.col("disease")), "unlisted"
    )
    return predictions.groupBy(
        "model_version", F.col("disease").alias("diagnosis")
    ).agg(F.sqrt(F.avg((F.col("probability") - actual) ** 2)).alias("rmse"))
