"""Data preparation steps shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.defaults import LOGISTIC, TRAIN, VALIDATE
from prodrome.models.design import FeatureSpec
from prodrome.models.questions import QuestionIndex
from prodrome.operators import rates
from prodrome.operators.cases import to_binary_cases
from prodrome.operators.explain import compute_feature_sums, standardized_weights
from prodrome.operators.interviews import join_logged_interviews
from prodrome.operators.reshape import build_feature_spec, frequent_values
from prodrome.operators.sampling import sample_exact
from prodrome.runtime import collect_bounded, spread
from prodrome.sources.dataset import Dataset
from prodrome.sources.store import VersionedStore
from prodrome.sources.tables import COEFFICIENTS, RATES


def fit_feature_spec(data: Dataset, store: VersionedStore | None = None) -> FeatureSpec:
    """Fit the feature spec on the training patients, saving the frequent values to ``store`` if one is given."""
    values_df = frequent_values(data.records(TRAIN), data.evidences)
    return build_feature_spec(
        store.publish("frequent_values", values_df) if store else values_df,
        data.evidences,
    )


def compute_training_rates(data: Dataset) -> DataFrame:
    """Compute the rate of each binary evidence per condition among the training patients."""
    counts_df = rates.count_evidences(
        data.records(TRAIN), data.evidences, data.conditions
    )
    return rates.evidence_rates(counts_df, data.evidences)


def collect_feature_sums(data: Dataset, cases_df: DataFrame) -> pa.Table:
    """Collect the result of ``compute_feature_sums`` to the driver. It has at most one row per condition and code."""
    return collect_bounded(
        compute_feature_sums(cases_df, data.conditions.names),
        rates.MAX_RATES,
        "the table of feature sums",
    )


class TrainingSummary:
    """Training statistics for interviews and explanations, computed in one shared scan unless both are provided."""

    def __init__(self, data: Dataset):
        self._data = data

    def questionnaire(self) -> QuestionIndex:
        """Build the adaptive questionnaire from the stored rates if provided, otherwise from the training data."""
        data = self._data
        if RATES in data.inputs.tables:
            return rates.build_questionnaire_from_rates(
                rates.explode_rate_vectors(data.table(RATES)), data.evidences
            )
        return rates.build_questionnaire_from_sums(self._sums, data.evidences)

    def importance(self) -> DataFrame:
        """Return the stored standardised coefficients if provided, otherwise ``standardized_weights``."""
        has_coefficients = COEFFICIENTS in self._data.inputs.tables
        return (
            self._data.table(COEFFICIENTS)
            if has_coefficients
            else self.standardized_weights()
        )

    def standardized_weights(self) -> DataFrame:
        """Compute the standardised weights of the stored logistic models for the in-scope diseases."""
        return standardized_weights(
            self._data.models.weights(LOGISTIC, self._data.scope), self._sums
        )

    @cached_property
    def _sums(self) -> pa.Table:
        return collect_feature_sums(
            self._data, load_classifier_cases(self._data, TRAIN)
        )


def fit_questionnaire(data: Dataset) -> QuestionIndex:
    """Build the adaptive questionnaire for a job that needs no other training statistics."""
    return TrainingSummary(data).questionnaire()


def load_classifier_cases(
    data: Dataset, split: str | None = VALIDATE, keep: Sequence[str] = ()
) -> DataFrame:
    """Load a split's patients as classifier input cases, with patient_id, pathology and the ``keep`` columns."""
    return to_binary_cases(
        data.records(split), data.evidences, "patient_id", "pathology", *keep
    )


def select_validation_cases(
    data: Dataset, patient_ids: Sequence[int] | None, sample_size: int | None, seed: int
) -> DataFrame:
    """Return classifier cases for the validation patients, optionally filtered by ID and then sampled with ``seed``."""
    patients_df = data.patients(VALIDATE)
    if patient_ids is not None:
        patients_df = patients_df.filter(F.col("patient_id").isin(list(patient_ids)))
    if sample_size is not None:
        patients_df = sample_exact(patients_df, sample_size, seed)
    return to_binary_cases(
        spread(patients_df, "patient_id"), data.evidences, "patient_id", "pathology"
    )


def load_known_interviews(data: Dataset) -> DataFrame:
    """Load the logged interviews of known patients, joined to their full records."""
    return join_logged_interviews(
        data.table("questionnaire_log"), data.patients(), data.evidences
    )
