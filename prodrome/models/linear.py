"""Multi-disease linear models: the differential model and the logistic classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from prodrome.defaults import AGE, INTERCEPT, OTHERS_LABEL, SEX
from prodrome.models.batches import multi_hot_encode, positions, to_lists
from prodrome.models.catalogs import EvidenceCatalog


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-margins))


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one row per disease in ``person_weights`` (intercept, age, sex) and ``token_effects``."""

    diseases: list[str]
    tokens: list[str]
    person_weights: np.ndarray
    token_effects: np.ndarray
    logistic: bool

    @classmethod
    def from_weights(
        cls, weights: pa.Table, catalog: EvidenceCatalog, logistic: bool
    ) -> LinearModel:
        """Build the model from ``(disease, feature, weight)`` rows.

        Scales and Others columns are precomputed into one effect per token. A token that isn't a
        feature of a disease's model falls back to the weight of its code's Others column.
        """
        diseases = sorted(weights["disease"].unique().to_pylist())
        features = weights["feature"].unique().to_pylist()
        weight_matrix = np.full((len(features), len(diseases)), np.nan)
        indices = positions(weights["feature"], features), positions(
            weights["disease"], diseases
        )
        weight_matrix[indices] = weights["weight"].to_numpy()
        weights_by_feature = dict(zip(features, weight_matrix))

        def get_weights(feature: str, default: np.ndarray | float = 0.0) -> np.ndarray:
            feature_weights = weights_by_feature.get(
                feature, np.full(len(diseases), np.nan)
            )
            return np.where(np.isnan(feature_weights), default, feature_weights)

        effects = {}
        for evidence in catalog.evidences:
            others_weights = get_weights(evidence.token(OTHERS_LABEL))
            effects.update(
                {token: get_weights(token, others_weights) for token in evidence.tokens}
            )
            if evidence.is_scale:
                for value in evidence.values:
                    effects[evidence.token(value)] += float(value) * get_weights(
                        evidence.code
                    )
        tokens = [token for token, effect in effects.items() if effect.any()]
        effect_matrix = np.array([effects[token] for token in tokens]).reshape(
            len(tokens), len(diseases)
        )
        person_weights = np.column_stack(
            [get_weights(INTERCEPT), get_weights(AGE), get_weights(SEX)]
        )
        return cls(diseases, tokens, person_weights, effect_matrix.T.copy(), logistic)

    def only(self, disease: str) -> LinearModel:
        """Return the model restricted to a single disease."""
        row = [self.diseases.index(disease)]
        return LinearModel(
            [disease],
            self.tokens,
            self.person_weights[row],
            self.token_effects[row],
            self.logistic,
        )

    def predict(
        self, age: pa.Array, sex: pa.Array, findings: pa.ListArray
    ) -> pa.ListArray:
        """Predict one differential share or probability per case and disease.

        Effects are summed in token order rather than by a matrix product, whose floating-point rounding would
        depend on a case's position in the batch. Identical cases therefore get identical predictions.
        """
        case_indices, token_indices = np.nonzero(
            multi_hot_encode(findings, self.tokens)
        )
        intercepts, age_weights, sex_weights = self.person_weights.T
        scores = intercepts + np.outer(age, age_weights) + np.outer(sex, sex_weights)
        for disease_index, effects in enumerate(self.token_effects):
            scores[:, disease_index] += np.bincount(
                case_indices, effects[token_indices], minlength=len(findings)
            )
        return to_lists(sigmoid(scores) if self.logistic else scores)
