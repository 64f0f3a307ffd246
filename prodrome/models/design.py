"""The feature columns used to encode a patient's findings."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from prodrome.defaults import AGE, COLLAPSED_CODES, INTERCEPT, OTHERS_LABEL, SEX
from prodrome.models.catalogs import (
    MULTI_VALUE,
    Evidence,
    EvidenceCatalog,
    list_allowed_tokens,
)


def get_high_cardinality_evidences(catalog: EvidenceCatalog) -> list[Evidence]:
    """Return the multi-choice evidences with too many values to encode as one column per value."""
    return [
        evidence
        for evidence in catalog.of_type(MULTI_VALUE)
        if evidence.code in COLLAPSED_CODES
    ]


@dataclass(frozen=True)
class FeatureSpec:
    """The feature columns of the wide table and the regression.

    They depend only on the catalog and the frequent training values, so all splits and batches share one schema.
    """

    catalog: EvidenceCatalog
    frequent_tokens: frozenset[str]

    @classmethod
    def of(
        cls, catalog: EvidenceCatalog, frequent_tokens: Iterable[str]
    ) -> FeatureSpec:
        return cls(catalog, frozenset(frequent_tokens))

    @property
    def scales(self) -> list[Evidence]:
        return [evidence for evidence in self.catalog.evidences if evidence.is_scale]

    @property
    def scale_tokens(self) -> list[str]:
        return list_allowed_tokens(self.scales)

    @property
    def choices(self) -> list[Evidence]:
        return [evidence for evidence in self.catalog.evidences if evidence.is_choice]

    @property
    def folded(self) -> list[Evidence]:
        return get_high_cardinality_evidences(self.catalog)

    @property
    def folded_tokens(self) -> list[str]:
        """The rare tokens, which are counted in their code's Others column."""
        return [
            token
            for token in list_allowed_tokens(self.folded)
            if token not in self.frequent_tokens
        ]

    @property
    def flags(self) -> list[str]:
        """The binary codes and multi-choice tokens that have an indicator column."""
        rare_tokens = set(self.folded_tokens)
        multi_choice_tokens = list_allowed_tokens(self.catalog.of_type(MULTI_VALUE))
        return self.catalog.binary_codes + [
            token for token in multi_choice_tokens if token not in rare_tokens
        ]

    @property
    def dummies(self) -> list[str]:
        """The choice tokens encoded as dummy variables. Each choice's default is the reference level and is omitted."""
        return [
            choice.token(value)
            for choice in self.choices
            for value in choice.values
            if value != choice.default
        ]

    @property
    def predictors(self) -> list[str]:
        """Age, sex, then all evidence predictors sorted by name."""
        scale_codes = [scale.code for scale in self.scales]
        others_tokens = [evidence.token(OTHERS_LABEL) for evidence in self.folded]
        return [
            AGE,
            SEX,
            *sorted({*self.flags, *self.dummies, *scale_codes, *others_tokens}),
        ]

    @property
    def inputs(self) -> list[str]:
        """The regression columns. Their order determines which collinear columns are dropped."""
        return [INTERCEPT, *self.predictors]
