"""Catalogs of evidences (questions) and conditions (diagnoses)."""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass, replace

from prodrome.defaults import VALUE_SEPARATOR

BINARY, SINGLE_VALUE, MULTI_VALUE = "B", "C", "M"


@dataclass(frozen=True)
class Evidence:
    """A question definition. A single-value evidence is a *scale* if its values are numeric, otherwise a *choice*."""

    code: str
    data_type: str
    values: tuple[str, ...] = ()
    numeric: bool = False
    default: str | None = None
    question: str | None = None

    @property
    def is_scale(self) -> bool:
        return self.data_type == SINGLE_VALUE and self.numeric

    @property
    def is_choice(self) -> bool:
        return self.data_type == SINGLE_VALUE and not self.numeric

    @property
    def tokens(self) -> list[str]:
        """The valid tokens for this evidence in a record."""
        return list(self.levels)

    @property
    def levels(self) -> dict[str, str | None]:
        """A mapping from each valid token to its value, which is ``None`` for a binary code."""
        if self.data_type in (SINGLE_VALUE, MULTI_VALUE):
            return {self.token(value): value for value in self.values}
        return {self.code: None} if self.data_type == BINARY else {}

    def token(self, value: str) -> str:
        return f"{self.code}{VALUE_SEPARATOR}{value}"


@dataclass(frozen=True)
class EvidenceCatalog:
    """All evidences, sorted by code."""

    evidences: tuple[Evidence, ...]

    def of_type(self, data_type: str) -> list[Evidence]:
        return [
            evidence for evidence in self.evidences if evidence.data_type == data_type
        ]

    @property
    def binary_codes(self) -> list[str]:
        return list_allowed_tokens(self.of_type(BINARY))

    @property
    def single_value_tokens(self) -> list[str]:
        return list_allowed_tokens(self.of_type(SINGLE_VALUE))

    @property
    def tokens(self) -> list[str]:
        return list_allowed_tokens(self.evidences)


def list_allowed_tokens(evidences: Iterable[Evidence]) -> list[str]:
    """Return all valid tokens for the given evidences."""
    return [token for evidence in evidences for token in evidence.tokens]


@dataclass(frozen=True)
class ConditionCatalog:
    """All conditions, sorted by name. ``scope`` lists the diseases for which a classifier is trained."""

    names: tuple[str, ...]
    scope: tuple[str, ...]
    severities: dict[str, int]
    slugs: dict[str, str]

    def severe(self, max_severity: int) -> list[str]:
        """Return the conditions whose severity is known and at most ``max_severity``."""
        return [
            name
            for name, severity in self.severities.items()
            if severity <= max_severity
        ]

    def with_scope(self, scope: Iterable[str]) -> ConditionCatalog:
        diseases = set(scope)
        if unknown := diseases.difference(self.names):
            raise ValueError(f"not in the condition catalog: {sorted(unknown)}")
        return replace(self, scope=tuple(sorted(diseases)))

    def folder(self, name: str) -> str:
        """Return a condition's directory name: its slug, plus a checksum if the slug collides or is not a valid name."""
        slug = self.slugs[name]
        if (
            slug.strip(".")
            and sum(other.lower() == slug.lower() for other in self.slugs.values()) == 1
        ):
            return slug
        return f"{slug}-{zlib.crc32(name.encode()):08x}"
