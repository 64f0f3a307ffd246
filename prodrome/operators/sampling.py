"""Deterministic patient sampling that depends only on the seed and the patient ids.

Each patient gets a *draw*, a 64-bit hash of the seed and id. For a fixed seed the hash is a permutation of the
64-bit integers, so draws never collide and the n lowest form a uniform sample of exactly n patients.
Once the cutoff is found, sampling is just a filter, with no sort or shuffle of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.basics import equals, typed_literal, string_array

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_BITS_PER_PASS = 11


@dataclass(frozen=True)
class ClassCounts:
    """The total patient count and the number of positive patients per disease."""

    total: int
    positives: dict[str, int]

    def balanced(self, disease: str) -> int:
        """Return the size of the minority class for a disease."""
        return min(self.positives[disease], self.total - self.positives[disease])


def draw(seed: int) -> Column:
    """Return a 64-bit hash of ``seed`` and the patient id, which defines a reproducible random order."""
    return F.xxhash64(F.lit(seed).cast("bigint"), F.col("patient_id").cast("bigint"))


def _assign_stratum(diseases: Sequence[str]) -> Column:
    """Return the 1-based position of the patient's pathology in ``diseases``, or 0 if absent."""
    return F.coalesce(
        F.array_position(string_array(diseases), F.col("pathology")), F.lit(0)
    ).alias("stratum")


def count_classes(patients: DataFrame, diseases: Sequence[str]) -> ClassCounts:
    """Compute the one-vs-rest class counts for each disease."""
    stratum_sizes = dict(patients.groupBy(_assign_stratum(diseases)).count().collect())
    positives = {
        disease: stratum_sizes.get(stratum, 0)
        for stratum, disease in enumerate(diseases, start=1)
    }
    return ClassCounts(sum(stratum_sizes.values()), positives)


@dataclass
class _CutoffSearch:
    """State of the search for the cutoff draw that selects exactly ``size`` patients from ``strata``.

    The cutoff lies between ``low`` and ``high``; ``size`` tracks how many patients are still needed from that range.
    """

    strata: list[int]
    size: int
    low: int = _LOWEST
    high: int = _HIGHEST
    is_found: bool = False

    def narrow(self, histogram: pa.Table, shift: int) -> None:
        """Narrow the range using counts per stratum and prefix (``draw >> shift``), sorted by ascending prefix."""
        stratum, prefix, count = (column.to_numpy() for column in histogram.columns)
        mask = (
            np.isin(stratum, self.strata)
            & (prefix >= self.low >> shift)
            & (prefix <= self.high >> shift)
        )
        prefix, count = prefix[mask], count[mask]
        if count.sum() <= self.size:
            self.is_found = True
            return
        cutoff_prefix = int(prefix[np.searchsorted(count.cumsum(), self.size)])
        self.low, self.high = cutoff_prefix << shift, ((cutoff_prefix + 1) << shift) - 1
        self.size -= count[prefix < cutoff_prefix].sum()
        self.is_found = count[prefix == cutoff_prefix].sum() == self.size or shift == 0


def _find_cutoffs(draws_df: DataFrame, searches: Sequence[_CutoffSearch]) -> list[int]:
    """Find the cutoff for each search by radix selection over rows with ``stratum`` and ``draw`` columns.

    Each pass buckets the draws by 11 more leading bits, but only under prefixes that still contain a cutoff.
    A pass collects a histogram of bounded size, and four passes are enough for 100 billion rows.
    """
    shift = 64
    while pending := [search for search in searches if not search.is_found]:
        if shift < 64:
            draws_df = draws_df.filter(
                F.shiftright("draw", shift).isin(
                    sorted({search.low >> shift for search in pending})
                )
            )
        shift = max(shift - _BITS_PER_PASS, 0)
        counts_df = draws_df.groupBy(
            "stratum", F.shiftright("draw", shift).alias("prefix")
        ).count()
        histogram = counts_df.toArrow().sort_by("prefix")
        for search in pending:
            search.narrow(histogram, shift)
    return [search.high for search in searches]


def sample_exact(patients: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` patients without replacement, or return all patients if there are fewer."""
    if size <= 0:
        return patients.limit(0)
    draws_df = patients.select(F.lit(0).alias("stratum"), draw(seed).alias("draw"))
    return patients.filter(
        draw(seed) <= _find_cutoffs(draws_df, [_CutoffSearch([0], size)])[0]
    )


def sample_fraction(patients: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each patient with probability ``fraction``. Unlike ``DataFrame.sample``, this is independent of file layout."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1, not at {fraction}")
    return (
        patients
        if fraction == 1
        else patients.filter(draw(seed) < _LOWEST + int(fraction * 2**64))
    )


def assign_balanced_sets(patients: DataFrame, counts: ClassCounts, seed: int) -> Column:
    """Return the balanced training sets each patient belongs to, as ``array<struct<disease, label>>``.

    Each disease's set keeps the whole minority class and randomly downsamples the majority class to match. Diseases
    with an empty class are skipped. The cutoffs for all diseases are found in the same passes over ``patients``.
    """
    diseases = list(counts.positives)
    strata = range(len(diseases) + 1)
    tasks, searches = [], []
    for positive_stratum, disease in enumerate(diseases, start=1):
        if size := counts.balanced(disease):
            downsample_positives = counts.positives[disease] > size
            tasks.append({"disease": disease, "cuts_positives": downsample_positives})
            searches.append(
                _CutoffSearch(
                    [
                        stratum
                        for stratum in strata
                        if (stratum == positive_stratum) == downsample_positives
                    ],
                    size,
                )
            )
    cutoffs = _find_cutoffs(
        patients.select(_assign_stratum(diseases), draw(seed).alias("draw")), searches
    )
    rules = typed_literal(
        [{**task, "cutoff": cutoff} for task, cutoff in zip(tasks, cutoffs)],
        "array<struct<disease: string, cuts_positives: boolean, cutoff: bigint>>",
    )

    def is_positive(rule: Column) -> Column:
        return equals(F.col("pathology"), rule.disease)

    matching_rules = F.filter(
        rules,
        lambda rule: (draw(seed) <= rule.cutoff)
        | (is_positive(rule) != rule.cuts_positives),
    )
    return F.transform(
        matching_rules,
        lambda rule: F.struct(
            rule.disease.alias("disease"), is_positive(rule).cast("int").alias("label")
        ),
    )
