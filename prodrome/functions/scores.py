"""Expressions over *score lists*, ``array<struct<disease, probability>>``.

Classifier outputs, predicted differentials and recorded differentials all use this schema. A list is no longer
than the condition catalog, so it is filtered, ranked and compared within its row rather than with window functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodrome.defaults import NA_LABEL
from prodrome.functions.basics import string_array

SCORE_TYPE = "struct<disease: string, probability: double>"
SCORE_LIST_TYPE = f"array<{SCORE_TYPE}>"


def score(disease: Column, probability: Column) -> Column:
    """Build one element of a score list."""
    return F.struct(disease.alias("disease"), probability.alias("probability"))


def build_score_list(diseases: Iterable[str], probabilities: Column) -> Column:
    """Zip ``diseases`` with an array of probabilities in the same order."""
    return F.arrays_zip(
        string_array(diseases).alias("disease"), probabilities.alias("probability")
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even in floating point, avoiding the per-value decimal allocation of ``bround``."""
    return F.rint(value * 10.0**decimals) / 10.0**decimals


def is_scored(item: Column) -> Column:
    """Check that an element has a non-null disease and a probability that is neither null nor NaN."""
    # Spark sorts NaN above all other values, so this comparison excludes NaN as well as null.
    return (item.probability <= float("inf")) & item.disease.isNotNull()


def scores_or_empty(scores: Column) -> Column:
    """Replace a null score list with an empty one."""
    return F.coalesce(scores, F.array().cast(SCORE_LIST_TYPE))


def filter_scores(scores: Column, threshold: float) -> Column:
    """Keep the elements whose probability is at least ``threshold``."""
    return F.filter(
        scores_or_empty(scores),
        lambda item: (item.probability >= threshold) & is_scored(item),
    )


def sort_scores(scores: Column) -> Column:
    """Sort a score list by descending probability, breaking ties by ascending name."""
    keyed = F.transform(
        scores,
        lambda item: F.struct((-item.probability).alias("key"), item.alias("item")),
    )
    return F.sort_array(keyed)["item"]


def best(scores: Column) -> Column:
    """Return the highest-probability element, or null if there is none. Ties are broken by ascending name."""

    def update_best(acc: Column, item: Column) -> Column:
        higher_or_sorts_first = (item.probability > acc.probability) | (
            item.disease < acc.disease
        )
        is_better = acc.isNull() | (
            (item.probability >= acc.probability) & higher_or_sorts_first
        )
        return F.when(is_better & is_scored(item), item).otherwise(acc)

    return F.aggregate(scores, F.lit(None).cast(SCORE_TYPE), update_best)


def scope_label(
    pathology: Column, scope: Iterable[str], otherwise: str = NA_LABEL
) -> Column:
    """Return the ground-truth label for classifiers: the pathology if it is in scope, else ``otherwise``."""
    return F.when(pathology.isin(list(scope)), pathology).otherwise(otherwise)


def min_rank(value: Column, sorted_desc: Column) -> Column:
    """Return the 1-based rank of ``value`` in an array sorted in descending order. Ties get the minimum rank."""
    return F.array_position(sorted_desc, value).cast("int")


def average_rank(value: Column, sorted_desc: Column, sorted_asc: Column) -> Column:
    """Return the 1-based descending rank of ``value``, given the array sorted both ways. Ties get the mean rank."""
    return (
        F.array_position(sorted_desc, value)
        + F.size(sorted_asc)
        + 1
        - F.array_position(sorted_asc, value)
    ) / 2
