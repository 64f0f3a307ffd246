"""Parse, normalize, filter and correlate serialized differentials such as ``[['Gout', 0.6], ['Flu', 0.4]]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodrome.defaults import MISSING_CONDITION_SCORE
from prodrome.functions.basics import let, typed_literal, string_array
from prodrome.functions.scores import filter_scores, is_scored, scores_or_empty, score
from prodrome.models.catalogs import ConditionCatalog

# A well-formed pair: a single- or double-quoted name and an unsigned score. The capture group excludes the brackets.
_SCORE_PAIR_PATTERN = (
    r"""\[((?:'[^']*+'|"[^"]*+"), *+[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)\]"""
)


def entries(differential: Column) -> Column:
    """Parse the well-formed pairs of a serialized differential into a score list, keeping the first pair per name."""

    def parse_pair(pair: Column) -> Column:
        score_text = F.substring_index(pair, ",", -1)
        name = F.call_function(
            "substring_index",
            F.substr(pair, F.lit(2)),
            F.substring(pair, 1, 1),
            F.lit(1),
        )
        return score(name, score_text.cast("double"))

    def deduplicate(scores: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(scores["disease"])) < F.size(scores)
        return F.when(has_duplicates, _deduplicate_by_name(scores)).otherwise(scores)

    pairs = F.regexp_extract_all(
        F.coalesce(differential, F.lit("")), F.lit(_SCORE_PAIR_PATTERN), 1
    )
    return let(F.transform(pairs, parse_pair), deduplicate)


def _deduplicate_by_name(scores: Column) -> Column:
    """Return the first element per name, sorted by name. Sorting keeps this cheap even for very large lists."""

    def keep_first(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, index: ~F.get(ordered, index - 1).disease.eqNullSafe(
                item.disease
            ),
        )

    keyed = F.transform(
        scores, lambda item, index: F.struct(item.disease, index, item.alias("item"))
    )
    return let(F.sort_array(keyed)["item"], keep_first)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def normalize_scores(scores: Column, conditions: ConditionCatalog) -> Column:
    """Normalize a score list to shares that sum to 1 over all catalog conditions.

    Unlisted conditions are first imputed with a tiny score, so an empty list gives a uniform distribution. Since
    they all get the same share, the result is ``struct<listed: score list, unlisted: double>``.
    Unknown names are dropped, and all shares are null if the scores sum to 0.
    """

    def divide_by_total(known: Column, total: Column) -> Column:
        shares = F.transform(
            known,
            lambda item: score(item.disease, F.try_divide(item.probability, total)),
        )
        return F.struct(
            shares.alias("listed"),
            F.try_divide(F.lit(MISSING_CONDITION_SCORE), total).alias("unlisted"),
        )

    def normalize(known: Column) -> Column:
        total = (
            _array_sum(known["probability"])
            + (len(conditions.names) - F.size(known)) * MISSING_CONDITION_SCORE
        )
        finite_total = let(total, lambda value: F.when(value < float("inf"), value))
        return let(finite_total, lambda divisor: divide_by_total(known, divisor))

    return let(
        F.filter(scores, lambda item: item.disease.isin(list(conditions.names))),
        normalize,
    )


def parse_differential_shares(conditions: ConditionCatalog) -> Column:
    """The ``closure`` of the packed ``differential_diagnosis`` of a record."""
    return normalize_scores(entries(F.col("differential_diagnosis")), conditions)


def filter_shares(
    shares: Column, conditions: ConditionCatalog, threshold: float
) -> Column:
    """Filter the output of ``normalize_scores`` to a score list of conditions with a share >= ``threshold``."""

    def get_candidates(normalized: Column) -> Column:
        missing = F.array_except(
            string_array(conditions.names), normalized.listed["disease"]
        )
        all_shares = F.concat(
            normalized.listed,
            F.transform(missing, lambda name: score(name, normalized.unlisted)),
        )
        return F.when(normalized.unlisted >= threshold, all_shares).otherwise(
            normalized.listed
        )

    return filter_scores(let(shares, get_candidates), threshold)


def filter_with_severe_override(
    scores: Column, threshold: float, severe: list[str], severe_threshold: float
) -> Column:
    """Keep the scores that meet ``threshold``, plus those of ``severe`` diseases that meet ``severe_threshold``."""

    def meets_threshold(item: Column) -> Column:
        severe_override = (item.probability >= severe_threshold) & item.disease.isin(
            severe
        )
        return ((item.probability >= threshold) | severe_override) & is_scored(item)

    return F.filter(scores_or_empty(scores), meets_threshold)


def lookup_severity(disease: Column, conditions: ConditionCatalog) -> Column:
    """Look up the severity of a disease in the catalog, returning null if it is unknown."""
    return F.try_element_at(
        typed_literal(conditions.severities, "map<string, int>"), disease
    )


def spearman(left: Column, right: Column) -> Column:
    """Compute the Spearman rank correlation of two equal-length arrays, using average ranks for ties.

    Returns 1 for a single pair, and null if the arrays are empty or either one is constant.
    """

    def centered_ranks(values: Column) -> Column:
        """For each value, count the larger minus the smaller values, which is twice its offset from the mean rank."""
        sorted_arrays = F.array(F.sort_array(values, asc=False), F.sort_array(values))
        return let(
            sorted_arrays,
            lambda arrays: F.transform(
                values,
                lambda x: (
                    F.array_position(arrays[0], x) - F.array_position(arrays[1], x)
                ).cast("double"),
            ),
        )

    def dot(a: Column, b: Column) -> Column:
        return _array_sum(F.zip_with(a, b, lambda x, y: x * y))

    def correlation(x: Column, y: Column) -> Column:
        pearson = F.try_divide(dot(x, y), F.sqrt(dot(x, x) * dot(y, y)))
        return F.when(F.size(x) == 1, 1.0).otherwise(pearson)

    return let(
        F.transform(F.array(left, right), centered_ranks),
        lambda ranks: correlation(ranks[0], ranks[1]),
    )
