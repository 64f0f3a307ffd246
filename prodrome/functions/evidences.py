"""Parse serialized evidence lists such as ``['E_12', 'E_20_@_7']`` into tokens, findings and predictors.

*Tokens* are the raw list elements. *Findings* are the distinct tokens that are valid in the catalog, with at
most one value per single-value code. *Binary findings* are the findings with yes/no codes. Everything is
computed within each patient's row, so parsing a table requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodrome.defaults import AGE, OTHERS_LABEL, SEX, VALUE_SEPARATOR
from prodrome.functions.basics import filter_isin, let, string_array
from prodrome.models.catalogs import EvidenceCatalog
from prodrome.models.design import FeatureSpec

# Square brackets, single and double quotes, and spaces. Stripping them, rather than parsing the list, recovers
# the readable part of a truncated list.
_PUNCTUATION_PATTERN = r"[\[\]\x27\x22 ]+"


def _split_tokens_sql(column: str) -> str:
    return f"split(regexp_replace(coalesce(`{column}`, ''), r'{_PUNCTUATION_PATTERN}', ''), ',')"


def tokens(column: str) -> Column:
    """Split the serialized list in ``column`` into tokens, preserving order and duplicates."""
    return F.array_remove(F.expr(_split_tokens_sql(column)), "")


def pack_tokens(items: Column) -> Column:
    """Serialize an array of tokens; the inverse of ``tokens``."""
    quoted = F.transform(items, lambda item: F.concat(F.lit("'"), item, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def token_code(token: Column) -> Column:
    """Extract the evidence code from a token."""
    return F.substring_index(token, VALUE_SEPARATOR, 1)


def token_value(token: Column) -> Column:
    """Extract the value from a token, defaulting to ``"1"`` for a code without one."""
    sep_pos = F.instr(token, VALUE_SEPARATOR)
    return F.when(sep_pos > 0, F.substr(token, sep_pos + len(VALUE_SEPARATOR))).when(
        sep_pos == 0, "1"
    )


def filter_tokens(column: str, wanted: Iterable[str]) -> Column:
    """Return the distinct tokens of the serialized list in ``column`` that are in ``wanted``, preserving order."""
    return F.array_distinct(filter_isin(_split_tokens_sql(column), wanted))


def binary_findings(column: str, catalog: EvidenceCatalog) -> Column:
    """Extract the binary findings from the serialized list in ``column``."""
    return filter_tokens(column, catalog.binary_codes)


def findings(column: str, catalog: EvidenceCatalog) -> Column:
    """Extract all findings from the serialized list in ``column``. Single-value codes keep their first valid value."""
    # Lambdas here must not capture variables from an enclosing lambda: Spark fails to plan a Python UDF, such as
    # a model's, whose argument contains such a capture.

    def is_single_value(token: Column) -> Column:
        return token.isin(catalog.single_value_tokens)

    def append_unless_duplicate(acc: Column, token: Column) -> Column:
        is_duplicate = is_single_value(token) & F.array_contains(
            F.transform(acc, token_code), token_code(token)
        )
        return F.when(is_duplicate, acc).otherwise(F.array_append(acc, token))

    def deduplicate_single_value_codes(valid: Column) -> Column:
        codes = F.transform(F.filter(valid, is_single_value), token_code)
        has_duplicates = let(
            codes, lambda arr: F.size(F.array_distinct(arr)) < F.size(arr)
        )
        return F.when(
            has_duplicates,
            F.aggregate(valid, string_array([]), append_unless_duplicate),
        ).otherwise(valid)

    return let(filter_tokens(column, catalog.tokens), deduplicate_single_value_codes)


def predictor_values(spec: FeatureSpec) -> Column:
    """Return the non-zero predictors of a case as ``array<struct<predictor, predictor_value>>``.

    Requires the case columns ``age``, ``sex`` and ``findings``.
    """

    def make_entry(name: Column, value: Column) -> Column:
        return F.struct(
            name.alias("predictor"), value.cast("double").alias("predictor_value")
        )

    def count_collapsed(codes: Column) -> Column:
        return F.transform(
            F.array_distinct(codes),
            lambda code: make_entry(
                F.concat(code, F.lit(VALUE_SEPARATOR + OTHERS_LABEL)),
                F.size(codes) - F.size(F.array_remove(codes, code)),
            ),
        )

    demographics = F.array(
        make_entry(F.lit(AGE), F.col("age")), make_entry(F.lit(SEX), F.col("sex"))
    )
    scales = F.transform(
        filter_isin("findings", spec.scale_tokens),
        lambda token: make_entry(token_code(token), token_value(token)),
    )
    return F.concat(
        F.filter(
            F.concat(demographics, scales), lambda item: item.predictor_value != 0
        ),
        F.transform(
            filter_isin("findings", spec.flags + spec.dummies),
            lambda token: make_entry(token, F.lit(1)),
        ),
        let(
            F.transform(filter_isin("findings", spec.folded_tokens), token_code),
            count_collapsed,
        ),
    )
