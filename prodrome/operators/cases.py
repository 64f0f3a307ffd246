"""Convert records into *cases*, the input rows for the models.

A case has the non-null numeric columns ``age`` and ``sex``, and ``findings``, an array of
distinct tokens. Patients, prototypes and visitors are all converted to cases before scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.evidences import binary_findings, findings
from prodrome.functions.text import parse_age
from prodrome.models.catalogs import EvidenceCatalog

CASE_COLUMNS = ("age", "sex", "findings")


def to_cases(
    records: DataFrame, findings_col: Column, *keep_cols: Column | str
) -> DataFrame:
    """Convert patient records to cases with the given findings. Missing ages become 0, and only "M" counts as male."""
    return records.select(
        *keep_cols,
        F.coalesce(F.nanvl(F.col("age").cast("double"), F.lit(0.0)), F.lit(0.0)).alias(
            "age"
        ),
        F.col("sex").eqNullSafe("M").cast("double").alias("sex"),
        findings_col.alias("findings"),
    )


def to_full_cases(
    records: DataFrame, catalog: EvidenceCatalog, *keep_cols: Column | str
) -> DataFrame:
    """Build cases with all findings, as input for the differential model."""
    return to_cases(records, findings("evidences", catalog), *keep_cols)


def to_binary_cases(
    records: DataFrame, catalog: EvidenceCatalog, *keep_cols: Column | str
) -> DataFrame:
    """Build cases with only binary findings, as input for the classifiers and the questionnaire."""
    return to_cases(records, binary_findings("evidences", catalog), *keep_cols)


def parse_demographics(consultations: DataFrame) -> DataFrame:
    """Parse visitor-entered age and sex into numbers, preserving the raw age as ``typed_age``.

    ``age`` is null if it cannot be parsed. Visitors were asked for "f" or "m", so only "m" counts as male.
    """
    return consultations.withColumns(
        {
            "typed_age": F.col("age"),
            "age": parse_age(F.trim("age")).cast("double"),
            "sex": F.col("sex").eqNullSafe("m").cast("double"),
        }
    )
