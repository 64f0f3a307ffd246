"""Occurrence rates of each binary evidence per condition, used to build the adaptive questionnaire."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.defaults import AGE
from prodrome.functions.basics import string_array
from prodrome.functions.evidences import binary_findings
from prodrome.models.batches import positions
from prodrome.models.catalogs import ConditionCatalog, EvidenceCatalog
from prodrome.models.questions import QuestionIndex
from prodrome.operators.relational import count_elements, unnest
from prodrome.runtime import collect_bounded

MAX_RATES = 10_000_000


def count_evidences(
    records: DataFrame, evidences: EvidenceCatalog, conditions: ConditionCatalog
) -> DataFrame:
    """Count records per catalog condition and code. The row with a null code holds the condition's total.

    Counts are additive across tables, so they can be updated incrementally without rescanning old records.
    """
    valid_records = records.filter(F.col("pathology").isin(list(conditions.names)))
    return count_elements(
        valid_records, "pathology", binary_findings("evidences", evidences), "evidence"
    )


def merge_counts(counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Sum two ``count_evidences`` results by condition and code."""
    return (
        counts.unionByName(new_counts)
        .groupBy("pathology", "evidence")
        .agg(F.sum("n_with").alias("n_with"))
    )


def evidence_rates(counts: DataFrame, evidences: EvidenceCatalog) -> DataFrame:
    """Return evidence, pathology, n_patients, n_with and rate for every binary code and counted condition."""
    has_code = F.col("evidence").isNotNull()
    condition_counts = counts.groupBy("pathology").agg(
        F.max(F.when(~has_code, F.col("n_with"))).alias("n_patients"),
        F.map_from_entries(
            F.collect_list(F.when(has_code, F.struct("evidence", "n_with")))
        ).alias("counts"),
    )
    exploded = condition_counts.withColumn(
        "evidence", F.explode(string_array(evidences.binary_codes))
    )
    n_with = F.coalesce(F.try_element_at("counts", "evidence"), F.lit(0))
    return exploded.select(
        "evidence",
        "pathology",
        "n_patients",
        n_with.alias("n_with"),
        (n_with / F.col("n_patients")).alias("rate"),
    )


def rates_to_counts(rates: DataFrame) -> DataFrame:
    """Convert rates back to counts; the inverse of ``evidence_rates``."""
    condition_totals = rates.groupBy("pathology").agg(
        F.max("n_patients").alias("n_with")
    )
    return rates.select("pathology", "evidence", "n_with").unionByName(
        condition_totals, allowMissingColumns=True
    )


def rate_vectors(rates: DataFrame) -> DataFrame:
    """Nest rates for storage: one row per code, with its per-condition counts and rates sorted by condition name."""
    entry = F.struct("pathology", "n_patients", "n_with", "rate")
    return rates.groupBy("evidence").agg(
        F.sort_array(F.collect_list(entry)).alias("rates")
    )


def explode_rate_vectors(vectors: DataFrame) -> DataFrame:
    """Explode stored rates to one row per code and condition; the inverse of ``rate_vectors``."""
    return unnest(vectors, "rates", "evidence")


def build_questionnaire_from_rates(
    rates: DataFrame, evidences: EvidenceCatalog
) -> QuestionIndex:
    """Build the adaptive questionnaire from rates, with one vector per code and one dimension per condition."""
    rate_table = collect_bounded(
        rates.select("evidence", "pathology", "rate"), MAX_RATES, "the rate table"
    )
    return _build_questionnaire(rate_table, evidences.binary_codes)


def build_questionnaire_from_sums(
    feature_sums: pa.Table, evidences: EvidenceCatalog
) -> QuestionIndex:
    """Build the adaptive questionnaire from the output of ``explain.compute_feature_sums``."""
    condition_totals = feature_sums.filter(pc.field("feature") == AGE).select(
        ["pathology", "n_with"]
    )
    counts = feature_sums.join(
        condition_totals.rename_columns(["pathology", "size"]),
        "pathology",
        join_type="inner",
    )
    rate = counts["n_with"].to_numpy() / counts["size"].to_numpy()
    rate_table = pa.table(
        {"evidence": counts["feature"], "pathology": counts["pathology"], "rate": rate}
    )
    return _build_questionnaire(rate_table, evidences.binary_codes)


def _build_questionnaire(rate_table: pa.Table, codes: list[str]) -> QuestionIndex:
    conditions = sorted(rate_table["pathology"].unique().to_pylist())
    row_idx = positions(rate_table["evidence"], codes)
    col_idx = positions(rate_table["pathology"], conditions)
    vectors = np.zeros((len(codes), len(conditions)))
    vectors[row_idx[row_idx >= 0], col_idx[row_idx >= 0]] = rate_table[
        "rate"
    ].to_numpy()[row_idx >= 0]
    return QuestionIndex.of(codes, vectors)
