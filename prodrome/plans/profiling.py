"""Data profiling jobs for patient records: data quality checks, frequencies and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodrome.defaults import TEST, TRAIN, VALIDATE
from prodrome.functions.basics import null_safe_isin, string_array
from prodrome.functions.differentials import entries
from prodrome.functions.evidences import binary_findings, findings, token_code, tokens
from prodrome.models.catalogs import SINGLE_VALUE
from prodrome.operators.evaluation import with_overall_group
from prodrome.operators.relational import (
    count_elements,
    lookup_join,
    unnest,
    rank_within_groups,
)
from prodrome.runtime import materialize, create_local_dataframe
from prodrome.sources.catalogs import flatten_conditions
from prodrome.sources.dataset import Dataset, Source

# 2^15 registers per sketch give a standard error of about 0.6%.
_SKETCH_BITS = 15


def audit_patient_records(spark: SparkSession, source: Source) -> DataFrame:
    """Validate all records against the catalogs and count the patients that fail each check, per split."""
    data = Dataset(spark, source)
    conditions = list(data.conditions.names)
    parsed_df = data.records().withColumns(
        {
            "n_tokens": F.size(tokens("evidences")),
            "findings": findings("evidences", data.evidences),
            "diagnoses": entries(F.col("differential_diagnosis"))["disease"],
        }
    )
    initial_evidence = F.col("initial_evidence")
    # A valid record passes every check. A check that evaluates to null counts as a failure.
    checks = {
        "age": F.col("age") >= 0,
        "sex": F.col("sex").isin("F", "M"),
        "pathology": F.col("pathology").isin(conditions),
        "no_findings": F.size("findings") > 0,
        "dropped_tokens": F.col("n_tokens") == F.size("findings"),
        "initial_evidence": F.array_contains("findings", initial_evidence)
        & (token_code(initial_evidence) == initial_evidence),
        "no_differential": F.size("diagnoses") > 0,
        "unknown_diagnosis": F.forall("diagnoses", lambda name: name.isin(conditions)),
    }
    flags_df = parsed_df.select(
        "data_split",
        "patient_id",
        *((~check.eqNullSafe(True)).alias(issue) for issue, check in checks.items()),
    )
    issue_aggs = [
        F.struct(
            F.lit(issue).alias("issue"),
            F.count_if(issue).alias("n_patients"),
            (F.count_if(issue) / F.count("*")).alias("issue_share"),
            F.min(F.when(F.col(issue), F.col("patient_id"))).alias("first_patient_id"),
        )
        for issue in checks
    ]
    return unnest(
        flags_df.groupBy("data_split").agg(F.array(*issue_aggs).alias("issues")),
        "issues",
        "data_split",
    )


def pathology_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Return the frequency of each raw pathology value in each split."""
    data = Dataset(spark, source)
    labelled_df = data.patients().filter(F.col("pathology").isNotNull())
    counts_df = labelled_df.groupBy("data_split", "pathology").agg(
        F.count("*").alias("n_patients")
    )
    frequency_df = counts_df.withColumns(
        {
            "frequency": F.col("n_patients")
            / F.sum("n_patients").over(Window.partitionBy("data_split")),
            "in_scope": null_safe_isin(F.col("pathology"), data.scope),
        }
    )
    return rank_within_groups(
        frequency_df, ["data_split"], [F.desc("n_patients"), "pathology"]
    )


def class_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the class counts and the size after undersampling for each one-vs-rest task and split."""
    data = Dataset(spark, source)
    condition_names = data.conditions.names
    known_disease = F.when(
        F.col("pathology").isin(list(condition_names)), F.col("pathology")
    ).alias("disease")
    counts_df = data.patients().groupBy("data_split", known_disease).count()
    map_entry = F.when(F.col("disease").isNotNull(), F.struct("disease", "count"))
    split_counts_df = counts_df.groupBy("data_split").agg(
        F.sum("count").alias("size"),
        F.map_from_entries(F.collect_list(map_entry)).alias("positives"),
    )
    n_positive = F.coalesce(F.try_element_at("positives", "disease"), F.lit(0))
    n_negative = F.col("size") - n_positive
    return split_counts_df.withColumn(
        "disease", F.explode(string_array(condition_names))
    ).select(
        "data_split",
        "disease",
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        (n_positive / F.col("size")).alias("positive_share"),
        (2 * F.least(n_positive, n_negative)).alias("n_balanced"),
    )


def evidence_level_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count each catalog token per split, and flag those that occur only in validation or test data."""
    data = Dataset(spark, source)
    level_rows = [
        (
            token,
            evidence.code,
            value,
            evidence.data_type == SINGLE_VALUE and value == evidence.default,
        )
        for evidence in data.evidences.evidences
        for token, value in evidence.levels.items()
    ]
    levels_df = create_local_dataframe(
        spark,
        level_rows,
        "token string, evidence string, evidence_value string, is_default boolean",
    )
    count_cols = {f"n_{split}": split for split in (TRAIN, VALIDATE, TEST)}
    findings_df = data.records().select(
        "data_split", findings("evidences", data.evidences).alias("token")
    )
    by_token = findings_df.withColumn("token", F.explode_outer("token")).groupBy(
        "token"
    )
    counts_df = by_token.agg(
        *(
            F.count_if(F.col("data_split") == split).alias(name)
            for name, split in count_cols.items()
        )
    )
    is_unseen = (F.col("n_train") == 0) & (F.col("n_validate") + F.col("n_test") > 0)
    return (
        levels_df.join(counts_df, "token", "left")
        .fillna(0, list(count_cols))
        .withColumn("unseen_in_train", is_unseen)
    )


def catalog_evidence_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each condition's catalog evidences with those observed in its training patients."""
    data = Dataset(spark, source)
    train_df = data.records(TRAIN).withColumnRenamed("pathology", "condition_name")
    known_df = train_df.filter(
        F.col("condition_name").isin(list(data.conditions.names))
    )
    codes = F.array_distinct(
        F.transform(findings("evidences", data.evidences), token_code)
    )
    observed_df = count_elements(known_df, "condition_name", codes, "evidence")

    listed_as = F.when(
        F.array_contains("symptoms", F.col("evidence")), "symptom"
    ).otherwise("antecedent")
    catalog_df = (
        flatten_conditions(data.table("condition_catalog"))
        .withColumn("evidence", F.explode(F.array_union("symptoms", "antecedents")))
        .select("condition_name", "evidence", listed_as.alias("listed_as"))
    )
    is_total_row = F.col("evidence").isNull()
    n_patients = F.max(F.when(is_total_row, F.col("n_with"))).over(
        Window.partitionBy("condition_name")
    )
    joined_df = catalog_df.join(
        observed_df, ["condition_name", "evidence"], "full"
    ).fillna({"listed_as": "unlisted", "n_with": 0})
    return joined_df.withColumn("rate", F.col("n_with") / n_patients).filter(
        ~is_total_row
    )


def approx_distinct_presentations(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct sets of binary findings, per pathology and overall.

    Each task emits one HyperLogLog sketch per pathology, so the sets themselves are never shuffled.
    """
    data = Dataset(spark, source)
    presentation_hash = F.xxhash64(
        F.sort_array(binary_findings("evidences", data.evidences))
    )
    known_pathology = F.when(
        F.col("pathology").isin(list(data.conditions.names)), F.col("pathology")
    )
    hashed_df = data.records().select(
        known_pathology.alias("pathology"), presentation_hash.alias("presentation")
    )
    sketches_df = hashed_df.groupBy("pathology").agg(
        F.count("*").alias("n_patients"),
        F.hll_sketch_agg("presentation", _SKETCH_BITS).alias("sketch"),
    )
    return (
        with_overall_group(sketches_df, data.conditions)
        .groupBy("pathology")
        .agg(
            F.sum("n_patients").alias("n_patients"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_presentations"),
        )
    )


def approx_frequent_tokens(
    spark: SparkSession, source: Source, *, min_share: float = 0.02
) -> DataFrame:
    """Find the raw tokens present in at least ``min_share`` of a split's patients, without using the catalog.

    The counts are exact: with map-side aggregation, they cost no more to shuffle than a sketch would.
    """
    records_df = Dataset(spark, source).records()
    counts_df = materialize(
        count_elements(
            records_df, "data_split", F.array_distinct(tokens("evidences")), "token"
        )
    )
    split_sizes_df = counts_df.filter(F.col("token").isNull()).select(
        "data_split", F.col("n_with").alias("n_split")
    )
    token_counts_df = counts_df.filter(F.col("token").isNotNull()).withColumnRenamed(
        "n_with", "n_patients"
    )
    joined_df = lookup_join(
        token_counts_df, split_sizes_df, "data_split", spread_by="token"
    )
    frequent_df = joined_df.filter(F.col("n_patients") / F.col("n_split") >= min_share)
    return frequent_df.select("data_split", "token", "n_split", "n_patients")
