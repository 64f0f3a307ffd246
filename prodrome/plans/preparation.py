"""Jobs that transform patient records into feature and target tables for modeling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.defaults import MAX_CATEGORIES, TRAIN
from prodrome.functions.basics import string_array
from prodrome.functions.differentials import parse_differential_shares
from prodrome.functions.evidences import binary_findings, predictor_values, token_value
from prodrome.functions.scores import scope_label
from prodrome.functions.text import parse_json_object
from prodrome.operators import reshape
from prodrome.operators.cases import to_full_cases
from prodrome.operators.numbering import number_rows
from prodrome.operators.relational import unnest, with_catalog_text
from prodrome.plans.steps import fit_feature_spec
from prodrome.runtime import create_local_dataframe
from prodrome.sources.catalogs import get_english_meaning
from prodrome.sources.dataset import Dataset, Source
from prodrome.sources.store import VersionedStore, as_table


def evidence_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each patient's evidences into one row per token, with its code, value, data type and finding flag."""
    data = Dataset(spark, source)
    data_types = {
        evidence.code: evidence.data_type for evidence in data.evidences.evidences
    }
    tokens_df = with_catalog_text(
        reshape.explode_evidences(data.records(), data.evidences),
        data_types,
        "evidence",
        "data_type",
    )
    return tokens_df.select(
        "patient_id",
        "token_no",
        "token",
        "evidence",
        "evidence_value",
        "data_type",
        "is_finding",
    )


def differential_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each patient's differential into one row per diagnosis, with its score, severity and rank."""
    data = Dataset(spark, source)
    return reshape.explode_differential(data.records(), data.conditions)


def top_multichoice_values(
    spark: SparkSession, source: Source, *, top: int = MAX_CATEGORIES
) -> DataFrame:
    """Return the most frequent training values of high-cardinality multi-choice evidences, which each get a column."""
    data = Dataset(spark, source)
    meanings_df = data.table("evidence_catalog").select("evidence", "value_meaning")
    top_values_df = reshape.frequent_values(
        data.records(TRAIN), data.evidences, top
    ).join(meanings_df, "evidence")
    meaning = get_english_meaning(
        parse_json_object(F.col("value_meaning")), token_value(F.col("token"))
    )
    return top_values_df.withColumn("meaning", meaning).drop("value_meaning")


def unnest_evidences_wide(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Save a wide patient table with one column per evidence, and return its populated cells in long format.

    The schema is derived from the catalog and the most frequent training values, never from the rows being
    pivoted, so it is the same for every split and batch.
    """
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    feature_spec = fit_feature_spec(data, store)
    wide_df = store.publish(
        "evidences_wide", reshape.pivot_evidences(data.records(), feature_spec)
    )
    return reshape.unpivot_evidences(wide_df, feature_spec)


def unnest_differential_wide(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    batch_size: int = 100_000,
) -> DataFrame:
    """Save a wide patient table with one score column per condition, and return its populated cells in long format.

    The table is partitioned by split and by batches of ``batch_size`` patients in ID order, and reads back as one
    dataset.
    """
    data = Dataset(spark, source)
    patient_cols = ["patient_id", "data_split", "age", "sex", "pathology"]
    patients_df = data.patients().select(*patient_cols, "differential_diagnosis")
    numbered_df = number_rows(
        patients_df, "patient_no", ["patient_id"], within=["data_split"]
    )
    batched_df = numbered_df.withColumn(
        "batch_no", F.ceil(F.col("patient_no") / batch_size).cast("int")
    )
    wide_df = reshape.pivot_differential(
        batched_df, data.conditions, *patient_cols, "batch_no"
    )
    published_df = VersionedStore(spark, output_dir).publish(
        "differential_wide", as_table(wide_df, "data_split", "batch_no")
    )
    long_df = reshape.unpivot_differential(
        published_df, data.conditions, "patient_id", "data_split", "batch_no"
    )
    return long_df.select(
        "patient_id", "column_name", "data_split", "batch_no", "score"
    )


def pivot_differential_entries(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Pivot differentials from one row per diagnosis to wide format, save them, and return the populated cells.

    The input is the ``differential_entries`` table, such as the saved output of the job with the same name.
    """
    data = Dataset(spark, source)
    wide_df = reshape.pivot_entries(data.table("differential_entries"), data.conditions)
    published_df = VersionedStore(spark, output_dir).publish("pivoted_entries", wide_df)
    return reshape.unpivot_differential(published_df, data.conditions, "patient_id")


def engineer_predictors(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Save the numeric predictors of the differential model, and return the nonzero values.

    Categorical evidences are dummy-encoded with their default as the reference level. Each patient is stored as one
    sparse row, and the full list of predictors is saved as a separate table.
    """
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    feature_spec = fit_feature_spec(data)
    key_cols = ["patient_id", "data_split", "pathology"]
    cases_df = to_full_cases(data.records(), data.evidences, *key_cols)
    store.write_all(
        {
            "predictor_list": create_local_dataframe(
                spark,
                enumerate(feature_spec.predictors, 1),
                "place int, predictor string",
            ),
            "predictors": cases_df.select(
                *key_cols, predictor_values(feature_spec).alias("predictors")
            ),
        }
    )
    return unnest(store.read("predictors"), "predictors", "patient_id")


def close_differential_outcome(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Normalize each differential to shares that sum to 1 over all conditions, and save it as the model's target.

    Each patient is stored as one row, with a share per listed condition and a share that applies to each remaining
    condition in ``outcome_conditions``. Returns the shares exploded into long format.
    """
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    outcomes_df = data.records().select(
        "patient_id", parse_differential_shares(data.conditions).alias("outcome")
    )
    conditions_df = create_local_dataframe(
        spark, enumerate(data.conditions.names, 1), "place int, diagnosis string"
    )
    store.write_all({"outcome": outcomes_df, "outcome_conditions": conditions_df})
    return reshape.explode_outcome(store.read("outcome"), data.conditions)


def binary_feature_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Encode each patient as classifier input: age, sex, the indices of the evidence codes present, and the label.

    Indices are 0-based positions in the sorted code list. The label is an empty string for out-of-scope pathologies.
    """
    data = Dataset(spark, source)
    codes = data.evidences.binary_codes
    code_indices = F.transform(
        binary_findings("evidences", data.evidences),
        lambda code: F.array_position(string_array(codes), code).cast("int") - 1,
    )
    return data.records().select(
        "patient_id",
        "data_split",
        "age",
        F.when(F.col("sex") == "F", 0).when(F.col("sex") == "M", 1).alias("sex_code"),
        F.lit(len(codes)).alias("n_codes"),
        F.sort_array(code_indices).alias("present"),
        scope_label(F.col("pathology"), data.scope, otherwise="").alias("label"),
    )
