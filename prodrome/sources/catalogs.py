"""Load evidence and condition metadata from JSON files into flat tables and catalog objects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.functions.basics import let, string_array
from prodrome.functions.text import (
    json_keys,
    parse_json_levels,
    parse_json_object,
    slug,
)
from prodrome.models.catalogs import (
    SINGLE_VALUE,
    ConditionCatalog,
    Evidence,
    EvidenceCatalog,
)
from prodrome.runtime import collect_bounded

MAX_CATALOG_ROWS = 20_000

# Nested fields are declared as strings to preserve their raw JSON, so that one malformed value list
# doesn't fail the whole file.
_EVIDENCE_JSON_FIELDS = (
    "question_en: string, data_type: string, is_antecedent: boolean, default_value: string, "
    "`possible-values`: string, value_meaning: string"
)
_CONDITION_JSON_FIELDS = (
    "`icd10-id`: string, symptoms: string, antecedents: string, severity: int"
)


def _read_keyed_json(
    spark: SparkSession, path: str, key_col: str, fields_ddl: str
) -> DataFrame:
    parsed = F.from_json(
        "value", f"map<string, struct<{fields_ddl}>>", {"mode": "FAILFAST"}
    )
    entries = spark.read.text(path, wholetext=True).select(
        F.explode(parsed).alias(key_col, "members")
    )
    return entries.select(key_col, "members.*")


def read_evidence_json(spark: SparkSession, path: str) -> DataFrame:
    """Read ``evidence_catalog`` rows, without vectors, from a JSON object keyed by evidence code."""
    df = _read_keyed_json(spark, path, "evidence", _EVIDENCE_JSON_FIELDS)
    return df.withColumnRenamed("possible-values", "possible_values")


def read_condition_json(
    spark: SparkSession, path: str, scope: Sequence[str] | None = None
) -> DataFrame:
    """Read ``condition_catalog`` rows from a JSON object keyed by name. If ``scope`` is None, all are in scope."""
    in_scope = (
        F.lit(True) if scope is None else F.col("condition_name").isin(list(scope))
    )
    df = _read_keyed_json(spark, path, "condition_name", _CONDITION_JSON_FIELDS)
    return df.withColumnRenamed("icd10-id", "icd10_id").withColumn("in_scope", in_scope)


def parse_possible_values(evidences: DataFrame) -> DataFrame:
    """Parse the JSON in ``possible_values`` into a string array and add a ``numeric`` flag for numeric values."""
    parsed = evidences.withColumn("levels", parse_json_levels(F.col("possible_values")))
    return parsed.withColumns(
        {
            "possible_values": F.coalesce("levels.values", string_array([])),
            "numeric": F.coalesce("levels.numeric", F.lit(False)),
        }
    ).drop("levels")


def get_english_meaning(meanings: Column, value: Column) -> Column:
    """Look up a value's English label in the parsed ``value_meaning`` map. Return null if it has none."""
    return F.try_element_at(
        parse_json_object(F.try_element_at(meanings, value)), F.lit("en")
    )


def flatten_evidences(evidences: DataFrame) -> DataFrame:
    """Parse the evidence catalog's JSON columns into arrays and add each evidence's wide-format column type."""
    meanings = let(
        parse_json_object(F.col("value_meaning")),
        lambda parsed: F.transform(
            "possible_values", lambda value: get_english_meaning(parsed, value)
        ),
    )
    is_categorical = (F.col("data_type") == SINGLE_VALUE) & ~F.col("numeric")
    return parse_possible_values(evidences).select(
        "evidence",
        "question_en",
        "data_type",
        "is_antecedent",
        "possible_values",
        F.array_compact(meanings).alias("value_meanings"),
        (F.size("possible_values") == 0).alias("is_binary"),
        F.when(is_categorical, "character").otherwise("numeric").alias("value_class"),
    )


def flatten_conditions(conditions: DataFrame) -> DataFrame:
    """Parse the condition catalog's JSON columns into arrays of codes and add each condition's slug."""
    return conditions.select(
        "condition_name",
        "icd10_id",
        "severity",
        "in_scope",
        json_keys(F.col("symptoms")).alias("symptoms"),
        json_keys(F.col("antecedents")).alias("antecedents"),
        slug(F.col("condition_name")).alias("slug"),
    )


def collect_evidences(evidences: DataFrame) -> EvidenceCatalog:
    """Collect ``evidence_catalog`` rows into an ``EvidenceCatalog`` on the driver."""
    columns = [
        "evidence",
        "data_type",
        "possible_values",
        "numeric",
        "default_value",
        "question_en",
    ]
    selected_df = parse_possible_values(evidences).select(columns)
    table = collect_bounded(
        selected_df, MAX_CATALOG_ROWS, "the evidence catalog"
    ).sort_by("evidence")
    rows = zip(*table.to_pydict().values())
    return EvidenceCatalog(
        tuple(
            Evidence(code, data_type, tuple(values), *rest)
            for code, data_type, values, *rest in rows
        )
    )


def collect_conditions(conditions: DataFrame) -> ConditionCatalog:
    """Collect ``condition_catalog`` rows into a ``ConditionCatalog`` on the driver."""
    name = F.col("condition_name")
    selected_df = conditions.select(
        name.alias("name"), "severity", "in_scope", slug(name).alias("slug")
    )
    rows = (
        collect_bounded(selected_df, MAX_CATALOG_ROWS, "the condition catalog")
        .sort_by("name")
        .to_pylist()
    )
    return ConditionCatalog(
        names=tuple(row["name"] for row in rows),
        scope=tuple(row["name"] for row in rows if row["in_scope"]),
        severities={
            row["name"]: row["severity"] for row in rows if row["severity"] is not None
        },
        slugs={row["name"]: row["slug"] for row in rows},
    )
