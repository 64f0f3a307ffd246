"""Schemas and readers for the input tables. Each table is stored in the data directory as ``<name>.parquet``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from prodrome.functions.scores import SCORE_LIST_TYPE
from prodrome.sources.files import HadoopFileSystem

# String fields of a patient record. A complete record consists of these and age.
TEXT_FIELDS = (
    "sex",
    "pathology",
    "evidences",
    "initial_evidence",
    "differential_diagnosis",
)
RECORD_FIELDS = ("age", *TEXT_FIELDS)

RATES = "evidence_rates"
COEFFICIENTS = "standardized_coefficients"
SAMPLE = "sampled_patients"

_TEXT_FIELDS_SCHEMA = ", ".join(f"{field} string" for field in TEXT_FIELDS)
_PATIENTS_SCHEMA = (
    f"patient_id bigint, data_split string, age int, {_TEXT_FIELDS_SCHEMA}"
)

SCHEMAS = {
    "evidence_catalog": (
        "evidence string, question_en string, data_type string, is_antecedent boolean, default_value string, "
        "possible_values string, value_meaning string, question_vector array<float>"
    ),
    "condition_catalog": (
        "condition_name string, icd10_id string, symptoms string, antecedents string, severity int, "
        "in_scope boolean"
    ),
    "patients": _PATIENTS_SCHEMA,
    SAMPLE: _PATIENTS_SCHEMA,
    "differential_entries": "patient_id bigint, diagnosis string, score double",
    "patient_lines": "file_name string, line_no bigint, line_text string, delivered_at timestamp",
    "prototype_edits": f"edit_id bigint, patient_id bigint, age double, {_TEXT_FIELDS_SCHEMA}, edited_at timestamp",
    "model_weights": "model_name string, disease string, feature string, weight double",
    "model_trees": (
        "model_name string, disease string, tree_no bigint, node_no bigint, feature string, "
        "threshold double, node_value double, n_samples bigint, impurity double"
    ),
    "saved_scores": (
        f"patient_id bigint, model_name string, run_name string, pathology string, scores {SCORE_LIST_TYPE}"
    ),
    "saved_differentials": f"patient_id bigint, run_name string, scores {SCORE_LIST_TYPE}",
    "questionnaire_log": "patient_id bigint, initial_evidence string, binary_evidences string",
    "consultations": (
        "consultation_id bigint, started_at timestamp, complaint string, age string, sex string, "
        "complaint_vector array<float>, yes_evidences array<string>"
    ),
    "consultation_answers": (
        "answer_id bigint, consultation_id bigint, evidence string, answer string, answered_at timestamp, "
        "received_at timestamp"
    ),
    # Jobs derive these two tables from the training patients unless a precomputed copy is provided.
    RATES: "evidence string, rates array<struct<pathology: string, n_patients: bigint, n_with: bigint, rate: double>>",
    COEFFICIENTS: "disease string, feature string, importance double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, *paths: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return reduce(DataFrame.union, map(spark.read.schema(SCHEMAS[name]).parquet, paths))


def stream_table(
    spark: SparkSession, name: str, path: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, with at most ``files_per_batch`` files per micro-batch."""
    # By default Spark skips files over a week older than the newest one, which could drop moved or restored files.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file source requires a directory or a glob, so a single file's path is converted to a glob.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]"
        if HadoopFileSystem(spark, path).is_file(path)
        else path
    )
