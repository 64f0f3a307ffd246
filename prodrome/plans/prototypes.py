"""Jobs for *prototypes*: manually defined patients used for what-if analysis of the differential model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.defaults import COMPOSITION, SHARE_THRESHOLD, VALIDATE
from prodrome.functions.scores import filter_scores, sort_scores
from prodrome.operators import edits, explain, scoring
from prodrome.operators.cases import to_full_cases
from prodrome.operators.numbering import number_rows
from prodrome.operators.relational import union_by_name, unnest, with_question
from prodrome.runtime import materialize
from prodrome.sources.csv_files import read_prototypes
from prodrome.sources.dataset import Dataset, Source
from prodrome.sources.store import VersionedStore
from prodrome.sources.tables import RECORD_FIELDS


def _load_prototype_cases(data: Dataset, csv: str | None) -> DataFrame:
    prototypes_df = (
        read_prototypes(data.spark, csv) if csv else data.table("prototype_edits")
    )
    deduplicated_df = prototypes_df.select(
        "edit_id", "patient_id", "age", "sex", "evidences"
    ).distinct()
    return to_full_cases(deduplicated_df, data.evidences, "edit_id", "patient_id")


def score_prototypes(
    spark: SparkSession,
    source: Source,
    *,
    prototypes_csv: str | None = None,
    model_name: str = COMPOSITION,
    threshold: float = SHARE_THRESHOLD,
) -> DataFrame:
    """Predict the ranked differential of each prototype using only its age, sex and evidences.

    Prototypes are read from the ``prototype_edits`` table, or from ``prototypes_csv``, a file with the same columns.
    A file without an ``edit_id`` column contains one prototype per patient ID.
    """
    data = Dataset(spark, source)
    differential = sort_scores(
        filter_scores(scoring.scores(data.composition(model_name)), threshold)
    )
    cases_df = _load_prototype_cases(data, prototypes_csv)
    ranked_df = unnest(cases_df, differential, "edit_id", "patient_id", number="place")
    renamed_df = ranked_df.withColumnsRenamed(
        {"disease": "diagnosis", "probability": "predicted_share"}
    )
    return renamed_df.select(
        "edit_id", "diagnosis", "patient_id", "place", "predicted_share"
    )


def explain_prototypes(
    spark: SparkSession,
    source: Source,
    *,
    prototypes_csv: str | None = None,
    evidences: Sequence[str] | None = None,
    model_name: str = COMPOSITION,
    threshold: float = SHARE_THRESHOLD,
) -> DataFrame:
    """Return the contributions of age, sex and each binary finding to every diagnosis predicted for a prototype.

    ``evidences`` limits the reported findings to the given codes; the prediction still uses all findings.
    """
    data = Dataset(spark, source)
    codes = data.evidences.binary_codes if evidences is None else evidences
    cases_df = explain.with_feature_indices(
        _load_prototype_cases(data, prototypes_csv), codes
    )
    differential = filter_scores(
        scoring.scores(data.composition(model_name)), threshold
    )
    diagnoses_df = unnest(cases_df, differential, "edit_id", "present")
    weights = data.models.weights(model_name)
    contributions_df = explain.explain_linear_predictions(
        diagnoses_df, weights, codes, ["edit_id", "disease"], top=None
    )
    enriched_df = with_question(
        contributions_df, data.evidences, "feature"
    ).withColumnRenamed("disease", "diagnosis")
    return enriched_df.select(
        "edit_id",
        "diagnosis",
        "feature",
        "place",
        "question",
        "feature_value",
        "contribution",
    )


def assemble_prototype_set(
    spark: SparkSession, source: Source, *, n_patients: int = 99
) -> DataFrame:
    """Union the prototypes with the first ``n_patients`` validation patients, numbering rows for positional lookup."""
    data = Dataset(spark, source)
    prototypes_df = (
        data.table("prototype_edits")
        .select("edit_id", "patient_id", *RECORD_FIELDS)
        .distinct()
    )
    patients_df = data.patients(VALIDATE).orderBy("patient_id").limit(n_patients)
    combined_df = materialize(
        union_by_name([prototypes_df, patients_df]).withColumn(
            "is_patient", F.col("edit_id").isNull()
        )
    )
    numbered_df = number_rows(
        combined_df, "row_no", ["is_patient", "edit_id", "patient_id"]
    )
    return numbered_df.select(
        "row_no", "edit_id", "patient_id", "data_split", *RECORD_FIELDS
    )


def upsert_prototype_edits(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert the edits into the stored patient table: update existing patients and insert new ones.

    The first run initialises the table from the patients. Each merge writes a new version, so an interrupted merge
    leaves the previous one intact. ``merge_action`` describes each row relative to the original table.
    """
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    target_df = store.stored_or_built(
        "edited_patients",
        lambda: edits.add_edit_tracking(data.patients()),
        refresh=False,
    )
    merged_df = store.publish(
        "edited_patients", edits.merge_edits(target_df, data.table("prototype_edits"))
    )
    merge_action = (
        F.when(F.col("edit_id").isNull(), "kept")
        .when(F.col("data_split").isNull(), "inserted")
        .otherwise("updated")
    )
    return merged_df.select(
        "patient_id",
        "data_split",
        *RECORD_FIELDS,
        "edit_id",
        merge_action.alias("merge_action"),
    )
