"""Jobs that ingest raw files into typed tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.defaults import TEST, TRAIN, VALIDATE
from prodrome.operators import ingest
from prodrome.operators.numbering import number_rows
from prodrome.operators.relational import union_by_name
from prodrome.operators.visit_records import VISIT_FIELDS, validate_visits
from prodrome.runtime import Materializer, scratch_tables
from prodrome.sources import catalogs
from prodrome.sources.csv_files import CsvFiles
from prodrome.sources.dataset import Dataset, Source
from prodrome.sources.files import HadoopFileSystem, TemporaryFolder
from prodrome.sources.patient_files import read_lines
from prodrome.sources.store import OutputSpec, VersionedStore, as_table
from prodrome.sources.tables import RECORD_FIELDS, table_path

logger = logging.getLogger(__name__)

_LINE_KEY = ["file_name", "line_no"]


def _validate_and_quarantine(
    lines_df: DataFrame,
    store: VersionedStore,
    keep: Materializer,
    may_repeat: bool = True,
) -> DataFrame:
    """Quarantine invalid lines and return the records parsed from the valid ones."""
    validated_df = keep(ingest.validate_deliveries(lines_df, keep, may_repeat))
    store.write("quarantine", ingest.get_rejected_lines(validated_df))
    return ingest.accepted(validated_df)


def _publish_patients(
    load_lines: Callable[[Materializer], DataFrame],
    split: Column,
    store: VersionedStore,
    refresh: bool,
) -> DataFrame:
    with scratch_tables(store.spark) as materialize:

        def build_patients() -> OutputSpec:
            records_df = _validate_and_quarantine(
                load_lines(materialize), store, materialize
            ).withColumn("data_split", split)
            numbered_df = number_rows(
                records_df, "patient_no", _LINE_KEY, within=["data_split"]
            )
            return as_table(
                numbered_df.select(
                    *_LINE_KEY, "data_split", "patient_no", *RECORD_FIELDS
                ),
                "data_split",
            )

        return store.stored_or_built("patients", build_patients, refresh)


def ingest_patient_files(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    refresh: bool = False,
) -> DataFrame:
    """Validate the raw lines in ``patient_lines``, number the patients and publish them partitioned by split.

    Fields are matched by header name, and the split is the file name up to its first underscore. Files with an
    invalid header and lines with malformed quoting, a wrong field count or an unparseable age are written to
    ``quarantine`` with a rejection reason. An existing table is reused unless ``refresh`` is set.
    """
    data = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    return _publish_patients(
        lambda _: data.table("patient_lines"), ingest.extract_split(), store, refresh
    )


def ingest_patient_folder(
    spark: SparkSession,
    files_dir: str,
    output_dir: str | None = None,
    *,
    refresh: bool = False,
) -> DataFrame:
    """Validate and publish a directory of patient CSV files, using the same rules as ``ingest_patient_files``.

    Files in subdirectories are included. They are identified by relative path, and the split comes from the base name.
    """
    split = ingest.extract_split(F.substring_index("file_name", "/", -1))
    return _publish_patients(
        partial(read_lines, spark, files_dir),
        split,
        VersionedStore(spark, output_dir),
        refresh,
    )


def ingest_consultation_files(
    spark: SparkSession, files_path: str, output_dir: str | None = None
) -> DataFrame:
    """Read visits from a CSV file of any size, or a directory of them, and publish the ``consultations`` table.

    Fields are matched by each file's header, complaints may span multiple lines, and text is preserved verbatim.
    Invalid records are written to ``rejected_visits`` with their file, line number and rejection reason. Pass the
    table to other jobs through ``Inputs.tables``.
    """
    store = VersionedStore(spark, output_dir)
    with scratch_tables(spark) as materialize:
        validated_df = validate_visits(
            CsvFiles(spark, files_path, VISIT_FIELDS, materialize).records(),
            materialize,
        )
        rejected_df = (
            validated_df.dropna(subset="fault")
            .drop("visit")
            .withColumn("text", F.make_valid_utf8("text"))
        )
        if n_rejected := store.publish("rejected_visits", rejected_df).count():
            logger.warning(
                "%d records of %s are in %s/rejected_visits",
                n_rejected,
                files_path,
                store.root,
            )
        return store.publish(
            "consultations",
            validated_df.filter(F.col("fault").isNull()).select("visit.*"),
        )


def load_evidence_catalog(
    spark: SparkSession,
    json_path: str,
    output_dir: str | None = None,
    *,
    refresh: bool = False,
) -> DataFrame:
    """Flatten the evidence metadata, a JSON object keyed by code, and save it as a table.

    The table holds each evidence's possible values, their English meanings and its column type in the wide
    table. An existing table is reused unless ``refresh`` is set.
    """
    return VersionedStore(spark, output_dir).stored_or_built(
        "evidences",
        lambda: catalogs.flatten_evidences(
            catalogs.read_evidence_json(spark, json_path)
        ),
        refresh,
    )


def load_condition_catalog(
    spark: SparkSession,
    json_path: str,
    output_dir: str | None = None,
    *,
    scope: Sequence[str] | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Flatten the condition metadata, a JSON object keyed by name, and save it as a table.

    The table holds each condition's symptom and antecedent codes, severity and filename-safe name. All conditions
    are in scope unless ``scope`` lists a subset. An existing table is reused unless ``refresh`` is set.
    """

    def build_conditions() -> DataFrame:
        return catalogs.flatten_conditions(
            catalogs.read_condition_json(spark, json_path, scope)
        )

    return VersionedStore(spark, output_dir).stored_or_built(
        "conditions", build_conditions, refresh
    )


def import_release(
    spark: SparkSession,
    data_dir: str,
    *,
    train_csv: str,
    validate_csv: str,
    test_csv: str,
    evidences_json: str,
    conditions_json: str,
    scope: Sequence[str] | None = None,
) -> DataFrame:
    """Initialize a data directory from a release: patient CSV files for three splits and two JSON catalogs.

    Patient IDs are assigned once here, and downstream jobs join on them instead of relying on row position.
    Existing tables are never overwritten. The new tables are staged and moved into place only after all three are
    written, so a failed import can be retried. Returns the new ``patients`` table.
    """
    if existing_tables := HadoopFileSystem(spark, data_dir).names(
        data_dir, "{patients,evidence_catalog,condition_catalog}.parquet"
    ):
        raise FileExistsError(f"{data_dir} already holds {sorted(existing_tables)}")
    null_vector = F.lit(None).cast("array<float>")
    evidences_df = catalogs.read_evidence_json(spark, evidences_json).withColumn(
        "question_vector", null_vector
    )
    conditions_df = catalogs.read_condition_json(spark, conditions_json, scope)
    with TemporaryFolder(spark, data_dir) as staging_dir, scratch_tables(
        spark
    ) as materialize:
        evidences_df.write.parquet(table_path(staging_dir.path, "evidence_catalog"))
        conditions_df.write.parquet(table_path(staging_dir.path, "condition_catalog"))
        split_dfs = [
            read_lines(spark, path, materialize).withColumn(
                "file_name", F.concat(F.lit(f"{split}_"), "file_name")
            )
            for split, path in {
                TRAIN: train_csv,
                VALIDATE: validate_csv,
                TEST: test_csv,
            }.items()
        ]
        # Line numbers were assigned on read, so (file_name, line_no) is already unique.
        records_df = _validate_and_quarantine(
            union_by_name(split_dfs),
            VersionedStore(spark, data_dir),
            materialize,
            may_repeat=False,
        )
        patients_df = ingest.number_records(records_df, "patient_id", materialize)
        patients_df.select("patient_id", "data_split", *RECORD_FIELDS).write.parquet(
            table_path(staging_dir.path, "patients")
        )
        for table_name in ("evidence_catalog", "condition_catalog", "patients"):
            staging_dir.move(
                table_path(staging_dir.path, table_name),
                table_path(data_dir, table_name),
            )
    return Dataset(spark, data_dir).patients()
