"""Jobs that exchange patient records with R and pandas as Arrow files, where only row position identifies a patient."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.defaults import TEST, TRAIN, VALIDATE
from prodrome.operators.ingest import UNREADABLE_AGE
from prodrome.operators.numbering import number_batches
from prodrome.operators.relational import union_by_name
from prodrome.runtime import scratch_tables
from prodrome.sources.arrow_files import (
    BYTES_PER_TASK,
    read_arrow_with_row_numbers,
    write_arrow,
)
from prodrome.sources.dataset import Dataset, Source
from prodrome.sources.store import VersionedStore, as_table, resolve_latest_path
from prodrome.sources.tables import RECORD_FIELDS, TEXT_FIELDS

logger = logging.getLogger(__name__)

ARROW_CACHE = "arrow_cache"
PATIENTS_PER_FILE = 100_000

_RECORD_SCHEMA = ", ".join(
    ["age double", *(f"{field} string" for field in TEXT_FIELDS)]
)
_SPLIT_FOLDER_PREFIX = "split-"


def open_arrow_patients(
    spark: SparkSession, files_path: str, *, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Read patient records from an Arrow file or directory into one DataFrame, regardless of which tool wrote them.

    Files are ordered by the numbers in their names, which determines ``batch_no``, and ``patient_no`` is the 1-based
    row number across files. Each subdirectory is a separate dataset, identified by ``folder``. Truncated files and
    files with missing columns are rejected.
    """
    records_df = read_arrow_with_row_numbers(
        spark, resolve_latest_path(spark, files_path), _RECORD_SCHEMA, bytes_per_task
    )
    return records_df.selectExpr(
        "folder", "row_no AS patient_no", "file_no AS batch_no", *RECORD_FIELDS
    )


def import_arrow_patients(
    spark: SparkSession,
    output_dir: str,
    *,
    train_arrow: str | None = None,
    validate_arrow: str | None = None,
    test_arrow: str | None = None,
) -> DataFrame:
    """Import the Arrow files of up to three splits and publish them as the ``patients`` table for downstream jobs.

    Each split is a file or a directory. ``patient_id`` is the 1-based row number across train, validate and test.
    ``patient_no`` is the row number within the split, which external tools use as the identifier. NaN ages become null.
    Records with a non-integer age go to ``quarantine`` after numbering, so other IDs do not shift. Pass the table to
    other jobs through ``Inputs.tables``.
    """
    split_paths = {TRAIN: train_arrow, VALIDATE: validate_arrow, TEST: test_arrow}
    if not any(split_paths.values()):
        raise ValueError("name the Arrow files of at least one split")
    store = VersionedStore(spark, output_dir)
    split_dfs = []
    id_offset = 0
    with scratch_tables(spark) as materialize:
        for split in filter(split_paths.get, split_paths):
            records_df = materialize(open_arrow_patients(spark, split_paths[split]))
            n_records, n_folders = records_df.agg(
                F.count("*"), F.count_distinct("folder")
            ).first()
            if n_folders > 1:
                raise ValueError(
                    f"{split_paths[split]} has records in several folders, so their order is unknown"
                )
            key_cols = {
                "patient_id": F.col("patient_no") + id_offset,
                "data_split": F.lit(split),
            }
            split_dfs.append(
                records_df.withColumns(key_cols).select(
                    *key_cols, "patient_no", *RECORD_FIELDS
                )
            )
            id_offset += n_records

        records_df, int_age = union_by_name(split_dfs), F.col("age").try_cast("int")
        is_valid_age = F.isnan("age") | int_age.eqNullSafe(F.col("age"))
        rejected_df = records_df.where(~is_valid_age).withColumn(
            "reason", F.lit(UNREADABLE_AGE)
        )
        if n_rejected := store.publish("quarantine", rejected_df).count():
            logger.warning("%d records are in %s/quarantine", n_rejected, store.root)
        return store.publish(
            "patients",
            as_table(
                records_df.where(is_valid_age).withColumn("age", int_age), "data_split"
            ),
        )


def exchange_arrow_caches(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    patients_per_file: int = PATIENTS_PER_FILE,
    refresh: bool = False,
) -> DataFrame:
    """Cache each split as a directory of Arrow files without IDs, and return the records read back with row numbers.

    Rows are sorted by ``patient_id``, so ``patient_no`` is the ID's rank within its split. An existing cache is reused
    unless ``refresh`` is set, and is replaced only after all new files have been written.
    """
    if patients_per_file < 1:
        raise ValueError("a file must hold at least one patient")

    def write_cache(cache_dir: str) -> None:
        patients_df = Dataset(spark, source).patients()
        batched_df = number_batches(
            patients_df,
            "batch_no",
            patients_per_file,
            ["patient_id"],
            within=["data_split"],
        )
        file_path = F.format_string(
            f"{_SPLIT_FOLDER_PREFIX}%s/patients-%08d.arrow",
            F.url_encode("data_split"),
            "batch_no",
        )
        export_df = batched_df.select(
            file_path, "patient_id", F.col("age").cast("double"), *TEXT_FIELDS
        )
        write_arrow(
            export_df.toDF("file", "id", *map(str.upper, RECORD_FIELDS)),
            cache_dir,
            "file",
            "id",
        )

    store = VersionedStore(spark, output_dir)
    cache_version = (None if refresh else store.find(ARROW_CACHE)) or store.add(
        ARROW_CACHE, write_cache, {}
    )
    records_df = open_arrow_patients(spark, cache_version.path)
    split = F.url_decode(F.substr("folder", F.lit(len(_SPLIT_FOLDER_PREFIX) + 1)))
    return records_df.withColumn("folder", split).withColumnRenamed(
        "folder", "data_split"
    )
