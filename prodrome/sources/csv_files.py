"""Readers for user-facing CSV files: visits, prototypes, interview logs and saved predictions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prodrome.functions.basics import evaluate_once, string_array
from prodrome.operators.relational import broadcast_if_small
from prodrome.runtime import Materializer, materialize
from prodrome.sources.csv_records import cells, read_records
from prodrome.sources.store import resolve_latest_path

PROTOTYPES_SCHEMA = (
    "edit_id bigint, patient_id bigint, age double, sex string, evidences string"
)
INTERVIEW_LOG_SCHEMA = (
    "patient_id bigint, initial_evidence string, binary_evidences string"
)
MISSED_EVIDENCES_SCHEMA = "patient_id bigint, missed_evidences string"
PREDICTIONS_SCHEMA = "model_name string, patient_id bigint, label string, diagnosis string, is_matched boolean"


class CsvFiles:
    """Reads the columns ``names`` from a CSV file, a directory or a stored report, using each file's own header.

    Header matching ignores case, underscores and column order. Extra columns, such as a row index, are dropped. A
    header is invalid if it lacks a non-``optional`` column or repeats a requested one. Files are read in blocks, so
    they can be of any size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        names: Sequence[str],
        keep: Materializer,
        optional: Collection[str] = (),
    ):
        self._names = names
        self._records = read_records(spark, resolve_latest_path(spark, path), keep)
        headers = self._records.filter("is_first")
        header_names = F.transform(
            F.concat(cells(F.col("text")), F.map_keys("folders")),
            _normalize_column_name,
        )

        def is_missing_or_duplicate(name: Column) -> Column:
            n_matches = F.coalesce(
                F.size(
                    F.filter("found", lambda cell: cell == _normalize_column_name(name))
                ),
                F.lit(0),
            )
            return (n_matches > 1) | ((n_matches < 1) & ~name.isin(list(optional)))

        self._headers = keep(
            headers.withColumn("found", header_names).select(
                "file_path",
                F.col("line_no").alias("header_line"),
                F.size("found").alias("n_cells"),
                F.transform(
                    string_array(names),
                    lambda name: F.array_position(
                        "found", _normalize_column_name(name)
                    ),
                ).alias("places"),
                F.filter(string_array(names), is_missing_or_duplicate).alias("wrong"),
            )
        )

    def wrong_headers(self) -> DataFrame:
        """Return the ``file_path`` of each invalid header, with its missing or duplicate columns in ``wrong``."""
        return self._headers.filter(F.size("wrong") > 0).select("file_path", "wrong")

    def records(self) -> DataFrame:
        """Return all records except valid headers: file_path, line_no, text, a ``fields`` struct and any ``fault``."""
        df = self._records.join(broadcast_if_small(self._headers), "file_path")
        df = df.filter(
            (F.col("line_no") > F.col("header_line")) | (F.size("wrong") > 0)
        )
        df = df.withColumn(
            "cells",
            evaluate_once(F.concat(cells(F.col("text")), F.map_values("folders"))),
        )
        positions = F.col("places").cast("array<int>")
        fields = F.struct(
            *(
                F.get("cells", positions[i] - 1).alias(name)
                for i, name in enumerate(self._names)
            )
        )
        parse_error = (
            F.when(F.size("wrong") > 0, "wrong header")
            .when(~F.is_valid_utf8("text"), "not UTF-8")
            .when(F.col("is_overlong") | F.col("cells").isNull(), "broken quoting")
            .when(F.size("cells") != F.col("n_cells"), "wrong field count")
        )
        return df.select(
            "file_path",
            "line_no",
            "text",
            fields.alias("fields"),
            parse_error.alias("fault"),
        )


def read_csv(
    spark: SparkSession, path: str, schema: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read the columns of ``schema`` using ``CsvFiles`` and cast them to its types. Empty fields become null.

    An invalid header, a malformed record or a failed cast fails the job.
    """
    columns = StructType.fromDDL(schema)
    files = CsvFiles(spark, path, columns.names, materialize, optional)
    if invalid_header := files.wrong_headers().first():
        raise ValueError(
            f"{invalid_header.file_path} lacks the columns {invalid_header.wrong}, or has them twice"
        )
    error_expr = F.raise_error(
        F.format_string("%s, line %d: %s", "file_path", "line_no", "fault")
    )
    fields = F.when(F.col("fault").isNull(), F.col("fields")).otherwise(error_expr)
    return files.records().select(
        [
            fields[column.name].cast(column.dataType).alias(column.name)
            for column in columns
        ]
    )


def read_prototypes(spark: SparkSession, path: str) -> DataFrame:
    """Read the predictors of manually defined prototype patients. ``edit_id`` defaults to ``patient_id``."""
    return read_csv(spark, path, PROTOTYPES_SCHEMA, ["edit_id"]).withColumn(
        "edit_id", F.coalesce("edit_id", "patient_id")
    )


def _normalize_column_name(name: Column) -> Column:
    return F.lower(F.replace(name, F.lit("_")))
