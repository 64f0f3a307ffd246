"""Streaming jobs over patient records: ingestion, diagnoses, evidence rates and prototype edits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.defaults import (
    COMPOSITION,
    POSITIVE_THRESHOLD,
    RANDOM_FOREST,
    SHARE_THRESHOLD,
    TRAIN,
)
from prodrome.functions.differentials import lookup_severity
from prodrome.functions.scores import filter_scores, sort_scores
from prodrome.operators import ingest, rates, scoring
from prodrome.operators.cases import to_binary_cases, to_full_cases
from prodrome.operators.edits import EDIT_ORDER, get_latest_edits
from prodrome.operators.relational import broadcast_if_small, union_by_name
from prodrome.runtime import cached, spread
from prodrome.sources.dataset import Dataset, Source
from prodrome.sources.store import VersionedStore
from prodrome.sources.tables import RATES, SCHEMAS, TEXT_FIELDS
from prodrome.streaming.batch_log import BatchLog, upsert
from prodrome.streaming.runner import FILES_PER_BATCH, StreamRunner

_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
_RECORDS_SCHEMA = (
    "file_name string, line_no bigint, data_split string, age int, "
    + ", ".join(f"{field} string" for field in TEXT_FIELDS)
)


class IngestionTables:
    """The tables that ``stream_ingest_patient_files`` maintains in its output directory.

    Parsing a line requires its file's header, so lines that arrive before the header are buffered until it does.
    A batch of complete files reads neither earlier headers nor lines already released from the buffer.
    """

    def __init__(self, store: VersionedStore):
        self._headers = BatchLog(
            store,
            "headers",
            "file_name string, header_ok boolean, positions array<int>",
        )
        self._held = BatchLog(store, "held_lines", _LINES_SCHEMA)
        self._accepted = BatchLog(store, "accepted_records", _RECORDS_SCHEMA)
        self._rejected = BatchLog(
            store, "rejected_lines", f"{_LINES_SCHEMA}, reason string"
        )

    def accepted(self) -> DataFrame:
        """Return the typed records accepted so far."""
        return self._accepted.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their rejection reason, including lines still waiting for a header."""
        return self._rejected.read().unionByName(
            self._held.read().withColumn("reason", F.lit(ingest.MISSING_HEADER))
        )

    def summary(self) -> DataFrame:
        """Return each file's header validity and its counts of accepted, rejected and labelled lines."""
        dfs = (
            self._headers.read().select("file_name", "header_ok"),
            self.accepted().select(
                "file_name", "pathology", F.lit(True).alias("is_accepted")
            ),
            self.quarantine().select("file_name", "reason"),
        )
        combined_df = union_by_name(dfs)
        return combined_df.groupBy("file_name").agg(
            (F.count_if("header_ok") > 0).alias("header_ok"),
            F.count("is_accepted").alias("n_accepted"),
            F.count("reason").alias("n_rejected"),
            F.count("pathology").alias("n_labelled"),
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate and store a micro-batch of deduplicated lines, plus any buffered lines whose header it contains."""
        with cached(batch_df) as lines_df, cached(
            ingest.parse_file_headers(lines_df)
        ) as new_headers_df:
            headerless_files_df = (
                lines_df.select("file_name")
                .distinct()
                .join(new_headers_df, "file_name", "left_anti")
            )
            headers_df = new_headers_df.unionByName(
                ingest.filter_by_files(
                    self._headers.read(before=batch_id), headerless_files_df
                )
            )
            buffered_df = self._held.read(before=batch_id)
            released_df = ingest.filter_by_files(buffered_df, new_headers_df)
            with cached(
                ingest.validate_lines(lines_df.unionByName(released_df), headers_df)
            ) as validated_df:
                rejected_df = ingest.get_rejected_lines(validated_df)
                is_missing_header = F.col("reason") == ingest.MISSING_HEADER
                self._accepted.write(ingest.accepted(validated_df), batch_id)
                self._rejected.write(rejected_df.filter(~is_missing_header), batch_id)
                newly_buffered_df = rejected_df.filter(is_missing_header).drop("reason")
                if released_df.isEmpty():
                    self._held.write(newly_buffered_df, batch_id)
                else:
                    still_buffered_df = buffered_df.join(
                        broadcast_if_small(new_headers_df.select("file_name")),
                        "file_name",
                        "left_anti",
                    )
                    self._held.replace(
                        still_buffered_df.unionByName(newly_buffered_df), batch_id
                    )
            self._headers.write(new_headers_df, batch_id)


def _deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate a stream of lines by file name and line number. The state holds only these keys.

    Streaming ``dropDuplicates`` shuffles all duplicates of a key to one task, so each Arrow batch is deduplicated
    map-side first.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return lines_df.mapInArrow(
        deduplicate_arrow_batches, lines_df.schema
    ).dropDuplicates(["file_name", "line_no"])


def stream_ingest_patient_files(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest ``patient_lines`` as they arrive, appending accepted records and quarantining the rest.

    Applies the same validation rules as ``ingest_patient_files`` and returns a per-file summary.
    Use ``IngestionTables`` to read the ingested rows.
    """
    dataset = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    tables = IngestionTables(store)
    lines_df = dataset.stream("patient_lines", files_per_batch).select(
        *ingest.LINE_COLUMNS
    )
    StreamRunner(store, "deliveries", poll_seconds).for_each_batch(
        _deduplicate_lines(lines_df), "append", tables.take
    )
    return tables.summary()


def _read_patient_stream(dataset: Dataset, files_per_batch: int) -> DataFrame:
    return spread(
        dataset.stream("patients", files_per_batch),
        "patient_id",
        sized_like=dataset.patients(),
    )


def stream_single_diagnosis(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    family: str = RANDOM_FOREST,
    threshold: float = POSITIVE_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Diagnose patients as their records arrive, using the stored classifiers of one model family."""
    dataset = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    cases_df = to_binary_cases(
        _read_patient_stream(dataset, files_per_batch), dataset.evidences, "patient_id"
    )
    scored_df = cases_df.withColumn(
        "scores", scoring.scores(dataset.classifier(family), rounded=True)
    )
    diagnoses_df = scoring.with_diagnosis(scored_df, threshold).select(
        "patient_id",
        "diagnosis",
        "best_probability",
        lookup_severity(F.col("diagnosis"), dataset.conditions).alias("severity"),
    )
    # Spark's file sink keeps its own log of committed batches, which readers of the directory respect.
    path = f"{store.root}/streamed_diagnoses"
    StreamRunner(store, "streamed_diagnoses", poll_seconds).run(
        diagnoses_df.writeStream.format("parquet").option("path", path)
    )
    return spark.read.schema(diagnoses_df.schema).parquet(path)


def stream_evidence_rates(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update the questionnaire's evidence rates as training records arrive, and return the non-zero rates.

    The state holds one count per condition and evidence code. Every new patient changes all of a condition's rates,
    so each batch overwrites the table, whose size is bounded by the catalogs.
    """
    dataset = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    table = BatchLog(store, "current_rates", SCHEMAS[RATES])

    def overwrite_rates(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(
            rates.rate_vectors(rates.evidence_rates(batch_df, dataset.evidences)),
            batch_id,
        )

    train_df = _read_patient_stream(dataset, files_per_batch).filter(
        F.col("data_split") == TRAIN
    )
    counts_df = rates.count_evidences(train_df, dataset.evidences, dataset.conditions)
    StreamRunner(store, "current_rates", poll_seconds).for_each_batch(
        counts_df, "complete", overwrite_rates
    )
    return rates.explode_rate_vectors(table.read()).filter(F.col("n_with") > 0)


def stream_prototype_differentials(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    model_name: str = COMPOSITION,
    threshold: float = SHARE_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each what-if patient's predicted differential as edits arrive.

    The state holds each patient's latest edit, so stale or duplicate edits have no effect, however late they arrive.
    """
    dataset = Dataset(spark, source)
    store = VersionedStore(spark, output_dir)
    schema = "patient_id bigint, edit_id bigint, differential array<string>, top_share double"
    table = BatchLog(store, "prototype_differentials", schema, upsert("patient_id"))
    edits_df = dataset.stream("prototype_edits", files_per_batch)
    latest_edits_df = get_latest_edits(
        edits_df.select("patient_id", *EDIT_ORDER, "age", "sex", "evidences")
    )
    cases_df = to_full_cases(
        latest_edits_df, dataset.evidences, "patient_id", "edit_id"
    )
    scored_df = cases_df.withColumn(
        "kept",
        sort_scores(
            filter_scores(scoring.scores(dataset.composition(model_name)), threshold)
        ),
    )
    differentials_df = scored_df.withColumns(
        {
            "differential": F.col("kept.disease"),
            "top_share": F.get("kept.probability", 0),
        }
    )
    StreamRunner(store, "prototype_differentials", poll_seconds).for_each_batch(
        differentials_df, "update", table.write
    )
    return table.read()
