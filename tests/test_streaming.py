"""Tests that streaming results match batch results regardless of arrival order, batch size, duplicates and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from prodrome.jobs import load_job_sql
from prodrome.plans.ingestion import ingest_patient_files
from prodrome.runtime import create_local_dataframe
from prodrome.sources.store import VersionedStore
from prodrome.streaming import monitoring, patients
from prodrome.streaming.batch_log import BatchLog, sum_by_key, upsert
from prodrome.streaming.runner import StreamRunner
from tests import clinic
from tests.support import assert_same_rows, list_committed_versions, rows_read, run_sql


class StreamingInputDir:
    """Input directory in which one table is a streaming file source and the others are static."""

    def __init__(self, data_dir: Path, table: str):
        self.data_dir = str(data_dir)
        self._table = table
        self._count = 0
        for name, rows in clinic.tables().items():
            if name != table:
                clinic.write_table(data_dir / f"{name}.parquet", name, rows)

    def deliver(self, rows):
        self._count += 1
        # Write to a hidden path and then rename, so a running stream never reads a partially written file.
        staging_path = Path(self.data_dir, f"{self._table}.parquet", ".arriving")
        clinic.write_table(staging_path, self._table, rows)
        return staging_path.rename(staging_path.with_name(f"{self._count}.parquet"))


@contextmanager
def rows_read_per_batch(spark):
    """Yield a list that records how many rows Spark reads from files and caches in each micro-batch."""
    read_counts = []
    original_for_each_batch = StreamRunner.for_each_batch

    def patched_for_each_batch(runner, stream_df, mode, handler):
        def handle_and_count(batch_df, batch_id):
            with rows_read(spark) as batch_counts:
                handler(batch_df, batch_id)
            read_counts.append(sum(batch_counts))

        original_for_each_batch(runner, stream_df, mode, handle_and_count)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamRunner, "for_each_batch", patched_for_each_batch)
        yield read_counts


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(output_dir, "checkpoints").glob("*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_file_with_old_modification_time_is_not_skipped(
    spark, clinic_dir, tmp_path, output_dir
):
    answers = clinic.tables()["consultation_answers"]
    source = StreamingInputDir(tmp_path / "data", "consultation_answers")
    job = monitoring.stream_daily_answer_counts
    source.deliver(answers[:100])
    job(spark, source.data_dir, output_dir)
    one_year_ago = time.time() - 365 * 86_400
    os.utime(source.deliver(answers[100:]), (one_year_ago, one_year_ago))
    assert_same_rows(
        job(spark, source.data_dir, output_dir), run_sql(clinic_dir, load_job_sql(job))
    )


def test_polling_stream_processes_new_files_until_stopped(
    spark, clinic_dir, tmp_path, output_dir
):
    answers = clinic.tables()["consultation_answers"]
    source = StreamingInputDir(tmp_path / "data", "consultation_answers")
    job = monitoring.stream_daily_answer_counts
    source.deliver(answers[:100])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, source.data_dir, output_dir, poll_seconds=0)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                source.deliver(answers[100:])
                while sum(
                    progress.numInputRows for progress in query.recentProgress
                ) < len(answers):
                    query.processAllAvailable()
            finally:
                query.stop()
    assert_same_rows(future.result(), run_sql(clinic_dir, load_job_sql(job)))


def test_lines_are_quarantined_until_header_arrives(
    spark, clinic_dir, tmp_path, output_dir
):
    lines = clinic.tables()["patient_lines"]
    source = StreamingInputDir(tmp_path / "data", "patient_lines")
    ingestion_tables = patients.IngestionTables(VersionedStore(spark, output_dir))
    source.deliver([row for row in lines if row["line_no"] > 1] + [lines[1]] * 1000)
    patients.stream_ingest_patient_files(spark, source.data_dir, output_dir)
    assert ingestion_tables.accepted().isEmpty()
    assert {row.reason for row in ingestion_tables.quarantine().collect()} == {
        "missing_header"
    }

    source.deliver([row for row in lines if row["line_no"] == 1])
    patients.stream_ingest_patient_files(spark, source.data_dir, output_dir)
    batch_dir = str(tmp_path / "batch")
    assert_same_rows(
        ingestion_tables.accepted(),
        ingest_patient_files(spark, clinic_dir, batch_dir).drop("patient_no"),
    )
    assert_same_rows(
        ingestion_tables.quarantine(),
        VersionedStore(spark, batch_dir).read("quarantine"),
    )


@pytest.mark.parametrize(
    ("merge", "before_last", "final"),
    [
        (sum_by_key("key"), {"even": 2, "odd": 4}, {"even": 6, "odd": 4}),
        (upsert("key"), {"even": 2, "odd": 3}, {"even": 4, "odd": 3}),
    ],
)
def test_batch_log_writes_are_idempotent_across_compactions(
    spark, output_dir, merge, before_last, final
):
    schema = "key string, n bigint"
    log = BatchLog(
        VersionedStore(spark, output_dir), "log", schema, merge, parts_per_merge=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 4):
        log.write(
            create_local_dataframe(
                spark, [("odd" if batch_id % 2 else "even", batch_id)], schema
            ),
            batch_id,
        )
    assert dict(log.read(before=4).collect()) == before_last
    assert dict(log.read().collect()) == final
    assert len({Path(file).parent for file in log.read().inputFiles()}) <= 2


def test_small_batches_are_compacted_without_rewriting_large_part(spark, output_dir):
    log = BatchLog(
        VersionedStore(spark, output_dir),
        "log",
        "key bigint, n bigint",
        upsert("key"),
        parts_per_merge=3,
    )
    log.write(spark.range(100_000).selectExpr("id AS key", "-1L AS n"), 0)
    for batch_id in range(1, 13):
        log.write(
            create_local_dataframe(
                spark, [(batch_id % 5, batch_id)], "key bigint, n bigint"
            ),
            batch_id,
        )
    large_version, *later_versions = list_committed_versions(output_dir, "log")
    assert max(pq.read_table(version).num_rows for version in later_versions) <= 5

    active_parts = {
        Path(file.removeprefix("file:")).parent for file in log.read().inputFiles()
    }
    assert large_version in active_parts and len(active_parts) <= 5
    assert len(log.expired()) >= 6 and active_parts.isdisjoint(map(Path, log.expired()))
    restarted_log = BatchLog(
        VersionedStore(spark, output_dir), "log", "key bigint, n bigint", upsert("key")
    )
    assert dict(restarted_log.read().filter("n > 0").collect()) == {
        0: 10,
        1: 11,
        2: 12,
        3: 8,
        4: 9,
    }


def test_rows_read_per_answer_batch_do_not_grow_with_history(
    spark, tmp_path, output_dir
):
    source = StreamingInputDir(tmp_path / "data", "consultation_answers")
    common_fields = {"evidence": "E_1", "answered_at": clinic.START_TIME}
    for batch_id in range(6):
        keys = range(100 * batch_id, 100 * batch_id + 101)
        source.deliver(
            [
                {
                    "answer_id": key,
                    "consultation_id": key,
                    "answer": "y",
                    **common_fields,
                }
                for key in keys
            ]
        )
    with rows_read_per_batch(spark) as read_counts:
        visits_df = monitoring.stream_consultation_state(
            spark, source.data_dir, output_dir, files_per_batch=1
        )
    assert visits_df.count() == 601 and read_counts == [101] * 6


def test_released_lines_are_removed_and_not_reread_by_later_batches(
    spark, tmp_path, output_dir
):
    source = StreamingInputDir(tmp_path / "data", "patient_lines")
    header, data_line, *_ = clinic.tables()["patient_lines"]
    data_lines = [{**data_line, "line_no": line_no} for line_no in range(2, 502)]
    for batch_id in range(6):
        # Each file's data lines arrive one batch before its header.
        lines = [
            {**row, "file_name": f"train_{batch_id // 2}"}
            for row in ([header] if batch_id % 2 else data_lines)
        ]
        os.utime(source.deliver(lines), (batch_id, batch_id + 1))
    with rows_read_per_batch(spark) as read_counts:
        summary_df = patients.stream_ingest_patient_files(
            spark, source.data_dir, output_dir, files_per_batch=1
        )
    assert [row.n_accepted + row.n_rejected for row in summary_df.collect()] == [
        500
    ] * 3
    # Each cached block read counts as a row, so the counts vary slightly. Rereading an earlier file would add 500.
    assert len(read_counts) == 6 and all(
        last < first + 100 for first, last in zip(read_counts[:2], read_counts[4:])
    )
    assert VersionedStore(spark, output_dir).read("held_lines").isEmpty()
