"""Test helpers for comparing results, inspecting output directories and injecting job failures."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from prodrome.sources.store import MANIFEST_FILE, VersionedStore


def to_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result if isinstance(result, list) else result.to_pylist()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the data directory registered as a view."""
    # Disable spilling so that a runaway query fails instead of filling the disk.
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if value is None or value != value:
        return (0, value is None)
    return (1, round(value, 6) if isinstance(value, float) else value)


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return (left != left and right != right) or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_match(
            list(left.values()), list(right.values()), tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 2e-9) -> None:
    """Assert that both results have the same rows and column order, ignoring row order."""
    actual, expected = (
        sorted(to_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def list_committed_versions(output_dir: str | Path, name: str) -> list[Path]:
    return sorted(
        manifest.parent
        for manifest in Path(output_dir, name).glob(f"v*/{MANIFEST_FILE}")
    )


def _list_report_files(
    output_dir: str | Path, name: str, suffix: str
) -> list[tuple[dict, Path]]:
    """Return (partition values, path) for each part file in the latest version of a report."""
    version_dir = list_committed_versions(output_dir, name)[-1]
    files = sorted(version_dir.rglob(f"part-*.{suffix}"))
    return [
        (
            dict(part.split("=") for part in file.relative_to(version_dir).parts[:-1]),
            file,
        )
        for file in files
    ]


def read_json_report(output_dir: str | Path, name: str) -> list[dict]:
    return [
        {**partition_values, **json.loads(line)}
        for partition_values, file in _list_report_files(output_dir, name, "json")
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def read_csv_report(output_dir: str | Path, name: str) -> list[dict]:
    rows = []
    for partition_values, file in _list_report_files(output_dir, name, "csv"):
        with file.open(encoding="utf-8", newline="") as lines:
            rows += [{**partition_values, **row} for row in csv.DictReader(lines)]
    return rows


def list_all_versions(output_dir: str | Path) -> set[str]:
    """Return the relative path of every committed version under the output directory."""
    return {
        str(manifest.parent.relative_to(output_dir))
        for manifest in Path(output_dir).rglob(MANIFEST_FILE)
    }


class SimulatedFailure(Exception):
    """Raised by tests to simulate a job failing mid-run."""


@contextmanager
def stop_at(ending: str) -> Iterator[None]:
    """Fail the job run inside the block just before it writes an output whose name ends with `ending`."""
    original_add = VersionedStore.add

    def add_or_fail(store, name, *args, **kwargs):
        if name.endswith(ending):
            raise SimulatedFailure
        return original_add(store, name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(VersionedStore, "add", add_or_fail)
        yield


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def logged_events(spark: SparkSession, kind: str) -> Iterator[list[dict]]:
    """Capture Spark event log entries of the given type during the block. The yielded list is populated on exit."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")

    def drain_and_get_log_size() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    events = []
    start_offset = drain_and_get_log_size()
    yield events
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        *complete_lines, _ = log_file.read(
            drain_and_get_log_size() - start_offset
        ).split(b"\n")
    events += [
        json.loads(line)
        for line in complete_lines
        if line.startswith(b'{"Event"') and kind.encode() in line[:100]
    ]


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the number of input rows read by each task during the block. The yielded list is populated on exit."""
    counts: list[int] = []
    with logged_events(spark, "TaskEnd") as tasks:
        yield counts
    counts += [
        task["Task Metrics"]["Input Metrics"]["Records Read"]
        for task in tasks
        if "Task Metrics" in task
    ]
