"""Spark utilities shared by all layers: scratch storage, size checks and concurrent actions."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prodrome.sources.files import HadoopFileSystem, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# For jobs that persist each step: delete a step's shuffle files when it ends instead of waiting for driver GC.
EARLY_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MAX_CONCURRENT_ACTIONS = 8
_MIN_BYTES_PER_TASK = 256 * 1024
_SCAN_SPLIT_BYTES = 4 * 1024 * 1024

Materializer = Callable[[DataFrame], DataFrame]
Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="prodrome-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in the shared folder. Its contents are deleted when the application ends."""
    return f"{TemporaryFolder(spark, get_shared_folder(spark)).path}/data"


def distribute_folder(spark: SparkSession, local_folder: str) -> str:
    """Distribute a driver-local folder to all executors, and return the name to pass to ``SparkFiles.get``.

    The archive is stored in the shared folder, so executors added later get it too. An unchanged folder is sent once.
    """
    folder = Path(local_folder).resolve(strict=True)
    file_stats = [
        (str(file), file.stat().st_size, file.stat().st_mtime_ns)
        for file in sorted(folder.rglob("*"))
    ]
    archive_name = (
        f"folder-{hashlib.sha256(repr(file_stats).encode()).hexdigest()[:32]}.tar"
    )
    if not any(
        archive.endswith(archive_name) for archive in spark.sparkContext.listArchives
    ):
        path = f"{new_scratch_path(spark)}/{archive_name}"
        fs = HadoopFileSystem(spark, path)
        fs.create_archive(path, folder)
        spark.sparkContext.addArchive(fs.uri(path))
    return archive_name


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so later passes are narrow and survive executor loss.

    The data is kept until the application ends, so a job's result may depend on it. Otherwise use ``scratch_tables``.
    """
    return _materialize_to_parquet(new_scratch_path(rows.sparkSession), rows)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the ``with`` block exits."""
    with TemporaryFolder(spark, get_shared_folder(spark)) as folder:
        yield lambda rows: _materialize_to_parquet(
            f"{folder.path}/{uuid.uuid4().hex}", rows
        )


def _materialize_to_parquet(path: str, rows: DataFrame) -> DataFrame:
    # By default Parquet buffers at least 100 rows per page, which uses too much memory for multi-megabyte rows.
    rows.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session config for actions inside a ``with`` block, and restore the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small catalog or model table to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"{description} has more than {max_rows:,} rows, too many to send to every task"
        )
    return table


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows. Uses Arrow so the plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def spread(rows: DataFrame, key: str, sized_like: DataFrame | None = None) -> DataFrame:
    """Repartition a small DataFrame by ``key`` to increase parallelism before expensive per-row work.

    A DataFrame whose scan already uses all cores is returned unchanged, so large inputs are never
    shuffled here. A streaming DataFrame has no size estimate, so that of ``sized_like`` is used instead.
    """
    reference_df = rows if sized_like is None else sized_like
    size_bytes = int(
        reference_df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    )
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(n_partitions, key)
        if n_partitions > 1 and size_bytes < n_cores * _SCAN_SPLIT_BYTES
        else rows
    )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that short stages don't leave the cluster idle.

    On failure or interrupt, actions that haven't started are cancelled.
    """
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
