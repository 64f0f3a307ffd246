"""Read and write Arrow IPC (Feather v2) files, a common exchange format for R and pandas users.

Tasks open the files with PyArrow, so they must be on a file system it supports, such as S3, GCS, HDFS or a shared disk.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prodrome.operators.relational import broadcast_if_small
from prodrome.runtime import materialize
from prodrome.sources.files import HadoopFileSystem

BYTES_PER_TASK = 32 << 20

_SUFFIXES = (".arrow", ".feather", ".ipc")
_ROWS_PER_BATCH = 8192
_POSITION_SCHEMA = "_folder string, _file_no int, _part int, _row bigint"


class ArrowSource(DataSource):
    """The "arrow" data source. Reads a file or a directory tree in partitions of about ``bytes_per_task`` bytes.

    Schema columns are matched by name, ignoring case and order, and cast to the schema's types. A truncated file, a
    missing column or a failed cast fails the read. The schema may also include row position columns: ``_folder``
    (relative to the path), ``_file_no`` (1-based, per folder), ``_part`` (partition of the file) and ``_row`` (index in
    the partition). The ``required`` option is a comma-separated list of extra columns that must exist but aren't read.
    """

    @classmethod
    def name(cls) -> str:
        return "arrow"

    def reader(self, schema: StructType) -> DataSourceReader:
        bytes_per_task = int(self.options.get("bytes_per_task", BYTES_PER_TASK))
        required = [
            name for name in self.options.get("required", "").split(",") if name
        ]
        return _ArrowReader(
            self.options["path"], to_arrow_schema(schema), required, bytes_per_task
        )


def read_arrow(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Read the columns of ``schema`` from an Arrow file or directory using ``ArrowSource``."""
    spark.dataSource.register(ArrowSource)
    return spark.read.load(
        HadoopFileSystem(spark, path).uri(path), ArrowSource.name(), schema, **options
    )


def read_arrow_with_row_numbers(
    spark: SparkSession, path: str, schema: str, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Read Arrow files, adding each row's relative ``folder``, its ``file_no`` and a consecutive ``row_no``.

    Each folder is numbered as a separate dataset, with its files in natural sort order (9 before 10). A first pass
    over a single column counts the rows per partition, so the rows can be numbered without shuffling them.
    """
    partition_keys = ["_folder", "_file_no", "_part"]
    options = {
        "bytes_per_task": bytes_per_task,
        "required": ",".join(StructType.fromDDL(schema).names),
    }
    row_counts = (
        read_arrow(spark, path, _POSITION_SCHEMA, **options)
        .groupBy(partition_keys)
        .count()
    )
    row_offset = F.sum("count").over(
        Window.partitionBy("_folder").orderBy(partition_keys)
    ) - F.col("count")
    offsets = broadcast_if_small(
        materialize(row_counts.select(*partition_keys, row_offset.alias("_before")))
    )
    df = read_arrow(spark, path, f"{_POSITION_SCHEMA}, {schema}", **options).join(
        offsets, partition_keys
    )
    position_exprs = [
        "_folder AS folder",
        "_file_no AS file_no",
        "_before + _row + 1 AS row_no",
    ]
    return df.selectExpr(
        *position_exprs, "* EXCEPT (_folder, _file_no, _part, _row, _before)"
    )


def write_arrow(
    df: DataFrame, folder: str, file_name_col: str, sort_col: str
) -> DataFrame:
    """Write one Arrow file under ``folder`` per value of ``file_name_col``, sorted by ``sort_col`` with nulls first.

    Neither of these columns is written. A task holds a whole file in memory, so choose names that keep files small.
    Each file is renamed into place once complete, so retries are idempotent. Returns ``file_name`` and ``n_rows``.
    """
    hadoop_fs = HadoopFileSystem(df.sparkSession, folder)
    hadoop_fs.make_folder(folder)
    uri = hadoop_fs.uri(folder)

    def write_file(table: pa.Table) -> pa.Table:
        (filesystem, root), name = (
            fs.FileSystem.from_uri(uri),
            table[file_name_col][0].as_py(),
        )
        parent = posixpath.dirname(f"{root}/{name}")
        output = table.sort_by(sort_col, null_placement="at_start").drop_columns(
            [file_name_col, sort_col]
        )
        temp_path = f"{parent}/.{uuid.uuid4().hex}"
        filesystem.create_dir(parent)
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, output.schema, options=options
        ) as writer:
            writer.write_table(output, _ROWS_PER_BATCH)
        filesystem.move(temp_path, f"{root}/{name}")
        return pa.table({"file_name": [name], "n_rows": [len(table)]})

    return materialize(
        df.groupBy(file_name_col).applyInArrow(
            write_file, "file_name string, n_rows bigint"
        )
    )


@dataclass
class _ArrowPartition(InputPartition):
    path: str
    batches: range
    place: dict


class _ArrowReader(DataSourceReader):
    def __init__(
        self, uri: str, schema: pa.Schema, required: list[str], bytes_per_task: int
    ):
        self._uri = uri
        self._schema = schema
        self._required = required
        self._bytes_per_task = bytes_per_task

    def partitions(self) -> list[_ArrowPartition]:
        with ThreadPoolExecutor() as pool:
            return [
                part
                for parts in pool.map(lambda file: self._parts(*file), self._files())
                for part in parts
            ]

    def read(self, partition: _ArrowPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        with self._opened(partition.path) as reader:
            stored_names = self._stored_names(reader.schema)
            field_indices = sorted(
                map(reader.schema.get_field_index, stored_names.values())
            ) or [0]
        with self._opened(partition.path, included_fields=field_indices) as reader:
            n_rows = 0
            for batch in map(reader.get_batch, partition.batches):
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    chunk = batch.slice(start, _ROWS_PER_BATCH)
                    columns = {
                        name: pa.repeat(value, len(chunk))
                        for name, value in partition.place.items()
                    }
                    columns |= {
                        name: chunk[stored_names[name]] for name in stored_names
                    }
                    columns["_row"] = pa.array(n_rows + np.arange(len(chunk)))
                    yield pa.record_batch(
                        {
                            field.name: columns[field.name].cast(field.type)
                            for field in self._schema
                        }
                    )
                    n_rows += len(chunk)

    def _files(self) -> Iterator[tuple[fs.FileInfo, str, int]]:
        """Yield each data file with its folder and file number. Skip names that start with a dot or an underscore."""
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        if (root_info := filesystem.get_file_info(root)).is_file:
            yield root_info, "", 1
            return
        file_counts: dict[str, int] = {}
        for file in sorted(
            filesystem.get_file_info(fs.FileSelector(root, recursive=True)),
            key=_natural_sort_key,
        ):
            relative_path = posixpath.relpath(file.path, root)
            if (
                file.is_file
                and relative_path.lower().endswith(_SUFFIXES)
                and not re.search(r"(^|/)[._]", relative_path)
            ):
                folder = posixpath.dirname(relative_path)
                file_counts[folder] = file_counts.get(folder, 0) + 1
                yield file, folder, file_counts[folder]

    def _parts(
        self, file_info: fs.FileInfo, folder: str, file_no: int
    ) -> list[_ArrowPartition]:
        with self._opened(file_info.path) as reader:
            self._stored_names(reader.schema)
            batches = range(reader.num_record_batches)
        step = max(len(batches) * self._bytes_per_task // file_info.size, 1)
        position = {"_folder": folder, "_file_no": file_no}
        return [
            _ArrowPartition(
                file_info.path,
                batches[start : start + step],
                position | {"_part": start},
            )
            for start in batches[::step]
        ]

    def _stored_names(self, file_schema: pa.Schema) -> dict[str, str]:
        names_by_lowercase = {name.lower(): name for name in file_schema.names}
        data_columns = [
            name for name in self._schema.names if name not in _POSITION_SCHEMA.split()
        ]
        if missing := [
            name
            for name in sorted({*data_columns, *self._required})
            if name.lower() not in names_by_lowercase
        ]:
            raise pa.ArrowInvalid(f"it lacks the columns {missing}")
        return {name: names_by_lowercase[name.lower()] for name in data_columns}

    @contextmanager
    def _opened(
        self, path: str, **options: object
    ) -> Iterator[pa.ipc.RecordBatchFileReader]:
        try:
            with fs.FileSystem.from_uri(self._uri)[0].open_input_file(path) as source:
                yield pa.ipc.open_file(
                    source, options=pa.ipc.IpcReadOptions(use_threads=False, **options)
                )
        except (pa.ArrowException, OSError) as error:
            raise ValueError(
                f"{path} can't be read as an Arrow file: {error}"
            ) from error


def _natural_sort_key(file: fs.FileInfo) -> tuple[list, str]:
    tokens = re.split(r"([0-9]+)", file.path)
    return [int(token) if i % 2 else token for i, token in enumerate(tokens)], file.path
