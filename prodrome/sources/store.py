"""Versioned storage for job outputs.

Each write goes to a new directory (``<root>/<name>/v000001`` and so on) and is committed only once its manifest
exists. Readers use the latest committed version. An interrupted run therefore never exposes partial output,
a rerun replaces a table without modifying files that may still be in use, and nothing is ever deleted.
Concurrent jobs must not write to the same name.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prodrome.functions.basics import column_named
from prodrome.runtime import run_in_parallel, new_scratch_path
from prodrome.sources.files import HadoopFileSystem

logger = logging.getLogger(__name__)

MANIFEST_FILE = "_manifest.json"

# RFC 4180 with a header, for both reads and writes. Spark's defaults escape with a backslash and trim whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable. Without lineSep, Spark infers the separator from the first line ending.
CSV_MULTILINE_OPTIONS = {**CSV_DIALECT, "multiLine": "true", "lineSep": "\n"}

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {**CSV_MULTILINE_OPTIONS, "maxRecordsPerFile": "500000"},
}


class OutputSpec(NamedTuple):
    """A DataFrame to write, with its partition columns and file format. Partition columns must not contain nulls."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"


def as_table(rows: DataFrame, *partition_by: str) -> OutputSpec:
    """Return an output spec for a Parquet table."""
    return OutputSpec(rows, partition_by)


def as_json(rows: DataFrame, *partition_by: str) -> OutputSpec:
    """Return an output spec for a JSON Lines report."""
    return OutputSpec(rows, partition_by, "json")


def as_csv(rows: DataFrame, *partition_by: str) -> OutputSpec:
    """Return an output spec for a report of CSV files with headers, each small enough for one task to read."""
    return OutputSpec(rows, partition_by, "csv")


@dataclass(frozen=True)
class Version:
    """A committed version of an output. ``layout`` describes how to read it, and is empty for non-tabular outputs."""

    number: int
    path: str
    metadata: dict
    layout: dict


class VersionedStore:
    """Store named, versioned outputs under ``root``, which defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        self._files = HadoopFileSystem(spark, self.root)
        self._last_numbers: dict[str, int] = {}

    def child(self, subdir: str) -> VersionedStore:
        """Return a store rooted at a subdirectory of this one."""
        return VersionedStore(self.spark, f"{self.root}/{subdir}")

    def history(self, name: str) -> Iterator[Version]:
        """Yield the committed versions of ``name``, newest first."""
        for version_number in sorted(self._numbers(name), reverse=True):
            if self._files.exists(
                f"{self._path(name, version_number)}/{MANIFEST_FILE}"
            ):
                yield self._version(name, version_number)

    def find(self, name: str, version_number: int | None = None) -> Version | None:
        """Return the requested committed version (the latest by default), or ``None`` if it does not exist."""
        return next(
            (
                version
                for version in self.history(name)
                if version_number in (None, version.number)
            ),
            None,
        )

    def read(self, name: str, version_number: int | None = None) -> DataFrame:
        """Read a stored table or report, defaulting to its latest version."""
        version = self.find(name, version_number)
        if version is None:
            version_label = (
                "version" if version_number is None else f"version {version_number}"
            )
            raise FileNotFoundError(
                f"{self.root} holds no finished {version_label} of {name}"
            )
        return self.load(version)

    def read_parts(self, name: str, version_numbers: Sequence[int]) -> DataFrame:
        """Read several committed versions that share a layout, loading only the last one's manifest."""
        last = self._version(name, version_numbers[-1])
        return self.load(
            *(
                replace(last, number=number, path=self._path(name, number))
                for number in version_numbers
            )
        )

    def load(self, version: Version, *more: Version) -> DataFrame:
        """Load one or more versions that share a layout into a single DataFrame."""
        schema = StructType.fromJson(version.layout["schema"])
        file_format = version.layout["format"]
        paths = [version.path, *(other.path for other in more)]
        df = self.spark.read.load(
            paths, file_format, schema, **_FORMAT_OPTIONS[file_format]
        )
        if partition_by := version.layout["partition_by"]:
            # Spark moves partition columns to the end and reads empty-string partition values as null.
            df = df.fillna("", partition_by).select(*map(column_named, schema.names))
        return df

    def size(self, version: Version) -> int:
        """Return the size of a version in bytes."""
        return self._files.size(version.path)

    def add(
        self,
        name: str,
        save: Callable[[str], object],
        metadata: Mapping,
        **layout: object,
    ) -> Version:
        """Call ``save`` with the path of a new version, then commit that version by writing its manifest."""
        version_number = self._last_numbers[name] = self._next_number(name)
        path = self._path(name, version_number)
        save(path)
        manifest = json.dumps({"metadata": dict(metadata), "layout": layout})
        self._files.create(f"{path}/{MANIFEST_FILE}", manifest.encode())
        logger.info("wrote %s", path)
        return Version(version_number, path, **json.loads(manifest))

    def write(
        self, name: str, output: OutputSpec | DataFrame, **metadata: object
    ) -> Version:
        """Write a new version of a table or report."""
        df, partition_by, file_format = (
            output if isinstance(output, OutputSpec) else OutputSpec(output)
        )

        def save(path: str) -> None:
            df.write.save(
                path,
                file_format,
                partitionBy=partition_by or None,
                **_FORMAT_OPTIONS[file_format],
            )

        layout = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "partition_by": partition_by,
        }
        return self.add(name, save, metadata, **layout)

    def write_all(self, outputs: Mapping[str, OutputSpec | DataFrame]) -> None:
        """Write several independent outputs in parallel."""
        run_in_parallel(
            self.spark, lambda name: self.write(name, outputs[name]), outputs
        )

    def publish(
        self, name: str, table: OutputSpec | DataFrame, **metadata: object
    ) -> DataFrame:
        """Write a new version of a table and read it back."""
        return self.load(self.write(name, table, **metadata))

    def stored_or_built(
        self, name: str, build_fn: Callable[[], OutputSpec | DataFrame], refresh: bool
    ) -> DataFrame:
        """Return the stored table, building and writing it first if it is missing or ``refresh`` is set."""
        version = None if refresh else self.find(name)
        if version:
            logger.info("reusing %s", version.path)
        return self.load(version or self.write(name, build_fn()))

    def _path(self, name: str, version_number: int) -> str:
        return f"{self.root}/{name}/v{version_number:06d}"

    def _version(self, name: str, version_number: int) -> Version:
        path = self._path(name, version_number)
        return Version(
            version_number,
            path,
            **json.loads(self._files.read(f"{path}/{MANIFEST_FILE}")),
        )

    def _next_number(self, name: str) -> int:
        """Return the next unused version number.

        A stream may write to one name for months, so the directory is listed only on the store's first write to it.
        """
        last_number = self._last_numbers.get(name) or max(
            self._numbers(name), default=0
        )
        return next(
            number
            for number in count(last_number + 1)
            if not self._files.exists(self._path(name, number))
        )

    def _numbers(self, name: str) -> list[int]:
        dir_names = self._files.names(f"{self.root}/{name}", "v*")
        return [
            int(dir_name[1:])
            for dir_name in dir_names
            if re.fullmatch(r"v[0-9]+", dir_name)
        ]


def find_latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest version if ``path`` is a versioned output, otherwise ``None``."""
    root, _, name = str(path).rstrip("/").rpartition("/")
    return VersionedStore(spark, root or ".").find(name)


def resolve_latest_path(spark: SparkSession, path: str) -> str:
    """Return the latest version's directory if ``path`` is a versioned output, otherwise ``path`` unchanged."""
    version = find_latest_version(spark, path)
    return version.path if version else str(path)
