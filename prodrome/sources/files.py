"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import tarfile
import uuid
from collections.abc import Sequence
from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which resolves without the session's configuration."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def make_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not create {target}")

    def names(self, folder: str, pattern: str) -> list[str]:
        """List the names in ``folder`` that match a glob pattern. Return an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(
            self._path(folder), self._glob_filter(pattern)
        )
        return [entry.getPath().getName() for entry in entries]

    def read(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        stream = self._system.create(self._path(f"{path}.draft"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(f"{path}.draft", path)

    def create_archive(self, path: str, local_folder: Path) -> None:
        """Stream the contents of a local directory into a new tar file, following symlinks."""
        with closing(self._system.create(self._path(path), False)) as stream:
            with tarfile.open(
                mode="w|", fileobj=stream, bufsize=1 << 20, dereference=True
            ) as archive:
                for entry in sorted(local_folder.iterdir()):
                    archive.add(entry, entry.name)


class TemporaryFolder(HadoopFileSystem):
    """A randomly named directory under ``parent``, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/prodrome-{uuid.uuid4().hex}"
        self._made = self._path(self.path)
        self.make_folder(self.path)
        self._system.deleteOnExit(self._made)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of all data files under ``paths`` without opening them."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return "{}-{}".format(
        *files.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
    )
