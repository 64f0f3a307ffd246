"""Stored tables with exactly-once appends, upserts and count increments from micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prodrome.operators.relational import get_latest_records
from prodrome.runtime import create_local_dataframe
from prodrome.sources.store import VersionedStore, Version

BATCH_ID_COLUMN = "_batch_id"
PARTS_PER_MERGE = 8

# Opening a part costs about as much as reading this many bytes, so smaller parts are rounded up to this size.
_MIN_PART_BYTES = 1 << 16
# In append-only tables, parts of at least this size are never compacted.
_MAX_COMPACTION_BYTES = 1 << 30

MergeFunction = Callable[[DataFrame], DataFrame]


def upsert(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""
    return lambda rows: get_latest_records(rows, keys, [BATCH_ID_COLUMN])


def sum_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that sums all value columns for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_columns = [
            name for name in rows.columns if name not in (*keys, BATCH_ID_COLUMN)
        ]
        return rows.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )

    return merge


def keep_all(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged. This is the merge function for append-only tables."""
    return rows


class _Part(NamedTuple):
    number: int
    size: int


class BatchLog:
    """A merge-on-read table stored as one delta per micro-batch, combined with ``merge_fn``.

    Each batch writes one version to the store, whose metadata lists the earlier parts it builds on. If Spark replays
    the batch after a restart, the new version supersedes the first. A part is compacted with later parts only once
    their total size reaches its own, so each row is rewritten a logarithmic number of times and reads open few parts.
    """

    def __init__(
        self,
        store: VersionedStore,
        name: str,
        schema: str,
        merge_fn: MergeFunction = keep_all,
        parts_per_merge: int = PARTS_PER_MERGE,
    ):
        self._store = store
        self._name = name
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._merge = merge_fn
        self._parts_per_merge = parts_per_merge
        self._last_written: Version | None = None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot prior to batch ``before``, whether or not that batch was written."""
        parts = self._parts(before)
        if not parts:
            return create_local_dataframe(self._store.spark, [], self._schema)
        return (
            self._merge(self._rows(parts)) if len(parts) > 1 else self._rows(parts)
        ).select(self._columns)

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, which must contain at most one row per key."""
        parts = self._parts(batch_id)
        n_retained = self._n_kept(parts)
        if n_retained < len(parts):
            changes_df = self._merge(
                self._rows(parts[n_retained:]).unionByName(
                    self._stamped(changes_df, batch_id)
                )
            )
        self._add(changes_df, batch_id, parts[:n_retained])

    def replace(self, snapshot_df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with a full snapshot as of ``batch_id``."""
        self._add(snapshot_df, batch_id, [])

    def expired(self) -> list[str]:
        """Return the directories that can be deleted because no new reader or replay of the last batch needs them."""
        versions = list(self._store.history(self._name))
        snapshots = [
            self._parts(None),
            *(self._parts(latest.metadata["batch_id"]) for latest in versions[:1]),
        ]
        referenced_numbers = {part.number for parts in snapshots for part in parts}
        return [
            version.path
            for version in versions
            if version.number not in referenced_numbers
        ]

    def _n_kept(self, parts: list[_Part]) -> int:
        """Return how many of the oldest parts are excluded from compaction."""
        n_retained, newer_bytes = len(parts), 0
        for index, part in reversed(list(enumerate(parts))):
            if self._merge is keep_all and part.size >= _MAX_COMPACTION_BYTES:
                break
            if part.size <= newer_bytes and len(parts) - index >= self._parts_per_merge:
                n_retained = index
            newer_bytes += part.size
        return n_retained

    def _add(self, rows: DataFrame, batch_id: int, base_parts: list[_Part]) -> None:
        part_df = self._stamped(rows, batch_id)
        self._last_written = self._store.write(
            self._name, part_df, batch_id=batch_id, parts=base_parts
        )

    def _stamped(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return rows.select(
            *self._columns, F.lit(batch_id).cast("bigint").alias(BATCH_ID_COLUMN)
        )

    def _rows(self, parts: list[_Part]) -> DataFrame:
        return self._store.read_parts(self._name, [part.number for part in parts])

    def _parts(self, before: int | None) -> list[_Part]:
        """Return the table's parts, oldest first. A running stream uses its last write to avoid a history scan."""
        for version in chain(
            filter(None, [self._last_written]), self._store.history(self._name)
        ):
            if before is None or version.metadata["batch_id"] < before:
                size = max(self._store.size(version), _MIN_PART_BYTES)
                return [
                    *map(_Part._make, version.metadata["parts"]),
                    _Part(version.number, size),
                ]
        return []
