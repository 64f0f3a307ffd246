"""Shared utilities for corpus operators: document keys and key-based filters.

A document is identified by its ``doc_id`` and ``text``. Rows that match on both are the same document and get the same
result; rows that share only the id are different documents. Null ids sort last, and null text is treated as empty.
Other columns are never read, regardless of their names, and filters pass them through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prodrome.operators.relational import broadcast_if_small
from prodrome.runtime import (
    EARLY_SHUFFLE_CLEANUP,
    Materializer,
    scratch_tables,
    session_settings,
)

NULL_ID_SENTINEL = 2**63 - 1
KEY_TYPE = "struct<id: bigint, version: bigint>"

_PREFILTER_BUCKETS = 1 << 22
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_SIZE = "2m"


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to 2 MB within a ``with`` block, unless the session already sets a limit.

    Spark defaults to 64 MB, and every task holds several copies of a batch outside the JVM heap.
    """
    return session_settings(
        spark, {_BATCH_BYTES_CONF: spark.conf.get(_BATCH_BYTES_CONF, _SMALL_BATCH_SIZE)}
    )


def use_small_batches(spark: SparkSession) -> None:
    """Apply ``small_batches`` for the rest of the session or enclosing ``with`` block. No operator calls this."""
    spark.conf.set(
        _BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, _SMALL_BATCH_SIZE)
    )


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Open ``scratch_tables`` for full-text processing, with small batches and shuffle cleanup between steps."""
    with small_batches(spark), session_settings(
        spark, EARLY_SHUFFLE_CLEANUP
    ), scratch_tables(spark) as materializer:
        yield materializer


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string and invalid byte sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a key that identifies documents and sorts them by id, then by a hash of the text."""
    non_null_id = F.coalesce(docs["doc_id"].cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return F.struct(
        non_null_id.alias("id"),
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("version"),
    )


def doc_id_from_key(key: Column | str) -> Column:
    return F.nullif(
        (F.col(key) if isinstance(key, str) else key)["id"], F.lit(NULL_ID_SENTINEL)
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select non-null ``key`` and ``text`` columns."""
    return docs.select(
        document_key(docs).alias("key"),
        F.coalesce(docs["text"], F.lit("")).alias("text"),
    )


def semi_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document ``key`` is in ``keys_df``."""
    return _join_on_document_key(docs, keys_df, "left_semi")


def anti_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document ``key`` is not in ``keys_df``."""
    return _join_on_document_key(docs, keys_df, "left_anti")


def _join_on_document_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(keys_df.select("key"))
    return docs.join(keys, document_key(docs) == keys["key"], how)


def with_prefilter_flag(
    df: DataFrame, lookup_df: DataFrame, *columns: str
) -> DataFrame:
    """Add a ``may_match`` flag, without shuffling ``df``, for rows that may match ``lookup_df`` on ``columns``.

    There are no false negatives, and false positives are rare. Only the hash buckets that ``lookup_df`` occupies are
    broadcast, so the broadcast has at most 2^22 rows regardless of table size.
    """
    bucket = F.pmod(F.xxhash64(*columns), F.lit(_PREFILTER_BUCKETS))
    occupied_buckets = F.broadcast(lookup_df.select(bucket.alias("_bucket")).distinct())
    joined = df.join(occupied_buckets, bucket == F.col("_bucket"), "left")
    return joined.withColumn("may_match", F.col("_bucket").isNotNull()).drop("_bucket")


def prefilter_rows(df: DataFrame, lookup_df: DataFrame, *columns: str) -> DataFrame:
    """Keep only the rows that may match ``lookup_df``, to reduce the size of a later shuffle."""
    return (
        with_prefilter_flag(df, lookup_df, *columns)
        .where("may_match")
        .drop("may_match")
    )


def sample_by_hash(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest 64-bit hashes. A loose threshold filter keeps the final sort small."""
    fraction = (2 * size + 64) / max(df.count(), 1)
    return df.where(hash_col / 2.0**64 + 0.5 <= fraction).orderBy(hash_col).limit(size)
