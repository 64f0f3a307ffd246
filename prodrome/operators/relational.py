"""Shared DataFrame operations: unnesting, ranking within groups and lookup joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.models.catalogs import EvidenceCatalog
from prodrome.runtime import create_local_dataframe

MAX_BROADCAST_ROWS = 500_000

_ROWS_PER_SALT = 200
_MAX_SKEWED_KEYS = 100_000


def unnest(
    rows: DataFrame,
    array_col: Column | str,
    *keep: Column | str,
    number: str | None = None,
) -> DataFrame:
    """Explode ``array_col`` into one row per struct, with the ``keep`` columns followed by the struct's fields.

    If given, ``number`` names an extra column holding the struct's 1-based position in the array.
    """
    # Use an outer explode: before a plain explode, Spark inserts a filter on the array size
    # that evaluates the array expression two more times.
    nested_df = rows.select(
        *keep,
        (F.col(array_col) if isinstance(array_col, str) else array_col).alias("_items"),
    )
    keep_cols = nested_df.columns[:-1]
    exploded_df = nested_df.select(
        *keep_cols, F.posexplode_outer("_items").alias("_index", "_item")
    )
    position_cols = [(F.col("_index") + 1).alias(number)] if number else []
    return exploded_df.filter(F.col("_index").isNotNull()).select(
        *keep_cols, *position_cols, "_item.*"
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def rank_within_groups(
    rows: DataFrame,
    within: Sequence[str],
    order: Sequence[Column | str],
    top: int | None = None,
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and keep the first ``top`` rows if given.

    Intended for aggregated data; use ``numbering.number_rows`` for arbitrarily large groups.
    """
    ranked_df = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    )
    return ranked_df if top is None else ranked_df.filter(F.col("place") <= top)


def count_elements(
    rows: DataFrame, group_col: str, distinct_items: Column, element_col: str
) -> DataFrame:
    """Count the rows containing each array element per group, as ``group_col``, ``element_col`` and ``n_with``.

    Each group also gets a row with a null element holding its total row count, so one pass computes both
    counts. Partial aggregation before the shuffle makes this safe for skewed groups.
    """
    elements = F.concat(F.array(F.lit(None).cast("string")), distinct_items)
    exploded_df = rows.select(group_col, elements.alias(element_col)).select(
        group_col, F.explode_outer(element_col).alias(element_col)
    )
    return exploded_df.groupBy(group_col, element_col).agg(F.count("*").alias("n_with"))


def with_catalog_text(
    rows: DataFrame,
    text_by_code: Mapping[str, str | None],
    code_col: str,
    text_col: str,
) -> DataFrame:
    """Add ``text_col`` by looking up ``code_col`` in the catalog mapping ``text_by_code``."""
    lookup_df = create_local_dataframe(
        rows.sparkSession, text_by_code.items(), f"{code_col} string, {text_col} string"
    )
    return rows.join(F.broadcast(lookup_df), code_col, "left")


def with_question(
    rows: DataFrame, catalog: EvidenceCatalog, code_col: str
) -> DataFrame:
    """Add ``question``, the question text for the evidence in ``code_col``, falling back to the code itself."""
    questions = {evidence.code: evidence.question for evidence in catalog.evidences}
    return with_catalog_text(rows, questions, code_col, "question").withColumn(
        "question", F.coalesce("question", code_col)
    )


def fits_broadcast(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check whether a narrow table, whose row count may grow with the data, is small enough to broadcast."""
    return table.count() <= max_rows


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if it passes ``fits_broadcast``; otherwise its join shuffles."""
    return F.broadcast(table) if fits_broadcast(table) else table


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a narrow lookup ``table`` to ``rows``, which may be skewed on the join key.

    Broadcasts the table if it has at most ``max_broadcast_rows`` rows, and uses ``salted_join`` otherwise.
    """
    if fits_broadcast(table, max_broadcast_rows):
        return rows.join(F.broadcast(table), key, how)
    return salted_join(rows, table, key, spread_by, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``table`` to ``rows``, salting the skewed values of ``key``. Reads ``rows`` twice.

    Rows with a skewed key are salted by a hash of ``spread_by``, and ``table`` is replicated only for those keys.
    At most 100,000 keys are salted, which bounds the broadcast; any key beyond that limit holds at most
    1/100,000 of the rows.
    """
    key_counts_df = rows.groupBy(key).count().filter(F.col("count") > _ROWS_PER_SALT)
    skewed_keys_df = key_counts_df.orderBy(F.desc("count"), key).limit(_MAX_SKEWED_KEYS)
    max_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = F.least(F.ceil(F.col("count") / _ROWS_PER_SALT), F.lit(max_salts))
    salts_df = F.broadcast(skewed_keys_df.select(key, salts_per_key.alias("_salts")))
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = rows.join(salts_df, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), n_salts)
    )
    replicated_df = table.join(salts_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by the ``order`` columns.

    Uses an aggregate rather than a window, so each task shuffles only one candidate row per key.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest = F.max(F.struct(*order, *value_cols)).alias("_last")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(rows.columns)
