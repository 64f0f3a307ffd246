"""Helpers for building expressions over arrays and catalog-sized literals."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Spark otherwise re-evaluates an expression referenced inside a lambda for every array element.
    """
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse its result instead of inlining the expression."""
    return F.explode(F.array(value))


def make_arrow_udf(
    compute: Callable[..., pa.Array], data_type: str
) -> Callable[..., Column]:
    """Create a vectorized UDF that processes Arrow batches in a Python worker.

    Each result depends only on its input row. The UDF is marked nondeterministic only to stop Spark from
    evaluating it a second time for a filter on its result.
    """
    return F.arrow_udf(compute, data_type).asNondeterministic()


def typed_literal(value: object, data_type: str | DataType) -> Column:
    """Build an array or map literal that is sent to the JVM as one value and constant-folded during planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def string_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return typed_literal(list(values), "array<string>")


def filter_isin(array_sql: str, values: Iterable[str]) -> Column:
    """Filter an array, given as a SQL expression or column name, to the elements in ``values``.

    Equivalent to ``filter`` with ``isin``: one hash lookup per element. Using SQL avoids one JVM call per value.
    """
    in_list = ", ".join(map(sql_string, values))
    return F.expr(
        f"filter({array_sql}, item -> {f'item IN ({in_list})' if in_list else 'false'})"
    )


def sql_string(text: str) -> str:
    """Format ``text`` as a SQL literal. Text with special characters is hex-encoded to be safe in any parser config."""
    if re.fullmatch(r"[\w@ .-]*", text, re.ASCII):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Add a suffix to duplicate column names, ignoring case because Spark is case-insensitive."""
    counts: Counter[str] = Counter()
    columns = []
    for name in names:
        counts[name.lower()] += 1
        columns.append(
            name if counts[name.lower()] == 1 else f"{name}~{counts[name.lower()]}"
        )
    return columns


def null_safe_isin(value: Column, values: Iterable[str]) -> Column:
    """Like ``isin``, but return false instead of null for a null value."""
    return F.coalesce(value.isin(list(values)), F.lit(False))


def equals(left: Column, right: Column) -> Column:
    """Test for equality, returning false instead of null if either side is null."""
    return F.coalesce(left == right, F.lit(False))


def lookup_by_name(items: Column, names: Column, name: Column) -> Column:
    """Return the element of ``items`` at the first index of ``name`` in ``names``, or null if not found."""
    return F.get(items, F.array_position(names, name).cast("int") - 1)


def symmetric_difference(left: Column, right: Column) -> Column:
    """Return the sorted elements that are in exactly one of the two arrays."""
    return F.sort_array(
        F.concat(F.array_except(left, right), F.array_except(right, left))
    )


def valid_vector_or_null(vector: Column, length: int) -> Column:
    """Return ``vector`` if it is non-zero and has exactly ``length`` elements, all finite; otherwise null."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        (F.size(vector) == length) & all_finite & F.exists(vector, lambda x: x != 0),
        vector,
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
