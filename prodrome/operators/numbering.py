"""Consecutive row numbering that scales to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from prodrome.functions.basics import typed_literal

_RANGES_PER_TASK = 16
_MIN_ROWS_PER_RANGE = 500
_MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 16


def number_rows(
    rows: DataFrame, output_col: str, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group, in ascending order of the ``order`` columns.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned evenly on sampled
    keys, each range is numbered independently, and per-range counts supply the offsets. The range boundaries are
    literals in the query plan, so a retried task produces the same numbers. Keys must be unique.
    ``rows`` is scanned three more times for its keys, so materialize it first if it is expensive to compute.
    """
    keys = rows.select(*within, *order)
    bounds = _sample_range_bounds(keys)
    bounds_array = typed_literal(bounds, ArrayType(keys.schema))
    with_range = rows.withColumn(
        "_range", _bisect_right(F.struct(*keys.columns), bounds_array, len(bounds))
    )

    def is_in_same_group(bound: Column) -> Column:
        predicate = bound.isNotNull()
        for column in within:
            predicate &= bound[column].eqNullSafe(F.col(column))
        return predicate

    # Only the group that spans a boundary carries its row count over into the next range.
    tail_counts = dict(
        with_range.groupBy("_range")
        .agg(F.count_if(is_in_same_group(F.get(bounds_array, "_range"))))
        .collect()
    )
    range_offsets = [0]
    for index, bound in enumerate(bounds):
        continues_group = index > 0 and all(
            bound[column] == bounds[index - 1][column] for column in within
        )
        range_offsets.append(
            tail_counts.get(index, 0) + (range_offsets[-1] if continues_group else 0)
        )

    in_lower_bound_group = is_in_same_group(F.get(bounds_array, F.col("_range") - 1))
    offset = F.when(
        in_lower_bound_group,
        F.get(typed_literal(range_offsets, "array<bigint>"), "_range"),
    ).otherwise(0)
    local_row_number = F.row_number().over(
        Window.partitionBy("_range", *within).orderBy(*order)
    )
    return with_range.withColumn(output_col, offset + local_row_number).drop("_range")


def number_batches(
    rows: DataFrame,
    output_col: str,
    size: int,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the 1-based number of each batch of ``size`` rows within a group, in ascending ``order``.

    Only the keys are passed to ``number_rows``. The first and last key of each batch become literals in the query plan,
    so each row can look up its batch without a shuffle. Falls back to numbering the full rows if a duplicate key spans
    two batches, or if there are too many batch boundaries to embed in the plan.
    """
    keys = rows.select(*within, *order)
    key = F.struct(*keys.columns)
    batch_number = F.expr(f"(_number - 1) div {size:d} + 1")
    boundary_keys = number_rows(keys, "_number", order, within).filter(
        F.col("_number") % size <= 1
    )
    batch_spans = boundary_keys.groupBy(keys.columns).agg(
        F.min(batch_number).alias("_first"), F.max(batch_number).alias("_last")
    )
    boundaries = batch_spans.orderBy(keys.columns).limit(2 * _MAX_RANGES + 1).toArrow()
    if len(boundaries) > 2 * _MAX_RANGES or not boundaries["_first"].equals(
        boundaries["_last"]
    ):
        return (
            number_rows(rows, "_number", order, within)
            .withColumn(output_col, batch_number)
            .drop("_number")
        )

    bounds_array = typed_literal(
        boundaries.select(keys.columns).to_pylist(), ArrayType(keys.schema)
    )
    batch_lookup = typed_literal(boundaries["_first"].to_pylist(), "array<bigint>")
    return rows.withColumn(
        output_col,
        F.get(batch_lookup, _bisect_right(key, bounds_array, len(boundaries)) - 1),
    )


def _sample_range_bounds(keys: DataFrame) -> list[dict]:
    spark = keys.sparkSession
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    n_rows = keys.count()
    sample_size = (
        min(n_tasks * _RANGES_PER_TASK, n_rows // _MIN_ROWS_PER_RANGE + 2, _MAX_RANGES)
        * _SAMPLES_PER_RANGE
    )
    sample = keys.sample(sample_size / max(n_rows, sample_size), seed=0)
    sorted_sample = sample.orderBy(keys.columns).limit(2 * sample_size).toArrow()
    return sorted_sample[::_SAMPLES_PER_RANGE].to_pylist()


def _bisect_right(key: Column, bounds: Column, count: int) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    steps = [1 << bit for bit in reversed(range(count.bit_length()))]
    return F.aggregate(
        typed_literal(steps, "array<int>"),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )
