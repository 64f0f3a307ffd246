"""Parallel, block-wise reader for CSV files whose quoted fields may contain line breaks.

A task that starts mid-file can't know whether its first line is inside a quoted field, so it parses speculatively
from both initial states. A sequential scan over small per-block summaries then resolves each block's actual state.
Single-line records need no shuffle; only the lines of multiline records are shuffled and reassembled.

A quote is only special at the start of a field, so a stray one, as in ``5'10"``, is a literal and affects no other record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.functions.basics import column_named, let
from prodrome.operators.relational import broadcast_if_small
from prodrome.runtime import Materializer

# Largest record a task will reassemble. Lines past this limit, e.g. after an unclosed quote, are reported individually.
MAX_RECORD_BYTES = 64 << 20

_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
_UNQUOTED_FIELD_PATTERN = r'(?!")[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED_TEXT_PATTERN}"[^,]*+|{_UNQUOTED_FIELD_PATTERN}),)*+{_QUOTED_TEXT_PATTERN}\z'
_NEXT_FIELD_PATTERN = rf'\G({_QUOTED_TEXT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN}),'

_BLOCK_KEY = ["file_path", "block"]
# A line's parse state for one initial state: whether it ends inside quotes, and the block-relative line number and
# byte offset at which its record starts. The line number is 0 if the record starts in an earlier block.
_PARSE_STATE_TYPE = "struct<is_open: boolean, line: bigint, byte: bigint>"
_LINES_SCHEMA = "file_path string, block bigint, folders map<string, string>, text string, is_blank boolean"
_LINES_WITH_STATE_SCHEMA = f"{_LINES_SCHEMA}, line bigint, end_byte bigint, if_outside {_PARSE_STATE_TYPE}, if_inside {_PARSE_STATE_TYPE}"
_BLOCK_OFFSETS_SCHEMA = (
    "file_path string, block bigint, lines_before bigint, bytes_before bigint, starts_inside boolean, "
    "carried_line bigint, carried_byte bigint, first_record_line bigint, has_open_quote boolean"
)


def read_records(spark: SparkSession, path: str, keep: Materializer) -> DataFrame:
    """Read a CSV file or directory as one row per record: ``file_path``, 1-based starting ``line_no`` and ``text``.

    Lines may end in LF or CRLF, and blank lines between records are skipped. An oversized record is split across rows,
    with ``is_overlong`` set on those past the limit. ``folders`` holds the ``name=value`` partition values, and
    ``is_first`` marks each file's first record. ``keep`` materializes the lines so that all passes see the same blocks.
    """
    lines = keep(
        _read_lines(spark, path).mapInArrow(
            _track_quote_state, _LINES_WITH_STATE_SCHEMA
        )
    )
    block_summaries = lines.groupBy(_BLOCK_KEY).agg(
        F.min(F.when(~F.col("is_blank"), F.col("line"))).alias("first_filled"),
        F.max(F.struct("line", "end_byte", "if_outside", "if_inside")).alias("last"),
        F.bool_or("if_outside.is_open").alias("has_open_quote"),
    )
    block_offsets = keep(
        block_summaries.groupBy("file_path").applyInArrow(
            _compute_block_offsets, _BLOCK_OFFSETS_SCHEMA
        )
    )

    state = F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    start_line, start_byte = (
        F.when(state["line"] > 0, state[unit] + F.col(f"{unit}s_before")).otherwise(
            F.col(f"carried_{unit}")
        )
        for unit in ("line", "byte")
    )
    line_no = F.col("line") + F.col("lines_before")
    is_single_line = (start_line == line_no) & ~state["is_open"]
    is_overlong = ~is_single_line & (
        F.col("end_byte") + F.col("bytes_before") - start_byte > MAX_RECORD_BYTES
    )
    is_first = line_no == F.col("first_record_line")
    lines_with_offsets = lines.join(broadcast_if_small(block_offsets), _BLOCK_KEY)

    standalone_lines = lines_with_offsets.filter(
        (is_single_line | is_overlong) & ~F.col("is_blank")
    )
    flagged_lines = standalone_lines.withColumns(
        {"line_no": line_no, "is_first": is_first, "is_overlong": is_overlong}
    )
    records = flagged_lines.select(
        "file_path", "line_no", "folders", "text", "is_first", "is_overlong"
    )
    # Multiline records need a second pass over the lines, so skip it unless some line ends inside quotes.
    if not block_offsets.filter("has_open_quote").isEmpty():
        grouped_lines = lines_with_offsets.filter(
            ~is_single_line & ~is_overlong
        ).groupBy("file_path", start_line.alias("line_no"))
        sorted_texts = F.sort_array(F.collect_list(F.struct(line_no, "text")))["text"]
        multiline_records = grouped_lines.agg(
            F.first("folders").alias("folders"),
            F.array_join(sorted_texts, "\n").alias("text"),
            F.bool_or(is_first).alias("is_first"),
        )
        records = multiline_records.withColumn("is_overlong", F.lit(False)).unionByName(
            records
        )
    text_without_cr = F.when(
        F.col("text").endswith("\r"), F.left("text", F.length("text") - 1)
    )
    return records.withColumn("text", text_without_cr.otherwise(F.col("text")))


def cells(text: Column) -> Column:
    """Split a record into unquoted fields, with null for empty ones. Return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~field.isin("", '""'),
            F.when(field.startswith('"'), unescaped).otherwise(field),
        )

    def unquote_if_fully_parsed(fields: Column) -> Column:
        parsed_bytes = F.octet_length(F.array_join(fields, ","))
        return F.when(
            parsed_bytes == F.octet_length(text), F.transform(fields, unquote)
        )

    return let(
        F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN), 1),
        unquote_if_fully_parsed,
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path, lineSep="\n")
    text = F.col("value")
    partition_entries = [
        expr
        for name in lines.columns[1:]
        for expr in (F.lit(name), column_named(name).cast("string"))
    ]
    return lines.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.create_map(*partition_entries).cast("map<string, string>").alias("folders"),
        text.alias("text"),
        (~text.rlike(r"\S")).alias("is_blank"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
            "block_id"
        ),
        (F.octet_length(text) + 1).alias("n_bytes"),
        text.rlike(_UNCLOSED_QUOTE_PATTERN).alias("opens"),
        F.concat(F.lit('"'), text).rlike(_UNCLOSED_QUOTE_PATTERN).alias("stays_open"),
    )


def _track_quote_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each line's parse state for both initial states. Relies on the scan yielding a block's lines in order."""
    block_id = None
    for batch in batches:
        block_ids = batch["block_id"].to_numpy()
        bounds = [
            0,
            *(np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1),
            len(block_ids),
        ]
        for lines in (batch[start:stop] for start, stop in zip(bounds, bounds[1:])):
            if lines["block_id"][0] != block_id:
                block_id, previous = lines["block_id"][0], {"line": 0, "end_byte": 0}
                for name, is_open in (("if_outside", False), ("if_inside", True)):
                    previous[name] = {"is_open": is_open, "line": 0, "byte": 0}
            line_numbers = previous["line"] + np.arange(1, len(lines) + 1)
            end_bytes = previous["end_byte"] + np.cumsum(
                lines["n_bytes"].to_numpy(), dtype=np.int64
            )
            states = {
                name: _compute_line_states(
                    lines, line_numbers, end_bytes, previous[name]
                )
                for name in ("if_outside", "if_inside")
            }
            computed = pa.record_batch(
                {"line": line_numbers, "end_byte": end_bytes, **states}
            )
            (previous,) = computed[-1:].to_pylist()
            passthrough = lines.select([*_BLOCK_KEY, "folders", "text", "is_blank"])
            yield pa.record_batch(
                passthrough.columns + computed.columns,
                passthrough.column_names + computed.column_names,
            )


def _compute_line_states(
    lines: pa.RecordBatch, line_numbers: np.ndarray, end_bytes: np.ndarray, before: dict
) -> pa.StructArray:
    """Compute the ``_PARSE_STATE_TYPE`` struct of each line, given the preceding line's state in ``before``."""
    opens, stays_open = (
        np.append(before["is_open"], lines[name]) for name in ("opens", "stays_open")
    )
    # Each line preserves, toggles or resets the state, so it follows from the parity of toggles since the last reset.
    indices = np.arange(len(opens))
    toggle_counts = np.cumsum(opens & ~stays_open)
    last_reset = np.maximum.accumulate(np.where(opens == stays_open, indices, 0))
    is_open = opens[last_reset] ^ ((toggle_counts - toggle_counts[last_reset]) % 2 == 1)

    record_start_idx = np.maximum.accumulate(np.where(is_open[:-1], 0, indices[1:]))
    starts = [
        np.append(before["line"], line_numbers),
        np.append(before["byte"], end_bytes - lines["n_bytes"].to_numpy()),
    ]
    return pa.StructArray.from_arrays(
        [is_open[1:], *(start[record_start_idx] for start in starts)],
        ["is_open", "line", "byte"],
    )


def _compute_block_offsets(blocks: pa.Table) -> pa.Table:
    """Compute the line and byte offsets of each block of a file, and the start of any record that continues into it.

    ``first_record_line`` is the file's first non-blank line, or 0 for the blocks that precede that line.
    """
    state = {
        "lines_before": 0,
        "bytes_before": 0,
        "starts_inside": False,
        "carried_line": 0,
        "carried_byte": 0,
    }
    offsets, first_record_line = [], 0
    for block in blocks.sort_by("block").to_pylist():
        first_non_blank = block.pop("first_filled")
        last_line = block.pop("last")
        if first_non_blank and not first_record_line:
            first_record_line = state["lines_before"] + first_non_blank
        offsets.append(block | state | {"first_record_line": first_record_line})
        end_state = last_line["if_inside" if state["starts_inside"] else "if_outside"]
        if end_state["line"]:
            state |= {
                f"carried_{unit}": state[f"{unit}s_before"] + end_state[unit]
                for unit in ("line", "byte")
            }
        state["starts_inside"] = end_state["is_open"]
        state["lines_before"] += last_line["line"]
        state["bytes_before"] += last_line["end_byte"]
    return pa.Table.from_pylist(offsets)
