"""Parse and validate the lines of incoming patient CSV files.

Lines have the columns ``file_name``, ``line_no`` and ``line_text``. Each is validated independently against its
file's header, so even a single large file is processed in parallel across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.basics import evaluate_once, string_array
from prodrome.functions.text import parse_csv_fields, parse_age
from prodrome.operators.numbering import number_rows
from prodrome.operators.relational import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
)
from prodrome.runtime import Materializer
from prodrome.sources.tables import RECORD_FIELDS, TEXT_FIELDS

LINE_COLUMNS = ("file_name", "line_no", "line_text")
HEADER_LINE = 1
HEADER_NAMES = [field.upper() for field in RECORD_FIELDS]

# Quarantine reasons.
MISSING_HEADER = "missing_header"
WRONG_HEADER = "wrong_header"
BROKEN_QUOTING = "broken_quoting"
WRONG_FIELD_COUNT = "wrong_field_count"
UNREADABLE_AGE = "unreadable_age"

# Bin size for the range join in ``number_records``: a record is only compared with line ranges on the same page.
_LINES_PER_PAGE = 1024


def extract_split(file_name: Column | str = "file_name") -> Column:
    """Extract the data split from the file name prefix."""
    return F.substring_index(file_name, "_", 1)


def filter_by_split(lines: DataFrame, split: str) -> DataFrame:
    """Keep the lines from files in the given split."""
    return lines.filter(
        F.col("file_name").startswith(split) & (extract_split() == split)
    )


def filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the rows whose file is in ``files`` (one row per file). If ``files`` is empty, ``df`` is not scanned.

    The file name range is pushed down to the scan. Deliveries are mostly numbered, so older row groups are skipped.
    """
    n_files, min_name, max_name = files.agg(
        F.count("*"), F.min("file_name"), F.max("file_name")
    ).first()
    names_df = (
        F.broadcast(files.select("file_name"))
        if n_files <= MAX_BROADCAST_ROWS
        else files.select("file_name")
    )
    return df.filter(F.col("file_name").between(min_name, max_name)).join(
        names_df, "file_name", "left_semi"
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return ``header_ok`` and the column ``positions`` of the record fields for each file with a header line."""
    headers_df = (
        lines.filter(F.col("line_no") == HEADER_LINE)
        .select("file_name", "line_text")
        .distinct()
    )
    parsed_df = headers_df.select(
        "file_name", parse_csv_fields(F.col("line_text")).alias("names")
    )
    return parsed_df.select(
        "file_name",
        F.sort_array("names")
        .eqNullSafe(string_array(sorted(HEADER_NAMES)))
        .alias("header_ok"),
        F.array(
            *(F.array_position("names", name).cast("int") for name in HEADER_NAMES)
        ).alias("positions"),
    )


def validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse already deduplicated lines into record fields, skipping headers. Invalid lines get a ``reason``."""
    df = lookup_join(
        lines.filter(F.col("line_no") != HEADER_LINE),
        headers,
        "file_name",
        spread_by="line_no",
    )
    parsed_df = df.withColumn(
        "fields",
        evaluate_once(F.when(F.col("header_ok"), parse_csv_fields(F.col("line_text")))),
    )

    def get_field(name: str) -> Column:
        return F.nullif(
            F.get("fields", F.get("positions", RECORD_FIELDS.index(name)) - 1),
            F.lit(""),
        )

    reason = (
        F.when(F.col("header_ok").isNull(), MISSING_HEADER)
        .when(~F.col("header_ok"), WRONG_HEADER)
        .when(F.col("fields").isNull(), BROKEN_QUOTING)
        .when(F.size("fields") != len(RECORD_FIELDS), WRONG_FIELD_COUNT)
        .when(
            get_field("age").isNotNull() & parse_age(get_field("age")).isNull(),
            UNREADABLE_AGE,
        )
    )
    return parsed_df.select(
        *LINE_COLUMNS,
        reason.alias("reason"),
        extract_split().alias("data_split"),
        parse_age(get_field("age")).alias("age"),
        *(get_field(name).alias(name) for name in TEXT_FIELDS),
    ).withColumn("line_text", F.when(F.col("reason").isNotNull(), F.col("line_text")))


def validate_deliveries(
    lines: DataFrame, materialize: Materializer, deduplicate: bool = True
) -> DataFrame:
    """Run ``validate_lines`` on whole files. ``deduplicate`` drops duplicate lines first, which costs a full shuffle.

    ``materialize`` persists the headers, which are used more than once.
    """
    raw_df = lines.select(*LINE_COLUMNS)
    return validate_lines(
        raw_df.distinct() if deduplicate else raw_df,
        materialize(parse_file_headers(lines)),
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the typed records of the lines that passed validation."""
    return validated_df.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", "data_split", *RECORD_FIELDS
    )


def number_records(
    records: DataFrame, output_col: str, materialize: Materializer
) -> DataFrame:
    """Add ``output_col``, a 1-based row number over materialized records, ordered by their unique file and line.

    Only the keys are sorted. Within a range of consecutive lines, row and line numbers differ by a constant offset, so
    only one row per range is joined back. The records are not shuffled unless there are too many ranges to broadcast.
    """
    key_cols = ["file_name", "line_no"]
    line_no = F.col("line_no")
    page = F.expr(f"line_no div {_LINES_PER_PAGE}").alias("_page")
    offset = (F.col(output_col) - line_no).alias("_shift")
    ranges = number_rows(records.select(key_cols), output_col, key_cols).groupBy(
        "file_name", page, offset
    )
    ranges = materialize(
        ranges.agg(F.min(line_no).alias("_first"), F.max(line_no).alias("_last"))
    )
    joined_df = records.select("*", page).join(
        broadcast_if_small(ranges), ["file_name", "_page"]
    )
    matched_df = joined_df.filter(line_no.between(F.col("_first"), F.col("_last")))
    return matched_df.select(
        *records.columns, (line_no + F.col("_shift")).alias(output_col)
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the rejection reason."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *LINE_COLUMNS, "reason"
    )
