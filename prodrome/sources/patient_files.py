"""Read raw patient files as numbered lines."""

from __future__ import annotations

import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodrome.operators.relational import broadcast_if_small
from prodrome.runtime import Materializer, materialize
from prodrome.sources.files import HadoopFileSystem


def read_lines(
    spark: SparkSession, path: str, keep: Materializer = materialize
) -> DataFrame:
    """Read a file, or all files under a directory, as rows of file_name, 1-based line_no and line_text.

    ``file_name`` is relative to that directory. Large files are read in blocks, so a line's number is its position
    in its block plus the line counts of the file's preceding blocks. ``keep`` materializes the lines so that the
    counting and numbering passes see the same blocks.
    """
    lines = keep(
        spark.read.text(path, recursiveFileLookup=True).select(
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    block_stats = lines.groupBy("file_path", "block").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_path").orderBy("block"))
    offsets = block_stats.withColumns(
        {
            "file_name": _relative_file_path(spark, path),
            "shift": last_line_no - F.col("last"),
        }
    )
    lines_with_offsets = lines.join(
        broadcast_if_small(keep(offsets.drop("size", "last"))), ["file_path", "block"]
    )
    return lines_with_offsets.select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def _relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return ``file_path`` relative to ``path``, or to its base directory if ``path`` is a file or a glob pattern."""
    base_path = re.sub(r"[^/]*[*?\[{].*", "", path) or "."
    hadoop_fs = HadoopFileSystem(spark, base_path)
    depth = len(
        re.findall("[^/]+", urlsplit(hadoop_fs.uri(base_path)).path)
    ) - hadoop_fs.is_file(base_path)
    relative_path = F.regexp_replace(
        "file_path", rf"^[^/]*(//[^/]*)?/([^/]+/){{{depth}}}", ""
    )
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
