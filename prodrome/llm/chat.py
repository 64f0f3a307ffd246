"""Format conversations of typed content parts as training text, and parse that text back into turns.

A turn is rendered as ``<turn><role>user</role>``, a newline, its content, ``</turn>`` and a newline. An attachment is
rendered as a placeholder such as ``<image 1/>``. If a role or text contains the start of one of these tags, it is
escaped by inserting a backslash after the ``<``. Existing backslashes in that position get one more, so escaping is
reversible and leaves all other text unchanged.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.llm.corpus import NULL_ID_SENTINEL, ddl_to_arrow_schema, text_or_empty

PARTS_TYPE = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
FORMATTED_SCHEMA = (
    "conv_id bigint, segment bigint, overflow bigint, n_turns bigint, formatted string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, attachment_tokens bigint, attachments "
    "array<struct<number: int, type: string, uri: string, turn: bigint, start: bigint, n_tokens: bigint>>"
)
DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_attachments bigint, attachment_tokens bigint"
)

_TAG_NAME_LOOKAHEAD = r"(?=\\*/?(?:turn|role|image|audio|document))"
_TAG_START = re.compile("<" + _TAG_NAME_LOOKAHEAD)
_ESCAPED_TAG_START = re.compile(r"<\\" + _TAG_NAME_LOOKAHEAD)
_TURN_HEADER = re.compile(r"<turn><role>(.*?)</role>\n", re.DOTALL)
_ROWS_PER_BATCH = 256
_ATTACHMENT_TYPES = ("image", "audio", "document")


@dataclass(frozen=True)
class TokenRates:
    """Rates for computing an attachment's token count. Attachments of unknown size count as ``unsized`` tokens."""

    patch_pixels: int = 28
    per_second: int = 25
    per_page: int = 256
    unsized: int = 256


def escape(text: str) -> str:
    return _TAG_START.sub(r"<\\", text) if "<" in text else text


def unescape(text: str) -> str:
    return _ESCAPED_TAG_START.sub("<", text) if "<" in text else text


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into a (role, content) pair per turn, leaving attachment placeholders unchanged."""
    turns, end = [], 0
    while (header := _TURN_HEADER.search(formatted, end)) and (
        end := formatted.find("</turn>\n", header.end())
    ) >= 0:
        turns.append((unescape(header[1]), unescape(formatted[header.end() : end])))
    return turns


class SegmentFormatter:
    """Visit a segment's turns and parts in order to build its text, loss spans and attachment list.

    ``n_numbered`` is the number of attachments seen so far in the conversation.
    """

    def __init__(
        self, rates: TokenRates, trained_roles: frozenset[str], n_numbered: int = 0
    ):
        self._rates = rates
        self._trained_roles = trained_roles
        self.n_numbered = n_numbered
        self._visits = dict(
            zip(
                _ATTACHMENT_TYPES,
                (self.visit_image, self.visit_audio, self.visit_document),
            )
        )
        self._written: list[str] = []
        self._length = self._n_turns = 0
        self._open_text: list[str] = []
        self._turn: dict = {}
        self._loss_spans: list[dict] = []
        self._attachments: list[dict] = []

    def visit_turn(self, turn: dict) -> None:
        self._turn = turn
        self._n_turns += 1
        self._write(f"<turn><role>{escape(turn['role'])}</role>\n")
        for part in filter(None, turn["parts"] or ()):
            self._visits.get(part["type"], self.visit_text)(part)
        self._close_text()
        self._write("</turn>\n")

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent text parts and escape them together, so a tag can't be injected by splitting it across parts.
        self._open_text.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        patches_x, patches_y = (
            math.ceil(_size(part, dim) / self._rates.patch_pixels)
            for dim in ("width", "height")
        )
        self._attach(part, patches_x * patches_y)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil(_size(part, "seconds") * self._rates.per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, _size(part, "pages") * self._rates.per_page)

    def result(self) -> dict:
        return {
            "n_turns": self._n_turns,
            "formatted": "".join(self._written),
            "loss_spans": self._loss_spans,
            "attachment_tokens": sum(
                attachment["n_tokens"] for attachment in self._attachments
            ),
            "attachments": self._attachments,
        }

    def _attach(self, part: dict, n_tokens: int) -> None:
        self._close_text()
        number = self.n_numbered = self.n_numbered + 1
        location = {"number": number, "turn": self._turn["turn"], "start": self._length}
        self._attachments.append(
            location
            | {
                "type": part["type"],
                "uri": part.get("uri"),
                "n_tokens": n_tokens or self._rates.unsized,
            }
        )
        self._write(f"<{part['type']} {number}/>")

    def _close_text(self) -> None:
        text, self._open_text = escape("".join(self._open_text)), []
        if text and self._turn["role"] in self._trained_roles:
            self._loss_spans.append(
                {"start": self._length, "end": self._length + len(text)}
            )
        self._write(text)

    def _write(self, text: str) -> None:
        self._written.append(text)
        self._length += len(text)


def text_to_parts(text: Column | str = "text") -> Column:
    """Wrap a plain text column in an array containing a single text part."""
    return F.array(
        F.struct(F.lit("text").alias("type"), text_or_empty(text).alias("text"))
    )


def format_conversations(
    turns: DataFrame,
    parts: Column | str = "parts",
    rates: TokenRates = TokenRates(),
    trained_roles: Iterable[str] = ("assistant",),
    turns_per_segment: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PARTS_TYPE``) into ``FORMATTED_SCHEMA`` rows.

    A conversation produces one row unless it is very long. Turns are partitioned into a ``segment`` per
    ``turns_per_segment`` turn numbers. If duplicate turn numbers give a segment more rows than that, the excess goes
    into ``overflow`` rows. ``loss_spans`` are the code point ranges of text from ``trained_roles``, excluding tags and
    placeholders. Attachments are numbered across the whole conversation, so concatenating its rows gives the same text
    for any segment size.

    Rows are ordered by turn (nulls last), then by role and content; duplicate rows are kept as separate turns. A null
    role or text is treated as empty, null parts are skipped, and parts of unknown type are treated as text. Rows with
    a null ``conv_id`` form one conversation.
    """
    trained_role_set = frozenset(trained_roles)
    segment = F.coalesce(
        F.expr(f"turn div {turns_per_segment:d}"), F.lit(NULL_ID_SENTINEL)
    )
    segmented_df = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        text_or_empty("role").alias("role"),
        (F.col(parts) if isinstance(parts, str) else parts).alias("parts"),
    ).withColumn("segment", segment)
    partitioned_df = segmented_df.unionByName(
        _attachment_offset_rows(segmented_df), allowMissingColumns=True
    ).repartition("conv_id", "segment")
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id",
        "segment",
        F.asc_nulls_last("n_numbered"),
        F.asc_nulls_last("turn"),
        "role",
        "parts",
    )

    def format_partition(records: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, segment_id), segment_rows in groupby(
            records, itemgetter("conv_id", "segment")
        ):
            first_row = next(segment_rows)
            n_numbered = first_row["n_numbered"] or 0
            segment_rows = (
                segment_rows if n_numbered else chain([first_row], segment_rows)
            )
            for overflow, chunk in groupby(
                enumerate(segment_rows), lambda item: item[0] // turns_per_segment
            ):
                formatter = SegmentFormatter(rates, trained_role_set, n_numbered)
                for _, turn in chunk:
                    formatter.visit_turn(turn)
                n_numbered = formatter.n_numbered
                yield {
                    "conv_id": conv_id,
                    "segment": segment_id,
                    "overflow": overflow,
                } | formatter.result()

    return _map_partition_records(sorted_df, format_partition, FORMATTED_SCHEMA)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations into one ``DIGESTS_SCHEMA`` row each, for validation against the source data.

    ``turns_sha256`` hashes each turn's role and content, each followed by a newline. ``loss_sha256`` hashes the
    unescaped text of all loss spans. Hashing is sequential, so a single task streams each conversation one segment at
    a time.
    """

    def digest_partition(records: Iterator[dict]) -> Iterator[dict]:
        for conv_id, segments in groupby(records, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals = dict.fromkeys(
                (
                    "n_turns",
                    "loss_chars",
                    "formatted_chars",
                    "n_attachments",
                    "attachment_tokens",
                ),
                0,
            )
            for segment in segments:
                text = segment["formatted"]
                turns = parse_turns(text)
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]])
                    for span in segment["loss_spans"]
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                sizes = (
                    len(turns),
                    len(loss_text),
                    len(text),
                    len(segment["attachments"]),
                    segment["attachment_tokens"],
                )
                totals = {
                    name: total + size
                    for (name, total), size in zip(totals.items(), sizes)
                }
            yield totals | {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }

    sorted_df = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "overflow"
    )
    return _map_partition_records(sorted_df, digest_partition, DIGESTS_SCHEMA)


def _attachment_offset_rows(df: DataFrame) -> DataFrame:
    """Build header rows holding ``n_numbered``, the number of attachments in the conversation's earlier segments.

    Only segments that have attachments and a nonzero offset get a row.
    """
    # Counting needs only the part types, and only the turns that have an attachment.
    types_df = df.select("conv_id", "segment", F.col("parts.type").alias("types"))
    attachment_turns_df = types_df.filter(
        F.arrays_overlap("types", F.lit(list(_ATTACHMENT_TYPES)))
    )
    attachment_types = F.filter(
        "types", lambda part_type: part_type.isin(*_ATTACHMENT_TYPES)
    )
    counts_df = (
        attachment_turns_df.select("conv_id", "segment", F.explode(attachment_types))
        .groupBy("conv_id", "segment")
        .count()
    )
    prior_count = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("segment")
    ) - F.col("count")
    return counts_df.select(
        "conv_id", "segment", prior_count.alias("n_numbered")
    ).filter(F.col("n_numbered") > 0)


def _map_partition_records(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's records through ``transform`` in order, without loading a whole group into memory."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(
            record
            for batch in batches
            for record in _to_python_list(batch.to_struct_array())
        )
        for _, chunk in groupby(
            enumerate(results), lambda item: item[0] // _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(
                [record for _, record in chunk], arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def _to_python_list(column: pa.Array) -> list:
    """Convert like ``to_pylist``, but column by column to avoid creating an Arrow scalar for every nested value."""
    if pa.types.is_struct(column.type) and (names := column.type.names):
        values = [
            dict(zip(names, fields))
            for fields in zip(*map(_to_python_list, column.flatten()))
        ]
    elif pa.types.is_list(column.type):
        items = _to_python_list(column.values)
        values = [
            items[start:end] for start, end in pairwise(_to_python_list(column.offsets))
        ]
    elif pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
        values = column.fill_null(0).to_numpy().tolist()
    elif pa.types.is_string(column.type) or pa.types.is_boolean(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    else:
        return column.to_pylist()
    if not column.null_count:
        return values
    return [
        value if is_valid else None
        for value, is_valid in zip(values, _to_python_list(column.is_valid()))
    ]


def _size(part: dict, field: str) -> float:
    """Return an attachment's size field, or 0 if it is missing or out of range."""
    value = part.get(field)
    return value if value and 0 < value < 2**31 else 0
