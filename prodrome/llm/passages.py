"""Passage-level deduplication: remove exact and near-duplicate passages of earlier documents.

Passages are detected by ``passage_search``. The document with the smallest id keeps the passage, and null ids sort
last. Duplicates within a document, or between rows with the same id, are retained. Null, empty and short texts are
unchanged, long texts are never truncated, and empty input gives empty output. Words are compared as in
``TokenizedTexts``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.basics import make_arrow_udf
from prodrome.llm.arrays import (
    flatten_lists,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    iter_text_slices,
)
from prodrome.llm.corpus import NULL_ID_SENTINEL, doc_id_from_key, document_key
from prodrome.llm.passage_search import MatchConfig, find_passages
from prodrome.llm.words import TokenizedTexts
from prodrome.operators.relational import fits_broadcast, unnest

_SPAN_FIELDS = ("first_word", "n_words", "start_byte", "end_byte", "source_doc_id")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
_TEXT_BYTES_PER_SLICE = 2 << 20


def find_duplicate_spans(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per span duplicated from a document with a smaller id. A document's spans do not overlap.

    The columns are ``doc_id``, ``key``, ``first_word`` (0-based), ``n_words``, ``start_byte``, ``end_byte`` and
    ``source_doc_id``. The byte range includes the whitespace after the last word.
    """
    with_spans = _with_duplicate_spans(
        docs.select("doc_id", "text"), "removed", matching
    )
    key = document_key(with_spans)
    return unnest(
        with_spans, "removed", doc_id_from_key(key).alias("doc_id"), key.alias("key")
    ).distinct()


def duplicate_span_report(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_removed_words``, the ``removed`` spans and the remaining ``text`` for each input row."""
    n_words = F.aggregate(
        "removed.n_words", F.lit(0).cast("bigint"), lambda total, n: total + n
    )
    return _with_duplicate_spans(
        docs.select("doc_id", "text"), "removed", matching
    ).select(
        "doc_id",
        n_words.alias("n_removed_words"),
        "removed",
        _remove_spans(F.col("removed")).alias("text"),
    )


def remove_duplicate_spans(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text``, dropping documents that lose all their words as a result."""
    temp_col = "_" * (max(map(len, docs.columns)) + 1)
    deduplicated = _with_duplicate_spans(docs, temp_col, matching).withColumn(
        "text", _remove_spans(F.col(temp_col))
    )
    return deduplicated.filter(
        (F.size(temp_col) == 0) | F.col("text").rlike(r"\S")
    ).drop(temp_col)


def _with_duplicate_spans(
    docs: DataFrame, output_col: str, matching: MatchConfig
) -> DataFrame:
    """Add ``output_col`` with each row's duplicate spans in order. Only texts with duplicates are sent to the UDF."""
    passages = find_passages(docs, matching)
    passages_by_key = passages.groupBy("key").agg(
        F.collect_set(F.struct("start", "stop", "source")).alias("passages")
    )
    passages_by_key = (
        F.broadcast(passages_by_key) if fits_broadcast(passages) else passages_by_key
    )
    text = F.when(passages_by_key["passages"].isNotNull(), docs["text"]).otherwise("")
    spans = make_arrow_udf(_passages_to_spans, _SPANS_TYPE)(
        text, passages_by_key["passages"]
    )
    return docs.join(
        passages_by_key, document_key(docs) == passages_by_key["key"], "left"
    ).select(docs["*"], spans.alias(output_col))


def _passages_to_spans(texts: pa.Array, passages: pa.Array) -> pa.Array:
    slices = iter_text_slices(texts, _TEXT_BYTES_PER_SLICE)
    return pa.concat_arrays(
        [_resolve_overlaps(texts[rows], passages[rows]) for rows in slices]
    )


def _resolve_overlaps(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Convert each text's overlapping passages to disjoint spans, assigning each word to its smallest source id."""
    words, (items, offsets) = TokenizedTexts(texts), flatten_lists(passages)
    start, stop, sources = (
        items.field(name).to_numpy() for name in ("start", "stop", "source")
    )
    word_sources = np.full(len(words.starts), NULL_ID_SENTINEL)
    covered_words = concat_ranges(
        words.offsets[offsets_to_row_indices(offsets)] + start, stop - start
    )
    np.minimum.at(word_sources, covered_words, np.repeat(sources, stop - start))

    bounds = run_offsets(word_sources, words.owners)
    is_duplicate = word_sources[bounds[:-1]] != NULL_ID_SENTINEL
    first = bounds[:-1][is_duplicate]
    stop = bounds[1:][is_duplicate]
    row_indices = words.owners[first]
    base = words.text_offsets[row_indices]
    end = words.text_offsets[row_indices + 1] - 1
    end = np.minimum(np.append(words.starts, len(words.data))[stop], end)
    columns = [
        first - words.offsets[row_indices],
        stop - first,
        words.starts[first] - base,
        end - base,
        word_sources[first],
    ]
    spans = pa.StructArray.from_arrays(columns, _SPAN_FIELDS)
    return to_list_array(spans, np.searchsorted(row_indices, np.arange(len(texts) + 1)))


def _remove_spans(spans: Column) -> Column:
    text = F.col("text")
    starts = F.array_prepend(spans["end_byte"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start_byte"], F.octet_length(text).cast("bigint"))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text.cast("binary"), start + 1, end - start),
    )
    return F.when(
        F.size(spans) > 0, F.array_join(segments.cast("array<string>"), "")
    ).otherwise(text)
