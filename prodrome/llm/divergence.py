"""Audit how term distributions diverge between the sources of a corpus, within each language.

A *group* is a (language, source) pair. It assigns every term in its language's vocabulary a smoothed relative frequency
p, in integer parts per billion. The divergence of p from another frequency q is floor((p - q)^2 / q), one summand of
the chi-squared distance.

This value depends on a term only through two counts. Terms with equal counts are therefore aggregated into histogram
*cells*, the divergence is computed once per cell, and only the top-ranked cells are expanded back into terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    rebatch_by_bytes,
    offsets_to_row_indices,
    run_offsets,
)
from prodrome.llm.corpus import stored_steps, text_or_empty
from prodrome.operators.relational import (
    broadcast_if_small,
    union_by_name,
    rank_within_groups,
)
from prodrome.runtime import Materializer, materialize

MIN_DOCUMENTS = 3
TOP_TERMS = 200

_GROUP_COLUMNS = ["lang", "source"]
_TEXT_BYTES_PER_SLICE = 8 << 20


def audit_sources(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Return divergence rankings as ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, computed exactly.

    Part "pair" ranks every other source of the language by the group's divergence from it, summed over the vocabulary.
    Part "term" ranks the ``top_terms`` most overrepresented in the group relative to its language. A language's
    vocabulary is the terms found in at least ``min_documents`` of its rows. Ties are broken by ``item`` in UTF-8 order.

    A null text, language or source is treated as empty. Texts are not truncated, duplicate rows are each counted, and a
    group without terms still gets its "pair" rows. Other columns are ignored, and empty input returns no rows.
    """
    with stored_steps(docs.sparkSession) as materializer:
        texts = docs.select(
            *(text_or_empty(name).alias(name) for name in (*_GROUP_COLUMNS, "text"))
        )
        terms = materializer(_filter_terms(count_terms(texts), min_documents))
        term_counts = terms.select("lang", "term", "lang_count", F.inline("uses"))
        cells = materializer(
            term_counts.groupBy(*_GROUP_COLUMNS, "count", "lang_count").agg(
                F.count("*").alias("n_terms")
            )
        )
        groups = materializer(
            _group_totals(texts.select(_GROUP_COLUMNS).distinct(), terms, cells)
        )
        parts = {
            "pair": _rank_source_pairs(terms, cells, groups),
            "term": _rank_terms(term_counts, cells, groups, top_terms, materializer),
        }
        report = union_by_name(
            part.withColumn("part", F.lit(name)) for name, part in parts.items()
        )
        return materialize(
            report.select(
                *_GROUP_COLUMNS,
                "part",
                "item",
                "value",
                F.col("place").cast("int").alias("rank"),
            )
        )


def count_terms(texts: DataFrame) -> DataFrame:
    """Compute term frequency (``count``) and document frequency (``n_documents``) per ``lang``, ``source`` and ``term``.

    The input must not contain nulls. A term is a run of lowercased ASCII letters and non-ASCII characters. Each batch is
    pre-aggregated before Spark sums the counts, so neither a dominant source nor a frequent term causes skew.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_count_batch_terms, rebatch_by_bytes(batches, _TEXT_BYTES_PER_SLICE))

    partial_counts = texts.mapInArrow(
        count_batches,
        "lang string, source string, term string, count bigint, n_documents bigint",
    )
    return partial_counts.groupBy(*_GROUP_COLUMNS, "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "n_documents"))
    )


def share(count: Column, total: Column) -> Column:
    """Compute 1 + floor(10^9 (count + 1) / total). Uses decimals, as the product overflows 64 bits on a large corpus."""
    return 1 + F.call_function(
        "div", (count + 1).cast("decimal(20, 0)") * 10**9, F.greatest(total, F.lit(1))
    )


def _chi_square_term(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _count_batch_terms(rows: pa.RecordBatch) -> pa.RecordBatch:
    data, text_offsets = to_byte_buffers(
        pc.binary_join_element_wise(pc.ascii_lower(rows["text"]), "", " ")
    )
    boundaries = np.flatnonzero(
        np.diff(
            (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z"))), prepend=False
        )
    )
    terms = pc.dictionary_encode(
        to_binary_array(data, np.append(boundaries, len(data))).take(
            np.arange(0, len(boundaries), 2)
        )
    )
    row_indices = offsets_to_row_indices(np.searchsorted(boundaries[::2], text_offsets))

    lang_ids, source_ids = (
        pc.dictionary_encode(rows[name]).indices.to_numpy().astype(np.int64)
        for name in _GROUP_COLUMNS
    )
    group_ids = lang_ids * len(rows) + source_ids
    group_order = np.argsort(group_ids)
    # Sort by term, group and row, so a term's occurrences are contiguous within each group and within each row.
    occurrences = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32
        | np.argsort(group_order)[row_indices]
    )
    term_ids = occurrences >> 32
    row_ids = group_order[occurrences & 0xFFFFFFFF]
    runs = run_offsets(term_ids, group_ids[row_ids])
    group_values = {
        name: rows[name].take(row_ids[runs[:-1]]) for name in _GROUP_COLUMNS
    }
    counts = {
        "count": np.diff(runs),
        "n_documents": np.diff(np.searchsorted(run_offsets(occurrences), runs)),
    }
    return pa.record_batch(
        group_values
        | {"term": terms.dictionary.view(pa.string()).take(term_ids[runs[:-1]])}
        | counts
    )


def _filter_terms(counts: DataFrame, min_documents: int) -> DataFrame:
    """Return one row per language and vocabulary term, with its ``lang_count`` and per-source counts in ``uses``."""
    terms = counts.groupBy("lang", "term").agg(
        F.sum("n_documents").alias("n_documents"),
        F.sum("count").alias("lang_count"),
        F.sort_array(F.collect_list(F.struct("source", "count"))).alias("uses"),
    )
    return terms.filter(F.col("n_documents") >= min_documents).drop("n_documents")


def _group_totals(groups: DataFrame, terms: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each group's vocabulary size, ``n_kept``, and its smoothed term count totals, ``total`` and ``lang_total``."""
    group_totals = cells.groupBy(_GROUP_COLUMNS).agg(
        F.sum(F.col("count") * F.col("n_terms")).alias("total")
    )
    lang_totals = terms.groupBy("lang").agg(
        F.count("*").alias("n_kept"), F.sum("lang_count").alias("lang_total")
    )
    totals = (
        groups.join(group_totals, _GROUP_COLUMNS, "left")
        .join(lang_totals, "lang", "left")
        .fillna(0)
    )
    return totals.withColumns(
        {name: F.col(name) + F.col("n_kept") for name in ("total", "lang_total")}
    )


def _rank_terms(
    term_counts: DataFrame,
    cells: DataFrame,
    groups: DataFrame,
    top_n: int,
    materializer: Materializer,
) -> DataFrame:
    frequencies = {
        "p": share(F.col("count"), F.col("total")),
        "q": share(F.col("lang_count"), F.col("lang_total")),
    }
    overrepresented = (
        cells.join(broadcast_if_small(groups), _GROUP_COLUMNS)
        .withColumns(frequencies)
        .filter("p > q")
    )
    scored_cells = overrepresented.withColumn("value", _chi_square_term("p", "q"))

    # Merge cells with the same score. Their terms' ranks are offset by the number of terms with a higher score.
    score_counts = scored_cells.groupBy(*_GROUP_COLUMNS, "value").agg(
        F.sum("n_terms").alias("n_terms")
    )
    rank_offset = F.sum("n_terms").over(
        Window.partitionBy(_GROUP_COLUMNS).orderBy(F.desc("value"))
    ) - F.col("n_terms")
    top_scores = rank_within_groups(
        score_counts, _GROUP_COLUMNS, [F.desc("value")], top_n
    ).select(*_GROUP_COLUMNS, "value", rank_offset.alias("n_above"))
    top_cells = scored_cells.join(
        top_scores.filter(F.col("n_above") < top_n), [*_GROUP_COLUMNS, "value"]
    )

    cell_key = [*_GROUP_COLUMNS, "count", "lang_count"]
    candidate_terms = term_counts.join(
        broadcast_if_small(
            materializer(top_cells.select(*cell_key, "value", "n_above"))
        ),
        cell_key,
    )
    ranked_terms = rank_within_groups(
        candidate_terms.withColumnRenamed("term", "item"),
        [*_GROUP_COLUMNS, "value"],
        ["item"],
        top_n,
    )
    return ranked_terms.withColumn("place", F.col("n_above") + F.col("place")).filter(
        F.col("place") <= top_n
    )


def _rank_source_pairs(
    terms: DataFrame, cells: DataFrame, groups: DataFrame
) -> DataFrame:
    totals = broadcast_if_small(groups.select(*_GROUP_COLUMNS, "total"))
    other_totals = totals.toDF("lang", "other", "other_total")
    frequencies = {
        "p": share(F.col("count"), F.col("total")),
        "q": share(F.col("other_count"), F.col("other_total")),
    }
    pair_cells = (
        _pair_count_histogram(terms, cells, groups, other_totals)
        .join(totals, _GROUP_COLUMNS)
        .join(other_totals, ["lang", "other"])
    )

    def directed_divergence(source: str, item: str, p: str, q: str) -> Column:
        value = F.col("n_terms") * _chi_square_term(p, q)
        return F.struct(
            F.col(source).alias("source"),
            F.col(item).alias("item"),
            value.alias("value"),
        )

    both_directions = F.array(
        directed_divergence("source", "other", "p", "q"),
        directed_divergence("other", "source", "q", "p"),
    )
    # A group's frequencies sum to about 10^9, so the totals are at most about 10^18 and fit in 64 bits.
    by_pair = (
        pair_cells.withColumns(frequencies)
        .select("lang", F.inline(both_directions))
        .groupBy(*_GROUP_COLUMNS, "item")
    )
    return rank_within_groups(
        by_pair.agg(F.sum("value").alias("value")),
        _GROUP_COLUMNS,
        [F.desc("value"), "item"],
    )


def _pair_count_histogram(
    terms: DataFrame, cells: DataFrame, groups: DataFrame, other_totals: DataFrame
) -> DataFrame:
    """Count the vocabulary terms with each (``count``, ``other_count``) for every pair of sources in a language.

    Inclusion-exclusion avoids generating rows for terms that a source lacks. All terms start in the (0, 0) cell. Each
    source moves its terms to their counts as if the other source had none of them, and a correction is then applied for
    the terms they share. As a result, ``n_terms`` can be negative.
    """

    def explode_deltas(
        rows: DataFrame, *signed_cells: tuple[int, Column, Column]
    ) -> DataFrame:
        delta_structs = [
            F.struct(
                count.alias("count"),
                other.alias("other_count"),
                (sign * F.col("n_terms")).alias("n_terms"),
            )
            for sign, count, other in signed_cells
        ]
        return rows.select(*_GROUP_COLUMNS, "other", F.inline(F.array(*delta_structs)))

    zero = F.lit(0).cast("bigint")
    source_count = F.col("count")
    other_count = F.col("other_count")
    all_terms = (
        groups.withColumnRenamed("n_kept", "n_terms")
        .join(other_totals, "lang")
        .filter("source < other")
    )
    source_histogram = cells.groupBy(*_GROUP_COLUMNS, "count").agg(
        F.sum("n_terms").alias("n_terms")
    )
    term_sources = terms.select("lang", "uses", F.posexplode("uses").alias("at", "use"))
    later_sources = F.inline(F.slice("uses", F.col("at") + 2, F.size("uses"))).alias(
        "other", "other_count"
    )
    cell_key = [*_GROUP_COLUMNS, "other", "count", "other_count"]
    shared_terms = (
        term_sources.select("lang", "use.*", later_sources)
        .groupBy(cell_key)
        .agg(F.count("*").alias("n_terms"))
    )
    deltas = [
        explode_deltas(all_terms, (1, zero, zero)),
        explode_deltas(
            source_histogram.join(other_totals, "lang").filter("source != other"),
            (1, source_count, zero),
            (-1, zero, zero),
        ),
        explode_deltas(
            shared_terms,
            (1, source_count, other_count),
            (-1, source_count, zero),
            (-1, zero, other_count),
            (1, zero, zero),
        ),
    ]
    return (
        union_by_name(deltas).groupBy(cell_key).agg(F.sum("n_terms").alias("n_terms"))
    )
