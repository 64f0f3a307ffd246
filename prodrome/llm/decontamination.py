"""Detect documents that contain passages from benchmark items, using only DataFrame operations.

A window is a word n-gram from an item, or the whole item if it is shorter than n words. Windows are searched as phrases
in a ``positional_index`` of the corpus. A word in a document is a hit if it falls within an occurrence of a window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.llm import positional_index
from prodrome.llm.corpus import doc_id_from_key, anti_join_docs
from prodrome.operators.relational import broadcast_if_small, lookup_join
from prodrome.runtime import materialize, scratch_tables


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if at least ``min_percent`` of its words are hits.

    ``slop`` is the maximum distance of each word in a window from its expected position.
    """

    window_words: int = 13
    min_percent: int = 5
    slop: int = 0


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``item_ids`` is a sorted string array of the items with a
    window in the document. Null and empty texts have no words in either input, and a document without hits is never
    contaminated. Rows that share an ``item_id`` are split into windows separately but count as one item. An item with
    a null id produces hits but is omitted from ``item_ids``.
    """
    if rule.window_words < 1 or rule.slop < 0:
        raise ValueError("window_words must be positive, and slop not negative")
    with scratch_tables(docs.sparkSession) as materializer:
        ngrams = materializer(_benchmark_ngrams(benchmark, rule.window_words))
        phrases = ngrams.select("phrase_id", "words").dropDuplicates(["phrase_id"])
        index = materializer(
            positional_index.build_index(
                docs, ngrams.select(F.explode("words").alias("term"))
            )
        )
        matches = materializer(
            positional_index.find_phrases(index, phrases, materializer, rule.slop)
        )
        doc_hits = materializer(
            _aggregate_hits(matches, ngrams.select("phrase_id", "item_id"))
        )

        key = F.struct("id", "version")
        n_hit = F.least(F.coalesce("n_hit", F.lit(0)), F.col("n_words"))
        doc_stats = positional_index.indexed_documents(index).join(
            broadcast_if_small(doc_hits), ["id", "version"], "left"
        )
        report = doc_stats.select(
            key.alias("key"),
            doc_id_from_key(key).alias("doc_id"),
            F.col("n_words").cast("bigint"),
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            (
                (n_hit > 0)
                & (100 * n_hit >= rule.min_percent * F.col("n_words").cast("bigint"))
            ).alias("contaminated"),
        )
        return materialize(report)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove contaminated documents from ``docs``, preserving all columns."""
    return anti_join_docs(
        docs, contamination_report(docs, benchmark, rule).filter("contaminated")
    )


def _benchmark_ngrams(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each item's distinct windows as ``item_id``, ``words`` and a ``phrase_id`` shared by identical windows."""
    items = benchmark.select(
        F.col("item_id").cast("string"),
        positional_index.split_words("text").alias("all"),
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("all") - window_size + 1, F.lit(1))
    )
    ngram = F.explode(
        F.transform(start_positions, lambda start: F.slice("all", start, window_size))
    )
    ngrams = (
        items.filter(F.size("all") > 0)
        .select("item_id", ngram.alias("words"))
        .distinct()
    )
    return ngrams.withColumn(
        "phrase_id",
        F.substring(F.unhex(F.sha2(F.array_join("words", " "), 256)), 1, 16),
    )


def _aggregate_hits(matches: DataFrame, phrase_items: DataFrame) -> DataFrame:
    """Compute ``n_hit`` and ``item_ids`` per matched document. Hits are shuffled as bitmasks, combined map-side."""
    key_columns = ("id", "version")
    position = F.explode(
        F.sequence(F.greatest("start", F.lit(0)), F.col("start") + F.col("size") - 1)
    )
    grouped_positions = matches.select(
        *key_columns, position.alias("position")
    ).groupBy(*key_columns, F.expr("position div 64"))
    bitmasks = grouped_positions.agg(
        F.expr("bit_or(shiftleft(1L, position % 64))").alias("mask")
    )
    hit_counts = bitmasks.select(*key_columns, F.bit_count("mask").alias("n_hit"))
    matched_items = lookup_join(
        matches, phrase_items, "phrase_id", "id", "inner"
    ).select(*key_columns, "item_id")
    by_document = hit_counts.unionByName(
        matched_items, allowMissingColumns=True
    ).groupBy(*key_columns)
    return by_document.agg(
        F.sum("n_hit").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
