"""Corpus pipeline: remove toxic content, near-duplicates, duplicate spans and benchmark contamination, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
data directory containing the ``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns,
including extra ones. Null and empty texts pass every filter and produce no tokens, null ids sort last, duplicate rows
that contain words are deduplicated, and empty input gives empty output. Every stage loads each text in full, so the
longest one must fit in a task's memory.

The first and last stages process text lazily, when the caller writes the result, so they configure the session to use
small Arrow batches. ``run`` restores the setting on exit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.llm import decontamination, jaccard, passages, toxicity
from prodrome.llm.corpus import small_batches, use_small_batches
from prodrome.llm.queries import read_table, tokenize_documents
from prodrome.runtime import materialize, scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on all labels for these documents and drop the documents it flags."""
    use_small_batches(spark)
    return toxicity.drop_toxic(
        docs, toxicity.fit_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 over 5-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that appear in an earlier document, and update ``n_chars``."""
    deduped = passages.remove_duplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% covered by word 13-grams from benchmark items."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with byte-level BPE and compute a digest of the decoded text for round-trip checks."""
    use_small_batches(spark)
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark), scratch_tables(spark) as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
