"""Queries that run the corpus operators on the full tables of a data directory, using production settings."""

from __future__ import annotations

import os
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.llm import (
    bpe,
    chat,
    cross_entropy,
    decontamination,
    divergence,
    jaccard,
    language,
    passages,
    token_alignment,
    token_files,
    toxicity,
    url_filter,
    vector_search,
)
from prodrome.llm.corpus import small_batches, stored_steps
from prodrome.llm.segments import Similarity
from prodrome.llm.token_spelling import ByteLevel, SentencePieceTokenizer
from prodrome.operators.relational import broadcast_if_small
from prodrome.runtime import materialize, new_scratch_path, create_local_dataframe
from prodrome.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
EOS_ID = 2
QUERY_ID_STRIDE = 20
N_NEIGHBOURS = 20
# Crawl policy as (action, host including its subdomains, path prefix).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the local path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def held_out() -> Column:
    """Return whether a row is in the 25% holdout split, based on a hash of its id. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def load_query_sql(query: Callable) -> str | None:
    """Load a query's equivalent DuckDB SQL, if it has one. The SQL is for validation only; queries never run it."""
    sql_file = resources.files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def quality_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by cross-entropy difference, using those labelled high quality as the target corpus."""
    high_quality_ids = (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
        .distinct()
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged_docs = docs.join(
        broadcast_if_small(high_quality_ids.withColumn("good", F.lit(True))),
        "doc_id",
        "left",
    )
    return cross_entropy.cross_entropy_difference(flagged_docs, F.col("good"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% coverage."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.contamination_report(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest embeddings by inner product for every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return vector_search.find_nearest_neighbours(
        embeddings, query_vectors, N_NEIGHBOURS
    ).neighbours


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    clusters = jaccard.cluster_near_duplicates(
        docs, Similarity(shingle_words=3, min_percent=90)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and report passages of 50 or more words that duplicate an earlier document."""
    return passages.duplicate_span_report(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the 75% training split and score all documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classifier = toxicity.fit_classifier(
        docs.filter(~held_out()), labels.filter(~held_out())
    )
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), classifier.score().alias("score")
    )
    with small_batches(spark):
        return materialize(
            scored.withColumn(
                "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
            )
        )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns for training, and compute a digest of each conversation from the formatted output."""
    return chat.digest_conversations(
        chat.format_conversations(turns, chat.text_to_parts())
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each text to byte-level BPE ``ids`` (little-endian 32-bit), with digests of the ids and the decoded text."""
    vocabulary = bpe.Vocabulary.from_file(
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return docs.select(
        "doc_id", bpe.encode_and_decode("text", vocabulary).alias("coded")
    ).select(
        "doc_id",
        F.expr("length(coded.ids) div 4").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's BPE tokens, with digests for verifying the encode/decode round trip."""
    with small_batches(spark):
        return materialize(
            tokenize_documents(
                read_table(spark, data_dir, "documents"), tokenizer_dir
            ).drop("ids")
        )


def language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language prototypes on the 75% training split and predict the language of all documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_prototypes(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def addressable_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to random-access files, then read them back and summarize each document."""
    output_path = output_dir or new_scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_path, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), EOS_ID
    )
    stored = token_files.read_token_files(spark, output_path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def cross_tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links using corpus-wide counts."""
    return alignment_digests(read_table(spark, data_dir, "documents"), tokenizer_dir)


def alignment_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's alignment sizes, link scores and a digest of its groups (an empty string if it has none)."""
    byte_path, piece_path = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    tokenizers = token_alignment.TokenizerPair(
        ByteLevel(byte_path), SentencePieceTokenizer(piece_path)
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    with stored_steps(docs.sparkSession) as persist:
        aligned = persist(
            token_alignment.align_tokens(docs, tokenizers)
            .withColumn("groups_sha256", digest)
            .drop("groups")
        )
        scores = token_alignment.link_scores(
            token_alignment.count_links(aligned, tokenizers), tokenizers
        )
        scored = aligned.withColumn("scores", scores)
        return materialize(
            scored.select(
                "doc_id", "n_a", "n_b", "n_groups", "scores.*", "groups_sha256"
            )
        )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by distance and list its 200 most overrepresented terms."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"))


def apply_url_rules(pages: DataFrame, listed_urls: DataFrame) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``, falling back to ``listed_urls`` when no rule matches."""
    return url_filter.classify_urls(
        pages,
        create_local_dataframe(pages.sparkSession, URL_RULES, url_filter.RULES_SCHEMA),
        listed_urls,
    )
