"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage. The toxic words are made up."""

import hashlib
import struct

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from prodrome.llm import queries
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_corpus,
    edited,
    make_random_words,
    text_of,
)


def write_data_dir(data_dir, rows, labels, benchmark_text):
    doc_ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    extra_columns = dict.fromkeys(
        ("lang", "source", *CONFLICTING_COLUMNS), pa.nulls(len(rows), pa.string())
    )
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": texts,
            "n_chars": pa.nulls(len(rows), pa.int64()),
        }
        | extra_columns,
        "labels": {
            "doc_id": pa.array(labels, pa.int64()),
            "toxic": pa.array(labels.values(), pa.int32()),
        },
        "benchmark": {"item_id": [1], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {
        doc_id: text_of(make_random_words(doc_id, 150, 400)) for doc_id in range(120)
    }
    toxic_docs = {
        doc_id: text_of(make_random_words(doc_id, 150, 400), ["grobble", "zwibbet"] * 2)
        for doc_id in range(200, 240)
    }
    benchmark_words = make_random_words(900, 30)
    unique_words = make_random_words(901, 200)
    injected_rows = [
        (300, clean_docs[1]),
        (301, text_of(edited(clean_docs[2].split(), 0, 2))),
        (302, text_of(unique_words, clean_docs[3].split()[20:80])),
        (303, text_of(make_random_words(902, 100), benchmark_words)),
        (4, clean_docs[4]),
    ]
    edge_cases = {400: None, 401: "", None: "no id"}
    labels = {
        doc_id: int(doc_id in toxic_docs)
        for doc_id in [*clean_docs, *toxic_docs]
        if doc_id % 2
    }
    data_dir = write_data_dir(
        tmp_path,
        [*clean_docs.items(), *toxic_docs.items(), *injected_rows, *edge_cases.items()],
        labels,
        text_of(benchmark_words),
    )

    result = corpus_pipeline.run(spark, data_dir).collect()
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    decoded_texts = {
        row.doc_id: tokenizer.decode(struct.unpack(f"<{row.n_tokens}I", row.ids))
        for row in result
    }
    assert len(result) == len(decoded_texts)
    assert decoded_texts == clean_docs | edge_cases | {
        302: text_of(unique_words, [""]),
        400: "",
    }


def test_detects_duplicates_and_contamination_at_end_of_long_texts(spark, tmp_path):
    first, second, third = (make_random_words(seed, 40_000) for seed in range(3))
    benchmark_words = make_random_words(3, 2200)
    texts = [
        text_of(first),
        text_of(first, ["end"]),
        text_of(second, first[-60:]),
        text_of(third, benchmark_words),
    ]
    rows = list(enumerate(texts, 1))
    result_df = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, rows, {}, text_of(benchmark_words))
    )
    expected_texts = {1: text_of(first), 3: text_of(second, [""])}
    expected_digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected_texts.items()
    }
    assert (
        dict(result_df.select("doc_id", "decoded_sha256").collect()) == expected_digests
    )


def test_span_removal_updates_n_chars(spark):
    shared = text_of(make_random_words(1, 60))
    docs_df = make_corpus(
        spark, [(1, shared), (2, f"é {shared}"), (3, None)]
    ).withColumn("n_chars", F.lit(-1).cast("bigint"))
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "unused")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert dict(deduplicated_df.select("doc_id", "n_chars").collect()) == {
        1: len(shared),
        2: 2,
        3: -1,
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(tmp_path, [], {}, "an item")
        ).collect()
        == []
    )
