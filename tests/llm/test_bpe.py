"""Tests for the NumPy BPE implementation, using the ``tokenizers`` library as the reference."""

import hashlib
import json
import random
import string
import struct
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from prodrome.llm import bpe, pieces, queries
from tests.llm.corpora import make_corpus, make_random_words, text_of
from tests.support import assert_same_rows, read_table_rows

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|endoftext",
    "'s",
    "'LL",
    "'",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "à",
    "aaa",
    "the",
    "12",
    "...",
    ".",
    ",",
    "一",
    "\U0001f600",
    "\x00",
    "́",
    "\U000323b0",
]
TEXTS = st.lists(
    st.one_of(st.text(max_size=8), st.sampled_from(EDGE_CASE_FRAGMENTS)), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )


def encode_texts(cache, texts):
    return [
        ids
        for chunk in cache.encode(pa.array(texts, pa.string()))
        for ids in chunk.to_pylist()
    ]


@given(st.lists(TEXTS, max_size=8))
@settings(max_examples=300, deadline=None, database=None)
def test_encode_matches_reference_and_round_trips(library, vocabulary, texts):
    ids = encode_texts(pieces.PieceCache(vocabulary.encode), texts)
    assert ids == [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert vocabulary.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == texts


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(50_000, 50_300))))
@settings(deadline=None, database=None)
def test_decode_matches_reference(library, vocabulary, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_full_cache_does_not_affect_encoding(library, vocabulary, monkeypatch):
    monkeypatch.setattr(pieces, "_MAX_CACHED_PIECES", 20)
    monkeypatch.setattr(pieces, "_SLICE_BYTES", 300)
    texts = [text_of(make_random_words(seed, 40, 100)) for seed in range(20)]
    assert encode_texts(pieces.PieceCache(vocabulary.encode), texts) == [
        library.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters, string.digits, "acgt", "etaoin", "-=_*.", "éñ一の"],
)
def test_long_word_encoding_matches_reference(library, vocabulary, alphabet):
    word = "".join(random.Random(0).choices(alphabet, k=20_000))
    assert encode_texts(pieces.PieceCache(vocabulary.encode), [word]) == [
        library.encode(word).ids
    ]


def test_encoding_matches_reference_for_every_vocabulary_token(library, vocabulary):
    texts = [
        token.decode("utf-8", "ignore") for token in vocabulary.token_bytes.to_pylist()
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_long_random_word_needs_few_merge_rounds(library, vocabulary):
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=320_000))
    with mock.patch.object(
        bpe, "_without_overlaps", wraps=bpe._without_overlaps
    ) as merge_round_spy:
        assert vocabulary.encode(pa.array([word])).to_pylist() == [
            library.encode(word).ids
        ]
    assert merge_round_spy.call_count < 100


def test_column_round_trip_handles_edge_cases(spark, library, vocabulary):
    texts = [
        None,
        "",
        "a" * 200_000,
        text_of(make_random_words(1, 50_000)),
        " " * 5001,
        "x <|endoftext|> y",
        "same",
        "same",
    ]
    encoded_df = make_corpus(spark, [(None, text) for text in texts]).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    actual = encoded_df.select(
        "text", "ids", bpe.decode("ids", vocabulary).alias("decoded")
    )
    expected = [
        {"text": text, "ids": library.encode(text or "").ids, "decoded": text or ""}
        for text in texts
    ]
    assert_same_rows(actual, expected)
    assert queries.tokenize_documents(make_corpus(spark, [])).collect() == []


def test_rejects_unsupported_tokenizers(library, tmp_path):
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Vocabulary.from_file(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))
    spec = json.loads(library.to_str())
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="order"):
        bpe.Vocabulary.from_file(str(tmp_path / "reversed.json"))


def test_query_digests_match_reference(spark, sample_dir, library):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = {
            "ids_sha256": struct.pack(f"<{len(ids)}I", *ids),
            "decoded_sha256": row["text"].encode(),
        }
        digests = {
            name: hashlib.sha256(payload).hexdigest()
            for name, payload in payloads.items()
        }
        expected.append({"doc_id": row["doc_id"], "n_tokens": len(ids), **digests})
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)
