"""Test cross-tokenizer alignment against whole-text encoding by both libraries and intersection of token end offsets."""

import hashlib
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from prodrome.llm import queries, token_alignment
from prodrome.llm.token_alignment import TokenizerPair, TokenBatch
from prodrome.llm.token_spelling import ByteLevel, SentencePieceTokenizer
from tests.llm.corpora import make_corpus
from tests.support import assert_same_rows, to_rows, read_table_rows

# Synthetic fragments whose tokenization may depend on context beyond the word, or may not round-trip.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'sZ7\x00\x1f\x7f\x85\xa0\u2003\u3000\u00e9\u0301\u4e2d\U0001f642\ufffd",
    *("  ", "word", "'ll", "<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"),
]


@pytest.fixture(scope="module")
def files():
    return [
        queries.resolve_tokenizer_path(name)
        for name in (queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)
    ]


def reference_digests(rows, tokenizer_paths):
    a = Tokenizer.from_file(tokenizer_paths[0])
    b = SentencePieceProcessor(model_file=tokenizer_paths[1])
    a.encode_special_tokens = True

    def align_text(text):
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = b.encode(text)
        pieces = [b.id_to_piece(token) for token in b_ids]
        b_bytes = [
            (
                bytes.fromhex(p[3:5])
                if p.startswith("<0x")
                else p.replace("\u2581", " ").encode()
            )
            for p in pieces
        ]
        if b"".join(b_bytes) != f" {text}".encode():
            return []
        a_ends = {
            end: index
            for index, end in enumerate(
                accumulate((len(a.id_to_token(i)) for i in a_ids), initial=0)
            )
        }
        b_ends = {
            end: index
            for index, end in enumerate(accumulate(map(len, b_bytes), initial=0))
        }
        boundaries = sorted(a_ends.keys() & b_ends.keys())
        return [
            (a_ids[a_ends[start] : a_ends[stop]], b_ids[b_ends[start] : b_ends[stop]])
            for start, stop in zip(boundaries, boundaries[1:])
        ]

    aligned = [(doc_id, align_text(text or "")) for doc_id, text in rows]
    link_counts = Counter(
        (left[-1], right[-1]) for _, groups in aligned for left, right in groups
    )
    max_counts = Counter()
    for (_, right), count in link_counts.items():
        max_counts[right] = max(max_counts[right], count)
    for doc_id, groups in aligned:
        links = [(left[-1], right[-1]) for left, right in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield {
            "doc_id": doc_id,
            "n_a": sum(len(left) for left, _ in groups),
            "n_b": sum(len(right) for _, right in groups),
            "n_groups": len(groups),
            "n_links": len(links),
            "n_best": sum(link_counts[link] == max_counts[link[1]] for link in links),
            "count_sum": sum(link_counts[link] for link in links),
            "groups_sha256": (
                hashlib.sha256(serialized.encode()).hexdigest() if groups else ""
            ),
        }


@given(
    st.lists(st.lists(st.sampled_from(["a", "b", "ab", ""]), max_size=40), max_size=5)
)
@settings(deadline=None, database=None)
def test_finds_exactly_the_shared_token_boundaries(texts):
    # Each entry represents one byte and lists the tokenizers that end a token there.
    texts = [[*text[:-1], "ab"] if text else [] for text in texts]
    markers = [marker for text in texts for marker in text]

    def make_token_batch(side):
        ends = np.array(
            [end for end, marker in enumerate(markers, 1) if side in marker], np.int64
        )
        return TokenBatch(
            ends,
            ends,
            np.cumsum([0, *(sum(side in marker for marker in text) for text in texts)]),
        )

    a = make_token_batch("a")
    b = make_token_batch("b")
    a_last, b_last = token_alignment.find_shared_boundaries(a, b)
    assert (
        list(a.ends[a_last])
        == list(b.ends[b_last])
        == [end for end, marker in enumerate(markers, 1) if marker == "ab"]
    )


def test_sample_and_edge_case_rows_match_reference(spark, files, tiny_dir):
    rng = random.Random(0)
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    rows += [
        (1000 + i, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(1, 12))))
        for i in range(3000)
    ]
    rows += [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "twice"),
        (4, "twice"),
        (5, "not \u2581 spelled"),
    ]
    rows += [(6, "a" * 300_000), (7, "many words, " * 50_000)]
    expected = list(reference_digests(rows, files))
    assert sum(row["n_groups"] == 0 for row in expected) >= 3
    assert_same_rows(queries.alignment_digests(make_corpus(spark, rows)), expected)


def test_groups_and_link_counts_use_ids_of_custom_byte_level_tokenizer(
    spark, files, tmp_path
):
    no_regex_tokenizer = Tokenizer.from_file(files[0])
    no_regex_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    no_regex_tokenizer.save(str(tmp_path / "unsplit.json"))
    pair = TokenizerPair(
        ByteLevel(str(tmp_path / "unsplit.json")), SentencePieceTokenizer(files[1])
    )
    text = "Tokenizers disagree\n\non 12345 na\u00efvely"
    aligned_df = token_alignment.align_tokens(
        make_corpus(spark, [(1, text), (2, None)], partitions=1), pair
    ).cache()
    groups = dict(aligned_df.select("doc_id", token_alignment.parse_groups()).collect())
    assert (
        groups[2] == []
        and [token for group in groups[1] for token in group.a]
        == no_regex_tokenizer.encode(f" {text}").ids
    )
    for group in groups[1]:
        decoded_bytes = [
            b"".join(tokenizer.token_bytes.take(ids).to_pylist())
            for tokenizer, ids in zip((pair.a, pair.b), group)
        ]
        assert decoded_bytes[0] == decoded_bytes[1]
    link_counts = {
        (row["a_id"], row["b_id"]): row["count"]
        for row in to_rows(token_alignment.count_links(aligned_df, pair))
    }
    assert link_counts == Counter((group.a[-1], group.b[-1]) for group in groups[1])
    aligned_df.unpersist()


def test_empty_corpus_returns_no_rows(spark):
    assert (
        queries.alignment_digests(make_corpus(spark, [], partitions=1)).collect() == []
    )
