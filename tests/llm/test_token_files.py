"""Test round trips and random access for directly addressable codes and token files."""

import shutil
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from prodrome.llm import addressable_codes, queries, token_files
from prodrome.runtime import create_local_dataframe
from tests.llm.corpora import make_corpus, make_random_words, text_of
from tests.support import assert_same_rows, to_rows, read_table_rows

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'",
    " ",
    "\n",
    "\xa0",
    "\x01",
    " \x01 ",
    "́",
    "̌",
]
EDGE_CASE_FRAGMENTS += [
    "É",
    "ΟΣ",
    "İ",
    "J",
    "The",
    "the",
    ".",
    ",",
    "12",
    "一",
    "\U0001f600",
    "\x00",
    "\x1c",
]
TEXTS = st.lists(
    st.one_of(st.text(max_size=6), st.sampled_from(EDGE_CASE_FRAGMENTS)), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))


@pytest.mark.parametrize(
    "size, top", [(0, 1), (1, 1), (513, 2), (5000, 16), (70_000, 32)]
)
def test_codes_round_trip_with_sequential_and_random_access(size, top):
    rng = np.random.default_rng(size)
    values = (
        rng.integers(0, 2**top, size) >> np.minimum(rng.geometric(0.05, size) - 1, top)
    ).astype(np.uint32)
    levels = addressable_codes.encode(values)
    positions = rng.permutation(size)
    assert np.array_equal(addressable_codes.decode(levels), values)
    assert np.array_equal(
        addressable_codes.decode_at(levels, positions), values[positions]
    )
    if size > 1000:
        n_bits = 64 * sum(
            len(level.chunks) + len(level.continues) + len(level.ranks)
            for level in levels
        )
        assert len(levels) > 1 and n_bits < 0.8 * size * top


def test_point_lookup_reads_few_machine_words():
    read_sizes = []

    class ReadTrackingArray:
        def __init__(self, words):
            self.words = words

        def __getitem__(self, indices):
            read_sizes.append(indices.size)
            return self.words[indices]

    values = (
        np.random.default_rng(0).zipf(1.3, 200_000).clip(0, 50_000).astype(np.uint32)
    )
    levels = [
        addressable_codes.Level(
            level.width,
            level.size,
            *map(ReadTrackingArray, (level.chunks, level.continues, level.ranks)),
        )
        for level in addressable_codes.encode(values)
    ]
    last_max_position = np.flatnonzero(values == 50_000)[-1:]
    assert addressable_codes.decode_at(levels, last_max_position) == 50_000 and sum(
        read_sizes
    ) <= 13 * len(levels)


@given(st.lists(TEXTS, max_size=6))
@settings(max_examples=300, deadline=None, database=None)
def test_per_word_encoding_matches_whole_text_encoding(library, texts):
    batches = token_files._make_text_encoder(library)(pa.array(texts, pa.string()))
    assert [ids for batch in batches for ids in batch.to_pylist()] == [
        library.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_token_files_contain_all_documents_in_order(spark, tmp_path, name):
    tokenizer_path = queries.resolve_tokenizer_path(name)
    output_dir = tmp_path / "token files"
    rows = [
        (-3, None),
        (-2, ""),
        (0, "Twice."),
        (0, "Twice."),
        (1, text_of(make_random_words(0, 40_000))),
    ]
    rows += [
        *(
            (doc_id, text_of(make_random_words(doc_id, doc_id % 40)))
            for doc_id in range(2, 900)
        ),
        (None, "no id"),
    ]
    unsorted_df = make_corpus(spark, rows[::-1], partitions=3)
    token_files.write_token_files(
        unsorted_df,
        str(output_dir),
        tokenizer_path,
        end_id=2,
        tokens_per_file=1000,
        docs_per_task=100,
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokens_per_doc = [[*tokenizer.encode(text or "").ids, 2] for _, text in rows]
    starts = accumulate(map(len, tokens_per_doc), initial=0)

    # An orphan file from a failed task attempt is not listed in any manifest, so it must be ignored.
    shutil.copy(
        next(output_dir.glob("*.dac")), output_dir / "tokens-000000-00000-lost.dac"
    )
    stored_rows = sorted(
        to_rows(token_files.read_token_files(spark, str(output_dir))),
        key=lambda row: row["start"],
    )
    expected = [
        (doc_id, start, len(token_ids), token_ids)
        for (doc_id, _), start, token_ids in zip(rows, starts, tokens_per_doc)
    ]
    assert [tuple(row.values()) for row in stored_rows] == expected

    token_by_position = dict(
        enumerate(token_id for token_ids in tokens_per_doc for token_id in token_ids)
    )
    positions = [
        *range(0, len(token_by_position), 97),
        len(token_by_position) - 1,
        len(token_by_position),
        -1,
        None,
        0,
    ]
    lookup_df = token_files.lookup_tokens(
        create_local_dataframe(spark, zip(positions), "position bigint"),
        str(output_dir),
    )
    assert_same_rows(
        lookup_df,
        [
            {"position": position, "token_id": token_by_position.get(position)}
            for position in positions
        ],
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            unsorted_df, str(output_dir), tokenizer_path, end_id=2
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    token_files.write_token_files(
        make_corpus(spark, []),
        str(tmp_path),
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER),
        2,
    )
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_tokenizer_ids(spark, sample_dir, library):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*library.encode(row["text"], add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append(
            {
                "doc_id": row["doc_id"],
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": checksum,
            }
        )
        start += len(ids)
    assert_same_rows(queries.addressable_token_files(spark, sample_dir), expected)
