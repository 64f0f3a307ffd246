"""Storage of a tokenized corpus as directly addressable codes (DACs), with sequential and random access.

A folder contains the ``.dac`` files and a Parquet ``manifest`` with one row per file. Each task attempt writes uniquely
named files and Spark commits the manifest last, so files from failed or duplicate attempts are never read.

A file is a sequence of little-endian 64-bit words: the magic bytes ``PRODAC01``, the JSON header size, the space-padded
header, and the sections whose lengths the header lists. The sections are the document ids, the document offsets into
the file's tokens, and the chunks, bitmap and rank directory of each ``addressable_codes`` level.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prodrome.llm import addressable_codes
from prodrome.llm.addressable_codes import Level
from prodrome.llm.arrays import (
    rebatch_by_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    pack_token_ids,
    run_offsets,
    iter_slices,
    iter_text_slices,
)
from prodrome.llm.corpus import small_batches, text_or_empty
from prodrome.llm.pieces import PieceCache, can_be_cut
from prodrome.runtime import scratch_tables
from prodrome.sources.files import HadoopFileSystem

MAGIC_BYTES = b"PRODAC01"

_WRITTEN_FILES_SCHEMA = (
    "task bigint, sequence bigint, file string, n_docs bigint, n_tokens bigint"
)
_MANIFEST_SCHEMA = "file string, n_docs bigint, n_tokens bigint, start bigint"
_WORDS_PER_PAGE = 512
_FILES_PER_READING_TASK = 4
_TOKENS_PER_BATCH = 1 << 20
_POSITIONS_PER_BUCKET = 1 << 22
_TEXT_BYTES_PER_STEP = 4 << 20
_TEXT_BYTES_PER_CALL = 256 << 10
_PIECES_PER_CALL = 128
# Synthetic text covering the cases where tokenization could depend on context across a word boundary.
_PROBE_TEXT = "One two.  three\nfour, 5 6 's  \n\n d\u00e9j\u00e0 \u0301 ... !? \u4e00 \u4e8c\tx \u00a0 y z"
_SEPARATOR = "\x01"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 1 << 22,
    docs_per_task: int = 1 << 15,
) -> None:
    """Encode each full text with a ``tokenizers`` file, append ``end_id``, and write the ids in ``doc_id`` order.

    ``folder`` must be new and on a filesystem that PyArrow can access from the executors. A file is closed after the
    first batch of documents that brings it to ``tokens_per_file``; each task buffers one file's ids at a time.

    A null or empty text produces only ``end_id``. Null document ids sort last, ties are broken by a hash of the text,
    and duplicate rows are preserved. Empty input produces an empty manifest.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id")
    spark = docs.sparkSession
    hadoop_fs = HadoopFileSystem(spark, folder)
    if hadoop_fs.exists(_manifest_path(folder)):
        raise FileExistsError(f"{folder} already holds token files")
    hadoop_fs.make_folder(folder)
    uri = hadoop_fs.uri(folder)
    tokenizer_json = _load_tokenizer_json(tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        chunks = _iter_file_chunks(
            batches,
            _make_text_encoder(Tokenizer.from_str(tokenizer_json)),
            end_id,
            tokens_per_file,
        )
        for sequence, (doc_ids, token_ids, offsets) in enumerate(chunks):
            file_name = (
                f"tokens-{partition_id:06d}-{sequence:05d}-{uuid.uuid4().hex}.dac"
            )
            _write_file(f"{uri}/{file_name}", doc_ids, token_ids, offsets)
            count_cols = {"n_docs": [len(offsets) - 1], "n_tokens": [len(token_ids)]}
            yield pa.record_batch(
                {"task": [partition_id], "sequence": [sequence], "file": [file_name]}
                | count_cols
            )

    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    n_tasks = max(
        math.ceil(docs.count() / docs_per_task), spark.sparkContext.defaultParallelism
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    with small_batches(spark), scratch_tables(spark) as materialize:
        sorted_texts = texts.repartitionByRange(
            n_tasks, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        written_files = materialize(
            sorted_texts.mapInArrow(write_partition, _WRITTEN_FILES_SCHEMA)
        )
        start = F.sum("n_tokens").over(Window.orderBy("task", "sequence")) - F.col(
            "n_tokens"
        )
        written_files.select(
            "file", "n_docs", "n_tokens", start.alias("start")
        ).write.parquet(_manifest_path(folder))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, where ``start`` is the corpus position of the file's first token."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(_manifest_path(folder))


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (the number of preceding tokens), ``n_tokens`` and ``ids``.

    If ``packed`` is true, ``ids`` is a binary value of little-endian unsigned 32-bit integers instead of an array.
    """
    uri = HadoopFileSystem(spark, folder).uri(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _opened(f"{uri}/{entry['file']}") as file:
                doc_ids, offsets, tokens = (
                    file.doc_ids(),
                    file.offsets(),
                    addressable_codes.decode(file.levels),
                )
            ids = to_list_array(tokens.view(np.int32), offsets)
            lengths = np.diff(offsets)
            for row_slice in iter_slices(lengths, _TOKENS_PER_BATCH):
                metadata_cols = {
                    "doc_id": doc_ids[row_slice],
                    "start": entry["start"] + offsets[row_slice],
                    "n_tokens": lengths[row_slice],
                }
                yield pa.record_batch(
                    metadata_cols
                    | {
                        "ids": (
                            pack_token_ids(ids[row_slice]) if packed else ids[row_slice]
                        )
                    }
                )

    manifest = read_manifest(spark, folder)
    n_tasks = max(
        math.ceil(manifest.count() / _FILES_PER_READING_TASK),
        spark.sparkContext.defaultParallelism,
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(n_tasks).mapInArrow(read_partition, schema)


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each zero-based corpus ``position``, reading only the pages that contain its code.

    Null or out-of-range positions get a null ``token_id``.
    """
    spark = positions.sparkSession
    uri = HadoopFileSystem(spark, folder).uri(folder)

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_names = pc.dictionary_encode(batch["file"])
            file_indices = file_names.indices.fill_null(-1).to_numpy()
            local_positions = batch["place"].fill_null(0).to_numpy()
            tokens = np.zeros(len(batch), np.int32)
            run_bounds = run_offsets(file_indices)
            for row_slice in map(slice, run_bounds[:-1], run_bounds[1:]):
                if file_name := file_names[row_slice.start].as_py():
                    with _opened(f"{uri}/{file_name}") as file:
                        tokens[row_slice] = addressable_codes.decode_at(
                            file.levels, local_positions[row_slice]
                        )
            yield pa.record_batch(
                {
                    "position": batch["position"],
                    "token_id": pa.array(tokens, mask=file_indices < 0),
                }
            )

    def to_bucket(position_expr: str) -> Column:
        return F.expr(f"({position_expr}) div {_POSITIONS_PER_BUCKET}")

    file_buckets = F.explode(
        F.sequence(to_bucket("start"), to_bucket("start + n_tokens - 1"))
    )
    bucketed_manifest = read_manifest(spark, folder).withColumn("bucket", file_buckets)
    local_position = F.try_subtract("position", "start")
    join_condition = (
        (to_bucket("position") == F.col("bucket"))
        & (local_position >= 0)
        & (local_position < F.col("n_tokens"))
    )
    joined = positions.select(F.col("position").cast("bigint")).join(
        bucketed_manifest, join_condition, "left"
    )
    sorted_positions = joined.select(
        "position", "file", local_position.alias("place")
    ).sortWithinPartitions("position")
    return sorted_positions.mapInArrow(
        lookup_partition, "position bigint, token_id int"
    )


class _LazySection:
    """Lazily reads the 64-bit words of a file section, either as a slice or by fetching only the pages needed."""

    def __init__(self, source: pa.NativeFile, first: int, size: int):
        self._source = source
        self._first = first
        self._size = size

    def __getitem__(self, index: np.ndarray | slice) -> np.ndarray:
        if isinstance(index, slice):
            return self._read(*index.indices(self._size)[:2])
        pages, page_indices = np.unique(index // _WORDS_PER_PAGE, return_inverse=True)
        runs = run_offsets(pages - np.arange(len(pages)))
        spans = zip(
            pages[runs[:-1]] * _WORDS_PER_PAGE,
            (pages[runs[1:] - 1] + 1) * _WORDS_PER_PAGE,
        )
        fetched = np.concatenate(
            [self._read(0, 0), *(self._read(start, stop) for start, stop in spans)]
        )
        return fetched[
            page_indices.reshape(index.shape) * _WORDS_PER_PAGE
            + index % _WORDS_PER_PAGE
        ]

    def _read(self, start: int, stop: int) -> np.ndarray:
        n_bytes = 8 * int(min(stop, self._size) - start)
        return np.frombuffer(
            (
                self._source.read_at(n_bytes, 8 * int(self._first + start))
                if n_bytes
                else b""
            ),
            "<u8",
        )


class _TokenFile:
    def __init__(self, source: pa.NativeFile):
        preamble = source.read_at(16, 0)
        if preamble[:8] != MAGIC_BYTES:
            raise ValueError("not a token file")
        header_size = int.from_bytes(preamble[8:], "little")
        header = json.loads(source.read_at(header_size, 16))
        section_offsets = 2 + header_size // 8 + lengths_to_offsets(header["sections"])
        if source.size() != 8 * section_offsets[-1]:
            raise ValueError("the token file is not as long as its header says")
        self._doc_ids, self._offsets, *level_sections = map(
            _LazySection,
            [source] * len(section_offsets),
            section_offsets,
            header["sections"],
        )
        self.levels = [
            Level(*shape, *level_sections[3 * i : 3 * i + 3])
            for i, shape in enumerate(header["levels"])
        ]

    def offsets(self) -> np.ndarray:
        return self._offsets[:].astype(np.int64)

    def doc_ids(self) -> pa.Array:
        """Return the document ids. Null ids sort last and are not stored, so they are appended on read."""
        non_null_ids = self._doc_ids[:].astype(np.int64)
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self.offsets()) - 1 - len(non_null_ids), pa.int64()),
            ]
        )


@contextmanager
def _opened(uri: str) -> Iterator[_TokenFile]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as source:
        yield _TokenFile(source)


def _write_file(
    uri: str, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
) -> None:
    levels = addressable_codes.encode(token_ids)
    sections = [
        doc_ids,
        offsets,
        *chain.from_iterable(
            (level.chunks, level.continues, level.ranks) for level in levels
        ),
    ]
    header = json.dumps(
        {
            "levels": [[level.width, level.size] for level in levels],
            "sections": list(map(len, sections)),
        }
    )
    header += " " * (-len(header) % 8)
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_output_stream(path) as sink:
        sink.write(MAGIC_BYTES + len(header).to_bytes(8, "little") + header.encode())
        for section in sections:
            sink.write(section.astype("<u8").tobytes())


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], Iterator[pa.Array]],
    end_id: int,
    min_tokens: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Encode documents and yield the non-null document ids, tokens and offsets for each output file."""
    buffer: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def flush() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        doc_ids, tokens, lengths = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return doc_ids, tokens, lengths_to_offsets(lengths)

    for batch in rebatch_by_bytes(batches, min(min_tokens, _TEXT_BYTES_PER_STEP)):
        row_offset = 0
        for encoded in encode(batch["text"]):
            token_ids, offsets = flatten_lists(encoded)
            doc_ids = (
                batch["doc_id"][row_offset : row_offset + len(encoded)]
                .drop_null()
                .to_numpy()
            )
            buffer.append(
                (
                    doc_ids,
                    np.insert(
                        token_ids.to_numpy().view(np.uint32), offsets[1:], end_id
                    ),
                    np.diff(offsets) + 1,
                )
            )
            row_offset += len(encoded)
            if sum(len(tokens) for _, tokens, _ in buffer) >= min_tokens:
                yield flush()
    if buffer:
        yield flush()


def _make_text_encoder(
    tokenizer: Tokenizer,
) -> Callable[[pa.Array], Iterator[pa.Array]]:
    """Return an encoder that caches by word if a probe shows words tokenize independently, else encodes whole texts."""

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_individually(texts: pa.Array) -> pa.Array:
        return pa.array(map(encode_text, texts.to_pylist()), pa.list_(pa.int32()))

    def encode_whole_texts(texts: pa.Array) -> Iterator[pa.Array]:
        return (
            encode_individually(texts[row_slice])
            for row_slice in iter_text_slices(texts, _TEXT_BYTES_PER_CALL)
        )

    def encode_batched(pieces: pa.Array) -> pa.Array:
        # Call overhead exceeds the cost of encoding a word, so batch pieces, each followed by a single-token separator.
        batch_offsets = np.append(
            np.arange(0, len(pieces), _PIECES_PER_CALL), len(pieces)
        )
        joined_texts = pc.binary_join(
            to_list_array(pieces, batch_offsets), f" {_SEPARATOR} "
        ).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(
                encode_text(f"{text} {_SEPARATOR}") for text in joined_texts
            ),
            np.int32,
        )
        separator_indices = np.flatnonzero(np.isin(ids, encode_text(_SEPARATOR)))
        if len(separator_indices) == len(pieces):
            return to_list_array(
                np.delete(ids, separator_indices),
                np.append(0, separator_indices - np.arange(len(separator_indices))),
            )
        if midpoint := len(pieces) // 2:
            return pa.concat_arrays(
                [encode_batched(pieces[:midpoint]), encode_batched(pieces[midpoint:])]
            )
        return encode_individually(pieces)

    piecewise_ids = [
        token_id
        for piece in re.findall(r"[.,]+|[^\s.,]+", _PROBE_TEXT)
        for token_id in encode_text(f"\n {piece} ")
    ]
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    can_cache_words = (
        piecewise_ids == encode_text(_PROBE_TEXT)
        and len(encode_text(_SEPARATOR)) == 1
        and not any(map(can_be_cut, added_tokens))
    )
    return PieceCache(encode_batched).encode if can_cache_words else encode_whole_texts


def _load_tokenizer_json(tokenizer_path: str) -> str:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def _manifest_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/manifest"
