"""Compute corpus-wide aggregates for every n-gram, signature or seed of every document.

A ``groupBy`` followed by a join would shuffle one row per occurrence twice, and a hot key would skew one task.
Instead, documents are stored in blocks of a few megabytes. Each block pre-aggregates by key and sends one request per
shard. A shard merges the requests from all blocks and responds in request order, so responses need not include the
keys. There are as many shards as blocks, which keeps a shard as small as a block regardless of key skew.

With very many blocks, each message would hold a single key, so a block writes to at most ``MAX_FAN_OUT`` shards.
Beyond that, intermediate shards aggregate their requests and forward them to the next hop. Two hops scale to a
petabyte.

Blocks are materialized with their IDs before the shuffle, so a retried task produces the same requests.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    rebatch_by_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from prodrome.llm.corpus import ddl_to_arrow_schema

BLOCK_BYTES = 4 << 20
MAX_FAN_OUT = 1 << 14

_MESSAGE_SCHEMA = "shard bigint, n_keys bigint, columns array<binary>"


class PartialAggregate(Protocol):
    """One block's input to an aggregation: integer ``keys`` and ``values`` columns aligned with them."""

    keys: np.ndarray
    values: Sequence[np.ndarray]

    def finish(self, *totals: np.ndarray) -> dict:
        """Return the block's output columns, given the corpus-wide totals for each entry's key."""


# Reduces value columns to one row per run of equal keys, given the run offsets. Must be associative.
CombineFn = Callable[[Sequence[np.ndarray], np.ndarray], Sequence[np.ndarray]]


def add_up(values: Sequence[np.ndarray], runs: np.ndarray) -> list[np.ndarray]:
    return [np.add.reduceat(column, runs[:-1], dtype=np.int64) for column in values]


def pack_blocks(
    rows: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Pack rows with a ``text`` column into compressed blocks without a shuffle. Materialize the result before use.

    If given, ``preprocess`` is applied to each block's rows first, which avoids a second Python worker per task.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, block_bytes):
            yield pa.record_batch(
                {"rows": [_serialize_batch(preprocess(batch) if preprocess else batch)]}
            )
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(pack_partition, "rows binary").withColumn(
        "block", F.monotonically_increasing_id()
    )


def map_blocks(
    blocks: DataFrame, compute: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``compute`` to each block's rows and return the ``block`` ID followed by the computed columns."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, packed in zip(batch["block"], batch["rows"]):
                result = pa.record_batch(compute(_deserialize_batch(packed)))
                yield result.add_column(0, "block", pa.repeat(block_id, len(result)))

    return blocks.mapInArrow(map_partition, f"block bigint, {schema}")


def transform_blocks(
    blocks: DataFrame,
    table: DataFrame,
    transform: Callable[[pa.RecordBatch, pa.Table], pa.RecordBatch],
) -> DataFrame:
    """Rewrite each block by applying ``transform`` to its rows and the rows of ``table`` with the same ``block`` ID."""

    def transform_block(block: pa.Table, matched_rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "rows": [
                    _serialize_batch(
                        transform(_deserialize_batch(block["rows"][0]), matched_rows)
                    )
                ],
                "block": block["block"],
            }
        )

    cogrouped = blocks.groupBy("block").cogroup(table.groupBy("block"))
    return cogrouped.applyInArrow(
        transform_block, "rows binary, block bigint"
    ).coalesce(max(blocks.count(), 1))


def aggregate_blocks_by_key(
    blocks: DataFrame,
    build_partial: Callable[[pa.RecordBatch], PartialAggregate],
    combine: CombineFn,
    schema: str,
) -> DataFrame:
    """Aggregate values by key across all blocks and return the result of each block's ``finish`` on the totals."""
    n_blocks = max(blocks.count(), 1)
    arrow_schema = ddl_to_arrow_schema(schema)
    n_hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= n_blocks)
    fan_out = math.ceil(n_blocks ** (1 / n_hops))

    def build_requests(rows: pa.RecordBatch) -> dict:
        partial = build_partial(rows)
        return _KeyedValues(partial.keys, partial.values).questions(
            combine, fan_out, hop=1
        )

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        partial = build_partial(_deserialize_batch(block["rows"][0]))
        return pa.table(
            partial.finish(
                *_KeyedValues(partial.keys, partial.values).answered(
                    responses, fan_out, hop=1
                )
            ),
            arrow_schema,
        )

    responses = _answers(
        map_blocks(blocks, build_requests, _MESSAGE_SCHEMA), combine, fan_out, 1, n_hops
    )
    # Coalesce because having more tasks than blocks would only produce empty files.
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(finalize_block, schema)
        .coalesce(n_blocks)
    )


def _answers(
    requests: DataFrame, combine: CombineFn, fan_out: int, hop: int, n_hops: int
) -> DataFrame:
    """Return one response per request, with the keys and values replaced by the corpus-wide totals.

    A shard ID has one base-``fan_out`` digit per hop. Each hop shifts in another digit of the key's hash, so after the
    last hop the shard ID depends only on the key.
    """

    def build_responses(
        shard_requests: pa.Table, totals: Sequence[np.ndarray]
    ) -> pa.Table:
        columns = _encode_messages(
            totals, lengths_to_offsets(shard_requests["n_keys"].to_numpy())
        )
        return shard_requests.drop_columns("columns").append_column("columns", columns)

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        return build_responses(
            shard_requests, _KeyedValues.of(shard_requests).own_totals(combine)
        )

    def forward_requests(shard_requests: pa.Table) -> pa.Table:
        forwarded = pa.table(
            _KeyedValues.of(shard_requests).questions(combine, fan_out, hop + 1)
        )
        return forwarded.add_column(
            0, "block", pa.repeat(shard_requests["shard"][0], len(forwarded))
        )

    def relay_responses(shard_requests: pa.Table, responses: pa.Table) -> pa.Table:
        return build_responses(
            shard_requests,
            _KeyedValues.of(shard_requests).answered(responses, fan_out, hop + 1),
        )

    sender = F.xxhash64("block") if hop == 1 else F.col("block")
    schema = f"block bigint, {_MESSAGE_SCHEMA}"
    shard = F.pmod(sender, F.lit(fan_out ** (n_hops - 1))) * fan_out + F.col("shard")
    by_shard = requests.withColumn("shard", shard).groupBy("shard")
    if hop == n_hops:
        return by_shard.applyInArrow(aggregate_shard, schema)
    next_hop_responses = _answers(
        by_shard.applyInArrow(forward_requests, schema),
        combine,
        fan_out,
        hop + 1,
        n_hops,
    )
    return by_shard.cogroup(next_hop_responses.groupBy("block")).applyInArrow(
        relay_responses, schema
    )


class _KeyedValues:
    """The keys and value columns of one block or shard."""

    def __init__(self, keys: np.ndarray, values: Sequence[np.ndarray]):
        self._by_key = np.argsort(keys)
        self._values = values
        sorted_keys = keys[self._by_key]
        self._runs = run_offsets(sorted_keys)
        self._distinct = sorted_keys[self._runs[:-1]]

    @classmethod
    def of(cls, requests: pa.Table) -> _KeyedValues:
        offsets = lengths_to_offsets(requests["n_keys"].to_numpy())
        deltas, *values = _decode_messages(requests)
        prefix_sums = lengths_to_offsets(deltas)
        return cls(
            prefix_sums[1:]
            - prefix_sums[offsets[:-1]][offsets_to_row_indices(offsets)],
            values,
        )

    def own_totals(self, combine: CombineFn) -> list[np.ndarray]:
        """Return the totals for each entry's key, aggregated over the local entries only."""
        return self._spread(self._subtotals(combine))

    def questions(self, combine: CombineFn, fan_out: int, hop: int) -> dict:
        """Build one request per shard, holding its delta-encoded distinct keys and their subtotals."""
        order, shards = self._routes(fan_out, hop)
        keys = self._distinct[order]
        offsets = run_offsets(shards)
        deltas = np.diff(keys, prepend=0)
        deltas[offsets[:-1]] = keys[offsets[:-1]]
        columns = _encode_messages(
            [deltas, *(column[order] for column in self._subtotals(combine))], offsets
        )
        return {
            "shard": shards[offsets[:-1]].astype(np.int64),
            "n_keys": np.diff(offsets),
            "columns": columns,
        }

    def answered(self, responses: pa.Table, fan_out: int, hop: int) -> list[np.ndarray]:
        """Return the totals for each entry's key, decoded from the responses to the requests from ``questions``."""
        order, _ = self._routes(fan_out, hop)
        totals = [np.empty(len(order), np.int64) for _ in self._values]
        for total, column in zip(totals, _decode_messages(responses.sort_by("shard"))):
            total[order] = column
        return self._spread(totals)

    def _subtotals(self, combine: CombineFn) -> Sequence[np.ndarray]:
        return combine([column[self._by_key] for column in self._values], self._runs)

    def _routes(self, fan_out: int, hop: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash-partition the distinct keys and return their send order and their shard IDs in that order."""
        hashes = mix64(self._distinct ^ mix64(np.array([hop])).view(np.int64))
        shards = (hashes % np.uint64(fan_out)).astype(np.min_scalar_type(fan_out))
        order = np.argsort(shards, kind="stable")
        return order, shards[order]

    def _spread(self, totals: Sequence[np.ndarray]) -> list[np.ndarray]:
        key_indices = np.empty(len(self._by_key), np.int64)
        key_indices[self._by_key] = offsets_to_row_indices(self._runs)
        return [column[key_indices] for column in totals]


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(packed: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _encode_messages(columns: Sequence[np.ndarray], offsets: np.ndarray) -> pa.Array:
    """Encode each message as a list holding its varint-encoded slice of every column."""
    n_messages = len(offsets) - 1
    slices = pa.concat_arrays([_encode_varints(column, offsets) for column in columns])
    message_order = np.arange(len(slices)).reshape(len(columns), n_messages).T.ravel()
    return to_list_array(
        slices.take(message_order), np.arange(n_messages + 1) * len(columns)
    )


def _decode_messages(messages: pa.Table) -> list[np.ndarray]:
    slices = messages["columns"].combine_chunks().flatten()
    n_columns = len(slices) // max(len(messages), 1)
    return [
        _decode_varints(to_byte_buffers(slices[column::n_columns])[0])
        for column in range(n_columns)
    ]


def _encode_varints(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode as zigzag LEB128: seven bits per byte, low bits first, with the high bit as the continuation flag."""
    numbers = numbers.astype(np.int64, copy=False)
    remaining = (numbers << 1 ^ numbers >> 63).view(np.uint64)
    width = max(-(-int(remaining.max(initial=0)).bit_length() // 7), 1)
    varint_bytes = np.empty((len(remaining), width), np.uint8)
    is_used = np.ones((len(remaining), width + 1), bool)
    for byte_index in range(width):
        low_bits = remaining.astype(np.uint8) & 0x7F
        remaining = remaining >> np.uint64(7)
        is_used[:, byte_index + 1] = has_more = remaining > 0
        varint_bytes[:, byte_index] = low_bits | has_more.view(np.uint8) << 7
    data = varint_bytes[is_used[:, :width]]
    return to_binary_array(data, np.append(0, np.flatnonzero(data < 0x80) + 1)[offsets])


def _decode_varints(data: np.ndarray) -> np.ndarray:
    starts = np.append(0, np.flatnonzero(data < 0x80) + 1)[:-1]
    zigzag = (data[starts] & 0x7F).astype(np.uint64)
    pending = np.flatnonzero(data[starts] >= 0x80)
    byte_index = 1
    while len(pending):
        varint_bytes = data[starts[pending] + byte_index]
        zigzag[pending] |= (varint_bytes & 0x7F).astype(np.uint64) << np.uint64(
            7 * byte_index
        )
        pending = pending[varint_bytes >= 0x80]
        byte_index = byte_index + 1
    return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
        np.int64
    )
