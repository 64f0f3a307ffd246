"""Conversions between Spark's Arrow batches and NumPy matrices."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def positions(names: pa.Array, vocabulary: Sequence[str]) -> np.ndarray:
    """Return the index of each name in ``vocabulary``, or -1 if it is missing."""
    indices = pc.index_in(names, value_set=pa.array(vocabulary, pa.string()))
    return indices.fill_null(-1).to_numpy().astype(np.intp)


def owners(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element of the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def multi_hot_encode(lists: pa.ListArray, vocabulary: Sequence[str]) -> np.ndarray:
    """Return a boolean matrix indicating which ``vocabulary`` entries each list contains."""
    column_indices = positions(lists.flatten(), vocabulary)
    in_vocabulary = column_indices >= 0
    matrix = np.zeros((len(lists), len(vocabulary)), dtype=bool)
    matrix[owners(lists)[in_vocabulary], column_indices[in_vocabulary]] = True
    return matrix


def build_case_matrix(
    age: pa.Array, sex: pa.Array, findings: pa.ListArray, codes: Sequence[str]
) -> np.ndarray:
    """Build a feature matrix with one row per case: age, sex and one indicator column per code."""
    return np.column_stack(
        [age.to_numpy(), sex.to_numpy(), multi_hot_encode(findings, codes)]
    )


def to_matrix(vectors: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix of doubles. Null or wrong-length vectors become rows of zeros."""
    is_valid = (
        pc.equal(pc.list_value_length(vectors), width)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    flat_values = pc.list_flatten(
        vectors if is_valid.all() else vectors.filter(is_valid)
    ).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width))
    matrix[is_valid] = flat_values.reshape(is_valid.sum(), width)
    return matrix


def split_into_lists(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return split_into_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lookup_words(vocabulary: Sequence[str], indices: np.ndarray) -> pa.Array:
    """Return the ``vocabulary`` entries at ``indices``."""
    return pa.array(vocabulary, pa.string()).take(indices)


def apply_in_batches(
    compute: Callable[..., pa.Array], batch_size: int, *columns: pa.Array
) -> pa.Array:
    """Apply ``compute`` to ``batch_size`` rows at a time, so that its matrices fit in the CPU cache."""
    starts = range(0, max(len(columns[0]), 1), batch_size)
    return pa.concat_arrays(
        [
            compute(*(column.slice(start, batch_size) for column in columns))
            for start in starts
        ]
    )


def top_k_indices_per_group(
    groups: np.ndarray, k: int, sort_keys: np.ndarray
) -> np.ndarray:
    """Return the indices of each group's ``k`` smallest ``sort_keys``, ordered by group. Ties keep input order."""
    sorted_indices = np.lexsort((sort_keys, groups))
    is_top_k = np.ones(len(sorted_indices), bool)
    is_top_k[k:] = (
        groups[sorted_indices[k:]]
        != groups[sorted_indices[: max(len(sorted_indices) - k, 0)]]
    )
    return sorted_indices[is_top_k]
