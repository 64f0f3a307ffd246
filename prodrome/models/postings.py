"""An inverted index over sparse question vectors, mapping each term to its questions and weights."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from prodrome.models.batches import (
    top_k_indices_per_group,
    split_into_lists,
    lookup_words,
    owners,
)
from prodrome.models.questions import to_cosine_distance


class QuestionPostings:
    """An index of one non-negative sparse vector per code. Codes are sorted, so the smaller code wins ties."""

    def __init__(self, codes: list[str], indices: pa.ListArray, values: pa.ListArray):
        questions, terms, weights = _normalize_sparse_rows(indices, values)
        order = np.argsort(terms, kind="stable")
        self.codes = codes
        self._terms = terms[order]
        self._questions = questions[order]
        self._weights = weights[order]

    def nearest(
        self, indices: pa.ListArray, values: pa.ListArray, k: int
    ) -> pa.ListArray:
        """Return the ``k`` nearest questions to each sparse vector by cosine distance, as ``(evidence, distance)``.

        Only questions that share a term are scored. The rest are equidistant, so the first codes pad short results.
        """
        rows, terms, weights = _normalize_sparse_rows(indices, values)
        starts = np.searchsorted(self._terms, terms)
        lengths = np.searchsorted(self._terms, terms, "right") - starts
        postings = np.arange(lengths.sum()) + np.repeat(
            starts + lengths - np.cumsum(lengths), lengths
        )

        k = min(k, len(self.codes))
        padding_pairs = (np.arange(len(indices))[:, None] << 32 | np.arange(k)).ravel()
        matched_pairs = np.repeat(rows, lengths) << 32 | self._questions[postings]
        pairs, pair_indices = np.unique(
            np.concatenate([matched_pairs, padding_pairs]), return_inverse=True
        )
        cosines = np.bincount(
            pair_indices[: len(matched_pairs)],
            np.repeat(weights, lengths) * self._weights[postings],
            len(pairs),
        )
        distances = to_cosine_distance(cosines)
        top_k = top_k_indices_per_group(pairs >> 32, k, distances)
        columns = [
            lookup_words(self.codes, pairs[top_k] & 0xFFFFFFFF),
            distances[top_k],
        ]
        return split_into_lists(
            pa.StructArray.from_arrays(columns, ["evidence", "distance"]),
            np.full(len(indices), k),
        )


def _normalize_sparse_rows(
    indices: pa.ListArray, values: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-normalize each row and return the row, term and weight of every entry."""
    rows = owners(indices)
    weights = values.flatten().to_numpy().astype(float)
    norms = np.sqrt(np.bincount(rows, weights**2))[rows]
    return rows, indices.flatten().to_numpy(), weights / np.where(norms > 0, norms, 1.0)
