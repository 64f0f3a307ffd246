"""Random hyperplane partitioning and nearest-neighbour search for the vectors within one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from prodrome.models.batches import (
    top_k_indices_per_group,
    split_into_lists,
    owners,
    to_matrix,
)
from prodrome.models.questions import to_cosine_distance, normalize_rows

_PRODUCT_BATCH_SIZE = 500_000
# Split at a random quantile near the median, so that the same two rows are not separated in every hash table.
_SPLIT_FRACTION_RANGE = (0.35, 0.65)


class DirectionVectors:
    """Unit vectors built from rows with an ``id``, a ``vector``, and the ``ids`` that share its direction."""

    def __init__(self, rows: pa.Table, width: int):
        self._id = rows["id"].to_numpy()
        self._ids = rows["ids"].combine_chunks()
        self._units = normalize_rows(to_matrix(rows["vector"], width))

    def split(
        self,
        rows: np.ndarray,
        sample: np.ndarray,
        max_samples: float,
        rng: np.random.Generator,
    ) -> Iterator[np.ndarray]:
        """Recursively split ``rows`` by hyperplanes until each partition has at most ``max_samples`` sample rows.

        Hyperplanes depend only on ``sample``. Each is normal to the line between two of the partition's sample rows
        and passes through one near the median. Rows on the hyperplane are split by id.
        """
        if len(sample) <= max(max_samples, 1):
            yield rows
            return
        normal = np.subtract(*self._units[rng.choice(sample, 2, replace=False)])
        projections, sample_projections = (
            np.einsum("ij,j->i", self._units[indices], normal)
            for indices in (rows, sample)
        )
        order = np.lexsort((self._id[sample], sample_projections))
        split_index = max(int(rng.uniform(*_SPLIT_FRACTION_RANGE) * len(sample)), 1)
        threshold = sample_projections[order[split_index]]
        pivot_id = self._id[sample[order[split_index]]]
        is_below = (projections < threshold) | (
            (projections == threshold) & (self._id[rows] < pivot_id)
        )
        yield from self.split(
            rows[is_below], sample[order[:split_index]], max_samples, rng
        )
        yield from self.split(
            rows[~is_below], sample[order[split_index:]], max_samples, rng
        )

    def closest_within(
        self,
        groups: Iterable[np.ndarray],
        k: int,
        max_distances: np.ndarray | None = None,
    ) -> pa.Table:
        """Return each row's ``k`` nearest ids within its groups, limited to those below ``max_distances`` if given."""
        matches = (
            match for rows in groups for match in self._matches(rows, self, rows, k)
        )
        rows, distances, neighbours = map(np.concatenate, zip(*matches))
        in_range = (
            slice(None) if max_distances is None else distances < max_distances[rows]
        )
        return self._found(
            rows[in_range], distances[in_range], self._ids.take(neighbours[in_range]), k
        )

    def closest_among(self, candidates: DirectionVectors, k: int) -> pa.Table:
        """Return each row's ``k`` nearest ids among all ``candidates``."""
        matches = self._matches(
            np.arange(len(self._id)), candidates, np.arange(len(candidates._id)), k
        )
        rows, distances, neighbours = map(np.concatenate, zip(*matches))
        return self._found(rows, distances, candidates._ids.take(neighbours), k)

    def _matches(
        self,
        rows: np.ndarray,
        candidates: DirectionVectors,
        candidate_rows: np.ndarray,
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row, distance, candidate row) arrays for each row's ``k`` nearest candidates. Smaller ids win ties."""
        candidate_rows = candidate_rows[np.argsort(candidates._id[candidate_rows])]
        directions = candidates._units[candidate_rows].T
        n_neighbours = min(k, len(candidate_rows))
        batch_size = _PRODUCT_BATCH_SIZE // len(candidate_rows) + 1
        for start in range(0, len(rows), batch_size):
            distances = to_cosine_distance(
                self._units[rows[start : start + batch_size]] @ directions
            )
            kth_distances = np.partition(distances, n_neighbours - 1, axis=1)[
                :, n_neighbours - 1
            ]
            row_indices, col_indices = np.nonzero(distances <= kth_distances[:, None])
            if len(row_indices) > n_neighbours * len(distances):
                top_k = top_k_indices_per_group(
                    row_indices, n_neighbours, distances[row_indices, col_indices]
                )
                row_indices = row_indices[top_k]
                col_indices = col_indices[top_k]
            yield rows[start + row_indices], distances[
                row_indices, col_indices
            ], candidate_rows[col_indices]

    def _found(
        self, rows: np.ndarray, distances: np.ndarray, ids: pa.ListArray, k: int
    ) -> pa.Table:
        rows = rows[owners(ids)]
        distances = distances[owners(ids)]
        ids = ids.flatten().to_numpy()
        id_ranks = np.unique(ids, return_inverse=True)[1]
        unique_indices = np.unique(rows << 32 | id_ranks, return_index=True)[1]
        top_k = unique_indices[
            top_k_indices_per_group(rows[unique_indices], k, distances[unique_indices])
        ]
        neighbours = pa.StructArray.from_arrays(
            [distances[top_k], ids[top_k]], ["distance", "neighbour_id"]
        )
        return pa.table(
            {
                "id": self._id,
                "found": split_into_lists(
                    neighbours, np.bincount(rows[top_k], minlength=len(self._id))
                ),
            }
        )
