"""Question selection by cosine distance: the question index and the adaptive questionnaire."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from prodrome.models.batches import split_into_lists, multi_hot_encode, lookup_words

# Distances are rounded to this precision, so that floating-point summation order cannot affect tie-breaking.
DISTANCE_DECIMALS = 9

# Rows per batch, chosen so that the distances to all questions fit in the CPU cache.
ROW_BATCH_SIZE = 1024


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors / np.where(norms > 0, norms, 1.0)


def to_cosine_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to rounded distances. A zero vector has similarity 0 and distance 1 to any vector."""
    distances = 1.0 - cosines
    return np.abs(distances.round(DISTANCE_DECIMALS, out=distances), out=distances)


@dataclass(frozen=True)
class QuestionIndex:
    """An index of one vector per binary code. Codes are sorted, so the smaller code wins ties.

    With text vectors, it retrieves the questions that match a complaint. With each code's per-condition
    rates, it drives the adaptive questionnaire: a good next question is associated with the same conditions
    as the evidences confirmed so far.
    """

    codes: list[str]
    vectors: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, codes: list[str], vectors: np.ndarray) -> QuestionIndex:
        return cls(codes, vectors, normalize_rows(vectors).T.copy())

    @property
    def width(self) -> int:
        return self.vectors.shape[1]

    def mask(self, code_lists: pa.ListArray) -> np.ndarray:
        """Return a boolean matrix indicating which indexed codes each list contains."""
        return multi_hot_encode(code_lists, self.codes)

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """Return the cosine distance from each query vector to each question."""
        return to_cosine_distance(normalize_rows(queries) @ self.directions)

    def nearest(
        self, queries: np.ndarray, k: int, excluded: np.ndarray | bool = False
    ) -> pa.ListArray:
        """Return the ``k`` nearest non-excluded questions for each query, as ``(evidence, distance)``."""
        distances = np.where(excluded, np.inf, self.distances(queries))
        top_indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
        top_distances = np.take_along_axis(distances, top_indices, axis=1)
        is_valid = np.isfinite(top_distances)
        neighbours = pa.StructArray.from_arrays(
            [lookup_words(self.codes, top_indices[is_valid]), top_distances[is_valid]],
            ["evidence", "distance"],
        )
        return split_into_lists(neighbours, is_valid.sum(axis=1))

    def interview(
        self,
        known_mask: np.ndarray,
        positive_mask: np.ndarray,
        max_questions: int,
        initial_distances: np.ndarray | None = None,
    ) -> pa.StructArray:
        """Simulate interviews for a batch of patients until each reaches ``max_questions`` or no questions remain.

        ``known_mask`` marks the codes treated as already asked and confirmed, and ``positive_mask`` those that
        a patient would confirm. ``initial_distances``, if given, rank the questions until the first positive answer.
        Returns the newly ``asked`` codes and ``yes_turns``, the 1-based positions of those confirmed.
        """
        patient_indices = np.arange(len(known_mask))
        asked_penalty = np.where(known_mask, np.inf, 0.0)
        # Cosine distance is scale-invariant, so the sum can be used instead of the mean.
        centroids = known_mask @ self.vectors
        distances = (
            self.distances(centroids)
            if initial_distances is None
            else initial_distances
        ) + asked_penalty
        remaining_turns = np.maximum(
            min(max_questions, len(self.codes)) - known_mask.sum(axis=1), 0
        )
        is_active = np.arange(remaining_turns.max(initial=0)) < remaining_turns[:, None]

        questions = np.empty(is_active.shape, dtype=np.intp)
        for turn in range(is_active.shape[1]):
            questions[:, turn] = question = distances.argmin(axis=1)
            distances[patient_indices, question] = asked_penalty[
                patient_indices, question
            ] = np.inf
            positive_rows = np.flatnonzero(
                positive_mask[patient_indices, question] & is_active[:, turn]
            )
            centroids[positive_rows] += self.vectors[question[positive_rows]]
            distances[positive_rows] = (
                self.distances(centroids[positive_rows]) + asked_penalty[positive_rows]
            )

        is_positive = np.take_along_axis(positive_mask, questions, axis=1) & is_active
        asked = split_into_lists(
            lookup_words(self.codes, questions[is_active]), remaining_turns
        )
        yes_turns = split_into_lists(
            np.nonzero(is_positive)[1].astype(np.int32) + 1, is_positive.sum(axis=1)
        )
        return pa.StructArray.from_arrays([asked, yes_turns], ["asked", "yes_turns"])
