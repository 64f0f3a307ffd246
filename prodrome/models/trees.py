"""Vectorized multi-disease inference for the tree models of one classifier family."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from prodrome.defaults import AGE, BIAS, SEX
from prodrome.models.batches import (
    build_case_matrix,
    split_into_lists,
    apply_in_batches,
    lookup_words,
    positions,
    to_lists,
)
from prodrome.models.linear import sigmoid

_PATH_BATCH_SIZE = 32_768
_CELL_BATCH_SIZE = 1 << 20
# Finished paths are filtered out only once per this many steps, because filtering costs more than a step.
_STEPS_PER_PASS = 3
# A path's state packs twice its node index into the high bits and the split test ID (0 for a leaf) into the low bits.
_TEST_BITS = 32
_TEST_MASK = (1 << _TEST_BITS) - 1


@dataclass(frozen=True)
class TreeModel:
    """Trees stored as flat node arrays. Each distinct split tests whether ``features[i]`` exceeds ``thresholds[i]``.

    ``roots`` holds the initial states of each disease's trees. ``moves`` holds two transitions per node: the next
    states for a false and a true split result. A leaf transitions to itself.
    """

    diseases: list[str]
    codes: list[str]
    roots: list[np.ndarray]
    features: np.ndarray
    thresholds: np.ndarray
    moves: np.ndarray
    values: np.ndarray
    boosted: bool

    @classmethod
    def from_nodes(cls, nodes: pa.Table, boosted: bool) -> TreeModel:
        """Build the model from node rows, where node n has children 2n and 2n + 1.

        A node with no feature, or with a missing child, is a leaf.
        """
        sort_keys = ["disease", "tree_no", "node_no"]
        nodes = nodes.sort_by([(key, "ascending") for key in sort_keys])
        diseases = nodes["disease"].unique().to_pylist()
        disease_indices = positions(nodes["disease"], diseases)
        tree_ids = nodes["tree_no"].to_numpy()
        node_ids = nodes["node_no"].to_numpy()
        codes = sorted(
            set(nodes["feature"].drop_null().unique().to_pylist()) - {AGE, SEX}
        )
        features = positions(nodes["feature"], [AGE, SEX, *codes])

        unique_node_ids = np.unique(node_ids)
        is_tree_start = (disease_indices != np.roll(disease_indices, 1)) | (
            tree_ids != np.roll(tree_ids, 1)
        )
        offsets = np.cumsum(is_tree_start) * len(unique_node_ids)
        internal_nodes = np.flatnonzero(features >= 0)
        child_ranks = (
            pd.Index(unique_node_ids)
            .get_indexer((2 * node_ids[internal_nodes, None] + [0, 1]).ravel())
            .reshape(-1, 2)
        )
        node_lookup = pd.Index(offsets + np.searchsorted(unique_node_ids, node_ids))
        children = node_lookup.get_indexer(
            np.where(
                child_ranks < 0, -1, offsets[internal_nodes, None] + child_ranks
            ).ravel()
        ).reshape(-1, 2)
        has_both_children = (children >= 0).all(axis=1)
        internal_nodes = internal_nodes[has_both_children]
        children = children[has_both_children]

        threshold_ids, thresholds = pd.factorize(
            nodes["threshold"].to_numpy()[internal_nodes], use_na_sentinel=False
        )
        split_ids, unique_splits = pd.factorize(
            threshold_ids * (len(codes) + 2) + features[internal_nodes]
        )
        threshold_ids, features = np.divmod(unique_splits, len(codes) + 2)
        states = 2 * np.arange(len(nodes)) << _TEST_BITS
        states[internal_nodes] += split_ids + 1
        transitions = np.column_stack([states, states])
        transitions[internal_nodes] = states[children]

        roots = [
            states[(disease_indices == disease_index) & (node_ids == 1)]
            for disease_index in range(len(diseases))
        ]
        features = np.append(0, features)
        thresholds = np.append(0.0, thresholds[threshold_ids])
        return cls(
            diseases,
            codes,
            roots,
            features,
            thresholds,
            transitions.ravel(),
            nodes["node_value"].to_numpy(),
            boosted,
        )

    def only(self, disease: str) -> TreeModel:
        """Return the model restricted to a single disease."""
        return replace(
            self, diseases=[disease], roots=[self.roots[self.diseases.index(disease)]]
        )

    def predict(
        self, age: pa.Array, sex: pa.Array, findings: pa.ListArray
    ) -> pa.ListArray:
        """Predict one probability per case and disease."""
        return apply_in_batches(self._predict, self._cases_at_once, age, sex, findings)

    def contributions(
        self, disease: pa.Array, age: pa.Array, sex: pa.Array, findings: pa.ListArray
    ) -> pa.ListArray:
        """Decompose each case's probability of ``disease`` into the bias and non-zero feature contributions.

        At each step of a decision path, the change in node value is attributed to the split feature.
        """
        batch_size = min(
            self._cases_at_once, _PATH_BATCH_SIZE // max([1, *map(len, self.roots)]) + 1
        )
        return apply_in_batches(
            self._contributions, batch_size, disease, age, sex, findings
        )

    @property
    def _cases_at_once(self) -> int:
        return int(
            np.clip(
                _CELL_BATCH_SIZE // max([len(self.features), *map(len, self.roots)]),
                1,
                2048,
            )
        )

    def _answers(
        self, age: pa.Array, sex: pa.Array, findings: pa.ListArray
    ) -> np.ndarray:
        """Evaluate every split test for every case."""
        return (
            build_case_matrix(age, sex, findings, self.codes).take(
                self.features, axis=1
            )
            > self.thresholds
        )

    def _moved(
        self, split_results: np.ndarray, offsets: np.ndarray | int, states: np.ndarray
    ) -> np.ndarray:
        """Advance each path by one step. ``offsets`` locates each path's case in the flattened ``split_results``."""
        result_indices = states & _TEST_MASK
        transition_indices = states >> _TEST_BITS
        result_indices += offsets
        transition_indices += split_results.take(result_indices)
        return self.moves.take(transition_indices)

    def _turnoffs(
        self,
        majority_results: np.ndarray,
        matches_majority: np.ndarray,
        roots: np.ndarray,
    ) -> np.ndarray:
        """Return, per root and case, the state where the case diverges from the majority path, or else its leaf.

        Findings are sparse, so most cases share a long prefix of that path, and ``matches_majority`` can be read one
        whole row per split.
        """
        path = [roots]
        on_path = np.ones((len(roots), matches_majority.shape[1]), bool)
        n_steps = np.zeros(on_path.shape, np.uint8)
        while (split_ids := path[-1] & _TEST_MASK).any():
            on_path &= matches_majority.take(split_ids, axis=0)
            n_steps += on_path.view(np.uint8)
            path.append(self._moved(majority_results, 0, path[-1]))
        return np.column_stack(path).take(
            n_steps + np.arange(len(roots))[:, None] * len(path)
        )

    def _leaves(
        self, split_results: np.ndarray, start_states: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the leaves reached from ``start_states``, which has one state per tree and case."""
        states = start_states.ravel()
        offsets = np.tile(
            np.arange(len(split_results)) * split_results.shape[1], len(start_states)
        )
        active_paths = np.arange(len(states))
        final_states = np.empty_like(states)
        while len(active_paths):
            for _ in range(_STEPS_PER_PASS):
                states = self._moved(split_results, offsets, states)
            final_states[active_paths], unfinished = states, np.flatnonzero(
                states & _TEST_MASK > 0
            )
            active_paths = active_paths.take(unfinished)
            offsets = offsets.take(unfinished)
            states = states.take(unfinished)
        return _decode_node_indices(final_states).reshape(start_states.shape)

    def _steps(
        self, split_results: np.ndarray, roots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse each tree for each case, yielding the case indices and the parent and child states at every step."""
        rows = np.repeat(np.arange(len(split_results)), len(roots))
        states = np.tile(roots, len(split_results))
        while len(unfinished := np.flatnonzero(states & _TEST_MASK)):
            rows = rows[unfinished]
            parents = states[unfinished]
            states = self._moved(split_results, rows * split_results.shape[1], parents)
            yield rows, parents, states

    def _predict(
        self, age: pa.Array, sex: pa.Array, findings: pa.ListArray
    ) -> pa.ListArray:
        split_results = self._answers(age, sex, findings)
        probabilities = np.empty((len(split_results), len(self.diseases)))
        trees_per_batch = _PATH_BATCH_SIZE // max(len(split_results), 1)
        majority_results = 2 * np.count_nonzero(split_results, axis=0) > len(
            split_results
        )
        matches_majority = np.ascontiguousarray((split_results == majority_results).T)
        for disease_index, roots in enumerate(self.roots):
            start_states = self._turnoffs(majority_results, matches_majority, roots)
            leaf_values = np.empty((len(split_results), len(roots)))
            for start in range(0, len(roots), trees_per_batch):
                tree_slice = slice(start, start + trees_per_batch)
                leaf_values[:, tree_slice] = self.values.take(
                    self._leaves(split_results, start_states[tree_slice])
                ).T
            total = leaf_values.sum(axis=1)
            probabilities[:, disease_index] = (
                sigmoid(total) if self.boosted else total / len(roots)
            )
        return to_lists(probabilities)

    def _contributions(
        self, disease: pa.Array, age: pa.Array, sex: pa.Array, findings: pa.ListArray
    ) -> pa.ListArray:
        split_results = self._answers(age, sex, findings)
        feature_names = [AGE, SEX, *self.codes, BIAS]
        disease_indices = positions(disease, self.diseases)
        contributions = np.zeros((len(split_results), len(feature_names)))
        for disease_index, roots in enumerate(self.roots):
            case_indices = np.flatnonzero(disease_indices == disease_index)
            for rows, parents, states in self._steps(
                split_results[case_indices], roots
            ):
                flat_indices = (
                    case_indices[rows] * len(feature_names)
                    + self.features[parents & _TEST_MASK]
                )
                np.add.at(
                    contributions.reshape(-1),
                    flat_indices,
                    self.values[_decode_node_indices(states)]
                    - self.values[_decode_node_indices(parents)],
                )
            contributions[case_indices, -1] = self.values[
                _decode_node_indices(roots)
            ].sum()
            contributions[case_indices] /= len(roots)
        output_mask = contributions != 0
        output_mask[:, -1] = disease_indices >= 0
        items = pa.StructArray.from_arrays(
            [
                lookup_words(feature_names, np.nonzero(output_mask)[1]),
                contributions[output_mask],
            ],
            ["feature", "contribution"],
        )
        return split_into_lists(items, output_mask.sum(axis=1))


def _decode_node_indices(states: np.ndarray) -> np.ndarray:
    """Extract the node index from each packed path state."""
    return states >> _TEST_BITS + 1
