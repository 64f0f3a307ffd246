"""Fit a k-means tree that scales with its table, keeping the number of rows per leaf roughly constant.

A fixed fraction of the rows is sampled. The top of the tree is fitted on a single bounded sample. Each leaf with too
many sampled rows is then split into a subtree, fitted in one task on a bounded subsample of them, until no new leaf is
oversized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
)
from prodrome.llm.corpus import ddl_to_arrow_schema, sample_by_hash
from prodrome.llm.kmeans_tree import KMeansTree
from prodrome.operators.relational import broadcast_if_small
from prodrome.runtime import scratch_tables

_NODES_SCHEMA = (
    "leaf int, node int, n_children int, reach double, embedding array<double>"
)


@dataclass(frozen=True, kw_only=True)
class TreeConfig:
    """Sampling and size limits for fitting a k-means tree.

    One in ``rows_per_draw`` rows is sampled by id hash, and each fit uses at most about ``sample_rows`` rows. A node
    has up to ``branching`` children, and a leaf holds up to ``leaf_rows`` training rows. Every task loads the centroids,
    so subtrees are added only while these fit in ``max_tree_bytes``; beyond that, leaves grow larger.
    """

    sample_rows: int = 32_768
    branching: int = 32
    leaf_rows: int = 24
    rows_per_draw: int = 16
    max_tree_bytes: int = 64 << 20


def fit_tree(df: DataFrame, config: TreeConfig = TreeConfig()) -> KMeansTree:
    """Fit a tree on a non-empty DataFrame with unique ``vec_id`` and finite, equal-length ``embedding`` vectors."""
    root_sample = to_embedding_matrix(collect_sample(df, config.sample_rows))
    n_rows = df.count()
    max_nodes = config.max_tree_bytes // root_sample[0].nbytes
    # Leaves end up about half full, and internal nodes also count towards the node limit.
    n_sampled = min(n_rows / config.rows_per_draw, max_nodes * config.leaf_rows / 3)
    tree = KMeansTree.fit(
        root_sample,
        config.branching,
        config.leaf_rows,
        weight=max(n_sampled / len(root_sample), 1),
    )
    sampled_df = df.filter(_deterministic_uniform("draw") < n_sampled / n_rows)
    n_processed = 0
    while n_processed < len(tree.children):
        subtrees = _fit_subtrees(
            tree, sampled_df, n_processed, max_nodes - len(tree.children), config
        )
        tree, n_processed = tree.grafted(subtrees), len(tree.children)
    return tree


def collect_sample(df: DataFrame, size: int) -> pa.Table:
    return sample_by_hash(df, F.xxhash64("vec_id"), size).toArrow()


def to_embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        flatten_lists(table["embedding"])[0]
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def assign_leaf(tree: KMeansTree) -> Column:
    @F.arrow_udf("int")
    def find_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(
            tree.leaves_of(to_embedding_matrix(pa.table({"embedding": vectors})))
        )

    return find_leaves("embedding")


def _fit_subtrees(
    tree: KMeansTree,
    sampled_df: DataFrame,
    first_leaf: int,
    node_budget: int,
    config: TreeConfig,
) -> dict[int, KMeansTree]:
    """Fit a subtree per oversized leaf from ``first_leaf`` on. Return none if together they exceed ``node_budget``."""
    schema = ddl_to_arrow_schema(_NODES_SCHEMA)

    def fit_subtree(sample: pa.Table) -> pa.Table:
        leaf = sample["leaf"][0].as_py()
        weight = sample["count"][0].as_py() / len(sample)
        subtree = KMeansTree.fit(
            to_embedding_matrix(sample.sort_by("vec_id")),
            config.branching,
            config.leaf_rows,
            leaf,
            weight,
        )
        n_nodes, dim = subtree.centres.shape
        centroids = to_list_array(subtree.centres.ravel(), dim * np.arange(n_nodes + 1))
        n_children = [len(children) for children in subtree.children]
        return pa.table(
            [
                [leaf] * n_nodes,
                list(range(n_nodes)),
                n_children,
                subtree.reach,
                centroids,
            ],
            schema=schema,
        )

    with scratch_tables(sampled_df.sparkSession) as materializer:
        assigned = materializer(
            sampled_df.withColumn("leaf", assign_leaf(tree))
        ).filter(F.col("leaf") >= first_leaf)
        oversized_leaves = (
            assigned.groupBy("leaf")
            .count()
            .filter(F.col("count") > 2 * config.leaf_rows)
        )
        if oversized_leaves.isEmpty():
            return {}
        with_counts = assigned.join(broadcast_if_small(oversized_leaves), "leaf")
        samples = with_counts.filter(
            _deterministic_uniform("fit") * F.col("count") < config.sample_rows
        )
        nodes = materializer(
            samples.groupBy("leaf").applyInArrow(fit_subtree, _NODES_SCHEMA)
        )
        if nodes.count() > node_budget:
            return {}
        sorted_nodes = nodes.toArrow().sort_by(
            [("leaf", "ascending"), ("node", "ascending")]
        )
    leaves = sorted_nodes["leaf"].to_numpy()
    leaf_offsets = run_offsets(leaves)
    return {
        int(leaves[start]): _build_tree(sorted_nodes[start:stop])
        for start, stop in zip(leaf_offsets[:-1], leaf_offsets[1:])
    }


def _build_tree(nodes: pa.Table) -> KMeansTree:
    """Rebuild a tree from nodes in breadth-first order, where each node's children follow the previous node's."""
    child_offsets = (1 + lengths_to_offsets(nodes["n_children"].to_numpy())).tolist()
    return KMeansTree(
        to_embedding_matrix(nodes),
        nodes["reach"].to_numpy(),
        list(map(range, child_offsets[:-1], child_offsets[1:])),
    )


def _deterministic_uniform(salt: str) -> Column:
    """Hash the row id and ``salt`` to a uniform value between 0 and 1, so a retried task samples the same rows."""
    return F.xxhash64("vec_id", F.lit(salt)) / 2.0**64 + 0.5
