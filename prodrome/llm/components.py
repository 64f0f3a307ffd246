"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.llm.arrays import whole
from prodrome.operators.relational import salted_join
from prodrome.runtime import Materializer

EDGES_PER_TASK = 500_000


def label_components(
    n_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each vertex of an in-memory graph with the smallest vertex in its connected component."""
    roots = np.arange(n_vertices)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def find_connected_components(
    edges: DataFrame, materializer: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each document ``key`` to the smallest key in its connected component, returned as ``root``.

    ``edges`` must be materialized, with each row linking a ``key`` to a smaller ``root``. The smallest key of a
    component has no output row. Each iteration contracts every partition of edges into star graphs, then applies
    pointer jumping to move each edge to its root's root. The edge count never grows, and edges are partitioned by
    their larger endpoint, so the centre of a large star does not cause skew.
    """
    while n_edges := edges.count():
        partition_id = F.pmod(
            F.xxhash64("key"), F.lit(math.ceil(n_edges / edges_per_task))
        )
        star_edges = materializer(
            edges.withColumn("share", partition_id)
            .groupBy("share")
            .applyInArrow(_to_star_edges, edges.schema)
        )
        min_roots = star_edges.groupBy(F.col("key").alias("root")).agg(
            F.min("root").alias("next"), F.count("*").alias("n")
        )
        unconverged = min_roots.filter(F.col("n") > 1).union(
            min_roots.join(star_edges.select("root").distinct(), "root")
        )
        if not unconverged.count():
            return star_edges
        with_next_root = salted_join(star_edges, min_roots, "root", "key", "left")
        edges = materializer(
            with_next_root.select("key", F.coalesce("next", "root").alias("root"))
        )
    return edges


def _to_star_edges(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays([whole(edges["key"]), whole(edges["root"])])
    _, first_indices, vertex_ids = np.unique(
        np.column_stack(endpoints.flatten()),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    roots = label_components(len(first_indices), *np.split(vertex_ids.ravel(), 2))
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "key": endpoints.take(first_indices[non_roots]),
            "root": endpoints.take(first_indices[roots[non_roots]]),
        }
    )
