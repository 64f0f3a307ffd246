"""Approximate nearest neighbour search by inner product, using a k-means tree with leaves sharded across the cluster.

The tree scales with the table (see ``tree_fitting``) and is sent to every task. Each row is assigned to a leaf, and the
leaves are partitioned into equal-sized shards, so a leaf with many duplicates spans several. Each query traverses the
tree in best-bin-first order and is routed to the shards of the leaves it visits. The number of leaf visits is
calibrated against an exact search on a sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.functions.basics import typed_literal
from prodrome.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from prodrome.llm.corpus import ddl_to_arrow_schema
from prodrome.llm.kmeans_tree import KMeansTree
from prodrome.llm.tree_fitting import (
    TreeConfig,
    fit_tree,
    assign_leaf,
    to_embedding_matrix,
    collect_sample,
)
from prodrome.operators.relational import broadcast_if_small
from prodrome.runtime import materialize, scratch_tables, create_local_dataframe

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"
_QUERY_BATCH_SIZE = 256
_TRAVERSALS_PER_TASK = 8192
_PROBE_GROWTH_FACTOR = 1.1
_ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class SearchConfig(TreeConfig):
    """Search parameters, plus the ``TreeConfig`` for the tree, which is fitted on samples but indexes all rows.

    The number of leaf visits increases until ``calibration_queries`` sampled queries reach ``target_recall``. Each task
    searches ``shard_rows`` rows for ``block_queries`` queries.
    """

    target_recall: float = 0.95
    calibration_queries: int = 256
    shard_rows: int = 8192
    block_queries: int = 2048


@dataclass(frozen=True)
class SearchResult:
    """Nearest neighbours, the minimum number of leaves visited per query, and calibration metrics.

    ``rows_scored`` is the mean number of rows in the leaves visited by a calibration query.
    """

    neighbours: DataFrame
    leaf_visits: int
    recall: float
    rows_scored: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> SearchResult:
    """Find the ``k`` vectors with the largest inner product for each query, or all of them if there are fewer.

    Both inputs have ``vec_id`` and ``embedding`` columns, and a query never matches the row with its own id. Scores are
    exact in double precision, and ties go to the smaller id. Rows are dropped if the id is null or the vector is null,
    empty or zero, contains a null or non-finite value, or differs from the most common dimension in ``vectors``.
    Duplicate ids resolve to the smallest vector. If either input is empty, so is the result.
    """
    if k < 1 or not 0 < config.target_recall <= 1:
        raise ValueError("k must be positive, and target_recall above 0 and at most 1")
    spark = vectors.sparkSession
    empty_result = SearchResult(
        create_local_dataframe(spark, [], NEIGHBOURS_SCHEMA), 0, 1.0, 0.0
    )
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    most_common_dim = (
        vectors.groupBy(F.size("embedding").alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if most_common_dim is None:
        return empty_result
    with scratch_tables(spark) as materializer:
        vectors, queries = (
            materializer(_deduplicate_vectors(df, most_common_dim["width"]))
            for df in (vectors, queries)
        )
        sampled_queries = collect_sample(queries, config.calibration_queries)
        if not sampled_queries.num_rows:
            return empty_result
        tree = fit_tree(vectors, config)
        index = materializer(vectors.withColumn("leaf", assign_leaf(tree)))
        leaf_counts = dict(index.groupBy("leaf").count().collect())
        leaf_sizes = np.array(
            [leaf_counts.get(node, 0) for node in range(len(tree.children))]
        )

        leaf_visits, recall, visit_rates = _calibrate(
            tree, index, sampled_queries, k, config
        )
        shard_rows = math.ceil(
            leaf_sizes.sum() / math.ceil(leaf_sizes.sum() / config.shard_rows)
        )
        probes = materializer(
            _build_probes(queries, tree, leaf_sizes, leaf_visits, k + 1, shard_rows)
        )
        candidates = _search_shards(
            index.withColumn("shard", _assign_shard(leaf_sizes, shard_rows)),
            probes,
            k,
            config,
        )
        neighbours = materialize(
            _best(candidates, k).select("query_id", "rank", "vec_id", "score")
        )
        return SearchResult(
            neighbours, leaf_visits, recall, float(visit_rates @ leaf_sizes)
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    with_ids = df.select(F.col("vec_id").cast("bigint"), vector).filter(
        F.col("vec_id").isNotNull()
    )
    return with_ids.filter(is_finite & F.exists(vector, lambda x: x != 0))


def _deduplicate_vectors(df: DataFrame, dim: int) -> DataFrame:
    return (
        df.filter(F.size("embedding") == dim)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _assign_shard(leaf_sizes: np.ndarray, shard_rows: int) -> Column:
    """Hash each row to a position within its leaf, then range-partition the concatenated leaves into equal shards."""
    leaf_offset, leaf_size = (
        typed_literal(values.tolist(), "array<bigint>")[F.col("leaf")]
        for values in (lengths_to_offsets(leaf_sizes), leaf_sizes)
    )
    return F.floor(
        (leaf_offset + F.pmod(F.xxhash64("vec_id", F.lit("place")), leaf_size))
        / shard_rows
    )


def _calibrate(
    tree: KMeansTree, index: DataFrame, queries: pa.Table, k: int, config: SearchConfig
) -> tuple[int, float, np.ndarray]:
    """Increase the number of leaf visits until ``queries`` reach the target recall.

    Return the number of visits, the measured recall, and the fraction of queries that search each node.
    """

    def exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), config.shard_rows):
                yield from _select_top_candidates(
                    batch[start : start + config.shard_rows], queries, k
                )

    ground_truth = _best(
        index.mapInArrow(exact_search, _CANDIDATES_SCHEMA), k
    ).toArrow()
    query_positions = {
        query_id: position
        for position, query_id in enumerate(queries["vec_id"].to_pylist())
    }
    truth_indices = (
        [
            query_positions[query_id]
            for query_id in ground_truth["query_id"].to_pylist()
        ],
        ground_truth["leaf"].to_pylist(),
    )
    traversals = [tree.best_bin_first(query) for query in to_embedding_matrix(queries)]
    visited = np.zeros((len(traversals), len(tree.children)), bool)
    leaf_visits = 0
    while True:
        next_visits = max(leaf_visits + 1, int(leaf_visits * _PROBE_GROWTH_FACTOR))
        for query_visited, traversal in zip(visited, traversals):
            query_visited[list(islice(traversal, next_visits - leaf_visits))] = True
        leaf_visits = next_visits
        recall = float(visited[truth_indices].mean()) if ground_truth.num_rows else 1.0
        if recall >= config.target_recall:
            return leaf_visits, recall, visited.mean(axis=0)


def _build_probes(
    queries: DataFrame,
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    leaf_visits: int,
    min_rows: int,
    shard_rows: int,
) -> DataFrame:
    """Return one row per query and shard with the ``leaves`` to search. Traversal continues until ``min_rows`` is met."""
    leaf_offsets = lengths_to_offsets(leaf_sizes)
    size_by_leaf = leaf_sizes.tolist()
    first_shard = leaf_offsets[:-1] // shard_rows
    n_shards = np.where(
        leaf_sizes > 0, (leaf_offsets[1:] - 1) // shard_rows - first_shard + 1, 0
    )

    def select_leaves(query: np.ndarray) -> list[int]:
        leaves, n_rows = [], 0
        for leaf in tree.best_bin_first(query):
            leaves.append(leaf)
            n_rows += size_by_leaf[leaf]
            if len(leaves) >= leaf_visits and n_rows >= min_rows:
                break
        return sorted(leaves)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                query_batch = batch[start : start + _QUERY_BATCH_SIZE]
                leaf_ids, offsets = flatten_lists(
                    pa.array(
                        map(select_leaves, to_embedding_matrix(query_batch)),
                        pa.list_(pa.int32()),
                    )
                )
                shard_counts = n_shards[leaf_ids]
                query_indices = np.repeat(offsets_to_row_indices(offsets), shard_counts)
                shard_ids = concat_ranges(first_shard[leaf_ids], shard_counts)
                probe_offsets = run_offsets(query_indices, shard_ids)
                probes = query_batch.take(
                    query_indices[probe_offsets[:-1]]
                ).append_column("shard", pa.array(shard_ids[probe_offsets[:-1]]))
                yield probes.append_column(
                    "leaves",
                    to_list_array(
                        np.repeat(leaf_ids.to_numpy(), shard_counts), probe_offsets
                    ),
                )

    query_schema = ", ".join(f"{name} {dtype}" for name, dtype in queries.dtypes)
    # Traversal costs far more than reading a query, so derive the partition count from the number of queries.
    n_partitions = max(
        math.ceil(queries.count() / _TRAVERSALS_PER_TASK),
        queries.sparkSession.sparkContext.defaultParallelism,
    )
    return queries.repartition(n_partitions).mapInArrow(
        route_queries, f"{query_schema}, shard bigint, leaves array<int>"
    )


def _search_shards(
    index: DataFrame, probes: DataFrame, k: int, config: SearchConfig
) -> DataFrame:
    """Return the top ``k`` rows per probe. Shards are replicated per query block to avoid skew from hot shards."""
    n_blocks = F.ceil(F.count("*") / config.block_queries).alias("n_blocks")
    blocks_per_shard = broadcast_if_small(probes.groupBy("shard").agg(n_blocks))
    query_blocks = probes.join(blocks_per_shard, "shard").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("n_blocks"))
    )
    shard_replicas = index.join(blocks_per_shard, "shard").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    schema = ddl_to_arrow_schema(_CANDIDATES_SCHEMA)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            (
                _select_top_candidates(shard.sort_by("leaf"), block, k)
                if len(shard)
                else []
            ),
            schema,
        )

    grouped = [
        df.drop("n_blocks").groupBy("shard", "block")
        for df in (shard_replicas, query_blocks)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(search, _CANDIDATES_SCHEMA)


def _select_top_candidates(
    rows: pa.Table | pa.RecordBatch, queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` rows per query, restricted to the query's ``leaves`` if that column is present."""
    vectors = to_embedding_matrix(rows)
    row_ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    max_norm = np.linalg.norm(vectors, axis=1).max()
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries[start : start + _QUERY_BATCH_SIZE]
        query_vectors, query_ids = (
            to_embedding_matrix(query_batch),
            query_batch["vec_id"].to_numpy(),
        )
        is_exact = "leaves" not in query_batch.schema.names
        scores = (
            query_vectors @ vectors.T
            if is_exact
            else _score_leaves(query_vectors, query_batch["leaves"], vectors, leaves)
        )
        scores[query_ids[:, None] == row_ids] = -np.inf

        # Matrix multiplication rounds differently across rows, so rescore potential ties in a fixed summation order.
        kth_score = np.partition(scores, -min(k, len(rows)), axis=1)[
            :, -min(k, len(rows))
        ]
        margin = _ROUNDING_MARGIN * max_norm * np.linalg.norm(query_vectors, axis=1)
        query_indices, row_indices = np.nonzero(
            (scores >= (kth_score - margin)[:, None]) & (scores > -np.inf)
        )
        exact_scores = sum(
            query_vectors[query_indices, axis] * vectors[row_indices, axis]
            for axis in range(vectors.shape[1])
        )
        order = np.lexsort((row_ids[row_indices], -exact_scores, query_indices))
        top_k = order[concat_ranges(0, np.bincount(query_indices)) < k]
        columns = (
            query_ids[query_indices[top_k]],
            row_ids[row_indices[top_k]],
            exact_scores[top_k],
            leaves[row_indices[top_k]],
        )
        yield pa.record_batch(list(columns), ["query_id", "vec_id", "score", "leaf"])


def _score_leaves(
    queries: np.ndarray,
    query_leaves: pa.ChunkedArray,
    vectors: np.ndarray,
    vector_leaves: np.ndarray,
) -> np.ndarray:
    """Score ``vectors`` (sorted by leaf) against only the queries that visit their leaf. Other scores are ``-inf``."""
    leaf_ids, offsets = flatten_lists(query_leaves)
    order = np.argsort(leaf_ids.to_numpy(), kind="stable")
    leaf_ids = leaf_ids.to_numpy()[order]
    query_indices = offsets_to_row_indices(offsets)[order]
    scores = np.full((len(queries), len(vectors)), -np.inf)
    leaf_offsets = run_offsets(leaf_ids)
    for start, stop in zip(leaf_offsets[:-1], leaf_offsets[1:]):
        leaf_slice = slice(
            *np.searchsorted(vector_leaves, [leaf_ids[start], leaf_ids[start] + 1])
        )
        scores[query_indices[start:stop], leaf_slice] = (
            queries[query_indices[start:stop]] @ vectors[leaf_slice].T
        )
    return scores


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
