"""Tests for approximate nearest neighbour search with a k-means tree, using exact search as ground truth."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from prodrome.llm import queries
from prodrome.llm.kmeans_tree import KMeansTree
from prodrome.llm.tree_fitting import TreeConfig, fit_tree
from prodrome.llm.vector_search import SearchConfig, find_nearest_neighbours
from prodrome.runtime import create_local_dataframe
from tests.support import to_rows, read_table_rows


def make_vectors_df(spark, rows):
    df = create_local_dataframe(spark, rows, "vec_id bigint, embedding array<float>")
    return df.withColumns(
        {name: F.lit(0) for name in ("leaf", "shard", "score", "rank")}
    )


def recall(results, vectors, query_ids, k):
    """Validate the scores and ranking of the results, then return recall@k against an exact search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    hits = 0
    for query_id in query_ids:
        scores = dict(zip(ids.tolist(), (matrix * matrix[ids == query_id]).sum(axis=1)))
        neighbours = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=lambda row: row["rank"],
        )
        assert [row["rank"] for row in neighbours] == list(range(1, k + 1))
        assert [row["score"] for row in neighbours] == pytest.approx(
            [scores[row["vec_id"]] for row in neighbours], abs=1e-12
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row["score"], row["vec_id"])
        )
        ground_truth = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        hits += len(set(ground_truth) & {row["vec_id"] for row in neighbours})
    return hits / (k * len(query_ids))


def make_clustered_vectors(n_rows):
    """Generate unit vectors in clusters of about 40."""
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(n_rows // 40, 8))[rng.integers(0, n_rows // 40, n_rows)]
    matrix += 0.03 * rng.normal(size=matrix.shape)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_best_bin_first_visits_every_leaf_once():
    sample = np.random.default_rng(0).normal(size=(500, 8))
    tree = KMeansTree.fit(
        np.vstack([sample, np.ones((200, 8))]), branching=4, leaf_rows=10
    )
    assert sorted(tree.best_bin_first(sample[0])) == [
        node for node, children in enumerate(tree.children) if not children
    ]
    assert not any(tree.children[leaf] for leaf in tree.leaves_of(sample))


def test_search_visits_few_leaves_for_unnormalized_clusters_with_duplicates(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)]
    matrix = (centres + 0.2 * rng.normal(size=(3000, 16))) * rng.uniform(
        0.5, 2, (3000, 1)
    )
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    config = SearchConfig(
        sample_rows=1500,
        calibration_queries=100,
        branching=8,
        leaf_rows=12,
        shard_rows=200,
        block_queries=40,
    )
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, config
    )
    assert result.recall >= 0.95 and result.leaf_visits < 40
    assert (
        recall(
            to_rows(result.neighbours), dict(enumerate(matrix)), range(0, 3000, 10), 10
        )
        >= 0.9
    )


def test_rows_scored_per_query_grow_sublinearly_with_table_size(spark):
    config = SearchConfig(
        sample_rows=300,
        calibration_queries=100,
        branching=8,
        leaf_rows=16,
        rows_per_draw=2,
    )
    small_df, large_df = (
        make_vectors_df(spark, enumerate(make_clustered_vectors(n_rows).tolist()))
        for n_rows in (2000, 32_000)
    )
    small_result = find_nearest_neighbours(
        small_df, small_df.filter("vec_id % 20 = 0"), 10, config
    )
    large_result = find_nearest_neighbours(
        large_df, large_df.filter("vec_id % 200 = 0"), 10, config
    )
    assert large_result.rows_scored < 3 * small_result.rows_scored
    assert (
        recall(
            to_rows(large_result.neighbours),
            dict(enumerate(make_clustered_vectors(32_000))),
            range(0, 32_000, 200),
            10,
        )
        >= 0.9
    )


def test_fit_tree_is_partition_independent_stops_at_duplicates_and_respects_size_limit(
    spark,
):
    matrix = make_clustered_vectors(3000)
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    config = TreeConfig(sample_rows=200, branching=4, leaf_rows=8, rows_per_draw=1)
    tree = fit_tree(vectors_df, config)
    repartitioned_tree = fit_tree(vectors_df.repartition(3), config)
    assert tree.children == repartitioned_tree.children and np.array_equal(
        tree.centres, repartitioned_tree.centres
    )
    assert sorted(tree.best_bin_first(matrix[1])) == [
        node for node, children in enumerate(tree.children) if not children
    ]
    *other_leaf_sizes, duplicate_leaf_size = np.sort(
        np.bincount(tree.leaves_of(matrix.astype(np.float32)))
    )
    assert max(other_leaf_sizes) <= 2 * config.leaf_rows and duplicate_leaf_size >= 1000
    assert (
        fit_tree(vectors_df, replace(config, max_tree_bytes=16_000)).centres.nbytes
        <= 16_000
        < tree.centres.nbytes
    )


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (2, [9.0, 9.0]),
        (3, [-1.0, 0.5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    result = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 1 OR vec_id >= 10"),
        20,
        SearchConfig(leaf_rows=1),
    )
    assert sorted(map(tuple, result.neighbours.collect())) == [
        (1, 1, 2, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 3, -1.0),
    ]


def test_returns_no_neighbours_for_empty_inputs_or_self_match_only(spark):
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert (
            find_nearest_neighbours(vectors_df, queries_df, 3).neighbours.collect()
            == []
        )


def test_embedding_neighbours_meets_recall_target(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(large_dir, "embeddings")
    }
    result_df = queries.embedding_neighbours(spark, large_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            to_rows(result_df),
            vectors,
            [vec_id for vec_id in vectors if vec_id % 20 == 0],
            20,
        )
        >= 0.9
    )
