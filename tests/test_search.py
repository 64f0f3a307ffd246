"""Tests for text encoders, question search and approximate nearest neighbour search against brute-force results."""

import shutil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from prodrome.models.hyperplanes import DirectionVectors
from prodrome.models.postings import QuestionPostings
from prodrome.models.questions import QuestionIndex
from prodrome.operators import neighbours
from prodrome.operators.encoders import Encoder, SentenceEncoder
from prodrome.operators.neighbours import SearchConfig, find_nearest_neighbours
from prodrome.runtime import scratch_tables, create_local_dataframe
from tests import clinic
from tests.support import assert_same_rows

WORDS = clinic.SYMPTOM_WORDS + clinic.SITE_WORDS


class FakeWordEncoder(Encoder):
    """Fake encoder that multi-hot encodes text over the clinic vocabulary, zero-padded to 32 dimensions."""

    name = "words"

    def encode(self, df, fitted_state):
        indicators = [F.col("text").contains(word).cast("float") for word in WORDS]
        return df.withColumn(
            "vector",
            F.array(*indicators, *[F.lit(0).cast("float")] * (32 - len(WORDS))),
        )


def write_complaints_dir(data_dir, complaints):
    # The complaints are synthetic test data.
    visits = [
        {"consultation_id": i, "started_at": clinic.START_TIME, "complaint": c}
        for i, c in enumerate(complaints)
    ]
    return clinic.write_data_dir(data_dir, consultations=visits)


SPARSE_ROWS = st.lists(
    st.lists(st.sampled_from([0.0, 0.0, 0.0, 1.0, 2.5]), min_size=5, max_size=5),
    max_size=9,
)


@given(SPARSE_ROWS, SPARSE_ROWS, st.integers(1, 10))
@settings(deadline=None, database=None)
def test_postings_ranking_matches_dense_index(questions, complaints, count):
    def to_sparse(rows):
        indices = pa.array(
            [[i for i, value in enumerate(row) if value] for row in rows],
            pa.list_(pa.int32()),
        )
        return indices, pa.array(
            [list(filter(None, row)) for row in rows], pa.list_(pa.float32())
        )

    codes = [f"E_{i}" for i in range(len(questions))]
    expected = QuestionIndex.of(codes, np.reshape(questions, (-1, 5))).nearest(
        np.reshape(complaints, (-1, 5)), count
    )
    assert (
        QuestionPostings(codes, *to_sparse(questions)).nearest(
            *to_sparse(complaints), count
        )
        == expected
    )


def message(*fields):
    """Serialize ``(field_number, value)`` pairs as protobuf, with just enough support for a minimal ONNX file."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(*field) for field in fields)


def write_sentence_model(model_dir, embeddings):
    """Write a stub ONNX model that looks up tokens in ``embeddings`` and a tokenizer that truncates to four tokens."""
    tokenizers = pytest.importorskip("tokenizers")
    pytest.importorskip("onnxruntime")
    vocabulary = {word: token_id for token_id, word in enumerate(["[UNK]", *WORDS])}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(4)
    model_dir.mkdir()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    def make_value_info(name, element_type):
        return message((1, name), (2, message((1, message((1, element_type))))))

    float32, int64 = 1, 7
    weights = message(
        *((1, dim) for dim in embeddings.shape),
        (2, float32),
        (8, b"table"),
        (9, embeddings.tobytes()),
    )
    gather_node = message(
        (1, b"table"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
    )
    io_fields = (11, make_value_info(b"input_ids", int64)), (
        12,
        make_value_info(b"tokens", float32),
    )
    graph = message((1, gather_node), (2, b"lookup"), (5, weights), *io_fields)
    (model_dir / "model.onnx").write_bytes(
        message((1, 8), (7, graph), (8, message((2, 13))))
    )
    return str(model_dir)


def test_driver_local_model_is_distributed_to_executors(spark, tmp_path):
    embeddings = (
        np.random.default_rng(1).normal(size=(len(WORDS) + 1, 6)).astype(np.float32)
    )
    encoder = SentenceEncoder(write_sentence_model(tmp_path / "model", embeddings))
    texts_df = create_local_dataframe(spark, [["pain"]], "text string")
    n_archives = len(spark.sparkContext.listArchives)
    encoded_df = encoder.encode(texts_df, {}).union(encoder.encode(texts_df, {}))
    shutil.rmtree(tmp_path / "model")
    np.testing.assert_allclose(
        [row.vector for row in encoded_df.collect()], embeddings[[1, 1]], atol=1e-6
    )
    assert len(spark.sparkContext.listArchives) == n_archives + 1


def compute_neighbour_recall(result_pdf, vectors, count=10):
    """Validate the distances, ranks and uniqueness of ``result_pdf`` and return its recall against exact search."""
    ids = sorted(vectors)
    unit_vectors = np.array(
        [vectors[vector_id] for vector_id in ids], dtype=np.float32
    ).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    distances = (1 - unit_vectors @ unit_vectors.T).round(9)
    np.fill_diagonal(distances, np.inf)
    count = min(count, len(ids) - 1)
    kth_distance = np.sort(distances, axis=1)[:, count - 1]

    result_pdf = result_pdf.sort_values(["id", "distance", "neighbour_id"])
    query_idx = np.searchsorted(ids, result_pdf.id)
    neighbour_idx = np.searchsorted(ids, result_pdf.neighbour_id)
    np.testing.assert_allclose(
        result_pdf.distance, distances[query_idx, neighbour_idx], atol=2e-9
    )
    assert (
        result_pdf.groupby("id").cumcount() + 1 == result_pdf.place
    ).all() and result_pdf.place.max() <= count
    assert not result_pdf.duplicated(["id", "neighbour_id"]).any()
    return (result_pdf.distance <= kth_distance[query_idx] + 2e-9).sum() / (
        count * len(ids)
    )


def test_search_handles_unclustered_data_duplicate_vectors_and_small_buckets(spark):
    random_vectors = np.random.default_rng(1).normal(size=(1000, 16)).tolist()
    vectors = dict(
        enumerate(
            random_vectors
            + [[x * 2 ** (i % 9) for x in random_vectors[0]] for i in range(500)]
        )
    )
    points_df = create_local_dataframe(
        spark, vectors.items(), "id bigint, vector array<float>"
    )
    result_df = find_nearest_neighbours(
        points_df, 16, 10, SearchConfig(bucket_rows=100)
    )
    result_pdf = result_df.toPandas()
    assert compute_neighbour_recall(result_pdf, vectors) >= 0.85
    assert sorted(result_pdf.neighbour_id[result_pdf.id == 1499]) == [
        0,
        *range(1000, 1009),
    ]
    assert_same_rows(
        result_df,
        find_nearest_neighbours(
            points_df.repartition(3), 16, 10, SearchConfig(bucket_rows=100)
        ),
    )


def test_near_duplicates_get_their_exact_neighbours(spark):
    vectors = {i: [1.0, i * 2e-4] for i in range(40)}
    points_df = create_local_dataframe(
        spark, vectors.items(), "id bigint, vector array<float>"
    )
    assert (
        compute_neighbour_recall(
            find_nearest_neighbours(points_df, 2, 2).toPandas(), vectors, count=2
        )
        == 1
    )


def make_skewed_vectors(n_clustered, n_background, n_dims, noise=1e-2):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=n_dims) + noise * rng.normal(size=(n_clustered, n_dims))
    return np.vstack(
        [cluster, rng.normal(size=(n_background, 3)) @ rng.normal(size=(3, n_dims))]
    ).astype(np.float32)


def make_nodes_table(vectors):
    ids = np.arange(len(vectors))
    return pa.table(
        {"vector": list(vectors.astype(float)), "id": ids, "ids": list(ids[:, None])}
    )


def test_recall_holds_for_large_cluster_of_near_duplicates(spark):
    vectors = make_skewed_vectors(30_000, 10_000, 32)
    result = find_nearest_neighbours(
        spark.createDataFrame(make_nodes_table(vectors)), 32, 10
    )
    result = (
        result.where("id < 500")
        .orderBy("id", "place")
        .toPandas()
        .distance.to_numpy()
        .reshape(500, 10)
    )
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    kth_distance = np.partition(1 - unit_vectors[:500] @ unit_vectors.T, 10, axis=1)[
        :, [10]
    ].round(9)
    assert (result <= kth_distance).mean() >= 0.9


@pytest.mark.parametrize("noise", [1e-3, 0])
@pytest.mark.parametrize("size", [2000, 16_000])
def test_bucket_size_is_bounded_regardless_of_cluster_size(size, noise):
    rows = np.arange(size + 50)
    directions = DirectionVectors(
        make_nodes_table(make_skewed_vectors(size, 50, 8, noise)), 8
    )
    buckets = list(directions.split(rows, rows, 64, np.random.default_rng(0)))
    assert sorted(np.concatenate(buckets)) == list(rows) and all(
        16 <= len(bucket) <= 64 for bucket in buckets
    )


def test_cells_respect_row_limit_and_neighbour_expansion_improves_recall(spark):
    nodes_df = spark.createDataFrame(
        make_nodes_table(make_skewed_vectors(3000, 100, 6, 1e-3))
    )
    with scratch_tables(spark) as checkpoint:
        cells_df = checkpoint(
            neighbours._partition_into_cells(
                nodes_df, range(2), 6, SearchConfig(cell_rows=40), checkpoint
            )
        )
        cell_sizes = cells_df.groupBy("cell").count().toPandas()["count"]
        assert (
            cell_sizes.sum() == 2 * 3100
            and cell_sizes.max() <= 40
            and cell_sizes.median() >= 15
        )

        ground_truth_df = checkpoint(
            neighbours._compute_sample_ground_truth(nodes_df, 6, 11, 100)
        )
        initial_df = checkpoint(
            neighbours._best(neighbours._search_cells(cells_df, 6, 11, 40), 11)
        )
        refined_df = neighbours._best(
            initial_df.union(
                neighbours._search_neighbourhoods(nodes_df, initial_df, 6, 11)
            ),
            11,
        )
        avg_hits = F.avg(
            F.size(
                F.filter("found.distance", lambda distance: distance <= F.col("reach"))
            )
        )
        before, after = (
            df.join(ground_truth_df, "id").agg(avg_hits).first()[0]
            for df in (initial_df, refined_df)
        )
        assert after > before + 1.5


def test_search_raises_when_target_recall_is_not_met(spark):
    points_df = spark.createDataFrame(make_nodes_table(make_skewed_vectors(900, 0, 32)))
    with pytest.raises(RuntimeError, match="recall"):
        find_nearest_neighbours(
            points_df, 32, 10, SearchConfig(recall=0.999, bucket_rows=2, max_tables=1)
        )


@pytest.mark.parametrize("size", [0, 1])
def test_empty_or_single_row_input_returns_no_neighbours(spark, size):
    assert find_nearest_neighbours(
        create_local_dataframe(
            spark, [(1, [1.0])][:size], "id bigint, vector array<float>"
        ),
        1,
        3,
    ).isEmpty()
