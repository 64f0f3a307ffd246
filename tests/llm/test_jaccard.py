"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from prodrome.llm import jaccard, queries, verification
from prodrome.llm.segments import Similarity
from tests.llm.corpora import (
    make_corpus,
    edited,
    plain_words,
    make_random_words,
    text_of,
)
from tests.support import assert_same_rows, run_sql

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(rows, similarity):
    size = similarity.shingle_words
    doc_words = [plain_words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in doc_words
    ]

    def is_similar(left, right):
        return left and 100 * len(left & right) >= similarity.min_percent * len(
            left | right
        )

    neighbors = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if j != i and is_similar(left, right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    expected = []
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while (
            expanded := component.union(*(neighbors[j] for j in component))
        ) != component:
            component = expanded
        component_id = min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        )
        expected.append(
            dict(
                zip(
                    RESULT_COLUMNS,
                    (doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])),
                )
            )
        )
    return expected


@pytest.fixture(scope="module")
def rows():
    """Build variants around each threshold and size band, a transitive chain, a large cluster, and edge cases."""
    texts = []
    for size in (1, 2, 3, 5, 8, 11, 12, 17, 26, 40, 41, 60, 95, 140, 400):
        base = make_random_words(size, size)
        texts += [
            text_of(edited(base, seed, seed * (size // 60 + 1) // 2))
            for seed in range(8)
        ]
        texts += [
            text_of(base[: size - n_trimmed])
            for n_trimmed in (size // 10, size // 9, size // 5, size // 4)
        ]
    chain_words = make_random_words(1000, 400)
    cluster_words = make_random_words(1001, 120)
    texts += [text_of(chain_words[start : start + 100]) for start in range(0, 120, 4)]
    texts += [text_of(edited(cluster_words, seed, 1 + seed % 4)) for seed in range(120)]
    texts += [text_of(make_random_words(seed, 12, vocabulary=2)) for seed in range(40)]
    long_doc = make_random_words(1002, 30_000)
    texts += [
        text_of(long_doc),
        text_of(edited(long_doc, 0, 200)),
        text_of(long_doc[:20_000], make_random_words(1003, 10_000)),
    ]
    texts += [
        None,
        "",
        " \n",
        "Été b",
        "été b",
        "A  b\tC",
        "a b c",
        "a b c a b c a b c",
        "a\xa0b c",
    ]
    base_rows = list(
        zip(random.Random(0).sample(range(-50, 10**12), len(texts)), texts)
    )
    edge_case_id_rows = [
        (None, texts[90]),
        (None, "only null ids"),
        (base_rows[5][0], texts[150]),
    ]
    return [*base_rows, base_rows[70], base_rows[70], *edge_case_id_rows]


@pytest.mark.parametrize(
    "similarity, layout",
    [
        (Similarity(3, 90), {}),
        (Similarity(5, 80), {"block_bytes": 20_000, "cell_shingles": 4000}),
        (Similarity(1, 55), {"cell_shingles": 20_000}),
        (Similarity(2, 100), {}),
    ],
)
def test_similarity_join_matches_brute_force(spark, rows, similarity, layout):
    clusters_df = jaccard.cluster_near_duplicates(
        make_corpus(spark, rows), similarity, **layout
    )
    assert_same_rows(
        clusters_df.select(*RESULT_COLUMNS), brute_force_components(rows, similarity)
    )


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    original_compare = verification._compare

    def compare_requiring_outlier(tile, similarity):
        assert any("stray" in text for text in tile["text"].to_pylist())
        return original_compare(tile, similarity)

    monkeypatch.setattr(verification, "_compare", compare_requiring_outlier)
    template = make_random_words(0, 200)
    rows = [
        (doc_id, text_of(template[:100], [f"order{doc_id}"], template[100:]))
        for doc_id in range(3000)
    ]
    outlier = (
        3000,
        text_of(template[:50], ["stray"], template[51:150], ["stray"], template[151:]),
    )
    clusters_df = jaccard.cluster_near_duplicates(
        make_corpus(spark, [*rows, outlier]), cell_shingles=50_000
    )
    assert clusters_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 3000, 3001)
    ]


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    base = make_random_words(1, 200)
    unrelated_text = text_of(make_random_words(2, 200))
    rows = [
        (7, text_of(base)),
        (3, text_of(edited(base, 1, 2))),
        (None, text_of(base)),
        (5, unrelated_text),
        (5, unrelated_text),
    ]
    docs_df = make_corpus(spark, [*rows, (8, None), (9, ""), (10, "")])
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 5, 8, 9, 10]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_has_no_links(spark, rows):
    assert_same_rows(
        jaccard.cluster_near_duplicates(make_corpus(spark, rows)).select(
            *RESULT_COLUMNS
        ),
        brute_force_components(rows, Similarity()),
    )


def test_query_matches_reference_sql(spark, sample_dir):
    query = queries.jaccard_components
    assert_same_rows(
        query(spark, sample_dir), run_sql(sample_dir, queries.load_query_sql(query))
    )
