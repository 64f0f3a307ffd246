"""Cluster near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

1. Subset signatures from ``segments`` rule out most documents. The remaining ones are deduplicated by word sequence.
2. Each text selects the inverted lists that are cheapest to probe and uses the smallest id in them as its *anchor*.
   This co-locates near duplicates regardless of how many lists they share.
3. ``verification`` computes the exact similarity between the texts of anchors that match through the lists.
4. It emits only link counts and one edge per text, from which the connected components are built.

Document pairs are never materialized as rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.llm.blocks import (
    BLOCK_BYTES,
    add_up,
    pack_blocks,
    aggregate_blocks_by_key,
)
from prodrome.llm.components import find_connected_components
from prodrome.llm.corpus import (
    KEY_TYPE,
    semi_join_docs,
    doc_id_from_key,
    document_key,
    select_keyed_texts,
    small_batches,
    anti_join_docs,
)
from prodrome.llm.segments import ProbeAllocator, CandidatePrefilter, Similarity
from prodrome.llm.verification import SHINGLES_PER_CELL, compute_verified_links
from prodrome.operators.relational import salted_join, union_by_name
from prodrome.runtime import Materializer, materialize, scratch_tables

_SCREENED_SCHEMA = f"key {KEY_TYPE}, n_shingles bigint, text string"
_ALLOCATED_SCHEMA = (
    f"key {KEY_TYPE}, digest binary, copies bigint, n_shingles bigint, text string, anchor bigint, "
    "probes array<bigint>, postings array<bigint>"
)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
    cell_shingles: int = SHINGLES_PER_CELL,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``is_first`` per row of ``docs``.

    ``n_links`` is the number of other rows a row is linked to, including its exact duplicates. ``component_id`` is the
    smallest id in the connected component, null only if all its ids are null, and ``is_first`` flags the document with
    that id. A text without words has no shingles and no links. ``block_bytes`` and ``cell_shingles`` control task size
    and never affect the result.
    """
    with small_batches(docs.sparkSession), scratch_tables(
        docs.sparkSession
    ) as materializer:
        with scratch_tables(docs.sparkSession) as temp_materializer:
            blocks = temp_materializer(
                pack_blocks(select_keyed_texts(docs), block_bytes)
            )
            screened = aggregate_blocks_by_key(
                blocks,
                partial(CandidatePrefilter, similarity=similarity),
                add_up,
                _SCREENED_SCHEMA,
            )
            hashed_docs = materializer(
                screened.withColumn("digest", F.unhex(F.sha2("text", 256)))
            )
            # No downstream table is larger than the corpus, so more tasks than blocks would only produce small files.
            n_tasks = max(blocks.count(), 1)
        candidate_docs = hashed_docs.filter(F.col("digest").isNotNull())
        distinct_texts = candidate_docs.groupBy("digest", "text").agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
        # Use smaller blocks: deletion signatures produce several times as many entries per byte as subset signatures.
        blocks = materializer(
            pack_blocks(distinct_texts.coalesce(n_tasks), block_bytes // 4)
        )
        texts = materializer(
            aggregate_blocks_by_key(
                blocks,
                partial(ProbeAllocator, similarity=similarity),
                ProbeAllocator.combine,
                _ALLOCATED_SCHEMA,
            )
        )

        candidate_texts = texts.filter(F.size("probes") > 0).drop("digest")
        verified_links = compute_verified_links(
            candidate_texts,
            similarity,
            cell_shingles,
            lambda df: materializer(df.coalesce(n_tasks)),
        )
        return materialize(
            _assign_clusters(
                hashed_docs,
                _cluster_distinct_texts(texts, verified_links, materializer),
            ).coalesce(n_tasks)
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, plus all rows without links.

    If several rows share that id and text, keep the one with the smallest JSON representation.
    """
    linked_docs = cluster_near_duplicates(docs, similarity).filter(F.col("n_links") > 0)
    duplicate_keys = (
        linked_docs.filter("is_first").groupBy("key").count().filter(F.col("count") > 1)
    )
    unique_docs = anti_join_docs(
        docs,
        linked_docs.filter(~F.col("is_first"))
        .select("key")
        .union(duplicate_keys.select("key"))
        .distinct(),
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    exact_duplicates = semi_join_docs(docs, duplicate_keys)
    row = F.struct("*")
    deduplicated = exact_duplicates.groupBy(document_key(exact_duplicates)).agg(
        F.min_by(row, F.to_json(row)).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _cluster_distinct_texts(
    texts: DataFrame, verified_links: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return each distinct text's ``digest``, the ``root`` of its component, and the ``n_links`` of each copy."""
    roots = find_connected_components(
        verified_links.filter(F.col("key") != F.col("root")).select("key", "root"),
        materializer,
    )
    link_counts = verified_links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    joined = texts.join(link_counts, "key", "left").join(roots, "key", "left")
    return joined.select(
        "digest", F.coalesce("root", "key").alias("root"), n_links.alias("n_links")
    )


def _assign_clusters(docs: DataFrame, text_clusters: DataFrame) -> DataFrame:
    """Assign candidate rows (non-null ``digest``) to their text's cluster; every other row is a singleton cluster."""
    docs = docs.drop("text")
    is_candidate = F.col("digest").isNotNull()
    root = F.coalesce("root", "key")
    candidates = salted_join(
        docs.filter(is_candidate), text_clusters, "digest", spread_by="key"
    )
    return union_by_name([candidates, docs.filter(~is_candidate)]).select(
        "key",
        doc_id_from_key("key").alias("doc_id"),
        "n_shingles",
        doc_id_from_key(root).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (root == F.col("key")).alias("is_first"),
    )
