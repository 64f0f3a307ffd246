"""Exact many-to-many verification of Jaccard join candidates, in tasks of bounded size.

Texts with the same anchor form a *group*, which is partitioned into *cells* of bounded size. A *tile* compares one cell
with several smaller ones using a matrix product. That would be O(n^2) for an oversized group of n near-duplicates, so
its *core* is separated first: the texts so close to the group's consensus that, by the triangle inequality, every pair
is linked. A core is never compared with itself. Only non-core texts are compared with each other and with the core.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.llm.arrays import offsets_to_row_indices, run_offsets
from prodrome.llm.components import label_components
from prodrome.llm.corpus import KEY_TYPE
from prodrome.llm.segments import Similarity
from prodrome.llm.words import TokenizedTexts
from prodrome.operators.relational import (
    lookup_join,
    salted_join,
    union_by_name,
    rank_within_groups,
)
from prodrome.runtime import Materializer

SHINGLES_PER_CELL = 1 << 18

_LINKS_SCHEMA = f"key {KEY_TYPE}, root {KEY_TYPE}, n_links bigint"
# Added to each text's shingle count when sizing cells, which bounds the number of texts per cell.
_PER_TEXT_OVERHEAD = 256
_SHINGLE_BATCH_SIZE = 2048
# A group's consensus is the set of shingles in a majority of this many sampled texts. Results are exact for any set.
_CONSENSUS_SAMPLE_SIZE = 9


def compute_verified_links(
    texts_df: DataFrame, similarity: Similarity, cell_shingles: int, keep: Materializer
) -> DataFrame:
    """Return rows of a text's ``key``, a connected ``root``, and a partial ``n_links`` count to be summed per key.

    ``texts_df`` holds the distinct texts from ``ProbeAllocator``. A link counts once for each of a text's ``copies``.
    """
    partitioned_df = _split_oversized_groups(texts_df, "anchor", cell_shingles)
    oversized_df = keep(
        _flag_core_members(partitioned_df.where(F.col("part").isNotNull()), similarity)
    )
    flagged_df = oversized_df.unionByName(
        partitioned_df.where(F.col("part").isNull()).withColumn("in_core", F.lit(False))
    )
    members_df = _split_oversized_groups(
        flagged_df.withColumn("group", F.xxhash64("anchor", "in_core")),
        "group",
        cell_shingles,
    )
    tiles_df = _build_tiles(
        keep(members_df.withColumn("cell", F.xxhash64("group", "part"))), cell_shingles
    )
    tile_links_df = tiles_df.groupBy("host", "tile").applyInArrow(
        lambda tile: _compare(tile, similarity), _LINKS_SCHEMA
    )

    core_df = oversized_df.where("in_core").select("anchor", "key", "copies")
    core_stats_df = core_df.groupBy("anchor").agg(
        F.min("key").alias("root"), F.sum("copies").alias("size")
    )
    core_links_df = lookup_join(
        core_df, core_stats_df, "anchor", spread_by="key"
    ).select("key", "root", F.col("size") - F.col("copies"))
    return keep(tile_links_df.union(core_links_df))


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + _PER_TEXT_OVERHEAD)


def _split_oversized_groups(
    texts_df: DataFrame, within: str, cell_shingles: int
) -> DataFrame:
    """Add ``part``, a hash partition number for ``within`` groups that exceed one cell and null for all others."""
    part_counts_df = (
        texts_df.groupBy(within)
        .agg(F.ceil(_total_weight() / cell_shingles).alias("n_parts"))
        .where("n_parts > 1")
    )
    joined_df = lookup_join(texts_df, part_counts_df, within, spread_by="key")
    return joined_df.withColumn(
        "part", F.pmod(F.xxhash64("key"), F.col("n_parts"))
    ).drop("n_parts")


def _flag_core_members(oversized_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Add ``in_core``: whether a text is within its half of a link's allowed difference from the group consensus."""

    def flag_partition(table: pa.Table) -> pa.Table:
        is_sample = table["key"].is_null().to_numpy()
        shingle_ids, text_indices = _build_shingle_postings(table["text"], similarity)
        in_consensus = (
            2 * np.bincount(shingle_ids, is_sample[text_indices]) > is_sample.sum()
        )
        sizes = np.bincount(text_indices)
        overlaps = np.bincount(text_indices, in_consensus[shingle_ids])
        in_core = (
            sizes + in_consensus.sum() - 2 * overlaps
            <= similarity.max_difference(sizes, 0)
        )
        return table.append_column("in_core", pa.array(in_core)).filter(~is_sample)

    sample_df = rank_within_groups(
        oversized_df.select("anchor", "key", "text"),
        ["anchor"],
        ["key"],
        top=_CONSENSUS_SAMPLE_SIZE,
    )
    replicated_sample_df = salted_join(
        oversized_df.select("anchor", "part").distinct(),
        sample_df.select("anchor", "text"),
        "anchor",
        "part",
    )
    grouped = union_by_name([oversized_df, replicated_sample_df]).groupBy(
        "anchor", "part"
    )
    return grouped.applyInArrow(
        flag_partition,
        oversized_df.withColumn("in_core", F.lit(None).cast("boolean")).schema,
    )


def _build_tiles(members_df: DataFrame, cell_shingles: int) -> DataFrame:
    """Assign texts to tiles, each holding one ``host`` cell and as many smaller ``guest`` cells as fit."""
    cells_df = members_df.groupBy("group", "cell").agg(_total_weight().alias("weight"))

    def select_cells_as(alias: str) -> DataFrame:
        return cells_df.select(
            F.col("group").alias(alias),
            F.struct("weight", "cell").alias(f"{alias}_cell"),
        )

    non_core_groups_df = (
        members_df.where(~F.col("in_core"))
        .groupBy("group")
        .count()
        .where(F.col("count") > 1)
    )
    group_pairs_df = _find_mutual_group_pairs(members_df).union(
        non_core_groups_df.select("group", "group")
    )
    cell_pairs_df = salted_join(
        group_pairs_df.join(select_cells_as("one"), "one"),
        select_cells_as("other"),
        "other",
        spread_by="one_cell",
    )
    ordered_pairs_df = cell_pairs_df.where(
        "one != other OR one_cell <= other_cell"
    ).select(
        F.greatest("one_cell", "other_cell")["cell"].alias("host"),
        F.least("one_cell", "other_cell").alias("guest"),
    )
    preceding_weight = F.sum("guest.weight").over(
        Window.partitionBy("host").orderBy("guest")
    ) - F.col("guest.weight")
    assignments_df = ordered_pairs_df.withColumn(
        "tile", F.floor(preceding_weight / cell_shingles)
    ).select(
        "host",
        "tile",
        (F.col("host") == F.col("guest.cell")).alias("within_host"),
        F.explode(F.array("host", "guest.cell")).alias("cell"),
    )
    tile_cells_df = assignments_df.groupBy("host", "tile", "cell").agg(
        F.max("within_host").alias("within_host")
    )
    return tile_cells_df.join(
        members_df.select("cell", "key", "copies", "text"), "cell"
    )


def _find_mutual_group_pairs(members_df: DataFrame) -> DataFrame:
    """Return the group pairs (``one``, ``other``) in which each probes a posting list that contains the other."""

    def explode_lists(list_col: str, group_alias: str) -> DataFrame:
        return members_df.select(
            F.explode(list_col).alias("list"), F.col("group").alias(group_alias)
        ).distinct()

    matches_df = (
        explode_lists("probes", "seeker")
        .join(explode_lists("postings", "found"), "list")
        .where("seeker != found")
    )
    by_pair = matches_df.groupBy(
        F.least("seeker", "found").alias("one"),
        F.greatest("seeker", "found").alias("other"),
    )
    return (
        by_pair.agg((F.min("seeker") != F.max("seeker")).alias("mutual"))
        .where("mutual")
        .drop("mutual")
    )


def _compare(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare host texts with guest texts and, in the tile flagged ``within_host``, with each other."""
    tile = tile.sort_by(
        [(pc.field("key", name), "ascending") for name in ("id", "version")]
    )
    host_indices = np.flatnonzero(pc.equal(tile["cell"], tile["host"]))
    copies = tile["copies"].to_numpy()
    shingle_ids, text_indices = _build_shingle_postings(tile["text"], similarity)
    sizes = np.bincount(text_indices)
    is_linked = similarity.links(
        _count_shared_shingles(shingle_ids, text_indices, host_indices, len(tile)),
        sizes[host_indices, None],
        sizes,
    )
    is_linked[:, host_indices] = (
        np.triu(is_linked[:, host_indices], 1) & pc.any(tile["within_host"]).as_py()
    )

    n_links = copies[host_indices] @ is_linked
    n_links[host_indices] += is_linked @ copies
    link_rows, link_cols = np.nonzero(is_linked)
    roots = label_components(len(tile), host_indices[link_rows], link_cols)
    linked_indices = np.flatnonzero(n_links)
    return pa.table(
        {
            "key": tile["key"].take(linked_indices),
            "root": tile["key"].take(roots[linked_indices]),
            "n_links": n_links[linked_indices],
        }
    )


def _build_shingle_postings(
    texts: pa.ChunkedArray, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (shingle ID, text index) pairs. IDs are derived from the exact words, not from hashes."""
    words = TokenizedTexts(texts)
    text_indices, starts, lengths = similarity.shingle_windows(words)
    encoded_words = pc.dictionary_encode(words.spelled())
    word_ids = np.append(
        encoded_words.indices.to_numpy() + 1,
        np.zeros(similarity.shingle_words, np.int64),
    )
    shingle_ids = np.zeros(len(starts), np.int64)
    for offset in range(similarity.shingle_words):
        next_word_ids = word_ids[starts + offset] * (offset < lengths)
        shingle_ids = pd.factorize(
            shingle_ids * (len(encoded_words.dictionary) + 1) + next_word_ids
        )[0]
    postings = np.sort(shingle_ids * len(texts) + text_indices)
    return np.divmod(postings[run_offsets(postings)[:-1]], len(texts))


def _count_shared_shingles(
    shingle_ids: np.ndarray,
    text_indices: np.ndarray,
    host_indices: np.ndarray,
    n_texts: int,
) -> np.ndarray:
    """Count the shingles that each host text shares with every other text."""
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    shared_text_indices = text_indices[is_shared]
    offsets = run_offsets(shingle_ids[is_shared])
    overlaps = np.zeros((len(host_indices), n_texts), np.int64)
    for start in range(0, len(offsets) - 1, _SHINGLE_BATCH_SIZE):
        batch_offsets = offsets[start : start + _SHINGLE_BATCH_SIZE + 1]
        incidence = np.zeros((n_texts, len(batch_offsets) - 1), np.float32)
        incidence[
            shared_text_indices[batch_offsets[0] : batch_offsets[-1]],
            offsets_to_row_indices(batch_offsets),
        ] = 1
        overlaps += (incidence[host_indices] @ incidence.T).astype(np.int32)
    return overlaps
