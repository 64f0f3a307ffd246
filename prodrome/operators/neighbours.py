"""Approximate k-nearest-neighbour self-join for large tables, by cosine distance.

Each *table* is a random projection tree: it recursively splits the rows by random hyperplanes into buckets that are
searched exactly. Each hyperplane is centred on the rows it splits, so dense clusters of near duplicates are split as
evenly as sparse data. Spark performs the upper splits, until a *cell* fits in one task. After a few tables, the
neighbours of each row are compared with each other (as in NN-descent), since a neighbour's neighbour is often a neighbour.

The per-row cost of a pass is independent of the number of rows and of how they cluster. Passes are added until the
recall, measured against an exact search for a sample of rows, reaches the target at every density.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.basics import let
from prodrome.models.hyperplanes import DirectionVectors
from prodrome.operators.relational import (
    lookup_join,
    salted_join,
    union_by_name,
    unnest,
    rank_within_groups,
)
from prodrome.runtime import Materializer, materialize, scratch_tables

logger = logging.getLogger(__name__)

# Tables in the same group share their upper splits to reduce shuffles.
_GROUPS_PER_PASS, _TABLES_PER_GROUP = 8, 3
_SPLIT_SAMPLE_ROWS = 1024
_MIN_SAMPLE_PER_CELL = 16
_HUBS_PER_TASK = 1000
_NEIGHBOURS_SCHEMA = (
    "id bigint, found array<struct<distance: double, neighbour_id: bigint>>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the approximate nearest-neighbour search.

    Each row is compared with up to ``bucket_rows`` others per table, and a task holds up to ``cell_rows`` at a time.
    The search stops once a sample of ``calibration_rows`` rows reaches the target ``recall``. If ``max_tables`` tables
    are not enough, it raises an error rather than return results below the target.
    """

    recall: float = 0.9
    bucket_rows: int = 256
    max_tables: int = 2048
    calibration_rows: int = 256
    cell_rows: int = 8192


def find_nearest_neighbours(
    points: DataFrame, dim: int, k: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return up to ``k`` neighbours per row as id, place, distance and neighbour_id, breaking ties by ascending id.

    ``points`` must have a unique ``id`` and a non-zero ``vector`` of ``dim`` finite numbers.
    """
    with scratch_tables(points.sparkSession) as materializer:
        normalized = materializer(
            points.select("id", _scale_by_max_abs(F.col("vector")).alias("vector"))
        )
        # Deduplicate rows with exactly the same direction so they are searched once. They tie, so only their smallest ids
        # can be neighbours, and Spark applies that limit before the shuffle.
        representatives = rank_within_groups(normalized, ["vector"], ["id"], top=k + 1)
        nodes = materializer(
            representatives.groupBy("vector").agg(
                F.min("id").alias("id"), F.collect_list("id").alias("ids")
            )
        )
        neighbours_by_vector = nodes.join(
            _search(nodes, dim, k + 1, config, materializer), "id"
        ).select("vector", "found")
        non_self_matches = F.filter(
            "found", lambda match: match.neighbour_id != F.col("id")
        )
        joined = salted_join(normalized, neighbours_by_vector, "vector", spread_by="id")
        return materialize(
            unnest(joined, F.slice(non_self_matches, 1, k), "id", number="place")
        )


def _scale_by_max_abs(vector: Column) -> Column:
    """Divide a vector by its maximum absolute value in double precision, so exact positive multiples become equal."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double")
    return let(max_abs, lambda scale: F.transform(vector, lambda x: x / scale + 0.0))


def _search(
    nodes: DataFrame, dim: int, k: int, config: SearchConfig, materializer: Materializer
) -> DataFrame:
    """Return the approximate ``k`` nearest ids for each node, including its own, in the ``found`` column."""
    ground_truth = materializer(
        _compute_sample_ground_truth(nodes, dim, k, config.calibration_rows)
    )
    best_so_far = []
    tables_per_pass = _GROUPS_PER_PASS * _TABLES_PER_GROUP

    def merge_and_check_recall(candidates: DataFrame) -> bool:
        best_so_far[:] = [
            materializer(_best(union_by_name([candidates, *best_so_far]), k))
        ]
        recall = _estimate_min_recall(best_so_far[0], ground_truth)
        logger.info("the lowest recall at any density is %.3f", recall)
        return recall >= config.recall

    for first_table in range(0, config.max_tables, tables_per_pass):
        with scratch_tables(nodes.sparkSession) as pass_materializer:
            cells = _partition_into_cells(
                nodes,
                range(first_table, first_table + tables_per_pass, _TABLES_PER_GROUP),
                dim,
                config,
                pass_materializer,
            )
            if merge_and_check_recall(_search_cells(cells, dim, k, config.bucket_rows)):
                return best_so_far[0]
        if merge_and_check_recall(
            _search_neighbourhoods(nodes, best_so_far[0], dim, k)
        ):
            return best_so_far[0]
    raise RuntimeError(
        f"{config.max_tables} tables don't reach a recall of {config.recall}: allow more, or ask less"
    )


def _partition_into_cells(
    nodes: DataFrame,
    root_ids: range,
    dim: int,
    config: SearchConfig,
    materializer: Materializer,
) -> DataFrame:
    """Assign each node to one ``cell`` of at most ``cell_rows`` rows per root. A cell's id seeds its further splits."""
    cells = nodes.withColumn(
        "cell", F.explode(F.lit(list(root_ids)).cast("array<bigint>"))
    )
    completed = []
    while not (
        oversized := materializer(
            cells.groupBy("cell").count().filter(F.col("count") > config.cell_rows)
        )
    ).isEmpty():
        with_counts = lookup_join(cells, oversized, "cell", spread_by="id")
        completed.append(with_counts.filter(F.col("count").isNull()).drop("count"))
        cells = materializer(
            _split_cells(with_counts.dropna(subset="count"), dim, config.cell_rows)
        )
    return union_by_name([*completed, cells])


def _split_cells(cells: DataFrame, dim: int, cell_rows: int) -> DataFrame:
    """Split each cell of ``count`` rows in chunks. All its chunks get the same sample, so they use the same hyperplanes."""
    n_chunks = F.ceil(F.col("count") / cell_rows)
    row_hash = F.pmod(F.xxhash64("cell", "id"), F.col("count"))
    assigned = cells.withColumns(
        {"home": row_hash % n_chunks, "is_sample": row_hash < _SPLIT_SAMPLE_ROWS}
    )
    chunk_ids = F.when(
        F.col("is_sample"), F.sequence(F.lit(0), n_chunks - 1)
    ).otherwise(F.array("home"))

    def split_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("id")
        cell_id, cell_size, chunk_id = (
            chunk[name][0].as_py() for name in ("cell", "count", "chunk")
        )
        sample_indices = np.flatnonzero(chunk["is_sample"])
        rng = np.random.default_rng(cell_id)
        # Target a size below the limit to allow for sampling error.
        max_samples_per_cell = max(
            0.8 * cell_rows * len(sample_indices) / cell_size,
            min(_MIN_SAMPLE_PER_CELL, len(sample_indices) / 2),
        )
        owned_indices = np.flatnonzero(chunk["home"].to_numpy() == chunk_id)
        new_cell_ids = np.zeros(len(chunk), np.int64)
        for members in DirectionVectors(chunk, dim).split(
            owned_indices, sample_indices, max_samples_per_cell, rng
        ):
            new_cell_ids[members] = rng.integers(2**63)
        return (
            chunk.select(["vector", "id", "ids"])
            .append_column("cell", [new_cell_ids])
            .take(owned_indices)
        )

    schema = cells.select("vector", "id", "ids", "cell").schema
    return (
        assigned.withColumn("chunk", F.explode(chunk_ids))
        .groupBy("cell", "chunk")
        .applyInArrow(split_chunk, schema)
    )


def _search_cells(cells: DataFrame, dim: int, k: int, bucket_rows: int) -> DataFrame:
    def search_cell(cell: pa.Table) -> pa.Table:
        directions = DirectionVectors(cell.sort_by("id"), dim)
        indices = np.arange(len(cell))
        rng = np.random.default_rng(cell["cell"][0].as_py())
        tables = (
            directions.split(indices, indices, bucket_rows, rng)
            for _ in range(_TABLES_PER_GROUP)
        )
        return directions.closest_within(chain.from_iterable(tables), k)

    return (
        _repartition_across_cores(cells, "cell")
        .groupBy("cell")
        .applyInArrow(search_cell, _NEIGHBOURS_SCHEMA)
    )


def _search_neighbourhoods(
    nodes: DataFrame, neighbours: DataFrame, dim: int, k: int
) -> DataFrame:
    """Compare the closest forward and reverse neighbours of each node (the ``hub``) with each other."""
    edges = unnest(neighbours, "found", "id")
    symmetric_edges = edges.toDF("id", "distance", "hub").unionByName(
        edges.toDF("hub", "distance", "id")
    )
    members = (
        rank_within_groups(symmetric_edges, ["hub"], ["distance", "id"], top=3 * k)
        .select("hub", "id")
        .distinct()
    )
    kth_distance = F.coalesce(F.get("found.distance", k - 1), F.lit(float("inf")))
    member_vectors = members.join(
        nodes.join(neighbours.select("id", kth_distance.alias("reach")), "id"), "id"
    )

    def search_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("hub", "ascending"), ("id", "ascending")])
        _, first_indices, node_indices = np.unique(
            group["id"], return_index=True, return_inverse=True
        )
        neighbourhoods = np.split(
            node_indices, np.unique(group["hub"], return_index=True)[1][1:]
        )
        unique_nodes = group.take(first_indices)
        return DirectionVectors(unique_nodes, dim).closest_within(
            neighbourhoods, k, unique_nodes["reach"].to_numpy()
        )

    assigned = member_vectors.withColumn(
        "task", F.pmod(F.xxhash64("hub"), F.lit(nodes.count() // _HUBS_PER_TASK + 1))
    )
    return (
        _repartition_across_cores(assigned, "task")
        .groupBy("task")
        .applyInArrow(search_group, _NEIGHBOURS_SCHEMA)
    )


def _repartition_across_cores(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition with an explicit count so AQE doesn't coalesce partitions that are small but expensive to process."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key_col
    )


def _best(candidates: DataFrame, k: int) -> DataFrame:
    matches = F.sort_array(F.array_distinct(F.flatten(F.collect_list("found"))))
    return candidates.groupBy("id").agg(F.slice(matches, 1, k).alias("found"))


def _compute_sample_ground_truth(
    nodes: DataFrame, dim: int, k: int, sample_size: int
) -> DataFrame:
    """Run an exact search for ``sample_size`` sampled nodes, returning each one's match count and farthest distance."""
    queries = nodes.orderBy(F.xxhash64("id")).limit(sample_size).toArrow()

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from DirectionVectors(queries, dim).closest_among(
                DirectionVectors(pa.table(batch), dim), k
            ).to_batches()

    matches = unnest(
        nodes.mapInArrow(search_batches, _NEIGHBOURS_SCHEMA), "found", "id"
    )
    nearest = rank_within_groups(matches, ["id"], ["distance"], top=k)
    return nearest.groupBy("id").agg(
        F.max("distance").alias("reach"), F.count("*").alias("n_true")
    )


def _estimate_min_recall(neighbours: DataFrame, ground_truth: DataFrame) -> float:
    """Return the minimum over density bands of the recall minus two standard errors.

    Rows are banded by the order of magnitude of the distance to their farthest true neighbour, so high recall elsewhere
    can't mask low recall in a dense cluster. Self-matches are excluded.
    """
    n_hits = F.size(F.filter("found", lambda match: match.distance <= F.col("reach")))
    density_bands = (
        neighbours.join(F.broadcast(ground_truth), "id")
        .filter(F.col("n_true") > 1)
        .groupBy(F.floor(F.log10("reach")))
    )
    counts = density_bands.agg(F.sum(n_hits - 1), F.sum(F.col("n_true") - 1)).collect()
    return min(
        (
            (hits - 2 * (hits * (1 - hits / total)) ** 0.5) / total
            for _, hits, total in counts
        ),
        default=1.0,
    )
