"""Seed-chain-align search for passages that duplicate an earlier document.

1. Match every short seed to its first occurrence in the corpus (``seeds``).
2. Chain a text's matches against each source using only their positions (``chaining``). Chains that score above
   chance become candidates.
3. Fetch only the words in each candidate's region and align them along its chain (``chain_alignment``).
4. The first document containing a seed may hold only a fragment of the passage and mask the true source. Where
   unmatched words remain in a region dense with seeds from earlier texts, repeat the three steps with long seeds.
   Every run of ``min_words`` words is a long seed, which makes the search exact for verbatim passages.

Each seed is matched to at most one occurrence, so the cost scales with the word count however much documents overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.llm import chain_alignment, chaining, seeds
from prodrome.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from prodrome.llm.bloom import BlockedBloomFilter
from prodrome.llm.chaining import Anchor
from prodrome.llm.corpus import (
    KEY_TYPE,
    semi_join_docs,
    ddl_to_arrow_schema,
    select_keyed_texts,
    stored_steps,
)
from prodrome.llm.words import TokenizedTexts
from prodrome.operators.relational import salted_join, unnest
from prodrome.runtime import Materializer, materialize, scratch_tables

# Seeds that occur more often than this are weak evidence of which document is the source.
_MAX_RARE_SEED_COUNT = 4

_SHORT_SEEDS_SCHEMA = "seed bigint, id bigint, version bigint, place int"
_LONG_SEEDS_SCHEMA = f"{_SHORT_SEEDS_SCHEMA}, partner int, is_open boolean"
_REGION_TYPE = "struct<start: int, stop: int>"
_CANDIDATE_TYPE = f"struct<source: {KEY_TYPE}, region: {_REGION_TYPE}, source_region: {_REGION_TYPE}, anchors: binary>"
_CHAINED_SCHEMA = f"key {KEY_TYPE}, candidates array<{_CANDIDATE_TYPE}>, shared array<{_REGION_TYPE}>, suspect array<{_REGION_TYPE}>"
_WORD_CODES_SCHEMA = f"key {KEY_TYPE}, codes binary"
_PASSAGES_SCHEMA = (
    f"key {KEY_TYPE}, start int, stop int, verbatim boolean, source bigint"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for passage matching.

    A passage is an alignment segment with at least ``min_words`` matching words and ``min_identity`` identity. It never
    spans a region where edits outnumber matches by more than ``max_edit``; the default allows any gap that two matches,
    each too short on its own, can compensate for. Seeds are ``seed_words`` words long. An alignment is extended by up
    to ``margin`` words beyond each end of its chain.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_edit: int = 24
    seed_words: int = 4
    margin: int = 64

    def __post_init__(self) -> None:
        if not (
            0 < self.min_identity < 1
            and 0 < self.seed_words <= self.min_words - 2 * seeds.WINDOW_SIZE
        ):
            raise ValueError(
                "min_identity must lie between 0 and 1, and a passage be 16 words longer than a seed"
            )

    @property
    def n_kmers(self) -> int:
        """Number of k-mers in a minimum-length passage."""
        return self.min_words - self.seed_words + 1

    @property
    def chance_score(self) -> float:
        """Score a chain must exceed. Unrelated texts often share a seed or slightly more, but rarely two in order."""
        return 1.5 * self.seed_words


def find_passages(docs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Find duplicate passages per ``key``, as ``start`` and ``stop`` word offsets and a ``source`` id. They may overlap."""
    spark = docs.sparkSession
    extract_seeds = partial(
        _map_batches,
        compute=_extract_short_seeds,
        matching=matching,
        schema=_SHORT_SEEDS_SCHEMA,
    )
    with stored_steps(spark) as persist:
        with scratch_tables(spark) as persist_temp:
            shared = seeds.with_first_occurrence(
                select_keyed_texts(docs), extract_seeds, persist_temp
            )
            chained = persist(
                _chain_matches(_short_seed_matches(shared, matching), matching)
            )

        candidate_keys = chained.select(
            F.explode(F.array_append("candidates.source", F.col("key"))).alias("key")
        )
        texts = select_keyed_texts(
            semi_join_docs(docs, persist(candidate_keys.distinct()))
        )
        coded = persist(
            _map_batches(
                texts, _encode_words, matching, _WORD_CODES_SCHEMA
            ).dropDuplicates(["key"])
        )
        first_pass = persist(_aligned(chained, coded, matching))
        second_pass = _aligned(
            _rechain_open_seeds(chained, coded, first_pass, matching, persist),
            coded,
            matching,
        )
        return materialize(first_pass.union(second_pass).drop("verbatim"))


def _rechain_open_seeds(
    chained: DataFrame,
    coded: DataFrame,
    found: DataFrame,
    matching: MatchConfig,
    keep: Materializer,
) -> DataFrame:
    """Chain the open (unresolved) long seeds, using a Bloom filter to drop most other seeds before the shuffle."""
    passages_by_key = found.groupBy("key").agg(
        F.collect_list(F.struct("start", "stop", "verbatim")).alias("passages")
    )
    regions = (
        chained.filter(F.size("shared") > 0)
        .drop("candidates")
        .join(passages_by_key, "key", "left")
    )
    texts = keep(regions.join(coded.hint("merge"), "key"))
    open_seeds = _map_batches(
        texts.filter(F.size("suspect") > 0),
        _extract_long_seeds,
        matching,
        _LONG_SEEDS_SCHEMA,
    )
    extract_filtered = partial(
        _extract_long_seeds, wanted=BlockedBloomFilter(keep(open_seeds.select("seed")))
    )
    extract_seeds = partial(
        _map_batches,
        compute=extract_filtered,
        matching=matching,
        schema=_LONG_SEEDS_SCHEMA,
    )
    return keep(
        _chain_matches(
            _long_seed_matches(
                seeds.with_first_occurrence(texts, extract_seeds, keep), matching
            ),
            matching,
        )
    )


def _map_batches(
    rows: DataFrame, compute: Callable[..., dict], matching: MatchConfig, schema: str
) -> DataFrame:
    """Apply ``compute`` to each Arrow batch; it must return a dict of columns matching ``schema``."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(compute(batch, matching), schema=arrow_schema)

    return rows.mapInArrow(apply, schema)


def _encode_words(rows: pa.RecordBatch, _: MatchConfig) -> dict:
    words = TokenizedTexts(rows["text"])
    return {
        "key": rows["key"],
        "codes": to_binary_array(words.hashes.astype("<u4"), 4 * words.offsets),
    }


def _extract_short_seeds(rows: pa.RecordBatch, matching: MatchConfig) -> dict:
    words = TokenizedTexts(rows["text"])
    kmers = seeds.kmer_hashes(words.hashes, matching.seed_words)
    positions = seeds.select_short_seeds(
        kmers, _remaining_words(words.offsets) - matching.seed_words + 1
    )
    return _build_seed_rows(rows["key"], words.offsets, positions, kmers[positions])


def _extract_long_seeds(
    rows: pa.RecordBatch,
    matching: MatchConfig,
    wanted: BlockedBloomFilter | None = None,
) -> dict:
    """Extract the long seeds in ``shared`` regions that pass the ``wanted`` filter, or the open ones if none is given.

    A seed is open if it lies in a ``suspect`` region and has a word not covered by ``passages``.
    """
    data, byte_offsets = to_byte_buffers(rows["codes"])
    codes = np.frombuffer(data.tobytes(), "<u4")
    offsets = byte_offsets // 4
    seed_words = matching.seed_words
    words_left = np.minimum(
        _remaining_region_words(rows["shared"], offsets), _remaining_words(offsets)
    )
    starts = np.flatnonzero(words_left >= matching.min_words)
    kmers = seeds.kmer_hashes(codes, seed_words)
    run_seeds = (starts, starts, seeds.kmer_hashes(codes, matching.min_words)[starts])
    distances = (matching.n_kmers // 4, matching.n_kmers // 2, matching.n_kmers - 1)
    linked_seeds = seeds.select_linked_seeds(
        kmers, words_left - seed_words + 1, distances
    )
    positions, partners, hashes = map(np.concatenate, zip(run_seeds, *linked_seeds))

    spans = np.where(
        partners == positions, matching.min_words, partners + seed_words - positions
    )
    uncovered_cumsum = lengths_to_offsets(
        _remaining_region_words(rows["passages"], offsets) <= 0
    )
    is_suspect = _remaining_region_words(rows["suspect"], offsets)[positions] >= spans
    is_open = is_suspect & (
        uncovered_cumsum[positions + spans] > uncovered_cumsum[positions]
    )
    selected = np.flatnonzero(is_open)
    if wanted:
        # Seeds inside a verbatim passage also appear in an earlier text, so they cannot be first occurrences.
        selected = np.flatnonzero(
            _remaining_region_words(rows["passages"], offsets, only="verbatim")[
                positions
            ]
            < spans
        )
        selected = selected[wanted.might_contain(hashes[selected])]
    columns = _build_seed_rows(
        rows["key"], offsets, positions[selected], hashes[selected]
    )
    return columns | {
        "partner": columns["place"] + (partners - positions)[selected],
        "is_open": is_open[selected],
    }


def _build_seed_rows(
    keys: pa.StructArray, offsets: np.ndarray, positions: np.ndarray, hashes: np.ndarray
) -> dict:
    row_indices = offsets_to_row_indices(offsets)[positions]
    key_columns = {
        name: keys.field(name).to_numpy()[row_indices] for name in ("id", "version")
    }
    return {
        "seed": hashes.view(np.int64),
        **key_columns,
        "place": positions - offsets[row_indices],
    }


def _remaining_words(offsets: np.ndarray) -> np.ndarray:
    """Count the words from each position (inclusive) to the end of its text."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _remaining_region_words(
    regions: pa.Array, offsets: np.ndarray, only: str | None = None
) -> np.ndarray:
    """Count the words from each position to the furthest end of a region containing it; 0 or less if there is none."""
    items, region_offsets = flatten_lists(regions)
    mask = items.field(only).to_numpy(zero_copy_only=False) if only else slice(None)
    start, stop = (
        (
            offsets[offsets_to_row_indices(region_offsets)]
            + items.field(name).to_numpy()
        )[mask]
        for name in ("start", "stop")
    )
    stops = np.zeros(offsets[-1], np.int64)
    np.maximum.at(stops, start, stop)
    return np.maximum.accumulate(stops) - np.arange(len(stops))


def _match_struct(place: str, size: Column) -> Column:
    return F.struct(
        F.col("first.id").alias("source_id"),
        F.col("first.version").alias("source_version"),
        F.col(place).alias("start"),
        F.col(f"first.{place}").alias("origin"),
        size.alias("size"),
        (F.col("n_occurrences") <= _MAX_RARE_SEED_COUNT).alias("is_telling"),
    )


def _short_seed_matches(shared: DataFrame, matching: MatchConfig) -> DataFrame:
    return shared.select(
        "id",
        "version",
        _match_struct("place", F.lit(matching.seed_words)).alias("match"),
    )


def _long_seed_matches(shared: DataFrame, matching: MatchConfig) -> DataFrame:
    """Emit a match for each k-mer of a linked pair, or for the whole run when ``partner`` equals ``place``."""
    size = F.when(F.col("partner") == F.col("place"), matching.min_words).otherwise(
        matching.seed_words
    )
    matches = F.array(*(_match_struct(name, size) for name in ("place", "partner")))
    repeated_seeds = shared.filter(F.col("is_open") & (F.col("first.id") < F.col("id")))
    return repeated_seeds.select("id", "version", F.explode(matches).alias("match"))


def _chain_matches(matches: DataFrame, matching: MatchConfig) -> DataFrame:
    """Chain each text's matches, keeping texts with ``candidates`` to align or regions dense with ``shared`` seeds.

    A region is ``suspect`` if it is dense when counting only seeds from earlier texts.
    """
    grouped = matches.groupBy("id", "version").agg(
        F.collect_set("match").alias("matches")
    )
    chained = _map_batches(
        grouped.select(F.struct("id", "version").alias("key"), "matches"),
        _chain_batch,
        matching,
        _CHAINED_SCHEMA,
    )
    return chained.filter(F.size("candidates") + F.size("shared") > 0)


def _chain_batch(rows: pa.RecordBatch, matching: MatchConfig) -> dict:
    matches, offsets = flatten_lists(rows["matches"])
    table = np.stack(
        [
            offsets_to_row_indices(offsets),
            *(column.to_numpy(zero_copy_only=False) for column in matches.flatten()),
        ]
    )
    row_indices, source_id, _, start, *_ = table
    has_earlier_source = source_id < rows["key"].field("id").to_numpy()[row_indices]
    candidates: list[list[tuple]] = [[] for _ in range(len(rows))]
    for row, source, anchors in _build_anchors(table[:, has_earlier_source], matching):
        candidates[row] += [
            (source, *_alignment_regions(chain, matching))
            for chain in _significant_chains(anchors, matching)
        ]
    shared, suspect = (
        _find_dense_regions(row_indices[mask], start[mask], len(rows), matching)
        for mask in (slice(None), has_earlier_source)
    )
    return {
        "key": rows["key"],
        "candidates": candidates,
        "shared": shared,
        "suspect": suspect,
    }


def _build_anchors(
    matches: np.ndarray, matching: MatchConfig
) -> Iterator[tuple[int, tuple, dict[Anchor, bool]]]:
    """Yield the anchors of each (text, source) pair with enough overlap to chain, flagging those with a rare seed.

    Adjacent or overlapping matches on the same diagonal are merged into one anchor.
    """
    if not matches.size:
        return
    row_indices, source_id, version, start, origin, *_ = matches
    order = np.lexsort((start, origin - start, version, source_id, row_indices))
    row_indices, source_id, version, start, origin, size, is_rare = matches[:, order]
    packed_starts = start + (
        offsets_to_row_indices(
            run_offsets(row_indices, source_id, version, origin - start)
        )
        << 32
    )
    max_stops = np.maximum.accumulate(packed_starts + size)
    first = np.flatnonzero(packed_starts > np.append(-1, max_stops[:-1]))
    sizes = np.maximum.reduceat(max_stops, first) - packed_starts[first]
    anchors = np.column_stack([start[first], origin[first], sizes])
    has_rare_seed = np.maximum.reduceat(is_rare, first)

    pair_offsets = run_offsets(row_indices[first], source_id[first], version[first])
    for pair in np.flatnonzero(row_sums(sizes, pair_offsets) > matching.chance_score):
        pair_slice = slice(pair_offsets[pair], pair_offsets[pair + 1])
        first_match = first[pair_offsets[pair]]
        pair_anchors = dict(
            zip(
                map(Anchor._make, anchors[pair_slice].tolist()),
                has_rare_seed[pair_slice].tolist(),
            )
        )
        yield row_indices[first_match], (
            source_id[first_match],
            version[first_match],
        ), pair_anchors


def _significant_chains(
    anchors: dict[Anchor, bool], matching: MatchConfig
) -> Iterator[list[Anchor]]:
    """Yield chains that score above chance. Those with no rare seed (e.g. stock phrases) must also span half a passage."""
    exact_runs = []
    for chain in chaining.chain_anchors(list(anchors)):
        span = chain[-1].stop - chain[0].start
        if len(chain) == 1 and span >= matching.min_words:
            exact_runs += chain
        elif chaining.score(chain) > matching.chance_score:
            if 2 * span >= matching.min_words or any(map(anchors.get, chain)):
                yield chain

    # Repetitive text produces an exact run at every word, so keep only a subset that covers the rest.
    cover: list[Anchor] = []
    for run in sorted(exact_runs):
        if not cover or run.stop > cover[-1].stop:
            while len(cover) > 1 and run.start <= cover[-2].stop:
                cover.pop()
            cover.append(run)
    yield from ([run] for run in cover)


def _alignment_regions(
    chain: list[Anchor], matching: MatchConfig
) -> tuple[tuple, tuple, bytes]:
    """Return the word ranges to fetch from the text and the source, and the chain's anchors relative to them."""
    start = max(chain[0].start - matching.margin, 0)
    origin = max(chain[0].origin - matching.margin, 0)
    anchors = np.array(
        [
            (text_pos - start, source_pos - origin, size)
            for text_pos, source_pos, size in chain
        ],
        "<i4",
    ).tobytes()
    return (
        (start, chain[-1].stop + matching.margin),
        (origin, chain[-1].source_stop + matching.margin),
        anchors,
    )


def _find_dense_regions(
    row_indices: np.ndarray, positions: np.ndarray, n_texts: int, matching: MatchConfig
) -> pa.Array:
    """Find each text's regions of closely spaced shared seeds that are about as long as a passage or longer.

    Every text containing a duplicated run of ``min_words`` words has a shared seed in each window of the run, so one
    region covers the whole run. Gaps of up to two windows are allowed, to tolerate edits.
    """
    packed_positions = np.sort(positions + (row_indices << 32))
    padding = seeds.WINDOW_SIZE - 1
    bounds = run_offsets(
        np.cumsum(
            np.diff(packed_positions, prepend=packed_positions[:1])
            > 2 * seeds.WINDOW_SIZE
        )
    )
    first = packed_positions[bounds[:-1]]
    last = packed_positions[bounds[1:] - 1]
    is_dense = (last - first + 2 * padding >= matching.n_kmers - 1) & (
        np.diff(bounds) >= matching.n_kmers // seeds.WINDOW_SIZE
    )
    region_rows, start = np.divmod(first[is_dense], 1 << 32)
    endpoints = [
        np.maximum(start - padding, 0),
        start + (last - first)[is_dense] + padding + matching.seed_words,
    ]
    regions = pa.StructArray.from_arrays(
        [endpoint.astype(np.int32) for endpoint in endpoints], ["start", "stop"]
    )
    return to_list_array(regions, np.searchsorted(region_rows, np.arange(n_texts + 1)))


def _aligned(chained: DataFrame, coded: DataFrame, matching: MatchConfig) -> DataFrame:
    """Align every candidate and return its passages. Sources are sliced before the second join to shuffle less data."""

    def slice_codes(region: str) -> Column:
        start = F.col(f"{region}.start")
        stop = F.col(f"{region}.stop")
        return F.substring("codes", 4 * start + 1, 4 * (stop - start))

    candidates = unnest(chained, "candidates", "key")
    sources = coded.withColumnRenamed("key", "source")
    with_source = salted_join(candidates, sources, "source", spread_by="key")
    with_source = with_source.withColumn(
        "source_words", slice_codes("source_region")
    ).drop("codes")
    pairs = with_source.join(coded.hint("merge"), "key").select(
        "key",
        "source.id",
        "region.start",
        slice_codes("region").alias("words"),
        "source_words",
        "anchors",
    )
    return _map_batches(pairs, _align_batch, matching, _PASSAGES_SCHEMA)


def _align_batch(rows: pa.RecordBatch, matching: MatchConfig) -> dict:
    results = []
    for row, buffers in enumerate(
        zip(*(rows[name].to_pylist() for name in ("words", "source_words", "anchors")))
    ):
        text, source, flat_anchors = (
            np.frombuffer(buffer, "<u4").tolist() for buffer in buffers
        )
        chain = list(
            map(Anchor, flat_anchors[0::3], flat_anchors[1::3], flat_anchors[2::3])
        )
        for runs in chain_alignment.align(text, source, chain, matching.max_edit):
            passages = chain_alignment.passages(
                runs, matching.min_words, matching.min_identity
            )
            results += [(row, *passage) for passage in passages]
    row_indices, start, stop, verbatim = np.array(results, np.int32).reshape(-1, 4).T
    region_start = rows["start"].to_numpy()[row_indices]
    key_columns = {
        "key": rows["key"].take(row_indices),
        "source": rows["id"].take(row_indices),
    }
    return key_columns | {
        "start": region_start + start,
        "stop": region_start + stop,
        "verbatim": verbatim > 0,
    }
