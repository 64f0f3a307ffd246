"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random hypervector of +1 and -1. A trigram is encoded by binding (multiplying) its three
letter vectors, each rotated by its distance from the end. A text's profile bundles (sums) its trigram vectors, and a
language's prototype bundles all its training texts. Text is lowercased, and runs of non-letters collapse to one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.llm.arrays import (
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    iter_text_slices,
)
from prodrome.llm.corpus import text_or_empty
from prodrome.runtime import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 512
_TRIGRAMS_PER_STEP = 1024


@dataclass(frozen=True)
class LanguagePrototypes:
    """One L2-normalized prototype vector per language, sorted by language."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    seed: int


def fit_prototypes(
    docs: DataFrame, dimensions: int = 2048, seed: int = 0
) -> LanguagePrototypes:
    """Fit one prototype per ``lang`` from the full ``text`` of its documents, in a single pass.

    Rows with a null language or no letters are ignored, and duplicate rows each count. Each task pre-aggregates to one
    vector per language, so a dominant language causes no skew. Fails if there are more than ``MAX_LANGUAGES`` languages.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _SLICE_BYTES, _SLICE_ROWS):
                languages = pc.dictionary_encode(batch["lang"][rows])
                vectors = bundle_trigrams(
                    batch["text"][rows], languages.indices.to_numpy(), dimensions, seed
                )
                for language, vector in zip(languages.dictionary.to_pylist(), vectors):
                    if vector.any():
                        totals[language] = totals.get(language, 0) + vector.astype(
                            np.int64
                        )
                if len(totals) > MAX_LANGUAGES:
                    raise ValueError(f"more than {MAX_LANGUAGES} languages")
        for language, total in totals.items():
            yield pa.record_batch(
                {
                    "lang": [language] * dimensions,
                    "place": np.arange(dimensions),
                    "total": total,
                }
            )

    labeled_docs = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter(F.col("lang").isNotNull())
    partial_sums = labeled_docs.mapInArrow(
        sum_by_language, "lang string, place bigint, total bigint"
    )
    language_sums = partial_sums.groupBy("lang", "place").agg(
        F.sum("total").alias("total")
    )
    table = collect_bounded(
        language_sums, MAX_LANGUAGES * dimensions, "the table of language prototypes"
    )
    table = table.sort_by([("lang", "ascending"), ("place", "ascending")])
    vectors = table["total"].to_numpy().astype(np.float64).reshape(-1, dimensions)
    return LanguagePrototypes(
        tuple(table["lang"][::dimensions].to_pylist()), _l2_normalize(vectors), seed
    )


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Predict the language of each row of ``docs``, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the cosine similarity to the nearest prototype, floored at 0. Ties go to the language that sorts first.
    Null texts and texts without letters get ``und`` with score 0, as does every text if there are no prototypes.
    Requires no shuffle; task memory scales with the longest text.
    """
    labels = pa.array([*prototypes.languages, UNDETERMINED])
    dimensions = prototypes.vectors.shape[1]

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_text_slices(texts, _SLICE_BYTES, _SLICE_ROWS):
                profiles = bundle_trigrams(
                    texts[rows],
                    np.arange(rows.stop - rows.start),
                    dimensions,
                    prototypes.seed,
                )
                # The last column represents "und": +inf for an empty profile, otherwise -inf so any language outranks it.
                undetermined = np.where(profiles.any(axis=1), -np.inf, np.inf)
                similarities = np.einsum(
                    "td,ld->tl", _l2_normalize(profiles), prototypes.vectors
                )
                best_indices = np.column_stack([similarities, undetermined]).argmax(
                    axis=1
                )
                scores = np.minimum(similarities.max(axis=1, initial=0.0), 1.0)
                yield pa.StructArray.from_arrays(
                    [labels.take(best_indices), pa.array(scores)],
                    ["lang_pred", "score"],
                )

    return docs.select(
        "doc_id", predict_language(text_or_empty()).alias("found")
    ).select("doc_id", "found.*")


def bundle_trigrams(
    texts: pa.Array, groups: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Sum the trigram vectors of each group of texts, computing each distinct trigram's vector only once."""
    letters, offsets, alphabet = _encode_letters(texts)
    size = len(alphabet)
    n_groups = int(groups.max()) + 1
    row_indices = offsets_to_row_indices(offsets)
    codes = (
        (letters[:-2] * size + letters[1:-1]) * size + letters[2:]
    ) * n_groups + groups[row_indices[2:]]
    codes = np.sort(
        codes[row_indices[:-2] == row_indices[2:]].astype(
            np.min_scalar_type(-(size**3) * n_groups)
        )
    )
    code_offsets = run_offsets(codes)
    (trigram, group), count = np.divmod(
        codes[code_offsets[:-1]].astype(np.int64), n_groups
    ), np.diff(code_offsets)
    trigram_offsets = run_offsets(trigram)

    sums = np.zeros((n_groups, dimensions))
    for chunk_start in range(0, len(trigram_offsets) - 1, _TRIGRAMS_PER_STEP):
        chunk = trigram_offsets[chunk_start : chunk_start + _TRIGRAMS_PER_STEP + 1]
        counts = np.zeros((n_groups, len(chunk) - 1), np.float32)
        counts[group[chunk[0] : chunk[-1]], offsets_to_row_indices(chunk)] = count[
            chunk[0] : chunk[-1]
        ]
        trigram_letters = [
            alphabet[index]
            for index in np.unravel_index(trigram[chunk[:-1]], (size, size, size))
        ]
        sums += counts @ _bind_trigrams(trigram_letters, dimensions, seed).astype(
            np.float32
        )
    return np.bincount(group, count, n_groups)[:, None] - 2 * sums


def letter_hypervectors(
    code_points: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Generate each letter's random hypervector from its code point. A set bit encodes -1, so binding is XOR."""
    letter_seeds = mix64(code_points.astype(np.int64) + (seed << 32))
    random_bits = mix64(
        letter_seeds[:, None] + np.arange(dimensions // 64, dtype=np.uint64)
    )
    return np.unpackbits(random_bits.astype("<u8").view(np.uint8), axis=1)


def _bind_trigrams(
    trigram_letters: list[np.ndarray], dimensions: int, seed: int
) -> np.ndarray:
    packed = np.zeros((len(trigram_letters[0]), dimensions // 8), np.uint8)
    for shift, code_points in enumerate(reversed(trigram_letters)):
        distinct, inverse = np.unique(code_points, return_inverse=True)
        packed ^= np.packbits(
            np.roll(letter_hypervectors(distinct, dimensions, seed), shift, axis=1),
            axis=1,
        )[inverse]
    return np.unpackbits(packed, axis=1)


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize and space-pad the texts, returning alphabet indices, per-text offsets and the sorted alphabet."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, texts, space, empty)
    code_points = np.frombuffer(
        str(to_byte_buffers(padded)[0], "utf-8").encode("utf-32-le"), "<i4"
    )
    distinct_points = np.flatnonzero(np.bincount(code_points))
    characters = pa.array(map(chr, distinct_points), pa.string())
    normalized = pc.if_else(
        pc.utf8_is_alpha(characters), pc.utf8_lower(characters), " "
    )
    alphabet, inverse = np.unique(
        [ord(character) for character in normalized.to_pylist()], return_inverse=True
    )
    index_lookup = np.zeros(distinct_points[-1] + 1, np.int64)
    index_lookup[distinct_points] = inverse
    letters = index_lookup[code_points]
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    keep_mask = letters > 0
    keep_mask[1:] |= letters[:-1] > 0
    keep_mask[offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    return letters[positions], np.searchsorted(positions, offsets), alphabet


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued rows to unit length, leaving zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)
