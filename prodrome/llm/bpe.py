"""Byte-level BPE encoding and decoding, with merges vectorized across words in NumPy.

Both are narrow transformations and need no shuffle. Null or empty text encodes to no IDs, and a null or empty ID list
decodes to an empty string. Rows are processed independently, so duplicate rows and null IDs need no special handling.
A task's memory usage scales with its longest text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from prodrome.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_token_ids,
    run_offsets,
)
from prodrome.llm.corpus import text_or_empty
from prodrome.llm.pieces import PieceCache, can_be_cut

# The byte-level pre-tokenizer regex, with placeholders for the letter, number and whitespace character classes.
_PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NO_MERGE = np.iinfo(np.int32).max
_PIECES_PER_BATCH = 16_384


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer stored as a few megabytes of arrays that are shipped to every task."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    token_bytes: pa.Array
    token_triples: np.ndarray
    added_ids: dict[str, int]
    word_pattern: str

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, ignoring its truncation and padding settings.

        Raises ``ValueError`` if the tokenizer uses settings that this encoder does not support.
        """
        spec = json.loads(Path(path).read_text("utf-8"))
        _validate_byte_level_spec(spec)
        ids = spec["model"]["vocab"]
        added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(remapped_bytes)
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in ids.items()
            if token not in added_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_ids.items()
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        _validate_merge_order(merges)
        # Add a sentinel key larger than any pair so that binary search never returns an out-of-bounds index.
        key_to_rank = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        } | {2**62: _NO_MERGE}
        pair_keys = sorted(key_to_rank)
        trigrams = {
            token[i : i + 3]
            for token in id_to_bytes.values()
            for i in range(len(token) - 2)
        }
        return cls(
            byte_ids=np.array(
                [ids[symbol] for symbol in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            pair_keys=np.array(pair_keys, np.int64),
            pair_ranks=np.array([key_to_rank[key] for key in pair_keys], np.int32),
            merged_ids=np.array(
                [ids[left + right] for left, right in merges], np.int32
            ),
            token_bytes=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.binary(),
            ),
            token_triples=np.array(
                [int.from_bytes(trigram, "big") for trigram in sorted(trigrams)],
                np.int32,
            ),
            added_ids=added_ids,
            word_pattern=_PRETOKENIZE_PATTERN.format(
                L=_expand_character_class(r"\p{L}"),
                N=_expand_character_class(r"\p{N}"),
                S=_expand_character_class(r"\s"),
            ),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text into token IDs. Occurrences of an added token's string are encoded as that token."""
        batch_starts = range(0, max(len(texts), 1), _PIECES_PER_BATCH)
        return pa.concat_arrays(
            [
                self._encode_batch(texts[start : start + _PIECES_PER_BATCH])
                for start in batch_starts
            ]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of IDs into text, skipping null and unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        values, offsets = flatten_lists(ids)
        flat_ids = values.fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.token_bytes))
        )
        data, byte_offsets = to_byte_buffers(
            self.token_bytes.take(valid_ids).fill_null(b"")
        )
        texts = to_binary_array(data, byte_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode("utf-8", "replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _encode_batch(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = flatten_lists(
            pa.array(self._split(texts.to_pylist()), pa.list_(pa.string()))
        )
        added_indices = pc.index_in(words, pa.array(self.added_ids, pa.string()))
        # Replace each added token with a one-byte placeholder word, then set that symbol to the token's final ID.
        data, offsets = to_byte_buffers(
            pc.if_else(added_indices.is_valid(), " ", words)
        )
        symbols = self.byte_ids[data]
        added_ids = np.array(list(self.added_ids.values()), np.int32)
        symbols[offsets[pc.indices_nonzero(added_indices.is_valid()).to_numpy()]] = (
            added_ids[added_indices.drop_null().to_numpy()]
        )
        ids, positions = self._merge(symbols, self._parts(data, symbols, offsets))
        return to_list_array(ids, np.searchsorted(positions, offsets[text_offsets]))

    def _split(self, texts: list[str]) -> list[list[str]]:
        find_words = re.compile(self.word_pattern).findall
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def split_with_added_tokens(text: str) -> list[str]:
            parts = enumerate(added_pattern.split(text))
            return [
                word
                for i, part in parts
                for word in ([part] if i % 2 else find_words(part))
            ]

        return [
            (
                split_with_added_tokens(text)
                if added_pattern.search(text)
                else find_words(text)
            )
            for text in texts
        ]

    def _parts(
        self, data: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Split words into parts wherever no token can span two adjacent bytes, and return each byte's part index.

        A token that spans two bytes either consists of exactly that pair or contains it in a trigram. Parts are merged
        as independent words, so a very long word needs only as many iterations as its longest part.
        """
        word = offsets_to_row_indices(offsets)
        data_int32 = data.astype(np.int32)
        can_join_next = self._ranks(symbols, word, np.arange(len(symbols))) != _NO_MERGE
        is_token_trigram = np.isin(
            data_int32[:-2] << 16 | data_int32[1:-1] << 8 | data_int32[2:],
            self.token_triples,
            kind="table",
        )
        is_token_trigram &= word[:-2] == word[2:]
        can_join_next[:-2] |= is_token_trigram
        can_join_next[1:-1] |= is_token_trigram
        return lengths_to_offsets(~can_join_next)[:-1]

    def _merge(
        self, symbols: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to all words and return the token IDs with their start positions in ``symbols``.

        Each iteration merges all occurrences of every word's lowest-ranked pair. Words with no mergeable pair are
        dropped from the working arrays, and ranks are recomputed only for pairs adjacent to a newly merged symbol.
        """
        output_ids = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols))
        ranks = self._ranks(symbols, word, positions)
        while len(symbols):
            word_offsets = run_offsets(word)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks != _NO_MERGE
            output_ids[positions[~is_active]] = symbols[~is_active]
            left = _without_overlaps(np.flatnonzero(is_active & (ranks == min_ranks)))
            symbols[left] = self.merged_ids[ranks[left]]
            is_active[left + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            positions = positions[active_indices]
            word = word[active_indices]
            ranks = ranks[active_indices]
            merged_indices = np.searchsorted(active_indices, left)
            stale_indices = np.concatenate(
                [merged_indices[merged_indices > 0] - 1, merged_indices]
            )
            ranks[stale_indices] = self._ranks(symbols, word, stale_indices)
        token_starts = np.flatnonzero(output_ids >= 0)
        return output_ids[token_starts], token_starts

    def _ranks(
        self, symbols: np.ndarray, word: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each index in ``left`` by binary search on the pair keys."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = symbols[left].astype(np.int64) << 32 | symbols[right]
        key_indices = np.searchsorted(self.pair_keys, keys)
        is_pair = (
            (right > left)
            & (word[left] == word[right])
            & (self.pair_keys[key_indices] == keys)
        )
        return np.where(is_pair, self.pair_ranks[key_indices], _NO_MERGE)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a text column into token IDs."""

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_cache = PieceCache(vocabulary.encode)
        for texts in batches:
            yield from piece_cache.encode(texts)

    return bpe_encode(text_or_empty(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token IDs into text, including special tokens."""

    @F.arrow_udf("string")
    def bpe_decode(batch: pa.Array) -> pa.Array:
        return vocabulary.decode(batch)

    return bpe_decode(ids)


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode in one UDF, returning ``ids`` as little-endian 32-bit integers and the ``decoded`` text."""

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_cache = PieceCache(vocabulary.encode)
        for texts in batches:
            for ids in piece_cache.encode(texts):
                yield pa.StructArray.from_arrays(
                    [pack_token_ids(ids), vocabulary.decode(ids)], ["ids", "decoded"]
                )

    return bpe_round_trip(text_or_empty(text))


def _without_overlaps(left: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs, as in ``aaa``, by keeping every other consecutive position, starting from the left."""
    offsets = run_offsets(left - np.arange(len(left)))
    return left[(left - np.repeat(left[offsets[:-1]], np.diff(offsets))) % 2 == 0]


@cache
def _expand_character_class(character_class: str) -> str:
    """Expand a character class into explicit ranges using ``tokenizers``, whose Unicode version differs from Python's."""
    all_chars = (
        np.r_[0:0xD800, 0xE000:0x40000].astype("<u4").tobytes().decode("utf-32-le")
    )
    matching_chars = normalizers.Replace(
        Regex(f"[^{character_class}]+"), ""
    ).normalize_str(all_chars)
    code_points = np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")
    offsets = run_offsets(code_points - np.arange(len(code_points)))
    return "".join(
        rf"\U{first:08x}-\U{last:08x}"
        for first, last in zip(code_points[offsets[:-1]], code_points[offsets[1:] - 1])
    )


def _validate_merge_order(merges: list[list[str]]) -> None:
    """Check that no merge produces an input of an earlier one. Merging all occurrences at once relies on this."""
    token_to_rank = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        token_to_rank.get(part, -1) > rank
        for rank, pair in enumerate(merges)
        for part in pair
    ):
        raise ValueError("the merges are not in the order in which they were learned")


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": spec.get("normalizer"),
        "a pre-tokenizer other than ByteLevel": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", 1),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        "an added token of several words": any(
            can_be_cut(token["content"]) for token in spec["added_tokens"]
        ),
        **{name: model.get(name) for name in model_options},
        **{
            name: any(token[name] for token in spec["added_tokens"])
            for name in ("single_word", "lstrip", "rstrip")
        },
    }
    if violations := [name for name, present in unsupported.items() if present]:
        raise ValueError(
            f"not a plain byte-level BPE tokenizer: it has {', '.join(violations)}"
        )
