"""A common interface for byte-level and SentencePiece tokenizers: encode texts and map token ids to bytes."""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from prodrome.llm.arrays import to_list_array, lengths_to_offsets
from prodrome.llm.pieces import PieceCache

EncodeFn = Callable[[pa.Array], pa.Array]

_TEXTS_PER_CALL = 512
# Byte-level vocabularies map these bytes to the same code points, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): bytes([byte]) for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): bytes([byte])
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


class ByteMappedTokenizer(ABC):
    """A tokenizer loaded from a file on the driver and serialized to the tasks."""

    token_bytes: pa.Array
    # Whether words encode the same in isolation as in context, so each distinct word can be encoded once and cached.
    _by_word: bool

    def encoder(self) -> EncodeFn:
        """Return a per-task function that encodes texts to token id lists, adding no special tokens or prefix space."""
        encode = self._whole_encoder()
        if not self._by_word:
            return encode
        cache = PieceCache(encode)
        return lambda texts: pa.concat_arrays(list(cache.encode(texts)))

    @abstractmethod
    def _whole_encoder(self) -> EncodeFn:
        """Return an uncached ``encoder`` that passes whole texts to the tokenizer library."""


class ByteLevel(ByteMappedTokenizer):
    """A byte-level tokenizer from the ``tokenizers`` library. Special token strings are encoded as plain text."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        tokens = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        )
        self.token_bytes = pa.array(
            [
                b"".join(_CHAR_TO_BYTE.get(c) or c.encode() for c in token)
                for token in tokens
            ]
        )
        config = json.loads(self._definition)
        self._by_word = (
            config["normalizer"] is None
            and {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
            <= (config["pre_tokenizer"] or {}).items()
            and all(token["special"] for token in config["added_tokens"])
        )

    def _whole_encoder(self) -> EncodeFn:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True

        def encode(texts: pa.Array) -> pa.Array:
            ids, lengths = [], np.zeros(len(texts), np.int64)
            for start in range(0, len(texts), _TEXTS_PER_CALL):
                batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
                encoded = tokenizer.encode(
                    batch, is_pretokenized=True, add_special_tokens=False
                )
                ids += encoded.ids
                np.add.at(lengths, start + np.array(encoded.word_ids, np.int64), 1)
            return to_list_array(np.array(ids, np.int32), lengths_to_offsets(lengths))

        return encode


class SentencePieceTokenizer(ByteMappedTokenizer):
    """A SentencePiece BPE model. U+2581 in a piece decodes to a space, and ``<0xHH>`` decodes to the byte ``HH``."""

    def __init__(self, path: str):
        self._model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._model)
        piece_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace("\u2581", " ").encode()
            )
            for token_id, piece in enumerate(
                processor.id_to_piece(list(range(len(processor))))
            )
        ]
        self.token_bytes = pa.array(piece_bytes)
        self._by_word = not any(
            re.search(rb"[^ ][ \n]|[A-Za-z][.,]", piece) for piece in piece_bytes
        )
        if processor.normalize("a  b") != "\u2581a\u2581\u2581b" or any(
            b"\n" in piece[:-1] for piece in piece_bytes
        ):
            raise ValueError(
                f"{path} must add one space, keep all others, and end a piece at every line feed"
            )

    def _whole_encoder(self) -> EncodeFn:
        processor = SentencePieceProcessor(model_proto=self._model)
        # Prepend a newline to absorb the model's dummy prefix space, then strip the tokens for both.
        n_prefix_tokens = len(processor.encode("\n"))

        def encode(texts: pa.Array) -> pa.Array:
            ids = (
                processor.encode(
                    [f"\n{text}" for text in texts.to_pylist()], num_threads=1
                )
                if len(texts)
                else []
            )
            return pc.list_slice(pa.array(ids, pa.list_(pa.int32())), n_prefix_tokens)

        return encode
