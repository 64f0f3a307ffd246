"""Interchangeable text encoders for question search: TF-IDF fitted on the questions, or a pretrained model."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    StopWordsRemover,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.basics import make_arrow_udf
from prodrome.models.batches import apply_in_batches, to_lists
from prodrome.runtime import collect_bounded, distribute_folder

MAX_TERMS = 100_000
# A non-negative sparse vector of length ``size``, with its non-zero ``values`` at ascending ``indices``.
SPARSE_VECTOR_TYPE = "struct<size: int, indices: array<int>, values: array<float>>"

_WINDOWS_PER_INFERENCE = 64
# Tokens per window, unless the tokenizer configures its own limit.
_DEFAULT_WINDOW = 512


class Encoder(ABC):
    """Base class for text encoders. Fitted state is plain data, which an index stores under the encoder's ``name``.

    Vectors are float arrays, or ``SPARSE_VECTOR_TYPE`` structs if ``is_sparse`` is true.
    """

    name: str
    is_sparse = False

    def fit(self, questions: DataFrame) -> dict:
        """Fit on the questions' ``text`` column and return JSON-serializable state."""
        return {}

    @abstractmethod
    def encode(self, df: DataFrame, state: dict) -> DataFrame:
        """Add a ``vector`` column that encodes the ``text`` column."""


class TfIdfEncoder(Encoder):
    """TF-IDF encoder over the question vocabulary. It needs no model files and runs entirely in the JVM.

    Out-of-vocabulary terms cannot distinguish between questions and are ignored.
    """

    name = "tf-idf"
    is_sparse = True

    def fit(self, questions: DataFrame) -> dict:
        terms_df = questions.select(
            F.explode(F.array_distinct(tokenize_text())).alias("term")
        )
        filtered_df = terms_df.filter(
            ~F.col("term").isin(StopWordsRemover.loadDefaultStopWords("english"))
        )
        doc_freqs = collect_bounded(
            filtered_df.groupBy("term").count(), MAX_TERMS, "the vocabulary"
        ).sort_by("term")
        # Count one extra empty document so that a term found in every question still has a non-zero IDF.
        n_docs = questions.count() + 1
        return {
            row["term"]: math.log((n_docs + 1) / (row["count"] + 1))
            for row in doc_freqs.to_pylist()
        }

    def encode(self, df: DataFrame, state: dict) -> DataFrame:
        if not state:
            return df.withColumn(
                "vector",
                F.struct(F.lit(0), F.array(), F.array()).cast(SPARSE_VECTOR_TYPE),
            )
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(state), "_terms", "_present", binary=True
        )
        idf_scaler = ElementwiseProduct(
            scalingVec=list(state.values()), inputCol="_present", outputCol="_weights"
        )
        weighted_df = idf_scaler.transform(
            vectorizer.transform(df.withColumn("_terms", tokenize_text()))
        )
        vector = F.unwrap_udt("_weights").dropFields("type").cast(SPARSE_VECTOR_TYPE)
        return weighted_df.select(*df.columns, vector.alias("vector"))


class SentenceEncoder(Encoder):
    """A pretrained sentence encoder exported to ONNX, such as a biomedical BERT.

    ``model_dir`` is a directory on the driver with ``model.onnx`` and ``tokenizer.json``. Spark distributes it to the
    executors, which need ``onnxruntime`` and ``tokenizers``. Token embeddings are mean-pooled into one vector per text.
    Texts longer than the model's context window are split into multiple windows rather than truncated.
    """

    name = "onnx-sentence"

    def __init__(self, model_dir: str):
        self._model_dir = model_dir

    def encode(self, df: DataFrame, state: dict) -> DataFrame:
        archive = distribute_folder(df.sparkSession, self._model_dir)

        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = _SentenceModel(SparkFiles.get(archive))
            for texts in batches:
                yield apply_in_batches(model.encode, _WINDOWS_PER_INFERENCE, texts)

        return df.withColumn("vector", make_arrow_udf(embed, "array<float>")("text"))


def resolve_encoder(encoder: str | Encoder | None) -> Encoder:
    """Return an ``Encoder`` unchanged, a ``SentenceEncoder`` for a model directory, or TF-IDF by default."""
    return (
        SentenceEncoder(encoder)
        if isinstance(encoder, str)
        else encoder or TfIdfEncoder()
    )


def to_dense_array(vector: Column) -> Column:
    """Convert a ``SPARSE_VECTOR_TYPE`` column to a dense array by filling the gaps around its values with zeros."""
    prev_indices = F.array_prepend(vector["indices"], -1)
    gaps = F.zip_with(
        F.array_append(vector["indices"], vector["size"]),
        prev_indices,
        lambda idx, prev: idx - prev - 1,
    )
    zero = F.lit(0).cast("float")
    segments = F.zip_with(
        gaps,
        vector["values"],
        lambda gap, value: F.array_append(F.array_repeat(zero, gap), value),
    )
    return F.slice(F.flatten(segments), 1, vector["size"])


def tokenize_text(text_col: str = "text") -> Column:
    """Split a text column into alphanumeric tokens."""
    return F.regexp_extract_all(text_col, F.lit(r"[\p{L}\p{N}]+"), 0)


class _SentenceModel:
    """The tokenizer and ONNX session of a sentence encoder, loaded once per task."""

    def __init__(self, model_dir: str):
        import onnxruntime
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        self._tokenizer.enable_truncation(
            (self._tokenizer.truncation or {}).get("max_length", _DEFAULT_WINDOW)
        )
        self._tokenizer.enable_padding(
            **{**(self._tokenizer.padding or {}), "length": None}
        )
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._network = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token embeddings, mean-pooled across all its windows."""
        windows_by_text = [
            [enc, *enc.overflowing]
            for enc in self._tokenizer.encode_batch(texts.to_pylist())
        ]
        windows = [
            window for text_windows in windows_by_text for window in text_windows
        ]
        starts = range(0, len(windows), _WINDOWS_PER_INFERENCE)
        sums = np.vstack(
            [
                self._token_sums(windows[start : start + _WINDOWS_PER_INFERENCE])
                for start in starts
            ]
        )
        text_offsets = np.cumsum([0, *map(len, windows_by_text[:-1])])
        n_tokens = np.add.reduceat(
            [sum(window.attention_mask) for window in windows], text_offsets
        )
        return to_lists(
            (
                np.add.reduceat(sums, text_offsets) / np.maximum(n_tokens, 1)[:, None]
            ).astype(np.float32)
        )

    def _token_sums(self, windows: list) -> np.ndarray:
        inputs = {
            "input_ids": [window.ids for window in windows],
            "attention_mask": [window.attention_mask for window in windows],
            "token_type_ids": [window.type_ids for window in windows],
        }
        input_feed = {
            spec.name: np.array(inputs[spec.name], np.int64)
            for spec in self._network.get_inputs()
        }
        return np.einsum(
            "wt,wtd->wd",
            inputs["attention_mask"],
            self._network.run(None, input_feed)[0],
        )
