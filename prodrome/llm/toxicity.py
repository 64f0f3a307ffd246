"""Toxicity classifier trained with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Unlabelled text is a mix of toxic and clean. The loss on clean text is estimated by treating all unlabelled text as
clean and subtracting the toxic contribution, measured on the confirmed toxic texts. Keeping this estimate non-negative
prevents the model from overfitting the confirmed texts. No text is ever used as a labelled negative example.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from prodrome.llm.arrays import (
    flatten_lists,
    to_list_array,
    mix64,
    offsets_to_row_indices,
    iter_text_slices,
)
from prodrome.llm.corpus import sample_by_hash, small_batches
from prodrome.llm.words import TokenizedTexts
from prodrome.operators.relational import broadcast_if_small
from prodrome.runtime import Materializer, cached, scratch_tables

TOXICITY_THRESHOLD = 0.3

_STEM_SIZES = (4, 5, 6, 7, 8)
_SAMPLE_ROLES = ("confirmed", "unlabelled")
_SLICE_BYTES = 2 << 20
_SKETCH_WORDS = 3
_SHINGLE_WORDS = 5
_SIGNATURE_SIZE = 64
_MIN_SIGNATURE_SIMILARITY = 0.6
_MIN_CUE_PRECISION = 0.5
_MIN_CUE_EVIDENCE = 4.0
_TYPICAL_WORDS = 300
# Slightly overestimating the prior only raises clean scores a little, whereas underestimating it drops useful features.
_PRIOR_TOLERANCE = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on hash samples of at most ``max_confirmed`` and ``max_unlabelled`` full texts.

    ``prior`` is the toxic fraction of the corpus and defaults to that of the labelled texts. If the unlabelled data
    contradicts that value (e.g. the labels are biased towards toxic texts or cover only those), it is estimated from
    the texts. The model learns a weight for each cue, i.e. each word or stem that indicates toxicity in the sample.
    ``sparsity`` is the L1 penalty on those weights. ``dropout`` is the fraction of each text's cues masked at every
    step to prevent co-adaptation.
    """

    prior: float | None = None
    max_confirmed: int = 10_000
    max_unlabelled: int = 30_000
    sparsity: float = 0.05
    dropout: float = 0.5
    steps: int = 300
    learning_rate: float = 0.1


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic model whose features are the square roots of length-normalised cue counts."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a full text is toxic. Texts without cues (e.g. null or empty) score lowest."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for words in _iter_word_slices(batches):
                cue_indices, strengths, offsets = _cue_strengths(words, self.cues)
                logits = np.bincount(
                    offsets_to_row_indices(offsets),
                    self.weights[cue_indices] * strengths,
                    len(words.counts),
                )
                yield pa.array(_sigmoid(logits + self.bias))

        return toxicity(F.coalesce(text, F.lit("")))


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityClassifier:
    """Train on ``docs`` as unlabelled data, with those marked 1 in ``labels`` (``doc_id``, ``toxic``) as positives.

    A text is confirmed toxic if any of its duplicates has a label of 1. Exact duplicates and most near-duplicates count
    once, so the wording of a heavily duplicated text is not mistaken for a toxicity signal. Null ids and null labels
    never match, and empty texts are ignored. If there are no confirmed texts, every score is 0.
    """
    if config.prior is not None and not 0 < config.prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    with small_batches(docs.sparkSession), scratch_tables(
        docs.sparkSession
    ) as materializer:
        sample = materializer(
            _build_training_sample(docs, labels, config, materializer)
        )
        sample_sizes = sample.agg(
            *(F.count_if(role).alias(role) for role in _SAMPLE_ROLES)
        ).first()
        if not sample_sizes.confirmed:
            return ToxicityClassifier(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        with cached(_count_features(sample)) as feature_counts:
            prior = config.prior or _estimate_prior(
                sample, feature_counts, sample_sizes
            )
            cues = _select_cues(feature_counts, sample_sizes, prior)
        examples = sample.select(
            "sketch",
            "original",
            *_SAMPLE_ROLES,
            _extract_cues("text", cues).alias("found"),
        ).toArrow()
    examples = examples.sort_by(
        [("sketch", "ascending"), ("original", "ascending")]
    ).flatten()
    (cue_indices, offsets), (strengths, _) = flatten_lists(
        examples["found.cue"]
    ), flatten_lists(examples["found.strength"])
    features = (
        offsets_to_row_indices(offsets),
        cue_indices.to_numpy(),
        strengths.to_numpy(),
    )
    sample_weights = (
        examples[role].to_numpy() / sample_sizes[role] for role in _SAMPLE_ROLES
    )
    weights, bias = minimize_risk(features, len(cues), *sample_weights, prior, config)
    return ToxicityClassifier(cues[weights > 0], weights[weights > 0], bias)


def drop_toxic(
    docs: DataFrame,
    classifier: ToxicityClassifier,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns. Does not shuffle."""
    return docs.where(classifier.score(docs["text"]) < threshold)


def minimize_risk(
    features: tuple[np.ndarray, np.ndarray, np.ndarray],
    n_features: int,
    confirmed_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the nnPU risk under the sigmoid loss with Adam, returning non-negative weights and a bias.

    ``features`` is a sparse matrix in COO format (rows, columns, values). ``confirmed_weights`` and
    ``unlabelled_weights`` hold each row's normalised weight in the two samples.
    """
    (rows, columns, values), rng = features, np.random.default_rng(0)
    params = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    l1_penalty = np.append(
        np.full(n_features, config.sparsity * prior * confirmed_weights.max()), 0.0
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    pos_weights = prior * confirmed_weights
    neg_weights = unlabelled_weights - prior * confirmed_weights
    for step in range(1, config.steps + 1):
        masked_values = values * (rng.random(len(values)) >= config.dropout)
        probs = _sigmoid(
            np.bincount(rows, params[columns] * masked_values, len(confirmed_weights))
            + params[-1]
        )
        # If the estimated loss on clean text is negative, do gradient ascent on it instead of minimising the risk.
        logit_grad = (
            probs
            * (1 - probs)
            * (neg_weights - pos_weights if neg_weights @ probs >= 0 else -neg_weights)
        )
        gradient = (
            np.append(
                np.bincount(columns, logit_grad[rows] * masked_values, n_features),
                logit_grad.sum(),
            )
            + l1_penalty
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = config.learning_rate * min(
            1.0, 2 * (1 - (step - 1) / config.steps)
        )
        params -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _build_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    materializer: Materializer,
) -> DataFrame:
    """Return deduplicated ``text`` and ``label`` rows with ``confirmed`` and ``unlabelled`` sample membership flags."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("draw")).where(
        F.octet_length("text") > 0
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max((F.col("toxic") == 1).cast("int")).alias("label")
    )
    with_labels = texts.drop("text").join(
        broadcast_if_small(doc_labels), "doc_id", "left"
    )
    deduplicated = materializer(
        with_labels.groupBy("draw").agg(
            F.min("doc_id").alias("first_id"), F.max("label").alias("label")
        )
    )

    confirmed = sample_by_hash(
        deduplicated.where(F.col("label") == 1), F.col("draw"), config.max_confirmed
    )
    unlabelled = sample_by_hash(deduplicated, F.col("draw"), config.max_unlabelled)
    sampled_keys = confirmed.withColumn("unlabelled", F.lit(False)).union(
        unlabelled.withColumn("unlabelled", F.lit(True))
    )
    sample = texts.join(F.broadcast(sampled_keys), "draw").where(
        F.col("doc_id").eqNullSafe(F.col("first_id"))
    )
    sample = materializer(
        sample.withColumn("hashes", _minhash_signatures("text"))
        .select("*", "hashes.*")
        .drop("hashes")
    )
    candidates = sample.select(
        "sketch", "signature", "draw", F.col("label").eqNullSafe(1).alias("confirmed")
    )
    canonical_mapping = candidates.groupBy("sketch").applyInArrow(
        _find_canonical_texts, "draw bigint, original bigint"
    )
    is_canonical = F.col("draw") == F.col("original")
    return (
        sample.join(F.broadcast(canonical_mapping), "draw")
        .groupBy("sketch", "original")
        .agg(
            F.max_by("text", is_canonical).alias("text"),
            F.max_by("label", is_canonical).alias("label"),
            F.max("label").eqNullSafe(1).alias("confirmed"),
            F.max("unlabelled").alias("unlabelled"),
        )
    )


def _minhash_signatures(text: str) -> Column:
    """Compute a ``sketch`` (blocking key for near-duplicate candidates) and a ``signature`` to verify them.

    Both consist of MinHash values, each of which matches between two texts with probability equal to the Jaccard
    similarity of their shingles.
    """

    def compute_minhashes(
        words: TokenizedTexts, shingle_size: int, n_hashes: int
    ) -> np.ndarray:
        shingle_starts = np.arange(len(words.starts))
        is_nonempty = words.counts > 0
        hashes = words.window_hashes(
            shingle_starts,
            np.minimum(words.offsets[1:][words.owners] - shingle_starts, shingle_size),
        )
        minhashes = np.full((len(is_nonempty), n_hashes), np.iinfo(np.int64).max)
        for column in minhashes.T:
            column[is_nonempty] = np.minimum.reduceat(
                hashes.view(np.int64), words.offsets[:-1][is_nonempty]
            )
            hashes = mix64(hashes)
        return minhashes.ravel()

    @F.arrow_udf("struct<sketch: bigint, signature: array<bigint>>")
    def minhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in _iter_word_slices(batches):
            offsets = _SIGNATURE_SIZE * np.arange(len(words.offsets))
            signature = to_list_array(
                compute_minhashes(words, _SHINGLE_WORDS, _SIGNATURE_SIZE), offsets
            )
            yield pa.StructArray.from_arrays(
                [compute_minhashes(words, _SKETCH_WORDS, 1), signature],
                ["sketch", "signature"],
            )

    return minhash_udf(text)


def _find_canonical_texts(texts: pa.Table) -> pa.Table:
    """Map each text to the first canonical text with a similar signature, or to itself. Confirmed texts come first."""
    texts = texts.sort_by([("confirmed", "descending"), ("draw", "ascending")])
    signatures = (
        flatten_lists(texts["signature"])[0].to_numpy().reshape(-1, _SIGNATURE_SIZE)
    )
    canonical_indices = np.arange(len(texts))
    unassigned = np.arange(len(texts))
    while len(unassigned):
        is_similar = (signatures[unassigned] == signatures[unassigned[0]]).mean(
            axis=1
        ) >= _MIN_SIGNATURE_SIMILARITY
        canonical_indices[unassigned[is_similar]], unassigned = (
            unassigned[0],
            unassigned[~is_similar],
        )
    return pa.table(
        {"draw": texts["draw"], "original": texts["draw"].take(canonical_indices)}
    )


def _count_features(sample: DataFrame) -> DataFrame:
    """Count ``confirmed`` and ``unlabelled`` document frequencies for each feature (``cue``) of a confirmed text."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _SLICE_BYTES):
                features, text_indices = _hash_features(
                    TokenizedTexts(batch["text"][rows], split_at_punctuation=True)
                )
                is_first = ~pd.Index(
                    features + mix64(text_indices).view(np.int64)
                ).duplicated()
                codes, unique_features = pd.factorize(features[is_first])
                role_masks = {
                    role: batch[role][rows].to_numpy(zero_copy_only=False)[
                        text_indices[is_first]
                    ]
                    for role in _SAMPLE_ROLES
                }
                doc_freqs = {
                    role: np.bincount(codes[mask], minlength=len(unique_features))
                    for role, mask in role_masks.items()
                }
                yield pa.record_batch({"cue": unique_features} | doc_freqs)

    partial_counts = sample.mapInArrow(
        count_doc_frequencies, "cue bigint, confirmed bigint, unlabelled bigint"
    )
    return (
        partial_counts.groupBy("cue")
        .agg(*(F.sum(role).alias(role) for role in _SAMPLE_ROLES))
        .where("confirmed > 0")
    )


def _estimate_prior(
    sample: DataFrame, feature_counts: DataFrame, sample_sizes: Row
) -> float:
    """Estimate the class prior as the toxic fraction of the labelled texts, unless the features clearly contradict it.

    Toxic text is a subset of the unlabelled text, so the prior is bounded above by each feature's unlabelled rate
    divided by its confirmed rate. The fallback estimate comes from the feature with the lowest bound, allowing two
    standard errors on both counts. If neither estimate is usable, only the confirmed texts count as toxic.
    """
    confirmed_count = F.col("confirmed")
    unlabelled_count = F.col("unlabelled") + 1
    size_ratio = sample_sizes.confirmed / sample_sizes.unlabelled
    upper_bound = (
        size_ratio
        * (unlabelled_count + 2 * F.sqrt(unlabelled_count))
        / (confirmed_count - 2 * F.sqrt(confirmed_count))
    )
    min_bound, estimate = (
        feature_counts.where(confirmed_count > 4)
        .agg(
            F.min(upper_bound),
            F.min_by(size_ratio * unlabelled_count / confirmed_count, upper_bound),
        )
        .first()
    )
    labelled_prior, n_confirmed = (
        sample.where("unlabelled").agg(F.avg("label"), F.count_if("confirmed")).first()
    )
    max_prior = min(min_bound or 1, 1)
    if 0 < (labelled_prior or 0) < min(max_prior + _PRIOR_TOLERANCE, 1):
        return labelled_prior
    return (
        estimate
        if max_prior < 1
        else max(n_confirmed, 1) / (sample_sizes.unlabelled + 1)
    )


def _select_cues(
    feature_counts: DataFrame, sample_sizes: Row, prior: float
) -> np.ndarray:
    """Select the features that are significantly overrepresented in confirmed texts and meet the minimum precision."""
    observed = F.col("confirmed")
    expected = (
        (F.col("unlabelled") + 1)
        * sample_sizes.confirmed
        / (sample_sizes.unlabelled + 1)
    )
    lift = F.least(observed / expected, F.lit(1 / prior))
    # Poisson log-likelihood ratio against the null hypothesis that the feature is independent of toxicity.
    evidence = observed * F.log(lift) - expected * (lift - 1)
    candidates = feature_counts.where(
        (lift > 1) & (prior * lift >= _MIN_CUE_PRECISION)
    ).select("cue", evidence.alias("evidence"))
    min_evidence = min(
        _MIN_CUE_EVIDENCE, max(candidates.agg(F.max("evidence")).first()[0] or 0, 0) / 2
    )
    selected = candidates.where(F.col("evidence") >= min_evidence).toArrow()
    return selected.sort_by([("evidence", "descending"), ("cue", "ascending")])[
        "cue"
    ].to_numpy()


def _extract_cues(text: str, cues: np.ndarray) -> Column:
    @F.arrow_udf("struct<cue: array<bigint>, strength: array<double>>")
    def find_cues(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in _iter_word_slices(batches):
            cue_indices, strengths, offsets = _cue_strengths(words, cues)
            yield pa.StructArray.from_arrays(
                [
                    to_list_array(cue_indices, offsets),
                    to_list_array(strengths, offsets),
                ],
                ["cue", "strength"],
            )

    return find_cues(text)


def _cue_strengths(
    words: TokenizedTexts, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cue indices, cue strengths and per-text offsets, in CSR layout."""
    features, text_indices = _hash_features(words)
    cue_indices = pd.Index(cues).get_indexer(features)
    packed_keys, counts = np.unique(
        text_indices[cue_indices >= 0] << 32 | cue_indices[cue_indices >= 0],
        return_counts=True,
    )
    strengths = np.sqrt(counts / (1 + words.counts[packed_keys >> 32] / _TYPICAL_WORDS))
    return (
        packed_keys & 0xFFFFFFFF,
        strengths,
        np.searchsorted(packed_keys >> 32, np.arange(len(words.offsets))),
    )


def _hash_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems (which match inflected forms), and the text index of each."""
    stem_masks = [words.ends - words.starts > size for size in _STEM_SIZES]
    stems = [words.stems(size)[mask] for size, mask in zip(_STEM_SIZES, stem_masks)]
    text_indices = [words.owners[mask] for mask in stem_masks]
    return np.concatenate([words.hashes, *stems]).view(np.int64), np.concatenate(
        [words.owners, *text_indices]
    )


def _iter_word_slices(batches: Iterator[pa.Array]) -> Iterator[TokenizedTexts]:
    for texts in batches:
        for rows in iter_text_slices(texts, _SLICE_BYTES):
            yield TokenizedTexts(texts[rows], split_at_punctuation=True)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
