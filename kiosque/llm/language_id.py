"""Identify the language of texts from the mean embedding of their hashed subwords.

Subwords are byte n-grams of each lowercased word, including word boundary markers. A linear softmax classifier
predicts the language from their mean embedding. A held-out set is used to calibrate the probabilities
and choose the confidence threshold for rejecting predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, make_valid_utf8, when, xxhash64

from kiosque.llm.arrays import sizes_to_bounds
from kiosque.llm.frames import pack_columns, unpack_columns
from kiosque.llm.sampling import balanced_sample, collect_training_texts
from kiosque.llm.texts import (
    LETTERS,
    SPACE,
    tokenize_lowercase,
    rebatch_by_bytes,
    struct_column,
    batched_text_udf,
)

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 16

_EMBEDDING_SIZE = 16
_LEARNING_RATE = 2.0
_CALIBRATION_SHARE = 0.1
_CALIBRATION_EXCERPTS = 4000
_SHORTEST_EXCERPT, _LONGEST_EXCERPT = 16, 1024
_SUBWORDS_PER_STEP = 4096
# Approximately 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1


class LanguageModel(NamedTuple):
    """A trained language classifier with 4 MB of embeddings, plus 64 bytes of output weights per language."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    threshold: float


def fit_language_model(
    documents: DataFrame,
    max_examples: int = 8000,
    max_chars: int = 2048,
    steps: int = 30_000,
    rejection_rate: float = 0.005,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using up to ``max_examples`` texts truncated to ``max_chars``.

    Sampling is balanced across languages. Rows with no language or no letters are ignored, and a model with no
    training data predicts ``und``. The threshold is chosen to reject a ``rejection_rate`` fraction of texts
    in the training languages, and is at least 0.5. Training is deterministic for a given input and seed.
    """
    # Hash the join key so that rows with a null id can also be sampled and joined back to their text.
    labelled_df = documents.select(
        xxhash64("doc_id").alias("doc_id"), "text", col("lang").alias("label")
    )
    sampled_ids_df = broadcast(
        balanced_sample(labelled_df.drop("text"), max_examples, seed)
    )
    sample_df = labelled_df.join(
        sampled_ids_df, sampled_ids_df.columns, "left_semi"
    ).filter(_has_letter("text"))
    examples = collect_training_texts(sample_df, max_examples, max_chars)
    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    hashed_texts = [
        buckets
        for batch in rebatch_by_bytes(examples.to_batches())
        for buckets in _hash_subwords(batch["text"])
    ]

    rng = np.random.default_rng(seed)
    # Zero-initialize the embeddings so that subwords unseen in training only lower the confidence.
    embeddings = np.zeros((1 << BUCKET_BITS, _EMBEDDING_SIZE), np.float32)
    output_weights = rng.normal(0, 1, (_EMBEDDING_SIZE, max(len(languages), 1))).astype(
        np.float32
    )
    train_indices, calibration_indices = _train_calibration_split(labels)
    if len(train_indices):
        indices = rng.choice(train_indices, steps)
        _train_sgd(
            embeddings,
            output_weights,
            _sample_excerpts(hashed_texts, indices, rng),
            labels[indices],
        )
    threshold = 0.5
    if len(calibration_indices):
        indices = rng.choice(calibration_indices, _CALIBRATION_EXCERPTS)
        output_weights /= _fit_temperature(
            _mean_embeddings(embeddings, _sample_excerpts(hashed_texts, indices, rng))
            @ output_weights,
            labels[indices],
        )
        scores = _softmax(
            _mean_embeddings(embeddings, [hashed_texts[i] for i in calibration_indices])
            @ output_weights
        ).max(axis=1)
        # Conformal quantile: a new text's score is equally likely to take any of n + 1 ranks among these scores.
        threshold = max(
            [
                threshold,
                *np.sort(scores)[: int(rejection_rate * (len(scores) + 1))].tolist(),
            ]
        )
    return LanguageModel(
        languages.tolist() or [UNDETERMINED], embeddings, output_weights, threshold
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language of the full ``text`` as ``lang_pred``, its probability ``score``, and ``rejected``.

    ``rejected`` flags low-confidence predictions, such as those for a language unseen in training. Text that is
    null or contains no letters is labelled ``und``, scores 0 and is rejected.
    """
    predict_udf = batched_text_udf(
        partial(_predict, model), "language string, probability double"
    )
    predictions_df = pack_columns(documents, guess=predict_udf(make_valid_utf8("text")))
    has_prediction = _has_letter("row.text") & (col("guess.language") != UNDETERMINED)
    score = when(has_prediction, col("guess.probability")).otherwise(0.0)
    language = when(has_prediction, col("guess.language")).otherwise(UNDETERMINED)
    return unpack_columns(
        predictions_df,
        lang_pred=language,
        score=score,
        rejected=score <= model.threshold,
    )


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _predict(model: LanguageModel, column: pa.Array) -> pa.Array:
    probabilities = _softmax(
        _mean_embeddings(model.embeddings, _hash_subwords(column)) @ model.output
    )
    languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
    return struct_column(language=languages, probability=probabilities.max(axis=1))


def _mean_embeddings(
    embeddings: np.ndarray, hashed_texts: Sequence[np.ndarray]
) -> np.ndarray:
    means = np.zeros((len(hashed_texts), _EMBEDDING_SIZE))
    ones = np.ones(_SUBWORDS_PER_STEP, np.float32)
    for mean, buckets in zip(means, hashed_texts):
        for start in range(0, len(buckets), _SUBWORDS_PER_STEP):
            vectors = embeddings.take(
                buckets[start : start + _SUBWORDS_PER_STEP], axis=0
            )
            mean += ones[: len(vectors)] @ vectors / len(buckets)
    return means


def _hash_subwords(column: pa.Array) -> list[np.ndarray]:
    """Return the hash buckets of each text's subwords, in order."""
    words = tokenize_lowercase(column, LETTERS).single_spaced()
    size = len(words.data) - 1
    lengths = range(2, MAX_SUBWORD_LENGTH + 1)
    padded_bytes = np.concatenate(
        [words.data, np.full(MAX_SUBWORD_LENGTH, SPACE, np.uint8)]
    )
    buckets = np.empty((size, len(lengths)), np.uint16)
    valid_mask = np.empty((size, len(lengths)), bool)
    packed_ngrams = padded_bytes[:size].astype(np.uint32)
    within_word = np.ones(size, bool)
    for index, length in enumerate(lengths):
        last_bytes = padded_bytes[length - 1 : length - 1 + size]
        packed_ngrams = packed_ngrams << 8 | last_bytes
        buckets[:, index], valid_mask[:, index] = (
            packed_ngrams * _HASH_MULTIPLIER >> (32 - BUCKET_BITS),
            within_word,
        )
        within_word &= last_bytes != SPACE
    ngrams_per_word = sum(
        (words.ends - words.starts + 3 - length).clip(0) for length in lengths
    )
    return np.split(
        buckets[valid_mask], sizes_to_bounds(ngrams_per_word)[words.bounds[1:-1]]
    )


def _train_calibration_split(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stratified training and calibration indices. Languages with few examples are used only for training."""
    order = np.argsort(labels, kind="stable")
    counts = np.bincount(labels)
    ranks = np.arange(len(labels)) - np.repeat(sizes_to_bounds(counts)[:-1], counts)
    is_held_out = ranks + 1 <= np.repeat(counts, counts) * _CALIBRATION_SHARE
    return order[~is_held_out], order[is_held_out]


def _sample_excerpts(
    hashed_texts: Sequence[np.ndarray], indices: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    """Sample word- to paragraph-length excerpts from the selected texts, so the model also handles short inputs."""
    sizes = np.geomspace(_SHORTEST_EXCERPT, _LONGEST_EXCERPT, len(indices)).astype(int)
    rng.shuffle(sizes)
    starts = rng.integers(
        (np.array([len(buckets) for buckets in hashed_texts])[indices] - sizes).clip(0)
        + 1
    )
    return [
        hashed_texts[index][start : start + size]
        for index, start, size in zip(indices, starts, sizes)
    ]


def _train_sgd(
    embeddings: np.ndarray,
    output_weights: np.ndarray,
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
) -> None:
    """Minimize cross-entropy in place using per-example SGD with linear learning rate decay."""
    learning_rates = np.linspace(
        _LEARNING_RATE, 0, len(labels), endpoint=False, dtype=np.float32
    )
    for example, label, learning_rate in zip(examples, labels, learning_rates):
        buckets, counts = np.unique(example, return_counts=True)
        frequencies = (counts / len(example)).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        grad_logits = _softmax(mean @ output_weights)
        grad_logits[label] -= 1
        embeddings[buckets] = vectors - frequencies[:, None] * (
            output_weights @ grad_logits * learning_rate
        )
        output_weights -= mean[:, None] * (
            grad_logits * learning_rate / _EMBEDDING_SIZE
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes cross-entropy.

    Targets are smoothed as in Platt scaling to avoid overconfidence when every prediction is correct.
    """
    n_examples, n_languages = logits.shape
    targets = (n_examples * (labels[:, None] == np.arange(n_languages)) + 1) / (
        n_examples + n_languages
    )

    def loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.125, 8, 49), key=loss))
