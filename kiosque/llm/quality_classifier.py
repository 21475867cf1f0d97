"""Score text quality with a small byte-level convolutional neural network.

Each text is split into overlapping chunks that cover its full length. Convolution and max pooling are applied to
each chunk's byte embeddings, and a hidden layer maps the pooled features to a logit. The score is the sigmoid of
the mean chunk logit. Because the model operates on bytes, it needs no vocabulary and is language-agnostic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col

from kiosque.llm.arrays import sizes_to_bounds, bounds_to_group_ids
from kiosque.llm.sampling import balanced_sample, collect_training_texts
from kiosque.llm.texts import TextBatch, batched_text_udf, to_text_batch

CHUNK_BYTES = 128
OVERLAP_BYTES = 8
FILTER_WIDTH = 4

_EMBEDDING_SIZE = 8
_FILTERS = 32
_HIDDEN_UNITS = 32
_PAD_TOKEN = 256
_CHUNKS_PER_STEP = 32
_TEXTS_PER_BATCH, _CHUNKS_PER_TEXT = 48, 3
_LEARNING_RATE = 0.02


class QualityModel(NamedTuple):
    """The weights of the network, about 18 kB."""

    embeddings: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_chars: int = 8192,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 = good, 0 = bad) from document ``text``, joined on ``doc_id``.

    Uses up to ``max_examples`` texts truncated to ``max_chars``. Sampling is balanced across classes, and examples
    are reweighted to the original class distribution. Other labels and null ids are ignored. With no training
    data, the model scores every text 0.5. Training is deterministic for a given input and seed.
    """
    is_valid = col("doc_id").isNotNull() & col("quality").isin(0, 1)
    valid_labels_df = labels.filter(is_valid).select(
        "doc_id", col("quality").cast("int").alias("label")
    )
    sampled_ids_df = broadcast(balanced_sample(valid_labels_df, max_examples, seed))
    examples = collect_training_texts(
        documents.select("doc_id", "text").join(sampled_ids_df, "doc_id"),
        max_examples,
        max_chars,
    )

    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    if len(examples):
        positive_rate = valid_labels_df.agg(avg("label")).first()[0]
        texts = to_text_batch(examples["text"].combine_chunks())
        targets = examples["label"].to_numpy()
        sample_weights = (
            np.where(targets, positive_rate, 1 - positive_rate)
            * len(targets)
            / np.bincount(targets)[targets]
        )
        _train(model, texts, targets, sample_weights, steps, rng)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality. Null and empty texts score the same."""
    return documents.withColumn("score", _quality_probability(model))


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    return documents.filter(_quality_probability(model) >= threshold)


def _quality_probability(model: QualityModel) -> Column:
    def predict_batch(column: pa.Array) -> pa.Array:
        texts = to_text_batch(column)
        starts, bounds = _chunk_starts(texts)
        ends = texts.bounds[bounds_to_group_ids(bounds) + 1]
        batch_slices = (
            slice(offset, offset + _CHUNKS_PER_STEP)
            for offset in range(0, len(starts), _CHUNKS_PER_STEP)
        )
        pooled = [
            _conv_activations(
                model, _byte_windows(texts, starts[batch], ends[batch])
            ).max(axis=0)
            for batch in batch_slices
        ]
        logits = (
            _hidden_layer(model, np.concatenate(pooled)) @ model.output
            + model.output_bias
        )
        return pa.array(
            _sigmoid(
                np.add.reduceat(logits.astype(np.float64), bounds[:-1])
                / np.diff(bounds)
            )
        )

    return batched_text_udf(predict_batch, "double")(col("text").cast("binary"))


def _chunk_starts(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return chunk start offsets and per-text chunk bounds. The last chunk is aligned to the end of its text."""
    stride = CHUNK_BYTES - OVERLAP_BYTES
    last_starts = (np.diff(texts.bounds) - CHUNK_BYTES).clip(0)
    bounds = sizes_to_bounds(-(-last_starts // stride) + 1)
    text_ids = bounds_to_group_ids(bounds)
    return (
        texts.bounds[text_ids]
        + np.minimum(
            (np.arange(len(text_ids)) - bounds[text_ids]) * stride,
            last_starts[text_ids],
        ),
        bounds,
    )


def _byte_windows(
    texts: TextBatch, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Return sliding byte windows indexed by position and chunk. Texts shorter than a chunk are padded."""
    positions = starts + np.arange(CHUNK_BYTES)[:, None]
    in_bounds = positions < text_ends
    tokens = np.full(positions.shape, _PAD_TOKEN)
    tokens[in_bounds] = texts.data[positions[in_bounds]]
    return sliding_window_view(tokens, FILTER_WIDTH, axis=0)


def _conv_activations(model: QualityModel, windows: np.ndarray) -> np.ndarray:
    """Compute convolution activations indexed by position, chunk and filter."""
    embedded = model.embeddings.take(windows, axis=0).reshape(-1, len(model.filters))
    return (embedded @ model.filters).reshape(*windows.shape[:2], -1)


def _hidden_layer(model: QualityModel, pooled: np.ndarray) -> np.ndarray:
    return np.tanh(pooled @ model.hidden + model.hidden_bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _init_model(rng: np.random.Generator) -> QualityModel:
    window_size = FILTER_WIDTH * _EMBEDDING_SIZE
    weights = QualityModel(
        embeddings=rng.normal(0, 0.3, (_PAD_TOKEN + 1, _EMBEDDING_SIZE)),
        filters=rng.normal(0, window_size**-0.5, (window_size, _FILTERS)),
        hidden=rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN_UNITS)),
        hidden_bias=np.zeros(_HIDDEN_UNITS),
        output=np.zeros(_HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
    return QualityModel(*(layer.astype(np.float32) for layer in weights))


def _train(
    model: QualityModel,
    texts: TextBatch,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place with Adam and learning rate decay, estimating each text's mean logit from a few sampled chunks."""
    starts, bounds = _chunk_starts(texts)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(targets), size=_TEXTS_PER_BATCH)
        text_ids = np.repeat(batch, _CHUNKS_PER_TEXT)
        windows = _byte_windows(
            texts,
            starts[rng.integers(bounds[text_ids], bounds[text_ids + 1])],
            texts.bounds[text_ids + 1],
        )
        gradients = _compute_gradients(
            model, windows, targets[batch], sample_weights[batch] / _TEXTS_PER_BATCH
        )
        learning_rate = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for layer, gradient, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            layer -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _compute_gradients(
    model: QualityModel,
    windows: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> QualityModel:
    """Compute weighted cross-entropy gradients. Each text must have the same number of chunks, stored contiguously."""
    activations = _conv_activations(model, windows)
    pooled = activations.max(axis=0)
    hidden = _hidden_layer(model, pooled)
    logits = (hidden @ model.output + model.output_bias).reshape(len(targets), -1)
    n_chunks = logits.shape[1]

    grad_logits = np.repeat(
        sample_weights * (_sigmoid(logits.mean(axis=1)) - targets) / n_chunks, n_chunks
    )
    grad_hidden = np.outer(grad_logits, model.output) * (1 - hidden**2)
    grad_pooled = grad_hidden @ model.hidden.T
    # Max pooling backpropagates only through the window with each filter's highest activation.
    max_windows = windows[
        (activations == pooled).argmax(axis=0), np.arange(len(pooled))[:, None]
    ]
    embedded = model.embeddings.take(max_windows, axis=0).reshape(*pooled.shape, -1)
    grad_embedded = (grad_pooled[:, :, None] * model.filters.T).reshape(
        max_windows.size, -1
    )
    return QualityModel(
        embeddings=np.column_stack(
            [
                np.bincount(max_windows.ravel(), grad, _PAD_TOKEN + 1)
                for grad in grad_embedded.T
            ]
        ),
        filters=np.einsum("cfe,cf->ef", embedded, grad_pooled),
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=hidden.T @ grad_logits,
        output_bias=grad_logits.sum(keepdims=True),
    )
