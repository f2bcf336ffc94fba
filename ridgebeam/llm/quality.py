"""A text quality classifier: a small byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a convolution,
global max pooling and a hidden layer to produce a logit. The sigmoid of the mean logit is the text's
probability, so the score reflects the entire text regardless of its length.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ridgebeam.llm.batches import map_texts
from ridgebeam.llm.examples import sample_examples, sigmoid

CHUNK_BYTES = 80
CHUNK_STRIDE = 64

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_EMBEDDING_DIM = 8
_FILTER_BYTES = 4
_NUM_FILTERS = 32
_HIDDEN_DIM = 32
_CHUNK_BATCH_SIZE = 512
_CERTAIN_LOG_ODDS = 8.0


@dataclass(frozen=True)
class QualityTrainingSettings:
    """Training hyperparameters. The first two fields cap the sample collected to the driver (12 MB by default)."""

    max_examples: int = 6000
    # Sampled evenly across each example. Scoring always uses all chunks.
    chunks_per_example: int = 24
    steps: int = 600
    examples_per_step: int = 48
    chunks_per_step: int = 4
    learning_rate: float = 0.01
    seed: int = 42


class QualityModel(NamedTuple):
    """The weights of the network, about 17 KB."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty (one chunk of padding)."""
        return map_texts(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Score a non-empty list of in-memory texts."""
        chunks_by_text = [split_into_chunks(text) for text in texts]
        chunk_counts = np.array([len(text_chunks) for text_chunks in chunks_by_text])
        chunks = np.concatenate(chunks_by_text)
        batches = (
            chunks[start : start + _CHUNK_BATCH_SIZE]
            for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        )
        # A fixed batch shape keeps floating-point rounding consistent, so a score does not depend on other texts.
        logits = [
            self._log_odds(np.resize(batch, (_CHUNK_BATCH_SIZE, CHUNK_BYTES)))[
                : len(batch)
            ]
            for batch in batches
        ]
        return sigmoid(
            np.add.reduceat(
                np.concatenate(logits, dtype=float),
                np.cumsum(chunk_counts) - chunk_counts,
            )
            / chunk_counts
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "QualityModel":
        """Compute the gradient of the mean log loss. All examples must have the same number of ``chunks``."""
        chunks_per_example = chunks.shape[1]
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        windows = np.ascontiguousarray(self._windows(chunks))
        activations = windows @ self.filters
        max_indices = activations.argmax(axis=1)[:, None]
        pooled, hidden, logits = self._head(
            np.take_along_axis(activations, max_indices, axis=1)[:, 0]
        )

        errors = sigmoid(logits.reshape(-1, chunks_per_example).mean(axis=1)) - labels
        d_logits = np.repeat(errors, chunks_per_example).astype(logits.dtype) / len(
            chunks
        )
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_pooled = d_hidden @ self.hidden.T
        d_activations = np.zeros_like(activations)
        np.put_along_axis(d_activations, max_indices, d_pooled[:, None], axis=1)
        # Max pooling passes gradients only to the bytes in each filter's argmax window.
        selected_bytes = np.take_along_axis(
            sliding_window_view(chunks, _FILTER_BYTES, axis=1),
            max_indices.swapaxes(1, 2),
            axis=1,
        )
        d_embedded = (d_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_DIM)
        return QualityModel(
            embedding=np.column_stack(
                [
                    np.bincount(selected_bytes.ravel(), gradient, 256)
                    for gradient in d_embedded.T
                ]
            ),
            filters=np.tensordot(windows, d_activations, axes=((0, 1), (0, 1))),
            filter_bias=d_pooled.sum(axis=0),
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=hidden.T @ d_logits,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        return sliding_window_view(embedded, _FILTER_BYTES * _EMBEDDING_DIM, axis=1)[
            :, ::_EMBEDDING_DIM
        ]

    def _maxima(self, chunks: np.ndarray) -> np.ndarray:
        maxima = np.full((len(chunks), _NUM_FILTERS), -np.inf, self.filters.dtype)
        for position_windows in self._windows(chunks).swapaxes(0, 1):
            np.maximum(maxima, position_windows @ self.filters, out=maxima)
        return maxima

    def _head(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pooled = maxima + self.filter_bias
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return pooled, hidden, (hidden * self.output).sum(axis=1) + self.output_bias

    def _log_odds(self, chunks: np.ndarray) -> np.ndarray:
        return self._head(self._maxima(chunks))[-1]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualityTrainingSettings = QualityTrainingSettings(),
) -> QualityModel:
    """Fit the network on a bounded sample of the ``docs`` that ``labels`` marks as good (1) or bad (0).

    See :func:`sample_examples` for label edge cases. The model does not depend on row order. With no
    negative examples it classifies every text as good; with only negative examples, as bad.
    """

    def sample_chunks(texts: list[str]) -> pa.Array:
        return pa.array(
            [
                _sample_evenly(
                    split_into_chunks(text), settings.chunks_per_example
                ).tobytes()
                for text in texts
            ]
        )

    examples = sample_examples(docs, labels, settings.max_examples)
    sample = examples.select(
        "doc_id", "label", map_texts("text", sample_chunks, "binary").alias("chunks")
    )
    rows = sorted(sample.collect())
    chunks = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES) for row in rows
    ]
    return train(chunks, np.array([row.label for row in rows]), settings)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``threshold``, preserving all columns.

    Each row is scored independently on its full text, so duplicates get the same result and ids may be null.
    Null text is treated as empty. Empty input produces empty output.
    """
    return docs.where(model.score(col("text")) >= threshold)


def split_into_chunks(text: str) -> np.ndarray:
    """Split text into overlapping rows of ``CHUNK_BYTES`` bytes.

    The last chunk is aligned to the end of the text. Only texts shorter than one chunk are padded.
    """
    byte_values = np.frombuffer(text.encode().ljust(CHUNK_BYTES, _PADDING), np.uint8)
    last_start = len(byte_values) - CHUNK_BYTES
    return sliding_window_view(byte_values, CHUNK_BYTES)[
        np.arange(0, last_start + CHUNK_STRIDE, CHUNK_STRIDE).clip(max=last_start)
    ]


def train(
    examples: list[np.ndarray], labels: np.ndarray, settings: QualityTrainingSettings
) -> QualityModel:
    """Train the network on chunks of labelled examples using Adam with linear learning rate decay."""
    rng = np.random.default_rng(settings.seed)
    model = _init_model(rng)
    if labels.all() or not labels.any():
        constant_logit = _CERTAIN_LOG_ODDS if labels.all() else -_CERTAIN_LOG_ODDS
        return model._replace(
            output=0 * model.output, output_bias=model.output_bias + constant_logit
        )

    chunk_counts = np.array([len(example) for example in examples])
    chunks = np.concatenate(examples)
    offsets = np.cumsum(chunk_counts) - chunk_counts
    model = model._replace(
        filter_bias=-model._maxima(_sample_evenly(chunks, _CHUNK_BATCH_SIZE)).mean(
            axis=0
        )
    )
    moments = [np.zeros((2, *weights.shape), np.float32) for weights in model]
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(len(examples), size=settings.examples_per_step)
        chunk_indices = offsets[batch_indices, None] + rng.integers(
            chunk_counts[batch_indices, None],
            size=(len(batch_indices), settings.chunks_per_step),
        )
        step_size = (
            settings.learning_rate
            * (1 - step / (settings.steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = model.gradients(chunks[chunk_indices], labels[batch_indices])
        for weights, gradient, (first_moment, second_moment) in zip(
            model, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _init_model(rng: np.random.Generator) -> QualityModel:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape, np.float32) / shape[0] ** 0.5

    return QualityModel(
        embedding=rng.standard_normal((256, _EMBEDDING_DIM), np.float32) / 2,
        filters=init_weights(_FILTER_BYTES * _EMBEDDING_DIM, _NUM_FILTERS),
        filter_bias=np.zeros(_NUM_FILTERS, np.float32),
        hidden=init_weights(_NUM_FILTERS, _HIDDEN_DIM),
        hidden_bias=np.zeros(_HIDDEN_DIM, np.float32),
        output=init_weights(_HIDDEN_DIM),
        output_bias=np.zeros(1, np.float32),
    )


def _sample_evenly(chunks: np.ndarray, max_chunks: int) -> np.ndarray:
    return chunks[
        np.linspace(0, len(chunks) - 1, min(len(chunks), max_chunks))
        .round()
        .astype(int)
    ]
