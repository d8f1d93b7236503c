"""A small byte-level convolutional network for text classification.

Text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution, max pooling
and a hidden layer to produce a logit. The mean logit over all chunks gives one probability per text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 128
CHUNK_STRIDE = 112
FILTER_BYTES = 5

_PADDING = 0xFF  # UTF-8 never uses this byte.
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 32
_CHUNKS_PER_BATCH = 64
_TEXTS_PER_CLASS, _CHUNKS_PER_TEXT = 24, 6
_LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    """Network weights, about 20 KB in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        if not len(texts):
            return np.empty(0)
        chunks_by_text = [cut_into_chunks(text) for text in texts]
        chunks = np.concatenate(chunks_by_text)
        counts = np.array([len(text_chunks) for text_chunks in chunks_by_text])
        chunk_logits = np.empty(len(chunks))
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            chunk_logits[batch] = (
                self._judge(self._convolve(chunks[batch]).max(axis=0))[1] @ self.output
            )
        return _sigmoid(
            np.add.reduceat(chunk_logits, np.cumsum(counts) - counts) / counts
            + self.output_bias
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the mean log loss gradient. `chunks` must have the same number of consecutive rows per label."""
        activations = self._convolve(chunks)
        features, hidden = self._judge(activations.max(axis=0))
        logits = (hidden @ self.output).reshape(len(labels), -1).mean(
            axis=1
        ) + self.output_bias
        d_chunk_logits = np.repeat(
            (_sigmoid(logits) - labels) / len(chunks), len(chunks) // len(labels)
        )
        d_hidden = np.outer(d_chunk_logits, self.output) * (hidden > 0)
        d_features = d_hidden @ self.hidden.T

        # Max pooling routes each filter's gradient only to the window with the highest activation.
        windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)
        max_windows = windows[
            np.arange(len(chunks))[:, None], activations.argmax(axis=0)
        ]
        bins = max_windows + 256 * np.arange(_FILTERS * FILTER_BYTES).reshape(
            _FILTERS, FILTER_BYTES
        )
        d_bytes = np.bincount(
            bins.ravel(),
            np.repeat(d_features.ravel(), FILTER_BYTES),
            256 * _FILTERS * FILTER_BYTES,
        )
        d_bytes = d_bytes.reshape(_FILTERS, FILTER_BYTES, 256).transpose(1, 2, 0)
        return ByteNetwork(
            embedding=(d_bytes @ self.filters.transpose(0, 2, 1)).sum(axis=0),
            filters=self.embedding.T @ d_bytes,
            filter_bias=d_features.sum(axis=0),
            hidden=features.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_chunk_logits @ hidden,
            output_bias=d_chunk_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return convolution outputs with shape (positions, chunks, filters)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, FILTER_BYTES * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        return windows.transpose(1, 0, 2) @ self.filters.reshape(-1, _FILTERS)

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = pooled + self.filter_bias
        return features, np.maximum(features @ self.hidden + self.hidden_bias, 0)


def cut_into_chunks(text: bytes) -> np.ndarray:
    """Split text into overlapping chunks, aligning the last with the end of the text. Short texts are padded."""
    text = text.ljust(CHUNK_BYTES, bytes([_PADDING]))
    last_start = len(text) - CHUNK_BYTES
    chunks = b"".join(
        [
            text[start : start + CHUNK_BYTES]
            for start in (*range(0, last_start, CHUNK_STRIDE), last_start)
        ]
    )
    return np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES)


def fit_network(
    negatives: Sequence[bytes],
    positives: Sequence[bytes],
    prior: float,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train with Adam on class-balanced batches, then adjust the output bias to the positive class `prior`.

    Each step resamples chunks from anywhere in the selected texts. If either class is empty, training is
    skipped and the network always predicts `prior`.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(rng)
    classes = [
        [cut_into_chunks(text) for text in texts] for texts in (negatives, positives)
    ]
    labels = np.repeat([0.0, 1.0], _TEXTS_PER_CLASS)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if negatives and positives else 0):
        batch = [
            texts[i]
            for texts in classes
            for i in rng.integers(len(texts), size=_TEXTS_PER_CLASS)
        ]
        chunks = np.concatenate(
            [text[rng.integers(len(text), size=_CHUNKS_PER_TEXT)] for text in batch]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradients(chunks, labels)
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network._replace(
        output_bias=network.output_bias + np.float32(np.log(prior / (1 - prior)))
    )


def _init_network(rng: np.random.Generator) -> ByteNetwork:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    return ByteNetwork(
        embedding=sample_normal(0.5, 256, _EMBEDDING),
        filters=sample_normal(
            (FILTER_BYTES * _EMBEDDING) ** -0.5, FILTER_BYTES, _EMBEDDING, _FILTERS
        ),
        filter_bias=np.full(_FILTERS, -1, np.float32),
        hidden=sample_normal(_FILTERS**-0.5, _FILTERS, _HIDDEN),
        hidden_bias=np.zeros(_HIDDEN, np.float32),
        output=np.zeros(_HIDDEN, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
