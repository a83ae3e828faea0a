"""A small NumPy CNN classifier for fixed-length byte windows.

The architecture follows Kim (2014): a byte embedding, convolution filters of several widths,
max-over-time pooling, and a softmax layer that outputs class probabilities.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
_TRUNCATED_FRACTION = 0.4


def to_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into space-padded byte windows; return the windows and the count per text."""
    counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES) for text, count in zip(texts, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), np.array(
        counts, np.int64
    )


def _filter_mask() -> np.ndarray:
    """Return a mask that zeroes taps beyond each filter's width, so all widths share one matmul."""
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return np.arange(_MAX_FILTER_WIDTH)[:, None, None] < widths


def _pad_windows(windows: np.ndarray) -> np.ndarray:
    padded = np.full(
        (len(windows), WINDOW_BYTES + _MAX_FILTER_WIDTH - 1), ord(" "), np.intp
    )
    padded[:, 1 : WINDOW_BYTES + 1] = windows
    return padded


class ByteCnn(NamedTuple):
    """Model weights. ``filters`` has axes (tap, embedding dimension, filter)."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _responses(self, padded: np.ndarray) -> np.ndarray:
        """Compute the convolution output, with axes (position, window, filter)."""
        patch_size = _MAX_FILTER_WIDTH * EMBEDDING_SIZE
        embedded = self.embedding.take(padded, axis=0).reshape(len(padded), -1)
        patches = sliding_window_view(embedded, patch_size, axis=1)[:, ::EMBEDDING_SIZE]
        flat_patches = patches.transpose(1, 0, 2).reshape(-1, patch_size)
        responses = np.ascontiguousarray(flat_patches) @ self.filters.reshape(
            patch_size, -1
        )
        return responses.reshape(WINDOW_BYTES, len(padded), -1)

    def _classify(self, responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(responses.max(axis=0) + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window, in batches that fit in the CPU cache."""
        probs = np.empty((len(windows), len(self.output_bias)), self.output.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            probs[batch] = self._classify(
                self._responses(_pad_windows(windows[batch]))
            )[1]
        return probs

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteCnn":
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        padded = _pad_windows(windows)
        rows = np.arange(len(windows))
        responses = self._responses(padded)
        features, grad_logits = self._classify(responses)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)

        # Max pooling backpropagates each filter's gradient only to the bytes at its argmax.
        taps = np.arange(_MAX_FILTER_WIDTH)[:, None, None]
        argmax_bytes = padded[rows[:, None], responses.argmax(axis=0) + taps]
        grad_by_byte = np.zeros(
            (_MAX_FILTER_WIDTH, 256, grad_pooled.shape[1]), grad_pooled.dtype
        )
        np.add.at(
            grad_by_byte,
            (taps, argmax_bytes, np.arange(grad_pooled.shape[1])),
            grad_pooled[None],
        )
        return ByteCnn(
            embedding=(grad_by_byte @ self.filters.transpose(0, 2, 1)).sum(axis=0),
            filters=(self.embedding.T @ grad_by_byte) * _filter_mask(),
            filter_bias=grad_pooled.sum(axis=0),
            output=features.T @ grad_logits,
            output_bias=grad_logits.sum(axis=0),
        )


def init_network(num_classes: int, rng: np.random.Generator) -> ByteCnn:
    """Initialize a network with random weights and zero biases."""
    num_filters = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
    weights = (
        rng.normal(0, 0.3, (256, EMBEDDING_SIZE)),
        rng.normal(0, 0.2, (_MAX_FILTER_WIDTH, EMBEDDING_SIZE, num_filters))
        * _filter_mask(),
        np.zeros(num_filters),
        rng.normal(0, 0.1, (num_filters, num_classes)),
        np.zeros(num_classes),
    )
    return ByteCnn(*(array.astype(np.float32) for array in weights))


def _sample_windows(texts: Sequence[bytes], rng: np.random.Generator) -> np.ndarray:
    """Sample one window per text, truncating some to mimic short texts and final windows."""
    is_truncated = rng.random(len(texts)) < _TRUNCATED_FRACTION
    sizes = np.where(
        is_truncated, rng.integers(4, WINDOW_BYTES // 2, len(texts)), WINDOW_BYTES
    )
    starts = rng.integers(np.maximum([len(text) for text in texts] - sizes, 0) + 1)
    return to_windows(
        [text[start : start + size] for text, start, size in zip(texts, starts, sizes)]
    )[0]


def train(texts: Sequence[bytes], labels: np.ndarray, steps: int, seed: int) -> ByteCnn:
    """Train on non-empty texts and integer labels, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = init_network(labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(array) for array in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(texts), size=_BATCH_WINDOWS)
        windows = _sample_windows([texts[i] for i in batch_indices], rng)
        grads = network.gradient(windows, labels[batch_indices])
        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)
    return network
