"""Per-task mini-batch computations for a multilayer perceptron with sigmoid layers and a softmax output.

Buffers are reused across mini-batches and aligned to cache lines for faster SIMD reads.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np

_SMALLEST_PROBABILITY = 1e-15
_CACHE_LINE_BYTES = 64
# Above this many scalar multiplications, BLAS copies both matrices before multiplying them.
_DIRECT_MULTIPLICATIONS = 10**6

# A feature matrix and the class index of each row.
MiniBatch = tuple[np.ndarray, np.ndarray]


def gradient_sums(
    sizes: Sequence[int], weights: np.ndarray, stacks: Iterable[MiniBatch]
) -> Iterator[np.ndarray]:
    """Yield one vector: the batch count, the sum of per-batch mean cross-entropies, and the gradient of that sum."""
    sums = np.zeros(2 + len(weights))
    network = _Network(sizes, weights)
    gradients = _layers(sizes, sums[2:])
    gradient_buffers = [_aligned_array(shape) for shape in pairwise(sizes)]
    for inputs, targets in stacks:
        *activations, errors = network.forward(inputs)
        target_indices = np.arange(len(targets)), targets
        sums[:2] += 1, -np.log(errors[target_indices]).mean()
        errors[target_indices] -= 1
        errors /= len(targets)
        for layer_idx in reversed(range(len(gradients))):
            activation = activations[layer_idx]
            gradients[layer_idx][:-1] += _matmul(
                activation.T, errors, gradient_buffers[layer_idx]
            )
            gradients[layer_idx][-1] += np.ones(len(errors)) @ errors
            if layer_idx:
                errors = network.backward(layer_idx, errors)
                errors *= activation
                errors *= np.subtract(1, activation, out=activation)
    yield sums


def score_sums(
    sizes: Sequence[int], weights: np.ndarray, stacks: Iterable[MiniBatch]
) -> Iterator[np.ndarray]:
    """Yield one vector: the row count, the total cross-entropy, and the number of correct predictions."""
    sums = np.zeros(3)
    network = _Network(sizes, weights)
    for inputs, targets in stacks:
        probabilities = network.forward(inputs)[-1]
        target_probs = np.maximum(
            probabilities[np.arange(len(targets)), targets], _SMALLEST_PROBABILITY
        )
        sums += (
            len(targets),
            -np.log(target_probs).sum(),
            np.sum(probabilities.argmax(axis=1) == targets),
        )
    yield sums


def _layers(sizes: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    """Split MLlib's flat weights into per-layer views, each with one row per input and a final bias row."""
    ends = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(sizes)])
    return [
        part.reshape(-1, n_out)
        for part, n_out in zip(np.split(weights, ends[:-1]), sizes[1:], strict=True)
    ]


def _aligned_array(
    shape: tuple[int, ...], values: np.ndarray | float = 0.0
) -> np.ndarray:
    """Allocate a cache-line-aligned array filled with `values`."""
    buffer = np.empty(math.prod(shape) + _CACHE_LINE_BYTES)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
    aligned = buffer[offset : offset + math.prod(shape)].reshape(shape)
    aligned[:] = values
    return aligned


def _is_large_matmul(left: np.ndarray, right: np.ndarray) -> bool:
    return len(left) * right.size > _DIRECT_MULTIPLICATIONS


def _matmul(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute `left @ right` into `out`. Large products run faster when split in half."""
    if len(left) % 2 or not _is_large_matmul(left, right):
        return np.matmul(left, right, out=out)
    np.matmul(
        left.reshape(2, -1, left.shape[1]), right, out=out.reshape(2, -1, out.shape[1])
    )
    return out


class _Network:
    """Layer weights with reusable activation and error buffers, which each mini-batch overwrites."""

    def __init__(self, sizes: Sequence[int], weights: np.ndarray):
        self._layers = [
            _aligned_array(layer.shape, layer) for layer in _layers(sizes, weights)
        ]
        self._transposed = [
            _aligned_array(layer[:-1].T.shape, layer[:-1].T) for layer in self._layers
        ]
        self._make_room(0)

    def forward(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return each layer's input, followed by the class probabilities."""
        if len(inputs) != self._n_rows:
            self._make_room(len(inputs))
        activations, (*hidden_layers, output_layer) = [inputs], self._layers
        for layer, negated_biases, buffer in zip(
            hidden_layers, self._negated_biases, self._signals, strict=True
        ):
            _matmul(activations[-1], layer[:-1], buffer)
            np.exp(np.subtract(negated_biases, buffer, out=buffer), out=buffer)
            buffer += 1
            activations.append(np.divide(1, buffer, out=buffer))
        logits = (
            np.asfortranarray(activations[-1] @ output_layer[:-1]) + output_layer[-1]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return [*activations, exp_logits / exp_logits.sum(axis=1, keepdims=True)]

    def backward(self, layer_idx: int, errors: np.ndarray) -> np.ndarray:
        """Backpropagate a layer's errors to its inputs."""
        weights = self._layers[layer_idx][:-1].T
        out = self._errors[layer_idx - 1]
        return _matmul(
            errors,
            (
                self._transposed[layer_idx]
                if _is_large_matmul(errors, weights)
                else weights
            ),
            out,
        )

    def _make_room(self, n_rows: int) -> None:
        self._n_rows = n_rows
        self._negated_biases = [
            _aligned_array((n_rows, layer.shape[1]), -layer[-1])
            for layer in self._layers[:-1]
        ]
        self._signals = [
            _aligned_array(biases.shape) for biases in self._negated_biases
        ]
        self._errors = [_aligned_array(biases.shape) for biases in self._negated_biases]
