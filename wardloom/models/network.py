"""A small multilayer perceptron, trained for a fixed number of steps or with early stopping.

The model, initial weights and loss function are MLlib's. Training takes hundreds of passes, so the rows are
stacked into matrices and cached once. Each pass then sums the gradient per partition with NumPy.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, Row

from wardloom.functions.descent import Point, minimise_lbfgs
from wardloom.functions.identity import DEFAULT_SEED, seeded_uniform
from wardloom.functions.perceptron import MiniBatch, gradient_sums, score_sums
from wardloom.models.base import TrainingSet
from wardloom.models.mllib import MllibClassifier, fit_estimator

HIDDEN_LAYERS = (64, 64)
EPOCHS = 25
MAX_EPOCHS, PATIENCE = 60, 5

# L-BFGS restarts every epoch and needs a few iterations to rebuild its curvature estimate.
ITERATIONS_PER_EPOCH = 10

_BLOCK_ROWS = 256
_VALIDATION_FRACTION = 0.1


class Epoch(NamedTuple):
    """Mean cross-entropy and accuracy after one epoch."""

    train_loss: float
    valid_loss: float
    train_accuracy: float
    valid_accuracy: float


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The classifier from the best epoch, that epoch's 1-based number, and the full training history."""

    classifier: MllibClassifier
    best_epoch: int
    history: list[Epoch]


@dataclass(frozen=True)
class _CachedBlocks:
    """Cached mini-batches and the layer sizes of the network evaluated on them."""

    stacks: RDD
    sizes: list[int]

    def loss_and_gradient(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        means = self._means(gradient_sums, weights)
        return means[0], means[1:]

    def loss_and_accuracy(self, weights: np.ndarray) -> list[float]:
        return self._means(score_sums, weights).tolist()

    def point_of(self, network: MllibClassifier) -> Point:
        weights = network.model.weights.toArray()
        return Point(weights, *self.loss_and_gradient(weights))

    def _means(
        self, count_and_sums: Callable[..., Iterator[np.ndarray]], weights: np.ndarray
    ) -> np.ndarray:
        totals = self.stacks.mapPartitions(
            partial(count_and_sums, self.sizes, weights)
        ).reduce(np.add)
        return totals[1:] / totals[0]


def train_network(
    data: TrainingSet, steps: int = EPOCHS, start: MllibClassifier | None = None
) -> MllibClassifier:
    """Minimise cross-entropy with L-BFGS. Every step takes at least one pass over all rows."""
    with _stack_into_blocks(data) as blocks:
        return _build_network(
            data,
            minimise_lbfgs(
                blocks.loss_and_gradient,
                blocks.point_of(start or _build_network(data)),
                steps,
            ).weights,
        )


def train_with_early_stopping(
    data: TrainingSet,
    validation_df: DataFrame,
    patience: int = PATIENCE,
    max_epochs: int = MAX_EPOCHS,
) -> EarlyStoppingResult:
    """Train a binary classifier until validation loss has not improved for `patience` consecutive epochs."""
    history: list[Epoch] = []
    best_weights, best_epoch = None, 0
    with _stack_into_blocks(data) as train_blocks, _stack_into_blocks(
        replace(data, rows=validation_df)
    ) as valid_blocks:
        current = train_blocks.point_of(_build_network(data))
        while len(history) < min(max_epochs, best_epoch + patience):
            current = minimise_lbfgs(
                train_blocks.loss_and_gradient, current, ITERATIONS_PER_EPOCH
            )
            train_loss, train_accuracy = train_blocks.loss_and_accuracy(current.weights)
            valid_loss, valid_accuracy = valid_blocks.loss_and_accuracy(current.weights)
            history.append(
                Epoch(train_loss, valid_loss, train_accuracy, valid_accuracy)
            )
            if best_weights is None or valid_loss < history[best_epoch - 1].valid_loss:
                best_weights, best_epoch = current.weights, len(history)
    return EarlyStoppingResult(_build_network(data, best_weights), best_epoch, history)


def train_network_with_holdout(data: TrainingSet) -> MllibClassifier:
    """Train with early stopping on a 10% holdout of the training rows, to avoid test set leakage.

    Falls back to the default fixed number of steps for multiclass data or when there are too few rows to split.
    """
    is_validation = seeded_uniform("uid", "early stopping") <= _VALIDATION_FRACTION
    validation_df = data.rows.where(is_validation)
    train_df = data.rows.where(~is_validation)
    if len(data.classes) > 2 or validation_df.isEmpty() or train_df.isEmpty():
        return train_network(data)
    return train_with_early_stopping(
        replace(data, rows=train_df), validation_df
    ).classifier


def _get_layer_sizes(data: TrainingSet) -> list[int]:
    return [data.n_inputs, *HIDDEN_LAYERS, len(data.classes)]


def _build_network(
    data: TrainingSet, weights: np.ndarray | None = None
) -> MllibClassifier:
    """Build a model with the given weights, or random weights if None.

    MLlib only creates models through `fit`, so this fits for zero iterations.
    """
    estimator = MultilayerPerceptronClassifier(
        layers=_get_layer_sizes(data), maxIter=0, seed=DEFAULT_SEED
    )
    if weights is not None:
        estimator.setInitialWeights(DenseVector(weights))
    return fit_estimator(estimator, replace(data, rows=data.rows.limit(1)))


@contextmanager
def _stack_into_blocks(data: TrainingSet) -> Iterator[_CachedBlocks]:
    """Cache each partition as fixed-size mini-batches, preserving row order. The last batch may be smaller."""
    n_inputs = data.n_inputs

    def rebatch(blocks: Iterable[Row]) -> Iterator[MiniBatch]:
        inputs = np.empty((0, n_inputs))
        targets = np.empty(0, np.int32)
        for block in blocks:
            inputs = np.vstack(
                [inputs, np.frombuffer(block.matrix).reshape(n_inputs, -1).T]
            )
            targets = np.append(targets, np.frombuffer(block.targets, np.int32))
            while len(targets) > _BLOCK_ROWS:
                yield inputs[:_BLOCK_ROWS].copy(), targets[:_BLOCK_ROWS]
                inputs = inputs[_BLOCK_ROWS:]
                targets = targets[_BLOCK_ROWS:]
        if len(targets):
            yield inputs, targets

    batches_rdd = (
        data.in_blocks(np.asarray)
        .rdd.mapPartitions(rebatch)
        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
    )
    try:
        yield _CachedBlocks(batches_rdd, _get_layer_sizes(data))
    finally:
        batches_rdd.unpersist()
