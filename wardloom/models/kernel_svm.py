"""An approximate RBF-kernel SVM classifier whose training time is linear in the row count.

Random Fourier features (Rahimi and Recht, 2007) map the inputs into a space whose inner products
approximate the kernel. A linear SVM is then fitted on those features, using all rows.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, var_pop, when

from wardloom.functions.identity import DEFAULT_SEED
from wardloom.functions.numeric import has_no_nulls
from wardloom.functions.vectors import to_matrix, to_vectors
from wardloom.models.base import Classifier, TrainingSet, with_prediction
from wardloom.models.linear import train_linear_hinge

FREQUENCIES = 128


@dataclass(frozen=True)
class KernelClassifier(Classifier):
    """A fitted kernel SVM: random frequencies (one row per input) and per-class weights on the Fourier features."""

    frequencies: list[list[float]]
    classes: list[int]
    intercepts: list[float]
    weights: list[list[float]]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction`, `margin` and, for two classes, the signed `decision` value."""
        frequencies, intercepts, weights = map(
            np.array, (self.frequencies, self.intercepts, self.weights)
        )

        @arrow_udf("array<double>")
        def compute_scores(inputs: pa.Array) -> pa.Array:
            return to_vectors(
                _fourier_features(frequencies, inputs) @ weights.T + intercepts
            )

        return with_prediction(
            df, self.classes, when(has_no_nulls(), compute_scores("inputs"))
        ).drop("probability")


def train_kernel_svm(
    data: TrainingSet, c: float = 1.0, n_frequencies: int = FREQUENCIES
) -> KernelClassifier:
    """Fit an RBF-kernel SVM with gamma = 1 / (number of features * variance of all feature values)."""
    variance = (
        data.rows.select(explode("inputs").alias("value"))
        .agg(var_pop("value"))
        .first()[0]
    )
    gamma = 1 / (data.n_inputs * variance) if variance else 1.0
    frequencies = np.random.default_rng(DEFAULT_SEED).normal(
        0, math.sqrt(2 * gamma), (data.n_inputs, n_frequencies)
    )

    @arrow_udf("array<double>")
    def map_features(inputs: pa.Array) -> pa.Array:
        return to_vectors(_fourier_features(frequencies, inputs))

    # Don't cache the Fourier features: MLlib caches its own copy, and a second one would evict it from memory.
    fourier_data = replace(
        data,
        rows=data.rows.withColumn("inputs", map_features("inputs")),
        n_inputs=2 * n_frequencies,
    )
    linear_svm = train_linear_hinge(fourier_data, 1 / (c * data.n_rows))
    intercepts, weights = (
        [entry[field] for entry in linear_svm.coefficients]
        for field in ("intercept", "weights")
    )
    return KernelClassifier(frequencies.tolist(), data.classes, intercepts, weights)


def _fourier_features(frequencies: np.ndarray, inputs: pa.Array) -> np.ndarray:
    phases = to_matrix(inputs).reshape(-1, len(frequencies)) @ frequencies
    return np.hstack([np.cos(phases), np.sin(phases)]) / math.sqrt(frequencies.shape[1])
