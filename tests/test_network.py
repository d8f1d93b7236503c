import tracemalloc

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier

from wardloom.functions.descent import Point, minimise_lbfgs
from wardloom.functions.identity import DEFAULT_SEED
from wardloom.functions.perceptron import gradient_sums
from wardloom.models import network
from wardloom.models.base import build_training_set
from wardloom.models.mllib import fit_estimator


def make_waves_df(spark, n_rows):
    columns = (
        "id AS uid",
        "int(sin(id) > cos(3 * id) * sin(7 * id)) AS label",
        "array(sin(id), cos(3 * id)) AS inputs",
    )
    return spark.range(n_rows, numPartitions=2).selectExpr(*columns)


def test_network_weights_match_mllib(spark):
    data = build_training_set(make_waves_df(spark, 700), 2).in_tasks(2)
    mlp = MultilayerPerceptronClassifier(
        layers=[2, 64, 64, 2], maxIter=10, tol=0.0, blockSize=256, seed=DEFAULT_SEED
    )
    expected = fit_estimator(mlp, data).model.weights.toArray()
    assert network.train_network(data, 10).model.weights.toArray() == pytest.approx(
        expected, abs=1e-7
    )


def test_validation_set_is_read_once_across_epochs(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    df = make_waves_df(spark, 300)
    validation_df = df.where("uid < 100").mapInArrow(count_rows, df.schema)
    result = network.train_with_early_stopping(
        build_training_set(df.where("uid >= 100"), 2), validation_df, max_epochs=3
    )
    assert len(result.history) == 3
    assert n_read.value == 100


def test_gradient_sums_reuse_buffers_across_blocks_without_changing_results():
    rng = np.random.default_rng(0)
    layer_sizes = [3, 64, 64, 2]
    peak_bytes = []
    weights = rng.normal(size=4 * 64 + 65 * 64 + 65 * 2)
    blocks = [
        (rng.normal(size=(n, 3)), rng.integers(0, 2, n)) for n in (256, 256, 255, 1)
    ]

    def iter_traced_blocks():
        for block in blocks:
            tracemalloc.start()
            yield block
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

    (total,) = gradient_sums(layer_sizes, weights, iter_traced_blocks())
    assert total == pytest.approx(
        sum(next(gradient_sums(layer_sizes, weights, [block])) for block in blocks),
        abs=1e-12,
    )
    assert peak_bytes[1] < np.empty((256, 64)).nbytes


def test_lbfgs_converges_to_rosenbrock_minimum():
    def rosenbrock(weights):
        x, y = weights
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        )

    start = np.array([-1.2, 1.0])
    assert minimise_lbfgs(
        rosenbrock, Point(start, *rosenbrock(start)), 10**9
    ).weights == pytest.approx([1, 1], abs=1e-6)
