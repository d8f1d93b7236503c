import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from tests.support import make_df, collect_sorted_tuples
from wardloom.models import candidates
from wardloom.models.base import build_training_set
from wardloom.models.mllib import fit_estimator
from wardloom.models.tree import fit_trees


def make_noisy_df(spark, n_rows, n_classes):
    """Build a DataFrame of continuous, discrete and constant features with about 10% random labels."""
    rng = np.random.default_rng(5)
    inputs = np.column_stack(
        [rng.normal(size=(n_rows, 2)), rng.integers(0, 4, n_rows), np.ones(n_rows)]
    )
    labels = (inputs[:, 2].astype(int) + (inputs[:, 0] > inputs[:, 1])) % n_classes
    labels = np.where(
        rng.random(n_rows) < 0.1, rng.integers(0, n_classes, n_rows), labels
    )
    rows = zip(range(n_rows), (3 * labels).tolist(), inputs.tolist(), strict=True)
    return make_df(spark, "uid bigint, label int, inputs array<double>", rows)


@pytest.mark.parametrize(("n_classes", "leaf_rows"), [(2, 3), (4, 1)])
def test_tree_matches_mllib_regardless_of_subtree_threshold(
    spark, n_classes, leaf_rows
):
    df = make_noisy_df(spark, 6000, n_classes)
    training_set = build_training_set(df.where("uid < 4500"), 4)
    expected = fit_estimator(
        DecisionTreeClassifier(maxBins=256, maxDepth=30, minInstancesPerNode=leaf_rows),
        training_set,
    )
    (default_tree,), (partitioned_tree,) = fit_trees(
        training_set, [leaf_rows]
    ), fit_trees(training_set, [leaf_rows], branch_rows=900)
    assert partitioned_tree.nodes.equals(default_tree.nodes)
    columns = ["uid", "prediction", *(["probability"] if n_classes == 2 else [])]
    assert np.allclose(
        collect_sorted_tuples(partitioned_tree.predict(df), *columns),
        collect_sorted_tuples(expected.predict(df), *columns),
    )
    assert partitioned_tree.importances() == pytest.approx(expected.importances())


def test_small_nodes_do_not_trigger_full_scans(spark):
    training_set = build_training_set(make_noisy_df(spark, 3000, 4), 4)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "deep tree")
    try:
        candidates.train("dtc", training_set)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("deep tree")) < 45
