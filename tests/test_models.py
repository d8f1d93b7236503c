import math
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC

from tests.support import accuracy, collect_dicts, make_df, collect_sorted_tuples
from wardloom.models import candidates, mllib, network
from wardloom.models.base import build_training_set
from wardloom.models.linear import LinearClassifier
from wardloom.models.mllib import as_trainer
from wardloom.models.stored import Model
from wardloom.operators.recipes import Recipe

EXAMPLES_SCHEMA = "uid bigint, label int, inputs array<double>"


def examples(spark, inputs, labels):
    return make_df(
        spark,
        EXAMPLES_SCHEMA,
        zip(range(len(labels)), map(int, labels), inputs.tolist(), strict=True),
    )


@pytest.fixture(scope="module")
def blobs(spark):
    """Return a training set and a test DataFrame of three well-separated classes with non-contiguous labels."""
    rng = np.random.default_rng(0)
    class_indices = rng.integers(0, 3, 300)
    df = examples(
        spark,
        3 * np.eye(3)[class_indices] + rng.normal(0, 0.4, (300, 3)),
        np.array([1, 6, 8])[class_indices],
    )
    return build_training_set(df.where("uid >= 60"), 3), df.where("uid < 60")


@pytest.mark.parametrize(
    "family", ["lrc", "rfc", "dtc", "svc", "gnb", "ann", "knn", "sgd"]
)
def test_reloaded_model_predicts_original_labels_and_skips_null_inputs(
    spark, blobs, tmp_path, family
):
    training_set, test_df = blobs
    uri = Model(Recipe(()), candidates.train(family, training_set)).save(
        spark, str(tmp_path)
    )
    with_null_df = test_df.union(
        make_df(spark, EXAMPLES_SCHEMA, [(-1, 1, [0.0, None, 0.0])])
    )
    null_input_row, *rows = collect_dicts(
        Model.load(spark, uri).classifier.predict(with_null_df).orderBy("uid")
    )
    assert null_input_row["prediction"] is None
    assert len(rows) == 60
    assert accuracy(rows) >= 0.95


def test_kernel_svc_learns_nonlinear_decision_boundary(spark):
    inputs = np.random.default_rng(1).normal(size=(600, 2))
    df = examples(spark, inputs, np.hypot(*inputs.T) < 1.2)
    training_set = build_training_set(df.where("uid >= 150"), 2)
    test_df = df.where("uid < 150")
    assert (
        accuracy(collect_dicts(candidates.train("svc", training_set).predict(test_df)))
        >= 0.93
    )
    assert (
        accuracy(
            collect_dicts(
                candidates.train(
                    as_trainer(LinearSVC(maxIter=5)), training_set
                ).predict(test_df)
            )
        )
        < 0.75
    )


def test_fourier_features_are_not_cached_outside_mllib(blobs, monkeypatch):
    original_fit, plans = LinearSVC.fit, []

    def spy_fit(estimator, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_fit(estimator, df)

    monkeypatch.setattr(LinearSVC, "fit", spy_fit)
    training_set, _ = blobs
    candidates.train("svc", training_set.where(training_set.rows.label != 8))
    assert ["InMemoryRelation" in plan for plan in plans] == [False]


def test_tree_does_not_overfit_label_noise(spark):
    rng = np.random.default_rng(3)
    inputs = rng.normal(size=(2000, 4))
    noise_mask = (rng.random(2000) < 0.05) & (np.arange(2000) >= 1000)
    df = examples(spark, inputs, (inputs[:, 0] > 0) ^ noise_mask)
    tree = candidates.train("dtc", build_training_set(df.where("uid >= 1000"), 4))
    assert accuracy(collect_dicts(tree.predict(df.where("uid < 1000")))) >= 0.97


def test_forest_detects_minority_class_under_extreme_imbalance(spark):
    df = spark.range(400_000).selectExpr(
        "id AS uid",
        "int(id < 12) AS label",
        "array(double(id < 12), double(id % 7)) AS inputs",
    )
    forest = mllib.train_forest(build_training_set(df, 2))
    assert collect_sorted_tuples(
        forest.predict(df.where("uid < 5000")).where("prediction = 1"), "uid"
    ) == [(n,) for n in range(12)]


def test_forest_averages_100_trees_across_distinct_subforests(spark):
    rng = np.random.default_rng(4)
    inputs = rng.normal(size=(60, 2))
    df = examples(spark, inputs, inputs[:, 0] + rng.normal(size=60) > 0)
    forest = mllib.train_forest(build_training_set(df, 2))
    forest_scores, *subforest_scores = (
        collect_sorted_tuples(model.predict(df), "uid", "probability")
        for model in (forest, *forest.groves)
    )
    assert sum(subforest.model.getNumTrees for subforest in forest.groves) == 100
    assert len(set(map(tuple, subforest_scores))) == len(subforest_scores)
    assert np.allclose(forest_scores, np.mean(subforest_scores, axis=0))
    assert sum(forest.importances()) == pytest.approx(1)


def test_prediction_filter_does_not_reevaluate_forest_udf(spark, blobs):
    training_set, test_df = blobs
    predictions_df = (
        mllib.train_forest(training_set)
        .predict(test_df)
        .where("prediction IS NOT NULL")
    )
    plan = predictions_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert any("UDF" in node for node in plan)
    assert not any("Filter" in node and "UDF" in node for node in plan)
    assert predictions_df.count() == 60


def test_reloaded_forest_matches_subforests_without_restoring_them(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(5)
    inputs = rng.integers(0, 6, (200, 2)).astype(float)
    forest = mllib.train_forest(
        build_training_set(
            examples(spark, inputs, inputs[:, 0] + rng.normal(size=200) > 2), 2
        )
    )
    split_boundary_df = examples(spark, inputs / 2, np.zeros(200))
    expected = np.mean(
        [
            collect_sorted_tuples(
                subforest.predict(split_boundary_df), "uid", "probability"
            )
            for subforest in forest.groves
        ],
        axis=0,
    )
    uri = Model(Recipe(()), forest).save(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(mllib.MllibClassifier, "restore", None)
        loaded = Model.load(spark, uri).classifier
        assert np.allclose(
            collect_sorted_tuples(
                loaded.predict(split_boundary_df), "uid", "probability"
            ),
            expected,
            rtol=0,
            atol=1e-12,
        )
    assert loaded.importances() == pytest.approx(forest.importances())


def test_training_sample_retains_all_rows_of_rare_classes(spark):
    df = spark.range(30_000).selectExpr(
        "id AS uid", "int(id > 4) + int(id > 9999) AS label", "array(0d) AS inputs"
    )
    sample = build_training_set(df, 1).sample(3000)
    assert sample.class_sizes[0] == 5
    assert sample.class_sizes[1] < sample.class_sizes[2]
    assert sample.n_rows == pytest.approx(3000, rel=0.05)


def test_tree_allows_single_row_leaves_with_clean_labels(spark):
    inputs = np.arange(200.0)[:, None]
    df = examples(spark, inputs, (inputs[:, 0] >= 100) * 1 + (inputs[:, 0] == 199))
    assert (
        accuracy(
            collect_dicts(
                candidates.train("dtc", build_training_set(df, 1)).predict(df)
            )
        )
        == 1
    )


def test_single_class_produces_constant_model(spark, blobs):
    _, test_df = blobs
    classifier = candidates.train(
        "lrc", build_training_set(test_df.where("label = 6"), 3)
    )
    assert set(collect_sorted_tuples(classifier.predict(test_df), "prediction")) == {
        (6,)
    }


def test_linear_classifier_breaks_ties_by_smallest_label(spark):
    classifier = LinearClassifier.of([5, 2, 9], [0, 0, -1], [[1], [1], [2]])
    predictions_df = classifier.predict(
        make_df(spark, EXAMPLES_SCHEMA, [(1, 0, [0.5]), (2, 0, [4.0])])
    )
    assert collect_sorted_tuples(predictions_df, "prediction", "margin") == [
        (2, 0),
        (9, 3),
    ]


def test_incomplete_coefficients_cannot_score():
    assert LinearClassifier.of([0, 1], [0, 0], [[1], [2]]).can_score(1)
    assert not LinearClassifier.of([0, 1], [0, 0], [[1], [2]]).can_score(2)
    assert not LinearClassifier.of([0, 1], [0, math.nan], [[1], [2]]).can_score(1)
    assert not LinearClassifier.of([0], [0], [[1]]).can_score(1)
    assert not LinearClassifier([None, None]).can_score(0)


def test_early_stopping_restores_best_weights(spark):
    rng = np.random.default_rng(2)
    inputs = rng.normal(size=(160, 6))
    df = examples(spark, inputs, inputs[:, 0] + rng.normal(size=160) > 0)
    validation_df = df.where("uid < 80")
    result = network.train_with_early_stopping(
        build_training_set(df.where("uid >= 80"), 6), validation_df, patience=2
    )
    assert len(result.history) == result.best_epoch + 2
    predictions = collect_dicts(result.classifier.predict(validation_df))
    loss = fmean(
        -math.log(row["probability"] if row["label"] else 1 - row["probability"])
        for row in predictions
    )
    assert loss == pytest.approx(min(epoch.valid_loss for epoch in result.history))
