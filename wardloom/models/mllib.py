"""Adapter for using any MLlib classifier as a candidate model, plus random forest and GBT trainers."""

import math
from dataclasses import dataclass
from functools import cached_property
from importlib import import_module
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit, size, when

from wardloom.functions.identity import DEFAULT_SEED
from wardloom.functions.numeric import has_no_nulls
from wardloom.models.base import (
    TARGET,
    VECTOR,
    Classifier,
    Trainer,
    TrainingSet,
    class_at,
)
from wardloom.models.saved_forest import SavedForest, get_subforest_folder
from wardloom.session import run_concurrently, new_scratch_path

# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30
# Cap the training rows to bound model size: the model is sent to every task, and fully grown trees
# gain leaves with every noisy row.
FOREST_TRAINING_ROWS = 200_000
FOREST_SIZE, GROVES = 100, 4
BOOSTING_STAGES = 100
BOOSTING_DEPTH = 3
BOOSTING_RATE = 0.1

_SUBFOREST_TASK_ROWS = 100_000
# MLlib adds the partition index to the seed, so space the subforest seeds far apart to avoid overlap.
_SUBFOREST_SEEDS = [DEFAULT_SEED + index * 2**24 for index in range(GROVES)]
# Cache node IDs so that each pass does not have to traverse the tree from the root for every row.
_DEEP_TREE_PARAMS = {
    "impurity": "gini",
    "maxDepth": MAX_TREE_DEPTH,
    "cacheNodeIds": True,
    "seed": DEFAULT_SEED,
}
_COLUMN_PARAMS = {
    "featuresCol": VECTOR,
    "labelCol": TARGET,
    "predictionCol": "_index",
    "probabilityCol": "_probabilities",
    "rawPredictionCol": "_raw_scores",
}


@dataclass(frozen=True)
class MllibClassifier(Classifier):
    """A fitted MLlib model and the mapping from its predicted indices to class IDs."""

    model: Model
    classes: list[int]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction` and, for probabilistic binary models, the `probability` of the higher class ID."""
        scored_df = self.model.transform(_with_feature_vector(df))
        outputs = {"prediction": class_at(self.classes, col("_index"))}
        if len(self.classes) == 2 and "_probabilities" in scored_df.columns:
            outputs["probability"] = vector_to_array(col("_probabilities"))[1]
        return _with_outputs(scored_df, outputs)

    def importances(self) -> list[float]:
        """Return a tree model's feature importances as fractions of the total impurity decrease."""
        return self.model.featureImportances.toArray().tolist()

    def store(self, folder: str) -> dict[str, Any]:
        self.model.save(f"{folder}/mllib")
        return {
            "module": type(self.model).__module__,
            "type": type(self.model).__name__,
            "classes": self.classes,
        }

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict[str, Any]) -> Self:
        model_type = getattr(import_module(state["module"]), state["type"])
        return cls(
            model_type.read().session(spark).load(f"{folder}/mllib"), state["classes"]
        )


class Forest(Classifier):
    """A random forest composed of MLlib subforests, built from either fitted models or a `SavedForest`.

    Scoring uses the saved form. Conversion between the two forms is lazy.
    """

    def __init__(self, groves: list[MllibClassifier] | SavedForest) -> None:
        self._given = groves

    @cached_property
    def groves(self) -> list[MllibClassifier]:
        """The subforests as MLlib models."""
        source, spark = self._given, SparkSession.active()
        if not isinstance(source, SavedForest):
            return source

        def restore_subforest(index: int) -> MllibClassifier:
            return MllibClassifier.restore(
                spark, get_subforest_folder(source.folder, index), source.states[index]
            )

        return run_concurrently(spark, restore_subforest, range(len(source.states)))

    def predict(self, df: DataFrame) -> DataFrame:
        return self._saved.predict(df)

    def importances(self) -> list[float]:
        """Return impurity-based feature importances, averaged over subforests with at least one split."""
        sums = [
            sum(values)
            for values in zip(
                *(subforest.importances() for subforest in self.groves), strict=True
            )
        ]
        total = sum(sums) or 1.0
        return [importance / total for importance in sums]

    def store(self, folder: str) -> dict[str, Any]:
        return self._saved.store(folder)

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict[str, Any]) -> Self:
        return cls(SavedForest.restore(spark, folder, state))

    @cached_property
    def _saved(self) -> SavedForest:
        source, spark = self._given, SparkSession.active()
        if isinstance(source, SavedForest):
            return source
        folder = new_scratch_path(spark, "forest")

        def store_subforest(index: int) -> dict[str, Any]:
            return source[index].store(get_subforest_folder(folder, index))

        return SavedForest(
            folder, run_concurrently(spark, store_subforest, range(len(source)))
        )


def fit_estimator(estimator: Estimator, data: TrainingSet) -> MllibClassifier:
    """Fit a copy of an MLlib classifier. All features, including ordinal codes, are treated as continuous."""
    params = {
        estimator.getParam(name): column
        for name, column in _COLUMN_PARAMS.items()
        if estimator.hasParam(name)
    }
    return MllibClassifier(estimator.fit(data.for_mllib(), params), data.classes)


def as_trainer(estimator: Estimator) -> Trainer:
    """Wrap an MLlib classifier so it can be trained, validated and saved like the built-in candidates."""
    return lambda data: fit_estimator(estimator, data)


def train_forest(
    data: TrainingSet, max_training_rows: int | None = FOREST_TRAINING_ROWS
) -> Forest:
    """Train a random forest of fully grown Gini trees, considering sqrt(n_features) features per split.

    Uses a `TrainingSet.sample` of `max_training_rows`, or all rows if that is None.

    Every task builds and shuffles a histogram for each active node of each tree, regardless of its row count.
    To limit that overhead, subforests are trained concurrently on a few large partitions, rather than
    training the whole forest on many small ones.
    """
    data = data.sample(max_training_rows)
    data = data.in_tasks(max(2, math.ceil(data.n_rows / _SUBFOREST_TASK_ROWS)))

    def fit_subforest(seed: int) -> MllibClassifier:
        estimator = RandomForestClassifier(
            numTrees=FOREST_SIZE // GROVES,
            featureSubsetStrategy="sqrt",
            **_DEEP_TREE_PARAMS,
        )
        return fit_estimator(estimator.setSeed(seed), data)

    return Forest(
        run_concurrently(data.rows.sparkSession, fit_subforest, _SUBFOREST_SEEDS)
    )


def train_boosting(data: TrainingSet) -> MllibClassifier:
    """Train a binary classifier of shallow gradient-boosted trees with logistic loss."""
    estimator = GBTClassifier(
        maxIter=BOOSTING_STAGES,
        maxDepth=BOOSTING_DEPTH,
        stepSize=BOOSTING_RATE,
        lossType="logistic",
        seed=DEFAULT_SEED,
    )
    return fit_estimator(estimator, data)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the MLlib feature vector column.

    MLlib fails on missing values, so incomplete rows get a zero vector and `_with_outputs` nulls their results.
    """
    features = when(has_no_nulls(), col("inputs")).otherwise(
        array_repeat(lit(0.0), size("inputs"))
    )
    return df.withColumn(VECTOR, array_to_vector(features))


def _with_outputs(scored_df: DataFrame, outputs: dict[str, Column]) -> DataFrame:
    masked_outputs = {
        name: when(has_no_nulls(), value) for name, value in outputs.items()
    }
    return scored_df.withColumns(masked_outputs).drop(*_COLUMN_PARAMS.values())
