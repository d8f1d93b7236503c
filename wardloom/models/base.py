"""Training data preparation and base classes shared by all classifiers."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, element_at, expr, get, lit, when

from wardloom.functions.identity import seeded_uniform
from wardloom.functions.numeric import has_no_nulls, sigmoid
from wardloom.functions.vectors import BLOCK_SCHEMA, to_block, to_matrix
from wardloom.session import checkpoint

VECTOR, TARGET = "_vector", "_target"

# Training makes hundreds of passes, so small datasets run faster with fewer partitions.
_MIN_TASK_ROWS = 2_000
_MAX_TASK_ROWS = 500_000
_SMALL_SET_TASKS = 8


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training data with `uid`, `label` and `inputs` columns and no missing features."""

    rows: DataFrame
    n_inputs: int
    class_sizes: dict[int, int]

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def classes(self) -> list[int]:
        return sorted(self.class_sizes)

    def for_mllib(self, positive: int | None = None) -> DataFrame:
        """Return feature vectors with 0-based class indices, or with one-vs-rest labels if `positive` is given."""
        if positive is None:
            index = array_position(lit(self.classes), col("label")) - 1
            n_classes = len(self.classes)
        else:
            index, n_classes = col("label") == positive, 2
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        vector = array_to_vector(col("inputs"))
        return self.rows.select(
            vector.alias(VECTOR),
            index.cast("double").alias(TARGET, metadata=label_metadata),
        )

    def in_tasks(self, n_partitions: int) -> "TrainingSet":
        """Return a checkpointed copy with the given number of partitions."""
        return replace(self, rows=_repartition_and_checkpoint(self.rows, n_partitions))

    def in_blocks(self, encode: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Pack encoded features and class indices into checkpointed `BLOCK_SCHEMA` rows for repeated NumPy passes."""
        classes = self.classes

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield to_block(
                    encode(to_matrix(batch["inputs"])),
                    np.searchsorted(classes, batch["label"].to_numpy()),
                )

        return checkpoint(
            self.rows.select("label", "inputs").mapInArrow(pack_batches, BLOCK_SCHEMA)
        )

    def where(self, condition: Column) -> "TrainingSet":
        """Filter rows by a condition without repartitioning."""
        filtered_df = self.rows.where(condition)
        return replace(
            self,
            rows=filtered_df,
            class_sizes=dict(filtered_df.groupBy("label").count().collect()),
        )

    def sample(self, max_rows: int | None) -> "TrainingSet":
        """Return a deterministic stratified sample of about `max_rows` rows, or all rows if within the limit.

        Half the budget is reserved equally per class, so rare classes are kept in full. The rest is proportional.
        """
        if max_rows is None or self.n_rows <= max_rows:
            return self
        reserved = {
            label: min(size, max_rows / 2 / len(self.classes))
            for label, size in self.class_sizes.items()
        }
        rate = (max_rows - sum(reserved.values())) / (
            self.n_rows - sum(reserved.values())
        )
        fractions = [
            rate + (1 - rate) * reserved[label] / self.class_sizes[label]
            for label in self.classes
        ]
        fraction = element_at(
            lit(fractions), array_position(lit(self.classes), col("label")).cast("int")
        )
        return build_training_set(
            self.rows.where(seeded_uniform("uid", "training sample") <= fraction),
            self.n_inputs,
        )


def build_training_set(df: DataFrame, n_inputs: int) -> TrainingSet:
    """Repartition and checkpoint labelled rows for training. The rows must have no missing features.

    Partitioning and row order depend only on the data, so seeded sampling inside an estimator gives
    the same model on any cluster. The checkpoint survives executor loss and truncates the lineage,
    so the upstream plan is not serialised with every task of every pass.
    """
    class_sizes = dict(df.groupBy("label").count().collect())
    n_rows = sum(class_sizes.values())
    n_partitions = max(
        1,
        min(_SMALL_SET_TASKS, n_rows // _MIN_TASK_ROWS),
        math.ceil(n_rows / _MAX_TASK_ROWS),
    )
    return TrainingSet(
        _repartition_and_checkpoint(df, n_partitions), n_inputs, class_sizes
    )


def _repartition_and_checkpoint(df: DataFrame, n_partitions: int) -> DataFrame:
    return checkpoint(
        df.select("uid", "label", "inputs")
        .repartition(n_partitions, "uid")
        .sortWithinPartitions("uid")
    )


class Classifier(ABC):
    """A fitted classifier. Subclasses are dataclasses whose fields are serialised to JSON by default."""

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction` and any score columns to a DataFrame with `uid` and `inputs`.

        The added columns are null for rows with a missing feature.
        """

    def store(self, directory: str) -> dict[str, Any]:
        """Write any large artifacts to `directory` and return the remaining state as JSON-serialisable values."""
        return asdict(self)

    @classmethod
    def restore(
        cls, spark: SparkSession, directory: str, state: dict[str, Any]
    ) -> Self:
        """Load a classifier saved by `store`."""
        return cls(**state)


Trainer = Callable[[TrainingSet], Classifier]


class FormulaClassifier(Classifier):
    """A classifier whose class scores are SQL expressions, so scoring is a plain projection."""

    @abstractmethod
    def class_scores(self) -> dict[int, str]:
        """Return each class's score as a SQL expression over `inputs`."""

    def predict(self, df: DataFrame) -> DataFrame:
        classes, scores = zip(*sorted(self.class_scores().items()), strict=True)
        return with_prediction(df, classes, expr(f"array({', '.join(scores)})"))


@dataclass(frozen=True)
class ConstantClassifier(Classifier):
    """Always predicts one class. Used as a fallback when there are fewer than two classes or no features."""

    class_id: int

    def predict(self, df: DataFrame) -> DataFrame:
        positive = self.class_id == 1
        outputs = {
            "prediction": self.class_id,
            "probability": float(positive),
            "decision": 1.0 if positive else -1.0,
        }
        return df.withColumns(
            {name: when(has_no_nulls(), value) for name, value in outputs.items()}
        )


def with_prediction(df: DataFrame, classes: Sequence[int], scores: Column) -> DataFrame:
    """Add the top-scoring class as `prediction` and its `margin` over the runner-up. Ties go to the earlier class.

    For two classes, also add `decision` (the second score minus the first) and its sigmoid as `probability`.
    """
    outputs = {
        "prediction": class_at(
            classes, expr("array_position(_scores, array_max(_scores)) - 1")
        ),
        "margin": expr("array_max(_scores) - get(sort_array(_scores, false), 1)"),
    }
    if len(classes) == 2:
        decision = expr("_scores[1] - _scores[0]")
        outputs.update(decision=decision, probability=sigmoid(decision))
    return df.withColumn("_scores", scores).withColumns(outputs).drop("_scores")


def class_at(classes: Sequence[int], index: Column) -> Column:
    """Return the class id at a 0-based index. Class ids need not be contiguous."""
    return get(lit(list(classes)), index.cast("int"))
