"""k-nearest-neighbour classifier that stores an indexed table of training examples and scores with a join."""

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from wardloom.functions.numeric import has_no_nulls
from wardloom.models.base import Classifier, TrainingSet
from wardloom.operators.neighbours import NeighbourIndex, majority_label

NEIGHBOURS = 2


@dataclass(frozen=True)
class NeighbourClassifier(Classifier):
    """Predicts by majority vote of the nearest neighbours. For streaming, use it inside `foreachBatch`."""

    index: NeighbourIndex
    exact: bool

    def predict(self, df: DataFrame) -> DataFrame:
        neighbours_df = self.index.search(df.where(has_no_nulls()), self.exact)
        return df.join(
            neighbours_df.select("uid", majority_label().alias("prediction")),
            "uid",
            "left",
        )

    def store(self, folder: str) -> dict[str, Any]:
        index = self.index
        for level, level_df in enumerate([*index.levels, index.examples]):
            level_df.write.parquet(f"{folder}/level{level}")
        return {
            "depth": len(index.levels),
            "k": index.k,
            "n_probes": index.n_probes,
            "exact": self.exact,
        }

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict[str, Any]) -> Self:
        *levels, examples_df = (
            spark.read.parquet(f"{folder}/level{level}")
            for level in range(state["depth"] + 1)
        )
        return cls(
            NeighbourIndex(examples_df, tuple(levels), state["k"], state["n_probes"]),
            state["exact"],
        )


def train_neighbours(
    data: TrainingSet, k: int = NEIGHBOURS, exact: bool = False
) -> NeighbourClassifier:
    """Build a nearest-neighbour index over the training rows."""
    index = NeighbourIndex.build(data.rows, k)
    return NeighbourClassifier(index if exact else index.calibrated(), exact)
