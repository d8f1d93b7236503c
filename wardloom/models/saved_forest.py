"""Random forest scoring directly from the node tables that MLlib saves.

As MLlib objects, a forest's millions of nodes are serialised for every job and deserialised by every task.
Storing them as a few flat arrays allows them to be broadcast once.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, arrow_udf, col, when

from wardloom.functions.numeric import has_no_nulls
from wardloom.functions.payloads import prevent_inlining
from wardloom.functions.vectors import to_matrix, to_vectors
from wardloom.models.base import Classifier, class_at
from wardloom.session import run_concurrently
from wardloom.sources import files


class _Nodes(NamedTuple):
    """All nodes of a subforest as flat arrays.

    Leaves have a negative feature index in `inputs`. `ballots` maps each leaf to its row of class
    probabilities in `shares`.
    """

    roots: np.ndarray
    inputs: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    ballots: np.ndarray
    shares: np.ndarray

    def votes(self, values: np.ndarray) -> np.ndarray:
        """Return each row's leaf class probabilities, summed over all trees."""
        votes = np.zeros((len(values), self.shares.shape[1]))
        n_features = values.shape[1]
        for root in self.roots:
            row_idx = np.arange(len(values))
            node_idx = np.full(len(values), root)
            leaf_idx = np.empty(len(values), int)
            while len(row_idx):
                feature_idx = self.inputs.take(node_idx)
                if feature_idx.min() < 0:
                    leaf_idx[row_idx], active = node_idx, np.flatnonzero(
                        feature_idx >= 0
                    )
                    row_idx = row_idx.take(active)
                    node_idx = node_idx.take(active)
                    feature_idx = feature_idx.take(active)
                node_idx = self.children.take(
                    2 * node_idx
                    + (
                        values.take(row_idx * n_features + feature_idx)
                        > self.cuts.take(node_idx)
                    )
                )
            votes += self.shares.take(self.ballots.take(leaf_idx), axis=0)
        return votes


@dataclass(frozen=True)
class SavedForest(Classifier):
    """The subforests saved under `folder`, with the stored state of each. All trees are weighted equally."""

    folder: str
    states: list[dict[str, Any]]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction` and, for binary models, the `probability` of the higher class ID.

        Ties resolve to the lowest class ID.
        """
        classes = self.states[0]["classes"]
        votes = col("_votes")
        subforests = self._groves

        @arrow_udf("array<double>")
        def sum_votes(vectors: pa.Array) -> pa.Array:
            values = to_matrix(vectors)
            return to_vectors(
                sum(_Nodes(*arrays).votes(values) for arrays in subforests.value)
            )

        outputs = {
            "prediction": class_at(classes, array_position(votes, array_max(votes)) - 1)
        }
        if len(classes) == 2:
            outputs["probability"] = votes[1] / (votes[0] + votes[1])
        vote_totals = prevent_inlining(when(has_no_nulls(), sum_votes("inputs")))
        return df.withColumn("_votes", vote_totals).withColumns(outputs).drop("_votes")

    def store(self, folder: str) -> dict[str, Any]:
        for index in range(len(self.states)):
            files.copy_folder(
                SparkSession.active(),
                get_subforest_folder(self.folder, index),
                get_subforest_folder(folder, index),
            )
        return {"groves": self.states}

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict[str, Any]) -> Self:
        return cls(folder, state["groves"])

    @cached_property
    def _groves(self) -> Broadcast:
        spark = SparkSession.active()
        folders = (
            get_subforest_folder(self.folder, i) for i in range(len(self.states))
        )
        return spark.sparkContext.broadcast(
            run_concurrently(
                spark, lambda folder: tuple(_read_nodes(spark, folder)), folders
            )
        )


def get_subforest_folder(folder: str, index: int) -> str:
    """Return the path of a subforest within the forest saved under `folder`."""
    return f"{folder}/grove-{index}"


def _read_nodes(spark: SparkSession, folder: str) -> _Nodes:
    nodes_df = spark.read.parquet(f"{folder}/mllib/data").select("treeID", "nodeData.*")
    split_exprs = (
        "split.featureIndex AS input",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS cut",
    )
    nodes = nodes_df.selectExpr(
        "treeID", "id", "leftChild", "rightChild", "impurityStats", *split_exprs
    ).toArrow()
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    ids, feature_idx, thresholds, *child_ids = (
        nodes[name].to_numpy()
        for name in ("id", "input", "cut", "leftChild", "rightChild")
    )
    children = np.column_stack(child_ids) + (np.arange(len(ids)) - ids)[:, None]

    # Most leaves are pure, so they share a single one-hot probability row per class.
    counts = to_matrix(nodes["impurityStats"])
    prob_idx = counts.argmax(axis=1).astype(np.int32)
    is_impure = (feature_idx < 0) & (np.count_nonzero(counts, axis=1) != 1)
    prob_idx[is_impure] = counts.shape[1] + np.arange(is_impure.sum())
    probs = np.vstack(
        [
            np.eye(counts.shape[1]),
            counts[is_impure] / counts[is_impure].sum(axis=1, keepdims=True).clip(1),
        ]
    )
    return _Nodes(
        np.flatnonzero(ids == 0), feature_idx, thresholds, children, prob_idx, probs
    )
