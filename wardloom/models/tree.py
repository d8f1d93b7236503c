"""A deep decision tree using Gini impurity, trained in two phases (based on Panda et al., 2009).

The few large nodes are split using histograms aggregated across all partitions. For the many small nodes,
histograms would be larger than the rows themselves, so the rows are shuffled once and each subtree is built
in a single task. Both phases choose the same splits, so the tree does not depend on the switchover point.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, posexplode, when

from wardloom.functions.gini import (
    BINS,
    LEAF,
    MAX_DEPTH,
    find_best_splits,
    class_counts,
    quantile_bin_edges,
    grow_subtree,
)
from wardloom.functions.identity import seeded_uniform
from wardloom.functions.numeric import has_no_nulls
from wardloom.functions.vectors import (
    BLOCK_SCHEMA,
    from_blocks,
    to_block,
    to_matrix,
    to_vectors,
)
from wardloom.models.base import Classifier, TrainingSet, class_at
from wardloom.session import run_concurrently

# Cap the training rows to bound model size: the model is sent to every task, and a fully grown tree
# gains leaves with every noisy row.
TREE_TRAINING_ROWS = 20_000_000
TREE_LEAF_ROWS, VALIDATION_SHARE = (1, 3, 9), 0.25
# Maximum number of rows in a subtree built by a single task.
SUBTREE_ROWS = 200_000

_BIN_EDGE_SAMPLE_ROWS = BINS**2
_NODES_SCHEMA = "node bigint, n_rows bigint, target bigint, purity double, input bigint, bin bigint, gain double, n_left bigint"

# Maps each processed large node to its split: (feature index, last bin of the left child).
_TopSplits = dict[int, tuple[int, int]]


@dataclass(frozen=True)
class Tree(Classifier):
    """A decision tree with nodes sorted by ID. A row goes left if its `input` feature is <= the `cut` threshold."""

    nodes: pa.Table
    classes: list[int]
    n_inputs: int

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction` and, for binary models, `probability`: the leaf's fraction of the higher class ID."""
        names = ("node", "input", "cut", "target", "purity")
        ids, feature_idx, thresholds, targets, purities = (
            self.nodes[name].to_numpy() for name in names
        )
        left = np.searchsorted(ids, 2 * ids)

        @arrow_udf("array<double>")
        def predict_target_and_purity(vectors: pa.Array) -> pa.Array:
            values = to_matrix(vectors)
            node_idx = np.zeros(len(vectors), int)
            active = np.arange(len(vectors))
            while len(active := active[feature_idx[node_idx[active]] != LEAF]):
                node = node_idx[active]
                node_idx[active] = left[node] + (
                    values[active, feature_idx[node]] > thresholds[node]
                )
            return to_vectors(np.column_stack([targets[node_idx], purities[node_idx]]))

        target = col("_leaf")[0]
        purity = col("_leaf")[1]
        outputs = {"prediction": class_at(self.classes, target)}
        if len(self.classes) == 2:
            outputs["probability"] = when(target == 1, purity).otherwise(1 - purity)
        leaf = when(has_no_nulls(), predict_target_and_purity("inputs"))
        return df.withColumn("_leaf", leaf).withColumns(outputs).drop("_leaf")

    def importances(self) -> list[float]:
        """Return feature importances as fractions of the total impurity decrease."""
        feature_idx, decreases = (
            self.nodes[name].to_numpy() for name in ("input", "decrease")
        )
        sums = np.bincount(
            feature_idx[feature_idx != LEAF],
            decreases[feature_idx != LEAF],
            self.n_inputs,
        )
        return (sums / (sums.sum() or 1.0)).tolist()

    def store(self, folder: str) -> dict[str, Any]:
        SparkSession.active().createDataFrame(self.nodes).write.parquet(
            f"{folder}/nodes"
        )
        return {"classes": self.classes, "n_inputs": self.n_inputs}

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict[str, Any]) -> Self:
        return cls(
            spark.read.parquet(f"{folder}/nodes").toArrow().sort_by("node"), **state
        )


def train_tree(
    data: TrainingSet,
    leaf_rows: Sequence[int] = TREE_LEAF_ROWS,
    max_training_rows: int | None = TREE_TRAINING_ROWS,
) -> Tree:
    """Train a deep Gini tree on a `TrainingSet.sample` of `max_training_rows`, or all rows if that is None.

    A single tree has no ensemble to average out its errors, so noisy labels may require larger leaves.
    The minimum leaf size is selected from `leaf_rows` on a 25% holdout, with ties going to the smallest.
    """
    data, is_validation = (
        data.sample(max_training_rows),
        seeded_uniform("uid", "validation") < VALIDATION_SHARE,
    )
    train_data = data.where(~is_validation)
    best_leaf_rows = min(leaf_rows)

    def count_errors(tree: Tree) -> int:
        return (
            tree.predict(data.rows.where(is_validation))
            .where("prediction != label")
            .count()
        )

    if len(leaf_rows) > 1 and len(train_data.classes) > 1:
        errors = run_concurrently(
            data.rows.sparkSession, count_errors, fit_trees(train_data, leaf_rows)
        )
        best_leaf_rows = min(zip(errors, leaf_rows, strict=True))[1]
    return fit_trees(data, [best_leaf_rows])[0]


def fit_trees(
    data: TrainingSet, leaf_rows: Sequence[int], branch_rows: int = SUBTREE_ROWS
) -> list[Tree]:
    """Fit one tree on all rows for each minimum leaf size. The rows are binned once and reused."""
    bin_edges = _compute_bin_edges(data)

    def to_bins(values: np.ndarray) -> np.ndarray:
        return np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, values.T, strict=True)],
            np.uint8,
        ).T

    blocks_df = data.in_blocks(to_bins)

    def fit_tree(min_leaf_rows: int) -> Tree:
        top_splits: _TopSplits = {}
        node_tables, node_sizes = [], {1: data.n_rows}
        while large_nodes := {
            node
            for node, size in node_sizes.items()
            if size > branch_rows and node not in top_splits
        }:
            node_tables.append(
                _find_best_splits(
                    blocks_df, top_splits, large_nodes, len(data.classes), min_leaf_rows
                ).toArrow()
            )
            for row in node_tables[-1].to_pylist():
                top_splits[row["node"]] = row["input"], row["bin"]
                if row["input"] != LEAF:
                    node_sizes |= {
                        2 * row["node"]: row["n_left"],
                        2 * row["node"] + 1: row["n_rows"] - row["n_left"],
                    }
        node_tables.append(
            _build_subtrees(
                blocks_df,
                top_splits,
                min_leaf_rows,
                1 + 4 * (data.n_rows // SUBTREE_ROWS),
            ).toArrow()
        )
        return Tree(
            _prune_nodes(pa.concat_tables(node_tables), bin_edges),
            data.classes,
            data.n_inputs,
        )

    return run_concurrently(blocks_df.sparkSession, fit_tree, leaf_rows)


def _compute_bin_edges(data: TrainingSet) -> np.ndarray:
    """Compute each feature's upper bin edges from a bounded sample, padding unused bins with infinity."""
    n_bins = min(BINS, data.n_rows)

    def compute_feature_edges(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("value")
        edges = quantile_bin_edges(
            counts["value"].to_numpy(), counts["count"].to_numpy(), n_bins
        )
        padded = np.pad(edges, (0, BINS - len(edges)), constant_values=np.inf)
        return pa.table(
            {"input": counts["input"][:1], "cuts": to_vectors(padded[None])}
        )

    sample_df = data.rows.where(
        seeded_uniform("uid", "cuts") <= _BIN_EDGE_SAMPLE_ROWS / data.n_rows
    )
    counts_df = (
        sample_df.select(posexplode("inputs").alias("input", "value"))
        .groupBy("input", "value")
        .count()
    )
    edges_df = counts_df.groupBy("input").applyInArrow(
        compute_feature_edges, "input int, cuts array<double>"
    )
    return to_matrix(edges_df.toArrow().sort_by("input")["cuts"])


def _find_best_splits(
    blocks_df: DataFrame,
    top_splits: _TopSplits,
    nodes: Collection[int],
    n_classes: int,
    leaf_rows: int,
) -> DataFrame:
    """Find the best split for each of `nodes` by summing per-partition counts by feature, class and bin."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, bins, targets in _route_rows_to_nodes(batches, top_splits, nodes):
            counts = np.array(
                [class_counts(column, BINS, targets, n_classes) for column in bins],
                np.int32,
            )
            yield pa.record_batch({"node": [node], "counts": [counts.tobytes()]})

    def select_split(partials: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(part.as_buffer(), np.int32).astype(int)
            for part in partials["counts"]
        )
        counts = counts.reshape(-1, n_classes, BINS)
        totals = counts[0].sum(axis=1, keepdims=True)
        histograms = ((np.arange(BINS), hist) for hist in counts)
        return pa.table(
            find_best_splits(
                partials["node"][:1].to_numpy(), totals, histograms, leaf_rows
            )
        )

    return (
        blocks_df.mapInArrow(build_histograms, "node bigint, counts binary")
        .groupBy("node")
        .applyInArrow(select_split, _NODES_SCHEMA)
    )


def _build_subtrees(
    blocks_df: DataFrame, top_splits: _TopSplits, leaf_rows: int, n_partitions: int
) -> DataFrame:
    """Build the subtrees below `top_splits` and return their nodes."""

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, bins, targets in _route_rows_to_nodes(batches, top_splits):
            yield to_block(bins.T, targets).append_column("node", pa.array([node]))

    def build_subtree(blocks: pa.Table) -> pa.Table:
        bins, targets = from_blocks([blocks], np.uint8)
        return pa.concat_tables(
            map(
                pa.table,
                grow_subtree(blocks["node"][0].as_py(), bins.T, targets, leaf_rows),
            )
        )

    routed_df = blocks_df.mapInArrow(
        route_rows, f"{BLOCK_SCHEMA}, node bigint"
    ).repartition(n_partitions, "node")
    return routed_df.groupBy("node").applyInArrow(build_subtree, _NODES_SCHEMA)


def _route_rows_to_nodes(
    batches: Iterator[pa.RecordBatch],
    top_splits: _TopSplits,
    selected_nodes: Collection[int] | None = None,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the bins and targets of a partition's rows, grouped by the unprocessed node they reach."""
    bins, targets = from_blocks(batches, np.uint8)
    stack = [(1, np.arange(len(targets)))]
    while stack:
        node, row_idx = stack.pop()
        if not len(row_idx):
            continue
        feature_idx, split_bin = top_splits.get(node, (LEAF, 0))
        if feature_idx != LEAF:
            goes_left = bins.T[feature_idx][row_idx] <= split_bin
            stack += [
                (2 * node, row_idx[goes_left]),
                (2 * node + 1, row_idx[~goes_left]),
            ]
        elif node not in top_splits and (
            selected_nodes is None or node in selected_nodes
        ):
            yield node, bins.T.take(row_idx, axis=1), targets[row_idx]


def _prune_nodes(nodes: pa.Table, bin_edges: np.ndarray) -> pa.Table:
    """Prune splits whose two leaves predict the same class, and return the node table used by `Tree`."""
    nodes = nodes.sort_by("node")
    ids, feature_idx, targets = (
        nodes[name].to_numpy().copy() for name in ("node", "input", "target")
    )
    keep_mask = np.ones(len(ids), bool)
    for depth in reversed(range(MAX_DEPTH)):
        parents = np.flatnonzero((ids >> depth == 1) & (feature_idx != LEAF))
        left = np.searchsorted(ids, 2 * ids[parents])
        is_redundant = (
            (feature_idx[left] == LEAF)
            & (feature_idx[left + 1] == LEAF)
            & (targets[left] == targets[left + 1])
        )
        feature_idx[parents[is_redundant]] = LEAF
        keep_mask[left[is_redundant]] = keep_mask[left[is_redundant] + 1] = False
    decreases = nodes["gain"].to_numpy() * nodes["n_rows"].to_numpy()
    split_columns = {
        "input": feature_idx,
        "cut": bin_edges[feature_idx, nodes["bin"].to_numpy()],
        "decrease": decreases,
    }
    return pa.table(
        {"node": ids, "target": targets, "purity": nodes["purity"], **split_columns}
    ).filter(keep_mask)
