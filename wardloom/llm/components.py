"""Distributed connected components for graphs that are too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from wardloom.llm.joins import salted_join
from wardloom.session import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    raw_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `raw_edges` must have two integer columns. Each iteration hooks every node to its smallest neighbour and
    applies path halving (Liu and Tarjan, 2019), so the iteration count is logarithmic in component size.
    Every iteration is materialized. Once at most `edges_per_task` edges remain, a single task resolves them.
    """
    edges = materialize(_orient_edges(raw_edges).distinct())
    while edges.count() > edges_per_task:
        updated_edges = materialize(_hook_and_shortcut(edges))
        if updated_edges.where("changed").isEmpty():
            return edges
        edges = materialize(_orient_edges(updated_edges.drop("changed")).distinct())
    return materialize(
        edges.coalesce(1).mapInArrow(
            _resolve_components_locally, "node long, root long"
        )
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    src, dst = (col(name).cast("long") for name in edges.columns)
    return edges.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    """Shortcut each node's parent edge to its grandparent, and move other edges to their endpoints' parents."""
    parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
    joined = salted_join(edges, parents, ["node"], spread_by="root")
    joined = salted_join(
        joined,
        parents.toDF("root", "above_root"),
        ["root"],
        spread_by="node",
        how="left",
    )
    is_parent_edge = col("root") == col("parent")
    return joined.select(
        when(is_parent_edge, col("node")).otherwise(col("parent")).alias("one"),
        coalesce("above_root", "root").alias("other"),
        (~is_parent_edge | col("above_root").isNotNull()).alias("changed"),
    )


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["node"], batch["root"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    parents = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parents[parents], parents):
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    is_non_root = nodes[parents] != nodes
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parents][is_non_root]}
    )
