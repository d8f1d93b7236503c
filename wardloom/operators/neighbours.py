"""A k-nearest-neighbour join over a hierarchical k-means tree (based on Muja and Lowe, 2014).

Each level splits every cell into up to a few hundred children, with enough levels to keep leaf cells small.
Centroids are stored in DataFrames like the examples, so descending a level uses the same join as searching
the leaves. For skewed cells, members are split into blocks and queries into lanes, and each (block, lane)
pair is processed separately. The top levels that fit the broadcast limit are traversed without a join.

Approximate search probes a fixed number of cells per query, so its cost is roughly linear in the row
count. Exact search then visits every cell that could contain a closer neighbour.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from wardloom.functions.distances import (
    cells_in_reach,
    find_k_nearest,
    k_means,
    nearest_cells,
)
from wardloom.functions.identity import seeded_hash, seeded_uniform
from wardloom.functions.vectors import to_matrix, to_vectors
from wardloom.operators.keys import broadcast_if_small, take_first_per_key
from wardloom.session import materialize

CELL_ROWS, BRANCHES, PROBES = 48, 256, 6

_CENTROIDS_SCHEMA = "cell bigint, child bigint, inputs array<double>"
_CHILD_BITS = 10
_SAMPLE_PER_CELL = 32
_AUDITED_EXAMPLES = 256
_PROBE_BATCH_SIZE = 2048
_ROUTE_BATCH_SIZE = 2**18
_BROADCAST_CENTRE_BYTES = 32 * 2**20

# Maps (query vectors, candidate vectors, query radii) to the selected pairs' indices and distances, ordered by query.
_Pairing = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-NN index of examples (`uid`, `label`, `inputs`), their assigned `cell`, and each level's centroids."""

    examples: DataFrame
    levels: tuple[DataFrame, ...]
    k: int
    n_probes: int = PROBES
    block_rows: int = 8192
    lane_rows: int = 32_768

    @classmethod
    def build(
        cls,
        examples: DataFrame,
        k: int,
        cell_rows: int = CELL_ROWS,
        branches: int = BRANCHES,
    ) -> "NeighbourIndex":
        """Build an index from examples, which must have a unique `uid` and no missing `inputs`."""
        # Among examples with identical vectors, only the k with the smallest uids can ever be returned.
        # The digest comes first in the key because sorting by full vectors is slow.
        hashed = examples.select(
            "uid", "label", "inputs", xxhash64("inputs").alias("digest")
        )
        pruned = take_first_per_key(hashed, ["digest", "inputs"], ["uid"], k).drop(
            "digest"
        )
        index = cls(
            materialize(pruned.withColumn("cell", lit(0).cast("bigint"))), (), k
        )
        n_cells = max(1.0, index.examples.count() / cell_rows)
        for levels_left in range(math.ceil(math.log(n_cells, branches)), 0, -1):
            centroids = materialize(
                _split_cells(index.examples, cell_rows, levels_left)
            )
            if broadcast_levels := _broadcast_top_levels([centroids]):
                assignments = _route_probes(
                    _as_probes(index.examples), broadcast_levels, 1
                )
            else:
                assignments = index._meet(
                    _as_probes(index.examples),
                    centroids,
                    partial(_find_nearest_pairs, 1),
                )
            reassigned = assignments.selectExpr(
                "query AS uid", "label", "inputs", "child AS cell"
            )
            index = cls(materialize(reassigned), (*index.levels, centroids), k)
        return index

    def calibrated(
        self, max_ratio: float = 1.1, min_fraction: float = 0.96
    ) -> "NeighbourIndex":
        """Return a copy of the index with `n_probes` tuned to meet an accuracy target.

        At least `min_fraction` of k-th neighbour distances must be within `max_ratio` times the exact distance.
        This is measured on a sample of examples, using k + 1 because each is its own nearest neighbour.
        """
        sample = _init_root_probes(
            self.examples.orderBy(seeded_hash("uid")).limit(_AUDITED_EXAMPLES)
        )
        eval_index = replace(self, k=self.k + 1)
        n_probes = self.n_probes

        def collect_radii(bounded_probes: DataFrame) -> np.ndarray:
            return np.array(
                [
                    radius
                    for _, radius in sorted(
                        bounded_probes.select("query", "radius").collect()
                    )
                ]
            )

        approx = materialize(
            eval_index._bounded_by(sample, eval_index._nearest_below(sample, n_probes))
        )
        max_radii = max_ratio * collect_radii(
            eval_index._bounded_by(sample, eval_index._nearest_below(approx))
        )
        while np.sum(collect_radii(approx) <= max_radii) < min_fraction * len(
            max_radii
        ):
            n_probes *= 2
            approx = eval_index._bounded_by(
                sample, eval_index._nearest_below(sample, n_probes)
            )
        return replace(self, n_probes=n_probes)

    def search(self, queries: DataFrame, exact: bool = True) -> DataFrame:
        """Return the k nearest `neighbours` of each unique query `uid` as (`distance`, `uid`, `label`) structs.

        Returns all examples if there are fewer than k. Distance is Euclidean, and ties go to the smaller uid.
        """
        probes = _init_root_probes(queries)
        results = materialize(self._nearest_below(probes, self.n_probes))
        if exact:
            return self._nearest_below(
                materialize(self._bounded_by(probes, results))
            ).withColumnRenamed("query", "uid")
        incomplete = probes.join(
            results.where(size("neighbours") == self.k), "query", "left_anti"
        )
        if not incomplete.isEmpty():
            results = results.where(size("neighbours") == self.k).unionByName(
                self._nearest_below(materialize(incomplete))
            )
        return results.withColumnRenamed("query", "uid")

    @cached_property
    def _top_levels(self) -> list[Broadcast]:
        return _broadcast_top_levels(self.levels)

    def _bounded_by(self, probes: DataFrame, results: DataFrame) -> DataFrame:
        """Set each probe's `radius` to its k-th neighbour distance in `results`, or infinity if there is none."""
        radius = coalesce(get("neighbours", self.k - 1).distance, lit(math.inf))
        return (
            probes.join(results, "query", "left")
            .withColumn("radius", radius)
            .drop("neighbours")
        )

    def _nearest_below(
        self, probes: DataFrame, n_probes: int | None = None
    ) -> DataFrame:
        """Search the tree via the `n_probes` nearest cells per level or, if unset, all within the probe's radius."""
        broadcast_levels = self._top_levels if n_probes else []
        if broadcast_levels:
            probes = _descend_to_child_cells(
                _route_probes(probes, broadcast_levels, n_probes)
            )
        for centroids in self.levels[len(broadcast_levels) :]:
            routes = self._meet(
                probes,
                centroids,
                partial(_find_nearest_pairs, n_probes) if n_probes else cells_in_reach,
            )
            if n_probes and centroids is not self.levels[0]:
                routes = take_first_per_key(
                    routes, ["query"], ["distance", "child"], n_probes
                )
            probes = _descend_to_child_cells(routes)
        probed_examples = self.examples.join(
            broadcast_if_small(probes.select("cell").distinct()), "cell", "left_semi"
        )
        candidates = self._meet(
            probes,
            probed_examples,
            partial(_find_nearest_pairs, self.k),
            carried=["query"],
        )
        nearest = take_first_per_key(candidates, ["query"], ["distance", "uid"], self.k)
        neighbours = array_sort(collect_list(struct("distance", "uid", "label")))
        return nearest.groupBy("query").agg(neighbours.alias("neighbours"))

    def _meet(
        self,
        probes: DataFrame,
        members: DataFrame,
        pair_fn: _Pairing,
        carried: list[str] | None = None,
    ) -> DataFrame:
        """Join probes to members of their `cell` using `pair_fn`, keeping the `carried` probe columns (default: all).

        A probe may match every member, so the UDF returns it once with an array of matches that Spark explodes.
        """
        projections = probes.select(carried or probes.columns), members.drop(
            "cell", "inputs"
        )
        probe_ddl, member_ddl = (
            ", ".join(map(" ".join, side.dtypes)) for side in projections
        )
        schema = f"{probe_ddl}, pairs array<struct<{member_ddl}, distance double>>"
        probe_cols, member_cols = (side.columns for side in projections)

        def match_batch(batch: pa.Table, block: pa.Table) -> pa.Table:
            probe_idx, member_idx, distances = (
                np.empty(0, int),
                np.empty(0, int),
                np.empty(0),
            )
            if batch.num_rows and block.num_rows:
                vectors = to_matrix(batch["inputs"]), to_matrix(block["inputs"])
                probe_idx, member_idx, distances = pair_fn(
                    *vectors, batch["radius"].to_numpy()
                )
            fields = [
                block[name].take(member_idx).combine_chunks() for name in member_cols
            ]
            pairs = pa.StructArray.from_arrays(
                [*fields, distances], [*member_cols, "distance"]
            )
            starts = np.flatnonzero(np.diff(probe_idx, prepend=-1))
            pair_lists = pa.ListArray.from_arrays(
                np.append(starts, len(probe_idx)).astype(np.int32), pairs
            )
            return (
                batch.select(probe_cols)
                .take(probe_idx[starts])
                .append_column("pairs", pair_lists)
            )

        def match_tile(lane: pa.Table, block: pa.Table) -> pa.Table:
            block, starts = block.sort_by(member_cols[0]), range(
                0, max(1, lane.num_rows), _PROBE_BATCH_SIZE
            )
            return pa.concat_tables(
                match_batch(lane.slice(start, _PROBE_BATCH_SIZE), block)
                for start in starts
            )

        salt_counts = self._crowded_cells(probes, members)
        lanes = _salt_and_replicate(probes, salt_counts, "lane", "block")
        blocks = _salt_and_replicate(members, salt_counts, "block", "lane")
        tile_key = ("cell", "block", "lane")
        matches = (
            lanes.groupBy(*tile_key)
            .cogroup(blocks.groupBy(*tile_key))
            .applyInArrow(match_tile, schema)
        )
        return matches.select(*probe_cols, inline("pairs"))

    def _crowded_cells(self, probes: DataFrame, members: DataFrame) -> DataFrame | None:
        combined = probes.selectExpr("cell", "true AS is_probe").union(
            members.selectExpr("cell", "false")
        )
        salt_counts = combined.groupBy("cell").agg(
            expr(
                f"int(greatest(1, ceil(count_if(is_probe) / {self.lane_rows}))) AS n_lanes"
            ),
            expr(
                f"int(greatest(1, ceil(count_if(NOT is_probe) / {self.block_rows}))) AS n_blocks"
            ),
        )
        skewed_cells = salt_counts.where("n_lanes > 1 OR n_blocks > 1")
        return (
            None
            if skewed_cells.isEmpty()
            else broadcast_if_small(materialize(skewed_cells))
        )


def majority_label() -> Column:
    """Return the most frequent label among the `neighbours`, breaking ties by the smallest label."""
    votes = "size(filter(neighbours, other -> other.label = one.label))"
    return expr(
        f"array_min(transform(neighbours, one -> (-{votes} AS votes, one.label AS label))).label"
    )


def _as_probes(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("uid", "query").withColumn("radius", lit(math.inf))


def _init_root_probes(queries: DataFrame) -> DataFrame:
    return materialize(_as_probes(queries.selectExpr("uid", "inputs", "0L AS cell")))


def _descend_to_child_cells(routes: DataFrame) -> DataFrame:
    return materialize(routes.selectExpr("query", "inputs", "radius", "child AS cell"))


def _broadcast_top_levels(levels: Sequence[DataFrame]) -> list[Broadcast]:
    """Broadcast as many top levels as fit within `_BROADCAST_CENTRE_BYTES` in total."""
    broadcast_levels, n_bytes = [], 0
    for centroids in levels:
        n_bytes += centroids.selectExpr(
            "coalesce(sum(8L * (size(inputs) + 2)), 0)"
        ).first()[0]
        if n_bytes > _BROADCAST_CENTRE_BYTES:
            break
        table = centroids.toArrow().sort_by("child")
        level = (
            table["cell"].to_numpy(),
            table["child"].to_numpy(),
            to_matrix(table["inputs"]),
        )
        broadcast_levels.append(centroids.sparkSession.sparkContext.broadcast(level))
    return broadcast_levels


def _route_probes(
    probes: DataFrame, levels: Sequence[Broadcast], n_probes: int
) -> DataFrame:
    """Return one row per probe and `child` cell reached by following the `n_probes` nearest cells at each level."""
    batch_size = max(1, _ROUTE_BATCH_SIZE // n_probes**2)

    @arrow_udf("array<bigint>")
    def find_child_cells(
        inputs: pa.Array, cell: pa.Array, radius: pa.Array
    ) -> pa.Array:
        columns = (to_matrix(inputs), cell.to_numpy(), radius.to_numpy())
        tree = [level.value for level in levels]
        child_lists = []
        for start in range(0, max(1, len(inputs)), batch_size):
            batch = [column[start : start + batch_size] for column in columns]
            probe_idx, child_ids = nearest_cells(*batch, tree, n_probes)
            offsets = np.searchsorted(probe_idx, np.arange(len(batch[0]) + 1))
            child_lists.append(
                pa.ListArray.from_arrays(offsets.astype(np.int32), child_ids)
            )
        return pa.concat_arrays(child_lists)

    return probes.withColumn(
        "child", explode(find_child_cells("inputs", "cell", "radius"))
    )


def _find_nearest_pairs(
    k: int, points: np.ndarray, others: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, ...]:
    return find_k_nearest(points, others, k, radius)


def _split_cells(examples: DataFrame, cell_rows: int, levels_left: int) -> DataFrame:
    """Compute each cell's child centroids by running k-means on a bounded sample.

    The centroids affect the speed of exact search but not its results.
    """
    n_children = least(
        ceil((count("*") / cell_rows) ** (1 / levels_left)), lit(2**_CHILD_BITS)
    )
    cell_stats = materialize(
        examples.groupBy("cell").agg(
            n_children.alias("n_children"), count("*").alias("size")
        )
    )
    with_random = examples.select(
        "cell", "inputs", seeded_uniform("uid", f"centres {levels_left}").alias("draw")
    )
    sample = with_random.join(broadcast_if_small(cell_stats), "cell").where(
        f"draw * size <= {_SAMPLE_PER_CELL} * n_children"
    )

    def fit_centroids(rows: pa.Table) -> pa.Table:
        cell = rows["cell"][0].as_py()
        n_centroids = rows["n_children"][0].as_py()
        centroids = k_means(to_matrix(rows.sort_by("draw")["inputs"]), n_centroids)
        child_ids = (cell << _CHILD_BITS) + np.arange(len(centroids))
        return pa.table(
            {
                "cell": pa.repeat(cell, len(centroids)),
                "child": child_ids,
                "inputs": to_vectors(centroids),
            }
        )

    return sample.groupBy("cell").applyInArrow(fit_centroids, _CENTROIDS_SCHEMA)


def _salt_and_replicate(
    rows: DataFrame, salt_counts: DataFrame | None, salt_col: str, replica_col: str
) -> DataFrame:
    """Hash each row into one `salt_col` bucket and replicate it to every `replica_col` bucket of the other side."""
    if salt_counts is None:
        return rows.withColumns({salt_col: lit(0), replica_col: lit(0)})
    return rows.join(salt_counts, "cell", "left").selectExpr(
        *rows.columns,
        f"pmod(hash({', '.join(rows.columns)}), coalesce(n_{salt_col}s, 1)) AS {salt_col}",
        f"explode(sequence(0, coalesce(n_{replica_col}s, 1) - 1)) AS {replica_col}",
    )
