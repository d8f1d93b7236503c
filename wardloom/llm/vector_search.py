"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

The index is a set of shards, each a range of one substring's hash table. A query travels only to the
shards that its probes fall into. There it retrieves the codes within a Hamming radius and reranks them on
the original vectors, and only its best few leave the task. Crowded shards are cut into bounded tiles.

The radius follows from the data. The more clustered the vectors are, the smaller it is, and the fewer
shards a query visits.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    percentile,
    row_number,
    size,
    xxhash64,
)

from wardloom.functions.vectors import to_matrix, to_vectors
from wardloom.llm.binary_codes import (
    CODE_BITS,
    SUBSTRING_BITS,
    SUBSTRINGS,
    Hasher,
    MultiIndex,
    Shard,
    fit_hasher,
)
from wardloom.llm.joins import join_lookup_table
from wardloom.session import create_empty_df, materialize, union_all

_CANDIDATE_SCHEMA = (
    "query_id long, neighbour_id long, distance double, differing_bits long"
)
_RESULT_SCHEMA = "query_id long, rank int, neighbour_id long, distance double"
_RADIUS_STEP = 2 * SUBSTRINGS


@dataclass(frozen=True)
class SearchSettings:
    """How the index is fitted and laid out.

    The codes are learnt from at most `training_rows` vectors. For `calibration_rows` others, the true
    neighbours among all rows are found by brute force, and the radius is the smallest that holds the share
    `target_recall` of those. A task holds about `values_per_task` numbers of the shard, and as many of queries.
    """

    target_recall: float = 0.98
    training_rows: int = 4096
    calibration_rows: int = 128
    values_per_task: int = 2**20
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """`query_id`, `rank` from 1, `neighbour_id` and Euclidean `distance` of each query's `k` nearest rows found.

    A query never finds its own id, and ties go to the smaller id. A query with fewer than `k` rows in its
    radius is searched again with a wider one, so it gets `k` neighbours, or all there are.

    Ids are integers. A row takes no part if its id is null, or its vector is null, zero, has a null or
    non-finite component, or is not of the corpus's commonest length. Rows that repeat an id count as one,
    at their smallest distance. Other columns are ignored, and an empty table on either side gives no rows.
    """
    corpus, queries = (
        _filter_valid_vectors(table, id_column, vector_column)
        for table in (corpus, queries)
    )
    commonest = (
        corpus.groupBy(size("vector").alias("width"))
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    answers = [create_empty_df(corpus.sparkSession, _RESULT_SCHEMA)]
    if commonest is None:
        return answers[0]
    width, n_rows = commonest
    corpus, queries = (
        table.where(size("vector") == width) for table in (corpus, queries)
    )
    corpus, queries = _limit_duplicate_vectors(corpus, k), materialize(queries)

    drawn = corpus.orderBy(xxhash64("id", lit(settings.seed)), "id", "vector")
    sample = drawn.limit(settings.calibration_rows + settings.training_rows).toArrow()
    n_held_out = min(settings.calibration_rows, len(sample) // 2)
    hasher = fit_hasher(_to_numpy(sample.slice(n_held_out))[1], settings.seed)
    radius = _calibrate_radius(
        sample.slice(0, max(n_held_out, 1)), corpus, hasher, k, settings.target_recall
    )

    rows_per_task = max(1, settings.values_per_task // width)
    index = MultiIndex(
        radius, min(((n_rows - 1) // rows_per_task).bit_length(), SUBSTRING_BITS)
    )
    while not queries.isEmpty():
        found = materialize(
            _search(queries, corpus, hasher, index, k, rows_per_task).drop(
                "differing_bits"
            )
        )
        if index.radius == CODE_BITS:
            return union_all([*answers, found])
        served = found.where(col("rank") == k).select("query_id")
        answers.append(found.join(served, "query_id", "left_semi"))
        queries = materialize(queries.join(served.toDF("id"), "id", "left_anti"))
        wider = index.radius + _RADIUS_STEP
        index = index._replace(radius=wider if wider < CODE_BITS / 2 else CODE_BITS)
    return union_all(answers)


def _filter_valid_vectors(
    table: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = table.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    # NaN sorts above infinity, so it fails the test too.
    largest = greatest(array_max("vector"), -array_min("vector"))
    is_complete = size(array_compact("vector")) == size("vector")
    return rows.where(
        col("id").isNotNull() & is_complete & (largest > 0) & (largest < math.inf)
    )


def _limit_duplicate_vectors(corpus: DataFrame, k: int) -> DataFrame:
    """Ties go to the smaller id, so the first k + 1 ids of one vector answer every query as all of them would."""
    digested = corpus.withColumn("digest", xxhash64("vector"))
    place = row_number().over(Window.partitionBy("digest").orderBy("id"))
    ranked = digested.select("digest", "id").distinct().withColumn("place", place)
    last = materialize(
        ranked.where(col("place") == k + 1).select("digest", col("id").alias("last_id"))
    )
    return (
        join_lookup_table(digested, last, ["digest"], "id")
        .where("last_id IS NULL OR id <= last_id")
        .select("id", "vector")
    )


def _calibrate_radius(
    probes: pa.Table, corpus: DataFrame, hasher: Hasher, k: int, target_recall: float
) -> int:
    """The Hamming radius that holds enough of the true neighbours of `probes`, from one scan of the corpus."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _rerank(probes, pa.table(batch), hasher, None, k)

    neighbours = _keep_nearest(corpus.mapInArrow(scan, _CANDIDATE_SCHEMA), k)
    radius = neighbours.agg(ceil(percentile("differing_bits", target_recall))).first()[
        0
    ]
    return CODE_BITS if radius is None else radius


def _search(
    queries: DataFrame,
    corpus: DataFrame,
    hasher: Hasher,
    index: MultiIndex,
    k: int,
    rows_per_task: int,
) -> DataFrame:
    def sent_to(
        rows: DataFrame, shards_of: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = max(1, 2**20 // shards_of(np.zeros(1, np.uint64)).size)
            for part in (
                batch[start : start + step]
                for batch in batches
                for start in range(0, len(batch), step)
            ):
                yield part.append_column(
                    "shards", to_vectors(shards_of(hasher.codes(_to_numpy(part)[1])))
                )

        routed = rows.mapInArrow(
            route, f"id long, vector {dict(rows.dtypes)['vector']}, shards array<long>"
        )
        return routed.select("id", "vector", explode("shards").alias("shard"))

    def search_tile(visitors: pa.Table, members: pa.Table) -> pa.Table:
        return pa.table(_rerank(visitors, members, hasher, index, k))

    sides = _partition_into_tiles(
        sent_to(queries, index.probed_shards),
        sent_to(corpus, index.home_shards),
        rows_per_task,
    )
    visitors, members = (side.groupBy("shard", "lane", "block") for side in sides)
    return _keep_nearest(
        visitors.cogroup(members).applyInArrow(search_tile, _CANDIDATE_SCHEMA), k
    )


def _partition_into_tiles(
    visitors: DataFrame, members: DataFrame, rows_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Deal a crowded shard's visitors into lanes and its members into blocks. Every lane meets every block."""
    sides = visitors.select("shard", lit(True).alias("visits")).union(
        members.select("shard", lit(False))
    )
    n_lanes, n_blocks = (
        ceil(count_if(side) / rows_per_task) for side in (col("visits"), ~col("visits"))
    )
    sizes = sides.groupBy("shard").agg(
        n_lanes.alias("n_lanes"), n_blocks.alias("n_blocks")
    )
    used = materialize(sizes.where("n_lanes > 0 AND n_blocks > 0"))

    def deal(rows: DataFrame, own: str, other: str) -> DataFrame:
        # There are at most SUBSTRINGS * 2 ** SUBSTRING_BITS shards.
        return rows.join(broadcast(used), "shard").selectExpr(
            *rows.columns,
            f"pmod(xxhash64(id, vector), n_{own}s) AS {own}",
            f"explode(sequence(0, n_{other}s - 1)) AS {other}",
        )

    return deal(visitors, "lane", "block"), deal(members, "block", "lane")


def _rerank(
    queries: pa.Table,
    members: pa.Table,
    hasher: Hasher,
    index: MultiIndex | None,
    k: int,
) -> pa.RecordBatch:
    """Each query's `k` nearest ids among those that probing a shard of `index` finds; without one, among all."""
    found = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int64),
        )
    ]
    if len(queries) and len(members):
        (query_ids, query_vectors), (ids, vectors) = _to_numpy(queries), _to_numpy(
            members
        )
        codes = hasher.codes(vectors)
        shard = (
            None if index is None else Shard(index, members["shard"][0].as_py(), codes)
        )
        n_needed = k + len(ids) - len(np.unique(ids))
        for query_id, vector, code in zip(
            query_ids, query_vectors, hasher.codes(query_vectors), strict=True
        ):
            rows = np.arange(len(ids)) if shard is None else shard.within_radius(code)
            rows = rows[ids[rows] != query_id]
            differences = vectors[rows]
            differences -= vector
            distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
            best = _nearest_indices(distances, ids[rows], n_needed)
            best = best[np.sort(np.unique(ids[rows[best]], return_index=True)[1])[:k]]
            differing_bits = np.bitwise_count(codes[rows[best]] ^ code)
            found.append(
                (
                    np.full(len(best), query_id),
                    ids[rows[best]],
                    distances[best],
                    differing_bits,
                )
            )
    columns = [np.concatenate(parts) for parts in zip(*found, strict=True)]
    return pa.record_batch(
        columns, ["query_id", "neighbour_id", "distance", "differing_bits"]
    )


def _nearest_indices(distances: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    limit = np.partition(distances, n)[n] if len(distances) > n else math.inf
    close = np.flatnonzero(distances <= limit)
    return close[np.lexsort((ids[close], distances[close]))[:n]]


def _keep_nearest(found: DataFrame, k: int) -> DataFrame:
    once = found.groupBy("query_id", "neighbour_id").agg(
        F.min("distance").alias("distance"),
        F.min("differing_bits").alias("differing_bits"),
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    return once.withColumn("rank", rank).where(col("rank") <= k)


def _to_numpy(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), to_matrix(rows["vector"]).astype(np.float64)
