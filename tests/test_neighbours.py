from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import PandasCogroupedOps

from tests.support import SMALL, collect_dicts, make_df, run_sql
from wardloom.operators import neighbours
from wardloom.operators.neighbours import CELL_ROWS, NeighbourIndex, majority_label
from wardloom.queries import duckdb_sql, scoring


def make_points_df(spark, matrix):
    rows = (
        (f"{index:04d}", index % 3, list(row))
        for index, row in enumerate(np.asarray(matrix, float))
    )
    return make_df(spark, "uid string, label int, inputs array<double>", rows)


def search(spark, queries, examples, k, exact=True, cell_rows=CELL_ROWS, **tile_sizes):
    index = replace(
        NeighbourIndex.build(
            make_points_df(spark, examples), k, cell_rows, branches=10
        ),
        **tile_sizes,
    )
    neighbours_df = (index if exact else index.calibrated()).search(
        make_points_df(spark, queries), exact
    )
    return [
        [(neighbour.distance, int(neighbour.uid)) for neighbour in row.neighbours]
        for row in neighbours_df.orderBy("uid").collect()
    ]


def brute_force_knn(queries, examples, k):
    distances = np.sqrt(((queries[:, None] - examples) ** 2).sum(axis=2))
    return [sorted(zip(row, range(len(row)), strict=True))[:k] for row in distances]


def test_exact_search_handles_ties_duplicates_outliers_and_split_cells(spark):
    rng = np.random.default_rng(0)
    examples, queries = (rng.integers(0, 9, (n, 3)).astype(float) for n in (600, 150))
    examples[::3] = queries[::3] = (4, 4, 4)
    examples[1], queries[1] = (1e9, 0, 0), (1e9 + 1, 0, 0)
    results = search(
        spark, queries, examples, 3, cell_rows=20, block_rows=12, lane_rows=40
    )
    assert results == brute_force_knn(queries, examples, 3)


def test_query_probing_all_cells_is_not_replicated_per_cell_in_python(
    spark, monkeypatch
):
    apply_in_arrow = PandasCogroupedOps.applyInArrow

    def apply_with_size_limit(cogrouped, pair_fn, schema):
        def pair_and_check_size(query_batch, example_batch):
            pairs = pair_fn(query_batch, example_batch)
            if pairs.nbytes > 3 * (query_batch.nbytes + example_batch.nbytes):
                raise MemoryError(
                    f"{pairs.nbytes} bytes of pairs from {query_batch.nbytes} bytes of queries"
                )
            return pairs

        return apply_in_arrow(cogrouped, pair_and_check_size, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_with_size_limit)
    rng = np.random.default_rng(2)
    examples, queries = (rng.integers(0, 9, (n, 30)).astype(float) for n in (100, 2500))
    assert search(spark, queries, examples, 2, cell_rows=12) == brute_force_knn(
        queries, examples, 2
    )


def test_approximate_search_is_within_tolerance_for_most_queries(spark):
    rng = np.random.default_rng(1)
    examples = rng.normal(size=(4000, 12))
    queries = rng.normal(size=(300, 12))
    results = search(spark, queries, examples, 2, exact=False, cell_rows=64)
    within_tolerance = [
        actual[1][0] <= 1.1 * expected[1][0]
        for actual, expected in zip(
            results, brute_force_knn(queries, examples, 2), strict=True
        )
    ]
    assert np.mean(within_tolerance) >= 0.95


def test_approximate_search_joins_once_on_probed_cells_only(spark, monkeypatch):
    apply_in_arrow = PandasCogroupedOps.applyInArrow
    n_tiles = spark.sparkContext.accumulator(0)

    def apply_with_counter(cogrouped, pair_fn, schema):
        def count_and_pair(query_batch, example_batch):
            n_tiles.add(1)
            return pair_fn(query_batch, example_batch)

        return apply_in_arrow(cogrouped, count_and_pair, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_with_counter)
    examples = np.random.default_rng(3).normal(size=(600, 3))
    index = NeighbourIndex.build(
        make_points_df(spark, examples), 2, cell_rows=10, branches=10
    )
    (result,) = index.search(make_points_df(spark, examples[:1]), exact=False).collect()
    assert result.neighbours[0].uid == "0000"
    assert (len(index.levels), n_tiles.value) == (2, index.n_probes)


def test_broadcast_and_joined_levels_return_same_neighbours(spark, monkeypatch):
    rng, results = np.random.default_rng(4), {}
    examples_df, queries_df = (
        make_points_df(spark, rng.integers(0, 4, (n, 8))) for n in (600, 200)
    )
    for max_broadcast_bytes in (0, 1000, 10**6):
        monkeypatch.setattr(neighbours, "_BROADCAST_CENTRE_BYTES", max_broadcast_bytes)
        index = replace(
            NeighbourIndex.build(examples_df, 2, cell_rows=10, branches=10), n_probes=2
        )
        results[len(index._top_levels)] = sorted(
            index.search(queries_df, exact=False).collect()
        )
    assert results[0] == results[1] == results[2]


def test_fewer_examples_than_neighbours(spark):
    assert search(spark, [[0, 0]], [[3, 4]], 2) == [[(5.0, 0)]]
    assert search(spark, [[0, 0]], [], 2) == []


def test_majority_vote_breaks_ties_by_smallest_label(spark):
    df = make_df(
        spark,
        "neighbours array<struct<label int>>",
        [([(7,), (2,)],), ([(7,), (2,), (7,)],)],
    )
    assert [row[0] for row in df.select(majority_label()).collect()] == [2, 7]


def test_approximate_flow_neighbours_match_exact_within_tolerance(spark):
    exact_distances = {
        row["uid"]: row["second_distance"]
        for row in run_sql(SMALL, duckdb_sql("knn_classify"))
    }
    results = collect_dicts(scoring.knn_classify_approx(spark, SMALL))
    assert {row["uid"] for row in results} == set(exact_distances)
    assert all(row["first_uid"] != row["second_uid"] for row in results)
    assert (
        np.mean(
            [
                row["second_distance"]
                == pytest.approx(exact_distances[row["uid"]], rel=0.1)
                for row in results
            ]
        )
        >= 0.9
    )
