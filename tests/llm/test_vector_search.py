import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import documents
from tests.support import SMALL, read_exported_rows, collect_sorted_tuples
from wardloom.llm import queries
from wardloom.llm.binary_codes import MultiIndex, Shard, fit_hasher
from wardloom.llm.vector_search import SearchSettings, nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(matches, vectors, query_ids):
    pairs = {(query, neighbour) for query, _, neighbour, _ in matches}
    return np.mean(
        [
            (query, neighbour) in pairs
            for query in query_ids
            for neighbour in brute_force.nearest_ids(vectors, query)
        ]
    )


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 64), st.sampled_from([0, 3, 16]), st.integers(0, 1000))
def test_probing_finds_each_code_within_hamming_radius_once(radius, prefix_bits, seed):
    rng = np.random.default_rng(seed)
    index = MultiIndex(radius, prefix_bits)
    query = rng.integers(2**64, size=1, dtype=np.uint64)
    codes = (
        np.packbits(rng.random((100, 64)) < np.linspace(0, 1, 100)[:, None]).view(
            np.uint64
        )
        ^ query
    )
    assigned_shards = index.home_shards(codes)
    matches = []
    for shard in np.intersect1d(assigned_shards, index.probed_shards(query)):
        members = np.flatnonzero((assigned_shards == shard).any(axis=1))
        matches += members[
            Shard(index, int(shard), codes[members]).within_radius(query[0])
        ].tolist()
    assert (
        sorted(matches)
        == np.flatnonzero(np.bitwise_count(codes ^ query) <= radius).tolist()
    )


def test_small_radius_prunes_most_shards():
    assert MultiIndex(radius=11, prefix_bits=16).probed_shards(
        np.zeros(1, np.uint64)
    ).size == 4 * (1 + 16 + 120)


def test_fitted_rotation_reduces_intra_cluster_hamming_distance():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(50, 64)), 20, axis=0) + rng.normal(
        0, 0.2, (1000, 64)
    )
    fitted = fit_hasher(points, seed=0)
    unrotated = fitted._replace(projection=np.eye(64))
    mean_distances = [
        np.bitwise_count(codes[::2] ^ codes[1::2]).mean()
        for codes in (fitted.codes(points), unrotated.codes(points))
    ]
    assert mean_distances[0] < mean_distances[1] / 2


def test_recall_with_skewed_vectors_and_many_small_shards(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 24))
    vectors = (centroids[np.arange(1500) % 30] + rng.normal(0, 0.4, (1500, 24))).astype(
        "f4"
    )
    vectors[1000:] = vectors[0]
    vectors_df = documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    small_task_settings = SearchSettings(values_per_task=1200)
    matches = collect_sorted_tuples(
        nearest_neighbours(
            vectors_df.where("vec_id % 20 = 0"),
            vectors_df,
            settings=small_task_settings,
        )
    )
    assert [row[:2] for row in matches] == [
        (query, rank) for query in range(0, 1500, 20) for rank in range(1, 11)
    ]
    assert recall(matches, vectors, range(20, 1000, 20)) >= 0.93
    assert [row[2:] for row in matches if row[0] == 1000] == [
        (duplicate_id, 0) for duplicate_id in (0, *range(1001, 1010))
    ]


def test_embedding_neighbours_meets_recall_target_with_exact_distances(spark):
    rows = sorted(
        read_exported_rows(SMALL, "embeddings"), key=lambda row: row["vec_id"]
    )
    index_by_id = {row["vec_id"]: i for i, row in enumerate(rows)}
    vectors = np.array([row["embedding"] for row in rows])
    result = collect_sorted_tuples(queries.embedding_neighbours(spark, SMALL))
    matches = [
        (index_by_id[query_id], rank, index_by_id[vec_id], distance)
        for query_id, rank, vec_id, distance in result
    ]
    assert (
        recall(
            matches,
            vectors,
            [i for vec_id, i in index_by_id.items() if vec_id % 100 == 0],
        )
        >= 0.9
    )
    for query, _, neighbour, distance in matches:
        assert distance == pytest.approx(
            math.dist(vectors[query], vectors[neighbour]), rel=1e-12
        )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, [1.0, 1.0]),
        (3, [4.0, 5.0]),
        (3, [4.0, 5.0]),
        (2, [5.0, 4.0]),
        (2, [50.0, 4.0]),
        (None, [1.0, 1.0]),
    ]
    rows += enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf], [1.0]],
        start=10,
    )
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    assert collect_sorted_tuples(
        nearest_neighbours(vectors_df.where("vec_id NOT IN (2, 3)"), vectors_df)
    ) == [(1, 1, 2, 5), (1, 2, 3, 5)]


def test_empty_or_single_vector_input_returns_no_rows(spark):
    single_df = documents(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    assert [
        collect_sorted_tuples(nearest_neighbours(*inputs))
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [[]] * 3
