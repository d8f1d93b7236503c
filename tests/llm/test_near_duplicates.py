import random

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import (
    DIRTY_DATA_DIR,
    assert_same_rows,
    make_df,
    run_sql,
    collect_sorted_tuples,
)
from wardloom.llm import queries
from wardloom.llm.components import connected_components
from wardloom.llm.joins import salted_join
from wardloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from wardloom.llm.shingles import TensoredBands


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_tensoring_derives_many_lsh_table_keys_from_few_minhashes(spark):
    bands = TensoredBands()
    signatures_df = documents(spark, [(1, prose(1, 50))]).withColumn(
        "signed", bands.signature(col("text"))
    )
    keys_row = signatures_df.select(bands.table_keys(col("signed.halves"))).first()
    assert len(set(keys_row[0])) == 276
    assert bands.n_halves * bands.rows_per_half == 72


@pytest.mark.usefixtures("many_partitions")
def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    words = prose(1, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 74]) for start in range(0, 300, 10)
    ]
    near_threshold = [
        apply_random_edits(prose(seed, 100), rng, n % 5)
        for seed in (2, 3)
        for n in range(1, 120)
        if n % 5
    ]
    shared_prefix = [f"{prose(4, 70)} {prose(100 + n, n)}" for n in range(1, 120)]
    boundary_cases = [
        " ".join(prose(seed, 104).split()[:n])
        for seed, n in ((5, 104), (5, 79), (6, 104), (6, 78))
    ]
    short_texts = [
        "One two",
        "one\tTWO\n",
        "two one",
        "É b",
        "é b",
        "a b c d e",
        "a b c d",
        "a a a a a",
        "a a a a a a a",
    ]
    long_texts = [
        prose(7, 60_000),
        apply_random_edits(prose(7, 60_000), rng, 900),
        f"{prose(7, 20_000)} {prose(8, 40_000)}",
    ]
    texts = (
        sliding_windows
        + near_threshold
        + shared_prefix
        + boundary_cases
        + short_texts
        + long_texts
        + [prose(9, 30)] * 300
    )
    texts_by_id = dict(
        zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts, strict=True)
    )
    assert collect_sorted_tuples(
        group_near_duplicates(documents(spark, texts_by_id.items()))
    ) == brute_force.near_duplicate_groups(texts_by_id)


def test_keeps_distinct_edge_case_rows_and_removes_duplicates(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (906, "A text without an id"),
        (907, "a row that comes TWICE"),
    ]
    deduplicated = collect_sorted_tuples(
        drop_near_duplicates(documents(spark, rows)), "doc_id", "text", "key"
    )
    assert sorted(deduplicated, key=repr) == sorted(
        {(*row[:2], "mine") for row in rows[:-1]}, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(group_near_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark):
    assert_same_rows(
        queries.near_duplicate_groups(spark, DIRTY_DATA_DIR),
        run_sql(DIRTY_DATA_DIR, queries.NEAR_DUPLICATE_GROUPS_SQL),
    )


@pytest.mark.parametrize("edges_per_task", [1, 1000])
def test_connected_components_of_paths_stars_and_cycles(spark, edges_per_task):
    nodes = random.Random(1).sample(range(100), 60)
    edges = [
        *zip(nodes[:15], nodes[1:16], strict=True),
        *((nodes[20], node) for node in nodes[20:50]),
    ]
    edges += [(nodes[50 + n], nodes[50 + (n + 1) % 10]) for n in range(10)] * 2
    expected = [
        pair
        for pair in brute_force.connected_component_roots(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert collect_sorted_tuples(
        connected_components(make_df(spark, "a long, b long", edges), edges_per_task)
    ) == sorted(expected)


@pytest.mark.parametrize("edges_per_task", [1, 1000])
def test_duplicate_edges_in_star_forest_do_not_duplicate_nodes(spark, edges_per_task):
    edges_df = make_df(
        spark, "a long, b long", [(1, 2), (2, 1), (1, 3), (7, 8), (7, 8), (9, 7)]
    )
    assert collect_sorted_tuples(connected_components(edges_df, edges_per_task)) == [
        (2, 1),
        (3, 1),
        (8, 7),
        (9, 7),
    ]


def test_salted_join_matches_regular_join_on_skewed_key(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS fact")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], spread_by="id", how="left")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left")
    )
