import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tests.support import SMALL, read_exported_rows, make_df, collect_sorted_tuples
from wardloom.operators import keys, ordering, sampling
from wardloom.queries import exploration
from wardloom.session import cached

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return sorted rows and a DataFrame in which one hot key holds most rows and spans several partitions."""
    rows = [
        ("hot" if value % 10 else f"g{value % 3}", value)
        for value in random.Random(1).sample(range(9000), 600)
    ]
    return sorted(rows), make_df(spark, "g string, v int", rows)


@pytest.mark.parametrize("broadcast_bytes", [keys.BROADCAST_BYTES, 0])
def test_row_numbers_and_running_totals_match_sequential_reference(
    skewed, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(ordering, "RUN_BITS", 4)
    rows, df = skewed
    groups = [
        [value for group, value in rows if group == name] for name in sorted(dict(rows))
    ]
    ranks = collect_sorted_tuples(ordering.add_row_numbers(df, ["v"], "rank", by=["g"]))
    assert [rank for *_, rank in ranks] == [
        rank for values in groups for rank in range(1, len(values) + 1)
    ]
    totals = collect_sorted_tuples(
        ordering.add_running_totals(df, ["v"], {"total": col("v")}, by=["g"])
    )
    assert [total for *_, total in totals] == [
        total for values in groups for total in accumulate(values)
    ]


def test_row_numbers_are_stable_after_losing_shuffle_output_and_cached_blocks(
    spark, skewed
):
    with cached(skewed[1].repartition(5)) as df:
        ranked_df = sampling.train_test_split(
            ordering.add_row_numbers(df, ["v"], "rank"), "v"
        )
        expected = sorted(ranked_df.collect())
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd in spark._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        assert sorted(ranked_df.collect()) == expected


def test_hot_key_is_split_across_sorted_runs(skewed):
    run_sizes_df = (
        ordering.sort_into_runs(skewed[1], ["g", "v"])
        .groupBy(ordering.RUN_COLUMN)
        .count()
    )
    assert max(size for _, size in run_sizes_df.collect()) < 200


def test_salted_left_join_matches_every_row_of_hot_key(spark):
    rows = [
        (row_id, key)
        for row_id, key in enumerate(["hot"] * 50 + ["cold", "unknown", None])
    ]
    lookup_df = make_df(
        spark, "k string, fact int", [("hot", 1), ("cold", 2), ("unused", 3)]
    )
    joined_df = keys.salted_left_join(
        make_df(spark, "id int, k string", rows), lookup_df, ["k"], "id"
    )
    assert collect_sorted_tuples(joined_df, "id", "fact") == [
        (row_id, {"hot": 1, "cold": 2}.get(key)) for row_id, key in rows
    ]


def test_prefilter_broadcasts_keys_only_for_small_batches(spark, monkeypatch):
    def collect_prefiltered_keys():
        (filtered_df,) = keys.prefilter_by_batch_keys(
            spark.range(90, 110, 2), ["id"], spark.range(100)
        )
        return [key for (key,) in collect_sorted_tuples(filtered_df)]

    assert collect_prefiltered_keys() == [90, 92, 94, 96, 98]
    monkeypatch.setattr(keys, "_LISTED_KEYS", 9)
    assert collect_prefiltered_keys() == [90, 92, 94, 96, 98]
    monkeypatch.setattr(keys, "BROADCAST_ROWS", 9)
    assert collect_prefiltered_keys() == list(range(90, 100))


@pytest.mark.parametrize(
    ("n", "share"),
    [(0, "0.2"), (1, "0.2"), (11, "0.2"), (10, "0.3"), (100, "0.07"), (9, "1")],
)
def test_split_produces_exact_test_set_size(spark, n, share):
    split_df = sampling.train_test_split(spark.range(n), "id", float(share))
    assert sampling.filter_by_split(split_df, sampling.TEST).count() == math.ceil(
        Fraction(share) * n
    )


def test_split_selects_prefix_of_shuffled_order_with_either_strategy(
    spark, monkeypatch
):
    df = spark.range(20_000)
    expected = collect_sorted_tuples(
        sampling.shuffle_rows(df, "id", "position").where("position <= 4000"), "id"
    )
    assert (
        collect_sorted_tuples(
            sampling.train_test_split(df.repartition(3), "id").where("split = 'test'"),
            "id",
        )
        == expected
    )
    monkeypatch.setattr(sampling, "_SORTABLE_ROWS", 0)
    assert (
        collect_sorted_tuples(
            sampling.train_test_split(df, "id").where("split = 'test'"), "id"
        )
        == expected
    )


def test_stratified_folds_are_balanced_overall_and_per_label(spark):
    df = spark.range(103).withColumn("label", (col("id") < 31).cast("int"))
    assignments = collect_sorted_tuples(
        sampling.assign_stratified_folds(df, "id", "label", 5), "label", "fold"
    )
    for labels in ({0}, {1}, {0, 1}):
        fold_sizes = Counter(fold for label, fold in assignments if label in labels)
        assert sorted(fold_sizes) == [1, 2, 3, 4, 5]
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_connections_split_is_independent_of_position_and_label(spark):
    rows = collect_sorted_tuples(exploration.train_test_split(spark, SMALL))
    assert sum(split == "test" for *_, split in rows) == math.ceil(len(rows) / 5)
    decile_size = len(rows) // 10
    groups = [
        rows[start : start + decile_size] for start in range(0, len(rows), decile_size)
    ]
    for group in (*groups, [row for row in rows if row[1] == 0]):
        assert abs(
            sum(split == "test" for *_, split in group) - len(group) / 5
        ) <= 2 * math.sqrt(len(group))


def test_sample_is_uniform_and_smaller_sample_is_its_prefix(spark):
    source = {
        row["line_id"]: (row["service"], row["outcome"])
        for row in read_exported_rows(SMALL, "connections")
    }
    sample = collect_sorted_tuples(exploration.shuffle_sample(spark, SMALL))
    assert [row[0] for row in sample] == list(range(1, 1001))
    assert all(source[line_id] == tuple(values) for _, line_id, *values in sample)
    decile_by_id = {
        line_id: 10 * rank // len(source) for rank, line_id in enumerate(sorted(source))
    }
    assert all(
        55 <= size <= 145
        for size in Counter(decile_by_id[row[1]] for row in sample).values()
    )
    small_sample_df = sampling.random_sample(
        spark.read.parquet(f"{SMALL}/connections.parquet").repartition(5), "line_id", 10
    )
    assert collect_sorted_tuples(small_sample_df, "sample_position", "line_id") == [
        row[:2] for row in sample[:10]
    ]
