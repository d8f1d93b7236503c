import math
from timeit import repeat

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    DIRTY_DATA_DIR,
    collect_dicts,
    make_df,
    run_sql,
    collect_sorted_tuples,
)
from wardloom.operators import correlation, profiling
from wardloom.queries import duckdb_sql, exploration
from wardloom.use_cases import MALWARE


@pytest.mark.usefixtures("many_partitions")
def test_describe_handles_empty_single_value_and_constant_columns(spark):
    rows = [
        (1.0, None, 7.0, 0.1),
        (2.0, math.nan, None, 0.1),
        (4.0, math.inf, None, 0.1),
        (8.0, None, None, None),
    ]
    df = make_df(spark, "a double, b double, c double, d double", rows)
    assert collect_sorted_tuples(profiling.describe(df, df.columns)) == [
        ("a", 4, 3.75, pytest.approx(np.std([1, 2, 4, 8], ddof=1)), 1, 1.75, 3, 5, 8),
        ("b", 0, *[None] * 7),
        ("c", 1, 7, None, *[7] * 5),
        ("d", 3, 0.1, 0, *[0.1] * 5),
    ]


def test_profiling_handles_empty_table(spark):
    df = make_df(spark, "a double", [])
    assert collect_sorted_tuples(profiling.describe(df, ["a"])) == [
        ("a", 0, *[None] * 7)
    ]
    assert collect_sorted_tuples(profiling.describe_approx(df, ["a"])) == [
        ("a", 0, *[None] * 5)
    ]
    assert collect_sorted_tuples(profiling.profile_columns(df)) == [
        ("a", "numeric", 0, 0, False)
    ]
    assert collect_sorted_tuples(profiling.approx_distinct_counts(df)) == [("a", 0, 0)]
    assert collect_sorted_tuples(
        correlation.compute_pairwise_correlation(df, ["a"])
    ) == [("a", "a", 0, None)]
    assert (
        collect_sorted_tuples(correlation.compute_explained_variance(df, ["a"], 0.96))
        == []
    )


def test_distinct_values_are_compared_exactly(spark):
    rows = [
        (2**60, 0.0, "", None),
        (2**60 + 1, -0.0, " ", math.nan),
        (None, 0.0, "", math.inf),
    ]
    df = make_df(spark, "big bigint, zero double, text string, gone double", rows)
    expected = [("big", 1, 3), ("gone", 3, 1), ("text", 0, 2), ("zero", 0, 1)]
    assert (
        collect_sorted_tuples(
            profiling.profile_columns(df), "column_name", "n_missing", "n_distinct"
        )
        == expected
    )
    assert collect_sorted_tuples(profiling.approx_distinct_counts(df)) == expected


def test_approx_distinct_counts_are_within_five_percent(spark):
    exact_profiles = {
        (row["table_name"], row["column_name"]): row
        for row in run_sql(DIRTY_DATA_DIR, duckdb_sql("profile_columns"))
    }
    estimates = collect_dicts(exploration.approx_distinct_counts(spark, DIRTY_DATA_DIR))
    assert len(estimates) == len(exact_profiles)
    for row in estimates:
        expected = exact_profiles[row["table_name"], row["column_name"]]
        assert row["n_missing"] == expected["n_missing"]
        assert row["approx_distinct"] == pytest.approx(expected["n_distinct"], rel=0.05)


def test_approx_quartiles_of_connections_are_observed_values_within_rank_tolerance(
    spark,
):
    pdf = pd.read_parquet(f"{DIRTY_DATA_DIR}/connections.parquet")
    summary = collect_dicts(
        exploration.describe_connections_approx(spark, DIRTY_DATA_DIR)
    )
    assert len(summary) == 38
    for row in summary:
        values = pdf[row["feature"]][np.isfinite(pdf[row["feature"]])]
        assert (row["n"], row["min_value"], row["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in profiling.QUARTILES.items():
            assert (values == row[name]).any()
            assert (values < row[name]).mean() <= quantile + 0.001
            assert (values <= row[name]).mean() >= quantile - 0.001


def test_approx_quartiles_stay_accurate_after_sketch_compaction(spark):
    (row,) = collect_dicts(profiling.describe_approx(spark.range(2_000_000), ["id"]))
    assert [row[name] / 2_000_000 for name in profiling.QUARTILES] == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.001
    )


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_correlation_uses_pairwise_complete_rows_and_stays_accurate_with_outliers(
    spark, n_partitions
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(size=(300, 3)).cumsum(axis=1),
        columns=["outlier", "gappy", "shifted"],
    )
    pdf.loc[::5, "gappy"] = np.nan
    pdf.loc[0, "outlier"] = 1e15
    pdf["shifted"] += 1e7
    pdf["constant"] = 0.1
    pdf["constant_beside_gappy"] = np.where(pdf.gappy.isna(), 5.0, 0.3)
    df = spark.createDataFrame(pdf).coalesce(1).repartition(n_partitions)
    pairs = collect_dicts(correlation.compute_correlation_matrix(df, df.columns, 0.6))
    assert len(pairs) == 10
    for pair in pairs:
        complete_pdf = pdf[[pair["feature_a"], pair["feature_b"]]].dropna()
        expected = (
            np.corrcoef(complete_pdf.T)[0, 1]
            if (complete_pdf.nunique() > 1).all()
            else None
        )
        assert (pair["n"], pair["r"]) == (
            len(complete_pdf),
            pytest.approx(expected, abs=1e-8),
        )


def test_explained_variance_matches_svd(spark):
    raw = pd.read_parquet(f"{DIRTY_DATA_DIR}/executables.parquet")[
        list(MALWARE.features)
    ].to_numpy(float)
    values = 2 * (np.sqrt(raw[(np.isfinite(raw) & (raw >= 0)).all(axis=1)]) - 1)
    values = values[:, np.ptp(values, axis=0) > 0]
    variances = (
        np.linalg.svd(
            (values - values.mean(axis=0)) / values.std(axis=0), compute_uv=False
        )
        ** 2
    )
    expected_ratios = variances / variances.sum()
    _, actual_ratios, cumulative, is_needed = zip(
        *collect_sorted_tuples(exploration.explained_variance(spark, DIRTY_DATA_DIR)),
        strict=True,
    )
    assert actual_ratios == pytest.approx(expected_ratios, abs=1e-9)
    assert cumulative[-1] == 1
    assert list(is_needed) == list(expected_ratios.cumsum() - expected_ratios < 0.96)


def test_schema_discovery_distinguishes_json_types(spark):
    payloads = [
        '{"a": 1, "b": "1"}',
        '{"a": 1.5e300, "b": [1]}',
        '{"a": null, "b": true}',
        "{}",
        "[1]",
        None,
    ]
    df = make_df(
        spark, "g int, features string", ((1, payload) for payload in payloads)
    )
    assert collect_sorted_tuples(profiling.discover_schema(df, "features", by="g")) == [
        (1, "a", "numeric", 2, 0, 1, 0, 1),
        (1, "b", "categorical", 0, 1, 0, 2, 1),
    ]


def test_type_inference_speed_is_comparable_for_doubles_and_integers(spark):
    def time_inference(suffix, expected_type):
        df = spark.range(1_000_000, numPartitions=1).selectExpr(
            f"concat(id, '{suffix}') AS x"
        )
        assert profiling.infer_types(df, ["x"]) == {"x": expected_type}
        return min(repeat(lambda: profiling.infer_types(df, ["x"]), number=1, repeat=2))

    assert time_inference(".0", "double") < 4 * time_inference("", "bigint")
