"""Tests for the model lifecycle with schema discovery of undeclared keys and columns."""

import math
from dataclasses import replace

import pytest

from tests.support import (
    DIRTY_DATA_DIR,
    TINY,
    assert_same_rows,
    collect_dicts,
    make_exports_with_overrides,
    make_df,
    run_sql,
    collect_sorted_tuples,
)
from wardloom.plans import datasets
from wardloom.queries import duckdb_sql, lifecycle
from wardloom.use_cases import INTRUSION, MALWARE

CUSTOM_STORE_SCHEMA = "uid string, features string, outcome int"
ANIMALS = ["ant", "bee", "cat"]


def test_discovered_feature_statistics_match_declared_features(spark):
    rows = collect_dicts(lifecycle.publish_discovered_dataset(spark, DIRTY_DATA_DIR))
    assert not {row["feature"] for row in rows} & set(datasets.NON_FEATURE_COLUMNS)
    assert {row["label_r"] for row in rows if row["use_case"] == "malware"} == {None}
    for use_case in ("intrusion", "phishing", "multiclass"):
        declared = run_sql(
            DIRTY_DATA_DIR,
            f"SELECT * EXCLUDE (input_position) FROM ({duckdb_sql(f'publish_{use_case}_dataset')})",
        )
        discovered = {
            row["feature"]: row for row in rows if row["use_case"] == use_case
        }
        assert_same_rows(
            [{key: discovered[row["feature"]][key] for key in row} for row in declared],
            declared,
        )
        selected_features = sorted(
            (len(key), key)
            for key, row in discovered.items()
            if row["drop_reason"] is None
        )
        assert [
            discovered[key]["input_position"] for _, key in selected_features
        ] == list(range(1, len(selected_features) + 1))


def test_keys_are_case_sensitive_and_allow_arbitrary_names(spark, workspace):
    payloads = [
        '{"X": 1, "x": "a", "split": 0, "": 1, "a.b `c`": 4, "é": [], "url": "u", "n": 9, "n": "n/a"}',
        '{"X": 3, "x": 7, "split": 2, "": "n/a", "a.b `c`": 6, "n": 5}',
    ]
    rows = [
        ("1", payloads[0], 0),
        ("2", payloads[1], 1),
        ("3", '{"late": 1}', 2),
        ("4", "", 1),
    ]
    dataset, fit = datasets.publish_discovered(
        workspace, INTRUSION, make_df(spark, CUSTOM_STORE_SCHEMA, rows)
    )
    assert [
        (stats["feature"], stats["kind"], stats.get("mean"), stats["drop_reason"])
        for stats in fit.findings
    ] == [
        ("", "numeric", 1, "constant"),
        ("X", "numeric", 2, None),
        ("n", "numeric", 5, "constant"),
        ("x", "categorical", None, None),
        ("é", "categorical", None, "constant"),
        ("split", "numeric", 1, None),
        ("a.b `c`", "numeric", 5, None),
    ]
    z_score = pytest.approx(math.sqrt(0.5))
    assert collect_sorted_tuples(
        datasets.read_dataset(workspace, dataset.use_case).rows
    )[1][:6] == ("2", z_score, 1, z_score, z_score, 1)


def test_drops_text_per_rules_and_skips_publishing_without_feature_keys(
    spark, workspace
):
    assert (
        datasets.publish_discovered(
            workspace,
            MALWARE,
            make_df(spark, CUSTOM_STORE_SCHEMA, [("1", '{"md5": "a"}', 1)]),
        )
        is None
    )
    assert workspace.versions.read().isEmpty()
    dataset, fit = datasets.publish_discovered(
        workspace,
        MALWARE,
        make_df(spark, CUSTOM_STORE_SCHEMA, [("1", '{"note": "a"}', 1)]),
    )
    assert (dataset.n_rows, fit.dropped) == (1, {"note": "text"})


def test_onboarding_without_files_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            lifecycle.onboard_undeclared_files(
                spark, make_exports_with_overrides(tmp_path, TINY, flow_archives=[])
            )
        )
        == []
    )
