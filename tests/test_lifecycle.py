import json
import math
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    SMALL,
    TINY,
    assert_same_rows,
    collect_dicts,
    read_exported_rows,
    make_exports_with_overrides,
    make_df,
    run_queries_concurrently,
    run_sql,
    collect_sorted_tuples,
)
from wardloom import schemas
from wardloom.models import candidates
from wardloom.plans import datasets, training
from wardloom.queries import duckdb_sql, lifecycle
from wardloom.sources import files
from wardloom.use_cases import INTRUSION, PHISHING

FEATURES = {"signal": "double", "flat": "double", "kind": "string"}
TOY_USE_CASE = replace(
    PHISHING,
    features=FEATURES,
    rules=replace(PHISHING.rules, drop_text=False),
    candidates=("gnb", "dtc"),
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def stop(*_):
    raise SimulatedJobFailure


@pytest.fixture
def toy(spark, workspace):
    """Return a workspace with 60 easily separable reviewed records and two that are unusable for training."""

    def make_payload(n):
        return json.dumps(
            {
                "signal": n % 2 * 10 + n / 60,
                "flat": 1 if n else None,
                "kind": "aab"[n % 2 + n % 5 // 3],
            }
        )

    rows = [(str(n), TOY_USE_CASE.name, make_payload(n), n % 2) for n in range(60)]
    rows += [
        ("open", TOY_USE_CASE.name, make_payload(1), 2),
        ("blank", TOY_USE_CASE.name, None, 1),
    ]
    workspace.features.append(make_df(spark, schemas.FEATURE_STORE, rows))
    workspace.predictions.append(
        make_df(
            spark,
            schemas.PREDICTIONS,
            [(uid, TOY_USE_CASE.name, 0) for uid, *_ in rows],
        )
    )
    return workspace


def test_publish_writes_complete_dataset_and_preserves_earlier_versions(spark, toy):
    dataset_v1, _ = datasets.publish_dataset(toy, TOY_USE_CASE)
    rows = collect_sorted_tuples(dataset_v1.rows)
    assert [split for *_, split in rows].count("test") == 12
    assert (
        datasets.publish_dataset(toy, TOY_USE_CASE)[0].version
        == datasets.read_dataset(toy, TOY_USE_CASE).version
        == 2
    )
    assert (
        collect_sorted_tuples(datasets.read_dataset(toy, TOY_USE_CASE, 1).rows) == rows
    )
    csv_df = spark.read.csv(
        toy.path("datasets", TOY_USE_CASE.name, "version1", "*", "csv"),
        dataset_v1.rows.schema,
        header=True,
    )
    assert collect_sorted_tuples(csv_df) == rows
    (metadata,) = collect_dicts(toy.versions.read().where("data_version = 1"))
    assert (metadata["n_features"], metadata["factors"]) == (
        3,
        dataset_v1.recipe.to_dicts(),
    )
    assert metadata["created_at"] and list(json.loads(metadata["column_types"])) == [
        *FEATURES,
        "label",
    ]


def test_failed_publish_does_not_register_version(toy, monkeypatch):
    monkeypatch.setattr(files, "write_json", stop)
    with pytest.raises(SimulatedJobFailure):
        datasets.publish_dataset(toy, TOY_USE_CASE)
    assert toy.versions.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        datasets.read_dataset(toy, TOY_USE_CASE)


def test_unknown_label_is_excluded_from_train_and_test_examples(spark, toy):
    toy.features.append(
        make_df(
            spark,
            schemas.FEATURE_STORE,
            [("stray", TOY_USE_CASE.name, '{"signal": 1, "kind": "a"}', 5)],
        )
    )
    dataset, _ = datasets.publish_dataset(toy, TOY_USE_CASE)
    assert dataset.n_rows == 61
    assert dataset.examples("train").count() + dataset.examples("test").count() == 60


def test_experiment_does_not_register_versions_or_models(toy):
    for _ in range(2):
        (result,) = collect_dicts(training.run_experiment(toy, TOY_USE_CASE, ["gnb"]))
    assert (
        result["data_version"] == 0
        and result["train_time"] > 0
        and result["test_time"] > 0
    )
    assert (
        datasets.read_dataset(
            toy, TOY_USE_CASE, datasets.EXPERIMENT_VERSION
        ).rows.count()
        == 60
    )
    assert toy.versions.read().isEmpty() and toy.registry.read().isEmpty()


@pytest.fixture(scope="module")
def results(spark):
    retrain_queries = [
        query for name, query in vars(lifecycle).items() if name.startswith("retrain_")
    ]
    other_queries = [
        lifecycle.train_and_register_candidates,
        lifecycle.run_experiment,
        lifecycle.relabel_retrain_rescore,
    ]
    return run_queries_concurrently(
        spark, SMALL, [*retrain_queries, lifecycle.bootstrap_use_case, *other_queries]
    )


@pytest.mark.parametrize(
    ("name", "n_candidates"),
    [("intrusion", 3), ("malware", 7), ("phishing", 7), ("multiclass", 4)],
)
def test_retraining_promotes_most_accurate_candidate(results, name, n_candidates):
    published = run_sql(SMALL, duckdb_sql(f"publish_{name}_dataset"))[0]
    rows = results[f"retrain_{name}"].result()
    assert len(rows) == n_candidates
    assert {(row["data_version"], row["n_rows"]) for row in rows} == {
        (published["data_version"], published["n_rows"])
    }
    best = min(rows, key=lambda row: (-row["accuracy"], row["model_name"]))
    assert [row for row in rows if row["promoted"]] == [best]
    assert best["accuracy"] >= 0.85
    assert (
        len(
            {
                row.get("n_test") or row["tp"] + row["fp"] + row["fn"] + row["tn"]
                for row in rows
            }
        )
        == 1
    )


def test_training_registers_three_inactive_models(results):
    rows = results["train_and_register_candidates"].result()
    new_rows = [row for row in rows if row["is_new"]]
    assert sorted(row["model_name"] for row in new_rows) == ["dtc", "lrc", "rfc"]
    assert all(row["accuracy"] >= 0.85 and not row["in_use"] for row in new_rows)
    assert len(rows) - 3 == len(
        run_sql(SMALL, "SELECT 1 FROM model_registry WHERE use_case = 'intrusion'")
    )


def test_experiment_metrics_match_confusion_matrix(results):
    for row in results["run_experiment"].result():
        tp, fp, fn, tn = (row[name] for name in ("tp", "fp", "fn", "tn"))
        assert row["accuracy"] == (tp + tn) / (tp + fp + fn + tn) >= 0.85
        assert row["f1"] == 2 * tp / (2 * tp + fp + fn)


def test_feedback_loop_trains_on_updated_labels(results):
    merged = [
        row
        for row in run_sql(SMALL, duckdb_sql("apply_verdicts"))
        if row["use_case"] == "phishing"
    ]
    rows = results["relabel_retrain_rescore"].result()
    assert sorted(
        (row["uid"], row["outcome"], row["label_source"] == "verdict") for row in rows
    ) == sorted(
        (row["uid"], row["outcome"], row["verdict_id"] is not None) for row in merged
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    assert len(test_rows) == math.ceil(
        sum(row["split"] is not None for row in rows) / 5
    )
    assert sum(row["prediction"] == row["outcome"] for row in test_rows) >= 0.85 * len(
        test_rows
    )


def test_bootstrapped_use_case_scores_streamed_messages(results):
    rows = results["bootstrap_use_case"].result()
    assert len({(row["data_version"], row["model_name"]) for row in rows}) == 1
    payloads = {
        message["message_id"]: message["payload"]
        for message in read_exported_rows(SMALL, "messages")
    }
    numeric_features = [
        name
        for name, sql_type in schemas.CONNECTION_FEATURES.items()
        if sql_type != "string"
    ]
    for record in (
        json.loads(payloads[row["message_id"]])
        for row in rows
        if row["prediction"] is None
    ):
        assert not all(
            isinstance(record.get(name), int | float) for name in numeric_features
        )
    labelled_predictions = [
        row for row in rows if None not in (row["prediction"], row["sent_label"])
    ]
    assert (
        sum(row["prediction"] == row["sent_label"] for row in labelled_predictions)
        >= 0.85 * len(labelled_predictions)
        > 0
    )
    first_message_sql = f"""WITH {duckdb_sql("parts/opened_messages")} raw AS (FROM readable WHERE topic = 'raw')
        SELECT uid, min(message_id) AS message_id FROM raw WHERE use_case = 'intrusion' GROUP BY uid"""
    assert_same_rows(
        [{key: row[key] for key in ("uid", "message_id")} for row in rows],
        run_sql(SMALL, first_message_sql),
    )


def test_streamed_record_is_scored_when_uid_collides_with_bulk_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lifecycle, "INTRUSION", replace(INTRUSION, candidates=("gnb",)))
    record = next(
        row
        for row in read_exported_rows(TINY, "connections")
        if None not in row.values()
    )
    message = {
        "use_case": "intrusion",
        "topic": "raw",
        "payload": json.dumps(record | {"uid": "17", "outcome": 1}),
    }
    data_dir = make_exports_with_overrides(
        tmp_path,
        TINY,
        messages=[message | {"message_id": message_id} for message_id in (8, 5)],
    )
    (row,) = collect_dicts(lifecycle.bootstrap_use_case(spark, data_dir))
    assert (row["uid"], row["message_id"], row["sent_label"]) == ("17", 5, 1)
    assert row["prediction"] in (0, 1)
