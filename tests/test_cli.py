"""End-to-end test of the model lifecycle, run through the CLI as an operator would."""

from dataclasses import replace
from datetime import datetime

import pandas as pd
import pytest

from tests.support import SMALL, TINY, make_df, collect_sorted_tuples
from wardloom import schemas
from wardloom.cli import main


@pytest.fixture
def run(workspace, capsys):
    def run_command(*args):
        main(["--workspace", workspace.root, *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_load_train_serve_review_and_retrain(spark, workspace, tmp_path, run):
    def get_active_versions():
        return collect_sorted_tuples(
            workspace.registry.read().where("in_use"), "data_version"
        )

    scans = pd.read_parquet(f"{SMALL}/url_scans.parquet", dtype_backend="pyarrow")
    scans.drop(columns="line_id").to_csv(tmp_path / "a.csv", index=False)
    run("load", "phishing", tmp_path / "a.csv")
    assert "lrc" in run("retrain", "phishing", "--candidates", "lrc")
    assert "lrc" not in run("retrain", "phishing", "--candidates", "lrc")
    assert get_active_versions() == [(1,)]

    spark.read.parquet(f"{TINY}/url_scans.parquet").write.parquet(str(tmp_path / "new"))
    run("publish", "phishing", tmp_path / "new")
    run("serve")
    assert "phishing" in run("queue")
    uids = [
        uid for (uid,) in collect_sorted_tuples(workspace.predictions.read(), "uid")
    ]
    verdicts = [
        (verdict_id, uid, "phishing", "correct", None, datetime(2025, 3, 1))
        for verdict_id, uid in enumerate(uids[:10])
    ]
    make_df(spark, schemas.VERDICTS, verdicts).write.parquet(str(tmp_path / "verdicts"))
    run("merge-verdicts", tmp_path / "verdicts")

    run("retrain", "phishing", "--candidates", "lrc")
    assert get_active_versions() == [(2,)]
    assert collect_sorted_tuples(workspace.predictions.read(), "uid") == [
        (uid,) for uid in uids[10:]
    ]
    run("activate", "phishing", "lrc", 1)
    assert get_active_versions() == [(1,)]
    assert "scored" in run("score", "phishing", tmp_path / "new")
