"""Small test cases with hand-computed expected results."""

import json
import math
from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import make_df, collect_sorted_tuples
from wardloom import schemas
from wardloom.operators.registry import get_first_results
from wardloom.plans.pictures import write_picture_queue
from wardloom.plans.triage import suggest_by_naive_bayes
from wardloom.use_cases import PHISHING


def test_naive_bayes_log_odds(spark, workspace):
    # Class 0 has mean 1 and variance 1, class 1 has mean 5 and variance 1, and class 0 is twice as common.
    records = [
        (0, 0),
        (2, 0),
        (0, 0),
        (2, 0),
        (4, 1),
        (6, 1),
        (3, None),
        (4, 2),
        (None, None),
    ]
    rows = [
        (str(uid), "phishing", json.dumps({"x": x}), label)
        for uid, (x, label) in enumerate(records)
    ]
    workspace.features.append(make_df(spark, schemas.FEATURE_STORE, rows))
    queue_df = suggest_by_naive_bayes(
        workspace, replace(PHISHING, features={"x": "double"})
    )
    assert collect_sorted_tuples(queue_df) == [
        ("6", pytest.approx(-math.log(2)), 0),
        ("7", pytest.approx(4 - math.log(2)), 1),
    ]


def test_get_first_results_picks_earliest_with_null_timestamps_last(spark):
    early = datetime(2025, 3, 1)
    late = datetime(2025, 3, 2)
    rows = [
        ("a", "lrc", 1, None),
        ("a", "lrc", 2, late),
        ("a", "lrc", 4, early),
        ("a", "lrc", 3, early),
    ]
    rows += [("b", "lrc", 7, None)]
    registry_df = make_df(
        spark,
        "use_case string, model_name string, data_version bigint, created_at timestamp_ntz",
        rows,
    )
    assert collect_sorted_tuples(
        get_first_results(registry_df), "use_case", "data_version", "n_results"
    ) == [("a", 3, 4), ("b", 7, 1)]


def test_picture_queue_lists_unreviewed_uploads_in_message_order(spark, workspace):
    predictions = [
        ("a", "detection", 1, 2),
        ("b", "detection", 0, None),
        ("c", "detection", 1, 1),
        ("d", "malware", 1),
    ]
    workspace.predictions.append(
        make_df(
            spark,
            schemas.PREDICTIONS,
            [*predictions, ("never sent", "detection", 1, 2)],
        )
    )
    uploads_df = make_df(
        spark,
        "uid string, message_id bigint",
        [("a", 9), ("b", 5), ("c", 1), ("d", 2), ("e", 3)],
    )
    queue_df = write_picture_queue(workspace, uploads_df)
    assert collect_sorted_tuples(queue_df, "queue_position", "uid", "prediction") == [
        (1, "b", 0),
        (2, "a", 1),
    ]
