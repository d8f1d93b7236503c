import random
from datetime import datetime

import pytest

from tests.support import collect_dicts, make_df, collect_sorted_tuples
from wardloom.operators import metrics
from wardloom.operators.signals import FeedbackCounters, compute_feedback_signals

VERSIONS_SCHEMA = "use_case string, data_version bigint"


def day(day_of_month):
    return datetime(2025, 3, day_of_month)


@pytest.mark.usefixtures("many_partitions")
def test_parallel_feedback_signals_match_sequential_reference(spark):
    rng = random.Random(3)
    use_cases = ["malware"] * 7 + ["detection"] * 2 + ["other"]
    reviews = [
        (rng.choice(use_cases), 2**60 + i, rng.random() < 0.25) for i in range(900)
    ]
    initial_counters = {
        "malware": FeedbackCounters(8, 2, 40),
        "idle": FeedbackCounters(1, 0, 0),
    }
    counters, expected = dict(initial_counters), []
    for use_case, verdict_id, is_wrong in reviews:
        n_reviewed, n_wrong, n_signals = counters.get(use_case, FeedbackCounters())
        counters[use_case] = FeedbackCounters(
            n_reviewed + 1, n_wrong + is_wrong, n_signals
        )
        if (
            n_reviewed + 1 == (4 if use_case == "detection" else 10)
            or n_wrong + is_wrong == 3
        ):
            expected.append(
                (
                    use_case,
                    n_signals + 1,
                    verdict_id,
                    n_reviewed + 1,
                    n_wrong + is_wrong,
                )
            )
            counters[use_case] = FeedbackCounters(0, 0, n_signals + 1)
    shuffled_df = make_df(
        spark,
        "use_case string, verdict_id bigint, is_wrong boolean",
        rng.sample(reviews, 900),
    )
    signals_df, final_counters = compute_feedback_signals(shuffled_df, initial_counters)
    assert (collect_sorted_tuples(signals_df), final_counters) == (
        sorted(expected),
        counters,
    )


def scored(spark, labels, predictions):
    return make_df(
        spark, "label int, prediction int", zip(labels, predictions, strict=True)
    )


def test_binary_classification_metrics(spark):
    (row,) = collect_dicts(
        metrics.compute_classification_summary(
            scored(spark, [1, 1, 1, 1, 0, 0, 1], [1, 1, 0, 0, 1, 0, None])
        )
    )
    metric_names = (
        "tp",
        "fp",
        "fn",
        "tn",
        "accuracy",
        "precision_score",
        "recall_score",
        "f1",
    )
    assert [row[name] for name in metric_names] == pytest.approx(
        [2, 1, 2, 1, 1 / 2, 2 / 3, 1 / 2, 4 / 7]
    )


def test_macro_averages_include_classes_seen_only_in_predictions(spark):
    predictions_df = scored(spark, [0, 0, 1, 2], [0, 1, 1, 3])
    (row,) = collect_dicts(metrics.compute_classification_summary(predictions_df))
    metric_names = ("macro_precision", "macro_recall", "macro_f1", "weighted_f1")
    assert [row[name] for name in metric_names] == pytest.approx(
        [3 / 8, 3 / 8, 1 / 3, 1 / 2]
    )
    assert [
        n
        for *_, n in collect_sorted_tuples(
            metrics.compute_confusion_matrix(predictions_df)
        )
    ] == [1, 1, 0, 0, 0, 1, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0]


def test_metrics_are_zero_for_empty_input(spark):
    assert set(
        metrics.compute_classification_summary(scored(spark, [], [])).first()
    ) == {0}
