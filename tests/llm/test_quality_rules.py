import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import (
    SMALL,
    collect_dicts,
    read_exported_rows,
    collect_sorted_tuples,
)
from wardloom.llm import queries
from wardloom.llm.quality_rules import POOR, fit_label_model, apply_quality_rules

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def article(seed):
    return "\n".join(
        f"The {prose(n, 9)} of the {prose(n + 4, 9)} and is in."
        for n in range(8 * seed, 8 * seed + 4)
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "#",
        "<&",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u2028",
        "\x1c",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(80)))) for n in range(600)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (700, "a a a a"),
        (701, f"{prose(1, 40_000)}\n" * 2),
        (702, "again\n" * 50_000),
    ]
    result, _ = apply_quality_rules(documents(spark, rows))
    expected = [(row[0], *brute_force.base_counts(row[1])) for row in rows]
    assert Counter(collect_sorted_tuples(result, "doc_id", *COUNT_COLUMNS)) == Counter(
        expected
    )
    assert set(collect_sorted_tuples(result, "base_failed", "kept")) == {(True, False)}


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.8)
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_poor] == pytest.approx(
        [*accuracies] * 2, abs=0.02
    )


def test_keeps_documents_with_one_negative_vote_but_not_several(spark):
    # The last twenty texts are deliberately corrupted for the test.
    texts = [article(n) for n in range(60)] + [
        article(n).replace(".", "") for n in range(60, 80)
    ]
    texts += [prose(n, 80).upper().replace(" ", "$$$!!! ") for n in range(10)]
    texts += [prose(n, 80).replace(" ", " | ") for n in range(10)]
    rows = collect_dicts(
        apply_quality_rules(documents(spark, enumerate(texts)))[0].orderBy("doc_id")
    )
    assert [row["kept"] for row in rows] == [True] * 80 + [False] * 20
    assert all(POOR in row["votes"] and not row["base_failed"] for row in rows[60:])


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(apply_quality_rules(documents(spark, []))[0]) == []


def test_query_is_accurate_on_unseen_labels(spark):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_exported_rows(SMALL, "labels")
    }
    rows = collect_dicts(queries.quality_rule_results(spark, SMALL))
    for row in rows:
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
    eval_rows = [
        row for row in rows if not row["base_failed"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean([row["kept"] == true_labels[row["doc_id"]] for row in eval_rows])
        >= 0.93
    )
