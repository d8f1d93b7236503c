from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import (
    DIRTY_DATA_DIR,
    assert_same_rows,
    run_sql,
    collect_sorted_tuples,
)
from wardloom.llm import queries
from wardloom.llm.boilerplate import remove_boilerplate


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "Sign up\n\nfirst\nours\n  Sign up\r", "a"),
        (2, "Sign up\n\nours\nsign up", "b"),
    ]
    rows += [(3, "\nSign up", "c")]
    rows += [
        (4, "ours\nSign up", None),
        (4, "ours\nSign up", None),
        (None, "Sign up", "a"),
        (1, "x\nSign up", "a"),
    ]
    cleaned = [
        ("\nfirst\nours", 2),
        ("\nours\nsign up", 1),
        ("", 1),
        ("ours", 1),
        ("ours", 1),
        ("", 1),
        ("x", 1),
    ]
    unchanged = [*EDGE_CASE_ROWS, *((n, "ours", "a") for n in range(100, 400))]
    long_doc_lines = [f"line {n}" for n in range(40_000)]
    rows.append((5, "\nSign up\n".join(long_doc_lines), "a"))
    cleaned.append(("\n".join(long_doc_lines), 39_999))

    result = remove_boilerplate(documents(spark, rows + unchanged), min_sites=3)
    expected = [
        (row[0], *output, "mine") for row, output in zip(rows, cleaned, strict=True)
    ]
    expected += [(doc_id, text or "", 0, "mine") for doc_id, text, _ in unchanged]
    assert Counter(
        collect_sorted_tuples(result, "doc_id", "text", "n_removed_lines", "line")
    ) == Counter(expected)


def test_default_threshold_is_four_sites(spark):
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in (3, 4, 9) if site < n),
            f"site {site}",
        )
        for site in range(9)
    ]
    result = remove_boilerplate(documents(spark, rows))
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        (site, "on 3 sites" if site < 3 else "") for site in range(9)
    ]


def test_keep_first_preserves_first_occurrence(spark):
    rows = [
        (3, "news\nSign up", "a"),
        (2, "news\nSign up", "b"),
        (1, "other\nSign up", "b"),
    ]
    result = remove_boilerplate(documents(spark, rows), min_sites=2, keep_first=True)
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        (1, "other\nSign up"),
        (2, "news"),
        (3, ""),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_counts_near_threshold_are_exact_with_low_precision_sketch(spark):
    site_counts = [5, 100, *range(480, 520), 1500]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site {site}",
        )
        for site in range(1500)
    ]
    result = remove_boilerplate(documents(spark, rows), min_sites=500, sketch_bits=8)
    assert result.where("doc_id = 0").first().text.split("\n") == [
        f"on {n} sites" for n in site_counts if n < 500
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(remove_boilerplate(documents(spark, []))) == []


def test_query_matches_reference_sql(spark):
    expected = run_sql(DIRTY_DATA_DIR, queries.TEXTS_WITHOUT_BOILERPLATE_SQL)
    assert any(row["n_removed_lines"] for row in expected)
    assert_same_rows(queries.texts_without_boilerplate(spark, DIRTY_DATA_DIR), expected)
