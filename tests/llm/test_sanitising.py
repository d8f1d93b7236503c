"""Tests for PII detection and redaction. All addresses, numbers and names here are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import (
    DIRTY_DATA_DIR,
    collect_dicts,
    read_exported_rows,
    collect_sorted_tuples,
)
from wardloom.llm import queries
from wardloom.llm.personal_data import find_pii_spans
from wardloom.llm.sanitising import DisclosurePolicy, sanitise

FRAGMENTS = [*"a@.- +()1😀\n_", "b.c", "25", "256", "007", "1.2.3", "4111 1111"]
CARD = "4111 1111 1111 1111"


@pytest.fixture(scope="module")
def sanitised(spark):
    """Sanitise a corpus in which one email address always co-occurs with two rare names and a common word."""
    mention = "Zyxwick Marlow wrote from zm@mail.test"
    rows = [
        (n, f"{prose(n, 5)} {mention} {prose(n + 500, 40)} zyxwick.")
        for n in range(1, 5)
    ]
    rows += [(n, f"{prose(n, 8)} wrote of the market") for n in range(10, 200)]
    rows += [(5, "Zyxwick, far from any address"), (6, "Quorble is at once@mail.test")]
    rows += [
        (7, f"😀 +1 (555) 010-9999, 10.0.0.1, {CARD}, +1.2.3.4.5678@mail.test"),
        (7, "Quux: rows@mail.test"),
    ] * 3
    rows += [(8, " ".join(f"{prose(n, 30)} u{n}@mail.test" for n in range(3000)))]
    return collect_dicts(sanitise(documents(spark, rows + EDGE_CASE_ROWS)))


def get_sanitised_texts(rows, doc_id):
    return [row["sanitised"] for row in rows if row["doc_id"] == doc_id]


def test_pii_spans_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*FRAGMENTS, CARD], k=rng.randrange(30)))
        for _ in range(3000)
    ]
    texts += [
        "a@b.c@d.e+f@g.h",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0000000000001.1.1.1",
        f"{CARD} 1234",
        "+12345678-",
    ]
    actual = (
        documents(spark, enumerate(texts)).select(find_pii_spans(col("text"))).collect()
    )
    assert [[span[:3] for span in row[0]] for row in actual] == list(
        map(brute_force.personal_spans, texts)
    )


def test_long_repetitive_input_avoids_catastrophic_backtracking_and_overflow(spark):
    texts = [
        f"@ {fragment * 200_000} a@b.c" for fragment in ("a", "1", "1 ", "+1", "a.")
    ]
    actual = (
        documents(spark, enumerate(texts))
        .select(find_pii_spans(col("text"))["value"])
        .collect()
    )
    assert [row[0] for row in actual] == [["a@b.c"]] * 5


def test_quasi_identifiers_are_generalised_if_sufficient_and_otherwise_removed(
    sanitised,
):
    redacted_mention = "[REMOVED] mar* wrote [REMOVED] [EMAIL]"
    assert get_sanitised_texts(sanitised, 1) == [
        f"{prose(1, 5)} {redacted_mention} {prose(501, 40)} [REMOVED]."
    ]


def test_preserves_terms_without_entity_or_sufficient_evidence(sanitised):
    assert get_sanitised_texts(sanitised, 6) == ["Quorble is at [EMAIL]"]
    rows_without_pii = [
        row for row in sanitised if row["doc_id"] not in (1, 2, 3, 4, 6, 7, 8)
    ]
    assert len(rows_without_pii) == 191 + len(EDGE_CASE_ROWS)
    assert all(
        (row["sanitised"], row["spans"], row["key"]) == (row["text"] or "", [], "mine")
        for row in rows_without_pii
    )


def test_redacts_overlapping_spans_once_and_duplicate_rows_identically(sanitised):
    assert (
        sorted(get_sanitised_texts(sanitised, 7))
        == ["Quux: [EMAIL]"] * 3 + ["😀 [PHONE], [IP], [CARD], [EMAIL]"] * 3
    )


def test_sanitises_long_text_without_truncation(sanitised):
    assert get_sanitised_texts(sanitised, 8) == [
        " ".join(f"{prose(n, 30)} [EMAIL]" for n in range(3000))
    ]


@pytest.mark.parametrize(
    ("max_disclosure", "cure"), [(0.49, "[REMOVED]"), (0.51, "rest")]
)
def test_removes_term_above_disclosure_threshold_for_protected_phrase(
    spark, max_disclosure, cure
):
    # The illness appears in 4 of 64 texts (4 bits of information). "rest" appears in 16, so it discloses 2 of those bits.
    texts = (
        [f"{n}: Blue Fever, rest" for n in range(4)]
        + ["rest, no blue fevers"] * 12
        + ["other"] * 48
    )
    policy = DisclosurePolicy(max_disclosure, protected_phrases=("blue fever", "c++"))
    result = sanitise(documents(spark, enumerate(texts)), policy)
    assert collect_sorted_tuples(result, "doc_id", "sanitised")[3:5] == [
        (3, f"3: [PROTECTED], {cure}"),
        (4, texts[4]),
    ]


def test_removes_quasi_identifiers_regardless_of_distance_from_entity(spark):
    def make_letter(seed, heading, signature):
        return f"{heading}\n{prose(seed, 200)}\n{signature}"

    # Cover a name that is always far from its email address, one that is far only once, and one within the address.
    cases = [("Zyxwick", "a@mail.test", "[REMOVED]", "[EMAIL]")] * 3
    cases += [("", "Quorble b@mail.test", "", "[REMOVED] [EMAIL]")] * 3
    cases += [("Quorble", "b@mail.test", "[REMOVED]", "[EMAIL]")]
    cases += [("Vexby", "vexby@mail.test 10.0.0.1", "[REMOVED]", "[EMAIL] [IP]")] * 3
    cases += [("", "wjumk@mail.test", "", "[EMAIL]")] * 3
    texts = [make_letter(n, *case[:2]) for n, case in enumerate(cases)]
    background_texts = [prose(n % len(cases), 200) for n in range(200)]
    result = collect_sorted_tuples(
        sanitise(documents(spark, enumerate(texts + background_texts))),
        "doc_id",
        "sanitised",
        "spans.kind",
    )
    assert [row[1] for row in result] == [
        make_letter(n, *case[2:]) for n, case in enumerate(cases)
    ] + background_texts
    assert list(result[len(cases) - 1][2]) == ["email"]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(sanitise(documents(spark, []))) == []


def test_query_span_counts_and_hashes_match_brute_force(spark):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_exported_rows(DIRTY_DATA_DIR, "documents")
    }
    for row in collect_dicts(queries.personal_data_report(spark, DIRTY_DATA_DIR)):
        spans = brute_force.personal_spans(texts.pop(row["doc_id"]))
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == sha256(serialised_spans.encode()).hexdigest()
        assert row["spans"].startswith(serialised_spans)
        assert all(
            row[f"n_{kind}"] == serialised_spans.count(kind)
            for kind in brute_force.PATTERNS
        )
    assert not texts
