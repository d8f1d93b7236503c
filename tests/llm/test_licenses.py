import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import DIRTY_DATA_DIR, read_exported_rows, collect_sorted_tuples
from wardloom.llm import queries
from wardloom.llm.license_notices import NOTICES, Notice
from wardloom.llm.licenses import scan_licenses


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return set(zip(words, words[1:], words[2:], strict=False))


def test_detects_notices_at_any_position_and_distinguishes_similar_licenses(spark):
    commented_notices = [
        notice.text.upper().replace(", ", ",\n * ") for notice in NOTICES
    ]
    rows = [
        (n, f"{prose(n, 7 * n)} {text} {prose(n, n % 3)}")
        for n, text in enumerate(commented_notices)
    ]
    rows += [
        (800, f"All rights reserved. {prose(0, 80_000)} Released under the MIT License")
    ] * 2
    rows += [
        (None, "All rights reserved"),
        (800, "A license is granted under the terms of the version."),
    ]
    expected = [(n, (notice.license,)) for n, notice in enumerate(NOTICES)] + [
        (row[0], ()) for row in EDGE_CASE_ROWS
    ]
    expected += [(800, ("LicenseRef-All-Rights-Reserved", "MIT"))] * 2
    expected += [(None, ("LicenseRef-All-Rights-Reserved",)), (800, ())]
    actual = collect_sorted_tuples(
        scan_licenses(documents(spark, rows + EDGE_CASE_ROWS)).where("all = 'mine'"),
        "doc_id",
        "licenses",
    )
    assert Counter((doc_id, tuple(licenses)) for doc_id, licenses in actual) == Counter(
        expected
    )


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    rng, rows, expected = random.Random(0), [], {}
    # Synthetic license notices. Each document contains one with some words randomly replaced.
    notices = [
        Notice(f"made-up-{size}", prose(size, size)) for size in (20, 45, 100, 300)
    ]
    for doc_id in range(300):
        notice = notices[doc_id % 4]
        edited = " ".join(
            "other" if rng.random() < 0.07 else word for word in notice.text.split()
        )
        rows.append(
            (doc_id, f"{prose(1000 + doc_id, rng.randrange(600))} {edited} end")
        )
        containment = len(shingles(edited) & shingles(notice.text)) / len(
            shingles(notice.text)
        )
        expected[doc_id] = [(notice.license, containment)] if containment >= 0.8 else []
    result = scan_licenses(documents(spark, rows), notices).collect()
    actual = {
        row.doc_id: [
            (match.license, match.containment) for match in row.license_matches
        ]
        for row in result
    }
    assert actual == expected
    assert 100 < sum(map(len, expected.values())) < 200


def test_rejects_notice_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="shorter than a shingle"):
        scan_licenses(documents(spark, []), [Notice("MIT", "MIT")])


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(scan_licenses(documents(spark, []))) == []


def test_query_finds_documents_with_license_keywords(spark):
    rows = read_exported_rows(DIRTY_DATA_DIR, "documents")
    license_pattern = re.compile("(?i)license|rights reserved")
    expected = sorted(
        (row["doc_id"], bool(license_pattern.search(row["text"] or ""))) for row in rows
    )
    assert [
        (doc_id, n > 0)
        for doc_id, n, *_ in collect_sorted_tuples(
            queries.declared_licenses(spark, DIRTY_DATA_DIR)
        )
    ] == expected
