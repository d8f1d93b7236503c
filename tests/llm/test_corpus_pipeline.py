from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, tokenizer_file
from tests.support import (
    SMALL,
    TINY,
    collect_dicts,
    read_exported_rows,
    make_exports_with_overrides,
    collect_sorted_tuples,
)
from wardloom.llm.queries import read_table
from wardloom.session import materialize


def run_stages(spark, docs, data_dir):
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    results = [collect_dicts(docs)]
    for name, stage in corpus_pipeline.STAGES:
        input_schema = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_schema or name == "packing"
        results.append(collect_dicts(docs))
    return results


@pytest.fixture(scope="module")
def results(spark):
    return run_stages(spark, read_table(spark, SMALL, "documents"), SMALL)


@pytest.fixture(scope="module")
def texts(results):
    return [{row["doc_id"]: row["text"] for row in rows} for rows in results[:-1]]


def test_quality_stage_drops_low_quality_and_keeps_high_quality_documents(texts):
    labels = read_exported_rows(SMALL, "labels")
    poor_pass_rate, good_pass_rate = (
        np.mean(
            [row["doc_id"] in texts[1] for row in labels if row["quality"] == label]
        )
        for label in (0, 1)
    )
    assert poor_pass_rate < 0.3 and good_pass_rate > 0.97


def test_line_dedup_leaves_no_line_shared_by_four_sources(results):
    def max_sources_per_line(rows):
        line_source_pairs = {
            (line.strip(), row["source"])
            for row in rows
            for line in row["text"].split("\n")
            if line.strip()
        }
        return max(Counter(line for line, _ in line_source_pairs).values())

    assert (
        max_sources_per_line(results[2]) < 4 and max_sources_per_line(results[1]) >= 10
    )
    assert all(row["n_chars"] == len(row["text"]) for row in results[2] + results[4])


def test_near_dedup_keeps_smallest_id_per_group(texts):
    groups = brute_force.near_duplicate_groups(texts[2])
    expected = {doc_id: texts[2][doc_id] for doc_id, _, _, is_kept in groups if is_kept}
    assert texts[3] == expected != texts[2]


def test_pii_stage_redacts_pii_and_leaves_other_texts_unchanged(texts):
    assert texts[4].keys() == texts[3].keys()
    assert not any(map(brute_force.personal_spans, texts[4].values()))
    for doc_id, text in texts[3].items():
        assert (texts[4][doc_id] != text) == bool(brute_force.personal_spans(text))


def test_packed_pieces_decode_to_sanitised_texts(results, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokens_by_doc = {}
    for piece in sorted(results[5], key=lambda piece: piece["start"]):
        tokens_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == texts[4]


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    # The email address is synthetic.
    rows = [*EDGE_CASE_ROWS, (1, f"{prose(1, 40_000)} me@mail.test", "long")]
    *_, sanitised, pieces = run_stages(
        spark,
        documents(spark, rows),
        make_exports_with_overrides(tmp_path, TINY, labels=[]),
    )
    expected = {
        (doc_id, (text or "").replace("me@mail.test", "[EMAIL]"), source)
        for doc_id, text, source in rows
    }
    assert Counter(tuple(row.values())[:3] for row in sanitised) == Counter(expected)
    assert {value for row in sanitised for value in list(row.values())[3:]} == {"mine"}
    assert sum(piece["start"] == 0 for piece in pieces) == len(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(
                spark, make_exports_with_overrides(tmp_path, TINY, documents=[])
            )
        )
        == []
    )
