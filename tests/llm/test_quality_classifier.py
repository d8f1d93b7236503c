import zlib

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import (
    SMALL,
    collect_dicts,
    read_exported_rows,
    make_exports_with_overrides,
    make_df,
    collect_sorted_tuples,
)
from wardloom.llm import queries
from wardloom.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    cut_into_chunks,
)
from wardloom.llm.quality_classifier import (
    load_quality_model,
    quality_score,
    save_quality_model,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, n_words):
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, n_words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (junk, prose)[n % 2](n, 60)) for n in range(80)]
    labels = [(n, n % 2) for n in range(80)]
    labels += [(None, 1), (901, 0), (902, None), (903, 7), (904, 0), (904, 1), (905, 1)]
    return train_quality_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        documents(spark, labels, LABELS_SCHEMA),
        steps=120,
    )


@pytest.mark.parametrize("size", [CHUNK_BYTES, CHUNK_BYTES + 1, 241, 1000])
def test_chunks_cover_every_filter_window(size):
    text = np.random.default_rng(size).bytes(size)
    chunks = [chunk.tobytes() for chunk in cut_into_chunks(text)]
    assert all(
        any(text[start : start + FILTER_BYTES] in chunk for chunk in chunks)
        for start in range(size)
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    network = ByteNetwork(*(rng.normal(0, 0.2, weights.shape) for weights in model))
    texts = [rng.bytes(200) for _ in range(4)]
    labels = np.array([0, 1, 1, 0])

    def loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(np.abs(1 - labels - perturbed.probabilities(texts))).mean()

    gradients = network.gradients(
        np.concatenate(list(map(cut_into_chunks, texts))), labels
    )
    for name, gradient in gradients._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert loss(name, delta) - loss(name, -delta) == pytest.approx(
            2 * np.sum(gradient * delta), rel=1e-4
        )


def test_scores_full_text_without_truncation(model):
    texts = [
        f"{prose(1, 3000)} {junk(2, 60_000)}",
        f"{junk(3, 3000)} {prose(4, 60_000)}",
    ]
    assert (model.probabilities([text.encode() for text in texts]) > 0.5).tolist() == [
        False,
        True,
    ]


def test_reloaded_model_scores_edge_case_rows_by_text_only(spark, model, tmp_path):
    save_quality_model(spark, model, f"{tmp_path}/model.json")
    score_col = quality_score(
        load_quality_model(spark, f"{tmp_path}/model.json"), "text"
    )
    scores = [
        row[0] for row in documents(spark, EDGE_CASE_ROWS).select(score_col).collect()
    ]
    assert scores == pytest.approx(
        [model.probabilities([(row[1] or "").encode()])[0] for row in EDGE_CASE_ROWS],
        abs=1e-5,
    )
    assert all(0 <= value <= 1 for value in scores)


def test_score_defaults_to_one_half_without_labels(spark):
    untrained = train_quality_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert untrained.probabilities([b"", b"any text"]).tolist() == [0.5, 0.5]
    assert (
        collect_sorted_tuples(
            documents(spark, []).select(quality_score(untrained, "text").alias("score"))
        )
        == []
    )


def test_query_is_accurate_on_held_out_labels(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    true_labels = {
        row["doc_id"]: row["quality"] for row in read_exported_rows(SMALL, "labels")
    }
    corrupted_labels = [
        {"doc_id": doc_id, "quality": label ^ is_held_out(doc_id)}
        for doc_id, label in true_labels.items()
    ]
    rows = collect_dicts(
        queries.quality_scores(
            spark, make_exports_with_overrides(tmp_path, SMALL, labels=corrupted_labels)
        )
    )
    assert len(rows) == len(read_exported_rows(SMALL, "documents"))
    assert all(
        (row["held_out"], row["predicted"])
        == (is_held_out(row["doc_id"]), row["score"] >= 0.5)
        for row in rows
    )
    held_out_results = [
        (true_labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean([label == predicted for label, predicted in held_out_results]) >= 0.92
    )
    assert (
        np.mean([predicted for label, predicted in held_out_results if label == 0])
        < 0.4
    )
