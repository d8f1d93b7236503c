import tracemalloc
from hashlib import sha256
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, tokenizer_file
from tests.support import DIRTY_DATA_DIR, read_exported_rows, collect_sorted_tuples
from wardloom.llm import queries, sentence_pieces
from wardloom.llm.sentence_pieces import PrefixTableCodec, decode, encode

MODEL = tokenizer_file("piece_bpe_32k.model")
# Repeated characters cause ties between BPE merges; the other fragments mimic the model's special tokens.
EDGE_CASE_FRAGMENTS = [
    "a",
    "aa",
    "-",
    "==",
    ".",
    " ",
    "    ",
    "\n",
    "\t",
    "▁",
    "<s>",
    "</s>",
    "<0x41>",
    "<unk>",
    "é",
    "😀",
    "1",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    return PrefixTableCodec(Path(MODEL).read_bytes())


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.text(max_size=6)
        | st.integers(259, 31_999),
        max_size=40,
    )
)
def test_prefix_table_token_ids_match_sentencepiece(codec, library, parts):
    text = "".join(
        part if isinstance(part, str) else library.id_to_piece(part) for part in parts
    )
    assert codec.encode(text).tolist() == library.encode(text, add_eos=True)


def test_repeated_fragment_merges_match_sentencepiece(codec, library):
    for text in (
        f"x{fragment * n}y" for fragment in EDGE_CASE_FRAGMENTS for n in range(70)
    ):
        assert codec.encode(text).tolist() == library.encode(text, add_eos=True)


def test_memory_is_bounded_for_text_without_spaces(codec):
    tracemalloc.start()
    for i in range(100):
        codec.encode(f"{i}{'文字' * 1000}")
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 200_000


def spy_on_prefix_tables(codec, monkeypatch):
    """Return a list that records each word for which the codec builds a prefix table."""
    scanned_words = []
    original_iter = codec._automaton.iter
    monkeypatch.setattr(
        codec,
        "_automaton",
        SimpleNamespace(
            iter=lambda word: scanned_words.append(word) or original_iter(word)
        ),
    )
    return scanned_words


def test_cached_words_are_reused_with_different_punctuation(
    codec, library, monkeypatch
):
    codec.encode("harbour. lantern,\nmeadow")
    scanned_words = spy_on_prefix_tables(codec, monkeypatch)
    text = "harbour, lantern.\n\nmeadow lantern"
    assert codec.encode(text).tolist() == library.encode(text, add_eos=True)
    assert scanned_words == []


def test_rare_words_do_not_evict_frequent_word_from_cache(codec, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_MEMO_ENTRIES", 100)
    codec._words.clear()
    scanned_words = spy_on_prefix_tables(codec, monkeypatch)
    text = " ".join(f"harbour {''.join(letters)}" for letters in permutations("senior"))
    assert codec.encode(text).tolist() == library.encode(text, add_eos=True)
    assert scanned_words.count("▁harbour") == 1
    assert len(codec._words) <= 100


def test_encodes_and_decodes_edge_case_and_long_texts(spark, library):
    rows = [*EDGE_CASE_ROWS, (1, prose(1, 50_000)), (2, "ab" * 100_000)]
    round_trip_df = (
        documents(spark, rows)
        .withColumn("ids", encode("text", MODEL))
        .withColumn("back", decode("ids", MODEL))
    )
    expected = [library.encode(row[1] or "", add_eos=True) for row in rows]
    assert [(row.ids, row.back) for row in round_trip_df.collect()] == [
        (ids, library.decode(ids)) for ids in expected
    ]
    assert (
        collect_sorted_tuples(
            documents(spark, []).select(encode("text", MODEL).alias("ids"))
        )
        == []
    )


def test_null_ids_decode_to_empty_string(spark):
    ids_df = documents(spark, [(None,), ([],), ([None, 2],)], "ids array<int>")
    assert (
        collect_sorted_tuples(ids_df.select(decode("ids", MODEL).alias("text")))
        == [("",)] * 3
    )


def test_digest_query_matches_sentencepiece(spark, library):
    expected = []
    for row in read_exported_rows(DIRTY_DATA_DIR, "documents"):
        ids = library.encode(row["text"] or "", add_eos=True)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), library.decode(ids))
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(
        queries.sentence_piece_digests(spark, DIRTY_DATA_DIR)
    ) == sorted(expected)
