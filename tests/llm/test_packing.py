import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, tokenizer_file
from tests.support import (
    DIRTY_DATA_DIR,
    collect_dicts,
    read_exported_rows,
    collect_sorted_tuples,
)
from wardloom.llm import queries
from wardloom.llm.byte_bpe import load_encoder
from wardloom.llm.packing import assemble_sequences, pack_documents, plan_packs

VOCABULARY = tokenizer_file("byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [" ", "\n", "'s", "<|endoftext|>", "\u2003", "\x1c"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(Path(VOCABULARY).read_text(encoding="utf-8"))


def get_validated_sequence_lengths(placements):
    """Assert that (sequence id, offset, length) placements are contiguous and return each sequence's token count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and length > 0
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def test_plan_assigns_each_length_to_shortest_pack_that_fits():
    plan = plan_packs({7: 1, 6: 1, 3: 1, 2: 1}, capacity=10, max_padding=0.5)
    placements = [(item.length, item.first_sequence, item.offset) for item in plan]
    assert placements == [(7, 0, 0), (6, 1, 0), (3, 1, 6), (2, 0, 7)]


@given(
    st.dictionaries(st.integers(1, 32), st.integers(1, 40)),
    st.sampled_from([0, 0.01, 0.5]),
)
def test_plan_assigns_every_token_once_within_padding_limit(histogram, max_padding):
    covered_positions = defaultdict(list)
    placements = []
    for item in plan_packs(histogram, 32, max_padding):
        for n in range(item.n_pieces):
            covered_positions[item.length, item.first_rank + n] += range(
                item.skip, item.skip + item.take
            )
            placements.append((item.first_sequence + n, item.offset, item.take))
    assert covered_positions == {
        (length, rank): list(range(length))
        for length, n in histogram.items()
        for rank in range(n)
    }
    sequence_lengths = get_validated_sequence_lengths(placements)
    assert max(sequence_lengths, default=0) <= 32
    assert 32 * len(sequence_lengths) - sum(sequence_lengths) <= max(
        31, max_padding * 32 * len(sequence_lengths)
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    assert (
        len(
            plan_packs(
                {length: 10**9 + length**2 for length in range(1, 1025)}, 1024, 0.005
            )
        )
        < 50_000
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(st.characters(codec="cp1252"))
    )
)
def test_fast_encoder_matches_reference_tokenizer(encoder, ids_of, fragments):
    assert [*np.concatenate(encoder.encode("".join(fragments))), 0] == ids_of(
        "".join(fragments)
    )


@pytest.mark.usefixtures("many_partitions")
def test_packing_round_trips_edge_case_long_and_equal_length_documents(spark, ids_of):
    rows = [
        *EDGE_CASE_ROWS,
        (1, prose(1, 30_000)),
        (2, "z" * 70_000 + " \n end"),
        *((n, "hot") for n in range(1000, 6000)),
    ]
    packed_df = pack_documents(documents(spark, rows), VOCABULARY)
    pieces = collect_dicts(packed_df)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {1024}
    get_validated_sequence_lengths(
        (piece["sequence_id"], piece["offset"], piece["length"]) for piece in pieces
    )
    actual = Counter(
        (
            piece["doc_id"],
            piece["doc_tokens"],
            piece["start"] + n,
            sequences[piece["sequence_id"]][piece["offset"] + n],
        )
        for piece in pieces
        for n in range(piece["length"])
    )
    encoded = [(row[0], ids_of(row[1])) for row in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert collect_sorted_tuples(
        pack_documents(documents(spark, rows[::-1]).repartition(3), VOCABULARY)
    ) == collect_sorted_tuples(packed_df)


def test_query_reports_checksums_and_limits_padding(spark, ids_of):
    tokens_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in read_exported_rows(DIRTY_DATA_DIR, "documents")
    }
    pieces = collect_sorted_tuples(queries.packed_pieces(spark, DIRTY_DATA_DIR))
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (checksum, doc_tokens) == (
            zlib.crc32(tokens_by_doc[doc_id][start : start + length]),
            len(tokens_by_doc[doc_id]),
        )
    sequence_lengths = get_validated_sequence_lengths(
        (sequence_id, offset, length)
        for _, _, length, _, _, sequence_id, offset in pieces
    )
    assert (
        sum(sequence_lengths)
        == sum(map(len, tokens_by_doc.values()))
        >= 0.99 * 1024 * len(sequence_lengths)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(pack_documents(documents(spark, []), VOCABULARY)) == []
