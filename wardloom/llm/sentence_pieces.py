"""SentencePiece BPE encoding using a table of each prefix's last token instead of replaying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, i.e.
the pair's concatenated text encodes to those two tokens. So of all the tokens that end at a position,
exactly one is compatible with the last token of the preceding prefix. An Aho-Corasick automaton finds the
candidates, and the ids are recovered by backtracking through the table. Runtime is linear in the text length.
"""

import math
import re
from array import array
from collections.abc import Callable, Hashable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Any, NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from wardloom.llm.columns import map_values, to_valid_utf8

_SPANS_WORDS = re.compile("[^▁]▁")
_NO_TOKEN = -1
_MEMO_ENTRIES, _MEMO_WORD_CHARS = 600_000, 32


def encode(text: Column | str, model_file: str) -> Column:
    """Encode text to the same token ids as the sentencepiece library, followed by the EOS id.

    The model must be a BPE model with byte fallback. Null or empty text yields only the EOS id. Rows are
    encoded independently, so duplicate rows, extra columns and empty tables need no special handling.
    """
    model = Path(model_file).read_bytes()
    return map_values(
        to_valid_utf8(text), lambda value: _load(model).encode(value), "array<int>"
    )


def decode(ids: Column | str, model_file: str) -> Column:
    """Decode `ids` to text with the sentencepiece library. Control ids and nulls produce no text."""
    model = Path(model_file).read_bytes()
    non_null_ids = coalesce(array_compact(ids), F.array())
    return map_values(non_null_ids, lambda value: _load(model).decode(value), "string")


def encode_and_decode(text: Column | str, model_file: str) -> Column:
    """Return a struct of the `ids` from `encode` and their `decoded` text, using a single Python UDF call."""
    model = Path(model_file).read_bytes()

    def round_trip(value: str) -> tuple[np.ndarray, str]:
        codec = _load(model)
        ids = codec.encode(value)
        return ids, codec.decode(ids)

    return map_values(to_valid_utf8(text), round_trip, "ids array<int>, decoded string")


class _MergeState(NamedTuple):
    """One step in a token's BPE merge sequence: its first and last symbols and the score of its next merge."""

    first: str
    last: str
    next_score: float


class _BoundedCache(dict):
    """Memoisation cache that evicts its newer half when full, since frequent keys tend to appear early."""

    def __init__(self, function: Callable[[Any], Any]):
        super().__init__()
        self._function = function

    def __missing__(self, key: Hashable) -> Any:
        result = self._function(key)
        if len(self) >= _MEMO_ENTRIES:
            for _ in range(_MEMO_ENTRIES // 2):
                self.popitem()
        self[key] = result
        return result


class _WordCache(_BoundedCache):
    """Cache that skips long words. In scripts without spaces they are whole paragraphs and would exhaust memory."""

    def __missing__(self, word: str) -> bytes:
        return (
            super().__missing__(word)
            if len(word) <= _MEMO_WORD_CHARS
            else self._function(word)
        )


class PrefixTableCodec:
    """Prefix-table BPE encoder that relies on sentencepiece for the vocabulary, normalisation and decoding."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._pieces = processor.id_to_piece(list(range(len(processor))))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            piece: token
            for token, piece in enumerate(self._pieces)
            if not any(check(token) for check in special_checks)
        }
        self._scores = {
            piece: processor.get_score(token) for piece, token in vocab.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._end = array("i", [processor.eos_id()]).tobytes()
        self._stages = {
            token: self._merge_stages(piece) for piece, token in vocab.items()
        }
        self._joinable = {pair for piece in vocab for pair in pairwise(piece)}
        self._automaton = ahocorasick.Automaton()
        for piece, token in vocab.items():
            if self._stages[token][-1].first == piece:
                self._automaton.add_word(
                    piece, (token, len(piece), token * len(self._pieces))
                )
        self._automaton.make_automaton()
        self._words, self._pairs = _WordCache(self._encode_word), _BoundedCache(
            self._are_compatible
        )

        sample_text = "".join(list(vocab)[::40]) + " a  b"
        is_supported = all(map(processor.is_byte, self._byte_ids)) and not any(
            map(_SPANS_WORDS.search, vocab)
        )
        if not is_supported or self.encode(sample_text).tolist() != processor.encode(
            sample_text, add_eos=True
        ):
            raise ValueError(
                "The model must be a BPE with byte fallback whose pieces stay within words."
            )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids followed by the EOS id. No piece spans words, so words are encoded independently."""
        # Normalisation replaces every space with U+2581, so a space is a safe delimiter before each run of that marker.
        words = (
            self._library.normalize(text)
            .replace("▁", " ▁")
            .replace("▁ ", "▁")
            .split(" ")
        )
        return np.frombuffer(
            b"".join(map(self._words.__getitem__, words)) + self._end, np.int32
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        return self._library.decode(ids.tolist()) if len(ids) else ""

    def _encode_word(self, word: str) -> bytes:
        """Encode a word, splitting at character pairs that no token spans so that most segments hit the cache."""
        if self._joinable.issuperset(pairwise(word)):
            return self._encode_by_table(word)
        split_points = [
            index
            for index, pair in enumerate(pairwise(word), start=1)
            if pair not in self._joinable
        ]
        return b"".join(
            [
                self._words[word[start:end]]
                for start, end in pairwise([0, *split_points, len(word)])
            ]
        )

    def _encode_by_table(self, word: str) -> bytes:
        # The extra entry at index -1 is a sentinel for the position before the first character.
        last_token = [_NO_TOKEN] * (len(word) + 1)
        compatible = self._pairs
        for end, (token, length, pair_base) in self._automaton.iter(word):
            if last_token[end] == _NO_TOKEN:
                prev_token = last_token[end - length]
                if prev_token == _NO_TOKEN or compatible[pair_base + prev_token]:
                    last_token[end] = token
        ids, end = [], len(word) - 1
        while end >= 0:
            token = last_token[end]
            if token == _NO_TOKEN:
                ids += [self._byte_ids[byte] for byte in reversed(word[end].encode())]
                end -= 1
            else:
                ids.append(token)
                end -= len(self._pieces[token])
        return array("i", ids[::-1]).tobytes()

    def _are_compatible(self, pair_key: int) -> bool:
        """Return whether both tokens form before any merge across their boundary. The leftmost merge wins ties."""
        right_token, left_token = divmod(pair_key, len(self._pieces))
        left_stages = iter(self._stages[left_token])
        right_stages = iter(self._stages[right_token])
        left = next(left_stages)
        right = next(right_stages)
        while left is not None:
            boundary_score = self._scores.get(left.last + right.first, -math.inf)
            if boundary_score > left.next_score and boundary_score >= right.next_score:
                return False
            if left.next_score >= right.next_score:
                left = next(left_stages, None)
            else:
                right = next(right_stages)
        return True

    def _merge_stages(self, piece: str) -> list[_MergeState]:
        symbols, stages = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            stages.append(_MergeState(symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return stages
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


@lru_cache(maxsize=2)
def _load(model: bytes) -> PrefixTableCodec:
    return PrefixTableCodec(model)
