"""Encode text to token ids using a `tokenizers` definition, with a fast path for plain byte-level BPE."""

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from typing import Any

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Split pattern of the byte-level pre-tokenizer.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions where `_SPLIT_PATTERN` always splits, regardless of context.
_SEGMENT_BOUNDARY = re.compile(r"(?<=\S)[ \n]")
_SEGMENT_CHARS = 16_384


class Encoder:
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level vocabulary with ids in merge order is also a valid rank table for tiktoken, which is six
    times faster. The fast path encodes text in segments to keep working memory independent of text length.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._ranked = _as_rank_table(json.loads(definition))

    def encode(self, text: str) -> list[np.ndarray]:
        """Return the token ids of the full text as a list of consecutive arrays."""
        if self._ranked is None:
            return [self._encode_plainly(text)]
        return [self._encode_segment(segment) for segment in _split_segments(text)]

    def _encode_segment(self, segment: str) -> np.ndarray:
        # A run this long without a boundary could overflow the stack in tiktoken's regex engine.
        if len(segment) > 2 * _SEGMENT_CHARS:
            return self._encode_plainly(segment)
        return self._ranked.encode_to_numpy(
            segment, allowed_special="all", disallowed_special=()
        )

    def _encode_plainly(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Return the encoder for a tokenizer definition, cached per Python worker."""
    return Encoder(definition)


def _split_segments(text: str) -> Iterator[str]:
    start = 0
    while boundary := _SEGMENT_BOUNDARY.search(text, start + _SEGMENT_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _as_rank_table(spec: dict[str, Any]) -> tiktoken.Encoding | None:
    if not _is_plain_byte_bpe(spec):
        return None
    # The vocabulary maps printable bytes to themselves and all others to code points from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    to_byte = dict(enumerate(sorted(set(range(256)).difference(printable)), start=256))
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    vocab = spec["model"]["vocab"].items()
    ranks = {
        token.translate(to_byte).encode("latin-1"): rank
        for token, rank in vocab
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "byte-bpe",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _is_plain_byte_bpe(spec: dict[str, Any]) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = [spec["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if any(unsupported_options) or any(
        re.search(r"\s", token["content"]) for token in added_tokens
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in added_tokens
    }
    return merged_ids == sorted(set(merged_ids)) and len(regular_tokens) == 256 + len(
        merged_ids
    )
