"""Text shingling and compact MinHash signatures for building LSH table keys."""

from dataclasses import dataclass
from itertools import count

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, transform

from wardloom.llm.columns import map_values

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class TensoredBands:
    """MinHash LSH tables keyed by all pairs of a small set of half keys (Andoni and Indyk, 2006).

    `n` half keys give `n (n - 1) / 2` tables, so hashing cost grows with the square root of the table count.
    `n` is chosen so that a pair at the similarity threshold is missed with at most `miss_probability`.
    The defaults give 276 tables of six rows from 72 minhashes, where standard banding would need 1,656.
    """

    shingle_words: int = 5
    min_percent: int = 75
    rows_per_half: int = 3
    miss_probability: float = 5e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_percent must lie in 1..100, and miss_probability between 0 and 1."
            )

    @property
    def n_halves(self) -> int:
        """Minimum number of half keys for at least two to match at the threshold, within `miss_probability`."""
        p_match = (self.min_percent / 100) ** self.rows_per_half
        return next(
            n
            for n in count(2)
            if (1 - p_match) ** (n - 1) * (1 + (n - 1) * p_match)
            <= self.miss_probability
        )

    def shingles(self, text: Column) -> Column:
        """Return the 64-bit hashes of the text's distinct shingles."""
        return map_values(
            text.cast("binary"),
            lambda data: self._shingle_set(data).view(np.int64),
            "array<long>",
        )

    def signature(self, text: Column) -> Column:
        """Return a struct of `n_shingles`, a 128-bit `fingerprint` of the shingle set, and the half keys (`halves`)."""
        rng = np.random.default_rng(self.seed)
        multipliers, offsets = rng.integers(
            2**32, size=(2, self.n_halves * self.rows_per_half, 1), dtype=np.uint32
        )
        multipliers |= 1
        position_salts = np.arange(self.n_halves, dtype=np.uint64) << 32

        def compute_signature(data: bytes) -> tuple[int, bytes, np.ndarray]:
            shingles = self._shingle_set(data)
            minhashes = np.full(len(multipliers), 2**32 - 1, np.uint64)
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = multipliers * shingles[
                    start : start + _SHINGLES_PER_BATCH
                ].astype(np.uint32)
                permuted += offsets
                np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
            half_keys = _hash_rows(
                [position_salts, *minhashes.reshape(self.rows_per_half, -1)]
            )
            return (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                half_keys.view(np.int64),
            )

        return map_values(
            text.cast("binary"),
            compute_signature,
            "n_shingles long, fingerprint binary, halves array<long>",
        )

    @staticmethod
    def table_keys(half_keys: Column) -> Column:
        """Return one LSH table key for each unordered pair of half keys."""

        def xor_with_preceding(half_key: Column, index: Column) -> Column:
            return transform(
                F.slice(half_keys, 1, index),
                lambda preceding_key: preceding_key.bitwiseXOR(half_key),
            )

        return flatten(transform(half_keys, xor_with_preceding))

    def _shingle_set(self, data: bytes) -> np.ndarray:
        # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, data.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.sort(
            _hash_rows(
                [
                    word_hashes[i : len(word_hashes) - width + 1 + i]
                    for i in range(width)
                ]
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _hash_rows(columns: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = (hashes ^ column) * _HASH_MULTIPLIERS[0]
        hashes ^= hashes >> 27
    hashes *= _HASH_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)
