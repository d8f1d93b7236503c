"""Learned 64-bit binary codes for vectors, with multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from functools import cache
from typing import NamedTuple

import numpy as np

CODE_BITS = 64
SUBSTRINGS = 4
SUBSTRING_BITS = CODE_BITS // SUBSTRINGS

_ROTATION_STEPS = 30


class Hasher(NamedTuple):
    """Encodes a vector as the signs of its centred and rotated coordinates."""

    centre: np.ndarray
    projection: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return one uint64 code per row."""
        return (
            np.packbits((vectors - self.centre) @ self.projection > 0, axis=1)
            .view(np.uint64)
            .ravel()
        )


def fit_hasher(sample: np.ndarray, seed: int) -> Hasher:
    """Rotate the PCA axes to minimize quantization error (iterative quantization; Gong and Lazebnik, 2011)."""
    centre = np.median(sample, axis=0)
    norms = np.linalg.norm(sample - centre, axis=1, keepdims=True)
    normalized = (sample - centre) / np.where(norms > 0, norms, 1)
    axes = np.linalg.eigh(normalized.T @ normalized).eigenvectors[:, -CODE_BITS:]
    projected = normalized @ axes
    rotation = _nearest_orthogonal(
        np.random.default_rng(seed).standard_normal((axes.shape[1], CODE_BITS))
    )
    for _ in range(_ROTATION_STEPS):
        rotation = _nearest_orthogonal(projected.T @ np.sign(projected @ rotation))
    return Hasher(centre, axes @ rotation)


class MultiIndex(NamedTuple):
    """An index with one hash table per substring, sharded by the substring's first `prefix_bits` bits.

    Summed over all tables, `allowance + 1` equals `radius + 1`. By the pigeonhole principle, any code
    within Hamming distance `radius` of a query is within the search radius of at least one table.
    """

    radius: int
    prefix_bits: int

    def allowance(self, table: int) -> int:
        """Return the Hamming search radius for a table's substring, or a negative value if the table is unused."""
        return (self.radius - table) // SUBSTRINGS

    def home_shards(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's shard id in every table in use."""
        tables = range(min(SUBSTRINGS, self.radius + 1))
        return np.column_stack(
            [self._prefix(codes, table) * SUBSTRINGS + table for table in tables]
        )

    def probed_shards(self, codes: np.ndarray) -> np.ndarray:
        """Return the ids of all shards to probe for each query code."""
        table_masks = (
            _bit_flip_masks(self.prefix_bits, self.allowance(table))
            for table in range(SUBSTRINGS)
        )
        return np.hstack(
            [
                (self._prefix(codes, i)[:, None] ^ masks) * SUBSTRINGS + i
                for i, masks in enumerate(table_masks)
            ]
        )

    def _prefix(self, codes: np.ndarray, table: int) -> np.ndarray:
        return _substring(codes, table) >> (SUBSTRING_BITS - self.prefix_bits)


class Shard:
    """A hash table shard, bucketed by the substring bits after its prefix."""

    def __init__(self, index: MultiIndex, number: int, codes: np.ndarray):
        self._index = index
        self._codes = codes
        self._bits = SUBSTRING_BITS - index.prefix_bits
        self._prefix, self._table = divmod(number, SUBSTRINGS)
        buckets = _substring(codes, self._table) % 2**self._bits
        self._rows, self._sizes = np.argsort(buckets), np.bincount(
            buckets, minlength=2**self._bits
        )
        self._ends = np.cumsum(self._sizes)

    def within_radius(self, code: np.uint64) -> np.ndarray:
        """Return row indices this table finds within the Hamming radius of `code`, excluding earlier tables' matches."""
        prefix, bucket = divmod(int(_substring(code, self._table)), 2**self._bits)
        probes = bucket ^ _bit_flip_masks(
            self._bits,
            self._index.allowance(self._table) - (prefix ^ self._prefix).bit_count(),
        )
        counts = self._sizes[probes]
        rows = self._rows[
            np.repeat(self._ends[probes] - np.cumsum(counts), counts)
            + np.arange(counts.sum())
        ]
        rows = rows[np.bitwise_count(self._codes[rows] ^ code) <= self._index.radius]
        for earlier_table in range(self._table):
            distances = np.bitwise_count(
                _substring(self._codes[rows] ^ code, earlier_table)
            )
            rows = rows[distances > self._index.allowance(earlier_table)]
        return rows


@cache
def _bit_flip_masks(n_bits: int, most_flipped: int) -> np.ndarray:
    return np.flatnonzero(
        np.bitwise_count(np.arange(2**n_bits)).astype(int) <= most_flipped
    )


def _substring(codes: np.ndarray, table: int) -> np.ndarray:
    return ((codes >> np.uint64(table * SUBSTRING_BITS)) % 2**SUBSTRING_BITS).astype(
        np.intp
    )


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
