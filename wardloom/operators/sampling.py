"""Reproducible random splits, samples and folds.

Rows are ordered by a seeded hash of a unique key, so results do not depend on input order,
partitioning or task retries.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import col, lit, row_number, shiftright, when

from wardloom.functions.identity import DEFAULT_SEED, seeded_hash
from wardloom.operators.ordering import add_row_numbers

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2

_BITS_PER_PASS = 12
_SORTABLE_ROWS = 100_000


def train_test_split(
    df: DataFrame, key: str, test_share: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `split` column: `test` for exactly ceil(test_share * n) random rows, and `train` for the rest.

    Only the key column is scanned to find the split boundary. Full rows are never shuffled.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    key_hash = seeded_hash(key, seed)
    boundary = _find_split_boundary(
        df.select(key_hash.alias("draw"), col(key).alias("key")),
        Fraction(str(test_share)),
    )
    if boundary is None:
        return df.withColumn("split", lit(TRAIN))
    is_test = (key_hash < boundary.draw) | (
        (key_hash == boundary.draw) & (col(key) <= boundary.key)
    )
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split (`train` or `test`)."""
    return df.where(col("split") == split)


def shuffle_rows(
    df: DataFrame, key: str, name: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each row's one-based position in a random permutation of all rows."""
    return add_row_numbers(df, [seeded_hash(key, seed), key], name)


def random_sample(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the first `size` rows in `shuffle_rows` order, with their `sample_position`.

    Each task keeps only its top `size` rows, which avoids a full sort.
    """
    sort_keys = [seeded_hash(key, seed), key]
    return (
        df.orderBy(*sort_keys)
        .limit(size)
        .withColumn("sample_position", row_number().over(Window.orderBy(*sort_keys)))
    )


def assign_stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a one-based `fold` column. Fold sizes differ by at most one, both overall and within each label."""
    numbered_df = add_row_numbers(df, [label, seeded_hash(key, seed), key], "fold")
    return numbered_df.withColumn("fold", ((col("fold") - 1) % n_folds + 1).cast("int"))


def _find_split_boundary(hashed_keys: DataFrame, fraction: Fraction) -> Row | None:
    """Find the row at rank ceil(fraction * n) in (`draw`, `key`) order, using radix selection on hash prefixes."""
    rank = None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        prefix = shiftright("draw", shift)
        buckets = sorted(hashed_keys.groupBy(prefix).count().collect())
        if rank is None:
            rank = math.ceil(fraction * sum(size for _, size in buckets))
        if rank == 0:
            return None
        for bucket, size in buckets:
            if rank <= size:
                hashed_keys = hashed_keys.where(prefix == bucket)
                break
            rank -= size
        if size <= _SORTABLE_ROWS:
            break
    return hashed_keys.orderBy("draw", "key").offset(rank - 1).first()
