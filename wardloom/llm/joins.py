"""Join helpers for corpora that salt skewed keys and check a table's size before broadcasting it."""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from wardloom.llm.columns import is_in_sql

BROADCAST_BYTES = 32 * 2**20

_SAMPLE_FRACTION = 0.01
_SAMPLED_ROWS_PER_SALT = 10
_MAX_SALTED_KEYS = 4096
_MAX_SALTS = 1024


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join two DataFrames, salting the keys that are skewed in `left`. `left` is read twice.

    Hot keys are detected from a sample. Their rows in `left` are salted by a hash of the `spread_by` column, and
    their rows in `right` are replicated for every salt. Sampling affects only partitioning, never the result.
    """
    key_hash = xxhash64(*join_keys).alias("_code")
    key_counts = left.sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash).count()
    hot_keys = (
        key_counts.where(col("count") >= 2 * _SAMPLED_ROWS_PER_SALT)
        .orderBy(desc("count"))
        .take(_MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return left.join(right, list(join_keys), how)
    n_hot_salts = min(hot_keys[0]["count"] // _SAMPLED_ROWS_PER_SALT, _MAX_SALTS)
    n_salts = when(
        expr(is_in_sql("_code", (row["_code"] for row in hot_keys))), n_hot_salts
    ).otherwise(1)
    salted = left.select("*", key_hash).withColumn(
        "_salt", pmod(F.hash(spread_by), n_salts)
    )
    replicated = right.select("*", key_hash).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_code")
        .join(replicated.drop("_code"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its size as JSON is at most `BROADCAST_BYTES`."""
    return broadcast(df) if _is_small(df) else df


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a materialized lookup table. Broadcast it if small to avoid shuffling `df`; otherwise salt the join."""
    if _is_small(lookup):
        return df.join(broadcast(lookup), list(join_keys), "left")
    return salted_join(df, lookup, join_keys, spread_by, how="left")


def join_document_results(
    documents: DataFrame,
    join_key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace the columns that `build_columns` derives from each document's result, which may be null.

    `results` is a materialized DataFrame with two columns: a unique key and the result. If it is small, it is
    broadcast to avoid shuffling the texts. Its columns get unique names so they cannot collide with `documents`.
    """
    key_column, result_column = (
        f"_{prefix}_{uuid.uuid4().hex}" for prefix in ("key", "finding")
    )
    results = broadcast_if_small(results).toDF(key_column, result_column)
    joined = documents.join(results, join_key == col(key_column), "left")
    return joined.withColumns(dict(build_columns(col(result_column)))).drop(
        key_column, result_column
    )


def _is_small(df: DataFrame) -> bool:
    return (
        df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES
