"""Key constraint validation and skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    when,
)

from wardloom.schemas import quoted

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 128 * 2**20
NUM_SALT_BUCKETS = 1024

_LISTED_KEYS = 1000


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of `df`, in bytes."""

    def column_size_sql(name: str, sql_type: str) -> str:
        if sql_type in ("string", "binary"):
            return f"8 + coalesce(octet_length({quoted(name)}), 0)"
        return (
            f"8 + coalesce(octet_length(to_json({quoted(name)})), 0)"
            if "<" in sql_type
            else "8"
        )

    return expr(" + ".join(["0L", *(column_size_sql(*column) for column in df.dtypes)]))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Run a job to measure `df`, and add a broadcast hint if it is within the row and byte limits."""
    n_rows, n_bytes = df.agg(count("*"), F.sum(estimate_row_bytes(df))).first()
    return (
        broadcast(df)
        if n_rows <= max_rows and (n_bytes or 0) <= BROADCAST_BYTES
        else df
    )


def take_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key, with all columns.

    Spark applies the limit map-side before the shuffle, so a hot key does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") <= n).drop("_place")


def exclude_existing_keys(
    rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing`."""
    return rows.join(existing.select(*key), list(key), "left_anti")


def prefilter_by_batch_keys(
    batch: DataFrame, key: Sequence[str], *tables: DataFrame
) -> list[DataFrame]:
    """Filter each table to a superset of the rows matching the keys in `batch`.

    A micro-batch is usually much smaller than the tables it is checked against. Small key sets become
    an IN predicate, which skips most files of a compacted table. Larger sets use a min/max range
    predicate per column, which still skips the files of use cases outside the range. If they fit the
    broadcast limits, they are also applied as a broadcast semi-join, which avoids shuffling the tables.
    """
    keys = batch.select(*key)
    bounds = (array(_to_hex(F.min(name)), _to_hex(F.max(name))) for name in key)
    n_rows, n_bytes, *ranges = keys.agg(
        count("*"), F.sum(estimate_row_bytes(keys)), *bounds
    ).first()
    can_broadcast = n_rows <= BROADCAST_ROWS and (n_bytes or 0) <= BROADCAST_BYTES
    use_in_list = can_broadcast and n_rows <= _LISTED_KEYS
    if use_in_list:
        key_values = keys.agg(
            *(collect_set(_to_hex(col(name))) for name in key)
        ).first()
        predicates = (
            f"IN ({', '.join(map(_to_hex_literal, values or [None]))})"
            for values in key_values
        )
    else:
        predicates = (
            f"BETWEEN {_to_hex_literal(low)} AND {_to_hex_literal(high)}"
            for low, high in ranges
        )
    condition = " AND ".join(
        f"{quoted(name)} {predicate}"
        for name, predicate in zip(key, predicates, strict=True)
    )
    filtered_tables = [table.where(condition) for table in tables]
    if can_broadcast and not use_in_list:
        return [
            table.join(broadcast(keys), list(key), "left_semi")
            for table in filtered_tables
        ]
    return filtered_tables


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], row_id: str
) -> DataFrame:
    """Left-join `rows` to `lookup`, salting the join key to handle skew in `rows`.

    The salt is a hash of `row_id`. Each lookup row is replicated only to the salts that occur for
    its key, so infrequent keys are not replicated to every bucket.
    """
    salted_rows = rows.withColumn("_salt", pmod(F.hash(row_id), lit(NUM_SALT_BUCKETS)))
    salted_lookup = salted_rows.select(*key, "_salt").distinct().join(lookup, list(key))
    return salted_rows.join(salted_lookup, [*key, "_salt"], "left").drop("_salt")


def validate_rows(
    rows: DataFrame,
    key: Sequence[str],
    row_id: str,
    failed_check: Column,
    parent: DataFrame,
    existing: DataFrame,
) -> DataFrame:
    """Add a validation `status` to each row, as if inserting rows sequentially in `row_id` order.

    The first applicable status is used: the value of `failed_check` if not null; `orphan` if the key
    is missing from `parent`; `duplicate` if `existing` or an earlier accepted row has the key;
    otherwise `accepted`. A rejected row never blocks a later one.
    """
    key = list(key)
    checked = rows.withColumn("status", failed_check)
    key_state = (
        checked.where(col("status").isNull())
        .groupBy(*key)
        .agg(F.min(row_id).alias("_first"))
        .join(parent.select(*key), key, "left_semi")
        .join(existing.select(*key, lit(True).alias("_taken")), key, "left")
    )
    constraint_status = (
        when(col("_first").isNull(), "orphan")
        .when(col("_taken") | (col(row_id) != col("_first")), "duplicate")
        .otherwise("accepted")
    )
    validated = salted_left_join(checked, key_state, key, row_id).withColumn(
        "status", coalesce("status", constraint_status)
    )
    return validated.select(*rows.columns, "status")


def _to_hex(value: Column) -> Column:
    return F.hex(value.cast("string"))


def _to_hex_literal(hex_digits: str | None) -> str:
    """Build a SQL string literal from hex digits.

    Using SQL text sends a long value list to the JVM in one call, and hex literals need no escaping.
    """
    return "null" if hex_digits is None else f"string(X'{hex_digits}')"
