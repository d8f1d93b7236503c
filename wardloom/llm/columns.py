"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    element_at,
    flatten,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_SCAN_BLOCK = 256


def to_valid_utf8(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all non-overlapping matches of `pattern`, scanning left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key that distinguishes documents even when their ids are null or duplicated."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def is_in_sql(column: str, values: Iterable[int]) -> str:
    """Build an IN predicate as a SQL string, so a large value list reaches the JVM in a single call."""
    literals = ", ".join(f"{value}L" for value in values)
    return f"{column} IN ({literals})" if literals else "false"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once. Spark otherwise recomputes it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of non-negative integers, starting with 0.

    Appending to an array copies it, so long arrays are scanned in blocks that are then merged.
    """

    def scan_sequentially(values: Column) -> Column:
        initial = array(lit(0)).cast("array<int>")
        return aggregate(
            values,
            initial,
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def scan_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK))
        return transform(
            starts, lambda start: scan_sequentially(F.slice(values, start, _SCAN_BLOCK))
        )

    def apply_prefix(block: Column, prefix: Column) -> Column:
        return transform(F.slice(block, 1, _SCAN_BLOCK), lambda x: combine(prefix, x))

    def merge_blocks(blocks: Column) -> Column:
        prefixes = scan_sequentially(
            transform(blocks, lambda block: element_at(block, -1))
        )
        return flatten(
            zip_with(blocks, F.slice(prefixes, 1, size(blocks)), apply_prefix)
        )

    return bind(bind(numbers, scan_blocks), merge_blocks)


def map_values(
    column: Column, function: Callable[[Any], Any], result_type: str
) -> Column:
    """Apply a Python function to each value in Arrow batches. Arrays are passed and returned as NumPy arrays."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [function(value) for value in values.to_numpy(zero_copy_only=False)],
            arrow_type,
        )

    return map_batch(column)
