"""Consecutive row numbers and running totals without shuffling a whole group to a single partition.

Sorted rows are split into consecutive runs of bounded size. Each run is numbered or summed independently,
then adjusted using an offset table with one row per run and group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from wardloom.operators.keys import broadcast_if_small
from wardloom.session import materialize

RUN_COLUMN = "_run"
RUN_BITS = 20

_TICK, _STRETCH = "_tick", "_stretch"
_SEGMENT_BITS = 10
_MAX_BROADCAST_RUNS = 2_000_000


def sort_into_runs(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort `df` into runs of at most 2^RUN_BITS rows, with a run ID in `RUN_COLUMN` that increases in sort order.

    Range partition bounds are resampled on every execution, so materialize the result before reusing it.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(
        RUN_COLUMN, shiftright(monotonically_increasing_id(), RUN_BITS)
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group. The columns in `by` must not be null."""
    return number_presorted_rows(
        sort_into_runs(df, [*by, *order_by]), [RUN_COLUMN], name, by
    ).select(*df.columns, name)


def number_presorted_rows(
    df: DataFrame, run: Sequence[str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add row numbers to presorted rows without shuffling them.

    The rows of a run must be contiguous within one partition, as in a file split.
    Runs are ordered by their `run` columns.
    """
    indexed = materialize(df.withColumn(_TICK, monotonically_increasing_id()))
    run_stats = indexed.groupBy(*by, *run).agg(
        count("*").alias("_size"), F.min(_TICK).alias("_first_tick")
    )
    offsets = run_stats.select(
        *by,
        *run,
        (_sum_preceding_runs("_size", run, by) - col("_first_tick") + 1).alias(
            "_shift"
        ),
    )
    with_offsets = _join_runs(indexed, offsets, [*by, *run])
    return with_offsets.select(*df.columns, (col(_TICK) + col("_shift")).alias(name))


def number_presorted_rows_except(
    df: DataFrame, run: Sequence[str], name: str, is_skipped: Column
) -> DataFrame:
    """Like `number_presorted_rows`, but rows matching `is_skipped` are not counted and get a null row number.

    `df` is evaluated only once. Runs are split into short segments, each with a list of its skipped row IDs.
    """
    row_id, key = col(_TICK), [*run, _STRETCH]
    indexed = materialize(df.withColumn(_TICK, monotonically_increasing_id()))
    indexed = indexed.withColumn(_STRETCH, shiftright(row_id, _SEGMENT_BITS))
    segments = indexed.groupBy(*key).agg(
        count_if(~is_skipped).alias("_size"), F.min(row_id).alias("_first_tick")
    )
    offsets = segments.select(
        *key,
        (_sum_preceding_runs("_size", key, ()) - col("_first_tick") + 1).alias(
            "_shift"
        ),
    )
    skipped_ids = (
        indexed.where(is_skipped).groupBy(*key).agg(collect_list(row_id).alias("_gaps"))
    )
    n_skipped = coalesce(
        array_size(F.filter("_gaps", lambda skipped_id: skipped_id < row_id)), lit(0)
    )
    with_offsets = _join_runs(indexed, offsets.join(skipped_ids, key, "left"), key)
    return with_offsets.select(
        *df.columns, when(~is_skipped, row_id + col("_shift") - n_skipped).alias(name)
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum of each expression in `totals`, including the current row.

    `order_by` must be unique within a group, and the columns in `by` must not be null.
    """
    rows = materialize(sort_into_runs(df, [*by, *order_by]))
    run_totals = rows.groupBy(*by, RUN_COLUMN).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = struct(
        *(_sum_preceding_runs(name, [RUN_COLUMN], by).alias(name) for name in totals)
    )
    run_window = (
        Window.partitionBy(*by, RUN_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _join_runs(
        rows,
        run_totals.select(*by, RUN_COLUMN, offsets.alias("_carried")),
        [*by, RUN_COLUMN],
    ).select(
        *df.columns,
        *(
            (col("_carried")[name] + F.sum(value).over(run_window)).alias(name)
            for name, value in totals.items()
        ),
    )


def _sum_preceding_runs(column: str, run: Sequence[str], by: Sequence[str]) -> Column:
    """Sum `column` over the group's preceding runs. Use only on per-run aggregates, never on the full data."""
    preceding_window = (
        Window.partitionBy(*by).orderBy(*run).rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def _join_runs(rows: DataFrame, run_offsets: DataFrame, key: list[str]) -> DataFrame:
    return rows.join(
        broadcast_if_small(materialize(run_offsets), _MAX_BROADCAST_RUNS), key
    )
