"""Pairwise Pearson correlation and correlation-based principal component analysis.

Missing values are handled by pairwise deletion, which MLlib's correlation does not support. Each partition
is reduced to centred moments with a few matrix products, and Spark merges these per column pair.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from wardloom.functions.numeric import box_cox_sql, finite_or_null
from wardloom.operators.profiling import column_name_at
from wardloom.schemas import quoted
from wardloom.session import create_local_df

_PARTITION_MOMENTS_SCHEMA = "a int, b int, n bigint, mean_a double, mean_b double, saa double, sbb double, sab double"
_CANCELLATION_TOLERANCE = 1e-6
_NEGLIGIBLE_RATIO = 1e-9


def compute_pairwise_correlation(
    df: DataFrame,
    columns: Sequence[str],
    box_cox: Sequence[str] = (),
    complete_rows: bool = False,
) -> DataFrame:
    """Return `n` and `r` for each column pair in the upper triangle, including the diagonal.

    `r` is null if either column is constant over the pair's rows. Columns named in `box_cox` are
    transformed first. With `complete_rows`, rows with any missing value are excluded from all pairs.
    """
    values_df = df.selectExpr(
        *(
            box_cox_sql(quoted(name)) if name in box_cox else f"double({quoted(name)})"
            for name in columns
        )
    ).toDF(*(f"x{index}" for index in range(len(columns))))
    moments_df = values_df.mapInArrow(
        partial(
            _compute_partition_moments, width=len(columns), complete_rows=complete_rows
        ),
        _PARTITION_MOMENTS_SCHEMA,
    )
    empty_moments = pa.Table.from_batches(
        _compute_partition_moments(iter(()), len(columns), complete_rows)
    )
    moments_df = moments_df.union(
        df.sparkSession.createDataFrame(empty_moments)
    )  # Emit every pair even for empty input.

    pair_window = Window.partitionBy("a", "b")
    for side in "ab":
        overall_mean = try_divide(
            F.sum(expr(f"n * mean_{side}")).over(pair_window),
            F.sum("n").over(pair_window),
        )
        moments_df = moments_df.withColumn(
            f"offset_{side}", col(f"mean_{side}") - overall_mean
        )
    merged_df = moments_df.groupBy("a", "b").agg(
        expr("sum(n) AS n"),
        expr("sum(saa + n * offset_a * offset_a) AS saa"),
        expr("sum(sbb + n * offset_b * offset_b) AS sbb"),
        expr("sum(sab + n * offset_a * offset_b) AS sab"),
        expr("max(saa) > 0 OR min(mean_a) < max(mean_a) AS a_varies"),
        expr("max(sbb) > 0 OR min(mean_b) < max(mean_b) AS b_varies"),
    )
    return merged_df.select(
        column_name_at(columns, "a").alias("feature_a"),
        column_name_at(columns, "b").alias("feature_b"),
        "n",
        finite_or_null(
            expr(
                "if(a_varies AND b_varies, try_divide(sab, sqrt(saa) * sqrt(sbb)), null)"
            )
        ).alias("r"),
    )


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str], threshold: float, box_cox: Sequence[str] = ()
) -> DataFrame:
    """Return the correlation of each pair of distinct columns, flagged `collinear` if |r| exceeds `threshold`."""
    pairs_df = compute_pairwise_correlation(df, columns, box_cox).where(
        "feature_a != feature_b"
    )
    return pairs_df.withColumn(
        "collinear", coalesce(F.abs("r") > threshold, lit(False))
    )


def find_collinear_columns(
    df: DataFrame, columns: Sequence[str], threshold: float, box_cox: Sequence[str] = ()
) -> set[str]:
    """Return the columns whose |r| with any later column exceeds `threshold`."""
    collinear_df = compute_correlation_matrix(df, columns, threshold, box_cox).where(
        "collinear"
    )
    return {row.feature_a for row in collinear_df.select("feature_a").collect()}


def compute_explained_variance(
    df: DataFrame,
    columns: Sequence[str],
    target_ratio: float,
    box_cox: Sequence[str] = (),
) -> DataFrame:
    """Return each principal component's explained variance ratio and whether it is needed to reach `target_ratio`.

    Uses complete rows only, with every column that is non-constant over them scaled to unit variance.
    The component variances are then the eigenvalues of the correlation matrix.
    """
    pairs = (
        compute_pairwise_correlation(df, columns, box_cox, complete_rows=True)
        .where("r IS NOT NULL")
        .collect()
    )
    index = {
        name: position
        for position, name in enumerate(sorted({pair.feature_a for pair in pairs}))
    }
    matrix = np.zeros((len(index), len(index)))
    for pair in pairs:
        a = index[pair.feature_a]
        b = index[pair.feature_b]
        matrix[a, b] = matrix[b, a] = pair.r
    ratios = np.linalg.eigvalsh(matrix)[::-1] / max(len(index), 1)
    ratios[ratios < _NEGLIGIBLE_RATIO] = 0.0
    cumulative = np.cumsum(ratios)
    cumulative = cumulative / cumulative[-1:]
    n_needed = np.searchsorted(cumulative, target_ratio) + 1
    components = [
        {
            "component": number,
            "variance_share": ratio,
            "cumulative_share": total,
            "needed": bool(number <= n_needed),
        }
        for number, (ratio, total) in enumerate(
            zip(ratios, cumulative, strict=True), start=1
        )
    ]
    schema = (
        "component int, variance_share double, cumulative_share double, needed boolean"
    )
    return create_local_df(df.sparkSession, components, schema)


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry [a, b] describes column a over the rows where both a and b are present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    def merge(self, other: "_Moments") -> "_Moments":
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        weight = other.n / np.maximum(n, 1)
        delta = other.mean - self.mean
        return _Moments(
            n,
            self.mean + delta * weight,
            self.squares + other.squares + self.n * weight * delta * delta,
            self.products + other.products + self.n * weight * delta * delta.T,
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], width: int, complete_rows: bool
) -> Iterator[pa.RecordBatch]:
    empty_moments = _Moments(*np.zeros((4, width, width)))
    total = reduce(
        _Moments.merge,
        (_compute_batch_moments(batch, complete_rows) for batch in batches),
        empty_moments,
    )
    a, b = np.triu_indices(width)
    is_empty = total.n[a, b] == 0
    yield pa.record_batch(
        {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "n": total.n[a, b].astype(np.int64),
            "mean_a": pa.array(total.mean[a, b], mask=is_empty),
            "mean_b": pa.array(total.mean[b, a], mask=is_empty),
            "saa": total.squares[a, b],
            "sbb": total.squares[b, a],
            "sab": total.products[a, b],
        }
    )


def _compute_batch_moments(batch: pa.RecordBatch, complete_rows: bool) -> _Moments:
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    is_valid = np.isfinite(values)
    if complete_rows:
        is_valid &= is_valid.all(axis=0)
    # Shift each column by one of its own values so that constant columns become exactly zero.
    shift = np.take_along_axis(
        np.where(is_valid, values, 0.0), is_valid.argmax(axis=1)[:, None], axis=1
    )
    shifted = np.where(is_valid, values - shift, 0.0)
    mask = is_valid.astype(float)
    n = mask @ mask.T
    sums = shifted @ mask.T
    raw_squares = (shifted * shifted) @ mask.T
    mean = sums / np.maximum(n, 1)
    moments = _Moments(
        n, mean + shift, raw_squares - sums * mean, shifted @ shifted.T - sums * mean.T
    )

    # Recompute pairs that suffered catastrophic cancellation because their values lie far from the shift.
    for a, b in np.argwhere(moments.squares < _CANCELLATION_TOLERANCE * raw_squares):
        pair = values[[a, b]][:, is_valid[a] & is_valid[b]]
        pair_means = pair[:, 0] + (pair - pair[:, :1]).mean(axis=1)
        x, y = pair - pair_means[:, None]
        moments.mean[a, b], moments.squares[a, b] = pair_means[0], x @ x
        moments.products[a, b] = moments.products[b, a] = x @ y
    return moments
