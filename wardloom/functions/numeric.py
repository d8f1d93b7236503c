"""Numeric helpers that treat null, NaN and infinite values as missing.

Functions ending in `_sql` return SQL expression strings. A recipe applies them to dozens of columns,
and one parsed expression per column is much faster to plan than a tree of `Column` calls.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, exp, lit, try_divide, when

BOX_COX_LAMBDA = 0.5

_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_finite_number(value: float | None) -> bool:
    """Check that a Python value is not None and is finite."""
    return value is not None and math.isfinite(value)


def is_finite(value: Column) -> Column:
    """Return true for a finite double, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def finite_sql(value: str) -> str:
    """Build the SQL equivalent of `finite_or_null`."""
    return f"if(abs({value}) < double('inf'), {value}, null)"


def double_sql(value: float | None) -> str:
    """Format a value as a full-precision SQL double literal."""
    if is_finite_number(value):
        return f"({float(value)!r}d)"
    return "double(null)" if value is None else f"double('{value}')"


def box_cox_sql(value: str, power: float | None = BOX_COX_LAMBDA) -> str:
    """Build SQL for the Box-Cox transform, which gives NaN or null for negative values.

    If `power` is None, the value is only cast to double.
    """
    double_expr = f"double({value})"
    if power is None:
        return double_expr
    if power == 0.5:
        return f"((sqrt({double_expr}) - 1d) * 2d)"
    if power == 0:
        return f"ln({double_expr})"
    exponent = double_sql(power)
    return f"if({finite_sql(double_expr)} >= 0d, (pow({double_expr}, {exponent}) - 1d) / {exponent}, null)"


def z_score_sql(value: str, mean: float | None, stddev: float | None) -> str:
    """Build SQL for `(value - mean) / stddev`. Undefined or non-finite results become null."""
    if not stddev:
        return double_sql(None)
    return finite_sql(f"(({value} - {double_sql(mean)}) / {double_sql(stddev)})")


def parse_decimal_sql(text: str) -> str:
    """Build SQL that parses decimal or scientific notation as a finite double. Other input, such as `1d`, gives null."""
    return f"if({text} rlike r'{_DECIMAL}', {finite_sql(f'try_cast({text} AS double)')}, null)"


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def threshold_score(score: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the score is strictly above the threshold, and 0 if it is at or below it."""
    return (score > threshold).cast("int")


def has_no_nulls(array_col: Column | str = "inputs") -> Column:
    """Check that an array of doubles contains no nulls. All non-null elements must be finite.

    When the search value is absent, `array_contains` returns null if the array has nulls and false
    otherwise. Unlike `exists`, it supports code generation.
    """
    return array_contains(array_col, math.inf).isNotNull()
