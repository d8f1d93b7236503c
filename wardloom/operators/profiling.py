"""Column statistics for wide tables.

Columns are unpivoted to long format first, so one small aggregation handles any number of columns
in a single scan, with partial aggregation in each task before the shuffle.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    get,
    inline,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType

from wardloom.functions.numeric import (
    box_cox_sql,
    finite_or_null,
    finite_sql,
    parse_decimal_sql,
)
from wardloom.functions.payloads import (
    prevent_inlining,
    json_type,
    parse_json_object,
    deduplicate_entries,
)
from wardloom.operators.keys import broadcast_if_small
from wardloom.operators.ordering import add_running_totals
from wardloom.schemas import Columns, column_names, quoted
from wardloom.session import create_local_df, materialize, union_all

NUMERIC, CATEGORICAL = "numeric", "categorical"
NOT_AVAILABLE = "n/a"
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# These sketch sizes give a standard error below 1% for distinct counts, and below 0.01% for ranks.
_HLL_BITS = 14
_KLL_SIZE = 16_384
_JSON_KINDS = {
    "n_numbers": "number",
    "n_texts": "text",
    "n_nulls": "null",
    "n_other": "other",
}


def get_column_kinds(df: DataFrame) -> dict[str, str]:
    """Classify each column as `numeric` or `categorical` based on its data type."""
    return {
        field.name: NUMERIC if isinstance(field.dataType, NumericType) else CATEGORICAL
        for field in df.schema
    }


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], sql_type: str, id_exprs: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `position` (the zero-based index in `columns`) and `value`."""
    values = ", ".join(f"CAST({quoted(name)} AS {sql_type})" for name in columns)
    return df.selectExpr(
        *id_exprs,
        f"posexplode(CAST(array({values}) AS array<{sql_type}>)) AS (position, value)",
    )


def column_name_at(columns: Sequence[str], position_col: str = "position") -> Column:
    """Map a position produced by `unpivot_columns` back to its column name."""
    return get(lit(list(columns)).cast("array<string>"), col(position_col))


def fill_missing_feature_stats(
    stats_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a row with `n` = 0 for each feature that has no statistics because the table is empty."""
    features_df = create_local_df(
        stats_df.sparkSession,
        ({"feature": name} for name in features),
        "feature string",
    )
    return features_df.join(stats_df, "feature", "left").fillna(0, ["n"])


def compute_column_moments(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    box_cox_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute each numeric column's count, mean, sample standard deviation and Pearson r with the label.

    Missing values are skipped per column, and the label must never be missing. Columns in
    `box_cox_columns` are transformed first. `varies` indicates whether any of the values used differ;
    `raw_constant` whether the untransformed values are all equal or all missing. Both compare min
    and max, so floating-point error cannot make a constant column appear to have variance.
    """
    needs_box_cox = col("position").isin(
        [index for index, name in enumerate(columns) if name in box_cox_columns]
    )
    long_df = unpivot_columns(
        df, columns, "double", [f"double({quoted(label)}) AS y"]
    ).select(
        "position",
        "y",
        finite_or_null(col("value")).alias("raw"),
        finite_or_null(
            when(needs_box_cox, expr(box_cox_sql("value"))).otherwise(col("value"))
        ).alias("x"),
    )
    moments = long_df.groupBy("position").agg(
        expr("count(*) AS n_rows"),
        expr("count(x) AS n"),
        expr("avg(x) AS mean"),
        expr("stddev_samp(x) AS sd"),
        expr("stddev_samp(if(x IS NULL, null, y)) AS label_sd"),
        expr("covar_samp(x, y) AS covariance"),
        expr("coalesce(min(x) < max(x), false) AS varies"),
        expr(
            "min(if(x IS NULL, null, y)) < max(if(x IS NULL, null, y)) AS label_varies"
        ),
        expr(
            "count(raw) = 0 OR (count(raw) = count(*) AND min(raw) = max(raw)) AS raw_constant"
        ),
    )
    return moments.select(
        column_name_at(columns).alias("feature"),
        "n_rows",
        "n",
        "mean",
        expr("CASE WHEN varies THEN sd WHEN n > 1 THEN 0d END AS sd"),
        finite_or_null(
            expr(
                "if(varies AND label_varies, try_divide(covariance, sd * label_sd), null)"
            )
        ).alias("label_r"),
        "varies",
        "raw_constant",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles.

    Quartiles are linearly interpolated. Spark's `percentile` collects all distinct values of a column
    in one task, so this counts rows per value and locates each rank with a distributed running total.
    """
    value_counts = (
        _unpivot_numeric_columns(df, columns)
        .groupBy("position", "value")
        .agg(count("value").alias("weight"))
    )
    ranked_df = add_running_totals(
        value_counts, ["value"], {"end_rank": col("weight")}, by=["position"]
    )
    totals = ranked_df.groupBy("position").agg(
        expr("sum(weight) AS n"),
        expr(
            "if(min(value) = max(value), min(value), try_divide(sum(value * weight), sum(weight))) AS mean"
        ),
    )

    def value_at_rank(rank: Column) -> Column:
        return F.max(
            when(
                (expr("end_rank - weight") <= rank) & (rank < col("end_rank")),
                col("value"),
            )
        )

    def quantile(probability: float) -> Column:
        rank = (col("n") - 1) * probability
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + (upper - lower) * (rank - floor(rank))

    summary = (
        ranked_df.join(
            broadcast(totals), "position"
        )  # Safe to broadcast: one row per column.
        .groupBy("position", "n", "mean")
        .agg(
            expr(
                "if(n > 1, sqrt(sum(weight * pow(value - mean, 2)) / (n - 1)), null) AS sd"
            ),
            F.min("value").alias("min_value"),
            *(
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )
    stats_df = summary.select(
        column_name_at(columns).alias("feature"),
        "n",
        "mean",
        "sd",
        "min_value",
        *QUARTILES,
        "max_value",
    )
    return fill_missing_feature_stats(stats_df, columns)


def describe_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact count, min and max, plus KLL sketch quartiles with a rank error well below 0.1%."""

    def build_agg_exprs(value: str) -> dict[str, str]:
        sketch = f"kll_sketch_agg_double({value}, {_KLL_SIZE})"
        return {
            "n": f"count({value})",
            "min_value": f"min({value})",
            "max_value": f"max({value})",
            "sketch": sketch,
        }

    value_exprs = {name: finite_sql(f"double({quoted(name)})") for name in columns}
    quartiles = (
        f"if(n > 0, kll_sketch_get_quantile_double(sketch, {probability}d), null) AS {name}"
        for name, probability in QUARTILES.items()
    )
    sketches = _sketch_columns(df, value_exprs, build_agg_exprs)
    return sketches.selectExpr(
        "name AS feature", "n", "min_value", *quartiles, "max_value"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's kind, missing count and exact distinct count, treating missing as one distinct value."""
    profile = union_all(
        long_df.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            expr("sum(if(value IS NULL, count, 0)) AS n_missing"),
            count("*").alias("n_distinct"),
        )
        .select(column_name_at(columns).alias("column_name"), "n_missing", "n_distinct")
        for columns, long_df in _unpivot_by_type(df)
    )
    return _fill_missing_column_counts(df, profile).withColumn(
        "is_constant", col("n_distinct") == 1
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact missing count and HyperLogLog distinct count, treating missing as one distinct value."""

    def build_hash_expr(name: str, sql_type: str) -> str:
        value = (
            finite_sql(quoted(name))
            if sql_type in ("double", "float")
            else quoted(name)
        )
        return f"if({value} IS NULL, null, xxhash64({quoted(name)}))"

    def build_agg_exprs(value: str) -> dict[str, str]:
        return {
            "n_missing": f"count(*) - count({value})",
            "sketch": f"hll_sketch_agg({value}, {_HLL_BITS})",
        }

    return _sketch_columns(
        df,
        {name: build_hash_expr(name, sql_type) for name, sql_type in df.dtypes},
        build_agg_exprs,
    ).selectExpr(
        "name AS column_name",
        "n_missing",
        "hll_sketch_estimate(sketch) + least(n_missing, 1) AS approx_distinct",
    )


def compute_class_balance(
    df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each class's row count, proportion and rank by descending frequency. Null counts as a class."""
    counts = df.groupBy(*by, label).agg(count("*").alias("n_rows"))
    group_window = Window.partitionBy(*by)
    return counts.select(
        "*",
        (col("n_rows") / F.sum("n_rows").over(group_window)).alias("class_share"),
        row_number()
        .over(group_window.orderBy(desc("n_rows"), label))
        .alias("class_rank"),
    )


def discover_schema(df: DataFrame, json_col: str, by: str) -> DataFrame:
    """Count the occurrences of each JSON type per group and top-level key of the objects in `json_col`."""
    type_counts = materialize(_count_types(df, json_col, [by]))
    totals = type_counts.where("json_key IS NULL").select(
        by, col("n").alias("n_objects")
    )
    is_numeric = expr("n_numbers > 0 AND n_texts = 0 AND n_other = 0")
    return (
        type_counts.where("json_key IS NOT NULL")
        .join(broadcast_if_small(totals), by)
        .select(
            by,
            "json_key",
            when(is_numeric, NUMERIC).otherwise(CATEGORICAL).alias("kind"),
            *_JSON_KINDS,
            expr("n_objects - n AS n_absent"),
        )
    )


def discover_features(
    df: DataFrame, json_col: str, excluded_keys: Collection[str] = ()
) -> Columns:
    """Infer a column for each top-level key of the JSON objects in `json_col`, shortest key first.

    The type is `double` if the key has at least one number and all other values are null or `n/a`, else `string`.
    """
    type_counts = _count_types(df, json_col, []).where(
        col("json_key").isNotNull() & ~col("json_key").isin(list(excluded_keys))
    )
    is_numeric = expr("n_numbers > 0 AND n_numbers + n_nulls + n_unavailable = n")
    is_numeric_by_key = dict(type_counts.select("json_key", is_numeric).collect())
    sorted_keys = sorted(is_numeric_by_key, key=lambda key: (len(key.encode()), key))
    types = ("double" if is_numeric_by_key[key] else "string" for key in sorted_keys)
    return dict(zip(column_names(sorted_keys), types, strict=True))


def infer_types(raw_df: DataFrame, columns: Sequence[str]) -> Columns:
    """Infer each string column's narrowest type (`bigint`, `double` or `string`), ignoring empty and `n/a` values."""
    if not columns:
        return {}
    long_df = unpivot_columns(raw_df, columns, "string").where(
        ~col("value").isin("", NOT_AVAILABLE)
    )
    # Check for a decimal point first: a failed cast throws inside Spark, which is far more expensive.
    needs_double = "contains(value, '.') OR try_cast(value AS bigint) IS NULL"
    type_rank = (
        f"if({parse_decimal_sql('trim(value)')} IS NULL, 2, int({needs_double}))"
    )
    max_type_ranks = dict(
        long_df.groupBy("position").agg(F.max(expr(type_rank))).collect()
    )
    return {
        name: ("bigint", "double", "string")[max_type_ranks.get(position, 0)]
        for position, name in enumerate(columns)
    }


def _count_types(df: DataFrame, json_col: str, by: Sequence[str]) -> DataFrame:
    """Count value types per `json_key`. The null-key row holds the object count, computed in the same pass."""
    objects = df.select(
        *by, prevent_inlining(parse_json_object(json_col)).alias("object")
    )
    entries = objects.select(
        *by, inline(array_append(deduplicate_entries(col("object")), None))
    )
    typed_entries = entries.select(
        *by,
        col("key").alias("json_key"),
        "value",
        json_type(col("value")).alias("kind"),
    )
    return typed_entries.groupBy(*by, "json_key").agg(
        count("*").alias("n"),
        *(
            count_if(col("kind") == kind).alias(name)
            for name, kind in _JSON_KINDS.items()
        ),
        count_if(
            (col("kind") == "text") & (col("value").cast("string") == NOT_AVAILABLE)
        ).alias("n_unavailable"),
    )


def _sketch_columns(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    build_agg_exprs: Callable[[str], dict[str, str]],
) -> DataFrame:
    """Aggregate each expression in `value_exprs`, returning one row per `name`.

    Sketches are objects outside Spark's generated code, and looking one up per value would cost more
    than updating it. The aggregation therefore runs in wide format and only the result is unpivoted.
    """
    struct_exprs = (
        f"struct({', '.join(f'{aggregate} AS {field}' for field, aggregate in build_agg_exprs(f'x{index}').items())})"
        for index in range(len(value_exprs))
    )
    wide_df = df.selectExpr(
        *(f"{value} AS x{index}" for index, value in enumerate(value_exprs.values()))
    )
    summaries = wide_df.selectExpr(
        f"array({', '.join(struct_exprs)}) AS summaries"
    ).selectExpr("posexplode(summaries)")
    return summaries.select(
        column_name_at(list(value_exprs), "pos").alias("name"), "col.*"
    )


def _unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_columns(df, columns, "double").selectExpr(
        "position", f"{finite_sql('value')} AS value"
    )


def _unpivot_by_type(df: DataFrame) -> list[tuple[list[str], DataFrame]]:
    """Unpivot columns into up to three DataFrames by type, so large integers are never compared as doubles."""
    columns_by_type: dict[str, list[str]] = {}
    for field in df.schema:
        if isinstance(field.dataType, DoubleType | FloatType):
            sql_type = "double"
        else:
            sql_type = (
                "bigint" if isinstance(field.dataType, IntegralType) else "string"
            )
        columns_by_type.setdefault(sql_type, []).append(field.name)
    return [
        (
            columns,
            (
                _unpivot_numeric_columns(df, columns)
                if sql_type == "double"
                else unpivot_columns(df, columns, sql_type)
            ),
        )
        for sql_type, columns in columns_by_type.items()
    ]


def _fill_missing_column_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each column's kind, and fill the counts with zero if the table is empty."""
    kind_rows = [
        {"column_name": name, "kind": kind}
        for name, kind in get_column_kinds(df).items()
    ]
    kinds_df = create_local_df(
        df.sparkSession, kind_rows, "column_name string, kind string"
    )
    return kinds_df.join(counts, "column_name", "left").fillna(0)
