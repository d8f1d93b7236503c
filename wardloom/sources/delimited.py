"""Read comma- or pipe-delimited files, tracking the position of every line."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, struct, to_csv, when

from wardloom.functions.numeric import parse_decimal_sql
from wardloom.operators.ordering import number_presorted_rows_except
from wardloom.operators.profiling import NOT_AVAILABLE, infer_types
from wardloom.schemas import Columns, column_names, to_ddl, quoted

# RFC 4180 quoting. Backslashes and leading or trailing whitespace are literal text.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Lowercase tokens treated as null in numeric columns.
_NUMERIC_NULL_VALUES = (
    "",
    "-",
    "?",
    "na",
    NOT_AVAILABLE,
    "nan",
    "none",
    "null",
    "inf",
    "-inf",
    "infinity",
    "-infinity",
)
_FILE_SPLIT_COLUMNS = ("file_path", "file_block_start")

Paths = str | Sequence[str]


def read_delimited(
    spark: SparkSession,
    path: Paths,
    types: Columns | None = None,
    separator: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read delimited files with a header, lowercasing the column names.

    `types` maps lowercased names to SQL types. Other column types are inferred in an extra pass. A
    line with the wrong number of fields, or with a value that cannot be cast, gets a `reason` and
    keeps its text in `line`. The read fails if a file's header differs from the first file's.
    `multiline` allows line breaks inside quotes, but makes the files unsplittable.
    """
    options = {**CSV_DIALECT, "sep": separator, "multiLine": multiline}
    types = types or {}
    names = normalize_names(_read_raw_header(spark, path, options) or list(types))
    return _read_lines(
        spark, path, names, types, {**options, "header": True, "enforceSchema": False}
    )


def read_with_names_file(
    spark: SparkSession,
    path: Paths,
    names_path: str,
    label_col: str,
    types: Columns,
    multiline: bool = False,
) -> DataFrame:
    """Read headerless CSV files whose last field is `label_col`. Otherwise behaves like `read_delimited`.

    The first line of the names file is skipped. It is followed by a `name: kind` line for each non-label field.
    """
    names_text = spark.read.text(names_path, wholetext=True).first().value
    feature_names = [
        line.partition(":")[0].strip()
        for line in names_text.splitlines()[1:]
        if line.strip()
    ]
    names = normalize_names([*feature_names, label_col])
    return _read_lines(
        spark,
        path,
        names,
        {names[-1]: "string", **types},
        {**CSV_DIALECT, "multiLine": multiline},
    )


def add_line_numbers(lines_df: DataFrame, output_col: str) -> DataFrame:
    """Number the lines without a `reason` from 1, continuing across files in path order.

    Rejected lines are kept with a null number. The files are parsed only once, even if the result is reused.
    """
    is_rejected = isnotnull("reason") if "reason" in lines_df.columns else lit(False)
    return number_presorted_rows_except(
        lines_df, _FILE_SPLIT_COLUMNS, output_col, is_rejected
    ).drop(*_FILE_SPLIT_COLUMNS)


def normalize_names(names: Sequence[str]) -> list[str]:
    """Lowercase the column names, raising `ValueError` if any collide."""
    lowercase_names = [name.lower() for name in names]
    if collisions := sorted(
        name for name, count in Counter(lowercase_names).items() if count > 1
    ):
        raise ValueError(f"Column names collide in lower case: {', '.join(collisions)}")
    return lowercase_names


def _read_raw_header(spark: SparkSession, path: Paths, options: dict) -> list[str]:
    """Read the header as a data row, because Spark's header handling would rename duplicate columns."""
    header_row = spark.read.options(**options).csv(path).first()
    return [name or f"_c{index}" for index, name in enumerate(header_row or ())]


def _read_lines(
    spark: SparkSession,
    path: Paths,
    names: Sequence[str],
    declared_types: Columns,
    options: dict,
) -> DataFrame:
    """Read fields as strings and cast each explicitly, because Spark would silently null invalid values."""
    undeclared_cols = [name for name in names if name not in declared_types]
    rename_map = dict(zip(undeclared_cols, column_names(undeclared_cols), strict=True))
    reader = spark.read.options(**options, columnNameOfCorruptRecord="_ragged")
    raw_df = reader.csv(
        path, to_ddl(dict.fromkeys([*names, "_ragged"], "string"))
    ).selectExpr(
        *(f"{quoted(name)} AS {quoted(rename_map.get(name, name))}" for name in names),
        *(f"_metadata.{name}" for name in _FILE_SPLIT_COLUMNS),
        "_ragged",
    )
    resolved_types = {
        **declared_types,
        **infer_types(raw_df.where("_ragged IS NULL"), list(rename_map.values())),
    }
    types = {
        quoted(name): resolved_types[name] for name in raw_df.columns[: len(names)]
    }
    cast_aliases = {name: f"_value{index}" for index, name in enumerate(types)}
    numeric_cols = [name for name, sql_type in types.items() if sql_type != "string"]
    cast_failures = (
        expr(
            f"{cast_aliases[name]} IS NULL AND lower(trim({name})) NOT IN {_NUMERIC_NULL_VALUES}"
        )
        for name in numeric_cols
    )
    reason = coalesce(
        when(isnotnull("_ragged"), f"does not have {len(names)} fields"),
        *(
            when(cast_failed, f"{name} is no {types[name]}")
            for name, cast_failed in zip(numeric_cols, cast_failures, strict=True)
        ),
    )
    line = coalesce(
        "_ragged",
        to_csv(struct(*types), {**CSV_DIALECT, "sep": options.get("sep", ",")}),
    )
    cast_df = raw_df.selectExpr(
        "*",
        *(
            f"{_build_cast_expr(name, sql_type)} AS {cast_aliases[name]}"
            for name, sql_type in types.items()
        ),
    )
    validated_df = cast_df.withColumn("reason", reason)
    output_cols = (expr(f"{cast_aliases[name]} AS {name}") for name in types)
    return validated_df.select(
        *output_cols,
        *_FILE_SPLIT_COLUMNS,
        when(isnotnull("reason"), line).alias("line"),
        "reason",
    )


def _build_cast_expr(column: str, sql_type: str) -> str:
    """Build the SQL that casts `column` to `sql_type`. Integer types also accept values such as `3.0` or `1e3`."""
    double_expr = parse_decimal_sql(f"trim({column})")
    if sql_type == "double":
        return double_expr
    integer_expr = (
        f"if({double_expr} = rint({double_expr}), try_cast({double_expr} AS {sql_type}), null)"
        if "int" in sql_type
        else "null"
    )
    return f"coalesce(try_cast({column} AS {sql_type}), {integer_expr})"
