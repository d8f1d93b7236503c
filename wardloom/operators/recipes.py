"""Recipes: fitted preprocessing stored as plain data and applied identically in batch and streaming."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    lit,
    nullif,
    struct,
    try_element_at,
    when,
)

from wardloom.functions.numeric import box_cox_sql, z_score_sql
from wardloom.operators.profiling import CATEGORICAL, NUMERIC
from wardloom.schemas import quoted
from wardloom.session import create_local_df

DROPPED = "dropped"
CODE_TABLE_SCHEMA = "category string, code bigint, n_rows bigint"

# Vocabularies up to this size are inlined as an array literal; larger ones are looked up with a join.
INLINE_CATEGORIES = 512
FREQUENT_CATEGORIES = 128


@dataclass(frozen=True)
class FeatureTransform:
    """Fitted parameters for transforming one feature into a model input.

    Numeric features are Box-Cox transformed if `boxcox_lambda` is set, then z-scored. Categorical
    features are encoded as their index in `categories`; unseen or null values get the next unused code.
    A vocabulary too large for a version row is stored in the Parquet directory `code_table` instead.
    """

    feature: str
    kind: str
    boxcox_lambda: float | None = None
    mean: float | None = None
    sd: float | None = None
    categories: list[str] | None = None
    code_table: str | None = None
    code_table_size: int | None = None

    @property
    def n_categories(self) -> int:
        return self.code_table_size or len(self.categories or ())

    def codes(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame of `category`, `code` and `n_rows` (set only for code tables)."""
        if self.code_table:
            return spark.read.schema(CODE_TABLE_SCHEMA).parquet(self.code_table)
        code_by_category: dict[str, int] = {}
        for code, category in enumerate(self.categories or ()):
            code_by_category.setdefault(category, code)
        return create_local_df(
            spark,
            (
                {"category": text, "code": code}
                for text, code in code_by_category.items()
            ),
            CODE_TABLE_SCHEMA,
        )


@dataclass(frozen=True)
class Recipe:
    """The transforms for all features, in model input order."""

    factors: tuple[FeatureTransform, ...]

    @classmethod
    def from_dicts(cls, factors: Iterable[Mapping[str, Any] | None]) -> "Recipe":
        """Deserialize a recipe from a version row or a saved model."""
        return cls(
            tuple(
                FeatureTransform(**params) for params in factors if params is not None
            )
        )

    def to_dicts(self) -> list[dict[str, Any]]:
        """Serialize the recipe for storage."""
        return [asdict(transform) for transform in self.factors]

    @property
    def inputs(self) -> list[FeatureTransform]:
        """The transforms that produce a model input."""
        return [
            transform
            for transform in self.factors
            if transform.kind in (NUMERIC, CATEGORICAL)
        ]

    @property
    def input_names(self) -> list[str]:
        return [transform.feature for transform in self.inputs]

    @property
    def source_columns(self) -> dict[str, str]:
        """The raw columns that the recipe reads, with their types."""
        return {
            transform.feature: "double" if transform.kind == NUMERIC else "string"
            for transform in self.inputs
        }

    def without_flat_inputs(self) -> "Recipe":
        """Drop numeric inputs with zero or undefined variance, whose z-score would be null in every row."""
        constant_inputs = [
            transform
            for transform in self.inputs
            if transform.kind == NUMERIC and not transform.sd
        ]
        return Recipe(
            tuple(
                (
                    FeatureTransform(transform.feature, DROPPED)
                    if transform in constant_inputs
                    else transform
                )
                for transform in self.factors
            )
        )

    def with_codes_under(self, spark: SparkSession, folder: str) -> "Recipe":
        """Copy every code table into `folder` and return a self-contained recipe that references the copies."""
        transforms = list(self.factors)
        for index, transform in enumerate(transforms):
            if transform.code_table:
                transform.codes(spark).write.parquet(f"{folder}/{index}")
                transforms[index] = replace(transform, code_table=f"{folder}/{index}")
        return Recipe(tuple(transforms))

    def apply(self, df: DataFrame, output: str = "inputs") -> DataFrame:
        """Add an array of model inputs, with null elements for missing inputs. Rows are transformed independently."""
        joined_df, input_exprs = df, []
        for transform in self.inputs:
            if transform.kind == NUMERIC:
                value_sql = box_cox_sql(
                    quoted(transform.feature), transform.boxcox_lambda
                )
                input_exprs.append(
                    expr(z_score_sql(value_sql, transform.mean, transform.sd))
                )
            else:
                joined_df, code = with_ordinal_code(joined_df, transform)
                input_exprs.append(code)
        inputs = array(*input_exprs).cast("array<double>")
        return joined_df.withColumn(output, inputs).drop(
            *(set(joined_df.columns) - set(df.columns))
        )

    def named_inputs(self) -> list[Column]:
        """Expand the `inputs` array into one column per feature."""
        return [
            expr(f"inputs[{index}] AS {quoted(name)}")
            for index, name in enumerate(self.input_names)
        ]

    def assembled_inputs(self) -> Column:
        """Assemble the `inputs` array from already preprocessed feature columns."""
        return expr(
            f"CAST(array({', '.join(map(quoted, self.input_names))}) AS array<double>)"
        )


def with_ordinal_code(
    df: DataFrame, transform: FeatureTransform
) -> tuple[DataFrame, Column]:
    """Ordinal-encode a categorical feature, returning a DataFrame and the code expression to evaluate on it.

    A vocabulary stored in the recipe is bounded, so it can be broadcast. A code table can be any size.
    """
    text = col(quoted(transform.feature)).cast("string")
    code_col = f"_code_{len(df.columns)}"
    if transform.code_table:
        df = _join_code_table(df, text, transform.codes(df.sparkSession), code_col)
        code = col(code_col)
    elif transform.n_categories > INLINE_CATEGORIES:
        codes = transform.codes(df.sparkSession).selectExpr(
            "category AS _category", f"code AS {code_col}"
        )
        df = df.join(broadcast(codes), text == col("_category"), "left").drop(
            "_category"
        )
        code = col(code_col)
    else:
        categories = from_json(
            lit(json.dumps(transform.categories or [])), "array<string>"
        )
        code = nullif(array_position(categories, text), lit(0)) - 1
    return df, coalesce(code, lit(transform.n_categories)).cast("double")


def _join_code_table(
    df: DataFrame, text: Column, codes: DataFrame, name: str
) -> DataFrame:
    """Join the code table, salting hot and null keys to avoid skew. Hot keys are resolved from a map literal."""
    hot_key_codes = dict(
        codes.orderBy(desc("n_rows"), "code")
        .select("category", "code")
        .take(FREQUENT_CATEGORIES)
    )
    inline_code = try_element_at(
        from_json(lit(json.dumps(hot_key_codes)), "map<string, bigint>"), text
    )
    salt_columns = [
        quoted(column)
        for column, sql_type in df.dtypes
        if sql_type in ("string", "int", "bigint", "double")
    ]
    salt = when(
        text.isNull() | inline_code.isNotNull(), F.hash(text, *salt_columns)
    ).otherwise(0)
    lookup_df = codes.select(
        struct("category", lit(0).alias("salt")).alias("_key"), col("code").alias(name)
    )
    joined_df = df.join(
        lookup_df,
        struct(text.alias("category"), salt.alias("salt")) == col("_key"),
        "left",
    )
    return joined_df.withColumn(name, coalesce(inline_code, name)).drop("_key")
