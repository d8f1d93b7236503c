"""Recipe fitting: encode categorical columns, compute feature statistics and select features."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from wardloom.functions.numeric import BOX_COX_LAMBDA, box_cox_sql, finite_sql
from wardloom.operators.correlation import find_collinear_columns
from wardloom.operators.ordering import add_row_numbers
from wardloom.operators.profiling import (
    CATEGORICAL,
    NUMERIC,
    unpivot_columns,
    get_column_kinds,
    compute_column_moments,
    column_name_at,
)
from wardloom.operators.recipes import (
    DROPPED,
    FeatureTransform,
    Recipe,
    with_ordinal_code,
)
from wardloom.schemas import get_source_key, quoted
from wardloom.session import create_local_df, new_scratch_path

# Maximum number of categories, across all vocabularies, to store inline in the recipe.
LISTED_CATEGORIES = 50_000

FIT_REPORT_SCHEMA = """
    feature string, kind string, mean double, sd double, n_categories int, label_r double,
    drop_reason string, input_position int"""

_EMPTY_STATS = Row(
    n_rows=0, n=0, mean=None, sd=None, label_r=None, varies=False, raw_constant=True
)


class ConstantCriterion(Enum):
    """Criterion for treating a feature as constant."""

    RAW_VALUES = auto()
    """All raw values are equal, or all are missing. A single value mixed with missing values is not constant."""

    PREPARED_VALUES = auto()
    """Fewer than two distinct numeric values or category codes remain after preprocessing."""


@dataclass(frozen=True)
class RecipeRules:
    """Feature selection rules, and whether to Box-Cox transform numeric features first.

    A feature is dropped for the first reason that applies: `text` if it is categorical, `incomplete` if
    any value is missing, `constant`, `weak` if its |r| with the label is at most `min_label_r`, and
    `collinear` if its |r| with any later feature is above `max_pair_r`. All checks are disabled by default.
    """

    box_cox: bool = False
    drop_text: bool = False
    drop_incomplete_columns: bool = False
    constant: ConstantCriterion | None = None
    min_label_r: float | None = None
    undefined_r_is_weak: bool = False
    max_pair_r: float | None = None
    drop_incomplete_rows: bool = False


@dataclass(frozen=True)
class RecipeFit:
    """A fitted recipe with its per-feature statistics and selection results."""

    recipe: Recipe
    rules: RecipeRules
    n_rows: int
    findings: list[dict[str, Any]]

    @property
    def dropped(self) -> dict[str, str]:
        """Mapping from each dropped feature to its drop reason."""
        return {
            finding["feature"]: finding["drop_reason"]
            for finding in self.findings
            if finding["drop_reason"]
        }

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row of statistics per feature, including dropped features."""
        return create_local_df(spark, self.findings, FIT_REPORT_SCHEMA)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add `inputs`, first dropping rows missing a selected numeric feature if `drop_incomplete_rows` is set."""
        if self.rules.drop_incomplete_rows:
            numeric_specs = [
                spec for spec in self.recipe.inputs if spec.kind == NUMERIC
            ]
            exprs = (
                finite_sql(box_cox_sql(quoted(spec.feature), spec.boxcox_lambda))
                for spec in numeric_specs
            )
            df = df.where(
                " AND ".join(["true", *(f"{expr} IS NOT NULL" for expr in exprs)])
            )
        return self.recipe.apply(df)


def fit_recipe(
    df: DataFrame,
    features: Sequence[str],
    rules: RecipeRules,
    code_folder: str | None = None,
) -> RecipeFit:
    """Fit a recipe on records with a `label`, which may be null only if the rules do not use it.

    Runs one scan for the vocabularies, one for all statistics and one for collinearity. Only one row
    per feature or category is collected to the driver. Vocabularies too large to collect are written
    under `code_folder`, which defaults to a path in the shared scratch space.
    """
    kinds = get_column_kinds(df)
    profiled_cols = [
        name for name in features if kinds[name] == NUMERIC or not rules.drop_text
    ]
    transforms = _fit_vocabularies(
        df, [name for name in profiled_cols if kinds[name] == CATEGORICAL], code_folder
    )
    for transform in transforms.values():
        df, code = with_ordinal_code(df, transform)
        df = df.withColumn(transform.feature, code)

    box_cox_cols = [
        name for name in features if rules.box_cox and kinds[name] == NUMERIC
    ]
    moments = {
        row.feature: row
        for row in compute_column_moments(
            df, profiled_cols, "label", box_cox_cols
        ).collect()
    }
    collinear_cols = set()
    if rules.max_pair_r is not None and profiled_cols:
        collinear_cols = find_collinear_columns(
            df, profiled_cols, rules.max_pair_r, box_cox_cols
        )

    findings, n_inputs = [], 0
    for name in features:
        stats = moments.get(name, _EMPTY_STATS)
        reason = (
            _get_drop_reason(stats, rules, name in collinear_cols)
            if name in profiled_cols
            else "text"
        )
        finding = {
            "feature": get_source_key(name),
            "kind": kinds[name],
            "label_r": stats.label_r,
            "drop_reason": reason,
        }
        if kinds[name] == NUMERIC:
            transforms[name] = FeatureTransform(
                name,
                NUMERIC,
                BOX_COX_LAMBDA if rules.box_cox else None,
                stats.mean,
                stats.sd,
            )
            finding.update(mean=stats.mean, sd=stats.sd)
        elif name in profiled_cols:
            finding.update(n_categories=transforms[name].n_categories)
        if reason:
            transforms[name] = FeatureTransform(name, DROPPED)
        else:
            n_inputs += 1
            finding.update(input_position=n_inputs)
        findings.append(finding)
    n_rows = next(iter(moments.values())).n_rows if moments else df.count()
    return RecipeFit(
        Recipe(tuple(transforms[name] for name in features)), rules, n_rows, findings
    )


def build_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's categories with row counts and 0-based ordinal codes in code-point order, nulls last."""
    counts = unpivot_columns(df, columns, "string").groupBy("position", "value").count()
    return add_row_numbers(
        counts, [asc_nulls_last("value")], "place", by=["position"]
    ).select(
        column_name_at(columns).alias("feature"),
        (col("place") - 1).alias("code"),
        col("value").alias("category"),
        col("count").alias("n_rows"),
    )


def filter_complete_records(
    df: DataFrame, features: Sequence[str], non_negative: bool = False
) -> DataFrame:
    """Drop rows with a null or non-finite feature, and with a negative one if `non_negative` is set."""
    kinds = get_column_kinds(df)
    dtypes = dict(df.dtypes)
    conditions = [f"{quoted(name)} IS NOT NULL" for name in features]
    conditions += [
        f"abs({quoted(name)}) < double('inf')"
        for name in features
        if dtypes[name] in ("double", "float")
    ]
    conditions += [
        f"{quoted(name)} >= 0"
        for name in features
        if non_negative and kinds[name] == NUMERIC
    ]
    return df.where(" AND ".join(["true", *conditions]))


def _fit_vocabularies(
    df: DataFrame, columns: Sequence[str], code_folder: str | None
) -> dict[str, FeatureTransform]:
    if not columns:
        return {}
    distinct_values = (
        unpivot_columns(df, columns, "string").where("value IS NOT NULL").distinct()
    )
    collected = distinct_values.limit(LISTED_CATEGORIES + 1).collect()
    if len(collected) <= LISTED_CATEGORIES:
        return {
            name: FeatureTransform(
                name,
                CATEGORICAL,
                categories=sorted(
                    row.value for row in collected if row.position == index
                ),
            )
            for index, name in enumerate(columns)
        }

    folder = code_folder or new_scratch_path(df.sparkSession, "codes")
    codes = build_category_codes(df, columns).where("category IS NOT NULL")
    transforms = {}
    for index, name in enumerate(columns):
        table = codes.where(col("feature") == name).select("category", "code", "n_rows")
        path = f"{folder}/{index}"
        table.write.parquet(path)
        transforms[name] = FeatureTransform(
            name, CATEGORICAL, code_table=path, code_table_size=table.count()
        )
    return transforms


def _get_drop_reason(stats: Row, rules: RecipeRules, is_collinear: bool) -> str | None:
    if rules.drop_incomplete_columns and stats.n < stats.n_rows:
        return "incomplete"
    if rules.constant is ConstantCriterion.RAW_VALUES and stats.raw_constant:
        return "constant"
    if rules.constant is ConstantCriterion.PREPARED_VALUES and not stats.varies:
        return "constant"
    if rules.min_label_r is not None:
        is_weak = (
            rules.undefined_r_is_weak
            if stats.label_r is None
            else abs(stats.label_r) <= rules.min_label_r
        )
        if is_weak:
            return "weak"
    return "collinear" if is_collinear else None
