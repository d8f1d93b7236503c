"""Queries over dataset versions and the model registry. Neither table grows with the record count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from wardloom.functions.identity import serving_name
from wardloom.functions.numeric import finite_or_null
from wardloom.operators.keys import take_first_per_key
from wardloom.use_cases import UseCase, lookup_by_use_case


def filter_by_use_case(df: DataFrame, *use_cases: UseCase) -> DataFrame:
    """Filter any DataFrame with a `use_case` column to the given use cases."""
    return df.where(col("use_case").isin([use_case.name for use_case in use_cases]))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the highest dataset version for each use case, regardless of timestamps."""
    return take_first_per_key(versions, ["use_case"], [desc("data_version")])


def get_next_version(versions: DataFrame, use_case: UseCase) -> int:
    """Return the use case's highest version plus one, or 1 if it has no versions."""
    return (
        filter_by_use_case(versions, use_case).agg(F.max("data_version")).first()[0]
        or 0
    ) + 1


def get_active_entries(registry: DataFrame) -> DataFrame:
    """Return the active entry for each use case, breaking ties by version descending, then name ascending."""
    return take_first_per_key(
        registry.where("in_use"), ["use_case"], [desc("data_version"), "model_name"]
    )


def get_first_results(registry: DataFrame) -> DataFrame:
    """Return the earliest row per use case and model name, with the group's row count as `n_results`."""
    key_columns = ["use_case", "model_name"]
    counted_df = registry.withColumn(
        "n_results", count("*").over(Window.partitionBy(*key_columns))
    )
    return take_first_per_key(
        counted_df, key_columns, [asc_nulls_last("created_at"), "data_version"]
    )


def apply_promotion(registry: DataFrame, use_cases: Sequence[UseCase]) -> DataFrame:
    """Promote the best model for each of `use_cases` and return the full registry.

    If the best model passes its quality gate, it becomes the only active model; otherwise nothing changes.
    Ties are broken by version descending, then name ascending. A model without a score is never promoted.
    Adds `score`, `is_best`, `gate_passed`, `was_in_use` and `serving_name`.
    """
    use_case_window = Window.partitionBy("use_case")
    is_latest = col("data_version") == F.max("data_version").over(use_case_window)
    is_eligible = is_latest | ~lookup_by_use_case(
        use_cases, lambda use_case: use_case.gate.newest_version_only
    )
    metric = finite_or_null(
        lookup_by_use_case(use_cases, lambda use_case: col(use_case.gate.metric))
    )
    min_score = lookup_by_use_case(use_cases, lambda use_case: use_case.gate.floor)
    suffix = lookup_by_use_case(use_cases, lambda use_case: use_case.serving_suffix)
    rank = row_number().over(
        use_case_window.orderBy(desc("score"), desc("data_version"), "model_name")
    )
    evaluated_df = registry.withColumn("score", when(is_eligible, metric)).withColumns(
        {
            "is_best": (rank == 1) & col("score").isNotNull(),
            "gate_passed": coalesce(
                F.max("score").over(use_case_window) >= min_score, lit(False)
            ),
            "was_in_use": coalesce("in_use", lit(False)),
        }
    )
    serving_name_expr = serving_name(col("model_name"), col("data_version"), suffix)
    updated_df = evaluated_df.withColumn(
        "in_use", expr("if(gate_passed, is_best, was_in_use)")
    )
    return updated_df.withColumn("serving_name", when(col("in_use"), serving_name_expr))
