"""Profile and preprocess raw records for exploratory data analysis."""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wardloom.operators import correlation, fitting, profiling, sampling
from wardloom.operators.fitting import (
    ConstantCriterion,
    RecipeFit,
    RecipeRules,
    fit_recipe,
)
from wardloom.operators.review import filter_labelled
from wardloom.schemas import CONNECTION_RECORD, to_ddl
from wardloom.session import run_concurrently, union_all
from wardloom.sources.exports import ExportReader
from wardloom.sources.workspace import Workspace
from wardloom.use_cases import INTRUSION, MALWARE, PHISHING

log = logging.getLogger(__name__)

VARIANCE_TARGET = 0.96
SAMPLE_SIZE = 1000

# Preprocessing rules that ensure every retained input has non-zero variance.
MATRIX_RULES = {
    "connections": RecipeRules(
        box_cox=True,
        drop_incomplete_columns=True,
        constant=ConstantCriterion.PREPARED_VALUES,
        min_label_r=0.05,
    ),
    "executables": MALWARE.rules,
    "url_scans": replace(
        PHISHING.rules,
        constant=ConstantCriterion.PREPARED_VALUES,
        undefined_r_is_weak=True,
    ),
}

RAW_TABLES = {"connections": INTRUSION, "executables": MALWARE, "url_scans": PHISHING}

_NUMERIC_CONNECTION_FEATURES = [
    name for name, sql_type in INTRUSION.features.items() if sql_type != "string"
]


def describe_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each numeric connection feature."""
    return profiling.describe(
        ExportReader(spark, data_dir).read("connections"), _NUMERIC_CONNECTION_FEATURES
    )


def describe_connections_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric connection features in one pass, using approximate quartiles with bounded rank error."""
    return profiling.describe_approx(
        ExportReader(spark, data_dir).read("connections"), _NUMERIC_CONNECTION_FEATURES
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, missing value count and exact distinct count of each raw column."""
    return _profile_raw_tables(ExportReader(spark, data_dir), profiling.profile_columns)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column, shuffling only sketches."""
    return _profile_raw_tables(
        ExportReader(spark, data_dir), profiling.approx_distinct_counts
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of each use case's labelled records."""
    labelled_df = filter_labelled(ExportReader(spark, data_dir).read("feature_store"))
    return profiling.compute_class_balance(labelled_df, "outcome", by=["use_case"])


def raw_target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each attack name or status in the raw tables, including misspelt and null values."""
    exports = ExportReader(spark, data_dir)
    targets = union_all(
        exports.read(name).selectExpr(
            f"'{name}' AS table_name", f"string({use_case.target}) AS target"
        )
        for name, use_case in RAW_TABLES.items()
    )
    return profiling.compute_class_balance(targets, "target", by=["table_name"])


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL scan feature's correlation with the label and flag those above the selection threshold."""
    features = list(PHISHING.features)
    moments = profiling.compute_column_moments(
        read_labelled_raw(spark, data_dir, "url_scans"), features, "label"
    )
    return profiling.fill_missing_feature_stats(moments, features).select(
        "feature",
        "n",
        col("label_r").alias("r"),
        coalesce(F.abs("label_r") > PHISHING.rules.min_label_r, lit(False)).alias(
            "selected"
        ),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the Box-Cox-transformed executable features to detect collinearity."""
    executables = ExportReader(spark, data_dir).read("executables")
    features = list(MALWARE.features)
    return correlation.compute_correlation_matrix(
        executables, features, MALWARE.rules.max_pair_r, box_cox=features
    )


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many principal components explain 96% of the variance in the executable features."""
    executables = ExportReader(spark, data_dir).read("executables")
    features = list(MALWARE.features)
    return correlation.compute_explained_variance(
        executables, features, VARIANCE_TARGET, box_cox=features
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinal code for each value of the categorical connection features."""
    categorical_columns = [
        name for name, sql_type in INTRUSION.features.items() if sql_type == "string"
    ]
    codes = fitting.build_category_codes(
        ExportReader(spark, data_dir).read("connections"), categorical_columns
    )
    return codes.withColumn("code", col("code").cast("int"))


def prepare_connections_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize and encode the connections, dropping columns that are incomplete, constant or weakly correlated with the label."""
    return _build_feature_matrix(spark, data_dir, "connections")


def prepare_executables_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the executable features, dropping collinear columns and incomplete or unlabelled rows."""
    return _build_feature_matrix(spark, data_dir, "executables")


def prepare_url_scans_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the labelled URL scans, keeping only features correlated with the label."""
    return _build_feature_matrix(spark, data_dir, "url_scans")


def dropped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features dropped from the three feature matrices, with the reason for each."""

    def get_dropped_features(table_name: str) -> DataFrame:
        report = (
            _fit_table_recipe(spark, data_dir, table_name)[1]
            .report(spark)
            .where("drop_reason IS NOT NULL")
        )
        return report.select(
            lit(table_name).alias("table_name"), "feature", "drop_reason"
        )

    return union_all(run_concurrently(spark, get_dropped_features, RAW_TABLES))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 80/20 train/test split of the connections and return each row's assignment."""
    split_df = sampling.train_test_split(
        read_labelled_raw(spark, data_dir, "connections"), "line_id"
    )
    schema = to_ddl(
        {"line_id": "bigint", **CONNECTION_RECORD, "label": "int", "split": "string"}
    )
    table = Workspace.scratch(spark).table(
        "split_connections", schema, partition_by="split"
    )
    return table.replace(split_df).select("line_id", "label", "split")


def shuffle_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 1,000 connections in shuffled order, for replay."""
    connections = (
        ExportReader(spark, data_dir)
        .read("connections")
        .select("line_id", "service", "outcome")
    )
    return sampling.random_sample(connections, "line_id", SAMPLE_SIZE).select(
        "sample_position", *connections.columns
    )


def read_labelled_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the rows of a raw table that have a recognized target, adding the class index as `label`."""
    records = ExportReader(spark, data_dir).read(table_name)
    return records.withColumn("label", RAW_TABLES[table_name].label()).where(
        "label IS NOT NULL"
    )


def _profile_raw_tables(
    exports: ExportReader, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profile_fn(exports.read(name).drop("line_id")).select(
            lit(name).alias("table_name"), "*"
        )
        for name in RAW_TABLES
    )


def _fit_table_recipe(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, RecipeFit]:
    """Return a table's records and the recipe fitted on them. Include unlabelled records unless the rules need labels."""
    use_case = RAW_TABLES[table_name]
    rules = MATRIX_RULES[table_name]
    if rules.min_label_r is None:
        records = (
            ExportReader(spark, data_dir)
            .read(table_name)
            .withColumnRenamed(use_case.target, "label")
        )
    else:
        records = read_labelled_raw(spark, data_dir, table_name)
    return records, fit_recipe(records, use_case.features, rules)


def _build_feature_matrix(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    records, fit = _fit_table_recipe(spark, data_dir, table_name)
    log.warning("Dropped from %s: %s", table_name, fit.dropped)
    return fit.prepare(records.where("label IS NOT NULL")).select(
        "line_id", "label", "inputs"
    )
