"""Queries for batch preprocessing and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, size

from wardloom.plans.comparison import compare_models
from wardloom.plans.scoring import apply_newest_recipes, linear_models, score_batch
from wardloom.plans.triage import suggest_by_naive_bayes, suggest_by_neighbours
from wardloom.sources.exports import ExportReader
from wardloom.use_cases import INTRUSION, MULTICLASS, PHISHING


def score_connections_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all connections with the active intrusion model and its preprocessing recipe."""
    exports = ExportReader(spark, data_dir)
    workspace = exports.working_copy("dataset_versions", "model_registry")
    scored = score_batch(
        workspace, INTRUSION, exports.read("connections"), key="line_id"
    )
    return scored.select("line_id", "status", "probability", "prediction")


def apply_stored_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each use case's latest preprocessing recipe to all its stored records without refitting."""
    exports = ExportReader(spark, data_dir)
    preprocessed = apply_newest_recipes(
        exports.read("feature_store"), exports.read("dataset_versions")
    )
    return preprocessed.withColumn(
        "n_missing", size("inputs") - size(array_compact("inputs"))
    )


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored linear models by accuracy on the current labels."""
    exports = ExportReader(spark, data_dir)
    models = linear_models(
        exports.read("model_registry"), exports.read("dataset_versions")
    )
    return compare_models(exports.read("feature_store"), models)


def naive_bayes_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes on labelled phishing records and queue the unlabelled ones with a suggested label."""
    return suggest_by_naive_bayes(
        ExportReader(spark, data_dir).working_copy("feature_store"), PHISHING
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabelled network flows with exact k-nearest neighbours (k=2)."""
    return _classify_by_two_neighbours(spark, data_dir, exact=True)


def knn_classify_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabelled network flows with approximate k-nearest neighbours (k=2), searching far fewer cells."""
    return _classify_by_two_neighbours(spark, data_dir, exact=False)


def _classify_by_two_neighbours(
    spark: SparkSession, data_dir: str, exact: bool
) -> DataFrame:
    workspace = ExportReader(spark, data_dir).working_copy(
        "feature_store", "dataset_versions", "model_registry"
    )
    return suggest_by_neighbours(workspace, MULTICLASS, k=2, exact=exact).selectExpr(
        "uid",
        "neighbours[0].uid AS first_uid",
        "neighbours[1].uid AS second_uid",
        "neighbours[0].distance AS first_distance",
        "neighbours[1].distance AS second_distance",
        "prediction",
    )
