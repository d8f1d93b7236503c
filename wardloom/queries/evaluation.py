"""Evaluate served predictions against the labels later confirmed in review."""

from pyspark.sql import DataFrame, SparkSession

from wardloom.operators import metrics
from wardloom.operators.review import find_misclassified, get_reviewed_predictions
from wardloom.operators.triggers import for_use_cases
from wardloom.sources.exports import ExportReader
from wardloom.use_cases import BINARY_USE_CASES


def prediction_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the misclassified reviewed predictions with their features, for error analysis."""
    exports = ExportReader(spark, data_dir)
    misclassified_df = find_misclassified(
        exports.read("feature_store"), exports.read("predictions")
    )
    return misclassified_df.select(
        "use_case", "uid", "outcome", "prediction", "features"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each use case's reviewed predictions by true and predicted label, including zero-count cells."""
    return metrics.compute_confusion_matrix(
        _read_reviewed_predictions(spark, data_dir), by=["use_case"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per use case and class."""
    return metrics.compute_classification_report(
        _read_reviewed_predictions(spark, data_dir), by=["use_case"]
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and class 1 precision, recall and F1 for each binary use case."""
    summary = metrics.compute_classification_summary(
        _read_reviewed_predictions(spark, data_dir), by=["use_case"]
    )
    return for_use_cases(BINARY_USE_CASES, summary).select(
        "use_case",
        "n",
        "tp",
        "fp",
        "fn",
        "accuracy",
        "precision_score",
        "recall_score",
        "f1",
    )


def macro_and_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro-averaged metrics and support-weighted F1 for each use case."""
    return metrics.compute_classification_summary(
        _read_reviewed_predictions(spark, data_dir), by=["use_case"]
    ).select(
        "use_case",
        "n",
        "n_classes",
        "accuracy",
        "macro_precision",
        "macro_recall",
        "macro_f1",
        "weighted_f1",
    )


def _read_reviewed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = ExportReader(spark, data_dir)
    return get_reviewed_predictions(
        exports.read("feature_store"), exports.read("predictions")
    )
