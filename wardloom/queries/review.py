"""Queries for human review of predictions and the resulting retraining triggers."""

from pyspark.sql import DataFrame, SparkSession

from wardloom.operators.registry import filter_by_use_case
from wardloom.operators.triggers import count_trigger, feedback_trigger
from wardloom.plans import feedback
from wardloom.sources.exports import ExportReader
from wardloom.use_cases import BINARY_USE_CASES, DETECTION


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records that have a prediction but no label, oldest first."""
    return feedback.write_review_queue(
        ExportReader(spark, data_dir).working_copy("feature_store", "predictions")
    )


def apply_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge verdicts into the feature store and return every record's resulting label."""
    exports = ExportReader(spark, data_dir)
    feature_store = feedback.merge_verdicts(
        exports.working_copy("feature_store", "predictions"), exports.read("verdicts")
    )
    return feature_store.select("use_case", "uid", "outcome", "verdict_id")


def confirm_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge image verdicts into the predictions table and return all detections."""
    exports = ExportReader(spark, data_dir)
    predictions = feedback.merge_detection_verdicts(
        exports.working_copy("predictions"), exports.read("verdicts")
    )
    return filter_by_use_case(predictions, DETECTION).select(
        "uid", "prediction", "confirmed", "verdict_id"
    )


def check_count_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each binary use case's prediction count triggers retraining."""
    exports = ExportReader(spark, data_dir)
    return count_trigger(
        exports.read("predictions"), exports.read("dataset_versions"), BINARY_USE_CASES
    )


def check_feedback_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each use case's reviewed and incorrect predictions trigger retraining and a purge."""
    exports = ExportReader(spark, data_dir)
    return feedback_trigger(
        *map(exports.read, ("feature_store", "predictions", "dataset_versions"))
    )


def purge_reviewed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete reviewed predictions for use cases whose feedback trigger fired and return the remaining rows."""
    workspace = ExportReader(spark, data_dir).working_copy(
        "feature_store", "predictions"
    )
    return feedback.purge_reviewed_predictions(workspace).select(
        "use_case", "uid", "prediction", "confirmed"
    )
