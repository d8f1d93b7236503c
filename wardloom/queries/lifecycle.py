"""Queries for dataset publishing, retraining and model registry management."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wardloom.functions.payloads import unpack_payload
from wardloom.operators.fitting import FIT_REPORT_SCHEMA, RecipeFit
from wardloom.operators.messages import RAW, on_topic
from wardloom.operators.registry import (
    get_active_entries,
    get_first_results,
    get_next_version,
    filter_by_use_case,
)
from wardloom.plans import training
from wardloom.plans.datasets import Dataset, publish_dataset, publish_discovered
from wardloom.plans.onboarding import onboard
from wardloom.plans.promotion import promote_best
from wardloom.plans.retraining import relabel_and_rescore, retrain
from wardloom.session import run_concurrently, create_empty_df, union_all
from wardloom.sources.exports import ExportReader
from wardloom.sources.workspace import Workspace
from wardloom.streaming.bootstrap import bootstrap
from wardloom.streaming.consumers import clashing_scores
from wardloom.streaming.runner import finish
from wardloom.use_cases import (
    ATTACK_CATEGORIES,
    DETECTION,
    INTRUSION,
    MALWARE,
    MULTICLASS,
    PHISHING,
    TABULAR_USE_CASES,
    TabularUseCase,
)

_LIFECYCLE_TABLES = (
    "feature_store",
    "predictions",
    "dataset_versions",
    "model_registry",
)
_CANDIDATE_COLUMNS = ("model_name", "data_version", "n_rows")
_SCORE_COLUMNS = ("accuracy", "precision_score", "recall_score", "f1")
_BINARY_RESULT_COLUMNS = (*_CANDIDATE_COLUMNS, "tp", "fp", "fn", "tn", *_SCORE_COLUMNS)
_PROMOTION_COLUMNS = ("model_name", "data_version", "is_best", "was_in_use", "in_use")


def publish_intrusion_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the next intrusion dataset version and return each feature's statistics and selection status."""
    return _publish(spark, data_dir, INTRUSION)


def publish_malware_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the next malware dataset version and return each feature's statistics and selection status."""
    return _publish(spark, data_dir, MALWARE).drop("kind", "n_categories", "label_r")


def publish_phishing_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the next phishing dataset version and return each feature's statistics and selection status."""
    return _publish(spark, data_dir, PHISHING).drop("kind", "n_categories")


def publish_multiclass_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the next network flow dataset version and return each feature's statistics and selection status."""
    return _publish(spark, data_dir, MULTICLASS)


def publish_discovered_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each use case's next dataset with features inferred from payload keys, and return per-key statistics.

    `label_r` is null for use cases with no label correlation threshold.
    """
    exports = ExportReader(spark, data_dir)
    workspace = exports.working_copy("dataset_versions")
    feature_store = exports.read("feature_store")
    published = run_concurrently(
        spark,
        lambda use_case: publish_discovered(workspace, use_case, feature_store),
        TABULAR_USE_CASES,
    )
    reports = [
        create_empty_df(
            spark,
            f"use_case string, {FIT_REPORT_SCHEMA}, n_rows bigint, data_version bigint",
        )
    ]
    for dataset, fit in filter(None, published):
        report = _build_feature_report(dataset, fit).withColumn(
            "use_case", lit(dataset.use_case.name)
        )
        reports.append(
            report.drop("label_r") if fit.rules.min_label_r is None else report
        )
    return union_all(reports)


def onboard_undeclared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the flow archives with an inferred schema and return every scored line."""
    archives = ExportReader(spark, data_dir).read("flow_archives")
    return onboard(
        Workspace.scratch(spark),
        "flows",
        archives,
        "attack_cat",
        ATTACK_CATEGORIES,
        not_features=["label"],
    )


def retrain_intrusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intrusion retraining cycle and return metrics for its three candidate models."""
    return _retrain(spark, data_dir, INTRUSION).select(
        *_BINARY_RESULT_COLUMNS, "promoted"
    )


def retrain_malware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the malware retraining cycle and return metrics for its seven candidate models."""
    return _retrain(spark, data_dir, MALWARE).select(
        *_BINARY_RESULT_COLUMNS, "promoted"
    )


def retrain_phishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the phishing retraining cycle and return metrics for its seven candidate models."""
    return _retrain(spark, data_dir, PHISHING).select(
        *_BINARY_RESULT_COLUMNS, "promoted"
    )


def retrain_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten-class retraining cycle and return macro-averaged metrics for its four candidate models."""
    return _retrain(spark, data_dir, MULTICLASS).select(
        *_CANDIDATE_COLUMNS, "n_test", "n_correct", *_SCORE_COLUMNS, "promoted"
    )


def train_and_register_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an intrusion dataset, train its candidates in two runs and return the registry entries.

    The first run trains one candidate. The second skips it as already registered and trains the rest.
    """
    workspace = ExportReader(spark, data_dir).working_copy(
        "feature_store", "dataset_versions", "model_registry"
    )
    dataset, _ = publish_dataset(workspace, INTRUSION)
    training.train_and_register(workspace, INTRUSION, names=INTRUSION.candidates[:1])
    training.train_and_register(workspace, INTRUSION)
    return filter_by_use_case(workspace.registry.read(), INTRUSION).select(
        "model_name",
        "data_version",
        (col("data_version") == dataset.version).alias("is_new"),
        coalesce("in_use", lit(False)).alias("in_use"),
        "accuracy",
    )


def run_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the intrusion recipe and candidates without registering a dataset version or model."""
    workspace = ExportReader(spark, data_dir).working_copy("feature_store")
    return training.run_experiment(workspace, INTRUSION).select(*_BINARY_RESULT_COLUMNS)


def promote_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the most accurate model of each tabular use case's latest version if it meets the promotion criteria."""
    workspace = ExportReader(spark, data_dir).working_copy("model_registry")
    return promote_best(workspace, TABULAR_USE_CASES).select(
        "use_case", *_PROMOTION_COLUMNS, "serving_name"
    )


def promote_best_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the detector with the highest mAP50 across all versions if it meets the promotion criteria."""
    return promote_best(
        ExportReader(spark, data_dir).working_copy("model_registry"), [DETECTION]
    ).select(*_PROMOTION_COLUMNS)


def first_result_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate registry results for comparison, keeping the earliest for each model name."""
    return get_first_results(
        ExportReader(spark, data_dir).read("model_registry")
    ).select(
        "use_case",
        "model_name",
        "data_version",
        "accuracy",
        "f1",
        "train_time",
        "test_time",
        "n_results",
    )


def relabel_retrain_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the phishing verdicts, retrain on the updated labels and rescore every record."""
    exports = ExportReader(spark, data_dir)
    return relabel_and_rescore(
        exports.working_copy(*_LIFECYCLE_TABLES), PHISHING, exports.read("verdicts")
    )


def bootstrap_use_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap intrusion detection from raw connections and return streamed predictions with their payload labels."""
    exports = ExportReader(spark, data_dir)
    workspace = Workspace.scratch(spark)
    finish(
        bootstrap(
            workspace,
            INTRUSION,
            exports.read("connections"),
            ["line_id"],
            exports.stream("messages"),
        )
    )

    raw_messages = filter_by_use_case(
        on_topic(exports.read("messages"), RAW), INTRUSION
    )
    sent_labels = unpack_payload(
        raw_messages, {"outcome": "double"}, source="payload"
    ).selectExpr(
        "message_id", "if(outcome IN (0, 1), int(outcome), null) AS sent_label"
    )
    active_entry = get_active_entries(workspace.registry.read()).first()
    provenance = {
        "data_version": lit(
            get_next_version(workspace.versions.read(), INTRUSION) - 1
        ).cast("bigint"),
        "model_name": lit(active_entry and active_entry.model_name).cast("string"),
    }
    return (
        workspace.features.read()
        .select("uid", "message_id")
        .join(workspace.predictions.read().select("uid", "prediction"), "uid", "left")
        .union(
            clashing_scores(workspace).read().select("uid", "message_id", "prediction")
        )
        .join(sent_labels, "message_id")
        .withColumns(provenance)
        .select("uid", "message_id", *provenance, "prediction", "sent_label")
    )


def _publish(spark: SparkSession, data_dir: str, use_case: TabularUseCase) -> DataFrame:
    workspace = ExportReader(spark, data_dir).working_copy(
        "feature_store", "dataset_versions"
    )
    return _build_feature_report(*publish_dataset(workspace, use_case))


def _build_feature_report(dataset: Dataset, fit: RecipeFit) -> DataFrame:
    report = fit.report(dataset.rows.sparkSession)
    return report.selectExpr(
        "*", f"{dataset.n_rows}L AS n_rows", f"{dataset.version}L AS data_version"
    )


def _retrain(spark: SparkSession, data_dir: str, use_case: TabularUseCase) -> DataFrame:
    return retrain(
        ExportReader(spark, data_dir).working_copy(*_LIFECYCLE_TABLES), use_case
    )
