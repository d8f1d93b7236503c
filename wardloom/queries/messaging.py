"""Queries that run each streaming job until the exported backlog is fully processed."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, json_object_keys, lit, size

from wardloom.plans.scoring import SCORED, active_models
from wardloom.queries.exploration import RAW_TABLES
from wardloom.schemas import RECORD_KEY
from wardloom.session import union_all
from wardloom.sources.exports import ExportReader
from wardloom.sources.workspace import Workspace
from wardloom.streaming import consumers, feedback, producers, replay
from wardloom.streaming.awaiting import FeatureWaitJob
from wardloom.streaming.runner import finish
from wardloom.streaming.topics import FolderBroker
from wardloom.use_cases import MULTICLASS

REPLAY_BATCHES, SMALLEST_REPLAY_BATCH = 8, 3

_MODEL_TABLES = ("dataset_versions", "model_registry")


def publish_record_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all raw records for use cases with an active model and return the sent records."""
    exports = ExportReader(spark, data_dir)
    workspace = exports.working_copy(*_MODEL_TABLES)
    broker = FolderBroker(spark, workspace.path("topics"))
    models, streams = active_models(workspace), []
    for table, use_case in RAW_TABLES.items():
        if active := models.get(use_case.name):
            records = exports.stream(table, in_any_order=True)
            streams.append(
                producers.publish_records(
                    workspace, use_case, records, active.model.recipe, broker
                )
            )
    finish(*streams)
    return union_all(
        producers.get_sent_records_table(workspace, use_case).read()
        for use_case in RAW_TABLES.values()
    )


def publish_zipped_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish network flows directly from their archives in shuffled order and return the sent records."""
    exports = ExportReader(spark, data_dir)
    workspace = exports.working_copy(*_MODEL_TABLES)
    if active := active_models(workspace).get(MULTICLASS.name):
        archives = exports.read("flow_archives")
        broker = FolderBroker(spark, workspace.path("topics"))
        producers.publish_zipped_records(
            workspace,
            MULTICLASS,
            archives,
            active.model.recipe,
            broker,
            "flow_archives",
        )
    return (
        producers.get_sent_lines_table(workspace, MULTICLASS)
        .read()
        .withColumn("line_no", col("line_no").cast("int"))
    )


def stream_ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw messages into the feature store and return the inserted records."""
    exports = ExportReader(spark, data_dir)
    workspace = exports.working_copy("feature_store")
    finish(consumers.ingest_records(workspace, exports.stream("messages")))
    n_keys = size(array_distinct(json_object_keys("features"))).alias("n_keys")
    return workspace.features.appended().select(
        *RECORD_KEY, "message_id", "outcome", "features", n_keys
    )


def stream_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score preprocessed messages with the active models and return the new predictions."""
    exports = ExportReader(spark, data_dir)
    workspace = exports.working_copy("predictions", *_MODEL_TABLES)
    finish(consumers.score_records(workspace, exports.stream("messages")))
    new_predictions = workspace.predictions.appended()
    return new_predictions.select(
        *RECORD_KEY, "message_id", "model_name", "data_version", "prediction", "margin"
    )


def stream_write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert model replies into the predictions table and return the status of each reply."""
    exports = ExportReader(spark, data_dir)
    workspace = exports.working_copy("feature_store", "predictions")
    finish(consumers.write_predictions(workspace, exports.stream("messages")))
    rejected = consumers.refused_replies(workspace).read()
    accepted = workspace.predictions.appended().withColumn("status", lit("accepted"))
    return rejected.unionByName(accepted.select(rejected.columns))


def stream_ingest_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and score raw messages in one stream and return each new record with its prediction."""
    exports = ExportReader(spark, data_dir)
    workspace = exports.working_copy("feature_store", *_MODEL_TABLES)
    finish(consumers.ingest_and_score(workspace, exports.stream("messages")))
    scored = workspace.predictions.read().select(
        "message_id", lit(SCORED).alias("status"), "prediction", "margin"
    )
    unscored = workspace.dead_letters.read().select(
        "message_id", col("reason").alias("status")
    )
    ingested = workspace.features.appended().join(
        union_all([scored, unscored]), "message_id"
    )
    return ingested.select(*RECORD_KEY, "message_id", "status", "prediction", "margin")


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that no consumer could decode or score, with their failure reasons."""
    exports = ExportReader(spark, data_dir)
    workspace = exports.working_copy(*_MODEL_TABLES)
    finish(
        consumers.divert_dead_letters(
            workspace, exports.stream("messages", in_any_order=True)
        )
    )
    return workspace.dead_letters.read()


def stream_await_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each preprocessed message's record arrived within five attempts at five-second intervals."""
    exports = ExportReader(spark, data_dir)
    wait_job = FeatureWaitJob(exports.working_copy("feature_store"))
    prepared, raw = (exports.stream("messages", in_any_order=True) for _ in range(2))
    finish(wait_job.start(prepared, raw))
    wait_job.settle()
    return wait_job.outcomes().select("message_id", *RECORD_KEY, "status", "tries")


def stream_throttled_replay(
    spark: SparkSession, data_dir: str, pause_seconds: float = 0
) -> DataFrame:
    """Replay the full backlog in order, in about eight batches, and return the messages written to the sink."""
    exports = ExportReader(spark, data_dir)
    workspace = Workspace.scratch(spark)
    batch_limit = max(
        SMALLEST_REPLAY_BATCH,
        math.ceil(exports.read("messages").count() / REPLAY_BATCHES),
    )
    finish(
        replay.replay_with_rate_limit(
            workspace, exports.stream("messages"), batch_limit, pause_seconds
        )
    )
    return replay.replayed_messages(workspace).read().drop("sent_at")


def stream_review_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final counts of correct, incorrect and other verdicts."""
    workspace = Workspace.scratch(spark)
    finish(
        feedback.publish_review_counts(
            workspace,
            ExportReader(spark, data_dir).stream("verdicts", in_any_order=True),
        )
    )
    return feedback.review_totals(workspace).read()


def stream_feedback_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signals emitted each time a use case's streamed verdicts reach the retraining threshold."""
    exports = ExportReader(spark, data_dir)
    workspace = exports.working_copy("predictions")
    finish(feedback.emit_retraining_signals(workspace, exports.stream("verdicts")))
    return feedback.retraining_signals(workspace).read()
