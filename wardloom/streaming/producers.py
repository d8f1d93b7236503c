"""Producers that publish records and images as messages.

Each record is sent twice with the same uid: raw for the feature store, and preprocessed, without its label,
for the model. Uids are derived from the record's position in its source, so they are stable across reruns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from wardloom.functions.identity import record_id
from wardloom.operators.messages import (
    IMAGE,
    PREPARED,
    RAW,
    image_payload,
    prepared_payload,
    raw_payload,
)
from wardloom.operators.recipes import Recipe
from wardloom.operators.sampling import shuffle_rows
from wardloom.plans.pictures import readable_members
from wardloom.session import cached, run_concurrently, repartition_if_skewed
from wardloom.sources.archives import (
    IMAGE_PATTERN,
    read_zipped_csv,
    filter_rejected,
    filter_valid,
)
from wardloom.sources.tables import ZSTD_OPTIONS, Table
from wardloom.sources.workspace import Workspace
from wardloom.streaming.runner import start
from wardloom.streaming.topics import Broker
from wardloom.use_cases import DETECTION, TabularUseCase, UseCase


def get_sent_records_table(workspace: Workspace, use_case: TabularUseCase) -> Table:
    """Return the audit table for `publish_records`, with the uid and values of each published line."""
    schema = "use_case string, line_id bigint, uid string, sent_label int, inputs array<double>"
    return workspace.table(
        f"{use_case.name}_sent_records", schema, write_options=ZSTD_OPTIONS
    )


def get_sent_lines_table(workspace: Workspace, use_case: TabularUseCase) -> Table:
    """Return the audit table for `publish_zipped_records`."""
    schema = "archive_id bigint, line_no bigint, uid string, sent_label int, inputs array<double>"
    return workspace.table(
        f"{use_case.name}_sent_lines", schema, write_options=ZSTD_OPTIONS
    )


def publish_records(
    workspace: Workspace,
    use_case: TabularUseCase,
    records: DataFrame,
    recipe: Recipe,
    broker: Broker,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish a stream of raw records that have a unique, increasing `line_id`."""

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        line_id = col("line_id")
        balanced_df = repartition_if_skewed(batch_df)
        keyed_df = balanced_df.withColumns(
            {"uid": record_id(lit(use_case.name), line_id), "message_id": line_id}
        )
        _publish_message_pairs(
            keyed_df,
            use_case,
            recipe,
            broker,
            get_sent_records_table(workspace, use_case),
            batch_tag,
        )

    return start(
        workspace, f"publish-{use_case.name}", records, process_batch, trigger_interval
    )


def publish_zipped_records(
    workspace: Workspace,
    use_case: TabularUseCase,
    archives: DataFrame,
    recipe: Recipe,
    broker: Broker,
    dataset_name: str,
) -> DataFrame:
    """Publish zipped CSV records in shuffled order and return their audit rows.

    `dataset_name` identifies this set of archives. A second call with the same name sends nothing.
    """
    audit_table = get_sent_lines_table(workspace, use_case)
    batch_tag = f"publish-{use_case.name}-{dataset_name}"
    uid = record_id(
        lit(use_case.name), lit(dataset_name), col("archive_id"), col("line_no")
    )
    with cached(read_zipped_csv(archives, use_case.record)) as lines_df:
        workspace.quarantine.append(filter_rejected(lines_df), batch_tag)
        shuffled_df = shuffle_rows(
            filter_valid(lines_df).withColumn("uid", uid), "uid", "message_id"
        )
    renumbered_df = shuffled_df.withColumn(
        "message_id", col("message_id") + audit_table.read().count()
    )
    return _publish_message_pairs(
        renumbered_df, use_case, recipe, broker, audit_table, batch_tag
    )


def publish_images(
    workspace: Workspace, archives: DataFrame, broker: Broker, dataset_name: str
) -> DataFrame:
    """Publish all images in the archives and return their audit rows.

    `dataset_name` identifies this set of archives. A second call with the same name sends nothing.
    """
    audit_table = workspace.table(
        "sent_pictures",
        "archive_id bigint, member_name string, uid string, content binary",
    )
    uid = record_id(
        lit(IMAGE), lit(dataset_name), col("archive_id"), col("member_name")
    )
    batch_tag = f"publish-{dataset_name}"
    with readable_members(workspace, archives, IMAGE_PATTERN) as members_df:
        images_df = members_df.withColumn("uid", uid).withColumn(
            "message_id", xxhash64("uid")
        )
        broker.send(
            _build_messages(images_df, DETECTION, IMAGE, image_payload("content")),
            DETECTION.name,
            IMAGE,
            batch_tag,
        )
        return audit_table.append(images_df, batch_tag)


def _publish_message_pairs(
    records: DataFrame,
    use_case: TabularUseCase,
    recipe: Recipe,
    broker: Broker,
    audit_table: Table,
    batch_tag: str,
) -> DataFrame:
    prepared_df = recipe.apply(records)
    payloads = {RAW: raw_payload(use_case), PREPARED: prepared_payload(recipe)}

    def send_to_topic(topic: str) -> None:
        broker.send(
            _build_messages(prepared_df, use_case, topic, payloads[topic]),
            use_case.name,
            topic,
            batch_tag,
        )

    run_concurrently(records.sparkSession, send_to_topic, payloads)
    return audit_table.append(
        prepared_df.withColumns(
            {"use_case": lit(use_case.name), "sent_label": use_case.label()}
        ),
        batch_tag,
    )


def _build_messages(
    df: DataFrame, use_case: UseCase, topic: str, payload: Column
) -> DataFrame:
    routing_columns = (lit(use_case.name).alias("use_case"), lit(topic).alias("topic"))
    return df.select("message_id", "uid", *routing_columns, payload.alias("payload"))
