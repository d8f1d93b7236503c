"""Streaming jobs must produce the same tables regardless of micro-batch boundaries or interruptions."""

import json
import math
import os
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    DIRTY_DATA_DIR,
    TINY,
    read_exported_rows,
    make_exports_with_overrides,
    make_df,
    collect_sorted_tuples,
)
from wardloom import schemas
from wardloom.queries import messaging
from wardloom.sources.exports import ExportReader
from wardloom.sources.tables import Table
from wardloom.streaming import feedback, topics
from wardloom.streaming.awaiting import FeatureWaitJob

ALL_TABLES = ("feature_store", "predictions", "dataset_versions", "model_registry")
START = datetime(2025, 3, 1)


def working_copy(spark):
    return ExportReader(spark, DIRTY_DATA_DIR).working_copy(*ALL_TABLES)


def make_batched_stream(spark, source_dir, table, n_batches):
    """Return a stream of an Arrow table sorted by its first column, with one slice per micro-batch."""
    sorted_table = table.sort_by(table.column_names[0])
    batch_size = math.ceil(table.num_rows / n_batches)
    for batch_no in range(n_batches):
        pq.write_table(
            sorted_table.slice(batch_no * batch_size, batch_size),
            source_dir / f"{batch_no}.parquet",
        )
        os.utime(source_dir / f"{batch_no}.parquet", (batch_no + 1, batch_no + 1))
    schema = spark.read.parquet(str(source_dir)).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(source_dir))
    )


def make_backlog_stream(spark, source_dir, table_name):
    return make_batched_stream(
        spark, source_dir, pq.read_table(f"{DIRTY_DATA_DIR}/{table_name}.parquet"), 2
    )


def make_message_stream(spark, source_dir, rows, n_batches=1):
    """Return a message stream for the malware use case from (topic, seconds after START, payload) rows."""
    messages = [
        (
            message_id,
            "malware",
            topic,
            START + timedelta(seconds=offset_seconds),
            json.dumps(payload),
        )
        for message_id, (topic, offset_seconds, payload) in enumerate(rows, start=1)
    ]
    return make_batched_stream(
        spark,
        source_dir,
        make_df(spark, schemas.MESSAGES, messages).toArrow(),
        n_batches,
    )


def read_appended_rows(workspace):
    """Return the sorted row reprs of all committed appends by table, with `stored_at` set to None."""
    rows_by_table = {}
    for marker in Path(workspace.root).glob("tables/*/*.append.*/_SUCCESS"):
        rows = (
            row | {"stored_at": None}
            for row in pq.read_table(marker.parent).to_pylist()
        )
        rows_by_table.setdefault(marker.parents[1].name, []).extend(map(repr, rows))
    return {name: sorted(rows) for name, rows in rows_by_table.items()}


def test_edge_case_payloads_are_stored_intact_or_dead_lettered(spark, tmp_path):
    # Synthetic payloads; the first is deliberately malformed.
    payloads = [
        '{"uid":"a"},null] junk',
        '{"uid":"b","x":1e999,"n":{"k":1,"k":2},"outcome":1}',
    ]
    metadata = {"use_case": "intrusion", "topic": "raw", "sent_at": START}
    rows = [
        metadata | {"message_id": message_id, "payload": payload}
        for message_id, payload in enumerate(payloads)
    ]
    data_dir = make_exports_with_overrides(tmp_path, TINY, messages=rows)
    stored = collect_sorted_tuples(
        messaging.stream_ingest_records(spark, data_dir), "uid", "features", "n_keys"
    )
    assert stored == [("b", '{"x":1e999,"n":{"k":1,"k":2}}', 2)]
    assert collect_sorted_tuples(
        messaging.stream_dead_letters(spark, data_dir), "message_id", "reason"
    ) == [(0, "not_object")]


def test_continuous_feature_wait_writes_each_message_once_and_drops_it_on_timeout(
    spark, workspace, tmp_path
):
    rows = [
        ("prepared", 0, {"uid": "a"}),
        ("raw", 60, {"uid": "b"}),
        ("raw", 90_000, {"uid": "c"}),
    ]
    messages_df = make_message_stream(spark, tmp_path, rows, 3)
    wait_job = FeatureWaitJob(workspace)
    query = wait_job.start(messages_df, messages_df, every="0 seconds")
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_tuples(wait_job.outcomes(), "uid", "status") == [
        ("a", "dropped")
    ]
    assert [
        len(read_appended_rows(workspace)[name])
        for name in ("waiting_messages", "feature_waits")
    ] == [1, 1]


def test_ingested_records_match_python_reference_consumer(spark):
    seen_keys = {
        (row["use_case"], row["uid"])
        for row in read_exported_rows(DIRTY_DATA_DIR, "feature_store")
    }
    expected = {}
    for message in sorted(
        read_exported_rows(DIRTY_DATA_DIR, "messages"),
        key=lambda row: row["message_id"],
    ):
        try:
            record = json.loads(message["payload"])
            key = (message["use_case"], record.pop("uid"))
        except (TypeError, ValueError, KeyError, AttributeError):
            continue
        if message["topic"] == "raw" and key[1] and key not in seen_keys:
            seen_keys.add(key)
            record.pop(
                {"malware": "legitimate", "phishing": "status"}.get(key[0], "outcome"),
                None,
            )
            expected[key] = (message["message_id"], None, record, len(record))
    rows = messaging.stream_ingest_records(spark, DIRTY_DATA_DIR).collect()
    assert len(rows) == len(expected)
    assert {
        row[:2]: (row.message_id, row.outcome, json.loads(row.features), row.n_keys)
        for row in rows
    } == expected


def test_backlog_is_replayed_in_eight_batches(spark):
    batch_sizes = Counter(
        row.batch_no for row in messaging.stream_throttled_replay(spark, TINY).collect()
    )
    assert sorted(batch_sizes) == list(range(1, 9))
    assert batch_sizes.total() == len(read_exported_rows(TINY, "messages"))


def test_every_raw_record_is_published_with_unique_deterministic_uid(spark):
    first_run, second_run = (
        collect_sorted_tuples(messaging.publish_record_messages(spark, TINY))
        for _ in range(2)
    )
    n_records = sum(
        len(read_exported_rows(TINY, table))
        for table in ("connections", "executables", "url_scans")
    )
    assert first_run == second_run
    assert len({row[2] for row in first_run}) == len(first_run) == n_records


def test_kafka_round_trip_preserves_use_case_and_topic(spark):
    messages_df = make_df(
        spark,
        "uid string, use_case string, topic string, payload string",
        [("u", "a-b", "raw", "é")],
    )
    kafka_df = topics.to_kafka(messages_df).selectExpr(
        "topic",
        "binary(value) AS value",
        "3 AS partition",
        "0L AS offset",
        "timestamp'2025-03-01' AS timestamp",
    )
    assert collect_sorted_tuples(topics.from_kafka(kafka_df)) == [
        (3, "a-b", "raw", START, "é")
    ]
