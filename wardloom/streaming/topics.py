"""Message brokers backed by directories on shared storage or by Kafka.

Each use case has its own `raw`, `prepared`, `reply` or `image` topics.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    regexp_extract,
    substring_index,
)

from wardloom import schemas
from wardloom.sources.tables import ZSTD_OPTIONS, Table

# Assumed upper bound on the number of partitions in a Kafka topic.
_KAFKA_PARTITIONS = 2**16


class Broker(Protocol):
    """Interface for sending rows with `message_id`, `uid`, `use_case`, `topic` and `payload` columns."""

    def send(
        self, messages: DataFrame, use_case: str, topic: str, batch_tag: str
    ) -> None:
        """Send one batch to one topic. Retries of a batch use the same `batch_tag`."""


@dataclass(frozen=True)
class FolderBroker:
    """Broker that writes one Parquet table per topic, which consumers can read as a stream."""

    spark: SparkSession
    root: str

    def table(self, use_case: str, topic: str) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{use_case}-{topic}",
            schemas.MESSAGES,
            write_options=ZSTD_OPTIONS,
        )

    def send(
        self, messages: DataFrame, use_case: str, topic: str, batch_tag: str
    ) -> None:
        self.table(use_case, topic).append(messages, batch_tag)

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream all messages from the beginning. An interrupted send may produce duplicates."""
        rate_limit_options = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )
        return (
            self.spark.readStream.schema(schemas.MESSAGES)
            .options(**rate_limit_options)
            .parquet(f"{self.root}/*/*")
        )


@dataclass(frozen=True)
class JsonLinesBroker:
    """Broker that writes a directory of text files per topic, one payload per line, for non-Spark consumers."""

    spark: SparkSession
    root: str

    def table(self, use_case: str, topic: str) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{use_case}-{topic}",
            "payload string",
            file_format="text",
        )

    def send(
        self, messages: DataFrame, use_case: str, topic: str, batch_tag: str
    ) -> None:
        self.table(use_case, topic).append(messages, batch_tag)


@dataclass(frozen=True)
class KafkaBroker:
    """Broker for Kafka topics named `<use case>-<topic>`. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once, which is sufficient because consumers deduplicate by uid. Messages are
    keyed by uid to preserve per-record ordering.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def send(
        self, messages: DataFrame, use_case: str, topic: str, batch_tag: str
    ) -> None:
        to_kafka(messages).write.format("kafka").options(**self._connection()).save()

    def stream(self, max_messages_per_batch: int | None = None) -> DataFrame:
        """Stream all messages from the earliest offsets."""
        rate_limit_options = (
            {"maxOffsetsPerTrigger": max_messages_per_batch}
            if max_messages_per_batch
            else {}
        )
        reader = self.spark.readStream.format("kafka").options(
            **self._connection(), **rate_limit_options
        )
        return from_kafka(
            reader.load(
                subscribePattern=".+-(raw|prepared|reply|image)",
                startingOffsets="earliest",
            )
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema of Spark's Kafka sink."""
    return messages.selectExpr(
        "concat(use_case, '-', topic) AS topic", "uid AS key", "payload AS value"
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages whose `message_id` increases within each partition."""
    return records.select(
        (col("offset") * _KAFKA_PARTITIONS + col("partition")).alias("message_id"),
        regexp_extract("topic", "(.+)-", 1).alias("use_case"),
        substring_index("topic", "-", -1).alias("topic"),
        convert_timezone(
            None, lit("UTC"), col("timestamp").cast("timestamp_ntz")
        ).alias("sent_at"),
        col("value").cast("string").alias("payload"),
    )
