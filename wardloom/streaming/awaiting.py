"""Buffer each prepared message until its record arrives on the raw topic.

A prediction may be stored only after its record. A message sent at time t is therefore attempted at t,
retried at fixed intervals, and dropped if its record has not been sent by the last attempt.

A watermarked join would drop late messages and evict early records from state. Instead, each record's
first arrival and the pending messages are persisted in tables, so only event time matters.
A pending message is written once, and re-evaluated only when its record arrives or it times out.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from wardloom.operators.keys import (
    salted_left_join,
    prefilter_by_batch_keys,
    exclude_existing_keys,
)
from wardloom.operators.messages import PREPARED, RAW, on_topic, open_messages
from wardloom.schemas import MESSAGES, RECORD_KEY
from wardloom.session import cached, materialize, repartition_small_scan, union_all
from wardloom.sources.tables import Table
from wardloom.sources.workspace import Workspace
from wardloom.streaming import runner

CONTINUOUS_LATENESS = timedelta(days=1)

_MESSAGE_KEY = ("use_case", "message_id")


@dataclass(frozen=True)
class FeatureWaitJob:
    """Streaming job that matches a workspace's prepared messages to their raw records.

    A message is finalized once event time has advanced `lateness` past its last attempt, by default
    `CONTINUOUS_LATENESS`. A job that only processes a backlog has no such default, because its files may be
    out of order. In that case, messages that a late record could still affect stay pending until `settle` is called.
    """

    workspace: Workspace
    tries: int = 5
    pause: timedelta = timedelta(seconds=5)
    lateness: timedelta | None = None

    def start(
        self, prepared_df: DataFrame, raw_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over the prepared and raw streams."""
        messages_df = on_topic(prepared_df, PREPARED).unionByName(on_topic(raw_df, RAW))
        lateness = (
            CONTINUOUS_LATENESS if every and self.lateness is None else self.lateness
        )
        return runner.start_in_order(
            self.workspace, "await", messages_df, partial(self._handle, lateness), every
        )

    def settle(self) -> None:
        """Finalize all pending messages once the input has ended."""
        if batch_tags := self._waiting.tags():
            self._record(
                self._tried(
                    exclude_existing_keys(*self._since_horizon(), _MESSAGE_KEY)
                ),
                f"end-{batch_tags[-1]}",
            )

    def outcomes(self) -> DataFrame:
        """Return each finalized message with its `status` (`stored` or `dropped`) and its number of `tries`."""
        return self._outcomes.read()

    @cached_property
    def _arrivals(self) -> Table:
        schema = "use_case string, uid string, arrived_at timestamp_ntz"
        return self.workspace.table("record_arrivals", schema, key=RECORD_KEY)

    @cached_property
    def _waiting(self) -> Table:
        return self.workspace.table("waiting_messages", f"{MESSAGES}, uid string")

    @cached_property
    def _outcomes(self) -> Table:
        return self.workspace.table(
            "feature_waits", f"{MESSAGES}, uid string, status string, tries int"
        )

    @cached_property
    def _horizons(self) -> Table:
        """The watermark table. All messages sent before the latest `horizon` are finalized."""
        return self.workspace.table("wait_horizon", "horizon timestamp_ntz")

    def _handle(
        self, lateness: timedelta | None, batch_df: DataFrame, tag: str
    ) -> None:
        with cached(
            open_messages(repartition_small_scan(batch_df))
            .where("reason IS NULL")
            .drop("reason")
        ) as parsed_df:
            first_sent_df = (
                on_topic(parsed_df, RAW)
                .groupBy(*RECORD_KEY)
                .agg(F.min("sent_at").alias("arrived_at"))
            )
            arrivals_df = self._arrivals.append(first_sent_df, tag)
            watermarks_df = self._horizons.read()
            if lateness is not None:
                watermark_delay = self.pause * (self.tries - 1) + lateness
                watermarks_df = watermarks_df.union(
                    parsed_df.agg(F.max("sent_at") - lit(watermark_delay))
                )
            is_expired = _is_sent_before(watermarks_df)
            new_df = on_topic(parsed_df, PREPARED).withColumn("is_new", lit(True))
            evaluated_df = materialize(
                self._tried(
                    union_all([new_df, self._due_again(arrivals_df, is_expired)])
                )
            )
            # If the first attempt succeeds, later arrivals cannot change the outcome.
            is_final = is_expired | ((col("status") == "stored") & (col("tries") == 1))
            self._record(evaluated_df.where(is_final), tag)
            self._waiting.append(evaluated_df.where(col("is_new") & ~is_final), tag)
            if lateness is not None:
                self._horizons.replace(
                    watermarks_df.agg(F.max("horizon").alias("horizon")), tag
                )

    def _due_again(self, arrivals_df: DataFrame, is_expired: Column) -> DataFrame:
        """Return the pending messages whose record has just arrived or that have timed out."""
        state_dfs = self._since_horizon()
        if not self._waiting.tags():
            return state_dfs[0]
        matched_dfs = prefilter_by_batch_keys(
            arrivals_df, RECORD_KEY, *(df.where(~is_expired) for df in state_dfs)
        )
        buffered_df, finalized_df = (
            matched_df.unionByName(df.where(is_expired))
            for matched_df, df in zip(matched_dfs, state_dfs, strict=True)
        )
        return materialize(
            exclude_existing_keys(buffered_df, finalized_df, _MESSAGE_KEY)
        )

    def _since_horizon(self) -> list[DataFrame]:
        """Return the buffered and the finalized messages sent since the watermark. Older ones cannot be pending."""
        is_recent = ~_is_sent_before(self._horizons.read())
        return [
            table.read().where(is_recent) for table in (self._waiting, self._outcomes)
        ]

    def _tried(self, messages_df: DataFrame) -> DataFrame:
        """Add each message's `status` and `tries`, assuming no further records arrive."""
        stored_df = self.workspace.features.read().select(
            *RECORD_KEY, lit(True).alias("in_store")
        )
        records_df = union_all(
            prefilter_by_batch_keys(
                messages_df, RECORD_KEY, stored_df, self._arrivals.read()
            )
        )
        availability_df = records_df.groupBy(*RECORD_KEY).agg(
            expr("any(in_store) AS in_store"), expr("min(arrived_at) AS at")
        )
        first_success = coalesce(
            when(col("in_store"), 1),
            *(
                when(col("at") <= col("sent_at") + lit(self.pause * n), n + 1)
                for n in range(self.tries)
            ),
        )
        return salted_left_join(
            messages_df, availability_df, RECORD_KEY, "message_id"
        ).withColumns(
            {
                "status": when(first_success.isNull(), "dropped").otherwise("stored"),
                "tries": coalesce(first_success, lit(self.tries)),
                "payload": when(first_success.isNull(), col("payload")),
            }
        )

    def _record(self, finalized_df: DataFrame, tag: str) -> None:
        dropped_df = self._outcomes.append(finalized_df, tag).where(
            "status = 'dropped'"
        )
        self.workspace.dead_letters.append(
            dropped_df.withColumn("reason", lit("no_record")), tag
        )


def _is_sent_before(watermarks_df: DataFrame) -> Column:
    watermark = watermarks_df.selectExpr("string(max(horizon))").first()[0]
    return (
        lit(False)
        if watermark is None
        else col("sent_at") < lit(watermark).cast("timestamp_ntz")
    )
