"""Streaming queries that process analyst verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardloom.operators.keys import (
    take_first_per_key,
    prefilter_by_batch_keys,
    exclude_existing_keys,
)
from wardloom.operators.review import CORRECT, INCORRECT, count_verdicts
from wardloom.operators.signals import (
    SIGNALS_SCHEMA,
    FeedbackCounters,
    compute_feedback_signals,
)
from wardloom.schemas import RECORD_KEY
from wardloom.session import cached, checkpoint, create_local_df
from wardloom.sources.tables import Table
from wardloom.sources.workspace import Workspace
from wardloom.streaming.runner import start, start_in_order

_COUNTER_SCHEMA = "use_case string, n_reviewed int, n_wrong int, n_signals bigint"


def review_totals(workspace: Workspace) -> Table:
    """Return the table of the latest totals written by `publish_review_counts`."""
    schema = "use_case string, n_correct bigint, n_incorrect bigint, n_other bigint, n_total bigint"
    return workspace.table("review_totals", schema)


def retraining_signals(workspace: Workspace) -> Table:
    """Return the table of signals written by `emit_retraining_signals`."""
    return workspace.table("retraining_signals", SIGNALS_SCHEMA)


def publish_review_counts(
    workspace: Workspace, verdicts: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Publish running verdict totals after every micro-batch.

    Duplicates can arrive at any time, so seen IDs are kept in streaming state indefinitely.
    """

    def write_totals(totals_df: DataFrame, batch_tag: str) -> None:
        # State is only committed when the batch is computed, so materialize it even if the write is skipped.
        review_totals(workspace).replace(checkpoint(totals_df).coalesce(1), batch_tag)

    return start(
        workspace,
        "tally",
        count_verdicts(verdicts),
        write_totals,
        trigger_interval,
        output_mode="complete",
    )


def emit_retraining_signals(
    workspace: Workspace, verdicts: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Emit a signal when a use case's review or error count since its last signal reaches the threshold.

    Only the first verdict for each predicted record is counted. `verdict_id` must increase across batches.
    """
    counted_reviews_table = workspace.table(
        "counted_reviews",
        "use_case string, uid string, verdict_id bigint, is_wrong boolean",
    )
    counters_table = workspace.table("review_counters", _COUNTER_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        with cached(
            take_first_per_key(batch_df, RECORD_KEY, ["verdict_id"])
        ) as deduped_df:
            predictions_df, counted_df = prefilter_by_batch_keys(
                deduped_df,
                RECORD_KEY,
                workspace.predictions.read(),
                counted_reviews_table.read(),
            )
            new_reviews_df = exclude_existing_keys(
                deduped_df.join(predictions_df, RECORD_KEY, "left_semi"),
                counted_df,
                RECORD_KEY,
            )
            reviews_df = counted_reviews_table.append(new_reviews_df, batch_tag)
        previous_counters = {
            use_case: FeedbackCounters(*counts)
            for use_case, *counts in counters_table.read().collect()
        }
        signals_df, updated_counters = compute_feedback_signals(
            reviews_df, previous_counters
        )
        # Update the counters last so that a replayed batch starts from the same values.
        retraining_signals(workspace).append(signals_df, batch_tag)
        rows = (
            {"use_case": use_case, **counts._asdict()}
            for use_case, counts in updated_counters.items()
        )
        counters_table.replace(
            create_local_df(workspace.spark, rows, _COUNTER_SCHEMA), batch_tag
        )

    valid_verdicts_df = verdicts.where(col("verdict").isin(CORRECT, INCORRECT)).select(
        *RECORD_KEY, "verdict_id", (col("verdict") == INCORRECT).alias("is_wrong")
    )
    return start_in_order(
        workspace,
        "signals",
        valid_verdicts_df,
        process_batch,
        trigger_interval,
        id_column="verdict_id",
    )
