"""Rate-limited replay of a message backlog, to avoid overloading consumers."""

from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wardloom.operators.ordering import add_row_numbers
from wardloom.schemas import MESSAGES
from wardloom.session import cached
from wardloom.sources.tables import Table
from wardloom.sources.workspace import Workspace
from wardloom.streaming.runner import start_in_order


def replayed_messages(workspace: Workspace) -> Table:
    """Return the sink table for `replay_with_rate_limit`, which stores each message with its batch number."""
    return workspace.table("replayed_messages", f"{MESSAGES}, batch_no int")


def replay_with_rate_limit(
    workspace: Workspace,
    messages: DataFrame,
    batch_limit: int,
    pause_seconds: float,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Forward messages in ID order, at most `batch_limit` at a time.

    A file source can only limit a micro-batch by whole files, so each ID range is ranked and split
    into exact-size batches here. Each batch is fully written before pausing and starting the next.
    """
    if batch_limit < 1:
        raise ValueError(f"batch_limit must be at least 1, not {batch_limit}")
    sink = replayed_messages(workspace)

    def process_batch(backlog_df: DataFrame, batch_tag: str) -> None:
        committed_tags = sink.tags()
        prior_batch_count = sum(
            not tag.startswith(f"{batch_tag}-") for tag in committed_tags
        )
        # The cache is sorted by row number (`place`), so each batch's filter prunes the other cached blocks.
        with cached(add_row_numbers(backlog_df, ["message_id"], "place")) as ranked_df:
            for sub_batch_number, offset in enumerate(
                range(0, ranked_df.count(), batch_limit), start=1
            ):
                if f"{batch_tag}-{sub_batch_number}" in committed_tags:
                    continue
                if prior_batch_count + sub_batch_number > 1:
                    sleep(pause_seconds)
                sub_batch_df = ranked_df.where(
                    col("place").between(offset + 1, offset + batch_limit)
                )
                sink.append(
                    sub_batch_df.withColumn(
                        "batch_no", lit(prior_batch_count + sub_batch_number)
                    ),
                    f"{batch_tag}-{sub_batch_number}",
                )

    return start_in_order(
        workspace, "replay", messages, process_batch, trigger_interval
    )
