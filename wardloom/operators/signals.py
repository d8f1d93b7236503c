"""Parallel computation of retraining signals from an ordered sequence of reviews.

The review and error counters both reset whenever either reaches its threshold. Although this looks
sequential, the counters form a state machine with only a few dozen states. The first pass builds a
state transition table for each sorted run of reviews. Composing the tables gives each run's start
state, so the second pass can compute each run's signals independently.
"""

from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardloom.operators.ordering import RUN_COLUMN, sort_into_runs
from wardloom.session import checkpoint
from wardloom.use_cases import get_retraining_thresholds

SIGNALS_SCHEMA = (
    "use_case string, signal_no bigint, verdict_id bigint, n_reviewed int, n_wrong int"
)

_SUMMARIES_SCHEMA = f"use_case string, {RUN_COLUMN} bigint, wrong_limit bigint, end_state array<bigint>, n_signals array<bigint>"


class FeedbackCounters(NamedTuple):
    """A use case's review and error counts since its last signal, and its total signal count."""

    n_reviewed: int = 0
    n_wrong: int = 0
    n_signals: int = 0


def compute_feedback_signals(
    reviews: DataFrame, initial_counters: Mapping[str, FeedbackCounters]
) -> tuple[DataFrame, dict[str, FeedbackCounters]]:
    """Return the signals triggered by `reviews` (`use_case`, `verdict_id`, `is_wrong`) and the updated counters."""
    review_threshold, error_threshold = get_retraining_thresholds()
    sorted_reviews = sort_into_runs(
        reviews.select("use_case", "verdict_id", "is_wrong"), ["use_case", "verdict_id"]
    )
    # Checkpointing preserves partitioning and sort order, so neither pass needs a shuffle.
    runs = checkpoint(sorted_reviews).withColumns(
        {"reviewed_limit": review_threshold, "wrong_limit": error_threshold}
    )
    # Safe to collect: each summary row covers up to a million reviews.
    summaries = runs.mapInArrow(
        lambda batches: (run.summary() for run in _iter_review_runs(batches)),
        _SUMMARIES_SCHEMA,
    ).collect()

    counters = dict(initial_counters)
    start_counters = {}
    for run in sorted(summaries, key=lambda summary: summary[RUN_COLUMN]):
        start = start_counters[run.use_case, run[RUN_COLUMN]] = counters.get(
            run.use_case, FeedbackCounters()
        )
        state = start.n_reviewed * run.wrong_limit + start.n_wrong
        n_reviewed, n_wrong = divmod(run.end_state[state], run.wrong_limit)
        counters[run.use_case] = FeedbackCounters(
            n_reviewed, n_wrong, start.n_signals + run.n_signals[state]
        )
    return (
        runs.mapInArrow(
            lambda batches: (
                run.signals(start_counters[run.key])
                for run in _iter_review_runs(batches)
            ),
            SIGNALS_SCHEMA,
        ),
        counters,
    )


class _ReviewRun:
    """A run of consecutive reviews for one use case. Position p is the offset after the first p reviews."""

    def __init__(self, key: tuple[str, int], rows: pa.Table):
        self.key = key
        self._ids = rows["verdict_id"].to_numpy()
        self._size = rows.num_rows
        self._reviewed_limit = rows["reviewed_limit"][0].as_py()
        self._wrong_limit = rows["wrong_limit"][0].as_py()
        self._wrong_before = np.append(0, np.cumsum(rows["is_wrong"].to_numpy()))
        # Map a signal at each position to the next signal's position. The sentinel size + 1 means there is none.
        self._next = np.append(
            self._first_signal(np.arange(self._size + 1), self._wrong_before),
            self._size + 1,
        )

    def summary(self) -> pa.RecordBatch:
        """Return the end state and signal count for every start state, encoded as n_reviewed * wrong_limit + n_wrong."""
        end_states, signal_counts = [], []
        for state in range(self._reviewed_limit * self._wrong_limit):
            positions, cumulative_errors = self._resets(
                *divmod(state, self._wrong_limit)
            )
            end_states.append(
                (self._size - positions[-1]) * self._wrong_limit
                + self._wrong_before[-1]
                - cumulative_errors[-1]
            )
            signal_counts.append(len(positions) - 1)
        row = {
            "use_case": self.key[0],
            RUN_COLUMN: self.key[1],
            "wrong_limit": self._wrong_limit,
        }
        return pa.RecordBatch.from_pylist(
            [row | {"end_state": end_states, "n_signals": signal_counts}]
        )

    def signals(self, start: FeedbackCounters) -> pa.RecordBatch:
        positions, cumulative_errors = self._resets(start.n_reviewed, start.n_wrong)
        return pa.record_batch(
            {
                "use_case": pa.repeat(self.key[0], len(positions) - 1),
                "signal_no": start.n_signals + np.arange(1, len(positions)),
                "verdict_id": self._ids[positions[1:] - 1],
                "n_reviewed": np.diff(positions).astype(np.int32),
                "n_wrong": np.diff(cumulative_errors).astype(np.int32),
            }
        )

    def _resets(self, n_reviewed: int, n_wrong: int) -> tuple[np.ndarray, np.ndarray]:
        """Return positions and cumulative error counts for the last signal before the run and each signal in it."""
        signal_positions = self._first_signal(
            np.array([-n_reviewed]), np.array([-n_wrong])
        )
        for jump_table in self._leaps:
            signal_positions = np.append(signal_positions, jump_table[signal_positions])
        signal_positions = signal_positions[signal_positions <= self._size]
        return np.append(-n_reviewed, signal_positions), np.append(
            -n_wrong, self._wrong_before[signal_positions]
        )

    @cached_property
    def _leaps(self) -> list[np.ndarray]:
        """Binary lifting tables that jump 1, 2, 4, 8, ... signals ahead. Each doubles the number of known signals."""
        jump_tables = [self._next.astype(np.int32)]
        while jump_tables[-1][0] <= self._size:
            jump_tables.append(jump_tables[-1][jump_tables[-1]])
        return jump_tables

    def _first_signal(
        self, reset_positions: np.ndarray, errors_at_reset: np.ndarray
    ) -> np.ndarray:
        error_threshold_positions = np.searchsorted(
            self._wrong_before, errors_at_reset + self._wrong_limit
        )
        return np.minimum(
            reset_positions + self._reviewed_limit, error_threshold_positions
        )


def _iter_review_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_ReviewRun]:
    def split_by_run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        use_case_codes = batch["use_case"].dictionary_encode().indices.to_numpy()
        run_ids = batch[RUN_COLUMN].to_numpy()
        boundaries = np.flatnonzero(np.diff(use_case_codes) | np.diff(run_ids)) + 1
        return (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )

    chunks = (chunk for batch in filter(len, batches) for chunk in split_by_run(batch))
    for key, run_chunks in groupby(
        chunks,
        lambda chunk: (chunk["use_case"][0].as_py(), chunk[RUN_COLUMN][0].as_py()),
    ):
        yield _ReviewRun(key, pa.Table.from_batches(run_chunks))
