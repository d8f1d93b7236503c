"""Set-based operations for human review: building the review queue and deriving labels from verdicts.

An analyst marks a record's prediction as `correct` or `incorrect`. The earliest valid verdict
determines the record's label, which is then immutable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    nullif,
    struct,
    try_subtract,
    when,
)

from wardloom.operators.keys import broadcast_if_small
from wardloom.operators.ordering import add_row_numbers
from wardloom.schemas import RECORD_KEY
from wardloom.session import materialize
from wardloom.use_cases import DETECTION, MULTICLASS, UNREVIEWED, is_binary_use_case

CORRECT, INCORRECT = "correct", "incorrect"


def filter_labelled(feature_store: DataFrame) -> DataFrame:
    """Return the feature store rows that have a confirmed label."""
    return feature_store.where(
        col("outcome").isNotNull()
        & ((col("outcome") != UNREVIEWED) | ~is_binary_use_case())
    )


def filter_unlabelled(feature_store: DataFrame) -> DataFrame:
    """Return the feature store rows that have no label yet."""
    return feature_store.where(
        col("outcome").isNull()
        | ((col("outcome") == UNREVIEWED) & is_binary_use_case())
    )


def join_predictions(records: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner join `records` with `predictions` on the record key, adding `prediction`."""
    return records.join(predictions.select(*RECORD_KEY, "prediction"), RECORD_KEY)


def get_reviewed_predictions(
    feature_store: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Join labelled feature store rows with their non-null predictions and add the confirmed `label`."""
    reviewed_df = join_predictions(
        filter_labelled(feature_store), predictions.where("prediction IS NOT NULL")
    )
    return reviewed_df.withColumn("label", col("outcome"))


def find_misclassified(feature_store: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the reviewed predictions that differ from their label."""
    return get_reviewed_predictions(feature_store, predictions).where(
        "prediction != label"
    )


def build_review_queue(feature_store: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return all unlabelled records that have a prediction, numbered oldest first within each use case."""
    pending_df = join_predictions(
        filter_unlabelled(feature_store).select(*RECORD_KEY, "stored_at", "features"),
        predictions,
    )
    return add_row_numbers(
        pending_df,
        [asc_nulls_last("stored_at"), "uid"],
        "queue_position",
        by=["use_case"],
    )


def get_proposed_labels(predictions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the `proposal` and `verdict_id` of each record's earliest valid verdict.

    `correct` proposes the predicted class. `incorrect` proposes the opposite class for binary use cases,
    and the analyst's `corrected_label` otherwise. A verdict is valid if the proposed class is in range.
    """
    is_multiclass = ~is_binary_use_case()
    is_flow = col("use_case") == MULTICLASS.name
    max_class_id = (
        when(is_binary_use_case(), 1)
        .when(is_flow, MULTICLASS.n_classes - 1)
        .otherwise(2**31 - 1)
    )
    verdict_struct = struct("reviewed_at", "verdict_id", "corrected_label")
    is_valid_correction = ~is_multiclass | col("corrected_label").between(
        0, max_class_id
    )
    # Only the earliest verdict of each type matters, so pre-aggregate heavily reviewed records before the join.
    earliest_verdicts = verdicts.groupBy(*RECORD_KEY).agg(
        F.min(when(col("verdict") == CORRECT, verdict_struct)).alias("approval"),
        F.min(
            when((col("verdict") == INCORRECT) & is_valid_correction, verdict_struct)
        ).alias("objection"),
    )

    def candidate_if_valid(verdict_col: str, proposal: Column) -> Column:
        candidate = struct(
            f"{verdict_col}.reviewed_at",
            f"{verdict_col}.verdict_id",
            proposal.alias("proposal"),
        )
        return when(
            col(verdict_col).isNotNull() & proposal.between(0, max_class_id), candidate
        )

    correction = when(is_multiclass, col("objection.corrected_label")).otherwise(
        _flip_prediction()
    )
    earliest_candidate = least(
        candidate_if_valid("approval", col("prediction")),
        candidate_if_valid("objection", correction),
    )
    return (
        join_predictions(earliest_verdicts, predictions)
        .select(*RECORD_KEY, earliest_candidate.alias("winner"))
        .where("winner IS NOT NULL")
        .select(*RECORD_KEY, "winner.proposal", "winner.verdict_id")
    )


def get_label_updates(
    feature_store: DataFrame, predictions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return the previously unlabelled feature store rows that have a valid verdict, with the new label applied."""
    labels = materialize(get_proposed_labels(predictions, verdicts)).withColumnRenamed(
        "proposal", "outcome"
    )
    return (
        filter_unlabelled(feature_store)
        .drop("outcome", "verdict_id")
        .join(broadcast_if_small(labels), RECORD_KEY)
    )


def get_first_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the `verdict` and `verdict_id` of each record's earliest `correct` or `incorrect` verdict."""
    return (
        verdicts.where(col("verdict").isin(CORRECT, INCORRECT))
        .groupBy(*RECORD_KEY)
        .agg(F.min(struct("reviewed_at", "verdict_id", "verdict")).alias("first"))
        .select(*RECORD_KEY, "first.verdict", "first.verdict_id")
    )


def get_confirmation_updates(predictions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the unreviewed detections that have a verdict, with `confirmed` set accordingly."""
    is_detection = col("use_case") == DETECTION.name
    unreviewed_df = predictions.where(
        is_detection
        & confirmed_detection_outcome().isNull()
        & col("prediction").isin(0, 1)
    )
    reviewed_df = unreviewed_df.drop("verdict_id").join(
        get_first_verdicts(verdicts.where(is_detection)), RECORD_KEY
    )
    confirmed = when(col("verdict") == CORRECT, col("prediction")).otherwise(
        _flip_prediction()
    )
    return reviewed_df.withColumn("confirmed", confirmed).drop("verdict")


def confirmed_detection_outcome() -> Column:
    """Return the confirmed outcome of a detection, or null if it is unreviewed."""
    return nullif(col("confirmed"), lit(UNREVIEWED))


def count_verdicts(verdicts: DataFrame) -> DataFrame:
    """Count verdicts by type for each use case, deduplicating on `verdict_id`. Supports batch and streaming."""
    unique_verdicts = verdicts.select(
        "verdict_id", "use_case", "verdict"
    ).dropDuplicates(["verdict_id"])
    counts = unique_verdicts.groupBy("use_case").agg(
        count_if(col("verdict") == CORRECT).alias("n_correct"),
        count_if(col("verdict") == INCORRECT).alias("n_incorrect"),
        count("*").alias("n_total"),
    )
    return counts.withColumn("n_other", expr("n_total - n_correct - n_incorrect"))


def _flip_prediction() -> Column:
    return try_subtract(lit(1), col("prediction"))
