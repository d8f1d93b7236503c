"""Classification metrics for DataFrames with `label` and `prediction` columns.

The input is scanned once and aggregated into counts per true and predicted class. All metrics are
derived from that small table. Ratios with a zero denominator are 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    when,
)

from wardloom.functions.numeric import ratio
from wardloom.session import checkpoint

POSITIVE_CLASS = 1


def compute_confusion_counts(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count `n` of each observed (label, prediction) pair, ignoring rows where either is null."""
    pairs = predictions.where("label IS NOT NULL AND prediction IS NOT NULL")
    return pairs.groupBy(*by, "label", "prediction").agg(count("*").alias("n"))


def compute_confusion_matrix(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix over all true and predicted classes, including zero-count cells."""
    counts = checkpoint(
        compute_confusion_counts(predictions, by).toDF(
            *by, "true_label", "predicted_label", "n"
        )
    )
    classes = array_union(collect_set("true_label"), collect_set("predicted_label"))
    group_classes = counts.groupBy(*by).agg(classes.alias("classes"))
    class_pairs = group_classes.withColumn("true_label", explode("classes")).withColumn(
        "predicted_label", explode("classes")
    )
    return (
        class_pairs.drop("classes")
        .join(counts, [*by, "true_label", "predicted_label"], "left")
        .fillna(0, ["n"])
    )


def compute_classification_report(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute support, precision, recall and F1 for each true or predicted class."""
    label_struct = "(label AS class_id, n AS support, 0L AS n_predicted, if(label = prediction, n, 0L) AS n_correct)"
    prediction_struct = (
        "(prediction AS class_id, 0L AS support, n AS n_predicted, 0L AS n_correct)"
    )
    counts = (
        compute_confusion_counts(predictions, by)
        .selectExpr(*by, f"inline(array({label_struct}, {prediction_struct}))")
        .groupBy(*by, "class_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("support", "n_predicted", "n_correct")
            )
        )
    )
    n_correct = col("n_correct")
    support = col("support")
    n_predicted = col("n_predicted")
    return counts.select(
        "*",
        ratio(n_correct, n_predicted).alias("precision_score"),
        ratio(n_correct, support).alias("recall_score"),
        ratio(2 * n_correct, support + n_predicted).alias("f1"),
    )


def compute_classification_summary(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, positive-class counts and scores, and macro and support-weighted averages."""

    def sum_or_zero(value: Column | str) -> Column:
        return coalesce(F.sum(value), lit(0))

    def get_positive_metric(name: str) -> Column:
        return sum_or_zero(when(col("class_id") == POSITIVE_CLASS, col(name)))

    n = sum_or_zero("support")
    n_classes = count("*")
    tp = get_positive_metric("n_correct")
    fp = get_positive_metric("n_predicted") - tp
    fn = get_positive_metric("support") - tp
    return (
        compute_classification_report(predictions, by)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            n_classes.cast("int").alias("n_classes"),
            sum_or_zero("n_correct").alias("n_correct"),
            ratio(sum_or_zero("n_correct"), n).alias("accuracy"),
            tp.alias("tp"),
            fp.alias("fp"),
            fn.alias("fn"),
            (n - tp - fp - fn).alias("tn"),
            *(
                get_positive_metric(name).alias(name)
                for name in ("precision_score", "recall_score", "f1")
            ),
            ratio(sum_or_zero("precision_score"), n_classes).alias("macro_precision"),
            ratio(sum_or_zero("recall_score"), n_classes).alias("macro_recall"),
            ratio(sum_or_zero("f1"), n_classes).alias("macro_f1"),
            ratio(sum_or_zero(expr("f1 * support")), n).alias("weighted_f1"),
        )
    )
