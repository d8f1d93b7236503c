"""Object detection average precision (AP), using 101-point interpolation at ten IoU thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lead, lit

from wardloom.functions.boxes import is_complete_box
from wardloom.operators.keys import broadcast_if_small
from wardloom.operators.matching import filter_evaluable_images, match_detections
from wardloom.operators.ordering import add_running_totals

IOU_PERCENTS = tuple(range(50, 100, 5))
RECALL_STEPS = 100


def compute_average_precision(
    images_df: DataFrame, iou_percents: Sequence[int] = IOU_PERCENTS
) -> DataFrame:
    """Return `n_true`, `n_detections`, `n_hits` and `ap` per IoU threshold for each class with ground-truth boxes.

    Boxes are usually skewed towards one class, so detections are ranked with distributed running totals.
    Only the maximum precision per recall level is kept, giving at most 101 rows per class and threshold.
    """
    truth_counts_df = (
        filter_evaluable_images(images_df)
        .select(explode("drawn").alias("box"))
        .where(is_complete_box(col("box")))
        .groupBy("box.class_id")
        .agg(count("*").alias("n_true"))
    )
    hit_flags = {
        f"hits{percent}": col(f"hit{percent}").cast("int") for percent in iou_percents
    }
    ranked_df = add_running_totals(
        match_detections(images_df, iou_percents).drop("drawn_no", "iou"),
        [desc("confidence"), "uid", "detection_no"],
        {"rank": lit(1), **hit_flags},
        by=["class_id"],
    )
    threshold_structs = ", ".join(
        f"({percent} AS iou_percent, hits{percent} AS hits)" for percent in iou_percents
    )
    recall_levels_df = (
        ranked_df.join(broadcast_if_small(truth_counts_df), "class_id")
        .selectExpr("class_id", "n_true", "rank", f"inline(array({threshold_structs}))")
        .groupBy(
            "class_id",
            "iou_percent",
            expr(f"{RECALL_STEPS} * hits div n_true").alias("level"),
        )
        .agg(
            expr("max(hits / rank) AS precision"),
            F.max("rank").alias("rank"),
            F.max("hits").alias("hits"),
        )
    )
    recall_desc_window = Window.partitionBy("class_id", "iou_percent").orderBy(
        desc("level")
    )
    levels_covered = col("level") - lead("level", 1, -1).over(recall_desc_window)
    ap_df = (
        recall_levels_df.withColumn(
            "area", F.max("precision").over(recall_desc_window) * levels_covered
        )
        .groupBy("class_id", "iou_percent")
        .agg(
            F.max("rank").alias("n_detections"),
            F.max("hits").alias("n_hits"),
            (F.sum("area") / (RECALL_STEPS + 1)).alias("ap"),
        )
    )
    class_thresholds_df = truth_counts_df.withColumn(
        "iou_percent", explode(lit(list(iou_percents)))
    )
    return class_thresholds_df.join(ap_df, ["class_id", "iou_percent"], "left").fillna(
        0
    )


def compute_mean_average_precision(images_df: DataFrame) -> dict[str, float]:
    """Return `map50`, `map75` and `map50_95` as unweighted means over classes, or 0 if there are no classes."""
    mean_ap_df = compute_average_precision(images_df).selectExpr(
        "avg(ap) FILTER (WHERE iou_percent = 50) AS map50",
        "avg(ap) FILTER (WHERE iou_percent = 75) AS map75",
        "avg(ap) AS map50_95",
    )
    return mean_ap_df.fillna(0).first().asDict()
