"""Match detections to ground-truth bounding boxes.

Each detection is matched to the same-class ground-truth box with the highest IoU. For each box, the
highest-confidence match that meets the IoU threshold is a true positive (Everingham et al., 2010).

Images with few ground-truth boxes are matched within their own row, without a shuffle. Crowded images
use a spatial grid join, which compares only boxes that share a cell and distributes the work across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from wardloom.functions.boxes import (
    edges,
    intersection_over_union,
    is_complete_box,
    is_complete_detection,
)
from wardloom.operators.keys import salted_left_join
from wardloom.session import materialize

GRID_JOIN_BOX_THRESHOLD = 64


def filter_evaluable_images(images: DataFrame) -> DataFrame:
    """Return the images that were both annotated and processed by the detector."""
    return images.where("drawn IS NOT NULL AND detected IS NOT NULL")


def match_detections(
    images: DataFrame,
    iou_percents: Sequence[int],
    grid_threshold: int = GRID_JOIN_BOX_THRESHOLD,
) -> DataFrame:
    """Return one row per complete detection with its matched box, their `iou`, and `hit<percent>` per threshold.

    Positions are 1-based indices into the original arrays. Ties are broken by the lowest position.
    """

    def to_indexed_truth(box: Column, index: Column) -> Column:
        truth = struct(
            (index + 1).alias("no"), box.class_id.alias("class_id"), *edges(box)
        )
        return when(is_complete_box(box), truth)

    evaluable = filter_evaluable_images(images).withColumn(
        "truths", array_compact(transform("drawn", to_indexed_truth))
    )
    is_crowded = size("drawn") > grid_threshold
    best_matches = _find_best_match_in_row(evaluable.where(~is_crowded))
    crowded_images = evaluable.where(is_crowded)
    if not crowded_images.isEmpty():
        best_matches = best_matches.unionByName(
            _find_best_match_by_grid(materialize(crowded_images))
        )
    matches = best_matches.selectExpr(
        *best_matches.drop("best").columns,
        "if(best.loss < 0, best.no, null) AS drawn_no",
        "if(best.loss < 0, -best.loss, 0d) AS iou",
    )

    # A match is a true positive at each threshold it meets, unless a higher-confidence match to its box also does.
    match_key = coalesce("drawn_no", -col("detection_no"))
    match_window = Window.partitionBy("uid", match_key).orderBy(
        desc("confidence"), "detection_no"
    )
    max_prior_iou = coalesce(
        F.max("iou").over(match_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
    )
    hit_exprs = (
        f"iou >= {percent} / 100 AND rival < {percent} / 100 AS hit{percent}"
        for percent in iou_percents
    )
    return matches.withColumn("rival", max_prior_iou).selectExpr(
        *matches.columns, *hit_exprs
    )


def _explode_detections(images: DataFrame, *passthrough_cols: str) -> DataFrame:
    exploded = images.select(
        "uid", *passthrough_cols, posexplode("detected").alias("index", "box")
    )
    return exploded.where(is_complete_detection(col("box"))).select(
        "uid",
        (col("index") + 1).alias("detection_no"),
        "box.class_id",
        "box.confidence",
        struct(*edges(col("box"))).alias("box"),
        *passthrough_cols,
    )


def _build_match_candidate(truth: Column) -> Column:
    """Build a candidate struct that sorts by descending IoU, then by ground-truth position."""
    return struct(
        (-intersection_over_union(col("box"), truth)).alias("loss"),
        truth.no.alias("no"),
    )


def _find_best_match_in_row(images: DataFrame) -> DataFrame:
    same_class_truths = F.filter(
        "truths", lambda truth: truth.class_id == col("class_id")
    )
    best_match = array_min(transform(same_class_truths, _build_match_candidate))
    return (
        _explode_detections(images, "truths")
        .withColumn("best", best_match)
        .drop("box", "truths")
    )


def _find_best_match_by_grid(images: DataFrame) -> DataFrame:
    """Find each detection's best match using a spatial grid join.

    The cell size is the image's median ground-truth box size, and there are about as many cells as boxes.
    The join is salted to spread the detections in a hot cell across tasks.
    """
    sorted_sides_sql = "sort_array(transform(truths, box -> greatest(box.right - box.left, box.bottom - box.top)))"
    gridded = images.selectExpr(
        "*",
        f"greatest(get({sorted_sides_sql}, int(size(truths) / 2)), 1e-9) AS cell_side",
        "1 + int(sqrt(size(truths))) AS grid_side",
    )
    truths = gridded.select(
        "uid", "cell_side", "grid_side", explode("truths").alias("truth")
    )
    # Deduplicate identical ground-truth boxes, since only the first can be matched.
    grouped_truths = truths.groupBy(
        "uid", "cell_side", "grid_side", "truth.class_id", col("truth").dropFields("no")
    )
    truth_cells = _explode_grid_cells(
        grouped_truths.agg(F.min("truth").alias("truth")), "truth"
    )
    detections = _explode_detections(gridded, "cell_side", "grid_side")
    best_matches = (
        salted_left_join(
            _explode_grid_cells(detections, "box"),
            truth_cells,
            ["uid", "class_id", "cell_x", "cell_y"],
            "detection_no",
        )
        .where("truth IS NOT NULL")
        .withColumn("claim", _build_match_candidate(col("truth")))
        .where("claim.loss < 0")
        .groupBy("uid", "detection_no")
        .agg(F.min("claim").alias("best"))
    )
    return detections.drop("box", "cell_side", "grid_side").join(
        best_matches, ["uid", "detection_no"], "left"
    )


def _explode_grid_cells(df: DataFrame, box_col: str) -> DataFrame:
    """Return one row per grid cell the box touches. Cell indices wrap around, so any coordinate maps to a cell."""

    def explode_axis(low_edge: str, high_edge: str) -> Column:
        first, last = (
            f"floor(greatest(least({box_col}.{edge} / cell_side, 1e15), -1e15))"
            for edge in (low_edge, high_edge)
        )
        cell_range_sql = f"sequence({first}, least({last}, {first} + grid_side - 1))"
        return expr(
            f"explode(transform({cell_range_sql}, cell -> pmod(cell, grid_side)))"
        )

    return df.withColumn("cell_x", explode_axis("left", "right")).withColumn(
        "cell_y", explode_axis("top", "bottom")
    )
