"""A simple trainable detector that finds the bright region of a greyscale image.

It lets the detection loop run without a neural network. Every job that needs a detector takes it
as a parameter, so a production model can replace it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    desc,
    explode,
    lit,
    struct,
    transform,
)

from wardloom.functions.boxes import edges, intersection_over_union
from wardloom.functions.png import decode_grey_png
from wardloom.operators.detection import Box, Decoder, Detector, detect_objects
from wardloom.operators.label_files import extract_ground_truth_boxes

OBJECT_CLASS = 0
DEFAULT_BRIGHTNESS = 200
BRIGHTNESS_CHOICES = tuple(range(40, 256, 20))


@dataclass(frozen=True)
class BrightRegion:
    """Finds the bounding box of all pixels at or above a brightness threshold."""

    brightness: int = DEFAULT_BRIGHTNESS

    def __call__(self, pixels: np.ndarray) -> list[Box]:
        """Return the bounding box, if any. Its confidence is the fraction of its pixels that meet the threshold."""
        mask = pixels >= self.brightness
        rows = np.flatnonzero(mask.any(axis=1))
        columns = np.flatnonzero(mask.any(axis=0))
        if not rows.size:
            return []
        x1 = int(columns[0])
        y1 = int(rows[0])
        x2 = int(columns[-1]) + 1
        y2 = int(rows[-1]) + 1
        return [
            Box(
                OBJECT_CLASS,
                np.count_nonzero(mask) / ((x2 - x1) * (y2 - y1)),
                x1,
                y1,
                x2,
                y2,
            )
        ]


def compare_with_labels(
    images_df: DataFrame, detector: Detector, decode: Decoder = decode_grey_png
) -> DataFrame:
    """Return ground-truth (`drawn`) and `detected` boxes for each readable labelled image, normalised to 0..1."""
    normalised_sql = """transform(detected, box -> (box.class_id AS class_id, box.confidence AS confidence,
        box.x1 / width AS x1, box.y1 / height AS y1, box.x2 / width AS x2, box.y2 / height AS y2)) AS detected"""
    detections_df = detect_objects(images_df, "image", lambda: detector, decode).where(
        "detected IS NOT NULL"
    )
    joined_df = detections_df.selectExpr("image_name", normalised_sql).join(
        extract_ground_truth_boxes(images_df), "image_name", "left"
    )
    return joined_df.selectExpr(
        "image_name AS uid", "coalesce(drawn, array()) AS drawn", "detected"
    )


def train_bright_region(
    images_df: DataFrame,
    decode: Decoder = decode_grey_png,
    thresholds: Sequence[int] = BRIGHTNESS_CHOICES,
) -> BrightRegion:
    """Select the brightness threshold whose boxes best match the ground truth, in one pass over the images."""

    def sweep_thresholds(pixels: np.ndarray) -> list[Box]:
        return [
            box._replace(class_id=threshold)
            for threshold in thresholds
            for box in BrightRegion(threshold)(pixels)
        ]

    trials_df = compare_with_labels(images_df, sweep_thresholds, decode).select(
        "drawn", explode("detected").alias("box")
    )
    pred_box = struct(*edges(col("box")))
    max_iou = array_max(
        transform(
            "drawn",
            lambda true_box: intersection_over_union(
                pred_box, struct(*edges(true_box))
            ),
        )
    )
    # Score each box as IoU - 0.5 to penalise poorly localised boxes and false positives.
    reward = F.sum(coalesce(max_iou, lit(0.0)) - 0.5).alias("reward")
    best = (
        trials_df.groupBy("box.class_id")
        .agg(reward)
        .orderBy(desc("reward"), desc("class_id"))
        .first()
    )
    return BrightRegion(best.class_id) if best else BrightRegion()
