"""Run object detection on images and convert the bounding boxes into outcomes."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, size
from pyspark.sql.pandas.types import to_arrow_type

from wardloom.functions.boxes import is_complete_detection
from wardloom.functions.png import decode_grey_png
from wardloom.schemas import DETECTED_BOXES
from wardloom.session import parse_schema
from wardloom.use_cases import DETECTION, UNREVIEWED


class Box(NamedTuple):
    """The bounding box of a detected object, in pixels from the top-left corner."""

    class_id: int
    confidence: float
    x1: float
    y1: float
    x2: float
    y2: float


Detector = Callable[[np.ndarray], Iterable[Box]]
Decoder = Callable[[bytes], np.ndarray | None]


def detect_objects(
    images_df: DataFrame,
    column: str,
    load_detector: Callable[[], Detector],
    decode: Decoder = decode_grey_png,
) -> DataFrame:
    """Add the `width`, `height` and `detected` boxes of the image in `column`.

    `load_detector` is called once per task, so it may load a large model. All three columns are null
    if `decode` cannot convert the bytes to a pixel array.
    """
    result_type = parse_schema(f"width int, height int, detected {DETECTED_BOXES}")
    arrow_type = to_arrow_type(result_type)

    def detect_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        detector = load_detector()

        def detect_in_image(content: bytes | None) -> tuple | None:
            pixels = None if content is None else decode(content)
            if pixels is None:
                return None
            return (
                pixels.shape[1],
                pixels.shape[0],
                [tuple(box) for box in detector(pixels)],
            )

        for batch in batches:
            yield pa.array(
                [detect_in_image(content.as_py()) for content in batch], arrow_type
            )

    # Mark the UDF as non-deterministic so that a downstream filter does not make Spark run the detector twice.
    detections_df = images_df.withColumn(
        "_findings",
        arrow_udf(detect_in_batches, result_type).asNondeterministic()(column),
    )
    return detections_df.select(*images_df.columns, "_findings.*")


def is_decodable_image(
    content: Column | str, decode: Decoder = decode_grey_png
) -> Column:
    """Return a boolean column indicating whether `decode` can convert the bytes to a pixel array."""

    @arrow_udf("boolean")
    def can_decode(batch: pa.Array) -> pa.Array:
        return pa.array(
            [item.is_valid and decode(item.as_py()) is not None for item in batch],
            pa.bool_(),
        )

    return can_decode(content)


def add_detection_outcomes(images_df: DataFrame) -> DataFrame:
    """Keep images processed by the detector and add `n_boxes` and an unreviewed prediction.

    The prediction is 1 if the image has at least one complete box, and 0 otherwise.
    """
    box_counts_df = images_df.where("detected IS NOT NULL").withColumn(
        "n_boxes", size(F.filter("detected", is_complete_detection))
    )
    return box_counts_df.withColumns(
        {
            "use_case": lit(DETECTION.name),
            "prediction": (col("n_boxes") > 0).cast("int"),
            "confirmed": lit(UNREVIEWED),
        }
    )
