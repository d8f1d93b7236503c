"""Bounding box geometry and YOLO labels. A box is a struct of `class_id` and two opposite corners in any order."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    greatest,
    least,
    lit,
    size,
    transform,
    when,
)

from wardloom.functions.numeric import is_finite, ratio

# Label line for an image with no objects.
NO_OBJECT_LINE = "1 0 0 0 0"

_CORNERS = ("x1", "y1", "x2", "y2")


def is_complete_box(box: Column) -> Column:
    """Check that the class ID and all corner coordinates are non-null and finite."""
    return reduce(
        and_,
        (is_finite(box[name].cast("double")) for name in _CORNERS),
        box.class_id.isNotNull(),
    )


def is_complete_detection(box: Column) -> Column:
    """Check that a detected box is complete and has a finite confidence."""
    return is_complete_box(box) & is_finite(box.confidence)


def edges(box: Column) -> list[Column]:
    """Return the box's `left`, `top`, `right` and `bottom` edges as doubles."""
    x1, y1, x2, y2 = (box[name].cast("double") for name in _CORNERS)
    return [
        least(x1, x2).alias("left"),
        least(y1, y2).alias("top"),
        greatest(x1, x2).alias("right"),
        greatest(y1, y2).alias("bottom"),
    ]


def intersection_over_union(a: Column, b: Column) -> Column:
    """Return the IoU of two `edges` structs, or 0 if their union has zero area."""
    overlap_width = greatest(
        least(a.right, b.right) - greatest(a.left, b.left), lit(0.0)
    )
    overlap_height = greatest(
        least(a.bottom, b.bottom) - greatest(a.top, b.top), lit(0.0)
    )
    intersection = overlap_width * overlap_height
    return ratio(intersection, _area(a) + _area(b) - intersection)


def format_yolo_labels(boxes: Column, width: Column, height: Column) -> Column:
    """Format each box as a `class x_center y_center width height` line, normalised by the image size.

    Return null if there are no boxes or either image dimension is not positive.
    """

    def format_line(box: Column) -> Column:
        x1, y1, x2, y2 = (box[name].cast("double") for name in _CORNERS)
        normalised = (
            (x1 + x2) / 2 / width,
            (y1 + y2) / 2 / height,
            F.abs(x2 - x1) / width,
            F.abs(y2 - y1) / height,
        )
        return concat_ws(
            " ", *(value.cast("string") for value in (box.class_id, *normalised))
        )

    return when(
        (width > 0) & (height > 0) & (size(boxes) > 0),
        array_join(transform(boxes, format_line), "\n"),
    )


def _area(box: Column) -> Column:
    return (box.right - box.left) * (box.bottom - box.top)
