"""Encode raw target values as integer class labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


def binarize_label(target: Column, negative: str) -> Column:
    """Return 0 if the target exactly matches `negative`, and 1 for any other value, including null."""
    return when(target == negative, 0).otherwise(1)


def map_label(target: Column, classes: Sequence[str | int]) -> Column:
    """Return the zero-based index of the target in `classes`, or null if it is unknown."""
    return coalesce(
        *(when(target == label, index) for index, label in enumerate(classes))
    )
