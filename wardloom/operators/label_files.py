"""YOLO label files: one `class x_center y_center width height` line per bounding box, normalized to 0..1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    left,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    when,
)

from wardloom.functions.boxes import (
    NO_OBJECT_LINE,
    is_complete_box,
    is_complete_detection,
    format_yolo_labels,
)
from wardloom.functions.numeric import parse_decimal_sql

LABEL_SUFFIX = ".txt"
PAIRED_SUFFIXES = (".jpg", ".png")
BOX_FIELDS = ("x_center", "y_center", "box_width", "box_height")


def build_annotation_label_files(images: DataFrame) -> DataFrame:
    """Return the `label_name` and `text` for each annotated image with valid dimensions."""
    text = format_yolo_labels(
        F.filter("drawn", is_complete_box), col("width"), col("height")
    )
    return images.where("drawn IS NOT NULL AND width > 0 AND height > 0").select(
        concat("uid", lit(LABEL_SUFFIX)).alias("label_name"),
        coalesce(text, lit(NO_OBJECT_LINE)).alias("text"),
    )


def format_detection_labels() -> Column:
    """Format an image's complete `detected` boxes as label text; null if there are none or its size is missing."""
    return format_yolo_labels(
        F.filter("detected", is_complete_detection), col("width"), col("height")
    )


def explode_label_lines(files: DataFrame) -> DataFrame:
    """Explode each file's `text` into one row per non-blank line, with its `line_no` and five parsed values.

    Also includes the line's raw `fields`. Values that cannot be parsed are null.
    """
    passthrough_cols = [name for name in files.columns if name != "text"]
    lines = files.select(
        *passthrough_cols, posexplode(split("text", "\r?\n")).alias("index", "line")
    )
    tokenized = lines.where(col("line").rlike("[^ \t]")).select(
        *passthrough_cols,
        (col("index") + 1).alias("line_no"),
        regexp_extract_all("line", lit("[^ \t]+"), 0).alias("fields"),
    )
    box_exprs = (
        f"{parse_decimal_sql(f'get(fields, {index})')} AS {name}"
        for index, name in enumerate(BOX_FIELDS, 1)
    )
    return tokenized.selectExpr(
        "*", "try_cast(fields[0] AS int) AS class_id", *box_exprs
    )


def parse_label_files(files: DataFrame) -> DataFrame:
    """Parse label lines and add a `status`: `malformed` (values set to null), `out_of_range`, `no_object` or `box`."""
    is_well_formed = expr(
        r"size(fields) = 5 AND fields[0] rlike r'\A[0-9]{1,9}\z' AND "
        + " AND ".join(f"{name} IS NOT NULL" for name in BOX_FIELDS)
    )
    status = (
        when(~is_well_formed, "malformed")
        .when((least(*BOX_FIELDS) < 0) | (greatest(*BOX_FIELDS) > 1), "out_of_range")
        .when((col("class_id") == 1) & (greatest(*BOX_FIELDS) == 0), "no_object")
        .otherwise("box")
    )
    values = {
        name: when(col("status") != "malformed", col(name))
        for name in ("class_id", *BOX_FIELDS)
    }
    return (
        explode_label_lines(files)
        .withColumn("status", status)
        .withColumns(values)
        .drop("fields")
    )


def extract_ground_truth_boxes(images: DataFrame) -> DataFrame:
    """Return the valid boxes in each image's `label` file as `drawn` corners in 0..1, omitting images with none."""
    lines = parse_label_files(
        images.select("image_name", col("label").cast("string").alias("text"))
    )
    corners = expr(
        """(class_id, x_center - box_width / 2 AS x1, y_center - box_height / 2 AS y1,
                      x_center + box_width / 2 AS x2, y_center + box_height / 2 AS y2)"""
    )
    ordered_boxes = array_sort(
        collect_list(struct("line_no", corners.alias("box")))
    ).box
    return (
        lines.where("status = 'box'")
        .groupBy("image_name")
        .agg(ordered_boxes.alias("drawn"))
    )


def pair_with_labels(members: DataFrame) -> DataFrame:
    """Pair each top-level image with the label file of the same stem, across all archives.

    Files are deduplicated by exact name, keeping the one from the latest archive. A stem has at most
    three distinct files, so a single shuffle by stem handles both deduplication and pairing.
    """
    name = col("member_name")
    suffixes = (*PAIRED_SUFFIXES, LABEL_SUFFIX)
    suffix = concat(lit("."), substring_index(name, ".", -1))
    files = members.where(
        ~name.contains("/") & name.contains(".") & suffix.isin(*suffixes)
    )
    stem = left(name, length(name) - length(suffix))

    def get_latest_file(target_suffix: str) -> Column:
        return max_by(
            struct(name.alias("name"), "content"),
            when(suffix == target_suffix, col("archive_id")),
        )

    files_by_stem = files.groupBy(stem.alias("stem")).agg(
        get_latest_file(LABEL_SUFFIX).alias("label"),
        array_compact(array(*map(get_latest_file, PAIRED_SUFFIXES))).alias("pictures"),
    )
    pairs = files_by_stem.where("label IS NOT NULL").select(
        "label", explode("pictures").alias("picture")
    )
    return pairs.selectExpr(
        "picture.name AS image_name",
        "picture.content AS image",
        "label.name AS label_name",
        "label.content AS label",
    )
