"""Object detection queries: image datasets, label files, inference and evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    split,
    when,
)

from wardloom.functions.payloads import encode_base64
from wardloom.models.detector import BrightRegion
from wardloom.operators import average_precision, label_files, matching
from wardloom.operators.label_files import BOX_FIELDS
from wardloom.operators.registry import get_active_entries
from wardloom.operators.sampling import TRAIN, filter_by_split
from wardloom.plans import detector, pictures
from wardloom.sources.archives import LABEL_FILE_PATTERN, read_members, filter_valid
from wardloom.sources.exports import ExportReader
from wardloom.sources.file_tree import scan_files
from wardloom.sources.workspace import Workspace
from wardloom.streaming import consumers, producers
from wardloom.streaming.bootstrap import harvest_and_redetect
from wardloom.streaming.runner import finish
from wardloom.streaming.topics import JsonLinesBroker


def extract_image_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all image archives into one table and return each file's size and SHA-256 digest."""
    files = pictures.extract_archives(
        Workspace.scratch(spark), _read_archives(spark, data_dir)
    )
    return files.select(
        "archive_id", "member_name", _size("content"), _digest("content", "sha256")
    )


def build_image_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair archived images with their label files and split the pairs into training and test sets."""
    pairs = pictures.build_picture_dataset(
        Workspace.scratch(spark), _read_archives(spark, data_dir)
    )
    digests = (_digest("image", "image_sha256"), _digest("label", "label_sha256"))
    return pairs.select("image_name", "label_name", *digests, "split")


def export_image_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the split image dataset in the directory layout used for detector training and list its files."""
    workspace = Workspace.scratch(spark)
    root = workspace.path("picture_tree")
    pictures.export_pictures(
        pictures.build_picture_dataset(workspace, _read_archives(spark, data_dir)), root
    )
    exported_files = scan_files(spark, root, pictures.STORED_EXTENSIONS)
    return exported_files.select(
        "relative_path", _size("content"), _digest("content", "sha256")
    )


def detection_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreviewed detections whose image is available, in upload order."""
    exports = ExportReader(spark, data_dir)
    uploads = pictures.extract_uploads(exports.read("messages"), exports.read("images"))
    queue = pictures.write_picture_queue(exports.working_copy("predictions"), uploads)
    return queue.select(
        "uid",
        "queue_position",
        "prediction",
        _digest("image", "sha256"),
        _count_label_lines(),
    )


def harvest_confirmed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add uploads with a confirmed detection to the training split and return them."""
    exports = ExportReader(spark, data_dir)
    uploads = pictures.extract_uploads(exports.read("messages"), exports.read("images"))
    return pictures.ingest_confirmed_uploads(
        exports.working_copy("predictions"), exports.read("verdicts"), uploads
    ).select(
        regexp_replace("image_name", r"\.jpg\z", "").alias("uid"),
        "image_name",
        _size("image"),
        _digest("image", "sha256"),
        "label_name",
        _count_label_lines(),
    )


def write_box_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write manually annotated bounding boxes to label files and return one row per line."""
    label_files_df = pictures.write_annotation_labels(
        Workspace.scratch(spark), ExportReader(spark, data_dir).read("images")
    )
    return label_files.explode_label_lines(label_files_df).select(
        "label_name", "line_no", "class_id", *BOX_FIELDS
    )


def parse_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the archived label files, flagging lines that are invalid for training."""
    files = filter_valid(
        read_members(_read_archives(spark, data_dir), LABEL_FILE_PATTERN)
    )
    label_texts = files.selectExpr(
        "archive_id", "member_name AS label_name", "string(content) AS text"
    )
    lines = label_files.parse_label_files(label_texts)
    return lines.select(
        "archive_id", "label_name", "line_no", "status", "class_id", *BOX_FIELDS
    )


def publish_image_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived images as JSON Lines and return the sent records."""
    workspace = Workspace.scratch(spark)
    broker = JsonLinesBroker(spark, workspace.path("topics"))
    sent = producers.publish_images(
        workspace, _read_archives(spark, data_dir), broker, "image_archives"
    )
    return sent.select(
        "archive_id", "member_name", "uid", encode_base64("content").alias("image")
    )


def detect_objects_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bright-region detector on all archived images."""
    detections = detector.detect_in_archives(
        Workspace.scratch(spark), _read_archives(spark, data_dir), BrightRegion
    )
    status = (
        when(isnull("detected"), "unreadable")
        .when(size("detected") > 0, "found")
        .otherwise("none")
    )
    return detections.select(
        "archive_id", "member_name", status.alias("status"), *_first_box_columns()
    )


def stream_detect_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bright-region detector on each new upload and return the predictions queued for review."""
    exports = ExportReader(spark, data_dir)
    workspace = exports.working_copy("predictions")
    finish(
        consumers.detect_uploads(workspace, exports.stream("messages"), BrightRegion)
    )
    boxes = consumers.uploads(workspace).read().select("uid", *_first_box_columns())
    return (
        workspace.predictions.appended()
        .select("uid", "message_id", "prediction", "confirmed")
        .join(boxes, "uid")
    )


def record_detection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a binary detection outcome for each image that has detector output but no prediction yet."""
    exports = ExportReader(spark, data_dir)
    new_predictions = detector.record_outcomes(
        exports.working_copy("predictions"), exports.read("images")
    )
    return new_predictions.select("uid", "n_boxes", "prediction", "confirmed")


def match_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each detection to the ground-truth box with the highest IoU and flag true positives at 50% and 75% IoU."""
    return matching.match_detections(
        ExportReader(spark, data_dir).read("images"), (50, 75)
    ).drop("confidence")


def average_precision_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detector's per-class average precision at ten IoU thresholds."""
    return average_precision.compute_average_precision(
        ExportReader(spark, data_dir).read("images")
    )


def evaluate_and_register_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the detector with its mAP as the next version and report whether it qualifies for promotion."""
    exports = ExportReader(spark, data_dir)
    workspace = exports.working_copy("dataset_versions", "model_registry")
    return detector.evaluate_and_register(workspace, exports.read("images"))


def retrain_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detection retraining cycle and report the new detector's mAP on held-out images."""
    workspace = ExportReader(spark, data_dir).working_copy(
        "predictions", "dataset_versions", "model_registry"
    )
    return detector.retrain_detector(workspace, _read_archives(spark, data_dir))


def harvest_retrain_redetect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an initial detector on archived images and confirmed uploads, then return each new upload's top detection."""
    exports = ExportReader(spark, data_dir)
    workspace = exports.working_copy("predictions")
    verdicts = exports.read("verdicts")
    uploads = pictures.extract_uploads(exports.read("messages"), exports.read("images"))
    finish(
        harvest_and_redetect(
            workspace,
            _read_archives(spark, data_dir),
            verdicts,
            uploads,
            exports.stream("messages"),
        )
    )

    train_df = filter_by_split(
        pictures.get_picture_version_table(workspace, 1).read(), TRAIN
    )
    n_harvested, n_train = train_df.agg(count_if("harvested"), count("*")).first()
    active_entry = get_active_entries(workspace.registry.read()).first()
    metadata = {
        "n_harvested": n_harvested,
        "n_train": n_train,
        "data_version": active_entry and active_entry.data_version,
    }
    top_box = expr(
        "array_max(transform(detected, box -> (box.confidence AS confidence, box AS box))).box"
    )
    return (
        consumers.uploads(workspace)
        .read()
        .select(
            "uid",
            "message_id",
            *(
                lit(value).cast("bigint").alias(name)
                for name, value in metadata.items()
            ),
            (array_size("detected") > 0).cast("int").alias("prediction"),
            *(top_box[coord].alias(coord) for coord in ("x1", "y1", "x2", "y2")),
        )
    )


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportReader(spark, data_dir).read("image_archives")


def _size(column: str) -> Column:
    return octet_length(column).cast("bigint").alias("n_bytes")


def _digest(column: str, alias: str) -> Column:
    return sha2(column, 256).alias(alias)


def _count_label_lines() -> Column:
    return coalesce(array_size(split(col("label").cast("string"), "\n")), lit(0)).alias(
        "n_boxes"
    )


def _first_box_columns() -> list[Column]:
    return [
        get("detected", 0)[coord].cast("int").alias(coord)
        for coord in ("x1", "y1", "x2", "y2")
    ]
