"""Run, evaluate and retrain the object detector."""

import uuid
from collections.abc import Callable
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardloom.functions.numeric import finite_or_null
from wardloom.functions.png import decode_grey_png
from wardloom.models.detector import (
    BrightRegion,
    compare_with_labels,
    train_bright_region,
)
from wardloom.operators.average_precision import compute_mean_average_precision
from wardloom.operators.detection import (
    Decoder,
    Detector,
    detect_objects,
    add_detection_outcomes,
)
from wardloom.operators.matching import filter_evaluable_images
from wardloom.operators.registry import (
    get_active_entries,
    get_next_version,
    filter_by_use_case,
)
from wardloom.operators.sampling import TEST, TRAIN, filter_by_split
from wardloom.plans.datasets import get_version_folder
from wardloom.plans.pictures import (
    UNDECODABLE,
    publish_pictures,
    readable_members,
    record_detection_version,
)
from wardloom.plans.promotion import promote_best
from wardloom.plans.retraining import Cycle, Trigger, on_feedback
from wardloom.plans.training import is_saved_in_workspace, register_model
from wardloom.schemas import DETECTED_BOXES
from wardloom.session import (
    create_empty_df,
    create_local_df,
    materialize,
    repartition_small_scan,
)
from wardloom.sources import files
from wardloom.sources.archives import IMAGE_PATTERN
from wardloom.sources.workspace import Workspace
from wardloom.use_cases import DETECTION

MODEL_NAME = "detector"

_SCORES_SCHEMA = "map50 double, map75 double, map50_95 double"
_EVALUATION_SCHEMA = f"""
    model_name string, data_version bigint, n_images bigint, {_SCORES_SCHEMA}, passes_gate boolean, would_promote boolean"""
_RETRAIN_REPORT_SCHEMA = f"""
    model_name string, data_version bigint, n_train bigint, n_test bigint, n_harvested bigint, n_skipped bigint,
    {_SCORES_SCHEMA}, promoted boolean"""

DetectorTrainer = Callable[[DataFrame, str, Decoder], Detector]


def fit_bright_region(pictures: DataFrame, uri: str, decode: Decoder) -> BrightRegion:
    """Train a detector on labelled images, save it under `uri` and return it. This is the default `DetectorTrainer`."""
    detector = train_bright_region(pictures, decode)
    files.write_json(pictures.sparkSession, f"{uri}/detector.json", asdict(detector))
    return detector


def load_active_bright_region(workspace: Workspace) -> BrightRegion | None:
    """Load the active detector saved in this workspace by `fit_bright_region`, or return None if there is none."""
    active_entry = (
        get_active_entries(filter_by_use_case(workspace.registry.read(), DETECTION))
        .where(is_saved_in_workspace(workspace))
        .first()
    )
    return (
        BrightRegion(
            **files.read_json(workspace.spark, f"{active_entry.uri}/detector.json")
        )
        if active_entry
        else None
    )


def detect_in_archives(
    workspace: Workspace,
    archives: DataFrame,
    load_detector: Callable[[], Detector],
    decode: Decoder = decode_grey_png,
) -> DataFrame:
    """Write and return the detected bounding boxes for each archived image. Unreadable images get null boxes."""
    schema = f"archive_id bigint, member_name string, width int, height int, detected {DETECTED_BOXES}"
    with readable_members(workspace, archives, IMAGE_PATTERN) as images:
        detections = detect_objects(images, "content", load_detector, decode)
        return workspace.table("detected_boxes", schema).replace(detections)


def record_outcomes(workspace: Workspace, images: DataFrame) -> DataFrame:
    """Insert a binary detection prediction for each image that has none yet, and return the inserted rows."""
    return workspace.predictions.insert_new(add_detection_outcomes(images))


def evaluate_and_register(
    workspace: Workspace, images: DataFrame, uri: str | None = None
) -> DataFrame:
    """Compute mAP for the detections in `images` and register their detector as the next version.

    The detector is not promoted; the returned row reports whether it would qualify.
    """
    version = get_next_version(workspace.versions.read(), DETECTION)
    best_map50 = (
        filter_by_use_case(workspace.registry.read(), DETECTION)
        .agg(F.max(finite_or_null(col("map50"))))
        .first()[0]
    )
    entry = _build_registry_entry(images, version, uri)
    record_detection_version(workspace, version)
    register_model(workspace, entry)
    passes_gate = entry["map50"] >= DETECTION.gate.floor
    evaluation = {
        "n_images": filter_evaluable_images(images).count(),
        "passes_gate": passes_gate,
        "would_promote": passes_gate and entry["map50"] >= (best_map50 or 0.0),
    }
    return create_local_df(workspace.spark, [entry | evaluation], _EVALUATION_SCHEMA)


def retrain_detector(
    workspace: Workspace,
    archives: DataFrame,
    trainer: DetectorTrainer = fit_bright_region,
    trigger: Trigger = on_feedback,
    decode: Decoder = decode_grey_png,
) -> DataFrame:
    """Run a detector retraining cycle and return a one-row report, or no rows if the trigger does not fire.

    The detector is trained on 80% of the archived image/label pairs plus all approved uploads, and evaluated on
    the remaining 20%. Images that `decode` cannot read are quarantined and counted in `n_skipped` rather than
    `n_train` or `n_test`. The detector with the best mAP50 across all versions is then promoted.
    """
    cycle = Cycle.begin(workspace, DETECTION, trigger)
    if cycle is None:
        return create_empty_df(workspace.spark, _RETRAIN_REPORT_SCHEMA)
    images = publish_pictures(workspace, archives, cycle.version, decode)
    split_counts = images.selectExpr(
        f"count_if(split = '{TRAIN}') AS n_train",
        f"count_if(split = '{TEST}') AS n_test",
        f"count_if(split = '{TRAIN}' AND harvested) AS n_harvested",
        f"count_if(split = '{UNDECODABLE}') AS n_skipped",
    ).first()

    uri = f"{get_version_folder(workspace, 'models', DETECTION, cycle.version)}/{MODEL_NAME}/{uuid.uuid4().hex[:12]}"
    detector = trainer(
        repartition_small_scan(filter_by_split(images, TRAIN)), uri, decode
    )
    evaluation_df = materialize(
        compare_with_labels(
            repartition_small_scan(filter_by_split(images, TEST)), detector, decode
        )
    )
    register_model(workspace, _build_registry_entry(evaluation_df, cycle.version, uri))

    is_new_model = (col("model_name") == MODEL_NAME) & (
        col("data_version") == cycle.version
    )
    entry = promote_best(workspace, [DETECTION]).where(is_new_model).first().asDict()
    cycle.finish()
    return create_local_df(
        workspace.spark,
        [entry | split_counts.asDict() | {"promoted": entry["in_use"]}],
        _RETRAIN_REPORT_SCHEMA,
    )


def _build_registry_entry(
    images: DataFrame, version: int, uri: str | None
) -> dict[str, Any]:
    key = {
        "use_case": DETECTION.name,
        "model_name": MODEL_NAME,
        "data_version": version,
    }
    return {**key, "uri": uri, **compute_mean_average_precision(images)}
