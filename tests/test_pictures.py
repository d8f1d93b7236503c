import base64
import hashlib
import json
import math
import re

import numpy as np
import pytest

from tests.support import (
    DIRTY_DATA_DIR,
    SMALL,
    TINY,
    collect_dicts,
    read_exported_rows,
    make_exports_with_overrides,
    make_df,
    make_png,
    make_zip,
    collect_sorted_tuples,
    unzip,
)
from wardloom import schemas
from wardloom.functions.png import decode_grey_png
from wardloom.operators import average_precision, label_files, matching
from wardloom.operators.detection import Box, detect_objects
from wardloom.plans import detector
from wardloom.plans import pictures as picture_plans
from wardloom.queries import pictures
from wardloom.sources.exports import ExportReader


@pytest.fixture(scope="module")
def members():
    """Return the content of every archived file, keyed by (archive id, name), in upload order."""
    archives = sorted(
        read_exported_rows(DIRTY_DATA_DIR, "image_archives"),
        key=lambda row: row["archive_id"],
    )
    return {
        (row["archive_id"], name): content
        for row in archives
        for name, content in unzip(row)
        if name[-1] != "/"
    }


def is_picture(name):
    return name.lower().endswith((".jpg", ".jpeg", ".png"))


def digest(content):
    return hashlib.sha256(content).hexdigest()


def find_bright_box(content):
    pixels = decode_grey_png(content)
    if pixels is None or pixels.max() < 200:
        return ("unreadable" if pixels is None else "none", None, None, None, None)
    rows, columns = np.nonzero(pixels >= 200)
    return ("found", columns.min(), rows.min(), columns.max() + 1, rows.max() + 1)


def test_archive_extraction_matches_python_unzip(spark, members):
    expected = sorted(
        (*key, len(content), digest(content)) for key, content in members.items()
    )
    assert (
        collect_sorted_tuples(pictures.extract_image_archives(spark, DIRTY_DATA_DIR))
        == expected
    )


def test_dataset_and_export_contain_exactly_the_image_label_pairs(spark, members):
    digests = {
        name: digest(content)
        for (_, name), content in members.items()
        if "/" not in name
    }
    pairs = {
        name: f"{name[:-4]}.txt" for name in digests if name.endswith((".jpg", ".png"))
    }
    rows = collect_sorted_tuples(pictures.build_image_dataset(spark, DIRTY_DATA_DIR))
    assert [row[:4] for row in rows] == sorted(
        (image, label, digests[image], digests[label])
        for image, label in pairs.items()
        if label in digests
    )
    assert sum(row[4] == "test" for row in rows) == math.ceil(len(rows) / 5)
    expected_files = {
        (f"{row[4]}/{kind}/0/{row[n]}", row[n + 2])
        for row in rows
        for n, kind in enumerate(("images", "labels"))
    }
    assert collect_sorted_tuples(
        pictures.export_image_dataset(spark, DIRTY_DATA_DIR), "relative_path", "sha256"
    ) == sorted(expected_files)


def test_pairing_matches_names_exactly_and_prefers_latest_archive(spark, workspace):
    older_zip = make_zip(
        [
            ("a.v2.jpg", "old"),
            ("a.v2.png", "p"),
            ("b.JPG", ""),
            ("b.txt", ""),
            ("C.png", ""),
            ("txt", ""),
        ]
    )
    newer_zip = make_zip(
        [
            ("a.v2.jpg", "new"),
            ("a.v2.txt", "l"),
            ("c.txt", ""),
            ("d/C.txt", ""),
            ("png", ""),
        ]
    )
    archives_df = make_df(
        spark,
        schemas.ARCHIVES,
        [(2, "b.zip", newer_zip), (1, "a.zip", older_zip), (3, "c.zip", b"no zip")],
    )
    pairs_df = picture_plans.build_picture_dataset(workspace, archives_df)
    assert collect_sorted_tuples(pairs_df, "image_name", "image", "label") == [
        ("a.v2.jpg", b"new", b"l"),
        ("a.v2.png", b"p", b"l"),
    ]
    assert collect_sorted_tuples(workspace.quarantine.read(), "archive_id") == [(3,)]


def test_label_lines_are_classified(spark):
    # Synthetic label file with deliberately malformed lines.
    status_by_line = {
        " 0\t.5  5e-1 1 0 ": "box",
        " \t": None,
        "1 0 0.0 -0 0": "no_object",
        "0 0 0 0 0": "box",
        "0 1.01 0 0 0": "out_of_range",
        "0 0 0 0 0 0": "malformed",
        "0.0 0 0 0 0": "malformed",
        "0 nan 0 0 0": "malformed",
        "0 0 0 0 1d": "malformed",
        "1234567890 0 0 0 0": "malformed",
    }
    parsed = collect_sorted_tuples(
        label_files.parse_label_files(
            make_df(spark, "text string", [("\r\n".join(status_by_line),)])
        )
    )
    assert [(row[0], row[-1]) for row in parsed] == [
        item for item in enumerate(status_by_line.values(), start=1) if item[1]
    ]
    assert parsed[0][1:6] == (0, 0.5, 0.5, 1, 0)
    assert {row[1:6] for row in parsed if row[-1] == "malformed"} == {(None,) * 5}


def test_every_archived_label_line_is_parsed(spark, members):
    lines = {
        (*key, line_no): line.split()
        for key, content in members.items()
        if key[1].endswith(".txt") and "/" not in key[1]
        for line_no, line in enumerate(content.decode().split("\n"), start=1)
        if line.split()
    }
    rows = collect_sorted_tuples(pictures.parse_label_files(spark, DIRTY_DATA_DIR))
    assert [row[:3] for row in rows] == sorted(lines)
    assert all(
        list(row[4:]) == list(map(float, lines[row[:3]]))
        for row in rows
        if row[3] != "malformed"
    )


def test_published_images_decode_to_original_bytes(spark, members):
    rows = collect_sorted_tuples(pictures.publish_image_messages(spark, DIRTY_DATA_DIR))
    decoded = {
        (archive_id, name): base64.b64decode(image, validate=True)
        for archive_id, name, _, image in rows
    }
    assert decoded == {
        key: content for key, content in members.items() if is_picture(key[1])
    }
    assert len({row[2] for row in rows}) == len(rows)


def test_batch_detection_matches_per_image_reference(spark, members):
    expected = sorted(
        (*key, *find_bright_box(content))
        for key, content in members.items()
        if is_picture(key[1])
    )
    assert (
        collect_sorted_tuples(pictures.detect_objects_batch(spark, DIRTY_DATA_DIR))
        == expected
    )


def test_stream_detection_matches_python_reference_consumer(spark):
    seen_uids = {
        row["uid"]
        for row in read_exported_rows(DIRTY_DATA_DIR, "predictions")
        if row["use_case"] == "detection"
    }
    expected = []
    for message in sorted(
        read_exported_rows(DIRTY_DATA_DIR, "messages"),
        key=lambda row: row["message_id"],
    ):
        try:
            payload = json.loads(message["payload"])
            uid, (status, *box) = payload["uid"], find_bright_box(
                base64.b64decode(payload["image"], validate=True)
            )
        except (TypeError, ValueError, KeyError):
            continue
        if uid and uid not in seen_uids and status != "unreadable":
            seen_uids.add(uid)
            expected.append(
                (uid, message["message_id"], int(status == "found"), 2, *box)
            )
    assert collect_sorted_tuples(
        pictures.stream_detect_images(spark, DIRTY_DATA_DIR)
    ) == sorted(expected)


def test_detect_objects_accepts_custom_detector(spark):
    def detect_one_box_per_row(pixels):
        return (
            Box(7, 0.5, 0, row, pixels.shape[1], row + 1) for row in range(len(pixels))
        )

    df = make_df(
        spark,
        "n int, content binary",
        [(1, make_png([[0] * 3] * 2)), (2, b"no picture"), (3, None)],
    )
    assert collect_sorted_tuples(
        detect_objects(df, "content", lambda: detect_one_box_per_row),
        "n",
        "width",
        "detected",
    ) == [
        (1, 3, [(7, 0.5, 0, 0, 3, 1), (7, 0.5, 0, 1, 3, 2)]),
        (2, None, None),
        (3, None, None),
    ]


def test_ingest_confirmed_uploads_is_idempotent(spark):
    exports = ExportReader(spark, DIRTY_DATA_DIR)
    workspace = exports.working_copy("predictions")
    verdicts_df = exports.read("verdicts")
    uploads_df = picture_plans.extract_uploads(
        exports.read("messages"), exports.read("images")
    )
    first_run, second_run = (
        collect_dicts(
            picture_plans.ingest_confirmed_uploads(workspace, verdicts_df, uploads_df)
        )
        for _ in range(2)
    )
    assert first_run and not second_run
    assert collect_sorted_tuples(
        picture_plans.harvested_pictures(workspace).read(), "split"
    ) == [("train",)] * len(first_run)
    assert all(
        re.fullmatch(rb"(\d+( \S+){4}\n?)+", row["label"])
        for row in first_run
        if row["label"]
    )


@pytest.mark.usefixtures("many_partitions")
def test_matching_and_average_precision_against_known_values(spark):
    ground_truth = [None, (0, 10, 10, 0, 0), (0, 0, 0, 10, 10), (2, 0, 0, 5, 5)]
    detections = [
        (0, 0.9, 0, 0, 10, 6),
        (0, 0.8, 0, 0, 10, 10),
        (0, math.nan, 0, 0, 10, 10),
        (3, 0.9, 0, 0, 5, 5),
    ]
    images_df = make_df(
        spark,
        schemas.IMAGES,
        [("a", 9, 9, ground_truth, detections), ("b", 9, 9, None, detections)],
    )
    assert collect_sorted_tuples(
        matching.match_detections(images_df, (50, 75)).drop("uid", "confidence")
    ) == [
        (1, 0, 2, 0.6, True, False),
        (2, 0, 2, 1.0, False, True),
        (4, 3, None, 0.0, False, False),
    ]
    ap = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            average_precision.compute_average_precision(images_df)
        )
    }
    assert len(ap) == 20
    assert ap[0, 60] == (2, 2, 1, pytest.approx(51 / 101))
    assert ap[0, 65] == (2, 2, 1, pytest.approx(51 / 2 / 101))
    assert ap[2, 50] == (1, 0, 0, 0)


def test_grid_matching_equals_brute_force_matching(spark):
    rng = np.random.default_rng(0)
    corners = rng.integers(-300, 900, (400, 2))
    boxes = np.hstack([corners, corners + rng.integers(-25, 25, (400, 2))]).tolist()
    boxes += [*boxes[:20], [-(2**31), 0, 2**31 - 1, 500]]
    ground_truth = [(n % 2, *box) for n, box in enumerate(boxes)]
    detections = [
        (n % 2, n % 7, *(box + rng.integers(-3, 4, 4) / 2))
        for n, box in enumerate(boxes)
    ]
    rows = [
        ("crowd", 1, 1, ground_truth, [*detections, (0, 1, 1e99, 0, 1e100, 1)]),
        ("blank", 1, 1, [None], detections[:2]),
    ]
    images_df = make_df(spark, schemas.IMAGES, rows).union(
        ExportReader(spark, DIRTY_DATA_DIR).read("images")
    )
    grid_matches, brute_force_matches = (
        collect_sorted_tuples(matching.match_detections(images_df, (50, 75), limit))
        for limit in (0, 1000)
    )
    assert grid_matches == brute_force_matches


def test_detector_learns_brightness_threshold(spark, workspace):
    files = []
    for n in range(10):
        pixels = np.full((16, 16), 90)
        pixels[4:8, n : n + 4] = 110
        files += [
            (f"{n}.png", make_png(pixels)),
            (f"{n}.txt", f"0 {(n + 2) / 16} 0.375 0.25 0.25"),
        ]
    archives_df = make_df(spark, schemas.ARCHIVES, [(1, "a.zip", make_zip(files))])
    assert collect_sorted_tuples(detector.retrain_detector(workspace, archives_df)) == [
        ("detector", 1, 8, 2, 0, 0, 1, 1, 1, True)
    ]
    assert detector.load_active_bright_region(workspace).brightness == 100
    assert detector.retrain_detector(workspace, archives_df).isEmpty()


def test_retrained_detector_meets_promotion_threshold_on_held_out_images(spark):
    (row,) = collect_dicts(pictures.retrain_detector(spark, SMALL))
    assert row["map50"] >= 0.15


def test_retraining_uses_custom_decoder_and_reports_skipped_images(
    spark, workspace, tmp_path
):
    def decode_square(content):
        return (
            np.frombuffer(content, np.uint8).reshape(4, 4)
            if len(content) == 16
            else None
        )

    # Synthetic images stored as raw pixels; one is deliberately truncated.
    pixels = bytes([250, 250, 0, 0] * 2 + [0] * 8)
    members = [(f"{n}.png", pixels[: 16 if n else 3]) for n in range(11)]
    members += [(f"{n}.txt", "0 0.25 0.25 0.5 0.5") for n in range(11)]
    archives_df = make_df(spark, schemas.ARCHIVES, [(1, "a.zip", make_zip(members))])
    (row,) = collect_dicts(
        detector.retrain_detector(workspace, archives_df, decode=decode_square)
    )
    assert [row[name] for name in ("n_train", "n_test", "n_skipped", "promoted")] == [
        8,
        2,
        1,
        True,
    ]
    assert collect_sorted_tuples(
        workspace.quarantine.read(), "file_path", "reason"
    ) == [("0.png", "undecodable picture")]

    picture_plans.publish_pictures(workspace, archives_df.limit(0), 2)
    first_version_df = picture_plans.get_picture_version_table(workspace, 1).read()
    assert (
        picture_plans.export_pictures(
            first_version_df, f"{tmp_path}/tree", pictures_per_folder=3
        )
        == 22
    )
    for image_path in tmp_path.glob("tree/*/images/*/*.png"):
        assert (
            image_path.parents[2]
            / "labels"
            / image_path.parent.name
            / f"{image_path.stem}.txt"
        ).exists()
    assert len(list(tmp_path.glob("tree/train/images/*"))) > 1


def test_feedback_loop_serves_detector_that_finds_bright_regions(spark):
    retrained = {
        row["uid"]: row
        for row in collect_dicts(pictures.harvest_retrain_redetect(spark, SMALL))
    }
    baseline = {
        row["uid"]: row
        for row in collect_dicts(pictures.stream_detect_images(spark, SMALL))
    }
    assert retrained.keys() == baseline.keys()
    assert all(
        retrained[uid]["message_id"] == row["message_id"]
        for uid, row in baseline.items()
    )
    assert (
        np.mean(
            [
                retrained[uid]["prediction"] == row["prediction"]
                for uid, row in baseline.items()
            ]
        )
        >= 0.8
    )
    box_columns = ("x1", "y1", "x2", "y2")
    positive_rows = [row for row in baseline.values() if row["prediction"]]
    assert (
        np.mean(
            [
                all(retrained[row["uid"]][name] == row[name] for name in box_columns)
                for row in positive_rows
            ]
        )
        >= 0.7
    )
    ((n_harvested, n_train, version),) = {
        (r["n_harvested"], r["n_train"], r["data_version"]) for r in retrained.values()
    }
    assert version == 1
    assert (
        0
        < n_harvested
        <= pictures.harvest_confirmed_images(spark, SMALL).count()
        < n_train
    )


def test_uploads_are_kept_with_null_results_when_no_detector_is_promoted(
    spark, tmp_path
):
    rows = collect_sorted_tuples(
        pictures.harvest_retrain_redetect(
            spark, make_exports_with_overrides(tmp_path, TINY, image_archives=[])
        )
    )
    assert {row[4:] for row in rows} == {(None,) * 6}
