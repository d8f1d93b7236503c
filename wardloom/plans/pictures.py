"""Build and extend the image datasets used to train the detector."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    crc32,
    isnotnull,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    substring_index,
    when,
)

from wardloom import schemas
from wardloom.functions.payloads import decode_base64
from wardloom.functions.png import decode_grey_png
from wardloom.operators.detection import Decoder, is_decodable_image
from wardloom.operators.keys import take_first_per_key
from wardloom.operators.label_files import (
    LABEL_SUFFIX,
    format_detection_labels,
    build_annotation_label_files,
    pair_with_labels,
)
from wardloom.operators.messages import IMAGE, on_topic, open_image_messages
from wardloom.operators.ordering import add_row_numbers
from wardloom.operators.registry import get_next_version, filter_by_use_case
from wardloom.operators.review import (
    CORRECT,
    confirmed_detection_outcome,
    get_first_verdicts,
)
from wardloom.operators.sampling import TRAIN, filter_by_split, train_test_split
from wardloom.plans.datasets import record_version, get_version_folder
from wardloom.session import cached, materialize, repartition_small_scan, union_all
from wardloom.sources.archives import (
    ANY_NAME_PATTERN,
    TOP_LEVEL_PATTERN,
    read_members,
    filter_rejected,
    filter_valid,
)
from wardloom.sources.file_tree import scan_files, write_files
from wardloom.sources.tables import Table
from wardloom.sources.workspace import Workspace
from wardloom.use_cases import DETECTION

STORED_EXTENSIONS = ("jpg", "jpeg", "png", "txt")
UNDECODABLE = "undecodable"

# Column types recorded for each detection dataset version.
DETECTION_FIELDS = {
    "image": "binary",
    "class": "double",
    "x": "double",
    "y": "double",
    "width": "double",
    "height": "double",
}


@contextmanager
def readable_members(
    workspace: Workspace, archives: DataFrame, names: str = ANY_NAME_PATTERN
) -> Iterator[DataFrame]:
    """Yield the archive members matching `names`, cached to extract them only once. Quarantine unreadable archives."""
    with cached(read_members(archives, names)) as members:
        workspace.quarantine.insert_new(filter_rejected(members))
        yield filter_valid(members)


def extract_archives(workspace: Workspace, archives: DataFrame) -> DataFrame:
    """Extract all archived files into a table and return its rows."""
    table = workspace.table(
        "archived_files", "archive_id bigint, member_name string, content binary"
    )
    with readable_members(workspace, archives) as members:
        return table.replace(members)


def build_picture_dataset(workspace: Workspace, archives: DataFrame) -> DataFrame:
    """Pair archived images with their label files, then write and return an 80/20 train/test split."""
    with readable_members(workspace, archives, TOP_LEVEL_PATTERN) as members, cached(
        pair_with_labels(members)
    ) as pairs:
        return _get_archived_pictures_table(workspace).replace(
            train_test_split(pairs, "image_name")
        )


def extract_uploads(messages: DataFrame, images: DataFrame) -> DataFrame:
    """Extract each upload's `uid`, `message_id` and `image` bytes from a message backlog and join its predicted `label`.

    The columns match those the detection stream stores for the uploads it processes.
    """
    valid_messages = open_image_messages(
        repartition_small_scan(on_topic(messages, IMAGE))
    ).where("reason IS NULL")
    deduplicated_df = take_first_per_key(
        valid_messages.select("uid", "message_id", "image"), ["uid"], ["message_id"]
    )
    labels = images.select("uid", format_detection_labels().alias("label"))
    return deduplicated_df.withColumn("image", decode_base64(col("image"))).join(
        labels, "uid", "left"
    )


def write_picture_queue(workspace: Workspace, uploads: DataFrame) -> DataFrame:
    """Overwrite and return the queue of unreviewed detections and their images, numbered in upload order."""
    unreviewed_df = filter_by_use_case(workspace.predictions.read(), DETECTION).where(
        confirmed_detection_outcome().isNull()
    )
    queue = add_row_numbers(
        uploads.join(unreviewed_df.select("uid", "prediction"), "uid"),
        ["message_id"],
        "queue_position",
    )
    schema = (
        "uid string, queue_position bigint, prediction int, image binary, label string"
    )
    return workspace.table("picture_review_queue", schema).replace(queue)


def ingest_confirmed_uploads(
    workspace: Workspace, verdicts: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Add approved uploads to the training split and return the newly inserted rows.

    Image bytes are stored unchanged, and the approved bounding boxes become the label file.
    """
    approved_df = (
        get_first_verdicts(filter_by_use_case(verdicts, DETECTION))
        .where(col("verdict") == CORRECT)
        .join(workspace.predictions.read(), schemas.RECORD_KEY, "left_semi")
    )
    images = uploads.join(approved_df, "uid", "left_semi").select(
        concat("uid", lit(".jpg")).alias("image_name"),
        "image",
        when(col("label").isNotNull(), concat("uid", lit(LABEL_SUFFIX))).alias(
            "label_name"
        ),
        "label",
        lit(TRAIN).alias("split"),
    )
    return harvested_pictures(workspace).insert_new(images)


def harvested_pictures(workspace: Workspace) -> Table:
    """Return the table of approved uploads, stored separately so they survive a rebuild of the archived pairs."""
    return workspace.table(
        "harvested_pictures",
        schemas.LABELLED_PICTURES,
        key=["image_name"],
        partition_by="split",
    )


def publish_pictures(
    workspace: Workspace,
    archives: DataFrame,
    version: int,
    decode: Decoder = decode_grey_png,
) -> DataFrame:
    """Write, record and return a dataset version: archived image/label pairs split 80/20, plus all approved uploads.

    Images that `decode` cannot read are excluded from the split, written to the `undecodable` partition and quarantined.
    """
    table = get_picture_version_table(workspace, version)
    is_decodable = is_decodable_image("image", decode)
    if not table.tags():
        with readable_members(workspace, archives, TOP_LEVEL_PATTERN) as members:
            pairs = materialize(
                pair_with_labels(members).withColumn("is_whole", is_decodable)
            )
        uploads = (
            harvested_pictures(workspace)
            .read()
            .withColumns({"is_whole": is_decodable, "harvested": lit(True)})
        )
        archived_df = union_all(
            [
                train_test_split(pairs.where("is_whole"), "image_name"),
                pairs.where("NOT is_whole"),
            ]
        )
        combined_df = union_all(
            [archived_df.withColumn("harvested", lit(False)), uploads]
        )
        table.replace(
            combined_df.withColumn(
                "split", when(col("is_whole"), col("split")).otherwise(UNDECODABLE)
            )
        )
    undecodable_df = filter_by_split(table.read(), UNDECODABLE).withColumnRenamed(
        "image_name", "file_path"
    )
    workspace.quarantine.append(
        undecodable_df.withColumn("reason", lit("undecodable picture")),
        f"pictures-{version}",
    )
    record_detection_version(workspace, version)
    return table.read()


def get_picture_version_table(workspace: Workspace, version: int) -> Table:
    """Return the table of labelled images that `publish_pictures` writes for the given version."""
    folder = f"{get_version_folder(workspace, 'datasets', DETECTION, version)}/pictures"
    return Table(
        workspace.spark,
        folder,
        f"{schemas.LABELLED_PICTURES}, harvested boolean",
        partition_by="split",
    )


def export_pictures(
    images: DataFrame, root: str, pictures_per_folder: int = 10_000
) -> int:
    """Export a dataset to `<split>/images/<n>/` and `<split>/labels/<n>/` for an external trainer; return the file count.

    Sharding into numbered folders keeps directory listings small. An image and its label file go to the same shard.
    """
    n_shards = max(1, math.ceil(images.count() / pictures_per_folder))
    shard_id = pmod(
        crc32(regexp_replace("image_name", r"\.[^.]*\z", "")), lit(n_shards)
    )

    def select_files(column: str) -> DataFrame:
        path = concat_ws("/", "split", lit(f"{column}s"), shard_id, f"{column}_name")
        return images.where(isnotnull(column)).select(
            path.alias("relative_path"), col(column).alias("content")
        )

    unique_label_files = select_files("label").dropDuplicates(["relative_path"])
    return write_files(select_files("image").union(unique_label_files), root)


def fetch_pictures(workspace: Workspace, root: str) -> DataFrame:
    """Copy the images and label files under `root` into the next detection dataset version and return them."""
    version = get_next_version(workspace.versions.read(), DETECTION)
    folder = f"{get_version_folder(workspace, 'datasets', DETECTION, version)}/files"
    table = Table(
        workspace.spark,
        folder,
        "relative_path string, extension string, content binary",
    )
    fetched_df = table.replace(scan_files(workspace.spark, root, STORED_EXTENSIONS))
    record_detection_version(workspace, version)
    return fetched_df.withColumn("data_version", lit(version).cast("bigint"))


def summarize_files(fetched_df: DataFrame) -> DataFrame:
    """Return the count and total size of the fetched files, grouped by top-level folder and extension."""
    folder = substring_index("relative_path", "/", 1).alias("folder")
    return fetched_df.groupBy(folder, "extension").agg(
        count("*").alias("n_files"),
        F.sum(octet_length("content")).alias("n_bytes"),
        F.max("data_version").alias("data_version"),
    )


def record_detection_version(workspace: Workspace, version: int) -> None:
    """Record a detection dataset version. Image datasets have a fixed schema and no recipe."""
    record_version(
        workspace, DETECTION, version, len(DETECTION_FIELDS), DETECTION_FIELDS
    )


def write_annotation_labels(workspace: Workspace, images: DataFrame) -> DataFrame:
    """Write and return the label file text for each manually annotated image."""
    return workspace.table("drawn_labels", "label_name string, text string").replace(
        build_annotation_label_files(images)
    )


def _get_archived_pictures_table(workspace: Workspace) -> Table:
    return workspace.table(
        "archived_pictures", schemas.LABELLED_PICTURES, partition_by="split"
    )
