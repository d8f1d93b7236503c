"""List, read and write directory trees of small files on the executors.

Spark's `binaryFile` source skips empty files and names that start with a dot or an underscore, and
collects the whole listing on the driver. Empty label files are meaningful, so these functions
instead walk the tree with PyArrow's file systems, one level per Spark job. Root paths follow
Spark's path resolution, and a task that cannot access the root fails.
"""

import os
import posixpath
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from wardloom.session import repartition_evenly, create_local_df, materialize, union_all
from wardloom.sources.files import exists, qualify_path, write_json

_ENTRY_SCHEMA = "relative_path string, is_folder boolean"
_FOLDERS_PER_TASK = 100
_FILES_PER_TASK = 5000
_FILES_PER_BATCH = 256
_NAMES_PER_BATCH = 10_000
_STARTED = "_tree_started"
_FINISHED = "_tree_finished"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the `relative_path` of every file under `root`. Fails if the tree is partially written."""
    root = qualify_path(spark, root)
    if _is_write_incomplete(spark, root):
        raise OSError(f"The tree at {root} was not written to its end.")
    level_dfs = []
    folders_df = create_local_df(spark, [{"relative_path": ""}], _ENTRY_SCHEMA)
    while n_folders := folders_df.count():
        entries_df = repartition_evenly(
            folders_df, n_folders // _FOLDERS_PER_TASK
        ).mapInArrow(partial(_list_folders, root), _ENTRY_SCHEMA)
        level_dfs.append(materialize(entries_df))
        folders_df = level_dfs[-1].where("is_folder")
    is_marker = col("relative_path").isin(
        _STARTED, _FINISHED, f".{_STARTED}.crc", f".{_FINISHED}.crc"
    )
    return (
        union_all(level_dfs)
        .where(~col("is_folder") & ~is_marker)
        .select("relative_path")
    )


def scan_files(spark: SparkSession, root: str, extensions: Sequence[str]) -> DataFrame:
    """Return `relative_path`, `extension` and `content` of the files with one of `extensions` (exact match)."""
    extension = regexp_extract("relative_path", r"\.([^./]*)\z", 1)
    matching_df = (
        list_files(spark, root)
        .withColumn("extension", extension)
        .where(col("extension").isin(*extensions))
    )
    schema = "relative_path string, extension string, content binary"
    return repartition_evenly(
        matching_df, matching_df.count() // _FILES_PER_TASK
    ).mapInArrow(partial(_read_files, root), schema)


def write_files(files_df: DataFrame, root: str) -> int:
    """Write each row's `content` to its `relative_path` under the new folder `root`, and return the file count.

    Paths must be unique. Task retries and reruns after an interruption are idempotent.
    A completion marker is written last, and a completed tree is never overwritten.
    """
    spark = files_df.sparkSession
    root = qualify_path(spark, root)
    if not _is_write_incomplete(spark, root):
        if exists(spark, root):
            raise FileExistsError(root)
        write_json(spark, f"{root}/{_STARTED}", {})
    counts_df = files_df.select("relative_path", "content").mapInArrow(
        partial(_write_files, root), "n bigint"
    )
    n_files = counts_df.agg(F.sum("n")).first()[0] or 0
    write_json(spark, f"{root}/{_FINISHED}", {"n_files": n_files})
    return n_files


def _is_write_incomplete(spark: SparkSession, root: str) -> bool:
    return exists(spark, f"{root}/{_STARTED}") and not exists(
        spark, f"{root}/{_FINISHED}"
    )


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def _iter_entries(
    file_system: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool]]:
    """Iterate over `(name, is_folder)` pairs. Local listings are lazy; PyArrow fetches remote ones all at once."""
    if isinstance(file_system, fs.LocalFileSystem):
        return ((entry.name, entry.is_dir()) for entry in os.scandir(folder))
    entries = file_system.get_file_info(fs.FileSelector(folder))
    return ((entry.base_name, entry.type == fs.FileType.Directory) for entry in entries)


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = _resolve_filesystem(root)
    for batch in batches:
        for folder in batch["relative_path"].to_pylist():
            for chunk in batched(
                _iter_entries(file_system, posixpath.join(base_path, folder)),
                _NAMES_PER_BATCH,
            ):
                paths = [posixpath.join(folder, name) for name, _ in chunk]
                yield pa.record_batch(
                    [paths, [is_folder for _, is_folder in chunk]], schema=batch.schema
                )


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = _resolve_filesystem(root)

    def read_file(relative_path: str) -> bytes:
        with file_system.open_input_stream(
            posixpath.join(base_path, relative_path), compression=None
        ) as stream:
            return stream.readall()

    for batch in batches:
        for start in range(0, batch.num_rows, _FILES_PER_BATCH):
            chunk = batch.slice(start, _FILES_PER_BATCH)
            yield chunk.append_column(
                "content",
                pa.array(
                    map(read_file, chunk["relative_path"].to_pylist()), pa.binary()
                ),
            )


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = _resolve_filesystem(root)
    if (
        file_system.get_file_info(posixpath.join(base_path, _STARTED)).type
        == fs.FileType.NotFound
    ):
        raise FileNotFoundError(f"{root} is not shared with the executors.")
    for batch in batches:
        for relative_path, content in zip(
            batch["relative_path"].to_pylist(), batch["content"], strict=True
        ):
            if {"", ".", ".."} & set(relative_path.split("/")):
                raise ValueError(f"Not a plain relative path: {relative_path!r}")
            path = posixpath.join(base_path, relative_path)
            file_system.create_dir(posixpath.dirname(path))
            with file_system.open_output_stream(path, compression=None) as stream:
                stream.write(content.as_py())
        yield pa.record_batch({"n": [batch.num_rows]})
