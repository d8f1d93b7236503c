"""Parquet tables with atomic writes.

Every write goes to a new subfolder and is committed once Spark creates its `_SUCCESS` marker.
Nothing is overwritten or deleted, so an interrupted job leaves the table unchanged.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from wardloom.functions.identity import UTC_NOW
from wardloom.operators.keys import (
    broadcast_if_small,
    take_first_per_key,
    exclude_existing_keys,
)
from wardloom.schemas import quoted
from wardloom.session import create_empty_df, parse_schema, union_all
from wardloom.sources import files

# Write options for large, repetitive values, such as JSON that repeats its keys in every row.
ZSTD_OPTIONS = {"compression": "zstd"}

_DEFINITION = "_table.json"
_SUPERSEDED = "_superseded.json"
_APPEND = "append"
_UPSERT = "upsert"
_REPLACE = "replace"
_COLUMN_DEFAULTS = dict.fromkeys(("stored_at", "created_at", "sent_at"), UTC_NOW)


class _WriteMetadata(NamedTuple):
    """Metadata for one write, encoded in the dot-separated parts of its subfolder name."""

    sequence: str
    mode: str
    tag: str
    attempt: str

    @property
    def name(self) -> str:
        return ".".join(self)


@dataclass
class Table:
    """A table with a declared schema, stored as one subfolder per write.

    A write may have a `tag`, such as a micro-batch ID. A second write with the same tag is a
    no-op, which makes reruns and replays idempotent. Omitted columns are null, except for the
    audit timestamp columns, which default to the current time. Streams may keep appending while one
    job updates the table, but if two updates run concurrently, only one takes effect.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    partition_by: str | None = None
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    _finished: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def create(self, base: str | None = None) -> "Table":
        """Create the table if it does not exist.

        With `base`, it starts as a shallow clone of those Parquet files. They are read in place and
        never modified, so no data is copied.
        """
        if not self.exists():
            definition = {
                "schema": " ".join(self.schema.split()),
                "key": self.key,
                "base": base,
            }
            files.write_json(self.spark, f"{self.path}/{_DEFINITION}", definition)
            self._base = base
        return self

    def exists(self) -> bool:
        """Return whether the table definition exists."""
        return files.exists(self.spark, f"{self.path}/{_DEFINITION}")

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._rows_after(self._writes())

    def tags(self) -> list[str]:
        """Return the tags of all committed writes, oldest first."""
        return [write.tag for write in self._writes()]

    def written(self, *tags: str) -> DataFrame:
        """Return the rows written with these tags, skipping expired writes that have been deleted."""
        return self._load(
            self._still_there([write for write in self._writes() if write.tag in tags])
        )

    def appended(self) -> DataFrame:
        """Return the rows of all appends still in storage, excluding the base data."""
        return self._load(self._still_there(_filter_by_mode(self._writes(), _APPEND)))

    def append(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Append `rows` and return the rows stored under the write's tag."""
        return self._write(rows, _APPEND, tag, self._writes())

    def insert_new(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Insert and return the rows whose key is not yet in the table. Keys must be unique within `rows`."""
        return self.append(exclude_existing_keys(rows, self.read(), self.key), tag)

    def upsert(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Atomically upsert `rows` by key and return them. Keys must be unique within `rows`.

        Uses merge-on-read: only these rows are written, and reads filter out superseded rows until the next `compact`.
        """
        return self._write(rows, _UPSERT, tag, self._writes())

    def replace(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Atomically replace the table contents with `rows` and return them as written."""
        return self._write(rows, _REPLACE, tag, self._writes())

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Atomically replace the current rows with the result of `transform`, preserving concurrent appends."""
        writes = self._writes()
        return self._write(transform(self._rows_after(writes)), _REPLACE, None, writes)

    def compact(self) -> None:
        """Compact many small writes into one, sorted by key so that selective key lookups skip most files."""
        self.update(
            lambda rows: rows.orderBy(*self.key) if self.key else rows.hint("rebalance")
        )

    def expired_folders(self) -> list[str]:
        """Return the folders of superseded writes. They can be deleted once readers of older snapshots finish."""
        writes = self._writes()
        return [
            self._folder(write)
            for write in self._still_there(sorted({*writes} - {*self._current(writes)}))
        ]

    @cached_property
    def _base(self) -> str | None:
        return (
            files.read_json(self.spark, f"{self.path}/{_DEFINITION}")["base"]
            if self.exists()
            else None
        )

    def _writes(self) -> list[_WriteMetadata]:
        """List the committed writes, oldest first. Known commits are cached so their folders are not rechecked."""
        committed = set(self._finished)
        for name in reversed(files.list_folder(self.spark, self.path)):
            if (
                name not in committed
                and name[0].isdigit()
                and files.exists(self.spark, f"{self.path}/{name}/_SUCCESS")
            ):
                committed |= {
                    name,
                    *self._superseded_by(_WriteMetadata(*name.split("."))),
                }
        self._finished = committed
        return [_WriteMetadata(*name.split(".")) for name in sorted(committed)]

    def _superseded_by(self, write: _WriteMetadata) -> list[str]:
        return (
            files.read_json(self.spark, f"{self._folder(write)}/{_SUPERSEDED}")
            if write.mode == _REPLACE
            else []
        )

    def _current(self, writes: Sequence[_WriteMetadata]) -> list[_WriteMetadata]:
        """Return the latest replace write, plus the appends and upserts that it does not supersede."""
        latest_replace = _filter_by_mode(writes, _REPLACE)[-1:]
        superseded = {
            name for write in latest_replace for name in self._superseded_by(write)
        }
        return latest_replace + [
            write
            for write in writes
            if write.mode != _REPLACE and write.name not in superseded
        ]

    def _still_there(self, writes: Sequence[_WriteMetadata]) -> list[_WriteMetadata]:
        existing_names = set(files.list_folder(self.spark, self.path))
        return [write for write in writes if write.name in existing_names]

    def _folder(self, write: _WriteMetadata) -> str:
        return f"{self.path}/{write.name}"

    def _rows_after(self, writes: Sequence[_WriteMetadata]) -> DataFrame:
        active_writes = self._current(writes)
        snapshot_df = self._load(
            [write for write in active_writes if write.mode != _UPSERT]
        )
        if self._base and not _filter_by_mode(active_writes, _REPLACE):
            snapshot_df = (
                self.spark.read.schema(self.schema)
                .parquet(self._base)
                .unionByName(snapshot_df)
            )
        if upserts := _filter_by_mode(active_writes, _UPSERT):
            upserts_df = self._load(upserts)
            versioned_df = union_all(
                self._load([write]).withColumn("_write", lit(write.name))
                for write in upserts
            )
            latest_df = (
                take_first_per_key(versioned_df, self.key, [desc("_write")]).drop(
                    "_write"
                )
                if upserts[1:]
                else upserts_df
            )
            unchanged_df = exclude_existing_keys(
                snapshot_df, broadcast_if_small(upserts_df.select(*self.key)), self.key
            )
            snapshot_df = latest_df.unionByName(unchanged_df)
        return snapshot_df

    def _load(self, writes: Sequence[_WriteMetadata]) -> DataFrame:
        if not writes:
            return create_empty_df(self.spark, self.schema)
        folders = [self._folder(write) for write in writes]
        # Spark's partition discovery supports only one root path per scan.
        scan_paths = folders if self.partition_by else [folders]
        return union_all(
            self.spark.read.load(paths, self.file_format, self.schema)
            for paths in scan_paths
        )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        tag: str | None,
        prior_writes: Sequence[_WriteMetadata],
    ) -> DataFrame:
        if tag is not None and not re.fullmatch(r"[\w-]+", tag):
            raise ValueError(
                f"A tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        if any(write.tag == tag for write in prior_writes):
            return self.written(tag)
        attempt_id = uuid.uuid4().hex[:12]
        sequence = int(prior_writes[-1].sequence) + 1 if prior_writes else 1
        write = _WriteMetadata(f"{sequence:010d}", mode, tag or attempt_id, attempt_id)
        folder = self._folder(write)
        if mode == _REPLACE:
            files.write_json(
                self.spark,
                f"{folder}/{_SUPERSEDED}",
                [prior.name for prior in prior_writes],
            )
        writer = self._conform(rows).write.options(**self.write_options)
        writer.save(
            folder, self.file_format, mode="append", partitionBy=self.partition_by
        )
        if not files.exists(self.spark, f"{folder}/_SUCCESS"):
            raise RuntimeError(
                "Tables need mapreduce.fileoutputcommitter.marksuccessfuljobs to be true."
            )
        return self._load([write])

    def _conform(self, rows: DataFrame) -> DataFrame:
        column_exprs = _COLUMN_DEFAULTS | {name: quoted(name) for name in rows.columns}
        return rows.selectExpr(
            *(
                f"CAST({column_exprs.get(field.name, 'null')} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
                for field in parse_schema(self.schema)
            )
        )


def _filter_by_mode(
    writes: Sequence[_WriteMetadata], mode: str
) -> list[_WriteMetadata]:
    return [write for write in writes if write.mode == mode]
