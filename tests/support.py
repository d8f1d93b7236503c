"""Shared test helpers: data directories, DuckDB queries, row comparisons and small synthetic inputs."""

import io
import math
import os
import struct
import warnings
import zipfile
import zlib
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from statistics import fmean
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardloom.session import create_local_df, parse_schema

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
TINY = str(DATA_ROOT / "sf0.001")
SMALL = str(DATA_ROOT / "sf0.01")
# A copy of the small tables with many more nulls and duplicates. Falls back to SMALL if unavailable.
DIRTY_DATA_DIR = str(DATA_ROOT / "odd") if (DATA_ROOT / "odd").exists() else SMALL


def read_exported_rows(data_dir: str, table: str) -> list[dict[str, Any]]:
    """Read all rows of an exported Parquet table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_exports_with_overrides(
    output_dir: Path, data_dir: str, **overrides: list[dict[str, Any]]
) -> str:
    """Mirror `data_dir` in `output_dir`, replacing the rows of the named tables, and return the new path."""
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in overrides:
            pq.write_table(
                pa.Table.from_pylist(overrides[path.stem], pq.read_table(path).schema),
                output_dir / path.name,
            )
        else:
            (output_dir / path.name).symlink_to(path)
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> list[dict[str, Any]]:
    """Run a DuckDB query against the exported tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> dict[str, Future]:
    """Run the queries concurrently and return futures holding their rows or errors, keyed by query name.

    On small tables, a single query leaves most cores idle.
    """
    with ThreadPoolExecutor(4) as pool:
        return {
            query.__name__: pool.submit(
                lambda query_fn: collect_dicts(query_fn(spark, data_dir)), query
            )
            for query in queries
        }


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with null."""
    column_names = parse_schema(schema).names
    return create_local_df(
        spark, (dict(zip(column_names, row, strict=False)) for row in rows), schema
    )


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*(columns or ["*"])).collect()), key=_sort_key)


def accuracy(rows: Iterable[dict[str, Any]]) -> float:
    return fmean(row["label"] == row["prediction"] for row in rows)


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, comparing floats with a 1e-9 tolerance and other values exactly."""
    rows = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    assert len(rows) == len(expected)

    def exact_values_first_key(row: dict) -> list:
        return _sort_key(
            sorted(row.values(), key=lambda value: isinstance(value, float | list))
        )

    for got, wanted in zip(
        sorted(rows, key=exact_values_first_key),
        sorted(expected, key=exact_values_first_key),
        strict=True,
    ):
        assert list(got) == list(wanted)
        assert _close(list(got.values()), list(wanted.values())), f"{got} != {wanted}"


def make_zip(members: Iterable[tuple[str, bytes | str]]) -> bytes:
    """Build an in-memory ZIP archive. Duplicate member names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def unzip(archive_row: dict[str, Any]) -> list[tuple[str, bytes]]:
    """Extract all members of an archive row in order, or return an empty list if any part is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(archive_row["zip_bytes"])) as archive:
            return [
                (entry.filename, archive.read(entry)) for entry in archive.infolist()
            ]
    except (zipfile.BadZipFile, zlib.error):
        return []


def make_png(pixels: Any, row_filter: int = 0) -> bytes:
    """Encode the pixel rows as an 8-bit greyscale PNG."""
    rows = np.asarray(pixels, np.uint8)
    chunks = {
        b"IHDR": struct.pack(">IIBBBBB", rows.shape[1], rows.shape[0], 8, 0, 0, 0, 0),
        b"IDAT": zlib.compress(
            b"".join(bytes([row_filter]) + row.tobytes() for row in rows)
        ),
        b"IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
        for chunk_type, body in chunks.items()
    )


def _sort_key(values: Iterable[Any]) -> list:
    return [
        (type(value).__name__, repr(value) if isinstance(value, list | dict) else value)
        for value in values
    ]


def _close(got: Any, wanted: Any) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
