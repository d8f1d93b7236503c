"""Read zip archives stored as rows of `archive_id`, `file_name` and `zip_bytes`.

Python only decompresses the bytes, in batches of bounded size. The output is then repartitioned so
that parsing or detection is spread across all tasks even when one archive holds most of the data.
An archive that cannot be fully extracted yields only a single error row with a `reason`.
"""

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from typing import IO, Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from wardloom.functions.numeric import parse_decimal_sql
from wardloom.functions.payloads import prevent_inlining
from wardloom.operators.ordering import add_row_numbers
from wardloom.schemas import Columns, get_source_key, quoted
from wardloom.session import repartition_evenly, parse_schema, repartition_small_scan

# Patterns for `read_members`, matched against the full member name.
ANY_NAME_PATTERN = r".*"
TOP_LEVEL_PATTERN = r"[^/]*"
IMAGE_PATTERN = r"(?ai).*\.(jpg|jpeg|png)"
LABEL_FILE_PATTERN = r"[^/]*\.txt"

BLOCK_BYTES = 2**16

_MEMBERS_SCHEMA = "archive_id bigint, file_name string, member_name string, content binary, reason string"
_TEXT_BLOCKS_SCHEMA = (
    "archive_id bigint, header string, first_line_no bigint, text string, reason string"
)
# Matches one field and its trailing comma: quoted, with an unterminated quote, or unquoted.
_CSV_FIELD_PATTERN = r'(?s)((?:"[^"]*+")++[^,]*+|".*|[^,]*+),'
_BATCH_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 1024
# Decompressed data is a few times larger than its archives.
_EXPANSION_FACTOR = 4
_UNPACK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Pairs of member name and a function that opens the member.
_Members = list[tuple[str, Callable[[], IO[bytes]]]]
_ArchiveParser = Callable[[_Members], Iterable[dict[str, Any]]]


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Load the `.zip` files under `path` as archive rows, assigning IDs in path order."""
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    ids_df = add_row_numbers(files_df.select("path"), ["path"], "archive_id")
    return files_df.join(ids_df, "path").select(
        "archive_id",
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("zip_bytes"),
    )


def read_members(archives_df: DataFrame, names: str = ANY_NAME_PATTERN) -> DataFrame:
    """Return `member_name` and `content` of the files matching `names`, keeping the last of any duplicate name."""
    return _extract_archives(
        archives_df,
        partial(_parse_members, re.compile(names, re.DOTALL)),
        _MEMBERS_SCHEMA,
    )


def read_zipped_csv(
    archives_df: DataFrame,
    columns: Columns,
    header: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Parse each archive's first member as CSV into the given string and double `columns`.

    Fields are matched by lowercased header name, so column order may differ between files; without
    `header` they follow the order of `columns`. Empty fields, missing columns and unparseable numbers
    are null. `line_no` numbers the non-empty lines after the header. A line with the wrong number of
    fields gets a `reason` and keeps its raw text in `line`.
    """
    unpacker = partial(
        _parse_text_blocks, None if header else ",".join(columns), block_bytes
    )
    blocks_df = _extract_archives(
        archives_df, unpacker, _TEXT_BLOCKS_SCHEMA
    ).withColumn("header", _split_csv_line(lower("header")))
    source_keys = lit([get_source_key(column) for column in columns])
    field_indexes = transform(
        source_keys, lambda name: (array_position("header", name) - 1).cast("int")
    )
    lines_df = blocks_df.select(
        "*", size("header").alias("width"), field_indexes.alias("places")
    ).select("*", posexplode_outer(split("text", "\n")).alias("offset", "line"))
    fields_df = lines_df.withColumn(
        "fields", prevent_inlining(_split_csv_line(col("line")))
    )

    def build_field_expr(index: int, sql_type: str) -> str:
        field = f"get(fields, places[{index}])"
        return (
            f"nullif({field}, '')"
            if sql_type == "string"
            else parse_decimal_sql(f"trim({field})")
        )

    return fields_df.selectExpr(
        "archive_id",
        "first_line_no + offset AS line_no",
        "if(size(fields) != width, line, null) AS line",
        "if(size(fields) != width, concat('has ', size(fields), ' fields, expected ', width), reason) AS reason",
        *(
            f"{build_field_expr(index, sql_type)} AS {quoted(name)}"
            for index, (name, sql_type) in enumerate(columns.items())
        ),
    )


def header_names(archives_df: DataFrame) -> list[str]:
    """Return the sorted, distinct, lowercased header names from the first member of each readable archive."""
    headers_df = (
        _extract_archives(archives_df, _parse_header, _TEXT_BLOCKS_SCHEMA)
        .select("header")
        .distinct()
    )
    return sorted(
        row[0]
        for row in headers_df.select(explode(_split_csv_line(lower("header"))))
        .distinct()
        .collect()
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the members or lines that were read without errors."""
    return df.where("reason IS NULL").drop("reason", "line")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the archives and lines that could not be read, each with its `reason`."""
    return df.where("reason IS NOT NULL")


def _split_csv_line(line: Column) -> Column:
    """Split on commas outside double quotes. Most lines have no quotes and take the fast path."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    unquoted_fields = transform(
        raw_fields,
        lambda field: when(
            field.like('"%"'),
            replace(substring(field, 2, length(field) - 2), lit('""'), lit('"')),
        ).otherwise(field),
    )
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def _extract_archives(
    archives_df: DataFrame, unpacker: _ArchiveParser, schema: str
) -> DataFrame:
    extract = partial(_extract_batches, unpacker, to_arrow_schema(parse_schema(schema)))
    compressed_df = archives_df.select("archive_id", "file_name", "zip_bytes")
    return repartition_evenly(
        repartition_small_scan(compressed_df).mapInArrow(extract, schema),
        compressed_df.rdd.getNumPartitions() * _EXPANSION_FACTOR,
    )


def _extract_batches(
    unpacker: _ArchiveParser, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for archive_id, file_name, zip_bytes in zip(*batch.columns, strict=True):
            archive_metadata = {
                "archive_id": archive_id.as_py(),
                "file_name": file_name.as_py(),
            }
            for row in _validate_and_parse(unpacker, zip_bytes.as_py()):
                rows.append(archive_metadata | row)
                buffered_bytes += _ROW_OVERHEAD_BYTES + len(
                    row.get("content") or row.get("text") or ""
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _validate_and_parse(
    unpacker: _ArchiveParser, zip_bytes: bytes
) -> Iterable[dict[str, Any]]:
    """Verify every member's checksum, then return the rows produced by `unpacker`.

    Members are cached up to a total of `_BATCH_BYTES`, so only those of a large archive are decompressed twice.
    """
    members, remaining_bytes = [], _BATCH_BYTES
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        for entry in archive.infolist():
            with archive.open(entry) as member:
                if len(content := member.read(remaining_bytes + 1)) <= remaining_bytes:
                    remaining_bytes -= len(content)
                    members.append((entry.orig_filename, partial(io.BytesIO, content)))
                else:
                    members.append((entry.orig_filename, partial(archive.open, entry)))
                while member.read(_BATCH_BYTES):
                    pass
    except _UNPACK_ERRORS as error:
        return [{"reason": f"unreadable archive: {error!r}"}]
    return unpacker(members)


def _parse_members(names: re.Pattern, members: _Members) -> Iterator[dict[str, Any]]:
    for name, open_member in dict(members).items():
        if not name.endswith("/") and names.fullmatch(name):
            with open_member() as member:
                yield {"member_name": name, "content": member.read()}


def _parse_header(members: _Members) -> Iterator[dict[str, Any]]:
    return (
        {"header": lines[0]}
        for lines in islice(_iter_line_blocks(members, BLOCK_BYTES), 1)
    )


def _parse_text_blocks(
    header: str | None, block_bytes: int, members: _Members
) -> Iterator[dict[str, Any]]:
    line_no = 1
    for lines in _iter_line_blocks(members, block_bytes):
        if header is None:
            header = lines.pop(0)
        if lines:
            yield {"header": header, "first_line_no": line_no, "text": "\n".join(lines)}
            line_no += len(lines)


def _iter_line_blocks(members: _Members, block_bytes: int) -> Iterator[list[str]]:
    """Yield the first member's non-empty lines in blocks of roughly `block_bytes`."""
    for _, open_member in members[:1]:
        with io.TextIOWrapper(
            open_member(), "utf-8-sig", "replace", newline="\n"
        ) as member:
            while block := member.readlines(block_bytes):
                if lines := [
                    line
                    for raw_line in block
                    if (line := raw_line.removesuffix("\n").removesuffix("\r"))
                ]:
                    yield lines
