import csv
import json
import math
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tests.support import (
    read_exported_rows,
    make_df,
    make_png,
    make_zip,
    collect_sorted_tuples,
    unzip,
)
from wardloom import schemas
from wardloom.functions.png import decode_grey_png
from wardloom.sources import archives, delimited, file_tree


def make_archives_df(spark, *contents):
    return make_df(
        spark,
        schemas.ARCHIVES,
        (
            (archive_id, "a.zip", content)
            for archive_id, content in enumerate(contents, 1)
        ),
    )


def read_flow_lines(data_dir):
    """Yield the archive id, line number and fields of every well-formed flow line, without using Spark."""
    for archive in sorted(
        read_exported_rows(data_dir, "flow_archives"), key=lambda row: row["archive_id"]
    ):
        for _, content in unzip(archive)[:1]:
            header, *lines = (
                next(csv.reader([line]))
                for line in content.decode("utf-8-sig").splitlines()
                if line
            )
            for line_no, fields in enumerate(lines, start=1):
                if len(fields) == len(header):
                    yield archive["archive_id"], line_no, dict(
                        zip(map(str.lower, header), fields, strict=True)
                    )


def parse_flow_value(text, sql_type):
    try:
        return (
            (text or None)
            if sql_type == "string"
            else (float(text) if math.isfinite(float(text)) else None)
        )
    except (TypeError, ValueError):
        return None


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    for name, numbers in (
        ("b.csv", range(701, 901)),
        ("a.csv", range(1, 701)),
        ("c.csv", ()),
    ):
        (tmp_path / name).write_text(
            "N|Text\n" + "".join(f'{number}|" a|""b\\"\n' for number in numbers)
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines_df = archives.filter_valid(
            delimited.read_delimited(spark, str(tmp_path), {"n": "int"}, "|")
        )
        assert lines_df.rdd.getNumPartitions() > 3
        assert collect_sorted_tuples(
            delimited.add_line_numbers(lines_df, "position")
        ) == [(n, ' a|"b\\', n) for n in range(1, 901)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    inferred_df = delimited.read_delimited(spark, str(tmp_path), separator="|")
    assert inferred_df.dtypes[:2] == [("n", "bigint"), ("text", "string")]


def test_single_scan_numbers_valid_lines_consecutively_and_keeps_rejected_lines(
    spark, tmp_path
):
    # Deliberately malformed lines: some scattered, plus one long contiguous range.
    is_valid = [number % 7 != 0 and not 1000 < number < 3100 for number in range(5000)]
    for name, numbers in (("a.csv", range(4000)), ("b.csv", range(4000, 5000))):
        (tmp_path / name).write_text(
            "n,size\n"
            + "".join(f"{n},{1 if is_valid[n] else 'big'}\n" for n in numbers)
        )
    parsed_df = delimited.read_delimited(
        spark, str(tmp_path), {"n": "int", "size": "double"}
    )
    lines_df = delimited.add_line_numbers(parsed_df, "position")
    valid_numbers = [n for n in range(5000) if is_valid[n]]
    assert not any(name.endswith(".csv") for name in lines_df.inputFiles())
    assert collect_sorted_tuples(
        archives.filter_valid(lines_df), "position", "n"
    ) == list(enumerate(valid_numbers, start=1))
    assert archives.filter_rejected(lines_df).where(
        "position IS NULL"
    ).count() == 5000 - len(valid_numbers)


def test_colliding_column_names_raise_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Name,NAME\n1,2\n")
    with pytest.raises(ValueError, match="collide"):
        delimited.read_delimited(spark, str(tmp_path))


def test_column_names_are_read_from_names_file(spark, tmp_path):
    (tmp_path / "names").write_text(
        "normal,attack.\nDuration: continuous.\nflag: symbolic.\n"
    )
    (tmp_path / "lines").write_text("3,SF,normal.\n")
    lines_df = delimited.read_with_names_file(
        spark, f"{tmp_path}/lines", f"{tmp_path}/names", "outcome", {"duration": "int"}
    )
    assert collect_sorted_tuples(
        archives.filter_valid(lines_df), "duration", "flag", "outcome"
    ) == [(3, "SF", "normal.")]


def test_zipped_csv_columns_are_matched_by_header(spark):
    # Synthetic files with deliberately malformed lines, plus one truncated archive.
    text = '\ufeff\r\n"B",a\r\n1,"x,""y"""\r\n\r\n2\r\nn/a, \r\n"3,z\r\n4,\r\n'
    valid_zip = make_zip([("a.csv", text), ("b.csv", "a\nx")])
    archives_df = make_archives_df(spark, valid_zip, valid_zip[:-9], make_zip([]))
    lines_df = archives.read_zipped_csv(
        archives_df, {"a": "string", "b": "double", "c": "double"}, block_bytes=8
    )
    assert collect_sorted_tuples(archives.filter_valid(lines_df)) == [
        (1, 1, 'x,"y"', 1, None),
        (1, 3, " ", None, None),
        (1, 5, None, 4, None),
    ]
    assert collect_sorted_tuples(
        archives.filter_rejected(lines_df), "archive_id", "line_no", "line"
    ) == [
        (1, 2, "2"),
        (1, 4, '"3,z'),
        (2, None, None),
    ]


def test_reads_headerless_zipped_csv_from_disk(spark, tmp_path):
    (tmp_path / "b.zip").write_bytes(make_zip([("b", "y,2")]))
    (tmp_path / "a.zip").write_bytes(make_zip([("a", "x,1")]))
    archives_df = archives.scan_archives(spark, str(tmp_path))
    lines_df = archives.read_zipped_csv(
        archives_df, {"a": "string", "b": "double"}, header=False
    )
    assert collect_sorted_tuples(archives.filter_valid(lines_df)) == [
        (1, 1, "x", 1),
        (2, 1, "y", 2),
    ]


def test_archive_with_one_corrupt_member_is_rejected(spark):
    valid_zip = make_zip([("a", "old"), ("d/", ""), ("d/é", ""), ("a", "new")])
    # Deliberately corrupt the member that is superseded by a later one with the same name.
    members_df = archives.read_members(
        make_archives_df(spark, valid_zip, valid_zip.replace(b"old", b"odd"))
    )
    files = collect_sorted_tuples(
        archives.filter_valid(members_df), "archive_id", "member_name", "content"
    )
    assert files == [(1, "a", b"new"), (1, "d/é", b"")]
    assert collect_sorted_tuples(
        archives.filter_rejected(members_df), "archive_id"
    ) == [(2,)]


def test_members_too_large_to_buffer_are_validated_and_read_in_full(spark):
    valid_zip = make_zip([("large", b"x" * 20_000_000 + b"end"), ("small", "y")])
    # The second archive is deliberately corrupted at the end of its large member.
    members_df = archives.read_members(
        make_archives_df(spark, valid_zip, valid_zip.replace(b"xend", b"xind"))
    )
    sizes_df = members_df.selectExpr(
        "archive_id", "member_name", "length(content) AS size"
    )
    assert collect_sorted_tuples(sizes_df) == [
        (1, "large", 20_000_003),
        (1, "small", 1),
        (2, None, None),
    ]


def test_file_tree_preserves_empty_files_hidden_files_and_special_characters(
    spark, tmp_path
):
    expected = [("a/.h.txt", b"1"), ("a/b/_[x]: é.png", b"2"), ("empty.txt", b"")]
    files_df = make_df(
        spark,
        "relative_path string, content binary",
        [*expected, ("a/c.PNG", b"3"), ("a.txt/txt", b"4")],
    )
    assert file_tree.write_files(files_df, f"{tmp_path}/tree") == 5
    with pytest.raises(FileExistsError):
        file_tree.write_files(files_df, f"{tmp_path}/tree")
    scanned_df = file_tree.scan_files(spark, f"file://{tmp_path}/tree", ["txt", "png"])
    assert collect_sorted_tuples(scanned_df, "relative_path", "content") == expected


def test_partially_written_tree_is_rejected_until_rerun_completes(spark, tmp_path):
    root = f"{tmp_path}/tree"
    schema = "relative_path string, content binary"
    failing_df = spark.sql(
        "SELECT 'a.txt' AS relative_path, binary(raise_error('stopped')) AS content"
    )
    with pytest.raises(Exception, match="No such file"):
        file_tree.list_files(spark, root)
    with pytest.raises(Exception, match="stopped"):
        file_tree.write_files(failing_df, root)
    with pytest.raises(OSError, match="not written to its end"):
        file_tree.list_files(spark, root)
    assert file_tree.write_files(make_df(spark, schema, [("a.txt", b"1")]), root) == 1
    assert collect_sorted_tuples(file_tree.list_files(spark, root)) == [("a.txt",)]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="plain relative path"):
        file_tree.write_files(
            make_df(spark, "relative_path string, content binary", [("../x", b"")]),
            f"{tmp_path}/in",
        )


@given(arrays("uint8", array_shapes(min_dims=2, max_dims=2)), st.data())
def test_only_intact_unfiltered_pngs_decode(pixels, data):
    content = make_png(pixels)
    assert (decode_grey_png(content) == pixels).all()
    offset = data.draw(st.integers(0, len(content) - 1))
    assert decode_grey_png(content[:offset]) is None
    assert (
        decode_grey_png(
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )
        is None
    )
    assert decode_grey_png(make_png(pixels, row_filter=1)) is None
