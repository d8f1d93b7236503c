import base64
import json
import math
import re

import pytest
from pyspark.sql.functions import col, expr, lit, struct

from tests.support import make_df
from wardloom.functions import boxes, identity, labels, numeric, payloads


def evaluate(spark, sql_type, values, column):
    """Evaluate a column expression for each value of `x` and return the results in input order."""
    df = make_df(spark, f"n int, x {sql_type}", enumerate(values)).repartition(2)
    return [row[1] for row in df.select("n", column).orderBy("n").collect()]


def test_box_cox_returns_null_for_negative_values(spark):
    transformed = expr(numeric.finite_sql(numeric.box_cox_sql("x")))
    values = [0, 1, 4, 9, -1, math.nan, math.inf, None]
    assert evaluate(spark, "double", values, transformed) == [
        -2,
        0,
        2,
        4,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("power", "expected"),
    [(2, [4.0, None]), (0, [math.log(3), None]), (None, [3.0, -3.0])],
)
def test_box_cox_with_other_powers(spark, power, expected):
    assert evaluate(
        spark, "double", [3, -3], expr(numeric.box_cox_sql("x", power))
    ) == pytest.approx(expected)


def test_z_score_returns_null_for_zero_stddev_or_nan_mean(spark):
    assert evaluate(
        spark, "double", [1, 3, None], expr(numeric.z_score_sql("x", 2, 1))
    ) == [-1, 1, None]
    assert evaluate(spark, "double", [1], expr(numeric.z_score_sql("x", 2, 0))) == [
        None
    ]
    assert evaluate(
        spark, "double", [1], expr(numeric.z_score_sql("x", math.nan, 1))
    ) == [None]


def test_double_literals_preserve_full_precision(spark):
    values = [0.1 + 0.2, -1e-300, 5e-324, 1.7976931348623157e308, 1e22, -math.inf, None]
    assert (
        list(spark.range(1).selectExpr(*map(numeric.double_sql, values)).first())
        == values
    )


def test_only_decimal_notation_is_parsed(spark):
    cases = {
        "1": 1,
        "-.5": -0.5,
        "2.e1": 20,
        "1d": None,
        "0x1p3": None,
        "NaN": None,
        "1e999": None,
        "1\n": None,
    }
    assert evaluate(
        spark, "string", cases, expr(numeric.parse_decimal_sql("x"))
    ) == list(cases.values())


def test_has_no_nulls_rejects_null_arrays_and_elements(spark):
    arrays = [[1.0, 2.0], [1.0, None], [], None]
    assert evaluate(spark, "array<double>", arrays, numeric.has_no_nulls("x")) == [
        True,
        False,
        True,
        False,
    ]


def test_threshold_is_exclusive(spark):
    assert evaluate(
        spark, "double", [0.5, 0.51, None], numeric.threshold_score(col("x"))
    ) == [0, 1, None]


def test_labels_match_exactly(spark):
    binary = labels.binarize_label(col("x"), "normal.")
    assert evaluate(spark, "string", ["normal.", "smurf.", "normal", None], binary) == [
        0,
        1,
        1,
        1,
    ]
    mapped = labels.map_label(col("x"), ["legitimate", "phishing"])
    assert evaluate(
        spark, "string", ["phishing", "legitimate", "Phishing", None], mapped
    ) == [1, 0, None, None]


def test_record_ids_use_uuid_format_and_delimit_key_parts(spark):
    ids_df = spark.range(1).select(
        *(identity.record_id(*map(lit, parts)) for parts in (("1", "23"), ("12", "3")))
    )
    first, second = ids_df.first()
    assert first != second
    assert re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", first)


def test_payload_must_be_single_well_formed_json_object(spark):
    # Synthetic payloads, most of them deliberately malformed.
    valid = [
        '{"a": 1}',
        " {}\n",
        '{"a": 1, "a": 2}',
        '{"a": "text"}',
        '{"a": {"k": 1, "k": 2}, "b": 1}',
    ]
    malformed = [
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1},{}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
        '{"a": 1,}',
    ]
    malformed += [
        '{"a": 1},null] junk',
        '{"a": 1},{}] junk',
        '{"a": 1},{"b":"',
        '{"a": [1,}',
        '{"a": {"b" 1}}',
    ]
    malformed += ['{"a": [}]}', '{"a": [trxue], "b": 1}', '{"a": "open\n}']
    non_objects = ['[{"a": 1}]', "3", '"{}"', "null", " ", "", None]
    for fields in ({"a": "double"}, {"a": "variant"}, {}, None):
        is_valid = payloads.parse_json_object("x", fields).isNotNull()
        assert (
            evaluate(spark, "string", valid + malformed + non_objects, is_valid)
            == [True] * 5 + [False] * 23
        )


def test_type_mismatch_nulls_only_affected_column(spark):
    cases = {
        '{"n": 3, "t": "é ", "m": 1}': (3.0, "é ", 1.0),
        '{"n": "3", "t": 3, "m": 2}': (None, None, 2.0),
        '{"n": {"m": 9}, "t": ["a"], "m": 3}': (None, None, 3.0),
        '{"n": true, "t": "", "m": 4}': (None, "", 4.0),
        '{"n": 1e999, "T": "a", "m": 5}': (None, None, 5.0),
        '{"n": "NaN", "t": null, "m": 6}': (None, None, 6.0),
    }
    df = make_df(spark, "features string", zip(cases, strict=True))
    unpacked_df = payloads.unpack_payload(
        df, {"n": "bigint", "t": "string", "m": "double"}
    )
    assert {
        row.features: (row.n, row.t, row.m) for row in unpacked_df.collect()
    } == cases


def test_drop_keys_preserves_other_values(spark):
    expected = {
        "big": 2**70,
        "small": 1e-9,
        "text": '3"',
        "none": None,
        "nested": {"uid": [1, True]},
        "UID": "x",
    }
    (result,) = evaluate(
        spark,
        "string",
        [json.dumps({"uid": "a", **expected})],
        payloads.drop_keys("x", "uid"),
    )
    assert json.loads(result) == expected


def test_drop_keys_edits_raw_json_regardless_of_key_position_or_escaping(spark):
    cases = {
        '{"uid":"b","x":1e999,"n":{"k":1,"k":2}}': '{"x":1e999,"n":{"k":1,"k":2}}',
        ' { "y" : 1.50 , "uid" : "a,\\"b" }\n': '{ "y" : 1.50 }',
        '{"\\u0075id":"a","label":1,"uid":"b"}': "{}",
        '{"label":[1,{"a":"]","b":2}],"t":",\\"uid\\":1","n":{"a":0,"uid":1}}': (
            '{"t":",\\"uid\\":1","n":{"a":0,"uid":1}}'
        ),
        '{"t":"a,","uid":1,"Uid":"{"}': '{"t":"a,","Uid":"{"}',
        "{}": "{}",
    }
    assert evaluate(
        spark, "string", list(cases), payloads.drop_keys("x", "uid", "label")
    ) == list(cases.values())


def test_base64_encodes_without_line_breaks_and_decodes_strictly(spark):
    content = bytes(range(256)) * 400
    encoded = base64.b64encode(content).decode()
    assert evaluate(spark, "binary", [content], payloads.encode_base64("x")) == [
        encoded
    ]
    values = [encoded, "QQ==", "QQ", "Q===", "====", "QQ==\n", "Q-_Q", "", None]
    assert (
        evaluate(spark, "string", values, payloads.decode_base64(col("x")))
        == [content, b"A"] + [None] * 7
    )


def test_box_geometry_ignores_corner_order(spark):
    boxes_type = "array<struct<class_id int, x1 int, y1 int, x2 int, y2 int>>"
    yolo_labels = boxes.format_yolo_labels(col("x"), lit(200), lit(400))
    assert evaluate(spark, boxes_type, [[(0, 50, 100, 10, 20)], []], yolo_labels) == [
        "0 0.15 0.15 0.2 0.2",
        None,
    ]
    iou = boxes.intersection_over_union(
        *(struct(*boxes.edges(col("x")[index])) for index in (0, 1))
    )
    pairs = [
        [(0, 2, 2, 0, 0), (0, 1, 3, 3, 1)],
        [(0, 1, 1, 1, 1)] * 2,
        [(0, 0, 0, 1, 1), (0, 5, 5, 9, 9)],
    ]
    assert evaluate(spark, boxes_type, pairs, iou) == [1 / 7, 0, 0]
