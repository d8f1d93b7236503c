"""Serialization and strict parsing of JSON and base64 payloads for records and messages."""

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    base64,
    coalesce,
    concat,
    create_map,
    exists,
    explode,
    expr,
    json_object_keys,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    sequence,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_to_binary,
    when,
)

from wardloom.functions.numeric import finite_sql
from wardloom.schemas import Columns, to_ddl, get_source_key, quoted

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_KEEP_NULLS = {"ignoreNullFields": "false"}
_BASE64 = r"\A[A-Za-z0-9+/]++={0,2}\z"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SENTINEL_FIELD = f"_end_{uuid.uuid4().hex}"


def prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter that references it."""
    return explode(array(value))


def parse_json_object(column: str, fields: Columns | None = None) -> Column:
    """Parse a string column into a struct with `fields`, or a map of variants if `fields` is None.

    Returns null unless the input is exactly one JSON object. `from_json` ignores trailing content, so the
    input is parsed as the first element of a two-element array, followed by a sentinel with a random key
    that the input cannot forge. A type mismatch nulls only the affected field. Spark handles malformed
    syntax inside a field the same way, so inputs with null fields are validated again.
    """

    def build_parse_sql(target_fields: Columns | None) -> str:
        source_fields = target_fields and {
            get_source_key(name): sql_type for name, sql_type in target_fields.items()
        }
        schema = f"string(X'{_pair_type(source_fields).encode().hex()}')"
        pair = f"""from_json(concat('[', {quoted(column)}, ',{{"{_SENTINEL_FIELD}":1}}]'), {schema}, {_STRICT_JSON})"""
        is_valid = f"size(pair) = 2 AND get(pair, 1)['{_SENTINEL_FIELD}'] IS NOT NULL"
        if source_fields != target_fields:
            pair = f"CAST({pair} AS {_pair_type(target_fields)})"
        if target_fields:
            null_checks = ", ".join(
                f"get(pair, 0).{quoted(name)} IS NULL" for name in target_fields
            )
            is_valid += f" AND (NOT array_contains(array({null_checks}), true) OR {build_parse_sql({})} IS NOT NULL)"
        # Bind the parsed pair inside `filter` so it can be referenced repeatedly without reparsing.
        return f"get(get(filter(array({pair}), pair -> {is_valid}), 0), 0)"

    return expr(build_parse_sql(fields))


def deduplicate_entries(parsed: Column) -> Column:
    """Return the entries of a `parse_json_object` map, keeping the last occurrence of each key."""
    keys = map_keys(parsed)
    entries = map_entries(parsed)
    deduped = F.filter(
        entries,
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) < size(keys), deduped).otherwise(entries)


def deduplicate_keys(payload: str) -> Column:
    """Deduplicate the top-level keys of a JSON payload, keeping the last value of each."""
    has_duplicates = exists(
        array(json_object_keys(payload)),
        lambda keys: size(array_distinct(keys)) < size(keys),
    )
    deduped = transform(
        array(parse_json_object(payload)),
        lambda obj: to_json(map_from_entries(deduplicate_entries(obj))),
    )
    return coalesce(when(has_duplicates, deduped[0]), payload)


def json_text_sql(variant: str) -> str:
    """Build SQL that extracts a JSON string from a variant, returning null for other JSON types."""
    return f"if(schema_of_variant({variant}) = 'STRING', string({variant}), null)"


def json_type(variant: Column) -> Column:
    """Classify a JSON value as `number`, `text`, `null` or `other`."""
    type_map = {
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "STRING": "text",
        "VOID": "null",
    }
    sql_type = substring_index(
        coalesce(schema_of_variant(variant), lit("VOID")), "(", 1
    )
    lookup = create_map(*(lit(item) for pair in type_map.items() for item in pair))
    return coalesce(try_element_at(lookup, sql_type), lit("other"))


def to_payload(*fields: Column | str) -> Column:
    """Serialize fields to a JSON object, preserving field order, full precision and explicit nulls."""
    return to_json(struct(*fields), _KEEP_NULLS)


def nullify_non_finite(columns: Columns) -> list[Column]:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    return [
        expr(
            f"{finite_sql(quoted(name)) if sql_type == 'double' else quoted(name)} AS {quoted(name)}"
        )
        for name, sql_type in columns.items()
    ]


def drop_keys(payload: Column | str, *keys: str) -> Column:
    """Drop top-level keys from a valid JSON object, editing the raw text so other values are unchanged."""

    def build_key_pattern(key: str) -> str:
        return "".join(
            rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key
        )

    def drop_members(members: Column) -> Column:
        flat_result = regexp_replace(
            members, rf"{drop_pattern}(?:{_JSON_STRING_PATTERN}|[^,\"]++)*+", ""
        )
        is_nested = members.contains("{") | members.contains("[")
        return when(
            is_nested, _drop_members_from_nested_json(members, drop_pattern)
        ).otherwise(flat_result)

    # Replace the opening brace with a comma so that every member has the same prefix.
    drop_pattern = rf',\s*+"(?:{"|".join(map(build_key_pattern, keys))})"\s*+:'
    members = concat(lit(","), regexp_extract(payload, r"(?s)\{(.*)\}", 1))
    return concat(
        lit("{"), substr(transform(array(members), drop_members)[0], lit(2)), lit("}")
    )


def unpack_payload(
    df: DataFrame, columns: Columns, source: str = "features"
) -> DataFrame:
    """Parse `source` once and add `has_payload` plus a string or double column for each of `columns`.

    A missing key, JSON null, type mismatch or numeric overflow nulls only the affected column.
    If the payload is not a JSON object, all extracted columns are null.
    """
    fields = {
        name: "variant" if sql_type == "string" else "double"
        for name, sql_type in columns.items()
    }
    record = parse_json_object(source, fields)
    readers = {"variant": json_text_sql, "double": finite_sql}
    field_exprs = [
        f"{readers[dtype]('_record.' + quoted(name))} AS {quoted(name)}"
        for name, dtype in fields.items()
    ]
    return (
        df.withColumn("_record", prevent_inlining(record))
        .selectExpr("*", "_record IS NOT NULL AS has_payload", *field_exprs)
        .drop("_record")
    )


def encode_base64(content: Column | str) -> Column:
    """Encode as padded standard base64 without line breaks."""
    return replace(base64(content), lit("\r\n"))


def is_base64(text: Column) -> Column:
    """Check whether the text is non-empty, padded standard base64."""
    return coalesce((length(text) % 4 == 0) & text.rlike(_BASE64), lit(False))


def decode_base64(text: Column) -> Column:
    """Decode padded standard base64 to bytes, returning null for any other input."""
    return when(is_base64(text), try_to_binary(text, lit("base64")))


def _pair_type(fields: Columns | None) -> str:
    return (
        "array<map<string, variant>>"
        if fields is None
        else f"array<struct<{to_ddl({**fields, _SENTINEL_FIELD: 'int'})}>>"
    )


def _drop_members_from_nested_json(members: Column, drop_pattern: str) -> Column:
    """Drop matching top-level members by splitting before commas outside strings and tracking nesting depth."""

    def update_state(state: Column, segment: Column) -> Column:
        stripped = regexp_replace(segment, _JSON_STRING_PATTERN, "")
        depth = (
            state["depth"]
            + regexp_count(stripped, lit(r"[\[{]"))
            - regexp_count(stripped, lit(r"[\]}]"))
        )
        is_dropping = when(
            state["depth"] == 0, segment.rlike(rf"\A{drop_pattern}")
        ).otherwise(state["cutting"])
        drop_indices = when(
            is_dropping, array_append(state["cut"], state["place"])
        ).otherwise(state["cut"])
        return build_state(depth, is_dropping, state["place"] + 1, drop_indices)

    def build_state(
        depth: Column, is_dropping: Column, index: Column, drop_indices: Column
    ) -> Column:
        return struct(
            depth.alias("depth"),
            is_dropping.alias("cutting"),
            index.alias("place"),
            drop_indices.alias("cut"),
        )

    def filter_and_join(segments: Column) -> Column:
        initial = build_state(lit(0), lit(False), lit(0), array().cast("array<int>"))
        keep_indices = array_except(
            sequence(lit(0), size(segments) - 1),
            aggregate(segments, initial, update_state)["cut"],
        )
        return array_join(transform(keep_indices, lambda i: segments[i]), "")

    return transform(
        array(
            regexp_extract_all(
                members, lit(rf",(?:{_JSON_STRING_PATTERN}|[^,\"]++)*+"), 0
            )
        ),
        filter_and_join,
    )[0]
