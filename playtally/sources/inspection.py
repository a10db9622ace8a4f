"""Inspection and profiling of raw topics, with no assumptions about the message format."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    from_json,
    get,
    get_json_object,
    lit,
    map_keys,
    map_values,
    octet_length,
    posexplode,
    regexp_replace,
    reverse,
    substring,
    when,
)

from playtally.functions.json_fields import (
    STRING_BODY_PATTERN,
    is_json,
    blank_string_values,
)
from playtally.operators.evaluation import with_column_evaluated_once
from playtally.schemas import EVENT, LOG_POSITION, select_fields
from playtally.sources.envelopes import RECORD_FIELDS, SHAPES, extract_records

# In valid JSON, matches the text before the next number (group 1) and the number itself (group 2).
_UP_TO_NUMBER = rf'\G((?:"{STRING_BODY_PATTERN}"|[^"0-9-]++)*+)([-0-9][-+.0-9eE]*+)'
# A random prefix for quoted numbers, so that no string in a message can be mistaken for one.
_NUMBER_MARK = secrets.token_hex(8)


def partition_report(messages: DataFrame) -> DataFrame:
    """Summarize each partition's messages, including the offset to resume from."""
    return messages.groupBy("log_partition").agg(
        F.min("log_offset").alias("first_offset"),
        (F.max("log_offset") + 1).alias("next_offset"),
        count("*").alias("messages"),
        count_if(col("msg_value").isNull()).alias("tombstones"),
        coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("value_bytes"),
    )


def as_searchable_text(messages: DataFrame, *keep: str) -> DataFrame:
    """Return the log position, the ``keep`` columns, and the format and text of every key and value.

    ``null`` is rendered as the string "null", ``binary`` (not UTF-8) as hexadecimal, ``json`` on one
    line with non-ASCII characters unescaped, and any other ``text`` unchanged.
    """
    format_cols = {
        f"{part}_kind": _classify_bytes(f"msg_{part}") for part in ("key", "value")
    }
    return messages.withColumns(format_cols).select(
        *LOG_POSITION,
        *keep,
        "key_kind",
        _to_display_text(col("msg_key"), col("key_kind")).alias("key_text"),
        "value_kind",
        _to_display_text(col("msg_value"), col("value_kind")).alias("value_text"),
        octet_length("msg_value").alias("value_bytes"),
    )


def field_census(messages: DataFrame) -> DataFrame:
    """Profile record fields by shape and JSON type, with message counts and first and last seen times."""
    records = extract_records(messages, select_fields(RECORD_FIELDS, "id")).filter(
        "found.shape IS NOT NULL"
    )
    blanked_json = expr(blank_string_values("string(msg_value)")).alias("outline")

    def parse_fields_at(*path: str) -> Column:
        schema = "map<string,string>"
        for name in reversed(path):
            schema = f"struct<{name}:{schema}>"
        fields = from_json("outline", schema)
        for name in path:
            fields = fields[name]
        return fields

    fields = coalesce(
        *[
            when(col("shape") == shape, parse_fields_at(*path))
            for shape, path in SHAPES.items()
        ]
    )
    fields_df = with_column_evaluated_once(
        records.select("found.shape", "log_ts", blanked_json), "members", fields
    )
    # For duplicate keys, keep the last occurrence, which comes first after reversing.
    exploded_df = fields_df.withColumn("names", reverse(map_keys("members"))).select(
        "shape",
        "log_ts",
        "names",
        posexplode(reverse(map_values("members"))).alias("index", "text"),
    )
    field_name = get("names", "index")
    return (
        exploded_df.filter(array_position("names", field_name) == col("index") + 1)
        .groupBy(
            "shape",
            field_name.alias("field_name"),
            _infer_json_type(col("text")).alias("json_kind"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("log_ts").alias("first_seen"),
            F.max("log_ts").alias("last_seen"),
        )
        .withColumn("expected", col("field_name").isin(EVENT.names))
    )


def _classify_bytes(bytes_col: str) -> Column:
    return expr(f"""CASE
            WHEN {bytes_col} IS NULL THEN 'null'
            WHEN NOT is_valid_utf8(string({bytes_col})) THEN 'binary'
            WHEN {is_json(f"string({bytes_col})")} THEN 'json'
            ELSE 'text'
        END""")


def _to_display_text(bytes_col: Column, format_col: Column) -> Column:
    text = bytes_col.cast("string")
    # Pass numbers through the parser as prefixed strings to preserve every digit.
    quoted_json = regexp_replace(text, _UP_TO_NUMBER, f'$1"{_NUMBER_MARK}$2"')
    # A wildcard path serializes its single match as JSON, so a string keeps its quotes.
    compact_json = get_json_object(concat(lit("["), quoted_json, lit("]")), "$[*]")
    normalized_json = regexp_replace(compact_json, f'"{_NUMBER_MARK}([^"]++)"', "$1")
    display_text = (
        when(format_col == "json", normalized_json)
        .when(format_col == "binary", F.hex(bytes_col))
        .otherwise(text)
    )
    return coalesce(display_text, lit("null"))


def _infer_json_type(text: Column) -> Column:
    first_char = substring(text, 1, 1)
    return (
        when(text.isNull(), "null")
        .when(text == "", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
