"""Decoders for topics with a single message format: flat rows, keyed upserts or CDC envelopes.

Bytes are *well-formed* if they are valid UTF-8 and contain exactly one valid JSON object. Each decoder
takes the row schema, so a job parses only the fields it needs, and also supports streaming input.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import StructType

from playtally.functions.json_fields import (
    STRICT_JSON_OPTIONS,
    parse_integer_field,
    is_json,
    string_fields_ddl,
    parse_typed_field,
    parse_typed_fields,
)
from playtally.operators.evaluation import with_column_evaluated_once
from playtally.schemas import LOG_ORDER, select_fields

# CDC operations: insert, snapshot read, update and delete.
CHANGE_OPS = ("c", "r", "u", "d")

# Leading columns of every classified message. Only rejected messages keep their raw bytes.
CLASSIFIED_COLUMNS = (
    *LOG_ORDER,
    "reason",
    "CASE WHEN reason IS NOT NULL THEN msg_key END AS msg_key",
    "CASE WHEN reason IS NOT NULL THEN msg_value END AS msg_value",
)

# A random field name, so that no message can spoof the wrapper added by ``with_document``.
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def with_document(
    df: DataFrame, output_col: str, input_col: str, fields_ddl: str
) -> DataFrame:
    """Parse the bytes in ``input_col`` into a struct holding either a ``document`` or a ``defect``.

    The document is a struct defined by ``fields_ddl``. For malformed input, the defect is ``tombstone``,
    ``bad_utf8``, ``bad_json`` or ``not_object``. ``has_misfit`` flags a field that did not match its
    declared type; the parser then keeps the value of any earlier field with the same name.

    Spark's parser ignores anything after the first value, so the text is wrapped in an array that ends
    with a sentinel: the input was exactly one value if the sentinel is the second element. The syntax
    is revalidated only when the parser reports a problem, which may be just a field with a mismatched
    type.
    """
    json_text = f"string({input_col})"
    parsed_values = f"_parsed.{_SENTINEL}"
    parse_expr = f"""from_json(
        concat('{{"{_SENTINEL}":[', {json_text}, ',{{"{_SENTINEL}":true}}]}}'),
        '{_SENTINEL} array<struct<{fields_ddl}, {_SENTINEL}: boolean>>, trouble string',
        map({STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'trouble')
    )"""
    parse_succeeded = (
        f"_parsed.trouble IS NULL AND get({parsed_values}, 1).{_SENTINEL} IS NOT NULL"
    )

    def build_error_struct(defect: str) -> str:
        return f"struct('{defect}' AS defect, NULL AS document, false AS has_misfit)"

    result_expr = f"""CASE
        WHEN {input_col} IS NULL THEN {build_error_struct("tombstone")}
        WHEN NOT is_valid_utf8({json_text}) THEN {build_error_struct("bad_utf8")}
        WHEN NOT (({parse_succeeded}) OR {is_json(json_text)}) THEN {build_error_struct("bad_json")}
        WHEN get({parsed_values}, 0) IS NULL THEN {build_error_struct("not_object")}
        ELSE struct(NULL AS defect, get({parsed_values}, 0) AS document, _parsed.trouble IS NOT NULL AS has_misfit)
    END"""
    return with_column_evaluated_once(
        df.withColumn("_parsed", expr(parse_expr)), output_col, expr(result_expr)
    ).drop("_parsed")


def classify_flat(
    messages: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Parse every message of a flat topic into typed fields, flagging invalid messages.

    ``reason`` is set if the message is malformed, or to ``no_<field>`` if it lacks a ``required`` field.
    """
    parsed_df = with_document(
        messages, "_value", "msg_value", string_fields_ddl(schema)
    )
    reason_exprs = [
        "_value.defect",
        *[f"CASE WHEN {name} IS NULL THEN 'no_{name}' END" for name in required],
    ]
    typed_df = parsed_df.selectExpr("*", _cast_fields_once("_value.document", schema))
    return typed_df.withColumn("reason", coalesce(*map(expr, reason_exprs))).selectExpr(
        *CLASSIFIED_COLUMNS, *schema.names
    )


def decode_flat(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return one typed row per well-formed message, skipping the rest. Invalid fields become null."""
    parsed_df = with_document(
        messages, "_value", "msg_value", string_fields_ddl(schema)
    )
    return parsed_df.filter("_value.defect IS NULL").selectExpr(
        *LOG_ORDER, _cast_fields_once("_value.document", schema)
    )


def decode_timed_events(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode flat events, keeping only those with both an ``id`` and an ``event_ts``."""
    return decode_flat(messages, schema).dropna(subset=["id", "event_ts"])


def classify_upserts(
    messages: DataFrame, schema: StructType, key: str = "id"
) -> DataFrame:
    """Parse every message of a keyed topic as a change; ``reason`` is set if it must be skipped.

    A well-formed value upserts its key's row and a tombstone deletes it. A malformed value does neither.
    """
    key_schema = select_fields(schema, key)
    value_schema = select_fields(
        schema, *[name for name in schema.names if name != key]
    )
    parsed_df = with_document(
        messages, "_key", "msg_key", string_fields_ddl(key_schema)
    )
    parsed_df = with_document(
        parsed_df, "_value", "msg_value", string_fields_ddl(value_schema)
    )
    typed_df = parsed_df.selectExpr(
        "*",
        *parse_typed_fields("_key.document", key_schema),
        *parse_typed_fields("_value.document", value_schema),
    )
    reason_expr = f"if(`{key}` IS NULL, 'bad_key', nullif(_value.defect, 'tombstone'))"
    classified_df = typed_df.withColumn("reason", expr(reason_expr))
    return classified_df.selectExpr(
        *CLASSIFIED_COLUMNS, "_value.defect <=> 'tombstone' AS deleted", *schema.names
    )


def decode_upserts(
    messages: DataFrame, schema: StructType, key: str = "id"
) -> DataFrame:
    """Decode a keyed topic into a changelog of upserts and deletes."""
    return filter_valid_messages(classify_upserts(messages, schema, key))


def decode_changes(
    messages: DataFrame,
    schema: StructType,
    key: str = "id",
    commits: bool = False,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Decode CDC ``before``/``after`` envelopes into a changelog that includes their ``op``.

    Tombstones are ignored. A malformed envelope fails the job, because skipping it would silently corrupt
    every replica. With ``commits``, the commit time ``commit_ms`` and the database log sequence number
    ``commit_lsn`` are also read. For each field in ``previous``, ``previous_<field>`` holds its value
    in the ``before`` image, which may be missing.
    """
    row_type = f"struct<{string_fields_ddl(schema)}>"
    envelope_ddl = f"op: string, before: {row_type}, after: {row_type}"
    if commits:
        envelope_ddl += ", source: struct<ts_ms: string, lsn: string>"
    parsed_df = with_document(
        messages.filter("msg_value IS NOT NULL"), "_value", "msg_value", envelope_ddl
    )
    parsed_df = parsed_df.selectExpr(*LOG_ORDER, "_value.document AS envelope")

    row_image = "if(envelope.op = 'd', envelope.before, envelope.after)"
    # The change is derived from this validation, so downstream filters cannot be pushed below it.
    change_expr = f"""CASE
        WHEN envelope.op IN {CHANGE_OPS} AND {parse_typed_field(f"{row_image}.`{key}`", schema[key].dataType)} IS NOT NULL
        THEN struct(envelope.op, {row_image} AS fields)
        ELSE raise_error(
            format_string('malformed change envelope at partition %d, offset %d', log_partition, log_offset)
        )
    END"""
    source_fields = {"commit_ms": "ts_ms", "commit_lsn": "lsn"} if commits else {}
    return with_column_evaluated_once(
        parsed_df, "change", expr(change_expr)
    ).selectExpr(
        *LOG_ORDER,
        "change.op",
        "change.op = 'd' AS deleted",
        *[
            f"{parse_integer_field(f'envelope.source.{field}')} AS {alias}"
            for alias, field in source_fields.items()
        ],
        *parse_typed_fields("change.fields", schema),
        *[
            f"{parse_typed_field(f'envelope.before.{name}', schema[name].dataType)} AS previous_{name}"
            for name in previous
        ],
    )


def with_version_time(item_changes: DataFrame) -> DataFrame:
    """Add the effective time ``version_ts``: the publish time for an upsert, the log time for a delete."""
    return item_changes.withColumn(
        "version_ts", expr("if(deleted, log_ts, publish_ts)")
    )


def filter_valid_messages(classified_df: DataFrame) -> DataFrame:
    """Keep the classified messages with no rejection ``reason`` and drop their raw bytes."""
    return classified_df.filter("reason IS NULL").drop("reason", "msg_key", "msg_value")


def _cast_fields_once(document_col: str, schema: StructType) -> str:
    """Cast a document's fields inside a generator, so that filtering on a field does not repeat its cast."""
    return (
        f"inline(array(struct({', '.join(parse_typed_fields(document_col, schema))})))"
    )
