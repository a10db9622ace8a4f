"""Decoder for topics whose producers wrap events in different envelopes.

The first matching rule determines the *record* and *shape* of a well-formed message:

1. It has a ``payload`` field. There is no record if that is not an object or is flagged ``__deleted``.
   Otherwise the record is ``payload.after`` if that is an object (``payload_after``), else the
   payload itself (``payload``).
2. ``after`` is an object: that is the record (``after``).
3. The message itself is the record (``flat``).

A message is *accepted* if its record's ``content_id`` is a non-empty JSON string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import StructType

from playtally.functions.json_fields import (
    blank_string_values,
    string_fields_ddl,
    time_field,
    parse_typed_fields,
)
from playtally.functions.metrics import posted_seconds
from playtally.operators.evaluation import with_column_evaluated_once
from playtally.schemas import LOG_METADATA, select_fields, build_schema
from playtally.sources.decoding import (
    CLASSIFIED_COLUMNS,
    filter_valid_messages,
    with_document,
)

# Record fields other than content_id. The timestamp stays a raw string, and durations may be fractional.
RECORD_FIELDS = build_schema(
    id="long",
    user_id="string",
    event_type="string",
    duration_ms="double",
    device="string",
    event_ts="string",
    engagement_seconds="double",
)

ACCEPTED_MESSAGE = build_schema(
    LOG_METADATA,
    build_schema(shape="string", content_id="string"),
    RECORD_FIELDS,
    ts_epoch="long",
)

# Path to the record for each envelope shape, in order of precedence.
SHAPES = {
    "payload_after": ("payload", "after"),
    "payload": ("payload",),
    "after": ("after",),
    "flat": (),
}

# A null or scalar payload parses the same as a missing one, so the JSON keys have to be listed. That
# second scan is needed only if the key may occur in the text, literally or Unicode-escaped.
_HAS_PAYLOAD_KEY = r"""
    (contains(string(msg_value), '"payload"') OR contains(string(msg_value), r'\u00'))
    AND array_contains(json_object_keys(string(msg_value)), 'payload')
"""


def extract_records(
    messages: DataFrame, schema: StructType, flat_deletes: bool = False
) -> DataFrame:
    """Add the struct ``found`` with each message's ``shape`` and ``record``, or its rejection ``reason``."""
    # Parse content_id as a variant to preserve whether it was a JSON string.
    record_ddl = f"content_id: variant, {string_fields_ddl(schema)}"
    envelope_ddl = f"{record_ddl}, __deleted: string, after: struct<{record_ddl}>"
    parsed_df = with_document(
        messages,
        "_value",
        "msg_value",
        f"{envelope_ddl}, payload: struct<{envelope_ddl}>",
    )

    def build_rejection(reason_expr: str) -> str:
        return f"struct({reason_expr} AS reason, NULL AS shape, NULL AS record)"

    def is_object(*path: str) -> str:
        """Build a check that the field's last occurrence is an object. Reparses only on a type mismatch."""
        json_text = blank_string_values("string(msg_value)")
        for name in path:
            json_text = f"from_json({json_text}, '{name} string').{name}"
        type_check = (
            f"NOT has_misfit OR startswith({json_text}, '{{') IS TRUE"
            if path
            else "true"
        )
        return f"({'.'.join(['document', *path])} IS NOT NULL AND ({type_check}))"

    def build_when_clause(shape: str) -> str:
        path = ".".join(["document", *SHAPES[shape]])
        field_refs = ", ".join(
            f"{path}.{name}" for name in ["content_id", *schema.names]
        )
        result_struct = f"struct(NULL AS reason, '{shape}' AS shape, struct({field_refs}) AS record)"
        return f"WHEN {is_object(*SHAPES[shape])} THEN {result_struct}"

    delete_flag_paths = (
        ["document.payload", "document"] if flat_deletes else ["document.payload"]
    )
    is_deleted = " OR ".join(
        f"lower({path}.__deleted) = 'true'" for path in delete_flag_paths
    )
    extract_expr = f"""CASE
        WHEN document IS NULL THEN {build_rejection("defect")}
        WHEN NOT {is_object("payload")} AND {_HAS_PAYLOAD_KEY} THEN {build_rejection("'bad_payload'")}
        WHEN {is_deleted} THEN {build_rejection("'deleted'")}
        {" ".join(map(build_when_clause, SHAPES))}
    END"""
    return with_column_evaluated_once(
        parsed_df.selectExpr("*", "_value.*"), "found", expr(extract_expr)
    )


def classify_envelopes(
    messages: DataFrame,
    schema: StructType = RECORD_FIELDS,
    *,
    flat_deletes: bool = False,
    pass_seconds: bool = False,
) -> DataFrame:
    """Return every message with its shape and record fields; ``reason`` is set unless it is accepted.

    ``ts_epoch`` is the *message time* in whole seconds: the event time, or the log time if that is
    missing or invalid. ``engagement_seconds`` is derived from the duration.

    ``flat_deletes`` also honours a top-level delete flag, which is ignored by default.
    ``pass_seconds`` lets a record without a duration, such as an enriched one, keep its own seconds.
    """
    content_id_expr = "CASE WHEN schema_of_variant(found.record.content_id) = 'STRING' THEN string(found.record.content_id) END"
    extracted_df = with_column_evaluated_once(
        extract_records(messages, schema, flat_deletes),
        "content_id",
        expr(content_id_expr),
    )
    reason_expr = "coalesce(found.reason, CASE WHEN coalesce(content_id, '') = '' THEN 'no_content_id' END)"
    classified_df = extracted_df.withColumn("reason", expr(reason_expr)).selectExpr(
        *CLASSIFIED_COLUMNS,
        "found.shape",
        "content_id",
        *parse_typed_fields("found.record", schema),
        f"unix_seconds(coalesce({time_field('found.record.event_ts')}, log_ts)) AS ts_epoch",
    )
    if "duration_ms" not in schema.names:
        return classified_df
    seconds = posted_seconds("duration_ms")
    return classified_df.withColumn(
        "engagement_seconds",
        coalesce(seconds, "engagement_seconds") if pass_seconds else seconds,
    )


def decode_accepted_messages(messages: DataFrame) -> DataFrame:
    """Return one row per accepted message, without deduplicating."""
    return filter_valid_messages(classify_envelopes(messages))


def decode_item_hits(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Decode only the content ID, timestamp and any ``extra_fields`` of the accepted messages."""
    return filter_valid_messages(
        classify_envelopes(
            messages, select_fields(RECORD_FIELDS, "event_ts", *extra_fields)
        )
    )
