"""Explicit schemas for every table and message. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Allowed values for the two enum columns.
CONTENT_TYPES = ("podcast", "video", "newsletter")
EVENT_TYPES = ("play", "pause", "finish", "click")


def build_schema(*base_schemas: StructType, **columns: str) -> StructType:
    """Build a schema from other schemas followed by ``name="type"`` columns."""
    schema = StructType(
        [field for base_schema in base_schemas for field in base_schema]
    )
    for name, type_name in columns.items():
        schema.add(name, type_name)
    return schema


def select_fields(schema: StructType, *names: str) -> StructType:
    """Prune a schema to the named columns, so that a reader or decoder skips the others."""
    return StructType([schema[name] for name in names])


CONTENT = build_schema(
    id="string",
    slug="string",
    title="string",
    content_type="string",
    length_seconds="integer",
    publish_ts="timestamp",
)

EVENT = build_schema(
    id="long",
    content_id="string",
    user_id="string",
    event_type="string",
    event_ts="timestamp",
    duration_ms="integer",
    device="string",
    raw_payload="string",
)

EVENT_BODY = select_fields(EVENT, *EVENT.names[1:])
CONTENT_LOAD = build_schema(build_schema(line_no="long"), CONTENT)
EVENT_LOAD = build_schema(build_schema(line_no="long"), EVENT_BODY)

# Input schema for enrichment. The payload is unused, so it is omitted to avoid decoding it.
EVENT_WITHOUT_PAYLOAD = select_fields(
    EVENT, *[name for name in EVENT.names if name != "raw_payload"]
)
# Catalogue columns joined onto each event.
ITEM_ATTRIBUTES = select_fields(CONTENT, "content_type", "length_seconds")


def _enriched_schema(event_ts_type: str) -> StructType:
    return build_schema(
        select_fields(EVENT, "id", "content_id", "user_id", "event_type"),
        build_schema(
            event_ts=event_ts_type,
            device="string",
            engagement_seconds="double",
            engagement_pct="double",
        ),
        ITEM_ATTRIBUTES,
    )


ENRICHED = _enriched_schema("timestamp")
ENRICHED_WITH_TEXT_TIME = _enriched_schema("string")

# Sorting by these three columns defines *log order*; partition and offset uniquely identify a message.
LOG_METADATA = build_schema(
    log_ts="timestamp", log_partition="integer", log_offset="long"
)
LOG_ORDER = tuple(LOG_METADATA.names)
LOG_POSITION = LOG_ORDER[1:]

MESSAGE = build_schema(
    LOG_METADATA, topic="string", msg_key="binary", msg_value="binary"
)
REJECTED_MESSAGE = build_schema(
    LOG_METADATA, msg_key="binary", msg_value="binary", reason="string"
)

# Request body posted to an external receiver for each event.
OUTBOUND = build_schema(
    id="long",
    content_id="string",
    event_type="string",
    event_ts="string",
    engagement_seconds="double",
    device="string",
    source="string",
)
