"""JSON parsing with strict syntax validation and lenient type casting.

All fields are parsed as strings and then cast individually. Quoted numbers are therefore accepted,
and an invalid field becomes null without affecting the others.

The parsing helpers take and return Spark SQL strings. A stream replans its decoder for every
micro-batch, and an expression string needs one JVM call where a Column tree needs hundreds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import from_json, struct, to_json
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from playtally.schemas import build_schema

# Parser options, formatted as ``map`` arguments. Spark enables these two JSON extensions by default.
STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
_LOCAL_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)
_UTC_OFFSET_PATTERN = r"(Z|[-+][0-9]{2}:[0-9]{2})"
# Matches the contents of a JSON string, excluding the enclosing quotes.
STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# In valid JSON, captures a key with its colon (group 1) or the quotes around a string value (2 and 3).
_KEY_OR_STRING_VALUE_PATTERN = (
    rf'("{STRING_BODY_PATTERN}"\s*+:)|("){STRING_BODY_PATTERN}(")'
)


def blank_string_values(text: str) -> str:
    """Empty every string value in valid JSON, so a field's type can be inferred from its first character."""
    return f"regexp_replace({text}, r'{_KEY_OR_STRING_VALUE_PATTERN}', '$1$2$3')"


def is_json(text: str) -> str:
    """Check whether ``text`` is exactly one valid JSON value of any type.

    Spark's parsers stop after the first value and ignore trailing content. The text is therefore
    parsed inside both an object and an array: only a single value is valid in both contexts.
    """
    wrapped_json = f"""concat('{{"value":', {text}, ',"closed":true}}')"""
    return f"""(
        from_json({wrapped_json}, 'closed boolean', map({STRICT_JSON_OPTIONS})).closed IS NOT NULL
        AND json_array_length(concat('[', {text}, ']')) <=> 1
    )"""


def parse_integer_field(text: str, type_name: str = "bigint") -> str:
    """Parse digits with an optional minus sign; null if malformed or out of range for the type."""
    return f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS {type_name}) END"


def number_field(text: str) -> str:
    """Parse a decimal number with an optional fraction and exponent as a double."""
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({text} AS DOUBLE) END"


def time_field(text: str) -> str:
    """Parse a full ISO-8601 timestamp, truncated to milliseconds. The time zone defaults to UTC."""
    with_zone = rf"""CASE
        WHEN {text} RLIKE r'{_LOCAL_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN {text}
        WHEN {text} RLIKE r'{_LOCAL_DATETIME_PATTERN}\z' THEN concat({text}, 'Z')
    END"""
    return f"timestamp_millis(unix_millis(try_cast({with_zone} AS TIMESTAMP_LTZ)))"


def parse_typed_field(text: str, data_type: DataType) -> str:
    """Cast a string field to ``data_type``; null if the value is invalid for that type."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return parse_integer_field(text, data_type.simpleString())
    if isinstance(data_type, DoubleType):
        return number_field(text)
    if isinstance(data_type, TimestampType):
        return time_field(text)
    raise TypeError(f"no JSON field rule for {data_type.simpleString()}")


def string_fields_ddl(schema: StructType) -> str:
    """Return a struct DDL field list that declares every field of ``schema`` as a string."""
    return ", ".join(f"`{name}`: string" for name in schema.names)


def parse_typed_fields(struct_expr: str, schema: StructType) -> list[str]:
    """Return expressions that cast the fields of a struct parsed with ``string_fields_ddl`` to ``schema``."""
    return [
        f"{parse_typed_field(f'{struct_expr}.`{field.name}`', field.dataType)} AS `{field.name}`"
        for field in schema
    ]


def payload_field(name: str) -> Column:
    """Extract a top-level field of ``raw_payload`` as a string; null if the payload is not a JSON object."""
    return from_json("raw_payload", build_schema(**{name: "string"}))[name]


def to_json_object(*columns: Column | str) -> Column:
    """Serialise columns to a JSON object, keeping null fields and formatting timestamps in UTC."""
    return to_json(struct(*columns), {"ignoreNullFields": "false", "timeZone": "UTC"})
