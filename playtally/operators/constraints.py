"""Batch validation of database-style constraints on the content and event tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from playtally.functions.json_fields import is_json
from playtally.schemas import CONTENT_TYPES, EVENT_TYPES

_UUID_PATTERN = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"


class Rule(NamedTuple):
    """A row-level constraint on one column. It is violated only when ``broken`` is true; null passes."""

    name: str
    column: str
    broken: Column


def content_rules() -> list[Rule]:
    """Return the row-level constraints for the catalogue, in reporting order."""
    return [
        Rule("bad_id", "id", col("id").isNull() | ~col("id").rlike(_UUID_PATTERN)),
        Rule("null_slug", "slug", col("slug").isNull()),
        Rule("null_title", "title", col("title").isNull()),
        Rule("bad_type", "content_type", ~col("content_type").isin(*CONTENT_TYPES)),
    ]


def event_rules() -> list[Rule]:
    """Return the row-level constraints for the event table, in reporting order."""
    return [
        Rule("bad_content_id", "content_id", ~col("content_id").rlike(_UUID_PATTERN)),
        Rule("bad_user_id", "user_id", ~col("user_id").rlike(_UUID_PATTERN)),
        Rule("bad_type", "event_type", ~col("event_type").isin(*EVENT_TYPES)),
        Rule(
            "bad_payload",
            "raw_payload",
            expr(f"raw_payload IS NOT NULL AND NOT {is_json('raw_payload')}"),
        ),
    ]


def first_violation(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that a row violates, or null if the row is valid."""
    return coalesce(*[when(rule.broken, rule.name) for rule in rules])


def find_violations(
    df: DataFrame, rules: Sequence[Rule], *passthrough_cols: str
) -> DataFrame:
    """Return one row per violation, with ``passthrough_cols``, ``rule_name`` and ``bad_value``."""
    violations = [
        when(
            rule.broken,
            struct(
                lit(rule.name).alias("rule_name"), col(rule.column).alias("bad_value")
            ),
        )
        for rule in rules
    ]
    return df.select(*passthrough_cols, inline(array(*violations))).filter(
        col("rule_name").isNotNull()
    )


def find_duplicate_keys(df: DataFrame, **keys: Column) -> DataFrame:
    """Return ``key_name``, ``key_value`` and the count ``n`` for each duplicated non-null key value."""
    key_values = df.select(
        *[value.cast("string").alias(name) for name, value in keys.items()]
    )
    unpivoted = key_values.unpivot([], list(keys), "key_name", "key_value").filter(
        col("key_value").isNotNull()
    )
    return (
        unpivoted.groupBy("key_name", "key_value")
        .agg(count("*").alias("n"))
        .filter(col("n") > 1)
    )
