"""Decode the two catalogue topics into item versions for as-of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playtally.operators.enrichment import to_item_versions
from playtally.schemas import CONTENT, ITEM_ATTRIBUTES, select_fields
from playtally.sources.decoding import decode_changes, decode_upserts, with_version_time


def versions_by_arrival(captured_changes: DataFrame) -> DataFrame:
    """Decode catalogue CDC messages into item versions effective from their log timestamp."""
    changes = decode_changes(
        captured_changes, select_fields(CONTENT, "id", *ITEM_ATTRIBUTES.names)
    )
    return to_item_versions(changes, "log_ts")


def versions_by_publication(upserts: DataFrame) -> DataFrame:
    """Decode catalogue upserts into item versions effective from their publication timestamp."""
    changes = decode_upserts(
        upserts, select_fields(CONTENT, "id", "publish_ts", *ITEM_ATTRIBUTES.names)
    )
    return to_item_versions(with_version_time(changes), "version_ts")
