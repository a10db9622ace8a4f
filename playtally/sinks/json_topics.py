"""Write rows to a topic as JSON messages and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from playtally.functions.json_fields import to_json_object
from playtally.operators.changelog import last_per_key
from playtally.schemas import LOG_ORDER
from playtally.sources.decoding import decode_flat
from playtally.sources.topics import Topic, with_origin_position


def append_json(
    df: DataFrame,
    schema: StructType,
    topic: Topic,
    batch_id: int,
    key: str | None = None,
) -> None:
    """Write one message per row, either unkeyed and evenly distributed, or keyed to preserve order per ``key``."""
    messages = df.select(
        *LOG_ORDER,
        (to_json_object(key) if key else lit(None)).cast("binary").alias("msg_key"),
        to_json_object(*schema.names).cast("binary").alias("msg_value"),
    )
    topic.write(messages, batch_id, keyed=key is not None)


def upsert_json(
    changes: DataFrame, schema: StructType, topic: Topic, batch_id: int, key: str = "id"
) -> None:
    """Write one keyed message per change: the full row for an upsert, or a tombstone (null value) for a delete."""
    messages = changes.select(
        *LOG_ORDER,
        to_json_object(key).cast("binary").alias("msg_key"),
        when(~col("deleted"), to_json_object(*schema.names))
        .cast("binary")
        .alias("msg_value"),
    )
    topic.write(messages, batch_id, keyed=True)


def read_appended(spark: SparkSession, topic: Topic, schema: StructType) -> DataFrame:
    """Read the rows written by ``append_json``."""
    return decode_flat(topic.read(spark), schema).select(*schema.names)


def read_upserted(spark: SparkSession, topic: Topic, schema: StructType) -> DataFrame:
    """Reconstruct the current table from ``upsert_json`` messages. Only the latest value per key is parsed.

    Ties between messages derived from the same source message are broken by the highest output offset.
    """
    order_by = [*LOG_ORDER, "written"]
    messages = with_origin_position(
        topic.read(spark).withColumn("written", col("log_offset"))
    )
    latest_df = last_per_key(
        messages.select(*order_by, "msg_key", "msg_value"), ["msg_key"], order_by
    )
    return decode_flat(latest_df, schema).select(*schema.names)
