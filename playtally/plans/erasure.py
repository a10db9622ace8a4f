"""Propagate user erasure from the source database to the stored copies.

The database erases a user by setting ``user_id`` to null on their events, so a CDC update that leaves it null
is an *erasure request*. The change record may not identify the user, so a request covers every user
associated with its event in the export or in any CDC record. User ids are compared case-insensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    decode,
    explode,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from playtally.operators.joins import lookup_join
from playtally.operators.picks import filter_by_keys
from playtally.operators.sizes import materialize_if_needed
from playtally.schemas import EVENT, LOG_POSITION, MESSAGE, select_fields
from playtally.scratch import materialize
from playtally.sinks.files import publish
from playtally.sinks.tables import union_by_name
from playtally.sources.decoding import decode_changes

_UUID = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def requested_users(change_messages: DataFrame, events: DataFrame) -> DataFrame:
    """Return each well-formed ``user_id`` to erase, lowercased, with the ``requested_ts`` of its earliest request."""
    changes = materialize_if_needed(
        decode_changes(
            change_messages, select_fields(EVENT, "id", "user_id"), previous=["user_id"]
        )
    )
    erasure_updates = changes.filter((col("op") == "u") & col("user_id").isNull())
    requests = materialize(
        erasure_updates.groupBy("id").agg(F.min("log_ts").alias("requested_ts"))
    )
    cdc_users = changes.select(
        "id", explode(array("user_id", "previous_user_id")).alias("user_id")
    )
    matched_users = lookup_join(
        cdc_users.union(events.select("id", "user_id")), requests, ["id"], "inner"
    )
    users = matched_users.groupBy(lower("user_id").alias("user_id")).agg(
        F.min("requested_ts").alias("requested_ts")
    )
    return users.filter(col("user_id").rlike(rf"\A{_UUID}\z"))


def erase_users(
    change_messages: DataFrame, events: DataFrame, messages: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``output_dir/events`` with erased users' ids and payloads set to null, and ``output_dir/messages``
    without any message that contains such an id anywhere in its value. Return erasure counts per user.

    Both outputs are read back and verified. The inputs are not modified; their owner must remove them.
    """
    users = materialize(requested_users(change_messages, events))
    erased_ids = users.select(
        col("user_id").alias("erased_id"), lit(True).alias("is_erased")
    )

    def with_erasure_flag(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.withColumn("erased_id", lower("user_id")), erased_ids, ["erased_id"]
        )

    def find_user_references(df: DataFrame) -> DataFrame:
        # ISO-8859-1 can decode any byte sequence, and the regex lookahead also matches overlapping ids.
        ids = regexp_extract_all(
            lower(decode("msg_value", "ISO-8859-1")), lit(f"(?=({_UUID}))")
        )
        return filter_by_keys(users, "user_id")(
            df.select(*LOG_POSITION, explode(array_distinct(ids)).alias("user_id"))
        )

    flagged_events = with_erasure_flag(events)
    user_references = materialize(find_user_references(messages))
    redacted_columns = {
        name: when(col("is_erased").isNull(), col(name))
        for name in ("user_id", "raw_payload")
    }
    clean_events = publish(
        flagged_events.withColumns(redacted_columns).select(*events.columns),
        f"{output_dir}/events",
    )
    retained_messages = lookup_join(
        messages,
        user_references.select(*LOG_POSITION).distinct(),
        LOG_POSITION,
        "left_anti",
    )
    clean_messages = publish(
        retained_messages.select(*MESSAGE.names), f"{output_dir}/messages"
    )
    if not (
        with_erasure_flag(clean_events).filter("is_erased").isEmpty()
        and find_user_references(clean_messages).isEmpty()
    ):
        raise RuntimeError(f"{output_dir} still names an erased user")

    redacted_events = flagged_events.filter("is_erased").select(
        col("erased_id").alias("user_id"), "is_erased"
    )
    return (
        union_by_name(users, redacted_events, user_references)
        .groupBy("user_id")
        .agg(
            F.min("requested_ts").alias("requested_ts"),
            count("is_erased").alias("events_cleared"),
            count("log_offset").alias("messages_removed"),
        )
    )
