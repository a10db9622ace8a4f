"""Test audits on failure modes that the sample data does not cover."""

from playtally.plans import audits, tuning
from playtally.schemas import EVENT, MESSAGE, select_fields
from playtally.sources.decoding import decode_changes, decode_flat
from tests.support import (
    make_cdc_envelope,
    make_df,
    iso_timestamp_at,
    message,
    make_messages_df,
    collect_sorted_rows,
)


def test_redelivered_stale_change_corrupts_replica(spark):
    deliveries = {
        1: [("c", 1), ("u", 2), ("c", 1)],
        2: [("c", 3), ("d", 4), ("c", 3)],
        3: [("d", 5), ("c", 6), ("d", 5)],
        4: [("c", 7), ("c", 7), ("u", 8)],
        5: [("u", 10), ("c", 9)],
        6: [("c", 11), ("u", 12), ("u", None)],
    }
    values = [
        {**make_cdc_envelope(op, id=key), "source": {"lsn": lsn}}
        for key, changes in deliveries.items()
        for op, lsn in changes
    ]
    changes_df = decode_changes(
        make_messages_df(spark, values), select_fields(EVENT, "id"), commits=True
    )
    assert collect_sorted_rows(
        audits.redelivery_effects(changes_df), "id", "repeats", "effect"
    ) == [
        ("1", 1, "reverted"),
        ("2", 1, "revived"),
        ("3", 1, "lost"),
        ("4", 1, "none"),
        ("5", 0, "reverted"),
    ]


def test_future_timestamp_causes_late_events_in_its_partition_unless_capped(spark):
    event_times = [(0, 1000), (0, 1), (0, 2), (1, 3)]
    messages = [
        message(offset, {"event_ts": iso_timestamp_at(seconds)}, partition=part)
        for offset, (part, seconds) in enumerate(event_times)
    ]
    events_df = decode_flat(
        make_df(spark, messages, MESSAGE), select_fields(EVENT, "event_ts")
    )
    assert collect_sorted_rows(tuning.lateness_by_delay(events_df, [5, 998, 999])) == [
        (5, 4, 2, 0),
        (998, 4, 1, 0),
        (999, 4, 0, 0),
    ]
