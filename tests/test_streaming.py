"""Streaming job tests across micro-batches and restarts. All messages, including malformed ones, are synthetic."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playtally.defaults import CATALOGUE_EXPORTED_AT
from playtally.functions.times import DAY
from playtally.schemas import CONTENT, ENRICHED, ENRICHED_WITH_TEXT_TIME
from playtally.scratch import COALESCE_CACHED_PLANS
from playtally.sinks.delivery import Outbox
from playtally.sinks.json_topics import read_appended, read_upserted
from playtally.sinks.scoreboard import Scoreboard
from playtally.sinks.tables import BatchTable, KeyedTable
from playtally.sources.topics import FileTopic
from playtally.streaming import (
    aggregates,
    enrichment,
    fanout,
    ingest,
    journeys,
    queries,
    totals,
    windows,
)
from playtally.streaming.consumer import Consumer
from playtally.streaming.state import Counters, TtlDeduplicator
from tests.recorders import RecordingClient, RecordingStore
from tests.support import (
    timestamp_at,
    make_cdc_envelope,
    append_messages,
    make_df,
    iso_timestamp_at,
    message,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def eager_folding(monkeypatch):
    monkeypatch.setattr(BatchTable, "FAN_IN", 2)


@pytest.fixture
def topic(tmp_path):
    return FileTopic(str(tmp_path / "topic"), batch_limit=1)


@pytest.fixture
def catalogue_topic(tmp_path):
    return FileTopic(str(tmp_path / "catalogue"))


@pytest.fixture
def consumer(tmp_path):
    return Consumer(str(tmp_path / "progress"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def send_messages(topic, *messages):
    append_messages(Path(topic.path), messages)


def test_sink_rejects_second_consumer(spark, topic, consumer, output):
    send_messages(topic, message(0, {"content_id": "a"}))
    consumer.claim(spark, [output])
    with pytest.raises(ValueError, match="another consumer"):
        fanout.fan_out(
            spark,
            topic,
            Consumer(consumer.progress, "other"),
            Scoreboard(spark, output),
        )


def test_latest_starting_offset_is_resolved_only_once(spark, topic, consumer, output):
    scoreboard = Scoreboard(spark, output)
    latest_offset_topic = FileTopic(topic.path, start="latest")
    send_messages(topic, message(0, {"content_id": "old"}))
    fanout.fan_out(spark, latest_offset_topic, consumer, scoreboard)
    send_messages(
        topic,
        message(1, {"content_id": "new"}),
        message(0, {"content_id": "new"}, partition=1),
    )
    fanout.fan_out(spark, latest_offset_topic, consumer, scoreboard)
    assert collect_sorted_rows(scoreboard.read(), "content_id", "total") == [
        ("new", 2.0)
    ]


def test_small_batch_writes_one_file_and_preserves_session_config(
    spark, topic, consumer, output
):
    send_messages(
        topic, *(message(offset, {"content_id": str(offset)}) for offset in range(100))
    )
    scoreboard = Scoreboard(spark, output)
    with settings(
        spark, {"spark.sql.shuffle.partitions": "200", COALESCE_CACHED_PLANS: "false"}
    ):
        fanout.fan_out(spark, topic, consumer, scoreboard)
        assert spark.conf.get(COALESCE_CACHED_PLANS) == "false"
    assert len(scoreboard.totals.read().inputFiles()) == 1


def test_store_receives_absolute_scores_and_late_event_overwrites_last_seen(
    spark, topic, consumer, output, tmp_path
):
    store = RecordingStore(tmp_path / "store")
    base_epoch = int(timestamp_at(0).timestamp())
    send_messages(
        topic,
        message(0, {"content_id": "a", "event_ts": iso_timestamp_at(200)}),
        message(1, {"content_id": "b"}),
    )
    send_messages(
        topic, message(2, {"content_id": "a", "event_ts": iso_timestamp_at(100)})
    )
    fanout.fan_out(spark, topic, consumer, Scoreboard(spark, output, store))
    scores = sorted(score for call in store.calls() for score in call)
    assert scores == [
        ["a", 1, base_epoch + 200],
        ["a", 2, base_epoch + 100],
        ["b", 1, base_epoch + 1],
    ]


@pytest.mark.parametrize(("pass_seconds", "posted"), [(False, None), (True, 2.68)])
def test_continuous_pipeline_posts_engagement_seconds_only_when_enabled(
    spark, topic, catalogue_topic, tmp_path, pass_seconds, posted
):
    insert_envelope = make_cdc_envelope(
        "c", id=1, content_id="a", event_ts=iso_timestamp_at(0), duration_ms=2675
    )
    send_messages(topic, message(0, insert_envelope), message(1, insert_envelope))
    send_messages(catalogue_topic, message(0, make_cdc_envelope("c", id="a")))
    client = RecordingClient(tmp_path / "received")
    streaming_queries = fanout.enrich_then_fan_out(
        spark,
        topic,
        catalogue_topic,
        FileTopic(str(tmp_path / "enriched")),
        Consumer(
            str(tmp_path / "progress"), continuous=True, interval="100 milliseconds"
        ),
        Scoreboard(spark, str(tmp_path / "scores")),
        Outbox(spark, str(tmp_path / "posts"), client),
        pass_seconds=pass_seconds,
    )
    for query in streaming_queries:
        query.processAllAvailable()
        query.stop()
    assert [json.loads(body)["engagement_seconds"] for body, _ in client.calls()] == [
        posted
    ]


def test_enrichment_fails_on_malformed_cdc_envelope(
    spark, topic, catalogue_topic, consumer, output
):
    send_messages(
        topic, message(0, make_cdc_envelope("c", id=1)), message(1, "not an envelope")
    )
    send_messages(catalogue_topic, message(0, make_cdc_envelope("c", id="a")))
    with pytest.raises(StreamingQueryException, match="malformed change envelope"):
        enrichment.enrich_changes_to_log(
            spark, topic, catalogue_topic, FileTopic(output), consumer
        )


def test_lagging_partition_joins_historical_versions(
    spark, topic, catalogue_topic, consumer, output, eager_folding
):
    version_days = (0, 1, 20, 60)
    send_messages(
        catalogue_topic,
        *(
            message(
                day,
                make_cdc_envelope("u", id="a", length_seconds=day),
                seconds=day * DAY,
            )
            for day in version_days
        ),
    )
    for partition, day in ((0, 0), (0, 41), (0, 42), (1, 10)):
        insert_envelope = make_cdc_envelope(
            "c", id=day, content_id="a", event_ts=iso_timestamp_at(0)
        )
        send_messages(
            topic, message(day, insert_envelope, seconds=day * DAY, partition=partition)
        )
    enrichment.enrich_changes_to_log(
        spark, topic, catalogue_topic, FileTopic(output), consumer
    )
    enriched_df = read_appended(spark, FileTopic(output), ENRICHED)
    assert collect_sorted_rows(enriched_df, "id", "length_seconds") == [
        (0, 0),
        (10, 1),
        (41, 20),
        (42, 20),
    ]


def test_raw_topic_is_ingested_exactly_once_across_restart(spark, tiny_data):
    ingested_df = queries.followed_raw_topic(spark, tiny_data).dropna()
    assert collect_sorted_rows(
        ingested_df, "log_partition", "log_offset", "run_no"
    ) == sorted(
        (
            row["log_partition"],
            row["log_offset"],
            1 if row["log_ts"] < CATALOGUE_EXPORTED_AT else 2,
        )
        for row in pq.read_table(f"{tiny_data}/event_json_log.parquet").to_pylist()
    )


def test_default_batch_limit_defers_messages_to_later_batches(
    spark, topic, consumer, output, monkeypatch
):
    monkeypatch.setattr("playtally.sources.topics._FILE_BYTES_PER_TASK", 1)
    for offset in range(3):
        send_messages(topic, message(offset, "text"))
    ingest.SearchableTopic(spark, output).run(FileTopic(topic.path), consumer)
    assert collect_sorted_rows(spark.read.parquet(output), "log_offset", "batch") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_late_events_are_counted_across_restart(
    spark, topic, catalogue_topic, consumer, output
):
    send_messages(catalogue_topic, message(0, None, {"id": "a"}))
    for offsets, event_times in (((0, 1), (100, 95)), ((2, 3), (94.999, 200))):
        send_messages(
            topic,
            *(
                message(offset, {"id": offset, "event_ts": iso_timestamp_at(seconds)})
                for offset, seconds in zip(offsets, event_times)
            ),
        )
        enrichment.enrich_by_event_time(
            spark, topic, catalogue_topic, FileTopic(output), consumer
        )
    assert Counters(spark, consumer).totals() == {"late_events": 1}


def test_watermarked_enrichment_buffers_events_and_expires_old_versions(
    spark, topic, catalogue_topic, consumer, output, eager_folding
):
    sink = FileTopic(output)
    job = enrichment.WatermarkedEnrichment(spark, consumer, retention_seconds=50)

    def make_version(offset, publish_time, length_seconds):
        return message(
            offset,
            {
                "publish_ts": iso_timestamp_at(publish_time),
                "length_seconds": length_seconds,
            },
            {"id": "a"},
        )

    def make_event(offset, event_id, event_time, log_time):
        return message(
            offset,
            {
                "id": event_id,
                "content_id": "a",
                "event_ts": iso_timestamp_at(event_time),
            },
            seconds=log_time,
        )

    def run_and_collect():
        job.run(topic, catalogue_topic, sink)
        return collect_sorted_rows(
            read_upserted(spark, sink, ENRICHED_WITH_TEXT_TIME), "id", "length_seconds"
        )

    # The third event simulates clock skew: its event time is far ahead of its log time.
    send_messages(catalogue_topic, make_version(0, 0, 10))
    send_messages(
        topic,
        make_event(0, 1, 50, 50),
        make_event(1, 2, 100, 100),
        make_event(2, 3, 9000, 101),
    )
    assert run_and_collect() == [(1, 10)]

    send_messages(catalogue_topic, make_version(1, 99, 20))
    send_messages(topic, make_event(3, 4, 200, 200))
    assert run_and_collect() == [(1, 10), (2, 20)]

    send_messages(topic, make_event(4, 5, 60, 201), make_event(5, 3, 150, 202))
    assert run_and_collect() == [(1, 10), (2, 20), (3, 20)]
    assert collect_sorted_rows(job.expired.read(), "id") == [(5,)]
    assert collect_sorted_rows(job.waiting(), "id") == [(4,)]
    assert Counters(spark, consumer).totals() == {"late_events": 2, "expired_events": 1}


def test_deduplication_counts_redeliveries_and_evicts_expired_ids(
    spark, topic, consumer, output, eager_folding
):
    def make_event(offset, event_id, seconds):
        return message(offset, {"id": event_id, "content_id": "a"}, seconds=seconds)

    send_messages(topic, make_event(0, 1, 0), make_event(1, "1", 5))
    send_messages(topic, make_event(2, 2, 95))
    send_messages(
        topic, make_event(3, 3, 100), make_event(4, 2, 104.999), make_event(5, 2, 105)
    )
    job = ingest.RedeliveryFilter(spark, output, period_seconds=10)
    job.run(topic, consumer)
    assert collect_sorted_rows(job.kept.read(), "log_offset") == [
        (0,),
        (2,),
        (3,),
        (5,),
    ]
    assert Counters(spark, consumer).totals() == {"dropped": 2}
    assert collect_sorted_rows(
        TtlDeduplicator(spark, consumer).remembered.read(), "id"
    ) == [(2,), (3,)]


def test_deduplication_retains_only_ids_within_ttl_of_lagging_partition(
    spark, topic, consumer, output
):
    def make_event(offset, event_id, seconds, partition):
        return message(
            offset,
            {"id": event_id, "content_id": "a"},
            seconds=seconds,
            partition=partition,
        )

    job = ingest.RedeliveryFilter(spark, output, period_seconds=10)
    send_messages(
        topic,
        make_event(0, 1, 0, 0),
        make_event(1, 2, 45, 0),
        make_event(2, 3, 100, 0),
        make_event(0, 4, 50, 1),
    )
    job.run(topic, consumer)
    assert collect_sorted_rows(
        TtlDeduplicator(spark, consumer).remembered.read(), "id"
    ) == [(2,), (3,), (4,)]
    send_messages(topic, make_event(1, 2, 51, 1))
    job.run(topic, consumer)
    assert Counters(spark, consumer).totals() == {"dropped": 1}


def test_skipped_upserts_are_counted(spark, topic, consumer, output):
    send_messages(
        topic,
        message(0, {"title": "kept"}, {"id": "a"}),
        message(1, "", {"id": "a"}),
        message(2, None),
    )
    table = KeyedTable(spark, output, CONTENT, "id")
    ingest.merge_upserts(spark, topic, consumer, table)
    assert collect_sorted_rows(table.read(), "id", "title") == [("a", "kept")]
    assert Counters(spark, consumer).totals() == {"skipped": 2}


def test_net_scores_reflect_cdc_updates_and_deletes(spark, topic, consumer, output):
    def make_change(op, event_id, content_id, seconds):
        return make_cdc_envelope(
            op,
            id=event_id,
            content_id=content_id,
            event_ts=iso_timestamp_at(seconds),
            duration_ms=-event_id,
        )

    send_messages(
        topic,
        *map(
            message,
            range(3),
            [
                make_change("c", 1, "a", 10),
                make_change("c", 2, "a", 20),
                make_change("c", 3, "b", 30),
            ],
        ),
    )
    send_messages(
        topic,
        message(3, make_cdc_envelope("d", id=2)),
        message(4, make_change("u", 3, "c", 5)),
    )
    job = totals.NetScoreboard(spark, output)
    job.run(topic, consumer)
    assert collect_sorted_rows(job.read()) == [
        ("a", 1, 0, -1, timestamp_at(10)),
        ("c", 1, 0, -3, timestamp_at(5)),
    ]


def test_late_message_can_remove_all_trending_items_from_window(
    spark, topic, consumer, output
):
    send_messages(
        topic, message(0, {"content_id": "a", "event_ts": iso_timestamp_at(600)})
    )
    send_messages(
        topic, message(1, {"content_id": "a", "event_ts": iso_timestamp_at(599)})
    )
    job = windows.TrendingItems(spark, output)
    job.run(topic, consumer)
    assert collect_sorted_rows(job.read(), "window_start", "gain") == [
        (timestamp_at(0), 1)
    ]


def test_window_length_need_not_be_multiple_of_slide(spark, topic, consumer, output):
    events = [("a", 0), ("b", 49), ("b", 50), ("a", 60), ("a", 61)]
    send_messages(
        topic,
        *(
            message(
                offset,
                {"content_id": content_id, "event_ts": iso_timestamp_at(seconds)},
            )
            for offset, (content_id, seconds) in enumerate(events)
        ),
    )
    job = windows.RollingLeaderboard(
        spark, output, windows.Windows(length=50, slide=30), k=1
    )
    job.run(topic, consumer)
    expected = [
        (timestamp_at(-30), "a", 1),
        (timestamp_at(0), "b", 1),
        (timestamp_at(30), "b", 2),
        (timestamp_at(60), "a", 2),
    ]
    assert (
        collect_sorted_rows(job.read(), "window_start", "content_id", "messages")
        == expected
    )


def test_topic_health_uses_state_store_and_includes_stalled_partition(
    spark, topic, consumer, output
):
    event = {"content_id": "a", "event_ts": iso_timestamp_at(0)}
    send_messages(
        topic, message(0, event, seconds=9), message(1, event, seconds=30 * DAY)
    )
    aggregates.TopicHealth(spark, output).run(topic, consumer)
    send_messages(topic, message(2, event, seconds=30 * DAY))
    send_messages(topic, message(0, event, seconds=5, partition=1))
    job = aggregates.TopicHealth(spark, output)
    resumed_query = job.run(topic, consumer)
    assert collect_sorted_rows(job.read()) == [
        (timestamp_at(0), "accepted", 2, 9),
        (timestamp_at(30 * DAY), "accepted", 2, 30 * DAY),
    ]
    assert [
        state.numRowsTotal for state in resumed_query.lastProgress.stateOperators
    ] == [2]


def test_topic_health_rejects_output_with_per_batch_totals(spark, output):
    job = aggregates.TopicHealth(spark, output)
    batch_totals_df = make_df(
        spark,
        [{"window_start": timestamp_at(0), "verdict": "accepted", "messages": 1}],
        job.schema,
    )
    for batch_id in range(2):
        BatchTable(spark, output, job.schema).write(batch_totals_df, batch_id)
    with pytest.raises(ValueError, match="new consumer"):
        job.read()


def test_sliding_window_audience_persists_in_state_store_across_restarts(
    spark, topic, consumer, output
):
    for batch, seconds in enumerate((30, 0, 1)):
        events = (
            {"user_id": f"u{3000 * batch + n}", "event_ts": iso_timestamp_at(seconds)}
            for n in range(6000)
        )
        send_messages(
            topic,
            *(
                message(offset, event)
                for offset, event in enumerate(events, 6000 * batch)
            ),
        )
        job = windows.WindowAudience(
            spark, output, windows.Windows(length=60, slide=30)
        )
        resumed_query = job.run(topic, consumer)
    expected = [(-30, 12_000, 9000), (0, 18_000, 12_000), (30, 6000, 6000)]
    assert collect_sorted_rows(job.read()) == [
        (timestamp_at(start), count, pytest.approx(users, 0.05))
        for start, count, users in expected
    ]
    assert [
        state.numRowsTotal for state in resumed_query.lastProgress.stateOperators
    ] == [3]


def test_late_event_merges_two_sessions(spark, topic, consumer, output):
    def make_event(event_id, seconds):
        return message(
            event_id,
            {"id": event_id, "user_id": "u", "event_ts": iso_timestamp_at(seconds)},
        )

    job = journeys.LiveSessions(spark, output)
    send_messages(topic, make_event(0, 0), make_event(1, 3600))
    job.run(topic, consumer)
    assert job.read().count() == 2
    send_messages(topic, make_event(2, 1800))
    job.run(topic, consumer)
    assert collect_sorted_rows(job.read()) == [
        ("u", timestamp_at(0), timestamp_at(3600), 3, 0)
    ]


def test_heavy_hitters_meet_error_bounds_with_bounded_state(
    spark, topic, consumer, output
):
    job = totals.HeavyHitters(spark, output, share=0.1)
    offsets = iter(range(600))
    for batch in range(3):
        content_ids = ["steady"] * 20 + ["early" if batch == 0 else f"brief{batch}"] * (
            60 if batch == 0 else 25
        )
        content_ids += [f"rare{batch}-{n // 2}" for n in range(200 - len(content_ids))]
        send_messages(
            topic,
            *(
                message(next(offsets), {"content_id": content_id})
                for content_id in content_ids
            ),
        )
    job.run(topic, consumer)
    assert job.summary.read().count() <= job.counters + 1
    heavy_hitters = collect_sorted_rows(job.read())
    assert [(content_id, total) for content_id, _, total in heavy_hitters] == [
        ("early", 600),
        ("steady", 600),
    ]
    assert all(60 - 15 <= count <= 60 for _, count, _ in heavy_hitters)
