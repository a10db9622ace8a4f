"""Tests for table, topic and client sinks: idempotency, interrupted writes and failure handling."""

import http.client
import json
import sys
from datetime import UTC, date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    count_distinct,
    current_timestamp,
    lit,
    raise_error,
    when,
)

from playtally import scratch
from playtally.operators.changelog import build_snapshot
from playtally.schemas import (
    EVENT,
    LOG_METADATA,
    MESSAGE,
    OUTBOUND,
    select_fields,
    build_schema,
)
from playtally.sinks.clients import HttpReceiver, RedisScoreStore
from playtally.sinks.dated import DailyArchive, VersionedDailyStore
from playtally.sinks.delivery import Outbox
from playtally.sinks.files import publish
from playtally.sinks.json_topics import (
    append_json,
    read_appended,
    read_upserted,
    upsert_json,
)
from playtally.sinks.scoreboard import Scoreboard
from playtally.sinks.tables import (
    AppendTable,
    BatchLog,
    BatchTable,
    GroupedTable,
    sum_by_key,
)
from playtally.sources.decoding import decode_upserts
from playtally.sources.envelopes import decode_accepted_messages
from playtally.sources.tables import read_database_table
from playtally.sources.topics import (
    FileTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from playtally.storage import Location
from tests.recorders import (
    CrashOnceClient,
    BarrierReceiver,
    RecordingClient,
    RecordingStore,
)
from tests.support import (
    timestamp_at,
    make_events_df,
    make_df,
    message,
    make_messages_df,
    collect_sorted_rows,
)

COUNT_SCHEMA = build_schema(key="string", count="long")
DATED_SCHEMA = build_schema(id="long", event_date="date")
ROW_SCHEMA = build_schema(id="long", note="string")


def counts(spark, **counts_by_key):
    return make_df(
        spark,
        ({"key": key, "count": count} for key, count in counts_by_key.items()),
        COUNT_SCHEMA,
    )


def make_dated_df(spark, *days):
    return make_df(
        spark,
        ({"id": day, "event_date": date(2025, 3, day)} for day in days),
        DATED_SCHEMA,
    )


def make_changelog_df(spark, rows, first_offset=0):
    rows_with_metadata = [
        {**message(offset, None), **row}
        for offset, row in enumerate(rows, first_offset)
    ]
    return make_df(
        spark,
        rows_with_metadata,
        build_schema(LOG_METADATA, ROW_SCHEMA, deleted="boolean"),
    )


def test_publish_is_atomic_and_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(PySparkException):
        publish(
            spark.range(8).select(
                when(col("id") == 7, raise_error("stop")).otherwise(1)
            ),
            path,
        )
    assert not Path(path).exists()
    publish(spark.range(3), path)
    with pytest.raises(FileExistsError):
        publish(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope(spark):
        inner_file, *_ = scratch.materialize(spark.range(2)).inputFiles()
        assert Location(spark, inner_file).exists()
    assert not Location(spark, inner_file).exists()
    assert outer_df.count() == 2


def test_cluster_requires_shared_checkpoint_dir():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)


def test_append_table_is_idempotent_and_validates_schema_and_load_name(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNT_SCHEMA, base=counts(spark, old=0))
    table.create()
    table.append(counts(spark, a=1), "monday")
    table.append(counts(spark, a=2), "monday")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("old", 0)]
    with pytest.raises(ValueError, match="is defined as"):
        AppendTable(spark, str(tmp_path), ROW_SCHEMA).create()
    with pytest.raises(ValueError, match="load name"):
        table.append(counts(spark, a=3), "../elsewhere")


def test_batch_log_is_idempotent_and_readable_as_parquet(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), COUNT_SCHEMA)
    assert log.read().isEmpty()
    for batch_id, count in ((0, 1), (1, 2), (1, 3)):
        log.write(counts(spark, a=count), batch_id)
    assert collect_sorted_rows(log.read()) == [("a", 1), ("a", 2)]
    assert collect_sorted_rows(spark.read.parquet(log.path)) == [
        ("a", 1, 0),
        ("a", 2, 1),
    ]


def test_batch_compaction_preserves_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchTable, "FAN_IN", 2)

    def open_table():
        return BatchTable(
            spark, str(tmp_path), COUNT_SCHEMA, sum_by_key(["key"], "count")
        )

    open_table().write(counts(spark, all=1, even=1), 0)
    table = open_table()
    for batch_id in range(1, 10):
        batch_df = counts(spark, all=1, **{"odd" if batch_id % 2 else "even": 1})
        table.write(batch_df, batch_id)
        table.write(batch_df, batch_id)
        assert collect_sorted_rows(
            table.read(before=batch_id).filter("key = 'all'")
        ) == [("all", batch_id)]
    assert collect_sorted_rows(open_table().read()) == [
        ("all", 10),
        ("even", 5),
        ("odd", 5),
    ]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3
    # Directories superseded by compaction are deleted, except the one written by another run.
    assert (tmp_path / "batches-0000000000-0000000000").exists()
    assert not (tmp_path / "batches-0000000001-0000000001").exists()


def test_grouped_table_replaces_entire_group(spark, tmp_path):
    table = GroupedTable(spark, str(tmp_path), COUNT_SCHEMA, ["key"])
    table.replace(counts(spark, a=1, b=1).union(counts(spark, a=2)), 0)
    table.replace(counts(spark, a=3), 1)
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 1)]


def test_replayed_batch_writes_only_missing_date_partitions(spark, tmp_path):
    archive = DailyArchive(spark, str(tmp_path), DATED_SCHEMA)
    archive.append(make_dated_df(spark, 1), 0)
    archive.append(make_dated_df(spark, 1, 2), 0)
    archive.append(make_dated_df(spark, 2), 1)
    assert collect_sorted_rows(archive.read(), "id") == [(1,), (2,), (2,)]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "event_date=2025-03-01",
        "event_date=2025-03-02",
    ]


def test_interrupted_revision_leaves_store_unchanged(spark, tmp_path):
    store = VersionedDailyStore(spark, str(tmp_path), DATED_SCHEMA)
    store.revise(make_dated_df(spark, 1, 2))
    with mock.patch.object(Location, "write_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        store.revise(make_dated_df(spark, 2, 2, 3), [date(2025, 3, 1)])
    assert collect_sorted_rows(store.read(), "id") == [(1,), (2,)]
    store.revise(make_dated_df(spark, 3), [date(2025, 3, 1)])
    assert (
        collect_sorted_rows(store.read(), "id")
        == collect_sorted_rows(spark.read.parquet(store.path), "id")
        == [(2,), (3,)]
    )


def test_unkeyed_messages_are_evenly_partitioned(spark, tmp_path):
    topic = FileTopic(str(tmp_path), partitions=4)
    changelog_df = make_changelog_df(spark, [{"id": 1}] * 400)
    append_json(changelog_df.coalesce(1), ROW_SCHEMA, topic, 0)
    stored_df = topic.read(spark)
    assert collect_sorted_rows(
        stored_df.groupBy("log_partition").agg(count_distinct("log_offset"))
    ) == [(n, 100) for n in range(4)]
    assert set(collect_sorted_rows(stored_df, "msg_key", "msg_value")) == {
        (None, b'{"id":1,"note":null}')
    }
    assert (
        collect_sorted_rows(read_appended(spark, topic, ROW_SCHEMA))
        == [(1, None)] * 400
    )


def test_keyed_messages_keep_their_partition_and_deletes_are_tombstones(
    spark, tmp_path
):
    topic = FileTopic(str(tmp_path), partitions=4)
    upsert_json(
        make_changelog_df(
            spark, [{"id": n, "note": "é", "deleted": False} for n in (1, 2)]
        ),
        ROW_SCHEMA,
        topic,
        0,
    )
    reopened_topic = FileTopic(topic.path, partitions=7)
    upsert_json(
        make_changelog_df(spark, [{"id": 1, "deleted": True}], first_offset=2),
        ROW_SCHEMA,
        reopened_topic,
        1,
    )
    upsert, tombstone = (
        topic.read(spark)
        .filter(col("msg_key") == b'{"id":1}')
        .orderBy("log_offset")
        .collect()
    )
    assert (json.loads(upsert.msg_value), tombstone.msg_value) == (
        {"id": 1, "note": "é"},
        None,
    )
    assert upsert.log_partition == tombstone.log_partition
    assert collect_sorted_rows(read_upserted(spark, topic, ROW_SCHEMA)) == [(2, "é")]
    assert collect_sorted_rows(
        build_snapshot(decode_upserts(topic.read(spark), ROW_SCHEMA), ROW_SCHEMA.names)
    ) == [(2, "é")]


def test_starting_timestamp_includes_later_offsets_with_older_timestamps(
    spark, tmp_path
):
    log_entries = [(0, 0, 5), (0, 1, 10), (0, 2, 7), (1, 0, 3)]
    messages = [
        message(offset, "", seconds=seconds, partition=partition)
        for partition, offset, seconds in log_entries
    ]
    publish(make_df(spark, messages, MESSAGE), str(tmp_path / "topic"))
    topic = FileTopic(
        str(tmp_path / "topic"), start=timestamp_at(10).replace(tzinfo=UTC)
    )
    assert collect_sorted_rows(topic.read(spark), "log_partition", "log_offset") == [
        (0, 1),
        (0, 2),
    ]


def test_kafka_url_parsing_and_record_round_trip(spark):
    topic = open_topic(
        "kafka://one:9092,two:9092/events?security.protocol=SSL",
        timestamp_at(0).replace(tzinfo=UTC),
    )
    assert isinstance(topic, KafkaTopic)
    assert (
        topic.read_options().items()
        >= {"subscribe": "events", "startingTimestamp": "1741564800000"}.items()
    )
    client_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topic.read_options().items() >= client_options.items()
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")

    records = to_kafka_records(
        make_df(spark, [message(7, "value", "key", partition=3)], MESSAGE)
    )
    broker_metadata = {
        "timestamp": current_timestamp(),
        "partition": lit(0),
        "offset": lit(1),
        "topic": lit("events"),
    }
    received = from_kafka_records(records.withColumns(broker_metadata))
    assert collect_sorted_rows(
        received, "msg_key", "msg_value", "origin_partition", "origin_offset"
    ) == [(b"key", b"value", 3, 7)]
    assert collect_sorted_rows(received, "log_ts") == [(timestamp_at(7),)]


def test_jdbc_read_is_range_partitioned_and_bounded_by_current_max_id(spark):
    session = mock.Mock(conf=spark.conf)
    session.read.load.side_effect = [
        spark.sql("SELECT 1, 2"),
        make_events_df(spark, [{}] * 3),
    ]
    df = read_database_table(
        session,
        "jdbc:made-up",
        "events",
        select_fields(EVENT, "id", "device"),
        "id",
        connections=2,
    )
    assert collect_sorted_rows(df) == [(1, None), (2, None)]
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": 1,
        "upperBound": 2,
        "numPartitions": 2,
    }
    assert session.read.load.call_args.kwargs.items() >= partition_options.items()


def test_outbox_posts_payload_once_with_all_outbound_fields(spark, tmp_path):
    receiver = RecordingClient(tmp_path / "received")
    outbox = Outbox(spark, str(tmp_path / "posts"), receiver, connections=2)
    events = decode_accepted_messages(
        make_messages_df(spark, [{"content_id": "a", "duration_ms": 2675}])
    )
    outbox.post(events, 0)
    outbox.post(events, 0)
    assert (
        collect_sorted_rows(outbox.read(), "outcome")
        == collect_sorted_rows(outbox.read(), "outcome")
        == [("sent",)]
    )
    ((body, timeout),) = receiver.calls()
    non_null_fields = {
        "content_id": "a",
        "engagement_seconds": 2.67,
        "source": "fanout",
    }
    assert (json.loads(body), timeout) == (
        dict.fromkeys(OUTBOUND.names) | non_null_fields,
        2,
    )


def test_outbox_records_one_outcome_per_event_after_task_retry(spark, tmp_path):
    receiver = CrashOnceClient(tmp_path / "received")
    outbox = Outbox(spark, str(tmp_path / "posts"), receiver, connections=2)
    outbox.post(
        decode_accepted_messages(
            make_messages_df(spark, [{"id": n, "content_id": "a"} for n in range(20)])
        ),
        0,
    )
    assert collect_sorted_rows(outbox.read(), "id", "outcome") == [
        (n, "sent") for n in range(20)
    ]
    posted_ids = [json.loads(body)["id"] for body, _ in receiver.calls()]
    assert set(posted_ids) == set(range(20)) and len(posted_ids) == 22


def test_outbox_task_posts_concurrently_and_isolates_failures(spark, tmp_path):
    receiver = BarrierReceiver(tmp_path / "received")
    outbox = Outbox(spark, str(tmp_path / "posts"), receiver, connections=1)
    outbox.post(
        decode_accepted_messages(
            make_messages_df(spark, [{"id": n, "content_id": "a"} for n in range(60)])
        ),
        0,
    )
    assert collect_sorted_rows(outbox.read(), "id", "outcome") == [
        (n, "failed" if n == 7 else "sent") for n in range(60)
    ]
    assert len(receiver.calls()) == 59


def test_scoreboard_batches_store_writes(spark, tmp_path):
    store = RecordingStore(tmp_path / "store")
    events = decode_accepted_messages(
        make_messages_df(spark, [{"content_id": str(n)} for n in range(500)])
    )
    Scoreboard(spark, str(tmp_path / "scores"), store).add(events, 0)
    assert len(store.calls()) <= 8 and sum(map(len, store.calls())) == 500


def test_http_receiver_resets_connection_after_failure():
    with mock.patch.object(http.client, "HTTPConnection") as connection_cls:
        connection = connection_cls.return_value
        connection.getresponse.side_effect = [TimeoutError, mock.Mock(status=500)]
        with HttpReceiver("http://receiver.invalid:81/in?v=1").connect() as post:
            with pytest.raises(TimeoutError):
                post("{}", 2)
            connection.close.assert_called_once()
            assert post('"é"', 2) == 500
    connection_cls.assert_called_once_with("receiver.invalid:81")
    connection.request.assert_called_with(
        "POST", "/in?v=1", '"é"'.encode(), {"Content-Type": "application/json"}
    )
    assert connection.timeout == 2


def test_redis_store_sets_both_scores_in_one_transaction(monkeypatch):
    redis = mock.Mock()
    monkeypatch.setitem(sys.modules, "redis", redis)
    transaction = redis.Redis.from_url.return_value.pipeline.return_value
    write_error = MemoryError()
    transaction.execute.return_value = [1, 1, 0, write_error]
    with RedisScoreStore("redis://store.invalid").connect() as put:
        assert put([("a", 3.0, 100), ("b", 1.0, 200)]) == [None, write_error]
    assert transaction.mock_calls == [
        mock.call.zadd("hot:totals", {"a": 3.0}),
        mock.call.zadd("hot:last_ts", {"a": 100}),
        mock.call.zadd("hot:totals", {"b": 1.0}),
        mock.call.zadd("hot:last_ts", {"b": 200}),
        mock.call.execute(raise_on_error=False),
    ]
