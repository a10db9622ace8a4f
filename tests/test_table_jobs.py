"""Tests for load, seed and table maintenance jobs: stored output, idempotency and failure recovery."""

import json
import math
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest

from playtally.operators.enrichment import enrich
from playtally.plans import enriched_store, loading, maintenance, queries, seeding
from playtally.schemas import CONTENT, ENRICHED, EVENT, EVENT_TYPES
from playtally.sinks.dated import VersionedDailyStore
from playtally.sinks.tables import KeyedTable
from playtally.sources.archive import archived_topic
from playtally.sources.decoding import decode_changes
from playtally.sources.tables import (
    read_catalogue,
    read_content_load,
    read_event_load,
    read_events,
)
from playtally.sources.topics import FileTopic
from tests.support import (
    BASE_TIME,
    timestamp_at,
    make_cdc_envelope,
    make_events_df,
    make_df,
    iso_timestamp_at,
    make_messages_df,
    collect_sorted_rows,
)

NOW = datetime(2025, 3, 31, tzinfo=UTC)
DAY = 86_400


@pytest.fixture
def catalogue(spark, tiny_data):
    return read_catalogue(spark, tiny_data)


@pytest.fixture
def events(spark, tiny_data):
    return read_events(spark, tiny_data)


@pytest.fixture
def warehouse(spark, tmp_path, catalogue, events):
    return loading.Warehouse(spark, str(tmp_path), catalogue, events)


def assert_distribution(values, probabilities):
    counts = Counter(values)
    assert counts.keys() == probabilities.keys()
    for value, probability in probabilities.items():
        expected = counts.total() * probability
        assert (
            abs(counts[value] - expected)
            <= 5 * math.sqrt(expected * (1 - probability)) + 1
        )


def assert_uniform(values, options):
    assert_distribution(values, dict.fromkeys(options, 1 / len(options)))


def test_bootstrap_skips_existing_slugs_and_is_idempotent(spark, tmp_path, events):
    export_df = make_df(
        spark,
        [{"id": "x", "slug": "vid-101", "title": "Mine", "publish_ts": BASE_TIME}],
        CONTENT,
    )
    warehouse = loading.Warehouse(spark, str(tmp_path))
    loading.bootstrap(warehouse, export_df, events, NOW)
    items = collect_sorted_rows(warehouse.catalogue.read(), "slug", "title", "id")
    assert [row[:2] for row in items] == [
        ("news-weekly", "Weekly Newsletter"),
        ("pod-hello", "Hello Podcast"),
        ("vid-101", "Mine"),
    ]
    loading.bootstrap(warehouse, export_df, events, NOW)
    assert (
        collect_sorted_rows(warehouse.catalogue.read(), "slug", "title", "id") == items
    )
    assert collect_sorted_rows(warehouse.events.read()) == collect_sorted_rows(events)


def test_content_load_keeps_keys_unique_and_inserts_rows_once(
    spark, small_data, warehouse
):
    load_df = read_content_load(spark, small_data)
    initial_count = warehouse.catalogue.read().count()
    counts = loading.outcome_counts(
        loading.load_content(warehouse, load_df, "first", NOW)
    )
    assert (
        warehouse.catalogue.quarantine.read().count()
        == load_df.count() - counts["inserted"]
    )
    assert "inserted" not in loading.outcome_counts(
        loading.load_content(warehouse, load_df, "again", NOW)
    )
    ids, slugs = zip(*collect_sorted_rows(warehouse.catalogue.read(), "id", "slug"))
    assert (
        len(ids)
        == len(set(ids))
        == len(set(slugs))
        == initial_count + counts["inserted"]
    )


def test_new_slugs_are_inserted_once(spark, tiny_data, warehouse):
    load_df = read_content_load(spark, tiny_data)
    initial_count = warehouse.catalogue.read().count()
    inserted_count = loading.insert_new_slugs(warehouse, load_df, "first").count()
    assert (
        inserted_count > 0
        and loading.insert_new_slugs(warehouse, load_df, "again").isEmpty()
    )
    assert warehouse.catalogue.read().count() == initial_count + inserted_count


def test_interrupted_event_load_completes_before_next_load_allocates_ids(
    spark, tiny_data, warehouse, events
):
    load_df = read_event_load(spark, tiny_data)
    with mock.patch.object(
        warehouse.events, "append", side_effect=OSError
    ), pytest.raises(OSError):
        loading.load_events(warehouse, load_df, "stopped", NOW)
    assert warehouse.events.read().count() == events.count()

    inserted_count = loading.outcome_counts(
        loading.load_events(warehouse, load_df, "next", NOW)
    )["inserted"]
    loading.load_events(warehouse, load_df, "stopped", NOW)
    (max_id,) = collect_sorted_rows(events, "id")[-1]
    new_ids = [
        event_id
        for (event_id,) in collect_sorted_rows(warehouse.events.read(), "id")
        if event_id > max_id
    ]
    assert new_ids == list(range(max_id + 1, max_id + 1 + 2 * inserted_count))


def test_generated_items_match_expected_distributions_and_formats(spark):
    items = seeding.generate_items(spark, 6000, 42, NOW).collect()
    assert (
        len({item.id for item in items}) == len({item.slug for item in items}) == 6000
    )
    assert_uniform(
        (item.content_type for item in items), ["podcast", "video", "newsletter"]
    )
    lengths_by_type = {
        "podcast": [900, 1200, 1800, 2400],
        "video": [300, 600, 900],
        "newsletter": [None],
    }
    for content_type, options in lengths_by_type.items():
        assert_uniform(
            (
                item.length_seconds
                for item in items
                if item.content_type == content_type
            ),
            options,
        )
    assert_uniform(
        ((NOW.replace(tzinfo=None) - item.publish_ts).days for item in items), range(30)
    )
    for item in items:
        prefix = {"podcast": "pod", "video": "vid", "newsletter": "news"}[
            item.content_type
        ]
        assert re.fullmatch(f"{prefix}-{item.n:03d}-[0-9a-f]{{6}}", item.slug)
        assert item.title == f"{item.content_type.capitalize()} #{item.n}"


def test_seed_content_skips_previously_seeded_items(warehouse, catalogue):
    assert seeding.seed_content(warehouse, 1, NOW).count() == 15
    assert collect_sorted_rows(
        seeding.seed_content(warehouse, 1, NOW, count=17), "n"
    ) == [(16,), (17,)]
    assert warehouse.catalogue.read().exceptAll(catalogue).count() == 17


def test_seeded_events_match_expected_distributions_and_formats(spark, small_data):
    lengths_by_id = dict(
        collect_sorted_rows(read_catalogue(spark, small_data), "id", "length_seconds")
    )
    existing_ids = [
        event_id
        for (event_id,) in collect_sorted_rows(read_events(spark, small_data), "id")
    ]
    events = queries.seeded_events(spark, small_data).collect()
    assert sorted(event.id for event in events) == [
        existing_ids[-1] + 1 + n for n in range(len(existing_ids))
    ]
    assert len({event.user_id for event in events}) == len(events)
    assert_uniform((event.content_id for event in events), lengths_by_id)
    assert_uniform((event.event_type for event in events), EVENT_TYPES)
    assert_uniform(
        (event.device for event in events),
        ["ios", "android", "web-chrome", "web-safari", "tv-os"],
    )
    for event in events:
        assert (
            timedelta(0)
            <= NOW.replace(tzinfo=None) - event.event_ts
            < timedelta(days=10)
        )
        length = lengths_by_id[event.content_id]
        allowed_durations = {
            "click": [None],
            "finish": [None if length is None else length * 1000],
        }
        assert event.duration_ms in allowed_durations.get(
            event.event_type, range(250, 300_000)
        )
        payload = json.loads(event.raw_payload)
        subnet, host = map(int, payload["ip"].removeprefix("192.168.").split("."))
        assert re.fullmatch(r"1\.\d\.\d", payload["app_version"]) and payload["ab"] in (
            "A",
            "B",
        )
        assert 0 <= subnet <= 255 and 1 <= host <= 254


def test_live_traffic_matches_event_type_distribution_and_duration_bounds(spark):
    lengths_by_id = {
        "short": 1,
        "usual": 60,
        "unknown": None,
        "zero": 0,
        "endless": 2_000_000_000,
    }
    catalogue = make_df(
        spark,
        (
            {"id": content_id, "length_seconds": length}
            for content_id, length in lengths_by_id.items()
        ),
        CONTENT,
    )
    events = seeding.generate_events(catalogue, 1, 5000, 42, NOW, seeding.live_traffic)
    rows = collect_sorted_rows(events, "event_type", "content_id", "duration_ms")
    assert_distribution(
        (row[0] for row in rows),
        {"play": 0.5, "pause": 0.2, "finish": 0.1, "click": 0.2},
    )
    max_durations = {"short": 2000, "usual": 60_000}
    finish_durations = {"short": [1000], "usual": [60_000], "endless": [None]}
    for event_type, content_id, duration in rows:
        allowed_durations = {
            "click": [None],
            "finish": finish_durations.get(content_id, range(300_000, 1_200_001, 1000)),
        }
        assert duration in allowed_durations.get(
            event_type, range(250, max_durations.get(content_id, 300_000) + 1)
        )
    reordered_df = catalogue.orderBy("length_seconds").repartition(3)
    assert collect_sorted_rows(
        seeding.generate_events(reordered_df, 1, 5000, 42, NOW, seeding.live_traffic)
    ) == collect_sorted_rows(events)


def test_seed_events_returns_no_rows_for_empty_catalogue(spark, tmp_path):
    assert seeding.seed_events(
        loading.Warehouse(spark, str(tmp_path)), 42, NOW
    ).isEmpty()


def test_maintenance_jobs_are_idempotent(spark, tiny_data, tmp_path, events):
    messages_df = archived_topic(tiny_data, "event_cdc_log").read(spark)
    changes_df = decode_changes(messages_df, EVENT)
    first_merge = maintenance.merge_changes(events, changes_df, str(tmp_path / "once"))
    second_merge = maintenance.merge_changes(
        first_merge.rows.drop("origin"), changes_df, str(tmp_path / "twice")
    )
    assert (
        first_merge.rows.count()
        == events.count()
        + first_merge.counts["inserted"]
        - first_merge.counts["deleted"]
    )
    assert collect_sorted_rows(second_merge.rows, *EVENT.names) == collect_sorted_rows(
        first_merge.rows, *EVENT.names
    )

    compacted_df = maintenance.compact_topic(messages_df, str(tmp_path / "compact"))
    assert (
        compacted_df.drop("superseded")
        .exceptAll(messages_df.select(compacted_df.columns[:-1]))
        .isEmpty()
    )
    recompacted_df = maintenance.compact_topic(
        FileTopic(str(tmp_path / "compact")).read(spark), str(tmp_path / "again")
    )
    assert (
        collect_sorted_rows(recompacted_df, "superseded")
        == [(0,)] * compacted_df.count()
    )

    removed_df = maintenance.remove_retries(events, str(tmp_path / "clean"))
    deduplicated_df = spark.read.parquet(str(tmp_path / "clean"))
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        events.join(removed_df, "id", "left_anti")
    )
    assert maintenance.remove_retries(
        deduplicated_df, str(tmp_path / "cleaner")
    ).isEmpty()


def test_rebuild_overwrites_sink_regardless_of_schema(
    spark, tmp_path, events, catalogue
):
    spark.range(3).toDF("legacy").write.saveAsTable(
        "enriched_sink", path=str(tmp_path / "old")
    )
    for _ in range(2):
        enriched_store.rebuild_sink(events, catalogue, "enriched_sink", str(tmp_path))
        assert collect_sorted_rows(spark.table("enriched_sink")) == collect_sorted_rows(
            enrich(events, catalogue)
        )


def test_restatement_upserts_only_stale_rows(spark, tmp_path):
    catalogue = make_df(
        spark,
        ({"id": content_id, "length_seconds": 10} for content_id in "abc"),
        CONTENT,
    )
    events = make_events_df(
        spark,
        ({"content_id": content_id, "duration_ms": 5000} for content_id in "abcd"),
    )
    changes = [
        make_cdc_envelope("u", id="a", length_seconds=20),
        make_cdc_envelope("u", id="b", length_seconds=10),
        make_cdc_envelope("d", id="c"),
    ]
    table = KeyedTable(
        spark, str(tmp_path), ENRICHED, "id", base=enrich(events, catalogue)
    )
    enriched_store.restate_stale_events(
        table,
        events,
        catalogue,
        decode_changes(make_messages_df(spark, changes), CONTENT),
    )
    assert collect_sorted_rows(table.read(), "id", "engagement_pct") == [
        (1, 0.25),
        (2, 0.5),
        (3, None),
        (4, None),
    ]
    assert collect_sorted_rows(
        KeyedTable(spark, str(tmp_path), ENRICHED, "id").read(), "id"
    ) == [(1,), (3,)]


def test_restatement_handles_reverted_correction(spark, tmp_path):
    catalogue = make_df(spark, [{"id": "a", "length_seconds": 60}], CONTENT)
    events = make_events_df(spark, [{"content_id": "a", "duration_ms": 5000}])
    table = KeyedTable(
        spark, str(tmp_path), ENRICHED, "id", base=enrich(events, catalogue)
    )
    for lengths in ([120], [120, 60]):
        messages_df = make_messages_df(
            spark,
            [
                make_cdc_envelope("u", id="a", length_seconds=length)
                for length in lengths
            ],
        )
        diff_df = enriched_store.restate_stale_events(
            table, events, catalogue, decode_changes(messages_df, CONTENT)
        )
        assert collect_sorted_rows(table.read(), "length_seconds") == [(lengths[-1],)]
    assert diff_df.isEmpty()


def test_refresh_preserves_unaffected_partitions_and_drops_empty_ones(
    spark, tmp_path, catalogue
):
    store = VersionedDailyStore(spark, str(tmp_path), enriched_store.ENRICHED_BY_DAY)
    enriched_store.backfill_daily_store(
        store,
        make_events_df(spark, ({"event_ts": timestamp_at(n * DAY)} for n in range(3))),
        catalogue,
    )

    def get_first_partition_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(store.days()["2025-03-10"]).iterdir()
        }

    initial_mtimes = get_first_partition_mtimes()
    messages_df = make_messages_df(
        spark,
        [
            make_cdc_envelope("d", id=2),
            make_cdc_envelope("u", id=3, event_ts=iso_timestamp_at(9 * DAY)),
        ],
    )
    changes_df = decode_changes(messages_df, EVENT)
    for _ in range(2):
        enriched_store.refresh_daily_partitions(store, changes_df, catalogue)
        assert collect_sorted_rows(store.read(), "id", "event_ts") == [
            (1, timestamp_at(0)),
            (3, timestamp_at(9 * DAY)),
        ]
        assert list(store.days()) == ["2025-03-10", "2025-03-19"]
        assert get_first_partition_mtimes() == initial_mtimes
        assert sorted(path.name[-2:] for path in tmp_path.glob("event_date=*")) == [
            "10",
            "19",
        ]
        assert collect_sorted_rows(
            spark.read.parquet(store.path).drop("part")
        ) == collect_sorted_rows(store.read())
