"""Test estimates, samples and models on hand-written edge cases: nulls, duplicates and extreme values."""

import math
from datetime import UTC, timedelta
from pathlib import Path

import pytest

from playtally.analytics import content, estimates, graphs
from playtally.functions.times import DAY
from playtally.models.activity import predict_churn_risk, forecast_events
from playtally.models.finish import predict_finish_probability
from playtally.schemas import CONTENT
from playtally.sources.topics import FileTopic
from playtally.streaming.consumer import Consumer
from playtally.streaming.windows import WindowAudience, Windows
from tests.support import (
    BASE_TIME,
    timestamp_at,
    append_messages,
    make_events_df,
    make_df,
    iso_timestamp_at,
    message,
    collect_sorted_rows,
)

MAX_INT32 = 2**31 - 1
CUTOFF = timestamp_at(DAY).replace(tzinfo=UTC)


@pytest.fixture
def catalogue(spark):
    return make_df(
        spark,
        [{"id": "a", "content_type": "video", "length_seconds": -5}, {"id": "b"}],
        CONTENT,
    )


@pytest.fixture
def events(spark):
    columns = (
        "user_id",
        "content_id",
        "event_type",
        "event_ts",
        "duration_ms",
        "device",
    )
    rows = [
        ("u", "a", "play", timestamp_at(0), -1, ""),
        ("u", "a", "play", timestamp_at(0), -1, ""),
        ("v", "a", "play", timestamp_at(6 * DAY), MAX_INT32, "ios"),
        ("v", "a", "finish", timestamp_at(7 * DAY), None, "iOS"),
        ("u", "unknown", "play", timestamp_at(8 * DAY), None, "ios"),
        (None, "b", None, timestamp_at(0), 0, "tv-os"),
        ("w", None, None, timestamp_at(0), None, None),
        ("w", None, None, timestamp_at(DAY), None, None),
    ]
    return make_events_df(spark, (dict(zip(columns, row)) for row in rows))


def test_unique_users_excludes_null_user_ids(events):
    assert collect_sorted_rows(estimates.estimate_unique_users(events)) == [
        ("a", 4, 2),
        ("b", 1, 0),
        ("unknown", 1, 1),
    ]


def test_rolling_reach_covers_seven_calendar_days_and_groups_null_content_types(
    events, catalogue
):
    reach_df = estimates.estimate_rolling_reach(
        estimates.build_daily_audience_sketches(events, catalogue)
    )
    expected = [
        (0, None, 1),
        (0, "video", 1),
        (1, None, 1),
        (6, "video", 2),
        (7, "video", 1),
        (8, None, 1),
    ]
    assert collect_sorted_rows(reach_df) == [
        (BASE_TIME.date() + timedelta(day), content_type, 1, weekly_users)
        for day, content_type, weekly_users in expected
    ]


def test_quantiles_keep_extreme_durations_and_null_groups(events, catalogue):
    assert collect_sorted_rows(
        estimates.estimate_duration_quantiles(events, catalogue)
    ) == [
        (None, None, 1, 0, 0, 0),
        ("video", "play", 3, -1, MAX_INT32, MAX_INT32),
    ]


def test_device_overlap_keeps_empty_strings_and_is_case_sensitive(events):
    assert collect_sorted_rows(estimates.estimate_device_overlap(events)) == [
        ("", "iOS", 2, 0),
        ("", "ios", 2, 1),
        ("iOS", "ios", 2, 1),
    ]


def test_sample_larger_than_catalogue_returns_all_items(catalogue):
    assert collect_sorted_rows(content.sample_items(catalogue, 10, 42)) == [
        ("a", "video", -5),
        ("b", None, 0),
    ]
    assert content.sample_items(catalogue.limit(0), 10, 42).isEmpty()


def test_pagerank_is_uniform_without_transitions(events):
    assert dict(
        collect_sorted_rows(graphs.compute_item_pagerank(events))
    ) == pytest.approx(dict.fromkeys(["a", "b", "unknown"], 1 / 3))


def test_models_label_and_score_every_row_with_insufficient_training_data(
    events, catalogue
):
    churn = collect_sorted_rows(predict_churn_risk(events, CUTOFF).rows)
    finish = collect_sorted_rows(
        predict_finish_probability(events, catalogue, CUTOFF).rows
    )
    forecast = collect_sorted_rows(forecast_events(events, CUTOFF).rows)
    assert [row[:-1] for row in churn] == [("u", True), ("w", False)]
    assert [row[:-1] for row in finish] == [("u", "unknown", False), ("v", "a", True)]
    assert [row[:-1] for row in forecast] == [("a", 2, 2), ("b", 1, 0)]
    assert all(0 <= row[-1] <= 1 for row in churn + finish) and all(
        0 <= row[-1] < math.inf for row in forecast
    )


def test_late_and_repeat_visits_count_in_their_event_time_window(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"), batch_limit=1)
    visits = [
        ("u", iso_timestamp_at(0)),
        ("", iso_timestamp_at(60)),
        (None, iso_timestamp_at(0)),
        ("u", iso_timestamp_at(59)),
        ("U", iso_timestamp_at(1)),
        ("v", "soon"),
    ]
    messages = [
        message(offset, {"user_id": user, "event_ts": event_ts})
        for offset, (user, event_ts) in enumerate(visits)
    ]
    append_messages(Path(topic.path), messages[:3])
    append_messages(Path(topic.path), messages[3:])
    job = WindowAudience(spark, str(tmp_path / "audience"), Windows(60, 60))
    job.run(topic, Consumer(str(tmp_path / "progress")))
    assert collect_sorted_rows(job.read()) == [
        (timestamp_at(0), 3, 2),
        (timestamp_at(60), 1, 1),
    ]
