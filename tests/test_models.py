"""Evaluate models on held-out data for label correctness, predictive quality and data leakage."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from playtally.defaults import TRAINING_CUTOFF
from playtally.models.activity import predict_churn_risk, forecast_events
from playtally.models.finish import predict_finish_probability
from playtally.models.recommend import recommend_items
from playtally.models.segments import segment_by_behaviour
from playtally.schemas import EVENT_TYPES
from playtally.sources.tables import read_catalogue, read_events
from tests.support import connect_duckdb, make_events_df, sort_rows, collect_sorted_rows

CUTOFF_SQL = f"TIMESTAMPTZ '{TRAINING_CUTOFF}'"
NEXT_WEEK_PREDICATE = (
    f"event_ts >= {CUTOFF_SQL} AND event_ts < {CUTOFF_SQL} + INTERVAL 7 DAY"
)


@pytest.fixture(scope="module")
def events(spark, small_data):
    return read_events(spark, small_data)


@pytest.fixture(scope="module")
def past(events):
    return events.filter(col("event_ts") < TRAINING_CUTOFF)


@pytest.fixture(scope="module")
def exact(small_data):
    connection = connect_duckdb(small_data)
    return lambda query: sort_rows(connection.sql(query).fetchall())


def area_under_roc(rows):
    """Compute ROC AUC over all positive-negative pairs. Each row must end with its label and probability."""
    positives, negatives = (
        np.array([row[-1] for row in rows if row[-2] is label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def approx_last_column(rows):
    return pytest.approx([row[-1] for row in rows], rel=1e-9)


def test_churn_risk(events, past, exact):
    model = predict_churn_risk(events, TRAINING_CUTOFF)
    rows = collect_sorted_rows(model.rows)
    assert [row[:2] for row in rows] == exact(
        f"""SELECT user_id, count(*) FILTER ({NEXT_WEEK_PREDICATE}) = 0 FROM engagement_events
        WHERE user_id NOTNULL GROUP BY 1 HAVING min(event_ts) < {CUTOFF_SQL}"""
    )
    assert all(0 <= row[-1] <= 1 for row in rows) and area_under_roc(rows) >= 0.75
    assert model.report["area_under_roc"] == pytest.approx(
        area_under_roc(rows), abs=1e-3
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(predict_churn_risk(past, TRAINING_CUTOFF).rows)
    ] == approx_last_column(rows)


def test_event_forecast(events, past, exact):
    model = forecast_events(events, TRAINING_CUTOFF)
    rows = collect_sorted_rows(model.rows)
    assert [row[:3] for row in rows] == exact(
        f"""SELECT content_id, count(*) FILTER (event_ts >= {CUTOFF_SQL} - INTERVAL 7 DAY AND event_ts < {CUTOFF_SQL}),
            count(*) FILTER ({NEXT_WEEK_PREDICATE})
        FROM engagement_events WHERE content_id NOTNULL GROUP BY 1 HAVING min(event_ts) < {CUTOFF_SQL}"""
    )
    last_week, actual, forecast = np.array([row[1:] for row in rows]).T
    errors = {
        "mean_absolute_error": abs(forecast - actual).mean(),
        "last_week_error": abs(last_week - actual).mean(),
    }
    assert (
        forecast.min() >= 0
        and errors["mean_absolute_error"] < errors["last_week_error"]
    )
    assert model.report == pytest.approx(errors)
    assert [
        row[-1]
        for row in collect_sorted_rows(forecast_events(past, TRAINING_CUTOFF).rows)
    ] == approx_last_column(rows)


def test_finish_probability(spark, small_data, events, exact):
    catalogue = read_catalogue(spark, small_data)
    rows = collect_sorted_rows(
        predict_finish_probability(events, catalogue, TRAINING_CUTOFF).rows
    )
    assert [row[:3] for row in rows] == exact(f"""WITH plays AS (
            SELECT user_id, content_id, min(event_ts) AS play_ts FROM engagement_events
            WHERE event_type = 'play' GROUP BY ALL HAVING play_ts >= {CUTOFF_SQL}
        )
        SELECT user_id, content_id,
            count(*) FILTER (event_type = 'finish' AND event_ts BETWEEN play_ts AND play_ts + INTERVAL 24 HOUR) > 0
        FROM plays JOIN engagement_events USING (user_id, content_id) GROUP BY ALL""")
    assert all(0 <= row[-1] <= 1 for row in rows) and area_under_roc(rows) >= 0.62
    leakage_free_df = events.filter(
        (col("event_ts") < TRAINING_CUTOFF) | (col("event_type") == "play")
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            predict_finish_probability(leakage_free_df, catalogue, TRAINING_CUTOFF).rows
        )
    ] == approx_last_column(rows)


def test_recommendations_beat_popularity_baseline(events, past, exact):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommendations = defaultdict(list)
    for user, item, is_before_cutoff in exact(
        f"SELECT user_id, content_id, event_ts < {CUTOFF_SQL} FROM engagement_events WHERE user_id || content_id NOTNULL"
    ):
        (train_items if is_before_cutoff else holdout_items)[user].add(item)
    model = recommend_items(events, TRAINING_CUTOFF)
    for user, *entry in collect_sorted_rows(model.rows):
        recommendations[user].append(entry)

    popularity = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(popularity, key=lambda item: (-popularity[item], item))
    hits = baseline_hits = 0
    assert recommendations.keys() == train_items.keys()
    for user, entries in recommendations.items():
        ranks, items, scores = zip(*entries)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(items) & popularity.keys() - train_items[user]) == 10
        hits += bool(holdout_items[user] & set(items))
        baseline_hits += bool(
            holdout_items[user]
            & set(
                [item for item in popular_items if item not in train_items[user]][:10]
            )
        )
    assert hits > baseline_hits
    hit_rates = {
        "hit_rate": hits / len(train_items),
        "popularity_hit_rate": baseline_hits / len(train_items),
    }
    assert model.report == pytest.approx(hit_rates)
    assert collect_sorted_rows(
        recommend_items(past, TRAINING_CUTOFF).rows
    ) == collect_sorted_rows(model.rows)


def test_recommendations_match_brute_force_top_k(events, exact):
    histories = exact(
        f"""SELECT user_id, list(content_id ORDER BY since, audience DESC, content_id) FROM (
            SELECT user_id, content_id, min(event_ts) AS since, count(*) OVER (PARTITION BY content_id) AS audience
            FROM engagement_events WHERE event_ts < {CUTOFF_SQL} AND user_id || content_id NOTNULL GROUP BY 1, 2
        ) GROUP BY 1"""
    )
    popularity = Counter(item for _, items in histories for item in items)
    transitions = defaultdict(Counter)
    for item_a, item_b in (pair for _, items in histories for pair in pairwise(items)):
        transitions[item_a][item_b] += 1
        transitions[item_b][item_a] += 1
    expected = []
    num_interactions = popularity.total()
    for user, items in histories:
        max_affinity = Counter()
        for source_item in items:
            smoothed_total = transitions[source_item].total() + 10
            max_affinity |= Counter(
                {
                    item: int(count / smoothed_total * 1e9)
                    for item, count in transitions[source_item].items()
                }
            )
        scores = {
            item: max_affinity[item] + int(popularity[item] / num_interactions * 1e9)
            for item in popularity.keys() - items
        }
        top_items = sorted(
            scores, key=lambda item: (-scores[item], -popularity[item], item)
        )[:10]
        expected += [
            (user, rank, item, scores[item] / 1e9)
            for rank, item in enumerate(top_items, 1)
        ]
    assert (
        collect_sorted_rows(recommend_items(events, TRAINING_CUTOFF).rows) == expected
    )


def test_recommends_fewer_than_k_only_when_unseen_items_are_exhausted(
    spark, either_scale
):
    histories = {
        "everything": range(15),
        "nearly": [*range(3), *range(4, 14)],
        "newcomer": [14],
    }
    events = make_events_df(
        spark,
        (
            {"user_id": user, "content_id": f"c{n:02d}"}
            for user in histories
            for n in histories[user]
        ),
    )
    rows = collect_sorted_rows(
        recommend_items(events, TRAINING_CUTOFF).rows, "user_id", "content_id"
    )
    assert Counter(user for user, _ in rows) == {"nearly": 2, "newcomer": 10}
    assert rows[:2] == [("nearly", "c03"), ("nearly", "c14")]


def test_user_segmentation(events, exact):
    model = segment_by_behaviour(events, seed=42)
    rows = collect_sorted_rows(model.rows)
    shares_sql = ", ".join(
        f"count(*) FILTER (event_type = '{name}') / count(*)" for name in EVENT_TYPES
    )
    assert [row[:5] for row in rows] == exact(
        f"SELECT user_id, {shares_sql} FROM engagement_events WHERE user_id || event_type NOTNULL GROUP BY 1"
    )
    features = np.array([row[1:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert assigned_distances == approx_last_column(rows)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.6 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert [segment["size"] for segment in model.report["segments"]] == np.bincount(
        segments
    ).tolist()


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_up_to_k_distinct_feature_vectors_get_separate_segments(spark, distinct):
    rows = (
        {"user_id": f"u{n}", "event_type": EVENT_TYPES[n % distinct]} for n in range(12)
    )
    segmented_df = segment_by_behaviour(make_events_df(spark, rows), seed=1).rows
    assert set(collect_sorted_rows(segmented_df, "segment", "distance")) == {
        (segment, 0.0) for segment in range(distinct)
    }
