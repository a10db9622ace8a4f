"""Check that approximate queries and samples match exact results within their error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from playtally.analytics import content, estimates, queries
from playtally.definitions import load_sql_definition
from playtally.functions.draws import RowRandomGenerator
from playtally.sources.queries import decoded_flat_events
from playtally.sources.tables import read_catalogue
from playtally.streaming import queries as streams
from tests.support import connect_duckdb, sort_rows, collect_sorted_rows

EVENTS_WITH_CATALOG_SQL = (
    "engagement_events AS e LEFT JOIN content_catalog AS c ON content_id = c.id"
)


@pytest.fixture(scope="module")
def exact(small_data):
    connection = connect_duckdb(small_data)
    return lambda query: sort_rows(connection.sql(query).fetchall())


@pytest.fixture(scope="module")
def crowd(spark):
    """Three audiences of 120,000 users each, far above sketch capacity. Adjacent audiences overlap by 50%."""
    group_id = (col("id") % 3).cast("string")
    user_id = (floor(col("id") / 3) + col("id") % 3 * 60_000).cast("string")
    return spark.range(360_000).select(
        group_id.alias("content_id"), group_id.alias("device"), user_id.alias("user_id")
    )


def assert_close_counts(actual, expected, keys):
    """Assert that the first `keys` columns match exactly and the rest are within 5% or 2, whichever is larger."""
    assert [row[:keys] for row in actual] == [row[:keys] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            abs(a - b) <= max(2, 0.05 * b)
            for a, b in zip(actual_row[keys:], expected_row[keys:], strict=True)
        )


def test_approx_unique_users(spark, small_data, exact):
    expected = exact("""SELECT content_id, count(*), count(DISTINCT user_id)
        FROM engagement_events WHERE content_id NOTNULL GROUP BY 1""")
    assert_close_counts(
        collect_sorted_rows(queries.approx_unique_users(spark, small_data)),
        expected,
        keys=2,
    )


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_order(crowd):
    actual = collect_sorted_rows(
        estimates.estimate_unique_users(crowd), "content_id", "users"
    )
    assert_close_counts(actual, [(item, 120_000) for item in "012"], keys=1)
    assert (
        collect_sorted_rows(
            estimates.estimate_unique_users(crowd.union(crowd).repartition(5)),
            "content_id",
            "users",
        )
        == actual
    )


def test_rolling_reach(spark, small_data, exact):
    expected = exact(f"""
        WITH visits AS (SELECT DISTINCT event_ts::DATE AS day, content_type, user_id FROM {EVENTS_WITH_CATALOG_SQL})
        SELECT a.day, a.content_type, count(DISTINCT a.user_id), count(DISTINCT b.user_id)
        FROM visits AS a
        JOIN visits AS b ON a.content_type IS NOT DISTINCT FROM b.content_type AND b.day BETWEEN a.day - 6 AND a.day
        WHERE a.user_id NOTNULL
        GROUP BY ALL
        """)
    assert_close_counts(
        collect_sorted_rows(queries.approx_rolling_reach(spark, small_data)),
        expected,
        keys=2,
    )


def test_device_overlap(spark, small_data, exact, crowd):
    audiences = exact(
        "SELECT device, list(DISTINCT user_id) FROM engagement_events WHERE device || user_id NOTNULL GROUP BY 1"
    )
    expected = [
        (device_a, device_b, len({*users_a} | {*users_b}), len({*users_a} & {*users_b}))
        for device_a, users_a in audiences
        for device_b, users_b in audiences
        if device_a < device_b
    ]
    assert_close_counts(
        collect_sorted_rows(queries.approx_device_overlap(spark, small_data)),
        expected,
        keys=2,
    )
    expected_large = [
        ("0", "1", 180_000, 60_000),
        ("0", "2", 240_000, 0),
        ("1", "2", 180_000, 60_000),
    ]
    assert_close_counts(
        collect_sorted_rows(estimates.estimate_device_overlap(crowd)),
        expected_large,
        keys=2,
    )


def test_duration_quantiles(spark, small_data, exact):
    groups = exact(
        f"SELECT content_type, event_type, list(duration_ms) FROM {EVENTS_WITH_CATALOG_SQL} WHERE duration_ms NOTNULL GROUP BY ALL"
    )
    actual = collect_sorted_rows(queries.approx_duration_quantiles(spark, small_data))
    for row, (*key, durations) in zip(actual, groups, strict=True):
        assert row[:3] == (*key, len(durations))
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            assert estimate in durations
            assert np.mean(np.array(durations) < estimate) <= quantile + 0.005
            assert np.mean(np.array(durations) <= estimate) >= quantile - 0.005


def test_window_audience(spark, small_data, exact):
    expected = exact(f"""
        SELECT start, count(*), count(DISTINCT user_id)
        FROM (
            SELECT user_id, date_trunc('minute', event_ts) - to_minutes(unnest(range(10))) AS start
            FROM ({load_sql_definition(decoded_flat_events)})
        )
        WHERE start NOTNULL AND user_id NOTNULL
        GROUP BY start
        """)
    assert_close_counts(
        collect_sorted_rows(streams.window_audience(spark, small_data)),
        expected,
        keys=2,
    )


def test_heavy_hitters(spark, small_data, exact):
    counts = {
        item: count
        for item, count, _ in exact(load_sql_definition(streams.fanned_out_scores))
    }
    total = sum(counts.values())
    reported = collect_sorted_rows(streams.heavy_hitters(spark, small_data))
    assert {row[0] for row in reported} >= {
        item for item, count in counts.items() if count >= 0.01 * total
    }
    for item, estimate, reported_total in reported:
        assert (
            reported_total == total
            and abs(estimate - counts[item]) <= 0.005 * total <= counts[item]
        )


def test_pagerank_matches_stationary_distribution(spark, small_data, exact):
    items, scores = zip(
        *collect_sorted_rows(queries.content_influence_rank(spark, small_data))
    )
    assert list(zip(items)) == exact(
        "SELECT DISTINCT content_id FROM engagement_events WHERE content_id NOTNULL"
    )
    adjacency = np.zeros((len(items), len(items)))
    for source, target, transition_count, *_ in exact(
        load_sql_definition(queries.content_transitions)
    ):
        adjacency[items.index(source), items.index(target)] = transition_count
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(items)
    assert scores == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 512)[0], rel=1e-3
    )


def test_sampling_is_deterministic_and_uniform(spark, tiny_data):
    catalogue = read_catalogue(spark, tiny_data)
    num_seeds = 300
    sampled_rows = collect_sorted_rows(queries.sampled_items(spark, tiny_data))
    assert len(set(sampled_rows)) == 10 and set(sampled_rows) < set(
        collect_sorted_rows(content.sample_items(catalogue, 1000, 42))
    )
    assert (
        collect_sorted_rows(
            content.sample_items(catalogue.orderBy("title").repartition(4), 10, 42)
        )
        == sampled_rows
    )

    sort_keys = catalogue.select(
        "id",
        *[
            RowRandomGenerator(seed, col("id")).bits("sample")
            for seed in range(num_seeds)
        ],
    ).collect()
    samples = [
        sorted(row.id for row in sorted(sort_keys, key=lambda row: row[1 + seed])[:10])
        for seed in range(num_seeds)
    ]
    assert samples[42] == [row[0] for row in sampled_rows]
    selection_counts = Counter(item for sample in samples for item in sample)
    probability = 10 / len(sort_keys)
    tolerance = 5 * math.sqrt(num_seeds * probability * (1 - probability)) + 1
    assert all(
        abs(selection_counts[row.id] - num_seeds * probability) <= tolerance
        for row in sort_keys
    )
