"""Check operators against brute-force Python references on skewed data (one key has at least a third of the rows)."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from playtally.analytics.graphs import find_audience_clusters, find_similar_items
from playtally.operators.changelog import build_snapshot, build_version_history
from playtally.operators.components import label_components
from playtally.operators.inserts import filter_insertable_rows
from playtally.operators.joins import asof_join, lookup_join, forward_asof_join
from playtally.operators.ordered import (
    last_before,
    max_before,
    number_rows,
    sum_before,
    with_running_aggregate,
)
from playtally.operators.random_walk import compute_pagerank
from playtally.operators.repeats import drop_redeliveries
from playtally.operators.skew import detect_hot_groups
from playtally.schemas import LOG_METADATA, build_schema
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_events_df,
    make_df,
    sort_rows,
    collect_sorted_rows,
)

KEYED_SCHEMA = build_schema(key="string", time="long", value="long")


def make_skewed_rows(num_rows, seed):
    rng = random.Random(seed)
    keys = ["hot"] * 40 + [None] * 10 + [f"k{n}" for n in range(50)]
    values = [None, *range(-5, 20)]
    return [
        {"key": rng.choice(keys), "time": time, "value": rng.choice(values)}
        for time in range(num_rows)
    ]


def reference_connected_components(nodes, edges):
    """Return (node, smallest node in its connected component, component size) for each node."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def largest_task_share(df, key):
    """Return the largest fraction of a key's rows in any single partition."""
    partition_counts = Counter(
        row.task
        for row in df.withColumn("task", spark_partition_id()).collect()
        if row.key == key
    )
    return max(partition_counts.values()) / partition_counts.total()


def test_detect_hot_groups_flags_only_oversized_groups(spark, as_if_huge):
    df = make_df(spark, make_skewed_rows(1000, 1), KEYED_SCHEMA)
    assert set(
        collect_sorted_rows(df.filter(detect_hot_groups(df, ["key"])), "key")
    ) == {("hot",), (None,)}
    assert detect_hot_groups(df, ["time"]) is None


@pytest.mark.parametrize(
    ("running", "summarise"),
    [
        (sum_before, sum),
        (max_before, lambda values: max(values, default=None)),
        (last_before, lambda values: values[-1] if values else None),
    ],
    ids=["sum", "max", "last"],
)
def test_running_aggregates(spark, either_scale, running, summarise):
    rows = make_skewed_rows(400, 2)
    preceding_values = defaultdict(list)
    expected = []
    for row in rows:
        expected.append((row["time"], summarise(preceding_values[row["key"]])))
        if row["value"] is not None:
            preceding_values[row["key"]].append(row["value"])
    result_df = with_running_aggregate(
        make_df(spark, rows, KEYED_SCHEMA),
        ["key"],
        ["time"],
        "summary",
        running(col("value")),
    )
    assert collect_sorted_rows(result_df, "time", "summary") == expected


def test_running_aggregate_spreads_hot_key_across_partitions(spark, as_if_huge):
    df = make_df(spark, make_skewed_rows(2000, 3), KEYED_SCHEMA)
    result_df = with_running_aggregate(
        df, ["key"], ["time"], "summary", sum_before(col("value"))
    )
    assert largest_task_share(result_df, "hot") < 0.4


def test_row_numbers_are_consecutive_and_skip_excluded_rows(spark, either_scale):
    df = spark.range(500).select(((col("id") * 7919) % 1009).alias("line"))
    numbered_df, count = number_rows(
        df, ["line"], "number", first=2**40, only_if=col("line") % 3 > 0
    )
    sequence = itertools.count(2**40)
    assert collect_sorted_rows(numbered_df) == [
        (line, next(sequence) if line % 3 else None)
        for (line,) in collect_sorted_rows(df)
    ]
    assert count == next(sequence) - 2**40


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, as_if_huge, how):
    fact_df = make_df(spark, make_skewed_rows(300, 4), KEYED_SCHEMA)
    labels = [
        {"key": key, "label": str(key)} for key in ("hot", "k1", "k2", "unused", None)
    ]
    dimension_df = make_df(spark, labels, build_schema(key="string", label="string"))
    assert collect_sorted_rows(
        lookup_join(fact_df, dimension_df, ["key"], how)
    ) == collect_sorted_rows(fact_df.join(dimension_df, "key", how))


def test_asof_join_uses_latest_version_including_null_values(spark, either_scale):
    facts = [{**row, "time": row["time"] // 4} for row in make_skewed_rows(300, 5)]
    versions = [
        {**row, "since": 10 + row["time"] % 20 * 3} for row in make_skewed_rows(200, 6)
    ]

    def get_asof_value(fact):
        candidates = [
            v
            for v in versions
            if fact["key"] and v["key"] == fact["key"] and v["since"] <= fact["time"]
        ]
        return max(
            candidates,
            key=lambda version: (version["since"], version["time"]),
            default={},
        ).get("value")

    joined_df = asof_join(
        make_df(spark, facts, KEYED_SCHEMA).drop("value"),
        make_df(spark, versions, build_schema(KEYED_SCHEMA, since="long")),
        ["key"],
        fact_time=col("time"),
        version_time=col("since"),
        precedence=col("time"),
        attributes=["value"],
    )
    assert collect_sorted_rows(joined_df) == sort_rows(
        (fact["key"], fact["time"], get_asof_value(fact)) for fact in facts
    )


def test_asof_join_spreads_hot_key_with_few_versions_across_partitions(
    spark, as_if_huge
):
    facts = make_skewed_rows(2000, 11)
    versions_df = make_df(
        spark,
        ({"key": "hot", "time": time, "value": time} for time in (500, 1000, 1500)),
        KEYED_SCHEMA,
    )
    time_col = col("time")
    joined_df = asof_join(
        make_df(spark, facts, KEYED_SCHEMA).drop("value"),
        versions_df,
        ["key"],
        time_col,
        time_col,
        time_col,
        ["value"],
    )
    expected = [
        (fact["time"], fact["time"] // 500 * 500 if fact["key"] == "hot" else 0)
        for fact in facts
    ]
    assert collect_sorted_rows(joined_df.fillna(0), "time", "value") == expected
    assert largest_task_share(joined_df, "hot") < 0.2


def test_forward_asof_join_allows_exact_matches_and_breaks_ties_by_lowest_id(
    spark, either_scale
):
    facts = [
        {"key": key, "ts": timestamp_at(time)}
        for key, time in [("a", 1), ("a", 5), ("a", 10), ("b", 1), (None, 1)]
    ]
    right_rows = [("a", 5, 3), ("a", 5, -2), ("a", 9, 1), ("b", 0, 4), (None, 2, 5)]
    joined_df = forward_asof_join(
        make_df(spark, facts, build_schema(key="string", ts="timestamp")),
        spark.createDataFrame(
            [(key, timestamp_at(time), n) for key, time, n in right_rows],
            "key string, next_ts timestamp, id long",
        ),
        ["key"],
        fact_ts="ts",
        later_ts="next_ts",
        later_id="id",
    )
    assert [row[-1] for row in collect_sorted_rows(joined_df, "key", "ts", "id")] == [
        None,
        -2,
        -2,
        None,
        None,
    ]


def test_changelog_snapshot_and_version_history(spark, either_scale):
    states = [("a", "x"), ("a", "x"), ("a", "-"), ("a", "-"), ("a", "x"), ("a", None)]
    states += [("b", "-"), ("c", "y"), ("c", "-")]
    changes = [
        {
            "log_ts": timestamp_at(n),
            "log_partition": 0,
            "log_offset": n,
            "id": key,
            "state": state,
            "deleted": state == "-",
        }
        for n, (key, state) in enumerate(states + [("a", None)] * 10)
    ]
    changelog_df = make_df(
        spark,
        changes,
        build_schema(LOG_METADATA, id="string", state="string", deleted="boolean"),
    )
    changelog_df = changelog_df.withColumnRenamed("state", "title")
    assert collect_sorted_rows(build_snapshot(changelog_df, ["id", "title"])) == [
        ("a", None)
    ]
    assert collect_sorted_rows(
        build_version_history(changelog_df, ["id", "title"])
    ) == [
        ("a", None, 3, timestamp_at(5), None),
        ("a", "x", 1, timestamp_at(0), timestamp_at(2)),
        ("a", "x", 2, timestamp_at(4), timestamp_at(5)),
        ("c", "y", 1, timestamp_at(7), timestamp_at(8)),
    ]


def test_dropped_redeliveries_do_not_extend_deduplication_window(spark, either_scale):
    rng, window_seconds = random.Random(7), 10
    times = sorted(rng.randrange(100) for _ in range(200))
    ids = [rng.choice([1] * 20 + [None] * 2 + list(range(2, 30))) for _ in times]
    initial_state = {1: -3, 2: -50}
    last_kept_time, expected = dict(initial_state), []
    for offset, (time, key) in enumerate(zip(times, ids)):
        if (
            key is None
            or time - last_kept_time.get(key, -window_seconds) >= window_seconds
        ):
            expected.append((offset,))
            last_kept_time[key] = time

    messages = [
        {"log_ts": timestamp_at(t), "log_partition": 0, "log_offset": n, "id": i}
        for n, (t, i) in enumerate(zip(times, ids))
    ]
    state_rows = [
        {"id": key, "kept_ts": timestamp_at(time)}
        for key, time in initial_state.items()
    ]
    deduplicated_df = drop_redeliveries(
        make_df(spark, messages, build_schema(LOG_METADATA, id="long")),
        make_df(spark, state_rows, build_schema(id="long", kept_ts="timestamp")),
        window_seconds,
    )
    assert collect_sorted_rows(deduplicated_df, "log_offset") == expected


def test_connected_components_with_long_chain_star_and_isolated_nodes(
    spark, either_scale
):
    nodes = [f"n{number:03d}é" for number in range(120)]
    random.Random(8).shuffle(nodes)
    edges = [
        *itertools.pairwise(nodes[:50]),
        *((nodes[50], node) for node in nodes[50:100]),
        (nodes[100], nodes[101]),
    ]
    components_df = label_components(
        make_df(spark, ({"name": node} for node in nodes), build_schema(name="string")),
        make_df(
            spark,
            ({"a": a, "b": b} for a, b in edges * 2),
            build_schema(a="string", b="string"),
        ),
        "label",
        "size",
    )
    assert collect_sorted_rows(components_df) == sort_rows(
        reference_connected_components(nodes, edges)
    )


def test_rejected_rows_do_not_block_inserts_in_long_conflict_chains(
    spark, either_scale
):
    rng = random.Random(9)
    chain = [(f"i{n // 2}", f"s{(n + 1) // 2}") for n in range(24)]
    random_conflicts = [
        (f"x{rng.randrange(12)}", rng.choice(["hot", f"y{rng.randrange(12)}"]))
        for _ in range(40)
    ]
    candidates = [
        *chain,
        *random_conflicts,
        ("stored", "free"),
        ("free", "stored"),
        (None, "no id"),
        ("no slug", None),
    ]
    ids = {"stored", None}
    slugs = {"stored", None}
    expected = []
    for line, (key, slug) in enumerate(candidates):
        if key not in ids and slug not in slugs:
            expected.append((line,))
            ids.add(key)
            slugs.add(slug)

    schema = build_schema(line="long", id="string", slug="string")
    candidates_df = make_df(
        spark,
        (
            {"line": n, "id": key, "slug": slug}
            for n, (key, slug) in enumerate(candidates)
        ),
        schema,
    )
    existing_df = make_df(spark, [{"id": "stored", "slug": "stored"}], schema)
    assert (
        collect_sorted_rows(
            filter_insertable_rows(candidates_df, existing_df, ["id", "slug"], "line"),
            "line",
        )
        == expected
    )


def test_resolves_conflict_chains_longer_than_one_replay(spark):
    chain = [(f"i{n // 2}", f"s{(n + 1) // 2}") for n in range(1100)]
    # Extend the end of the chain with rows that each conflict with several others on id or slug.
    dense_chain = [(f"i{550 + n // 3}", f"s{549 + n // 3 + n % 3}") for n in range(300)]
    inserted_values, expected = set(), []
    for line, values in enumerate(chain + dense_chain):
        if inserted_values.isdisjoint(values):
            expected.append((line,))
            inserted_values.update(values)

    schema = build_schema(line="long", id="string", slug="string")
    candidates_df = make_df(
        spark,
        (
            {"line": n, "id": key, "slug": slug}
            for n, (key, slug) in enumerate(chain + dense_chain)
        ),
        schema,
    )
    assert (
        collect_sorted_rows(
            filter_insertable_rows(
                candidates_df, make_df(spark, [], schema), ["id", "slug"], "line"
            ),
            "line",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("heavy_users", "word_users"), [(1, 64), (6, 64), (6, 2), (70, 64)]
)
def test_audience_overlap_is_exact_with_heavy_users(
    spark, monkeypatch, heavy_users, word_users
):
    monkeypatch.setattr("playtally.operators.overlap._WORD_USERS", word_users)
    rng = random.Random(10)
    items = [f"c{n:02d}" for n in range(80)]
    histories = {
        f"heavy{n}": rng.sample(items, 75 - 12 * (n % 6)) for n in range(heavy_users)
    }
    histories |= {
        f"u{n}": rng.sample(items[n % 12 * 5 :][:5], rng.randint(1, 3))
        for n in range(400)
    }
    audiences = {
        item: {user for user, history in histories.items() if item in history}
        for item in items
    }
    audiences = {item: users for item, users in audiences.items() if users}
    pairs = [
        (a, b, len(audiences[a] & audiences[b]), len(audiences[a] | audiences[b]))
        for a, b in itertools.permutations(audiences, 2)
    ]
    events = make_events_df(
        spark,
        (
            {"user_id": user, "content_id": item}
            for user in histories
            for item in histories[user]
        ),
    )

    expected = []
    for item in audiences:
        ranked = sorted(
            (-overlap / union_size, -overlap, b)
            for a, b, overlap, union_size in pairs
            if a == item and overlap >= 2
        )
        expected += [
            (item, rank, b, -neg_overlap, -neg_jaccard)
            for rank, (neg_jaccard, neg_overlap, b) in enumerate(ranked[:6], 1)
        ]
    assert_same_rows(
        collect_sorted_rows(find_similar_items(events, k=6, heavy_user_items=10)),
        expected,
    )

    edges = [
        (a, b)
        for a, b, overlap, union_size in pairs
        if overlap >= 3 and overlap * 100 >= union_size * 22
    ]
    clusters_df = find_audience_clusters(events, min_percent=22, heavy_user_items=10)
    assert collect_sorted_rows(clusters_df) == sort_rows(
        reference_connected_components(audiences, edges)
    )


def test_pagerank_with_hub_cycle_chain_and_dangling_nodes(spark, either_scale):
    num_nodes = 60
    edges = (
        [(n, 0, 1) for n in range(1, 20)]
        + [(0, n, n) for n in range(5, 21)]
        + [(21, 22, 1), (22, 21, 1)]
    )
    edges += [(n, n + 1, 1) for n in range(25, 55)]
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = (
        0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / num_nodes
    )
    stationary_distribution = np.linalg.matrix_power(transition_matrix, 512)[0]

    columns = ["from_id", "to_id", "weight"]
    edges_df = make_df(
        spark,
        (dict(zip(columns, edge)) for edge in edges),
        build_schema(**dict.fromkeys(columns, "long")),
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            compute_pagerank(spark.range(num_nodes), edges_df)
        )
    ]
    assert scores == pytest.approx(stationary_distribution, rel=1e-3)
    assert sum(scores) == pytest.approx(1, abs=1e-12)
