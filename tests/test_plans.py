"""Tests for scan, shuffle and broadcast behavior in physical plans."""

import json
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    repeat,
    spark_partition_id,
    struct,
)

from playtally.analytics import queries as reports
from playtally.analytics.graphs import (
    group_users_by_shared_ip,
    find_audience_clusters,
    find_similar_items,
)
from playtally.operators.enrichment import enrich, enrich_at_event_time
from playtally.operators.joins import lookup_join
from playtally.operators.picks import (
    filter_by_serial_ids,
    filter_by_keys_and_time,
    filter_by_values,
    compute_covering_ranges,
)
from playtally.operators.sizes import (
    SMALL_INPUT_BYTES,
    repartition_small_input,
    fits_broadcast,
)
from playtally.operators.skew import HOT_GROUP_ROWS
from playtally.plans.queries import enriched_events_by_version
from playtally.schemas import EVENT, build_schema
from playtally.scratch import materialize
from playtally.sinks.files import publish
from playtally.sinks.tables import BatchTable
from playtally.sources.archive import read_logged_events, read_messages
from playtally.sources.tables import read_catalogue, read_events
from playtally.sources.versions import versions_by_publication
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    make_events_df,
    make_df,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def plan_of(spark, capsys):
    def get_plan(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def stored_plans(monkeypatch, plan_of):
    """Capture the physical plan of every intermediate result written to Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def test_enrichment_avoids_shuffle_and_prunes_unused_columns(spark, tiny_data, plan_of):
    plan = plan_of(
        enrich(read_events(spark, tiny_data), read_catalogue(spark, tiny_data))
    )
    assert "BroadcastHashJoin" in plan
    assert not re.search("hashpartitioning|raw_payload|title|Python", plan)


def test_chained_skewed_joins_scan_facts_once_and_balance_partitions(
    spark, as_if_huge, plan_of
):
    key_exprs = [f"if(id % 3 = {i}, 0, id) AS key{i}" for i in range(3)]
    joined = materialize(spark.range(6000).selectExpr("id AS fact", *key_exprs))
    for i in range(3):
        joined = lookup_join(
            joined, spark.range(6000).toDF(f"key{i}"), [f"key{i}"], "inner"
        )
    assert plan_of(joined).count("FileScan") == 1 and "Broadcast" not in plan_of(joined)
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            joined.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1500


def test_large_compressible_payloads_are_not_broadcast(spark, plan_of):
    payloads = materialize(
        spark.range(5000).select("id", struct(repeat(lit("x"), 30_000)).alias("body"))
    )
    assert fits_broadcast(payloads.select("id")) and not fits_broadcast(payloads)
    assert "Broadcast" not in plan_of(
        lookup_join(spark.range(2_000_000), payloads, ["id"])
    )


def test_event_time_enrichment_broadcasts_versions_without_shuffling_events(
    spark, small_data, plan_of
):
    versions = materialize(
        versions_by_publication(read_messages(spark, small_data, "content_upsert_log"))
    )
    with settings(spark, {SMALL_INPUT_BYTES: "0"}):
        enriched = enrich_at_event_time(read_events(spark, small_data), versions)
    event_side, _ = plan_of(enriched).split("BroadcastExchange")
    assert "engagement_events" in event_side and "Exchange" not in event_side
    assert_matches_sql(enriched, enriched_events_by_version, small_data)


def test_grouping_users_by_shared_ip_never_broadcasts(spark, stored_plans, plan_of):
    # Synthetic users and IPs: a chain of shared IPs, many users behind one gateway, and an isolated user.
    chain_edges = [
        (f"c{i:02d}", f"192.0.2.{i + step}") for i in range(5) for step in range(2)
    ]
    gateway_edges = [(f"g{i:02d}", "198.51.100.1") for i in range(12)]
    edges = [*chain_edges, *gateway_edges, ("loner", "")]
    events = materialize(
        make_events_df(
            spark,
            ({"user_id": u, "raw_payload": json.dumps({"ip": ip})} for u, ip in edges),
        )
    )
    with settings(spark, {SMALL_INPUT_BYTES: "0", HOT_GROUP_ROWS: "8"}):
        groups = group_users_by_shared_ip(events)
    expected = {(user, "c00", 5) for user, _ in chain_edges} | {
        (user, "g00", 12) for user, _ in gateway_edges
    }
    assert collect_sorted_rows(groups) == sorted({*expected, ("loner", "loner", 1)})
    assert any("min(root" in plan for plan in stored_plans)
    assert not any("Broadcast" in plan for plan in [*stored_plans, plan_of(groups)])


def test_audience_clustering_does_not_broadcast_item_tables(
    spark, monkeypatch, stored_plans, plan_of
):
    monkeypatch.setattr("playtally.operators.overlap._WORD_USERS", 2)
    items_by_cohort = {"early": "ab", "late": "bc", "heavy": "wxyz"}
    interactions = [
        (f"{cohort}{i}", item)
        for cohort, items in items_by_cohort.items()
        for i in range(3)
        for item in items
    ]
    rows = (
        {"user_id": user, "content_id": item}
        for user, item in [*interactions, ("loner", "m")]
    )
    with settings(spark, {SMALL_INPUT_BYTES: "0"}):
        clusters = find_audience_clusters(
            materialize(make_events_df(spark, rows)), heavy_user_items=3
        )
    assert collect_sorted_rows(clusters) == [
        (item, items[0], len(items)) for items in ("abc", "m", "wxyz") for item in items
    ]
    plans = "".join([*stored_plans, plan_of(clusters)])
    assert "dense_bits" in plans
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plans)) <= {"user_id", "rank"}


def test_filters_are_pushed_down_to_scan(spark, tiny_data, plan_of):
    assert "GreaterThan(publish_ts" in plan_of(
        reports.recent_content_by_type(spark, tiny_data)
    )
    assert "EqualTo(event_type,play)" in plan_of(
        reports.peak_concurrent_plays(spark, tiny_data)
    )


def test_filtering_parsed_fields_does_not_reparse_json(spark, tiny_data, plan_of):
    events = read_logged_events(spark, tiny_data)
    filtered = events.filter("id > 0 AND event_ts IS NOT NULL AND device = 'ios'")
    assert plan_of(filtered).count("from_json") == plan_of(events).count("from_json")


def test_top_items_applies_window_group_limit_before_shuffle(spark, tiny_data, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(reports.top_items(spark, tiny_data))
    )


def test_exploding_join_partitions_are_not_coalesced(spark, tiny_data, plan_of):
    plan = plan_of(reports.co_engaged_content(spark, tiny_data))
    assert re.search(r"hashpartitioning\(user_id.*REPARTITION_BY_NUM", plan)
    events = spark.read.parquet(f"{tiny_data}/engagement_events.parquet")
    heavy_user_plan = plan_of(find_similar_items(events, heavy_user_items=2))
    assert re.search(
        r"hashpartitioning\(rank.*block.*REPARTITION_BY_NUM", heavy_user_plan
    )


def test_repartition_small_input_skips_tiny_and_huge_inputs(spark):
    tiny_df, small_df, huge_df = (spark.range(count) for count in (10, 100_000, 10**13))
    assert (
        repartition_small_input(tiny_df, "id") is tiny_df
        and repartition_small_input(huge_df, "id") is huge_df
    )
    assert (
        repartition_small_input(small_df, "id") is not small_df
        or spark.sparkContext.defaultParallelism == 1
    )


def test_outliers_do_not_widen_covering_ranges(spark):
    values = [*range(10**12, 10**12 + 1000), None, 5, -(2**63), 2**63 - 1]
    ranges = compute_covering_ranges(
        make_df(spark, ({"id": value} for value in values), build_schema(id="long")),
        col("id"),
    )
    assert (
        sum(upper - lower + 1 for lower, upper in ranges) == 1003 and len(ranges) <= 65
    )
    assert all(
        any(lower <= value <= upper for lower, upper in ranges)
        for value in values
        if value
    )
    assert compute_covering_ranges(spark.range(0), col("id")) == []


def test_id_lookup_pushes_range_filters_down_to_sorted_files(
    spark, tmp_path, as_if_huge, monkeypatch, plan_of
):
    monkeypatch.setattr(BatchTable, "FAN_IN", 2)
    table = BatchTable(spark, str(tmp_path), build_schema(id="long"), sort_key="id")
    for batch_id in range(3):
        table.write(spark.range(batch_id, 3000, 3), batch_id)
    file_ranges = collect_sorted_rows(
        table.read(before=2).groupBy(input_file_name()).agg(F.min("id"), F.max("id"))
    )
    assert len(file_ranges) > 1 and all(
        prev[2] < curr[1] for prev, curr in zip(file_ranges, file_ranges[1:])
    )

    matched_df = table.read(pick=filter_by_serial_ids(spark.range(7, 3000, 2000)))
    assert collect_sorted_rows(matched_df) == [(7,), (2007,)]
    assert "And(GreaterThanOrEqual(id,7),LessThanOrEqual(id,7))" in plan_of(matched_df)


def test_batch_table_compacts_across_restarts_and_pushes_down_key_filter(
    spark, tmp_path, plan_of
):
    for batch_id in range(41):
        table = BatchTable(
            spark, str(tmp_path), build_schema(item="string"), sort_key="item"
        )
        table.write(
            spark.sql("SELECT :item AS item", {"item": f"i{batch_id}"}), batch_id
        )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2 + 9
    with settings(spark, {SMALL_INPUT_BYTES: "0"}):
        matched_df = table.read(
            pick=filter_by_values(
                spark.sql("VALUES 'i3', 'i40', 'i99'").toDF("item"), "item"
            )
        )
    assert collect_sorted_rows(matched_df) == [
        ("i3",),
        ("i40",),
    ] and "PushedFilters: [In(item" in plan_of(matched_df)


def test_filter_by_keys_and_time_keeps_only_rows_within_time_range(
    spark, tmp_path, as_if_huge
):
    times = [0, 89.999, 90, 100, 110, 110.001, 5000]
    stored_df = publish(
        make_events_df(
            spark, ({"user_id": "u", "event_ts": timestamp_at(time)} for time in times)
        ),
        f"{tmp_path}/all",
    )
    batch_df = make_df(spark, [{"user_id": "u", "event_ts": timestamp_at(100)}], EVENT)
    matched_df = filter_by_keys_and_time(
        batch_df, ["user_id"], "event_ts", "event_ts", reach_seconds=10
    )(stored_df)
    assert collect_sorted_rows(matched_df, "event_ts") == [
        (timestamp_at(90),),
        (timestamp_at(100),),
        (timestamp_at(110),),
    ]
