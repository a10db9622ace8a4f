"""Test the CLI end to end, from argument parsing to stored output."""

import logging

import pytest

from playtally.analytics import queries as reports
from playtally.cli import build_parser, main
from playtally.plans import queries as jobs
from playtally.plans.loading import Warehouse
from playtally.schemas import ENRICHED, LOG_POSITION
from playtally.sinks import queries as sinks
from playtally.sinks.json_topics import read_upserted
from playtally.sources.queries import topic_field_census
from playtally.sources.tables import read_events
from playtally.sources.topics import FileTopic
from playtally.streaming import queries as streams
from tests.support import assert_matches_sql, collect_sorted_rows

EXPORT_ARGS = "--events @engagement_events --catalogue @content_catalog"


@pytest.fixture
def run(spark, tiny_data, tmp_path, monkeypatch):
    """Yield a CLI runner that expands ``@name`` to a table in the data directory and ``~name`` to a temporary directory path."""
    monkeypatch.setattr("playtally.cli.build_session", lambda master: spark)

    def expand_arg(arg):
        return {
            "@": f"{tiny_data}/{arg[1:]}.parquet",
            "~": f"{tmp_path}/{arg[1:]}",
        }.get(arg[0], arg)

    yield lambda command: main([expand_arg(arg) for arg in command.split()])
    logging.getLogger("playtally").setLevel(logging.NOTSET)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_help_lists_queries_and_their_parameters(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert "sampled_items [count] [seed]" in capsys.readouterr().out


def test_query_applies_parameters_and_rejects_unknown_ones(
    spark, run, stored, tiny_data
):
    run(
        f"query sampled_items --data {tiny_data} --set count=3 --set seed=7 --output ~sample"
    )
    assert collect_sorted_rows(stored("sample")) == collect_sorted_rows(
        reports.sampled_items(spark, tiny_data, count=3, seed=7)
    )
    run(
        f"query recent_content_by_type --data {tiny_data} --set as_of=2099-01-01 --output ~recent"
    )
    assert stored("recent").isEmpty()
    with pytest.raises(SystemExit, match="no parameter 'size'"):
        run(f"query sampled_items --data {tiny_data} --set size=3")


def test_stored_events_are_enriched_and_restated(run, stored, tiny_data):
    run(f"enrich-table {EXPORT_ARGS} --by-date --output ~enriched")
    assert_matches_sql(stored("enriched"), sinks.backfilled_days, tiny_data)
    run(
        "enrich-history --events @engagement_events --catalogue-topic @content_upsert_log --output ~history"
    )
    assert_matches_sql(stored("history"), jobs.enriched_events_by_version, tiny_data)

    run(
        f"restate {EXPORT_ARGS} --catalogue-topic @content_cdc_log --corrections ~corrections"
    )
    run("export enriched --path ~corrections --base ~enriched --output ~restated")
    changed_df = stored("restated").exceptAll(stored("enriched").drop("event_date"))
    assert collect_sorted_rows(changed_df, "id") == collect_sorted_rows(
        jobs.restated_events(changed_df.sparkSession, tiny_data), "id"
    )


def test_warehouse_is_bootstrapped_seeded_and_loaded(
    spark, run, tmp_path, tiny_data, caplog
):
    run(f"bootstrap --warehouse ~warehouse {EXPORT_ARGS}")
    run("seed-content --warehouse ~warehouse")
    run("seed-content --warehouse ~warehouse --count 20 --if-fewer-than 5")
    run("seed-events --warehouse ~warehouse")
    run("load-content --warehouse ~warehouse --lines @content_staging --name monday")
    run("load-events --warehouse ~warehouse --lines @event_staging --name monday")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert warehouse.catalogue.loads() == [
        "export",
        "monday",
        "seed-42-15",
        "starter-items",
    ]
    ids = collect_sorted_rows(warehouse.events.read(), "id")
    loaded_count = warehouse.events.read_load("monday").count()
    assert (
        len(set(ids))
        == len(ids)
        == read_events(spark, tiny_data).count() + 500 + loaded_count
    )
    assert (
        "inserted 500 events" in caplog.text
        and f"'inserted': {loaded_count}" in caplog.text
    )


def test_table_and_topic_maintenance_commands(run, stored, tiny_data):
    run(
        "merge-events --events @engagement_events --changes @event_cdc_log --output ~merged"
    )
    assert_matches_sql(stored("merged"), jobs.merged_events, tiny_data)
    run("snapshot --events ~merged --columns id --output ~copy")
    assert stored("copy").columns == ["id", "event_ts", "event_date"]
    run("remove-retries --events ~merged --output ~clean")
    assert (
        stored("clean").count()
        == stored("merged").drop("id", "origin").distinct().count()
    )
    run("compact --topic @event_cdc_log --output ~compacted")
    compacted_df = stored("compacted").selectExpr(
        *LOG_POSITION, "log_ts", "msg_value IS NULL AS is_tombstone", "superseded"
    )
    assert_matches_sql(compacted_df, jobs.compacted_topic, tiny_data)
    run(
        f"refresh-days --store ~days {EXPORT_ARGS} --changes @event_cdc_log --since 2000-01-01"
    )
    run("export days --path ~days --output ~current")
    assert collect_sorted_rows(
        stored("current"), "id", "event_date"
    ) == collect_sorted_rows(stored("copy"), "id", "event_date")
    run("inspect fields --topic @event_mixed_log --output ~fields")
    assert_matches_sql(stored("fields"), topic_field_census, tiny_data)


def test_enrichment_rerun_resumes_without_writing_new_batches(
    spark, run, tmp_path, tiny_data
):
    for _ in range(2):
        run(
            "enrich keyed --topic @event_cdc_log --catalogue-topic @content_cdc_log --sink ~sink --progress ~progress"
        )
    assert len(list((tmp_path / "sink").glob("batch-*"))) == 1
    state_df = read_upserted(spark, FileTopic(str(tmp_path / "sink")), ENRICHED)
    assert_matches_sql(state_df, streams.enriched_keyed_topic, tiny_data)


def test_fan_out_publishes_scores_and_logs_rejected_messages(
    run, stored, tiny_data, caplog
):
    run("fan-out --topic @event_mixed_log --progress ~progress --output ~fanout")
    run("export scoreboard --path ~fanout/scores --output ~scores")
    assert_matches_sql(stored("scores"), streams.fanned_out_scores, tiny_data)
    (partition, offset, reason), *_ = collect_sorted_rows(
        stored("fanout/rejected"), "log_partition", "log_offset", "reason"
    )
    assert (
        f"x {reason} in" in caplog.text
        and f"partition {partition} offset {offset}" in caplog.text
    )


@pytest.mark.parametrize(
    ("job", "view", "query"),
    [
        (
            "leaderboard --topic @event_mixed_log",
            "leaderboard",
            streams.rolling_leaderboard,
        ),
        (
            "maintain sessions --topic @event_json_log",
            "sessions",
            streams.live_sessions,
        ),
        (
            "minutes --topic @event_json_log --catalogue @content_catalog",
            "minutes",
            streams.minute_engagement,
        ),
        (
            "merge-catalogue --topic @content_upsert_log --catalogue @content_catalog",
            "catalogue --base @content_catalog",
            streams.merged_catalogue,
        ),
    ],
    ids=["leaderboard", "sessions", "minutes", "catalogue"],
)
def test_live_view_can_be_exported(run, stored, tiny_data, job, view, query):
    run(f"{job} --progress ~progress --output ~view")
    run(f"export {view} --path ~view --output ~exported")
    assert_matches_sql(stored("exported"), query, tiny_data)
