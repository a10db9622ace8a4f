"""Batch commands that run once over stored tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.cli.options import (
    command,
    instant,
    option,
    required_option,
    boolean_flag,
)
from playtally.defaults import SEED
from playtally.functions.times import utc_date
from playtally.operators.enrichment import enrich, enrich_at_event_time
from playtally.operators.sizes import materialize_if_needed
from playtally.plans import (
    database_load,
    enriched_store,
    erasure,
    loading,
    maintenance,
    seeding,
)
from playtally.schemas import (
    CONTENT,
    CONTENT_LOAD,
    ENRICHED,
    EVENT,
    EVENT_LOAD,
    EVENT_WITHOUT_PAYLOAD,
    select_fields,
)
from playtally.sinks.database import JdbcDatabase
from playtally.sinks.files import with_primary_key, publish
from playtally.sinks.tables import KeyedTable
from playtally.sources.decoding import decode_changes
from playtally.sources.tables import read_database_table, read_load, read_table
from playtally.sources.topics import repartition_for_parsing, open_topic
from playtally.sources.versions import versions_by_publication

EVENTS_OPTION = required_option("--events", "Parquet table of events")
CATALOGUE_OPTION = required_option("--catalogue", "Parquet table of catalogue items")
CHANGES_OPTION = required_option("--changes", "topic of captured event changes")
OUTPUT_OPTION = required_option("--output", "folder to create")
WAREHOUSE_OPTION = required_option("--warehouse", "folder of the warehouse")
NOW_OPTION = option(
    "--now", "the clock, as an ISO-8601 time", type=instant, default="now"
)
SEED_OPTION = option(
    "--seed", "the same seed gives the same rows", type=int, default=SEED
)
LOAD_OPTIONS = (
    required_option("--lines", "Parquet file of offered rows with a line_no"),
    required_option("--name", "name of the load; running a name again adds nothing"),
)


@command(
    EVENTS_OPTION,
    CATALOGUE_OPTION,
    OUTPUT_OPTION,
    boolean_flag("--by-date", "write one folder per event date"),
)
def enrich_table(spark: SparkSession, args: Namespace) -> None:
    """Enrich stored events with the current catalogue."""
    enriched = enrich(_events(spark, args), _read_catalogue(spark, args))
    if args.by_date:
        enriched = enriched.withColumn("event_date", utc_date("event_ts"))
    publish(enriched, args.output, args.by_date)


@command(
    EVENTS_OPTION,
    required_option("--catalogue-topic", "topic of keyed catalogue upserts"),
    OUTPUT_OPTION,
)
def enrich_history(spark: SparkSession, args: Namespace) -> None:
    """Enrich stored events with the catalogue version as of their event time."""
    versions = materialize_if_needed(
        versions_by_publication(_messages(spark, args.catalogue_topic))
    )
    publish(
        with_primary_key(enrich_at_event_time(_events(spark, args), versions), "id"),
        args.output,
    )


@command(
    EVENTS_OPTION,
    CATALOGUE_OPTION,
    required_option("--catalogue-topic", "topic of captured catalogue changes"),
    required_option(
        "--corrections",
        "folder that the upserts are added to; export lays them over the enriched table",
    ),
)
def restate(spark: SparkSession, args: Namespace) -> None:
    """Upsert the enriched events that catalogue corrections made stale."""
    table = KeyedTable(spark, args.corrections, ENRICHED, "id")
    changes = decode_changes(_messages(spark, args.catalogue_topic), CONTENT)
    restated = enriched_store.restate_stale_events(
        table, _events(spark, args), _read_catalogue(spark, args), changes
    )
    print(f"restated {restated.count()} events")


@command(WAREHOUSE_OPTION, CATALOGUE_OPTION, EVENTS_OPTION, NOW_OPTION)
def bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse from catalogue and event exports and add the starter items."""
    loading.bootstrap(
        _open_warehouse(spark, args),
        _read_catalogue(spark, args),
        _events(spark, args),
        args.now,
    )


@command(
    WAREHOUSE_OPTION,
    option("--count", "items to make", type=int, default=seeding.DEFAULT_ITEM_COUNT),
    option(
        "--if-fewer-than", "do nothing if the catalogue has this many items", type=int
    ),
    SEED_OPTION,
    NOW_OPTION,
)
def seed_content(spark: SparkSession, args: Namespace) -> None:
    """Seed the catalogue with synthetic items."""
    warehouse = _open_warehouse(spark, args)
    if (
        args.if_fewer_than is None
        or warehouse.catalogue.settled().count() < args.if_fewer_than
    ):
        seeding.seed_content(warehouse, args.seed, args.now, args.count)


@command(
    WAREHOUSE_OPTION,
    option("--count", "events to make", type=int, default=seeding.DEFAULT_EVENT_COUNT),
    option(
        "--profile",
        "what the events look like",
        choices=seeding.PROFILES,
        default="history",
    ),
    SEED_OPTION,
    NOW_OPTION,
)
def seed_events(spark: SparkSession, args: Namespace) -> None:
    """Seed the event table with synthetic events."""
    seeding.seed_events(
        _open_warehouse(spark, args),
        args.seed,
        args.now,
        args.count,
        seeding.PROFILES[args.profile],
    )


@command(WAREHOUSE_OPTION, *LOAD_OPTIONS, NOW_OPTION)
def load_content(spark: SparkSession, args: Namespace) -> None:
    """Load catalogue rows, enforcing the table's constraints."""
    loading.load_content(
        _open_warehouse(spark, args),
        read_load(spark, args.lines, CONTENT_LOAD),
        args.name,
        args.now,
    )


@command(WAREHOUSE_OPTION, *LOAD_OPTIONS, NOW_OPTION)
def load_events(spark: SparkSession, args: Namespace) -> None:
    """Load events, enforcing the table's constraints."""
    loading.load_events(
        _open_warehouse(spark, args),
        read_load(spark, args.lines, EVENT_LOAD),
        args.name,
        args.now,
    )


@command(
    required_option("--jdbc-url", "database to load"),
    option(
        "--connections",
        "most connections at a time",
        type=int,
        default=JdbcDatabase.connections,
    ),
    required_option("--journal", "folder for outcomes, quarantine and progress"),
    required_option("--item-lines", "Parquet file of offered items with a line_no"),
    required_option("--event-lines", "Parquet file of offered events with a line_no"),
    LOAD_OPTIONS[1],
    NOW_OPTION,
)
def load_database(spark: SparkSession, args: Namespace) -> None:
    """Load items and then events into the source database."""
    database = JdbcDatabase(spark, args.jdbc_url, args.connections)
    warehouse = database_load.DatabaseWarehouse(spark, args.journal, database)
    input_dfs = read_load(spark, args.item_lines, CONTENT_LOAD), read_load(
        spark, args.event_lines, EVENT_LOAD
    )
    print(
        f"inserted {database_load.load_items_and_events(warehouse, *input_dfs, args.name, args.now)}"
    )


@command(
    EVENTS_OPTION,
    CHANGES_OPTION,
    required_option("--topic", "stored topic to purge"),
    OUTPUT_OPTION,
)
def erase_users(spark: SparkSession, args: Namespace) -> None:
    """Copy the events and a topic, excluding users erased from the source database."""
    changes = _messages(spark, args.changes)
    messages = _messages(spark, args.topic)
    print(
        f"erased {erasure.erase_users(changes, _events(spark, args), messages, args.output).count()} users"
    )


@command(
    required_option(
        "--events",
        "Parquet table of events, or with --jdbc-url the name of a database table",
    ),
    option("--jdbc-url", "database to read from"),
    option(
        "--columns",
        "columns to copy besides event_ts",
        nargs="+",
        choices=EVENT.names,
        default=EVENT.names,
    ),
    OUTPUT_OPTION,
)
def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write a snapshot of the event table, partitioned by date."""
    schema = select_fields(EVENT, *dict.fromkeys([*args.columns, "event_ts"]))
    if args.jdbc_url:
        events = read_database_table(
            spark, args.jdbc_url, args.events, schema, split_column="id"
        )
    else:
        events = read_table(spark, args.events, schema)
    maintenance.copy_by_date(events, args.output)


@command(EVENTS_OPTION, CHANGES_OPTION, OUTPUT_OPTION)
def merge_events(spark: SparkSession, args: Namespace) -> None:
    """Write the event table with CDC changes applied."""
    changes = decode_changes(_messages(spark, args.changes), EVENT)
    maintenance.merge_changes(_events(spark, args), changes, args.output)


@command(EVENTS_OPTION, OUTPUT_OPTION)
def remove_retries(spark: SparkSession, args: Namespace) -> None:
    """Write the event table without duplicates caused by client retries."""
    print(
        f"removed {maintenance.remove_retries(_events(spark, args), args.output).count()} events"
    )


@command(required_option("--topic", "keyed topic"), OUTPUT_OPTION)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted topic with only the latest message per key."""
    maintenance.compact_topic(open_topic(args.topic).read(spark), args.output)


@command(
    EVENTS_OPTION,
    CATALOGUE_OPTION,
    required_option("--table", "name in the Spark catalog"),
    required_option("--path", "folder for its data"),
)
def rebuild_sink(spark: SparkSession, args: Namespace) -> None:
    """Recreate and repopulate the enriched table."""
    enriched_store.rebuild_sink(
        _events(spark, args), _read_catalogue(spark, args), args.table, args.path
    )
    enriched_store.describe_sink(spark, args.table).show()


@command(
    required_option(
        "--store", "folder of the store; a new one is first filled from --events"
    ),
    EVENTS_OPTION,
    CATALOGUE_OPTION,
    CHANGES_OPTION,
    required_option(
        "--since", "apply the changes logged from this time on", type=instant
    ),
)
def refresh_days(spark: SparkSession, args: Namespace) -> None:
    """Apply event changes to the enriched store, rewriting only the affected daily partitions."""
    store = enriched_store.enriched_days(spark, args.store)
    catalogue = _read_catalogue(spark, args)
    enriched_store.backfill_daily_store(store, _events(spark, args), catalogue)
    messages = _messages(spark, args.changes).filter(col("log_ts") >= args.since)
    report = enriched_store.refresh_daily_partitions(
        store, decode_changes(messages, EVENT_WITHOUT_PAYLOAD), catalogue
    )
    report.filter("rewritten").orderBy("event_date").show(100)


def _open_warehouse(spark: SparkSession, args: Namespace) -> loading.Warehouse:
    return loading.Warehouse(spark, args.warehouse)


def _messages(spark: SparkSession, topic: str) -> DataFrame:
    return repartition_for_parsing(open_topic(topic).read(spark))


def _events(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.events, EVENT)


def _read_catalogue(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.catalogue, CONTENT)


COMMANDS = (
    enrich_table,
    enrich_history,
    restate,
    bootstrap,
    seed_content,
    seed_events,
    load_content,
    load_events,
    load_database,
    erase_users,
    snapshot,
    merge_events,
    remove_retries,
    compact,
    rebuild_sink,
    refresh_days,
)
