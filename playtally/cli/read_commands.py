"""Read-only commands to run built-in queries, inspect raw topics and export streaming results."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.cli.options import command, instant, option, required_option, start
from playtally.plans.enriched_store import enriched_days
from playtally.registry import Query, discover_queries
from playtally.schemas import CONTENT, ENRICHED
from playtally.sinks.files import publish
from playtally.sinks.scoreboard import Scoreboard
from playtally.sinks.tables import KeyedTable
from playtally.sources.inspection import (
    as_searchable_text,
    field_census,
    partition_report,
)
from playtally.sources.tables import read_table
from playtally.sources.topics import repartition_for_parsing, open_topic
from playtally.streaming import aggregates, journeys, totals, windows

OUTPUT_OPTION = option(
    "--output", "folder to create for the result; without it the first rows are shown"
)

_TOPIC_REPORTS = {
    "messages": as_searchable_text,
    "partitions": partition_report,
    "fields": field_census,
}
# Results stored as incremental changes and merged on read. All others are plain Parquet.
_VIEWS = {
    "scoreboard": Scoreboard,
    "scores": aggregates.RunningScores,
    "health": aggregates.TopicHealth,
    "net-scores": totals.NetScoreboard,
    "heavy-hitters": totals.HeavyHitters,
    "leaderboard": windows.RollingLeaderboard,
    "trending": windows.TrendingItems,
    "audience": windows.WindowAudience,
    "minutes": windows.MinuteEngagement,
    "sessions": journeys.LiveSessions,
    "play-finish": journeys.PlayFinishMatches,
    "days": enriched_days,
}
_KEYED_TABLES: dict[str, StructType] = {"enriched": ENRICHED, "catalogue": CONTENT}


def format_query_list() -> str:
    """Format the name, parameters and summary of each built-in query for the help text."""
    entries = []
    for name, query_fn in sorted(discover_queries().items()):
        parameters = "".join(
            f" [{parameter}]" for parameter in query_fn.__kwdefaults__ or ()
        )
        entries.append(
            f"  {name}{parameters}\n      {query_fn.__doc__.splitlines()[0]}"
        )
    return "queries:\n" + "\n".join(entries)


@command(
    option(
        "name",
        "one of the queries below",
        choices=sorted(discover_queries()),
        metavar="NAME",
    ),
    required_option("--data", "data folder with one <table>.parquet per table"),
    option(
        "--set",
        "a parameter of the query",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    ),
    OUTPUT_OPTION,
    epilog=format_query_list(),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data folder."""
    query_fn = discover_queries()[args.name]
    _write_or_show(
        query_fn(spark, args.data, **_parse_query_parameters(query_fn, args.set)), args
    )


@command(
    option("report", "what to show", choices=_TOPIC_REPORTS),
    required_option("--topic", "topic to read"),
    option("--start", "earliest or a time", type=start, default="earliest"),
    OUTPUT_OPTION,
)
def inspect(spark: SparkSession, args: Namespace) -> None:
    """Inspect a raw topic."""
    _write_or_show(
        _TOPIC_REPORTS[args.report](
            repartition_for_parsing(open_topic(args.topic, args.start).read(spark))
        ),
        args,
    )


@command(
    option("kind", "what the folder holds", choices=[*_VIEWS, *_KEYED_TABLES]),
    required_option("--path", "folder that a job keeps current"),
    option(
        "--base",
        "for enriched and catalogue: Parquet table that the stored changes apply to",
    ),
    OUTPUT_OPTION,
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the current rows of a table maintained by a job."""
    if schema := _KEYED_TABLES.get(args.kind):
        table = KeyedTable(
            spark,
            args.path,
            schema,
            "id",
            read_table(spark, args.base, schema) if args.base else None,
        )
    else:
        table = _VIEWS[args.kind](spark, args.path)
    _write_or_show(table.read(), args)


def _parse_query_parameters(
    query_fn: Query, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` pairs into keyword arguments, converting each to the type of its default."""
    defaults = query_fn.__kwdefaults__ or {}
    parameters = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{query_fn.__name__} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        parameters[name] = (
            instant(raw_value)
            if isinstance(defaults[name], datetime)
            else type(defaults[name])(raw_value)
        )
    return parameters


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        publish(df, args.output)
    else:
        df.show(truncate=60)


COMMANDS = (query, inspect, export)
