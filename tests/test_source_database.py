"""Tests for loads into the source database and CDC-driven user erasure. All IDs are synthetic."""

import re
import uuid
from unittest import mock

import pytest

from playtally.defaults import LOADED_AT
from playtally.plans import queries
from playtally.plans.database_load import (
    DatabaseWarehouse,
    summarize_catalogue_load,
    load_items_and_events,
)
from playtally.plans.erasure import erase_users
from playtally.schemas import CONTENT
from playtally.sinks.database import (
    EVENT_TABLE,
    ITEM_TABLE,
    FolderDatabase,
    JdbcDatabase,
)
from playtally.sources.tables import (
    read_catalogue,
    read_content_load,
    read_event_load,
    read_events,
)
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    make_cdc_envelope,
    make_events_df,
    make_df,
    make_messages_df,
    collect_sorted_rows,
)


class InterruptedDatabase(FolderDatabase):
    """Test database that simulates a connection reset partway through the first insert into each table."""

    interrupted = frozenset()

    def insert(self, table, df):
        if table not in self.interrupted:
            self.interrupted |= {table}
            super().insert(table, df.filter("hash(id) % 2 = 0"))
            raise ConnectionResetError
        super().insert(table, df)


def test_load_inserts_each_row_once_after_two_interruptions(spark, tiny_data, tmp_path):
    exports = {
        ITEM_TABLE: read_catalogue(spark, tiny_data),
        EVENT_TABLE: read_events(spark, tiny_data),
    }
    database = InterruptedDatabase(spark, f"{tmp_path}/database", exports)

    def run_load():
        warehouse = DatabaseWarehouse(spark, f"{tmp_path}/journal", database)
        load_items_and_events(
            warehouse,
            read_content_load(spark, tiny_data),
            read_event_load(spark, tiny_data),
            "one",
            LOADED_AT,
        )
        return warehouse

    for _ in range(2):
        with pytest.raises(ConnectionResetError):
            run_load()
    assert_matches_sql(
        summarize_catalogue_load(run_load(), "one"), queries.loaded_database, tiny_data
    )
    assert (
        database.read(EVENT_TABLE).groupBy("id").count().filter("count > 1").isEmpty()
    )


def test_catalogue_jdbc_predicates_cover_uuid_space_without_overlap(spark):
    session = mock.Mock(
        **{"read.jdbc.return_value": make_df(spark, [{"id": "a"}], CONTENT)}
    )
    assert collect_sorted_rows(
        JdbcDatabase(session, "jdbc:made-up", connections=7).read(ITEM_TABLE), "id"
    ) == [("a",)]
    predicates = "".join(session.read.jdbc.call_args.kwargs["predicates"])
    bounds = [uuid.UUID(literal).int for literal in re.findall("'(.*?)'", predicates)]
    assert len(bounds) == 14 and [*bounds[::2], 2**128] == [
        0,
        *(upper + 1 for upper in bounds[1::2]),
    ]


def test_erasure_matches_user_id_variants_and_preserves_other_data(
    spark, tmp_path, either_scale
):
    exported_user, cdc_user, other_user = (
        str(uuid.UUID(letter * 32)) for letter in "abc"
    )
    events = make_events_df(
        spark,
        (
            {"user_id": user, "raw_payload": "{}"}
            for user in (exported_user, cdc_user, other_user, None)
        ),
    )
    changes = [
        make_cdc_envelope("u", id=1),
        {
            **make_cdc_envelope("u", id=9),
            "before": {"id": 9, "user_id": cdc_user.upper()},
        },
    ]
    changes = make_messages_df(
        spark,
        [
            *changes,
            make_cdc_envelope("c", id=3),
            make_cdc_envelope("c", id=9, user_id="malformed"),
        ],
    )
    payloads = [
        b"\xff" + exported_user.upper().encode(),
        exported_user + cdc_user,
        other_user[:-8] + cdc_user,
        other_user,
        None,
    ]
    messages = make_messages_df(spark, payloads)

    report = erase_users(changes, events, messages, f"{tmp_path}/first")
    assert collect_sorted_rows(report) == [
        (exported_user, timestamp_at(0), 1, 2),
        (cdc_user, timestamp_at(1), 1, 2),
    ]
    cleaned_dfs = [
        spark.read.parquet(f"{tmp_path}/first/{name}")
        for name in ("events", "messages")
    ]
    assert collect_sorted_rows(cleaned_dfs[0], "user_id", "raw_payload") == [
        (None, None),
        (None, None),
        (None, "{}"),
        (other_user, "{}"),
    ]
    assert collect_sorted_rows(cleaned_dfs[1]) == collect_sorted_rows(messages)[3:]

    rerun_report = erase_users(changes, *cleaned_dfs, f"{tmp_path}/second")
    assert collect_sorted_rows(rerun_report) == [(cdc_user, timestamp_at(1), 0, 0)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/second/events")
    ) == collect_sorted_rows(cleaned_dfs[0])
