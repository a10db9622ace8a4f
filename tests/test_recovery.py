"""Check that streaming queries match their SQL definitions across three micro-batches with a crash and restart.

Queries that rely only on per-partition ordering are also tested with one partition lagging behind the others.
"""

import threading
from contextlib import contextmanager

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from playtally.definitions import load_sql_definition
from playtally.operators.sizes import SMALL_INPUT_BYTES
from playtally.registry import discover_queries
from playtally.sinks.tables import BatchTable
from playtally.sources.topics import FileTopic
from playtally.streaming import queries
from playtally.streaming.consumer import Consumer
from tests.datasets import split_topics, split_into_chunks
from tests.support import assert_matches_sql, run_checks_concurrently, settings

# Exclude fanout_resume_drill because it splits its input topic into batches itself.
STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ == queries.__name__
    and load_sql_definition(query)
    and query is not queries.fanout_resume_drill
}
# These queries depend on message order across partitions.
ORDER_DEPENDENT_QUERIES = (
    "backfilled_scores",
    "deduplicated_messages",
    "minute_engagement",
)


@pytest.fixture(scope="module")
def data_in_thirds(tiny_data, tmp_path_factory):
    return split_topics(
        tiny_data,
        tmp_path_factory.mktemp("thirds"),
        lambda messages: split_into_chunks(messages, 3),
    )


@pytest.fixture(scope="module")
def lagging_data(tiny_data, tmp_path_factory):
    def delay_first_partition(messages):
        is_lagging = pc.field("log_partition") == pc.min(messages["log_partition"])
        return [
            *split_into_chunks(messages.filter(~is_lagging), 2),
            messages.filter(is_lagging),
        ]

    return split_topics(
        tiny_data, tmp_path_factory.mktemp("lagging"), delay_first_partition
    )


@contextmanager
def crashing_check(spark, data_dir):
    """Yield a function that compares a streaming query with its SQL definition after an injected crash.

    Each micro-batch reads one file. The crash occurs after batch 2 is written but before it is checkpointed.
    """
    original_run = Consumer.run
    thread_state = threading.local()

    def run_with_crash(consumer, stream, process, outputs, mode="append"):
        processed_batch_ids = thread_state.processed = []

        def crash_once(batch_df, batch_id):
            process(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1, 2]:
                raise RuntimeError("made-up crash")

        with pytest.raises(StreamingQueryException, match="made-up crash"):
            original_run(consumer, stream, crash_once, outputs, mode)
        return original_run(consumer, stream, crash_once, outputs, mode)

    def check_query(name):
        assert_matches_sql(
            STREAMING_QUERIES[name](spark, data_dir), STREAMING_QUERIES[name], data_dir
        )
        # In chained streams, the downstream query gets one batch per partition of each upstream batch.
        assert vars(thread_state).pop("processed") in (
            [0, 1, 2, 2],
            [0, 1, 2, *range(2, 12)],
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "FAN_IN", 2)
        patch.setattr(Consumer, "run", run_with_crash)
        patch.setattr(
            queries,
            "FileTopic",
            lambda path: FileTopic(path, batch_limit=1, partitions=4),
        )
        patch.setattr(
            queries,
            "archived_topic",
            lambda base_dir, name: queries.FileTopic(f"{base_dir}/{name}.parquet"),
        )
        yield check_query


@pytest.fixture(scope="module")
def with_small_state(request, spark, data_in_thirds):
    with crashing_check(spark, data_in_thirds) as check_query:
        return run_checks_concurrently(request, spark, check_query)


@pytest.fixture(scope="module")
def with_large_state(request, spark, data_in_thirds):
    with crashing_check(spark, data_in_thirds) as check_query, settings(
        spark, {SMALL_INPUT_BYTES: "0"}
    ):
        return run_checks_concurrently(request, spark, check_query)


@pytest.fixture(scope="module")
def with_lagging_partition(request, spark, lagging_data):
    with crashing_check(spark, lagging_data) as check_query:
        return run_checks_concurrently(request, spark, check_query)


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_QUERIES if name not in ORDER_DEPENDENT_QUERIES]
)
def test_stream_matches_sql_with_lagging_partition(with_lagging_partition, name):
    with_lagging_partition[name].result()


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_sql_across_batch_boundaries_and_replay(with_small_state, name):
    with_small_state[name].result()


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_sql_with_pruned_reads_of_large_state(with_large_state, name):
    with_large_state[name].result()
